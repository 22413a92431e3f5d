"""Feature engineering, training, evaluation and explainability for the attrition classifiers."""
