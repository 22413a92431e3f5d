"""Train, save and evaluate attrition models on the stored model features."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import coalesce_zero
from holdfast.ml import evaluation
from holdfast.ml.catalog import FEATURES
from holdfast.ml.model import (
    AttritionModel,
    Boosting,
    feature_importance,
    model_name,
    stored_nodes,
    stored_parts,
)
from holdfast.operators.org_panel import ORG_MONTH
from holdfast.operators.sampling import TEST, TRAIN, grouped_stratified_split
from holdfast.operators.targets import (
    Target,
    is_training_eligible,
    filter_training_rows,
    exclude_orgs,
)
from holdfast.panels import MODEL_FEATURES
from holdfast.session import run_concurrently
from holdfast.sources.delimited import read_excluded_orgs
from holdfast.sources.storage import materialize
from holdfast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_MODEL_KEY_COLUMNS = ["model", "horizon"]


def fit_model(
    warehouse: Warehouse,
    target: Target,
    exclusion_csv: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Fit and save one model, holding out 20% of the organizations.

    Returns the examples with their features, ``label`` and ``side`` (train or test split).
    """
    features = FEATURES[target.kind]
    eligible_df = filter_training_rows(
        warehouse.read(MODEL_FEATURES, [target.column, *features]), target
    )
    if exclusion_csv:
        eligible_df = exclude_orgs(
            eligible_df, read_excluded_orgs(warehouse.spark, exclusion_csv)
        )
    labeled_df = eligible_df.select(
        *ORG_MONTH, coalesce_zero(target.column).alias("label"), *features
    )
    examples = materialize(
        grouped_stratified_split(labeled_df, "cohort_month", seed=boosting.seed)
    )
    model = AttritionModel.fit(
        examples.filter(F.col("side") == TRAIN), target, boosting
    )
    model.save(warehouse, held_out=examples.filter(F.col("side") == TEST))
    return examples


def _evaluation_path(target: Target, artifact: str) -> str:
    return f"evaluation/{model_name(target)}/{artifact}"


def evaluate_model(
    warehouse: Warehouse, target: Target, examples: DataFrame
) -> DataFrame:
    """Score the examples with the saved model and evaluate it on the holdout set.

    The scores are stored and returned. The reports are exported to ``<kind>_<horizon>m/``.
    """
    model = AttritionModel.load(warehouse, target)
    name = model_name(target)
    key_columns = [
        F.lit(target.kind).alias("model"),
        F.lit(target.horizon).alias("horizon"),
    ]
    scored_df = model.score(examples).select(
        *key_columns, *ORG_MONTH, "label", "side", "score"
    )
    saved_scores_df = warehouse.replace(_evaluation_path(target, "scores"), scored_df)
    holdout_df = saved_scores_df.filter(F.col("side") == TEST)

    def write_ranking_metrics() -> DataFrame:
        metrics_df = evaluation.ranking_metrics(holdout_df, _MODEL_KEY_COLUMNS)
        saved_metrics_df = warehouse.replace(
            _evaluation_path(target, "metrics"), metrics_df
        )
        logger.info("on held-out organizations: %s", saved_metrics_df.first())
        return saved_metrics_df

    report_builders = {
        "ranking_metrics": write_ranking_metrics,
        "classification_report": lambda: evaluation.classification_report(
            holdout_df, _MODEL_KEY_COLUMNS
        ),
        "lift_table": lambda: evaluation.lift_table(
            holdout_df, _MODEL_KEY_COLUMNS, ORG_MONTH
        ).orderBy("decile"),
        "feature_importance": lambda: feature_importance(
            stored_nodes(warehouse, target), model
        ),
    }

    def export_report(report_name: str) -> None:
        warehouse.export_csv(f"{name}/{report_name}", report_builders[report_name]())

    run_concurrently(warehouse.spark, export_report, list(report_builders))
    return saved_scores_df


def compute_holdout_metrics(
    warehouse: Warehouse, targets: Sequence[Target]
) -> DataFrame:
    """Return one row per saved model with the ``quality_summary`` of its holdout set."""

    def evaluate_target(target: Target) -> DataFrame:
        scored_df = AttritionModel.load(warehouse, target).score(
            stored_parts(warehouse, target).read("held_out")
        )
        summary = evaluation.quality_summary(
            materialize(scored_df.select(*ORG_MONTH, "label", "score"))
        )
        return summary.select(
            F.lit(target.kind).alias("model"),
            F.lit(target.horizon).alias("horizon"),
            "*",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(warehouse.spark, evaluate_target, targets),
    )


def train_models(
    warehouse: Warehouse,
    targets: Sequence[Target],
    exclusion_csv: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Fit, save and evaluate one model per target, and return every example's score.

    Boosting runs as a long sequence of short Spark stages, so the models are trained concurrently.
    """

    def train(target: Target) -> DataFrame:
        return evaluate_model(
            warehouse, target, fit_model(warehouse, target, exclusion_csv, boosting)
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(warehouse.spark, train, targets)
    )


def score_seasonality(warehouse: Warehouse, target: Target) -> DataFrame:
    """Score all training-eligible rows with a saved model and compare the monthly score histograms."""
    model = AttritionModel.load(warehouse, target)
    eligible_df = warehouse.read(MODEL_FEATURES, model.features).filter(
        is_training_eligible()
    )
    scores = materialize(model.score(eligible_df).select("cohort_month", "score"))
    return evaluation.monthly_score_histograms(scores)
