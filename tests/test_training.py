"""Test the labels and holdout accuracy of the full-size models on the largest sample dataset."""

import pytest

from holdfast.jobs import training
from holdfast.operators.targets import GENERAL_TARGETS, get_hard_and_silent_targets
from holdfast.panels import Panels
from holdfast.periods import DEFAULT_CALENDAR
from holdfast.plans.models.queries import train_and_store_models
from tests.support import collect_sorted_tuples

MIN_ROC_AUC = {
    **dict.fromkeys(get_hard_and_silent_targets(8), 0.7),
    **dict.fromkeys(GENERAL_TARGETS, 0.65),
}


@pytest.fixture(scope="module")
def trained(spark, data_root):
    return train_and_store_models(
        Panels.open(spark, f"{data_root}/sf0.1", DEFAULT_CALENDAR), list(MIN_ROC_AUC)
    )


def test_all_models_meet_min_holdout_roc_auc(trained):
    metrics = training.compute_holdout_metrics(trained, list(MIN_ROC_AUC))
    auc_by_target = {
        (kind, horizon): auc
        for kind, horizon, auc in collect_sorted_tuples(
            metrics, "model", "horizon", "roc_auc"
        )
    }
    for target, min_auc in MIN_ROC_AUC.items():
        assert auc_by_target[target.kind, target.horizon] >= min_auc, target
