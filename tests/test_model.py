"""Tests for model preprocessing, training, persistence and explanations on synthetic data with a known signal."""

import math
import random
from dataclasses import replace

import pytest

from holdfast.ml import catalog
from holdfast.operators.targets import Target
from holdfast.sources.storage import materialize
from tests.support import month, table, collect_sorted_tuples, values

TARGET = Target("HARD", 8)
FEATURES = [
    "decline_rate",
    "fee_ratio",
    "calls",
    "is_trucking",
    "account_count",
    "never_filled",
]


@pytest.fixture(scope="module")
def examples():
    """Generate examples where churn is likely when the decline rate is high and the fee ratio is high or very low."""
    rng, rows = random.Random(8), []
    for i in range(1500):
        decline_rate = rng.random()
        fee_ratio = rng.random()
        label = int(
            rng.random()
            < (0.95 if decline_rate > 0.5 and not 0.2 < fee_ratio < 0.6 else 0.02)
        )
        noise_features = (rng.choice([None, 0, 1, 5]), rng.random() < 0.5, 1, None)
        split = "test" if i % 5 == 0 else "train"
        rows.append(
            (f"o{i}", month(0), split, label, decline_rate, fee_ratio, *noise_features)
        )
    schema = (
        "org_id string, cohort_month date, side string, label int, decline_rate double,"
        " fee_ratio double, calls bigint, is_trucking boolean, account_count int, never_filled int"
    )
    return materialize(table(schema, rows))


def test_every_model_feature_has_unique_reason_label():
    feature_counts = {
        kind: len(features) for kind, features in catalog.FEATURES.items()
    }
    assert feature_counts == {"HARD": 21, "SILENT": 24, "GENERAL": 9}
    all_features = set().union(*catalog.FEATURES.values())
    assert (
        len({catalog.FEATURE_REASONS[feature].label for feature in all_features})
        == len(all_features)
        == 25
    )
