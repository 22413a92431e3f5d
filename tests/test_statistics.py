"""Tests for feature statistics and the accuracy of approximate aggregations."""

import logging
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.jobs.profiling import build_feature_profile
from holdfast.operators import profiling, statistics
from holdfast.operators.geography import estimate_distinct_purchases
from holdfast.operators.targets import Target
from holdfast.plans.calls.queries import approx_sentiment_quartiles
from holdfast.plans.geography.queries import approx_distinct_transactions
from holdfast.plans.profiling.queries import approx_feature_medians
from holdfast.sources.delimited import read_delimited
from tests.support import collect_by_key, connect_duckdb, table, collect_sorted_tuples

SOON = Target("GENERAL", 3)
LATE = Target("GENERAL", 12)


@pytest.fixture(scope="module")
def master(spark):
    """Build ten months of data for 300 organizations (10% positive); three months form the holdout set."""
    return spark.range(3000).selectExpr(
        "string(id div 10) AS org_id",
        "add_months(DATE'2024-01-01', int(id % 10)) AS cohort_month",
        "int(id < 300) AS target_3m",
        "0 AS target_12m",
        "false AS immature_3m",
        "true AS immature_12m",
        "id AS telling",
        "1 AS constant",
        "id % 10 AS drifting",
        "if(id >= 1500, 1.5, NULL) AS patchy",
        "double(NULL) AS absent",
        "if(id < 300, 'leaving', 'staying') AS wording",
    )


def _assert_is_quantile(estimate, sample, probability, tolerance):
    assert estimate in sample
    assert (sample < estimate).sum() <= (probability + tolerance) * len(sample) + 1
    assert (sample > estimate).sum() <= (1 - probability + tolerance) * len(sample) + 1


def test_feature_profile_distinguishes_signal_noise_and_drift(
    spark, master, warehouse, caplog
):
    features = profiling.get_candidate_features(master)
    assert features == [
        "telling",
        "constant",
        "drifting",
        "patchy",
        "absent",
        "wording",
    ]
    with caplog.at_level(logging.WARNING):
        profile_df = build_feature_profile(
            warehouse, [SOON, LATE], features, table=master
        )
    assert "target_12m has no mature training rows" in caplog.text

    profile = collect_by_key(profile_df, "feature")
    assert set(profile) == {"telling", "constant", "drifting", "patchy", "wording"}
    entropy = -0.1 * math.log(0.1) - 0.9 * math.log(0.9)
    for perfect_predictor in (profile["telling"], profile["wording"]):
        assert (
            perfect_predictor.max_lift,
            perfect_predictor.mutual_info,
        ) == pytest.approx((10, entropy))
        assert perfect_predictor.iv > 10 and perfect_predictor.psi < 0.01
    assert profile["constant"].iv < 0.15
    assert profile["constant"].mutual_info == pytest.approx(0)
    assert profile["drifting"].psi > 5
    assert profile["patchy"].missing_share == 0.5
    assert read_delimited(spark, warehouse.path("exports/feature_profile")).count() == 5


def test_undersampling_changes_class_balance_but_not_missing_share(master):
    profile_df = profiling.profile_features(
        master, [SOON], ["telling", "patchy"], max_negatives=210
    )
    profile = collect_by_key(profile_df, "feature")
    assert profile["telling"].max_lift == pytest.approx(2)
    assert profile["telling"].mutual_info == pytest.approx(math.log(2))
    assert profile["patchy"].missing_share == 0.5


def test_profile_uses_all_negatives_and_treats_null_as_a_category(spark):
    df = spark.range(240_000).selectExpr(
        "string(id div 4) AS org_id",
        "add_months(DATE'2024-01-01', int(id % 4)) AS cohort_month",
        "int(id < 24000) AS target_3m",
        "false AS immature_3m",
        "id AS telling",
        "if(id < 24000, NULL, true) AS flag",
    )
    entropy = pytest.approx(-0.1 * math.log(0.1) - 0.9 * math.log(0.9))
    profile = collect_by_key(
        profiling.profile_features(df, [SOON], ["telling", "flag"]), "feature"
    )
    assert (profile["telling"].max_lift, profile["telling"].mutual_info) == (
        pytest.approx(10),
        entropy,
    )
    assert (profile["flag"].kind, profile["flag"].mutual_info) == ("category", entropy)


def test_psi_is_null_when_train_or_test_has_no_values():
    df = table(
        "late boolean, same int, moved int, ended int, absent int",
        [
            (False, 1, 1, 1, None),
            (False, 2, 1, 1, None),
            (True, 1, 5, None, None),
            (True, 2, 5, None, None),
        ],
    )
    drift = statistics.compute_population_stability(df, df.columns[1:], F.col("late"))
    assert collect_by_key(drift, "feature", "train_values", "test_values", "psi") == {
        "same": (2, 2, 0),
        "moved": (2, 2, pytest.approx(2 * 0.999 * math.log(1000))),
        "ended": (2, 0, None),
        "absent": (0, 0, None),
    }


def test_mutual_information_treats_null_as_a_distinct_category():
    df = table(
        "label int, kind string, flat string", [(0, None, "x"), (1, "null", "x")]
    )
    mutual_info = statistics.compute_categorical_mutual_information(
        df, ["kind", "flat"]
    )
    assert collect_sorted_tuples(mutual_info) == [
        ("flat", 1, 0),
        ("kind", 2, pytest.approx(math.log(2))),
    ]


def test_approx_medians_are_within_rank_tolerance(spark, data_root):
    activity = connect_duckdb(f"{data_root}/sf0.01").table("account_activity").df()
    estimates = approx_feature_medians(spark, f"{data_root}/sf0.01").collect()
    assert len(estimates) == 9
    for row in estimates:
        sample = activity[row.feature].dropna().to_numpy(float)
        assert (row.value_count, row.null_count) == (
            len(sample),
            len(activity) - len(sample),
        )
        _assert_is_quantile(row.approx_median, sample, 0.5, 0.001)


def test_approx_sentiment_quartiles_are_within_rank_tolerance(spark, data_root):
    exact = connect_duckdb(f"{data_root}/sf0.1").sql(
        """SELECT feed, date_trunc('month', started_at)::DATE, list(number)
        FROM (SELECT DISTINCT *, try_cast(score AS DOUBLE) AS number FROM voice_calls)
        WHERE started_at IS NOT NULL AND number IS NOT NULL GROUP BY ALL"""
    )
    samples = {
        (feed, month): np.array(scores) for feed, month, scores in exact.fetchall()
    }
    estimates = approx_sentiment_quartiles(spark, f"{data_root}/sf0.1").collect()
    assert len(estimates) == len(samples)
    for row in estimates:
        sample = samples[row.feed, row.call_month]
        assert row.scored_calls == len(sample)
        for estimate, probability in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            _assert_is_quantile(estimate, sample, probability, 0.01)


def test_approx_distinct_counts_are_within_tolerance(spark, data_root):
    exact = connect_duckdb(f"{data_root}/sf0.1").sql(
        """SELECT account_id, count(*), count(DISTINCT transaction_id), count(DISTINCT card_id),
            count(DISTINCT site_id)
        FROM purchase_lines WHERE volume <> 0 GROUP BY ALL ORDER BY 1"""
    )
    estimates = collect_sorted_tuples(
        approx_distinct_transactions(spark, f"{data_root}/sf0.1")
    )
    for estimate, counts in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:2] == counts[:2]
        assert estimate[2:] == pytest.approx(counts[2:], rel=0.1)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    purchase_lines = spark.range(30_000).selectExpr(
        "'a' AS account_id",
        "id AS transaction_id",
        "bigint(NULL) AS card_id",
        "1L AS site_id",
        "1 AS volume",
    )
    baseline = estimate_distinct_purchases(purchase_lines.coalesce(1)).first()
    with_duplicates = estimate_distinct_purchases(
        purchase_lines.union(purchase_lines).repartition(7)
    ).first()
    assert baseline[2:] == with_duplicates[2:] == (pytest.approx(30_000, rel=0.1), 0, 1)
