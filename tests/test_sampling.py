import math
from collections import Counter

import pytest

from holdfast.operators import sampling
from holdfast.plans.models.queries import grouped_stratified_split
from holdfast.plans.profiling import queries
from tests.support import connect_duckdb, table, collect_sorted_tuples

ACCOUNT_MONTHS_SQL = """
    SELECT account_id, date_trunc('month', activity_month)::DATE AS cohort_month, current_org_id,
        coalesce(sum(volume), 0) AS volume,
        ((date_diff('month', cohort_month, accounts.closed_date) BETWEEN 0 AND 7) IS TRUE)::INT AS label
    FROM account_activity LEFT JOIN accounts USING (account_id)
    GROUP BY account_id, cohort_month, current_org_id, accounts.closed_date
"""


@pytest.fixture
def population(data_root):
    return connect_duckdb(f"{data_root}/sf0.01").sql(ACCOUNT_MONTHS_SQL)


def _is_within_tolerance(count, expected):
    return abs(count - expected) <= 5 * math.sqrt(expected) + 3


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(20_000)
    sample = collect_sorted_tuples(sampling.sample_rows(df, ["id"], 0.05))
    assert _is_within_tolerance(len(sample), 1000)
    assert (
        collect_sorted_tuples(sampling.sample_rows(df.repartition(7), ["id"], 0.05))
        == sample
    )
    assert (
        collect_sorted_tuples(sampling.sample_rows(df, ["id"], 0.05, seed=1)) != sample
    )


def test_sampled_account_months_are_a_subset_of_the_panel(spark, data_root, population):
    population_rows = set(
        population.select("account_id, cohort_month, volume").fetchall()
    )
    sample = collect_sorted_tuples(
        queries.sample_account_months(spark, f"{data_root}/sf0.01")
    )
    assert len(set(sample)) == len(sample)
    assert set(sample) <= population_rows
    assert _is_within_tolerance(len(sample), len(population_rows) / 100)


def test_undersampling_keeps_all_positives_and_samples_negatives_uniformly(spark):
    df = spark.range(20_000).selectExpr("id", "int(id % 100 = 0) AS label")
    sample = collect_sorted_tuples(
        sampling.undersample_negatives(df, ["id"], max_negatives=2000)
    )
    assert Counter(label for _, label in sample) == {1: 200, 0: 2000}
    quartile_counts = Counter(row_id // 5000 for row_id, label in sample if label == 0)
    assert all(
        _is_within_tolerance(quartile_counts[quartile], 500) for quartile in range(4)
    )
    repartitioned_df = df.repartition(3)
    assert (
        collect_sorted_tuples(
            sampling.undersample_negatives(repartitioned_df, ["id"], max_negatives=2000)
        )
        == sample
    )


def test_undersampling_keeps_all_negatives_when_below_limit(
    spark, data_root, population
):
    population_rows = sorted(
        population.select("account_id, cohort_month, label").fetchall()
    )
    assert (
        collect_sorted_tuples(
            queries.undersample_negatives(spark, f"{data_root}/sf0.01")
        )
        == population_rows
    )


def test_split_is_grouped_by_org_and_stratified(spark, data_root, population):
    rows = grouped_stratified_split(spark, f"{data_root}/sf0.01").collect()
    rows_with_org = population.filter("current_org_id IS NOT NULL")
    expected = rows_with_org.select(
        "account_id, cohort_month, current_org_id, label"
    ).fetchall()
    assert sorted(row[:4] for row in rows) == sorted(expected)

    org_splits = {(row.org_id, row.ever_positive, row.side) for row in rows}
    assert len(org_splits) == len({row.org_id for row in rows})
    assert {org_id for org_id, positive, _ in org_splits if positive} == {
        r.org_id for r in rows if r.label
    }
    for stratum in (True, False):
        split_counts = Counter(
            split for _, positive, split in org_splits if positive == stratum
        )
        assert abs(split_counts["test"] - 0.2 * split_counts.total()) <= 0.5


def test_single_positive_group_is_assigned_to_train_regardless_of_partitioning():
    df = table(
        "org_id string, n int, label int",
        [(f"o{n}", n, int(n == 0)) for n in range(11)],
    )
    split = collect_sorted_tuples(
        sampling.grouped_stratified_split(df, "n"), "org_id", "side"
    )
    assert split[0] == ("o0", "train")
    assert Counter(split_name for _, split_name in split) == {"train": 9, "test": 2}
    repartitioned_split = sampling.grouped_stratified_split(df.repartition(4), "n")
    assert collect_sorted_tuples(repartitioned_split, "org_id", "side") == split
