"""Tests for distributed ranks and quantiles against an in-memory sort."""

import math
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from holdfast.operators import ranking
from holdfast.sources.storage import materialize
from tests.support import collect_by_key, table, collect_sorted_tuples

SCHEMA = "grp string, value double, id int"


def _decile(rank, count):
    return (
        max(0, math.ceil(Fraction(10 * (rank - 1), count - 1)) - 1) if count > 1 else 0
    )


@pytest.fixture(scope="module")
def records():
    """Generate several tiny groups and one large, skewed group where a third of the rows share one value."""
    rng = random.Random(1)
    skewed_values = [
        rng.choice([0.0, 0.0, None, 7.0, rng.gauss(0, 5), rng.random()])
        for _ in range(30_000)
    ]
    groups = {
        "large": skewed_values,
        "one": [5.0],
        "pair": [2.0, 1.0],
        "ten": [*map(float, range(10))],
    }
    return [
        (name, value, row_id)
        for name, members in groups.items()
        for row_id, value in enumerate(members)
    ]


@pytest.fixture(scope="module")
def rows(records):
    return materialize(table(SCHEMA, records).repartition(5))


def _sort_group_members(records, group):
    members = [(value, row_id) for name, value, row_id in records if name == group]
    return sorted(
        members, key=lambda member: (member[0] is not None, member[0] or 0, member[1])
    )


def test_row_ranks_match_in_memory_sort(records, rows):
    ranked_df = ranking.with_row_rank(rows, ["grp"], ["value", "id"])
    expected = []
    for group in {name for name, _, _ in records}:
        members = _sort_group_members(records, group)
        expected += [
            (group, row_id, rank, _decile(rank, len(members)))
            for rank, (_, row_id) in enumerate(members, 1)
        ]
    assert collect_sorted_tuples(
        ranked_df, "grp", "id", "row_rank", ranking.decile()
    ) == sorted(expected)


def test_skewed_value_is_split_across_ranges(rows, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 500)
    groups = ranking.SortedGroups.of(rows, ["grp"], ["value", "id"])
    max_range_size = (
        groups.ranged.groupBy(*groups.piece).count().agg(F.max("count")).first()[0]
    )
    assert max_range_size < 3000


def test_max_of_preceding_rows_propagates_across_ranges(records, rows):
    groups = ranking.SortedGroups.of(rows, ["grp"], ["id"])
    actual_df = groups.with_earlier_max("best", F.col("value")).rows
    running_max, expected = {}, []
    for group, value, row_id in records:
        expected.append((group, row_id, running_max.get(group)))
        if value is not None:
            running_max[group] = max(running_max.get(group, value), value)
    assert collect_sorted_tuples(actual_df, "grp", "id", "best") == sorted(
        expected, key=lambda row: row[:2]
    )


def test_decile_runs_are_exact_per_population_and_reduce_row_count(records, rows):
    populations = {"present": F.isnotnull("value"), "odd": F.col("id") % 2 == 1}
    predicates = {
        "present": lambda value, row_id: value is not None,
        "odd": lambda value, row_id: row_id % 2 == 1,
    }
    id_sum = F.sum("id").alias("ids")
    runs = ranking.aggregate_decile_runs(
        rows, ["grp"], ["value", "id"], populations, (), [id_sum]
    ).collect()
    assert len(runs) < len(records) / 4
    for name, predicate in predicates.items():
        expected, actual = Counter(), Counter()
        for group in {group for group, _, _ in records}:
            members = [
                member
                for member in _sort_group_members(records, group)
                if predicate(*member)
            ]
            for rank, (_, row_id) in enumerate(members, 1):
                expected[group, _decile(rank, len(members))] += row_id + 1
        for run in runs:
            if run[name]:
                actual[run.grp, run[f"{name}_decile"]] += run.ids + run.size
        assert actual == expected


def test_medians_interpolate(records, rows):
    expected = {
        group: statistics.median(
            value for name, value, _ in records if name == group and value is not None
        )
        for group in ("large", "one", "pair", "ten")
    }
    assert (
        collect_by_key(
            ranking.compute_exact_medians(rows, ["grp"], "value"), "grp", "median"
        )
        == expected
    )


def test_value_ranks_count_ties():
    df = table(SCHEMA, [("g", value, 0) for value in (3.0, 1.0, 3.0, None, 9.0)])
    ranks_df = ranking.compute_value_ranks(df, ["grp"], "value")
    expected = [(1.0, 1, 1, 4), (3.0, 2, 3, 4), (9.0, 1, 4, 4)]
    assert (
        collect_sorted_tuples(ranks_df, "value", "ties", "ties_so_far", "ties_total")
        == expected
    )


def test_empty_input_returns_no_ranks_or_medians():
    assert ranking.with_row_rank(table(SCHEMA, []), ["grp"], ["id"]).isEmpty()
    assert ranking.compute_exact_medians(table(SCHEMA, []), ["grp"], "value").isEmpty()
