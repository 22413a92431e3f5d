"""Tests for table version diffs, checked against a per-key reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from holdfast import cli
from holdfast.operators.changes import count_column_changes
from tests.support import collect_by_key, month, table

SCHEMA = "id int, state string, old int, new array<int>"
COUNT_COLUMNS = (
    "compared",
    "added",
    "removed",
    "repeated",
    "changed",
    "raised",
    "lowered",
)


def reference_change_counts(old_rows, new_rows):
    rows_by_key = defaultdict(lambda: ([], []))
    expected = defaultdict(Counter)
    for side, rows in enumerate((old_rows, new_rows)):
        for row in rows:
            rows_by_key[row[:2]][side].append(row[2:])
    for (_, group), (before, after) in rows_by_key.items():
        match_status = {(1, 1): "compared", (0, 1): "added", (1, 0): "removed"}.get(
            (len(before), len(after)), "repeated"
        )
        for index, column in enumerate(("old", "new")):
            expected[group, column][match_status] += 1
            if match_status == "compared" and (old_value := before[0][index]) != (
                new_value := after[0][index]
            ):
                direction = (
                    []
                    if None in (old_value, new_value)
                    else ["raised" if old_value < new_value else "lowered"]
                )
                expected[group, column].update(["changed", *direction])
    return {
        group: tuple(counts[name] for name in COUNT_COLUMNS)
        for group, counts in expected.items()
    }


def test_matches_reference_with_nulls_arrays_name_collisions_and_skewed_key():
    rng = random.Random(0)
    choices = ([None, *range(150)], [None, "a"], [None, 1, 2], [None, [], [1], [1, 2]])
    old_rows, new_rows = (
        [tuple(map(rng.choice, choices)) for _ in range(250)]
        + [(7, "a", 1, [])] * 5_000
        for _ in "ab"
    )
    wider_df = table(SCHEMA, new_rows).selectExpr("*", "1 AS unmatched")
    actual = count_column_changes(
        table(SCHEMA, old_rows), wider_df, ["id", "state"], ["state"]
    ).collect()
    assert {row[:2]: row[2:] for row in actual} == reference_change_counts(
        old_rows, new_rows
    )


def test_handles_empty_tables_and_requires_shared_non_key_column():
    empty_df = table(SCHEMA, [])
    assert count_column_changes(empty_df, empty_df, ["id"]).collect() == []
    assert collect_by_key(
        count_column_changes(empty_df, table("id int, old int", [(1, 2)]), ["id"]),
        "column",
        "added",
    ) == {"old": 1}
    with pytest.raises(ValueError, match="no column in common"):
        count_column_changes(empty_df, empty_df.select("id"), ["id"])


def test_cli_compares_two_stored_stage_versions(warehouse):
    schema = "org_id string, cohort_month date, volume int, fees int"
    warehouse.replace(
        "master", table(schema, [("a", month(0), 5, 1), ("b", month(0), 5, 1)])
    )
    warehouse.replace(
        "master", table(schema, [("a", month(0), 9, 1), ("c", month(0), 5, 1)])
    )
    cli.main(["compare", "master", "1", "--target", warehouse.root])
    actual = collect_by_key(
        warehouse.read("master_differences"), "column", *COUNT_COLUMNS
    )
    assert actual == {"volume": (1, 1, 1, 0, 1, 1, 0), "fees": (1, 1, 1, 0, 0, 0, 0)}
    assert warehouse.note("master_differences") == {"old": 1, "new": 2}
