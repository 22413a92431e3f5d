"""Tests for multi-column quantiles against an in-memory sort."""

import hashlib
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.operators import quantiles
from holdfast.sources.storage import materialize
from tests.support import table, collect_sorted_tuples

COLUMNS = ["spread", "frequent", "extreme", "single", "absent"]
SCHEMA = (
    ", ".join(f"{name} double" for name in COLUMNS)
    + ", tie binary, side int, label int"
)


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    return [
        {
            "spread": rng.gauss(0, 5),
            "frequent": rng.choice([0.0, -0.0, 0.0, None, 7.0, rng.random()]),
            "extreme": rng.choice(
                [math.nan, math.inf, -math.inf, -1e300, 5e-324, None]
            ),
            "single": 4.0 if i == 0 else None,
            "absent": None,
            "tie": hashlib.md5(str(i).encode()).digest(),
            "side": [0, 0, 1, None][i % 4],
            "label": int(rng.random() < 0.2),
        }
        for i in range(25_000)
    ]


@pytest.fixture(scope="module")
def rows(records):
    return materialize(table(SCHEMA, records).repartition(2))


def test_column_medians_interpolate_and_skip_nulls(records, rows):
    populated_cols = ["spread", "frequent", "single"]
    expected = {
        name: statistics.median(r[name] for r in records if r[name] is not None)
        for name in populated_cols
    }
    assert (
        quantiles.compute_column_medians(rows, [*populated_cols, "absent"]) == expected
    )
    assert quantiles.compute_column_medians(rows.limit(0), populated_cols) == {}


def _sort_key(value):
    return (1, 0.0) if math.isnan(value) else (0, value)


def test_decile_counts_match_in_memory_sort(records, rows):
    row_counts, event_counts = Counter(), Counter()
    for feature_index, name in enumerate(COLUMNS[:-1]):
        ranked = sorted(
            (_sort_key(r[name]), r["tie"])
            for r in records
            if r["side"] == 0 and r[name] is not None
        )
        count = len(ranked)
        bin_edges = [
            ranked[math.ceil(decile * count / 10) - 1][0] for decile in range(1, 10)
        ]
        deciles = {
            tiebreaker: (10 * rank - 1) // (count - 1) if rank else 0
            for rank, (_, tiebreaker) in enumerate(ranked)
        }
        for r in records:
            if r["side"] is not None:
                value = bin_edges[4] if r[name] is None else _sort_key(r[name])
                key = (
                    feature_index,
                    r["side"],
                    r[name] is None,
                    sum(edge < value for edge in bin_edges),
                    deciles.get(r["tie"]),
                )
                row_counts[key] += 1
                event_counts[key] += r["label"]
    counts_df = quantiles.compute_decile_counts(
        rows, COLUMNS, [(F.col("side"), ["label"])], 2, "tie"
    )
    actual = collect_sorted_tuples(
        counts_df, "feature", "side", "is_missing", "bin", "decile", "size", "events"
    )
    assert Counter(actual) == Counter(
        (*key, row_count, event_counts[key]) for key, row_count in row_counts.items()
    )


def test_decile_counts_are_empty_without_ranked_rows(rows):
    for subset_df in (rows.limit(0), rows.filter("side = 1")):
        assert quantiles.compute_decile_counts(
            subset_df, COLUMNS, [(F.col("side"), ["label"])], 2, "tie"
        ).isEmpty()
