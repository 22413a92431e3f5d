"""Exact quantiles and quantile bin counts for many columns of a wide table.

Unpivoting a hundred columns to rank them costs far more than scanning them. Instead, tasks run
vectorized counts over Arrow columns, and only the counts and the few values near a requested
rank are shuffled. The data collected to the driver is bounded by the number of columns.

The input is scanned several times, so it should be materialized.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import is_true

# Pickle the task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Together these cap the sample size. The sample only affects load balancing, not the result.
MAX_RANGES = 4096
SAMPLES_PER_RANGE = 4

_TIE_BREAKER_BYTES = 16
_INT64_MAX = np.iinfo(np.int64).max

# A (column index, population index) pair.
ColumnPopulation = tuple[int, int]
# A row's sort key within a column: (value, tie breaker).
SortKey = tuple[float, bytes]


def _as_doubles(columns: Sequence[str]) -> list[Column]:
    return [F.expr(f"double(`{name}`) AS value_{i}") for i, name in enumerate(columns)]


def _as_tie_breaker(tie_col: str | None) -> Column:
    zero_digest = F.lit(bytes(_TIE_BREAKER_BYTES))
    return (F.coalesce(tie_col, zero_digest) if tie_col else zero_digest).alias("tie")


def _to_sortable_ints(column: pa.Array) -> np.ndarray:
    """Encode doubles as integers that preserve Spark's ordering: -0.0 equals 0.0 and NaN is greatest."""
    values = column.to_numpy(zero_copy_only=False) + 0.0
    bits = values.view(np.int64)
    return np.where(np.isnan(values), _INT64_MAX, bits ^ ((bits >> 63) & _INT64_MAX))


def _to_numpy_mask(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _extract_tie_breakers(batch: pa.RecordBatch) -> np.ndarray:
    digests = batch["tie"].cast(pa.binary(_TIE_BREAKER_BYTES))
    return np.frombuffer(
        digests.buffers()[1],
        f"S{_TIE_BREAKER_BYTES}",
        len(digests),
        digests.offset * _TIE_BREAKER_BYTES,
    )


def _cuts(sample: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cut points that split a column into ranges, and how often each occurs."""
    cut_points = np.sort(_to_sortable_ints(sample.combine_chunks().drop_null()))[
        ::SAMPLES_PER_RANGE
    ]
    return np.unique(np.append(cut_points, _INT64_MAX), return_counts=True)


def _assign_ranges(
    batch: pa.RecordBatch, cuts: Sequence, populations: int
) -> Iterator[tuple[ColumnPopulation, np.ndarray, np.ndarray]]:
    """Yield each row's range ID and a mask of the rows to rank, per column and population.

    A skewed value that spans several cut points is spread over their ranges, salted by the tie breaker.
    """
    salt = (
        _extract_tie_breakers(batch)
        .view(">u4")[:: _TIE_BREAKER_BYTES // 4]
        .astype(np.int64)
    )
    member_masks = [_to_numpy_mask(batch[f"member_{i}"]) for i in range(populations)]
    for col_idx, (cut_points, cut_counts) in enumerate(cuts):
        column = batch[f"value_{col_idx}"]
        codes = _to_sortable_ints(column)
        is_not_null = _to_numpy_mask(column.is_valid())
        cut_indices = np.searchsorted(cut_points, codes)
        salt_buckets = cut_counts[cut_indices] * (cut_points[cut_indices] == codes)
        range_ids = (np.cumsum(cut_counts) - cut_counts)[cut_indices] + (
            (salt * salt_buckets) >> 32
        )
        for population, is_member in enumerate(member_masks):
            yield (col_idx, population), range_ids, is_not_null & is_member


def _count_ranges(
    cuts: Sequence, populations: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for pair, range_ids, is_ranked in _assign_ranges(batch, cuts, populations):
            totals[pair] = totals.get(pair, 0) + np.bincount(
                range_ids[is_ranked], minlength=cuts[pair[0]][1].sum()
            )
    if totals:
        feature_ids, population_ids = zip(*totals)
        yield pa.record_batch(
            {
                "feature": feature_ids,
                "population": population_ids,
                "sizes": list(totals.values()),
            }
        )


def _sum_range_sizes(parts: pa.Table) -> pa.Table:
    total = sum(sizes.values.to_numpy() for sizes in parts["sizes"])
    return (
        parts.slice(0, 1)
        .drop_columns("sizes")
        .append_column("sizes", pa.array([total]))
    )


def _filter_rows_in_ranges(
    cuts: Sequence,
    populations: int,
    wanted: Mapping[ColumnPopulation, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        output_batches = []
        for pair, range_ids, is_ranked in _assign_ranges(batch, cuts, populations):
            if pair in wanted:
                range_mask = np.zeros(cuts[pair[0]][1].sum(), dtype=bool)
                range_mask[wanted[pair]] = True
                row_indices = np.flatnonzero(range_mask[range_ids] & is_ranked)
                partition_arrays = [
                    *(np.full(len(row_indices), idx) for idx in pair),
                    range_ids[row_indices],
                ]
                sort_key_arrays = [
                    batch[name].take(row_indices)
                    for name in (f"value_{pair[0]}", "tie")
                ]
                output_batches.append(
                    pa.record_batch(
                        [*partition_arrays, *sort_key_arrays],
                        ["feature", "population", "range", "value", "tie"],
                    )
                )
        yield from pa.Table.from_batches(output_batches).combine_chunks().to_batches()


def find_keys_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    populations: Sequence[Column],
    get_ranks: Callable[[int], Sequence[int]],
    tie_col: str | None = None,
) -> dict[ColumnPopulation, list[SortKey]]:
    """Return the sort keys at a few exact ranks, for each column and population with a non-null value.

    Each column is split into ranges at sampled cut points. The first scan counts rows per range to
    locate the requested ranks, and the second keeps only the rows in those ranges for sorting.

    Args:
        populations: Filter conditions. The rows matching each one are ranked independently.
        get_ranks: Returns the 1-based ranks to look up, given the number of values.
        tie_col: A column of 16-byte digests used to break ties.
    """
    member_flags = [
        is_true(condition).alias(f"member_{i}")
        for i, condition in enumerate(populations)
    ]
    projected = df.select(
        *_as_doubles(columns), _as_tie_breaker(tie_col), *member_flags
    )
    count = df.count()
    fraction = min(
        SAMPLES_PER_RANGE * min(math.isqrt(count), MAX_RANGES) / max(count, 1), 1.0
    )
    sample = df.sample(fraction, seed=0).select(*_as_doubles(columns)).toArrow()
    cuts = [_cuts(column) for column in sample.columns]

    counts_schema = "feature long, population long, sizes array<long>"
    partial_counts = projected.mapInArrow(
        partial(_count_ranges, cuts, len(populations)), counts_schema
    )
    totals = (
        partial_counts.groupBy("feature", "population")
        .applyInArrow(_sum_range_sizes, counts_schema)
        .toArrow()
    )
    selected_ranges, rank_locations = {}, []
    for feature, population, sizes in zip(*totals.columns):
        pair, offsets = (feature.as_py(), population.as_py()), np.append(
            0, np.cumsum(sizes.values.to_numpy())
        )
        if offsets[-1] > 0:
            global_ranks = np.array(get_ranks(int(offsets[-1])))
            selected_ranges[pair] = range_ids = (
                np.searchsorted(offsets, global_ranks) - 1
            )
            rank_locations += [
                (*pair, *location)
                for location in zip(
                    range_ids,
                    global_ranks - offsets[range_ids],
                    range(len(global_ranks)),
                )
            ]
    if not selected_ranges:
        return {}

    partition_cols = ["feature", "population", "range"]
    candidates = projected.mapInArrow(
        partial(_filter_rows_in_ranges, cuts, len(populations), selected_ranges),
        "feature long, population long, range long, value double, tie binary",
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("value", "tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only one row per requested rank is broadcast and collected.
    rank_lookup = df.sparkSession.createDataFrame(
        pa.table(list(np.array(rank_locations).T), [*partition_cols, "place", "number"])
    )
    matches = (
        candidates.groupBy(*candidates.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("so_far", F.sum("copies").over(running_window))
        .join(F.broadcast(rank_lookup), partition_cols)
        .filter("so_far - copies < place AND place <= so_far")
    )
    sort_keys = {pair: [] for pair in selected_ranges}
    for row in sorted(matches.collect(), key=lambda row: row.number):
        sort_keys[row.feature, row.population].append((row.value, bytes(row.tie)))
    return sort_keys


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's median, the mean of its middle one or two non-null values. Skip all-null columns."""
    middle_keys = find_keys_at_ranks(
        df, columns, [F.lit(True)], lambda count: [(count + 1) // 2, count // 2 + 1]
    )
    return {
        columns[col_idx]: (lower + upper) / 2
        for (col_idx, _), ((lower, _), (upper, _)) in middle_keys.items()
    }


def _decile_ranks(count: int) -> list[int]:
    """Return the ranks of the nine decile cut points, then the first ranks of ``ranking.decile`` bins 1 to 9."""
    cut_ranks = [-(-i * count // 10) for i in range(1, 10)]
    return cut_ranks + [i * (count - 1) // 10 + 2 for i in range(1, 10) if count > 1]


def _count_cells(
    edges: Mapping[ColumnPopulation, Sequence[SortKey]],
    labels: Sequence[Sequence[str]],
    sides: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shape, totals = (sides + 1, 2, 10, 10), {}
    edge_codes = {
        pair: _to_sortable_ints(pa.array([value for value, _ in keys]))
        for pair, keys in edges.items()
    }
    edge_tie_breakers = {
        pair: np.array([digest for _, digest in keys], f"S{_TIE_BREAKER_BYTES}")
        for pair, keys in edges.items()
    }
    for unsorted_batch in batches:
        # Sort by tie breaker, so one index separates the tied rows below an edge from the rest.
        batch = unsorted_batch.sort_by("tie")
        tie_breakers = _extract_tie_breakers(batch)
        split_offsets = [
            batch[f"side_{i}"].to_numpy() * math.prod(shape[1:])
            for i in range(len(labels))
        ]
        positive_indices = {
            name: np.flatnonzero(_to_numpy_mask(batch[f"label_{name}"]))
            for label_cols in labels
            for name in label_cols
        }
        for col_idx in {col_idx for col_idx, _ in edges}:
            column = batch[f"value_{col_idx}"]
            codes = _to_sortable_ints(column)
            null_indices = np.flatnonzero(_to_numpy_mask(column.is_null()))
            for population, label_cols in enumerate(labels):
                if (pair := (col_idx, population)) not in edges:
                    continue
                bin_edges = edge_codes[pair][:9]
                decile_starts = edge_codes[pair][9:]
                codes[null_indices] = bin_edges[4]
                cell_ids = np.zeros(len(codes), dtype=np.uint8)
                cell_ids[null_indices] = 10
                for bin_edge in bin_edges:
                    cell_ids += codes > bin_edge
                cell_ids *= 10
                for start, tie_idx in zip(
                    decile_starts,
                    np.searchsorted(tie_breakers, edge_tie_breakers[pair][9:]),
                ):
                    cell_ids[:tie_idx] += codes[:tie_idx] > start
                    cell_ids[tie_idx:] += codes[tie_idx:] >= start
                cell_ids = split_offsets[population] + cell_ids
                cell_id_arrays = [
                    cell_ids,
                    *(cell_ids[positive_indices[name]] for name in label_cols),
                ]
                counts = np.stack(
                    [
                        np.bincount(ids, minlength=math.prod(shape))
                        for ids in cell_id_arrays
                    ]
                )
                totals[pair] = totals.get(pair, 0) + counts

    output_batches = []
    for (col_idx, population), (sizes, *events_by_label) in totals.items():
        nonempty_cells = np.flatnonzero(sizes)
        cell_coords = dict(
            zip(
                ("side", "is_missing", "bin", "decile"),
                np.unravel_index(nonempty_cells, shape),
            )
        )
        for name, event_counts in zip(labels[population], events_by_label):
            key_columns = {
                "feature": [col_idx] * len(nonempty_cells),
                "target": [name] * len(nonempty_cells),
            }
            output_batches.append(
                pa.record_batch(
                    {
                        **key_columns,
                        **cell_coords,
                        "size": sizes[nonempty_cells],
                        "events": event_counts[nonempty_cells],
                    }
                )
            )
    if output_batches:
        yield from pa.Table.from_batches(output_batches).combine_chunks().to_batches()


def compute_decile_counts(
    df: DataFrame,
    columns: Sequence[str],
    populations: Sequence[tuple[Column, Sequence[str]]],
    sides: int,
    tie_col: str,
) -> DataFrame:
    """Count rows and events in each column's exact decile bins.

    Args:
        populations: Pairs of a split expression and the names of its binary labels. The split is in
            ``[0, sides)``, or null outside the population. Only non-null values in split 0 are ranked.
        tie_col: A column of 16-byte digests used to break ties.

    Returns:
        The ``size`` and ``events`` per ``feature`` (index in ``columns``), ``target`` (label name),
        ``side`` (split), ``is_missing``, ``bin`` and ``decile``. The bin is the number of decile cut points
        strictly below the value, or below the median for a null. The equal-frequency decile is null for
        unranked rows. Column and population pairs with no ranked rows are omitted.
    """
    edges = find_keys_at_ranks(
        df, columns, [split == 0 for split, _ in populations], _decile_ranks, tie_col
    )
    labels = [list(label_cols) for _, label_cols in populations]
    projected = df.select(
        *_as_doubles(columns),
        _as_tie_breaker(tie_col),
        *[
            F.coalesce(split, F.lit(sides)).cast("long").alias(f"side_{i}")
            for i, (split, _) in enumerate(populations)
        ],
        *[
            is_true(F.col(name) == 1).alias(f"label_{name}")
            for name in sorted(set().union(*labels))
        ],
    )
    partial_counts = projected.mapInArrow(
        partial(_count_cells, edges, labels, sides),
        "feature long, target string, side long, is_missing long, bin long, decile long, size long, events long",
    )
    conversions = {
        "feature": F.expr("int(feature)"),
        "is_missing": F.expr("is_missing = 1"),
        "decile": F.expr("if(side = 0 AND is_missing = 0, decile, NULL)"),
    }
    return (
        partial_counts.filter(F.col("side") < sides)
        .withColumns(conversions)
        .groupBy("feature", "target", "side", "is_missing", "bin", "decile")
        .agg(F.sum("size").alias("size"), F.sum("events").alias("events"))
    )
