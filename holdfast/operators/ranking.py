"""Exact ranks, running totals and quantiles over groups of any size.

A window over a whole group runs in a single task. Instead, rows are range-partitioned at sampled
cut points; a window runs within each range, and a small per-range summary supplies the offset
from the preceding ranges. The sample only affects load balancing: any choice of cut points
gives the same result.

Throughout, ``group_cols`` must not contain nulls, sorting is ascending with nulls first, and the
input is scanned several times, so it should be materialized or cheap to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.columns import is_true, coalesce_zero
from holdfast.sources.storage import materialize

# Each range should fit in one task, and every core should get several ranges.
ROWS_PER_RANGE = 1_000_000
RANGES_PER_CORE = 4

# ``aggregate_decile_runs`` sorts one range per decile, so it uses smaller ranges, down to a minimum size.
RANGES_PER_DECILE = 16
MIN_ROWS_PER_RANGE = 200

# Together these cap the sample size, and with it the list of cut points sent to every task.
MAX_RANGES = 131_072
SAMPLES_PER_RANGE = 8

_RANGE_COLUMN = "_range"


def _with_range_id(
    df: DataFrame, sort_cols: Sequence[str], count: int, min_ranges: int = 0
) -> DataFrame:
    """Split ``count`` rows into roughly equal ranges, adding an ID that is non-decreasing in sort order."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        max(min_ranges, RANGES_PER_CORE * num_cores, count // ROWS_PER_RANGE),
        MAX_RANGES,
    )
    fraction = min(num_ranges * SAMPLES_PER_RANGE / max(count, 1), 1.0)

    sort_key = F.struct(*sort_cols)
    sample = df.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list(sort_key)).alias("keys")
    )
    cut_point_expr = (
        f"number -> get(keys, int(bigint(size(keys)) * number div {num_ranges}))"
    )
    cuts_df = materialize(
        sample.selectExpr(
            f"transform(sequence(0, {num_ranges - 1}), {cut_point_expr}) AS cuts"
        )
    )
    cuts = cuts_df.scalar()
    key_type = cuts_df.schema["cuts"].dataType.elementType

    # Unroll the binary search so that whole-stage codegen compiles it with the scan.
    ranged = df.withColumns({"_key": sort_key.cast(key_type), _RANGE_COLUMN: F.lit(0)})
    range_id = F.col(_RANGE_COLUMN)
    for power in reversed(range((num_ranges - 1).bit_length())):
        is_at_or_above_cut = F.get(cuts, range_id + 2**power) <= F.col("_key")
        ranged = ranged.withColumn(
            _RANGE_COLUMN, range_id + F.when(is_at_or_above_cut, 2**power).otherwise(0)
        )
    return ranged.drop("_key")


@dataclass(frozen=True)
class SortedGroups:
    """Range-partitioned rows for running aggregates within ``by``. Negate a column to sort it descending."""

    ranged: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> SortedGroups:
        return cls(
            _with_range_id(df, [*group_cols, *sort_cols], df.count()),
            tuple(group_cols),
            tuple(sort_cols),
        )

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE_COLUMN)

    @property
    def piece(self) -> list[str]:
        """The window partition key: the range ID and the grouping columns."""
        return [_RANGE_COLUMN, *self.by]

    def _rows_up_to(self, offset: int) -> WindowSpec:
        window = Window.partitionBy(*self.piece).orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, offset)

    def _earlier_ranges(self) -> WindowSpec:
        window = Window.partitionBy(*self.by).orderBy(_RANGE_COLUMN)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def distinct(self) -> SortedGroups:
        """Deduplicate rows and count occurrences in ``copies``. Duplicates always share a range."""
        deduplicated = self.ranged.groupBy(*self.ranged.columns).agg(
            F.count("*").alias("copies")
        )
        return replace(self, ranged=deduplicated)

    def summary(self, weights: Mapping[str, Column], *extra_aggs: Column) -> DataFrame:
        """Sum each weight per group and range.

        ``<name>_within`` covers the range, ``<name>_before`` the preceding ranges and
        ``<name>_total`` the whole group.
        """
        preceding_window = self._earlier_ranges()
        group_window = Window.partitionBy(*self.by)
        range_sums = [
            F.sum(weight).alias(f"{name}_within") for name, weight in weights.items()
        ]
        window_sums = {}
        for name in weights:
            window_sums[f"{name}_before"] = coalesce_zero(
                F.sum(f"{name}_within").over(preceding_window)
            )
            window_sums[f"{name}_total"] = F.sum(f"{name}_within").over(group_window)
        return (
            self.ranged.groupBy(*self.piece)
            .agg(*range_sums, *extra_aggs)
            .withColumns(window_sums)
        )

    def with_sums(
        self, weights: Mapping[str, Column], summary: DataFrame | None = None
    ) -> DataFrame:
        """Add each weight's inclusive running total ``<name>_so_far`` and group total ``<name>_total``.

        Weights must not be null. Pass their ``summary`` if it is already computed.
        """
        running_window = self._rows_up_to(0)
        local_sums = {
            f"{name}_so_far": F.sum(weight).over(running_window)
            for name, weight in weights.items()
        }
        range_summary = self.summary(weights) if summary is None else summary
        return (
            self.ranged.withColumns(local_sums)
            .join(range_summary, self.piece)
            .select(
                *self.rows.columns,
                *[
                    F.expr(f"{name}_before + {name}_so_far AS {name}_so_far")
                    for name in weights
                ],
                *[f"{name}_total" for name in weights],
            )
        )

    def with_earlier_max(self, name: str, value: Column) -> SortedGroups:
        """Add the maximum ``value`` over the group's preceding rows; null on its first row."""
        preceding_max_df = (
            self.ranged.groupBy(*self.piece)
            .agg(F.max(value).alias("_before"))
            .withColumn("_before", F.max("_before").over(self._earlier_ranges()))
        )
        local_max_df = self.ranged.withColumn(
            name, F.max(value).over(self._rows_up_to(-1))
        )
        running_max_df = local_max_df.join(preceding_max_df, self.piece).withColumn(
            name, F.greatest(name, "_before")
        )
        return replace(self, ranged=running_max_df.drop("_before"))


def with_row_rank(
    df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_rank`` and the group's ``row_count``. ``sort_cols`` must leave no ties."""
    ranked = SortedGroups.of(df, group_cols, sort_cols).with_sums({"row": F.lit(1)})
    return ranked.withColumnsRenamed(
        {"row_so_far": "row_rank", "row_total": "row_count"}
    )


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the frequency and cumulative frequency of each distinct non-null value per group.

    ``ties`` counts the rows equal to the value, ``ties_so_far`` those at or below it and
    ``ties_total`` all non-null rows. Pre-aggregating reduces a frequent value to a single row.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    counts = materialize(
        non_null_df.groupBy(*group_cols, value_col).agg(F.count("*").alias("ties"))
    )
    return SortedGroups.of(counts, group_cols, [value_col]).with_sums(
        {"ties": F.col("ties")}
    )


def decile(rank: str = "row_rank", count: str = "row_count") -> Column:
    """Return a rank's equal-frequency bin, 0 to 9. Bin edges are interpolated from 1 to ``count``."""
    return F.expr(f"int(if({rank} > 1, (10 * ({rank} - 1) - 1) div ({count} - 1), 0))")


def aggregate_decile_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    populations: Mapping[str, Column],
    extra_keys: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Aggregate a few large groups into runs of rows that each fall within one exact decile.

    Decile totals do not need a full sort. The first scan counts rows per range to find the ranges
    containing a decile boundary. The second keeps row-level detail only for those ranges and
    aggregates the rest map-side, so only a small fraction of the rows is shuffled.

    Args:
        group_cols: Low-cardinality columns, such as feature or model; their ranges are broadcast.
        sort_cols: The column to rank, followed by any tie breakers.
        populations: Named filter conditions. The rows matching each one are ranked independently.
        extra_keys: Additional grouping columns, constant within a run.
        aggregates: Aggregate expressions to compute per run.
        sizes: The group count and row count, if known; passing them saves a scan.

    Returns:
        One row per run with its ``size`` and minimum ranked value. For each population it has
        ``<name>_so_far``, ``<name>_total``, ``<name>_decile`` and ``<name>_tenths`` (the cumulative
        share in tenths, rounded down); the last two are null outside the population.
        No run has values on both sides of a decile cut point.
    """
    value_col = sort_cols[0]
    flagged = df.withColumns(
        {name: is_true(condition) for name, condition in populations.items()}
    )
    group_count, count = (
        sizes
        or df.groupBy(*group_cols)
        .count()
        .agg(F.count("*"), coalesce_zero(F.sum("count")))
        .first()
    )
    min_ranges = min(
        10 * RANGES_PER_DECILE * group_count * len(populations),
        count // MIN_ROWS_PER_RANGE,
    )
    groups = SortedGroups(
        _with_range_id(flagged, [*group_cols, *sort_cols], count, min_ranges),
        tuple(group_cols),
        tuple(sort_cols),
    )
    member_flags = {name: F.col(name).cast("int") for name in populations}
    summary = materialize(
        groups.summary(member_flags, F.min(value_col).alias("_least"))
    )

    def build_tenths_sql(rank: str, name: str) -> str:
        return f"10 * ({rank}) div greatest({name}_total, 1)"

    has_boundary_sql = " OR ".join(
        f"{build_tenths_sql(f'{name}_before', name)} < {build_tenths_sql(f'{name}_before + {name}_within', name)}"
        for name in populations
    )
    range_lookup = summary.selectExpr(
        *groups.piece, "_least", f"{has_boundary_sql} AS _holds_edge"
    )
    boundary_sort_keys = {
        f"_place_{name}": F.when(F.col("_holds_edge"), F.col(name))
        for name in sort_cols
    }
    runs = (
        groups.ranged.join(F.broadcast(range_lookup), groups.piece)
        .withColumns(
            {
                **boundary_sort_keys,
                "_is_above_least": F.col(value_col) > F.col("_least"),
            }
        )
        .groupBy(
            *groups.piece,
            *boundary_sort_keys,
            "_is_above_least",
            *populations,
            *extra_keys,
        )
        .agg(F.count("*").alias("size"), F.min(value_col).alias(value_col), *aggregates)
    )
    sizes = {name: flag * F.col("size") for name, flag in member_flags.items()}
    ranked = SortedGroups(runs, groups.by, tuple(boundary_sort_keys)).with_sums(
        sizes, summary
    )
    decile_exprs = {}
    for name in populations:
        decile_exprs[f"{name}_decile"] = F.when(
            F.col(name), decile(f"{name}_so_far", f"{name}_total")
        )
        decile_exprs[f"{name}_tenths"] = F.when(
            F.col(name), F.expr(build_tenths_sql(f"{name}_so_far", name))
        )
    return ranked.withColumns(decile_exprs).drop(*boundary_sort_keys, "_is_above_least")


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``median`` of each of a few groups: the mean of the middle one or two non-null values."""
    runs = aggregate_decile_runs(
        df.filter(F.isnotnull(value_col)), group_cols, [value_col], {"all": F.lit(True)}
    )
    lower, upper = (
        f"double(min({value_col}) FILTER (WHERE 2 * all_so_far {op} all_total))"
        for op in (">=", ">")
    )
    return runs.groupBy(*group_cols).agg(F.expr(f"({lower} + {upper}) / 2 AS median"))


def with_global_row_number(
    df: DataFrame, sort_cols: Sequence[Column], name: str, **aggregates: Column
) -> DataFrame:
    """Add a 1-based row number in ascending ``sort_cols`` order, along with global aggregates.

    All rows are collected into a single task, so use this only for small, bounded inputs, such as
    a model's features or a top ten.
    """
    entry = F.struct(
        F.struct(*sort_cols).alias("key"), F.struct(*df.columns).alias("row")
    )
    collected = df.agg(
        F.sort_array(F.collect_list(entry)).alias("_entries"),
        *[expr.alias(agg_name) for agg_name, expr in aggregates.items()],
    )
    exploded = collected.select(F.posexplode("_entries"), *aggregates)
    return exploded.selectExpr("col.row.*", f"pos + 1 AS {name}", *aggregates)
