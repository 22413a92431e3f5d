"""Joins that mitigate data skew by distributing hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.storage import materialize, repartition_for_fanout, shuffle_tasks

ROWS_PER_SALT = 500_000

# Salting a key with fewer rows than this costs more than it saves.
MIN_ROWS_PER_SALT = 100_000

# Caps the size of the broadcast hot key table. Any key beyond the cap holds under 0.01% of the
# rows and is joined without salting.
MAX_HOT_KEYS = 10_000


def _with_salt_count(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in on]
    salt_count = F.coalesce("_salts", F.lit(1)).alias("_salts")
    return df.join(F.broadcast(hot_keys), join_conditions, "left").select(
        *df.columns, salt_count
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    condition: Column | None = None,
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``df`` across several tasks.

    Adaptive query execution cannot split a skewed join if an input comes directly from an
    aggregation on the join key, or if the result is grouped by it. Here a hot key with n rows gets
    ``ceil(n / rows_per_salt)`` salts and only its lookup rows are replicated, so other keys add
    no extra rows. Null keys are salted too.

    Args:
        spread_by: The column of ``df`` hashed into the salt. It should vary within a join key.
        condition: An additional join condition. Non-key column names must differ between the sides.
        key_counts: One row per key, with the ``on`` columns and an estimated row ``count``. Pass it
            when that is cheaper than evaluating ``df`` a second time.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    counts = df.groupBy(*on).count() if key_counts is None else key_counts
    hot_keys = (
        counts.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            *[F.col(key).alias(f"_hot_{key}") for key in on],
            F.ceil(F.col("count") / rows_per_salt).alias("_salts"),
        )
    )
    # Include the input partition id in the salt so that exact duplicates are distributed as well.
    salt = F.pmod(F.xxhash64(spread_by, F.spark_partition_id()), F.col("_salts"))
    left = _with_salt_count(df, hot_keys, on).withColumn("_salt", salt).drop("_salts")
    value_cols = [name for name in lookup.columns if name not in on]
    right = _with_salt_count(lookup, hot_keys, on).select(
        *[F.col(key).alias(f"_lookup_{key}") for key in on],
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_lookup_salt"),
        *value_cols,
    )
    join_conditions = [F.col(key) == F.col(f"_lookup_{key}") for key in on]
    join_conditions.append(F.col("_salt") == F.col("_lookup_salt"))
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right, join_conditions, how).select(*df.columns, *value_cols)


@dataclass(frozen=True)
class JoinKeyDistribution:
    """Row counts per join key value, used to salt keys that exceed the target rows per task.

    Attributes:
        counts: One row per ``key``, with its ``count``.
        rows_per_salt: The target number of rows per task, or None if no key exceeds it.
    """

    counts: DataFrame
    rows_per_salt: int | None

    @classmethod
    def of(cls, totals: DataFrame, key: str, count: str) -> JoinKeyDistribution:
        """Build the distribution from two columns of a materialized aggregate, avoiding an extra source scan."""
        counts = totals.select(F.col(key).alias("key"), F.col(count).alias("count"))
        total_rows, max_key_rows = counts.agg(
            F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
        ).first()
        rows_per_task = max(
            total_rows // shuffle_tasks(totals.sparkSession), MIN_ROWS_PER_SALT
        )
        return cls(counts, rows_per_task if max_key_rows > rows_per_task else None)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: str,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Apply ``salted_join`` on the counted key, or an equivalent plain join if there are no hot keys."""
        if self.rows_per_salt is None:
            return df.join(lookup, on, how).select(
                *df.columns, *lookup.drop(on).columns
            )
        counts = self.counts.withColumnRenamed("key", on)
        return salted_join(
            df,
            lookup,
            [on],
            spread_by,
            how,
            key_counts=counts,
            rows_per_salt=self.rows_per_salt,
        )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    pairs_per_cell: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-many inner join of distinct rows, partitioning each key by its output size.

    Each key's cross product is split into a grid of nearly square cells of about ``pairs_per_cell`` pairs.
    Each input row is replicated along one grid row or column, which handles skew on either side.
    Both inputs are read twice, and their non-key column names must differ.
    """
    on = list(on)
    counts = [
        df.groupBy(*on).agg(F.count("*").alias(name))
        for df, name in ((left, "height"), (right, "width"))
    ]
    n_cells = F.ceil(F.col("height").cast("double") * F.col("width") / pairs_per_cell)
    n_rows = F.least(
        F.ceil(F.sqrt(n_cells * (F.col("height") / F.col("width")))), n_cells
    )
    hot_keys = (
        counts[0]
        .join(counts[1], on)
        .filter(n_cells > 1)
        .orderBy(n_cells.desc(), *on)
        .limit(MAX_HOT_KEYS)
    )
    grids = F.broadcast(
        materialize(
            hot_keys.select(
                *on, n_rows.alias("_row"), F.ceil(n_cells / n_rows).alias("_column")
            )
        )
    )

    def assign_cells(df: DataFrame, hash_axis: str, fanout_axis: str) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*df.columns), F.coalesce(hash_axis, F.lit(1)))
        indices = F.sequence(F.lit(0), F.coalesce(fanout_axis, F.lit(1)) - 1)
        replicated = (
            df.join(grids, on, "left")
            .withColumn(hash_axis, bucket)
            .withColumn(fanout_axis, F.explode(indices))
        )
        return repartition_for_fanout(replicated, *on, "_row", "_column")

    joined = assign_cells(left, "_row", "_column").join(
        assign_cells(right, "_column", "_row"), [*on, "_row", "_column"]
    )
    return joined.drop("_row", "_column")
