"""Deterministic hash-based sampling and train/test splitting.

Hashing the key selects the same rows regardless of input ordering or partitioning, including
when a failed task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.ranking import with_row_rank
from holdfast.operators.skew import salted_join
from holdfast.sources.storage import materialize

SEED = 42
TRAIN, TEST = "train", "test"
MAX_NEGATIVES = 50_000


def draw(keys: Sequence[str], seed: int = SEED) -> Column:
    """Hash the key and seed to a deterministic value uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def sample_rows(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Keep each key with probability ``fraction``.

    The predicate references only the key, so Spark pushes it below an aggregation on that key.
    """
    return df.filter(draw(keys, seed) < fraction)


def sample_exact_size(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample ``size`` rows, or return all rows if there are fewer. Assumes unique keys."""
    # Take the smallest hash values. Prefiltering to about twice the sample size keeps the final
    # sort small; the probability that too few rows pass is below 1e-80 for any size.
    prefilter_fraction = (2 * size + 200) / max(df.count(), 1)
    return (
        sample_rows(df, keys, prefilter_fraction, seed)
        .orderBy(draw(keys, seed), *keys)
        .limit(size)
    )


def undersample_negatives(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str = "label",
    max_negatives: int = MAX_NEGATIVES,
    seed: int = SEED,
) -> DataFrame:
    """Return all positive rows and a random sample of at most ``max_negatives`` negative rows."""
    negatives = sample_exact_size(
        df.filter(F.col(label_col) == 0), keys, max_negatives, seed
    )
    return df.filter(F.col(label_col) == 1).unionByName(negatives)


def grouped_stratified_split(
    df: DataFrame,
    spread_by: str,
    group_col: str = "org_id",
    label_col: str = "label",
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Assign each group to the train or test set, adding ``ever_positive`` and ``side`` columns.

    A customer's monthly rows are correlated, so a row-level split would cause data leakage. The
    test set gets ``test_fraction`` of each ``ever_positive`` stratum, rounded to the nearest group.
    ``spread_by`` is the column used to salt the join and should vary within a group.
    """
    groups = materialize(
        df.groupBy(group_col).agg(
            F.bool_or(F.col(label_col).eqNullSafe(1)).alias("ever_positive"),
            F.count("*").alias("count"),
        )
    )
    hashed_groups = groups.withColumn("draw", draw([group_col], seed))
    is_test = F.col("row_rank") <= F.round(F.col("row_count") * test_fraction)
    split_assignments = with_row_rank(
        hashed_groups, ["ever_positive"], ["draw", group_col]
    ).select(
        group_col, "ever_positive", F.when(is_test, TEST).otherwise(TRAIN).alias("side")
    )
    return salted_join(df, split_assignments, [group_col], spread_by, key_counts=groups)
