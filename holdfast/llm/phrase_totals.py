"""Aggregate high-cardinality phrase counts.

Most phrases occur only once per block, so map-side aggregation saves nothing, and the overhead of
one row per phrase far exceeds its payload. A block's phrases are therefore hashed into a few thousand
buckets and shuffled as one row per bucket. Each task sees only a subset of the buckets, so it can
aggregate thousands of blocks in a bounded buffer. If the buffer overflows, the task flushes partial
sums, which a final Spark aggregation merges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.blocks import mark_run_starts, join_string_ranges, iter_key_groups
from holdfast.sources.storage import shuffle_tasks

PACKED_SCHEMA = "bucket int, phrases binary, counts array<int>"

# Maximum number of phrase counts that a task buffers at once.
MAX_PENDING = 2**20

_MIN_BUCKETS = 2**12

# Approximate number of shards (groups of buckets) that each task aggregates.
_SHARDS_PER_TASK = 8


def bucket_count(spark: SparkSession) -> int:
    """Return a bucket count large enough for ``_SHARDS_PER_TASK`` shards per shuffle task."""
    return max(_MIN_BUCKETS, _SHARDS_PER_TASK * shuffle_tasks(spark))


def pack_phrase_counts(
    phrases: pa.Array, hashes: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack phrases and their counts into one row per hash bucket.

    Equal phrases must have equal hashes, and phrases must not contain line feeds.
    """
    buckets = ((hashes >> 32) * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = np.append(np.flatnonzero(mark_run_starts(buckets[order])), len(order))
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
            "phrases": join_string_ranges(phrases.take(order), np.diff(offsets), b"\n"),
            "counts": pa.ListArray.from_arrays(offsets, counts[order].astype(np.int32)),
        }
    )


def _added(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("phrase", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"phrase": sums["phrase"], "count": sums["count_sum"]})


def _aggregate_shard(
    batches: Iterable[pa.RecordBatch], min_count: int, max_pending: int
) -> Iterator[pa.Table]:
    """Sum phrase counts for one shard. Filtering by ``min_count`` is only safe if no partial sums were flushed."""
    pending, is_complete = [], True
    for batch in batches:
        phrases = pc.split_pattern(batch["phrases"], b"\n").flatten()
        counts = batch["counts"].flatten()
        for start in range(0, len(phrases), max_pending // 2):
            chunk = slice(start, start + max_pending // 2)
            if sum(map(len, pending)) + len(phrases[chunk]) > max_pending:
                pending = [_added(pending)]
                if len(pending[0]) > max_pending // 2:
                    is_complete = False
                    yield pending.pop()
            pending.append(
                pa.table(
                    {"phrase": phrases[chunk], "count": counts[chunk].cast(pa.int64())}
                )
            )
    sums = _added(pending)
    yield (
        sums.filter(pc.greater_equal(sums["count"], min_count)) if is_complete else sums
    )


def aggregate_frequent_phrases(
    packed_counts: DataFrame, min_count: int, max_pending: int = MAX_PENDING
) -> DataFrame:
    """Sum ``pack_phrase_counts`` rows and return each ``phrase`` whose exact ``count`` is at least ``min_count``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in iter_key_groups(batches, "share"):
            for sums in _aggregate_shard(shard_batches, min_count, max_pending):
                yield from sums.to_batches()

    sharded = packed_counts.withColumn(
        "share",
        F.col("bucket")
        % (_SHARDS_PER_TASK * shuffle_tasks(packed_counts.sparkSession)),
    )
    partial_counts = (
        sharded.repartition("share")
        .sortWithinPartitions("share")
        .mapInArrow(aggregate_partition, "phrase binary, count long")
    )
    return (
        partial_counts.groupBy("phrase")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
