"""Count corpus units, such as words or byte n-grams, and sum their values per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.blocks import lengths_to_offsets, sum_ranges, split_batches_by_bytes
from holdfast.llm.corpus import stored, text_bytes

# Maps texts to a flat array of 64-bit unit keys and the unit count of each text.
UnitExtractor = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]

# Maximum number of entries to broadcast per table.
MAX_COMMON_UNITS = 2**19

_MAX_PENDING_UNITS = 2**21
_TOTALS_TYPE = (
    "struct<units: bigint, known: bigint, total: double, rare: array<bigint>>"
)


class UnitTable(NamedTuple):
    """A unit extractor and a lookup table with the ``key``, ``count`` and ``value`` of every observed unit."""

    units: UnitExtractor
    entries: DataFrame


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"key": sums["key"], "count": sums["count_sum"]})


def count_units(
    documents: DataFrame,
    is_training: Column,
    extractor: UnitExtractor,
    source: Column | None = None,
) -> DataFrame:
    """Return every unit ``key`` in the corpus with its ``count`` in documents where ``is_training`` is true.

    Units are extracted from the binary column ``source``, which defaults to the document text.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_batches_by_bytes(batches):
            keys, lengths = extractor(batch["text"].to_pylist())
            pending.append(
                pa.table(
                    {
                        "key": keys,
                        "count": np.repeat(batch["weight"].to_numpy(), lengths),
                    }
                )
            )
            if sum(map(len, pending)) > _MAX_PENDING_UNITS:
                pending = [_merge_counts(pending)]
                if len(pending[0]) > _MAX_PENDING_UNITS // 2:
                    yield from pending.pop().to_batches()
        if pending:
            yield from _merge_counts(pending).to_batches()

    content = text_bytes() if source is None else source
    texts = documents.select(
        is_training.eqNullSafe(True).cast("long").alias("weight"), content.alias("text")
    )
    return stored(
        texts.mapInArrow(count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def get_most_frequent_entries(entries: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent entries, selecting whole log-scale ``count`` buckets."""
    count_bucket = F.floor(4 * F.log2(F.col("count") + 1))
    selected_buckets, cumulative_size = [], 0
    for bucket, size in sorted(
        entries.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + size) <= limit:
            selected_buckets.append(bucket)
    return entries.where(count_bucket.isin(selected_buckets))


def _collect_frequent_entries(entries: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Collect the keys, known flags and values of ``get_most_frequent_entries`` to the driver."""
    frequent_entries = (
        get_most_frequent_entries(entries, limit)
        .select("key", F.col("count") > 0, "value")
        .toArrow()
    )
    return tuple(column.to_numpy() for column in frequent_entries.columns)


def _make_unit_aggregator(
    extractor: UnitExtractor, keys: np.ndarray, is_known: np.ndarray, values: np.ndarray
) -> Callable[..., pa.Array]:
    """Build a function that sums the given entries per text and returns unmatched unit keys as ``rare``."""
    # Missing keys get index -1, which selects the appended defaults.
    get_indices, is_known, values = (
        pd.Index(keys).get_indexer,
        np.append(is_known, False),
        np.append(values, 0.0),
    )

    def aggregate(texts: Sequence[bytes]) -> pa.Array:
        unit_keys, lengths = extractor(texts)
        indices = get_indices(unit_keys)
        offsets = lengths_to_offsets(lengths)
        missing = np.flatnonzero(indices < 0)
        rare_keys = pa.ListArray.from_arrays(
            np.searchsorted(missing, offsets), unit_keys[missing]
        )
        fields = [
            lengths,
            sum_ranges(is_known[indices], offsets),
            sum_ranges(values[indices], offsets),
            rare_keys,
        ]
        return pa.StructArray.from_arrays(fields, ["units", "known", "total", "rare"])

    return aggregate


def sum_over_units(
    documents: DataFrame,
    tables: Mapping[str, UnitTable],
    max_common: int = MAX_COMMON_UNITS,
) -> DataFrame:
    """Return each row's ``doc_id`` and, per table, ``<name>_units``, ``_known`` (count > 0) and ``_total``.

    Up to ``max_common`` of each table's most frequent units are broadcast and summed map-side to
    avoid join skew. The remaining units are joined, so the sums cover every unit.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_lookup = sc.broadcast(
        {
            name: _collect_frequent_entries(table.entries, max_common)
            for name, table in tables.items()
        }
    )
    extractors = {name: table.units for name, table in tables.items()}

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aggregators = {
            name: _make_unit_aggregator(extractor, *broadcast_lookup.value[name])
            for name, extractor in extractors.items()
        }
        for batch in split_batches_by_bytes(batches):
            texts = batch["text"].to_pylist()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **{
                        name: aggregate(texts)
                        for name, aggregate in aggregators.items()
                    },
                }
            )

    schema = ", ".join(["doc_id long", *(f"{name} {_TOTALS_TYPE}" for name in tables)])
    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    partial_sums = stored(
        texts.mapInArrow(compute_partial_sums, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    broadcast_lookup.destroy()

    result = partial_sums
    for name, table in tables.items():
        rare_units = partial_sums.select(
            "row", F.explode(f"{name}.rare").alias("key")
        ).join(table.entries, "key")
        rare_sums = rare_units.groupBy("row").agg(
            F.count_if(F.col("count") > 0).alias("known"), F.sum("value").alias("total")
        )
        sums = {
            f"{name}_{field}": F.col(name)[field] + F.zeroifnull(field)
            for field in ("known", "total")
        }
        result = result.join(rare_sums, "row", "left").withColumns(
            {f"{name}_units": F.col(name)["units"], **sums}
        )
        result = result.drop(name, "known", "total")
    return result.drop("row")
