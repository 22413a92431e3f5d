"""A key index that uses min/max file skipping to look up a batch's keys without a full scan.

Each folder's keys are sorted and split into files of bounded size, with each file's key range
recorded in a manifest. A lookup opens only the files whose range contains a lookup key: at most one
per key and folder, and none for keys outside the stored ranges, which is typical of new IDs.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.sources.storage import read_text, write_text

KEYS_PER_FILE = 2**18

_RANGES = "_RANGES.json"


def write_keys(
    keys_df: DataFrame, folder: str, keys_per_file: int = KEYS_PER_FILE
) -> None:
    """Write an index of integer and string key columns. Keys containing a null never match and are dropped."""
    spark = keys_df.sparkSession
    key = F.struct(*keys_df.columns)
    sorted_df = (
        keys_df.dropna()
        .repartitionByRange(*keys_df.columns)
        .sortWithinPartitions(*keys_df.columns)
    )
    sorted_df.write.option("maxRecordsPerFile", keys_per_file).parquet(folder)
    keys_by_file = (
        spark.read.schema(keys_df.schema).parquet(folder).groupBy("_metadata.file_name")
    )
    write_text(
        spark,
        f"{folder}/{_RANGES}",
        json.dumps(keys_by_file.agg(F.min(key), F.max(key)).collect()),
    )


def _find_key_slot(df: DataFrame, bounds: Sequence[tuple]) -> Column:
    """Binary search ascending ``bounds`` for each key's slot: 2i + 1 at bound i, or 2i in the gap below it."""
    key_type = df.schema.toNullable()
    bounds_col = F.from_json(
        F.lit(json.dumps([dict(zip(df.columns, bound)) for bound in bounds])),
        ArrayType(key_type),
    )
    key = F.struct(*df.columns).cast(key_type)

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_col, index + step - 1) < key, index + step
        ).otherwise(index)

    steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        advance,
        lambda i: 2 * i + F.get(bounds_col, i).eqNullSafe(key).cast("int"),
    )


def stored_near(keys_df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Read all keys from the index files whose range contains at least one key in ``keys_df``."""
    spark, candidate_files = keys_df.sparkSession, []
    file_ranges = {
        f"{folder}/{file}": (tuple(min_key), tuple(max_key))
        for folder in folders
        for file, min_key, max_key in json.loads(
            read_text(spark, f"{folder}/{_RANGES}")
        )
    }
    if bounds := sorted(
        {bound for key_range in file_ranges.values() for bound in key_range}
    ):
        slot_by_bound = {bound: 2 * index + 1 for index, bound in enumerate(bounds)}
        key_slots = sorted(
            keys_df.agg(F.collect_set(_find_key_slot(keys_df, bounds))).first()[0]
        )
        candidate_files = [
            file
            for file, (min_key, max_key) in file_ranges.items()
            if bisect_left(key_slots, slot_by_bound[min_key])
            < bisect_right(key_slots, slot_by_bound[max_key])
        ]
    return spark.read.schema(keys_df.schema).parquet(*candidate_files)
