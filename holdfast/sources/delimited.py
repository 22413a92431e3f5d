"""CSV exports and the manually maintained text files that configure training and outreach."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from holdfast.functions.columns import ColumnOrName
from holdfast.sources.storage import path_exists
from holdfast.sources.tables import require_columns

logger = logging.getLogger(__name__)

# Use RFC 4180 quoting for spreadsheet compatibility, and preserve whitespace in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def to_json_with_nulls(column: ColumnOrName) -> Column:
    """Serialize a nested column to JSON, including null fields."""
    return F.to_json(column, {"ignoreNullFields": "false"})


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write a folder of delimited files with headers, serializing nested columns to JSON.

    If the DataFrame is sorted, reading the files in name order preserves the row order.
    """
    json_columns = {
        field.name: to_json_with_nulls(field.name)
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    }
    df.withColumns(json_columns).write.csv(path, sep=separator, **_CSV_OPTIONS)


def read_delimited(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read delimited files with headers. All columns are strings, to preserve leading zeros in IDs.

    An empty field is read as null and a quoted empty field as an empty string. Multiline values are
    supported, so each file is read by a single task: split large inputs into many files.
    """
    return spark.read.csv(
        path, sep=separator, multiLine=True, nullValue="\0", **_CSV_OPTIONS
    )


def read_program_tiers(spark: SparkSession, path: str) -> DataFrame:
    """Read the tab-separated tier list into the schema of the ``program_tiers`` source table.

    Lines are numbered in file order unless the list has a ``line_no`` column. That column is
    required if the list spans multiple files.
    """
    tiers_df = read_delimited(spark, path, "\t")
    require_columns(tiers_df, ["program_id", "tier"], path)
    has_line_no = "line_no" in map(str.lower, tiers_df.columns)
    if not has_line_no and len(tiers_df.inputFiles()) > 1:
        raise ValueError(
            f"{path} has several files, so its lines need a line_no column to be ordered"
        )
    line_no = (
        F.col("line_no").cast("long")
        if has_line_no
        else F.monotonically_increasing_id()
    )
    return tiers_df.select(line_no.alias("line_no"), "program_id", "tier")


def read_excluded_orgs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``org_id`` from an optional CSV exclusion list. Return no rows if the file or column is missing."""
    if path_exists(spark, path):
        excluded_df = read_delimited(spark, path)
        if "org_id" in map(str.lower, excluded_df.columns):
            return excluded_df.select("org_id")
        logger.warning("%s has no org_id column; no organization is excluded", path)
    else:
        logger.warning("%s does not exist; no organization is excluded", path)
    return spark.range(0).select(F.col("id").cast("string").alias("org_id"))
