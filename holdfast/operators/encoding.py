"""Order-preserving label encoding for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.ranking import with_row_rank
from holdfast.operators.statistics import unpivot_features, with_feature_names
from holdfast.sources.storage import materialize

UNSEEN_CODE = -1


def build_label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a zero-based ``code`` to each distinct ``label`` per ``feature``, sorted with nulls first."""
    labels = materialize(unpivot_features(df, [], columns, "string").distinct())
    ranked = with_feature_names(with_row_rank(labels, ["feature"], ["value"]), columns)
    return materialize(
        ranked.selectExpr("feature", "value AS label", "int(row_rank - 1) AS code")
    )


def encode_column(
    df: DataFrame, codes: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Label-encode ``column`` into ``output_column``, using -1 for unseen labels.

    Spark broadcasts the materialized codes if they are small, and otherwise splits skewed partitions.
    """
    lookup = codes.filter(F.col("feature") == column).selectExpr(
        "label AS _label", "code AS _code"
    )
    joined = df.join(lookup, F.col(column).eqNullSafe(F.col("_label")), "left")
    return joined.withColumn(
        output_column, F.coalesce("_code", F.lit(UNSEEN_CODE))
    ).drop("_label", "_code")
