"""Read the raw source tables and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from holdfast.sources.schemas import SCHEMAS

# Column holding the date each row became available, for the tables that record it.
_AS_OF_COLUMNS = {"account_activity": "loaded_on", "receivables_daily": "business_date"}


class MissingColumnError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, columns: Iterable[str]) -> None:
        super().__init__(f"{table} lacks required columns: {', '.join(columns)}")


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Fail fast if ``df`` is missing any of ``columns``."""
    actual_columns = {name.lower() for name in df.columns}
    if missing := [name for name in columns if name.lower() not in actual_columns]:
        raise MissingColumnError(table, missing)


def _find_missing_fields(
    actual: DataType, expected: DataType, prefix: str = ""
) -> Iterator[str]:
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_missing_fields(
            actual.elementType, expected.elementType, prefix
        )
    elif isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            path = prefix + field.name
            if field.name in actual_types:
                yield from _find_missing_fields(
                    actual_types[field.name], field.dataType, f"{path}."
                )
            else:
                yield path


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform a DataFrame to the declared schema of a source table.

    Extra columns are dropped. A missing column or nested field is an error: reading Parquet with an
    explicit schema would fill it with nulls, and features derived from it would silently be zero.
    """
    expected_schema = StructType.fromDDL(SCHEMAS[table])
    if missing := list(_find_missing_fields(df.schema, expected_schema)):
        raise MissingColumnError(table, missing)
    return df if df.schema == expected_schema else df.to(expected_schema)


class Sources:
    """Raw source tables by name, each loaded and validated on first access."""

    def __init__(self, load: Callable[[str], DataFrame]) -> None:
        self._load = load
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Load tables from ``<folder>/<name>.parquet``, which may be a file or a folder."""
        return cls(lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Load tables or views from a catalog database."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def with_archives(self, table: str, *archives: DataFrame) -> Sources:
        """Return a copy with ``archives`` unioned into ``table``, without deduplicating."""
        dfs = [
            self[table],
            *(conform_to_schema(archive_df, table) for archive_df in archives),
        ]
        return self.replacing(**{table: reduce(DataFrame.unionByName, dfs)})

    def with_named_archives(
        self, spark: SparkSession, archives: Mapping[str, Sequence[str]]
    ) -> Sources:
        """Apply ``with_archives`` to each source table, loading its archives by fully qualified catalog name."""
        sources = self
        for table, archive_names in archives.items():
            sources = sources.with_archives(table, *map(spark.table, archive_names))
        return sources

    def as_known_on(self, as_of_date: date) -> Sources:
        """Exclude activity and receivables that arrived after ``as_of_date``, to reproduce an earlier run."""

        def load(name: str) -> DataFrame:
            df = self[name]
            return (
                df.filter(df[_AS_OF_COLUMNS[name]] <= as_of_date)
                if name in _AS_OF_COLUMNS
                else df
            )

        return Sources(load)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = conform_to_schema(self._load(table), table)
        return self._opened[table]
