"""Versioned storage for the tables, models and exports that jobs produce."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import chain, islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.session import wide_table_mode
from holdfast.sources.delimited import write_delimited
from holdfast.sources.storage import (
    reserve_folder,
    list_entry_names,
    get_folder_size_bytes,
    path_exists,
    read_text,
    release,
    create_scratch_folder,
    write_text,
)
from holdfast.sources.tables import require_columns

_MONTH_COLUMNS = ("cohort_month", "month_end")

# Metadata files and the commit marker in a version folder.
_NOTE = "_NOTE.json"
_LAYOUT = "_LAYOUT.json"
_BUILDS_ON = "_BUILDS_ON.json"
_FINISHED = "_FINISHED"

# Folder alongside a table's versions, with one marker file per catalog namespace it was published to.
PUBLISHED_IN_MARKER = "_PUBLISHED_IN"

OBSOLETE = "obsolete"


class MissingArtifactError(FileNotFoundError):
    """Raised when a table or model from an upstream job is missing or uncommitted."""


@dataclass(frozen=True)
class Warehouse:
    """Store of named, versioned artifacts under ``root``, on any file system Spark can access.

    Nothing is overwritten. An artifact is replaced by writing a new version folder, such as
    ``<name>/v000002``, which becomes visible only once committed. A failed write therefore leaves
    the previous version in place, and concurrent readers are unaffected. Each artifact supports
    only one writer at a time.

    Attributes:
        by_month: Partition monthly tables by month, enabling partition pruning for single-month
            reads. Worthwhile once each month has enough data to fill its own files.
        keep_versions: Number of versions to retain when ``prune`` runs after each write. Must be
            at least 2, so that in-flight reads of the previous version can finish.
    """

    spark: SparkSession
    root: str
    by_month: bool = False
    keep_versions: int | None = None

    def __post_init__(self) -> None:
        if self.keep_versions is not None and self.keep_versions < 2:
            raise ValueError("keep at least the current version and the one before")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse in shared storage, deleted on application exit at the latest."""
        return cls(spark, create_scratch_folder(spark))

    def folder(self, name: str) -> str:
        """Return the folder holding an artifact's versions. Names cannot resolve to the root or escape it."""
        if not re.fullmatch(r"\w+(/\w+)*", name):
            raise ValueError(f"not a valid artifact name: {name!r}")
        return f"{self.root.rstrip('/')}/{name}"

    def artifacts(self, prefix: str = "") -> Iterator[str]:
        """Yield the name of every artifact that has versions, committed or not."""
        for entry in sorted(
            list_entry_names(
                self.spark,
                self.folder(prefix) if prefix else self.root,
                only_folders=True,
            )
        ):
            if re.fullmatch(r"\w+", entry):
                name = f"{prefix}/{entry}".lstrip("/")
                yield from [name] if self._begun(name) else self.artifacts(name)

    def _begun(self, name: str) -> list[int]:
        entries = list_entry_names(self.spark, self.folder(name))
        return sorted(
            (int(entry[1:]) for entry in entries if re.fullmatch(r"v\d{6,}", entry)),
            reverse=True,
        )

    def _is_finished(self, name: str, version: int) -> bool:
        return path_exists(self.spark, f"{self.path(name, version)}/{_FINISHED}")

    def _finished(self, name: str) -> Iterator[int]:
        """Iterate over the committed versions, newest first."""
        return (
            version for version in self._begun(name) if self._is_finished(name, version)
        )

    def _recorded(self, name: str, version: int | None, filename: str) -> Any:
        path = f"{self.path(name, version)}/{filename}"
        return (
            json.loads(read_text(self.spark, path))
            if path_exists(self.spark, path)
            else None
        )

    def version(self, name: str) -> int | None:
        """Return the current version number, which increases with every replacement."""
        return next(self._finished(name), None)

    def has(self, name: str) -> bool:
        return self.version(name) is not None

    def path(self, name: str, version: int | None = None) -> str:
        """Return a version's folder, defaulting to the current version."""
        if (resolved_version := version or self.version(name)) is None:
            raise MissingArtifactError(
                f"nothing finished is stored at {self.folder(name)}; build it first"
            )
        return f"{self.folder(name)}/v{resolved_version:06d}"

    def note(self, name: str, version: int | None = None) -> Any:
        """Return a version's writer-supplied metadata, defaulting to the current version."""
        return self._recorded(name, version, _NOTE)

    @contextmanager
    def new_version(
        self, name: str, metadata: Any = None, base_versions: Iterable[int] = ()
    ) -> Iterator[str]:
        """Yield a folder to write to, and commit it as the current version if the block succeeds.

        ``base_versions`` must list all earlier versions whose files the new version depends on.
        """
        path = reserve_folder(
            self.spark, self.path(name, max(self._begun(name), default=0) + 1)
        )
        yield path
        write_text(self.spark, f"{path}/{_NOTE}", json.dumps(metadata))
        write_text(
            self.spark, f"{path}/{_BUILDS_ON}", json.dumps(sorted(base_versions))
        )
        write_text(self.spark, f"{path}/{_FINISHED}", "")
        if self.keep_versions:
            self.prune(name, self.keep_versions)

    def layout(
        self, name: str, version: int | None = None
    ) -> tuple[StructType, list[str]]:
        """Return the schema and partition columns of a table written by ``replace``."""
        if version is not None and not self._is_finished(name, version):
            raise MissingArtifactError(
                f"{self.path(name, version)} is absent or unfinished"
            )
        if (layout := self._recorded(name, version, _LAYOUT)) is not None:
            return StructType.fromJson(layout["schema"]), layout["partitioned_by"]
        path = self.path(name, version)
        partition_columns = {
            entry.partition("=")[0]
            for entry in list_entry_names(self.spark, path)
            if "=" in entry
        }
        return self.spark.read.parquet(path).schema, sorted(partition_columns)

    def read(
        self,
        name: str,
        required_columns: Iterable[str] = (),
        version: int | None = None,
    ) -> DataFrame:
        """Read a table written by ``replace``, pinned to ``version`` (by default, the current one at call time)."""
        version = version or self.version(name)
        schema, _ = self.layout(name, version)
        df = self.spark.read.schema(schema).parquet(self.path(name, version))
        require_columns(df, required_columns, name)
        return df if df.columns == schema.names else df.select(*schema.names)

    def replace(
        self,
        name: str,
        df: DataFrame,
        metadata: Any = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Replace an entire table and return a DataFrame that reads the new version."""
        partition_columns = [
            column
            for column in _MONTH_COLUMNS
            if self.by_month and column in df.columns
        ]
        with self.new_version(name, metadata) as path, wide_table_mode(df.sparkSession):
            output_df = (
                df.hint("rebalance", *partition_columns) if partition_columns else df
            )
            output_df.write.parquet(
                path, partitionBy=partition_columns, compression=compression
            )
            layout = {
                "schema": df.schema.toNullable().jsonValue(),
                "partitioned_by": partition_columns,
            }
            write_text(self.spark, f"{path}/{_LAYOUT}", json.dumps(layout))
        return self.read(name, version=next(self._finished(name)))

    def _partition_versions(self, name: str) -> dict[str, int]:
        """Map each partition's folder name to the latest committed version that contains it."""
        latest_versions: dict[str, int] = {}
        for version in self._finished(name):
            for entry in list_entry_names(self.spark, self.path(name, version)):
                if entry.startswith("part="):
                    latest_versions.setdefault(entry, version)
        return latest_versions

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        partition_dates: Iterable[date] = (),
    ) -> None:
        """Replace the partitions for the dates in ``df[column]``, leaving the others unchanged.

        Partitions in ``partition_dates`` are replaced even if ``df`` has no rows for them. The new
        version contains only the replaced partitions, so earlier versions remain in use.
        """
        self._write_partitions(
            name, df, column, {f"part={day}" for day in partition_dates}
        )

    def _write_partitions(
        self, name: str, df: DataFrame, column: str, partitions: set[str]
    ) -> None:
        base_versions = {
            version
            for entry, version in self._partition_versions(name).items()
            if entry not in partitions
        }
        with self.new_version(name, None, base_versions) as path:
            df.withColumn("part", F.col(column)).hint(
                "rebalance", "part"
            ).write.parquet(path, partitionBy="part")
            for entry in partitions.difference(list_entry_names(self.spark, path)):
                write_text(self.spark, f"{path}/{entry}/_EMPTY", "")

    def read_partitions(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table written by ``replace_partitions``. The result is empty if no rows have been written yet."""
        folders = [
            f"{self.path(name, version)}/{entry}"
            for entry, version in self._partition_versions(name).items()
        ]
        return self.spark.read.schema(schema).parquet(*folders)

    def compact_partitions(
        self, name: str, column: str, min_live_ratio: float = 0.5
    ) -> list[int]:
        """Compact mostly superseded versions of a table written by ``replace_partitions``, and return their numbers.

        A single live partition prevents its whole version from being pruned. If live partitions make
        up less than ``min_live_ratio`` of a version's bytes, they are copied to a new version. The
        data is unchanged, and at the default ratio fewer bytes are copied than become reclaimable.
        """
        latest_versions = self._partition_versions(name)
        to_copy = {}
        compacted = {}
        for version in sorted(set(latest_versions.values())):
            path = self.path(name, version)
            folders = {
                entry: f"{path}/{entry}"
                for entry in list_entry_names(self.spark, path)
                if entry.startswith("part=")
            }
            sizes = {
                entry: get_folder_size_bytes(self.spark, folder)
                for entry, folder in folders.items()
            }
            live_partitions = {
                entry: folder
                for entry, folder in folders.items()
                if latest_versions[entry] == version
            }
            if sum(sizes[entry] for entry in live_partitions) < min_live_ratio * sum(
                sizes.values()
            ):
                to_copy |= live_partitions
                compacted[version] = folders.values()
        if compacted:
            # Include superseded partitions so schema inference works even if all copied partitions are empty.
            schema = self.spark.read.parquet(
                *chain(*compacted.values()), mergeSchema=True
            ).schema
            self._write_partitions(
                name,
                self.spark.read.schema(schema).parquet(*to_copy.values()),
                column,
                set(to_copy),
            )
        return list(compacted)

    def export_csv(self, name: str, df: DataFrame) -> None:
        """Replace the CSV export ``exports/<name>``."""
        with self.new_version(f"exports/{name}") as path:
            write_delimited(df, path)

    def namespaces(self, name: str) -> list[str]:
        """List every catalog namespace that a table has ever been published to."""
        return list_entry_names(
            self.spark, f"{self.folder(name)}/{PUBLISHED_IN_MARKER}"
        )

    def _knows_readers(self, name: str) -> bool:
        """Return whether readers are known to use the ``version`` that this warehouse considers current."""
        return not self.namespaces(name)

    def version_states(self, name: str, keep: int) -> dict[int, str]:
        """Return each version's retention state, given that the latest ``keep`` must remain readable.

        The states are ``current``; ``retained`` (older, but within ``keep``); ``needed`` (a dependency
        of either); ``pending`` (newer, and possibly still being written); ``unknown`` (only a catalog
        knows which version is in use); and ``obsolete`` (the rest, including superseded failed writes).
        """
        if keep < 1:
            raise ValueError("the current version is always kept")
        all_versions = self._begun(name)
        current = self.version(name) or 0
        if not self._knows_readers(name):
            return dict.fromkeys(all_versions, "unknown")
        states = {
            version: "pending" if version > current else OBSOLETE
            for version in all_versions
        }
        retained_versions = list(
            islice(
                (version for version in self._finished(name) if version <= current),
                keep,
            )
        )
        for version in retained_versions:
            bases = self._recorded(name, version, _BUILDS_ON)
            states |= {
                base: "needed"
                for base in (all_versions if bases is None else bases)
                if base < version
            }
        return states | {
            version: "current" if version == current else "retained"
            for version in retained_versions
        }

    def prune(self, name: str, keep: int) -> list[str]:
        """Delete obsolete versions written by this run, and return the folders of the remaining obsolete ones.

        Data from earlier runs is never deleted here; its owner can safely delete the returned folders.
        """
        states = self.version_states(name, keep)
        obsolete_folders = [
            self.path(name, version)
            for version, state in states.items()
            if state == OBSOLETE
        ]
        return [
            folder for folder in obsolete_folders if not release(self.spark, folder)
        ]
