"""A warehouse that publishes its main tables to the session catalog for analysts and downstream jobs."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame

from holdfast.sources.storage import write_text
from holdfast.sources.tables import require_columns
from holdfast.sources.warehouse import OBSOLETE, PUBLISHED_IN_MARKER, Warehouse

logger = logging.getLogger(__name__)


class RowCountDropError(ValueError):
    """A new version's low row count suggests an incomplete source. The version is written but not published."""


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join("`{}`".format(name.replace("`", "``")) for name in names)


@dataclass(frozen=True, kw_only=True)
class CatalogWarehouse(Warehouse):
    """Exposes each ``published`` table as the view ``<namespace>.<name>``.

    Each version is written first, then registered with all its partitions as an external table in
    ``<namespace>_versions``. Only then does a single ``ALTER VIEW`` point the view at it. The swap is
    atomic: despite failures or schema and partitioning changes, readers see either all the old rows
    or all the new ones. The view is also the source of truth for the current version.

    Attributes:
        min_share: Minimum row count required to publish a new version, as a fraction of the current row count.
    """

    namespace: str
    published: Collection[str]
    min_share: float = 0.0

    def __post_init__(self) -> None:
        super().__post_init__()
        if not re.fullmatch(r"\w+(\.\w+)*", self.namespace):
            raise ValueError(f"not a valid namespace: {self.namespace!r}")
        if invalid_names := [
            name for name in self.published if not re.fullmatch(r"\w+", name)
        ]:
            raise ValueError(f"not valid table names: {invalid_names}")

    @classmethod
    def over(
        cls,
        warehouse: Warehouse,
        namespace: str,
        published: Collection[str],
        min_share: float = 0.0,
    ) -> CatalogWarehouse:
        """Copy a warehouse's root and settings, reading and writing ``published`` tables through the catalog."""
        settings = (
            warehouse.spark,
            warehouse.root,
            warehouse.by_month,
            warehouse.keep_versions,
        )
        return cls(
            *settings, namespace=namespace, published=published, min_share=min_share
        )

    def _definition(self, table: str) -> dict[str, Any] | None:
        if not self.spark.catalog.tableExists(table):
            return None
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )

    def _view(self, name: str) -> dict[str, Any] | None:
        view = self._definition(f"{self.namespace}.{name}")
        if view is not None and view["type"] != "VIEW":
            raise ValueError(
                f"{self.namespace}.{name} is not a view, so it cannot be switched; rename it first"
            )
        return view

    def _version_behind(self, name: str, text: str) -> int | None:
        """Return the version of the table named at the end of ``text``, or None if it is not in this warehouse."""
        if not (match := re.search(rf"(?i)\b{name}_v(\d+)_[0-9a-f]+$", text)):
            return None
        metadata = self._definition(f"{self.namespace}_versions.{match[0]}") or {}
        return (
            int(match[1])
            if metadata.get("comment") == self.path(name, int(match[1]))
            else None
        )

    def version(self, name: str) -> int | None:
        if name not in self.published:
            return super().version(name)
        return (view := self._view(name)) and self._version_behind(
            name, view["view_text"]
        )

    def read(
        self, name: str, required: Iterable[str] = (), version: int | None = None
    ) -> DataFrame:
        if name not in self.published or version is not None:
            return super().read(name, required, version)
        df = self.spark.table(f"{self.namespace}.{name}")
        require_columns(df, required, name)
        return df

    def replace(
        self, name: str, df: DataFrame, note: Any = None, compression: str | None = None
    ) -> DataFrame:
        if name not in self.published:
            return super().replace(name, df, note, compression)
        check_row_count = self._view(name) is not None and self.min_share > 0
        written_df = super().replace(name, df, note, compression)
        version = next(self._finished(name))
        if check_row_count and (new_count := written_df.count()) < self.min_share * (
            old_count := self.read(name).count()
        ):
            raise RowCountDropError(
                f"version {version} of {name} has {new_count} rows and the published one {old_count}"
            )
        return self.publish(name, version)

    def publish(self, name: str, version: int) -> DataFrame:
        """Point a view at any committed version, to publish it, retry a failed swap or roll back."""
        spark, path, (schema, partition_columns) = (
            self.spark,
            self.path(name, version),
            self.layout(name, version),
        )
        if self.namespace not in self.namespaces(name):
            write_text(
                spark, f"{self.folder(name)}/{PUBLISHED_IN_MARKER}/{self.namespace}", ""
            )
        # Dropping a namespace deletes its directory, so the table data must be stored elsewhere.
        for namespace in (self.namespace, f"{self.namespace}_versions"):
            location = self.folder(f"namespaces/{namespace.replace('.', '_')}")
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :location",
                {"location": location},
            )

        table = f"{self.namespace}_versions.{name}_v{version:06d}_{uuid4().hex[:8]}"
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifiers(partition_columns)})"
            if partition_columns
            else ""
        )
        table_ddl = f"({schema.toDDL()}) USING parquet {partition_clause} LOCATION :path COMMENT :path"
        spark.sql(f"CREATE TABLE {table} {table_ddl}", {"path": path})
        if partition_columns:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        # CREATE OR REPLACE VIEW is not atomic: it drops the view before recreating it.
        ddl_command = "CREATE" if self._view(name) is None else "ALTER"
        spark.sql(
            f"{ddl_command} VIEW {self.namespace}.{name} AS SELECT {_quote_identifiers(schema.names)} FROM {table}"
        )
        if self.keep_versions:
            self.prune(name, self.keep_versions)
        return self.read(name)

    @property
    def _releases(self) -> str:
        """Name of the versioned artifact that stores this namespace's releases."""
        return f"releases/{self.namespace.replace('.', '_')}"

    def releases(self, limit: int | None = None) -> dict[int, dict[str, int]]:
        """Map each release number to the table versions published together in it, newest first."""
        return {
            release_id: self.note(self._releases, release_id)
            for release_id in islice(self._finished(self._releases), limit)
        }

    def _record_release(self) -> dict[str, int]:
        """Record the currently published versions as a release, unless they match the latest release."""
        versions = {
            name: version for name in self.published if (version := self.version(name))
        }
        if versions and versions not in self.releases(1).values():
            with self.new_version(self._releases, versions):
                logger.info("releasing %s in %s", versions, self.namespace)
        return versions

    def _turn_to(self, versions: Mapping[str, int]) -> None:
        for name, version in versions.items():
            if self.version(name) != version:
                self.publish(name, version)

    @contextmanager
    def new_release(self) -> Iterator[None]:
        """Publish related tables as one release, rolling each view back to its previous version on failure.

        Views are swapped one at a time, so later tables can be built from earlier ones. A view with no
        previous version is left in place. If the process crashes, use ``restore_release`` to roll back.
        """
        previous_versions = self._record_release()
        try:
            yield
        except BaseException:
            self._turn_to(previous_versions)
            raise
        self._record_release()

    def restore_release(self, release_id: int) -> None:
        """Restore a release's table versions as a new release. No view changes if any version is missing."""
        if (versions := self.releases().get(release_id)) is None:
            raise ValueError(f"{self.namespace} has no release {release_id}")
        if unknown_tables := versions.keys() - self.published:
            raise ValueError(
                f"release {release_id} has tables that this warehouse does not publish: {sorted(unknown_tables)}"
            )
        for name, version in versions.items():
            self.layout(name, version)
        with self.new_release():
            self._turn_to(versions)

    def version_states(self, name: str, keep: int) -> dict[int, str]:
        """Return version states, marking obsolete versions in the latest ``keep`` releases as ``released``."""
        states = super().version_states(name, keep)
        released_versions = {
            versions.get(name) for versions in self.releases(keep).values()
        }
        return states | {
            version: "released"
            for version in released_versions
            if states.get(version) == OBSOLETE
        }

    def _knows_readers(self, name: str) -> bool:
        if name not in self.published:
            return super()._knows_readers(name)
        return self.has(name) and self.namespaces(name) == [self.namespace]

    def prune(self, name: str, keep: int) -> list[str]:
        """Prune obsolete versions, first dropping their external tables (a metadata-only operation)."""
        if name in self.published and self.has(name):
            states = self.version_states(name, keep)
            for table in self.spark.sql(
                f"SHOW TABLES IN {self.namespace}_versions LIKE '{name}_v*'"
            ).collect():
                version = self._version_behind(name, table.tableName)
                if version is not None and states.get(version, OBSOLETE) == OBSOLETE:
                    self.spark.sql(
                        f"DROP TABLE {self.namespace}_versions.{table.tableName}"
                    )
        return super().prune(name, keep)
