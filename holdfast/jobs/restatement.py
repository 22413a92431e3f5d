"""Republish the status table and report changes to historical statuses.

Late corrections, reversed closures and the four-month confirmation window for silent attrition all
change previously published statuses, and therefore every churn metric derived from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.jobs.stages import STAGES
from holdfast.operators.changes import count_column_changes
from holdfast.operators.outcomes import status_changes
from holdfast.panels import Panels
from holdfast.periods import Calendar
from holdfast.sources.catalog import CatalogWarehouse
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse


def republish_status(
    sources: Sources, warehouse: Warehouse, calendar: Calendar, target_table: str
) -> DataFrame:
    """Atomically replace the catalog table ``target_table``, e.g. ``retention.org_status``.

    Returns the ``status_changes`` since the previously published version, which are also stored and
    exported as ``<table>_changes``. On the first run every old status is ``Absent``.
    """
    spark, (namespace, _, name) = warehouse.spark, target_table.rpartition(".")
    catalog = CatalogWarehouse.over(warehouse, namespace, [name])
    # A DataFrame stays pinned to the table version that was current when it was created.
    old_df = (
        spark.table(target_table) if spark.catalog.tableExists(target_table) else None
    )
    new_df = catalog.replace(
        name, Panels(sources, calendar).org_status(), calendar.dates()
    )
    changes = status_changes(new_df.limit(0) if old_df is None else old_df, new_df)
    changes = warehouse.replace(f"{name}_changes", changes, calendar.dates())
    warehouse.export_csv(
        f"{name}_changes", changes.orderBy("month_end", "old_status", "new_status")
    )
    return changes


def restate_status(
    warehouse: Warehouse,
    calendar: Calendar,
    source_namespace: str,
    archives: Mapping[str, Sequence[str]],
    target_table: str,
    point_in_time: bool = False,
) -> DataFrame:
    """Run ``republish_status`` with sources read from the catalog.

    Args:
        archives: Maps each source table to the fully qualified archive tables to union with it.
        point_in_time: Exclude activity and receivables that arrived after the run date.
    """
    sources = Sources.from_catalog(
        warehouse.spark, source_namespace
    ).with_named_archives(warehouse.spark, archives)
    effective_sources = (
        sources.as_known_on(calendar.run_date) if point_in_time else sources
    )
    return republish_status(effective_sources, warehouse, calendar, target_table)


def compare_stage(
    warehouse: Warehouse, table: str, old_version: int, new_version: int | None = None
) -> DataFrame:
    """Count column changes by month between two stage versions; store and export them as ``<table>_differences``."""
    stage = {stage.table: stage for stage in STAGES}[table]
    snapshots = [
        warehouse.read(table, version=version) for version in (old_version, new_version)
    ]
    metadata = {"old": old_version, "new": new_version or warehouse.version(table)}
    changes = count_column_changes(*snapshots, [stage.key, stage.month], [stage.month])
    changes = warehouse.replace(f"{table}_differences", changes, metadata)
    warehouse.export_csv(f"{table}_differences", changes.orderBy(stage.month, "column"))
    return changes
