"""Publish the stage tables and the outreach list to the catalog for analysts to query."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.jobs import scoring, stages
from holdfast.jobs.geography import ACCOUNT_GEO
from holdfast.operators.prioritization import MIN_OUTREACH_VOLUME
from holdfast.periods import DEFAULT_HORIZON, HORIZONS, Calendar
from holdfast.sources.catalog import CatalogWarehouse
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse

PUBLISHED_TABLES = (
    *(stage.table for stage in stages.STAGES),
    ACCOUNT_GEO,
    *map(scoring.outreach_name, HORIZONS),
)


def to_catalog_warehouse(
    warehouse: Warehouse, namespace: str, min_share: float = 0.0
) -> CatalogWarehouse:
    """Wrap the warehouse so that ``PUBLISHED_TABLES`` are read and written as catalog tables in ``namespace``."""
    return CatalogWarehouse.over(warehouse, namespace, PUBLISHED_TABLES, min_share)


def publish_catalog_tables(
    sources: Sources,
    warehouse: Warehouse,
    namespace: str,
    calendar: Calendar,
    horizon: int = DEFAULT_HORIZON,
    min_volume: float = MIN_OUTREACH_VOLUME,
    min_share: float = 0.0,
) -> DataFrame:
    """Rebuild the stages, score them with the stored models and publish the results as catalog tables.

    The tables form a single release: if a step fails or a table shrinks below ``min_share`` of its previous
    row count, all tables roll back to the previous run. Returns the outreach table, read from the catalog.
    """
    catalog = to_catalog_warehouse(warehouse, namespace, min_share)
    scoring.require_models(catalog, horizon)
    with catalog.new_release():
        stages.rebuild_stages(sources, catalog, calendar)
        scoring.score_latest_snapshot(sources, catalog, calendar, horizon, min_volume)
    return catalog.read(scoring.outreach_name(horizon))


def list_releases(catalog: CatalogWarehouse) -> DataFrame:
    """List the table versions in each release, newest release first, flagging those currently published."""
    current_versions = {name: catalog.version(name) for name in catalog.published}
    rows = [
        (release_id, name, version, version == current_versions.get(name))
        for release_id, versions in catalog.releases().items()
        for name, version in versions.items()
    ]
    return catalog.spark.createDataFrame(
        rows, "release int, table string, version int, is_current boolean"
    )
