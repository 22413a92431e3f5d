"""Build and store a snapshot of site network coverage per account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.operators import geography
from holdfast.periods import Calendar
from holdfast.sources.storage import materialize
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse

ACCOUNT_GEO = "account_geo"


def recent_site_visits(sources: Sources, calendar: Calendar) -> DataFrame:
    """Aggregate each account's fuel site visits over the latest complete months."""
    sites = geography.index_sites(sources["fuel_sites"])
    lookback = calendar.complete_months(geography.LOOKBACK_MONTHS)
    return geography.aggregate_site_visits(sources["purchase_lines"], sites, lookback)


def site_coverage(sources: Sources, calendar: Calendar) -> DataFrame:
    """Compute each account's distance to visited sites, site density and geographic footprint."""
    locations = geography.resolve_locations(sources["accounts"])
    return geography.account_geo(
        locations, materialize(recent_site_visits(sources, calendar))
    )


def build_account_geo(
    sources: Sources, warehouse: Warehouse, calendar: Calendar
) -> DataFrame:
    """Compute ``site_coverage`` and replace the stored table."""
    return warehouse.replace(ACCOUNT_GEO, site_coverage(sources, calendar))
