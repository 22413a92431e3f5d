"""Queries on sites, purchases and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import geography as geography_jobs
from holdfast.jobs.geography import recent_site_visits
from holdfast.operators import geography, spatial
from holdfast.periods import DEFAULT_CALENDAR, Calendar
from holdfast.sources.storage import materialize
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse


def index_fuel_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the current in-network sites and index them on the hierarchical grid."""
    return geography.index_sites(Sources.from_folder(spark, data_dir)["fuel_sites"])


def site_transactions(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count recent distinct fuel transactions per card, account, partner, network type and site."""
    sources = Sources.from_folder(spark, data_dir)
    sites = geography.index_sites(sources["fuel_sites"])
    lookback = calendar.complete_months(geography.LOOKBACK_MONTHS)
    return geography.count_site_transactions(sources["purchase_lines"], sites, lookback)


def activity_heatmap(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count recent transactions per account and grid cell."""
    sources = Sources.from_folder(spark, data_dir)
    return geography.build_activity_heatmap(recent_site_visits(sources, calendar))


def resolve_account_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve reliable coordinates for each address of the active accounts."""
    return geography.resolve_locations(Sources.from_folder(spark, data_dir)["accounts"])


def best_account_address(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Select the address that best matches each account's fuel purchase locations."""
    sources = Sources.from_folder(spark, data_dir)
    locations = geography.resolve_locations(sources["accounts"])
    return geography.select_best_addresses(
        locations, recent_site_visits(sources, calendar)
    )


def footprint_classes(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Classify account and organization footprints, from metro to national, by purchase location."""
    sources = Sources.from_folder(spark, data_dir)
    locations = geography.resolve_locations(sources["accounts"])
    return geography.classify_footprints(
        recent_site_visits(sources, calendar), locations
    )


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nearest site across the whole network and the local site density for each address."""
    sources = Sources.from_folder(spark, data_dir)
    locations = materialize(geography.resolve_locations(sources["accounts"]))
    sites = materialize(geography.index_sites(sources["fuel_sites"]))
    return spatial.compute_network_coverage(
        locations, sites, ["account_id", "address_no"]
    )


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction, card and site counts per account over its full purchase history."""
    purchase_lines = Sources.from_folder(spark, data_dir)["purchase_lines"]
    return geography.estimate_distinct_purchases(purchase_lines)


def build_account_geo(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write and return each account's site distance, site density and footprint."""
    sources = Sources.from_folder(spark, data_dir)
    return geography_jobs.build_account_geo(sources, Warehouse.scratch(spark), calendar)
