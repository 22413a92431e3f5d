"""Queries on the ownership history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import identity, owner_totals, ownership
from holdfast.periods import DEFAULT_CALENDAR, Calendar
from holdfast.sources.tables import Sources


def ownership_anchor(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each account's anchor owner, used to backfill dates before the history became reliable."""
    history = Sources.from_folder(spark, data_dir)["ownership_history"]
    return ownership.get_anchor_owners(history, calendar.anchor_date)


def ownership_bridge(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each account's owners as of every panel month start and status month end."""
    sources = Sources.from_folder(spark, data_dir)
    snapshot_dates = [*calendar.panel_span.starts, *calendar.status_span.ends]
    bridge = ownership.build_ownership_bridge(
        sources["accounts"],
        sources["ownership_history"],
        snapshot_dates,
        calendar.anchor_date,
    )
    month_boundary = (
        F.when(F.dayofmonth("observed_on") == 1, "start").otherwise("end").alias("edge")
    )
    return bridge.select(
        "account_id", "observed_on", "org_id", month_boundary, "backfilled"
    )


def declines_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly authorization attempts and declines by the account's owner at event time."""
    sources = Sources.from_folder(spark, data_dir)
    return owner_totals.aggregate_declines_by_owner(
        sources["card_authorizations"],
        sources["accounts"],
        sources["ownership_history"],
    )


def unstable_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organizations whose accounts transfer out and back, or have overlapping ownership."""
    return identity.find_unstable_orgs(
        Sources.from_folder(spark, data_dir)["ownership_history"]
    )


def ownership_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of organizations connected by account transfers."""
    return identity.find_ownership_clusters(
        Sources.from_folder(spark, data_dir)["ownership_history"]
    )
