"""Queries for the attrition status and its intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import stages
from holdfast.operators import accounts, facts, status
from holdfast.periods import DEFAULT_CALENDAR, Calendar
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse


def month_end_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's month-end credit position and risk flag."""
    return facts.get_month_end_receivables(
        Sources.from_folder(spark, data_dir)["receivables_daily"]
    )


def account_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest closure state along with any closure reported in its history."""
    return accounts.get_account_closures(
        Sources.from_folder(spark, data_dir)["account_activity"]
    )


def org_status_rollup(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate usage, credit position and closures per organization and month end."""
    return status.build_status_rollup(
        Sources.from_folder(spark, data_dir), calendar
    ).drop(*status.CARD_USAGE_COLUMNS)


def silent_attrition_flags(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Flag the months in which an organization's usage has stopped or dropped sharply without recovering."""
    rollup = org_status_rollup(spark, data_dir, calendar)
    return status.with_silent_flag(rollup, calendar.anchor_date).select(
        "org_id", "month_end", "volume", "recent_mean", "future_max_volume", "is_silent"
    )


def build_org_status(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write and return every organization's attrition status for each complete month."""
    sources = Sources.from_folder(spark, data_dir)
    return stages.build_org_status(sources, Warehouse.scratch(spark), calendar)
