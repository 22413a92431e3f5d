"""Queries for the account panel and its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import stages
from holdfast.operators import accounts, facts
from holdfast.periods import DEFAULT_CALENDAR, Calendar
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse

# Commonly used columns of the stored account panel.
ACCOUNT_MONTH_COLUMNS = """
    account_id cohort_month open_date closed_date tenure_months program_id
    is_own_brand is_vip is_government is_trucking
    credit_score risk_grade_bucket is_fraud days_to_first_purchase
    active_cards outstanding_cards is_small_biz
    volume out_network_volume gross_spend transactions declines is_active_month
    revenue late_fees total_fees requests cases case_fee_waiver case_termination
    credit_limit balance days_past_due exposure bureau_hit bureau_balance_change_3m
    closed_next_3m closed_next_6m closed_next_8m closed_next_12m
""".split()


def account_universe(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the in-scope accounts with their brand, VIP, government and industry flags."""
    accounts_df = Sources.from_folder(spark, data_dir)["accounts"]
    return accounts.build_account_universe(accounts_df, calendar.first_month)


def account_application_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's credit applications into one row of cleaned attributes."""
    return accounts.build_application_profile(
        Sources.from_folder(spark, data_dir)["accounts"]
    )


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gallons, spend, transactions and cards per account and month."""
    return facts.aggregate_monthly_usage(
        Sources.from_folder(spark, data_dir)["account_activity"]
    )


def monthly_revenue_and_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per account and month, split into fee and income categories."""
    return facts.monthly_revenue_and_fees(
        Sources.from_folder(spark, data_dir)["revenue_lines"]
    )


def monthly_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's monthly service requests and distinct support cases by reason."""
    return facts.monthly_case_counts(
        Sources.from_folder(spark, data_dir)["support_cases"]
    )


def monthly_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count declined card authorizations per account and month."""
    return facts.monthly_declines(
        Sources.from_folder(spark, data_dir)["card_authorizations"]
    )


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first fuel purchase and the days from account opening to that purchase."""
    sources = Sources.from_folder(spark, data_dir)
    return accounts.compute_first_purchase(
        sources["purchase_lines"], sources["accounts"]
    )


def bureau_changes(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare credit bureau measures with their values three and six calendar months earlier."""
    reports_df = Sources.from_folder(spark, data_dir)["bureau_reports"]
    return facts.bureau_changes(reports_df, calendar.panel_span)


def build_account_months(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write the dense account-by-month panel and return its main columns."""
    sources = Sources.from_folder(spark, data_dir)
    account_months_df = stages.build_account_months(
        sources, Warehouse.scratch(spark), calendar
    )
    return account_months_df.select(*ACCOUNT_MONTH_COLUMNS)
