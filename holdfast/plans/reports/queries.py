"""Churn reports. By default they compare the last complete month with the year before."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import cohorts, reconciliation
from holdfast.operators.accounts import get_account_closures
from holdfast.operators.reconciliation import ChurnScope, ReportPeriod
from holdfast.operators.status import CONVERSION, INVOLUNTARY
from holdfast.panels import Panels
from holdfast.periods import DEFAULT_CALENDAR, Calendar, MonthSpan, month_start

TIMESERIES_MONTHS = 24

_BILLING_TABLES = ["revenue_lines"]


def _resolve_period(calendar: Calendar, period: ReportPeriod | None) -> ReportPeriod:
    return period or ReportPeriod.year_up_to(calendar.last_complete_month)


def _resolve_report_months(
    calendar: Calendar, months: Sequence[date] | None
) -> Sequence[date]:
    """Return ``months``, defaulting to the last month with backfilled owners and the last complete month."""
    return months or [
        month_start(calendar.anchor_date, -1),
        calendar.last_complete_month,
    ]


def _build_report_master(panels: Panels, period: ReportPeriod) -> DataFrame:
    return panels.labelled(
        panels.of_months(MonthSpan(period.report_month)).org_volumes()
    )


def _get_account_closures(panels: Panels) -> DataFrame:
    return get_account_closures(panels.sources["account_activity"])


def closed_accounts_by_status(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    period: ReportPeriod | None = None,
) -> DataFrame:
    """How many closed accounts belong to customers that are healthy, lost or closed by force."""
    panels = Panels.open(spark, data_dir, calendar)
    period = _resolve_period(calendar, period)
    base_panels = panels.of_months(MonthSpan(period.base_month))
    accounts = base_panels.account_months(_BILLING_TABLES)
    master_df = _build_report_master(panels, period)
    return reconciliation.summarize_closed_accounts_by_status(
        accounts, _get_account_closures(panels), base_panels.owners, master_df, period
    )


def silent_attrition_impact(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    period: ReportPeriod | None = None,
) -> DataFrame:
    """Measure the silent attrition that closure-based reporting misses."""
    panels = Panels.open(spark, data_dir, calendar)
    period = _resolve_period(calendar, period)
    base_panels = panels.of_months(MonthSpan(period.base_month))
    accounts = base_panels.account_months(_BILLING_TABLES)
    master_df = _build_report_master(panels, period)
    return reconciliation.compute_silent_attrition_impact(
        accounts, base_panels.owners, master_df, period
    )


def involuntary_by_size(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    period: ReportPeriod | None = None,
) -> DataFrame:
    """Summarize the involuntary share of the period's account closures by card count."""
    panels = Panels.open(spark, data_dir, calendar)
    period = _resolve_period(calendar, period)
    base_panels = panels.of_months(MonthSpan(period.base_month))
    return reconciliation.summarize_involuntary_closures_by_size(
        base_panels.account_months(_BILLING_TABLES),
        _get_account_closures(panels),
        period,
    )


def org_attrition_by_size(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    period: ReportPeriod | None = None,
) -> DataFrame:
    """Summarize voluntary and involuntary organization attrition by fleet size."""
    panels = Panels.open(spark, data_dir, calendar)
    period = _resolve_period(calendar, period)
    base_panels = panels.of_months(MonthSpan(period.base_month))
    return reconciliation.summarize_org_attrition_by_size(
        base_panels.org_rollup(), _build_report_master(panels, period), period
    )


def partial_vs_complete_churn(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    report_months: Sequence[date] | None = None,
    scope: ChurnScope = ChurnScope(),
) -> DataFrame:
    """Classify each account closed within a year as partial or complete churn of its organization."""
    months = _resolve_report_months(calendar, report_months)
    span = MonthSpan.between(month_start(min(months), -12), max(months))
    panels = Panels.open(spark, data_dir, calendar).of_months(span)
    return reconciliation.classify_account_churn(
        panels.account_months(_BILLING_TABLES),
        _get_account_closures(panels),
        panels.owners,
        months,
        scope,
    )


def churn_summary_by_range(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    report_months: Sequence[date] | None = None,
    scope: ChurnScope = ChurnScope(),
) -> DataFrame:
    """Summarize lost revenue and gallons per card range, split into complete and partial churn."""
    months = _resolve_report_months(calendar, report_months)
    churn = partial_vs_complete_churn(spark, data_dir, calendar, months, scope)
    return reconciliation.summarize_churn_by_range(churn, months)


def churn_summary_by_segment(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    report_months: Sequence[date] | None = None,
    scope: ChurnScope = ChurnScope(),
) -> DataFrame:
    """Summarize closed accounts, lost revenue and lost gallons per size segment, formatted for reporting."""
    months = _resolve_report_months(calendar, report_months)
    churn = partial_vs_complete_churn(spark, data_dir, calendar, months, scope)
    return reconciliation.summarize_churn_by_segment(churn, months)


def voluntary_churn_report(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarize the past year's voluntary closures by active card count, as formatted text."""
    scope = ChurnScope(cards="active_cards", left_out_types=(INVOLUNTARY, CONVERSION))
    summary = churn_summary_by_range(
        spark, data_dir, calendar, [calendar.last_complete_month], scope
    )
    return reconciliation.format_range_summary(summary)


def attrition_timeseries(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count churned customers by attrition type for each of the last 24 complete months."""
    statuses = Panels.open(spark, data_dir, calendar).org_status()
    return cohorts.compute_attrition_timeseries(
        statuses, calendar.complete_months(TIMESERIES_MONTHS)
    )


def recovery_curve(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute organizations' reactivation rate over the six months after their volume drops to zero."""
    return cohorts.compute_recovery_curve(
        Panels.open(spark, data_dir, calendar).org_volumes()
    )
