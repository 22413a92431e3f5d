"""Attrition status classification for each organization at each month end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import first_match, is_true, coalesce_zero
from holdfast.functions.dates import trunc_to_month
from holdfast.functions.numbers import sum_amount, safe_divide
from holdfast.functions.timeline import MonthlyWindow
from holdfast.operators.accounts import filter_customer_accounts
from holdfast.operators.facts import ACCOUNT_MONTH
from holdfast.operators.ownership import build_ownership_bridge
from holdfast.operators.reductions import AccountAggregates
from holdfast.periods import Calendar
from holdfast.sources.tables import Sources

# Status labels, as they appear in reports.
FLIP = "Event: Flip/Conversion"
RISK = "Event: Risk/Involuntary"
HARD_CLOSE = "Event: Voluntary (Hard Close)"
GRAVEYARD = "Inactive (Graveyard)"
SILENT = "State: Voluntary (Silent)"
HEALTHY = "Healthy"

# Attrition types for closures not initiated by the customer.
INVOLUNTARY = "Involuntary"
CONVERSION = "Conversion"

# Lookback windows, in days, for a closure to count as recent and as a hard close.
RECENT_CLOSURE_DAYS = 120
HARD_CLOSE_DAYS = 30

# Minimum months of tenure and of history before a customer can be flagged as silent.
ONBOARDING_MONTHS = 6

# A customer has recovered if volume exceeds RECOVERY_VOLUME gallons in any of the next RECOVERY_MONTHS.
RECOVERY_VOLUME = 5
RECOVERY_MONTHS = 4

# Consecutive zero-volume months that count as a long stop and as a sudden stop.
LONG_STOP_MONTHS = 6
SUDDEN_STOP_MONTHS = 3

# Customer size metrics summed for context only. They are not used by any status rule.
CARD_USAGE_COLUMNS = ("active_cards", "outstanding_cards", "transactions")


def _within_days(date_col: str, days: int) -> Column:
    return F.datediff("month_end", date_col).between(0, days)


def build_status_rollup(
    sources: Sources, calendar: Calendar, aggregates: AccountAggregates | None = None
) -> DataFrame:
    """Aggregate usage, cards, credit position and closures over the accounts each organization owns at month end."""
    span = calendar.status_span
    aggregates = aggregates or AccountAggregates(sources, span)
    accounts_df = (
        filter_customer_accounts(sources["accounts"])
        .select("account_id", "account_uri")
        .join(aggregates.closures, "account_id", "left")
    )
    org_accounts_df = (
        build_ownership_bridge(
            accounts_df, sources["ownership_history"], span.ends, calendar.anchor_date
        )
        .withColumns(
            {
                "month_end": F.col("observed_on"),
                "cohort_month": trunc_to_month("observed_on"),
            }
        )
        .join(aggregates.usage, ACCOUNT_MONTH, "left")
        .join(aggregates.credit, ACCOUNT_MONTH, "left")
    )

    def has_recent_closure(attrition_type: str) -> Column:
        is_recent = _within_days("closed_date", RECENT_CLOSURE_DAYS)
        return F.bool_or(
            is_true(is_recent & (F.col("attrition_type") == attrition_type))
        )

    is_closed = is_true(F.col("closed_date") <= F.col("month_end"))
    return org_accounts_df.groupBy("org_id", "month_end").agg(
        F.count("*").alias("account_count"),
        F.count_if(~is_closed).alias("open_accounts"),
        sum_amount("volume").alias("volume"),
        coalesce_zero(F.max("tenure_months")).alias("max_tenure"),
        sum_amount("credit_limit").alias("credit_limit"),
        F.max(F.when(is_closed, F.col("closed_date"))).alias("last_closed_date"),
        F.bool_or(is_true("credit_risk")).alias("credit_risk"),
        has_recent_closure(INVOLUNTARY).alias("involuntary_close"),
        has_recent_closure(CONVERSION).alias("conversion_close"),
        *[coalesce_zero(F.sum(name)).alias(name) for name in CARD_USAGE_COLUMNS],
    )


def with_silent_flag(rollup_df: DataFrame, anchor_date: date) -> DataFrame:
    """Add ``is_silent``, which is true when usage has stopped or dropped sharply and does not recover.

    An onboarded customer is silent after six zero-volume months. If the credit limit has not
    increased, three zero-volume months after an active one also qualify, as does a month with at
    most half of both the recent mean and the prior-year volume. ``recent_mean`` and
    ``future_max_volume`` are added as diagnostic columns.
    """
    window = MonthlyWindow(month="month_end")
    volume = F.col("volume")
    credit_limit = F.col("credit_limit")
    recent_sum = window.last("sum", "volume", 3, skip=1)
    recent_count = window.last("count", "volume", 3, skip=1)
    future_max = window.upcoming("max", "volume", RECOVERY_MONTHS)
    prior_year_volume = window.lag("volume", 12)

    def is_inactive_for(months: int) -> Column:
        return window.last("bool_and", "volume = 0", months)

    def has_no_limit_increase(months: int) -> Column:
        return credit_limit <= window.lag("credit_limit", months, default=0)

    # Before the anchor date, a short history reflects the start of the calendar, not a new customer.
    is_newly_tracked = (F.col("month_end") >= anchor_date) & (
        window.position() < ONBOARDING_MONTHS
    )
    is_onboarded = ~is_newly_tracked & (
        window.earlier("max", "max_tenure", skip=0) >= ONBOARDING_MONTHS
    )
    has_recovery = is_true(future_max > RECOVERY_VOLUME)
    is_sudden_stop = (
        is_inactive_for(SUDDEN_STOP_MONTHS)
        & (window.lag("volume", SUDDEN_STOP_MONTHS) > 0)
        & has_no_limit_increase(SUDDEN_STOP_MONTHS)
    )
    is_sharp_drop = (
        ((recent_sum > 0) & (volume * 2 * recent_count <= recent_sum))
        & ((prior_year_volume > 0) & (volume * 2 <= prior_year_volume))
        & has_no_limit_increase(1)
    )
    has_usage_loss = is_true(
        is_inactive_for(LONG_STOP_MONTHS) | is_sudden_stop | is_sharp_drop
    )
    return rollup_df.withColumns(
        {
            "recent_mean": coalesce_zero(safe_divide(recent_sum, recent_count)),
            "future_max_volume": future_max,
            "is_silent": is_onboarded & has_usage_loss & ~has_recovery,
        }
    )


def classify_status(flagged_df: DataFrame) -> DataFrame:
    """Assign a status and any flip or attrition date to each row of ``with_silent_flag`` output.

    Account conversions and credit-related closures take precedence, because neither is
    voluntary attrition.
    """
    is_silent = F.col("is_silent")
    is_involuntary = F.col("involuntary_close")
    all_closed = F.col("open_accounts") == 0
    is_active_after_closure = (
        _within_days("last_closed_date", RECENT_CLOSURE_DAYS)
        & ~all_closed
        & ~is_silent
        & ~is_involuntary
    )
    status_rules = [
        (F.col("conversion_close") | is_active_after_closure, FLIP),
        (F.col("credit_risk") | is_involuntary, RISK),
        (all_closed & _within_days("last_closed_date", HARD_CLOSE_DAYS), HARD_CLOSE),
        (all_closed, GRAVEYARD),
        (is_silent, SILENT),
    ]
    status = F.col("status")
    last_closed_date = F.col("last_closed_date")
    attrition_date_rules = [
        (status.isin(RISK, HARD_CLOSE), last_closed_date),
        (status == SILENT, F.col("month_end")),
    ]
    return flagged_df.withColumn("status", first_match(status_rules, HEALTHY)).select(
        "org_id",
        "month_end",
        "account_count",
        "open_accounts",
        "status",
        F.when(status == FLIP, last_closed_date).alias("flip_date"),
        first_match(attrition_date_rules).alias("attrition_date"),
    )


def org_status(
    sources: Sources, calendar: Calendar, aggregates: AccountAggregates | None = None
) -> DataFrame:
    """Compute statuses for all complete months. The current month is used only to detect recoveries."""
    flagged_df = with_silent_flag(
        build_status_rollup(sources, calendar, aggregates), calendar.anchor_date
    )
    return classify_status(flagged_df).filter(
        F.col("month_end") < calendar.current_month
    )
