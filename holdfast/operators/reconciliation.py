"""Reports that reconcile account-level churn with customer-level churn.

Finance counts every closed own-brand account. That overstates losses, because some of those
customers are retained or were closed for credit reasons, and it misses silent attrition. All
reports compare a base month with a later report month and measure losses at base-month values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.bands import CARD_RANGES, SIZE_SEGMENTS
from holdfast.functions.columns import is_true, map_lookup
from holdfast.functions.dates import date_array
from holdfast.functions.numbers import (
    AMOUNT_TYPE,
    sum_amount,
    currency_text,
    format_percent,
    divide_if_positive,
    whole_number_text,
)
from holdfast.operators.facts import ACCOUNT_MONTH
from holdfast.operators.ownership import UNMAPPED
from holdfast.operators.skew import salted_join
from holdfast.operators.status import HARD_CLOSE, INVOLUNTARY, RISK, SILENT
from holdfast.periods import month_end, month_start
from holdfast.sources.storage import materialize

NO_STATUS = "Unmapped Entity / Graveyard"
COMPLETE, PARTIAL = "complete", "partial"
TOTAL = "Total"


@dataclass(frozen=True)
class ReportPeriod:
    """The start dates of the two months that a report compares."""

    base_month: date
    report_month: date

    @classmethod
    def year_up_to(cls, report_date: date) -> ReportPeriod:
        return cls(month_start(report_date, -12), month_start(report_date))


def _filter_own_brand_base_month(panel: DataFrame, period: ReportPeriod) -> DataFrame:
    return panel.filter(
        (F.col("cohort_month") == period.base_month) & F.col("is_own_brand")
    )


def _get_report_month_status(master: DataFrame, period: ReportPeriod) -> DataFrame:
    return master.filter(F.col("cohort_month") == period.report_month).select(
        "org_id", "status"
    )


def _get_closed_base_accounts(
    account_months: DataFrame, closures: DataFrame, period: ReportPeriod
) -> DataFrame:
    closed_date = F.col("max_closed_date")
    in_period = (closed_date > period.base_month) & (
        closed_date <= month_end(period.report_month)
    )
    closed_accounts = closures.filter(in_period).select(
        "account_id", "max_attrition_type"
    )
    return _filter_own_brand_base_month(account_months, period).join(
        closed_accounts, "account_id"
    )


def _deduplicate_owners(owners: DataFrame) -> DataFrame:
    """Keep one owner per account and month to avoid double-counting shared accounts."""
    return owners.groupBy(*ACCOUNT_MONTH).agg(F.min("org_id").alias("org_id"))


def _totals_where(condition: Column, prefix: str, *amount_cols: str) -> list[Column]:
    return [
        sum_amount(F.when(condition, F.col(name))).alias(f"{prefix}_{name}")
        for name in amount_cols
    ]


def summarize_closed_accounts_by_status(
    account_months: DataFrame,
    closures: DataFrame,
    owners: DataFrame,
    master: DataFrame,
    period: ReportPeriod,
) -> DataFrame:
    """Aggregate the period's closed accounts by organization status, sorted by descending count."""
    return (
        _get_closed_base_accounts(account_months, closures, period)
        .join(_deduplicate_owners(owners), ACCOUNT_MONTH, "left")
        .groupBy("org_id")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("volume").alias("volume"),
            F.sum("revenue").alias("revenue"),
        )
        .join(_get_report_month_status(master, period), "org_id", "left")
        .groupBy(F.coalesce("status", F.lit(NO_STATUS)).alias("status"))
        .agg(
            F.sum("accounts").alias("closed_accounts"),
            sum_amount("volume").alias("volume_lost"),
            sum_amount("revenue").alias("revenue_lost"),
        )
        .orderBy(F.desc("closed_accounts"), "status")
    )


def compute_silent_attrition_impact(
    account_months: DataFrame,
    owners: DataFrame,
    master: DataFrame,
    period: ReportPeriod,
) -> DataFrame:
    """Count silently churned organizations and sum their base-month own-brand volume and revenue."""
    silent_orgs = _get_report_month_status(master, period).filter(
        F.col("status") == SILENT
    )
    silent_orgs = materialize(silent_orgs.select("org_id"))
    # The semi join counts an account once, even if several of its owners have silently churned.
    silent_keys = owners.join(silent_orgs, "org_id").select(*ACCOUNT_MONTH)
    accounts = _filter_own_brand_base_month(account_months, period).join(
        silent_keys, ACCOUNT_MONTH, "left_semi"
    )
    totals = accounts.agg(
        *[
            F.sum(name).cast(AMOUNT_TYPE).alias(f"{name}_missed")
            for name in ("volume", "revenue")
        ]
    )
    return totals.select(
        F.lit(silent_orgs.count()).cast("long").alias("silent_orgs"), "*"
    )


def summarize_involuntary_closures_by_size(
    account_months: DataFrame, closures: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Aggregate the period's involuntary account closures by card range."""
    is_involuntary = F.col("max_attrition_type") == INVOLUNTARY
    closed_accounts = _get_closed_base_accounts(account_months, closures, period)
    return closed_accounts.groupBy(
        CARD_RANGES.label("outstanding_cards").alias("card_range")
    ).agg(
        F.count_if(is_involuntary).alias("involuntary_accounts"),
        *_totals_where(is_involuntary, "involuntary", "volume", "revenue"),
    )


def summarize_org_attrition_by_size(
    org_months: DataFrame, master: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Aggregate attrition of base-month organizations by card range, as of the report month."""
    status = F.col("status")
    attrition_conditions = {
        "voluntary": status.isin(HARD_CLOSE, SILENT),
        "involuntary": status == RISK,
    }
    card_range = CARD_RANGES.label("outstanding_cards").alias("card_range")
    loss_aggs = []
    for attrition_type, condition in attrition_conditions.items():
        loss_aggs += [F.count_if(condition).alias(f"{attrition_type}_orgs")]
        loss_aggs += _totals_where(condition, attrition_type, "revenue", "volume")
    return (
        _filter_own_brand_base_month(org_months, period)
        .select("org_id", "revenue", "volume", card_range)
        .join(_get_report_month_status(master, period), "org_id", "left")
        .groupBy("card_range", CARD_RANGES.position("card_range").alias("range_no"))
        .agg(F.count("*").alias("base_orgs"), *loss_aggs)
        .orderBy("range_no")
    )


@dataclass(frozen=True)
class ChurnScope:
    """Account filters for a churn report, and the card count column used to size accounts.

    Accounts with a null attrition type are never excluded by ``left_out_types``.
    """

    cards: str = "outstanding_cards"
    keep_partner_accounts: bool = False
    left_out_types: tuple[str, ...] = ()

    def covers(self) -> Column:
        is_excluded = is_true(F.col("max_attrition_type").isin(*self.left_out_types))
        return (
            F.col("is_own_brand") | F.lit(self.keep_partner_accounts)
        ) & ~is_excluded


def classify_account_churn(
    account_months: DataFrame,
    closures: DataFrame,
    owners: DataFrame,
    report_months: Sequence[date],
    scope: ChurnScope = ChurnScope(),
) -> DataFrame:
    """Classify the accounts closed in the 12 months ending with each report month.

    Churn is ``partial`` if the organization that owned the account a year earlier still has an
    open account, otherwise ``complete``. Unmapped accounts are treated as standalone customers.
    ``account_months`` and ``owners`` must cover the report months and the same months a year earlier.
    """
    month = F.col("cohort_month")
    closed_date = F.col("max_closed_date")
    periods = [ReportPeriod.year_up_to(report_month) for report_month in report_months]
    in_scope_accounts = account_months.join(
        closures.select("account_id", "max_closed_date", "max_attrition_type"),
        "account_id",
        "left",
    ).filter(scope.covers())

    report_date = F.last_day(F.add_months(month, 12))
    base_accounts = materialize(
        in_scope_accounts.filter(month.isin(*[period.base_month for period in periods]))
        .join(_deduplicate_owners(owners), ACCOUNT_MONTH, "left")
        .select(
            report_date.alias("report_date"),
            "account_id",
            "org_id",
            "volume",
            "revenue",
            F.col(scope.cards).alias("cards"),
            is_true(
                (closed_date > F.last_day(month)) & (closed_date <= report_date)
            ).alias("is_lost"),
        )
    )
    retained_orgs = (
        in_scope_accounts.filter(
            month.isin(*[period.report_month for period in periods])
        )
        .filter(~is_true(closed_date <= F.last_day(month)))
        .join(owners, ACCOUNT_MONTH)
        .select(
            F.last_day(month).alias("report_date"), "org_id", F.lit(True).alias("stays")
        )
    )
    org_keys = ["report_date", "org_id"]
    org_summary = (
        base_accounts.select(*org_keys, "cards")
        .unionByName(retained_orgs, allowMissingColumns=True)
        .groupBy(*org_keys)
        .agg(F.sum("cards").alias("org_cards"), F.bool_or("stays").alias("stays"))
    )
    return salted_join(
        base_accounts.filter("is_lost"), org_summary, org_keys, "account_id", "left"
    ).select(
        "report_date",
        "account_id",
        F.coalesce("org_id", F.lit(UNMAPPED)).alias("org_id"),
        F.when(F.col("stays"), PARTIAL).otherwise(COMPLETE).alias("churn_class"),
        F.col("volume").cast(AMOUNT_TYPE),
        F.col("revenue").cast(AMOUNT_TYPE),
        CARD_RANGES.label("cards").alias("account_card_range"),
        CARD_RANGES.label(F.coalesce("org_cards", "cards")).alias("org_card_range"),
    )


def _build_report_dates(churn: DataFrame, report_months: Sequence[date]) -> DataFrame:
    dates = date_array(sorted({month_end(month) for month in report_months}))
    return churn.sparkSession.range(1).select(F.explode(dates).alias("report_date"))


def summarize_churn_by_range(
    churn: DataFrame, report_months: Sequence[date]
) -> DataFrame:
    """Aggregate complete and partial churn losses by account and organization card range.

    Every range gets a row, even if it has no losses, and each basis ends with a total row.
    """
    group_keys = ["report_date", "basis", "card_range"]
    range_labels = [*CARD_RANGES.labels, TOTAL]
    report_spine = (
        _build_report_dates(churn, report_months)
        .withColumn("basis", F.explode(F.lit(["account", "org"])))
        .withColumn("card_range", F.explode(F.lit(range_labels)))
    )
    losses = churn.selectExpr(
        "*",
        "stack(2, 'account', account_card_range, 'org', org_card_range) AS (basis, card_range)",
    ).withColumn("card_range", F.explode(F.array("card_range", F.lit(TOTAL))))

    def build_churn_class_aggs(amount_col: str) -> list[Column]:
        total = sum_amount(amount_col)
        complete, partial = (
            sum_amount(F.when(F.col("churn_class") == churn_class, F.col(amount_col)))
            for churn_class in (COMPLETE, PARTIAL)
        )
        return [
            total.alias(amount_col),
            complete.alias(f"complete_{amount_col}"),
            partial.alias(f"partial_{amount_col}"),
            divide_if_positive(partial * 100, total, otherwise=0.0).alias(
                f"partial_{amount_col}_pct"
            ),
        ]

    range_no = (
        F.array_position(F.lit(range_labels), F.col("card_range"))
        .cast("int")
        .alias("range_no")
    )
    return (
        losses.unionByName(report_spine, allowMissingColumns=True)
        .groupBy(*group_keys, range_no)
        .agg(*build_churn_class_aggs("revenue"), *build_churn_class_aggs("volume"))
        .orderBy("report_date", "basis", "range_no")
    )


def format_range_summary(summary: DataFrame) -> DataFrame:
    """Format the ``summarize_churn_by_range`` metrics as strings for a management report."""
    formatted_cols = {}
    for metric, formatter in {
        "revenue": currency_text,
        "volume": whole_number_text,
    }.items():
        formatted_cols |= {
            name: formatter(name)
            for name in (metric, f"complete_{metric}", f"partial_{metric}")
        }
        formatted_cols[f"partial_{metric}_pct"] = format_percent(
            f"partial_{metric}_pct"
        )
    return summary.withColumns(formatted_cols)


def summarize_churn_by_segment(
    churn: DataFrame, report_months: Sequence[date], basis: str = "org"
) -> DataFrame:
    """Aggregate losses by 'org' or 'account' size segment, with total rows and formatted amounts."""
    segment = SIZE_SEGMENTS.label(map_lookup(CARD_RANGES.least, f"{basis}_card_range"))
    totals_spine = _build_report_dates(churn, report_months).withColumn(
        "segment", F.lit(TOTAL)
    )
    return (
        churn.withColumn("segment", F.explode(F.array(segment, F.lit(TOTAL))))
        .unionByName(totals_spine, allowMissingColumns=True)
        .groupBy("report_date", "segment")
        .agg(
            F.count("account_id").alias("closed_accounts"),
            sum_amount("revenue").alias("revenue"),
            sum_amount("volume").alias("volume"),
        )
        .withColumns(
            {
                "revenue_text": currency_text("revenue"),
                "volume_text": whole_number_text("volume"),
            }
        )
        .orderBy(
            "report_date", F.col("segment") == TOTAL, SIZE_SEGMENTS.position("segment")
        )
    )
