"""Aggregate raw usage, billing, credit and support records to one row per account and month.

Each rollup is a grouped aggregation, so map-side partial aggregation limits skew. Even a national
fleet with a third of all records shuffles only one row per month and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from holdfast.functions.columns import is_true, coalesce_zero
from holdfast.functions.dates import trunc_to_month
from holdfast.functions.numbers import AMOUNT_TYPE, sum_amount
from holdfast.functions.text import ascii_lower
from holdfast.periods import MonthSpan

ACCOUNT_MONTH = ["account_id", "cohort_month"]

# Result codes of approved authorizations.
APPROVAL_CODES = ("APPROVED", "APPROVED_PARTIAL_AMOUNT")

# Recourse codes for fraud and bankruptcy, and the delinquency thresholds for credit risk.
FRAUD_OR_BANKRUPTCY_CODES = ("82", "92", "LI", "LB")
RISK_EXPOSURE = 175
RISK_DAYS_PAST_DUE = 60

# Substrings used to categorize revenue lines. Fee categories are those charged to the customer.
FEE_CATEGORIES = (
    "late fees",
    "service fee",
    "delivery fee",
    "other card fee",
    "reactivation fee",
)
OTHER_REVENUE_CATEGORIES = (
    "rebate",
    "network fuel",
    "interest",
    "revenue share",
    "program fee",
    "discount revenue",
)

# Support case reasons that get their own count column.
CASE_REASONS = (
    "customer current",
    "account",
    "payment billing",
    "online assistance",
    "card maintenance",
    "fraud",
    "card declined",
    "fee waiver",
    "junk email",
    "payment recovery",
    "termination",
    "authorization",
    "application fraud",
    "claims",
    "fees",
)

# Credit bureau report measures and their lookback offsets in months.
BUREAU_MEASURES = (
    "trade_accounts",
    "open_lines",
    "open_cards",
    "closed_lines",
    "closed_involuntary",
    "balance",
    "utilization",
)
BUREAU_OFFSETS = (3, 6)


def _to_column_name(label: str) -> str:
    return label.replace(" ", "_")


_KNOWN_REASONS = {
    **{
        f"case_{_to_column_name(reason)}": f"reason = '{reason}'"
        for reason in CASE_REASONS
    },
    "case_dispute": "reason IN ('dispute', 'disputes')",
    "case_null": "coalesce(reason, 'null') = 'null'",
    "case_pump": "contains(reason, 'pump')",
}

# Maps each case count column to a SQL predicate on the lowercased reason.
CASE_COUNTS = {
    "cases": "true",
    "cases_not_termination": "reason != 'termination'",
    **_KNOWN_REASONS,
    "case_other": f"NOT ({' OR '.join(_KNOWN_REASONS.values())})",
}


def group_by_account_month(df: DataFrame, date_column: str) -> GroupedData:
    """Group by account and ``cohort_month``, which is ``date_column`` truncated to the month."""
    return df.groupBy("account_id", trunc_to_month(date_column).alias("cohort_month"))


def aggregate_monthly_usage(
    activity: DataFrame, also_greatest: Sequence[str] = ()
) -> DataFrame:
    """Aggregate monthly in- and out-of-network gallons and spend, transactions and maximum card counts."""
    max_columns = ["active_cards", "outstanding_cards", *also_greatest]
    amount_columns = (
        "volume",
        "in_network_volume",
        "fuel_spend",
        "gross_spend",
        "out_network_spend",
    )
    totals = group_by_account_month(activity, "activity_month").agg(
        *[
            F.expr(f"CAST(sum({name}) AS {AMOUNT_TYPE}) AS {name}")
            for name in amount_columns
        ],
        F.sum("transactions").alias("transactions"),
        *[F.max(name).alias(name) for name in max_columns],
    )
    return totals.selectExpr(
        *ACCOUNT_MONTH,
        "volume",
        "in_network_volume",
        "volume - in_network_volume AS out_network_volume",
        "fuel_spend",
        "gross_spend",
        "gross_spend - out_network_spend AS in_network_spend",
        "out_network_spend",
        "transactions",
        *max_columns,
    )


def monthly_revenue_and_fees(lines: DataFrame) -> DataFrame:
    """Sum monthly revenue overall and per category. A line counts in every category its name contains."""

    def sum_category(category: str) -> Column:
        filtered_sum = f"sum(amount) FILTER (WHERE contains(category, '{category}'))"
        return F.expr(
            f"CAST(coalesce({filtered_sum}, 0) AS {AMOUNT_TYPE}) AS {_to_column_name(category)}"
        )

    # Sum total_fees independently so Spark can prune the per-category sums when they are not selected.
    fee_matches = F.expr(
        " + ".join(
            f"int(contains(category, '{category}'))" for category in FEE_CATEGORIES
        )
    )
    normalized = lines.withColumn("category", ascii_lower("category")).withColumn(
        "fees", fee_matches
    )
    return group_by_account_month(normalized, "revenue_date").agg(
        sum_amount("amount").alias("revenue"),
        *[
            sum_category(category)
            for category in (*FEE_CATEGORIES, *OTHER_REVENUE_CATEGORIES)
        ],
        F.expr(
            f"CAST(coalesce(sum(amount * fees) FILTER (WHERE fees > 0), 0) AS {AMOUNT_TYPE}) AS total_fees"
        ),
    )


def monthly_case_counts(cases: DataFrame) -> DataFrame:
    """Count monthly service requests, and distinct support cases per reason.

    Flagging each case first and counting the flags avoids Spark's Expand step, which duplicates
    every row for each distinct count.
    """
    per_case = (
        cases.filter(F.col("account_id").isNotNull())
        .withColumns(
            {"reason": F.lower("reason"), "cohort_month": trunc_to_month("created_at")}
        )
        .groupBy(*ACCOUNT_MONTH, "case_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("case_status") == "Closed").alias("closed_requests"),
            *[
                F.expr(f"bool_or({predicate}) AS {name}")
                for name, predicate in CASE_COUNTS.items()
            ],
        )
    )
    return per_case.groupBy(*ACCOUNT_MONTH).agg(
        F.sum("requests").alias("requests"),
        F.sum("closed_requests").alias("closed_requests"),
        *[F.expr(f"count_if({name}) AS {name}") for name in CASE_COUNTS],
    )


def is_decline() -> Column:
    """Check whether an authorization was declined. A null result code is not a decline."""
    return is_true(~F.col("result_code").isin(*APPROVAL_CODES))


def monthly_declines(authorizations: DataFrame) -> DataFrame:
    """Count declined authorizations per account and month. Months without declines have no row."""
    declined = authorizations.filter(
        F.col("account_id").isNotNull() & ~F.col("result_code").isin(*APPROVAL_CODES)
    )
    return group_by_account_month(declined, "occurred_at").agg(
        F.count("*").alias("declines")
    )


def credit_positions(receivables: DataFrame) -> DataFrame:
    """Project daily receivables to the input schema of ``latest_credit_position``."""
    return receivables.select(
        "account_id",
        F.col("business_date").alias("reported_on"),
        "credit_limit",
        "days_past_due",
        "balance",
        (coalesce_zero("aged_balance") + coalesce_zero("invoice_balance")).alias(
            "exposure"
        ),
        is_true(F.col("recourse_code").isin(*FRAUD_OR_BANKRUPTCY_CODES)).alias(
            "fraud_or_bankruptcy"
        ),
    )


def latest_credit_position(positions: DataFrame) -> DataFrame:
    """Aggregate each account's positions on its last reported day of each month and flag ``credit_risk``.

    The output can be re-aggregated with new positions, as the streaming job does.
    """
    daily_aggs = {
        "credit_limit": F.max("credit_limit"),
        "days_past_due": F.max("days_past_due"),
        "balance": F.max("balance"),
        "exposure": F.sum("exposure"),
        "fraud_or_bankruptcy": F.bool_or("fraud_or_bankruptcy"),
    }
    daily_positions = positions.groupBy("account_id", "reported_on").agg(
        *[aggregate.alias(name) for name, aggregate in daily_aggs.items()]
    )
    latest_positions = group_by_account_month(daily_positions, "reported_on").agg(
        F.max("reported_on").alias("reported_on"),
        *[F.max_by(name, "reported_on").alias(name) for name in daily_aggs],
    )
    is_delinquent = (F.col("exposure") > RISK_EXPOSURE) & (
        F.col("days_past_due") >= RISK_DAYS_PAST_DUE
    )
    return latest_positions.withColumns(
        {
            **{
                name: F.col(name).cast(AMOUNT_TYPE)
                for name in ("credit_limit", "balance", "exposure")
            },
            "credit_risk": F.col("fraud_or_bankruptcy") | is_true(is_delinquent),
        }
    )


def get_month_end_receivables(receivables: DataFrame) -> DataFrame:
    """Return each account's credit position on its last reported day of each month."""
    return latest_credit_position(credit_positions(receivables))


def bureau_changes(reports: DataFrame, span: MonthSpan) -> DataFrame:
    """Compare each month's latest bureau report with those from three and six calendar months earlier.

    Each report is exploded into the later months that reference it. This avoids a self-join, and
    gaps between reports cannot misalign the comparison as they would with ``lag``.
    """
    latest = group_by_account_month(reports, "updated_at").agg(
        F.max(F.struct("updated_at", *BUREAU_MEASURES)).alias("report")
    )
    shifted_reports = (
        latest.select(
            *ACCOUNT_MONTH,
            "report.*",
            F.explode(F.lit([0, *BUREAU_OFFSETS])).alias("age"),
        )
        .withColumns(
            {
                "cohort_month": F.add_months("cohort_month", "age"),
                "balance": F.col("balance").cast(AMOUNT_TYPE),
            }
        )
        .filter(span.holds("cohort_month"))
    )

    def build_lag_sql(measure: str, offset: int) -> str:
        return f"max({measure}) FILTER (WHERE age = {offset})"

    agg_exprs = [f"{build_lag_sql('trade_accounts', 0)} IS NOT NULL AS bureau_hit"]
    for measure in BUREAU_MEASURES:
        current, name = build_lag_sql(measure, 0), f"bureau_{measure}"
        agg_exprs.append(f"{current} AS {name}")
        agg_exprs += [
            f"{build_lag_sql(measure, offset)} AS {name}_{offset}m_ago"
            for offset in BUREAU_OFFSETS
        ]
        agg_exprs += [
            f"coalesce({current}, 0) - coalesce({build_lag_sql(measure, offset)}, 0) AS {name}_change_{offset}m"
            for offset in BUREAU_OFFSETS
        ]
    return shifted_reports.groupBy(*ACCOUNT_MONTH).agg(*map(F.expr, agg_exprs))
