"""Roll up the account panel to the organizations that own the accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.accounts import RISK_GRADE_BUCKETS
from holdfast.operators.facts import ACCOUNT_MONTH, CASE_COUNTS
from holdfast.operators.ownership import build_ownership_bridge
from holdfast.session import is_copartition_mode, copartition_by_key
from holdfast.sources.tables import Sources, require_columns

ORG_MONTH = ["org_id", "cohort_month"]

# Maps each aggregate function to the account columns it rolls up. Column names are preserved.
ROLLUP_AGGREGATIONS = {
    "bool_or": ("is_own_brand", "is_vip", "is_small_biz", "is_trucking"),
    "bool_and": ("is_government", "is_fraud"),
    "sum": (
        "volume",
        "gross_spend",
        "revenue",
        "total_fees",
        "transactions",
        "declines",
        "requests",
        *CASE_COUNTS,
        "credit_limit",
        "balance",
        "exposure",
        "outstanding_cards",
    ),
}


def get_monthly_owners(
    sources: Sources, months: list[date], anchor_date: date
) -> DataFrame:
    """Return the organizations that own each account on the first day of each month in ``months``."""
    accounts = sources["accounts"].select("account_id", "account_uri")
    bridge = build_ownership_bridge(
        accounts, sources["ownership_history"], months, anchor_date
    )
    return bridge.selectExpr("account_id", "observed_on AS cohort_month", "org_id")


def join_account_owners(account_months: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``org_id`` to account months, returning one row per owner and dropping rows without one."""
    return account_months.join(owners, ACCOUNT_MONTH)


def org_rollup(account_months: DataFrame) -> DataFrame:
    """Aggregate to one row per organization and month in which it has accounts, including closed ones."""
    aggregate_by_column = {
        name: aggregate
        for aggregate, names in ROLLUP_AGGREGATIONS.items()
        for name in names
    }
    required_columns = [
        *ORG_MONTH,
        "is_active_month",
        "tenure_months",
        "risk_grade_bucket",
        *aggregate_by_column,
    ]
    require_columns(account_months, required_columns, "the account-month table")
    # Compare buckets by position to keep hash aggregation; max over strings forces a sort aggregate.
    buckets = F.lit(RISK_GRADE_BUCKETS)
    worst_bucket_position = F.max(
        F.array_position(buckets, F.col("risk_grade_bucket"))
    ).cast("int")
    return account_months.groupBy(*ORG_MONTH).agg(
        F.count("*").alias("account_count"),
        F.count_if("is_active_month").alias("active_accounts"),
        F.max("tenure_months").alias("max_tenure"),
        F.get(buckets, worst_bucket_position - 1).alias("risk_grade_bucket"),
        *[
            F.expr(f"{aggregate}({name}) AS {name}")
            for name, aggregate in aggregate_by_column.items()
        ],
    )


def join_by_org(panel: DataFrame, other: DataFrame) -> DataFrame:
    """Left-join two organization panels without reshuffling a ``panel`` partitioned by organization.

    Outside ``copartition_mode``, joining on organization and month would shuffle the wide panel again
    after its window functions. To avoid that, the few dozen months in ``other`` are collected into one
    map per organization.
    """
    added_columns = [name for name in other.columns if name not in ORG_MONTH]
    if is_copartition_mode(panel.sparkSession):
        return panel.join(other, ORG_MONTH, "left").select(
            *panel.columns, *added_columns
        )
    values_by_month = F.map_from_entries(
        F.collect_list(F.struct("cohort_month", F.struct(*added_columns)))
    )
    packed = other.groupBy("org_id").agg(values_by_month.alias("_added"))
    return (
        panel.join(packed, "org_id", "left")
        .withColumn("_added", F.try_element_at("_added", F.col("cohort_month")))
        .select(*panel.columns, "_added.*")
    )


def with_derived_columns(panel: DataFrame, derived: DataFrame) -> DataFrame:
    """Join the new columns of ``derived`` back onto the stored panel it was derived from row for row.

    This lets Spark prune the inputs of the windows and joins to the columns they need, and shuffle
    the rest of the wide panel only once.
    """
    added_columns = [name for name in derived.columns if name not in panel.columns]
    packed = derived.select(
        *[F.col(key).alias(f"_{key}") for key in ORG_MONTH],
        F.struct(*added_columns).alias("_added"),
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in ORG_MONTH]
    # Match the partitioning of a null-safe join, which coalesces null keys to a default value.
    partitioned_panel = copartition_by_key(panel, F.coalesce("org_id", F.lit("")))
    return partitioned_panel.join(packed, join_condition, "left").select(
        *panel.columns, "_added.*"
    )
