"""Data quality checks on source and stage tables, to review before relying on a model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import coalesce_zero
from holdfast.functions.dates import date_from_key, trunc_to_month
from holdfast.functions.numbers import parse_double
from holdfast.operators.accounts import has_valid_number
from holdfast.operators.facts import group_by_account_month
from holdfast.operators.identity import contested_periods
from holdfast.operators.org_panel import ORG_MONTH
from holdfast.operators.profiling import HOLDOUT_MONTHS
from holdfast.operators.targets import ALL_TARGETS, is_training_eligible, is_in_risk_set
from holdfast.sources.tables import Sources

BALANCE_COLUMNS = (
    "is_noise",
    "is_post_attrition",
    "immature_6m",
    "immature_8m",
    "immature_12m",
    "target_6m",
    "target_8m",
    "target_12m",
    "target_hard_8m",
    "target_silent_8m",
)


def _sum_where(condition: Column, weight: Column) -> Column:
    return coalesce_zero(F.sum(F.when(condition, weight)))


def _count_failures(
    df: DataFrame, is_failure: Column, weight_col: str | None = None
) -> DataFrame:
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return df.agg(
        coalesce_zero(F.sum(weight)).alias("checked"),
        _sum_where(is_failure, weight).alias("failed"),
    )


def _count_orphans(df: DataFrame, join_key: str, parent_df: DataFrame) -> DataFrame:
    """Count rows whose key is null or not in ``parent_df``. Pre-aggregating by key avoids join skew."""
    parent_keys = (
        parent_df.select(join_key).distinct().withColumn("is_known", F.lit(True))
    )
    return _count_failures(
        df.groupBy(join_key).count().join(parent_keys, join_key, "left"),
        F.isnull("is_known"),
        "count",
    )


def validate_sources(sources: Sources) -> DataFrame:
    """For each check, count the source rows that the jobs would silently drop or double-count."""
    accounts = sources["accounts"]
    history = sources["ownership_history"]
    purchases = sources["purchase_lines"]
    activity_counts = group_by_account_month(
        sources["account_activity"], "activity_month"
    ).count()
    has_invalid_score = F.isnotnull("score") & parse_double("score").isNull()
    checks = {
        "account_number": _count_failures(accounts, ~has_valid_number()),
        "account_owner": _count_orphans(accounts, "account_uri", history),
        "ownership_overlap": _count_failures(
            contested_periods(history), F.col("contested"), "copies"
        ),
        "activity_repeat": _count_failures(
            activity_counts, F.col("count") > 1, "count"
        ),
        "purchase_site": _count_orphans(purchases, "site_id", sources["fuel_sites"]),
        "purchase_day": _count_failures(purchases, date_from_key("date_key").isNull()),
        "call_score": _count_failures(sources["voice_calls"], has_invalid_score),
        "case_account": _count_orphans(
            sources["support_cases"], "account_id", accounts
        ),
    }
    results = [
        counts.select(F.lit(name).alias("check_name"), "*")
        for name, counts in checks.items()
    ]
    return reduce(DataFrame.unionByName, results)


def compute_label_balance(master: DataFrame) -> DataFrame:
    """Return the row count, organization count and month range per combination of flags and targets."""
    return master.groupBy(*BALANCE_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("org_id").alias("org_count"),
        F.min("cohort_month").alias("first_month"),
        F.max("cohort_month").alias("last_month"),
    )


def compute_training_filter_counts(features: DataFrame) -> DataFrame:
    """For each target, count the rows and positives left by each filter and the time-based split."""
    immature_flags = dict.fromkeys(target.immature_flag for target in ALL_TARGETS)
    monthly_counts = features.groupBy(
        "cohort_month",
        is_in_risk_set().alias("is_clean"),
        is_training_eligible().alias("is_usable"),
        *immature_flags,
    ).agg(
        F.count("*").alias("size"),
        *[F.sum(t.column).alias(t.column) for t in ALL_TARGETS],
    )

    stack_args = ", ".join(
        f"'{t.column}', {t.column}, NOT {t.immature_flag}" for t in ALL_TARGETS
    )
    stack_expr = (
        f"stack({len(ALL_TARGETS)}, {stack_args}) AS (target, positives, is_mature)"
    )
    targets_df = features.sparkSession.range(1).select(
        F.explode(F.lit([target.column for target in ALL_TARGETS])).alias("target")
    )
    # Window partitions stay small: only a few aggregated rows per month.
    latest_month = F.max("cohort_month").over(Window.partitionBy("target"))
    target_counts = (
        monthly_counts.selectExpr("*", stack_expr)
        .unionByName(targets_df, allowMissingColumns=True)
        .withColumn(
            "is_early",
            F.col("cohort_month") <= F.add_months(latest_month, -HOLDOUT_MONTHS),
        )
    )
    size = F.col("size")
    positives = F.col("positives")
    is_mature = F.col("is_mature")
    is_usable = F.col("is_usable")
    is_train = F.col("is_early")
    return target_counts.groupBy("target").agg(
        coalesce_zero(F.sum(size)).alias("all_rows"),
        _sum_where(is_mature & F.col("is_clean"), size).alias("clean_rows"),
        _sum_where(is_mature & is_usable, size).alias("usable_rows"),
        _sum_where(is_mature & is_usable, positives).alias("usable_positives"),
        _sum_where(is_mature & is_train, size).alias("train_rows"),
        _sum_where(is_mature & is_train, positives).alias("train_positives"),
        _sum_where(is_mature & ~is_train, size).alias("test_rows"),
    )


def compute_stage_join_coverage(
    org_months: DataFrame, org_status: DataFrame
) -> DataFrame:
    """Compute join coverage between the panel and the status table from key counts, without joining."""
    feature_count = F.col("features")
    status_count = F.col("statuses")
    all_keys = org_months.select(
        *ORG_MONTH, F.lit(True).alias("is_feature")
    ).unionByName(
        org_status.select(
            "org_id",
            trunc_to_month("month_end").alias("cohort_month"),
            F.lit(False).alias("is_feature"),
        )
    )
    monthly_counts = all_keys.groupBy(*ORG_MONTH).agg(
        F.count_if("is_feature").alias("features"),
        F.count_if(~F.col("is_feature")).alias("statuses"),
    )
    org_aggs = {
        "feature_rows": F.sum(feature_count),
        "status_rows": F.sum(status_count),
        "org_pairs": F.sum(feature_count) * F.sum(status_count),
        "org_month_pairs": F.sum(feature_count * status_count),
        "features_without_status": _sum_where(status_count == 0, feature_count),
        "status_without_features": _sum_where(feature_count == 0, status_count),
    }
    return (
        monthly_counts.groupBy("org_id")
        .agg(*[expr.alias(name) for name, expr in org_aggs.items()])
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in org_aggs])
    )
