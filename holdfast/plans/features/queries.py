"""Queries for the organization panel, from the monthly rollup to the model feature table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from holdfast.jobs import stages
from holdfast.ml.catalog import ALL_FEATURES
from holdfast.operators import features
from holdfast.operators.account_lists import nest_accounts, owned_accounts
from holdfast.operators.org_panel import ORG_MONTH
from holdfast.operators.targets import get_hard_and_silent_targets, filter_training_rows
from holdfast.panels import MASTER, MODEL_FEATURES, Panels
from holdfast.periods import DEFAULT_CALENDAR, DEFAULT_HORIZON, Calendar
from holdfast.sources.tables import Sources, require_columns
from holdfast.sources.warehouse import Warehouse

# Commonly used columns of the rollup and of each stored table.
ROLLUP_COLUMNS = """
    org_id cohort_month account_count active_accounts max_tenure risk_grade_bucket
    is_own_brand is_vip is_small_biz is_trucking is_government is_fraud
    volume gross_spend revenue total_fees transactions declines
    requests cases case_fee_waiver case_termination
    credit_limit balance exposure outstanding_cards
""".split()
ORG_MONTH_COLUMNS = """
    org_id cohort_month account_count volume gross_spend revenue total_fees declines cases
    volume_avg_3m volume_avg_6m volume_avg_12m volume_max_3m volume_sum_3m
    exposure_max_3m exposure_avg_6m
    velocity_3v12 velocity_yoy volume_mom_ratio worst_mom_ratio zero_volume_months is_seasonal
    total_fees_lag1 total_fees_lag2 total_fees_lag4 cases_lag1 cases_lag2
""".split()
MASTER_COLUMNS = """
    org_id cohort_month volume status flip_date attrition_date open_accounts is_event
    target_3m target_6m target_8m target_12m
    target_hard_3m target_hard_6m target_hard_8m target_hard_12m
    target_silent_3m target_silent_6m target_silent_8m target_silent_12m
    is_noise is_post_attrition immature_3m immature_6m immature_8m immature_12m
""".split()
MODEL_CONTEXT_COLUMNS = """
    org_id cohort_month status open_accounts target_8m target_hard_8m target_silent_8m
    is_noise is_post_attrition immature_8m short_history_15m fleet_segment revenue_per_account
""".split()


def _select_rollup_features(
    panels: Panels, feature_exprs: dict[str, Column]
) -> DataFrame:
    return (
        panels.org_rollup()
        .withColumns(feature_exprs)
        .select(*ORG_MONTH, *feature_exprs)
    )


def org_month_rollup(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate the account panel by owning organization and month."""
    return Panels.open(spark, data_dir, calendar).org_rollup().select(*ROLLUP_COLUMNS)


def org_account_lists(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Collect each organization's accounts, with program, spend and gallons, into one array per month."""
    org_accounts_df = owned_accounts(
        Sources.from_folder(spark, data_dir), calendar.panel_span, calendar
    )
    return nest_accounts(org_accounts_df, ORG_MONTH)


def ratio_features(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute utilization, decline, fee, peak and blended-baseline ratios per organization and month."""
    return _select_rollup_features(
        Panels.open(spark, data_dir, calendar), features.ratio_features()
    )


def trend_features(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute trends in credit utilization, spend, contacts, declines, accounts and fees."""
    return _select_rollup_features(
        Panels.open(spark, data_dir, calendar), features.trend_features()
    )


def activity_features(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute activity rates, inactivity streaks, time since key events and short-history flags."""
    return _select_rollup_features(
        Panels.open(spark, data_dir, calendar), features.activity_features()
    )


def build_org_months(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write the organization panel with its history features and return its main columns."""
    sources = Sources.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stages.build_account_months(sources, warehouse, calendar)
    org_months_df = stages.build_org_months(sources, warehouse, calendar)
    return org_months_df.select(*ORG_MONTH_COLUMNS)


def build_master_table(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write the master table and return its statuses, targets and exclusion flags."""
    build_plan = partial(
        Panels.open(spark, data_dir, calendar, shared=True).master, with_lists=True
    )
    return stages.write_stage(
        Warehouse.scratch(spark), MASTER, build_plan, calendar
    ).select(*MASTER_COLUMNS)


def build_model_features(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write the feature table for training and scoring and return its context and feature columns."""
    build_plan = partial(
        Panels.open(spark, data_dir, calendar, shared=True).model_features,
        with_lists=True,
    )
    features_df = stages.write_stage(
        Warehouse.scratch(spark), MODEL_FEATURES, build_plan, calendar
    )
    return features_df.select(*MODEL_CONTEXT_COLUMNS, *ALL_FEATURES)


def rebuild_all_stages(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Rebuild the six stage tables in dependency order and return a summary of the tables written."""
    sources = Sources.from_folder(spark, data_dir)
    return stages.rebuild_stages(sources, Warehouse.scratch(spark), calendar)


def training_population(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Return the eligible rows, with features and mature labels, for training the hard and silent models."""
    hard_target, silent_target = get_hard_and_silent_targets(horizon)
    features_df = Panels.open(spark, data_dir, calendar, shared=True).model_features()
    require_columns(features_df, ALL_FEATURES, MODEL_FEATURES)
    columns = [*ORG_MONTH, hard_target.column, silent_target.column, *ALL_FEATURES]
    return filter_training_rows(features_df, hard_target).select(*columns)
