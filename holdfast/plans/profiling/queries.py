"""Sampling and profiling queries for feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import trunc_to_month, nullify_sentinel_date
from holdfast.functions.numbers import AMOUNT_TYPE, sum_amount
from holdfast.jobs.profiling import (
    PROFILED_FEATURES,
    PROFILED_TARGETS,
    build_feature_profile,
)
from holdfast.ml.catalog import ALL_FEATURES
from holdfast.operators import facts, profiling, sampling, statistics
from holdfast.operators.account_panel import with_closure_label
from holdfast.operators.facts import ACCOUNT_MONTH
from holdfast.operators.targets import (
    GENERAL_TARGETS,
    Target,
    get_hard_and_silent_targets,
    filter_training_rows,
)
from holdfast.panels import Panels
from holdfast.periods import DEFAULT_CALENDAR, DEFAULT_HORIZON, Calendar
from holdfast.session import copartition_mode
from holdfast.sources.storage import materialize
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse

RANKED_USAGE = ("volume", "transactions", "outstanding_cards")
MONITORED_USAGE = (
    "volume",
    "gross_spend",
    "transactions",
    "outstanding_cards",
    "tenure_months",
)
ALL_USAGE = (
    "volume",
    "in_network_volume",
    "fuel_spend",
    "gross_spend",
    "out_network_spend",
    "transactions",
    "active_cards",
    "outstanding_cards",
    "tenure_months",
)
ACCOUNT_CATEGORIES = (
    "account_type",
    "platform",
    "partner",
    "class_code",
    "industry_code",
)


def _get_monthly_usage(sources: Sources) -> DataFrame:
    return facts.aggregate_monthly_usage(sources["account_activity"]).select(
        *ACCOUNT_MONTH, *RANKED_USAGE
    )


def profile_features(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute information value, drift, lift and missingness per panel feature and attrition target."""
    with copartition_mode(spark):
        master_df = Panels.open(spark, data_dir, calendar, shared=True).master()
        return build_feature_profile(Warehouse.scratch(spark), table=master_df).drop(
            "kind"
        )


def profile_all_features(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    targets: Sequence[Target] = PROFILED_TARGETS,
) -> DataFrame:
    """Profile all master table features, including case counts by reason, flags and the risk grade."""
    with copartition_mode(spark):
        master_df = Panels.open(spark, data_dir, calendar, shared=True).master()
        features = profiling.get_candidate_features(master_df)
        return build_feature_profile(
            Warehouse.scratch(spark), targets, features, table=master_df
        )


def profile_model_features(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    max_negatives: int | None = None,
) -> DataFrame:
    """Profile the model features on all rows eligible for training.

    Drift is measured on the last three months with mature labels. ``max_negatives`` undersamples negatives.
    """
    hard_target, silent_target = get_hard_and_silent_targets(DEFAULT_HORIZON)
    with copartition_mode(spark):
        training_df = filter_training_rows(
            Panels.open(spark, data_dir, calendar, shared=True).model_features(),
            hard_target,
        )
        return profiling.profile_features(
            training_df, [hard_target, silent_target], ALL_FEATURES, max_negatives
        )


def iv_by_horizon(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Pivot each feature's information value across the four horizons, strongest features first."""
    with copartition_mode(spark):
        master_df = Panels.open(spark, data_dir, calendar, shared=True).master()
        profile = profiling.profile_features(
            master_df, GENERAL_TARGETS, PROFILED_FEATURES
        )
    return profiling.pivot_iv_by_horizon(profile, GENERAL_TARGETS)


def feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account-month's exact global rank and decile for selected usage features."""
    panel = materialize(_get_monthly_usage(Sources.from_folder(spark, data_dir)))
    deciles = statistics.compute_feature_deciles(
        panel, "account_id", RANKED_USAGE, AMOUNT_TYPE
    )
    return deciles.withColumnRenamed("value", "feature_value")


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each usage feature's weight of evidence per decile against the account closure label."""
    sources = Sources.from_folder(spark, data_dir)
    panel = materialize(
        with_closure_label(_get_monthly_usage(sources), sources["accounts"])
    )
    return statistics.compute_information_value(panel, "account_id", RANKED_USAGE)


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each usage feature's drift (population stability) in the latest three months."""
    activity = Sources.from_folder(spark, data_dir)["account_activity"]
    is_test = F.col("activity_month") >= profiling.get_first_test_month(
        activity, "activity_month"
    )
    return statistics.compute_population_stability(activity, MONITORED_USAGE, is_test)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each categorical account attribute and account closure."""
    accounts = Sources.from_folder(spark, data_dir)["accounts"]
    labelled_df = accounts.withColumn(
        "label", nullify_sentinel_date("closed_date").isNotNull().cast("int")
    )
    return statistics.compute_categorical_mutual_information(
        labelled_df, ACCOUNT_CATEGORIES
    )


def sample_account_months(
    spark: SparkSession, data_dir: str, fraction: float = 0.01
) -> DataFrame:
    """Return a reproducible random sample of account-months for exploratory analysis."""
    activity = Sources.from_folder(spark, data_dir)["account_activity"]
    activity_with_month = activity.withColumn(
        "cohort_month", trunc_to_month("activity_month")
    )
    sampled_df = sampling.sample_rows(activity_with_month, ACCOUNT_MONTH, fraction)
    return sampled_df.groupBy(*ACCOUNT_MONTH).agg(sum_amount("volume").alias("volume"))


def undersample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all positive account-months (shortly before a closure) and a capped random sample of negatives."""
    sources = Sources.from_folder(spark, data_dir)
    labelled_df = with_closure_label(
        _get_monthly_usage(sources).select(*ACCOUNT_MONTH), sources["accounts"]
    )
    return sampling.undersample_negatives(materialize(labelled_df), ACCOUNT_MONTH)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the usage features, for when exact medians are too expensive."""
    activity = Sources.from_folder(spark, data_dir)["account_activity"]
    return statistics.approximate_medians(activity, ALL_USAGE)
