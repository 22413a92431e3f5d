"""Queries that train the attrition models from the source tables and evaluate them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.jobs import stages, training
from holdfast.ml.catalog import FEATURES
from holdfast.operators import facts, sampling, targets
from holdfast.operators.account_panel import with_closure_label
from holdfast.operators.org_panel import ORG_MONTH
from holdfast.operators.targets import GENERAL_TARGETS, Target
from holdfast.panels import MODEL_FEATURES, Panels
from holdfast.periods import DEFAULT_CALENDAR, DEFAULT_HORIZON, Calendar
from holdfast.session import run_concurrently
from holdfast.sources.storage import materialize
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse

SCORED_TARGETS = targets.get_hard_and_silent_targets(DEFAULT_HORIZON)

_CONTEXT_COLUMNS = (
    "is_noise",
    "is_post_attrition",
    "short_history_15m",
    "open_accounts",
    "fleet_segment",
    "volume",
)


def _store_model_features(panels: Panels, model_targets: Sequence[Target]) -> Warehouse:
    """Write the model feature columns required by the targets to a scratch warehouse and return it.

    These columns use so few source measures that a single plan with column pruning is cheaper than
    materializing the full aggregates for reuse across its branches.
    """
    required_columns = [
        name
        for t in model_targets
        for name in (t.column, t.immature_flag, *FEATURES[t.kind])
    ]
    columns = [*ORG_MONTH, *_CONTEXT_COLUMNS, *dict.fromkeys(required_columns)]
    warehouse = Warehouse.scratch(panels.sources["accounts"].sparkSession)
    stages.write_stage(
        warehouse,
        MODEL_FEATURES,
        lambda: panels.model_features().select(*columns),
        panels.calendar,
    )
    return warehouse


def train_and_store_models(
    panels: Panels, model_targets: Sequence[Target] = SCORED_TARGETS
) -> Warehouse:
    """Fit one model per target and return a scratch warehouse containing the models and their features."""
    warehouse = _store_model_features(panels, model_targets)
    run_concurrently(
        warehouse.spark, partial(training.fit_model, warehouse), model_targets
    )
    return warehouse


def grouped_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split account-months 80/20, grouped by organization and stratified on whether it has any closure."""
    sources = Sources.from_folder(spark, data_dir)
    owned_accounts = sources["accounts"].filter(F.isnotnull("current_org_id"))
    account_months = facts.aggregate_monthly_usage(sources["account_activity"]).select(
        *facts.ACCOUNT_MONTH
    )
    joined_df = account_months.join(
        owned_accounts.selectExpr("account_id", "current_org_id AS org_id"),
        "account_id",
    )
    labelled_df = materialize(with_closure_label(joined_df, owned_accounts))
    return sampling.grouped_stratified_split(labelled_df, spread_by="account_id")


def train_attrition_models(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Train, save and evaluate the hard and silent attrition models, and return each example's score."""
    warehouse = _store_model_features(
        Panels.open(spark, data_dir, calendar), SCORED_TARGETS
    )
    return training.train_models(warehouse, SCORED_TARGETS).drop("horizon")


def train_general_models(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Train one model per horizon for any voluntary attrition, and return each example's score."""
    warehouse = _store_model_features(
        Panels.open(spark, data_dir, calendar), GENERAL_TARGETS
    )
    return training.train_models(warehouse, GENERAL_TARGETS).drop("model")


def holdout_metrics(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute ranking and classification metrics for the hard and silent models on holdout organizations."""
    warehouse = train_and_store_models(Panels.open(spark, data_dir, calendar))
    return training.compute_holdout_metrics(warehouse, SCORED_TARGETS).drop("horizon")


def score_seasonality_check(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute a histogram of the silent attrition model's scores for each historical month."""
    silent_target = Target("SILENT", DEFAULT_HORIZON)
    warehouse = train_and_store_models(
        Panels.open(spark, data_dir, calendar), [silent_target]
    )
    return training.score_seasonality(warehouse, silent_target)
