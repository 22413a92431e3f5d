"""Profile features against attrition targets and store the metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.profiling import profile_features
from holdfast.operators.targets import (
    GENERAL_TARGETS,
    Target,
    get_hard_and_silent_targets,
)
from holdfast.panels import MASTER
from holdfast.periods import DEFAULT_HORIZON
from holdfast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FEATURE_PROFILE = "feature_profile"

PROFILED_TARGETS = (*GENERAL_TARGETS, *get_hard_and_silent_targets(DEFAULT_HORIZON))

# Key metrics from the organization panel and their historical features.
PROFILED_FEATURES = (
    "account_count",
    "volume",
    "gross_spend",
    "revenue",
    "total_fees",
    "declines",
    "cases",
    "volume_avg_3m",
    "volume_avg_6m",
    "volume_avg_12m",
    "volume_max_3m",
    "volume_sum_3m",
    "exposure_max_3m",
    "exposure_avg_6m",
    "velocity_3v12",
    "velocity_yoy",
    "volume_mom_ratio",
    "worst_mom_ratio",
    "zero_volume_months",
    "total_fees_lag1",
    "total_fees_lag2",
    "total_fees_lag4",
    "cases_lag1",
    "cases_lag2",
)


def build_feature_profile(
    warehouse: Warehouse,
    targets: Sequence[Target] = PROFILED_TARGETS,
    features: Sequence[str] = PROFILED_FEATURES,
    max_negatives: int | None = None,
    table: DataFrame | None = None,
) -> DataFrame:
    """Profile ``table`` (default: the stored master table), store the metrics and export them as CSV."""
    df = warehouse.read(MASTER) if table is None else table
    metrics = profile_features(df, targets, features, max_negatives)
    stored_metrics = warehouse.replace(FEATURE_PROFILE, metrics)
    warehouse.export_csv(
        FEATURE_PROFILE, stored_metrics.orderBy("target", F.desc("iv"), "feature")
    )
    profiled_targets = stored_metrics.agg(F.collect_set("target")).first()[0]
    for target in targets:
        if target.column not in profiled_targets:
            logger.warning(
                "%s has no mature training rows and was skipped", target.column
            )
    return stored_metrics
