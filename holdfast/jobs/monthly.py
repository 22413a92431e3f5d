"""The monthly pipeline, from raw sources to the published outreach list."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.jobs import scoring, stages
from holdfast.jobs.geography import ACCOUNT_GEO
from holdfast.jobs.profiling import FEATURE_PROFILE, build_feature_profile
from holdfast.jobs.training import train_models
from holdfast.ml.model import Boosting
from holdfast.operators.prioritization import MIN_OUTREACH_VOLUME
from holdfast.operators.targets import GENERAL_TARGETS, get_hard_and_silent_targets
from holdfast.panels import ACCOUNT_MONTHS, MODEL_FEATURES, ORG_STATUS
from holdfast.periods import DEFAULT_HORIZON, Calendar
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse


def build_artifact_report(
    warehouse: Warehouse,
    horizon: int = DEFAULT_HORIZON,
    failed_tables: Collection[str] = (),
) -> DataFrame:
    """Return the row count of each main output table, reporting 0 for ``failed_tables``."""
    base_tables = (
        ORG_STATUS,
        ACCOUNT_MONTHS,
        MODEL_FEATURES,
        ACCOUNT_GEO,
        FEATURE_PROFILE,
    )
    tables = {
        **{name: name for name in base_tables},
        "predictions": scoring.predictions_name(horizon),
        "outreach": scoring.outreach_name(horizon),
    }
    count_dfs = []
    for artifact, table in tables.items():
        df = (
            warehouse.spark.range(0)
            if table in failed_tables
            else warehouse.read(table)
        )
        count_dfs.append(
            df.agg(F.lit(artifact).alias("artifact"), F.count("*").alias("row_count"))
        )
    return reduce(DataFrame.unionByName, count_dfs)


def run_monthly_pipeline(
    sources: Sources,
    warehouse: Warehouse,
    calendar: Calendar,
    horizon: int = DEFAULT_HORIZON,
    exclusion_csv: str | None = None,
    min_volume: float = MIN_OUTREACH_VOLUME,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Rebuild the features, profile them, train both models and score with them.

    Each job reads the stored output of upstream jobs, and the first failure aborts the run. Only a site
    coverage failure is non-fatal: the previous table is retained but is neither used nor counted.
    """
    targets = get_hard_and_silent_targets(horizon)
    stages.rebuild_stages(sources, warehouse, calendar)
    build_feature_profile(warehouse, (*GENERAL_TARGETS, *targets))
    train_models(warehouse, targets, exclusion_csv, boosting)
    previous_geo_version = warehouse.version(ACCOUNT_GEO)
    scoring.score_latest_snapshot(sources, warehouse, calendar, horizon, min_volume)
    failed_tables = (
        [ACCOUNT_GEO] if warehouse.version(ACCOUNT_GEO) == previous_geo_version else []
    )
    return build_artifact_report(warehouse, horizon, failed_tables)
