"""The six pipeline stages that transform the raw sources into the model feature table.

Each stage fully refreshes one table, which also picks up late-arriving and corrected source rows.
It reads the stored upstream tables and fails if one is missing or was built for different dates.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.account_panel import PANEL_TABLES
from holdfast.panels import (
    ACCOUNT_MONTHS,
    MASTER,
    MODEL_FEATURES,
    ORG_MONTHS,
    ORG_SENTIMENT,
    ORG_STATUS,
    Panels,
    require_stage,
)
from holdfast.periods import Calendar
from holdfast.session import copartition_mode
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Amounts are stored in 16 mostly zero bytes, which zstd compresses far better than the default codec.
STAGE_COMPRESSION = "zstd"


def write_stage(
    warehouse: Warehouse,
    table: str,
    build_df: Callable[[], DataFrame],
    calendar: Calendar,
) -> DataFrame:
    """Build and overwrite a stage table, co-locating all months of each account or organization."""
    with copartition_mode(warehouse.spark):
        return warehouse.replace(table, build_df(), calendar.dates(), STAGE_COMPRESSION)


def build_org_status(
    sources: Sources, warehouse: Warehouse, calendar: Calendar
) -> DataFrame:
    """Write every organization's attrition status for each complete month."""
    return write_stage(
        warehouse, ORG_STATUS, Panels(sources, calendar).org_status, calendar
    )


def build_account_months(
    sources: Sources, warehouse: Warehouse, calendar: Calendar
) -> DataFrame:
    """Write the dense panel of account attributes and monthly measures."""
    build_df = partial(Panels(sources, calendar).account_months, PANEL_TABLES)
    return write_stage(warehouse, ACCOUNT_MONTHS, build_df, calendar)


def build_org_months(
    sources: Sources, warehouse: Warehouse, calendar: Calendar
) -> DataFrame:
    """Write the organization panel with its history features and nested account lists."""
    build_df = partial(Panels(sources, calendar, warehouse).org_months, with_lists=True)
    return write_stage(warehouse, ORG_MONTHS, build_df, calendar)


def build_org_sentiment(
    sources: Sources, warehouse: Warehouse, calendar: Calendar
) -> DataFrame:
    """Write monthly and rolling call sentiment for every row of the organization panel."""
    return write_stage(
        warehouse,
        ORG_SENTIMENT,
        Panels(sources, calendar, warehouse).org_sentiment,
        calendar,
    )


def build_master_table(
    sources: Sources, warehouse: Warehouse, calendar: Calendar
) -> DataFrame:
    """Write the organization panel with statuses, targets and exclusion flags."""
    build_df = partial(Panels(sources, calendar, warehouse).master, with_lists=True)
    return write_stage(warehouse, MASTER, build_df, calendar)


def build_model_features(
    sources: Sources, warehouse: Warehouse, calendar: Calendar
) -> DataFrame:
    """Write the targets and flags with all history, compound and sentiment features."""
    build_df = partial(
        Panels(sources, calendar, warehouse).model_features, with_lists=True
    )
    return write_stage(warehouse, MODEL_FEATURES, build_df, calendar)


class Stage(NamedTuple):
    table: str
    build: Callable[[Sources, Warehouse, Calendar], DataFrame]
    key: str = "org_id"
    month: str = "cohort_month"


STAGES = (
    Stage(ORG_STATUS, build_org_status, month="month_end"),
    Stage(ACCOUNT_MONTHS, build_account_months, key="account_id"),
    Stage(ORG_MONTHS, build_org_months),
    Stage(ORG_SENTIMENT, build_org_sentiment),
    Stage(MASTER, build_master_table),
    Stage(MODEL_FEATURES, build_model_features),
)


def build_stage_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct id count and month range of each stored stage table."""
    summaries = [
        warehouse.read(stage.table).agg(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage.build.__name__).alias("stage"),
            F.count("*").alias("row_count"),
            F.count_distinct(stage.key).alias("id_count"),
            F.min(stage.month).alias("first_month"),
            F.max(stage.month).alias("last_month"),
        )
        for stage_no, stage in enumerate(STAGES, start=1)
    ]
    return reduce(DataFrame.unionByName, summaries)


def rebuild_stages(
    sources: Sources, warehouse: Warehouse, calendar: Calendar, first_stage: int = 1
) -> DataFrame:
    """Run the stages in order, starting at ``first_stage``, and return the stage report.

    Earlier stages must already be stored for the same dates, which is validated up front. A failure
    stops the run and leaves all tables intact, so the run can resume from the failed stage.
    """
    if not 1 <= first_stage <= len(STAGES):
        raise ValueError(
            f"first_stage must be between 1 and {len(STAGES)}, not {first_stage}"
        )
    for stage in STAGES[: first_stage - 1]:
        require_stage(warehouse, stage.table, calendar)
    for stage in STAGES[first_stage - 1 :]:
        logger.info("building %s", stage.table)
        stage.build(sources, warehouse, calendar)
    return build_stage_report(warehouse)
