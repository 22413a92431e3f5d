"""Data quality checks to review before building tables or training models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import quality
from holdfast.operators.changes import count_label_changes
from holdfast.operators.features import short_history_flags
from holdfast.panels import Panels
from holdfast.periods import DEFAULT_CALENDAR, Calendar
from holdfast.sources.tables import Sources


def validate_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per check, the source rows that downstream jobs would silently drop or double-count."""
    return quality.validate_sources(Sources.from_folder(spark, data_dir))


def label_balance(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the joint distribution of exclusion flags and targets in the master table."""
    panels = Panels.open(spark, data_dir, calendar)
    return quality.compute_label_balance(panels.labelled(panels.org_volumes()))


def label_restatements(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the targets and exclusion flags that changed relative to a run as of one month earlier."""
    sources = Sources.from_folder(spark, data_dir)
    previous_calendar = replace(
        calendar,
        run_date=calendar.last_complete_month.replace(
            day=min(calendar.run_date.day, 28)
        ),
    )
    runs = Panels(
        sources.as_known_on(previous_calendar.run_date), previous_calendar
    ), Panels(sources, calendar)
    return count_label_changes(
        *(panels.labelled(panels.org_volumes()) for panels in runs), previous_calendar
    )


def training_filter_counts(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the rows and positives per target after the training filters and the time-based split."""
    panels = Panels.open(spark, data_dir, calendar)
    labelled_df = panels.labelled(
        panels.org_volumes().withColumns(short_history_flags())
    )
    return quality.compute_training_filter_counts(labelled_df)


def stage_join_coverage(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute join coverage between the feature panel and the status table, by organization and by month."""
    panels = Panels.open(spark, data_dir, calendar)
    return quality.compute_stage_join_coverage(
        panels.org_volumes(), panels.org_status()
    )
