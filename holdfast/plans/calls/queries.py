"""Queries on sentiment-scored support calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import call_audit, sentiment
from holdfast.panels import ORG_SENTIMENT, Panels
from holdfast.periods import DEFAULT_CALENDAR, Calendar
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse


def unified_calls(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Combine records from both phone systems into one call history with accounts and sentiment tiers."""
    sources = Sources.from_folder(spark, data_dir)
    return sentiment.build_unified_calls(
        sources["voice_calls"], sources["support_cases"], calendar.call_cutover
    )


def call_feed_audit(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Report call history exclusion reasons and overcounting from routing loops, per phone system and month."""
    sources = Sources.from_folder(spark, data_dir)
    return call_audit.call_feed_audit(
        sources["voice_calls"], sources["support_cases"], calendar.call_cutover
    )


def trailing_call_features(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute each fleet account's 30-day call counts and 90-day mean sentiment as of the run date."""
    return sentiment.compute_trailing_call_features(
        Sources.from_folder(spark, data_dir), calendar
    )


def build_org_sentiment(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write and return each organization's monthly and rolling call sentiment."""
    sentiment_df = Panels.open(spark, data_dir, calendar).org_sentiment()
    return Warehouse.scratch(spark).replace(
        ORG_SENTIMENT, sentiment_df, calendar.dates()
    )


def approx_sentiment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate call sentiment quartiles per phone system and month."""
    return sentiment.estimate_sentiment_quartiles(
        Sources.from_folder(spark, data_dir)["voice_calls"]
    )
