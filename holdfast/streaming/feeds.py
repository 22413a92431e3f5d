"""Streaming feed definitions. Each applies the same rules as its batch counterpart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import trunc_to_month
from holdfast.functions.numbers import divide_if_positive
from holdfast.operators import facts, sentiment
from holdfast.operators.accounts import closure_state
from holdfast.sources.storage import materialize


@dataclass(frozen=True)
class Feed:
    """Rules for incrementally updating a target table from a source table.

    Attributes:
        source: Name of the source table.
        table: Name of the target table.
        prepare: Transforms incoming rows to the schema that ``merge`` expects.
        merge: Aggregates any mix of prepared and stored rows into target rows. The result must
            not depend on row order or batch boundaries.
        copy_key: Deduplication key columns, if the source can deliver exact duplicates.
        copy_time: Timestamp column used to index the deduplication keys by month.
        key: Primary key columns of the target table.
    """

    source: str
    table: str
    prepare: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    copy_key: tuple[str, ...] = ()
    copy_time: str | None = None
    key: tuple[str, ...] = tuple(facts.ACCOUNT_MONTH)


def monthly_declines() -> Feed:
    """Build the feed of distinct authorizations, declines and the latest decline per account and month."""

    def prepare(authorizations_df: DataFrame) -> DataFrame:
        return authorizations_df.filter(F.isnotnull("account_id")).select(
            "account_id",
            trunc_to_month("occurred_at").alias("cohort_month"),
            F.lit(1).alias("attempts"),
            facts.is_decline().cast("int").alias("declines"),
            F.when(facts.is_decline(), F.col("occurred_at")).alias("last_decline_at"),
        )

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*facts.ACCOUNT_MONTH).agg(
            F.sum("attempts").alias("attempts"),
            F.sum("declines").alias("declines"),
            F.max("last_decline_at").alias("last_decline_at"),
        )

    return Feed(
        "card_authorizations",
        "live_declines",
        prepare,
        merge,
        ("auth_id",),
        "occurred_at",
    )


def credit_risk() -> Feed:
    """Build the feed of credit positions and risk flags on each account's last reported day of the month."""
    return Feed(
        "receivables_daily",
        "live_credit_risk",
        facts.credit_positions,
        facts.latest_credit_position,
    )


def account_state() -> Feed:
    """Build the feed of each account's latest closure state."""

    def prepare(activity_df: DataFrame) -> DataFrame:
        return activity_df.select("account_id", F.inline(F.array(closure_state())))

    def merge(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("account_id")
            .agg(F.max(closure_state()).alias("state"))
            .select("account_id", "state.*")
        )

    return Feed(
        "account_activity", "live_account_state", prepare, merge, key=("account_id",)
    )


def call_sentiment(cases_df: DataFrame, cutover_date: date) -> Feed:
    """Build the feed of call counts and mean sentiment per account and month.

    Calls are joined to accounts through a snapshot of ``cases_df`` taken when the feed is created.
    """
    account_links_df = materialize(sentiment.get_account_links(cases_df))

    def prepare(voice_calls_df: DataFrame) -> DataFrame:
        scored_calls_df = sentiment.scored_calls(voice_calls_df, cutover_date)
        return sentiment.aggregate_account_calls(
            scored_calls_df, account_links_df, "call_month"
        )

    def merge(df: DataFrame) -> DataFrame:
        mean_sentiment = divide_if_positive(
            "sentiment_sum", "scored_calls", sentiment.NEUTRAL_SENTIMENT
        )
        totals_df = sentiment.sum_call_totals(df, "account_id", "call_month")
        return totals_df.withColumn("mean_sentiment", mean_sentiment)

    key = ("account_id", "call_month")
    return Feed(
        "voice_calls",
        "live_call_sentiment",
        prepare,
        merge,
        tuple(sentiment.CALL_KEY),
        "started_at",
        key,
    )
