"""Customer sentiment features from the scored calls of two phone systems.

Calls have no account id, so they are joined to accounts through support cases: by case id in the
old system and by the customer's CRM id in the new one. ``feed`` and ``link_id`` form the join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import first_match, coalesce_zero
from holdfast.functions.dates import trunc_to_month, seconds_diff
from holdfast.functions.numbers import (
    AMOUNT_TYPE,
    INTEGER_DECIMAL_TYPE,
    parse_double,
    parse_bigint,
    divide_and_round,
)
from holdfast.functions.timeline import MonthlyWindow
from holdfast.operators.org_panel import ORG_MONTH
from holdfast.operators.ownership import join_owner_as_of
from holdfast.operators.skew import grid_join
from holdfast.periods import Calendar
from holdfast.session import copartition_by_key
from holdfast.sources.tables import Sources

CALL_KEY = ["call_id", "feed"]
CALL_TOTALS = ("calls", "scored_calls", "poor_calls", "sentiment_sum")
LINK_KEY = ["feed", "link_id"]

# Shorter calls are hang-ups and transfers, whose scores are not meaningful.
MIN_CALL_SECONDS = 60

# Patterns that identify fleet call queues and account numbers.
FLEET_QUEUE = "FLEET"
FLEET_ACCOUNT_PREFIX = "91"
FLEET_ACCOUNT_LENGTH = 13

# Scores range from -100 to 100. Customers with no calls default to neutral.
POOR_SENTIMENT = -10
NEUTRAL_SENTIMENT = 20

# Inclusive upper bound of each sentiment tier. Higher scores fall into BEST_TIER.
SENTIMENT_TIERS = {
    "High Risk / Poor": POOR_SENTIMENT,
    "Neutral-Low": 20,
    "Neutral-High": 50,
}
BEST_TIER = "Excellent / Good"


def is_fleet_account() -> Column:
    account_id = F.col("account_id")
    return account_id.startswith(FLEET_ACCOUNT_PREFIX) & (
        F.length(account_id) == FLEET_ACCOUNT_LENGTH
    )


def call_field_columns() -> dict[str, Column]:
    """Return expressions that normalize the link id, call month and duration across both feeds."""

    def select_by_feed(old_col: str, new_expr: Column) -> Column:
        return F.when(F.col("feed") == "new", new_expr).otherwise(F.col(old_col))

    return {
        "link_id": select_by_feed("case_id", F.col("crm_account_id")),
        "call_month": trunc_to_month(select_by_feed("started_at", F.col("created_at"))),
        "call_seconds": select_by_feed(
            "duration_seconds", seconds_diff("ended_at", "started_at")
        ),
    }


def call_validation_rules(cutover: date) -> dict[str, Column]:
    """Return the predicates a valid call must satisfy, keyed by rejection reason. Null counts as a failure."""
    is_old, is_new = (F.col("feed") == feed for feed in ("old", "new"))
    return {
        "wrong_era": (is_old & (F.col("started_at") < cutover))
        | (is_new & (F.col("created_at") >= cutover)),
        "other_queue": is_old | F.col("queue_name").contains(FLEET_QUEUE),
        "unscored": F.isnotnull("score"),
        "too_short": call_field_columns()["call_seconds"] >= MIN_CALL_SECONDS,
    }


def scored_calls(voice_calls: DataFrame, cutover: date) -> DataFrame:
    """Return valid calls in a common schema, switching from the old feed to the new one at ``cutover``.

    The result is not deduplicated.
    """
    calls = voice_calls.filter(
        reduce(and_, call_validation_rules(cutover).values())
    ).select(
        *CALL_KEY,
        *[expr.alias(name) for name, expr in call_field_columns().items()],
        "started_at",
        parse_bigint("score").alias("sentiment"),
    )
    return calls.filter(F.isnotnull("link_id"))


def get_account_links(cases: DataFrame) -> DataFrame:
    """Return the distinct fleet accounts for each ``LINK_KEY``."""
    link_expr = F.expr(
        "stack(2, 'old', case_id, 'new', crm_account_id) AS (feed, link_id)"
    )
    account_links = cases.filter(is_fleet_account()).select(link_expr, "account_id")
    return account_links.filter(F.isnotnull("link_id")).distinct()


def build_unified_calls(
    voice_calls: DataFrame, cases: DataFrame, cutover: date
) -> DataFrame:
    """Return one row per call and account. Sentiment and tier are null if the score cannot be parsed."""
    calls = scored_calls(voice_calls, cutover).distinct()
    sentiment = F.col("sentiment")
    tier_rules = [
        (sentiment <= upper_bound, tier)
        for tier, upper_bound in SENTIMENT_TIERS.items()
    ]
    tier = first_match([*tier_rules, (sentiment.isNotNull(), BEST_TIER)])
    return grid_join(calls, get_account_links(cases), LINK_KEY).select(
        *CALL_KEY,
        "account_id",
        "call_month",
        "started_at",
        "call_seconds",
        "sentiment",
        tier.alias("sentiment_tier"),
    )


def sum_call_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum call totals by key. Keeping sums and counts weights every call equally in downstream means."""
    return totals.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in CALL_TOTALS])


def aggregate_account_calls(
    calls: DataFrame, account_links: DataFrame, *period_cols: str
) -> DataFrame:
    """Aggregate deduplicated ``scored_calls`` into ``CALL_TOTALS`` by account and ``period_cols``.

    Calls are pre-aggregated by link key to limit join fan-out, so a customer's cost scales with
    the sum of its call and account counts rather than their product.
    """
    link_totals = calls.groupBy(*LINK_KEY, *period_cols).agg(
        F.count("*").alias("calls"),
        F.count("sentiment").alias("scored_calls"),
        F.count_if(F.col("sentiment") <= POOR_SENTIMENT).alias("poor_calls"),
        coalesce_zero(F.sum(F.col("sentiment").cast(INTEGER_DECIMAL_TYPE))).alias(
            "sentiment_sum"
        ),
    )
    return sum_call_totals(
        link_totals.join(account_links, LINK_KEY), "account_id", *period_cols
    )


def _mean_as_fraction(total: Column, count: Column) -> tuple[Column, Column]:
    """Return the numerator and denominator of mean sentiment, defaulting to neutral if no calls are scored."""
    numerator = F.when(count > 0, total).otherwise(NEUTRAL_SENTIMENT)
    return numerator, F.greatest(count, F.lit(1)).cast(INTEGER_DECIMAL_TYPE)


def compute_rolling_sentiment(
    org_months: DataFrame, totals: DataFrame, keep_cols: Sequence[str] = ORG_MONTH
) -> DataFrame:
    """Compute call counts, three-month rolling mean sentiment and each month's deviation from that mean.

    The features are appended after the ``keep_cols`` columns of ``org_months``.
    """
    window = MonthlyWindow()
    month_sum, month_count = _mean_as_fraction(
        F.col("sentiment_sum"), F.col("scored_calls")
    )
    rolling_sum, rolling_count = _mean_as_fraction(
        F.col("recent_sum"), F.col("recent_calls")
    )
    delta = divide_and_round(
        month_sum * rolling_count - rolling_sum * month_count,
        month_count * rolling_count,
    )

    # Exact division is slow, so skip it when there are no scored calls and the result is constant.
    def when_scored(quotient: Column, default: int) -> Column:
        return F.when(F.col("recent_calls") > 0, quotient).otherwise(
            F.lit(default).cast(AMOUNT_TYPE)
        )

    return (
        org_months.select(*keep_cols)
        .join(totals, ORG_MONTH, "left")
        .withColumns(
            {
                "recent_sum": window.last("sum", "sentiment_sum", 3),
                "recent_calls": window.last("sum", "scored_calls", 3),
            }
        )
        .select(
            *keep_cols,
            coalesce_zero("calls").alias("calls"),
            coalesce_zero("poor_calls").alias("poor_calls"),
            (coalesce_zero("calls") > 0).alias("has_contacted"),
            when_scored(
                divide_and_round(rolling_sum, rolling_count), NEUTRAL_SENTIMENT
            ).alias("sentiment_avg_3m"),
            when_scored(delta, 0).alias("sentiment_delta"),
        )
    )


def _aggregate_org_calls(sources: Sources, calendar: Calendar) -> DataFrame:
    """Aggregate calls by organization and month, using ownership as of month start without backfilling."""
    calls = scored_calls(sources["voice_calls"], calendar.call_cutover).distinct()
    account_totals = aggregate_account_calls(
        calls, get_account_links(sources["support_cases"]), "call_month"
    )
    monthly_totals = account_totals.withColumnRenamed("call_month", "cohort_month")
    with_owners = join_owner_as_of(
        monthly_totals,
        "cohort_month",
        sources["accounts"],
        sources["ownership_history"],
    )
    return sum_call_totals(with_owners, *ORG_MONTH)


def org_sentiment(
    org_months: DataFrame, sources: Sources, calendar: Calendar
) -> DataFrame:
    """Return sentiment features for every row of ``org_months``."""
    org_month_keys = copartition_by_key(org_months.select(*ORG_MONTH), "org_id")
    return compute_rolling_sentiment(
        org_month_keys, _aggregate_org_calls(sources, calendar)
    )


def with_org_sentiment(
    panel: DataFrame, sources: Sources, calendar: Calendar
) -> DataFrame:
    """Add ``org_sentiment`` features to the panel. As in a left join, they are null where ``org_id`` is null.

    Computing the features directly on the panel avoids recomputing and reshuffling its keys.
    """
    enriched = compute_rolling_sentiment(
        panel, _aggregate_org_calls(sources, calendar), panel.columns
    )
    feature_cols = enriched.columns[len(panel.columns) :]
    return enriched.withColumns(
        {name: F.when(F.isnotnull("org_id"), F.col(name)) for name in feature_cols}
    )


def compute_trailing_call_features(sources: Sources, calendar: Calendar) -> DataFrame:
    """Compute each fleet account's 30-day call counts and 90-day mean sentiment as of 00:00 on the run date."""
    run_date = calendar.run_date

    def started_within(days: int) -> Column:
        return F.col("started_at").between(run_date - timedelta(days=days), run_date)

    def sum_recent(col_name: str) -> Column:
        return F.sum(F.when(F.col("is_recent"), F.col(col_name))).alias(col_name)

    calls = (
        scored_calls(
            sources["voice_calls"].filter(started_within(90)), calendar.call_cutover
        )
        .distinct()
        .withColumn("is_recent", started_within(30))
    )
    totals = (
        aggregate_account_calls(
            calls, get_account_links(sources["support_cases"]), "is_recent"
        )
        .groupBy("account_id")
        .agg(
            sum_recent("calls"),
            sum_recent("poor_calls"),
            F.sum("sentiment_sum").alias("sentiment_sum"),
            F.sum("scored_calls").alias("scored_calls"),
        )
    )
    mean_sentiment = divide_and_round(
        *_mean_as_fraction(F.col("sentiment_sum"), F.col("scored_calls"))
    )
    fleet_accounts = sources["accounts"].filter(is_fleet_account())
    return fleet_accounts.join(totals, "account_id", "left").select(
        "account_id",
        coalesce_zero("calls").alias("calls_30d"),
        coalesce_zero("poor_calls").alias("poor_calls_30d"),
        (coalesce_zero("calls") > 0).alias("has_contacted_30d"),
        mean_sentiment.alias("sentiment_avg_90d"),
    )


def estimate_sentiment_quartiles(
    voice_calls: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate raw score quartiles by feed and month, for validating the tier thresholds.

    The estimates use mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    scores = voice_calls.select(
        *CALL_KEY,
        trunc_to_month("started_at").alias("call_month"),
        parse_double("score").alias("score"),
    )
    monthly_stats = (
        scores.dropna(subset=["call_month", "score"])
        .distinct()
        .groupBy("feed", "call_month")
        .agg(
            F.count("*").alias("scored_calls"),
            F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy).alias(
                "quartiles"
            ),
        )
    )
    quartile_exprs = [
        f"quartiles[{index}] AS {name}"
        for index, name in enumerate(["q25", "q50", "q75"])
    ]
    return monthly_stats.selectExpr(
        "feed", "call_month", "scored_calls", *quartile_exprs
    )
