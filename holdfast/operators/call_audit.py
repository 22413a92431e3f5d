"""Reconcile raw call records with the cleaned call history, reporting exclusion reasons and inflated counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import first_match, is_true
from holdfast.operators.sentiment import (
    CALL_KEY,
    LINK_KEY,
    get_account_links,
    call_field_columns,
    call_validation_rules,
)
from holdfast.sources.storage import materialize

# An account with more calls than this in one feed and month is treated as a routing loop.
LOOP_CALLS = 30

_PERIOD_KEYS = ["feed", "period"]


def call_feed_audit(
    voice_calls: DataFrame,
    cases: DataFrame,
    cutover: date,
    loop_calls: int = LOOP_CALLS,
) -> DataFrame:
    """Count raw ``records``, deduplicated ``calls`` and call outcomes per ``feed`` and month.

    A call is counted under the first rule in ``call_validation_rules`` that it fails. Valid calls are
    ``unlinked`` if they match no fleet account, and otherwise ``kept`` and included in ``mean_minutes``.
    ``loop_accounts`` counts accounts with more than ``loop_calls`` kept calls, and ``excess_calls``
    counts the calls above that threshold. Records without a timestamp fall in the ``Unknown`` period.

    Calls are pre-aggregated by link key before the join to accounts to avoid a row per call-account pair.
    """
    rules = call_validation_rules(cutover)
    fields = call_field_columns()
    failed_rule = first_match(
        [(~is_true(condition), name) for name, condition in rules.items()]
    )
    records = voice_calls.select(
        *CALL_KEY,
        F.coalesce(
            F.date_format(fields["call_month"], "yyyy-MM"), F.lit("Unknown")
        ).alias("period"),
        failed_rule.alias("failed"),
        F.when(failed_rule.isNull(), fields["link_id"]).alias("link_id"),
        fields["call_seconds"].cast("double").alias("seconds"),
    )
    calls = records.groupBy(*records.columns).count()
    agg_exprs = [
        F.sum("count").alias("records"),
        F.count("*").alias("calls"),
        F.sum("seconds").alias("seconds"),
    ]
    link_totals = materialize(
        calls.groupBy(*_PERIOD_KEYS, "failed", "link_id").agg(*agg_exprs)
    )
    links = materialize(get_account_links(cases))

    def sum_for_outcome(column: str, outcome: str) -> Column:
        return F.sum(
            F.when(
                F.coalesce("failed", "reached", F.lit("unlinked")) == outcome,
                F.col(column),
            )
        )

    linked_keys = links.select(*LINK_KEY, F.lit("kept").alias("reached")).distinct()
    outcomes = (
        link_totals.join(linked_keys, LINK_KEY, "left")
        .groupBy(*_PERIOD_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in ("records", "calls")],
            *[
                F.zeroifnull(sum_for_outcome("calls", name)).alias(name)
                for name in (*rules, "unlinked", "kept")
            ],
            (
                sum_for_outcome("seconds", "kept")
                / sum_for_outcome("calls", "kept")
                / 60
            ).alias("mean_minutes"),
        )
    )
    routing_loops = (
        link_totals.join(links, LINK_KEY)
        .groupBy(*_PERIOD_KEYS, "account_id")
        .agg((F.sum("calls") - loop_calls).alias("excess"))
        .filter("excess > 0")
        .groupBy(*_PERIOD_KEYS)
        .agg(F.count("*").alias("loop_accounts"), F.sum("excess").alias("excess_calls"))
    )
    return outcomes.join(routing_loops, _PERIOD_KEYS, "left").fillna(
        0, ["loop_accounts", "excess_calls"]
    )
