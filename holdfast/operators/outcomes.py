"""Evaluate published scores against observed attrition and track changes to published statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.org_panel import ORG_MONTH
from holdfast.operators.targets import Target

TOTAL, ABSENT = "All", "Absent"

_ATTRITION_COUNT_KINDS = {
    "attritions": "GENERAL",
    "hard_attritions": "HARD",
    "silent_attritions": "SILENT",
}
_TIERS = ("1", "2", "3", TOTAL)
_ESCALATIONS = ("Rapid", "Other", TOTAL)
_GROUP_KEYS = ["period", "tier", "escalation"]


def compute_tier_outcomes(
    score_history: DataFrame, master: DataFrame, horizon: int
) -> DataFrame:
    """Compute observed attrition rates by scored month, risk tier and rapid escalation.

    Only months whose horizon has elapsed count as examples. Each dimension includes an ``All``
    total, and each period has all twelve combinations, with zero counts and null ratios for empty
    groups. ``lift`` is a group's attrition rate divided by the overall rate for its period.
    """
    count_columns = ["examples", *_ATTRITION_COUNT_KINDS]
    labels = [
        F.col(Target(kind, horizon).column).alias(name)
        for name, kind in _ATTRITION_COUNT_KINDS.items()
    ]
    mature = master.filter(~F.col(Target("GENERAL", horizon).immature_flag))
    outcomes = mature.select(*ORG_MONTH, F.lit(1).alias("examples"), *labels)
    scores = score_history.select(
        *ORG_MONTH,
        F.date_format("cohort_month", "yyyy-MM").alias("period"),
        F.col("risk_tier").cast("string").alias("tier"),
        F.when(F.col("rapid_escalation"), "Rapid")
        .otherwise("Other")
        .alias("escalation"),
        "combined_score",
    )
    # Pre-aggregate to the finest grain because the cube expands each input row eight times.
    sums = [F.sum(name).alias(name) for name in (*count_columns, "combined_score")]
    groups = (
        scores.join(outcomes, ORG_MONTH)
        .groupBy(*_GROUP_KEYS)
        .agg(*sums)
        .cube(*_GROUP_KEYS)
        .agg(*sums)
        .fillna(TOTAL, _GROUP_KEYS)
    )

    periods = (
        groups.select("period")
        .union(score_history.sparkSession.range(0, 1, 1, 1).select(F.lit(TOTAL)))
        .distinct()
    )
    grid = periods.withColumn("tier", F.explode(F.lit(list(_TIERS))))
    grid = grid.withColumn("escalation", F.explode(F.lit(list(_ESCALATIONS))))
    # The maximum count in a period is its total, since no group can exceed the total.
    period_examples, period_attritions = (
        F.max(name).over(Window.partitionBy("period")) for name in count_columns[:2]
    )
    rate = F.try_divide("attritions", "examples")
    period_rate = F.try_divide(period_attritions, period_examples)
    return (
        grid.join(groups, _GROUP_KEYS, "left")
        .fillna(0, count_columns)
        .select(
            *_GROUP_KEYS,
            *count_columns,
            rate.alias("attrition_rate"),
            F.try_divide("combined_score", "examples").alias("mean_score"),
            period_examples.alias("period_examples"),
            period_rate.alias("period_rate"),
            F.try_divide(rate, period_rate).alias("lift"),
        )
    )


def status_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two status tables, counting ``orgs`` per ``month_end``, ``old_status`` and ``new_status``.

    Unchanged statuses are included. A row missing from one table gets the status ``Absent`` on that side.
    """
    join_keys = ["org_id", "month_end"]
    joined = old.selectExpr(*join_keys, "status AS old_status").join(
        new.selectExpr(*join_keys, "status AS new_status"), join_keys, "full"
    )
    statuses = [
        F.coalesce(name, F.lit(ABSENT)).alias(name)
        for name in ("old_status", "new_status")
    ]
    return joined.groupBy("month_end", *statuses).agg(F.count("*").alias("orgs"))
