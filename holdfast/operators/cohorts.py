"""Attrition time series and recovery curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import trunc_to_month, month_diff
from holdfast.functions.numbers import safe_divide
from holdfast.functions.timeline import MonthlyWindow
from holdfast.operators.status import FLIP, HARD_CLOSE, RISK, SILENT
from holdfast.periods import MonthSpan

_LOSS_COLUMNS = {
    FLIP: "flips",
    RISK: "involuntary",
    HARD_CLOSE: "hard_closes",
    SILENT: "silent",
}


def compute_attrition_timeseries(org_status: DataFrame, span: MonthSpan) -> DataFrame:
    """Count the organizations entering each attrition status for the first time, per month of ``span``."""
    status = F.col("status")
    return (
        org_status.filter(status.isin(*_LOSS_COLUMNS))
        .groupBy("org_id", "status")
        .agg(trunc_to_month(F.min("month_end")).alias("event_month"))
        .filter(span.holds("event_month"))
        .groupBy("event_month")
        .agg(
            *[
                F.count_if(status == name).alias(column)
                for name, column in _LOSS_COLUMNS.items()
            ]
        )
        .orderBy("event_month")
    )


def compute_recovery_curve(org_months: DataFrame, months: int = 6) -> DataFrame:
    """Compute how often purchases resume in each month after an organization's volume drops to zero.

    ``recovery_rate`` is the number of organizations purchasing in that exact month divided by total
    drops; ``cumulative_rate`` is the share of drops recovered by that month. The point where the
    cumulative rate plateaus indicates how long to wait before classifying a customer as silent.
    """
    window = MonthlyWindow()
    purchase_months = window.upcoming(
        "collect_list", "if(volume > 0, cohort_month, NULL)", months
    )
    drops = org_months.select(
        "org_id",
        "cohort_month",
        ((F.col("volume") == 0) & (window.lag("volume", 1) > 0)).alias("is_drop"),
        purchase_months.alias("buying_months"),
    ).filter("is_drop")
    purchase_offsets = F.transform(
        "buying_months", lambda month: month_diff(month, "cohort_month")
    )
    months_since_drop = F.col("months_since_drop")
    per_org = (
        drops.withColumn("waits", purchase_offsets)
        .withColumn("months_since_drop", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .groupBy("org_id", months_since_drop)
        .agg(
            F.count("*").alias("drops"),
            F.bool_or(F.array_contains("waits", months_since_drop)).alias("buys"),
            F.count_if(F.array_min("waits") <= months_since_drop).alias("ended"),
        )
    )
    total_drops = F.sum("drops")
    recovered_orgs = F.count_if("buys")
    return (
        per_org.groupBy(months_since_drop)
        .agg(
            total_drops.alias("drops"),
            recovered_orgs.alias("recovered_orgs"),
            safe_divide(recovered_orgs, total_drops).alias("recovery_rate"),
            safe_divide(F.sum("ended"), total_drops).alias("cumulative_rate"),
        )
        .orderBy(months_since_drop)
    )
