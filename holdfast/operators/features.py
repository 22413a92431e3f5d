"""Behavioural features for the organization panel. No feature uses future rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.bands import FLEET_SEGMENTS
from holdfast.functions.columns import is_true
from holdfast.functions.dates import month_diff
from holdfast.functions.numbers import safe_divide, divide_if_positive
from holdfast.functions.timeline import MonthlyWindow
from holdfast.operators.facts import CASE_COUNTS
from holdfast.operators.org_panel import ROLLUP_AGGREGATIONS, join_by_org

MONTHS = MonthlyWindow()

# Columns with lag features, and their offsets in rows.
LAGS = {"total_fees": (1, 2, 4), **dict.fromkeys(CASE_COUNTS, (1, 2))}

# Histories shorter than these are flagged. Year-over-year features need the longest.
HISTORY_LENGTHS = (6, 12, 15)

_FEE_RATIO = "try_divide(double(total_fees), revenue)"
_ATTEMPTS = "transactions + declines"


def _growth_factor(current: Column, baseline: Column) -> Column:
    """Return ``current / baseline``, or 1 (no change) when there is no positive baseline."""
    return divide_if_positive(current, baseline, otherwise=1.0)


def _decline_rate(window_size: int, skip: int = 0) -> Column:
    declines = MONTHS.last("sum", "declines", window_size, skip)
    return safe_divide(declines, MONTHS.last("sum", _ATTEMPTS, window_size, skip))


def with_history_features(rollup: DataFrame) -> DataFrame:
    """Add rolling volume and exposure, velocities, seasonality and lagged fees and cases.

    The last three features distinguish recurring inactivity from new inactivity: ``worst_mom_ratio``
    is the lowest month-over-month volume ratio of the past year, ``zero_volume_months`` counts the
    zero-volume months of the past two years, and ``is_seasonal`` flags zero volume 12 months ago
    followed by positive volume six months later.
    """
    rolling = rollup.withColumns(
        {
            **{
                f"volume_avg_{window_size}m": MONTHS.mean("volume", window_size)
                for window_size in (3, 6, 12)
            },
            "volume_max_3m": MONTHS.last("max", "volume", 3),
            "volume_sum_3m": MONTHS.last("sum", "volume", 3),
            "exposure_max_3m": MONTHS.last("max", "exposure", 3),
            "exposure_avg_6m": MONTHS.mean("exposure", 6),
            "volume_mom_ratio": _growth_factor(
                F.col("volume"), MONTHS.lag("volume", 1)
            ),
        }
    )
    recent_volume = F.col("volume_avg_3m")
    return rolling.withColumns(
        {
            "velocity_3v12": _growth_factor(recent_volume, F.col("volume_avg_12m")),
            "velocity_yoy": _growth_factor(
                recent_volume, MONTHS.mean("volume", 3, skip=12)
            ),
            **{
                f"{name}_lag{offset}": MONTHS.lag(name, offset)
                for name, offsets in LAGS.items()
                for offset in offsets
            },
            "worst_mom_ratio": MONTHS.last("min", "volume_mom_ratio", 12, skip=1),
            "zero_volume_months": MONTHS.last("sum", "int(volume = 0)", 24, skip=1),
            "is_seasonal": is_true(
                (MONTHS.lag("volume", 12) == 0) & (MONTHS.lag("volume", 6) > 0)
            ),
        }
    )


def ratio_features() -> dict[str, Column]:
    """Return ratio features that normalize for customer size."""

    def compute_blended_ratio(measure: str, window_size: int) -> Column:
        recent_avg = MONTHS.mean(measure, window_size)
        return safe_divide(recent_avg, (recent_avg + MONTHS.mean(measure, 12)) / 2)

    recent_volume = MONTHS.mean("volume", 3)
    return {
        "utilization": safe_divide("balance", "credit_limit"),
        "decline_rate": safe_divide("declines", F.expr(_ATTEMPTS)),
        "decline_rate_6m": _decline_rate(6, skip=1),
        "revenue_per_gallon": safe_divide("revenue", "volume"),
        "fee_ratio": F.expr(_FEE_RATIO),
        "fee_ratio_lag1": MONTHS.lag(_FEE_RATIO, 1),
        "cases_per_1k_gallons": safe_divide(F.col("cases") * 1000, recent_volume),
        "volume_vs_peak": safe_divide(recent_volume, MONTHS.earlier("max", "volume")),
        "gross_spend_blended_3m": compute_blended_ratio("gross_spend", 3),
        "gross_spend_blended_6m": compute_blended_ratio("gross_spend", 6),
        "volume_blended_3m": compute_blended_ratio("volume", 3),
        "transactions_blended_3m": compute_blended_ratio("transactions", 3),
    }


def trend_features() -> dict[str, Column]:
    """Return trend features for credit utilization, spend, support contacts, declines and fees."""

    def compute_growth_rate(measure: str, offset: int) -> Column:
        baseline = MONTHS.lag(measure, offset)
        return safe_divide(F.col(measure) - baseline, baseline)

    def compute_momentum(measure: str) -> Column:
        return safe_divide(MONTHS.mean(measure, 3), MONTHS.mean(measure, 6))

    baseline_utilization = safe_divide(
        MONTHS.mean("balance", 3), MONTHS.mean("credit_limit", 3)
    )
    return {
        "utilization_trend": safe_divide("balance", "credit_limit")
        - baseline_utilization,
        "spend_growth": compute_growth_rate("gross_spend", 1),
        "account_growth": compute_growth_rate("account_count", 6),
        "request_trend": compute_momentum("requests"),
        "case_trend": compute_momentum("cases"),
        "decline_trend": _decline_rate(3) - _decline_rate(6, skip=1),
        "limit_change": F.col("credit_limit") - MONTHS.mean("credit_limit", 6),
        "recent_fee_waiver": MONTHS.last("sum", "case_fee_waiver", 6) > 0,
        "fee_ratio_trend": F.expr(_FEE_RATIO)
        - MONTHS.last("avg", _FEE_RATIO, 3, skip=3),
    }


def short_history_flags() -> dict[str, Column]:
    """Flag rows where the organization's history to date is shorter than each of ``HISTORY_LENGTHS``."""
    return {
        f"short_history_{min_rows}m": MONTHS.position() < min_rows
        for min_rows in HISTORY_LENGTHS
    }


def activity_features() -> dict[str, Column]:
    """Return features for card usage frequency and the recency of activity and termination cases.

    A declined attempt counts as activity because it still shows purchase intent.
    """
    is_active = f"{_ATTEMPTS} > 0"

    def months_since(condition: str) -> Column:
        latest = MONTHS.earlier("max", f"if({condition}, cohort_month, NULL)")
        return month_diff("cohort_month", latest)

    row_number = MONTHS.position()
    # The array has one flag per month up to the current row, reversed so the latest comes first.
    last_active_pos = F.array_position(
        F.reverse(MONTHS.earlier("collect_list", is_active, skip=0)), True
    )
    months_since_termination = months_since("case_termination > 0")
    return {
        **{
            f"active_rate_{n}m": MONTHS.last("count_if", is_active, n) / n
            for n in (6, 12)
        },
        "inactive_streak": (
            F.when(last_active_pos > 0, last_active_pos).otherwise(row_number) - 1
        ).cast("int"),
        "months_since_active": months_since(is_active),
        "months_since_termination_case": months_since_termination,
        "had_termination_case": months_since_termination.isNotNull(),
        **short_history_flags(),
    }


def model_features(
    master: DataFrame, sentiment: DataFrame | Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add derived and sentiment features to the master table and drop the raw measures except volume.

    ``sentiment`` is a DataFrame of sentiment features, or a function that adds them to a panel.
    """
    reason_columns = [name for name in CASE_COUNTS if name != "cases"]
    raw_columns = [
        *ROLLUP_AGGREGATIONS["sum"],
        *(f"{name}_lag{n}" for name in reason_columns for n in LAGS[name]),
    ]
    features = master.withColumns(
        {
            "fleet_segment": FLEET_SEGMENTS.label("outstanding_cards"),
            "revenue_per_account": safe_divide("revenue", "status_account_count"),
            **ratio_features(),
            **trend_features(),
            **activity_features(),
        }
    ).drop(*set(raw_columns) - {"volume"})
    return (
        join_by_org(features, sentiment)
        if isinstance(sentiment, DataFrame)
        else sentiment(features)
    )
