"""Feature catalog: each model's feature set and the reason labels shown to retention staff."""

from __future__ import annotations

from typing import NamedTuple

from holdfast.operators.journeys import DECLINES, FEES, PROFILE, SERVICE, USAGE


class Reason(NamedTuple):
    category: str
    label: str


FEATURE_REASONS = {
    "gross_spend_blended_3m": Reason(USAGE, "Recent spend against its yearly level"),
    "decline_rate": Reason(DECLINES, "Share of attempts declined this month"),
    "decline_rate_6m": Reason(
        DECLINES, "Share of attempts declined in the past half year"
    ),
    "active_rate_12m": Reason(USAGE, "Months with card use in the past year"),
    "fee_ratio": Reason(FEES, "Fees as a share of this month's revenue"),
    "fee_ratio_lag1": Reason(FEES, "Fees as a share of last month's revenue"),
    "fee_ratio_trend": Reason(FEES, "Change in the share of fees"),
    "velocity_3v12": Reason(USAGE, "Recent gallons against the yearly mean"),
    "velocity_yoy": Reason(USAGE, "Recent gallons against a year ago"),
    "worst_mom_ratio": Reason(USAGE, "Deepest monthly fall of the past year"),
    "volume_avg_3m": Reason(USAGE, "Mean gallons of the last three months"),
    "volume_vs_peak": Reason(USAGE, "Recent gallons against the best month so far"),
    "case_trend": Reason(SERVICE, "Change in the number of support cases"),
    "cases_per_1k_gallons": Reason(SERVICE, "Support cases relative to gallons bought"),
    "account_count": Reason(PROFILE, "Number of accounts"),
    "cases_lag2": Reason(SERVICE, "Support cases two months ago"),
    "calls": Reason(SERVICE, "Support calls this month"),
    "poor_calls": Reason(SERVICE, "Unhappy support calls this month"),
    "months_since_termination_case": Reason(
        SERVICE, "Time since asking to close an account"
    ),
    "total_fees_lag1": Reason(FEES, "Fees charged last month"),
    "sentiment_avg_3m": Reason(SERVICE, "Mood on the calls of the last three months"),
    "sentiment_delta": Reason(SERVICE, "Change of mood on support calls"),
    "is_trucking": Reason(PROFILE, "Industry that runs trucks"),
    "is_small_biz": Reason(PROFILE, "Size of the business"),
    "has_contacted": Reason(SERVICE, "Contact with support this month"),
}
ALL_FEATURES = tuple(FEATURE_REASONS)


def _all_features_except(*excluded: str) -> tuple[str, ...]:
    return tuple(name for name in ALL_FEATURES if name not in excluded)


# Feature sets by attrition type. In silent attrition, revenue is already falling in the
# observation month, so the silent model uses the fee ratio lagged by one month.
FEATURES = {
    "HARD": _all_features_except(
        "fee_ratio_lag1", "velocity_yoy", "worst_mom_ratio", "volume_avg_3m"
    ),
    "SILENT": _all_features_except("fee_ratio"),
    "GENERAL": (
        "gross_spend_blended_3m",
        "decline_rate_6m",
        "active_rate_12m",
        "fee_ratio",
        "velocity_3v12",
        "is_trucking",
        "account_count",
        "cases_lag2",
        "total_fees_lag1",
    ),
}


def get_feature_reason(feature: str) -> Reason:
    """Return a feature's category and display label, defaulting to ``USAGE`` and its title-cased name."""
    return FEATURE_REASONS.get(feature) or Reason(
        USAGE, feature.replace("_", " ").title()
    )
