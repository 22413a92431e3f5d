"""Assign customers to retention campaigns and count the customers in each campaign."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.bands import FLEET_SEGMENTS
from holdfast.functions.columns import map_lookup
from holdfast.operators.prioritization import RISK_TIERS

# Attrition reason categories. Campaigns exist for the first four.
USAGE = "Fuel Volume / Purchasing"
FEES = "Fee Related"
DECLINES = "Declines at Pump"
SERVICE = "Customer Service"
PROFILE = "Account Profile"
CAMPAIGN_CATEGORIES = [USAGE, FEES, DECLINES, SERVICE]

# Channels of the campaign system.
CALL_CHANNEL = "HIGH_PRIORITY_CALL"
SURVEY_CHANNEL = "EMAIL_PLUS_SURVEY"
PERSONALIZED_EMAIL_CHANNEL = "PERSONALIZED_EMAIL"
AUTOMATED_EMAIL_CHANNEL = "AUTOMATED_EMAIL"
PASSIVE_CONTENT_CHANNEL = "PASSIVE_CONTENT"
IMMEDIATE_ACTION_CHANNEL = "IMMEDIATE_ACTION"


class Journey(NamedTuple):
    journey_id: str
    channel: str
    treatment: str


# Journeys keyed by (risk tier, primary reason category).
JOURNEYS = {
    (1, USAGE): Journey(
        "T1-USAGE", SURVEY_CHANNEL, "Ask where the gallons went; offer a rebate"
    ),
    (1, FEES): Journey(
        "T1-FEE", CALL_CHANNEL, "Go through the recent fees by phone and offer relief"
    ),
    (1, DECLINES): Journey(
        "T1-PUMP", CALL_CHANNEL, "Find the cause of the declines and fix it on the call"
    ),
    (1, SERVICE): Journey(
        "T1-CS", CALL_CHANNEL, "Have one senior agent take over the open issues"
    ),
    (2, USAGE): Journey(
        "T2-USAGE", SURVEY_CHANNEL, "Ask how the fleet's fuel needs have changed"
    ),
    (2, FEES): Journey(
        "T2-FEE",
        AUTOMATED_EMAIL_CHANNEL,
        "Explain which payment settings avoid the fees charged",
    ),
    (2, DECLINES): Journey(
        "T2-PUMP",
        AUTOMATED_EMAIL_CHANNEL,
        "Send a checklist of card limits and prompts",
    ),
    (2, SERVICE): Journey(
        "T2-CS",
        PERSONALIZED_EMAIL_CHANNEL,
        "Follow up on the last case and name a contact",
    ),
    (3, USAGE): Journey(
        "T3-USAGE",
        PASSIVE_CONTENT_CHANNEL,
        "Show nearby network sites and their savings",
    ),
    (3, FEES): Journey(
        "T3-FEE", PASSIVE_CONTENT_CHANNEL, "Show the guide to billing and fees"
    ),
    (3, DECLINES): Journey(
        "T3-PUMP", PASSIVE_CONTENT_CHANNEL, "Show the guide to card controls"
    ),
    (3, SERVICE): Journey(
        "T3-CS", PASSIVE_CONTENT_CHANNEL, "Show the self-service help pages"
    ),
}
DEFAULT_JOURNEY = JOURNEYS[3, USAGE]
ESCALATION_JOURNEY = Journey(
    "RAPID-ESCALATION",
    IMMEDIATE_ACTION_CHANNEL,
    "Risk has jumped since the last run: reach out today",
)

_MATRIX_KEYS = ["fleet_segment", "risk_tier", "primary_category", "secondary_category"]


def with_journey(
    scored: DataFrame, journeys: Mapping[tuple[int, str], Journey] = JOURNEYS
) -> DataFrame:
    """Add ``journey_id``, ``channel`` and ``treatment``. An escalation overrides tier and reason."""
    journey_ids = {
        f"{tier} {category}": journey.journey_id
        for (tier, category), journey in journeys.items()
    }
    mapped_id = map_lookup(
        journey_ids, F.concat_ws(" ", "risk_tier", "primary_category")
    )
    escalation_id = F.when(F.col("rapid_escalation"), ESCALATION_JOURNEY.journey_id)
    all_journeys = [DEFAULT_JOURNEY, ESCALATION_JOURNEY, *journeys.values()]
    return scored.withColumn(
        "journey_id",
        F.coalesce(escalation_id, mapped_id, F.lit(DEFAULT_JOURNEY.journey_id)),
    ).withColumns(
        {
            "channel": map_lookup(
                {j.journey_id: j.channel for j in all_journeys}, "journey_id"
            ),
            "treatment": map_lookup(
                {j.journey_id: j.treatment for j in all_journeys}, "journey_id"
            ),
        }
    )


def build_segment_risk_matrix(outreach: DataFrame) -> DataFrame:
    """Count organizations per fleet segment, risk tier and reason category pair, including zero counts."""
    counts = outreach.groupBy(*_MATRIX_KEYS).agg(F.count("*").alias("org_count"))
    observed_categories = [
        F.collect_set(name) for name in ("primary_category", "secondary_category")
    ]
    categories = F.array_distinct(
        F.concat(F.lit(CAMPAIGN_CATEGORIES), *observed_categories)
    )
    grid = (
        counts.agg(categories.alias("categories"))
        .withColumn("fleet_segment", F.explode(F.lit(list(FLEET_SEGMENTS.least))))
        .withColumn("risk_tier", F.explode(F.lit(RISK_TIERS)))
        .withColumn("primary_category", F.explode("categories"))
        .withColumn("secondary_category", F.explode("categories"))
        .drop("categories")
    )
    return grid.join(counts, _MATRIX_KEYS, "left").fillna({"org_count": 0})


def pivot_risk_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot the matrix to one row per segment and tier and one column per category pair."""
    category_pair = F.concat_ws(" + ", "primary_category", "secondary_category")
    grouped = matrix.withColumn("pair", category_pair).groupBy(
        "fleet_segment", "risk_tier"
    )
    pivoted = grouped.pivot("pair").sum("org_count")
    return pivoted.orderBy(FLEET_SEGMENTS.position("fleet_segment"), "risk_tier")
