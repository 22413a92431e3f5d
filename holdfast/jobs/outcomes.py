"""Evaluate historical scores against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.jobs.scoring import history_name
from holdfast.operators.outcomes import compute_tier_outcomes
from holdfast.panels import MASTER, require_stage
from holdfast.periods import DEFAULT_HORIZON, Calendar
from holdfast.sources.warehouse import MissingArtifactError, Warehouse

_SCORES_SCHEMA = "org_id string, cohort_month date, combined_score double, risk_tier int, rapid_escalation boolean"


def build_escalation_outcomes(
    warehouse: Warehouse, calendar: Calendar, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Store, export and return the ``compute_tier_outcomes`` result for the score history, which is not modified."""
    require_stage(warehouse, MASTER, calendar)
    if not warehouse.has(history_name(horizon)):
        raise MissingArtifactError(
            f"there is no {history_name(horizon)}; score or backfill first"
        )
    history = warehouse.read_partitions(history_name(horizon), _SCORES_SCHEMA)
    name = f"escalation_outcomes_{horizon}m"
    outcomes = warehouse.replace(
        name,
        compute_tier_outcomes(history, warehouse.read(MASTER), horizon),
        calendar.dates(),
    )
    warehouse.export_csv(name, outcomes.orderBy("period", "tier", "escalation"))
    return outcomes
