"""Queries for the scoring run and outreach preparation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.jobs import monthly, outcomes, publishing, stages, training
from holdfast.jobs.geography import site_coverage
from holdfast.operators import contacts, targets
from holdfast.operators.account_lists import owned_accounts
from holdfast.operators.org_panel import ORG_MONTH
from holdfast.panels import MASTER, Panels
from holdfast.periods import DEFAULT_CALENDAR, DEFAULT_HORIZON, Calendar
from holdfast.plans.models.queries import train_and_store_models
from holdfast.session import run_concurrently
from holdfast.sources.storage import materialize
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse

# The stored prediction columns that most consumers need.
PREDICTION_COLUMNS = """
    org_id cohort_month fleet_segment volume spend
    has_ineligible_account contact_account_id contact_rule
    hard_score silent_score combined_score hard_rank silent_rank risk_tier dominant_type
    volume_at_risk spend_at_risk priority_rank primary_reason primary_category secondary_category
    score_delta rapid_escalation journey_id channel
""".split()
OUTREACH_COLUMNS = """
    org_id cohort_month fleet_segment account_count account_ids volume spend
    contact_account_id contact_rule contact_program_id hard_score silent_score combined_score
    risk_tier priority_rank primary_category journey_id channel
""".split()


def scoring_cohort(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the active, non-churned customers for the latest month that has any."""
    panels = Panels.open(spark, data_dir, calendar)
    output_columns = [*ORG_MONTH, "status", "open_accounts", "volume"]
    scorable_df = targets.filter_scorable_rows(panels.labelled(panels.org_volumes()))
    candidates = materialize(
        scorable_df.select(*output_columns, "is_noise", "is_post_attrition")
    )
    scoring_month = targets.get_latest_scorable_month(candidates)
    return targets.build_scoring_cohort(
        candidates, panels.sources, scoring_month
    ).select(*output_columns)


def enriched_accounts(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Enrich each organization's accounts in the last complete month with eligibility, tier and site coverage."""
    sources = Sources.from_folder(spark, data_dir)
    org_accounts = owned_accounts(sources, calendar.complete_months(1), calendar)
    tier_lookup = contacts.build_program_tier_lookup(sources["program_tiers"])
    return contacts.enrich_accounts(
        org_accounts, sources["accounts"], tier_lookup, site_coverage(sources, calendar)
    )


def contact_accounts(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each organization's contact account and the rule that selected it."""
    return contacts.select_contact_accounts(
        enriched_accounts(spark, data_dir, calendar)
    )


def monthly_attrition_run(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Run the monthly pipeline from raw sources to the outreach list and return each output's row count."""
    sources = Sources.from_folder(spark, data_dir)
    return monthly.run_monthly_pipeline(sources, Warehouse.scratch(spark), calendar)
