"""Contact eligibility and contact account selection for organizations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnOrName, first_match, is_true, coalesce_zero
from holdfast.functions.numbers import sum_amount
from holdfast.functions.text import ascii_lower, strip_quotes

UNKNOWN = "Unknown"

# The credit tag that allows retention offers.
ELIGIBLE_TAG = "risk eligible"

# Default priority for a program without a tier, and default number for an unnumbered tier.
NO_TIER_PRIORITY = 9999
NO_TIER_NUMBER = 9998

# Well-served thresholds: minimum sites within five miles and maximum distance to the nearest site.
WELL_SERVED_SITES = 3
WELL_SERVED_MILES = 2

# Another account is preferred when it has at least this many more sites within five miles.
SWITCH_MARGIN = 3
NO_SITE_MILES = 9999

# The rule codes that tell retention staff why an account was chosen.
ONLY_ACCOUNT = "R1"
WELL_SERVED = "R2"
BETTER_SERVED = "R3"
BEST_TIER = "R4"
NO_COVERAGE_DATA = "R5"
NO_ACCOUNT = "ERROR"

COVERAGE_SCHEMA = (
    "account_id string, closest_miles double, sites_5mi bigint, sites_25mi bigint,"
    " account_footprint string"
)
TIER_SCHEMA = "program_id string, tier string, tier_priority bigint"


def tier_priority(tier: ColumnOrName) -> Column:
    """Return a tier's contact priority, lowest first. A 'Universal' tier ranks ahead of its base tier."""
    name = ascii_lower(tier)
    number = F.regexp_extract(tier, "[0-9]+", 0).try_cast("long")
    base_priority = F.coalesce(
        F.try_multiply(number, F.lit(2)), F.lit(2 * NO_TIER_NUMBER)
    )
    priority = base_priority - name.endswith("universal").cast("long")
    return F.when(name.isNull() | name.isin("", "unknown"), NO_TIER_PRIORITY).otherwise(
        priority
    )


def build_program_tier_lookup(lines: DataFrame) -> DataFrame:
    """Build a lookup of tier and priority per program, keeping the last line for duplicate programs."""
    return (
        lines.filter((F.col("program_id") != "") & (F.col("tier") != ""))
        .groupBy(F.trim("program_id").alias("program_id"))
        .agg(F.trim(F.max_by("tier", "line_no")).alias("tier"))
        .withColumn("tier_priority", tier_priority("tier"))
    )


def get_credit_eligibility(accounts: DataFrame) -> DataFrame:
    """Derive eligibility from each account's maximum credit tag. Untagged accounts are ineligible."""
    tag = F.coalesce(F.array_max("eligibility_tags"), F.lit(UNKNOWN))
    return accounts.withColumns(
        {"eligibility": tag, "is_eligible": F.lower(F.trim(tag)) == ELIGIBLE_TAG}
    )


def enrich_accounts(
    org_accounts: DataFrame, accounts: DataFrame, tiers: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Add current eligibility, program tier and site coverage to one month's organization accounts."""
    eligibility = get_credit_eligibility(accounts).select(
        "account_id", "eligibility", "is_eligible"
    )
    site_coverage = coverage.select(
        "account_id", "closest_miles", "sites_5mi", "sites_25mi", "account_footprint"
    )
    unknown = F.lit(UNKNOWN)
    return (
        org_accounts.withColumn("program_id", strip_quotes("program_id"))
        .join(tiers.filter(F.col("program_id") != ""), "program_id", "left")
        .join(eligibility, "account_id", "left")
        .join(site_coverage, "account_id", "left")
        .select(
            "org_id",
            "account_id",
            "program_id",
            F.coalesce("tier", unknown).alias("tier"),
            F.coalesce("tier_priority", F.lit(NO_TIER_PRIORITY)).alias("tier_priority"),
            F.coalesce("eligibility", unknown).alias("eligibility"),
            is_true("is_eligible").alias("is_eligible"),
            "gross_spend",
            "volume",
            "closest_miles",
            coalesce_zero("sites_5mi").alias("sites_5mi"),
            coalesce_zero("sites_25mi").alias("sites_25mi"),
            F.coalesce("account_footprint", unknown).alias("account_footprint"),
        )
    )


def select_contact_accounts(enriched_accounts: DataFrame) -> DataFrame:
    """Return each organization's totals, eligibility, contact account and selection rule.

    The best-tier account is selected unless it has poor site coverage and another account has at
    least ``SWITCH_MARGIN`` more nearby sites. Both candidates are a ``min`` over a struct, so one
    partial aggregation finds them without collecting an organization's accounts. No runner-up is
    needed: if the best-tier account also has the best coverage, no other can meet the margin.
    """
    tier_sort_key = F.struct(
        "tier_priority", "account_id", "program_id", "sites_5mi", "closest_miles"
    )
    coverage_sort_key = F.struct(
        -F.col("sites_5mi"),
        "tier_priority",
        F.coalesce("closest_miles", F.lit(NO_SITE_MILES)),
        "account_id",
        "program_id",
        "sites_5mi",
    )
    candidates = enriched_accounts.groupBy("org_id").agg(
        sum_amount("volume").alias("volume"),
        sum_amount("gross_spend").alias("spend"),
        F.bool_or(~F.col("is_eligible")).alias("has_ineligible_account"),
        F.count("*").alias("accounts"),
        F.min(tier_sort_key).alias("senior"),
        F.min(coverage_sort_key).alias("served"),
    )
    sites = F.col("senior.sites_5mi")
    miles = F.col("senior.closest_miles")
    rules = [
        (F.col("accounts") == 1, ONLY_ACCOUNT),
        (miles.isNull(), NO_COVERAGE_DATA),
        ((sites >= WELL_SERVED_SITES) & (miles <= WELL_SERVED_MILES), WELL_SERVED),
        (F.col("served.sites_5mi") >= sites + SWITCH_MARGIN, BETTER_SERVED),
    ]

    def get_contact_field(field: str) -> Column:
        coverage_override = F.when(
            F.col("contact_rule") == BETTER_SERVED, F.col(f"served.{field}")
        )
        return coverage_override.otherwise(F.col(f"senior.{field}")).alias(
            f"contact_{field}"
        )

    return candidates.withColumn("contact_rule", first_match(rules, BEST_TIER)).select(
        "org_id",
        "volume",
        "spend",
        "has_ineligible_account",
        "contact_rule",
        get_contact_field("account_id"),
        get_contact_field("program_id"),
    )


def with_contacts(orgs: DataFrame, enriched_accounts: DataFrame) -> DataFrame:
    """Left join the ``select_contact_accounts`` columns. Organizations without accounts get rule ``NO_ACCOUNT``."""
    return orgs.join(
        select_contact_accounts(enriched_accounts), "org_id", "left"
    ).withColumns(
        {
            "volume": coalesce_zero("volume"),
            "spend": coalesce_zero("spend"),
            "has_ineligible_account": is_true("has_ineligible_account"),
            "contact_rule": F.coalesce("contact_rule", F.lit(NO_ACCOUNT)),
        }
    )
