"""Account-level attributes that do not vary by month."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import first_match, is_true
from holdfast.functions.dates import date_from_key, nullify_sentinel_date
from holdfast.functions.numbers import parse_bigint
from holdfast.functions.text import ascii_lower

# Earlier opening dates are data errors.
MIN_OPEN_DATE = date(1980, 1, 1)

# Partner name prefix that identifies the company's own card brands.
OWN_BRAND_PREFIX = "house"
VIP_CLASS = "V"

# Account types that are customers, as opposed to prospects.
CUSTOMER_TYPES = ("Account", "Contract")

# Two-digit NAICS sectors whose businesses operate trucks.
TRUCKING_SECTORS = ("11", "21", "23", "31", "32", "33", "42", "48", "49")

# Credit risk grade buckets, in ascending order.
NO_RISK_GRADE = "No RG"
RISK_GRADES = {"RG 1-3": ("1", "2", "3"), "RG 4": ("4",), "RG 5-7": ("5", "6", "7")}
RISK_GRADE_BUCKETS = [NO_RISK_GRADE, *RISK_GRADES]

_APPLICATION_NUMERIC_FIELDS = (
    "credit_score",
    "bureau_score",
    "approved_limit",
    "fleet_size",
    "years_in_business",
)


def has_valid_number() -> Column:
    """Check whether ``account_id`` matches a format issued by the card platforms."""
    return F.col("account_id").contains("-") | F.length("account_id").isin(10, 13)


def filter_customer_accounts(accounts: DataFrame) -> DataFrame:
    """Filter to the accounts that count towards an organization's attrition status."""
    account_type = F.col("account_type")
    is_customer = account_type.isNull() | account_type.isin(*CUSTOMER_TYPES)
    return accounts.filter(is_customer & has_valid_number())


def filter_accounts_in_scope(accounts: DataFrame, first_month: date) -> DataFrame:
    """Filter to accounts with a valid opening date that were not closed before the first panel month."""
    closed_date = F.col("closed_date")
    not_closed_before_start = closed_date.isNull() | (closed_date >= first_month)
    return accounts.filter(
        (F.col("open_date") >= MIN_OPEN_DATE) & not_closed_before_start
    )


def account_attribute_columns() -> dict[str, Column]:
    """Return expressions over ``accounts`` for lifecycle dates and brand, VIP, government and industry flags."""
    is_vip = (F.col("class_code") == VIP_CLASS) & (
        F.col("national_id") != F.col("account_id")
    )
    return {
        "open_date": F.col("open_date"),
        "closed_date": nullify_sentinel_date("closed_date"),
        "acquisition_year": F.year("open_date"),
        "acquisition_month": F.month("open_date"),
        "is_own_brand": is_true(ascii_lower("partner").startswith(OWN_BRAND_PREFIX)),
        "is_vip": is_true(is_vip),
        "is_government": F.coalesce("is_government", F.lit(True)),
        "is_trucking": is_true(
            F.substring("industry_code", 1, 2).isin(*TRUCKING_SECTORS)
        ),
    }


def build_account_universe(accounts: DataFrame, first_month: date) -> DataFrame:
    """Return the in-scope accounts with their attributes."""
    attributes = account_attribute_columns()
    return (
        filter_accounts_in_scope(accounts, first_month)
        .withColumns(attributes)
        .select("account_id", *attributes)
    )


def application_attribute_columns() -> dict[str, Column]:
    """Return expressions for each field's maximum across an account's manually entered credit applications.

    The applications are nested in the account's row, so no shuffle is needed. All values are null
    for an account without applications.
    """
    applications = F.array_compact("applications")

    def max_of(extractor: Callable[[Column], Column]) -> Column:
        return F.array_max(F.transform(applications, extractor))

    def max_numeric(field: str) -> Column:
        return max_of(lambda application: parse_bigint(application[field]))

    def get_risk_bucket(application: Column) -> Column:
        rules = [
            (application["risk_grade"].isin(*grades), name)
            for name, grades in RISK_GRADES.items()
        ]
        return first_match(rules, NO_RISK_GRADE)

    def get_campaign_type(application: Column) -> Column:
        return F.trim(
            F.coalesce(application["campaign_type"], "acquisition.campaign_type")
        )

    def passes_fraud_check(application: Column) -> Column:
        return ~is_true(
            (application["fraud_decision"] == "Declined") | application["fraud_flag"]
        )

    return {
        **{field: max_numeric(field) for field in _APPLICATION_NUMERIC_FIELDS},
        "risk_grade": F.nullif(
            max_of(lambda application: F.trim(application["risk_grade"])), F.lit("")
        ),
        "risk_grade_bucket": max_of(get_risk_bucket),
        "campaign_type": max_of(get_campaign_type),
        "fraud_decision": max_of(
            lambda application: F.trim(application["fraud_decision"])
        ),
        "sales_type": max_of(lambda _: F.trim("acquisition.sales_type")),
        "campaign_tactic": max_of(lambda _: F.trim("acquisition.campaign_tactic")),
        "is_fraud": ~max_of(passes_fraud_check),
    }


def build_application_profile(accounts: DataFrame) -> DataFrame:
    """Return the application attributes of accounts that have applied for credit."""
    attributes = application_attribute_columns()
    applicants = accounts.filter(
        F.exists("applications", lambda application: application.isNotNull())
    )
    return applicants.withColumns(attributes).select("account_id", *attributes)


def closure_state() -> Column:
    """Return an activity row's closure state as a struct, ordered so that ``max`` selects the latest state."""
    closed_date = nullify_sentinel_date("closed_date").alias("closed_date")
    return F.struct("activity_month", "loaded_on", closed_date, "attrition_type")


def get_account_closures(activity: DataFrame) -> DataFrame:
    """Return each account's closure date, attrition type and program.

    ``closed_date`` and ``attrition_type`` come from the latest row, so a reopened account is
    open. The ``max_`` columns cover all historical closures, matching the finance reports.
    """
    latest = activity.groupBy("account_id").agg(
        F.max(closure_state()).alias("state"),
        F.max(nullify_sentinel_date("closed_date")).alias("max_closed_date"),
        F.max("attrition_type").alias("max_attrition_type"),
        F.max("program_id").alias("program_id"),
    )
    return latest.selectExpr(
        "account_id",
        "state.activity_month AS last_month",
        "state.closed_date",
        "state.attrition_type",
        "max_closed_date",
        "max_attrition_type",
        "program_id",
    )


def get_first_purchase_dates(purchase_lines: DataFrame) -> DataFrame:
    """Return each account's first fuel purchase date, ignoring lines without a valid date."""
    return (
        purchase_lines.filter(F.col("volume") > 0)
        .groupBy("account_id")
        .agg(F.min(date_from_key("date_key")).alias("first_purchase_date"))
        .filter(F.col("first_purchase_date").isNotNull())
    )


def days_to_first_purchase() -> Column:
    return F.datediff("first_purchase_date", "open_date").alias(
        "days_to_first_purchase"
    )


def compute_first_purchase(purchase_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each account's first purchase date and the days from opening to that purchase."""
    first_purchases = get_first_purchase_dates(purchase_lines).join(
        accounts, "account_id", "left"
    )
    return first_purchases.select(
        "account_id", "first_purchase_date", days_to_first_purchase()
    )
