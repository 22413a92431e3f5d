"""Tests for contact account selection, ranks, tiers, escalation and journey routing."""

import pytest
from holdfast.operators import contacts, journeys
from holdfast.sources.delimited import read_delimited
from tests.support import (
    evaluate,
    collect_by_key,
    month,
    source,
    table,
    collect_sorted_tuples,
    values,
)

SCORES_SCHEMA = (
    "org_id string, cohort_month date, volume decimal(38,2), spend decimal(38,2),"
    " hard_score double, silent_score double"
)

# Case name -> ([(tier priority, miles to closest site, sites within 5 miles)], expected rule, expected account index).
CONTACT_CASES = {
    "alone": ([(9, None, 0)], "R1", 0),
    "no coverage data": ([(1, None, 0), (2, 0.1, 9)], "R5", 0),
    "well served": ([(2, 0.1, 9), (1, 2.0, 3)], "R2", 1),
    "dense but far": ([(1, 2.1, 3), (3, 0.5, 6), (2, 4.0, 6), (2, 3.0, 6)], "R3", 3),
    "only a little better": ([(1, 1.0, 1), (2, 0.1, 3)], "R4", 0),
    "best tier is best served": ([(1, 3.0, 9), (1, 0.1, 4)], "R4", 0),
}


def test_tier_priorities():
    tiers = [
        "Tier 1 Universal",
        "Tier 1",
        "tier 10 v2",
        "UNKNOWN",
        "",
        "Gold",
        "Universal",
        "9" * 30,
    ]
    expected = [1, 2, 20, 9999, 9999, 19996, 19995, 19996]
    assert evaluate(contacts.tier_priority("x"), "string", tiers) == expected


def test_program_tier_lookup_uses_last_valid_row():
    rows = [
        (2, " P ", " Tier 2 "),
        (1, "P", "Tier 1"),
        (3, "P", ""),
        (4, "p", " "),
        (5, None, "x"),
    ]
    lookup_df = contacts.build_program_tier_lookup(source("program_tiers", rows))
    assert collect_sorted_tuples(lookup_df) == [("P", "Tier 2", 4), ("p", "", 9999)]


def test_eligibility_uses_only_lexicographic_max_tag():
    tags_by_id = {
        "a": [None, "RISK ELIGIBLE ", "Hold"],
        "b": ["Risk Eligible", "Watch"],
        "c": [],
        "d": None,
    }
    accounts_df = source(
        "accounts",
        [
            {"account_id": key, "eligibility_tags": tags}
            for key, tags in tags_by_id.items()
        ],
    )
    eligibility = collect_by_key(
        contacts.get_credit_eligibility(accounts_df), "account_id", "is_eligible"
    )
    assert eligibility == {"a": True, "b": False, "c": False, "d": False}


def test_contact_rules():
    rows = [
        (name, str(index), f"P{index}", *account, index != 3, 1, 2)
        for name, (accounts, _, _) in CONTACT_CASES.items()
        for index, account in enumerate(accounts)
    ]
    enriched_df = table(
        "org_id string, account_id string, program_id string, tier_priority bigint,"
        " closest_miles double, sites_5mi bigint, is_eligible boolean, volume int, gross_spend int",
        rows,
    )
    contacts_by_org = collect_by_key(
        contacts.select_contact_accounts(enriched_df), "org_id"
    )
    for name, (accounts, rule, index) in CONTACT_CASES.items():
        count = len(accounts)
        assert contacts_by_org[name][1:] == (
            count,
            2 * count,
            count > 3,
            rule,
            str(index),
            f"P{index}",
        )


def test_journeys_route_by_tier_and_reason_unless_rapid_escalation():
    expected = {
        (1, journeys.FEES, False): ("T1-FEE", "HIGH_PRIORITY_CALL"),
        (2, journeys.SERVICE, False): ("T2-CS", "PERSONALIZED_EMAIL"),
        (2, journeys.DECLINES, False): ("T2-PUMP", "AUTOMATED_EMAIL"),
        (1, journeys.PROFILE, False): ("T3-USAGE", "PASSIVE_CONTENT"),
        (1, None, False): ("T3-USAGE", "PASSIVE_CONTENT"),
        (3, journeys.USAGE, True): ("RAPID-ESCALATION", "IMMEDIATE_ACTION"),
    }
    scored_df = table(
        "risk_tier int, primary_category string, rapid_escalation boolean", expected
    )
    routed_rows = journeys.with_journey(scored_df).collect()
    assert {row[:3]: (row.journey_id, row.channel) for row in routed_rows} == expected
    assert all(row.treatment for row in routed_rows)
