"""Tests for the retrospective reports (score outcomes and the call audit) against hand-computed results."""

import pytest

from holdfast.operators.call_audit import call_feed_audit
from holdfast.operators.outcomes import compute_tier_outcomes
from tests.support import month, source, table, collect_sorted_tuples

HISTORY_SCHEMA = "org_id string, cohort_month date, combined_score double, risk_tier int, rapid_escalation boolean"
MASTER_SCHEMA = """
    org_id string, cohort_month date, immature_8m boolean, target_8m int, target_hard_8m int, target_silent_8m int
"""


def test_outcomes_count_mature_examples_in_every_group_and_total():
    history = [
        ("a", 0, 0.9, 1, True),
        ("b", 0, 0.5, 1, False),
        ("c", 0, 0.1, 3, False),
        ("a", 1, 0.3, 2, False),
    ]
    master = [
        ("a", 0, False, 1, 1, 1),
        *[(org, offset, False, 0, 0, 0) for org, offset in ("b0", "c0", "d0", "a1")],
    ]
    history, master = [*history, ("a", 2, 0.9, 1, True)], [
        *master,
        ("a", 2, True, 1, 1, 0),
    ]
    input_dfs = (
        table(schema, [(org, month(int(offset)), *rest) for org, offset, *rest in rows])
        for schema, rows in ((HISTORY_SCHEMA, history), (MASTER_SCHEMA, master))
    )
    actual = {
        row[:3]: row[3:] for row in compute_tier_outcomes(*input_dfs, 8).collect()
    }
    assert len(actual) == 3 * 12
    assert actual["2024-01", "1", "Rapid"] == pytest.approx(
        (1, 1, 1, 1, 1, 0.9, 3, 1 / 3, 3)
    )
    assert actual["All", "1", "All"] == pytest.approx(
        (2, 1, 1, 1, 0.5, 0.7, 4, 0.25, 2)
    )
    assert actual["2024-01", "2", "Other"] == (0, 0, 0, 0, None, None, 3, 1 / 3, None)
    assert actual["2024-02", "All", "All"] == (1, 0, 0, 0, 0, 0.3, 1, 0, None)


def test_empty_input_returns_only_zero_count_totals():
    outcomes_df = compute_tier_outcomes(
        table(HISTORY_SCHEMA, []), table(MASTER_SCHEMA, []), 8
    )
    assert (
        collect_sorted_tuples(
            outcomes_df, "period", "examples", "period_examples", "lift"
        )
        == [("All", 0, 0, None)] * 12
    )


def test_audit_counts_each_call_once_under_first_failed_check():
    old_call = {
        "feed": "old",
        "score": "n/a",
        "started_at": "2024-01-05",
        "case_id": 1,
        "duration_seconds": 90,
    }
    timestamps = {
        "created_at": "2024-07-01",
        "started_at": "2024-06-30 23:59:59",
        "ended_at": "2024-07-01 00:00:59",
    }
    new_call = {
        "feed": "new",
        "score": "1",
        "crm_account_id": 7,
        "queue_name": "US FLEET",
        **timestamps,
    }
    calls = [
        *[old_call] * 3,
        old_call | {"score": None, "duration_seconds": 1},
        old_call | {"duration_seconds": None, "case_id": 2},
        old_call | {"case_id": 2},
        old_call | {"case_id": None},
        old_call | {"feed": "OLD", "started_at": None},
        new_call,
        new_call | {"queue_name": None, "score": None},
    ]
    calls_df = source(
        "voice_calls",
        [
            {"call_id": call_id, **call}
            for call_id, call in [*enumerate(calls), (0, old_call)]
        ],
    )
    links = [
        (1, "9100000000001", 7),
        (1, "9100000000001", 7),
        (1, "9100000000002", None),
        (2, "not fleet", 7),
    ]
    cases_df = source(
        "support_cases",
        [
            dict(zip(("case_id", "account_id", "crm_account_id"), link))
            for link in links
        ],
    )
    assert collect_sorted_tuples(
        call_feed_audit(calls_df, cases_df, month(6), loop_calls=2)
    ) == [
        ("OLD", "Unknown", 1, 1, 1, 0, 0, 0, 0, 0, None, 0, 0),
        ("new", "2024-07", 2, 2, 0, 1, 0, 0, 0, 1, 1.0, 0, 0),
        ("old", "2024-01", 8, 7, 0, 0, 1, 1, 2, 3, 1.5, 2, 2),
    ]
