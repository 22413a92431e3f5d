from datetime import date

import pytest

from holdfast.operators import cohorts, quality, reconciliation, status
from holdfast.operators.reconciliation import ChurnScope, ReportPeriod
from holdfast.periods import MonthSpan, month_end
from tests.support import collect_by_key, month, table, collect_sorted_tuples

BASE, REPORT = month(0), month(12)

# Account ID: (org ID, own-brand flag, outstanding cards, closed date, attrition type).
ACCOUNTS = {
    "left": ("gone", True, 2, "2024-06-01", "Voluntary"),
    "its partner card": ("gone", False, 40, None, None),
    "one of two": ("stays", True, 1, "2025-01-31", None),
    "the other": ("stays", True, 9, "2025-02-01", None),
    "forced": (None, True, 3, "2024-06-01", "Involuntary"),
    "ownerless": (None, True, 500, None, None),
    "closed in the base month": ("early", True, 1, "2024-01-31", None),
}


@pytest.fixture(scope="module")
def inputs():
    panel, closures, owners = [], [], []
    for account_id, (
        org_id,
        is_own_brand,
        cards,
        closed_date,
        attrition_type,
    ) in ACCOUNTS.items():
        closures.append((account_id, closed_date, attrition_type))
        for cohort_month in (BASE, REPORT):
            panel.append((account_id, cohort_month, is_own_brand, cards, 1, 10, 5))
            owners += [(account_id, cohort_month, org_id)] if org_id else []
    return (
        table(
            "account_id string, cohort_month date, is_own_brand boolean, outstanding_cards bigint,"
            " active_cards bigint, volume decimal(18,2), revenue decimal(18,2)",
            panel,
        ),
        table(
            "account_id string, max_closed_date date, max_attrition_type string",
            closures,
        ),
        table("account_id string, cohort_month date, org_id string", owners),
    )


def _collect_churn_by_account(inputs, **scope):
    churn = reconciliation.classify_account_churn(
        *inputs, [REPORT], ChurnScope(**scope)
    )
    return collect_by_key(
        churn, "account_id", "org_id", "churn_class", "org_card_range"
    )


def test_churn_is_partial_when_org_retains_an_account(inputs):
    assert _collect_churn_by_account(inputs) == {
        "left": ("gone", "complete", "2"),
        "one of two": ("stays", "partial", "10-25"),
        "forced": ("UNMAPPED", "complete", "3-4"),
    }


def test_churn_options(inputs):
    options = {"cards": "active_cards", "keep_partner_accounts": True}
    assert _collect_churn_by_account(
        inputs, **options, left_out_types=("Involuntary", "Conversion")
    ) == {
        "left": ("gone", "partial", "2"),
        "one of two": ("stays", "partial", "2"),
    }


def test_closed_account_with_two_owners_is_counted_once(inputs):
    panel, closures, owners = inputs
    shared_owners = owners.union(
        table(owners.schema.toDDL(), [("left", BASE, "stays")])
    )
    master = table(
        "org_id string, cohort_month date, status string",
        [("gone", REPORT, status.GRAVEYARD), ("stays", REPORT, status.HEALTHY)],
    )
    period = ReportPeriod(BASE, REPORT)
    report = reconciliation.summarize_closed_accounts_by_status(
        panel, closures, shared_owners, master, period
    )
    assert [tuple(row) for row in report.collect()] == [
        (reconciliation.NO_STATUS, 2, 20, 10),
        (status.HEALTHY, 1, 10, 5),
        (status.GRAVEYARD, 1, 10, 5),
    ]


@pytest.mark.parametrize(
    ("first_status", "expected"),
    [(status.HEALTHY, (1, 10, 5)), (status.SILENT, (2, 10, 5))],
)
def test_shared_account_is_counted_once_if_any_owner_is_silent(first_status, expected):
    base_month = date(2026, 3, 1)
    report_month = date(2026, 4, 1)
    panel = table(
        "account_id string, cohort_month date, is_own_brand boolean, volume int, revenue int",
        [
            ("shared", base_month, True, 10, 5),
            ("partner", base_month, False, 7, 7),
            ("shared", report_month, True, 1, 1),
        ],
    )
    owners = table(
        "account_id string, cohort_month date, org_id string",
        [
            ("shared", base_month, "o1"),
            ("shared", base_month, "o2"),
            ("partner", base_month, "o2"),
        ],
    )
    statuses = [("o1", report_month, first_status), ("o2", report_month, status.SILENT)]
    master = table("org_id string, cohort_month date, status string", statuses)
    impact = reconciliation.compute_silent_attrition_impact(
        panel, owners, master, ReportPeriod(base_month, report_month)
    )
    assert collect_sorted_tuples(impact) == [expected]


def test_summaries_are_zero_filled_when_there_is_no_churn(inputs):
    empty_churn = reconciliation.classify_account_churn(*inputs, [month(40)])
    by_range = reconciliation.summarize_churn_by_range(empty_churn, [month(40)])
    assert (
        collect_sorted_tuples(by_range, "revenue", "partial_volume_pct")
        == [(0, 0)] * 22
    )
    by_segment = reconciliation.summarize_churn_by_segment(empty_churn, [month(40)])
    assert collect_sorted_tuples(by_segment) == [
        (date(2027, 5, 31), "Total", 0, 0, 0, "$0.00", "0")
    ]


def test_attrition_timeseries_counts_only_first_occurrence_of_status():
    status_history = [
        ("a", 0, status.SILENT),
        ("a", 2, status.SILENT),
        ("a", 3, status.HARD_CLOSE),
        ("b", 3, status.SILENT),
        ("b", 4, status.SILENT),
        ("c", 2, status.HEALTHY),
    ]
    statuses = table(
        "org_id string, month_end date, status string",
        [
            (org_id, month_end(month(offset)), status_name)
            for org_id, offset, status_name in status_history
        ],
    )
    series = cohorts.compute_attrition_timeseries(statuses, MonthSpan(month(1), 12))
    assert collect_sorted_tuples(series) == [(month(3), 0, 0, 1, 1)]


def test_recovery_rate_divides_recovered_orgs_by_volume_drops():
    volumes = {
        "twice": {0: 10, 1: 0, 2: 5, 3: 0, 4: 5},
        "gap": {0: 1, 1: 0, 4: 2},
        "lost": {0: 1, 1: 0},
    }
    panel = table(
        "org_id string, cohort_month date, volume int",
        [
            (org_id, month(n), volume)
            for org_id, series in volumes.items()
            for n, volume in series.items()
        ],
    )
    curve = cohorts.compute_recovery_curve(panel, months=3)
    assert collect_sorted_tuples(curve) == [
        (1, 4, 1, 0.25, 0.5),
        (2, 4, 0, 0, 0.5),
        (3, 4, 2, 0.5, 0.75),
    ]
    assert cohorts.compute_recovery_curve(panel.filter("volume > 0")).isEmpty()


def test_join_coverage_aligns_month_starts_with_month_ends():
    panel = table(
        "org_id string, cohort_month date",
        [("a", month(0)), ("a", month(1)), ("b", month(0))],
    )
    statuses = table(
        "org_id string, month_end date", [("a", month_end(month(n))) for n in (1, 2, 3)]
    )
    assert collect_sorted_tuples(
        quality.compute_stage_join_coverage(panel, statuses)
    ) == [(3, 3, 6, 1, 2, 2)]
    assert collect_sorted_tuples(
        quality.compute_stage_join_coverage(panel.limit(0), statuses.limit(0))
    ) == [(0,) * 6]
