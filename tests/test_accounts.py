"""Tests for account attributes, monthly measures and the account-month panel."""

from datetime import date

from holdfast.operators import accounts, facts
from holdfast.operators.account_panel import MEASURE_TABLES, account_months
from holdfast.periods import MonthSpan
from tests.support import (
    collect_by_key,
    month,
    source,
    sources,
    collect_sorted_tuples,
    values,
)


def test_customer_accounts_require_known_type_and_id_format():
    rows = [
        ("0123456789", None),
        ("9100000000001", "Contract"),
        ("7-1", "Account"),
        ("9100000000002", "account"),
        ("9100000000003 ", "Account"),
        ("9100000000004", "Prospect"),
    ]
    accounts_df = source(
        "accounts",
        [{"account_id": n, "account_type": account_type} for n, account_type in rows],
    )
    assert values(accounts.filter_customer_accounts(accounts_df), "account_id") == [
        n for n, _ in rows[:3]
    ]


def test_account_universe_filters_by_date_and_derives_flags():
    defaults = {"open_date": "1980-01-01", "class_code": "V"}
    rows = [
        {
            **defaults,
            "account_id": "a",
            "partner": "HOUSE x",
            "national_id": "n",
            "industry_code": "48",
        },
        {
            **defaults,
            "account_id": "b",
            "partner": " House",
            "national_id": "b",
            "is_government": False,
        },
        {**defaults, "account_id": "closed", "closed_date": "2023-12-31"},
        {"account_id": "ancient", "open_date": "1979-12-31"},
        {"account_id": "undated"},
    ]
    universe = accounts.build_account_universe(source("accounts", rows), month(0))
    flags = collect_by_key(
        universe, "account_id", "is_own_brand", "is_vip", "is_government", "is_trucking"
    )
    assert flags == {"a": (True, True, True, True), "b": (False, False, False, False)}


def test_applications_are_aggregated_per_field():
    applications = [
        {
            "credit_score": "699.5",
            "fleet_size": "12+",
            "risk_grade": " 4 ",
            "fraud_flag": True,
        },
        None,
        {
            "credit_score": "80",
            "risk_grade": "",
            "fraud_decision": "Declined",
            "campaign_type": "Ad",
        },
    ]
    rows = [
        {
            "account_id": "a",
            "applications": applications,
            "acquisition": {"campaign_type": " Mail "},
        },
        {
            "account_id": "b",
            "applications": [{"fraud_flag": True, "risk_grade": "6"}, {}],
        },
        {"account_id": "c", "applications": [None]},
    ]
    profile = accounts.build_application_profile(source("accounts", rows))
    columns = [
        "credit_score",
        "fleet_size",
        "risk_grade",
        "risk_grade_bucket",
        "campaign_type",
    ]
    assert collect_by_key(profile, "account_id", *columns, "is_fraud") == {
        "a": (700, None, "4", "No RG", "Mail", True),
        "b": (None, None, "6", "RG 5-7", None, False),
    }


def test_reopened_account_is_open_and_retains_previous_closure():
    closure = {"closed_date": "2024-01-20", "attrition_type": "Voluntary"}
    activity = [
        {
            "account_id": "a",
            "activity_month": month(0),
            "loaded_on": "2024-06-01",
            **closure,
        },
        {
            "account_id": "a",
            "activity_month": month(1),
            "loaded_on": "2024-03-01",
            **closure,
        },
        {"account_id": "a", "activity_month": month(1), "loaded_on": "2024-03-09"},
    ]
    activity[-1]["closed_date"] = "9999-12-31"
    assert collect_sorted_tuples(
        accounts.get_account_closures(source("account_activity", activity))
    ) == [("a", month(1), None, None, date(2024, 1, 20), "Voluntary", None)]


def test_credit_risk_aggregates_all_rows_of_latest_business_date():
    def make_receivable(
        account_id, day, aged_balance, days_past_due, recourse_code=None
    ):
        position = {
            "aged_balance": aged_balance,
            "days_past_due": days_past_due,
            "recourse_code": recourse_code,
        }
        return {
            "account_id": account_id,
            "business_date": date(2024, 1, day),
            **position,
        }

    rows = [
        make_receivable("at the limit", 31, 175, 60),
        make_receivable("not overdue", 31, 176, 59),
        make_receivable("two rows", 30, 100, None),
        make_receivable("two rows", 30, 90, 60),
        make_receivable("recovered", 5, 900, 90, "82"),
        make_receivable("recovered", 6, None, None, "li"),
        make_receivable("bankrupt", 1, None, None, "LB"),
    ]
    receivables = facts.get_month_end_receivables(source("receivables_daily", rows))
    assert collect_by_key(
        receivables, "account_id", "exposure", "days_past_due", "credit_risk"
    ) == {
        "at the limit": (175, 60, False),
        "not overdue": (176, 59, False),
        "two rows": (190, 60, True),
        "recovered": (0, None, False),
        "bankrupt": (0, None, True),
    }


def test_revenue_line_counts_toward_every_matching_category():
    lines = [
        ("Interest on LATE FEES", 10),
        ("Late Fee refund", -3),
        (None, 5),
        ("service fee", None),
    ]
    rows = [("a", "2024-01-09", "code", category, amount) for category, amount in lines]
    totals = facts.monthly_revenue_and_fees(source("revenue_lines", rows))
    columns = ["revenue", "late_fees", "interest", "service_fee", "total_fees"]
    assert collect_sorted_tuples(totals, *columns) == [(12, 10, 10, 0, 10)]


def test_cases_count_once_per_reason():
    case_reasons = [
        (1, None),
        (2, "Dispute"),
        (2, "DISPUTES"),
        (2, "Termination"),
        (3, "Fees "),
        (4, "a PUMP"),
    ]
    rows = [
        (case_id, "a", None, reason, "Closed", "2024-01-05")
        for case_id, reason in case_reasons
    ]
    counts = facts.monthly_case_counts(source("support_cases", rows)).first().asDict()
    assert {
        name: count
        for name, count in counts.items()
        if isinstance(count, int) and count
    } == {
        "requests": 6,
        "closed_requests": 6,
        "cases": 4,
        "cases_not_termination": 3,
        "case_null": 1,
        "case_dispute": 1,
        "case_termination": 1,
        "case_pump": 1,
        "case_other": 1,
    }


def test_bureau_reports_are_compared_by_calendar_month():
    reports = [
        ("2023-10-20", 4),
        ("2024-01-05", 9),
        ("2024-01-06", 5),
        ("2024-01-06", None),
    ]
    rows = [
        {"account_id": "a", "updated_at": day, "trade_accounts": n}
        for day, n in reports
    ]
    changes = facts.bureau_changes(
        source("bureau_reports", rows), MonthSpan(month(0), 6)
    )
    columns = [
        f"bureau_trade_accounts{suffix}"
        for suffix in ("", "_3m_ago", "_change_3m", "_change_6m")
    ]
    assert collect_by_key(changes, "cohort_month", "bureau_hit", *columns) == {
        month(0): (True, 5, 4, 1, 5),
        month(3): (False, None, 5, -5, -4),
    }


def test_panel_is_dense_from_account_open_month():
    source_tables = sources(
        accounts=[
            {"account_id": "a", "open_date": "2024-02-29", "closed_date": "2024-05-01"}
        ],
        account_activity=[
            {
                "account_id": "a",
                "activity_month": "2024-03-01",
                "volume": 8,
                "transactions": 1,
            },
            {
                "account_id": "a",
                "activity_month": "2024-03-31",
                "volume": -3,
                "outstanding_cards": 10,
            },
        ],
    )
    panel = account_months(source_tables, MonthSpan(month(0), 6), month(0))
    columns = [
        "tenure_months",
        "volume",
        "outstanding_cards",
        "is_small_biz",
        "closed_next_3m",
    ]
    assert collect_sorted_tuples(panel, *columns, "exposure", "bureau_hit") == [
        (0, 0, None, True, False, None, False),
        (1, 5, 10, False, True, None, False),
        (2, 0, None, True, True, None, False),
        (3, 0, None, True, True, None, False),
        (4, 0, None, True, False, None, False),
    ]


def test_unselected_case_reasons_are_pruned_from_plan(capsys):
    case_reasons = [(1, "Termination"), (2, "a PUMP"), (2, "Fees")]
    source_tables = sources(
        accounts=[{"account_id": "a", "open_date": month(0)}],
        support_cases=[
            (case_id, "a", None, reason, "Closed", "2024-01-05")
            for case_id, reason in case_reasons
        ],
    )
    counts = account_months(
        source_tables, MonthSpan(month(0)), month(0), MEASURE_TABLES
    ).select("cases", "case_termination")
    counts.explain("formatted")
    plan = capsys.readouterr().out
    assert "termination" in plan and "fraud" not in plan
    assert collect_sorted_tuples(counts) == [(2, 1)]


def test_total_fees_uses_single_aggregate_and_matches_sum_of_categories(capsys):
    lines = [
        ("a", "LATE FEES on Service Fee", "10.01"),
        ("a", "delivery fee", "-3"),
        ("a", None, "5"),
    ]
    lines += [
        ("b", "rebate", "7"),
        ("c", "late fees", None),
        *[("d", "late fees service fee", "9" * 16)] * 9,
    ]
    rows = [
        (account_id, "2024-01-09", "code", category, amount)
        for account_id, category, amount in lines
    ]
    totals = facts.monthly_revenue_and_fees(source("revenue_lines", rows))
    expected = totals.selectExpr(
        "account_id", "late_fees + service_fee + delivery_fee AS total_fees"
    )
    fees = totals.select("account_id", "total_fees")
    fees.explain()
    assert capsys.readouterr().out.count("partial_sum") == 1
    assert fees.dtypes == expected.dtypes and collect_sorted_tuples(
        fees
    ) == collect_sorted_tuples(expected)
    assert [str(total) for _, total in collect_sorted_tuples(fees)] == [
        "17.02",
        "0.00",
        "0.00",
        f"{18 * int('9' * 16)}.00",
    ]
