"""Tests for the master table's next-event lookup in each organization's status history."""

from itertools import product

from holdfast.operators.status import HARD_CLOSE, HEALTHY, SILENT
from holdfast.operators.targets import ALL_TARGETS, EVENT_STATUSES, build_master_table
from holdfast.periods import DEFAULT_CALENDAR, month_end, month_start
from tests.support import month, table

STATUS_SCHEMA = (
    "org_id string, month_end date, account_count bigint, open_accounts bigint, status string,"
    " flip_date date, attrition_date date"
)
STATUS_HISTORIES = {
    "lost": {14: HARD_CLOSE, 2: SILENT, 3: SILENT, 4: HEALTHY},
    "kept": {0: HEALTHY},
    "unknown": {},
}


def _build_master_table():
    cohort_dates = [
        None,
        *(
            day
            for offset in range(16)
            for day in (month(offset), month_end(month(offset)))
        ),
    ]
    statuses = [
        {"org_id": org_id, "month_end": month_end(month(offset)), "status": status}
        for org_id, history in STATUS_HISTORIES.items()
        for offset, status in history.items()
    ]
    panel = table(
        "org_id string, cohort_month date",
        list(product(STATUS_HISTORIES, cohort_dates)),
    )
    return build_master_table(panel, table(STATUS_SCHEMA, statuses), DEFAULT_CALENDAR)


def test_targets_flag_future_events_within_horizon():
    for row, target in product(_build_master_table().collect(), ALL_TARGETS):
        as_of, history = row.cohort_month, STATUS_HISTORIES[row.org_id]
        events = [
            month(offset)
            for offset, status in history.items()
            if status in EVENT_STATUSES[target.kind]
        ]
        expected = as_of is not None and any(
            as_of < event <= month_start(as_of, target.horizon) for event in events
        )
        assert row[target.column] == expected, (row, target)


def test_history_lookup_avoids_interpreted_lambda_functions(capsys):
    _build_master_table().explain("formatted")
    plan = capsys.readouterr().out
    assert "target_silent_8m" in plan and "lambdafunction" not in plan
