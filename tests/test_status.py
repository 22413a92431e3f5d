from datetime import date, timedelta

import pytest

from holdfast.operators import status
from holdfast.periods import month_end
from tests.support import collect_by_key, month, table

MONTH_END = date(2024, 6, 30)
STEADY_YEAR_VOLUMES = [100] * 12

# Case name: (monthly volumes, index of the evaluated month, expected is_silent, overrides of the defaults).
SILENT_CASES = {
    "sudden stop": ([100, 0, 0, 0, 5], 3, True, {}),
    "recovers": ([100, 0, 0, 0, 0, 0, 0, 6], 3, False, {}),
    "recovers too late": ([100, 0, 0, 0, 0, 0, 0, 0, 6], 3, True, {}),
    "stop too short": ([100, 0, 0], 2, False, {}),
    "between the two stop rules": ([100, 0, 0, 0, 0], 4, False, {}),
    "long stop": ([100, 0, 0, 0, 0, 0, 0], 6, True, {"raised": True}),
    "limit was raised": ([100, 0, 0, 0], 3, False, {"raised": True}),
    "too young": ([100, 0, 0, 0], 3, False, {"tenure": 5}),
    "never bought": ([0], 0, True, {}),
    "newly tracked": ([0, 0, 0, 0, 0], 4, False, {"start": 24}),
    "tracked long enough": ([0, 0, 0, 0, 0, 0], 5, True, {"start": 24}),
    "halved": ([*STEADY_YEAR_VOLUMES, 50], 12, True, {}),
    "almost halved": ([*STEADY_YEAR_VOLUMES, "50.01"], 12, False, {}),
    "low season": ([60, *STEADY_YEAR_VOLUMES[1:], 40], 12, False, {}),
    "halved within a year": ([*STEADY_YEAR_VOLUMES[1:], 10], 11, False, {}),
}

# Case name: (open accounts, days since the last closure, flags that are set, expected status).
STATUS_CASES = {
    "nothing wrong": (1, None, [], status.HEALTHY),
    "closed 30 days ago": (0, 30, ["is_silent"], status.HARD_CLOSE),
    "closed 31 days ago": (0, 31, [], status.GRAVEYARD),
    "silent": (1, 10, ["is_silent"], status.SILENT),
    "carries on": (1, 120, ["credit_risk"], status.FLIP),
    "carried on long ago": (1, 121, [], status.HEALTHY),
    "converted": (0, 5, ["conversion_close", "involuntary_close"], status.FLIP),
    "in arrears": (1, None, ["credit_risk", "is_silent"], status.RISK),
    "closed by force": (1, 5, ["involuntary_close"], status.RISK),
}


@pytest.fixture(scope="module")
def silent_flags():
    rows = []
    for name, (volumes, evaluated_index, _, overrides) in SILENT_CASES.items():
        for index, volume in enumerate(volumes):
            credit_limit = (
                1001 if overrides.get("raised") and index == evaluated_index else 1000
            )
            period_end = month_end(month(overrides.get("start", 0) + index))
            rows.append(
                (
                    name,
                    period_end,
                    volume,
                    overrides.get("tenure", 6),
                    credit_limit,
                    index == evaluated_index,
                )
            )
    rollup = table(
        "org_id string, month_end date, volume decimal(38,2), max_tenure bigint,"
        " credit_limit decimal(38,2), is_judged boolean",
        rows,
    )
    return collect_by_key(
        status.with_silent_flag(rollup, month(24)).filter("is_judged"),
        "org_id",
        "is_silent",
    )


@pytest.fixture(scope="module")
def statuses():
    flags = ["is_silent", "credit_risk", "involuntary_close", "conversion_close"]
    rows = []
    for name, (
        open_accounts,
        days_since_closure,
        active_flags,
        _,
    ) in STATUS_CASES.items():
        closed_date = (
            None
            if days_since_closure is None
            else MONTH_END - timedelta(days_since_closure)
        )
        rows.append(
            (
                name,
                MONTH_END,
                2,
                open_accounts,
                closed_date,
                *[flag in active_flags for flag in flags],
            )
        )
    columns = (
        "org_id string, month_end date, account_count bigint, open_accounts bigint"
    )
    schema = f"{columns}, last_closed_date date, " + ", ".join(
        f"{flag} boolean" for flag in flags
    )
    return collect_by_key(status.classify_status(table(schema, rows)), "org_id")


@pytest.mark.parametrize("name", SILENT_CASES)
def test_silent_rules(silent_flags, name):
    assert silent_flags[name] is SILENT_CASES[name][2]


@pytest.mark.parametrize("name", STATUS_CASES)
def test_status_rules(statuses, name):
    assert statuses[name].status == STATUS_CASES[name][3]


def test_flip_and_attrition_dates_depend_on_status(statuses):
    dates = {
        name: (row.flip_date, row.attrition_date) for name, row in statuses.items()
    }
    assert dates["converted"] == (date(2024, 6, 25), None)
    assert dates["closed by force"] == (None, date(2024, 6, 25))
    assert dates["closed 30 days ago"] == (None, date(2024, 5, 31))
    assert dates["silent"] == (None, MONTH_END)
    assert dates["in arrears"] == dates["closed 31 days ago"] == (None, None)
