"""Tests for the organization panel: rollup, nested account lists, features, sentiment and targets."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdfast.operators import account_lists, features, sentiment, status, targets
from holdfast.operators.org_panel import ROLLUP_AGGREGATIONS, org_rollup
from holdfast.panels import Panels
from holdfast.periods import Calendar, month_end
from holdfast.sources.tables import MissingColumnError
from tests.support import (
    collect_by_key,
    month,
    sources,
    table,
    collect_sorted_tuples,
    values,
)

FLEET_ACCOUNT = "9100000000001"
SUMS_SCHEMA = ", ".join(f"{name} bigint" for name in ROLLUP_AGGREGATIONS["sum"])
STATUS_SCHEMA = (
    "org_id string, month_end date, status string, attrition_date date, flip_date date,"
    " account_count bigint, open_accounts bigint"
)


def _make_rollup(months=None, **series):
    """Build one organization's monthly rollup from the given series, defaulting other measures to zero."""
    rows = []
    for index, measures in enumerate(zip(*series.values())):
        cohort_month = month(months[index] if months else index)
        row = {"org_id": "a", "cohort_month": cohort_month, "account_count": 1}
        rows.append(
            row
            | dict.fromkeys(ROLLUP_AGGREGATIONS["sum"], 0)
            | dict(zip(series, measures))
        )
    return table(
        f"org_id string, cohort_month date, account_count bigint, {SUMS_SCHEMA}", rows
    )


def _make_two_account_panels(measures):
    """Build panels for one organization-month: two accounts, each with two activity rows holding `measures`."""
    source_tables = sources(
        accounts=[
            {"account_id": n, "account_uri": n, "open_date": month(0)}
            for n in ("a-1", "a-2")
        ],
        ownership_history=[(n, "a", "2020-01-01", None) for n in ("a-1", "a-2")],
        account_activity=[
            {"account_id": n, "activity_month": month(0), **measures}
            for n in ("a-1", "a-2") * 2
        ],
    )
    return Panels(
        source_tables, Calendar(month(1), first_month=month(0), status_months=2)
    )


def _collect_series(df, *columns):
    rows = df.select("cohort_month", *columns).orderBy("cohort_month").collect()
    return [[row[column] for row in rows] for column in columns]


def test_flags_roll_up_as_any_or_all():
    flags = [
        *ROLLUP_AGGREGATIONS["bool_or"],
        *ROLLUP_AGGREGATIONS["bool_and"],
        "is_active_month",
    ]
    schema = "org_id string, cohort_month date, tenure_months int, risk_grade_bucket string, "
    accounts_df = table(
        schema + ", ".join([*(f"{flag} boolean" for flag in flags), SUMS_SCHEMA]),
        [
            {
                "org_id": "a",
                "is_vip": True,
                "is_government": True,
                "risk_grade_bucket": "RG 4",
            },
            {"org_id": "a", "is_vip": False, "is_government": False, "is_fraud": True},
            {"org_id": "a", "risk_grade_bucket": "No RG", "exposure": 3},
            {"org_id": "b", "is_vip": False, "is_government": True},
        ],
    )
    columns = [
        "account_count",
        "is_vip",
        "is_government",
        "is_fraud",
        "risk_grade_bucket",
        "exposure",
    ]
    assert collect_by_key(org_rollup(accounts_df), "org_id", *columns) == {
        "a": (3, True, False, True, "RG 4", 3),
        "b": (1, False, True, None, None, None),
    }
    with pytest.raises(MissingColumnError, match="total_fees"):
        org_rollup(accounts_df.drop("total_fees"))


def test_totals_can_exceed_input_decimal_precision():
    max_amount = Decimal("9999999999999999.99")
    panels = _make_two_account_panels(
        {
            "volume": max_amount,
            "active_cards": 3,
            "outstanding_cards": 4,
            "transactions": 5,
        }
    )
    panel = panels.org_months(with_lists=True)
    assert collect_sorted_tuples(panel, "volume", "account_list.volume") == [
        (4 * max_amount, [2 * max_amount] * 2)
    ]

    rollup = status.build_status_rollup(panels.sources, panels.calendar)
    assert collect_sorted_tuples(rollup, "volume", *status.CARD_USAGE_COLUMNS) == [
        (0, 0, 0, 0),
        (4 * max_amount, 6, 8, 20),
    ]


def test_parses_account_list_exceeding_variant_size_limit(spark):
    entry_expr = """concat('{"volume":1.5,"account_id":"', n, '","remark":"', repeat('x', 100000), '"}')"""
    list_expr = f"concat('[', array_join(transform(sequence(id, 1399), n -> {entry_expr}), ','), ']') AS account_list"
    totals = account_lists.summarize_account_lists(
        spark.range(1, numPartitions=1).selectExpr(list_expr)
    )
    assert collect_sorted_tuples(totals) == [(True, 1400, 1400, 2100, 0)]


def test_parses_id_and_object_lists_and_treats_malformed_lists_as_empty():
    # These inputs are intentionally malformed.
    malformed = [
        '["a","b',
        '[{"account_id":"a"}] x',
        '["a"],["b"]',
        "{}",
        "null",
        "",
        "['a']",
        None,
    ]
    large_volume = Decimal("1234567890123456.78")
    valid = {
        "[]": (0, 0, 0, 0),
        '["007", "007", 12]': (3, 2, 0, 0),
        '["{odd", "{\\"account_id\\":1}", "1"]': (3, 3, 0, 0),
        '[{"account_id":"a","program_id":" \\"P\\" ","volume":1234567890123456.78},'
        '{"account_id":"b","program_id":"P","volume":null}, "c"]': (
            3,
            3,
            large_volume,
            1,
        ),
    }
    exported_df = table(
        "text string, account_list string", [(t, t) for t in (*malformed, *valid)]
    )
    totals = account_lists.summarize_account_lists(exported_df)
    expected = {text: (True, *counts) for text, counts in valid.items()}
    expected |= dict.fromkeys(malformed, (False, 0, 0, 0, 0))
    assert {row.text: row[1:] for row in totals.collect()} == expected


def test_history_features_use_neutral_defaults_without_history():
    panel = features.with_history_features(
        _make_rollup(volume=[0, 100, 25, 50], total_fees=[1, 2, 3, 4])
    )
    columns = [
        "volume_mom_ratio",
        "worst_mom_ratio",
        "zero_volume_months",
        "total_fees_lag2",
    ]
    assert _collect_series(panel, *columns, "velocity_yoy") == [
        [1, 1, 0.25, 2],
        [None, 1, 1, 0.25],
        [None, 1, 1, 1],
        [None, None, 1, 2],
        [1, 1, 1, 1],
    ]


def test_year_over_year_velocity_and_seasonality():
    panel = features.with_history_features(_make_rollup(volume=[30, 30, 0, *[10] * 12]))
    velocity, seasonal = _collect_series(panel, "velocity_yoy", "is_seasonal")
    assert velocity[11:] == pytest.approx([1, 1 / 3, 1 / 3, 0.5])
    assert seasonal == [False] * 14 + [True]


def test_streaks_count_rows_and_recency_counts_calendar_months():
    panel = _make_rollup(
        months=[0, 1, 2, 3, 7, 8],
        transactions=[0, 0, 1, 0, 0, 0],
        declines=[0, 0, 0, 0, 0, 2],
        case_termination=[0, 1, 0, 0, 1, 0],
    ).withColumns(features.activity_features())
    columns = [
        "inactive_streak",
        "months_since_active",
        "months_since_termination_case",
    ]
    assert _collect_series(panel, *columns, "short_history_6m") == [
        [0, 1, 0, 1, 2, 0],
        [None, None, None, 1, 5, 6],
        [None, None, 1, 2, 6, 1],
        [True] * 5 + [False],
    ]


def test_ratio_and_trend_features_with_decreasing_volume():
    rollup = _make_rollup(
        volume=[250] * 3 + [150] * 6 + [50] * 3,
        declines=[0] * 11 + [10],
        transactions=[10] * 12,
    )
    panel = rollup.withColumns(
        {**features.ratio_features(), **features.trend_features()}
    )
    latest = panel.orderBy(F.desc("cohort_month")).first()
    assert (latest.volume_blended_3m, latest.volume_vs_peak) == (0.5, 0.2)
    assert (latest.decline_rate, latest.decline_rate_6m, latest.decline_trend) == (
        0.5,
        0,
        0.25,
    )
    assert (
        latest.utilization
        is latest.fee_ratio
        is latest.spend_growth
        is latest.case_trend
        is None
    )


def test_features_do_not_leak_future_data():
    def compute_features(num_months):
        series = {
            name: [n * 7 % 11 for n in range(num_months)]
            for name in ROLLUP_AGGREGATIONS["sum"]
        }
        feature_exprs = (
            features.ratio_features()
            | features.trend_features()
            | features.activity_features()
        )
        return collect_sorted_tuples(
            features.with_history_features(_make_rollup(**series)).withColumns(
                feature_exprs
            )
        )

    assert compute_features(20)[:16] == compute_features(16)


def test_rolling_sentiment_weights_calls_equally():
    totals = table(
        "org_id string, cohort_month date, calls bigint, scored_calls bigint, poor_calls bigint,"
        " sentiment_sum decimal(38,0)",
        [
            ("a", month(0), 2, 2, 1, 20),
            ("a", month(2), 1, 1, 0, 40),
            ("a", month(5), 1, 0, 0, 0),
        ],
    )
    rolling_df = sentiment.compute_rolling_sentiment(
        _make_rollup(volume=[0] * 6), totals
    )
    assert _collect_series(
        rolling_df, "sentiment_avg_3m", "sentiment_delta", "has_contacted"
    ) == [
        [10, 10, 20, 40, 40, 20],
        [0, 10, 20, -20, -20, 0],
        [True, False, True, False, False, True],
    ]


def test_calls_switch_from_old_to_new_feed_at_cutover():
    def make_old_call(call_id, started_at, score, seconds=60):
        feed_fields = {"feed": "old", "case_id": 1, "duration_seconds": seconds}
        return {
            "call_id": call_id,
            "started_at": started_at,
            "score": score,
            **feed_fields,
        }

    def make_new_call(call_id, day, score, queue="US FLEET"):
        timestamps = {
            "created_at": day,
            "started_at": day,
            "ended_at": f"{day} 00:01:00",
        }
        feed_fields = {"feed": "new", "crm_account_id": 7, "queue_name": queue}
        return {"call_id": call_id, "score": score, **timestamps, **feed_fields}

    valid_calls = [
        make_old_call(1, "2024-05-31", "-9.5"),
        make_new_call(2, "2024-06-01", "n/a"),
        make_new_call(3, "2024-06-02", "51"),
    ]
    excluded_calls = [
        make_old_call(4, "2024-06-01", "0"),
        make_old_call(5, "2024-05-01", "0", seconds=59),
        make_old_call(6, "2024-05-01", None),
        make_new_call(7, "2024-05-31", "0"),
        make_new_call(8, "2024-06-01", "0", queue="fleet"),
    ]
    cases = [
        {"case_id": 1, "crm_account_id": 7, "account_id": n}
        for n in [FLEET_ACCOUNT, "91"] * 2
    ]
    source_tables = sources(
        accounts=[{"account_id": FLEET_ACCOUNT}, {"account_id": "9100000000002"}],
        voice_calls=[*valid_calls, *valid_calls, *excluded_calls],
        support_cases=cases,
    )
    calls = sentiment.build_unified_calls(
        source_tables["voice_calls"], source_tables["support_cases"], month(5)
    )
    assert collect_by_key(calls, "call_id", "sentiment", "sentiment_tier") == {
        1: (-10, "High Risk / Poor"),
        2: (None, None),
        3: (51, "Excellent / Good"),
    }
    trailing_df = sentiment.compute_trailing_call_features(
        source_tables, Calendar(month(5), call_cutover=month(5))
    )
    assert collect_sorted_tuples(trailing_df) == [
        (FLEET_ACCOUNT, 2, 1, True, -10),
        ("9100000000002", 0, 0, False, 20),
    ]


def test_targets_are_forward_looking_and_include_events_without_panel_rows():
    statuses = table(
        STATUS_SCHEMA,
        [
            {"org_id": "a", "month_end": month_end(month(1)), "status": status.FLIP},
            {"org_id": "a", "month_end": month_end(month(4)), "status": status.HEALTHY},
            ("a", month_end(month(5)), status.SILENT, month_end(month(5)), None, 1, 1),
            ("a", month_end(month(9)), status.HARD_CLOSE, month(9), None, 1, 0),
        ],
    )
    master = targets.build_master_table(
        _make_rollup(volume=[0] * 7), statuses, Calendar(date(2024, 9, 15))
    )
    columns = [
        "target_silent_3m",
        "target_hard_8m",
        "target_3m",
        "is_event",
        "is_noise",
    ]
    assert _collect_series(master, *columns, "is_post_attrition", "immature_3m") == [
        [0, 0, 1, 1, 1, 0, 0],
        [0, 1, 1, 1, 1, 1, 1],
        [0, 0, 1, 1, 1, 0, 1],
        [None, False, None, None, False, True, None],
        [False, True] + [False] * 5,
        [False] * 6 + [True],
        [False] * 6 + [True],
    ]
    delayed_calendar = Calendar(date(2024, 9, 15), extra_maturity_months=2)
    delayed_master = targets.build_master_table(
        _make_rollup(volume=[0] * 7), statuses, delayed_calendar
    )
    assert (
        values(delayed_master, "immature_3m", "cohort_month")
        == [False] * 4 + [True] * 3
    )


def test_target_rejects_unsupported_horizon():
    with pytest.raises(ValueError, match="horizon"):
        targets.Target("HARD", 5)
