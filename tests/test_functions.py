from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdfast.functions import dates, geo, numbers, text
from holdfast.functions.bands import CARD_RANGES, FLEET_SEGMENTS, SIZE_SEGMENTS
from holdfast.functions.timeline import MonthlyWindow
from holdfast.periods import Calendar, MonthSpan
from tests.support import evaluate, month, table, values


def test_calendar_spans_are_derived_from_run_date():
    calendar = Calendar(
        run_date=date(2024, 3, 10), first_month=date(2023, 11, 1), status_months=3
    )
    assert calendar.panel_span.starts == [month(-2), month(-1), month(0), month(1)]
    assert calendar.status_span.ends == [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    assert calendar.complete_months(2).starts == [month(0), month(1)]
    assert Calendar(first_month=month(0), panel_months=2).panel_span.starts == [
        month(0),
        month(1),
    ]


def test_month_span_requires_at_least_one_month():
    with pytest.raises(ValueError, match="at least one month"):
        MonthSpan.between(month(1), month(0))


def test_month_span_is_half_open_interval():
    timestamps = [
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-02-29 23:59:59",
        "2024-03-01",
    ]
    in_span = evaluate(MonthSpan(month(0), 2).holds("x"), "timestamp_ntz", timestamps)
    assert in_span == [False, True, True, False]


def test_month_diff_counts_month_boundaries():
    diff_expr = dates.month_diff("x", F.lit(date(2024, 1, 31)))
    assert evaluate(diff_expr, "date", ["2024-02-01", "2024-01-01", "2022-12-31"]) == [
        1,
        0,
        -13,
    ]


def test_sentinel_dates_become_null():
    inputs = ["2999-12-31", "3000-01-01", "9999-12-31", None]
    assert evaluate(dates.nullify_sentinel_date("x"), "date", inputs) == [
        date(2999, 12, 31),
        None,
        None,
        None,
    ]


def test_date_from_key_parses_only_valid_yyyymmdd_keys():
    keys = [
        20240229,
        20230229,
        20231301,
        20240100,
        1240101,
        202301,
        0,
        -20240101,
        2**31 - 1,
        None,
    ]
    assert (
        evaluate(dates.date_from_key("x"), "int", keys)
        == [date(2024, 2, 29)] + [None] * 9
    )


def test_seconds_diff_truncates_timestamps_and_ignores_daylight_saving():
    calls = table(
        "started timestamp_ntz, ended timestamp_ntz",
        [
            ("2024-01-01 10:00:00.9", "2024-01-01 10:01:00.1"),
            ("2024-03-10 01:59:30", "2024-03-10 03:00:30"),
            ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00"),
        ],
    )
    durations = calls.select(dates.seconds_diff("ended", "started").alias("seconds"))
    assert values(durations, "seconds") == [60, 3660, 1]


def test_parse_bigint_rounds_half_away_from_zero():
    inputs = ["12.5", " 7 ", "-9.5", "2.49", "+.5", "3.", "1e3", "0" * 50 + "4"]
    assert evaluate(numbers.parse_bigint("x"), "string", inputs) == [
        13,
        7,
        -10,
        2,
        1,
        3,
        1000,
        4,
    ]


def test_unparseable_numbers_become_null():
    inputs = [
        "12+",
        "$5",
        "12,5",
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "5\n",
        None,
    ]
    assert evaluate(numbers.parse_double("x"), "string", inputs) == [None] * len(inputs)
    assert evaluate(numbers.parse_bigint("x"), "string", ["9" * 19, "9" * 60]) == [
        None,
        None,
    ]


def test_divide_and_round_handles_exact_ties():
    rounded = numbers.divide_and_round("x", F.lit(200))
    expected = ["0.01", "-0.01", "1.01", "0.00", "0.29", "45000000000000000.01"]
    dividends = [1, -1, 201, 0, 57, 9 * 10**18 + 1]
    assert evaluate(rounded, "bigint", dividends) == [
        Decimal(value) for value in expected
    ]


def test_division_handles_zero_and_null_divisors():
    divisors = [4, 0, -2, None]
    assert evaluate(numbers.safe_divide(F.lit(1), "x"), "int", divisors) == [
        0.25,
        None,
        -0.5,
        None,
    ]
    assert evaluate(
        numbers.divide_if_positive(F.lit(1), "x", 9.0), "int", divisors
    ) == [0.25, 9, 9, 9]


def test_report_number_formatting():
    amounts = ["1234.50", "-7.00", "1235.50", "12.25"]
    formatted = F.array(
        numbers.currency_text("x"),
        numbers.whole_number_text("x"),
        numbers.format_percent("x"),
    )
    assert evaluate(formatted, "decimal(38,2)", amounts) == [
        ["$1,234.50", "1,234", "1,234.5%"],
        ["$-7.00", "-7", "-7.0%"],
        ["$1,235.50", "1,236", "1,235.5%"],
        ["$12.25", "12", "12.2%"],
    ]


def test_text_cleaning():
    ids = [' "P-1" ', "\"'P-2'\"", "'\"P-3\"'", '" P-4"', None]
    assert evaluate(text.strip_quotes("x"), "string", ids) == [
        "P-1",
        "P-2",
        '"P-3"',
        " P-4",
        None,
    ]
    assert evaluate(text.ascii_lower("x"), "string", ["NETWORK É"]) == ["networK É"]


def test_ascii_lower_uses_translate_only_for_non_ascii_strings(monkeypatch):
    ascii_chars = "".join(map(chr, range(128)))
    inputs = [ascii_chars, ""]
    expected = [ascii_chars.lower(), ""]
    assert evaluate(text.ascii_lower("x"), "string", [*inputs, "ÉTÉ", None]) == [
        *expected,
        "ÉtÉ",
        None,
    ]
    monkeypatch.setattr(F, "translate", lambda *args: F.lit("translated"))
    assert evaluate(text.ascii_lower("x"), "string", [*inputs, "ÉTÉ"]) == [
        *expected,
        "translated",
    ]


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            FLEET_SEGMENTS,
            {0: "Unknown", 9: "Micro & Small", 250: "Mid Market", 251: "Enterprise"},
        ),
        (
            CARD_RANGES,
            {None: "Null cards", -1: "Null cards", 1000: "251-1000", 1001: "1000+"},
        ),
        (
            SIZE_SEGMENTS,
            {4: "Micro", 5: "Small", 25: "Small", 26: "Medium", 251: "Large"},
        ),
    ],
)
def test_band_boundaries(bands, expected):
    assert evaluate(bands.label("x"), "bigint", expected) == list(expected.values())


def test_grid_cells_floor_negative_coordinates():
    metro_cell = geo.to_parent_cell(geo.to_grid_cell("x"), geo.METRO)
    assert evaluate(metro_cell, "double", [0.0, 0.33, 0.34, -0.001, -0.34]) == [
        0,
        0,
        1,
        -1,
        -2,
    ]


def test_haversine_handles_antimeridian_and_antipodal_points():
    miles = geo.haversine_miles(F.lit(0.0), F.lit(179.5), F.lit(0.0), "x")
    actual = evaluate(miles, "double", [-179.5, -0.5, 179.5, None])
    assert actual == [
        pytest.approx(69.0936, 1e-6),
        pytest.approx(69.0936 * 180, 1e-6),
        0,
        None,
    ]


def test_rolling_mean_of_offsetting_amounts_is_exactly_zero():
    amounts = ["0.10", "0.20", "-0.30", None]
    panel = table(
        "org_id string, cohort_month date, volume decimal(18,2)",
        [("a", month(offset), amount) for offset, amount in enumerate(amounts)],
    )
    means = panel.withColumn("mean", MonthlyWindow().mean("volume", 3))
    assert values(means, "mean", "cohort_month") == [0.1, 0.15, 0.0, -0.05]


def test_fast_round_matches_spark_round(spark):
    edge_cases = "0D, -0D, -1e-9D, 5e-7D, 1e300D, 1234567.0000005D, double('NaN'), double('inf'), NULL"
    ties = (
        "(id + 0.5D) / 1e6D, -(id * 49999 + 0.5D) / 1e6D, (id * 49999 + 0.4989D) / 1e6D"
    )
    df = spark.range(20_000).selectExpr(
        f"explode(array({edge_cases}, {ties}, id / 7D, hash(id) / 3001D)) AS x"
    )
    actual = numbers.fast_round("x", 6).cast("string")
    expected = F.round("x", 6).cast("string")
    assert df.filter(~actual.eqNullSafe(expected)).count() == 0


def test_divide_and_round_uses_bigint_fast_path_and_stays_exact_for_large_values(
    capsys,
):
    magnitudes = [1, 3, 8, 200, 10**16 - 1, 10**16, 10**16 + 1, 10**25]
    pairs = [
        (sign * dividend, divisor)
        for dividend in (0, *magnitudes)
        for divisor in magnitudes
        for sign in (1, -1)
    ]
    rows = [(index, *pair) for index, pair in enumerate([*pairs, (None, 1), (1, None)])]
    df = table(
        f"number int, top {numbers.INTEGER_DECIMAL_TYPE}, bottom {numbers.INTEGER_DECIMAL_TYPE}",
        rows,
    ).repartition(2)
    result_df = df.withColumn("quotient", numbers.divide_and_round("top", "bottom"))
    expected = [
        Decimal(
            f"{'-' if dividend < 0 else ''}{(abs(dividend) * 200 + divisor) // (2 * divisor)}e-2"
        )
        for dividend, divisor in pairs
    ]
    assert values(result_df, "quotient", "number") == [*expected, None, None]
    result_df.explain()
    assert " div " in capsys.readouterr().out
