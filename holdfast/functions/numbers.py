"""Numeric parsing, division and formatting helpers that tolerate invalid input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnOrName, as_column

# Money and gallons are summed as exact decimals, so totals do not depend on row order.
AMOUNT_TYPE = "decimal(38,2)"
INTEGER_DECIMAL_TYPE = "decimal(38,0)"

# Integers up to this magnitude can be divided to two decimal places without 64-bit overflow.
_SMALL_INTEGER_LIMIT = 10**16

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})? *\z"


def _numeric_text_or_null(text: ColumnOrName) -> Column:
    """Return the text if it is a decimal number, else null. A plain Spark cast would accept 'NaN' or '1d'."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text)


def parse_double(text: ColumnOrName) -> Column:
    """Parse free text as a double. Returns null for invalid input such as words or decimal commas."""
    return _numeric_text_or_null(text).try_cast("double")


def parse_bigint(text: ColumnOrName) -> Column:
    """Parse free text as a bigint, rounding half away from zero. Returns null on invalid input or overflow."""
    return _numeric_text_or_null(text).try_cast(INTEGER_DECIMAL_TYPE).try_cast("long")


def sum_amount(value: ColumnOrName) -> Column:
    """Return the exact aggregate sum of an amount, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(AMOUNT_TYPE)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is zero or null."""
    return F.try_divide(as_column(dividend).cast("double"), divisor)


def divide_if_positive(
    dividend: ColumnOrName, divisor: ColumnOrName, otherwise: float
) -> Column:
    """Return the quotient if the divisor is positive, else ``otherwise``."""
    return F.when(as_column(divisor) > 0, safe_divide(dividend, divisor)).otherwise(
        otherwise
    )


def fast_round(value: ColumnOrName, decimals: int) -> Column:
    """Round a double to a small number of decimal places, matching Spark's ``round``.

    Spark's ``round`` does a slow decimal string conversion, so it is only used as a fallback for
    large values and values close to a tie.
    """
    value, scale = as_column(value), 10.0**decimals
    scaled = value * scale
    use_fast_path = (F.abs(scaled) < 1e12) & (F.abs(scaled - F.rint(scaled)) < 0.499)
    return F.when(use_fast_path, F.rint(scaled) / scale + 0.0).otherwise(
        F.round(value, decimals)
    )


def divide_and_round(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero to two decimal places.

    Integer arithmetic detects ties such as 1/200 exactly.
    Decimal division is slow, so it is only used for values too large for bigint arithmetic.
    """
    dividend = as_column(dividend).cast(INTEGER_DECIMAL_TYPE)
    divisor = as_column(divisor).cast(INTEGER_DECIMAL_TYPE)
    fits_long = dividend.between(
        -_SMALL_INTEGER_LIMIT, _SMALL_INTEGER_LIMIT
    ) & divisor.between(1, _SMALL_INTEGER_LIMIT)
    numer = dividend.try_cast("long")
    denom = divisor.try_cast("long")
    hundredths = F.call_function(
        "div", numer * 200 + F.signum(numer).cast("long") * denom, denom * 2
    )
    fast_quotient = (hundredths * F.lit(Decimal("0.01"))).cast(AMOUNT_TYPE)
    scaled_numer = F.abs(dividend) * 200 + divisor
    scaled_denom = divisor * 2
    abs_quotient = (
        (scaled_numer - scaled_numer % scaled_denom) / scaled_denom / 100
    ).cast(AMOUNT_TYPE)
    return (
        F.when(fits_long, fast_quotient)
        .when(dividend < 0, -abs_quotient)
        .otherwise(abs_quotient)
    )


def currency_text(amount: ColumnOrName) -> Column:
    """Format an amount as currency, e.g. '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def whole_number_text(value: ColumnOrName) -> Column:
    """Format a number as an integer, rounding half to even, e.g. '1,234'."""
    return F.format_number(F.bround(value), 0)


def format_percent(percent: ColumnOrName) -> Column:
    """Format a percentage to one decimal place, e.g. '12.5%'."""
    return F.concat(F.format_number(F.bround(percent, 1), 1), F.lit("%"))
