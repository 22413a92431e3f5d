"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def first_match(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) rules. Null conditions do not match."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def map_lookup(mapping: Mapping[Any, Any], key: ColumnOrName) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    map_col = F.create_map(
        *[F.lit(part) for entry in mapping.items() for part in entry]
    )
    return F.try_element_at(map_col, as_column(key))
