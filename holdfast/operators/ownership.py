"""Point-in-time mapping of accounts to the organizations that own them.

The history contains periods from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is
null for open-ended periods. Periods may be duplicated, overlap or leave gaps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnOrName, as_column, first_match
from holdfast.functions.dates import date_array
from holdfast.operators.ranking import SortedGroups
from holdfast.session import copartition_by_key

# Placeholder used in reports for accounts without an owner.
UNMAPPED = "UNMAPPED"

# How an anchor owner was selected, in order of preference.
_ANCHOR_BASES = ["current", "later", "earlier"]

# Sentinel end for open-ended periods, later than any source timestamp.
OPEN_END_TIMESTAMP = "TIMESTAMP_NTZ'+100000-01-01 00:00:00'"


def period_contains(timestamp: ColumnOrName) -> Column:
    """Return whether the row's ownership period contains ``timestamp``. Dates are evaluated at 00:00."""
    timestamp = as_column(timestamp)
    valid_to = F.col("valid_to")
    return (F.col("valid_from") <= timestamp) & (
        valid_to.isNull() | (valid_to > timestamp)
    )


def get_anchor_owners(history: DataFrame, anchor_date: date) -> DataFrame:
    """Select one owner per ``account_uri`` to backfill dates before the history is reliable.

    Prefers the owner on the anchor date, then the first owner after it, then the last owner before
    it; ``basis`` records which applied. Ties are broken by latest period end, then smallest id.
    """
    anchor = F.lit(anchor_date).cast("timestamp_ntz")
    starts_after_anchor = F.col("valid_from") > anchor
    sort_key = F.struct(
        first_match([(period_contains(anchor), 0), (starts_after_anchor, 1)], 2).alias(
            "basis"
        ),
        F.when(starts_after_anchor, F.col("valid_from")).alias("later_start"),
        # Null for open-ended periods, so they sort first.
        (anchor - F.col("valid_to")).alias("time_since_end"),
        "org_id",
    )
    anchor_owners = history.groupBy("account_uri").agg(F.min(sort_key).alias("best"))
    basis = F.get(F.lit(_ANCHOR_BASES), "best.basis").alias("basis")
    return anchor_owners.select("account_uri", "best.org_id", basis)


def _get_recorded_owners(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Collect the ``days`` covered by an ownership period for each account and owner."""
    return (
        history.withColumn("day", F.explode(date_array(days)))
        .filter(period_contains("day"))
        .groupBy("account_uri", "org_id")
        .agg(F.collect_set("day").alias("recorded_days"))
    )


def build_ownership_bridge(
    accounts: DataFrame,
    history: DataFrame,
    days: Sequence[date],
    anchor_date: date | None,
) -> DataFrame:
    """Build a bridge table with one row per account, day (``observed_on``) and owning ``org_id`` at 00:00.

    Days before the anchor date, if one is given, are ``backfilled`` with the anchor owner.
    Columns of ``accounts`` are passed through. Days are exploded after the join, so it shuffles only
    about two rows per account. In ``copartition_mode`` these rows are also repartitioned by
    ``account_id`` first, so that joins on account and month do not shuffle the exploded rows.
    """
    backfill_days = sorted({day for day in days if anchor_date and day < anchor_date})
    recorded_days = sorted(set(days).difference(backfill_days))
    owners = [_get_recorded_owners(history, recorded_days)] if recorded_days else []
    if backfill_days:
        null_recorded_days = F.lit(None).cast("array<date>").alias("recorded_days")
        owners.append(
            get_anchor_owners(history, anchor_date).select(
                "account_uri", "org_id", null_recorded_days
            )
        )
    account_owners = accounts.join(reduce(DataFrame.unionByName, owners), "account_uri")
    return copartition_by_key(account_owners, "account_id").select(
        *[name for name in accounts.columns if name != "account_uri"],
        F.explode(F.coalesce("recorded_days", date_array(backfill_days))).alias(
            "observed_on"
        ),
        "org_id",
        F.isnull("recorded_days").alias("backfilled"),
    )


def join_owner_as_of(
    df: DataFrame, timestamp_column: str, accounts: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each distinct row to every ``org_id`` that owned its account as of ``timestamp_column``.

    Ownership is not backfilled, and rows without an owner are dropped. This point-in-time join compares
    every row with every period of its account, so it is intended for monthly totals. Use
    ``aggregate_events_by_owner`` for raw events.
    """
    return (
        df.join(accounts.select("account_id", "account_uri"), "account_id")
        .join(history.distinct(), "account_uri")
        .filter(period_contains(timestamp_column))
        .select(*df.columns, "org_id")
        .distinct()
    )


def fill_open_period_ends(history: DataFrame) -> DataFrame:
    """Replace null ``valid_to`` values with ``OPEN_END_TIMESTAMP`` so that all period ends are comparable."""
    return history.withColumn(
        "valid_to", F.expr(f"coalesce(valid_to, {OPEN_END_TIMESTAMP})")
    )


def with_covered_to(history: DataFrame) -> DataFrame:
    """Return distinct non-empty periods with ``covered_to``, the latest end among preceding periods.

    Periods are grouped by all columns except ``valid_from`` and ``valid_to``.
    """
    boundary_columns = ["valid_from", "valid_to"]
    periods = fill_open_period_ends(history).filter(
        F.col("valid_from") < F.col("valid_to")
    )
    sorted_periods = SortedGroups.of(
        periods,
        [name for name in history.columns if name not in boundary_columns],
        boundary_columns,
    )
    return (
        sorted_periods.distinct()
        .with_earlier_max("covered_to", F.col("valid_to"))
        .rows.drop("copies")
    )
