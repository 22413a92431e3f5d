"""Monthly event totals attributed to the account's owner at event time.

Joining events to ownership periods would pair every event of a high-volume account with each of its
periods. Instead, a period gets the monthly totals from its start month (inclusive) to its end month
(exclusive), minus the start month's events before the start, plus the end month's events before the
end. Event-level processing is needed only for months in which an account's ownership changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import coalesce_zero
from holdfast.functions.dates import trunc_to_month
from holdfast.operators.facts import ACCOUNT_MONTH, is_decline
from holdfast.operators.ownership import OPEN_END_TIMESTAMP, UNMAPPED, with_covered_to
from holdfast.operators.ranking import SortedGroups
from holdfast.operators.skew import salted_join
from holdfast.sources.storage import materialize


def _sum_counts(
    df: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in count_columns]
    )


def _build_signed_periods(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Build the periods whose events are added to an owner (``sign`` 1) or subtracted from ``UNMAPPED`` (-1).

    Periods with the same account, owner and sign never overlap.
    """
    signed_owners_expr = f"stack(2, org_id, 1, '{UNMAPPED}', -1) AS (org_id, sign)"
    return (
        with_covered_to(
            history.selectExpr(
                "account_uri", signed_owners_expr, "valid_from", "valid_to"
            )
        )
        .withColumn("valid_from", F.greatest("valid_from", "covered_to"))
        .filter(F.col("valid_from") < F.col("valid_to"))
        .join(accounts, "account_uri")
        .select("account_id", "org_id", "sign", "valid_from", "valid_to")
    )


def _join_full_months(monthly_totals: DataFrame, periods: DataFrame) -> DataFrame:
    start_month = trunc_to_month("valid_from")
    end_month = trunc_to_month("valid_to")
    month = F.col("cohort_month")
    return monthly_totals.join(
        periods.filter(start_month < end_month), "account_id"
    ).filter((start_month <= month) & (month < end_month))


def _compute_partial_month_counts(
    events: DataFrame,
    monthly_totals: DataFrame,
    periods: DataFrame,
    count_columns: Sequence[str],
) -> DataFrame:
    """For each period boundary, sum the counts of earlier events in the same month."""
    boundaries_expr = "stack(2, valid_from, -sign, valid_to, sign) AS (moment, sign)"
    boundaries = (
        periods.selectExpr("account_id", "org_id", boundaries_expr)
        .filter(f"moment < {OPEN_END_TIMESTAMP}")
        .withColumn("cohort_month", trunc_to_month("moment"))
        .filter(F.col("moment") > F.col("cohort_month"))
    )
    boundary_months = boundaries.select(*ACCOUNT_MONTH).distinct()
    key_counts = monthly_totals.withColumnRenamed("events", "count")
    affected_events = salted_join(
        events, boundary_months, ACCOUNT_MONTH, "moment", key_counts=key_counts
    )
    events_and_boundaries = affected_events.unionByName(
        boundaries, allowMissingColumns=True
    )
    timeline = materialize(
        _sum_counts(events_and_boundaries, boundaries.columns, count_columns)
    ).withColumn("is_event", F.isnull("sign"))
    sorted_timeline = SortedGroups.of(timeline, ACCOUNT_MONTH, ["moment", "is_event"])
    running_totals = sorted_timeline.with_sums(
        {name: F.col(name) for name in count_columns}
    ).filter(~F.col("is_event"))
    return running_totals.withColumns(
        {name: F.col(f"{name}_so_far") for name in count_columns}
    )


def aggregate_events_by_owner(
    events: DataFrame,
    timestamp_column: str,
    count_columns: Sequence[str],
    accounts: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Count ``events`` and sum their ``count_columns`` per owner, account and month.

    An event counts once for each owner, or for ``UNMAPPED`` if it has none. Ownership is not backfilled.
    """
    dated_events = events.select(
        "account_id",
        trunc_to_month(timestamp_column).alias("cohort_month"),
        F.col(timestamp_column).alias("moment"),
        F.lit(1).alias("events"),
        *count_columns,
    )
    count_columns = ["events", *count_columns]
    monthly_totals = materialize(
        _sum_counts(dated_events, ACCOUNT_MONTH, count_columns)
    )
    periods = materialize(_build_signed_periods(accounts, history))
    terms = [
        monthly_totals.withColumns({"org_id": F.lit(UNMAPPED), "sign": F.lit(1)}),
        _join_full_months(monthly_totals, periods),
        _compute_partial_month_counts(
            dated_events, monthly_totals, periods, count_columns
        ),
    ]
    keys = ["org_id", *ACCOUNT_MONTH]
    signed_terms = [
        term.selectExpr(*keys, *[f"sign * {name} AS {name}" for name in count_columns])
        for term in terms
    ]
    return _sum_counts(
        reduce(DataFrame.unionByName, signed_terms), keys, count_columns
    ).filter(F.col("events") > 0)


def aggregate_declines_by_owner(
    authorizations: DataFrame, accounts: DataFrame, history: DataFrame
) -> DataFrame:
    """Count card authorization attempts, accounts with attempts, and declines per owner and month."""
    attempts = authorizations.withColumn("declines", is_decline().cast("int"))
    return (
        aggregate_events_by_owner(
            attempts, "occurred_at", ["declines"], accounts, history
        )
        .groupBy("org_id", "cohort_month")
        .agg(
            F.sum("events").alias("attempts"),
            F.count("account_id").alias("account_count"),
            F.sum("declines").alias("declines"),
        )
    )
