"""Column-level diffs between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.org_panel import ORG_MONTH
from holdfast.operators.targets import ALL_TARGETS
from holdfast.periods import Calendar

_EXCLUSION_FLAGS = ("is_noise", "is_post_attrition")


def count_column_changes(
    old: DataFrame, new: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the keys whose value changed, per group and shared column.

    Keys and values use null-safe equality. The tables are unioned and grouped by key in one shuffle,
    so duplicate keys cause no join fan-out; they are counted as ``repeated`` and not compared.

    Args:
        by: Subset of the ``key`` columns to group the counts by.

    Returns:
        The ``by`` columns and ``column``; the number of keys in the group that are ``compared``,
        ``added``, ``removed`` or ``repeated``; and the number of compared values that ``changed``.
        Changes between two non-null values are also counted as ``raised`` or ``lowered``.
    """
    if not (
        columns := [
            name for name in new.columns if name in old.columns and name not in key
        ]
    ):
        raise ValueError("the tables have no column in common but their key")

    def to_key_value(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*key).alias("key"), F.struct(*columns).alias(name))

    def count_changes(name: str) -> Column:
        before = F.col("old")[name]
        after = F.col("new")[name]
        conditions = {
            "changed": ~before.eqNullSafe(after),
            "raised": before < after,
            "lowered": before > after,
        }
        counts = [
            F.count_if((F.col("state") == "compared") & cond).alias(kind)
            for kind, cond in conditions.items()
        ]
        return F.struct(F.lit(name).alias("column"), *counts)

    n_old, n_new = F.count("old"), F.count("new")
    state = (
        F.when((n_old > 1) | (n_new > 1), "repeated")
        .when(n_old == 0, "added")
        .when(n_new == 0, "removed")
    )
    versions = [F.first(name, ignorenulls=True).alias(name) for name in ("old", "new")]
    states = ("compared", "added", "removed", "repeated")
    return (
        to_key_value(old, "old")
        .unionByName(to_key_value(new, "new"), allowMissingColumns=True)
        .groupBy("key")
        .agg(state.otherwise("compared").alias("state"), *versions)
        .groupBy(
            F.struct(*[F.col("key")[name].alias(name) for name in by]).alias("group")
        )
        .agg(
            *[F.count_if(F.col("state") == name).alias(name) for name in states],
            F.array(*map(count_changes, columns)).alias("moves"),
        )
        .select("group", *states, F.inline("moves"))
        .select("group.*", "column", *states, "changed", "raised", "lowered")
    )


def count_label_changes(
    old: DataFrame, new: DataFrame, old_calendar: Calendar
) -> DataFrame:
    """Count changes to the targets and exclusion flags between two versions of the master table.

    Returns:
        Per ``cohort_month`` and ``label``, the number of organizations ``compared``, ``added`` and
        ``removed``, and the number whose label was ``raised`` to 1 or ``lowered`` to 0. ``was_final``
        marks labels mature enough for training in the earlier run; if those change, increase
        ``extra_maturity_months``.
    """
    labels = [*(target.column for target in ALL_TARGETS), *_EXCLUSION_FLAGS]
    changes = count_column_changes(
        *(df.select(*ORG_MONTH, *labels) for df in (old, new)),
        ORG_MONTH,
        ["cohort_month"],
    )
    maturity_cutoffs = dict.fromkeys(_EXCLUSION_FLAGS, old_calendar.last_complete_month)
    maturity_cutoffs |= {
        target.column: old_calendar.last_mature_month(target.horizon)
        for target in ALL_TARGETS
    }
    cutoff_map = F.create_map(
        *[F.lit(part) for entry in maturity_cutoffs.items() for part in entry]
    )
    was_final = (F.col("cohort_month") <= cutoff_map[F.col("column")]).alias(
        "was_final"
    )
    count_columns = ["compared", "added", "removed", "raised", "lowered"]
    return changes.select(
        "cohort_month", F.col("column").alias("label"), was_final, *count_columns
    )
