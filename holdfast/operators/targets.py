"""Forward-looking attrition targets and training exclusion flags."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import is_true
from holdfast.functions.dates import trunc_to_month
from holdfast.operators.ownership import period_contains
from holdfast.operators.status import FLIP, GRAVEYARD, HARD_CLOSE, RISK, SILENT
from holdfast.periods import HORIZONS, Calendar, MonthSpan
from holdfast.sources.tables import Sources

# Maps each kind of voluntary attrition target to the statuses that count as an event.
EVENT_STATUSES = {
    "GENERAL": (HARD_CLOSE, SILENT),
    "HARD": (HARD_CLOSE,),
    "SILENT": (SILENT,),
}

# Statuses in which a customer is not at risk of voluntary attrition.
NOISE_STATUSES = (RISK, GRAVEYARD, FLIP)


@dataclass(frozen=True)
class Target:
    """A binary target for attrition of a given kind within the next ``horizon`` calendar months."""

    kind: str
    horizon: int

    def __post_init__(self) -> None:
        if self.kind not in EVENT_STATUSES or self.horizon not in HORIZONS:
            raise ValueError(
                f"{self} needs a kind of {tuple(EVENT_STATUSES)} and a horizon of {HORIZONS}"
            )

    @property
    def column(self) -> str:
        infix = "" if self.kind == "GENERAL" else f"{self.kind.lower()}_"
        return f"target_{infix}{self.horizon}m"

    @property
    def immature_flag(self) -> str:
        """Name of the column that flags rows whose horizon has not yet elapsed."""
        return f"immature_{self.horizon}m"


ALL_TARGETS = tuple(
    Target(kind, horizon) for kind in EVENT_STATUSES for horizon in HORIZONS
)
GENERAL_TARGETS = tuple(target for target in ALL_TARGETS if target.kind == "GENERAL")

_STATUS_FIELDS = (
    "status",
    "flip_date",
    "attrition_date",
    "open_accounts",
    "status_account_count",
)


def get_hard_and_silent_targets(horizon: int) -> tuple[Target, Target]:
    """Return the two targets used for customer scoring."""
    return Target("HARD", horizon), Target("SILENT", horizon)


def _build_status_histories(status_df: DataFrame) -> DataFrame:
    """Collect statuses into one row per organization. Each collection has at most one element per month."""
    month = trunc_to_month("month_end")
    entry = F.struct(month, F.struct(*_STATUS_FIELDS))
    return (
        status_df.withColumnRenamed("account_count", "status_account_count")
        .groupBy("org_id")
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias("_by_month"),
            F.min("attrition_date").alias("_first_loss"),
            *[
                F.collect_list(F.when(F.col("status").isin(*statuses), month)).alias(
                    f"_{kind}"
                )
                for kind, statuses in EVENT_STATUSES.items()
            ],
        )
    )


def _first_date_after(dates_col: str, cutoff: Column) -> Column:
    """Find the earliest date in an array after ``cutoff`` by appending the next day as a sentinel and sorting.

    An array filter needs a lambda, which Spark's code generation does not support. The upstream
    join would then have to copy an organization's full history into every monthly row.
    """
    next_day = F.date_add(cutoff, 1)
    sorted_dates = F.sort_array(F.array_append(dates_col, next_day))
    return F.get(sorted_dates, F.array_position(sorted_dates, next_day).cast("int"))


def build_master_table(
    org_months_df: DataFrame, status_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add the monthly status, all targets and the exclusion flags to the organization panel.

    Each row looks up the next event in its organization's history, so a single join on ``org_id``
    covers all horizons and includes events in months that have no panel row.
    """
    month = F.col("cohort_month")
    status = F.col("_by_month.status")
    joined_df = org_months_df.join(
        _build_status_histories(status_df), "org_id", "left"
    ).withColumns(
        {
            "_by_month": F.try_element_at("_by_month", month),
            **{
                f"_{kind}": _first_date_after(f"_{kind}", month)
                for kind in EVENT_STATUSES
            },
        }
    )

    def build_label(target: Target) -> Column:
        return F.expr(
            f"if(_{target.kind} <= add_months(cohort_month, {target.horizon}), 1, 0)"
        )

    labelled_df = joined_df.withColumns(
        {
            **{name: F.col(f"_by_month.{name}") for name in _STATUS_FIELDS},
            "is_event": status.isin(*EVENT_STATUSES["GENERAL"]),
            **{target.column: build_label(target) for target in ALL_TARGETS},
            "is_noise": is_true(status.isin(*NOISE_STATUSES)),
            "is_post_attrition": is_true(month > F.col("_first_loss")),
            **{
                f"immature_{horizon}m": month > calendar.last_mature_month(horizon)
                for horizon in HORIZONS
            },
        }
    )
    return labelled_df.drop(
        "_by_month", "_first_loss", *[f"_{kind}" for kind in EVENT_STATUSES]
    )


def is_in_risk_set() -> Column:
    """Return a predicate for rows at risk of voluntary attrition: no noise status and no prior attrition."""
    return ~F.col("is_noise") & ~F.col("is_post_attrition")


def is_training_eligible() -> Column:
    """Return a predicate for rows in the risk set that have enough history for every feature."""
    return is_in_risk_set() & ~F.col("short_history_15m")


def filter_training_rows(features_df: DataFrame, target: Target) -> DataFrame:
    """Return the training-eligible rows whose label is mature."""
    return features_df.filter(is_training_eligible() & ~F.col(target.immature_flag))


def exclude_orgs(df: DataFrame, excluded_orgs_df: DataFrame) -> DataFrame:
    """Drop all rows of the listed organizations."""
    return df.join(excluded_orgs_df.select("org_id").distinct(), "org_id", "left_anti")


def filter_scorable_rows(master_df: DataFrame) -> DataFrame:
    """Return the rows in the risk set that have an open account, including those with a short history."""
    return master_df.filter(is_in_risk_set() & (F.col("open_accounts") > 0))


def get_latest_scorable_month(master_df: DataFrame) -> date | None:
    return filter_scorable_rows(master_df).agg(F.max("cohort_month")).first()[0]


def build_scoring_cohorts(
    master_df: DataFrame, sources: Sources, span: MonthSpan
) -> DataFrame:
    """Return the scorable rows in ``span`` whose organization owns an account with an activity record that month.

    This drops organizations that appear only through backfilled or stale ownership records.
    """
    reported_accounts_df = (
        sources["account_activity"]
        .filter(span.holds("activity_month"))
        .select("account_id", trunc_to_month("activity_month").alias("cohort_month"))
        .distinct()
        .join(sources["accounts"].select("account_id", "account_uri"), "account_id")
    )
    owners_df = (
        sources["ownership_history"]
        .withColumns({name: F.to_date(name) for name in ("valid_from", "valid_to")})
        .join(reported_accounts_df, "account_uri")
        .filter(period_contains("cohort_month"))
        .select("org_id", "cohort_month")
        .distinct()
    )
    return (
        filter_scorable_rows(master_df)
        .filter(span.holds("cohort_month"))
        .join(owners_df, owners_df.columns, "left_semi")
    )


def build_scoring_cohort(
    master_df: DataFrame, sources: Sources, month: date | None
) -> DataFrame:
    """Build the scoring cohort for one month, or return an empty DataFrame if ``month`` is None."""
    return (
        master_df.limit(0)
        if month is None
        else build_scoring_cohorts(master_df, sources, MonthSpan(month))
    )
