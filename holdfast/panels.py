"""Query plans that derive each stage table from the sources and upstream stages."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.numbers import sum_amount
from holdfast.operators import (
    account_lists,
    account_panel,
    features,
    org_panel,
    sentiment,
    status,
)
from holdfast.operators.account_panel import MEASURE_TABLES
from holdfast.operators.org_panel import ORG_MONTH
from holdfast.operators.reductions import AccountAggregates
from holdfast.operators.targets import build_master_table
from holdfast.periods import Calendar, MonthSpan
from holdfast.session import is_copartition_mode, copartition_by_key
from holdfast.sources.storage import materialize
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse

# Names of the stage tables in the warehouse.
ORG_STATUS = "org_status"
ACCOUNT_MONTHS = "account_months"
ORG_MONTHS = "org_months"
ORG_SENTIMENT = "org_sentiment"
MASTER = "master"
MODEL_FEATURES = "model_features"


class StaleStageError(ValueError):
    """Raised when a stored stage table was built with different dates than the current run."""


def require_stage(warehouse: Warehouse, table: str, calendar: Calendar) -> None:
    """Raise an error unless the table exists and was built with the dates of ``calendar``."""
    if (stored_dates := warehouse.note(table)) != calendar.dates():
        raise StaleStageError(
            f"{table} was built for {stored_dates}, not {calendar.dates()}; rebuild it first"
        )


@dataclass(frozen=True)
class Panels:
    """Query plans for the stage tables. Spark prunes any columns that are not used downstream.

    Attributes:
        warehouse: Warehouse to read upstream stages from. A plan fails if an upstream stage is
            missing or stale. If None, everything is derived from the sources.
        months: Optional subset of the calendar's panel months. Lookback features use only these
            months.
        shared: Materialize closures, monthly usage, credit positions, owned accounts and statuses once
            and reuse them throughout a plan. Useful for plans that span several stages.
    """

    sources: Sources
    calendar: Calendar
    warehouse: Warehouse | None = None
    months: MonthSpan | None = None
    shared: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        calendar: Calendar,
        shared: bool = False,
    ) -> Panels:
        return cls(Sources.from_folder(spark, data_dir), calendar, shared=shared)

    def of_months(self, months: MonthSpan) -> Panels:
        """Return a copy restricted to ``months`` that derives everything from the sources."""
        return replace(self, warehouse=None, months=months)

    @property
    def span(self) -> MonthSpan:
        return self.months or self.calendar.panel_span

    def _input(self, table: str, build_plan: Callable[[], DataFrame]) -> DataFrame:
        if self.warehouse is None:
            return build_plan()
        require_stage(self.warehouse, table, self.calendar)
        return self.warehouse.read(table)

    @cached_property
    def _reductions(self) -> AccountAggregates | None:
        return (
            AccountAggregates.stored(self.sources, self.span, self.calendar.status_span)
            if self.shared
            else None
        )

    @cached_property
    def owners(self) -> DataFrame:
        return org_panel.get_monthly_owners(
            self.sources, self.span.starts, self.calendar.anchor_date
        )

    @cached_property
    def members(self) -> DataFrame:
        """The account panel joined to its owning organizations."""
        reuse_owned_accounts = self.shared and self.warehouse is None
        owners_df = (
            self.owned_accounts.select("account_id", *ORG_MONTH)
            if reuse_owned_accounts
            else self.owners
        )
        panel_df = self._input(ACCOUNT_MONTHS, self.account_months)
        if self.warehouse is not None:
            panel_df = copartition_by_key(panel_df, "account_id")
        return org_panel.join_account_owners(panel_df, owners_df)

    @cached_property
    def owned_accounts(self) -> DataFrame:
        """A projection of ``members`` to program, spend and volume, which reads far fewer source tables."""
        if self.warehouse is not None:
            in_span_df = self.members.filter(self.span.holds("cohort_month"))
            return in_span_df.select(*ORG_MONTH, *account_lists.ACCOUNT_LIST_FIELDS)
        owned_df = account_lists.owned_accounts(
            self.sources, self.span, self.calendar, self._reductions
        )
        return materialize(owned_df) if self.shared else owned_df

    @cached_property
    def _statuses(self) -> DataFrame:
        return materialize(self.org_status()) if self.shared else self.org_status()

    def _with_lists(self, panel_df: DataFrame) -> DataFrame:
        """Add the ``account_list`` column.

        It is the largest column and no feature uses it, so it is joined after all window functions.
        """
        account_lists_df = account_lists.nest_accounts(self.owned_accounts, ORG_MONTH)
        return panel_df.join(
            account_lists_df.select(*ORG_MONTH, "account_list"), ORG_MONTH, "left"
        )

    def _next_stage(
        self,
        upstream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        with_lists: bool,
    ) -> DataFrame:
        """Apply ``transform`` to an upstream stage, reusing its account lists if requested and present."""
        transformed_df = transform(upstream_df.drop("account_list"))
        if not with_lists:
            return transformed_df
        if "account_list" not in upstream_df.columns:
            return self._with_lists(transformed_df)
        return org_panel.with_derived_columns(upstream_df, transformed_df).select(
            *transformed_df.columns, "account_list"
        )

    def org_status(self) -> DataFrame:
        return status.org_status(self.sources, self.calendar, self._reductions)

    def account_months(self, tables: Collection[str] = MEASURE_TABLES) -> DataFrame:
        first_month = self.calendar.first_month
        return account_panel.account_months(
            self.sources, self.span, first_month, tables, self._reductions
        )

    def org_rollup(self) -> DataFrame:
        return org_panel.org_rollup(self.members)

    def org_volumes(self) -> DataFrame:
        """Aggregate only ``volume``, for the same organization-months as ``org_rollup``."""
        return self.owned_accounts.groupBy(*ORG_MONTH).agg(
            sum_amount("volume").alias("volume")
        )

    def org_months(self, with_lists: bool = False) -> DataFrame:
        panel_df = features.with_history_features(self.org_rollup())
        return self._with_lists(panel_df) if with_lists else panel_df

    def org_sentiment(self) -> DataFrame:
        panel_df = self._input(ORG_MONTHS, self.org_volumes)
        return sentiment.org_sentiment(panel_df, self.sources, self.calendar)

    def labelled(self, panel_df: DataFrame) -> DataFrame:
        """Add statuses, targets and exclusion flags to any organization panel."""
        return build_master_table(
            panel_df, self._input(ORG_STATUS, lambda: self._statuses), self.calendar
        )

    def master(self, with_lists: bool = False) -> DataFrame:
        return self._next_stage(
            self._input(ORG_MONTHS, self.org_months), self.labelled, with_lists
        )

    def model_features(self, with_lists: bool = False) -> DataFrame:
        master_df = self._input(MASTER, self.master)
        if self.warehouse is None and is_copartition_mode(master_df.sparkSession):
            sentiment_source = partial(
                sentiment.with_org_sentiment,
                sources=self.sources,
                calendar=self.calendar,
            )
        else:
            sentiment_source = self._input(ORG_SENTIMENT, self.org_sentiment)
        return self._next_stage(
            master_df,
            partial(features.model_features, sentiment=sentiment_source),
            with_lists,
        )
