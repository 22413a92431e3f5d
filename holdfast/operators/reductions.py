"""Activity and receivables aggregates shared by statuses, panels and lists."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from holdfast.operators.accounts import get_account_closures
from holdfast.operators.facts import get_month_end_receivables, aggregate_monthly_usage
from holdfast.periods import MonthSpan
from holdfast.session import copartition_by_key, run_concurrently
from holdfast.sources.storage import materialize
from holdfast.sources.tables import Sources


class AccountAggregates:
    """Per-account closure state, plus monthly usage and credit position within ``span``."""

    def __init__(self, sources: Sources, span: MonthSpan) -> None:
        self._sources, self._span = sources, span

    @classmethod
    def stored(cls, sources: Sources, *spans: MonthSpan) -> AccountAggregates:
        """Materialize all three aggregates across ``spans`` to avoid rescanning the source tables."""
        months = [month for span in spans for month in span.starts]
        aggs = cls(sources, MonthSpan.between(min(months), max(months)))
        dfs = [aggs.closures, aggs.usage, aggs.credit]
        aggs.closures, aggs.usage, aggs.credit = run_concurrently(
            dfs[0].sparkSession, materialize, dfs
        )
        return aggs

    @cached_property
    def closures(self) -> DataFrame:
        closures = get_account_closures(self._sources["account_activity"])
        return closures.select(
            "account_id", "closed_date", "attrition_type", "program_id"
        )

    @cached_property
    def usage(self) -> DataFrame:
        activity = self._sources["account_activity"].filter(
            self._span.holds("activity_month")
        )
        return aggregate_monthly_usage(
            copartition_by_key(activity, "account_id"), also_greatest=["tenure_months"]
        )

    @cached_property
    def credit(self) -> DataFrame:
        receivables = self._sources["receivables_daily"].filter(
            self._span.holds("business_date")
        )
        return get_month_end_receivables(copartition_by_key(receivables, "account_id"))
