"""The dense account-by-month panel on which all features are built."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import coalesce_zero
from holdfast.functions.dates import (
    date_array,
    is_in_month_range,
    trunc_to_month,
    month_diff,
)
from holdfast.operators import accounts, facts
from holdfast.operators.facts import ACCOUNT_MONTH
from holdfast.operators.reductions import AccountAggregates
from holdfast.periods import DEFAULT_HORIZON, HORIZONS, MonthSpan
from holdfast.session import copartition_by_key
from holdfast.sources.storage import has_low_parallelism, ensure_parallelism
from holdfast.sources.tables import Sources

# Businesses with fewer outstanding cards than this are classified as small.
SMALL_BUSINESS_CARDS = 10

# These columns are not zero-filled, because "not reported" is different from zero.
_FILL_EXCLUDED_COLUMNS = {
    *ACCOUNT_MONTH,
    "active_cards",
    "outstanding_cards",
    "days_past_due",
    "exposure",
}


# Maps each event table to its time column and monthly aggregation function.
_EVENT_AGGREGATORS = {
    "card_authorizations": ("occurred_at", facts.monthly_declines),
    "revenue_lines": ("revenue_date", facts.monthly_revenue_and_fees),
    "support_cases": ("created_at", facts.monthly_case_counts),
}
MEASURE_TABLES = ("account_activity", "receivables_daily", *_EVENT_AGGREGATORS)
PANEL_TABLES = (*MEASURE_TABLES, "purchase_lines", "bureau_reports")


def _iter_monthly_measures(
    sources: Sources,
    span: MonthSpan,
    tables: Collection[str],
    aggregates: AccountAggregates,
) -> Iterator[DataFrame]:
    yield aggregates.usage.drop("tenure_months")
    if "receivables_daily" in tables:
        yield aggregates.credit.drop(
            "reported_on", "fraud_or_bankruptcy", "credit_risk"
        )
    for table, (time_column, aggregator) in _EVENT_AGGREGATORS.items():
        if table in tables:
            yield aggregator(sources[table].filter(span.holds(time_column)))


def _build_account_attributes(
    sources: Sources, first_month: date, tables: Collection[str], programs: DataFrame
) -> DataFrame:
    attribute_columns = {
        **accounts.account_attribute_columns(),
        **accounts.application_attribute_columns(),
    }
    in_scope = accounts.filter_accounts_in_scope(sources["accounts"], first_month)
    if has_low_parallelism(in_scope):
        in_scope = ensure_parallelism(in_scope, "account_id")
    else:
        in_scope = copartition_by_key(in_scope, "account_id")
    attributes = (
        in_scope.withColumns(attribute_columns)
        .select(
            "account_id",
            "partner",
            "industry_code",
            "industry_name",
            *attribute_columns,
        )
        .join(programs.select("account_id", "program_id"), "account_id", "left")
    )
    if "purchase_lines" not in tables:
        return attributes
    first_purchases = accounts.get_first_purchase_dates(sources["purchase_lines"])
    return attributes.join(first_purchases, "account_id", "left").select(
        "*", accounts.days_to_first_purchase()
    )


def build_month_spine(accounts_df: DataFrame, span: MonthSpan) -> DataFrame:
    """Return one row per account and ``cohort_month`` from its opening month on, including after closure."""
    exploded = accounts_df.select(
        "*", F.explode(date_array(span.starts)).alias("cohort_month")
    )
    return exploded.filter(F.col("cohort_month") >= trunc_to_month("open_date"))


def _join_measures(spine: DataFrame, measure_dfs: Sequence[DataFrame]) -> DataFrame:
    """Left-join all ``measure_dfs`` to the spine on account and month.

    Each table's columns are packed into a struct, which a join copies as a block. Top-level amount
    columns would be deserialized and reserialized by every subsequent join.
    """
    struct_names = [f"_part_{index}" for index in range(len(measure_dfs) + 1)]
    panel, *packed_dfs = (
        df.select(
            *ACCOUNT_MONTH, F.struct(*df.drop(*ACCOUNT_MONTH).columns).alias(name)
        )
        for name, df in zip(struct_names, [spine, *measure_dfs])
    )
    for df in packed_dfs:
        panel = panel.join(df, ACCOUNT_MONTH, "left")
    return panel.select(*ACCOUNT_MONTH, *[f"{name}.*" for name in struct_names])


def account_months(
    sources: Sources,
    span: MonthSpan,
    first_month: date,
    tables: Collection[str] = PANEL_TABLES,
    aggregates: AccountAggregates | None = None,
) -> DataFrame:
    """Return one row per in-scope account and month of ``span``, zero-filling inactive months.

    The panel always includes account attributes and usage; ``tables`` selects additional sources.
    Every monthly measure is aggregated on the panel's key, so the joins reuse that partitioning,
    and Spark eliminates joins whose columns a query does not use. In ``copartition_mode`` the
    attributes are shuffled once per account, before they are exploded by month.
    """
    aggregates = aggregates or AccountAggregates(sources, span)
    spine = build_month_spine(
        _build_account_attributes(sources, first_month, tables, aggregates.closures),
        span,
    )
    measure_dfs = list(_iter_monthly_measures(sources, span, tables, aggregates))
    zero_fill_columns = [
        name
        for df in measure_dfs
        for name in df.columns
        if name not in _FILL_EXCLUDED_COLUMNS
    ]
    if "bureau_reports" in tables:
        bureau = facts.bureau_changes(
            copartition_by_key(sources["bureau_reports"], "account_id"), span
        )
        panel = _join_measures(spine, [*measure_dfs, bureau]).fillna(
            {"bureau_hit": False}
        )
        zero_fill_columns += [name for name in bureau.columns if "_change_" in name]
    else:
        # Callers read only some columns of this panel, and Spark cannot prune unused aggregates from a struct.
        panel = reduce(
            lambda joined, df: joined.join(df, ACCOUNT_MONTH, "left"),
            measure_dfs,
            spine,
        )
    return panel.withColumns(
        {
            **{name: F.expr(f"coalesce({name}, 0)") for name in zero_fill_columns},
            "tenure_months": month_diff("cohort_month", "open_date"),
            "is_active_month": coalesce_zero("transactions") > 0,
            "is_small_biz": coalesce_zero("outstanding_cards") < SMALL_BUSINESS_CARDS,
            **{
                f"closed_next_{months}m": is_in_month_range(
                    "closed_date", "cohort_month", months
                )
                for months in HORIZONS
            },
        }
    )


def with_closure_label(
    panel: DataFrame, accounts_df: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Add ``label``: 1 if the account closes within the ``horizon`` months starting at ``cohort_month``."""
    joined = panel.join(
        accounts_df.select("account_id", "closed_date"), "account_id", "left"
    )
    label = is_in_month_range("closed_date", "cohort_month", horizon).cast("int")
    return joined.select(*panel.columns, label.alias("label"))
