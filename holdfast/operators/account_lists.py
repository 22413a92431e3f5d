"""Nested account lists per organization, for consumers that need one row per customer.

No job uses these lists for computation; scoring operates on one row per account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import coalesce_zero
from holdfast.functions.dates import trunc_to_month
from holdfast.functions.numbers import AMOUNT_TYPE
from holdfast.functions.text import strip_quotes
from holdfast.operators.accounts import filter_accounts_in_scope
from holdfast.operators.facts import ACCOUNT_MONTH
from holdfast.operators.ownership import build_ownership_bridge
from holdfast.operators.reductions import AccountAggregates
from holdfast.periods import Calendar, MonthSpan
from holdfast.sources.tables import Sources

ACCOUNT_LIST_FIELDS = ("account_id", "program_id", "gross_spend", "volume")

_END_SENTINEL = "end of list"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def owned_accounts(
    sources: Sources,
    span: MonthSpan,
    calendar: Calendar,
    aggregates: AccountAggregates | None = None,
) -> DataFrame:
    """Return ``ACCOUNT_LIST_FIELDS`` per organization, month and account, without building the panel."""
    aggregates = aggregates or AccountAggregates(sources, span)
    accounts = (
        filter_accounts_in_scope(sources["accounts"], calendar.first_month)
        .select("account_id", "account_uri", "open_date")
        .join(
            aggregates.closures.select("account_id", "program_id"), "account_id", "left"
        )
    )
    return (
        build_ownership_bridge(
            accounts, sources["ownership_history"], span.starts, calendar.anchor_date
        )
        .withColumnRenamed("observed_on", "cohort_month")
        .filter(F.col("cohort_month") >= trunc_to_month("open_date"))
        .join(aggregates.usage, ACCOUNT_MONTH, "left")
        .withColumns({name: coalesce_zero(name) for name in ("gross_spend", "volume")})
        .select("org_id", "cohort_month", *ACCOUNT_LIST_FIELDS)
    )


def nest_accounts(
    accounts: DataFrame,
    group_keys: Sequence[str],
    fields: Sequence[str] = ACCOUNT_LIST_FIELDS,
) -> DataFrame:
    """Return one row per group with ``account_count`` and the full ``account_list``, sorted by account.

    Lists are never truncated. Exceeding Spark's 2 GB row limit (about 20 million accounts) raises an error.
    """
    return accounts.groupBy(*group_keys).agg(
        F.count("*").alias("account_count"),
        F.sort_array(F.collect_list(F.struct(*fields))).alias("account_list"),
    )


def parse_account_list(json_column: str) -> Column:
    """Parse an exported JSON list into an array of accounts, or null if it is not a well-formed array.

    Legacy exports contain plain account ids instead of objects; their other fields are null.
    """
    # Spark's parser ignores anything after the top-level array. Wrapping the input in an outer
    # array with a sentinel element forces it to validate trailing content too.
    wrapped = F.concat(F.lit("["), json_column, F.lit(f',["{_END_SENTINEL}"]]'))
    # Variants have a size limit, so parse each element as a separate variant.
    parsed_lists = F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS)

    def parse_account(element: Column) -> Column:
        def get_field(name: str, data_type: str) -> Column:
            return F.try_variant_get(element, f"$.{name}", data_type)

        is_object = element.try_cast("struct<account_id: variant>").isNotNull()
        account_id = F.when(is_object, get_field("account_id", "string")).otherwise(
            element.cast("string")
        )
        return F.struct(
            account_id.alias("account_id"),
            strip_quotes(get_field("program_id", "string")).alias("program_id"),
            *[
                get_field(name, AMOUNT_TYPE).alias(name)
                for name in ("gross_spend", "volume")
            ],
        )

    def extract_accounts(parsed: Column) -> Column:
        has_sentinel = F.get(F.get(parsed, 1), 0).cast("string") == _END_SENTINEL
        return F.when(has_sentinel, F.transform(F.get(parsed, 0), parse_account))

    # Bind the result through a one-element array so that the JSON is parsed only once.
    return F.transform(F.array(parsed_lists), extract_accounts)[0]


def summarize_account_lists(
    df: DataFrame, json_column: str = "account_list"
) -> DataFrame:
    """Replace each exported list with its totals, without a shuffle. Malformed JSON is treated as empty."""

    def size_or_zero(values: Column) -> Column:
        return coalesce_zero(F.array_size(values)).cast("long")

    def count_distinct(field: str) -> Column:
        return size_or_zero(F.array_compact(F.array_distinct(f"_accounts.{field}")))

    total_volume = F.aggregate(
        "_accounts.volume",
        F.lit(0).cast(AMOUNT_TYPE),
        lambda total, value: total + coalesce_zero(value),
    )
    return df.withColumn("_accounts", parse_account_list(json_column)).select(
        *df.drop(json_column).columns,
        F.isnotnull("_accounts").alias("is_valid"),
        size_or_zero(F.col("_accounts")).alias("entries"),
        count_distinct("account_id").alias("account_count"),
        coalesce_zero(total_volume).alias("volume"),
        count_distinct("program_id").alias("program_count"),
    )
