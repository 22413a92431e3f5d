"""Tests for the scans and shuffles in physical plans."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from holdfast.operators import features
from holdfast.panels import Panels
from holdfast.periods import DEFAULT_CALENDAR, MonthSpan
from holdfast.plans.features.queries import build_model_features
from holdfast.sources.storage import materialize
from tests.support import month


@pytest.fixture(scope="module")
def panels(spark, data_root):
    """Return panels with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Panels.open(session, f"{data_root}/sf0.001", DEFAULT_CALENDAR)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_selective_query_prunes_tables_and_columns_and_pushes_down_month_filter(
    panels, plan_of
):
    plan = plan_of(
        panels.of_months(MonthSpan(month(0))).org_rollup().select("org_id", "revenue")
    )
    scanned_tables = set(re.findall(r"Location: .*/(\w+)\.parquet", plan))
    assert scanned_tables == {"accounts", "ownership_history", "revenue_lines"}
    assert (
        "GreaterThanOrEqual(revenue_date,2024-01-01), LessThan(revenue_date,2024-02-01)"
        in plan
    )
    assert (
        "ReadSchema: struct<account_id:string,revenue_date:date,amount:decimal(18,2)>"
        in plan
    )


def test_wide_panel_is_shuffled_once_for_all_features_and_targets(panels, plan_of):
    rollup_df = materialize(panels.org_rollup().limit(0))
    master_df = panels.labelled(features.with_history_features(rollup_df))
    plan = plan_of(features.model_features(master_df, panels.org_sentiment()))
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("is_trucking" in exchange for exchange in exchanges) == 1


def test_feature_build_aggregates_large_sources_once(
    spark, data_root, plan_of, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_dfs = []

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    build_model_features(spark, f"{data_root}/sf0.001")
    plans = "".join(map(plan_of, written_dfs))
    scans = Counter(re.findall(r"Location: .*/(\w+)\.parquet", plans))
    assert (
        scans["account_activity"],
        scans["receivables_daily"],
        scans["revenue_lines"],
    ) == (2, 1, 1)
    assert "account_list" in plans and not re.search(
        r"\) Window\nInput .*account_list", plans
    )
