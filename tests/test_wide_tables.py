"""Test the query plans, writes and results of jobs on the wide monthly tables."""

import re
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from holdfast.jobs import stages
from holdfast.operators import profiling
from holdfast.operators.targets import Target
from holdfast.panels import MASTER, MODEL_FEATURES, ORG_SENTIMENT, Panels
from holdfast.periods import DEFAULT_CALENDAR
from holdfast.plans.models.queries import train_and_store_models
from holdfast.sources.tables import Sources
from tests.support import collect_by_key, month, sources


class RecordedWrite(NamedTuple):
    plan: str
    fused_fields: int


@pytest.fixture(scope="module")
def extract(spark, data_root):
    return Sources.from_folder(spark, f"{data_root}/sf0.001")


@pytest.fixture
def writes(spark, monkeypatch, capsys):
    """Record the physical plan and codegen field limit of each Parquet write in the test."""
    original_write = DataFrameWriter.parquet
    recorded_writes = []

    def record_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        recorded_writes.append(
            RecordedWrite(
                capsys.readouterr().out,
                int(spark.conf.get("spark.sql.codegen.maxFields")),
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


def test_account_panel_joins_packed_columns_and_lowers_codegen_max_fields(
    spark, extract, warehouse, writes
):
    stages.build_account_months(extract, warehouse, DEFAULT_CALENDAR)
    project_inputs = re.findall(r"\) Project\nOutput .*\n(Input .*)", writes[-1].plan)
    unpacked_inputs = [
        columns for columns in project_inputs if "fuel_spend#" in columns
    ]
    assert unpacked_inputs and not any(
        "partner#" in columns for columns in unpacked_inputs
    )
    assert writes[-1].fused_fields < int(spark.conf.get("spark.sql.codegen.maxFields"))


def test_profiling_does_not_explode_numeric_features(spark, writes):
    df = spark.range(400).selectExpr(
        "string(id div 4) AS org_id",
        "add_months(DATE'2024-01-01', int(id % 4)) AS cohort_month",
        "int(id < 40) AS target_3m",
        "false AS immature_3m",
        "id AS telling",
    )
    profile = profiling.profile_features(df, [Target("GENERAL", 3)], ["telling"])
    assert profile.first().max_lift == pytest.approx(10)
    assert not any("posexplode" in write.plan for write in writes)


def test_stored_stage_columns_are_pruned_before_window_functions(
    extract, warehouse, writes
):
    panels = Panels(extract, DEFAULT_CALENDAR)
    dates = DEFAULT_CALENDAR.dates()
    master_df = warehouse.replace(
        MASTER, panels.master(with_lists=True).limit(0), dates
    )
    warehouse.replace(ORG_SENTIMENT, panels.org_sentiment().limit(0), dates)
    features_df = stages.build_model_features(extract, warehouse, DEFAULT_CALENDAR)
    window_inputs = re.findall(r"\) Window\nInput .*", writes[-1].plan)
    assert window_inputs and not any(
        "is_trucking" in columns for columns in window_inputs
    )
    assert {"is_trucking", "account_list"} <= set(master_df.columns) & set(
        features_df.columns
    )


def test_labels_reuse_statuses_and_volumes_materialized_during_training(extract):
    panels = Panels(extract, DEFAULT_CALENDAR, shared=True)
    train_and_store_models(panels, [])
    labelled_df = panels.labelled(panels.org_volumes())
    assert labelled_df.inputFiles() and not any(
        "sf0.001" in file for file in labelled_df.inputFiles()
    )


def test_training_writes_only_final_feature_table(monkeypatch):
    original_write = DataFrameWriter.parquet
    paths = []

    def record_write(writer, path, **kwargs):
        paths.append(path)
        original_write(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    source_tables = sources(
        accounts=[{"account_id": "a-1", "account_uri": "u", "open_date": month(0)}],
        ownership_history=[("u", "org", "2024-01-01", None)],
        account_activity=[
            {"account_id": "a-1", "activity_month": month(n), "volume": 30 * n}
            for n in (1, 2)
        ],
    )
    features_df = train_and_store_models(
        Panels(source_tables, DEFAULT_CALENDAR), []
    ).read(MODEL_FEATURES)
    actual = collect_by_key(
        features_df.filter("volume > 0"), "cohort_month", "volume", "open_accounts"
    )
    assert actual == {month(1): (30, 1), month(2): (60, 1)}
    assert len(paths) == 1
