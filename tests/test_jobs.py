"""End-to-end job tests that share one monthly run with small models."""

import logging
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast import cli
from holdfast.jobs import monthly, outcomes, publishing, stages, training
from holdfast.operators import account_lists
from holdfast.operators.targets import get_hard_and_silent_targets
from holdfast.panels import MASTER, MODEL_FEATURES, ORG_MONTHS
from holdfast.periods import DEFAULT_CALENDAR
from holdfast.plans.statements import build_sql_query
from holdfast.sources.delimited import read_delimited
from holdfast.sources.tables import MissingColumnError, Sources
from holdfast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    collect_by_key,
    source,
    sources,
    connect_duckdb,
    collect_sorted_tuples,
    values,
)

HARD, SILENT = get_hard_and_silent_targets(8)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def extract(spark, folder):
    return Sources.from_folder(spark, folder)


@pytest.fixture(scope="module")
def finished(spark, folder, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("run"))
    cli.main(
        [
            "run",
            "--sources",
            folder,
            "--target",
            target_dir,
            "--run-date=2026-05-15",
            "--trees=8",
        ]
    )
    return Warehouse(spark, target_dir)


@pytest.fixture
def copy(finished, warehouse):
    shutil.copytree(finished.root, warehouse.root)
    return warehouse


def _run_reference_sql(folder, query_name):
    return connect_duckdb(folder).sql(build_sql_query(query_name)).to_arrow_table()


def _list_table_files(warehouse, table_name):
    return sorted(Path(warehouse.path(table_name)).iterdir())


def test_published_tables_retain_all_accounts_of_large_customer(spark, copy):
    count = 20_001
    calendar = replace(DEFAULT_CALENDAR, first_month=date(2026, 4, 1), status_months=2)
    account_keys_df = spark.range(count).selectExpr(
        "concat('a-', id) AS account_id", "account_id AS account_uri"
    )

    def make_account_rows(table_name, **shared_values):
        template_df = source(table_name, [shared_values])
        return account_keys_df.join(template_df.drop(*account_keys_df.columns)).select(
            *template_df.columns
        )

    input_sources = sources().replacing(
        accounts=make_account_rows(
            "accounts", open_date="2026-01-01", eligibility_tags=["Risk Eligible"]
        ),
        ownership_history=make_account_rows(
            "ownership_history", org_id="large", valid_from="2026-01-01"
        ),
        account_activity=make_account_rows(
            "account_activity", activity_month="2026-04-01", volume=1
        ),
    )
    outreach_df = publishing.publish_catalog_tables(
        input_sources, copy, "retention", calendar
    )
    table_names = {
        table.name
        for table in spark.catalog.listTables("retention")
        if not table.isTemporary
    }
    assert table_names == {
        *(stage.table for stage in stages.STAGES),
        "account_geo",
        "outreach_8m",
    }
    assert (
        "silent_reason_4" in outreach_df.columns
        and "hard_rank" not in outreach_df.columns
    )

    expected_ids = sorted(f"a-{i}" for i in range(count))
    for table_name in (ORG_MONTHS, MASTER, MODEL_FEATURES, "outreach_8m"):
        stored_df = spark.table(f"retention.{table_name}")
        assert collect_sorted_tuples(
            stored_df, "account_count", "account_list.account_id"
        ) == [(count, expected_ids)]
    exported_df = read_delimited(spark, copy.path("exports/predictions_8m")).select(
        "account_list"
    )
    assert collect_sorted_tuples(
        account_lists.summarize_account_lists(exported_df), "account_count", "volume"
    ) == [(count, count)]


def test_stage_failure_aborts_run_and_leaves_tables_unchanged(extract, copy):
    files_before = {
        stage.table: _list_table_files(copy, stage.table) for stage in stages.STAGES
    }
    revenue_df = extract["revenue_lines"]
    with pytest.raises(MissingColumnError, match="amount"):
        stages.rebuild_stages(
            extract.replacing(revenue_lines=revenue_df.drop("amount")),
            copy,
            DEFAULT_CALENDAR,
            2,
        )
    failing_df = revenue_df.withColumn(
        "amount", F.expr("if(amount > 0, raise_error('made-up failure'), amount)")
    )
    with pytest.raises(Exception, match="made-up failure"):
        stages.rebuild_stages(
            extract.replacing(revenue_lines=failing_df), copy, DEFAULT_CALENDAR, 2
        )
    assert {
        stage.table: _list_table_files(copy, stage.table) for stage in stages.STAGES
    } == files_before


def test_downstream_stages_rebuild_identical_rows_from_stored_tables_only(
    finished, copy
):
    partitioned_warehouse = replace(copy, by_month=True)
    stages.rebuild_stages(
        sources(), partitioned_warehouse, DEFAULT_CALENDAR, first_stage=5
    )
    original_df = finished.read(MODEL_FEATURES)
    rebuilt_df = partitioned_warehouse.read(MODEL_FEATURES).select(*original_df.columns)
    assert_same_rows(rebuilt_df.toArrow(), original_df.toArrow())


def _assert_metrics(metrics, holdout_pdf):
    labels = holdout_pdf["label"].to_numpy(bool)
    scores = holdout_pdf["score"].to_numpy()
    predicted = scores > 0.5
    counts = (
        holdout_pdf["org_id"].nunique(),
        len(labels),
        labels.sum(),
        sum(predicted & labels),
        sum(predicted & ~labels),
    )
    assert (
        metrics.test_orgs,
        metrics.examples,
        metrics.positives,
        metrics.true_positives,
        metrics.false_positives,
    ) == counts
    assert metrics.roc_auc == pytest.approx(
        (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
    )
    assert metrics.average_precision == pytest.approx(
        np.mean([labels[scores >= threshold].mean() for threshold in scores[labels]])
    )
    assert metrics.accuracy == pytest.approx(np.mean(predicted == labels))
    for label in (0, 1):
        predicted_mask = predicted == label
        actual_mask = labels == label
        tp = sum(predicted_mask & actual_mask)
        expected = [
            tp / max(predicted_mask.sum(), 1),
            tp / actual_mask.sum(),
            2 * tp / (predicted_mask.sum() + actual_mask.sum()),
        ]
        assert [
            metrics[f"{name}_{label}"] for name in ("precision", "recall", "f1")
        ] == pytest.approx(expected)
    assert [row.decile for row in metrics.lift] == [*range(10)] and metrics.lift[
        -1
    ].max_score == scores.max()
    assert sum(row.examples * row.event_rate for row in metrics.lift) == pytest.approx(
        labels.sum()
    )


def test_exported_account_lists_can_be_read_back(spark, finished):
    exported_df = read_delimited(spark, finished.path("exports/predictions_8m"))
    totals_df = account_lists.summarize_account_lists(
        exported_df.select("org_id", "account_list")
    )
    stored_df = finished.read("predictions_8m")
    assert collect_by_key(totals_df, "org_id", "volume") == collect_by_key(
        stored_df, "org_id", "volume"
    )


def test_missing_site_and_tier_columns_fall_back_to_defaults_with_warnings(
    extract, finished, copy, caplog, monkeypatch
):
    incomplete_sources = extract.replacing(
        fuel_sites=extract["fuel_sites"].drop("lat"),
        program_tiers=extract["program_tiers"].drop("tier"),
    )
    # Jobs upstream of scoring read neither table, so their stored outputs can be reused.
    for module, job in (
        (stages, "rebuild_stages"),
        (monthly, "build_feature_profile"),
        (monthly, "train_models"),
    ):
        monkeypatch.setattr(module, job, lambda *args: None)
    with caplog.at_level(logging.WARNING):
        report = dict(
            collect_sorted_tuples(
                monthly.run_monthly_pipeline(incomplete_sources, copy, DEFAULT_CALENDAR)
            )
        )
    assert len(report) == 7 and report == dict(
        collect_sorted_tuples(monthly.build_artifact_report(finished))
    ) | {"account_geo": 0}
    predictions = copy.read("predictions_8m")
    assert caplog.text.count("defaults are used") == 2
    assert set(values(predictions, "contact_rule")) == {"R1", "R5"}
    columns = ["org_id", "combined_score", "priority_rank", "score_delta"]
    assert collect_sorted_tuples(predictions, *columns) == collect_sorted_tuples(
        finished.read("predictions_8m"), *columns
    )
    assert (
        copy.read_partitions("score_history_8m", predictions[["org_id"]].schema).count()
        == predictions.count()
    )


def test_seasonality_check_bins_every_eligible_row(finished):
    eligible_filter = "NOT (is_noise OR is_post_attrition OR short_history_15m)"
    monthly_counts_df = (
        finished.read(MODEL_FEATURES)
        .where(eligible_filter)
        .groupBy("cohort_month")
        .count()
    )
    bins_df = training.score_seasonality(finished, SILENT)
    totals_df = bins_df.groupBy("cohort_month", "month_rows").agg(
        F.sum("bin_rows"), F.count("*")
    )
    assert collect_sorted_tuples(totals_df) == [
        (month, count, count, 20)
        for month, count in collect_sorted_tuples(monthly_counts_df)
    ]


def test_cli_runs_named_query(folder, warehouse):
    path_args = ["--sources", folder, "--target", warehouse.root]
    cli.main(["query", "bureau_changes", *path_args, "--run-date=2023-04-10"])
    assert (
        len(set(values(warehouse.read("queries/bureau_changes"), "cohort_month"))) == 3
    )


def test_cli_runs_call_audit_and_outcomes(spark, folder, copy):
    for command in ("audit", "outcomes"):
        cli.main(
            [
                command,
                "--sources",
                folder,
                "--target",
                copy.root,
                "--run-date=2026-05-15",
            ]
        )
    assert_same_rows(
        copy.read("call_feed_audit").toArrow(),
        _run_reference_sql(folder, "call_feed_audit"),
    )
    # Only the latest month has been scored, and its prediction horizon has not elapsed yet.
    assert (
        values(
            read_delimited(spark, copy.path("exports/escalation_outcomes_8m")),
            "examples",
        )
        == ["0"] * 12
    )
