"""Tests for catalog publishing: atomic view swap, rollback, retention and catalog source tables."""

import re
import shutil
from dataclasses import replace
from itertools import count
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from holdfast import cli
from holdfast.jobs.retention import review_versions
from holdfast.plans.statements import build_sql_query
from holdfast.sources.catalog import CatalogWarehouse
from holdfast.sources.delimited import read_delimited
from holdfast.sources.warehouse import MissingArtifactError, Warehouse
from tests.support import (
    assert_same_rows,
    month,
    connect_duckdb,
    table,
    collect_sorted_tuples,
    values,
)

MONTHLY_SCHEMA = "cohort_month date, org_id string"


def make_monthly_df(*org_ids):
    return table(
        MONTHLY_SCHEMA,
        [(month(offset), org_id) for offset, org_id in enumerate(org_ids)],
    )


@pytest.fixture
def namespace():
    return f"analysts_{uuid4().hex[:8]}"


@pytest.fixture
def catalog(warehouse, namespace):
    return CatalogWarehouse.over(
        replace(warehouse, by_month=True), namespace, ["panel"]
    )


def test_failure_at_any_ddl_step_keeps_previous_version_published(
    spark, catalog, namespace, monkeypatch
):
    catalog.replace("panel", make_monthly_df("a", "b"), "first")
    wider_df = make_monthly_df("c", "d", "e").selectExpr("*", "1 AS `one more`")
    original_sql = SparkSession.sql
    failed_ddl = []

    def make_failing_sql(step):
        ddl_counter = count()

        def sql(session, statement, *args):
            if re.match("CREATE|ALTER|DROP", statement):
                assert collect_sorted_tuples(
                    spark.table(f"{namespace}.panel")
                ) == collect_sorted_tuples(make_monthly_df("a", "b"))
                if next(ddl_counter) == step:
                    failed_ddl.append(" ".join(statement.split()[:2]))
                    raise OSError("made-up failure")
            return original_sql(session, statement, *args)

        return sql

    for step in range(5):
        monkeypatch.setattr(SparkSession, "sql", make_failing_sql(step))
        with pytest.raises(OSError, match="made-up failure"):
            catalog.replace("panel", wider_df, "second")
        assert (catalog.version("panel"), catalog.note("panel")) == (1, "first")
    assert failed_ddl == [
        "CREATE NAMESPACE",
        "CREATE NAMESPACE",
        "CREATE TABLE",
        "ALTER TABLE",
        "ALTER VIEW",
    ]

    monkeypatch.setattr(SparkSession, "sql", make_failing_sql(None))
    snapshot_df = spark.table(f"{namespace}.panel")
    assert (
        collect_sorted_tuples(catalog.replace("panel", wider_df, "second"))
        == collect_sorted_tuples(wider_df)
        and catalog.note("panel") == "second"
    )
    assert values(snapshot_df, "org_id", "org_id") == ["a", "b"]


def test_month_filter_prunes_partitions_and_empty_table_keeps_schema(catalog, capsys):
    catalog.replace("panel", make_monthly_df("a", "b")).filter(
        "cohort_month = '2024-02-01'"
    ).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*cohort_month#\d+ = 2024-02-01", capsys.readouterr().out
    )
    empty_df = catalog.replace("panel", make_monthly_df())
    assert empty_df.collect() == [] and empty_df.dtypes == make_monthly_df().dtypes


def test_restored_version_is_published_and_protected_from_pruning(
    spark, warehouse, catalog, namespace
):
    for org_id in "abc":
        catalog.replace("panel", make_monthly_df(org_id), org_id)
    cli.main(["restore", f"{namespace}.panel", "1", "--target", catalog.root])
    assert (
        values(spark.table(f"{namespace}.panel"), "org_id")
        == [catalog.note("panel")]
        == ["a"]
    )
    assert values(review_versions(warehouse, keep=1), "state", "version") == [
        "current",
        "pending",
        "pending",
    ]
    assert set(warehouse.version_states("panel", keep=1).values()) == {"unknown"}
    other_catalog = replace(catalog, namespace=f"{namespace}_too")
    other_catalog.publish("panel", 3)
    assert (
        other_catalog.prune("panel", keep=1) == []
        and spark.table(f"{namespace}.panel").count() == 1
    )
    with pytest.raises(MissingArtifactError):
        catalog.publish("panel", 4)


def test_view_replaced_by_another_warehouse_is_reported_missing(catalog, tmp_path):
    catalog.replace("panel", make_monthly_df("a"))
    other_catalog = replace(catalog, root=f"{tmp_path}/other")
    assert values(other_catalog.replace("panel", make_monthly_df("b")), "org_id") == [
        "b"
    ]
    assert (catalog.has("panel"), other_catalog.has("panel")) == (False, True)


def test_run_prunes_own_old_versions_and_their_table_definitions(
    spark, catalog, namespace
):
    for org_id in "abcd":
        published_df = replace(catalog, keep_versions=2).replace(
            "panel", make_monthly_df(org_id)
        )
    assert values(published_df, "org_id") == ["d"]
    assert catalog.version_states("panel", keep=9) == {3: "retained", 4: "current"}
    assert (
        spark.sql(f"SHOW TABLES IN {namespace}_versions")
        .filter("NOT isTemporary")
        .count()
        == 2
    )


def test_deleting_obsolete_versions_preserves_tables_histories_and_exports(
    spark, warehouse, tmp_path
):
    for org_id, months in (("a", [0, 1]), ("b", [2]), ("c", [1, 2]), ("d", [3])):
        df = table(MONTHLY_SCHEMA, [(month(offset), org_id) for offset in months])
        warehouse.replace("queries/panel", df)
        warehouse.replace_partitions("history", df, "cohort_month", map(month, months))
        if org_id == "b":
            with pytest.raises(OSError, match="made-up failure"), warehouse.new_version(
                "exports/list"
            ) as path:
                df.write.csv(path)
                raise OSError("made-up failure")
    warehouse.export_csv("list", df)
    assert warehouse.version_states("history", keep=1) == {
        1: "needed",
        2: "obsolete",
        3: "needed",
        4: "current",
    }

    # Copy the warehouse to simulate output left by a previous run.
    copied_warehouse = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "inherited"))
    )
    assert copied_warehouse.prune("history", keep=1) == [
        copied_warehouse.path("history", 2)
    ]
    cli.main(["retention", "--target", copied_warehouse.root, "--keep=1"])
    obsolete_df = read_delimited(
        spark, copied_warehouse.path("exports/obsolete_versions")
    )
    assert sorted(values(obsolete_df, "artifact")) == [
        "exports/list",
        "history",
        *["queries/panel"] * 3,
    ]
    for version_dir in values(obsolete_df, "folder"):
        shutil.rmtree(version_dir)
    assert values(
        copied_warehouse.read_partitions("history", MONTHLY_SCHEMA),
        "org_id",
        "cohort_month",
    ) == ["a", "c", "c", "d"]
    assert values(copied_warehouse.read("queries/panel"), "org_id") == ["d"]
    assert read_delimited(spark, copied_warehouse.path("exports/list")).count() == 1


def test_restates_status_from_catalog_tables_with_archive(
    spark, warehouse, namespace, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION :folder", {"folder": f"{tmp_path}/raw"}
    )
    for table_name, source_name, predicate in (
        ("accounts", "accounts", "true"),
        ("owners", "ownership_history", "true"),
        ("account_activity", "account_activity", "true"),
        ("receivables_daily", "receivables_daily", "feed = 'live'"),
        ("archived", "receivables_daily", "feed != 'live'"),
    ):
        spark.read.parquet(f"{data_dir}/{source_name}.parquet").filter(
            predicate
        ).write.saveAsTable(f"{namespace}.{table_name}")
    command = [
        "restate",
        f"{namespace}.status",
        "--source-namespace",
        namespace,
        "--target",
        warehouse.root,
    ]
    command += [
        f"--table=ownership_history={namespace}.owners",
        f"--archive=receivables_daily={namespace}.archived",
    ]

    cli.main([*command, "--run-date=2026-04-15", "--as-known-then"])
    april_row_count = spark.table(f"{namespace}.status").count()
    assert set(values(warehouse.read("status_changes"), "old_status")) == {"Absent"}
    cli.main([*command, "--run-date=2026-05-15", "--by-month"])
    expected = (
        connect_duckdb(data_dir).sql(build_sql_query("org_status")).to_arrow_table()
    )
    assert_same_rows(spark.table(f"{namespace}.status").toArrow(), expected)
    changes = warehouse.read("status_changes").collect()
    assert (
        sum(row.orgs for row in changes if row.old_status != "Absent")
        == april_row_count
    )
    assert (
        sum(row.orgs for row in changes if row.new_status != "Absent")
        == expected.num_rows
    )
    assert {str(row.month_end) for row in changes if "Absent" in tuple(row)} == {
        "2023-04-30",
        "2026-04-30",
    }
    assert any(
        "Absent" not in tuple(row) and row.old_status != row.new_status
        for row in changes
    )
