from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from holdfast.session import conf_enabled
from holdfast.sources import delimited
from holdfast.sources.catalog import CatalogWarehouse
from holdfast.sources.storage import (
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
)
from holdfast.sources.tables import MissingColumnError, Sources, conform_to_schema
from holdfast.sources.warehouse import MissingArtifactError, Warehouse
from tests.support import month, source, sources, table, collect_sorted_tuples, values

MONTHLY_SCHEMA = "cohort_month date, org_id string"


def test_missing_source_column_raises(spark, tmp_path):
    source("fuel_sites", [{"site_id": 1}]).drop("lat").write.parquet(
        f"{tmp_path}/fuel_sites.parquet"
    )
    with pytest.raises(
        MissingColumnError, match="fuel_sites lacks required columns: lat"
    ):
        Sources.from_folder(spark, str(tmp_path))["fuel_sites"]


def test_missing_nested_column_raises():
    accounts = source("accounts", [])
    invalid_df = accounts.withColumn(
        "acquisition", F.col("acquisition").dropFields("sales_type")
    )
    with pytest.raises(MissingColumnError, match="acquisition.sales_type"):
        conform_to_schema(invalid_df, "accounts")


def test_conform_to_schema_applies_declared_names_order_and_types():
    raw_df = table(
        "TIER string, note string, line_no int, program_id string",
        [("Gold", "x", 1, "P")],
    )
    conformed_df = conform_to_schema(raw_df, "program_tiers")
    assert conformed_df.dtypes == source("program_tiers", []).dtypes
    assert collect_sorted_tuples(conformed_df) == [(1, "P", "Gold")]


def test_reads_sources_from_catalog(spark):
    source("program_tiers", [(1, "P", "Gold")]).createOrReplaceGlobalTempView(
        "program_tiers"
    )
    assert collect_sorted_tuples(
        Sources.from_catalog(spark, "global_temp")["program_tiers"]
    ) == [(1, "P", "Gold")]


def test_archives_are_unioned_without_deduplication():
    row = {"account_id": "a", "feed": "live"}
    archive = source("receivables_daily", [row])
    combined = sources(receivables_daily=[row]).with_archives(
        "receivables_daily", archive, archive
    )
    assert combined["receivables_daily"].count() == 3


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        'say "hi", then',
        " padded ",
        "",
        None,
        "two\nlines",
        "007",
        "back\\slash\\",
        "#1",
        "é",
    ]
    df = table(
        "n string, text string", [(str(n), text) for n, text in enumerate(texts)]
    )
    delimited.write_delimited(df, f"{tmp_path}/texts")
    assert (
        values(delimited.read_delimited(spark, f"{tmp_path}/texts"), "text", "n")
        == texts
    )


def test_nested_columns_are_exported_as_json_preserving_nulls(spark, warehouse):
    df = table("accounts array<struct<id: string, miles: double>>", [([{"id": "a"}],)])
    warehouse.export_csv("lists", df)
    exported = delimited.read_delimited(spark, warehouse.path("exports/lists"))
    assert values(exported, "accounts") == ['[{"id":"a","miles":null}]']


def test_tier_lines_are_numbered_in_file_order(spark, tmp_path):
    path = tmp_path / "tiers.tsv"
    path.write_text("PROGRAM_ID\tTIER\n007\tTier 2\n007\tTier 1\nP\t\n")
    tiers = delimited.read_program_tiers(spark, str(path))
    assert collect_sorted_tuples(tiers) == [
        (0, "007", "Tier 2"),
        (1, "007", "Tier 1"),
        (2, "P", None),
    ]
    (tmp_path / "more.tsv").write_text("PROGRAM_ID\tTIER\n007\tTier 3\n")
    with pytest.raises(ValueError, match="line_no"):
        delimited.read_program_tiers(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("content", "listed"),
    [("org_id,why\n01,merger\n", ["01"]), ("name\nx\n", []), ("", []), (None, [])],
)
def test_invalid_or_missing_exclusion_list_is_read_as_empty(
    spark, tmp_path, content, listed
):
    path = tmp_path / "excluded.csv"
    if content is not None:
        path.write_text(content)
    assert values(delimited.read_excluded_orgs(spark, str(path)), "org_id") == listed


@pytest.mark.parametrize("by_month", [False, True])
def test_replace_overwrites_entire_table(spark, tmp_path, by_month):
    warehouse = Warehouse(spark, str(tmp_path), by_month)
    warehouse.replace(
        "panel", table(MONTHLY_SCHEMA, [(month(0), "a"), (month(1), "b")])
    )
    stored = warehouse.replace("panel", table(MONTHLY_SCHEMA, [(month(1), "c")]))
    assert collect_sorted_tuples(stored) == [(month(1), "c")]
    assert collect_sorted_tuples(warehouse.read("panel"), "cohort_month", "org_id") == [
        (month(1), "c")
    ]
    assert Path(warehouse.path("panel"), "cohort_month=2024-02-01").exists() == by_month


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error when written."""
    org_id = F.when(
        F.col("id") == 0, F.raise_error(F.lit("made-up failure"))
    ).otherwise("x")
    return spark.range(2).select(
        F.lit(month(5)).alias("cohort_month"), org_id.alias("org_id")
    )


def test_table_is_missing_after_failed_initial_write(warehouse, failing):
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace("panel", failing)
    with pytest.raises(MissingArtifactError):
        warehouse.read("panel")


def test_failed_writes_preserve_existing_tables_partitions_and_exports(
    spark, warehouse, failing
):
    writers = [
        partial(warehouse.replace, "panel"),
        partial(warehouse.replace_partitions, "history", column="cohort_month"),
        partial(warehouse.export_csv, "list"),
    ]
    for write in writers:
        write(table(MONTHLY_SCHEMA, [(month(5), "a")]))
        with pytest.raises(Exception, match="made-up failure"):
            write(failing)
    exported = delimited.read_delimited(spark, warehouse.path("exports/list"))
    for stored in (
        warehouse.read("panel"),
        warehouse.read_partitions("history", failing.schema),
        exported,
    ):
        assert values(stored, "org_id") == ["a"]


@pytest.mark.parametrize("by_month", [False, True])
def test_catalog_table_is_replaced_atomically(spark, tmp_path, failing, by_month):
    namespace = f"analysts_{by_month}"
    catalog = CatalogWarehouse(
        spark, str(tmp_path), by_month, namespace=namespace, published=["panel"]
    )
    catalog.replace("panel", table(MONTHLY_SCHEMA, [(month(0), "a"), (month(1), "b")]))
    catalog.replace("panel", table(MONTHLY_SCHEMA, [(month(1), "c")]))
    with pytest.raises(Exception, match="made-up failure"):
        catalog.replace("panel", failing)
    assert collect_sorted_tuples(
        spark.table(f"{namespace}.panel"), "cohort_month", "org_id"
    ) == [(month(1), "c")]
    assert collect_sorted_tuples(
        catalog.replace("panel", table("other int", [(1,)]))
    ) == [(1,)]


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    spark.sql("CREATE NAMESPACE taken LOCATION {path}", path=str(tmp_path))
    spark.range(3).write.saveAsTable("taken.panel")
    catalog = CatalogWarehouse(
        spark, f"{tmp_path}/own", namespace="taken", published=["panel"]
    )
    with pytest.raises(ValueError, match="not a view"):
        catalog.replace("panel", spark.range(1))
    assert spark.table("taken.panel").count() == 3


def test_replace_partitions_preserves_other_partitions(warehouse):
    initial_df = table(MONTHLY_SCHEMA, [(month(0), "a"), (month(1), "b")])
    assert warehouse.read_partitions("history", initial_df.schema).isEmpty()
    warehouse.replace_partitions("history", initial_df, "cohort_month")
    warehouse.replace_partitions(
        "history", table(MONTHLY_SCHEMA, [(month(1), "c")]), "cohort_month"
    )
    stored = warehouse.read_partitions("history", initial_df.schema)
    assert collect_sorted_tuples(stored) == [(month(0), "a"), (month(1), "c")]


def test_replace_partitions_clears_listed_partition_with_no_new_rows(warehouse):
    warehouse.replace_partitions(
        "history",
        table(MONTHLY_SCHEMA, [(month(n), "a") for n in range(3)]),
        "cohort_month",
    )
    warehouse.replace_partitions(
        "history",
        table(MONTHLY_SCHEMA, [(month(1), "b")]),
        "cohort_month",
        [month(0), month(1)],
    )
    assert collect_sorted_tuples(
        warehouse.read_partitions("history", MONTHLY_SCHEMA)
    ) == [(month(1), "b"), (month(2), "a")]


@pytest.mark.parametrize("name", ["", ".", "../elsewhere", "/root", "a//b"])
def test_rejects_unsafe_artifact_names(warehouse, name):
    with pytest.raises(ValueError, match="artifact name"):
        warehouse.path(name)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized.count() == 3
    for file in materialized.inputFiles():
        assert Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_cleans_up_only_its_own_folders(spark, tmp_path):
    outer_folder = create_scratch_folder(spark)
    with pytest.raises(OSError, match="made-up failure"), scratch_scope(spark):
        inner_folder = create_scratch_folder(spark)
        raise OSError("made-up failure")
    assert [
        Path(urlparse(folder).path).exists() for folder in (outer_folder, inner_folder)
    ] == [True, False]
    assert not release(spark, str(tmp_path)) and tmp_path.exists()


def test_conf_stays_enabled_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.cbo.enabled"
    first = conf_enabled(spark, conf_key)
    second = conf_enabled(spark, conf_key)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"
