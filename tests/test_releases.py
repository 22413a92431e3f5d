"""Tests for multi-table releases, the row count guard against incomplete tables, and history compaction."""

from dataclasses import replace
from uuid import uuid4

import pytest

from holdfast import cli
from holdfast.jobs.publishing import list_releases
from holdfast.jobs.retention import review_versions
from holdfast.sources.catalog import CatalogWarehouse, RowCountDropError
from holdfast.sources.storage import release
from holdfast.sources.warehouse import MissingArtifactError
from tests.support import month, table, collect_sorted_tuples, values

MONTHLY = "cohort_month date, org_id string"
NAMES = ("org_status", "master")
HISTORY = "score_history_8m"


def make_monthly_df(org, month_offsets=(0,)):
    return table(MONTHLY, [(month(offset), org) for offset in month_offsets])


@pytest.fixture
def catalog(warehouse):
    return CatalogWarehouse.over(
        replace(warehouse, by_month=True), f"analysts_{uuid4().hex[:8]}", NAMES
    )


def publish(catalog, org):
    with catalog.new_release():
        for table_name in NAMES:
            catalog.replace(table_name, make_monthly_df(org))


def published(catalog):
    return [
        org
        for table_name in NAMES
        for org in values(catalog.read(table_name), "org_id")
    ]


def test_failed_run_rolls_back_all_tables_and_retention_keeps_previous_release(
    warehouse, catalog
):
    catalog = replace(catalog, keep_versions=2)
    publish(catalog, "a")
    with pytest.raises(OSError, match="made-up failure"), catalog.new_release():
        catalog.replace("org_status", make_monthly_df("b"))
        raise OSError("made-up failure")
    assert published(catalog) == ["a", "a"] and list(catalog.releases()) == [1]

    publish(catalog, "c")
    states_df = review_versions(warehouse).filter("artifact = 'org_status'")
    assert values(states_df, "state", "version") == ["released", "retained", "current"]
    cli.main(
        [
            "releases",
            "--namespace",
            catalog.namespace,
            "--restore=1",
            "--target",
            catalog.root,
        ]
    )
    assert published(catalog) == ["a", "a"]
    assert values(list_releases(catalog).filter("is_current"), "release") == [
        3,
        3,
        1,
        1,
    ]


def test_restore_reverts_partial_run_and_fails_without_changes_if_version_is_missing(
    spark, catalog
):
    publish(catalog, "a")
    publish(catalog, "b")
    catalog.replace("org_status", make_monthly_df("c"))
    catalog.restore_release(2)
    release(spark, catalog.path("master", 1))
    with pytest.raises(MissingArtifactError):
        catalog.restore_release(1)
    with pytest.raises(ValueError, match="no release 9"):
        catalog.restore_release(9)
    assert published(catalog) == ["b", "b"]


def test_version_with_excessive_row_count_drop_is_written_but_not_published(catalog):
    guarded_catalog = replace(catalog, min_share=0.5)
    guarded_catalog.replace("master", make_monthly_df("a", range(2)))
    guarded_catalog.replace("master", make_monthly_df("b"))
    with pytest.raises(RowCountDropError, match="version 3 of master has 0 rows"):
        guarded_catalog.replace("master", make_monthly_df("c", []))
    assert values(guarded_catalog.read("master"), "org_id") == ["b"]
    assert guarded_catalog.publish("master", 3).collect() == []


def test_compaction_frees_mostly_superseded_versions_and_preserves_rows_and_empty_partitions(
    warehouse,
):
    for org, data_months, replaced_months in (
        ("a", range(6), range(6)),
        ("b", range(2, 6), range(1, 6)),
        ("c", [2], range(2, 6)),
    ):
        warehouse.replace_partitions(
            HISTORY,
            make_monthly_df(org, data_months),
            "cohort_month",
            map(month, replaced_months),
        )
    assert warehouse.version_states(HISTORY, keep=1) == {
        1: "needed",
        2: "needed",
        3: "current",
    }

    cli.main(["compact", "--target", warehouse.root])
    assert warehouse.version_states(HISTORY, keep=1) == {
        1: "obsolete",
        2: "obsolete",
        3: "needed",
        4: "current",
    }
    assert warehouse.prune(HISTORY, keep=1) == []
    assert collect_sorted_tuples(warehouse.read_partitions(HISTORY, MONTHLY)) == [
        (month(0), "a"),
        (month(2), "c"),
    ]
    assert [
        warehouse.compact_partitions(name, "cohort_month")
        for name in (HISTORY, "absent")
    ] == [[], []]
