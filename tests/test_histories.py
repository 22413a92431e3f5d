"""Panel builds co-partition monthly rows by account or organization to reduce shuffles of wide rows."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from holdfast.jobs import stages
from holdfast.operators.org_panel import with_derived_columns
from holdfast.panels import Panels
from holdfast.periods import DEFAULT_CALENDAR
from holdfast.plans.features import queries as features
from holdfast.plans.models.queries import train_and_store_models
from holdfast.plans.profiling import queries as profiling
from holdfast.session import is_copartition_mode, copartition_mode
from holdfast.sources.tables import Sources
from holdfast.sources.warehouse import Warehouse
from tests.support import collect_by_key, month, sources, table, collect_sorted_tuples


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return session


@pytest.fixture(scope="module")
def extract(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def shuffles(monkeypatch, capsys):
    """Capture the input columns of every shuffle planned for a Parquet write. Tables are written empty."""
    original_write = DataFrameWriter.parquet
    shuffle_inputs = []

    def capture_shuffles(writer, *args, **kwargs):
        writer._df.explain("formatted")
        for exchange in re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out):
            shuffle_inputs.append(set(re.findall(r"(\w+)#", exchange)))
        original_write(writer._df.limit(0).write, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_shuffles)
    return shuffle_inputs


def moves(shuffles, *columns):
    assert shuffles
    return sum(input_columns.issuperset(columns) for input_columns in shuffles)


def assert_attributes_shuffled_only_per_account(shuffles):
    """Assert that account attributes are shuffled, but not their per-month copies (packed as ``_part_0``)."""
    assert moves(shuffles, "account_id", "open_date") > 0
    assert moves(shuffles, "_part_0") == 0


def test_account_attributes_are_shuffled_before_monthly_expansion(
    session, extract, shuffles
):
    stages.build_account_months(
        Sources.from_folder(session, extract),
        Warehouse.scratch(session),
        DEFAULT_CALENDAR,
    )
    assert_attributes_shuffled_only_per_account(shuffles)
    assert not is_copartition_mode(session)


def test_copartitioned_join_distinguishes_null_and_empty_keys(spark):
    keys = [(org, day) for org in (None, "", "a") for day in (None, month(0), month(1))]
    panel = table(
        "org_id string, cohort_month date, size int",
        [(*key, size) for size, key in enumerate(keys)],
    )
    with copartition_mode(spark):
        joined_df = with_derived_columns(
            panel, panel.selectExpr("*", "2 * size AS twice").hint("merge")
        )
        assert collect_by_key(joined_df, "size", "twice") == {
            size: 2 * size for size in range(len(keys))
        }


def test_account_list_join_does_not_shuffle_org_panel(session, extract, shuffles):
    stored_df = features.build_org_months(session, extract)
    assert (moves(shuffles, "account_list"), moves(shuffles, "total_fees_lag1")) == (
        1,
        0,
    )
    assert stored_df.inputFiles() and all(
        ".zstd." in file for file in stored_df.inputFiles()
    )


def test_sentiment_and_account_list_joins_do_not_shuffle_model_features(
    session, extract, shuffles
):
    features.build_model_features(session, extract)
    assert (moves(shuffles, "account_list"), moves(shuffles, "fee_ratio_trend")) == (
        1,
        0,
    )


def test_account_list_join_does_not_shuffle_master_table(session, extract, shuffles):
    features.build_master_table(session, extract)
    assert (moves(shuffles, "account_list"), moves(shuffles, "target_8m")) == (1, 0)


def assert_receivables_shuffled_once(shuffles):
    assert (moves(shuffles, "business_date"), moves(shuffles, "reported_on")) == (1, 0)


def test_training_feature_build_shuffles_receivables_once(session, extract, shuffles):
    train_and_store_models(Panels.open(session, extract, DEFAULT_CALENDAR), [])
    assert_receivables_shuffled_once(shuffles)


def test_panel_profiling_shuffles_receivables_once(session, extract, shuffles):
    profiling.iv_by_horizon(session, extract)
    assert_receivables_shuffled_once(shuffles)


def test_model_feature_profiling_shuffles_receivables_once(session, extract, shuffles):
    profiling.profile_model_features(session, extract)
    assert_receivables_shuffled_once(shuffles)


def test_training_sentiment_does_not_build_a_separate_panel(session, extract, shuffles):
    panels = Panels.open(session, extract, DEFAULT_CALENDAR)
    stages.write_stage(
        Warehouse.scratch(session), "features", panels.model_features, DEFAULT_CALENDAR
    )
    assert moves(shuffles, "org_id", "calls") > 0
    assert {"org_id", "cohort_month"} not in shuffles


def test_copartitioned_sentiment_matches_joined_sentiment(spark):
    owners = {
        "9100000000001": "calling",
        "9100000000002": "quiet",
        "9100000000003": None,
    }
    base_call = {"feed": "old", "case_id": 1, "duration_seconds": 90}
    scores = [(1, "-35"), (1, "10"), (2, "41"), (7, "unreadable")]
    fleet_sources = sources(
        accounts=[
            {"account_id": account, "account_uri": account, "open_date": month(0)}
            for account in owners
        ],
        ownership_history=[
            (account, org, "2024-01-01", None) for account, org in owners.items()
        ],
        support_cases=[
            {"case_id": 1, "account_id": "9100000000001", "created_at": month(0)}
        ],
        voice_calls=[
            {
                **base_call,
                "call_id": call_id,
                "started_at": month(month_offset),
                "score": score,
            }
            for call_id, (month_offset, score) in enumerate(scores)
        ],
    )
    panels = Panels(fleet_sources, DEFAULT_CALENDAR)
    columns = panels.org_sentiment().columns
    joined_df = panels.model_features()
    expected = collect_sorted_tuples(joined_df, *columns)
    with copartition_mode(spark):
        copartitioned_df = panels.model_features()
        assert copartitioned_df.dtypes == joined_df.dtypes
        assert collect_sorted_tuples(copartitioned_df, *columns) == expected
    assert {row[-2:] for row in expected} > {(None, None), (20, 0), (-12.5, 0)}
