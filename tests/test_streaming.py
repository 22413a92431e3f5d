import random
import re
import shutil
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from holdfast import cli
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import feeds, live_table
from holdfast.streaming.key_index import stored_near, write_keys
from holdfast.streaming.live_table import LiveTable, LostProgressError
from tests import support
from tests.support import month, source, collect_sorted_tuples

ACCOUNT = "9100000000001"


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one file per list of rows and processes each file as a micro-batch."""

    def ingest(table, *batches):
        for rows in batches:
            source(table.feed.source, rows).coalesce(1).write.parquet(
                f"{tmp_path}/in", mode="append"
            )
        return table.catch_up(f"{tmp_path}/in", files_per_batch=1)

    return ingest


@pytest.mark.parametrize("fan_in", [2, 8])
def test_late_and_duplicate_authorizations_are_counted_once(warehouse, deliver, fan_in):
    table = LiveTable(warehouse, feeds.monthly_declines(), fan_in)
    declined = (1, "a", "approved", "2024-01-09")
    first_batch = [
        declined,
        declined,
        (2, "a", None, "2024-01-20"),
        (3, None, "X", "2024-01-01"),
    ]
    assert collect_sorted_tuples(
        deliver(table, first_batch, [(4, "a", "APPROVED", "2025-01-01")])
    ) == [
        ("a", month(0), 2, 1, datetime(2024, 1, 9)),
        ("a", month(12), 1, 0, None),
    ]
    resumed = LiveTable(warehouse, feeds.monthly_declines(), fan_in)
    assert collect_sorted_tuples(
        deliver(resumed, [declined], [(5, "a", "", "2024-01-02")])
    ) == [
        ("a", month(0), 3, 2, datetime(2024, 1, 9)),
        ("a", month(12), 1, 0, None),
    ]


@pytest.mark.parametrize("table_was_written", [False, True])
def test_mid_batch_crash_does_not_lose_or_duplicate_rows(
    warehouse, deliver, monkeypatch, table_was_written
):
    table = LiveTable(warehouse, feeds.monthly_declines())
    deliver(table, [(1, "a", "X", "2024-01-01")])
    original_new_version = Warehouse.new_version

    @contextmanager
    def simulate_crash(*args):
        with original_new_version(*args) as path:
            yield path
            if not table_was_written:
                raise OSError("made-up crash")
        raise OSError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "new_version", simulate_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            deliver(table, [(2, "a", "X", "2024-01-02")])
    recovered = deliver(
        table, [(2, "a", "X", "2024-01-02"), (3, "a", "X", "2024-01-03")]
    )
    assert collect_sorted_tuples(recovered, "attempts") == [(3,)]


def test_sentinel_timestamps_map_to_their_own_months(warehouse, deliver):
    rows = [(1, "a", "X", "0001-01-01"), (2, "a", "X", "9999-12-31 23:59:59")]
    result = deliver(LiveTable(warehouse, feeds.monthly_declines()), rows)
    assert collect_sorted_tuples(result, "cohort_month") == [
        (date(1, 1, 1),),
        (date(9999, 12, 1),),
    ]


def test_credit_risk_sums_balances_for_latest_business_date(warehouse, deliver):
    def make_receivables(day, balance, days_past_due=None, code=None):
        fields = {
            "aged_balance": balance,
            "days_past_due": days_past_due,
            "recourse_code": code,
        }
        return [{"account_id": "a", "business_date": date(2024, 1, day), **fields}]

    table = LiveTable(warehouse, feeds.credit_risk())
    assert collect_sorted_tuples(
        deliver(table, make_receivables(5, 900, code="82")), "exposure", "credit_risk"
    ) == [(900, True)]
    assert collect_sorted_tuples(
        deliver(table, make_receivables(9, 100, 60)), "exposure", "credit_risk"
    ) == [(100, False)]
    result = deliver(table, make_receivables(9, 100), make_receivables(8, 5000))
    assert collect_sorted_tuples(result, "reported_on", "exposure", "credit_risk") == [
        (date(2024, 1, 9), 200, True)
    ]


def test_late_arriving_stale_state_is_ignored(warehouse, deliver):
    def make_state(account_id, month_offset, closed_date):
        dates = {
            "activity_month": month(month_offset),
            "loaded_on": month(9),
            "closed_date": closed_date,
        }
        return {"account_id": account_id, **dates}

    table = LiveTable(warehouse, feeds.account_state())
    deliver(
        table,
        [
            make_state("a", 1, month(1)),
            make_state("b", 1, month(1)),
            make_state("c", 1, None),
        ],
    )
    result = deliver(
        table, [make_state("a", 2, "9999-12-31"), make_state("b", 0, None)]
    )
    assert collect_sorted_tuples(result, "account_id", "closed_date") == [
        ("a", None),
        ("b", month(1)),
        ("c", None),
    ]


def test_small_batch_writes_only_updated_accounts(spark, warehouse, deliver):
    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in Path(warehouse.folder(table.feed.table)).rglob("*.parquet")
        }

    table = LiveTable(warehouse, feeds.account_state())
    deliver(
        table, [{"account_id": str(i), "activity_month": month(0)} for i in range(500)]
    )
    mtimes_before = get_file_mtimes()
    result = deliver(table, [{"account_id": "7", "activity_month": month(1)}])
    assert mtimes_before.items() < get_file_mtimes().items()
    assert spark.read.parquet(f"{warehouse.path(table.feed.table)}/rows").count() == 1
    assert collect_sorted_tuples(result.groupBy("activity_month").count()) == [
        (month(0), 499),
        (month(1), 1),
    ]


def test_mean_sentiment_is_weighted_by_scored_calls_across_batches(warehouse, deliver):
    def make_call(call_id, score):
        defaults = {
            "feed": "old",
            "case_id": 1,
            "duration_seconds": 60,
            "started_at": "2024-01-05",
        }
        return {"call_id": call_id, "score": score, **defaults}

    cases = source("support_cases", [{"case_id": 1, "account_id": ACCOUNT}])
    table = LiveTable(warehouse, feeds.call_sentiment(cases, month(6)))
    columns = ["calls", "scored_calls", "poor_calls", "mean_sentiment"]
    assert collect_sorted_tuples(deliver(table, [make_call(1, "n/a")]), *columns) == [
        (1, 0, 0, 20)
    ]
    result = deliver(
        table,
        [make_call(2, "-10"), make_call(3, "20")],
        [make_call(3, "20"), make_call(4, "80")],
    )
    assert collect_sorted_tuples(result, *columns) == [(4, 3, 1, 30)]


def test_lookup_prunes_files_by_key_range(spark, tmp_path):
    rng = random.Random(0)
    schema = "id long, feed string"
    folders = [f"{tmp_path}/{name}" for name in "abc"]

    def generate_keys(count):
        ids = [
            rng.randrange(-(2**63), 2**63) >> rng.choice([0, 58]) for _ in range(count)
        ]
        return [(key_id, rng.choice("aé")) for key_id in ids]

    layers = [generate_keys(200), generate_keys(50), []]
    for folder, keys in zip(folders, layers, strict=True):
        write_keys(
            support.table(schema, [*keys, (None, "a")]), folder, keys_per_file=10
        )
    keys_by_file = {}
    for *key, file in (
        spark.read.parquet(*folders).select("*", "_metadata.file_path").collect()
    ):
        keys_by_file.setdefault(file, []).append(tuple(key))
    assert max(map(len, keys_by_file.values())) == 10
    for lookup_keys in (
        generate_keys(3) + layers[0][:3],
        [min(layers[0]), max(layers[1])],
        [(2**63 - 1, "z")],
        [],
    ):
        expected = [
            key
            for keys in keys_by_file.values()
            if any(min(keys) <= k <= max(keys) for k in lookup_keys)
            for key in keys
        ]
        assert collect_sorted_tuples(
            stored_near(support.table(schema, lookup_keys), folders)
        ) == sorted(expected)


def test_small_batch_scans_only_overlapping_key_files(warehouse, deliver, monkeypatch):
    scans = []
    monkeypatch.setattr(
        live_table,
        "stored_near",
        lambda *args: scans.append(stored_near(*args)) or scans[-1],
    )

    def make_attempts(*auth_ids):
        return [(auth_id, "a", "X", "2024-01-09") for auth_id in auth_ids]

    table = LiveTable(warehouse, feeds.monthly_declines(), keys_per_file=100)
    result = deliver(
        table,
        make_attempts(*range(3_000)),
        make_attempts(1_234, 3_000),
        make_attempts(3_001, 3_002),
    )
    assert collect_sorted_tuples(result, "attempts") == [(3_003,)]
    assert [keys.count() for keys in scans] == [100, 0]


def test_lost_checkpoint_does_not_double_count_rows(warehouse, deliver, tmp_path):
    risk_table = LiveTable(warehouse, feeds.credit_risk())
    deliver(
        risk_table, [{"account_id": "a", "business_date": month(0), "aged_balance": 5}]
    )
    shutil.rmtree(warehouse.folder("streams"))
    with pytest.raises(LostProgressError):
        deliver(risk_table)
    assert collect_sorted_tuples(risk_table.read(), "exposure") == [(5,)]

    shutil.rmtree(tmp_path / "in")
    declines_table = LiveTable(warehouse, feeds.monthly_declines())
    deliver(declines_table, [(1, "a", "X", "2024-01-01")])
    shutil.rmtree(warehouse.folder("streams"))
    source("card_authorizations", [(2, "a", "X", "2024-01-02")]).write.parquet(
        f"{tmp_path}/in", mode="append"
    )
    assert collect_sorted_tuples(
        declines_table.catch_up(f"{tmp_path}/in"), "attempts"
    ) == [(2,)]


def test_compacted_layers_are_pruned_and_referenced_layers_are_retained(
    warehouse, deliver
):
    table = LiveTable(
        replace(warehouse, keep_versions=2), feeds.monthly_declines(), fan_in=2
    )
    result = deliver(table, *[[(i % 4, "a", "X", "2024-01-01")] for i in range(5)])
    assert collect_sorted_tuples(result, "attempts") == [(4,)]
    assert warehouse.version_states(table.feed.table, keep=1) == {
        4: "needed",
        5: "current",
    }


def test_rebuild_is_atomic_and_recovers_from_lost_checkpoint(
    warehouse, deliver, tmp_path
):
    def simulate_failure(df):
        raise OSError("made-up failure")

    risk_table = LiveTable(warehouse, feeds.credit_risk())
    input_path = f"{tmp_path}/in"
    batch = [{"account_id": "a", "business_date": month(0), "aged_balance": 5}]
    deliver(risk_table, batch)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        LiveTable(
            warehouse, replace(risk_table.feed, prepare=simulate_failure)
        ).rebuild(input_path)
    (tmp_path / "empty").mkdir()
    assert collect_sorted_tuples(
        risk_table.rebuild(f"{tmp_path}/empty"), "exposure"
    ) == [(5,)]
    assert collect_sorted_tuples(deliver(risk_table, batch), "exposure") == [(10,)]

    shutil.rmtree(warehouse.folder("streams"))
    assert collect_sorted_tuples(risk_table.rebuild(input_path), "exposure") == [(10,)]
    assert collect_sorted_tuples(deliver(risk_table, batch), "exposure") == [(15,)]
    assert (
        list(warehouse.version_states(risk_table.feed.table, keep=1).values()).count(
            "obsolete"
        )
        == 2
    )


def test_reconcile_reports_missing_records_and_ignores_duplicates(warehouse, deliver):
    declines_table = LiveTable(warehouse, feeds.monthly_declines())
    ingested_row = (1, "a", "X", "2024-01-01")
    deliver(declines_table, [ingested_row])
    missing_rows = [(2, "a", "APPROVED", "2024-01-02"), (3, "b", "X", "2024-01-02")]
    diff = declines_table.reconcile(
        source("card_authorizations", [ingested_row, ingested_row, *missing_rows])
    )
    assert collect_sorted_tuples(diff, "column", "compared", "added", "changed") == [
        ("attempts", 1, 1, 1),
        ("declines", 1, 1, 0),
        ("last_decline_at", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    ("feed", "name"),
    [
        ("credit-risk", "receivables_daily"),
        ("account-state", "account_activity"),
        ("call-sentiment", "voice_calls"),
    ],
)
def test_rebuilt_table_reconciles_with_source_extract(
    spark, warehouse, data_root, tmp_path, capsys, feed, name
):
    folder = f"{data_root}/sf0.001"
    spark.read.parquet(f"{folder}/{name}.parquet").repartition(2).write.parquet(
        f"{tmp_path}/in"
    )
    options = [
        feed,
        "--sources",
        folder,
        "--target",
        warehouse.root,
        "--run-date=2026-05-15",
    ]
    cli.main(["stream", *options, "--arrivals", f"{tmp_path}/in", "--rebuild"])
    capsys.readouterr()
    cli.main(["reconcile", *options])
    lines = capsys.readouterr().out.strip().splitlines()[3:-1]
    assert lines and all(
        re.fullmatch(r"\| *\w+\| *[1-9]\d*(\| *0){6}\|", line) for line in lines
    )
