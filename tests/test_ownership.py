import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

from holdfast.operators import identity, ownership
from holdfast.operators.graph import connected_components
from holdfast.operators.owner_totals import aggregate_events_by_owner
from holdfast.session import copartition_mode
from tests.support import collect_by_key, source, table, collect_sorted_tuples

ANCHOR_DATE = date(2024, 6, 1)
START = datetime(2024, 1, 25)


def _make_ownership_history(*periods):
    return source("ownership_history", periods)


def _accounts(*uris):
    return source(
        "accounts", [{"account_id": f"id-{uri}", "account_uri": uri} for uri in uris]
    )


def _generate_edge_case_periods():
    """Generate random periods with duplicates, shared boundaries, empty and reversed ranges, and one skewed account."""
    rng, base_time = random.Random(3), START
    periods = []
    for _ in range(600):
        uri = rng.choice(["busy", *(f"u{rng.randrange(120)}" for _ in range(2))])
        start = base_time + timedelta(days=rng.randrange(900 if uri == "busy" else 12))
        is_open_ended = uri != "busy" and rng.random() < 0.15
        end = None if is_open_ended else start + timedelta(days=rng.randrange(-2, 6))
        periods.append((uri, rng.choice("abc"), start, end))
    return periods + periods[:60]


def test_anchor_owner_prefers_current_then_later_then_earlier():
    history = _make_ownership_history(
        ("current", "ended", "2024-01-01", "2024-06-01"),
        ("current", "short", "2024-06-01", "2024-07-01"),
        ("current", "lasting", "2024-02-01", None),
        ("later", "past", "2023-01-01", "2023-02-01"),
        ("later", "first", "2024-06-01 00:00:01", "2024-07-01"),
        ("later", "second", "2024-08-01", None),
        ("earlier", "old", "2023-06-01", "2023-07-01"),
        ("earlier", "b", "2023-01-01", "2024-01-01"),
        ("earlier", "B", "2022-01-01", "2024-01-01"),
    )
    assert collect_sorted_tuples(ownership.get_anchor_owners(history, ANCHOR_DATE)) == [
        ("current", "lasting", "current"),
        ("earlier", "B", "earlier"),
        ("later", "first", "later"),
    ]


def test_bridge_backfills_only_before_anchor_date():
    history = _make_ownership_history(
        ("u", "old", "2020-01-01", "2024-05-15"),
        ("u", "a", "2024-05-15", "2024-08-01"),
        ("u", "a", "2024-05-15", "2024-08-01"),
        ("u", "b", "2024-07-01", "2024-07-02"),
    )
    may, june, july, august = (date(2024, month, 1) for month in (5, 6, 7, 8))

    def collect_bridge_rows(anchor_date):
        dates = [may, june, july, august]
        bridge_df = ownership.build_ownership_bridge(
            _accounts("u", None), history, dates, anchor_date
        )
        return collect_sorted_tuples(bridge_df, "observed_on", "org_id", "backfilled")

    recorded_rows = [(june, "a", False), (july, "a", False), (july, "b", False)]
    assert collect_bridge_rows(ANCHOR_DATE) == [(may, "a", True), *recorded_rows]
    assert collect_bridge_rows(None) == [(may, "old", False), *recorded_rows]


def _generate_events_with_owners(periods):
    """Return random events (many exactly on a period boundary or month start), accounts and expected owners."""
    rng = random.Random(4)
    uris = sorted({period[0] for period in periods})
    owners_by_event = {}
    for event_id in range(3000):
        uri = rng.choice([None, "unknown", "busy", "busy", *rng.sample(uris, 3)])
        event_time = START + timedelta(hours=12 * rng.randrange(-60, 90))
        orgs = {
            org
            for period_uri, org, start, end in periods
            if period_uri == uri and start <= event_time < (end or datetime.max)
        }
        owners_by_event[event_id, uri and f"id-{uri}", event_time] = orgs
    events = table("number int, account_id string, seen timestamp_ntz", owners_by_event)
    return events, _accounts(*uris), owners_by_event


def test_as_of_join_returns_each_owner_once_per_event():
    periods = _generate_edge_case_periods()
    events, accounts, owners_by_event = _generate_events_with_owners(periods)
    joined_df = ownership.join_owner_as_of(
        events, "seen", accounts, _make_ownership_history(*periods)
    )
    expected = [
        (event[0], org)
        for event, orgs in owners_by_event.items()
        for org in sorted(orgs)
    ]
    assert collect_sorted_tuples(joined_df, "number", "org_id") == expected


def test_aggregate_events_by_owner_matches_per_event_attribution():
    periods = _generate_edge_case_periods()
    events, accounts, owners_by_event = _generate_events_with_owners(periods)
    expected = {}
    for (event_id, account_id, event_time), orgs in owners_by_event.items():
        for org in orgs or [ownership.UNMAPPED]:
            expected.setdefault(
                (org, account_id, event_time.date().replace(day=1)), []
            ).append(event_id)
    totals_df = aggregate_events_by_owner(
        events, "seen", ["number"], accounts, _make_ownership_history(*periods)
    )
    assert {row[:3]: row[3:] for row in totals_df.collect()} == {
        key: (len(event_ids), sum(event_ids)) for key, event_ids in expected.items()
    }


def test_contested_periods_match_pairwise_overlap_check():
    periods = _generate_edge_case_periods()

    def is_contested(uri, org, start, end):
        return any(
            other_uri == uri
            and other_org != org
            and other_start < (end or datetime.max)
            and (other_end or datetime.max) > start
            for other_uri, other_org, other_start, other_end in periods
        )

    expected = {
        period: (count, is_contested(*period))
        for period, count in Counter(periods).items()
    }
    assert {contested for _, contested in expected.values()} == {True, False}
    actual = identity.contested_periods(_make_ownership_history(*periods)).collect()
    assert {row[:4]: (row.copies, row.contested) for row in actual} == expected


def test_connected_components_on_long_chain_star_and_cycle():
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, 1000 + n) for n in range(200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = table("source int, target int", [*chain, *star, *cycle, (5000, 5000)])
    labels = collect_by_key(connected_components(edges), "node", "component")
    assert sorted(Counter(labels.values()).values()) == [3, 200, 301]
    assert all(node // 1000 == component // 1000 for node, component in labels.items())


def test_ownership_clusters_count_each_account_once():
    pairs = [
        ("u1", "c"),
        ("u1", "b"),
        ("u1", "b"),
        ("u2", "b"),
        ("u2", "a"),
        ("u3", "a"),
        ("u4", "z"),
    ]
    clusters = identity.find_ownership_clusters(
        _make_ownership_history(*[(*pair, "2024-01-01", None) for pair in pairs])
    )
    assert collect_sorted_tuples(clusters) == [
        ("a", "a", 3, 3),
        ("b", "a", 3, 3),
        ("c", "a", 3, 3),
        ("z", "z", 1, 1),
    ]


def test_owners_are_shuffled_by_account_before_date_expansion(spark, capsys):
    accounts = table("account_id string, account_uri string", [("a", "u")])
    history = _make_ownership_history(
        ("u", "first", "2024-01-01", None), ("u", "second", "2024-07-01", None)
    )
    dates = [date(2024, month, 1) for month in (5, 6, 7)]
    with copartition_mode(spark):
        bridge_df = ownership.build_ownership_bridge(
            accounts, history, dates, ANCHOR_DATE
        )
        owner_counts_df = bridge_df.groupBy("account_id", "observed_on").count()
        owner_counts_df.explain("formatted")
        assert collect_by_key(owner_counts_df, "observed_on", "count") == dict(
            zip(dates, [1, 1, 2])
        )
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchanges and not any("observed_on" in exchange for exchange in exchanges)
