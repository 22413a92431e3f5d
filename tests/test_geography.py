import math
import random

import pytest

from holdfast.functions.geo import EARTH_RADIUS_MILES
from holdfast.operators import geography, spatial
from holdfast.periods import MonthSpan
from tests.support import collect_by_key, month, source, table, collect_sorted_tuples


def _haversine_miles(lat, lon, other_lat, other_lon):
    delta_lat = math.radians(other_lat - lat)
    delta_lon = math.radians(other_lon - lon)
    cos_lat_product = math.cos(math.radians(lat)) * math.cos(math.radians(other_lat))
    half_chord = math.sqrt(
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_MILES * math.asin(min(half_chord, 1))


def _generate_points(count, seed):
    """Generate random points around a city, the equator, the antimeridian, the Arctic and both poles."""
    rng, points = random.Random(seed), []
    for _ in range(count):
        lat, lon = rng.choice(
            [(40, -75), (0, 0), (52, 180), (80, -179), (89.7, 0), (-90, 30)]
        )
        stddev = rng.choice([0.02, 0.3, 4])
        lat = max(-90.0, min(90.0, rng.gauss(lat, stddev)))
        lon = rng.gauss(lon, stddev / max(math.cos(math.radians(lat)), 0.002))
        points.append((lat, (lon + 180) % 360 - 180))
    return points


def _resolve_locations(*addresses, repair_swapped=True):
    account = {
        "account_id": "a",
        "current_org_id": "o",
        "is_active": True,
        "platform": "CORE",
    }
    accounts = source("accounts", [{**account, "addresses": list(addresses)}])
    return geography.resolve_locations(accounts, repair_swapped)


def _make_address(**coords_by_origin):
    return {
        f"{origin}_{axis}": value
        for origin, coords in coords_by_origin.items()
        for axis, value in zip(("lat", "lon"), coords)
    }


def _make_visits(*purchases):
    """Build site visits from (account_id, lat, lon, transactions, in_network) tuples, one site per tuple."""
    sites, lines = [], []
    for site_id, (account_id, lat, lon, transactions, in_network) in enumerate(
        purchases
    ):
        sites.append((site_id, str(lat), str(lon), True, True))
        line = (None, account_id, None, site_id, month(0), None, 1, int(in_network))
        lines += [(transaction_id, *line) for transaction_id in range(transactions)] * 2
    indexed_sites = geography.index_sites(source("fuel_sites", sites))
    return geography.aggregate_site_visits(
        source("purchase_lines", lines), indexed_sites, MonthSpan(month(0))
    )


@pytest.mark.parametrize("max_broadcast_rows", [spatial.MAX_BROADCAST_ROWS, 0])
def test_network_coverage_matches_brute_force_search(max_broadcast_rows):
    equidistant_sites = [(-30.0, 60.25), (-30.0, 59.75), (-30.0, 60.25)]
    sites = [
        *_generate_points(400, seed=1),
        (52.0, 180.0),
        (10.0, 100.0),
        *equidistant_sites,
    ]
    points = [
        *_generate_points(150, seed=2),
        (52.0, -180.0),
        (10.0, 100.0),
        (-30.0, 60.0),
        (-50.0, 0.0),
    ]
    coverage = spatial.compute_network_coverage(
        table(
            "point int, lat double, lon double", [(n, *p) for n, p in enumerate(points)]
        ),
        table(
            "site_id bigint, lat double, lon double",
            [(n, *s) for n, s in enumerate(sites)],
        ),
        ["point"],
        max_broadcast_rows,
    )
    actual = collect_by_key(coverage, "point")
    assert len(actual) == len(points)
    for point_id, point in enumerate(points):
        distances, row = [_haversine_miles(*point, *site) for site in sites], actual[
            point_id
        ]
        assert row[3:] == tuple(
            sum(d <= r for d in distances) for r in spatial.DENSITY_MILES
        )
        if min(distances) <= spatial.SEARCH_MILES:
            assert row.closest_miles == pytest.approx(min(distances), abs=1e-9)
            assert distances[row.closest_site_id] == pytest.approx(
                min(distances), abs=1e-9
            )
        else:
            assert row.closest_site_id is row.closest_miles is None
    assert actual[points.index((-30.0, 60.0))].closest_site_id == sites.index(
        equidistant_sites[0]
    )


def test_index_sites_requires_current_version_with_valid_coordinates():
    versions = [
        (1, " 40.5 ", "-0.01", True, True),
        (1, "41", "-80", True, True),
        (1, "1", "1", False, True),
        (2, "40,5", "-80", True, True),
        (3, "NaN", "-80", True, True),
        (4, "90.1", "-80", True, True),
        (5, "40", "-80", True, None),
    ]
    indexed_sites = geography.index_sites(source("fuel_sites", versions))
    assert collect_sorted_tuples(indexed_sites) == [(1, 40.5, -0.01, 1944, -1, 121, -1)]


def test_address_coordinates_fall_back_in_source_priority_order():
    locations = _resolve_locations(
        _make_address(account=(40, -80), secondary=(41, -81), centroid=(40.5, -80)),
        _make_address(account=(95, -80), secondary=(-100, 41)),
        _make_address(secondary=(0, 0), org=(42, -82)),
        _make_address(account=(40, -80), centroid=(40.6, -80)),
        None,
        _make_address(account=(40, None), centroid=(43, -83)),
        _make_address(org=(math.nan, 0)),
    )
    assert collect_by_key(locations, "address_no", "lat", "lon", "origin") == {
        1: (40, -80, "account"),
        2: (41, -100, "secondary"),
        3: (42, -82, "org"),
        4: (40.6, -80, "centroid"),
        6: (43, -83, "centroid"),
    }


def test_swapped_coordinate_repair_can_be_disabled():
    locations = _resolve_locations(
        _make_address(secondary=(-34, 151)), repair_swapped=False
    )
    assert collect_sorted_tuples(locations, "lat", "lon") == [(-34, 151)]


def test_selects_address_with_most_nearby_transactions_across_antimeridian():
    addresses = [
        _make_address(account=point) for point in [(10, 10), (40, -80), (52, 179.9)]
    ]
    visits = _make_visits(
        ("a", 40, -80, 2, True), ("a", 52, -179.9, 3, True), ("a", 52, 179.9, 1, False)
    )
    geo = geography.account_geo(_resolve_locations(*addresses), visits).first()
    assert (geo.hotspot_transactions, geo.closest_site_id) == (4, 1)
    assert (geo.sites_5mi, geo.sites_10mi, geo.org_footprint) == (0, 1, "4 - National")


def test_footprint_requires_80_percent_of_transactions_in_one_cell():
    secondary_visits = {
        "metro": (50, 1),
        "large": (39.9, 2),
        "state": (41.9, 2),
        "national": (42.1, 2),
    }
    visits = _make_visits(
        *[(account_id, 39.1, -80.9, 4, True) for account_id in secondary_visits],
        *[
            (account_id, lat, -80.9, count, True)
            for account_id, (lat, count) in secondary_visits.items()
        ],
    )
    assert collect_by_key(
        geography.classify_footprints(visits, _resolve_locations()),
        "owner_id",
        "footprint",
    ) == {
        "metro": "1 - Metro",
        "large": "2 - Large Metro",
        "state": "3 - State / Regional",
        "national": "4 - National",
    }
