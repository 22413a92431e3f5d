"""Geographic features: customer locations, fuel purchase locations and site network coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import geo
from holdfast.functions.columns import first_match, is_true
from holdfast.functions.numbers import parse_double
from holdfast.operators.spatial import (
    DENSITY_MILES,
    SEARCH_MILES,
    closest_site,
    miles_to_site,
)
from holdfast.periods import MonthSpan

# Number of complete months of purchases used to determine where an account buys.
LOOKBACK_MONTHS = 6

# Card platforms whose accounts can use the site network.
NETWORK_PLATFORMS = ("CORE", "LEGACY")

# A point further than this from its postal centroid is treated as a geocoding error.
MAX_MILES_FROM_CENTROID = 40

# Purchases within this many metro cells of an address count as nearby.
HOTSPOT_CELLS = 2

# A footprint is the smallest cell size at which one cell contains this percentage of transactions.
FOOTPRINT_PERCENT = 80
FOOTPRINTS = {
    geo.METRO: "1 - Metro",
    geo.LARGE_METRO: "2 - Large Metro",
    geo.REGION: "3 - State / Regional",
}
WIDEST_FOOTPRINT = "4 - National"

_CELLS = ["cell_y", "cell_x", "metro_y", "metro_x"]


def _with_grid_cells(points: DataFrame) -> DataFrame:
    cell_y = geo.to_grid_cell("lat")
    cell_x = geo.to_grid_cell("lon")
    cells = [
        cell_y,
        cell_x,
        geo.to_parent_cell(cell_y, geo.METRO),
        geo.to_parent_cell(cell_x, geo.METRO),
    ]
    return points.withColumns(dict(zip(_CELLS, cells)))


def index_sites(fuel_sites: DataFrame) -> DataFrame:
    """Return one location and its grid cells for each current in-network site with valid coordinates."""
    valid_sites = (
        fuel_sites.filter(F.col("is_current") & F.col("in_network"))
        .withColumns({name: parse_double(name) for name in ("lat", "lon")})
        .filter(geo.is_valid_coordinate("lat", "lon"))
    )
    deduplicated_sites = valid_sites.groupBy("site_id").agg(
        F.min(F.struct("lat", "lon")).alias("point")
    )
    return _with_grid_cells(deduplicated_sites.select("site_id", "point.*"))


def _filter_fuel_lines(purchase_lines: DataFrame) -> DataFrame:
    return purchase_lines.filter(F.col("volume") != 0)


def _count_transactions(purchase_lines: DataFrame, span: MonthSpan) -> DataFrame:
    in_network = is_true(F.col("in_network_volume") != 0).alias("in_network")
    return (
        _filter_fuel_lines(purchase_lines.filter(span.holds("posted_date")))
        .groupBy("account_id", "card_id", "partner", "site_id", in_network)
        .agg(F.count_distinct("transaction_id").alias("transactions"))
    )


def count_site_transactions(
    purchase_lines: DataFrame, sites: DataFrame, span: MonthSpan
) -> DataFrame:
    """Count distinct fuel transactions per account, card, partner, indexed site and network type."""
    counts = _count_transactions(purchase_lines, span)
    return counts.join(sites, "site_id", "left_semi").select(*counts.columns)


def aggregate_site_visits(
    purchase_lines: DataFrame, sites: DataFrame, span: MonthSpan
) -> DataFrame:
    """Aggregate fuel transaction counts to one row per account and indexed site, with the site's location."""
    visits = (
        _count_transactions(purchase_lines, span)
        .groupBy("account_id", "site_id")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.bool_or("in_network").alias("in_network"),
        )
    )
    return visits.join(
        sites.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"}), "site_id"
    )


def build_activity_heatmap(visits: DataFrame) -> DataFrame:
    """Count transactions and sites per account and fine grid cell."""
    return visits.groupBy("account_id", *_CELLS).agg(
        F.sum("transactions").alias("transactions"), F.count("*").alias("site_count")
    )


def _count_metro_transactions(visits: DataFrame) -> DataFrame:
    per_metro = visits.groupBy("account_id", "metro_y", "metro_x")
    return per_metro.agg(F.sum("transactions").alias("transactions"))


def resolve_locations(accounts: DataFrame, repair_swapped: bool = True) -> DataFrame:
    """Resolve one valid location per address for active accounts on the network platforms.

    Three systems geocode each address. The first valid point is used, falling back to the postal
    centroid if there is none or it is too far from the centroid. The secondary system sometimes
    swaps latitude and longitude. The repair assumes North America, so disable ``repair_swapped``
    for other regions.
    """

    def build_point(
        origin: str, lat: Column | None = None, lon: Column | None = None
    ) -> Column:
        lat = F.col(f"address.{origin}_lat") if lat is None else lat
        lon = F.col(f"address.{origin}_lon") if lon is None else lon
        fields = [lat.alias("lat"), lon.alias("lon"), F.lit(origin).alias("origin")]
        return F.when(geo.is_valid_coordinate(lat, lon), F.struct(*fields))

    lat, lon = F.col("address.secondary_lat"), F.col("address.secondary_lon")
    is_populated = lat + lon != 0
    if repair_swapped:
        lat, lon = F.when(lat < 0, lon).otherwise(lat), F.when(lon > 0, lat).otherwise(
            lon
        )
    secondary_point = F.when(is_populated, build_point("secondary", lat, lon))

    miles_from_centroid = geo.haversine_miles(
        "geocoded.lat", "geocoded.lon", "centroid.lat", "centroid.lon"
    )
    is_plausible = ~is_true(miles_from_centroid > MAX_MILES_FROM_CENTROID)
    resolved_point = F.coalesce(F.when(is_plausible, F.col("geocoded")), "centroid")
    is_eligible = F.col("is_active") & F.col("platform").isin(*NETWORK_PLATFORMS)
    return (
        accounts.filter(is_eligible & F.isnotnull("current_org_id"))
        .selectExpr(
            "account_id",
            "current_org_id AS org_id",
            "posexplode(addresses) AS (index, address)",
        )
        .withColumns(
            {
                "address_no": F.col("index") + 1,
                "geocoded": F.coalesce(
                    build_point("account"), secondary_point, build_point("org")
                ),
                "centroid": build_point("centroid"),
            }
        )
        .select("account_id", "address_no", "org_id", F.inline(F.array(resolved_point)))
        .filter(F.isnotnull("origin"))
    )


def select_best_addresses(locations: DataFrame, visits: DataFrame) -> DataFrame:
    """Select, for each account, the address with the most nearby transactions by that account.

    Billing addresses often belong to an accountant or head office, whereas fuel is bought near the
    depot. Falls back to the first address if there are no nearby transactions.
    """
    heatmap = _count_metro_transactions(visits).toDF(
        "buyer", "heat_y", "heat_x", "transactions"
    )
    wrapped_x_offset = F.pmod(
        F.col("heat_x") - F.col("metro_x") + HOTSPOT_CELLS, geo.METRO_COLUMNS
    )
    is_nearby = [
        F.col("buyer") == F.col("account_id"),
        F.abs(F.col("heat_y") - F.col("metro_y")) <= HOTSPOT_CELLS,
        wrapped_x_offset <= 2 * HOTSPOT_CELLS,
    ]
    address_columns = ["address_no", "org_id", "lat", "lon"]
    hotspots = (
        _with_grid_cells(locations)
        .join(heatmap, is_nearby, "left")
        .groupBy("account_id", *address_columns)
        .agg(F.sum("transactions").alias("hotspot_transactions"))
    )
    transactions_desc = -F.coalesce("hotspot_transactions", F.lit(-1))
    best_address = F.min(
        F.struct(transactions_desc, *address_columns, "hotspot_transactions")
    ).alias("best")
    fields = ["org_id", "address_no", "lat", "lon", "hotspot_transactions"]
    selected_addresses = hotspots.groupBy("account_id").agg(best_address)
    return selected_addresses.select("account_id", *[f"best.{name}" for name in fields])


def classify_footprints(visits: DataFrame, locations: DataFrame) -> DataFrame:
    """Classify the geographic spread of purchases for each account and each organization with a location."""
    account_orgs = locations.select("account_id", "org_id").distinct()
    owner_keys = ["owner_kind", "owner_id"]
    size = F.col("size")
    cell_totals = (
        _count_metro_transactions(visits)
        .join(account_orgs, "account_id", "left")
        .selectExpr(
            "*",
            "stack(2, 'account', account_id, 'org', org_id) AS (owner_kind, owner_id)",
        )
        .filter(F.isnotnull("owner_id"))
        .withColumn("size", F.explode(F.lit(list(FOOTPRINTS))))
        .groupBy(
            *owner_keys,
            size,
            *[geo.to_parent_cell(c, size / geo.METRO) for c in ("metro_y", "metro_x")],
        )
        .agg(F.sum("transactions").alias("in_cell"))
    )

    def transactions_at_size(cell_size: int) -> Column:
        return F.when(size == cell_size, F.col("in_cell"))

    total = F.sum(transactions_at_size(geo.METRO))
    rules = [
        (
            F.max(transactions_at_size(cell_size)) * 100 >= total * FOOTPRINT_PERCENT,
            name,
        )
        for cell_size, name in FOOTPRINTS.items()
    ]
    return cell_totals.groupBy(*owner_keys).agg(
        total.alias("transactions"),
        first_match(rules, WIDEST_FOOTPRINT).alias("footprint"),
    )


def account_geo(locations: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute distance and density features for the nearby in-network sites each account uses.

    Accounts that use no such site are omitted. Both inputs are read several times.
    """
    miles = F.col("miles")
    coverage = (
        select_best_addresses(locations, visits)
        .join(visits.filter("in_network"), "account_id")
        .withColumn("miles", miles_to_site())
        .filter(miles <= SEARCH_MILES)
        .groupBy("account_id", "org_id", "hotspot_transactions")
        .agg(
            *closest_site(miles),
            *[
                F.count_if(miles <= radius).alias(f"sites_{radius}mi")
                for radius in DENSITY_MILES
            ],
        )
    )
    footprints = classify_footprints(visits, locations)

    def select_footprints(kind: str) -> DataFrame:
        filtered = footprints.filter(F.col("owner_kind") == kind)
        return filtered.selectExpr(
            f"owner_id AS {kind}_id", f"footprint AS {kind}_footprint"
        )

    leading_columns = ["account_id", "org_id", "account_footprint", "org_footprint"]
    return (
        coverage.join(select_footprints("account"), "account_id", "left")
        .join(select_footprints("org"), "org_id", "left")
        .select(
            *leading_columns,
            *[name for name in coverage.columns if name not in leading_columns],
        )
    )


def estimate_distinct_purchases(purchase_lines: DataFrame) -> DataFrame:
    """Estimate distinct transactions, cards and sites per account using mergeable theta sketches.

    A sketch is exact up to 4,096 values and has a standard error of 1.6% beyond that. Sketches with
    few values use little memory, which matters because most accounts are very small.
    """
    id_columns = {
        "transactions": "transaction_id",
        "cards": "card_id",
        "sites": "site_id",
    }
    estimates = [
        F.theta_sketch_estimate(F.theta_sketch_agg(column)).alias(f"approx_{name}")
        for name, column in id_columns.items()
    ]
    per_account = _filter_fuel_lines(purchase_lines).groupBy("account_id")
    return per_account.agg(F.count("*").alias("line_count"), *estimates)
