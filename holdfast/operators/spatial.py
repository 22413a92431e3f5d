"""Exact nearest-site and radius searches as equi-joins on grid cells."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from holdfast.operators.skew import salted_join
from holdfast.sources.storage import materialize

# Radii for site density counts, and the maximum search radius, beyond which sites are not useful.
DENSITY_MILES = (1, 5, 10, 25)
SEARCH_MILES = 100

# Broadcast threshold in (site, cell) rows, about 80 MB.
MAX_BROADCAST_ROWS = 1_000_000

# An urban location joins to thousands of sites, so use far fewer rows per task than other joins.
LOCATIONS_PER_TASK = 20_000

# Pads the search radius to allow for floating-point rounding error.
_TOLERANCE_FACTOR = 1.000001


def miles_to_site() -> Column:
    return haversine_miles("lat", "lon", "site_lat", "site_lon")


def closest_site(miles: Column) -> list[Column]:
    """Return the ``closest_site_id`` and ``closest_miles`` aggregates, breaking ties by smallest site id."""
    closest = F.min(F.struct(miles.alias("miles"), "site_id"))
    return [
        closest["site_id"].alias("closest_site_id"),
        closest["miles"].alias("closest_miles"),
    ]


def _unit_vector(prefix: str = "") -> dict[str, Column]:
    """Convert latitude and longitude to a 3D unit vector, so distance checks need no per-pair trigonometry."""
    lat = F.radians(f"{prefix}lat")
    lon = F.radians(f"{prefix}lon")
    components = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return {prefix + axis: value for axis, value in components.items()}


def _squared_chord_distance() -> Column:
    """Return the squared Euclidean distance between a point and a site on the unit sphere."""
    return F.expr(
        " + ".join(f"({axis} - site_{axis}) * ({axis} - site_{axis})" for axis in "xyz")
    )


def _miles_to_squared_chord(miles: float) -> float:
    return (2 * math.sin(miles / EARTH_RADIUS_MILES / 2)) ** 2


@dataclass(frozen=True)
class _Grid:
    """A spatial grid that wraps at the antimeridian, with square cells about one search radius high."""

    miles: float

    @property
    def _reach(self) -> float:
        """The search radius in degrees of latitude."""
        return math.degrees(self.miles / EARTH_RADIUS_MILES) * _TOLERANCE_FACTOR

    @property
    def _columns(self) -> int:
        return max(int(360 / self._reach), 1)

    def _index(self, degrees: Column) -> Column:
        return F.floor(degrees * (self._columns / 360))

    def _number(self, row: Column, column: Column) -> Column:
        return row * self._columns + F.pmod(column, self._columns)

    def place(self, points: DataFrame) -> DataFrame:
        """Add each point's grid ``cell`` and unit vector."""
        cell = self._number(self._index(F.col("lat")), self._index(F.col("lon")))
        return points.withColumns({"cell": cell, **_unit_vector()})

    def cover(self, sites: DataFrame) -> DataFrame:
        """Explode each site into one row per ``cell`` that its search circle may intersect."""
        lat = F.col("site_lat")
        lon = F.col("site_lon")
        lat_radius = self._reach
        # A circle spans more degrees of longitude towards the poles, and all 360 if it contains a pole.
        lon_delta = F.degrees(
            F.asin(math.sin(math.radians(lat_radius)) / F.cos(F.radians(lat)))
        )
        lon_radius = F.when(
            F.abs(lat) + lat_radius < 90, F.nanvl(lon_delta, F.lit(180.0))
        ).otherwise(180.0)
        west_index = self._index(lon - lon_radius)
        east_index = F.least(
            self._index(lon + lon_radius), west_index + self._columns - 1
        )
        row_indices = F.sequence(
            self._index(lat - lat_radius), self._index(lat + lat_radius)
        )
        return (
            sites.withColumns(_unit_vector("site_"))
            .withColumn("row", F.explode(row_indices))
            .withColumn("column", F.explode(F.sequence(west_index, east_index)))
            .withColumn("cell", self._number(F.col("row"), F.col("column")))
            .drop("row", "column")
        )


def _coordinates() -> list[Column]:
    return [F.first(name).alias(name) for name in ("lat", "lon")]


def compute_network_coverage(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find the closest site and count nearby sites for each point (``keys``, ``lat``, ``lon``).

    Shared locations, such as postal centroids, are deduplicated before the search. A join on a fine
    grid counts the sites and finds the closest. Only unmatched locations are searched again on a
    coarse grid. Location-site pairs are aggregated map-side, so they are never shuffled.

    Sites are broadcast if they produce at most ``max_broadcast_rows`` (site, cell) rows. Otherwise
    they are joined by cell, with hot cells salted. Both inputs are read several times.
    """
    sites = sites.selectExpr("site_id", "lat AS site_lat", "lon AS site_lon")
    points = points.select(
        *keys, "lat", "lon", F.concat_ws(" ", "lat", "lon").alias("place")
    )
    locations = materialize(
        points.groupBy("place").agg(*_coordinates(), F.count("*").alias("count"))
    )
    n_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism,
        locations.count() // LOCATIONS_PER_TASK,
    )

    def search_sites(df: DataFrame, radius_miles: float) -> DataFrame:
        grid = _Grid(radius_miles)
        in_radius = _squared_chord_distance() <= _miles_to_squared_chord(radius_miles)
        point_cells = grid.place(df.select("place", "lat", "lon"))
        site_cells = grid.cover(sites)
        if site_cells.count() <= max_broadcast_rows:
            broadcast_sites = F.broadcast(
                site_cells.withColumnRenamed("cell", "site_cell")
            )
            # The broadcast join preserves the location order, so the aggregation need not sort the pairs.
            partitioned = point_cells.repartition(
                n_partitions, "place"
            ).sortWithinPartitions("place")
            pairs = partitioned.join(
                broadcast_sites,
                (F.col("cell") == F.col("site_cell")) & in_radius,
                "left",
            )
        else:
            pairs = salted_join(
                point_cells,
                site_cells,
                ["cell"],
                "x",
                "left",
                in_radius,
                rows_per_salt=LOCATIONS_PER_TASK,
            )
        counts = [
            F.count_if(
                _squared_chord_distance() <= _miles_to_squared_chord(radius)
            ).alias(f"sites_{radius}mi")
            for radius in DENSITY_MILES
        ]
        return pairs.groupBy("place").agg(
            *_coordinates(), *closest_site(miles_to_site()), *counts
        )

    fine_results = materialize(search_sites(locations, max(DENSITY_MILES)))
    coarse_results = search_sites(
        fine_results.filter(F.isnull("closest_site_id")), SEARCH_MILES
    )
    coverage = (
        fine_results.filter(F.isnotnull("closest_site_id"))
        .unionByName(coarse_results)
        .drop("lat", "lon")
    )
    return salted_join(
        points.select(*keys, "place"),
        coverage,
        ["place"],
        keys[0],
        key_counts=locations,
    ).drop("place")
