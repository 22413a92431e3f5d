"""Great-circle distances and a hierarchical latitude/longitude grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnOrName, as_column, is_true

# Mean Earth radius, converted from metres to miles.
EARTH_RADIUS_MILES = 6371008.8 / 1609.34

# A base cell spans about 1.4 miles north to south. Parent cell sizes are given in base cells per side.
CELLS_PER_DEGREE = 48
METRO, LARGE_METRO, REGION = 16, 48, 144
METRO_COLUMNS = 360 * CELLS_PER_DEGREE // METRO


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether both coordinates are non-null and in range."""
    return is_true(as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180))


def to_grid_cell(degrees: ColumnOrName) -> Column:
    """Convert a latitude to a grid row index, or a longitude to a grid column index."""
    return F.floor(as_column(degrees) * CELLS_PER_DEGREE).cast("int")


def to_parent_cell(cell: ColumnOrName, size: int | Column) -> Column:
    """Return the row or column index of the parent cell that is ``size`` times as wide."""
    return F.floor(as_column(cell) / size).cast("int")


def haversine_miles(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Return the haversine great-circle distance in miles, or null if any coordinate is null."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat))
    half_chord = F.sqrt(
        haversine(lat, other_lat) + cos_lat_product * haversine(lon, other_lon)
    )
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_MILES
    )
