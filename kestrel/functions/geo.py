"""Geography of ride events: service area, grid cells, event time and trip geometry.

All arithmetic is done on coordinates widened from FLOAT to DOUBLE, so a float
``-74.3`` (really -74.30000305...) lies just west of the area's edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A rectangular service area cut into square cells.

    Defaults: a box around New York City, longitude [-74.30, -73.70) and latitude
    [40.45, 40.95), in cells of 0.002 degrees: 300 columns by 250 rows, numbered
    ``col + 300 * row`` from the south-west corner.
    """

    west: float = -74.30
    east: float = -73.70
    south: float = 40.45
    north: float = 40.95
    cell_deg: float = 0.002
    columns: int = 300


NYC = Grid()

# Kilometres per degree of latitude on a spherical earth.
KM_PER_DEGREE = 111.195


def _d(c: Column) -> Column:
    return c.cast("double")


def inside(lon: Column, lat: Column, grid: Grid = NYC) -> Column:
    """True when the point lies inside the area; null coordinates are outside."""
    x, y = _d(lon), _d(lat)
    test = (x >= grid.west) & (x < grid.east) & (y >= grid.south) & (y < grid.north)
    return F.coalesce(test, F.lit(False))


def cell(lon: Column, lat: Column, grid: Grid = NYC) -> Column:
    """Grid cell of a point, or null outside the area."""
    col = F.floor((_d(lon) - F.lit(grid.west)) / F.lit(grid.cell_deg))
    row = F.floor((_d(lat) - F.lit(grid.south)) / F.lit(grid.cell_deg))
    return F.when(inside(lon, lat, grid), (col + F.lit(grid.columns) * row).cast("int"))


def cell_center_lon(c: Column, grid: Grid = NYC) -> Column:
    """Longitude of a cell's centre as FLOAT (null for a null cell)."""
    col = (c % grid.columns).cast("double")
    return (F.lit(grid.west) + (col + F.lit(0.5)) * F.lit(grid.cell_deg)).cast("float")


def cell_center_lat(c: Column, grid: Grid = NYC) -> Column:
    """Latitude of a cell's centre as FLOAT (null for a null cell)."""
    row = F.floor(c / grid.columns).cast("double")
    return (F.lit(grid.south) + (row + F.lit(0.5)) * F.lit(grid.cell_deg)).cast("float")


def event_time(is_start: Column, start_time: Column, end_time: Column) -> Column:
    """When an event happened: the pickup time for starts, the drop-off time for ends."""
    return F.when(is_start, start_time).otherwise(end_time)


def event_cell(grid: Grid = NYC) -> Column:
    """Cell of the start point for start events and of the end point for end events."""
    return F.when(F.col("is_start"), cell(F.col("start_lon"), F.col("start_lat"), grid)).otherwise(
        cell(F.col("end_lon"), F.col("end_lat"), grid))


def dest_cell(grid: Grid = NYC) -> Column:
    """Cell of the drop-off point, for start and end events alike."""
    return cell(F.col("end_lon"), F.col("end_lat"), grid)


def trip_dx_dy(start_lon: Column, start_lat: Column, end_lon: Column, end_lat: Column):
    """East and north displacement in km (equirectangular, mean-latitude scaling)."""
    mean_lat = (_d(start_lat) + _d(end_lat)) / F.lit(2.0)
    dx = (_d(end_lon) - _d(start_lon)) * F.lit(KM_PER_DEGREE) * F.cos(F.radians(mean_lat))
    dy = (_d(end_lat) - _d(start_lat)) * F.lit(KM_PER_DEGREE)
    return dx, dy


def distance_km(dx: Column, dy: Column) -> Column:
    """Straight-line distance in km from the east and north displacements."""
    return F.sqrt(dx * dx + dy * dy)


def distance_m(dx: Column, dy: Column) -> Column:
    """Straight-line distance in whole metres, halves rounded away from zero; null
    when absurd coordinates put it beyond the bigint range."""
    return F.round(distance_km(dx, dy) * F.lit(1000.0)).try_cast("bigint")


def direction(dx: Column, dy: Column) -> Column:
    """Whole-degree direction of travel, clockwise from north, 0..359."""
    return (F.floor(F.degrees(F.atan2(dx, dy)) + F.lit(360.0)) % 360).cast("int")


def int_div(a: Column, b) -> Column:
    """Integral division truncated toward zero, as SQL ``a div b`` (bigint result)."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def trip_minutes(start_time: Column, end_time: Column) -> Column:
    """Trip length in whole minutes, truncated toward zero (-90 s gives -1)."""
    return int_div(F.unix_millis(end_time) - F.unix_millis(start_time), 60000)
