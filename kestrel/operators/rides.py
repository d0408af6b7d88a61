"""Taxi-ride event transforms: area cleansing, grid cells, sliding counts, trips.

Every transform works on the eleven ride columns (see ``kestrel.schemas.RIDE_EVENT``)
and on batch and streaming inputs alike, unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import geo
from kestrel.functions.geo import NYC, Grid
from kestrel.schemas import RIDE_COLUMNS

WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "5 minutes"
WATERMARK_DELAY = "15 seconds"
POPULAR_THRESHOLD = 30


def _start_inside(grid: Grid):
    return geo.inside(F.col("start_lon"), F.col("start_lat"), grid)


def _end_inside(grid: Grid):
    return geo.inside(F.col("end_lon"), F.col("end_lat"), grid)


def cleanse_rides(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Events whose pickup and drop-off points both lie inside the area (per row)."""
    return rides.filter(_start_inside(grid) & _end_inside(grid))


def rides_outside_area(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Events that cleansing drops, flagged with bad_start and bad_end."""
    flagged = rides.select(*RIDE_COLUMNS, (~_start_inside(grid)).alias("bad_start"),
                           (~_end_inside(grid)).alias("bad_end"))
    return flagged.filter(F.col("bad_start") | F.col("bad_end"))


def with_event_time(rides: DataFrame) -> DataFrame:
    """Adds event_time: the pickup time for starts, the drop-off time for ends."""
    return rides.withColumn("event_time", geo.event_time(F.col("is_start"), F.col("start_time"),
                                                         F.col("end_time")))


def ride_event_cells(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """ride_id, is_start, event_time, event_cell, dest_cell, center_lon, center_lat."""
    cells = with_event_time(rides).select(
        "ride_id", "is_start", "event_time",
        geo.event_cell(grid).alias("event_cell"), geo.dest_cell(grid).alias("dest_cell"))
    return cells.select("*", geo.cell_center_lon(F.col("event_cell"), grid).alias("center_lon"),
                        geo.cell_center_lat(F.col("event_cell"), grid).alias("center_lat"))


def sliding_cell_counts(rides: DataFrame, grid: Grid = NYC, size: str = WINDOW_SIZE,
                        slide: str = WINDOW_SLIDE, watermark: str | None = None) -> DataFrame:
    """is_start, cell, window_end_ms, n: events per kind, event cell and sliding window.

    Events without event time or cell are skipped.  With ``watermark`` set (for a
    stream), each window is emitted once, when the watermark passes its end.
    """
    events = with_event_time(rides)
    if watermark:
        events = events.withWatermark("event_time", watermark)
    events = events.select("event_time", "is_start", geo.event_cell(grid).alias("cell")).filter(
        F.col("event_time").isNotNull() & F.col("cell").isNotNull())
    counts = events.groupBy(F.window("event_time", size, slide).alias("w"), "is_start", "cell").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("is_start", "cell", F.unix_millis(F.col("w.end")).alias("window_end_ms"), "n")


def popular_places(counts: DataFrame, threshold: int = POPULAR_THRESHOLD, grid: Grid = NYC) -> DataFrame:
    """lon, lat (cell centre), window_end_ms, is_start, n for counts strictly above
    ``threshold``."""
    hot = counts.filter(F.col("n") > F.lit(threshold))
    return hot.select(geo.cell_center_lon(F.col("cell"), grid).alias("lon"),
                      geo.cell_center_lat(F.col("cell"), grid).alias("lat"),
                      "window_end_ms", "is_start", "n")


def popular_place_records(places: DataFrame, zone: str = "UTC") -> DataFrame:
    """longitude, latitude, is_start, process_time (window end as wall-clock time in
    ``zone``), process_s (window end in epoch seconds) and n."""
    end = F.timestamp_millis(F.col("window_end_ms"))
    wall = F.convert_timezone(F.current_timezone(), F.lit(zone), end.cast("timestamp_ntz"))
    return places.select(F.col("lon").alias("longitude"), F.col("lat").alias("latitude"), "is_start",
                         wall.alias("process_time"),
                         geo.int_div(F.col("window_end_ms"), 1000).alias("process_s"), "n")


def trip_features(rides: DataFrame) -> DataFrame:
    """ride_id, direction, sector, distance_km, distance_m, minutes of finished trips
    (end events with all four coordinates and an end time)."""
    ends = rides.filter(~F.col("is_start") & F.col("end_time").isNotNull()
                        & F.col("start_lon").isNotNull() & F.col("start_lat").isNotNull()
                        & F.col("end_lon").isNotNull() & F.col("end_lat").isNotNull())
    dx, dy = geo.trip_dx_dy(F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat"))
    direction = geo.direction(dx, dy)
    return ends.select(
        "ride_id", direction.alias("direction"), geo.int_div(direction, 45).cast("int").alias("sector"),
        geo.distance_km(dx, dy).alias("distance_km"), geo.distance_m(dx, dy).alias("distance_m"),
        geo.trip_minutes(F.col("start_time"), F.col("end_time")).alias("minutes"))


def approx_trip_minutes_quantiles(rides: DataFrame, grid: Grid = NYC, accuracy: int = 10000) -> DataFrame:
    """cell, trips, p50, p90 of trip minutes per destination cell.

    Quantile sketches are merged map-side, so a busy cell (an airport stand) is
    never gathered into a single task.  Rank error is at most trips/accuracy.
    """
    ends = rides.filter(~F.col("is_start") & F.col("end_time").isNotNull()).select(
        geo.dest_cell(grid).alias("cell"),
        geo.trip_minutes(F.col("start_time"), F.col("end_time")).alias("minutes"))
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    stats = ends.filter(F.col("cell").isNotNull()).groupBy("cell").agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return stats.select("cell", "trips", F.col("q")[0].cast("bigint").alias("p50"),
                        F.col("q")[1].cast("bigint").alias("p90"))


def duplicate_ride_events(rides: DataFrame) -> DataFrame:
    """ride_id, is_start, copies for events delivered more than once."""
    return (rides.groupBy("ride_id", "is_start").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def unmatched_ride_events(rides: DataFrame) -> DataFrame:
    """ride_id, has_start, has_end for rides with only one kind of event."""
    kinds = rides.groupBy("ride_id").agg(F.bool_or("is_start").alias("has_start"),
                                        F.bool_or(~F.col("is_start")).alias("has_end"))
    return kinds.filter(F.col("has_start") != F.col("has_end"))


def hourly_ride_demand(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """cell, hour_start, pickups, dropoffs for every cell and UTC hour with an event."""
    events = ride_event_cells(rides, grid).filter(F.col("event_time").isNotNull() & F.col("event_cell").isNotNull())
    return events.groupBy(F.col("event_cell").alias("cell"), F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count_if("is_start").alias("pickups"), F.count_if(~F.col("is_start")).alias("dropoffs"))


def trip_flows(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """from_cell, to_cell, trips, mean_minutes of the finished trips between grid cells."""
    trips = rides.where("not is_start and end_time is not null").select(
        geo.cell(F.col("start_lon"), F.col("start_lat"), grid).alias("from_cell"), geo.dest_cell(grid).alias("to_cell"),
        geo.trip_minutes(F.col("start_time"), F.col("end_time")).alias("minutes"))
    return trips.where("from_cell is not null and to_cell is not null").groupBy("from_cell", "to_cell").agg(
        F.count("*").alias("trips"), F.avg("minutes").alias("mean_minutes"))
