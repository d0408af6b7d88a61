"""Empty cabs: how long and how far they drive between a drop-off and the next pickup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import geo
from kestrel.functions.geo import NYC, Grid
from kestrel.operators.rides import with_event_time
from kestrel.operators.scan import running

BREAK = "2 hours"


def cab_waits(rides: DataFrame, longest: str = BREAK, grid: Grid = NYC) -> DataFrame:
    """cell, runs, mean_wait_minutes, mean_empty_km of the empty runs that begin in a cell.

    An empty run leads from a drop-off to the pickup that follows it in the same cab, if
    that is another ride's and both lie inside the area.  A gap of more than ``longest`` is
    a break.  Copies of an event count once; events without a time or a cab are left out.

    Each pickup looks up the event before it with a running maximum, so a cab may hold any
    share of the events."""
    point = lambda axis: F.when(F.col("is_start"), F.col(f"start_{axis}")).otherwise(F.col(f"end_{axis}")).alias(axis)
    events = (with_event_time(rides).where("event_time is not null and taxi_id is not null").dropDuplicates(["ride_id", "is_start"])
              .select("taxi_id", F.unix_micros("event_time").alias("t"), "is_start", "ride_id", geo.event_cell(grid).alias("cell"), point("lon"), point("lat")))
    order = ["t", "is_start", "ride_id"]  # a drop-off comes before a pickup of the same time
    seen = running(events, ["taxi_id"], order, {"before": ("max", F.struct(*order, "cell", "lon", "lat"))})
    gap = F.col("t") - F.col("before.t")
    length = F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"interval '{longest}'"))
    runs = seen.where(F.col("is_start") & ~F.col("before.is_start") & (F.col("ride_id") != F.col("before.ride_id"))
                      & F.col("cell").isNotNull() & F.col("before.cell").isNotNull() & (gap <= length))
    km = geo.distance_km(*geo.trip_dx_dy(F.col("before.lon"), F.col("before.lat"), F.col("lon"), F.col("lat")))
    return (runs.select(F.col("before.cell").alias("cell"), gap.alias("gap"), km.alias("km")).groupBy("cell")
            .agg(F.count("*").alias("runs"), (F.avg("gap") / 60e6).alias("mean_wait_minutes"), F.avg("km").alias("mean_empty_km")))
