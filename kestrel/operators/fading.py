"""Travel times from the current pace of traffic, with a memory that fades.

A trip weighs half as much after every half-life.  The pace towards a cell is the weighted
minutes of its trips divided by their weighted kilometres.  All weights can be multiplied
by the same number, so a trip gets the fixed weight 2^(half-lives since the start of its
era), and running sums replace a new weighting for every pickup.  An era is short enough
for these weights to fit a double, and long enough for the era before the last one to weigh
nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import geo
from kestrel.functions.geo import NYC, Grid
from kestrel.operators.scan import running

ERA = 256  # half-lives


def predict_fading(rides: DataFrame, half_life: str = "1 hour", grid: Grid = NYC) -> DataFrame:
    """ride_id, start_time, dest_cell, predicted_minutes for every pickup.

    It learns from the trips to the same cell that ended by the time of the pickup, however
    old they are.  Null if the pickup or its destination lies outside the area, or if no
    such trip covered any distance.  Busy cells are spread over many tasks."""
    dx, dy = geo.trip_dx_dy(F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat"))
    inside = geo.inside(F.col("start_lon"), F.col("start_lat"), grid) & geo.inside(F.col("end_lon"), F.col("end_lat"), grid)
    life = F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"interval '{half_life}'"))
    events = rides.select("ride_id", "is_start", "start_time", "end_time", geo.dest_cell(grid).alias("dest_cell"), inside.alias("inside"),
                          geo.distance_km(dx, dy).alias("km"), geo.trip_minutes(F.col("start_time"), F.col("end_time")).alias("minutes"))
    micros = F.unix_micros(geo.event_time(F.col("is_start"), F.col("start_time"), F.col("end_time")))
    into_era = F.pmod(micros, life * ERA)
    timed = events.where("inside and (is_start or end_time >= start_time)").select(
        "*", geo.int_div(micros - into_era, life * ERA).alias("era"), into_era.alias("into_era"), (into_era / life).alias("lives"))
    weight = F.when(~F.col("is_start"), F.pow(F.lit(2.0), F.col("lives")))
    seen = running(timed, ["dest_cell", "era"], ["into_era", "is_start", "ride_id"], {  # trips come before pickups of their time
        "own_minutes": ("sum", F.col("minutes") * weight), "own_km": ("sum", F.col("km") * weight)})
    pickups = seen.where("is_start").join(_before_eras(seen, weight), ["dest_cell", "era"])
    pace = _pace(F.col("own_minutes"), F.col("own_km"), F.col("last_minutes"), F.col("last_km"), F.col("old_minutes"), F.col("old_km"))
    outside = events.where("is_start and not inside").select("ride_id", "start_time", "dest_cell", F.lit(None).cast("double").alias("predicted_minutes"))
    return pickups.select("ride_id", "start_time", "dest_cell", (F.col("km") * pace).alias("predicted_minutes")).union(outside)


def _before_eras(events: DataFrame, weight: Column) -> DataFrame:
    """For each cell and era, the sums of the era just before it (``last_``, faded to this
    one), and those up to the latest era that covered any distance (``old_``)."""
    eras = events.groupBy("dest_cell", "era").agg(F.sum(F.col("minutes") * weight).alias("minutes"), F.sum(F.col("km") * weight).alias("km"))
    line = Window.partitionBy("dest_cell").orderBy("era")  # as many rows as there are eras
    faded = lambda c: F.when(F.lag("era").over(line) == F.col("era") - 1, F.lag(c).over(line) * 2.0 ** -ERA)
    summed = eras.select("*", faded("minutes").alias("last_minutes"), faded("km").alias("last_km"))
    up_to = F.struct(*[F.coalesce(F.col(c) + F.col(f"last_{c}"), F.col(c), F.col(f"last_{c}")).alias(c) for c in ("minutes", "km")])
    old = F.last(F.when(F.col("km") > 0, up_to), ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, -1))
    return summed.select("dest_cell", "era", "last_minutes", "last_km", old["minutes"].alias("old_minutes"), old["km"].alias("old_km"))


def _pace(own_minutes: Column, own_km: Column, last_minutes: Column, last_km: Column, old_minutes: Column, old_km: Column) -> Column:
    """Minutes per kilometre from this era and the last one, else from older ones."""
    plus = lambda a, b: F.coalesce(a + b, a, b)
    minutes, km = plus(own_minutes, last_minutes), plus(own_km, last_km)
    return F.when(own_km.isNotNull() & (km > 0), minutes / km).when(old_km > 0, old_minutes / old_km)
