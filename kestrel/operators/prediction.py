"""Travel-time models: one least-squares line of trip minutes on distance per
destination cell and direction sector.

A model is five exact integer sums over finished trips, ``n, Sx, Sy, Sxx, Sxy``
(x = distance in whole metres, y = whole minutes).  With ``D = n*Sxx - Sx^2`` and
``N = n*Sxy - Sx*Sy`` the prediction for distance x is

    (Sy*D + N*(n*x - Sx)) / (n*D)      truncated toward zero, null when D = 0,

which is the fitted line evaluated in integers, so batch and stream agree exactly.

Online replay: per key (cell, sector) events are taken in order of event time,
drop-offs before pickups on ties, then ride id.  A drop-off adds its trip to the
key's sums; a pickup is predicted from the sums of the drop-offs before it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import geo
from kestrel.functions.geo import NYC, Grid

SUMS = ["n", "sx", "sy", "sxx", "sxy"]
_BIG = "decimal(38,0)"
# Dummy cells over which pickups without a key are spread in the batch replay.
_SPREAD = 1024


def with_trip_terms(events: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Adds cell (destination), sector, x (metres), y (minutes), t_ms (event time),
    and ``learns`` (a drop-off that updates its key's model)."""
    dx, dy = geo.trip_dx_dy(F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat"))
    cell = geo.dest_cell(grid)
    event_time = geo.event_time(F.col("is_start"), F.col("start_time"), F.col("end_time"))
    return events.select(
        "*",
        cell.alias("cell"),
        geo.int_div(geo.direction(dx, dy), 45).cast("int").alias("sector"),
        geo.distance_m(dx, dy).alias("x"),
        geo.trip_minutes(F.col("start_time"), F.col("end_time")).alias("y"),
        F.unix_millis(event_time).alias("t_ms"),
    ).withColumn("learns", F.coalesce(~F.col("is_start") & F.col("cell").isNotNull()
                                      & F.col("x").isNotNull() & F.col("y").isNotNull(), F.lit(False)))


def _terms() -> list[Column]:
    x, y = F.col("x").cast(_BIG), F.col("y").cast(_BIG)
    on = F.col("learns")
    zero = F.lit(0).cast(_BIG)
    return [F.when(on, F.lit(1).cast(_BIG)).otherwise(zero).alias("n"),
            F.when(on, x).otherwise(zero).alias("sx"),
            F.when(on, y).otherwise(zero).alias("sy"),
            F.when(on, x * x).otherwise(zero).alias("sxx"),
            F.when(on, x * y).otherwise(zero).alias("sxy")]


def predict_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column, x: Column) -> Column:
    """The model's prediction in exact integers (bigint), null when D = 0."""
    xd = x.cast(_BIG)
    d = n * sxx - sx * sx
    num = sy * sxx - sx * sxy + (n * sxy - sx * sy) * xd
    return F.when(d != 0, geo.int_div(num, d))


def learned_sums(trips: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """cell, sector and the five exact sums over the finished trips, added to the ``earlier``
    ones.  ``trips`` are events with their trip terms, such as the frame that
    ``predict_travel_time_batch`` persists."""
    terms = (trips.filter("learns and sector is not null and t_ms is not null")
             .select("cell", "sector", *_terms()))
    if earlier is not None:
        terms = terms.unionByName(earlier)
    return terms.groupBy("cell", "sector").agg(*[F.sum(s).alias(s) for s in SUMS])


def fit_travel_models(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """cell, sector, n, sum_x, sum_y, sum_xx, sum_xy, slope, intercept over all
    finished trips inside the area."""
    terms = with_trip_terms(rides, grid).filter("learns")
    sums = terms.groupBy("cell", "sector").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(t).alias(name) for t, name in zip(_terms()[1:], ["sum_x", "sum_y", "sum_xx", "sum_xy"])])
    n = F.col("n").cast(_BIG)
    den = n * F.col("sum_xx") - F.col("sum_x") * F.col("sum_x")
    num = n * F.col("sum_xy") - F.col("sum_x") * F.col("sum_y")
    slope = F.when(den != 0, num.cast("double") / den.cast("double"))
    intercept = (F.col("sum_y").cast("double") - slope * F.col("sum_x").cast("double")) / F.col("n")
    return sums.select("cell", "sector", "n", "sum_x", "sum_y", "sum_xx", "sum_xy",
                       slope.alias("slope"), intercept.alias("intercept"))


def predict_travel_time_batch(rides: DataFrame, grid: Grid = NYC, partitions: int | None = None,
                              keep: list[str] | None = None, cached: list | None = None,
                              learned: DataFrame | None = None) -> DataFrame:
    """Replays the online predictions over a stored history; one row per pickup.

    Returns the pickup's columns (all input columns, or ``keep``) plus
    predicted_minutes.  The running sums are a distributed prefix sum, so a key
    holding a large share of all trips (an airport) never lands in one task:

    1. events are range-partitioned on (cell, sector, t_ms, is_start, ride_id), so
       each partition holds a contiguous, similarly sized stretch of the replay
       order and a busy key spreads over many partitions;
    2. the sums of every (partition, key) are aggregated, and each gets the sums of
       the same key in earlier partitions - a window over that small table;
    3. inside a (partition, key) group, a window ordered by the replay order adds
       the sums of earlier rows.

    The input is read once: pickups without a key travel in the same pass.  ``learned``
    holds the sums learned before this history (see ``learned_sums``), if there are any.

    The range-partitioned events are persisted, so both uses see the same
    partition numbers (a lost block is recomputed from the same range shuffle).
    The persisted frame is appended to ``cached`` for the caller to release; until then
    ``learned_sums`` can read it.  Rows are shuffled and persisted with x and y only: the
    five wide terms are made where they are summed.
    """
    keep = keep or rides.columns
    spark = rides.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ev = with_trip_terms(rides, grid)
    keyed = F.col("cell").isNotNull() & F.col("sector").isNotNull() & F.col("t_ms").isNotNull()
    order = ["t_ms", "is_start", "ride_id"]
    # Pickups without a key get a prediction of null; they ride along in the same
    # pass under negative dummy cells spread by ride id, so they neither need a second
    # scan nor gather in one partition, and they never meet a real key's sums.
    spread = F.lit(-1) - F.pmod(F.hash("ride_id"), F.lit(_SPREAD))
    terms = ev.filter(keyed | F.col("is_start")).select(
        F.when(keyed, F.col("cell")).otherwise(spread).alias("cell"),
        F.when(keyed, F.col("sector")).otherwise(F.lit(0)).alias("sector"),
        keyed.alias("keyed"), *order, "x", "y", "learns",
        *[c for c in keep if c not in ("ride_id", "is_start")])
    ranged = (terms.repartitionByRange(parts, "cell", "sector", *order)
              .withColumn("part", F.spark_partition_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    if cached is not None:
        cached.append(ranged)
    key = ["part", "cell", "sector"]
    per_part = ranged.groupBy(*key).agg(*[F.sum(term).alias(s) for s, term in zip(SUMS, _terms())])
    earlier = Window.partitionBy("cell", "sector").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*key, *[F.coalesce(F.sum(s).over(earlier), F.lit(0).cast(_BIG)).alias("o_" + s)
                                      for s in SUMS])
    if learned is not None:
        known = learned.select("cell", "sector", *[F.col(s).alias("e_" + s) for s in SUMS])
        offsets = offsets.join(known, ["cell", "sector"], "left").select(
            *key, *[(F.col("o_" + s) + F.coalesce("e_" + s, F.lit(0).cast(_BIG))).alias("o_" + s) for s in SUMS])
    before = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    grouped = ranged.repartition(*key).select("*", *_terms())
    running = grouped.select("*", *[F.coalesce(F.sum(s).over(before), F.lit(0).cast(_BIG)).alias("w_" + s)
                                    for s in SUMS]).filter("is_start")
    joined = running.join(offsets, key)
    total = {s: F.col("o_" + s) + F.col("w_" + s) for s in SUMS}
    predicted = predict_from_sums(total["n"], total["sx"], total["sy"], total["sxx"], total["sxy"], F.col("x"))
    return joined.select(*keep, F.when(F.col("keyed"), predicted).alias("predicted_minutes"))


def prediction_accuracy(predictions: DataFrame, rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """cell, rides, mean_error, mean_abs_error of predicted minus actual minutes.

    A ride counts when it has a pickup with a prediction and a drop-off with an end
    time; copies of a row count once.
    """
    predicted = (predictions.filter(F.col("predicted_minutes").isNotNull())
                 .select("ride_id", geo.dest_cell(grid).alias("cell"), "predicted_minutes").distinct())
    actual = (rides.filter(~F.col("is_start") & F.col("end_time").isNotNull())
              .select("ride_id", geo.trip_minutes(F.col("start_time"), F.col("end_time")).alias("actual"))
              .distinct())
    err = predicted.join(actual, "ride_id").select(
        "cell", (F.col("predicted_minutes") - F.col("actual")).alias("e"))
    return err.groupBy("cell").agg(F.count(F.lit(1)).alias("rides"), F.avg("e").alias("mean_error"),
                                   F.avg(F.abs("e")).alias("mean_abs_error"))
