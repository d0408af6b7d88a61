"""Window counts and late events of a ride stream, by the hour in which events arrive.

The events that arrive within an hour share one watermark: the latest event time of all
earlier hours minus the allowed delay.  Windows that end at or before it are closed.  An
event counts in its other windows, and goes to the late output if it missed any.  So the
counts and the late events together explain every event.

A micro-batch may hold many hours, or part of one, and gives the same results.  It keeps,
next to its outputs, the latest event time of each hour and the counts of the windows that
are still open; both are small.  Two folders of open windows take turns, so a batch that is
retried starts from the same counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import geo
from kestrel.functions.geo import NYC, Grid
from kestrel.operators.lateness import windows_closed
from kestrel.operators.rides import with_event_time
from kestrel.schemas import RIDE_ARRIVAL
from kestrel.session import prepare
from kestrel.sources.files import as_stream
from kestrel.streaming.runner import finish, start

WINDOWS = "is_start boolean, cell int, window_end_ms long, n long"


def hourly_watermarks(latest: DataFrame, delay: str) -> DataFrame:
    """``hour, watermark`` from ``hour, latest``, which has one row per hour or a few."""
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return latest.groupBy("hour").agg(F.max("latest").alias("latest")).select(
        "hour", (F.max("latest").over(earlier) - F.expr(f"interval '{delay}'")).alias("watermark"))


def _split(events: DataFrame, marks: DataFrame, slide_ms: int, per_event: int) -> DataFrame:
    """Events with their watermark and the number of their windows that it has closed."""
    closed = windows_closed(F.unix_millis("event_time"), F.unix_millis("watermark"), slide_ms, per_event)
    return events.where("event_time is not null and cell is not null").join(F.broadcast(marks), "hour").withColumn("missed_windows", closed)


def _window_counts(events: DataFrame, slide_ms: int, per_event: int) -> DataFrame:
    base = geo.int_div(F.unix_millis("event_time"), slide_ms)
    ends = F.transform(F.sequence(F.col("missed_windows") + 1, F.lit(per_event)), lambda k: (base + k) * slide_ms)
    return (events.where(F.col("missed_windows") < per_event).select("is_start", "cell", F.explode(ends).alias("window_end_ms"))
            .groupBy("is_start", "cell", "window_end_ms").agg(F.count("*").alias("n")))


def run_hourly(spark: SparkSession, source: str | DataFrame, out: str, delay: str = "15 seconds", size_ms: int = 900_000,
               slide_ms: int = 300_000, grid: Grid = NYC, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the ride arrivals of a stream in sliding windows and return the late ones.

    ``source`` names Parquet files of arrivals or is a stream of them; hours follow in time
    order.  Every micro-batch writes the late events to ``out/late``, and each window once to
    ``out/windows`` when it has closed (see ``window_counts``).  A restart continues from
    ``out``."""
    prepare(spark)
    per_event = size_ms // slide_ms
    arrivals = with_event_time(as_stream(spark, source, RIDE_ARRIVAL, max_files_per_trigger)).select(
        "arrival_id", "ride_id", "is_start", "event_time", geo.event_cell(grid).alias("cell"), F.date_trunc("hour", "arrived_at").alias("hour"))

    def write(batch: DataFrame, batch_id: int) -> None:
        turns = [f"{out}/_open/turn={turn}" for turn in (0, 1)]
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch.groupBy("hour").agg(F.max("event_time").alias("latest")).coalesce(1).write.mode("overwrite").parquet(f"{out}/_hours/batch={batch_id}")
            marks = hourly_watermarks(spark.read.parquet(f"{out}/_hours").where(F.col("batch") <= batch_id), delay)
            events = _split(batch, marks, slide_ms, per_event)
            events.where("missed_windows > 0").select(
                F.col("hour").alias("batch_start"), "arrival_id", "ride_id", "is_start", "event_time", "watermark", "missed_windows",
            ).write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
            counts = _window_counts(events, slide_ms, per_event)
            if batch_id:
                counts = (counts.union(spark.read.schema(WINDOWS).parquet(turns[(batch_id - 1) % 2]))
                          .groupBy("is_start", "cell", "window_end_ms").agg(F.sum("n").alias("n")))
            # What is still to arrive belongs to the latest hour or to later ones.
            mark = marks.agg(F.max("watermark")).select(F.unix_millis("max(watermark)")).first()[0]
            closed = F.lit(False) if mark is None else F.col("window_end_ms") <= mark
            counts = counts.withColumn("closed", closed).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                counts.where("closed").drop("closed").write.mode("overwrite").parquet(f"{out}/windows/batch={batch_id}")
                counts.where("not closed").drop("closed").write.mode("overwrite").parquet(turns[batch_id % 2])
            finally:
                counts.unpersist()
        finally:
            batch.unpersist()

    finish(start(arrivals, f"{out}/_checkpoint", foreach_batch=write, trigger=trigger))
    return spark.read.parquet(f"{out}/late").drop("batch")


def window_counts(spark: SparkSession, out: str, with_open: bool = False) -> DataFrame:
    """is_start, cell, window_end_ms, n of the windows that have closed so far and, on
    request, of those that are open after the last batch."""
    closed = spark.read.parquet(f"{out}/windows").drop("batch")
    if not with_open:
        return closed
    last = spark.read.parquet(f"{out}/_hours").agg(F.max("batch")).first()[0]
    return closed.union(spark.read.schema(WINDOWS).parquet(f"{out}/_open/turn={last % 2}"))
