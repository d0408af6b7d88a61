"""Late events: which events reach a windowed count after its window has closed.

Events are taken in arrival order.  The watermark an event meets is the largest
event time among all earlier arrivals minus the allowed delay.  A window closes
when the watermark reaches its end, so an event whose windows have all closed is
dropped from every count - the side output a windowed job would lose.

Arrival order is given by (arrival_file, arrival_row).  The running maximum is a
two-level scan: per chunk of rows a maximum (aggregated in parallel), a prefix over
the chunk table (one row per chunk), and a running maximum inside each chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import geo
from kestrel.operators.scan import running
from kestrel.schemas import RIDE_COLUMNS

CHUNK_ROWS = 1_000_000
DELAYS = (0, 15, 60, 300, 900, 3_600, 21_600, 86_400)  # seconds


def windows_closed(t_ms, mark_ms, slide_ms: int, per_event: int):
    """How many of the sliding windows holding event time ``t_ms`` end at or before
    ``mark_ms`` (0 when there is no watermark yet)."""
    base = geo.int_div(t_ms, slide_ms) * F.lit(slide_ms)
    closed = F.least(F.greatest(F.floor((mark_ms - base) / F.lit(slide_ms)), F.lit(0)), F.lit(per_event))
    return F.coalesce(closed, F.lit(0)).cast("int")


def late_events(events: DataFrame, delay_ms: int = 15_000, size_ms: int = 900_000,
                slide_ms: int = 300_000, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Ride events with at least one window already closed on arrival.

    Adds event_time, watermark (as a timestamp), windows_closed (1 to size/slide)
    and dropped (all its windows closed).  Events without event time are skipped.
    """
    per_event = size_ms // slide_ms
    ev = events.select(*RIDE_COLUMNS, "arrival_file", "arrival_row",
                       geo.event_time(F.col("is_start"), F.col("start_time"), F.col("end_time")).alias("event_time")
                       ).withColumn("t", F.unix_millis("event_time")).withColumn(
        "chunk", geo.int_div(F.col("arrival_row"), chunk_rows))
    chunk_max = ev.groupBy("arrival_file", "chunk").agg(F.max("t").alias("cmax"))
    before_chunks = Window.orderBy("arrival_file", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("arrival_file", "chunk", F.max("cmax").over(before_chunks).alias("seen_before"))
    in_chunk = Window.partitionBy("arrival_file", "chunk").orderBy("arrival_row").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = ev.withColumn("seen_in", F.max("t").over(in_chunk)).join(prefix, ["arrival_file", "chunk"])
    mark = F.greatest("seen_before", "seen_in") - F.lit(delay_ms)
    closed = windows_closed(F.col("t"), mark, slide_ms, per_event)
    out = seen.filter(F.col("t").isNotNull()).select(
        *RIDE_COLUMNS, "arrival_file", "arrival_row", "event_time",
        F.timestamp_millis(mark).alias("watermark"), closed.alias("windows_closed"))
    return out.filter(F.col("windows_closed") > 0).withColumn(
        "dropped", F.col("windows_closed") == F.lit(per_event))


def watermark_losses(arrivals: DataFrame, delays: Sequence[int] = DELAYS) -> DataFrame:
    """delay_seconds, late_events, late_share: the events that a watermark with each allowed
    delay would find late, and their share of all events (null if there are none).

    ``arrivals`` are ride events with ``arrived_at`` and a unique ``arrival_id``, which give
    the order of arrival.  An event lags by the distance to the largest event time before
    it.  Repeated events count again; events without an event time are left out."""
    event_time = geo.event_time(F.col("is_start"), F.col("start_time"), F.col("end_time"))
    timed = arrivals.select("arrived_at", "arrival_id", F.unix_micros(event_time).alias("t")).where("t is not null")
    lag = F.col("seen") - F.col("t")
    late = [F.count_if(lag > delay * 1_000_000).alias(f"late_{delay}") for delay in delays]
    counts = running(timed, [], ["arrived_at", "arrival_id"], {"seen": ("max", F.col("t"))}).agg(F.count("*").alias("events"), *late)
    by_delay = F.array(*[F.struct(F.lit(delay).alias("delay_seconds"), F.col(f"late_{delay}").alias("late_events")) for delay in delays])
    return counts.select("events", F.inline(by_delay)).select("delay_seconds", "late_events", F.try_divide("late_events", "events").alias("late_share"))
