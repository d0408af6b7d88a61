"""Driver shifts that stay right however late events arrive.

A late event may lengthen a shift or join two.  Each micro-batch therefore looks up the
shifts that its events touch, reads the stored events of those shifts only, and finds the
shifts anew.  Changed shifts go to a change log, in which a shift that another one has
swallowed gets no end.  The work depends on the shifts that change, not on the history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.rides import with_event_time
from kestrel.operators.shifts import GAP, driver_shifts, slot
from kestrel.schemas import RIDE_EVENT
from kestrel.session import prepare
from kestrel.sinks.tables import write_table
from kestrel.sources.files import as_stream
from kestrel.streaming.changelog import current_totals
from kestrel.streaming.runner import finish, start

KEY, VALUES = ["driver_id", "shift_start"], ["shift_end", "rides"]


def _slots(shifts: DataFrame, gap: str, beyond: int) -> DataFrame:
    """A row for each slot of a shift, and for ``beyond`` more on either side."""
    return shifts.withColumn("slot", F.explode(F.sequence(slot(F.col("shift_start"), gap) - beyond, slot(F.col("shift_end"), gap) + beyond)))


def current_shifts(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """driver_id, shift_start, shift_end, rides as of now, or ``before`` a micro-batch."""
    return current_totals(spark, f"{out}/changes", KEY, VALUES, before=before).where("shift_end is not null")


def _stored_events(spark: SparkSession, out: str, touched: DataFrame, batch_id: int, gap: str) -> DataFrame:
    first, last = touched.agg(F.to_date(F.min("shift_start")), F.to_date(F.max("shift_end"))).first()
    stored = spark.read.parquet(f"{out}/_events").where((F.col("batch") < batch_id) & F.col("day").between(F.lit(first), F.lit(last)))
    return (stored.withColumn("slot", slot(F.col("at"), gap)).join(_slots(touched, gap, 0), ["driver_id", "slot"], "left_semi")
            .select("driver_id", "ride_id", "at"))


def run_shifts(spark: SparkSession, source: str | DataFrame, out: str, gap: str = GAP, trigger: dict | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the shifts of every driver below ``out`` while ride events stream in.

    ``source`` names Parquet ride files or is a stream of ride events.  Copies of an event
    change nothing.  A restart, or a batch that is retried, continues from the batches before."""
    prepare(spark)
    stream = (with_event_time(as_stream(spark, source, RIDE_EVENT, max_files_per_trigger)).where("event_time is not null and driver_id is not null")
              .select("driver_id", "ride_id", F.col("event_time").alias("at")))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new.withColumn("day", F.to_date("at")).write.mode("overwrite").partitionBy("day").parquet(f"{out}/_events/batch={batch_id}")
            if not batch_id:
                driver_shifts(new, gap).write.mode("overwrite").parquet(f"{out}/changes/batch=0")
                return
            reached = new.select("driver_id", slot(F.col("at"), gap).alias("slot")).distinct()
            touched = write_table(_slots(current_shifts(spark, out, batch_id), gap, 1).join(reached, ["driver_id", "slot"], "left_semi")
                                  .select(*KEY, *VALUES).distinct(), f"{out}/_touched/batch={batch_id}")
            events = new if touched.isEmpty() else new.union(_stored_events(spark, out, touched, batch_id, gap))
            found = write_table(driver_shifts(events, gap), f"{out}/_found/batch={batch_id}")
            swallowed = touched.join(found, KEY, "left_anti").select(*KEY, F.lit(None).cast("timestamp").alias("shift_end"), F.lit(None).cast("long").alias("rides"))
            found.union(swallowed).write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")
        finally:
            new.unpersist()

    finish(start(stream, f"{out}/_checkpoint", foreach_batch=write, trigger=trigger))
    return current_shifts(spark, out)
