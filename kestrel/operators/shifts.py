"""Working shifts: the events of a driver without a long break between neighbours.

Time is cut into slots as long as the longest break within a shift.  Events in one slot
always belong to one shift, so breaks are looked for between slots, not between events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import running

GAP = "2 hours"


def slot(at: Column, gap: str = GAP) -> Column:
    """The number of the slot that holds a time."""
    length = F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"interval '{gap}'"))
    micros = F.unix_micros(at)
    return F.call_function("div", micros - F.pmod(micros, length), length)


def driver_shifts(events: DataFrame, gap: str = GAP) -> DataFrame:
    """driver_id, shift_start, shift_end, rides (different ones) from ``driver_id, ride_id,
    at``, none null.  A break of more than ``gap`` ends a shift.

    A driver may hold any share of the events: nothing gathers them in one task."""
    slotted = events.withColumn("slot", slot(F.col("at"), gap))
    slots = slotted.groupBy("driver_id", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    seen = running(slots, ["driver_id"], ["slot"], {"before": ("max", F.col("last"))})
    begins = F.when(F.col("before").isNull() | (F.col("first") > F.col("before") + F.expr(f"interval '{gap}'")), F.col("first"))
    begun = running(seen.withColumn("begins", begins), ["driver_id"], ["slot"], {"began": ("max", F.col("begins"))})
    shift_of = begun.select("driver_id", "slot", F.coalesce("begins", "began").alias("shift_start"))
    return (slotted.join(shift_of, ["driver_id", "slot"]).groupBy("driver_id", "shift_start", "ride_id").agg(F.max("at").alias("at"))
            .groupBy("driver_id", "shift_start").agg(F.max("at").alias("shift_end"), F.count("*").alias("rides")))
