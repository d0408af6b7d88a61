"""Unusual demand: hours in which a cell has far more events than its own habit explains.

A cell is expected to have its usual part of all events at that hour of the day.  The
counts behind this add up, so they are stored by cell and hour, and new days only add to
them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.geo import NYC, Grid
from kestrel.operators.rides import ride_event_cells

KEYS = ["is_start", "cell", "hour_start"]


def hourly_counts(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """is_start, cell, hour_start, n for every hour in which a cell had pickups or drop-offs."""
    events = ride_event_cells(rides, grid).where("event_time is not null and event_cell is not null")
    return events.groupBy("is_start", F.col("event_cell").alias("cell"), F.date_trunc("hour", "event_time").alias("hour_start")).agg(F.count("*").alias("n"))


def unusual_demand(counts: DataFrame, at_least: int = 30, excess: float = 5.0) -> DataFrame:
    """is_start, cell, hour_start, n, expected, excess for the hours with more than
    ``at_least`` events, and more than ``excess`` standard deviations above what is expected.

    ``counts`` may have several rows for a cell and hour, which are added up."""
    n = counts.groupBy(*KEYS).agg(F.sum("n").alias("n")).withColumn("hour", F.hour("hour_start"))
    busy = n.where(F.col("n") > at_least)
    total = lambda name, *keys: n.groupBy("is_start", *keys).agg(F.sum("n").alias(name))
    found = (busy.join(total("of_cell", "cell", "hour"), ["is_start", "cell", "hour"])
             .join(total("of_hour", "hour_start"), ["is_start", "hour_start"])
             .join(total("of_clock_hour", "hour"), ["is_start", "hour"]))
    expected = F.col("of_cell").cast("double") * F.col("of_hour") / F.col("of_clock_hour")
    return (found.select(*KEYS, "n", expected.alias("expected"))
            .withColumn("excess", (F.col("n") - F.col("expected")) / F.sqrt("expected")).where(F.col("excess") > excess))
