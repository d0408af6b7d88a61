"""Approximate reports against exact answers computed in Python."""

import math
from collections import defaultdict

from conftest import data_dir
from pyspark.sql import functions as F

from kestrel.functions import geo
from kestrel.functions.mail import sender_address
from kestrel.plans import mail, rides
from kestrel.sources.tables import read_table


def test_trip_minute_quantiles_sit_at_allowed_ranks(spark):
    where = data_dir("sf0.01")
    ends = read_table(spark, where, "ride_events").filter(~F.col("is_start") & F.col("end_time").isNotNull())
    rows = ends.select(geo.dest_cell().alias("cell"),
                       geo.trip_minutes(F.col("start_time"), F.col("end_time")).alias("m")).collect()
    by_cell = defaultdict(list)
    for r in rows:
        if r["cell"] is not None:
            by_cell[r["cell"]].append(r["m"])
    got = {r["cell"]: r for r in rides.approx_trip_minutes_quantiles(spark, where).collect()}
    assert set(got) == set(by_cell)
    for cell, values in by_cell.items():
        values.sort()
        trips = len(values)
        assert got[cell]["trips"] == trips
        slack = max(1, 0.01 * trips)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * trips)
            positions = [i + 1 for i, v in enumerate(values) if v == got[cell][col]]
            assert positions and min(abs(p - target) for p in positions) <= slack, (cell, col)


def test_distinct_senders_within_five_percent(spark):
    where = data_dir("sf0.1")
    exact = (read_table(spark, where, "mail_messages")
             .select(F.substring("sent_at", 1, 7).alias("month"), sender_address(F.col("sender")).alias("a"))
             .groupBy("month").agg(F.count_distinct("a").alias("n")).collect())
    want = {r["month"]: r["n"] for r in exact}
    got = {r["month"]: r["distinct_senders"] for r in mail.approx_distinct_senders_per_month(spark, where).collect()}
    assert set(got) == set(want)
    assert all(abs(got[m] - want[m]) <= 0.05 * want[m] for m in want)
