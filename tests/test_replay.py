"""Online predictions by micro-batch, a retried one among them, against an
event-by-event loop."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kestrel.operators.prediction import with_trip_terms
from kestrel.schemas import RIDE_MESSAGE_COLUMNS
from kestrel.streaming.prediction import prediction_writer


def loop(events):
    """(ride_id, prediction) of every pickup, in replay order."""
    models = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in sorted(events, key=lambda r: (r.t_ms, r.is_start, r.ride_id)):
        n, sx, sy, sxx, sxy = models[r.cell, r.sector]
        if r.learns and r.sector is not None:
            models[r.cell, r.sector] = [n + 1, sx + r.x, sy + r.y, sxx + r.x * r.x, sxy + r.x * r.y]
        elif r.is_start:
            d = n * sxx - sx * sx
            if d == 0 or r.cell is None or r.sector is None or r.x is None:
                yield r.ride_id, None
            else:
                top = sy * sxx - sx * sxy + (n * sxy - sx * sy) * r.x
                yield r.ride_id, abs(top) // d * (1 if top >= 0 else -1)


def test_micro_batches_with_a_retry_match_the_loop(spark, scratch):
    # Made-up rides, most of them to one busy cell; some end outside the area or nowhere.
    rng = random.Random(7)
    rows = []
    for ride in range(900):
        begin, minutes = rng.randrange(600), rng.randint(1, 90)
        end = rng.choice([(-73.95, 40.75)] * 8 + [(-73.9, 40.7), (-70.0, 40.7), (None, None)])
        start = (-73.95 - rng.random() / 5, 40.75 + rng.random() / 50)
        rows += [(ride, True, begin, None, *start, *end), (ride, False, begin, begin + minutes, *start, *end)]
    names = ["ride_id", "is_start", "s", "e", "start_lon", "start_lat", "end_lon", "end_lat"]
    types = ["long", "boolean", "long", "long", "float", "float", "float", "float"]
    rides = (spark.createDataFrame(rows, ", ".join(map(" ".join, zip(names, types))))
             .withColumn("start_time", F.timestamp_seconds(F.col("s") * 60)).withColumn("end_time", F.timestamp_seconds(F.col("e") * 60)))
    minute = F.when(F.col("is_start"), F.col("s")).otherwise(F.col("e"))
    published = []
    write = prediction_writer(scratch, lambda df: published.append(df.count()))
    for batch_id, (low, high) in [(0, (0, 200)), (1, (200, 450)), (1, (200, 450)), (2, (450, 900))]:
        write(rides.where((minute >= low) & (minute < high)).select(*RIDE_MESSAGE_COLUMNS), batch_id)
    got = Counter((r.ride_id, r.predicted_minutes) for r in spark.read.parquet(f"{scratch}/predictions").collect())
    want = Counter(loop(with_trip_terms(rides).collect()))
    assert got == want and sum(minutes is not None for _, minutes in want) > 500
    assert published[1] == published[2] and sum(published) == 900 + published[1]
