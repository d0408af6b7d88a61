"""Travel-time models: the integer formula, batch replay against a brute-force
replay, and the stream (with a restart) against the batch."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kestrel.operators import messages
from kestrel.operators import prediction as ops
from kestrel.plans.prediction import predict_to
from kestrel.schemas import RIDE_COLUMNS, RIDE_EVENT
from kestrel.sources.tables import read_table


def test_formula_on_the_worked_case(spark):
    # ends of (1000 m, 5 min) and (2000 m, 9 min), then a pickup of 3000 m
    df = spark.createDataFrame([(2, 3000, 14, 5_000_000, 23_000, 3000), (1, 1000, 5, 1_000_000, 5000, 3000),
                                (0, 0, 0, 0, 0, 3000)], "n long, sx long, sy long, sxx long, sxy long, x long")
    big = [F.col(c).cast("decimal(38,0)") for c in ["n", "sx", "sy", "sxx", "sxy"]]
    got = [r[0] for r in df.select(ops.predict_from_sums(*big, F.col("x"))).collect()]
    assert got == [13, None, None]


def brute_force(terms_rows):
    by_key = defaultdict(list)
    for r in terms_rows:
        by_key[(r["cell"], r["sector"])].append(r)
    out = {}
    for key, rows in by_key.items():
        n = sx = sy = sxx = sxy = 0
        for r in sorted(rows, key=lambda r: (r["t_ms"], r["is_start"], r["ride_id"])):
            if r["is_start"]:
                d = n * sxx - sx * sx
                if d == 0:
                    p = None
                else:
                    num = sy * d + (n * sxy - sx * sy) * (n * r["x"] - sx)
                    q = abs(num) // abs(n * d)
                    p = q if (num >= 0) == (n * d > 0) else -q
                out.setdefault(r["ride_id"], []).append(p)
            elif r["learns"]:
                x, y = r["x"], r["y"]
                n, sx, sy, sxx, sxy = n + 1, sx + x, sy + y, sxx + x * x, sxy + x * y
    return out


TO = (-73.95703125, 40.751953125)  # both are whole numbers of 1/512 degrees


def made_up_trip(number, start, minutes, steps):
    """A ride that begins ``steps`` times 1/256 degrees west and 4/256 south of its end."""
    begin = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)
    end = None if start or minutes is None else begin + dt.timedelta(minutes=minutes)
    return (number, start, begin, end, TO[0] - steps / 256, TO[1] - steps / 64, *TO, 1, 7, 8)


def test_two_trips_fix_the_line(spark):
    # 1768 m in 10 minutes and 3537 m in 16; unfinished rides teach nothing
    rides = spark.createDataFrame([made_up_trip(1, False, 10, 1), made_up_trip(2, False, 16, 2), made_up_trip(3, True, None, 3), made_up_trip(4, False, None, 3)], RIDE_EVENT)
    (model,) = ops.fit_travel_models(rides).collect()
    assert (model.cell, model.sector, model.n) == (171 + 300 * 150, 0, 2)
    assert [int(v) for v in (model.sum_x, model.sum_y, model.sum_xx, model.sum_xy)] == [5305, 26, 1768 ** 2 + 3537 ** 2, 17680 + 56592]
    assert model.slope == pytest.approx(6 / 1769) and model.intercept == pytest.approx(10 - 1768 * 6 / 1769)


def test_errors_are_predicted_minus_actual_minutes(spark):
    starts = spark.createDataFrame([made_up_trip(n, True, None, 1) for n in (1, 1, 2, 3, 4)], RIDE_EVENT)
    predictions = starts.withColumn("predicted_minutes", F.expr("case ride_id when 1 then 12 when 2 then 5 when 3 then 7 end").cast("long"))
    rides = spark.createDataFrame([made_up_trip(1, False, 10, 1), made_up_trip(1, False, 10, 1), made_up_trip(2, False, 9, 1), made_up_trip(3, False, None, 1), made_up_trip(4, False, 9, 1)], RIDE_EVENT)
    (found,) = ops.prediction_accuracy(predictions, rides).collect()
    assert tuple(found) == (171 + 300 * 150, 2, -1.0, 3.0)  # +2 and -4; ride 3 has no end and ride 4 no prediction


def test_prediction_messages(spark):
    rides = spark.createDataFrame([made_up_trip(1, True, None, 0), made_up_trip(2, True, None, 0)], RIDE_EVENT)
    predictions = rides.withColumn("predicted_minutes", F.when(F.col("ride_id") == 1, F.lit(13)))
    text = "Prediction{ride={%d,true,1741305600000,,-73.95703,40.751953,-73.95703,40.751953}, predictedTimeTravelInMinutes=%d}"
    assert sorted(bytes(r.value).decode() for r in messages.prediction_messages(predictions).collect()) == [text % (1, 13), text % (2, -1)]


def test_formula_holds_for_very_many_trips(spark):
    trips = 10**11  # half over 1 km in 10 minutes, half over 3 km in 30
    sums = [trips, 2000 * trips, 20 * trips, 5_000_000 * trips, 50_000 * trips]
    columns = [F.lit(str(v)).cast("decimal(38,0)") for v in sums]
    assert spark.range(1).select(ops.predict_from_sums(*columns, F.lit(2000)).alias("m")).first().m == 20


def test_batch_replay_matches_brute_force(spark):
    rides = read_table(spark, data_dir("sf0.01"), "ride_events").select(*RIDE_COLUMNS)
    terms = ops.with_trip_terms(rides).filter("cell is not null and sector is not null and t_ms is not null")
    want = brute_force(terms.collect())
    # many range partitions split busy keys, exercising the offsets between partitions
    got = defaultdict(list)
    for r in ops.predict_travel_time_batch(rides, partitions=97).collect():
        got[r["ride_id"]].append(r["predicted_minutes"])
    keyed = {k: sorted(v, key=lambda p: (p is None, p)) for k, v in got.items() if k in want}
    assert keyed == {k: sorted(v, key=lambda p: (p is None, p)) for k, v in want.items()}
    starts = rides.filter("is_start").count()
    assert sum(len(v) for v in got.values()) == starts


def test_stream_with_restart_equals_batch(spark, scratch):
    rides = read_table(spark, data_dir("sf0.001"), "ride_events").select(*RIDE_COLUMNS)
    event_time = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    cut = rides.select(F.percentile_approx(F.unix_millis(event_time), 0.5)).first()[0]
    early = rides.filter(F.unix_millis(event_time) < cut)
    late = rides.filter(~(F.unix_millis(event_time) < cut) | event_time.isNull())
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    early.write.parquet(f"{source}/part-0")
    first = predict_to(spark, f"{source}/*", out)
    late.write.parquet(f"{source}/part-1")
    streamed = predict_to(spark, f"{source}/*", out)
    assert first.count() < streamed.count()
    batch = ops.predict_travel_time_batch(rides)
    cols = RIDE_COLUMNS + ["predicted_minutes"]
    def key(r):
        return tuple((v is None, str(v)) for v in r)
    assert sorted(map(tuple, streamed.select(cols).collect()), key=key) == sorted(
        map(tuple, batch.select(cols).collect()), key=key)


def test_replay_persists_narrow_trips_that_the_sums_reuse(spark):
    rides = spark.createDataFrame([made_up_trip(1, False, 10, 1), made_up_trip(1, False, 10, 1), made_up_trip(2, False, 16, 2), made_up_trip(3, True, None, 3), made_up_trip(4, False, None, 3)], RIDE_EVENT)
    cached = []
    predictions = ops.predict_travel_time_batch(rides, cached=cached)
    (trips,) = cached
    try:
        assert [r.predicted_minutes for r in predictions.collect()] == [None]  # it begins before any trip ends
        assert not [f.name for f in trips.schema if isinstance(f.dataType, DecimalType)]
        sums = ops.learned_sums(trips)
        again = ops.learned_sums(trips, earlier=sums)
        assert [int(v) for v in sums.select(ops.SUMS).first()] == [3, 7073, 36, 2 * 1768 ** 2 + 3537 ** 2, 2 * 17680 + 56592]
        assert [int(v) for v in again.select(ops.SUMS).first()] == [6, 14146, 72, 4 * 1768 ** 2 + 2 * 3537 ** 2, 4 * 17680 + 2 * 56592]
    finally:
        trips.unpersist()
