"""Shifts, fading travel times, unusual demand and adaptive places on made-up rides."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.operators.demand import unusual_demand
from kestrel.operators.fading import predict_fading
from kestrel.operators.lateness import watermark_losses
from kestrel.operators.places import adaptive_places
from kestrel.operators.waits import cab_waits
from kestrel.plans.rides import add_hourly_counts
from kestrel.schemas import RIDE_EVENT
from kestrel.streaming.shifts import run_shifts

T0 = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)


def minute(m):
    return None if m is None else T0 + dt.timedelta(minutes=m)


def event(number, start, begin, end=None, at=(-73.999, 40.741), to=(-73.95, 40.75), driver=1):
    return (number, start, minute(begin), minute(end), *at, *to, 1, 1, driver)


def plain_shifts(events):
    times = defaultdict(set)
    for r in events:
        t = r[2] if r[1] else r[3]
        if t is not None:
            times[r[10]].add((t, r[0]))
    shifts = set()
    for driver, known in times.items():
        shift = []
        for t, number in [*sorted(known), (minute(10 ** 7), None)]:
            if shift and t - shift[-1][0] > dt.timedelta(hours=2):
                shifts.add((driver, shift[0][0].replace(tzinfo=None), shift[-1][0].replace(tzinfo=None), len({n for _, n in shift})))
                shift = []
            shift.append((t, number))
    return shifts


def test_shifts_are_corrected_by_late_events(spark, scratch):
    rng = random.Random(4)
    events = []
    for number in range(500):
        begin, driver = 30 * rng.randrange(400), rng.choice([1, 1, 1, 2, 3, 4])
        events += [event(number, True, begin, driver=driver), event(number, False, begin, rng.choice([begin + 10, begin + 120, begin + 200, begin - 30, None]), driver=driver)]
    events = [event(900, True, 0, driver=9), event(901, True, 240, driver=9), event(902, True, 480, driver=9)] + events + rng.choices(events, k=50)
    first, rest = events[:3], events[3:]
    rng.shuffle(rest)
    # The last batch joins shifts that breaks of four hours had kept apart, with breaks of exactly two.
    parts = [first + rest[:200], rest[200:600], rest[600:], [event(903, True, 120, driver=9), event(904, False, 0, 360, driver=9)]]
    source, out = os.path.join(scratch, "rides"), os.path.join(scratch, "out")
    for n, part in enumerate(parts):
        spark.createDataFrame(part, RIDE_EVENT).coalesce(1).write.mode("append").parquet(source)
        found = [tuple(r) for r in run_shifts(spark, source, out).collect()]
        want = plain_shifts([e for p in parts[:n + 1] for e in p])
        assert set(found) == want and len(found) == len(want)
    assert [s[3] for s in want if s[0] == 9] == [5]


def plain_predictions(events, half_life):
    radians = math.radians
    km = lambda r: math.hypot((r[6] - r[4]) * 111.195 * math.cos(radians((r[5] + r[7]) / 2)), (r[7] - r[5]) * 111.195)
    inside = lambda x, y: x is not None and -74.3 <= x < -73.7 and 40.45 <= y < 40.95
    for r in events:
        if r[1]:
            minutes = length = 0
            for o in events:
                if not o[1] and o[3] and o[6:8] == r[6:8] and inside(*o[4:6]) and o[2] <= o[3] <= r[2]:
                    weight = 0.5 ** ((r[2] - o[3]).total_seconds() / 60 / half_life)
                    minutes += weight * ((o[3] - o[2]).total_seconds() // 60)
                    length += weight * km(o)
            known = inside(*r[4:6]) and inside(*r[6:8]) and length
            yield r[0], km(r) * minutes / length if known else None


def test_fading_predictions_equal_a_loop(spark):
    rng = random.Random(6)
    # Coordinates are whole numbers of 1/1024 degrees, which floats hold exactly.
    places = [(-73.75, 40.75), (-73.875, 40.5), (-73.75 - 1 / 1024, 40.625)]
    events = []
    for number in range(700):
        begin = rng.choice([rng.randrange(900), 2000, 2000 + rng.randrange(9)])
        at = (-74 + rng.randrange(200) / 1024, 40.5 + rng.randrange(200) / 1024)
        to = rng.choice([places[0]] * 6 + [*places, (-70.0, 40.5)])
        events += [event(number, True, begin, at=at, to=to), event(number, False, begin, begin + rng.randrange(-3, 90), at=at, to=to)]
    events.append(event(9000, True, 30, at=(0.0, 0.0), to=places[0]))
    frame = spark.createDataFrame(events, RIDE_EVENT)
    for half_life in (60, 1):  # with a minute, eras are short enough for trips to span many
        got = {r.ride_id: r.predicted_minutes for r in predict_fading(frame, f"{half_life} minutes").collect()}
        want = dict(plain_predictions(events, half_life))
        assert set(got) == set(want) and sum(v is not None for v in want.values()) > 500
        for number, minutes in want.items():
            assert got[number] == (None if minutes is None else pytest.approx(minutes, rel=1e-6)), number


def test_days_added_one_by_one_show_the_same_unusual_hours(spark, scratch):
    busy, quiet = (-73.999, 40.741), (-73.9, 40.8)
    rows = []
    for day in range(5):
        rows += [event(len(rows) + i, True, day * 1440 + 8 * 60 + i % 60, at=busy) for i in range(200)]
        rows += [event(len(rows) + i, True, day * 1440 + 8 * 60 + i % 60, at=quiet) for i in range(90 if day == 3 else 10)]  # the planted peak
    frame = spark.createDataFrame(rows, RIDE_EVENT)
    at_once = unusual_demand(add_hourly_counts(frame, os.path.join(scratch, "all"), "all")).collect()
    for day in (3, 0, 1, 3, 4, 2):  # one day comes twice
        counts = add_hourly_counts(frame.where(F.to_date("start_time") == F.lit((T0 + dt.timedelta(days=day)).date())), os.path.join(scratch, "days"), f"day-{day}")
    assert [tuple(r) for r in unusual_demand(counts).collect()] == [tuple(r) for r in at_once]
    (peak,) = at_once
    assert (peak.hour_start, peak.n) == ((T0 + dt.timedelta(days=3, hours=8)).replace(tzinfo=None), 90)
    assert peak.expected == pytest.approx(130 * 290 / 1130) and peak.excess == pytest.approx((90 - peak.expected) / math.sqrt(peak.expected))


def test_places_hold_enough_events_and_each_event_once(spark):
    rng = random.Random(8)
    cells = [(rng.randrange(300), rng.randrange(250)) for _ in range(300)] + [(10, 10)] * 500 + [(11, 10)] * 30
    rows = [event(i, True, 0, at=(-74.3 + (c + 0.5) * 0.002, 40.45 + (r + 0.5) * 0.002)) for i, (c, r) in enumerate(cells)]
    frame = spark.createDataFrame([*rows, event(-1, True, 0, at=(0.0, 0.0))], RIDE_EVENT)
    for share in (0.001, 0.05, 0.9):
        left, want = Counter(cells), {}
        for level in range(10):
            squares = Counter()
            for (c, r), n in left.items():
                squares[c // 2 ** level, r // 2 ** level] += n
            taken = {s for s, n in squares.items() if n >= share * len(cells) or level == 9}
            want |= {(level, *s): squares[s] for s in taken}
            left = Counter({(c, r): n for (c, r), n in left.items() if (c // 2 ** level, r // 2 ** level) not in taken})
        got = {(r.level, r.square_col, r.square_row): r.n for r in adaptive_places(frame, share).collect()}
        assert got == want and sum(got.values()) == len(cells)
    assert adaptive_places(frame.limit(0)).count() == 0


def test_cabs_wait_from_a_drop_off_to_the_next_pickup(spark):
    here, there, outside = (-73.949, 40.751), (-73.949, 40.761), (0.0, 0.0)
    ride = lambda number, start, begin, end=None, at=here, to=here: event(number, start, begin, end, at, to)
    rides = [ride(1, True, 0), ride(1, False, 0, 10), ride(2, True, 10, at=there), ride(2, False, 10, 20),  # a pickup in the same minute
             ride(3, True, 140), ride(3, False, 140, 150),  # exactly two hours later
             ride(4, True, 271), ride(4, False, 271, 280, to=outside),  # after a break, then ends outside
             ride(5, True, 285), ride(5, False, 285, None), ride(6, True, 290)]  # a drop-off without a time
    for rows in (rides, rides[::-1] * 2):
        (found,) = cab_waits(spark.createDataFrame(rows, RIDE_EVENT)).collect()
        assert (found.cell, found.runs) == (175 + 300 * 150, 2)
        assert found.mean_wait_minutes == pytest.approx((0 + 120) / 2)
        assert found.mean_empty_km == pytest.approx(0.01 * 111.195 / 2, rel=1e-3)
    assert cab_waits(spark.createDataFrame([], RIDE_EVENT)).count() == 0


def test_watermark_losses_follow_the_order_of_arrival(spark):
    seconds = [100, 85, 84, None, 200, 100, 300]  # lags: 0, 15, 16, skipped, 0, 100, 0
    rows = [(i, minute(i // 2), True, None if s is None else minute(s / 60), None) for i, s in enumerate(seconds)]
    schema = "arrival_id long, arrived_at timestamp, is_start boolean, start_time timestamp, end_time timestamp"
    found = watermark_losses(spark.createDataFrame(rows[::-1], schema), [0, 15, 60, 100]).collect()
    assert sorted(tuple(r) for r in found) == [(0, 3, 3 / 6), (15, 2, 2 / 6), (60, 1, 1 / 6), (100, 0, 0.0)]
    assert {tuple(r) for r in watermark_losses(spark.createDataFrame([], schema), [0, 15]).collect()} == {(0, 0, None), (15, 0, None)}
