"""Long-ride alerts and late events on streams that stop and resume (rides are made up)."""

import datetime as dt
import os
import random
from collections import Counter
from kestrel.schemas import RIDE_ARRIVAL
from kestrel.streaming.hourly import run_hourly, window_counts

T0 = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)
AT = (-73.999, 40.741, -73.95, 40.75)


def minute(m):
    return None if m is None else T0 + dt.timedelta(minutes=m)


def ride(number, begin, *ends):
    start = (number, True, minute(begin), None, *AT, 1, number + 1000, number + 2000)
    return [start, *[(number, False, minute(begin), minute(end), *AT, 1, number + 1000, number + 2000) for end in ends]]


def test_counts_and_late_events_explain_every_arrival(spark, scratch):
    rng = random.Random(5)
    rows = []
    for number in range(600):
        arrived = rng.randrange(6 * 60)
        happened = arrived - rng.choice([0, 0, 0, 1, 30, 90, 200])
        start = rng.random() < 0.5
        place = rng.choice([AT, AT, (0.0, 0.0, None, None)])
        rows.append((number, minute(arrived), number, start, minute(happened if start else 0), minute(rng.choice([happened, None]) if not start else None), *place))
    rows.sort(key=lambda r: r[1])
    event_time = lambda r: r[4] if r[3] else r[5]
    hour = lambda r: r[1].replace(minute=0)
    late, counts = {}, Counter()
    for r in rows:
        t = event_time(r)
        if t is None or r[6] == 0.0:
            continue
        before = [event_time(o) for o in rows if hour(o) < hour(r) and event_time(o)]
        mark = max(before) - dt.timedelta(seconds=15) if before else None
        base = t - dt.timedelta(minutes=t.minute % 5)
        ends = [base + dt.timedelta(minutes=5 * k) for k in (1, 2, 3)]
        missed = sum(mark is not None and end <= mark for end in ends)
        if missed:
            late[r[0]] = missed
        for end in ends[missed:]:
            counts[r[3], int(end.timestamp() * 1000)] += 1
    assert len(late) > 50
    # All at once, and in three runs, the second of which begins in the middle of an hour.
    for name, cuts in {"once": [0, 600], "resumed": [0, 250, 401, 600]}.items():
        source, out = os.path.join(scratch, name), os.path.join(scratch, f"{name}-out")
        for low, high in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[low:high], RIDE_ARRIVAL).coalesce(1).write.mode("append").parquet(source)
            found = run_hourly(spark, source, out)
        assert {r.arrival_id: r.missed_windows for r in found.collect()} == late and found.count() == len(late)
        got = [((r.is_start, r.window_end_ms), r.n) for r in window_counts(spark, out, with_open=True).collect()]
        assert dict(got) == counts and len(got) == len(counts)
        closed = {(r.is_start, r.window_end_ms) for r in window_counts(spark, out).collect()}
        assert closed and closed < set(counts)
