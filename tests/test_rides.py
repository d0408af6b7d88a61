"""Ride transforms on hand-built events (coordinates and times made up for the test)."""

import datetime as dt
import os

from kestrel.operators import rides as ops
from kestrel.schemas import RIDE_EVENT

T0 = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)
IN = (-73.999, 40.741)      # a point inside the area
OUT = (-74.41, 40.741)      # a point west of the area


def event(ride_id, is_start, start_s, end_s=None, start=IN, end=IN):
    start_time = T0 + dt.timedelta(seconds=start_s)
    end_time = None if end_s is None else T0 + dt.timedelta(seconds=end_s)
    return (ride_id, is_start, start_time, end_time, start[0], start[1], end[0], end[1], 1, 7, 8)


def test_strictly_above_threshold(spark):
    rows = [event(i, True, 60 + i) for i in range(31)] + [event(100 + i, False, 0, 60 + i) for i in range(30)]
    df = spark.createDataFrame(rows, RIDE_EVENT)
    places = ops.popular_places(ops.sliding_cell_counts(df)).collect()
    assert {(p["is_start"], p["n"]) for p in places} == {(True, 31)}
    assert {round(p["lon"], 3) for p in places} == {-73.999}


def test_cleansing_partitions_the_input(spark):
    rows = [event(1, True, 0, None, IN, IN), event(1, False, 0, 60, IN, IN),
            event(2, True, 0, None, IN, OUT), event(3, True, 0, None, (0.0, 0.0), IN),
            event(4, True, 0, None, (-74.3, 40.5), IN), event(5, False, 0, 60, IN, (None, None))]
    df = spark.createDataFrame(rows, RIDE_EVENT)
    kept = [r["ride_id"] for r in ops.cleanse_rides(df).collect()]
    dropped = {r["ride_id"]: (r["bad_start"], r["bad_end"]) for r in ops.rides_outside_area(df).collect()}
    assert sorted(kept) == [1, 1]
    assert dropped == {2: (False, True), 3: (True, False), 4: (True, False), 5: (False, True)}


def test_trip_features_geometry(spark):
    east = (IN[0] + 0.01, IN[1])
    north = (IN[0], IN[1] + 0.01)
    rows = [event(1, False, 0, 600, IN, east), event(2, False, 0, 59, IN, north), event(3, True, 0, None, IN, north)]
    got = {r["ride_id"]: r for r in ops.trip_features(spark.createDataFrame(rows, RIDE_EVENT)).collect()}
    assert sorted(got) == [1, 2]
    assert got[1]["direction"] in (89, 90) and got[1]["sector"] == got[1]["direction"] // 45
    assert got[1]["minutes"] == 10
    assert got[2]["direction"] in (0, 359) and got[2]["minutes"] == 0
    assert abs(got[2]["distance_m"] - 1112) <= 1


def test_unmatched_and_duplicates(spark):
    rows = [event(1, True, 0), event(1, True, 0), event(1, False, 0, 60), event(2, True, 0), event(3, False, 0, 9)]
    df = spark.createDataFrame(rows, RIDE_EVENT)
    assert sorted(map(tuple, ops.unmatched_ride_events(df).collect())) == [(2, True, False), (3, False, True)]
    assert [tuple(r) for r in ops.duplicate_ride_events(df).collect()] == [(1, True, 2)]


def test_popular_place_records_zone(spark):
    places = spark.createDataFrame([(-73.999, 40.741, 1741305600000, True, 31)],
                                   "lon float, lat float, window_end_ms long, is_start boolean, n long")
    utc = ops.popular_place_records(places).first()
    ny = ops.popular_place_records(places, "America/New_York").first()
    assert utc["process_s"] == ny["process_s"] == 1741305600
    assert utc["process_time"] == dt.datetime(2025, 3, 7, 0, 0)
    assert ny["process_time"] == dt.datetime(2025, 3, 6, 19, 0)


def test_event_cells_and_hourly_demand(spark):
    rows = [event(1, True, 3599, None, IN, OUT), event(2, True, 0, None, IN, IN), event(2, False, 0, 3600, OUT, IN), event(3, False, 0, None, IN, IN), event(4, True, 0, None, OUT, IN)]
    df = spark.createDataFrame(rows, RIDE_EVENT)
    # IN lies in column 150 and row 145 of 300 columns.
    cells = {(r.ride_id, r.is_start): (r.event_cell, r.dest_cell) for r in ops.ride_event_cells(df).collect()}
    assert cells == {(1, True): (43650, None), (2, True): (43650, 43650), (2, False): (43650, 43650), (3, False): (43650, 43650), (4, True): (None, 43650)}
    centre = ops.ride_event_cells(df).where("ride_id = 2").first()
    assert (round(centre.center_lon, 4), round(centre.center_lat, 4)) == (-73.999, 40.741)
    demand = sorted(tuple(r) for r in ops.hourly_ride_demand(df).collect())
    assert demand == [(43650, dt.datetime(2025, 3, 7, 0), 2, 0), (43650, dt.datetime(2025, 3, 7, 1), 0, 1)]


def test_flows_have_a_direction(spark):
    there = (-73.95, 40.75)
    rows = [event(1, False, 0, 600, IN, there), event(1, False, 0, 600, IN, there), event(2, False, 0, 1259, IN, there), event(3, False, 0, -90, there, IN),
            event(4, False, 0, None, IN, there), event(5, True, 0, None, IN, there), event(6, False, 0, 60, OUT, there)]
    flows = {(r.from_cell, r.to_cell): (r.trips, r.mean_minutes) for r in ops.trip_flows(spark.createDataFrame(rows, RIDE_EVENT)).collect()}
    assert sorted(flows.values()) == [(1, -1.0), (3, 40 / 3)] and len({frozenset(pair) for pair in flows}) == 1
