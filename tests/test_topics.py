"""Topic codecs: ride messages round-trip, malformed messages are quarantined."""

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from kestrel.operators import messages as msg
from kestrel.operators import rides as ride_ops
from kestrel.operators.prediction import predict_travel_time_batch
from kestrel.plans import topics
from kestrel.schemas import RIDE_MESSAGE_COLUMNS, TOPIC_RECORD
from kestrel.sources.tables import read_table


def records(spark, values):
    rows = [(None, v, "taxiRides", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_malformed_messages_go_to_quarantine(spark):
    # Made-up messages, most of them deliberately broken.
    values = [
        b"1,true,1741305600000,,-73.999,40.741,-73.95,40.75",
        b"2,false,1741305600000,1741306200000,-73.999,40.741,-73.95,40.75",
        b"3,false,1741305600000,1741306200000,-73.999,40.741,,",
        b"4,true,1741305600000,,-73.999,40.741,-73.95",                 # truncated
        b"5,true,1741305600000,,-73.999,40.741,-73.95,40.75,9",         # extra field
        b"6;true;1741305600000;;-73.999;40.741;-73.95;40.75",           # wrong separator
        b"7,true,n/a,,-73.999,40.741,-73.95,40.75",                     # not a number
        b"",                                                             # empty
        b"8,true,1741305600000,,-73.99\xff,40.741,-73.95,40.75",        # not UTF-8
        None,                                                            # null value
        b"99999999999999999999,true,1741305600000,,-73.999,40.741,-73.95,40.75",  # overflow
        b"9,TRUE,1741305600000,,-73.999,40.741,-73.95,40.75",           # wrong flag
        b"10,true,1741305600000,,1e3,40.741,-73.95,40.75",              # exponent
        b"11,true,1741305600000000000,,-73.999,40.741,-73.95,40.75",    # start in nanoseconds
        b"12,false,1741305600000,1741306200000000000,-73.999,40.741,,",  # end in nanoseconds
    ]
    parsed = msg.parse_ride_messages(records(spark, values))
    ok = {r["offset"]: r for r in msg.decoded_rides(parsed).collect()}
    bad = sorted(r["offset"] for r in msg.undecodable(parsed).collect())
    assert sorted(ok) == [0, 1, 2]
    assert bad == list(range(3, len(values)))
    assert ok[0]["end_time"] is None and ok[2]["end_lon"] is None and ok[1]["is_start"] is False
    assert ok[0]["start_lon"] == pytest.approx(-73.999, abs=1e-5)


def test_fields_are_split_not_matched_one_by_one(spark, capsys):
    # made-up messages: a valid one, one cut short, an endless ride id, and none
    values = [b"1,true,1741305600000,,-73.5,40.5,,", b"2,true,1741305600000,,-73.5,40.5,-73.5", b"9" * 20 + b",false,1741305600000,,-73.5,40.5,,", None]
    parsed = msg.parse_ride_messages(records(spark, values))
    start = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)
    found = parsed.select("valid", "ride_id", "is_start", F.col("start_time") == start, "end_time", "start_lon", "start_lat", "end_lon", "end_lat")
    rest = (True, None, -73.5, 40.5, None, None)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(True, 1, True, *rest), (False, None, False, *rest), (False,) + (None,) * 8, (False,) + (None,) * 8], key=str)
    msg.decoded_rides(parsed).explain("formatted")
    assert "regexp_extract" not in capsys.readouterr().out


def test_ride_messages_round_trip(spark):
    rides = ride_ops.cleanse_rides(read_table(spark, data_dir("sf0.01"), "ride_events"))
    messages = msg.ride_messages(rides).selectExpr(
        "cast(null as binary) as key", "value", "'taxiRides' as topic", "0 as partition",
        "monotonically_increasing_id() as offset", "cast(null as timestamp) as timestamp", "0 as timestampType")
    decoded = msg.decoded_rides(msg.parse_ride_messages(messages)).select(*RIDE_MESSAGE_COLUMNS)
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(map(tuple, decoded.collect()), key=key) == sorted(
        map(tuple, rides.select(*RIDE_MESSAGE_COLUMNS).collect()), key=key)


def test_equal_topics_are_rejected_before_starting(spark, scratch):
    with pytest.raises(ValueError):
        topics.popular_places_to(spark, data_dir("sf0.001"), scratch, source_topic="popularPlaces")


# Made up: two crowds of 31 pickups in one cell, three hours apart, each followed by drop-offs.
def crowds():
    minute, start = 60_000, 1_741_305_600_000
    for crowd in (0, 1):
        begin = start + crowd * 180 * minute
        rides = range(100 * crowd, 100 * crowd + 31)
        yield [f"{r},true,{begin},,-73.999,40.741,-73.95,40.75".encode() for r in rides] + [
            f"{r},false,{begin},{begin + (10 + r % 3) * minute},-73.999,40.741,-73.{95 - r % 3},40.75".encode() for r in rides]


def reveal(spark, folder, part, values):
    """Add records to a stored topic, after those already there."""
    records(spark, values).withColumn("partition", F.lit(part)).coalesce(1).write.parquet(f"{folder}/part-{part}")


def test_topic_jobs_resume_where_they_stopped(spark, scratch):
    source = f"{scratch}/topic"
    for part, values in enumerate(crowds()):
        reveal(spark, source, part, [*values, b"broken"])
        rides = topics.decode_rides_to(spark, f"{source}/*", f"{scratch}/decoded")
        topics.publish_rides_to(spark, as_rides(spark, f"{source}/*"), f"{scratch}/published")
        places = topics.popular_places_to(spark, f"{source}/*", f"{scratch}/places", complete=part == 1)
        predictions = topics.predict_from_topic_to(spark, f"{source}/*", f"{scratch}/predicted")
    assert rides.count() == rides.select("partition", "offset").distinct().count() == 124
    assert spark.read.parquet(f"{scratch}/decoded/quarantine").count() == 2
    assert spark.read.parquet(f"{scratch}/published/topics/taxiRides").count() == 124

    # each crowd fills the three windows that hold its moment
    texts = sorted(bytes(r.value).decode() for r in places.collect())
    ends = [1_741_305_600 + hours * 3600 + minutes * 60 for hours in (0, 3) for minutes in (5, 10, 15)]
    assert [t for t in texts if "isStart=true" in t] == [
        f"PopularPlace{{longitude=-73.999, latitude=40.741, isStart=true, processTime={end}, count=31}}" for end in ends]
    published = spark.read.parquet(f"{scratch}/places/topics/popularPlaces")
    assert sorted(bytes(r.value).decode() for r in published.collect()) == texts

    # the first crowd has nothing to learn from, the second learns from the first
    known = {r.partition: r.known for r in predictions.groupBy("partition").agg(F.count("predicted_minutes").alias("known")).collect()}
    assert predictions.count() == 62 and known[0] == 0
    stored = msg.decoded_rides(msg.parse_ride_messages(spark.read.parquet(f"{source}/*")))
    want = predict_travel_time_batch(stored)
    assert sorted(map(str, predictions.select(want.columns).collect())) == sorted(map(str, want.collect()))
    assert spark.read.parquet(f"{scratch}/predicted/topics/predictionTime").count() == 62


def as_rides(spark, source):
    return msg.decoded_rides(msg.parse_ride_messages(topics.replay_records(spark, source, "taxiRides")))


def test_servers_select_the_broker(spark, scratch, monkeypatch):
    source, calls = f"{scratch}/topic", []
    reveal(spark, source, 0, next(crowds()))

    def subscribe(session, topic, servers):
        calls.append(("read", topic, servers))
        return topics.replay_records(session, f"{source}/*", topic)

    monkeypatch.setattr(topics, "subscribe", subscribe)
    monkeypatch.setattr(topics.topic_sink, "publish", lambda df, topic, servers, folder: calls.append(("write", topic, servers)))
    topics.popular_places_to(spark, None, f"{scratch}/places", "broker:9092")
    topics.predict_from_topic_to(spark, None, f"{scratch}/predicted", "broker:9092")
    assert set(calls) == {("read", "taxiRides", "broker:9092"), ("write", "popularPlaces", "broker:9092"), ("write", "predictionTime", "broker:9092")}
    with pytest.raises(ValueError):
        topics.popular_places_to(spark, None, scratch, "broker:9092", complete=True)
