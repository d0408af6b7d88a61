"""Streaming jobs stopped and restarted on the same checkpoint equal one batch run."""

import datetime as dt
import os

import pytest
from conftest import data_dir
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kestrel.operators import mail as mail_ops
from kestrel.operators import rides as ride_ops
from kestrel.operators import text as text_ops
from kestrel.plans.rides import cleanse_rides_to, ingest_rides_to, merge_ride_events
from kestrel.plans.streams import running_monthly_mail_counts, running_word_totals
from kestrel.schemas import MAIL, RIDE_EVENT
from kestrel.sources.tables import read_table
from kestrel.streaming.changelog import compact, current_totals


def split_into_files(df, folder, parts=3):
    """Write ``df`` as ``parts`` separate sub-folders; returns their paths."""
    tagged = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    paths = []
    for p in range(parts):
        path = f"{folder}/part-{p}"
        tagged.filter(F.col("_part") == p).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def multiset(df, cols=None):
    rows = df.select(*(cols or df.columns)).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def staged(spark, df, scratch, run, parts=3):
    """Reveal the parts one by one, running the job on the same checkpoint each time."""
    staging = os.path.join(scratch, "staging")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    result = None
    for i, path in enumerate(split_into_files(df, staging, parts)):
        os.rename(path, f"{source}/part-{i}")
        result = run(f"{source}/*")
    return result


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    rides = read_table(spark, data_dir("sf0.001"), "ride_events")
    out = os.path.join(scratch, "out")
    got = staged(spark, rides, scratch, lambda src: ingest_rides_to(spark, src, out))
    assert multiset(got) == multiset(rides)


def test_cleanse_stream_equals_batch(spark, scratch):
    rides = read_table(spark, data_dir("odd"), "ride_events")
    out = os.path.join(scratch, "out")
    got = staged(spark, rides, scratch, lambda src: cleanse_rides_to(spark, src, out))
    assert multiset(got) == multiset(ride_ops.cleanse_rides(rides))


def test_word_totals_survive_restarts(spark, scratch):
    lines = read_table(spark, data_dir("sf0.001"), "text_lines")
    out = os.path.join(scratch, "out")
    got = staged(spark, lines, scratch, lambda src: running_word_totals(spark, src, out, max_files_per_trigger=1))
    assert multiset(got) == multiset(text_ops.word_count(lines))


def test_mail_counts_survive_restarts(spark, scratch):
    mails = read_table(spark, data_dir("odd"), "mail_messages")
    out = os.path.join(scratch, "out")
    got = staged(spark, mails, scratch, lambda src: running_monthly_mail_counts(spark, src, out))
    assert multiset(got) == multiset(mail_ops.monthly_mail_counts(mails))


def test_merge_is_idempotent(spark, scratch):
    rides = read_table(spark, data_dir("odd"), "ride_events")
    target = os.path.join(scratch, "target")
    first = rides.filter("ride_id % 2 = 0")
    merge_ride_events(spark, first, target)
    merge_ride_events(spark, rides, target)
    table = merge_ride_events(spark, rides, target)
    keys = rides.select("ride_id", "is_start").distinct().count()
    assert table.count() == keys
    assert multiset(table) == multiset(rides.distinct())


def test_merge_replaces_changed_rows(spark, scratch):
    rides = read_table(spark, data_dir("sf0.001"), "ride_events").dropDuplicates(["ride_id", "is_start"])
    target = os.path.join(scratch, "target")
    merge_ride_events(spark, rides, target)
    changed = rides.filter("ride_id % 7 = 0").withColumn("passenger_cnt", F.lit(99))
    table = merge_ride_events(spark, changed, target)
    assert multiset(table) == multiset(rides.filter("ride_id % 7 != 0").unionByName(changed))


def test_merge_evaluates_incoming_rides_once(spark, scratch):
    rides = read_table(spark, data_dir("sf0.001"), "ride_events").dropDuplicates(["ride_id", "is_start"])
    seen = spark.sparkContext.accumulator(0)

    def count(ride_id):
        seen.add(1)
        return ride_id

    counted = rides.withColumn("ride_id", F.udf(count, "long")("ride_id"))
    for merges in (1, 2):
        merge_ride_events(spark, counted, os.path.join(scratch, "target"))
        assert seen.value == merges * rides.count()


def test_merge_keeps_rides_without_a_key(spark, scratch):
    # made-up events: one whole, one without a kind and one without a pickup time, each twice
    day = dt.datetime(2025, 3, 7, 12, tzinfo=dt.timezone.utc)
    place = (None, -74.0, 40.7, -73.9, 40.8, 1, 7, 8)
    rides = spark.createDataFrame([(1, True, day, *place), (2, None, day, *place), (3, True, None, *place)] * 2, RIDE_EVENT)
    for times in (1, 2):
        table = merge_ride_events(spark, rides, os.path.join(scratch, "target"))
        assert sorted(r.ride_id for r in table.collect()) == [1] + [2] * times + [3]


def test_invalid_send_time_stops_the_mail_stream(spark, scratch):
    source = os.path.join(scratch, "mails")
    # made-up mails: the second one names 30 February
    rows = [("<1>", "2015-01-02-03:04:05", "A <a@x>", "s", "b", "null"),
            ("<2>", "2015-02-30-10:00:00", "A <a@x>", "s", "b", "null")]
    spark.createDataFrame(rows, MAIL).write.parquet(f"{source}/part-0")
    with pytest.raises(PySparkException):
        running_monthly_mail_counts(spark, f"{source}/*", os.path.join(scratch, "out"))


def test_change_log_compaction(spark, scratch):
    lines = read_table(spark, data_dir("sf0.001"), "text_lines")
    parts = split_into_files(lines, os.path.join(scratch, "staging"))
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    os.makedirs(source)
    for i, path in enumerate(parts[:2]):
        os.rename(path, f"{source}/part-{i}")
    running_word_totals(spark, f"{source}/*", out, max_files_per_trigger=1)
    snapshot = os.path.join(scratch, "snapshot")
    compact(spark, f"{out}/totals", snapshot, ["word"], ["n"])
    os.rename(parts[2], f"{source}/part-2")
    running_word_totals(spark, f"{source}/*", out, max_files_per_trigger=1)
    got = current_totals(spark, f"{out}/totals", ["word"], ["n"], snapshot)
    assert multiset(got) == multiset(text_ops.word_count(lines))
