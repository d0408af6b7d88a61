"""Late events against a brute-force arrival-order replay, and plan shape checks."""

import contextlib
import io
import os

from conftest import data_dir
from pyspark.sql import functions as F

from kestrel.operators import lateness
from kestrel.operators.prediction import predict_travel_time_batch
from kestrel.plans.catalog import JOBS
from kestrel.schemas import RIDE_COLUMNS
from kestrel.sources.tables import read_table
from kestrel.streaming.late import late_side_output


def test_late_events_match_brute_force(spark):
    rides = read_table(spark, data_dir("sf0.01"), "ride_events").select(
        *RIDE_COLUMNS, F.col("_metadata.file_path").alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"))
    # small chunks exercise the two-level running maximum
    got = {(r["arrival_file"], r["arrival_row"]): (r["windows_closed"], r["dropped"])
           for r in lateness.late_events(rides, chunk_rows=997).collect()}
    rows = rides.select("arrival_file", "arrival_row", "is_start",
                        F.unix_millis(F.when(F.col("is_start"), F.col("start_time"))
                                      .otherwise(F.col("end_time"))).alias("t")).collect()
    want, seen = {}, None
    for r in sorted(rows, key=lambda r: (r["arrival_file"], r["arrival_row"])):
        t = r["t"]
        if t is not None and seen is not None:
            mark = seen - 15_000
            base = t // 300_000 * 300_000
            closed = sum(1 for k in (1, 2, 3) if base + k * 300_000 <= mark)
            if closed:
                want[(r["arrival_file"], r["arrival_row"])] = (closed, closed == 3)
        if t is not None:
            seen = t if seen is None else max(seen, t)
    assert got == want and len(want) > 0


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_job_plans_stay_in_the_jvm(spark):
    # streaming jobs return their written tables; every other plan is built from
    # built-in expressions only
    for name in sorted(JOBS):
        plan = plan_text(JOBS[name](spark, data_dir("sf0.001")))
        assert "CartesianProduct" not in plan, name
        assert "EvalPython" not in plan and "InPandas" not in plan, name


def test_scans_are_pruned_and_filtered(spark):
    plan = plan_text(JOBS["trip_features"](spark, data_dir("sf0.001")))
    assert "passenger_cnt" not in plan and "taxi_id" not in plan
    assert "PushedFilters: [IsNotNull(is_start), Not(EqualTo(is_start,true)), IsNotNull(end_time)" in plan


def test_streaming_side_output_matches_micro_batch_watermarks(spark, scratch):
    rides = read_table(spark, data_dir("sf0.001"), "ride_events")
    source = os.path.join(scratch, "source")
    tagged = rides.withColumn("_p", F.abs(F.hash("ride_id", "is_start")) % 3)
    batches = []
    for p in range(3):
        part = tagged.filter(F.col("_p") == p).drop("_p")
        part.coalesce(1).write.parquet(f"{source}/part-{p}")
        batches.append(part.select("ride_id", "is_start", F.unix_millis(
            F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))).alias("t")).collect())
    got = late_side_output(spark, f"{source}/*", os.path.join(scratch, "out"), max_files_per_trigger=1)
    got_rows = sorted((r["ride_id"], r["is_start"], r["windows_closed"]) for r in got.collect())
    want, seen = [], None
    for rows in batches:
        if seen is not None:
            mark = seen - 15_000
            for r in rows:
                if r["t"] is None:
                    continue
                base = r["t"] // 300_000 * 300_000
                closed = sum(1 for k in (1, 2, 3) if base + k * 300_000 <= mark)
                if closed:
                    want.append((r["ride_id"], r["is_start"], closed))
        ts = [r["t"] for r in rows if r["t"] is not None]
        if ts:
            seen = max(ts) if seen is None else max(seen, max(ts))
    assert got_rows == sorted(want) and len(want) > 0


def test_batch_replay_is_one_pass_without_a_single_task_window(spark):
    rides = read_table(spark, data_dir("sf0.001"), "ride_events")
    plan = plan_text(predict_travel_time_batch(rides, partitions=16))
    assert "Union" not in plan
    assert "rangepartitioning(cell" in plan
    assert "SinglePartition" not in plan


def test_side_output_resumes_its_watermark_after_a_restart(spark, scratch):
    rides = read_table(spark, data_dir("sf0.001"), "ride_events")
    tagged = rides.withColumn("_p", F.abs(F.hash("ride_id", "is_start")) % 2)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    staging = os.path.join(scratch, "staging")
    for p in range(2):
        tagged.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{staging}/part-{p}")
    os.makedirs(source)
    os.rename(f"{staging}/part-0", f"{source}/part-0")
    first = late_side_output(spark, f"{source}/*", out)
    assert first.count() == 0  # a first micro-batch has no watermark yet
    os.rename(f"{staging}/part-1", f"{source}/part-1")
    resumed = late_side_output(spark, f"{source}/*", out)
    one_run_source = os.path.join(scratch, "again")
    os.makedirs(one_run_source)
    for p in range(2):
        tagged.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{one_run_source}/part-{p}")
    one_run = late_side_output(spark, f"{one_run_source}/*", os.path.join(scratch, "out2"),
                               max_files_per_trigger=1)
    cols = ["ride_id", "is_start", "windows_closed"]
    assert sorted(map(tuple, resumed.select(cols).collect())) == sorted(map(tuple, one_run.select(cols).collect()))
    assert resumed.count() > 0
