"""Jobs over ride events: cleansing, grid cells, sliding counts, trips, quality."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.geo import NYC, Grid
from kestrel.operators import demand, lateness, places, waits
from kestrel.operators import messages as msg
from kestrel.operators import rides as ops
from kestrel.schemas import RIDE_COLUMNS, RIDE_EVENT
from kestrel.session import fresh_dir, prepare
from kestrel.sinks import topic as topic_sink
from kestrel.sources.files import as_stream, stream_parquet
from kestrel.sources.tables import read_table, table_path
from kestrel.sources.topic import PLACES_TOPIC
from kestrel.streaming.runner import finish, start
from kestrel.streaming.windows import run_windowed

RIDES = "ride_events"
_SIZE_MS = 15 * 60 * 1000


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, RIDES)


def _ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return stream_parquet(spark, table_path(data_dir, RIDES), RIDE_EVENT)


def since_ms(rides: DataFrame, mark_ms: int, size_ms: int = _SIZE_MS) -> DataFrame:
    """Events that may lie in a window ending after ``mark_ms`` (a superset; the
    predicate is pushed to the Parquet scan)."""
    edge = F.timestamp_millis(F.lit(mark_ms - size_ms))
    return rides.filter((F.col("start_time") > edge) | (F.col("end_time") > edge))


# -- streams ---------------------------------------------------------------------

def ingest_rides_to(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append ride files arriving at ``source`` to the table at ``out/rides``.

    The file sink and the checkpoint (``out/_checkpoint``) make the copy
    exactly-once across stops and restarts."""
    prepare(spark)
    stream = stream_parquet(spark, source, RIDE_EVENT, max_files_per_trigger)
    finish(start(stream, f"{out}/_checkpoint", f"{out}/rides", trigger=trigger))
    return spark.read.parquet(f"{out}/rides")


def ingest_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ride-event files into a table, resumable from its checkpoint."""
    return ingest_rides_to(spark, table_path(data_dir, RIDES), fresh_dir(spark, "ingest_ride_events"))


def cleanse_rides_to(spark: SparkSession, source: str | DataFrame, out: str, grid: Grid = NYC,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet ride files, or any stream of ride events, through the area filter
    into ``out/rides``."""
    prepare(spark)
    stream = ops.cleanse_rides(as_stream(spark, source, RIDE_EVENT, max_files_per_trigger), grid)
    finish(start(stream, f"{out}/_checkpoint", f"{out}/rides", trigger=trigger))
    return spark.read.parquet(f"{out}/rides")


def cleanse_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with both points inside the area, written by a checkpointed stream."""
    return cleanse_rides_to(spark, table_path(data_dir, RIDES), fresh_dir(spark, "cleanse_rides"))


def _windowed(spark, data_dir, name, transform, drain=True):
    return run_windowed(spark, _ride_stream(spark, data_dir), _rides(spark, data_dir), transform,
                        fresh_dir(spark, name), "window_end_ms", ops.WATERMARK_DELAY, drain=drain,
                        since=since_ms)


def sliding_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_start, cell, window_end_ms, n for every sliding window, all windows closed."""
    def transform(df, watermark):
        return ops.sliding_cell_counts(df, watermark=watermark)
    return _windowed(spark, data_dir, "sliding_cell_counts", transform)


def popular_places(spark: SparkSession, data_dir: str, threshold: int = ops.POPULAR_THRESHOLD) -> DataFrame:
    """Cells with more than ``threshold`` pickups or drop-offs in a sliding window."""
    def transform(df, watermark):
        return ops.popular_places(ops.sliding_cell_counts(df, watermark=watermark), threshold)
    return _windowed(spark, data_dir, "popular_places", transform)


# -- batch -----------------------------------------------------------------------

def popular_places_batch(spark: SparkSession, data_dir: str, threshold: int = ops.POPULAR_THRESHOLD) -> DataFrame:
    """The popular places of a stored history in one batch job."""
    return ops.popular_places(ops.sliding_cell_counts(_rides(spark, data_dir)), threshold)


def popular_place_records(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Popular places with the window end as local time in ``zone``."""
    return ops.popular_place_records(popular_places_batch(spark, data_dir), zone)


def publish_popular_places(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish popular places as text messages to the popularPlaces topic."""
    folder = fresh_dir(spark, "publish_popular_places")
    topic_sink.publish(msg.place_messages(popular_places_batch(spark, data_dir)), PLACES_TOPIC,
                       bootstrap_servers, folder)
    return spark.read.parquet(topic_sink.topic_folder(folder, PLACES_TOPIC))


def rides_outside_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events cleansing drops, flagged with bad_start and bad_end."""
    return ops.rides_outside_area(_rides(spark, data_dir))


def ride_event_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """ride_id, is_start, event_time, event_cell, dest_cell and the event cell's centre."""
    return ops.ride_event_cells(_rides(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ride_id, direction, sector, distance_km, distance_m, minutes of finished trips."""
    return ops.trip_features(_rides(spark, data_dir))


def approx_trip_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """cell, trips, p50, p90 of trip minutes per destination cell."""
    return ops.approx_trip_minutes_quantiles(_rides(spark, data_dir))


def duplicate_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """ride_id, is_start, copies for events delivered more than once."""
    return ops.duplicate_ride_events(_rides(spark, data_dir))


def unmatched_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """ride_id, has_start, has_end for rides with only one kind of event."""
    return ops.unmatched_ride_events(_rides(spark, data_dir))


def late_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events arriving after the 15-second watermark closed their windows.

    The table's files hold events in arrival order; file path and row index
    within the file give that order."""
    rides = _rides(spark, data_dir).select(
        *RIDE_COLUMNS, F.col("_metadata.file_path").alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"))
    return lateness.late_events(rides)


def hourly_ride_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """cell, hour_start, pickups, dropoffs: the demand per grid cell and hour."""
    return ops.hourly_ride_demand(_rides(spark, data_dir))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """from_cell, to_cell, trips, mean_minutes: how many trips run between which cells."""
    return ops.trip_flows(_rides(spark, data_dir))


def cab_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """cell, runs, mean_wait_minutes, mean_empty_km: how cabs fare after a drop-off there."""
    return waits.cab_waits(_rides(spark, data_dir))


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """delay_seconds, late_events, late_share: what each watermark delay would lose."""
    prepare(spark)
    return lateness.watermark_losses(read_table(spark, data_dir, "ride_arrivals"))


def adaptive_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """level, square_col, square_row, n: the city in places with enough events each, small
    where rides are dense and large where they are rare."""
    return places.adaptive_places(_rides(spark, data_dir))


def add_hourly_counts(rides: DataFrame, out: str, name: str) -> DataFrame:
    """Store the hourly counts of some more ride events, such as a day's, below ``out``, and
    return all that are stored.  Adding the same ``name`` again replaces its part."""
    demand.hourly_counts(rides).write.mode("overwrite").parquet(f"{out}/part={name}")
    return rides.sparkSession.read.parquet(out).select(*demand.KEYS, "n")


def unusual_ride_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_start, cell, hour_start, n, expected, excess: hours in which a cell had far more
    pickups or drop-offs than usual for that hour of the day."""
    return demand.unusual_demand(add_hourly_counts(_rides(spark, data_dir), fresh_dir(spark, "hourly_counts"), "history"))


# -- idempotent merge ----------------------------------------------------------------

RIDE_KEY = ["ride_id", "is_start"]


def merge_ride_events(spark: SparkSession, incoming: DataFrame, target: str) -> DataFrame:
    """Merge ``incoming`` events into the table at ``target``, keyed by (ride_id,
    is_start): absent keys are inserted, present keys are replaced.  Rerunning with the
    same input changes nothing.

    The table is partitioned by pickup date; events of one key share the pickup time, so
    only the dates in ``incoming`` are read and rewritten.  An event without ride_id or
    is_start has no key to match, so every merge adds it.
    """
    key = RIDE_KEY + ["start_date"]
    incoming = incoming.select(*RIDE_COLUMNS).withColumn("start_date", F.to_date("start_time"))
    merged = incoming.dropDuplicates(key)
    try:
        table = spark.read.parquet(target)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise  # without a table yet, all events are new
    else:
        dates = [row.start_date for row in incoming.select("start_date").distinct().collect()]  # a few days
        stored = table.where(F.col("start_date").isin(dates)).alias("stored")
        new = merged.withColumn("arrived", F.lit(True)).alias("new")
        merged = stored.join(new, key, "full").select(*key, *[
            F.when(F.col("arrived"), F.col(f"new.{c}")).otherwise(F.col(f"stored.{c}")).alias(c)
            for c in RIDE_COLUMNS if c not in key])
    (merged.hint("rebalance", "start_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("start_date").parquet(target))
    return spark.read.parquet(target).select(*RIDE_COLUMNS)


def upsert_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ride events into a keyed table, then merge them again: the second
    run is a rerun and must leave the table unchanged."""
    target = fresh_dir(spark, "upsert_ride_events") + "/rides"
    rides = _rides(spark, data_dir)
    merge_ride_events(spark, rides, target)
    return merge_ride_events(spark, rides, target)
