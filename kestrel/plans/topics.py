"""Jobs on the message topics: decode, publish, and stream from the ride topic.

Every job has a form that takes its input, an output folder and the Kafka servers, and
resumes on that folder.  With servers given it subscribes to the ride topic and publishes
to the broker.  Without them it replays stored consumer records, and each topic it
publishes to is a Parquet folder of ``value`` messages.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.geo import NYC, Grid
from kestrel.operators import messages as msg
from kestrel.operators import rides as ride_ops
from kestrel.plans.prediction import predict_to
from kestrel.plans.rides import since_ms
from kestrel.schemas import RIDE_EVENT
from kestrel.session import fresh_dir, prepare
from kestrel.sinks import topic as topic_sink
from kestrel.sources.files import as_stream
from kestrel.sources.tables import table_path
from kestrel.sources.topic import PLACES_TOPIC, RIDES_TOPIC, replay_records, subscribe
from kestrel.streaming.runner import finish, start
from kestrel.streaming.windows import run_windowed

TOPIC_TABLE = "ride_topic"


def _records(spark: SparkSession, source: str | None, topic: str, bootstrap_servers: str | None) -> DataFrame:
    """The topic from the broker if servers are given, else its records stored at ``source``."""
    prepare(spark)
    if bootstrap_servers:
        return subscribe(spark, topic, bootstrap_servers)
    return replay_records(spark, source, topic)


def decode_rides_to(spark: SparkSession, source: str | None, out: str, bootstrap_servers: str | None = None,
                    trigger: dict | None = None) -> DataFrame:
    """Decode the taxiRides topic from its earliest offset into ride rows.

    Each micro-batch writes decoded rides to ``out/rides/batch=<id>`` and undecodable
    messages with their offsets to ``out/quarantine/batch=<id>``; a retried batch
    overwrites its own folders, and the checkpoint holds the consumed offsets.
    """
    parsed = msg.parse_ride_messages(_records(spark, source, RIDES_TOPIC, bootstrap_servers))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            msg.decoded_rides(batch).write.mode("overwrite").parquet(f"{out}/rides/batch={batch_id}")
            msg.undecodable(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    finish(start(parsed, f"{out}/_checkpoint", foreach_batch=write_batch, trigger=trigger))
    return spark.read.parquet(f"{out}/rides").drop("batch")


def decode_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """partition, offset and the eight ride columns of every valid message."""
    return decode_rides_to(spark, table_path(data_dir, TOPIC_TABLE), fresh_dir(spark, "decode_ride_messages"))


def publish_rides_to(spark: SparkSession, source: str | DataFrame, out: str, bootstrap_servers: str | None = None,
                     trigger: dict | None = None, grid: Grid = NYC) -> None:
    """Publish the ride events inside the area to the taxiRides topic as CSV text.

    ``source`` names Parquet ride files or is a stream of ride events."""
    prepare(spark)
    messages = msg.ride_messages(ride_ops.cleanse_rides(as_stream(spark, source, RIDE_EVENT), grid))
    finish(topic_sink.publish_stream(messages, RIDES_TOPIC, f"{out}/_checkpoint", bootstrap_servers,
                                     f"{out}/topics", trigger))


def publish_clean_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """value: one CSV message for every ride event inside the area."""
    out = fresh_dir(spark, "publish_clean_rides")
    publish_rides_to(spark, table_path(data_dir, "ride_events"), out)
    return spark.read.parquet(topic_sink.topic_folder(f"{out}/topics", RIDES_TOPIC))


def popular_places_to(spark: SparkSession, source: str | None, out: str, bootstrap_servers: str | None = None,
                      trigger: dict | None = None, source_topic: str = RIDES_TOPIC, sink_topic: str = PLACES_TOPIC,
                      complete: bool = False) -> DataFrame:
    """Find popular places in the ride topic and publish them as text to popularPlaces.

    The stream decodes messages, counts sliding windows and publishes each window once it
    closes.  ``complete`` says that a replay of stored records has come to its end: the
    windows still open are then counted from the tail of the records and published too.
    Returns window_end_ms and value of all messages so far."""
    topic_sink.check_topics(source_topic, sink_topic)
    if complete and bootstrap_servers:
        raise ValueError("a subscribed topic has no end, so its open windows can't be completed")

    def transform(df: DataFrame, watermark: str | None) -> DataFrame:
        rides = msg.decoded_rides(msg.parse_ride_messages(df)) if "value" in df.columns else df
        places = ride_ops.popular_places(ride_ops.sliding_cell_counts(rides, watermark=watermark))
        return msg.place_messages(places, "window_end_ms")

    def publish(messages: DataFrame) -> None:
        topic_sink.publish(messages, sink_topic, bootstrap_servers, f"{out}/topics")

    records = _records(spark, source, source_topic, bootstrap_servers)
    stored = msg.decoded_rides(msg.parse_ride_messages(replay_records(spark, source, source_topic, streaming=False))) if complete else None
    return run_windowed(spark, records, stored, transform, out, "window_end_ms", ride_ops.WATERMARK_DELAY,
                        drain=complete, since=since_ms, trigger=trigger, publish=publish)


def popular_places_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """value: one message for every popular place in the ride topic, all windows closed."""
    out = fresh_dir(spark, "popular_places_from_topic")
    popular_places_to(spark, table_path(data_dir, TOPIC_TABLE), out, complete=True)
    return spark.read.parquet(topic_sink.topic_folder(f"{out}/topics", PLACES_TOPIC))


def predict_from_topic_to(spark: SparkSession, source: str | None, out: str, bootstrap_servers: str | None = None,
                          trigger: dict | None = None, grid: Grid = NYC) -> DataFrame:
    """Predict every pickup in the taxiRides topic while learning from its finished trips,
    and publish the predictions to the predictionTime topic."""
    rides = msg.decoded_rides(msg.parse_ride_messages(_records(spark, source, RIDES_TOPIC, bootstrap_servers)))
    return predict_to(spark, rides, out, grid, bootstrap_servers, trigger)


def predict_travel_time_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """partition, offset, ride_id, predicted_minutes for every pickup in the ride topic."""
    predictions = predict_from_topic_to(spark, table_path(data_dir, TOPIC_TABLE), fresh_dir(spark, "predict_travel_time_from_topic"))
    return predictions.select("partition", "offset", "ride_id", "predicted_minutes")
