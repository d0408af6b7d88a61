"""Travel-time jobs: model fitting, batch replay, online stream, messages, accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.geo import NYC, Grid
from kestrel.operators import messages as msg
from kestrel.operators import prediction as ops
from kestrel.operators.fading import predict_fading
from kestrel.schemas import RIDE_COLUMNS, RIDE_EVENT
from kestrel.session import fresh_dir, prepare
from kestrel.sinks import topic as topic_sink
from kestrel.sinks.tables import write_table
from kestrel.sources.files import as_stream
from kestrel.sources.tables import read_table, table_path
from kestrel.sources.topic import PREDICTIONS_TOPIC
from kestrel.streaming.prediction import prediction_writer
from kestrel.streaming.runner import finish, start

RIDES = "ride_events"


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, RIDES)


def fit_travel_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """cell, sector, exact sums, slope and intercept over all finished trips."""
    return ops.fit_travel_models(_rides(spark, data_dir))


def _release(cached: list) -> None:
    for df in cached:
        df.unpersist()


def predict_travel_time_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay online predictions over the stored history; written as a table."""
    cached: list = []
    predictions = ops.predict_travel_time_batch(_rides(spark, data_dir).select(*RIDE_COLUMNS), cached=cached)
    try:
        return write_table(predictions, fresh_dir(spark, "predict_travel_time_batch"))
    finally:
        _release(cached)


def predict_to(spark: SparkSession, source: str | DataFrame, out: str, grid: Grid = NYC,
               bootstrap_servers: str | None = None, trigger: dict | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Predict every pickup of a stream from models that learn from its finished trips.

    ``source`` names Parquet ride files or is a stream of ride events, such as CSV ride
    files or decoded topic messages.  Each micro-batch writes its predictions to
    ``out/predictions/batch=<id>`` (overwritten on a retry of the same batch, so
    exactly-once) and publishes them to the predictionTime topic (at-least-once).  Model
    sums and the input position live in ``out``; a restart resumes with both.
    """
    prepare(spark)
    rides = as_stream(spark, source, RIDE_EVENT, max_files_per_trigger)

    def publish(predictions: DataFrame) -> None:
        topic_sink.publish(msg.prediction_messages(predictions), PREDICTIONS_TOPIC, bootstrap_servers, f"{out}/topics")

    finish(start(rides, f"{out}/_checkpoint", foreach_batch=prediction_writer(out, publish, grid), trigger=trigger))
    return spark.read.parquet(f"{out}/predictions").drop("batch")


def predict_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online predictions over the ride-event stream (checkpointed model state)."""
    return predict_to(spark, table_path(data_dir, RIDES), fresh_dir(spark, "predict_travel_time"))


def publish_predictions(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every pickup's prediction as a text message to predictionTime."""
    folder = fresh_dir(spark, "publish_predictions")
    cached: list = []
    predictions = ops.predict_travel_time_batch(_rides(spark, data_dir).select(*RIDE_COLUMNS), cached=cached)
    try:
        topic_sink.publish(msg.prediction_messages(predictions), PREDICTIONS_TOPIC, bootstrap_servers, folder)
    finally:
        _release(cached)
    return spark.read.parquet(topic_sink.topic_folder(folder, PREDICTIONS_TOPIC))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and mean absolute error of the online predictions per destination cell."""
    rides = _rides(spark, data_dir).select(*RIDE_COLUMNS)
    cached: list = []
    accuracy = ops.prediction_accuracy(ops.predict_travel_time_batch(rides, cached=cached), rides)
    try:
        return write_table(accuracy, fresh_dir(spark, "prediction_accuracy"))
    finally:
        _release(cached)


def fading_travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """ride_id, start_time, dest_cell, predicted_minutes: every pickup by the current pace of
    traffic to its destination cell; written as a table."""
    return write_table(predict_fading(_rides(spark, data_dir)), fresh_dir(spark, "fading_travel_time_model"))
