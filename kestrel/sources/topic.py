"""Message topics: subscribe with the Kafka source, or replay stored topic records.

Both give the consumer record layout (key, value, topic, partition, offset,
timestamp, timestampType), so decoding is the same transform either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.schemas import TOPIC_RECORD
from kestrel.sources.files import stream_parquet

RIDES_TOPIC = "taxiRides"
PLACES_TOPIC = "popularPlaces"
PREDICTIONS_TOPIC = "predictionTime"


def subscribe(spark: SparkSession, topic: str, bootstrap_servers: str,
              starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Stream a Kafka topic from its earliest offset (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def replay_records(spark: SparkSession, path: str, topic: str, streaming: bool = True) -> DataFrame:
    """Stored consumer records of ``topic`` at ``path``, as a stream or a batch."""
    records = (stream_parquet(spark, path, TOPIC_RECORD) if streaming
               else spark.read.schema(TOPIC_RECORD).parquet(path))
    return records.filter(F.col("topic") == F.lit(topic))
