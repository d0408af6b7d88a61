"""Publishing ``value`` messages to a topic.

With Kafka servers given, messages go to the broker (at-least-once).  Without them,
each topic is a Parquet folder of messages below ``folder`` - the layout used for
replays and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _messages(df: DataFrame) -> DataFrame:
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in df.columns:
        cols.insert(0, F.col("key").cast("binary").alias("key"))
    return df.select(*cols)


def topic_folder(folder: str, topic: str) -> str:
    """The Parquet folder standing in for ``topic`` below ``folder``."""
    return f"{folder.rstrip('/')}/{topic}"


def publish(df: DataFrame, topic: str, bootstrap_servers: str | None = None,
            folder: str | None = None) -> None:
    """Batch-publish the ``value`` (and optional ``key``) column of ``df``."""
    msgs = _messages(df)
    if bootstrap_servers:
        (msgs.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        msgs.write.mode("append").parquet(topic_folder(folder, topic))


def publish_stream(df: DataFrame, topic: str, checkpoint: str,
                   bootstrap_servers: str | None = None, folder: str | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming publish of ``value`` messages; progress is checkpointed."""
    writer = _messages(df).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if bootstrap_servers:
        writer = (writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic))
        return writer.start()
    return writer.format("parquet").start(topic_folder(folder, topic))


def check_topics(source_topic: str, sink_topic: str) -> None:
    """Refuse a job that would consume its own output."""
    if source_topic == sink_topic:
        raise ValueError(f"input and output topic are both {source_topic!r}")
