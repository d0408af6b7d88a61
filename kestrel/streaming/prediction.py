"""Online travel-time prediction on a stream.

Every micro-batch is replayed like a stored history, as a distributed prefix sum that
starts from the sums learned before it, so the events of a busy cell spread over many
tasks.  The sums after a batch are saved beside the predictions.  They have at most one
row per cell and sector, and two folders take turns: a batch reads the one that the batch
before it wrote and overwrites the other, so a retried batch starts from the same sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from kestrel.functions.geo import NYC, Grid
from kestrel.operators.prediction import learned_sums, predict_travel_time_batch


def prediction_writer(out: str, publish: Callable[[DataFrame], None], grid: Grid = NYC) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for a stream of ride events.

    It writes each pickup with its predicted_minutes to ``out/predictions/batch=<id>``,
    passes the same rows to ``publish`` and saves the sums to ``out/models``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        models = [f"{out}/models/turn={turn}" for turn in (0, 1)]
        earlier = spark.read.parquet(models[(batch_id - 1) % 2]) if batch_id else None
        rides = batch.persist(StorageLevel.MEMORY_AND_DISK)
        cached = [rides]
        try:
            path = f"{out}/predictions/batch={batch_id}"
            predict_travel_time_batch(rides, grid, cached=cached, learned=earlier).write.mode("overwrite").parquet(path)
            publish(spark.read.parquet(path))
            trips = cached[-1]  # persisted by the replay, with the terms of every trip
            learned_sums(trips, earlier).write.mode("overwrite").parquet(models[batch_id % 2])
        finally:
            for df in cached:
                df.unpersist()

    return write
