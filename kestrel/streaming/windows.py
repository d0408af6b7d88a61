"""Windowed aggregations on event-time streams, with a final drain for bounded replays.

In append mode a window is emitted once, when the watermark passes its end.  When
a bounded input (a replay of stored events) is exhausted, the windows ahead of the
last watermark are still open in the state store.  ``run_windowed`` finishes such
a replay by computing exactly those windows - the ones ending after the final
watermark - from the same input in one batch.  None of their events can have been
dropped as late, because a window only drops events after it has closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.streaming.runner import final_watermark_ms, finish, start


def _kept_watermark(spark: SparkSession, path: str, mark: int | None) -> int | None:
    """The last watermark of all runs: a run without new input reports none, and the
    windows closed before it must not be computed again."""
    if mark is not None:
        spark.createDataFrame([(mark,)], "mark long").coalesce(1).write.mode("overwrite").parquet(path)
        return mark
    try:
        return spark.read.parquet(path).first().mark
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no run has had any input


def run_windowed(spark: SparkSession, stream: DataFrame, batch: DataFrame | None,
                 transform: Callable[[DataFrame, str | None], DataFrame], out: str,
                 end_ms_col: str, watermark: str, drain: bool = True,
                 since: Callable[[DataFrame, int], DataFrame] | None = None,
                 trigger: dict | None = None, publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Run ``transform`` over ``stream`` into ``out/closed`` (append mode, checkpoint
    in ``out/_checkpoint``); with ``drain``, add the still-open windows computed from
    ``batch`` into ``out/open``.  Returns both parts as one table.  All that is written
    is also passed to ``publish``, at least once.

    ``transform(df, watermark)`` must add the watermark when it is given.  ``since``
    optionally narrows ``batch`` to events that can lie in windows ending after a
    given epoch millisecond, so the drain reads only the tail of the input.
    """
    def write_batch(windows: DataFrame, batch_id: int) -> None:
        path = f"{out}/closed/batch={batch_id}"
        windows.write.mode("overwrite").parquet(path)
        publish(windows.sparkSession.read.parquet(path))

    query = finish(start(transform(stream, watermark), f"{out}/_checkpoint", f"{out}/closed",
                         trigger=trigger, foreach_batch=write_batch if publish else None))
    closed = spark.read.parquet(f"{out}/closed").drop("batch")
    if not drain:
        return closed
    mark = _kept_watermark(spark, f"{out}/_watermark", final_watermark_ms(query))
    tail = batch if (mark is None or since is None) else since(batch, mark)
    opened = transform(tail, None)
    if mark is not None:
        opened = opened.filter(F.col(end_ms_col) > F.lit(mark))
    opened.write.mode("overwrite").parquet(f"{out}/open")
    opened = spark.read.parquet(f"{out}/open")
    if publish:
        publish(opened)
    return closed.unionByName(opened)
