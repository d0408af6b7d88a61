"""Running totals over groups of any size.

A window function puts all rows of a group into one task.  Here the rows are cut into
ranges of about the same size first.  The totals of each range, few rows, tell what came
before it, and a window runs within the range only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import fresh_dir
from kestrel.sinks.tables import write_table

# How a total of earlier ranges joins the one within a range; nulls don't count.
_TOTALS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def running(rows: DataFrame, keys: list[str], order: list[str], totals: dict[str, tuple[str, Column]],
            parts: int | None = None) -> DataFrame:
    """Add the ``totals`` of all rows that come before a row in its group.

    ``keys`` name the group (never null), and ``order`` sorts it in ascending order.
    Each total is "sum", "min" or "max" of a column; it is null if there was nothing before."""
    spark = rows.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    inputs = {f"_in_{name}": column for name, (_, column) in totals.items()}
    ranged = write_table(rows.withColumns(inputs).repartitionByRange(parts, *keys, *order).withColumn("_part", F.spark_partition_id()),
                         fresh_dir(spark, "ranges"))
    place = [*keys, "_part"]
    whole = ranged.groupBy(*place).agg(*[_TOTALS[kind][0](f"_in_{name}").alias(f"_of_{name}") for name, (kind, _) in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = whole.select(*place, *[_TOTALS[kind][0](f"_of_{name}").over(earlier).alias(f"_before_{name}") for name, (kind, _) in totals.items()])
    inside = Window.partitionBy(*place).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = ranged.select("*", *[_TOTALS[kind][0](f"_in_{name}").over(inside).alias(f"_own_{name}") for name, (kind, _) in totals.items()])
    found = [_TOTALS[kind][1](F.col(f"_own_{name}"), F.col(f"_before_{name}")).alias(name) for name, (kind, _) in totals.items()]
    return own.join(offsets, place).select(*rows.columns, *found)
