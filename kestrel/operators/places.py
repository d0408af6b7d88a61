"""Places of adaptive size: a quadtree of grid cells, built from the cells up."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import geo
from kestrel.functions.geo import NYC, Grid


def adaptive_places(rides: DataFrame, share: float = 0.001, grid: Grid = NYC) -> DataFrame:
    """level, square_col, square_row, n: squares of 2^level by 2^level cells that each hold
    at least ``share`` of all events, as small as the events allow.

    From single cells up to the whole area, a square becomes a place if the events in it
    that belong to no place yet are enough; the last square takes what is left.  Events are
    counted per cell first, so all that follows works on at most one row per cell."""
    cells = (rides.select(geo.event_cell(grid).alias("cell")).where("cell is not null").groupBy("cell").agg(F.count("*").alias("n"))
             .select((F.col("cell") % grid.columns).alias("col"), geo.int_div(F.col("cell"), grid.columns).cast("int").alias("row"), "n")
             .withColumn("total", F.sum("n").over(Window.partitionBy())))
    rows = round((grid.north - grid.south) / grid.cell_deg)
    top = (max(grid.columns, rows) - 1).bit_length()  # where one square covers the area
    least = Fraction(str(share))
    placed = cells.withColumn("level", F.lit(None).cast("int"))
    for level in range(top + 1):
        square = [F.shiftright("col", level), F.shiftright("row", level)]
        free = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*square))
        enough = F.lit(True) if level == top else free * least.denominator >= F.col("total") * least.numerator
        placed = placed.withColumn("level", F.coalesce("level", F.when(enough, F.lit(level))))
    size = F.call_function("shiftleft", F.lit(1), F.col("level"))
    return (placed.groupBy("level", geo.int_div(F.col("col"), size).cast("int").alias("square_col"), geo.int_div(F.col("row"), size).cast("int").alias("square_row"))
            .agg(F.sum("n").alias("n")))
