"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import fresh_dir
from kestrel.sinks.tables import write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps start from those files: nothing is computed twice, and a lost
    executor costs a re-read, not a recomputation."""
    return write_table(df, fresh_dir(df.sparkSession, name))


def outside_fold(id_col: str, fold: int = 2, folds: int = 4) -> Column:
    """True for rows a model may learn from: crc32 of the id as text, modulo
    ``folds``, is not ``fold``.  The other rows are held out to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds != fold


def sample_by_hash(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones on every run: those whose id hashes lowest."""
    return df.orderBy(F.xxhash64(F.lit("sample"), F.col(id_col)), id_col).limit(rows)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]
