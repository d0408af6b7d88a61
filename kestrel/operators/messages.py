"""Encoding rows as topic messages and decoding ride messages back into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import codec
from kestrel.schemas import RIDE_MESSAGE_COLUMNS
from kestrel.sources.rides import parse_ride_lines


def parse_ride_messages(records: DataFrame) -> DataFrame:
    """partition, offset, value, the eight decoded ride columns and ``valid``.

    A message is valid when its value is UTF-8 text of exactly eight fields in the
    ride layout and every number fits its type.
    """
    with_text = records.select("partition", "offset", "value", codec.utf8_text(F.col("value")).alias("_text"))
    return parse_ride_lines(with_text, "_text", keep=["partition", "offset", "value"])


def decoded_rides(parsed: DataFrame) -> DataFrame:
    """partition, offset and the eight ride columns of valid messages."""
    return parsed.filter("valid").select("partition", "offset", *RIDE_MESSAGE_COLUMNS)


def undecodable(parsed: DataFrame) -> DataFrame:
    """partition, offset and raw value of messages that do not decode."""
    return parsed.filter(~F.col("valid")).select("partition", "offset", "value")


def ride_messages(rides: DataFrame) -> DataFrame:
    """One UTF-8 ``value`` per ride event: its eight-field CSV line."""
    return rides.select(F.encode(codec.ride_line(), "UTF-8").alias("value"))


def place_messages(places: DataFrame, *extra: str) -> DataFrame:
    """One ``PopularPlace{...}`` value per popular place (plus ``extra`` columns)."""
    text = codec.popular_place_text(F.col("lon"), F.col("lat"), F.col("is_start"),
                                    F.col("window_end_ms"), F.col("n"))
    return places.select(*extra, F.encode(text, "UTF-8").alias("value"))


def prediction_messages(predictions: DataFrame) -> DataFrame:
    """One ``Prediction{ride={...}, ...}`` value per predicted pickup (-1 for null)."""
    text = codec.prediction_text(codec.ride_line(), F.col("predicted_minutes"))
    return predictions.select(F.encode(text, "UTF-8").alias("value"))
