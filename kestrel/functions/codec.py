"""Text codecs of the message topics, as column expressions.

Ride messages are one CSV line of eight fields::

    ride_id,is_start,start_ms,end_ms,start_lon,start_lat,end_lon,end_lat

with ``is_start`` written ``true``/``false``, times in epoch milliseconds and the
end time (and end coordinates) empty when null.  Popular places and predictions
are published as single-line text records (see ``popular_place_text`` and
``prediction_text``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fraction digits tried when writing a float in its shortest fixed-point form.  A
# float needing more (a magnitude below about 1e-5) is written with all the digits
# of its value instead; infinities and NaN keep the JVM's own float text.
_MAX_FRACTION_DIGITS = 12
# Fraction digits decided in double arithmetic for ordinary magnitudes (see float_text).
_FAST_DIGITS = 7

_INT = r"-?[0-9]+"
_DEC = r"-?[0-9]+(?:\.[0-9]+)?"
# One valid ride message: exactly eight fields, the end time and end point optional.
RIDE_LINE_PATTERN = (rf"^({_INT}),(true|false),({_INT}),({_INT})?,"
                     rf"({_DEC}),({_DEC}),({_DEC})?,({_DEC})?\z")
# One valid line of a ride file: the same fields, then passengers, cab and driver.
RIDE_FILE_PATTERN = RIDE_LINE_PATTERN.removesuffix(r"\z") + rf",({_INT}),({_INT}),({_INT})\z"


def _decimal_search(x: Column) -> Column:
    exact = x.cast("double").cast("decimal(38,18)")
    candidates = []
    for digits in range(1, _MAX_FRACTION_DIGITS + 1):
        rounded = F.bround(exact, digits).cast(f"decimal(38,{digits})")
        candidates.append(F.when(rounded.cast("float") == x, rounded.cast("string")))
    full = F.regexp_replace(F.format_string("%.60f", x.cast("double")), r"(\.[0-9]*?)0+\z", "$1")
    full = F.regexp_replace(full, r"\.\z", ".0")
    candidates.append(F.when(full.cast("float") == x, full))
    candidates.append(x.cast("string"))
    return F.coalesce(*candidates)


def float_text(x: Column) -> Column:
    """Shortest fixed-point decimal, with at least one fraction digit, that reads back
    as the same FLOAT (``-73.999``, ``40.64368``, ``0.0``).  Null stays null.

    The answer is the float's value rounded half-to-even to the fewest fraction
    digits that still read back as the float.  For magnitudes in [1e-3, 1e6) and up
    to 7 digits this is decided in double arithmetic, which is exact there: a
    float has at most 24 significant bits, so x * 10^d (d <= 7) is far enough from
    any half-integer it is not equal to for its double rounding not to matter.
    Other values use the same search on exact decimals.
    """
    wide = x.cast("double")
    size = F.abs(wide)
    ordinary = (size >= F.lit(1e-3)) & (size < F.lit(1e6))
    quick = []
    for digits in range(1, _FAST_DIGITS + 1):
        scale = float(10 ** digits)
        value = F.rint(wide * F.lit(scale)) / F.lit(scale)
        quick.append(F.when(value.cast("float") == x, F.format_string(f"%.{digits}f", value)))
    zero = F.when(wide == F.lit(0.0), F.lit("0.0"))
    return F.when(x.isNotNull(), F.coalesce(zero, F.when(ordinary, F.coalesce(*quick)), _decimal_search(x)))


def _opt(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def ride_line(df_prefix: str = "") -> Column:
    """The CSV line of a ride event built from the standard ride columns."""
    def c(name: str) -> Column:
        return F.col(df_prefix + name)

    fields = [
        c("ride_id").cast("string"),
        F.when(c("is_start"), F.lit("true")).otherwise(F.lit("false")),
        F.unix_millis(c("start_time")).cast("string"),
        _opt(F.unix_millis(c("end_time")).cast("string")),
        _opt(float_text(c("start_lon"))),
        _opt(float_text(c("start_lat"))),
        _opt(float_text(c("end_lon"))),
        _opt(float_text(c("end_lat"))),
    ]
    return F.concat_ws(",", *fields)


def utf8_text(value: Column) -> Column:
    """The text of a binary message value, or null when it is not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


_MAX_MILLIS = (2**63 - 1) // 1000


def ride_fields(text: Column) -> dict[str, Column]:
    """Typed ride columns parsed from a message text matching ``RIDE_LINE_PATTERN``.

    Empty fields become null; times become instants; coordinates are parsed
    directly to the nearest FLOAT.  Numbers out of range give null.
    """
    fields = F.split(text, ",", -1)

    def value(i: int) -> Column:
        return F.get(fields, i)

    def instant(i: int) -> Column:
        ms = value(i).try_cast("bigint")  # null beyond what a timestamp in microseconds can hold
        return F.timestamp_millis(F.when(ms.between(-_MAX_MILLIS, _MAX_MILLIS), ms))

    return {
        "ride_id": value(0).try_cast("bigint"),
        "is_start": value(1) == F.lit("true"),
        "start_time": instant(2),
        "end_time": instant(3),
        "start_lon": value(4).try_cast("float"),
        "start_lat": value(5).try_cast("float"),
        "end_lon": value(6).try_cast("float"),
        "end_lat": value(7).try_cast("float"),
    }


def ride_file_fields(line: Column) -> dict[str, Column]:
    """Typed columns of a ride-file line matching ``RIDE_FILE_PATTERN``; numbers out of
    range give null."""
    fields = F.split(line, ",", -1)

    def value(i: int) -> Column:
        return F.get(fields, i)

    def instant(i: int) -> Column:
        ms = value(i).try_cast("bigint")
        return F.timestamp_millis(F.when(ms.between(-_MAX_MILLIS, _MAX_MILLIS), ms))

    def degrees(i: int) -> Column:
        number = value(i).try_cast("float")
        return F.when(F.abs(number) < float("inf"), number)

    return {
        "ride_id": value(0).try_cast("bigint"), "is_start": value(1) == "true",
        "start_time": instant(2), "end_time": instant(3),
        "start_lon": degrees(4), "start_lat": degrees(5), "end_lon": degrees(6), "end_lat": degrees(7),
        "passenger_cnt": value(8).try_cast("int"), "taxi_id": value(9).try_cast("bigint"), "driver_id": value(10).try_cast("bigint"),
    }


def popular_place_text(lon: Column, lat: Column, is_start: Column, window_end_ms: Column,
                       n: Column) -> Column:
    """``PopularPlace{longitude=.., latitude=.., isStart=.., processTime=<s>, count=..}``.

    ``processTime`` is the window end in whole epoch seconds, whatever the time zone.
    """
    seconds = F.call_function("div", window_end_ms, F.lit(1000))
    return F.concat(
        F.lit("PopularPlace{longitude="), float_text(lon),
        F.lit(", latitude="), float_text(lat),
        F.lit(", isStart="), F.when(is_start, F.lit("true")).otherwise(F.lit("false")),
        F.lit(", processTime="), seconds.cast("string"),
        F.lit(", count="), n.cast("string"),
        F.lit("}"))


def prediction_text(ride: Column, predicted_minutes: Column) -> Column:
    """``Prediction{ride={<ride line>}, predictedTimeTravelInMinutes=<m>}``; -1 for null."""
    minutes = F.coalesce(predicted_minutes.cast("string"), F.lit("-1"))
    return F.concat(F.lit("Prediction{ride={"), ride, F.lit("}, predictedTimeTravelInMinutes="),
                    minutes, F.lit("}"))
