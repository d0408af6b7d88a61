"""Column expressions: sender address, send-time month, tokenizer, grid, float text."""

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kestrel.functions import codec, geo
from kestrel.functions.mail import is_valid_sent_at, month_or_fail, sender_address
from kestrel.functions.text import words


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sender_address_cases(spark):
    cases = {
        "A <a@x>": "a@x", "A <a@x": "a@x", "<x> <b@y>": "b@y", "<a>b>": "a>b",
        "a@x": "", "A <": "", "<>": "", "a>b": "", "": "", "A <a@x> ": "a@x",
        "Bot <ISSUES-BOT@tracker.example.org>": "ISSUES-BOT@tracker.example.org", "multi\nline <m@x>\n": "m@x",
        None: None,
    }
    got = one_col(spark, list(cases), sender_address)
    assert got == list(cases.values())


def test_sent_at_validation(spark):
    good = ["2015-01-02-03:04:05", "2024-02-29-23:59:59"]
    bad = ["2015-02-30-10:00:00", "2015-01-31-24:00:00", "2015-13-01-00:00:00", "2015-1-2-03:04:05",
           "2015-01-02-03:60:05", "2015-01-02 03:04:05", "", " 2015-01-02-03:04:05", "2023-02-29-00:00:00",
           "2015-01-02-03:04:05\n", None]
    assert one_col(spark, good + bad, is_valid_sent_at) == [True] * len(good) + [False] * len(bad)
    assert one_col(spark, good, month_or_fail) == ["2015-01", "2024-02"]


@pytest.mark.parametrize("bad", ["2015-02-30-10:00:00", "2015-01-31-24:00:00", None])
def test_invalid_sent_at_fails_the_job(spark, bad):
    with pytest.raises(PySparkException):
        one_col(spark, ["2015-01-02-03:04:05", bad], month_or_fail)


def test_words_cases(spark):
    lines = ["It's a_b--Café 42", "'tis", "", "   \t", None, "THE the The", "Straße ﬁx Kelvin", "xİy"]
    got = one_col(spark, lines, words)
    assert got == [["it", "s", "a_b", "caf", "42"], ["tis"], [], [], [], ["the", "the", "the"],
                   ["stra", "e", "x", "kelvin"], ["xi", "y"]]


def python_words(line):
    import re
    return [w for w in re.split(r"[^a-z0-9_]+", line.lower()) if w] if line is not None else []


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ_9 -'\t\nÉéİKKß漢😀.")), max_size=30),
                min_size=1, max_size=8))
def test_words_match_python(spark, lines):
    assert one_col(spark, lines, words) == [python_words(x) for x in lines]


def as_float(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def test_float_text_cases(spark):
    values = [-73.999, 40.741, 0.0, -74.3, 40.64368, 40.7109375, 1.0, -0.5, 123456.7, None, 7.5e-31]
    got = one_col(spark, values, codec.float_text, "float")
    assert got[:-1] == ["-73.999", "40.741", "0.0", "-74.3", "40.64368", "40.710938", "1.0", "-0.5", "123456.7", None]
    assert got[-1].startswith("0.0000000000") and "e" not in got[-1].lower()
    assert as_float(float(got[-1])) == as_float(7.5e-31)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-180, max_value=180, width=32), min_size=1, max_size=60))
def test_float_text_reads_back(spark, values):
    texts = one_col(spark, values, codec.float_text, "float")
    for v, t in zip(values, texts):
        assert as_float(float(t)) == as_float(v)
        assert "." in t and "e" not in t.lower()
        fraction = t.split(".")[1]
        if len(fraction) > 1 and abs(v) >= 1e-3:
            # one digit fewer, rounded either way, no longer reads back
            cut = len(fraction) - 1
            for cand in (f"{float(t):.{cut}f}", t[:-1]):
                assert as_float(float(cand)) != as_float(v)


def test_area_and_cells(spark):
    df = spark.createDataFrame(
        [(-74.3, 40.45), (-74.2999, 40.4501), (-73.7, 40.5), (-73.7001, 40.9499), (0.0, 0.0), (None, 40.5),
         (-73.999, 40.741)], "lon float, lat float")
    got = df.select(geo.inside(F.col("lon"), F.col("lat")), geo.cell(F.col("lon"), F.col("lat"))).collect()
    inside = [r[0] for r in got]
    cells = [r[1] for r in got]
    # a float -74.3 is slightly west of -74.30 and so outside
    assert inside == [False, True, False, True, False, False, True]
    assert cells[1] == 0 and cells[3] == 299 + 300 * 249
    assert cells[6] == 150 + 300 * 145
    centres = spark.createDataFrame([(cells[6],)], "c int").select(
        geo.cell_center_lon(F.col("c")), geo.cell_center_lat(F.col("c"))).first()
    assert (round(centres[0], 3), round(centres[1], 3)) == (-73.999, 40.741)


def test_trip_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame([(59_999,), (60_000,), (-90_000,), (3_600_000,)], "ms long").select(
        F.timestamp_millis(F.lit(0)).alias("s"), F.timestamp_millis(F.col("ms")).alias("e"))
    assert [r[0] for r in df.select(geo.trip_minutes(F.col("s"), F.col("e"))).collect()] == [0, 1, -1, 60]


def test_absurd_coordinates_give_null_distance(spark):
    df = spark.createDataFrame([(3.0e38, 40.5, -73.9, 40.6), (-73.95, 40.5, -73.9, 40.6)],
                               "a float, b float, c float, d float")
    dx, dy = geo.trip_dx_dy(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    got = [r[0] for r in df.select(geo.distance_m(dx, dy)).collect()]
    assert got[0] is None and 4000 < got[1] < 12000
