"""Raw ride files: every line becomes an event or goes to quarantine (lines are made up)."""

import gzip
import os

from kestrel.plans.prediction import predict_to
from kestrel.plans.ride_files import ingest_ride_files_to
from kestrel.plans.rides import cleanse_rides_to
from kestrel.sources.rides import parse_ride_files, ride_table_lines

GOOD = ["1,true,1741305600000,,-73.99,40.7,-73.95,40.75,2,7,8", "1,false,1741305600000,1741306200000,-73.99,40.7,-73.95,40.75,2,7,8",
        "2,true,-1,,0,-0.5,,,0,-7,8", "1,true,1741305600000,,-73.99,40.7,-73.95,40.75,2,7,8"]
BAD = ["1,true,1741305600000,,-73.99,40.7,-73.95,40.75,2,7", "1,true,1741305600000,,-73.99,40.7,-73.95,40.75,2,7,8,9", "1;true;2", "n/a",
       "1,True,1741305600000,,-73.99,40.7,-73.95,40.75,2,7,8", ",true,1741305600000,,-73.99,40.7,-73.95,40.75,2,7,8", "1,true,,,-73.99,40.7,,,2,7,8",
       " 1,true,1741305600000,,-73.99,40.7,-73.95,40.75,2,7,8", "1,true,1741305600000,,-73.99,40.7,-73.95,40.75,2,7,8\r\r", "1,true,9223372036854776,,1,1,1,1,2,7,8",
       "1,true,1741305600000,,1e2,40.7,-73.95,40.75,2,7,8", "1,true,1741305600000,,+1,40.7,-73.95,40.75,2,7,8", "1,true,1,,1.,1,1,1,2,7,8", '1,true,1,,"1",1,1,1,2,7,8',
       "1,true,1,,1,1,1,1,2147483648,7,8", "1,true,1,,1,1,1,1,2,9223372036854775808,8", "1,true,1,," + "9" * 60 + ",1,1,1,2,7,8", "1,true,1,,1,1,1,1,2,7,٣"]


def test_every_line_is_an_event_or_quarantined(spark):
    content = "\n".join([GOOD[0], "", " \t", BAD[0], "\r"]) + "\r\n" + "\r\n".join(GOOD[1:] + BAD[1:])
    files = spark.createDataFrame([("f", content), ("empty", ""), ("last", GOOD[0] + "\n")], "file_name string, content string")
    found = parse_ride_files(ride_table_lines(files)).collect()
    assert sorted(r.line for r in found if r.valid) == sorted([*GOOD, GOOD[0]])
    # Of two carriage returns before a line feed, the first belongs to the line.
    assert sorted(r.line.rstrip("\r") for r in found if not r.valid) == sorted(b.rstrip("\r") for b in BAD)
    odd = next(r for r in found if r.ride_id == 2)
    assert odd.end_time is None and odd.end_lon is None and (odd.start_lon, odd.start_lat, odd.passenger_cnt, odd.taxi_id) == (0.0, -0.5, 0, -7)


def test_new_files_are_read_once_and_feed_the_ride_jobs(spark, scratch):
    incoming, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "out")
    os.makedirs(incoming)
    with open(f"{incoming}/a.csv", "w", newline="") as file:
        file.write("\r\n".join([*GOOD[:3], BAD[0]]))
    assert ingest_ride_files_to(spark, incoming, out).count() == 3
    with gzip.open(f"{incoming}/b.csv.gz", "wt") as file:
        file.write("\n".join([GOOD[3], BAD[3], ""]))
    rides = ingest_ride_files_to(spark, incoming, out)
    assert sorted(os.path.basename(r.file_name) for r in rides.collect()) == ["a.csv"] * 3 + ["b.csv.gz"]
    assert sorted(r.line for r in spark.read.parquet(f"{out}/quarantine").collect()) == sorted([BAD[0], BAD[3]])
    assert cleanse_rides_to(spark, f"{out}/rides/*", f"{out}/clean").count() == 3
    assert predict_to(spark, f"{out}/rides/*", f"{out}/predictions").count() == 3
