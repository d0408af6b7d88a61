"""Raw archive parsing: records, fields, quarantine, and the raw-file reader."""

import gzip
import os

from kestrel.plans.archive import ingest, ingest_archive_files
from kestrel.sources import archive

# Made-up archive text for the test.
ARCHIVE = (
    "<1>#|#2015-01-02-03:04:05#|#Ann <a@x>#|#hello#|#line one\nline two#|#null##//##"
    "<2>#|#2015-01-02-09:00:00#|#Bo <b@x>#|#Re: hello#|##|#<1>##//##\n"
    "<3>#|#2015-01-02-09:00:00#|#Bo <b@x>#|#short##//##"
    "  \n\t##//##"
    "<4>#|#2015-02-30-10:00:00#|#Bo <b@x>#|#s#|#b#|#null##//##"
    "<5>#|#2015-03-01-10:00:00#|#Cy <c@x>#|#s#|#body with #|# inside#|#<1>##//##"
    "<6>#|#2015-03-01-10:00:00#|##|##|##|#null"
)


def table(spark, files):
    return spark.createDataFrame(list(files.items()), "file_name string, content string")


def test_records_and_fields(spark, scratch):
    mails = ingest(archive.archive_table_records(table(spark, {"a.txt": ARCHIVE})), scratch)
    rows = {r["message_id"]: r for r in mails.collect()}
    assert sorted(rows) == ["<1>", "<2>", "<5>", "<6>"]
    assert rows["<1>"]["body"] == "line one\nline two"
    assert rows["<2>"]["body"] == "" and rows["<2>"]["reply_to"] == "<1>"
    assert rows["<5>"]["body"] == "body with " and rows["<5>"]["reply_to"] == " inside"
    assert rows["<6>"]["sender"] == "" and rows["<6>"]["reply_to"] == "null"
    quarantine = sorted((r["reason"], r["record"][:3]) for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert quarantine == [("bad_time", "<4>"), ("too_few_fields", "\n<3")]


def test_raw_files_match_table(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write(ARCHIVE)
    with gzip.open(os.path.join(folder, "b.txt.gz"), "wt", encoding="utf-8") as f:
        f.write(ARCHIVE + "##//##\n")
    from_files = ingest_archive_files(spark, folder, os.path.join(scratch, "out1"))
    from_table = ingest(archive.archive_table_records(table(spark, {"a": ARCHIVE, "b": ARCHIVE + "##//##\n"})),
                        os.path.join(scratch, "out2"))
    cols = ["message_id", "sent_at", "sender", "subject", "body", "reply_to"]
    assert sorted(map(tuple, from_files.select(cols).collect())) == sorted(map(tuple, from_table.select(cols).collect()))
    assert from_files.count() == 8
