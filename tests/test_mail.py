"""Mail reports on small hand-built mail tables (addresses are made up for the test)."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from kestrel.operators import mail as ops
from kestrel.operators import threads
from kestrel.schemas import MAIL

BOT = "issues-bot@tracker.example.org"


def mails(spark, rows):
    full = [(m, s, snd, "subj", "body", r) for m, s, snd, r in rows]
    return spark.createDataFrame(full, MAIL)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v or 0) for v in r))


def test_reply_graph_cases(spark):
    df = mails(spark, [
        ("<a1>", "2015-01-01-00:00:00", "A <a@x>", "null"),
        ("<a2>", "2015-01-01-00:00:00", "A. <a@x>", "null"),
        ("<b1>", "2015-01-02-00:00:00", "B <b@x>", "<a1>"),
        ("<b2>", "2015-01-02-00:00:00", "B <b@x>", "<a2>"),
        ("<b3>", "2015-01-02-00:00:00", "B <b@x>", "<b3>"),        # self-reply
        ("<bot>", "2015-01-02-00:00:00", f"Bot <{BOT}>", "null"),
        ("<b4>", "2015-01-02-00:00:00", "B <b@x>", "<bot>"),       # reply to a bot
        ("<b5>", "2015-01-02-00:00:00", "B <b@x>", "<missing>"),   # unknown parent
        ("<n1>", "2015-02-02-00:00:00", None, "<a1>"),             # null sender stays
    ])
    assert set(map(tuple, ops.reply_graph(df).collect())) == {("b@x", "a@x", 2), ("b@x", "b@x", 1), (None, "a@x", 1)}
    degrees = {r["address"]: (r["replies_sent"], r["replies_received"]) for r in ops.reply_degrees(df).collect()}
    assert degrees == {"b@x": (3, 1), "a@x": (0, 3), None: (1, 0)}
    pairs = ops.reply_pairs(df).collect()
    assert len(pairs) == 4 and any(p["reply_id"] == p["parent_id"] == "<b3>" for p in pairs)
    monthly = as_set(ops.monthly_reply_graph(df).select("month", "replier", "n"))
    assert ("2015-02", None, 1) in monthly


def test_duplicate_ids_multiply_reply_counts(spark):
    df = mails(spark, [
        ("<p>", "2015-01-01-00:00:00", "P <p@x>", "null"),
        ("<p>", "2015-01-01-00:00:00", "P <p@x>", "null"),       # exact copy
        ("<r>", "2015-01-02-00:00:00", "R <r@x>", "<p>"),
        ("<r>", "2015-01-02-00:00:00", "R <r@x>", "<p>"),
    ])
    assert as_set(ops.reply_graph(df)) == [("r@x", "p@x", 4)]
    assert len(ops.reply_pairs(df).collect()) == 4
    dup = {r["message_id"]: (r["copies"], r["versions"]) for r in ops.duplicate_message_ids(df).collect()}
    assert dup == {"<p>": (2, 1), "<r>": (2, 1)}


def test_monthly_counts_keep_raw_senders_and_ties(spark):
    df = mails(spark, [
        ("<1>", "2015-01-01-00:00:00", "Ann <a@x>", "null"),
        ("<2>", "2015-01-02-00:00:00", "A. <a@x>", "null"),
        ("<3>", "2015-01-03-00:00:00", "Bo <b@x>", "null"),
        ("<4>", "2015-01-04-00:00:00", "Bo <b@x>", "null"),
        ("<5>", "2015-01-05-00:00:00", "C <c@x>", "null"),
        ("<6>", "2015-01-05-00:00:00", f"Bot <{BOT}>", "null"),
        ("<7>", "2015-01-05-00:00:00", f"Bot <{BOT}>", "null"),
        ("<8>", "2015-01-05-00:00:00", f"Bot <{BOT}>", "null"),
        ("<9>", "2015-02-05-00:00:00", "bare@x", "null"),
    ])
    raw = {(r["month"], r["sender"]): r["n"] for r in ops.monthly_mail_counts(df).collect()}
    assert raw[("2015-01", "Ann <a@x>")] == 1 and raw[("2015-01", "A. <a@x>")] == 1
    assert raw[("2015-01", f"Bot <{BOT}>")] == 3
    top = [tuple(r) for r in ops.top_sender_per_month(df).collect()]
    assert top == [("2015-01", "a@x", 2), ("2015-01", "b@x", 2), ("2015-02", "", 1)]
    assert as_set(ops.monthly_max_counts(df)) == [("2015-01", 2), ("2015-02", 1)]


def test_bad_month_fails(spark):
    df = mails(spark, [("<1>", "2015-02-30-10:00:00", "A <a@x>", "null")])
    with pytest.raises(PySparkException):
        ops.monthly_mail_counts(df).collect()


@pytest.mark.parametrize("report", [ops.monthly_address_counts, ops.monthly_max_counts, ops.top_sender_per_month,
                                    ops.monthly_reply_graph, ops.sender_activity_spans])
@pytest.mark.parametrize("sender", [f"Bot <{BOT}>", "A <a@x>"])
def test_bad_month_fails_whoever_wrote(spark, report, sender):
    df = mails(spark, [("<1>", "2015-01-01-00:00:00", "A <a@x>", "null"), ("<2>", "2015-02-30-00:00:00", sender, None)])
    with pytest.raises((PySparkException, Py4JJavaError), match="invalid sent_at"):
        report(df).collect()


def test_copies_and_versions_of_an_id(spark):
    df = mails(spark, [("<1>", "2015-01-01-00:00:00", "A <a@x>", "null"), ("<1>", "2015-01-01-00:00:00", "A <a@x>", "null"),
                       ("<1>", "2015-01-02-00:00:00", "B <b@x>", "null"), ("<2>", "2015-01-01-00:00:00", "A <a@x>", "null")])
    assert as_set(ops.duplicate_message_ids(df)) == [("<1>", 3, 2)]


def test_orphans(spark):
    df = mails(spark, [
        ("<1>", "2015-01-01-00:00:00", "A <a@x>", "null"),
        ("<2>", "2015-01-01-00:00:00", "A <a@x>", "<1>"),
        ("<3>", "2015-01-01-00:00:00", "A <a@x>", "<gone>"),
        ("<3>", "2015-01-01-00:00:00", "A <a@x>", "<gone>"),
        ("<4>", "2015-01-01-00:00:00", "A <a@x>", ""),
        ("<5>", "2015-01-01-00:00:00", "A <a@x>", None),
        ("<6>", "2015-01-01-00:00:00", "A <a@x>", "<6>"),
    ])
    assert [r["message_id"] for r in ops.orphan_replies(df).collect()] == ["<3>", "<3>"]


def brute_roots(rows):
    ids = {m for m, _, _, _ in rows}
    parent = {}
    for m, _, _, r in rows:
        if r is not None and r != m and r in ids:
            parent[m] = min(parent.get(m, r), r)
    out = {}
    for m in ids:
        path, cur = [m], m
        while cur in parent:
            cur = parent[cur]
            if cur in path:
                cur = None
                break
            path.append(cur)
        out[m] = (cur, len(path) - 1) if cur is not None else (None, None)
    return out


def test_thread_roots_with_cycles_and_long_chains(spark):
    rows = [("<r>", "2015-01-01-00:00:00", "A <a@x>", "null")]
    rows += [(f"<c{i}>", "2015-01-01-00:00:00", "A <a@x>", f"<c{i - 1}>" if i else "<r>") for i in range(40)]
    rows += [("<x>", "2015-01-01-00:00:00", "A <a@x>", "<y>"), ("<y>", "2015-01-01-00:00:00", "A <a@x>", "<x>"),
             ("<z>", "2015-01-01-00:00:00", "A <a@x>", "<y>"),             # hangs below a cycle
             ("<s>", "2015-01-01-00:00:00", "A <a@x>", "<s>"),             # self-reply is a root
             ("<m>", "2015-01-01-00:00:00", "A <a@x>", "<c5>"),
             ("<m>", "2015-01-01-00:00:00", "A <a@x>", "<c1>"),            # smallest parent wins
             ("<u>", "2015-01-01-00:00:00", "A <a@x>", "<unknown>")]
    df = mails(spark, rows)
    got = {r["message_id"]: (r["root_id"], r["depth"]) for r in threads.thread_roots(df).collect()}
    assert got == brute_roots(rows)
    assert got["<c39>"] == ("<r>", 40) and got["<z>"] == (None, None) and got["<m>"] == ("<r>", 3)
    sizes = {r["root_id"]: (r["mails"], r["max_depth"]) for r in threads.thread_sizes(df).collect()}
    assert sizes["<r>"] == (42, 40) and sizes["<s>"] == (1, 0)


def test_cleaned_mails_keep_everybody_but_bots(spark):
    df = mails(spark, [("<1>", "2015-01-01-00:00:00", "A <a@x>", "null"), ("<2>", "not a time", f"Bot <{BOT}>", "null"), ("<3>", "2015-01-01-00:00:00", BOT, ""),
                       ("<4>", "2015-01-01-00:00:00", None, "<1>"), ("<5>", "2015-01-01-00:00:00", f"Bot <{BOT.upper()}>", None)])
    assert {r.message_id: (r.sender, r.reply_to) for r in ops.mails_without_bots(df).collect()} == {
        "<1>": ("a@x", "null"), "<3>": ("", ""), "<4>": (None, "<1>"), "<5>": (BOT.upper(), None)}
