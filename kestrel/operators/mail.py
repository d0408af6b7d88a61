"""Mailing-list reports: monthly activity, top senders and the reply graph.

All transforms take mail rows with the columns message_id, sent_at, sender,
subject, body and reply_to.  Months come from the strict send-time text and a
bad send time fails the job; senders are reduced to addresses where a report is
about people, and the bots are dropped there on both sides of every reply.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.mail import DEFAULT_BOTS, fail_on_sent_at, is_bot, is_valid_sent_at, month_or_fail, sender_address


def with_month(mails: DataFrame) -> DataFrame:
    """Adds ``month`` (yyyy-MM); the job fails on any null or invalid send time."""
    return mails.withColumn("month", month_or_fail(F.col("sent_at")))


def mail_months(mails: DataFrame) -> DataFrame:
    """message_id, sent_at and month of every mail."""
    return mails.select("message_id", "sent_at", month_or_fail(F.col("sent_at")).alias("month"))


def with_address(mails: DataFrame) -> DataFrame:
    """Replaces ``sender`` by its address (see ``sender_address``)."""
    return mails.withColumn("sender", sender_address(F.col("sender")))


def drop_bots(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """Removes mails whose (already reduced) sender is a bot; null senders stay."""
    return mails.filter(~is_bot(F.col("sender"), bots))


def mails_without_bots(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """The mail rows with senders reduced to addresses and bot mails removed."""
    return drop_bots(with_address(mails), bots)


def drop_bots_by_month(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """Mails with month and sender address, without bots; an invalid send time fails the
    job on a bot's mail too.

    The check and the bot test are one condition: as two, Spark may drop the bots first
    and never see their send times."""
    keep = (F.when(is_valid_sent_at(F.col("sent_at")), ~is_bot(sender_address(F.col("sender")), bots))
            .otherwise(fail_on_sent_at(F.col("sent_at")).cast("boolean")))
    return with_address(with_month(mails.filter(keep)))


def sender_addresses(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """sender, address and is_bot for every distinct non-null raw sender string."""
    senders = mails.select("sender").filter(F.col("sender").isNotNull()).distinct()
    address = sender_address(F.col("sender"))
    return senders.select("sender", address.alias("address"), is_bot(address, bots).alias("is_bot"))


def monthly_mail_counts(mails: DataFrame) -> DataFrame:
    """month, raw sender and n: bots and display names kept, null its own group."""
    return with_month(mails).groupBy("month", "sender").agg(F.count(F.lit(1)).alias("n"))


def monthly_address_counts(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """month, sender address and n after removing bots; null and '' are groups."""
    return (drop_bots_by_month(mails, bots).groupBy("month", "sender").agg(F.count(F.lit(1)).alias("n")))


def sender_activity_spans(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """sender, first_month, last_month, n: when each non-bot address wrote to the list."""
    return drop_bots_by_month(mails, bots).groupBy("sender").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("n"))


def newcomer_retention(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """first_month, months_later, newcomers, active: how many of the addresses that first
    wrote in a month still wrote that many months later.

    Months in which none of them wrote have no row.  An address is reduced to the months
    in which it wrote before anything else happens, so a busy one weighs no more."""
    written = drop_bots_by_month(mails, bots).groupBy("sender").agg(F.collect_set("month").alias("months"))
    active = (written.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
              .groupBy("first_month", "month").agg(F.count("*").alias("active")))
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    newcomers = F.max(F.when(F.col("month") == F.col("first_month"), F.col("active"))).over(Window.partitionBy("first_month"))
    return active.select("first_month", (number("month") - number("first_month")).alias("months_later"),
                         newcomers.alias("newcomers"), "active")


def monthly_max_counts(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """month and max_count, the most mails any one non-bot address sent that month."""
    return (monthly_address_counts(mails, bots)
            .groupBy("month").agg(F.max("n").alias("max_count")))


def top_sender_per_month(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """Every (month, address) whose count equals the month's largest, in month order.

    The monthly maxima (one row per month) are joined back to the counts on month
    and count, so no month's senders are ever gathered into one task.
    """
    counts = monthly_address_counts(mails, bots)
    maxima = counts.groupBy("month").agg(F.max("n").alias("max_count"))
    top = counts.withColumnRenamed("n", "max_count").join(maxima, ["month", "max_count"])
    return top.select("month", "sender", "max_count").orderBy("month", F.asc_nulls_first("sender"))


def approx_distinct_senders_per_month(mails: DataFrame, rsd: float = 0.01) -> DataFrame:
    """month and distinct_senders, a HyperLogLog++ estimate of distinct addresses
    (bots included, null addresses not counted)."""
    return (with_address(with_month(mails)).groupBy("month")
            .agg(F.approx_count_distinct("sender", rsd).cast("bigint").alias("distinct_senders")))


# -- replies -----------------------------------------------------------------------

def _reply_sides(mails: DataFrame, bots: Iterable[str], extra: list[str] | None = None):
    clean = mails_without_bots(mails, bots)
    extra = extra or []
    replies = clean.select(F.col("reply_to"), F.col("sender").alias("replier"),
                           F.col("message_id").alias("reply_id"), *extra)
    parents = clean.select(F.col("message_id").alias("parent_id"), F.col("sender").alias("author"))
    return replies, parents


def reply_pairs(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """reply_id, parent_id, replier, author: one row per (reply, parent) match.

    Equi-join on reply_to = message_id with bots removed on both sides; copies and
    reused ids multiply rows, self-replies appear with reply_id = parent_id.  A hot
    parent is split across tasks by the adaptive skew-join handling.
    """
    replies, parents = _reply_sides(mails, bots)
    pairs = replies.join(parents, replies["reply_to"] == parents["parent_id"])
    return pairs.select("reply_id", "parent_id", "replier", "author")


def _edge_counts(replies: DataFrame, parents: DataFrame, keys: list[str]) -> DataFrame:
    # Pre-aggregate both sides by join key before the join: a parent with many
    # replies shrinks to one row per distinct replier, and copies to one row.
    left = replies.groupBy("reply_to", *keys).agg(F.count(F.lit(1)).alias("a"))
    right = parents.groupBy("parent_id", "author").agg(F.count(F.lit(1)).alias("b"))
    joined = left.join(right, left["reply_to"] == right["parent_id"])
    return joined.groupBy(*keys, "author").agg(F.sum(F.col("a") * F.col("b")).alias("n"))


def reply_graph(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """replier, author, n: how often one address replied to another, bots excluded."""
    replies, parents = _reply_sides(mails, bots)
    return _edge_counts(replies, parents, ["replier"]).select("replier", "author", "n")


def monthly_reply_graph(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """month (of the reply), replier, author, n."""
    # Parents' ids are never null, so their side checks the send time of every mail.
    checked = mails.filter(F.when(is_valid_sent_at(F.col("sent_at")), F.lit(True))
                           .otherwise(fail_on_sent_at(F.col("sent_at")).cast("boolean")))
    replies, parents = _reply_sides(with_month(checked), bots, ["month"])
    return _edge_counts(replies, parents, ["month", "replier"]).select("month", "replier", "author", "n")


def reply_degrees(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """address, replies_sent, replies_received over the reply graph (no join needed)."""
    edges = reply_graph(mails, bots)
    sent = edges.select(F.col("replier").alias("address"), F.col("n").alias("s"), F.lit(0).cast("bigint").alias("r"))
    got = edges.select(F.col("author").alias("address"), F.lit(0).cast("bigint").alias("s"), F.col("n").alias("r"))
    return (sent.unionByName(got).groupBy("address")
            .agg(F.sum("s").alias("replies_sent"), F.sum("r").alias("replies_received")))


# -- data quality ------------------------------------------------------------------

def duplicate_message_ids(mails: DataFrame) -> DataFrame:
    """message_id, copies (rows with it) and versions (distinct rows among them)."""
    # Only mails whose id repeats are compared as a whole; the others stay where they are.
    copies = (mails.groupBy("message_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2))
    versions = (mails.join(copies.select("message_id"), "message_id", "left_semi").distinct()
                .groupBy("message_id").agg(F.count(F.lit(1)).alias("versions")))
    return copies.join(versions, "message_id")


def orphan_replies(mails: DataFrame) -> DataFrame:
    """message_id, sender, reply_to of mails replying to an id absent from the archive."""
    replies = mails.filter(F.col("reply_to").isNotNull() & (F.col("reply_to") != "")
                           & (F.col("reply_to") != "null"))
    ids = mails.select(F.col("message_id").alias("_id"))
    return (replies.join(ids, replies["reply_to"] == ids["_id"], "left_anti")
            .select("message_id", "sender", "reply_to"))
