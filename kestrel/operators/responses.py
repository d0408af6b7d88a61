"""How fast new threads of the mailing list get an answer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.mail import DEFAULT_BOTS, SENT_AT_FORMAT
from kestrel.operators.mail import drop_bots_by_month
from kestrel.operators.scan import running


def lower_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group``, n and the exact ``median`` of whole numbers, the lower of two middle ones.

    Equal values are counted first, so what a group gathers are its different values."""
    counts = values.groupBy(group, value).agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(group).orderBy(value))
    total = F.sum("n").over(Window.partitionBy(group))
    return (counts.select(group, value, up_to.alias("up_to"), total.alias("total")).where("2 * up_to >= total")
            .groupBy(group).agg(F.max("total").alias("n"), F.min(value).alias("median")))


def first_answers(openers: DataFrame, replies: DataFrame) -> DataFrame:
    """The openers with ``answered_at``: when somebody else first replied, at ``t`` or
    later; null if nobody did.

    Both tables have ``id``, ``name`` and ``t``, none null; the openers may have more.  No
    opener meets its replies one by one.  Going back in time, every reply knows the one
    after it, and whether that is somebody else's.  An opener then looks at the next reply.
    If it is the opener's own, the next reply after which the name changes tells when."""
    back = (-F.col("t")).alias("back")
    place = F.struct("back", "name")  # greatest for the earliest reply
    replies = running(replies.distinct().select("id", "name", back), ["id"], ["back", "name"], {"later": ("max", place)})
    others = replies.select("id", "name", "back", F.lit(False).alias("opens"), F.when(F.col("later.name") != F.col("name"), -F.col("later.back")).alias("turns_at"))
    line = others.unionByName(openers.withColumns({"back": back, "opens": F.lit(True)}), allowMissingColumns=True)
    seen = running(line, ["id"], ["back", "opens", "name"], {  # replies at the opener's own time count
        "next": ("max", F.when(~F.col("opens"), place)),
        "turn": ("max", F.when(F.col("turns_at").isNotNull(), F.struct("back", "name", "turns_at")))})
    answered_at = F.when(F.col("next.name") != F.col("name"), -F.col("next.back")).otherwise(F.col("turn.turns_at"))
    return seen.where("opens").select(*openers.columns, answered_at.alias("answered_at"))


def _content(*columns: str) -> Column:
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def thread_response_times(mails: DataFrame, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """month, openers, answered, median_minutes: how many threads were opened, how many got
    an answer from another address, and the median wait for the first one.

    Bots neither open nor answer.  Exact copies of a mail count once.  A null or invalid
    send time fails the job, also on a bot's mail."""
    sent = F.unix_seconds(F.to_timestamp("sent_at", SENT_AT_FORMAT))
    name = F.coalesce(F.concat(F.lit("="), "sender"), F.lit(""))  # a null address is one as well
    raw = mails.withColumn("_copy", _content("sender", "subject", "body", "reply_to"))
    people = drop_bots_by_month(raw, bots).select("message_id", name.alias("name"), sent.alias("t"), "month", "reply_to", "_copy")
    opens = F.col("reply_to").isNull() | F.col("reply_to").isin("", "null")
    openers = people.where(opens).dropDuplicates(["message_id", "t", "_copy"]).select(F.col("message_id").alias("id"), "name", "t", "month")
    replies = people.where("reply_to is not null").select(F.col("reply_to").alias("id"), "name", "t")
    waits = first_answers(openers, replies).select("month", F.floor((F.col("answered_at") - F.col("t")) / 60).alias("minutes"))
    medians = lower_median(waits.where("minutes is not null"), "month", "minutes").select("month", F.col("median").alias("median_minutes"))
    return waits.groupBy("month").agg(F.count("*").alias("openers"), F.count("minutes").alias("answered")).join(medians, "month", "left")
