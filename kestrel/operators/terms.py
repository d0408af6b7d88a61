"""What a month's mails are about, told by the words that set them apart."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.mail import DEFAULT_BOTS
from kestrel.functions.text import words
from kestrel.operators.mail import drop_bots_by_month


def monthly_key_terms(mails: DataFrame, k: int = 20, bots: Iterable[str] = DEFAULT_BOTS) -> DataFrame:
    """month, rank, word, mails, score: the ``k`` words that most set a month apart.

    A word is expected in as large a share of a month's mails as of all mails.  Its score
    is the log-likelihood ratio of the mails that hold it against that expectation, and only
    words in more mails than expected qualify; ties are broken by the word.  A word
    counts once per mail, copies of a mail count again, and bots' mails not at all.  A null
    or invalid send time fails the job, also on a bot's mail."""
    people = drop_bots_by_month(mails, bots)
    months = people.groupBy("month").agg(F.count("*").alias("of_month"))  # reads no bodies
    months = months.withColumn("of_all", F.sum("of_month").over(Window.partitionBy(F.lit(0))))  # one row per month
    counts = (people.select("month", F.explode(F.array_distinct(words(F.col("body")))).alias("word"))
              .groupBy("month", "word").agg(F.count("*").alias("mails")))
    # A word has one row per month here, however often it is used.
    everywhere = counts.withColumn("anywhere", F.sum("mails").over(Window.partitionBy("word")))
    expected = F.col("of_month") * F.col("anywhere").cast("double") / F.col("of_all")
    scored = (everywhere.join(months, "month").withColumn("expected", expected).where("mails > expected")
              .withColumn("score", F.col("mails") * F.log(F.col("mails") / F.col("expected")) - F.col("mails") + F.col("expected")))
    # Each task drops what can't be among its first k before a month's words meet.
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("month", "rank", "word", "mails", "score")
