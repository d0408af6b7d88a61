"""Jobs over the parsed mail table (``mail_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import mail as ops
from kestrel.operators import ranking, responses, terms, threads
from kestrel.session import fresh_dir, prepare
from kestrel.sinks.tables import write_table
from kestrel.sources.tables import read_table

MAILS = "mail_messages"


def _mails(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, MAILS)


def monthly_mail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """month, raw sender, n - written as a table."""
    return write_table(ops.monthly_mail_counts(_mails(spark, data_dir)),
                       fresh_dir(spark, "monthly_mail_counts"))


def reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """replier, author, n - written as a table."""
    return write_table(ops.reply_graph(_mails(spark, data_dir)), fresh_dir(spark, "reply_graph"))


def top_sender_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """month, sender address, max_count in month order, ties kept."""
    return ops.top_sender_per_month(_mails(spark, data_dir))


def sender_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """sender, address, is_bot for every distinct raw sender string."""
    return ops.sender_addresses(_mails(spark, data_dir))


def mails_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned mail table (addresses, no bots) - written as a table."""
    return write_table(ops.mails_without_bots(_mails(spark, data_dir)),
                       fresh_dir(spark, "mails_without_bots"))


def mail_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """message_id, sent_at, month of every mail; an invalid send time fails the job."""
    return ops.mail_months(_mails(spark, data_dir))


def reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """reply_id, parent_id, replier, author for every reply matched to its parent."""
    return ops.reply_pairs(_mails(spark, data_dir))


def monthly_address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """month, sender address, n with bots removed."""
    return ops.monthly_address_counts(_mails(spark, data_dir))


def monthly_max_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """month, max_count: the most mails one non-bot address sent that month."""
    return ops.monthly_max_counts(_mails(spark, data_dir))


def sender_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """sender, first_month, last_month, n for every non-bot address."""
    return ops.sender_activity_spans(_mails(spark, data_dir))


def monthly_reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """month of the reply, replier, author, n."""
    return ops.monthly_reply_graph(_mails(spark, data_dir))


def reply_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """address, replies_sent, replies_received over the reply graph."""
    return ops.reply_degrees(_mails(spark, data_dir))


def duplicate_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """message_id, copies, versions for ids found on more than one row."""
    return ops.duplicate_message_ids(_mails(spark, data_dir))


def orphan_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """message_id, sender, reply_to of mails whose parent is not in the archive."""
    return ops.orphan_replies(_mails(spark, data_dir))


def approx_distinct_senders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """month, distinct_senders: a HyperLogLog++ estimate of distinct addresses."""
    return ops.approx_distinct_senders_per_month(_mails(spark, data_dir))


def mail_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """message_id, root_id, depth by pointer jumping over reply links."""
    return threads.thread_roots(_mails(spark, data_dir))


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """root_id, mails, max_depth, first_sent_at, last_sent_at of every thread."""
    return threads.thread_sizes(_mails(spark, data_dir))


def reply_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """address, rank of everybody in the reply graph; votes of well-ranked people weigh more."""
    graph = write_table(ops.reply_graph(_mails(spark, data_dir)), fresh_dir(spark, "reply_graph_rank"))
    return ranking.reply_rank(graph)


def thread_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """month, openers, answered, median_minutes of the first answer from somebody else."""
    return responses.thread_response_times(_mails(spark, data_dir))


def newcomer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """first_month, months_later, newcomers, active: how many newcomers keep writing."""
    return ops.newcomer_retention(_mails(spark, data_dir))


def monthly_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """month, rank, word, mails, score: the 20 words that most set each month apart."""
    return terms.monthly_key_terms(_mails(spark, data_dir))
