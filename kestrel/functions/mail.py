"""Mail column expressions: sender address, bot test and strict send-time month."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The automated senders of the list, excluded from the people-centred reports.
DEFAULT_BOTS = ("issues-bot@tracker.example.org", "commit-bot@scm.example.org")

# Send times are text in exactly this layout.
SENT_AT_FORMAT = "yyyy-MM-dd-HH:mm:ss"
_SENT_AT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def sender_address(sender: Column) -> Column:
    """The address inside a sender string.

    The text after the last ``<``, cut at the last ``>`` when there is one; the empty
    string when there is no ``<`` at all; null for a null sender.  Nothing is trimmed
    or case-folded, so ``A <a@x> `` gives ``a@x`` and a bare ``a@x`` gives ``''``.
    """
    after_lt = F.substring_index(sender, "<", -1)
    return (F.when(sender.isNull(), F.lit(None).cast("string"))
            .when(F.instr(sender, "<") == 0, F.lit(""))
            .otherwise(F.regexp_replace(after_lt, r">[^>]*\z", "")))


def is_bot(address: Column, bots: Iterable[str] = DEFAULT_BOTS) -> Column:
    """True when the address is one of the bots (exact, case-sensitive); false for null."""
    return F.coalesce(address.isin(list(bots)), F.lit(False))


def is_valid_sent_at(sent_at: Column) -> Column:
    """True when ``sent_at`` is exactly ``yyyy-MM-dd-HH:mm:ss`` and names a real time.

    Two-digit fields, a day that exists in its month, hour 00-23, minute and second
    00-59; nothing is rolled over.  False for null.
    """
    shaped = sent_at.rlike(_SENT_AT_SHAPE)
    parsed = F.try_to_timestamp(sent_at, F.lit(SENT_AT_FORMAT)).isNotNull()
    return F.coalesce(shaped & parsed, F.lit(False))


def fail_on_sent_at(sent_at: Column) -> Column:
    """Fails the job, naming the invalid send time."""
    return F.raise_error(F.concat(F.lit("invalid sent_at: "), F.coalesce(sent_at, F.lit("<null>"))))


def month_or_fail(sent_at: Column) -> Column:
    """``yyyy-MM`` of a valid send time; any null or invalid send time fails the job."""
    return (F.when(is_valid_sent_at(sent_at), F.substring(sent_at, 1, 7))
            .otherwise(fail_on_sent_at(sent_at)))
