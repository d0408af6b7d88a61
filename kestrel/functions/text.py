"""Tokenizer: lower-cased ASCII word tokens as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscores after
# lower-casing; everything else (accented and non-Latin letters included) separates.
WORD_SEPARATOR = r"[^a-z0-9_]+"


def words(line: Column) -> Column:
    """Array of the words of ``line``; an empty array for null, empty or blank lines.

    The whole line is lower-cased first (full Unicode lower-casing), so a letter
    that lower-cases to ASCII, such as the Kelvin sign, joins a word.
    """
    parts = F.split(F.lower(line), WORD_SEPARATOR)
    return F.coalesce(F.filter(parts, lambda w: w != ""), F.array().cast("array<string>"))
