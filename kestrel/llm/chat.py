"""Chat formatting with schema fingerprints.

Training data comes in many layouts: lists of messages, instruction and output pairs,
prompts with completions.  The hash of a record's nested field paths is its schema
fingerprint, and it selects the declarative mapping that turns the record into canonical
turns.  A template then marks the turns, and a loss mask says which characters a model
learns to produce.  Control strings inside a text are escaped, and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import once

# For each layout its field paths and a SQL expression that gives an array of (role, text).
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": "variant_get(record, '$.messages', 'array<struct<role string, content string>>')",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": "variant_get(record, '$.conversations', 'array<struct<from string, value string>>')",
    "OBJECT<instruction, output>": """array(struct('user', variant_get(record, '$.instruction', 'string')),
                                            struct('assistant', variant_get(record, '$.output', 'string')))""",
    "OBJECT<input, instruction, output>": """array(
        struct('user', concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'), nullif(variant_get(record, '$.input', 'string'), ''))),
        struct('assistant', variant_get(record, '$.output', 'string')))""",
    "OBJECT<completion, prompt>": """array(struct('user', variant_get(record, '$.prompt', 'string')),
                                           struct('assistant', variant_get(record, '$.completion', 'string')))""",
}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

START, END = "<|im_start|>", "<|im_end|>\n"
# Strings that chat templates use for control: these may not appear in a text unescaped.
_CONTROL = r"\|(?:im_start|im_end|endoftext|eot_id)\|>|/?s>|/?INST\]|/?<?/?SYS>>"
_TURNS = "array<struct<role string, text string>>"


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)\w+(?:\([^)]*\))?", "")


def canonical_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``layout``, the schema fingerprint of each variant in ``record_col``, and
    ``turns``, an array of role and text.

    Missing roles and texts are empty strings.  Records of an unknown layout, null ones
    among them, have null turns; their fingerprint tells which mapping is missing."""
    marked = records.withColumn("layout", F.xxhash64(field_paths(F.col(record_col))))
    turns = F.lit(None).cast(_TURNS)
    for paths, mapping in LAYOUTS.items():
        own = F.expr(mapping.replace("record", f"`{record_col}`")).cast(_TURNS)
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(paths)), own).otherwise(turns)
    role = lambda turn: F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), turn["role"]),
                                   turn["role"], F.lit(""))
    return marked.withColumn("turns", F.transform(turns, lambda turn: F.struct(
        role(turn).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text"))))


def records_of_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                     text_col: str = "text") -> DataFrame:
    """``id_col, record``: a table with a row per turn as one record of messages per
    conversation, by turn; equal turns are ordered by role and text, nulls first."""
    message = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(message)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    grouped = rows.groupBy(id_col).agg(messages.alias("messages"))
    return grouped.select(id_col, F.to_variant_object(F.struct("messages")).alias("record"))


def escape(text: Column) -> Column:
    """Put a backslash, or one more, behind the first character of each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def formatted(turns: Column, learned_role: str = "assistant") -> Column:
    """A struct of the ``text`` of a whole conversation and its ``loss`` mask: the start
    and length, in characters, of each text that the model learns.

    Line breaks in a role become blanks."""
    parts = F.transform(turns, lambda turn: F.struct(
        F.concat(F.lit(START), escape(F.translate(turn["role"], "\r\n", "  ")), F.lit("\n")).alias("head"),
        escape(turn["text"]).alias("body"), (turn["role"] == learned_role).alias("learned")))
    empty = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start int, length int>>").alias("loss"))

    def mask(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["head"])
        span = F.struct(start.alias("start"), F.length(part["body"]).alias("length"))
        return F.struct((start + F.length(part["body"]) + len(END)).alias("end"),
                        F.when(part["learned"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    whole = lambda p: F.array_join(F.transform(p, lambda part: F.concat(part["head"], part["body"], F.lit(END))), "")
    return once(parts, lambda p: F.struct(whole(p).alias("text"), F.aggregate(p, empty, mask)["loss"].alias("loss")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, with their original texts."""
    marked = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda part: part != "")
    return F.transform(marked, lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(START) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(part, r"^[^\n]*\n", "")).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """The original text under the loss mask of a formatted conversation."""
    return F.array_join(F.transform(loss, lambda span: unescape(F.substring(text, span["start"] + 1, span["length"]))), "")
