"""Packing token pieces into sequences by fitting few-document length patterns.

How pieces share sequences depends only on their lengths, so the packing is planned on the
histogram of lengths, which has at most ``capacity`` rows however many documents there
are.  Patterns of one to three lengths that fill a sequence exactly are enumerated,
non-negative least squares finds how often to repeat each so that together they use up the
histogram, the counts are rounded, and the lengths left over are packed best fit first.
Spark then numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.common import stored

# How the byte-level vocabulary splits text into the parts it encodes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# The fast encoder gives up on much longer runs of white space.  Such a run is a part of its
# own, without its last character if text follows.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_BLANK = re.compile(rf"[{_BLANK}]{{1000,}}(?=\Z|{'|'.join(map(re.escape, SPECIAL))}|[{_BLANK}][^{_BLANK}])")


@lru_cache(maxsize=1)
def encoder(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a file with one base64 token and its rank per line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def reference_encoder(file: str) -> Tokenizer:
    """The same tokenizer, slower but without limits, from its JSON file."""
    return Tokenizer.from_file(file)


def token_ids(text: str, rank_file: str) -> np.ndarray:
    """The ids of the whole text; a special token's string is that token.

    ``rank_file`` lies beside the tokenizer's JSON file of the same name."""
    ids, done = [], 0
    for blank in LONG_BLANK.finditer(text):
        ids.append(encoder(rank_file).encode_to_numpy(text[done:blank.start()], allowed_special="all"))
        slow = reference_encoder(str(Path(rank_file).with_suffix(".json")))
        ids.append(np.array(slow.encode(blank.group(), add_special_tokens=False).ids, np.uint32))
        done = blank.end()
    ids.append(encoder(rank_file).encode_to_numpy(text[done:], allowed_special="all"))
    return np.concatenate(ids)


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece: all but the first have ``capacity`` tokens."""
    first = tokens % capacity or capacity
    return [(0, min(first, tokens)), *((start, capacity) for start in range(first, tokens, capacity))]


def token_pieces(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``id_col, piece, start, length, ids_crc32``: the pieces of every text, whose tokens
    end with ``end_id``.  A null text is an empty one and has a single token."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True):
                ids = np.append(token_ids(text or "", rank_file), end_id).astype("<u4")
                rows += [(key, number, start, length, zlib.crc32(ids[start:start + length]))
                         for number, (start, length) in enumerate(cut(len(ids), capacity))]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(pieces, f"id {id_type}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_col))


def length_patterns(lengths: np.ndarray, capacity: int, splits: int = 8) -> np.ndarray:
    """Rows of three lengths (0 for none) that add up to ``capacity``.

    For each length, the rest is filled by one other or is divided between two others in
    up to ``splits`` proportions, where these lengths occur."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    present[0] = True
    found = {tuple(sorted((int(a), int(part), int(capacity - a - part))))
             for a in lengths for part in {0, *((capacity - a) * np.arange(1, splits + 1) // (2 * splits)).tolist()}
             if present[part] and present[capacity - a - part]}
    return np.array(sorted(found), int).reshape(-1, 3)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradient: how often to repeat
    each pattern so that the lengths used come closest to the histogram."""
    if not len(patterns):
        return np.zeros(0)
    wanted = histogram.astype(float)
    wanted[0] = 0
    used = lambda x: np.bincount(patterns.ravel(), np.repeat(x, 3), len(histogram)) * (np.arange(len(histogram)) > 0)
    # The step is one over a bound on the largest eigenvalue: row sums of the normal matrix.
    step = 1.0 / max(used(np.ones(len(patterns)))[patterns].sum(axis=1).max(), 1.0)
    x = ahead = np.zeros(len(patterns))
    for k in range(rounds):
        new = np.maximum(ahead - step * (used(ahead) - wanted)[patterns].sum(axis=1), 0.0)
        ahead, x = new + k / (k + 3) * (new - x), new
    return x


def plan(histogram: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with their repeat counts that together use exactly the histogram."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    patterns = length_patterns(np.flatnonzero(left), capacity)
    counts = repeat_counts(patterns, left)
    packed: list[tuple[tuple[int, ...], int]] = []
    for at in np.argsort(-counts, kind="stable"):
        members = Counter(int(length) for length in patterns[at] if length)
        n = min(int(np.rint(counts[at])), *(int(left[length]) // k for length, k in members.items()))
        if n > 0:
            packed.append((tuple(members.elements()), n))
            for length, k in members.items():
                left[length] -= n * k
    return packed + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest sequence it fits; equal sequences are
    filled together, so the work depends on the number of lengths, not of pieces."""
    open_by_room: dict[int, Counter] = defaultdict(Counter)
    rooms = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            fitting = np.flatnonzero(rooms[length:])
            if not len(fitting):
                each = min(capacity // length, todo)  # new sequences with as many as fit
                n = todo // each
                open_by_room[capacity - each * length][(length,) * each] += n
                rooms[capacity - each * length] = True
                todo -= n * each
                continue
            room = int(fitting[0]) + length
            pattern, available = next(iter(open_by_room[room].items()))
            n = min(available, todo)
            open_by_room[room][pattern] -= n
            if available == n:
                del open_by_room[room][pattern]
            rooms[room] = bool(open_by_room[room])
            open_by_room[room - length][(*pattern, length)] += n
            rooms[room - length] = True
            todo -= n
    return [(pattern, n) for group in open_by_room.values() for pattern, n in group.items() if n]


def places(packed: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """The plan as ranges: pieces ``first`` to ``last`` of a length go to sequences from
    ``sequence`` on, at ``place`` in each."""
    used, sequence, rows = Counter(), 0, []
    for pattern, n in packed:
        place = 0
        for length in pattern:
            rows.append((length, used[length], used[length] + n - 1, sequence, place))
            used[length] += n
            place += length
        sequence += n
    return pd.DataFrame(rows, columns=["of", "first", "last", "sequence", "place"]).astype("int64")


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length", rows_per_part: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; no length may exceed ``capacity``.

    The pieces of each length are numbered in parts, so a length that a third of all
    pieces share is numbered by many tasks."""
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")  # tokenized once, read several times
    parts = pieces.count() // rows_per_part + 1
    keys = [F.col(c) for c in pieces.columns]
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("long"))
    sizes = dealt.groupBy(F.col(length_col).alias("of"), F.col("_part").alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    histogram = Counter({r.of: r.n for r in starts.groupBy("of").agg(F.sum("n").alias("n")).collect()})
    where = places(plan(histogram, capacity))
    if where.empty:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    own = F.row_number().over(Window.partitionBy(length_col, "_part").orderBy(*keys)) - 1
    numbered = (dealt.withColumn("_own", own)
                .join(starts, (F.col(length_col) == F.col("of")) & (F.col("_part") == F.col("part")))
                .select(*pieces.columns, (F.col("before") + F.col("_own")).alias("_number")))
    # The plan has a bounded number of rows: it depends on the capacity alone.
    found = numbered.join(F.broadcast(spark.createDataFrame(where)),
                          (F.col(length_col) == F.col("of")) & F.col("_number").between(F.col("first"), F.col("last")))
    return found.select(*pieces.columns, (F.col("sequence") + F.col("_number") - F.col("first")).alias("sequence_id"),
                        F.col("place").alias("offset"))
