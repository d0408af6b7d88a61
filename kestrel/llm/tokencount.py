"""Token counts of a unigram tokenizer by dynamic programming over shared prefixes.

A word's best segmentation is found from left to right: the best score of a prefix follows
from the best scores of shorter prefixes.  Words that start alike share those scores.  So
the distinct words of a task are visited in the order of a trie, each trie node is scored
once, and only the counts at the ends of words are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_START = "▁"
REMEMBERED_WORDS = 1_000_000


class UnigramCounter:
    """Counts the pieces of the likeliest segmentation of a word.

    ``scores`` maps pieces to log probabilities.  A character that no piece covers is
    spelled in bytes, each a piece with a score below all others.  Of equally likely
    segmentations the one with fewer pieces counts."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 1.0
        self.known: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Store the counts of new words, each distinct prefix being scored once."""
        scores, longest, byte_score = self.scores.get, self.longest, self.byte_score
        path, before = [(0.0, 0)], ""  # best score and negative count of each prefix of the last word
        for word in sorted(words):
            shared, limit = 0, min(len(word), len(before))
            while shared < limit and word[shared] == before[shared]:
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                spelled = len(word[end - 1].encode("utf-8", "replace"))
                score, count = path[end - 1]
                best = (score + spelled * byte_score, count - spelled)
                for start in range(max(0, end - longest), end):
                    piece = scores(word[start:end])
                    if piece is not None:
                        score, count = path[start]
                        if (score + piece, count - 1) > best:
                            best = (score + piece, count - 1)
                path.append(best)
            self.known[word] = -path[-1][1]
            before = word

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text: its words, split at white space, are counted apart."""
        words = [[WORD_START + w for w in (text or "").split()] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn({w for text in words for w in text} - self.known.keys())
        return [sum(map(self.known.__getitem__, text)) for text in words]


@lru_cache(maxsize=1)
def counter(model_file: str) -> UnigramCounter:
    """A counter over the pieces of a sentencepiece file.  Its pieces are ordered by
    frequency, so their probabilities follow Zipf's law: one over the rank."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return UnigramCounter({piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)})


def token_count(text: Column, model_file: str, texts_at_once: int = 2000) -> Column:
    """The number of tokens of every text; 0 for null or blank texts."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series([n for start in range(0, len(texts), texts_at_once)
                             for n in counter(model_file).count(texts[start:start + texts_at_once])], dtype="int64")

    return of(text)
