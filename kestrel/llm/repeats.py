"""Periodic runs of words, found in a grammar-compressed text.

A run is a stretch of words that repeats with some period, such as a line printed over and
over.  Re-Pair compresses the text first: the most frequent pair of neighbouring symbols
becomes a new symbol, again and again.  Every run then crosses the boundary between the
two halves of some symbol.  So each symbol is searched once, around that boundary, however
often it occurs; what is found is copied to all its places, and pieces of one run that
came from different symbols are merged.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

REPEATS = 4  # a run holds its period at least so often
LEAST = 6  # and at least so many words
FOUND = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"

Run = tuple[int, int, int]  # first word, end (not included), period


def re_pair(words: list[int]) -> tuple[list[tuple[int, int, list[int]]], list[int]]:
    """The grammar of a text: for each new symbol the lengths of its two halves and all
    its places in the text, then the places of the symbols that are left in the end."""
    n = len(words)
    symbol, size = list(words), [1] * n
    after, before = list(range(1, n + 1)), list(range(-1, n))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i, pair in enumerate(pairwise(words)):
        places[pair].add(i)
    queue = [(-len(at), pair) for pair, at in places.items() if len(at) > 1]
    heapify(queue)
    rules, new = [], max(words, default=0)
    while queue:
        count, pair = heappop(queue)
        if len(places[pair]) != -count:
            continue  # it has changed, and was queued again if it still repeats
        chosen, taken = [], -1
        for i in sorted(places[pair]):
            if i != taken:  # in "a a a" the pairs overlap
                chosen.append(i)
                taken = after[i]
        if len(chosen) < 2:
            continue
        new += 1
        changed = set()
        rules.append((size[chosen[0]], size[after[chosen[0]]], chosen))
        for i in chosen:
            j = after[i]
            h, k = before[i], after[j]
            if h >= 0:
                places[symbol[h], symbol[i]].discard(h)
                places[symbol[h], new].add(h)
                changed |= {(symbol[h], symbol[i]), (symbol[h], new)}
            if k < n:
                places[symbol[j], symbol[k]].discard(j)
                places[new, symbol[k]].add(i)
                changed |= {(symbol[j], symbol[k]), (new, symbol[k])}
            symbol[i], after[i], before[k] = new, k, i
            size[i] += size[j]
            symbol[j] = -1
        del places[pair]
        for other in changed - {pair}:
            if len(places[other]) > 1:
                heappush(queue, (-len(places[other]), other))
    return rules, [i for i in range(n) if symbol[i] >= 0]


class Text:
    """Word numbers, with the next and the previous place of each word."""

    def __init__(self, words: list[int]):
        n = len(words)
        self.words, self.forward = words, np.array(words, np.int64)
        self.backward = self.forward[::-1]
        self.next, self.previous, last = [n] * n, [-1] * n, {}
        for i, word in enumerate(words):
            if word in last:
                self.previous[i] = last[word]
                self.next[last[word]] = i
            last[word] = i

    def ahead(self, i: int, j: int, end: int) -> int:
        """How many words from ``i`` on equal those from ``j`` on, with j < end."""
        return _common(self.forward, i, j, end - j)

    def behind(self, i: int, j: int, start: int) -> int:
        """How many words up to ``i`` equal those up to ``j``, with i >= start."""
        n = len(self.words) - 1
        return _common(self.backward, n - i, n - j, i - start + 1)


def _common(words: np.ndarray, i: int, j: int, most: int) -> int:
    same, step = 0, 16
    while same < most:
        step = min(step, most - same)
        differ = words[i + same:i + same + step] != words[j + same:j + same + step]
        if differ.any():
            return same + int(differ.argmax())
        same, step = same + step, 4 * step
    return same


def crossing(text: Text, start: int, middle: int, end: int) -> list[Run]:
    """The runs within ``start`` to ``end`` that hold the words on both sides of ``middle``.

    A run repeats so often that twice its period lies on one side.  So its period is the
    distance from the word beside the boundary to another place of that word."""
    words, found = text.words, {}

    def keep(first: int, last: int, period: int) -> None:
        if last - first >= max(LEAST, REPEATS * period):
            found[first, last] = min(period, found.get((first, last), period))

    reach, j = middle, text.next[middle]
    while 2 * j - middle <= end:
        # Within ``reach``, longer periods are multiples of one that was seen.
        if 2 * j - middle > reach and words[j - 1] == words[middle - 1]:
            right = text.ahead(middle, j, end)
            if right >= j - middle:
                reach = j + right
                keep(middle - text.behind(middle - 1, j - 1, start), reach, j - middle)
        j = text.next[j]
    reach, i = middle, text.previous[middle - 1]
    while 2 * (i + 1) - middle >= start and i >= start:
        if 2 * (i + 1) - middle < reach and words[i + 1] == words[middle]:
            left = text.behind(i, middle - 1, start)
            if left >= middle - 1 - i:
                reach = i + 1 - left
                keep(reach, middle + text.ahead(i + 1, middle, end), middle - 1 - i)
        i = text.previous[i]
    return [(first, last, period) for (first, last), period in found.items()]


def merged(pieces: list[Run]) -> list[Run]:
    """Pieces of one period that share at least a period belong to one run."""
    runs: list[Run] = []
    for first, last, period in sorted(set(pieces), key=lambda run: (run[2], run[0], -run[1])):
        if runs and runs[-1][2] == period and first <= runs[-1][1] - period:
            runs[-1] = (runs[-1][0], max(last, runs[-1][1]), period)
        else:
            runs.append((first, last, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def runs_of(words: list[int]) -> list[Run]:
    """All runs of a text by its grammar."""
    rules, left = re_pair(words)
    text, pieces = Text(words), []
    for first, second, places in rules:
        if first + second >= LEAST:
            at = places[0]
            inside = crossing(text, at, at + first, at + first + second)
            pieces += [(s + place - at, e + place - at, q) for s, e, q in inside for place in places]
    # The symbols that are left occur in no other; halving their sequence joins them.
    bounds, todo = [*left, len(words)], [(0, len(left))]
    while todo:
        low, high = todo.pop()
        if high - low > 1 and bounds[high] - bounds[low] >= LEAST:
            middle = (low + high) // 2
            pieces += crossing(text, bounds[low], bounds[middle], bounds[high])
            todo += [(low, middle), (middle, high)]
    return merged(pieces)


def repeating_stretches(words: list) -> Iterator[tuple[int, int]]:
    """Where runs can be at all: every pair of neighbours in a run occurs three times or more."""
    counts = Counter(pairwise(words))
    if max(counts.values(), default=0) < REPEATS - 1:
        return
    start = 0
    for i, pair in enumerate(pairwise(words)):
        if counts[pair] < REPEATS - 1:
            if i + 1 - start >= LEAST:
                yield start, i + 1
            start = i + 1
    if len(words) - start >= LEAST:
        yield start, len(words)


def find_runs(words: list) -> list[Run]:
    """The runs of a list of words by first word, then period."""
    runs: list[Run] = []
    for start, end in repeating_stretches(words):
        number: dict = {}
        stretch = [number.setdefault(word, len(number)) for word in words[start:end]]
        runs += [(s + start, e + start, q) for s, e, q in runs_of(stretch)]
    return runs


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that only repeat a run's first period."""
    kept, done = [], 0
    for first, last in sorted((start + period, end) for start, end, period in runs):
        kept += words[done:first]
        done = max(done, last)
    return kept + words[done:]


def periodic_runs(text: Column) -> Column:
    """A struct with the runs of every text and the text without their repetitions.

    ``starts``, ``lengths`` and ``periods`` have one entry per run, by start, then period:
    the number of its first word, its words and the smallest period.  A run has at least
    six words and four periods, and no neighbouring word extends it.  ``collapsed`` holds
    the words that are left when every run keeps its first period only, joined by single
    blanks.  Words are separated by ASCII white space.  Null and empty texts have no runs
    and an empty ``collapsed``."""

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = (value or "").encode().split()
            runs = find_runs(words)
            rows.append(([s for s, _, _ in runs], [e - s for s, e, _ in runs], [q for _, _, q in runs],
                         b" ".join(without_repeats(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return find(text)
