"""Toxicity scores from a weighted finite-state grammar.

Small transducers read the words of a clause: one recognises insults, one threats, one
targets (*you*, *they*), one negation and one reported speech.  Their composition is a
single automaton whose state says what the clause holds around an insult or threat, so
that "you are an idiot", "never an idiot" and "he said idiot" are different matches with
different weights.  A word such as *you* or *never* alone scores nothing.

The insults start from a short list and are learned from labelled texts: word stems that
mark toxic texts join the list, each with the log ratio of its rates in toxic and clean
texts as its weight.  A logistic fit turns the evidence of all matches in a text, and the
length of the text, into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import product

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import sample_by_hash, stored

# Stems that open an insult or a threat, and whole words that change what a match means.
INSULTS = ("clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecil", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "ugly", "worthless")
THREATS = ("kill", "murder", "strangl", "beat", "hurt", "destroy", "shoot", "stab")
TARGETS = frozenset("you your yours u he him she her they them du dich dir ihr sie tu te toi vous eres usted".split())
NEGATIONS = frozenset("no not never nobody isn't aren't wasn't don't nicht kein keine nie pas jamais nunca".split())
REPORTS = frozenset("said says say called calls wrote quoted claims sagte sagt dit disait dijo dice".split())

SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")
# How much of a stem's weight counts, by what the grammar found around it.
KINDS = {"insult": 1.0, "insult+target": 1.25, "threat+target": 1.25, "negated": 0.6, "reported": 0.6}
START_WEIGHT = 6.0

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_ENDS = ".!?;:\n|"
_CLAUSE_END = re.compile(f"[{_CLAUSE_ENDS}]")


def transducer(symbol: str) -> dict[tuple[bool, str], bool]:
    """Two states, not seen and seen; reading ``symbol`` moves to seen for good."""
    return {(state, s): state or s == symbol for state in (False, True) for s in SYMBOLS}


def compose(*parts: dict) -> dict:
    """The product automaton: its state is the tuple of the parts' states."""
    return {(states, symbol): tuple(part[state, symbol] for part, state in zip(parts, states, strict=True))
            for states in product((False, True), repeat=len(parts)) for symbol in SYMBOLS}


GRAMMAR_PARTS = ("insult", "threat", "target", "negation", "report")
GRAMMAR = compose(*map(transducer, GRAMMAR_PARTS))


def kind_of(state: tuple[bool, ...]) -> str | None:
    """What the words read up to ``state`` count as; None if they are harmless."""
    insult, threat, target, negation, report = state
    if not insult and not (threat and target):
        return None
    if report:
        return "reported"
    if negation:
        return "negated"
    if threat and target:
        return "threat+target"
    return "insult+target" if target else "insult"


def _function_word(word: str) -> str:
    return ("target" if word in TARGETS else "negation" if word in NEGATIONS
            else "report" if word in REPORTS else "other")


@dataclass
class ToxicityModel:
    """Insult stems with their weights, and the logistic fit: bias, factor of the logged
    evidence, factor of the logged number of words."""

    insults: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, START_WEIGHT))
    fit: tuple[float, float, float] = (-3.0, 2.5, 0.0)

    @cached_property
    def stems(self) -> ahocorasick.Automaton:
        """All stems in one automaton, which finds them in a single reading of a text."""
        automaton = ahocorasick.Automaton()
        for symbol, words in (("threat", dict.fromkeys(THREATS, START_WEIGHT)), ("insult", self.insults)):
            for stem, weight in words.items():
                automaton.add_word(stem, (symbol, stem, weight))
        automaton.make_automaton()
        return automaton

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "stems"}

    def matches(self, text: str | None) -> Iterator[tuple[str, str, float]]:
        """Kind, stem and weight of every match of the grammar in the whole text."""
        text = (text or "").lower()
        clause: list[tuple[int, str, str, float]] = []
        start = end = 0
        for last, (symbol, stem, weight) in self.stems.iter(text):
            place = last + 1 - len(stem)
            if place and text[place - 1].isalpha():
                continue  # inside a word
            if not clause or place >= end:
                yield from self._read(text[start:end], clause)
                # Clauses without a stem are harmless and need no reading.
                start = max(end, *[text.rfind(c, end, place) + 1 for c in _CLAUSE_ENDS])
                found = _CLAUSE_END.search(text, place)
                end, clause = found.start() if found else len(text), []
            clause.append((place - start, symbol, stem, weight))
        yield from self._read(text[start:end], clause)

    @staticmethod
    def _read(clause: str, stems: list[tuple[int, str, str, float]]) -> Iterator[tuple[str, str, float]]:
        """Read all words of a clause once; its matches are known at its end.

        Negation and reported speech count for the stems that follow them, a target for
        all stems of the clause."""
        if not stems:
            return
        state, stems, met = (False,) * len(GRAMMAR_PARTS), sorted(stems), []
        for word in _WORD.finditer(clause):
            while len(met) < len(stems) and stems[len(met)][0] < word.end():
                met.append(GRAMMAR[state, stems[len(met)][1]])
            state = GRAMMAR[state, _function_word(word[0])]
        target = state[GRAMMAR_PARTS.index("target")]
        for reached, (_, _, stem, weight) in zip(met, stems, strict=True):
            if kind := kind_of(GRAMMAR[reached, "target"] if target else reached):
                yield kind, stem, weight

    def evidence(self, text: str | None) -> tuple[float, int, int]:
        """The summed weight of all matches, their number, and the text's number of words."""
        found = [KINDS[kind] * weight for kind, _, weight in self.matches(text)]
        return sum(found), len(found), (text or "").count(" ") + 1

    def score(self, text: str | None) -> tuple[float, int]:
        total, found, words = self.evidence(text)
        bias, by_evidence, by_length = self.fit
        odds = bias + by_evidence * math.log1p(total) + by_length * math.log(words)
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(odds, 30.0)))), found


def marking_stems(counts: list[tuple[str, int, int]], toxic_texts: int, clean_texts: int, tried: int,
                  chance: float = 0.2) -> list[str]:
    """Stems that mark toxic texts beyond chance, from (stem, toxic texts, clean texts).
    A stem may come twice, with the texts that hold it and those that hold it repeatedly.

    The log-likelihood ratio must exceed what the best of ``tried`` stems would reach by
    luck.  Of stems that extend one another only the strongest stays."""
    texts = toxic_texts + clean_texts

    def ratio(toxic: int, clean: int) -> float:
        have = toxic + clean
        cells = ((toxic, have, toxic_texts), (clean, have, clean_texts),
                 (toxic_texts - toxic, texts - have, toxic_texts), (clean_texts - clean, texts - have, clean_texts))
        return 2 * sum(n * math.log(n * texts / (row * column)) for n, row, column in cells if n)

    needed = 2 * math.log(max(tried, 1) / chance)
    chosen: list[str] = []
    for found, _, stem in sorted((-ratio(toxic, clean), -len(stem), stem) for stem, toxic, clean in counts):
        if -found >= needed and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample_per_label: int = 4000, max_stems: int = 5000) -> ToxicityModel:
    """Learn insult stems, their weights and the logistic fit from labelled texts.

    The model is fitted to at most ``sample_per_label`` toxic and as many clean texts,
    chosen by a hash of the id, and learns from the ``max_stems`` likeliest stems.  Of equal
    texts one is kept, so that a text copied a thousand times teaches nothing twice.  Null labels and null texts are
    skipped; without toxic or without clean texts the starting grammar stays."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = (sample_by_hash(known.where("toxic = 1"), "id", sample_per_label)
              .union(sample_by_hash(known.where("toxic = 0"), "id", sample_per_label)))
    sample = stored(docs.where(F.col(text_col).isNotNull())
                    .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .join(F.broadcast(chosen), "id").groupBy(F.sha2("text", 256).alias("copy"), "toxic")
                    .agg(F.first("text").alias("text")), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel()

    def stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.text, batch.toxic, strict=True):
                found: Counter = Counter()
                for word, n in Counter(_WORD.findall(text.lower())).items():
                    for length in range(3, min(len(word), 8) + 1):
                        found[word[:length]] += n
                seen[toxic].update((stem, 1) for stem in found)
                seen[toxic].update((stem, 2) for stem, n in found.items() if n > 1)
        keys = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"stem": [k[0] for k in keys], "times": [k[1] for k in keys],
                            "toxic": [seen[1][k] for k in keys], "clean": [seen[0][k] for k in keys]})

    counts = stored(sample.select("text", "toxic").mapInPandas(stems, "stem string, times int, toxic long, clean long")
                    .groupBy("stem", "times").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                    .where(F.col("toxic") >= 3), "toxicity-stems")
    likely = (counts.where(F.col("toxic") * sizes[0] > 3 * F.col("clean") * sizes[1])
              .orderBy(F.desc(F.col("toxic") / sizes[1] - F.col("clean") / sizes[0]), "stem", "times")
              .limit(max_stems).select("stem", "toxic", "clean"))
    learned = marking_stems([tuple(r) for r in likely.collect()], sizes[1], sizes[0], counts.count())
    kept = [s for s in INSULTS if not any(s.startswith(new) or new.startswith(s) for new in learned)]
    return _fit(ToxicityModel(dict.fromkeys([*kept, *learned], START_WEIGHT)), sample)


def _fit(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Weigh the stems by their rates in toxic and clean texts, then fit the probability."""

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text, toxic in zip(batch.text, batch.toxic, strict=True):
                seen["", toxic] += text.count(" ") + 1
                for stem, n in Counter(stem for _, stem, _ in model.matches(text)).items():
                    seen[stem, toxic] += min(n, 5)  # one ranting text doesn't set a weight
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["stem", "toxic", "n"])

    rows = (sample.select("text", "toxic").mapInPandas(occurrences, "stem string, toxic int, n long")
            .groupBy("stem", "toxic").agg(F.sum("n").alias("n")).collect())
    seen = Counter({(r.stem, r.toxic): r.n for r in rows})
    rate = lambda stem, toxic: (seen[stem, toxic] + 0.1) / seen["", toxic]
    weighed = {stem: max(math.log(rate(stem, 1) / rate(stem, 0)), 0.0) if seen[stem, 0] + seen[stem, 1] else weight
               for stem, weight in model.insults.items()}
    model = replace(model, insults=weighed)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.evidence(text) for text in batch.text]
            yield pd.DataFrame({"evidence": [math.log1p(f[0]) for f in found],
                                "words": [math.log(f[2]) for f in found], "toxic": batch.toxic})

    data = sample.select("text", "toxic").mapInPandas(features, "evidence double, words double, toxic double").toPandas()
    data = data.sort_values(["evidence", "words", "toxic"])
    x = np.column_stack([np.ones(len(data)), data.evidence, data.words])
    start = np.array(ToxicityModel().fit)
    return replace(model, fit=tuple(float(b) for b in logistic(x, data.toxic.to_numpy(), start)))


def logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray, pull: float = 0.2, rounds: int = 50) -> np.ndarray:
    """Logistic regression by damped Newton steps, pulled towards ``start``."""
    beta = start.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (y - p) - pull * (beta - start)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(beta))
        step = np.linalg.solve(hessian, gradient)
        beta = beta + step / max(1.0, float(np.abs(step).max()))
    return beta


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """A struct for every text: its ``score`` from 0 to 1 and its number of ``matches``.
    A null or empty text scores like any text without a match."""

    @F.pandas_udf("score double, matches int")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.score(t) for t in batch], columns=["score", "matches"])

    return scored(text)
