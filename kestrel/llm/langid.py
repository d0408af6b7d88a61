"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte n-grams (one to three bytes of its lower-cased
letters, other characters read as word breaks), weighted by TF-IDF and scaled to unit
length.  Every language is described by a few centroids, found by clustering a bounded
sample of its texts.  The closest centroid by cosine names the language; a text too far
from even that centroid is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored

FEATURES = 4096
UNKNOWN = "und"
PREDICTION = "lang string, score double, rejected boolean"

_LETTER = re.compile(r"[^\W\d_]")  # also matches numerals such as a raised two
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text or ""))


def ngram_counts(text: str) -> np.ndarray:
    """Occurrences of each hashed n-gram of the whole text; all zero without letters."""
    data = b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) + b" "
    a = np.frombuffer(data, np.uint8).astype(np.uint32)
    pairs = a[:-1] * np.uint32(257) + a[1:]
    triples = pairs[:-1] * np.uint32(263) + a[2:]
    inside = a[1:-1] != 32  # an n-gram counts if its middle byte belongs to a word
    codes = [a[1:-1][inside] * np.uint32(2654435761), pairs[:-1][inside] * np.uint32(2246822519),
             triples[inside] * np.uint32(3266489917)]
    return np.bincount(np.concatenate(codes) >> np.uint32(20), minlength=FEATURES)


def unit_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF with damped counts, scaled to length one (zero stays zero)."""
    vector = np.sqrt(counts) * idf
    norm = np.linalg.norm(vector)
    return (vector / norm if norm else vector).astype(np.float32)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from the farthest-first start; centroids and each row's cosine.

    Clusters with less than a tenth of the rows are dropped: they are mostly texts with
    passages in another language or a wrong label."""
    chosen = [vectors.mean(axis=0)]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(axis=1))])
    centroids = np.array(chosen)
    for _ in range(rounds):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        cosines = vectors @ centroids.T
        nearest = cosines.argmax(axis=1)
        centroids = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centroids[i]
                              for i in range(len(centroids))])
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    centroids = centroids[sizes >= min(0.1 * len(vectors), sizes.max())]
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids, (vectors @ centroids.T).max(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, the n-gram weights, and each language's floor:
    the cosine below which a text is rejected."""

    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray
    idf: np.ndarray
    min_letters: int = 200

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        counts = ngram_counts(text)
        cosines = self.centroids @ unit_vector(counts, self.idf)
        best = int(cosines.argmax())
        score = float(min(max(cosines[best], 0.0), 1.0))
        # Short texts hold too few n-grams for their distance to mean anything.
        far = bool(score < self.floors[best] and counts.sum() >= 3 * self.min_letters)
        return self.languages[best], score, far


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram occurs, over all rows, and how many texts there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.iloc[:, 0]:
                if has_letter(text):
                    total += ngram_counts(text) > 0
                    texts += 1
        yield pd.DataFrame({"feature": np.arange(-1, FEATURES), "n": np.concatenate([[texts], total])})

    sums = (docs.select(text_col).mapInPandas(count, "feature int, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")).collect())
    found = np.zeros(FEATURES + 1, np.int64)
    for row in sums:
        found[row.feature] = row.n  # feature -1, the number of texts, is the last slot
    return found[:-1], int(found[-1])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_per_language: int = 400, centroids: int = 4, slack: float = 0.2) -> LanguageModel:
    """Learn a model from the rows of ``docs`` that have a text and a language.

    N-gram weights come from all of those rows.  Centroids are fitted to about
    ``sample_per_language`` texts of each language, chosen by a hash of ``id_col``.  A
    language's floor is ``slack`` times the lowest percentile of its sample's cosines.
    Without any labelled text the model has no languages and predicts ``und``."""
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    frequencies, texts = document_frequencies(labelled, "text")
    idf = np.log((1 + texts) / (1 + frequencies)) + 0.05
    # Written first, so that Spark knows how few languages there are and moves no text for them.
    share = stored(labelled.groupBy("lang").count()
                   .select(F.col("lang").alias("of"), (F.lit(float(sample_per_language)) / F.col("count")).alias("share")), "languages")
    position = F.pmod(F.xxhash64(F.lit("langid"), F.col("id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(share, F.col("lang") == F.col("of")).where(position < F.col("share"))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[has_letter(t) for t in batch.text]]
            yield pd.DataFrame({"lang": batch.lang, "vector": [unit_vector(ngram_counts(t), idf).tobytes()
                                                               for t in batch.text]})

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        found, cosines = cluster(np.array([np.frombuffer(v, np.float32) for v in group.vector]), centroids)
        return pd.DataFrame({"lang": group.lang.iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in found],
                             "low": float(np.quantile(cosines, 0.01))})

    fitted = (sample.select("lang", "text").mapInPandas(vectors, "lang string, vector binary")
              .groupBy("lang").applyInPandas(fit, "lang string, centroid binary, low double").collect())
    fitted.sort(key=lambda r: (r.lang, bytes(r.centroid)))
    return LanguageModel([r.lang for r in fitted],
                         np.array([np.frombuffer(r.centroid, np.float32) for r in fitted]).reshape(-1, FEATURES),
                         np.array([slack * r.low for r in fitted]), idf.astype(np.float32))


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct for every text: its ``lang``, the cosine as ``score``, and ``rejected``.

    A null text or one without letters is ``und`` with score 0, and rejected."""

    @F.pandas_udf(PREDICTION)
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score", "rejected"])

    return predict(text)
