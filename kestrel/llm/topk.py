"""Exact top-k search by inner product with a table of pivot distances.

Every vector stores its distances to a few pivots.  By the triangle inequality, a query
and a vector are at least as far apart as their distances to any pivot differ; the largest
such difference bounds the distance from below and, with the lengths of both, the inner
product from above.  Candidates are evaluated in the order of that bound until the k-th
best score exceeds the next bound, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import sample_by_hash, stored


def quantized(vector: Column, scale: float = 1024.0) -> Column:
    """Each component as a whole number, floor(scale * x); null for a null vector or one
    with null, infinite or undefined components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def choose_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Vectors far from one another: each next one is the farthest from those chosen."""
    sample = sample.astype(float)
    chosen, nearest = [sample[0]], np.full(len(sample), np.inf)
    while len(chosen) < min(pivots, len(sample)):
        nearest = np.minimum(nearest, np.linalg.norm(sample - chosen[-1], axis=1))
        chosen.append(sample[nearest.argmax()])
    return np.array(chosen)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1)


def best(query: np.ndarray, own: int, vectors: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int,
         step: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates but ``own``, ties to smaller ids."""
    order = np.argsort(-bounds, kind="stable")
    order = order[ids[order] != own]
    top_ids = top_scores = np.zeros(0, np.int64)
    for start in range(0, len(order), step):
        if len(top_scores) == k and bounds[order[start]] < top_scores[-1]:
            break
        here = order[start:start + step]
        all_ids, scores = np.concatenate([top_ids, ids[here]]), np.concatenate([top_scores, vectors[here] @ query])
        keep = np.lexsort((all_ids, -scores))[:k]
        top_ids, top_scores = all_ids[keep], scores[keep]
    return top_ids, top_scores


def top_k(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "vector", k: int = 10,
          pivots: int = 16, block: int = 16384, query_block: int = 2048) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row where ``is_query`` holds, the k
    other rows with the highest inner product, ties to the smaller id.

    ``vector_col`` holds whole numbers; null vectors take no part.  Queries and candidates
    meet in blocks of bounded size, each pair of blocks in a task of its own, and every
    task returns at most k rows per query."""
    rows = stored(vectors.where(F.col(vector_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query")), "vectors")
    size = rows.agg(F.count("*").alias("all"), F.count_if("query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    width, blocks, query_blocks = size.width or 1, size.all // block + 1, size.queries // query_block + 1
    sample = matrix(sample_by_hash(rows, "id", 1000).select("vector").toPandas().vector, width)
    chosen = choose_pivots(sample, pivots) if len(sample) else np.zeros((1, width))

    def table(batches):
        for batch in batches:
            distances = pivot_distances(matrix(batch.vector, width), chosen)
            yield batch.assign(pivots=list(distances))

    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    known = rows.mapInPandas(table, "id long, vector array<long>, query boolean, pivots array<double>")
    candidates = known.drop("query").select("*", part(blocks).alias("block")).select("*", every(query_blocks).alias("queries"))
    queries = known.where("query").drop("query").select("*", part(query_blocks).alias("queries")).select("*", every(blocks).alias("block"))

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(offered):
            q, x, ids = matrix(asked.vector, width), matrix(offered.vector, width), offered.id.to_numpy()
            near_q, near_x = np.stack(asked.pivots), np.stack(offered.pivots)
            lengths = (x.astype(float) ** 2).sum(axis=1)
            for query, own, near in zip(q, asked.id, near_q, strict=True):
                apart = np.abs(near_x - near).max(axis=1)
                total = lengths + float((query.astype(float) ** 2).sum())
                bounds = (total - apart ** 2) / 2 + 1e-9 * total + 1e-6  # allow for rounding
                top_ids, scores = best(query, own, x, ids, bounds, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": top_ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = (queries.groupBy("block", "queries").cogroup(candidates.groupBy("block", "queries"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
