"""Centroid clustering that rescans only the vectors whose assignment may have changed.

The gap of a vector is how much farther its second nearest centroid is than its nearest.
Moving centroids use the gap up: each round by the way of the vector's own centroid plus
the longest way of any other.  A vector therefore expires when this drift, added up since
its last scan, reaches its gap.  Stored as gap plus the drift so far, the expiry never has
to be updated, and the vectors of a cluster form a heap: kept in order of expiry, those that
are due come first.

The heap lies in written tables.  A round reads the rows whose expiry the drift has just
passed, scans them exactly and writes them to a new table; the old rows are recognised by
their expiry and never read again.  Work and output of a round depend on the vectors that
expire, and only centroids pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored

# Up to this size, squared distances of up to 512 components are exact in 64 bits.
LARGEST = 2 ** 26


def whole_vector(vector: Column, scale: float, width: int) -> Column:
    """Each component as a whole number, floor(scale * x); null unless the vector has
    exactly ``width`` components, none of them null, infinite or undefined.

    The job fails on components beyond LARGEST, whose distances would not be exact."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        scaled = F.floor(F.lit(float(scale)) * x.cast("double"))
        return F.when(F.abs(F.lit(float(scale)) * x.cast("double")) < LARGEST, scaled).otherwise(
            F.raise_error(F.lit(f"components must be below {LARGEST} after scaling")).cast("long"))

    return F.when((F.size(vector) == width) & finite, F.transform(vector, whole))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    return (vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids ** 2).sum(axis=1)


def _scanned(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The rows with their nearest centroid as ``cluster`` and their new ``expires``; the
    cluster they had is ``was``.  In each partition they lie in heap order."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            distances = squared_distances(np.stack(batch["vector"]), centroids)
            nearest = distances.argmin(axis=1)  # the first one on ties
            rest = np.sqrt(distances.astype(float))
            near = rest[np.arange(len(rest)), nearest]
            rest[np.arange(len(rest)), nearest] = np.inf
            second = rest.min(axis=1)
            # Rounding may never make a gap look wider than it is; on ties, any drift ends it.
            spent = drift[nearest]
            slack = 1e-9 * (1 + np.where(np.isinf(second), 0, second) + spent)
            expires = np.maximum(second - near + spent - slack, np.nextafter(spent, np.inf))
            yield batch.assign(was=batch["cluster"], cluster=nearest, expires=expires)

    schema = rows.select("id", "vector", "cluster").withColumns({"was": F.lit(0), "expires": F.lit(0.0)}).schema
    return (rows.select("id", "vector", "cluster").mapInPandas(scan, schema)
            .sortWithinPartitions("cluster", "expires"))


def _moved(scanned: DataFrame, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """By how much the scan changed the sum and the number of each cluster's vectors."""
    clusters, width = shape

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((clusters, width + 1), np.int64)
        for batch in batches:
            batch = batch[batch["cluster"] != batch["was"]]
            if len(batch):
                vectors = np.column_stack([np.stack(batch["vector"]), np.ones(len(batch), np.int64)])
                np.add.at(total, batch["cluster"], vectors)
                left = batch["was"] >= 0
                np.subtract.at(total, batch["was"][left], vectors[left])
        cluster, place = np.nonzero(total)
        yield pd.DataFrame({"cluster": cluster, "place": place, "total": total[cluster, place]})

    parts = scanned.select("vector", "cluster", "was").mapInPandas(changes, "cluster long, place long, total long")
    total = np.zeros((clusters, width + 1), np.int64)
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():  # one per cluster and component
        total[row.cluster, row.place] = row.total
    return total[:, :width], total[:, width]


def _distance(centroids: np.ndarray) -> Column:
    """The exact squared distance of ``vector`` to the centroid of its ``cluster``."""
    @F.pandas_udf("long")
    def distance(vectors: pd.Series, clusters: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype="int64")
        return pd.Series(((np.stack(vectors) - centroids[clusters]) ** 2).sum(axis=1))

    return distance("vector", "cluster")


def _per_cluster(condition, clusters: int) -> Column:
    """A condition for each cluster, in a form that the Parquet reader can use to skip rows."""
    return reduce(or_, [(F.col("cluster") == c) & condition(c) for c in range(clusters)])


def cluster(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray, list[int]]:
    """Cluster a table of unique ``id`` and whole-number ``vector``.

    Every round assigns each vector to its nearest centroid, by Euclidean distance with
    ties to the smaller number, and moves each centroid to the rounded-down mean of its
    vectors; one without vectors stays.  After the last round the vectors are assigned
    once more.  Returns ``id, vector, cluster, distance`` (squared), the centroids, and how
    many vectors each assignment scanned.  Null vectors take no part."""
    centroids = np.array(centroids, np.int64)
    k = len(centroids)
    sums, counts = np.zeros_like(centroids), np.zeros(k, np.int64)
    drift, tables, scans = np.zeros(k), [], []
    due = vectors.where("vector is not null").select("id", "vector", F.lit(-1).alias("cluster"))
    for turn in range(rounds + 1):
        tables.append(stored(_scanned(due, centroids, drift), f"heap-{turn}"))
        scans.append(tables[-1].count())
        if turn == rounds:
            break
        more, new = _moved(tables[-1], centroids.shape)
        sums, counts = sums + more, counts + new
        means = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        way = np.sqrt(((means - centroids) ** 2).sum(axis=1).astype(float))
        farthest = np.array([np.delete(way, c).max(initial=0) for c in range(k)])
        centroids, before, drift = means, drift, drift + way + farthest
        due = reduce(DataFrame.union, tables).where(_per_cluster(
            lambda c: (F.col("expires") > float(before[c])) & (F.col("expires") <= float(drift[c])), k)).select("id", "vector", "cluster")
    valid = reduce(DataFrame.union, tables).where(_per_cluster(lambda c: F.col("expires") > float(drift[c]), k))
    return valid.select("id", "vector", "cluster", _distance(centroids).alias("distance")), centroids, scans
