"""SimHash near-duplicates by meet-in-the-middle ball hashing.

A text's fingerprint has a bit for each majority among the hashes of its word shingles.
Two fingerprints within ``radius`` bits of each other have a variant in common that lies
within half the radius of both.  So every distinct fingerprint emits all its variants
within that half, fingerprints meet on equal variants, and those that meet are linked.

The variants themselves are never shuffled.  They are dealt to tasks by the parities of
groups of their bits, and a few flipped bits change few parities, so a fingerprint is sent
only to the few tasks its variants belong to and expanded there.  Near-identical
fingerprints differ in their parities, which spreads a large family over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored
from kestrel.llm.components import connected_components

BITS = 64
SEED = 42


def fingerprint_of(text: str | None, width: int = 4) -> int:
    """The unsigned 64-bit SimHash of the whole text; 0 for null or no words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; shingles are
    ``width`` consecutive words, repeats included, or all words if there are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(width, len(words)) - 1
    digest = xxhash.xxh64_digest
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.frombuffer(b"".join([digest(joined[start:end], SEED) for start, end in spans]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, width: int = 4) -> Column:
    """The fingerprint of every text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint_of(t, width) for t in batch], np.uint64).view(np.int64))

    return of(text)


@lru_cache
def masks(reach: int, groups: int) -> dict[int, np.ndarray]:
    """All flips of up to ``reach`` bits, by the parities they change.  Bit i belongs to
    parity group i modulo ``groups``."""
    found: dict[int, list[int]] = {}
    for n in range(reach + 1):
        for bits in combinations(range(BITS), n):
            parities = 0
            for bit in bits:
                parities ^= 1 << bit % groups
            found.setdefault(parities, []).append(sum(1 << bit for bit in bits))
    return {parities: np.array(flips, np.uint64) for parities, flips in found.items()}


def parity(fingerprints: np.ndarray, groups: int) -> np.ndarray:
    """The parities of the bit groups, as one number per fingerprint."""
    out = np.zeros(len(fingerprints), np.int64)
    for group in range(groups):
        members = np.uint64(sum(1 << bit for bit in range(group, BITS, groups)))
        out |= (np.bitwise_count(fingerprints & members) & 1).astype(np.int64) << group
    return out


def forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest index each of ``nodes`` indexes is linked to by the pairs a, b."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def meetings(fingerprints: np.ndarray, parities: np.ndarray, task: int, reach: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of indexes that connect all fingerprints with a common variant in ``task``."""
    variants, owners = [], []
    for change, flips in masks(reach, groups).items():
        here = np.flatnonzero(parities ^ change == task)
        if len(here):
            variants.append((fingerprints[here, None] ^ flips).ravel())
            owners.append(np.repeat(here.astype(np.int32), len(flips)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants, kind="stable")
    variants = variants[order]
    same = np.flatnonzero(variants[1:] == variants[:-1])
    left, right = owners[order[same]], owners[order[same + 1]]
    # Meeting within half the radius on both sides keeps the pair within the radius.
    near = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= 2 * reach
    return left[near], right[near]


def link(fingerprints: DataFrame, radius: int = 4, variants_per_task: int = 1 << 20) -> DataFrame:
    """Edges ``a, b`` that connect all distinct values of the one column of
    ``fingerprints`` that differ in at most ``radius`` bits (an even number)."""
    name, reach = fingerprints.columns[0], radius // 2
    per_fingerprint = sum(math.comb(BITS, n) for n in range(reach + 1))
    groups = min(max(4, math.ceil(math.log2(max(fingerprints.count(), 1) * per_fingerprint / variants_per_task))), 40)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        changes = np.array(sorted(masks(reach, groups)), np.int64)
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch[name].to_numpy(np.int64)[start:start + 2000]
                yield pd.DataFrame({"task": (parity(part.view(np.uint64), groups)[:, None] ^ changes).ravel(),
                                    "fingerprint": np.repeat(part, len(changes))})

    def meet(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = np.sort(group.fingerprint.to_numpy(np.int64))
        values = found.view(np.uint64)
        left, right = meetings(values, parity(values, groups), int(key[0]), reach, groups)
        root = forest(left, right, len(found))
        linked = np.flatnonzero(root != np.arange(len(found)))
        return pd.DataFrame({"a": found[linked], "b": found[root[linked]]})

    return (fingerprints.mapInPandas(send, "task long, fingerprint long")
            .groupBy("task").applyInPandas(meet, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                    radius: int = 4) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row: component_id is the smallest
    id among all rows reachable over links of at most ``radius`` bits, itself included.

    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated rows
    keep a row each."""
    marked = stored(docs.select(F.col(id_col), fingerprint(F.col(text_col), width).alias("fingerprint")), "simhash")
    first = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first"), F.count("*").alias("rows")), "simhash-first")
    groups = connected_components(link(first.select("fingerprint"), radius))
    smallest = (groups.join(first, groups.node == first.fingerprint).groupBy("component")
                .agg(F.min("first").alias("smallest")))
    linked = groups.join(smallest, "component").select(F.col("node").alias("value"), "smallest")
    copied = first.where("rows > 1").join(linked, F.col("fingerprint") == F.col("value"), "left_anti")
    targets = linked.union(copied.select("fingerprint", "first"))
    return marked.join(targets, F.col("fingerprint") == F.col("value"), "left").select(
        id_col, "fingerprint", F.coalesce("smallest", F.col(id_col)).alias("component_id"))
