"""The text operators applied to the stored tables: each job reads whole tables and
returns one row per document, match or sequence."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import clustering, langid, licenses, mixing, packing, simhash, spotsigs, tokencount, topk, toxicity, urlfilter
from kestrel.llm.common import outside_fold, stored
from kestrel.session import prepare
from kestrel.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_FROM = 0.3
# Which pages a crawl keeps: host, path and verdict.
PAGE_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score, rejected: the language of every document.

    The model learns from three quarters of the documents; ``held_out`` marks the rest,
    on which its accuracy can be measured."""
    docs = _table(spark, data_dir, "documents")
    model = langid.train(docs.where(outside_fold("doc_id")))
    found = docs.select("doc_id", langid.identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", (~outside_fold("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.rejected")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = TOXIC_FROM) -> DataFrame:
    """doc_id, held_out, score, predicted, matches: how toxic every document is.

    The grammar learns from the labels of three quarters of the documents; ``held_out``
    marks the rest."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(outside_fold("doc_id")))
    found = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("found"))
    return found.select("doc_id", (~outside_fold("doc_id")).alias("held_out"), "found.score",
                        (F.col("found.score") >= threshold).cast("int").alias("predicted"), "found.matches")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id: every document with the smallest
    doc_id of its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), width=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_alike_in_prose(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, component_id: every document with the smallest doc_id of its group of texts
    whose SpotSigs fingerprints are at least 0.8 alike.

    Common words themselves don't count, so texts may differ in them."""
    return spotsigs.near_duplicates(_table(spark, data_dir, "documents"), at_least=0.8)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, size, source_size, target, taken: how many words a mix of the sources, with
    weights 5, 2 and 1 in turn, takes of every document, repeats counted."""
    sized = mixing.sizes(_table(spark, data_dir, "documents"))
    mixed = mixing.plan(sized, SOURCE_WEIGHTS).copies(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                     capacity: int = 2048) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id, offset: where every piece of
    every tokenized document lies in sequences of at most ``capacity`` tokens.

    ``tokenizer_dir`` holds the tokenizer files; by default TOKENIZER_DIR names it."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_dir, capacity)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """``packed_sequences`` for any table of documents."""
    file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return packing.pack(packing.token_pieces(docs, file, capacity=capacity), capacity)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, tokens: the length of every document under a unigram tokenizer."""
    file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return _table(spark, data_dir, "documents").select("doc_id", tokencount.token_count(F.col("text"), file).alias("tokens"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """query_id, rank, vec_id, score: for every hundredth vector its 10 best matches among
    all others by the inner product of components in steps of 1/1024."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text_digest, license, notices: which documents are licence texts, and which
    licences the lines of the others name."""
    return licenses.scan(_table(spark, data_dir, "documents"), licenses.known_texts(spark))


def page_verdicts(spark: SparkSession, data_dir: str, rules: tuple[tuple[str, str, str], ...] = PAGE_RULES) -> DataFrame:
    """page_id, host, path, rule, verdict: whether the rules allow or block every page, by
    its own address or by an alias."""
    pages = _table(spark, data_dir, "pages")
    links = stored(urlfilter.page_links(pages), "page-links")
    return urlfilter.judge(pages, spark.createDataFrame(list(rules), "host string, path string, verdict string"), links)


def vector_clusters(spark: SparkSession, data_dir: str, clusters: int = 40, rounds: int = 5, width: int = 64) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256: every vector of
    ``width`` components, in steps of 1/256, with the nearest of ``clusters`` centroids.

    The first centroids are the vectors whose ids hash lowest."""
    vectors = stored(_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), clustering.whole_vector(F.col("embedding"), 256, width).alias("vector"))
        .where("vector is not null"), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    first = np.array([r.vector for r in vectors.orderBy(drawn, "id").limit(clusters).collect()], np.int64)
    found, centroids, _ = clustering.cluster(vectors, first.reshape(-1, width), rounds)
    found = stored(found.drop("vector"), "clusters")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(number, inertia.get(number, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
            for number, centroid in enumerate(centroids.tolist())]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(  # one row per cluster
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
