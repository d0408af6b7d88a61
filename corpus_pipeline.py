"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the stage before it kept.  Its result is written to
the cluster's shared folder and read again, so a lost executor never repeats an earlier
stage.  All stages but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import jobs, langid, mixing, simhash, toxicity
from kestrel.llm.common import stored
from kestrel.session import prepare
from kestrel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity grammar, learned from the labels, rejects."""
    prepare(spark)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text"))["score"] < jobs.TOXIC_FROM)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every known language."""
    prepare(spark)
    return docs.where(~langid.identify(langid.train(docs), F.col("text"))["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: that with the smallest id, or one
    without an id if none has any.  Ids may be null and may repeat."""
    prepare(spark)
    # 128 bits of its content name a row; nulls are hashed by their place.
    content = [*docs.columns, *[F.col(c).isNull() for c in docs.columns]]
    named = docs.withColumn("_h1", F.xxhash64(*content)).withColumn("_h2", F.xxhash64(F.lit(1), *content))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_h1", "_h2")
    found = simhash.near_duplicates(named.select(place.alias("place"), "text"), id_col="place", width=4, radius=4)
    kept = stored(found.where("place = component_id").groupBy("place._h1", "place._h2").agg(F.count("*").alias("rows")), "kept-documents")
    rows = lambda which: named.join(kept.where(which), ["_h1", "_h2"], "left_semi")
    # Only rows that are equal in every column are still there more than once.
    return rows("rows = 1").union(rows("rows > 1").dropDuplicates(["_h1", "_h2"])).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the weights of the sources ask for, or not at all."""
    prepare(spark)
    taken = mixing.plan(mixing.sizes(docs), jobs.SOURCE_WEIGHTS).taken(docs).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence."""
    prepare(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents: the pieces with their sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
