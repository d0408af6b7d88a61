"""Stages of the corpus pipeline on small rows."""

import random
from collections import Counter

import corpus_pipeline


def test_one_row_stays_of_every_group_of_near_duplicates(spark):
    words = [f"w{i}" for i in range(500)]
    a, b, c, d, e = (" ".join(random.Random(i).choices(words, k=80)) for i in range(5))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (None, a, "x"),  # delivered repeatedly
            (3, b, "x"), (3, c, None),  # different texts under one id
            (None, d, "x"), (None, d, "x"), (None, e, None), (None, None, "x"), (9, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = [tuple(r) for r in kept.collect()]
    assert sorted(((i or 0), t) for i, t, _ in got) == sorted([(1, a), (3, b), (3, c), (0, d), (0, e), (9, "")])
    assert all(r in rows for r in got)


def labelled(spark, scratch):
    """Made-up documents with insults in every fourth, and their labels."""
    rng = random.Random(5)
    words = "the house by old road was sold again last year and nobody came to see it".split()
    docs = [(i, " ".join(rng.choices(words, k=40)) + (". You stupid idiot, you moron! " if i % 4 == 0 else ". "), "en", rng.choice("ab")) for i in range(200)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200, 2)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    odd = [(900, None, None, None), (901, "", "en", "a"), (902, "12 34", None, "b")]
    return spark.createDataFrame([(*d, "kept") for d in docs + odd], "doc_id long, text string, lang string, source string, target string")


def test_toxic_and_unknown_documents_go_and_others_stay(spark, scratch):
    docs = labelled(spark, scratch)
    clean = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i in range(200) if i % 4} | {900, 901, 902}
    known = corpus_pipeline.drop_unknown_languages(spark, clean, scratch)
    assert known.columns == docs.columns and {r.doc_id for r in known.collect()} == {i for i in range(200) if i % 4}


def test_the_mix_repeats_rows_and_packing_places_every_piece(spark, scratch):
    docs = labelled(spark, scratch)
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch)
    assert mixed.columns == docs.columns
    words = Counter()
    for row in mixed.collect():
        assert row.target == "kept"
        words[row.source] += len(row.text.split())
    total = sum(len(r.text.split()) for r in docs.where("text is not null").collect())
    # The weights are 5 and 2; the null source has no words to give.
    assert abs(words["a"] - total * 5 / 7) < 50 and abs(words["b"] - total * 2 / 7) < 50
    packed = corpus_pipeline.pack_sequences(spark, mixed, scratch).collect()
    assert Counter(r.doc_id for r in packed) == Counter(r.doc_id for r in mixed.collect())
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_all_stages_run_on_an_empty_table(spark, scratch):
    docs = labelled(spark, scratch).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
    assert docs.count() == 0
