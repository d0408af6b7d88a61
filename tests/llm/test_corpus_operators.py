"""Mixing, packing, top-k search, licences, SpotSigs and chat formatting on small rows."""

import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import chat, licenses, mixing, packing, spotsigs, topk
from kestrel.llm.components import connected_components


def test_mix_reaches_its_targets_and_caps(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "c", "c", "c", None]), 1) for i in range(900)] + [(1000, None, "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    sized = mixing.sizes(docs)
    got = mixing.plan(sized, (5, 2, 1)).copies(sized).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    weights = {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}
    capped, total = {"empty"}, sum(sizes.values())
    while True:  # share what the capped sources leave until no other source exceeds its cap
        level = (total - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s, w in weights.items() if s not in capped and level * w > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for source, weight in weights.items():
        want = 3 * sizes[source] if source in capped else level * weight
        assert math.isclose(target[source], want) and abs(taken[source] - want) <= 5
    assert mixing.plan(sized.limit(0), (5, 2, 1)).copies(sized.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [
    {"a": 50, "b": 20}, {"a": 50, "b": 50, "c": 50, "d": 50}, {"a": 100, "b": 40, "c": 20}, {"a": 1, "b": 1000, "c": 1, "d": 9}, {"a": 0, "b": 7}, {"a": 5}])
def test_targets_share_all_words(spark, sizes):
    weights = dict(zip(sorted(sizes), [5, 2, 1] * 2))
    want, open_sources = {}, set(sizes)
    while True:  # cap one source after the other until no share is above its cap
        level = (sum(sizes.values()) - sum(want.values())) / sum(weights[s] for s in open_sources)
        over = [s for s in open_sources if level * weights[s] > 3 * sizes[s]]
        if not over:
            break
        want |= {s: 3 * sizes[s] for s in over}
        open_sources -= set(over)
    want |= {s: level * weights[s] for s in open_sources}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(frame, (5, 2, 1)).collect()}
    assert got == pytest.approx(want) and sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_sources_may_share_ids_and_documents_any_columns(spark):
    rng = random.Random(3)
    rows = [(i % 30, "w " * rng.randint(1, 9), "abc"[i // 30], 1, 2, 3, 4, 5) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int, source_size int, copies int, below int, last int")
    taken = mixing.plan(mixing.sizes(docs), (5, 2, 1)).taken(docs).collect()
    assert Counter(tuple(r.row) for r in taken) == Counter(rows)
    for source in "abc":
        words = sum(r.row.text.count(" ") * r.copies for r in taken if r.row.source == source)
        assert abs(words - next(r.target for r in taken if r.row.source == source)) <= 10


def test_packing_uses_each_piece_once_and_few_sequences(spark):
    rng = random.Random(2)
    rows = [(i, min(int(rng.expovariate(1 / 30)) + 1, 100)) for i in range(3000)] + [(i, 33) for i in range(5000, 6000)] + [(1, 5), (1, 5)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long")
    packed = packing.pack(pieces, capacity=100, rows_per_part=500).collect()
    assert Counter((r.doc_id, r.length) for r in packed) == Counter(rows)
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 100 and len(ends) <= 1.01 * sum(n for _, n in rows) / 100 + 1
    assert packing.pack(pieces.limit(0), capacity=100).count() == 0


def test_token_ids_equal_the_tokenizer_files(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    ranks, reference = f"{folder}/byte_bpe_50k.tiktoken", Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = ["", " a  b\n\n c ", "it's we'll", "é 漢字 🙂", "a <|endoftext|> b", "x" * 5000,
             *["a" + blank * 3000 + end for blank in (" ", "\n", "\u00a0", " \t") for end in ("", "b", " b", "\nb", "<|endoftext|>")], " " * 2000 + "a" + "\n" * 1001 + " b"]
    for text in texts:
        assert packing.token_ids(text, ranks).tolist() == reference.encode(text, add_special_tokens=False).ids
    assert len(packing.token_ids("a" + " \n" * 500_000 + "b", ranks)) == len(reference.encode("a" + " \n" * 500_000 + "b", add_special_tokens=False).ids)
    docs = spark.createDataFrame([(1, "word " * 25, "x"), (2, None, "x")], "doc_id long, text string, piece string")
    cut = [tuple(r)[:4] for r in packing.token_pieces(docs, ranks, capacity=10).orderBy("doc_id", "piece").collect()]
    total = len(packing.token_ids("word " * 25, ranks)) + 1
    first = total % 10 or 10
    assert cut == [(1, 0, 0, first)] + [(1, i + 1, first + 10 * i, 10) for i in range((total - first) // 10)] + [(2, 0, 0, 1)]


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(400, 5)), 1)
    vectors[50:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [1.0, None, 1.0, 1.0, 1.0]), (1001, [float("nan")] * 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    got = [tuple(r) for r in topk.top_k(frame, F.col("vec_id") % 100 == 0, k=7, block=90, query_block=2).collect()]
    whole = np.floor(1024 * vectors).astype(np.int64)
    want = []
    for q in range(0, 400, 100):
        ranked = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    assert sorted(got) == want
    assert topk.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_license_texts_survive_reformatting(spark):
    known = licenses.known_texts(spark)
    from importlib.resources import files
    mit = files("kestrel.llm").joinpath("license_texts/MIT.txt").read_text()
    changed = mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "1999 SOMEONE").replace("LICENSE", "LICENCE").replace("\n\n", "\n \n * ")
    rows = [(1, mit), (2, changed), (3, mit + " more"), (4, "Some words.\nLICENSED under the apache licence version 2.0"), (5, None), (6, "")]
    found = {r.doc_id: (r.license, r.notices) for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert found[1][0] == found[2][0] == "MIT" and found[3][0] is None
    assert found[4] == (None, ["Apache-2.0"]) and found[5] == found[6] == (None, [])


def test_notices_in_usual_wordings_name_their_licenses(spark):
    # Made-up notice lines.
    said = {"Released under the MIT License.": ["MIT"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "Distributed under the GNU GPL v3": ["GPL-3.0"],
            "Copyright 2020 Some Name. Licensed under the terms of the Apache License 2.0": ["Apache-2.0"], "License: BSD-3-Clause": ["BSD-3-Clause"],
            "Available under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
            "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"], "Released under LGPLv2.1.": ["LGPL-2.1"],
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
            "A licence to mitigate, released under mitigating terms": [], "She studied at MIT without a license": []}
    docs = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    found = {r.doc_id: r.notices for r in licenses.scan(docs, licenses.known_texts(spark)).collect()}
    assert [found[i] for i in range(len(said))] == list(said.values())


def test_endless_notices_do_no_harm(spark):
    said = ["licensed under " + f"{word} " * 100_000 for word in ("the", "mit", "license", "mit or", "apache 2 0 and")]
    found = licenses.scan(spark.createDataFrame(list(enumerate(said)), "doc_id long, text string"), licenses.known_texts(spark)).collect()
    assert {r.doc_id: r.notices for r in found} == {0: [], 1: ["MIT"], 2: [], 3: ["MIT"], 4: ["Apache-2.0"]}


def test_license_texts_are_known_however_they_wrap(spark):
    from importlib.resources import files
    rows = []
    for file in files("kestrel.llm").joinpath("license_texts").iterdir():
        paragraphs = re.split(r"\n\s*\n", file.read_text())
        rows.append((file.name.removesuffix(".txt"), 0, file.read_text()))
        for width in (40, 63, 72, 80, 100):
            # Copyright lines stay lines of their own.
            wrapped = [p if re.search(r"(?i)copyright \(c\)|copyright \[", p) else textwrap.fill(" ".join(p.split()), width) for p in paragraphs]
            rows.append((file.name.removesuffix(".txt"), width, "\n\n".join(wrapped)))
    docs = spark.createDataFrame([(i, r[2]) for i, r in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scan(docs, licenses.known_texts(spark)).collect()}
    assert {name for name, _, _ in rows} >= {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "MIT", "BSD-3-Clause"}
    assert [rows[i][:2] for i in found if found[i] != rows[i][0]] == []


def test_signatures_follow_common_words(spark):
    texts = ["The big red fox of a small town", "the BIG, red fox; of small town!", "a different text in the city", None, "", "the " * 100_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    sets = [r.s for r in frame.select("id", spotsigs.signatures(F.col("text")).alias("s")).orderBy("id").collect()]
    assert sets[0] == sets[1] and len(sets[0]) == 2 and sets[3:] == [[], [], []] and not set(sets[0]) & set(sets[2])
    pairs = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], []), ([1], [1, 2, 3])], "a array<long>, b array<long>")
    assert [r[0] for r in pairs.select(spotsigs.likeness(F.col("a"), F.col("b"), 0.5)).collect()] == [0.5, 1.0, 0.0, 0.0]


def test_signatures_cover_text_without_common_words(spark):
    lists = [" ".join(f"item{100 * k + i}" for i in range(60)) for k in range(3)]
    changed = lists[0].replace("item30", "other")
    texts = [f"The same opening sentence. {t}" for t in (*lists, changed)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(r.s) for r in docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("s")).orderBy("doc_id").collect()]
    assert all(len(s) > 50 for s in sets) and len(sets[0] & sets[1]) <= 3 and len(sets[0] & sets[3]) >= len(sets[0]) - 3
    assert {r.doc_id: r.component_id for r in spotsigs.near_duplicates(docs).collect()} == {0: 0, 1: 1, 2: 2, 3: 0}


def test_signature_classes_equal_brute_force(spark):
    rng = random.Random(12)
    anchors, words = ["the", "of", "and", "der"], [f"w{i}" for i in range(400)]
    passage = " ".join(f"the {w} shared passage" for w in words[:12])
    texts = [None, "", "the of", "the only one"]
    for _ in range(40):
        text = [rng.choice(anchors if i % 4 == 0 else words) for i in range(rng.choice([12, 40, 90]))]
        for _ in range(rng.choice([1, 1, 2, 9])):  # copies drift apart, so that links form chains
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text) + (f" {passage}" if rng.random() < 0.4 else ""))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts[:9])], "doc_id long, text string, node string")
    sets = {r.doc_id: set(r.s) for r in docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("s")).collect()}
    for at_least in (0.8, 0.5):
        root = {i: i for i in sets}

        def find(x, root=root):
            return x if root[x] == x else find(root[x])

        for a in sets:
            for b in range(a):
                if sets[a] == sets[b] or sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= at_least:
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
        got = {r.doc_id: r.component_id for r in spotsigs.near_duplicates(docs, at_least=at_least).collect()}
        assert got == {i: find(i) for i in sets} and 20 < len(set(got.values())) < len(sets) - 30
    assert spotsigs.near_duplicates(docs.limit(0)).count() == 0


def test_layouts_become_the_same_turns(spark):
    # Made-up records in the layouts that the mappings know, and one unknown.
    records = ['{"messages":[{"role":"user","content":"a"},{"role":"assistant","content":null}]}',
               '{"conversations":[{"from":"human","value":"a"},{"from":"gpt","value":""}]}',
               '{"instruction":"a","output":""}', '{"prompt":"a","completion":""}', '{"instruction":"a","input":"","output":""}', '{"other":1}', None]
    frame = spark.createDataFrame(list(enumerate(records)), "id int, json string").select("id", F.parse_json("json").alias("record"))
    turns = [r.turns for r in chat.canonical_turns(frame).select("id", "turns").orderBy("id").collect()]
    assert all([tuple(t) for t in found] == [("user", "a"), ("assistant", "")] for found in turns[:5])
    assert turns[5:] == [None, None]


def test_control_strings_survive_formatting(spark):
    rng = random.Random(6)
    parts = ["<", "[", "\\", "|im_end|>", "|im_start|>", "s>", "/s>", "INST]", "/INST]", "<SYS>>", "\n", "x", " "]
    said = [[("user" if i % 2 else "assistant", "".join(rng.choices(parts, k=12))) for i in range(rng.randint(1, 5))] for _ in range(200)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(said)], "id int, turns array<struct<role string, text string>>")
    made = frame.select("id", "turns", chat.formatted(F.col("turns")).alias("f"))
    for r in made.select("turns", chat.read_turns(F.col("f.text")).alias("back"), chat.read_loss(F.col("f.text"), F.col("f.loss")).alias("loss")).collect():
        assert r.back == r.turns
        assert r.loss == "".join(t.text for t in r.turns if t.role == "assistant")


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(8)
    edges = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 400)] + [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(90)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: find(n) for a, b in edges if a != b for n in (a, b)}
