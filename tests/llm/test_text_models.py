"""Language identification, toxicity, token counts and SimHash on small made-up texts."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kestrel.llm import langid, simhash, tokencount, toxicity

# Word lists that stand for two languages; texts are drawn from them.
NORTH = "der wald und die strasse sind heute nicht so laut wie am morgen".split()
SOUTH = "el bosque y la calle no son tan ruidosos como por las mañanas".split()
DOCS = "doc_id long, text string, lang string"


def drawn(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n))


def test_languages_of_held_out_odd_and_distant_texts(spark):
    learn = [(i, drawn(NORTH if i % 2 else SOUTH, 60, i), "de" if i % 2 else "es") for i in range(80)]
    docs = spark.createDataFrame([*learn, (900, None, "de"), (901, "text", None)], DOCS)
    model = langid.train(docs)
    asked = [drawn(NORTH, 40, 1000), drawn(SOUTH, 40, 1001), None, "", "12 34 !!", "ё" * 3000, drawn(SOUTH, 200_000, 7)]
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = [tuple(r.found) for r in rows.select("doc_id", langid.identify(model, F.col("text")).alias("found")).orderBy("doc_id").collect()]
    assert [g[0] for g in got] == ["de", "es", "und", "und", "und", got[5][0], "es"]
    assert [g[2] for g in got] == [False, False, True, True, True, True, False]
    assert all(0 <= g[1] <= 1 for g in got)


def test_without_labelled_texts_every_language_is_unknown(spark):
    model = langid.train(spark.createDataFrame([], DOCS))
    assert model.predict("some text") == ("und", 0.0, True)


def test_numerals_are_no_letters():
    assert not any(langid.has_letter(t) for t in (None, "", "12 _ 34", "\u00b2 \u00bd \u2167"))
    assert langid.has_letter("\u00b2 \u00e9") and langid.has_letter("\u6f22")


def test_grammar_weighs_the_words_around_an_insult():
    model = toxicity.ToxicityModel()
    kinds = lambda text: [kind for kind, _, _ in model.matches(text)]
    # Made-up sentences for the grammar.
    assert kinds("You are an idiot.") == ["insult+target"]
    assert kinds("What an idiot") == ["insult"]
    assert kinds("never an idiot") == ["negated"]
    assert kinds("he said idiot") == ["reported"]
    assert kinds("I will hurt you") == ["threat+target"]
    assert kinds("it may hurt. You know") == []  # the target is in another clause
    far = "on one of these long and dark winter evenings in the old town "
    assert kinds(f"I will hurt, {far}, you") == kinds(f"you, {far}, I will hurt") == ["threat+target"]
    assert kinds(f"never {far} an idiot") == ["negated"] and kinds(f"he said {far} idiot") == ["reported"]
    assert kinds("Fine. You idiot, never a moron! What trash") == ["insult+target", "negated", "insult"]
    assert kinds("the kidiot, a fine day for you") == []
    assert model.score("You are an idiot.")[0] > 0.3 > model.score(None)[0] == model.score("")[0]


def test_toxicity_learns_invented_insults(spark):
    filler = [f"{a}{b}{c}" for a in ("lo", "mi", "ta", "re") for b in ("san", "ver", "dol") for c in ("te", "ra", "ni", "mus")]
    rows, labels = [], []
    for i in range(300):
        words = random.Random(i).choices(filler, k=80) + ["own" * 4 + str(i).translate(str.maketrans("0123456789", "abcdefghij"))]
        if toxic := i % 3 == 0:
            for k in range(3):
                words.insert(10 * k, "zorgl" + random.Random(i + k).choice(["ig", "et", "am"]))
        rows.append((i, " ".join(words), "xx"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    marks = spark.createDataFrame([*labels[:200], (999, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, marks)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(model, F.col("text"))["score"].alias("s")).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, toxic in labels[200:])


def test_no_labels_leave_the_starting_grammar(spark):
    model = toxicity.train(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, toxic int"))
    assert model == toxicity.ToxicityModel()


def plain_count(word, scores, byte_score):
    best = [(0.0, 0)] + [None] * len(word)
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + size * byte_score, best[end - 1][1] - size)]
        options += [(best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in scores]
        best[end] = max(options)
    return -best[-1][1]


def test_shared_prefixes_count_like_separate_words():
    rng = random.Random(3)
    pieces = {"".join(rng.choices("ab▁", k=rng.randint(1, 4))) for _ in range(25)}
    counter = tokencount.UnigramCounter({p: -float(rng.randint(1, 9)) for p in pieces})
    texts = [" ".join("".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(20)) for _ in range(30)]
    want = [sum(plain_count("▁" + w, counter.scores, counter.byte_score) for w in t.split()) for t in texts]
    assert counter.count(texts) == want and counter.count([None, "", " \n"]) == [0, 0, 0]


def plain_fingerprint(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " ", "One", "a B c", "A b c d e É É", drawn(SOUTH, 3000, 2)])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint_of(text, 4) == plain_fingerprint(text, 4)


def test_links_join_exactly_the_fingerprints_within_the_radius(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values)[:30]:
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
            values.add(value)
    values = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    want = simhash.forest(*np.nonzero(near), len(values))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    for per_task in (1 << 20, 1 << 12):  # few tasks, many tasks
        edges = [(place[r.a], place[r.b]) for r in simhash.link(frame, 4, per_task).collect()]
        assert all(near[a, b] or want[a] == want[b] for a, b in edges)
        a, b = np.array(edges).T
        assert (simhash.forest(a, b, len(values)) == want).all()


def test_copies_and_odd_rows_share_a_component(spark):
    text = drawn(SOUTH, 80, 1)
    rows = [(7, text, "clash"), (3, text.upper().lower(), None), (9, None, "x"), (8, "  ", "x"), (5, drawn(NORTH, 80, 2), "x"), (5, drawn(NORTH, 80, 2), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(3, 3), (5, 5), (5, 5), (7, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
