"""Language, quality, toxicity and n-gram models, by held-out accuracy and by
brute force on rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratepath.llm import language, likelihood, quality, toxicity

SYLLABLES = {"aa": ["the", "ing", "er", "and"], "bb": ["sch", "ein", "ung", "ä"], "cc": ["ção", "os", "ar", "que"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return [(i, prose(rng, lang, rng.randrange(2, 80)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]


ODD = [(1000, None, None), (1001, "", "aa"), (1002, "123 !?\n", None), (None, "the and", "aa"), (1004, "日本語", None)]


def test_languages_of_held_out_texts(spark, texts):
    schema = "doc_id long, text string, lang string"
    labelled = spark.createDataFrame(texts[:200] + ODD, schema)
    profiles = language.learn_profiles(labelled)
    docs = spark.createDataFrame(texts[200:] + ODD, schema).withColumn("score", F.lit("clash"))
    found = language.identify(docs, profiles).collect()
    assert sum(r.lang == r.lang_pred for r in found if r.doc_id and r.doc_id < 1000) >= 98
    odd = {r.doc_id: (r.lang_pred, r.score) for r in found if r.doc_id is None or r.doc_id >= 1000}
    assert odd[1000] == odd[1001] == odd[1002] == ("und", 0.0)
    assert odd[None][0] == "aa" and odd[1004][1] == 0.0
    kept = language.in_known_language(docs, profiles, language.lowest_score(labelled, profiles))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in texts[200:]} | {None}


def test_texts_in_other_languages_are_left_out(spark, data_dir):
    labelled = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    profiles = language.learn_profiles(labelled)
    other = [
        "Wczoraj wieczorem poszliśmy do kina, a potem wróciliśmy do domu pieszo przez park.",
        "Huomenna menemme kaupunkiin ostamaan ruokaa ja uusia kenkiä lapsille.",
        "Yarın sabah erkenden kalkıp denize gideceğiz ve akşam eve döneceğiz.",
        "qzx vkj wpt xxq",
    ]
    short = ["Hello.", "Yes", "Thank you", "Guten Morgen", "The weather is nice today."]
    docs = spark.createDataFrame([(t,) for t in other + short], "text string")
    kept = language.in_known_language(docs, profiles, language.lowest_score(labelled, profiles))
    assert {r.text for r in kept.collect()} == set(short)


def test_languages_without_examples(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.learn_profiles(none) == {}
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [tuple(r)[2:] for r in language.identify(docs, {}).collect()] == [("und", 0.0)]


def test_grams_of_a_long_text_do_not_depend_on_pieces(monkeypatch):
    text = prose(random.Random(2), "bb", 400)
    whole = [x.tolist() for x in language.gram_counts(text)]
    monkeypatch.setattr(language, "_PIECE", 97)
    assert [x.tolist() for x in language.gram_counts(text)] == whole


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.choice(list(SYLLABLES)), rng.randrange(5, 60)) for _ in range(1600)]
    rows = [(i, t if i % 4 else " | ".join(t.upper().split()) + " $$%", int(i % 4 > 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, ""), (None, "x")], "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i, _, q in rows[:1500] if q and rng.random() < 0.5], "doc_id long")
    model = quality.learn_quality(docs.where("doc_id < 1500"), good)
    assert 0.6 < model.prior < 0.9
    found = {r.doc_id: r for r in quality.score_quality(docs.withColumn("predicted", F.lit("clash")), model).collect()}
    assert sum(found[i].predicted == q for i, _, q in rows[1500:]) >= 95
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[9000].score == found[9001].score


def test_quality_without_examples(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = quality.learn_quality(docs.where("false"), docs.where("false").select("doc_id"))
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5]


def test_toxicity_of_held_out_texts(spark, texts):
    rng = random.Random(8)
    rows = []
    for i, text, _ in texts:
        sentences = [f"{text[k : k + 40]}." for k in range(0, len(text), 40)]
        if i % 3 == 0:  # "grunz" stands in for an insult, with changing ends
            sentences.insert(rng.randrange(len(sentences) + 1), f" You grunz{rng.choice(['o', 'ig', 'er', 'ette'])} there!")
        rows.append((i, "".join(sentences), int(i % 3 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows[:200]] + [(1000, None), (1001, 0), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(labels, docs)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs.withColumn("score", F.lit("clash")), model).collect()}
    assert sum(found[i].predicted == x for i, _, x in rows[200:]) >= 97
    for i, text, x in rows[200:]:
        if x and found[i].predicted:
            assert any("grunz" in text[s.start : s.end] for s in found[i].offending)
    assert found[1000].score == found[1001].score == 0


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.learn_toxicity(spark.createDataFrame([], "doc_id long, toxic int"), docs)
    assert [r.predicted for r in toxicity.score_toxicity(docs, model).collect()] == [0]


class PlainModel:
    """The n-gram model of token lists, by its definition."""

    def __init__(self, texts):
        lines = [["<s>", *t] for t in texts]
        self.n = Counter(tuple(x[k - w : k]) for x in lines for w in (1, 2, 3) for k in range(w, len(x) + 1))
        self.words = {g[0] for g in self.n if len(g) == 1} - {"<s>"}
        self.floor = sum(map(len, texts)) + 0.1 * (len(self.words) + 1)

    def chance(self, context, word):
        if not context:
            return (self.n[(word,)] + 0.1) / self.floor
        shorter = self.chance(context[1:], word)
        if self.n[context] < 2:
            return shorter
        trust = likelihood.TRUST[len(context) - 1]
        return (self.n[(*context, word)] + trust * shorter) / (self.n[context] + trust)

    def score(self, tokens):
        line = ["<s>", *tokens]
        return sum(math.log10(self.chance(tuple(line[max(0, k - 2) : k]), line[k])) for k in range(1, len(line)))


@pytest.mark.parametrize("filler", [0, 600_000])
def test_likelihoods(spark, monkeypatch, filler):
    """N-grams seen twice count, however many other words there are."""
    monkeypatch.setattr(likelihood, "PACK_BYTES", 500)
    rng = random.Random(6)
    line = "the quick fox jumps over the lazy dog".split()
    train = [(i, " ".join(rng.choices(["The", *line], k=6) + line[rng.randrange(4) :])) for i in range(80)] + [(80, None), (81, "")]
    train += [(82, "twice seen words"), (83, "twice seen words"), (84, "x " * filler)]
    docs = [*train, (200, " ".join(line)), (201, "new words\N{NO-BREAK SPACE}here the"), (None, "fox"), (202, None), (203, "twice seen words")]
    found = likelihood.score_texts(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), F.col("doc_id") < 100).collect()
    tokens = {i: [*(t or "").lower().replace("\N{NO-BREAK SPACE}", "_").split(), "</>"] for i, t in docs}
    counts = Counter(w for i, _ in train for w in tokens[i])
    total, floor = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    model = PlainModel([tokens[i] for i, _ in train])
    assert len(found) == len(docs)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / floor) for w in own))
        assert r.score == pytest.approx(model.score(own))
    by_id = {r.doc_id: r for r in found}
    assert by_id[200].score > by_id[200].base_score
    assert by_id[203].score > -4 - math.log10(total)

    # The words after any context, with one unknown word, share a chance of 1.
    for context in ((), ("the",), ("the", "quick"), ("lazy", "dog"), ("new",), ("<s>",)):
        assert sum(model.chance(context, w) for w in [*model.words, "unseen"]) == pytest.approx(1)


def test_likelihoods_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    found = likelihood.score_texts(docs, F.lit(False)).first()
    assert (found.n_tokens, found.n_known, found.train_tokens) == (3, 0, 0)
    assert likelihood.score_texts(docs.where("false"), F.lit(True)).collect() == []


def test_long_harmless_texts_are_not_toxic(spark):
    """Made-up labels: every document with the word "vile" is toxic."""
    rng = random.Random(8)
    plain = [" ".join(rng.choices(["one", "two", "tree", "house", "river"], k=6)) + "." for _ in range(400)]
    rows = [(i, " ".join(rng.choices(plain, k=5)) + (" You are vile and bad." if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.learn_toxicity(spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"), docs)
    texts = [(1, "The river and the house. " * 100_000), (2, " ".join(plain) * 50), (3, plain[0] + " So vile and bad. " + plain[1])]
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [found[i].predicted for i in (1, 2, 3)] == [0, 0, 1]
    assert all(bool(r.offending) == bool(r.predicted) for r in found.values())


def test_one_wrong_label_lets_no_other_language_in(spark, texts):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(["The river runs past the old house and the mill"] * 60)], "doc_id long, text string, lang string")
    docs = docs.union(spark.createDataFrame([(100, "xkq zzv wqj pfx", "en")], docs.schema))
    profiles = language.learn_profiles(docs)
    least = language.lowest_score(docs, profiles)
    other = spark.createDataFrame([(1, "Wczoraj wieczorem padał deszcz"), (2, "The old house")], "doc_id long, text string")
    assert [r.doc_id for r in language.in_known_language(other, profiles, least).collect()] == [2]


def test_language_limit_follows_all_labelled_texts(spark):
    # Made-up texts: the odd ones are in the documents that a draw by id leaves out.
    draw = F.pmod(F.xxhash64("doc_id", F.lit("profile")), F.lit(1 << 20)) / (1 << 20)
    ids = spark.range(2000).withColumnRenamed("id", "doc_id").withColumn("odd", (draw > 0.5) & (F.col("doc_id") % 5 == 0))
    text = F.when(F.col("odd"), "zxq vkj qqx jzv kxz").otherwise("the old house stands near the long river")
    docs = ids.select("doc_id", text.alias("text"), F.lit("en").alias("lang"))
    profiles = language.learn_profiles(docs.where("text like 'the%'"))
    assert language.lowest_score(docs, profiles) < 0.5 * language.lowest_score(docs.where("text like 'the%'"), profiles)
