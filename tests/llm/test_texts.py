"""Benchmark leaks, secrets, token counts, source mixes and the queries and
pipeline over them, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from ratepath.llm import decontaminate, lexicon, mixing, queries, secrets, token_counts

TEXTS = "doc_id long, text string"


def test_leaks_despite_replaced_words(spark):
    rng = random.Random(1)
    items = [[f"b{rng.randrange(900)}" for _ in range(n)] for n in (16, 30, 55, 5)]
    benchmark = [(k, " ".join(x)) for k, x in enumerate(items)] + [(9, " ".join(items[0]).upper()), (10, None), (11, "")]

    def around(words):
        return " ".join([*(f"x{rng.randrange(900)}" for _ in range(40)), *words, *(f"x{rng.randrange(900)}" for _ in range(40))])

    changed = list(items[1])
    changed[4] = changed[17] = "other"
    docs = [
        (1, around(items[0])),
        (2, around(changed).replace(" ", ",\n")),
        (3, " ".join(items[2][20:])),
        (4, around(items[0][:6])),
        (5, around([])),
        (6, None),
        (7, ""),
        (8, around(items[3])),
        (None, around(items[0])),
    ]
    docs = spark.createDataFrame(docs, TEXTS).withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    same = [(i, item, 40, 16) for i in (1, None) for item in (0, 9)]
    assert sorted(map(tuple, found), key=str) == sorted([*same, (2, 1, 40, 24), (3, 2, -20, 35), (8, 3, 40, 5)], key=str)
    kept = decontaminate.without_leaks(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 7]
    assert decontaminate.find_leaks(docs, benchmark.where("false")).collect() == []
    assert decontaminate.find_leaks(docs.where("false"), benchmark).collect() == []


def test_leaks_equal_brute_force(spark):
    """Passages of 3 to 60 words with up to two words replaced, in every third
    document the whole text and in others amid other words."""
    rng = random.Random(4)
    items = [[f"b{rng.randrange(3000)}" for _ in range(n)] for n in range(1, 61)]
    docs = []
    for item in items:
        for replaced in range(3):
            for _ in range(2):
                words = list(item)
                for k in rng.sample(range(len(words)), min(replaced, len(words))):
                    words[k] = "other"
                more = [f"b{rng.randrange(3000)}" for _ in range(rng.choice([0, 7, 30]))]
                docs.append(more + words + more[::-1])

    def leaks(words, item):
        for start in range(-len(item) + 1, len(words)):
            same = [0 <= start + k < len(words) and words[start + k] == w for k, w in enumerate(item)]
            if sum(same) >= 0.8 * len(item):
                return True
        return False

    want = {(d, i) for d, words in enumerate(docs) for i, item in enumerate(items) if len(item) > 2 and leaks(words, item)}
    texts = spark.createDataFrame([(d, " ".join(words)) for d, words in enumerate(docs)], TEXTS)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(texts, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)


def platform_token():
    """A made-up token with a right checksum."""
    body, crc, digits = "a1B2" * 7 + "zz", 0, ""
    crc = zlib.crc32(body.encode())
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = secrets.BASE62[digit] + digits
    return f"ghp_{body}{digits}"


def plain_search(text):
    """Secrets of the first three kinds by regular expressions alone."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), m.end(), 0) for m in re.finditer(assign, text, re.A | re.I) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_secrets_equal_a_plain_search():
    rng = random.Random(9)
    # Pieces of made-up credentials in any order.
    pieces = ["password", "PassWd", "token", "api_key", "APIKEY", "secret", '"', "'", " ", ":", "=", "abc123"]
    pieces += ["AKIA", "AKIA" + "X7" * 9, "0123456789abcdef" * 2, "İ", "ſecret", "é", "\n", "K"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert [(a, b, k) for a, b, k, _ in secrets.find_secrets(text) if k < 3] == plain_search(text)


def test_checksums_and_redaction(spark):
    token = platform_token()
    wrong = token[:-1] + ("0" if token[-1] != "0" else "1")
    rows = [(1, f"é {token} x"), (2, f"{wrong}"), (3, "password = hunter22, ok"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, TEXTS)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.scan(docs).collect()}
    assert found == {1: [("platform", 2, 42)], 2: [], 3: [("assign", 0, 19)], 4: [], 5: []}
    texts = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert texts == {1: "é [platform] x", 2: wrong, 3: "password = [assign], ok", 4: None, 5: ""}


def test_token_counts_equal_the_encoder(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "frequent_units", lambda t: lexicon.frequent_units(t, most=20))
    words = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(2)
    pieces = ["the", "Word", "  ", " ", "▁", "_", "²", "é", "日本", "😀", ".", ",(", "\n", "\t", "1", "<s>", "\x00"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(400)] + [None, "", " ", "a " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXTS).withColumn("n", F.lit("clash"))
    for r in token_counts.count_tokens(docs).collect():
        text = texts[r.doc_id] or ""
        n = len(words.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 4096)
    assert token_counts.count_tokens(docs.where("false")).collect() == []


def highest_quotients(votes, seats, most):
    won = [0] * len(votes)
    for _ in range(seats):
        open_ = [k for k in range(len(votes)) if won[k] < most[k] and votes[k] > 0]
        if not open_:
            break
        won[max(open_, key=lambda k: (votes[k] / (2 * won[k] + 1), -k))] += 1
    return won


def test_seats_by_highest_quotients():
    rng = random.Random(3)
    for _ in range(500):
        votes = [rng.choice([0, rng.randrange(1, 1000) + rng.random()]) for _ in range(rng.randrange(1, 8))]
        most = [rng.randrange(0, 40) if rng.random() < 0.3 else 1000 for _ in votes]
        seats = rng.randrange(0, 60)
        assert mixing.sainte_lague(votes, seats, most) == highest_quotients(votes, seats, most)
    assert mixing.sainte_lague([], 3, []) == []


def test_targets_stop_at_the_limit(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 1000), ("d", 0), (None, 500)]
    rows = mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()
    # Weights 5, 2, 1, 5, 2: a stops at 30 and d at 0, the others share the rest.
    assert {r.source: round(r.target, 6) for r in rows} == {"a": 30, "b": 992, "c": 496, "d": 0, None: 992}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(0, 300), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(None, "w w w", "a"), (7, "w", "a"), (7, "w", "a"), (900, None, "b")]
    docs = spark.createDataFrame(rows, TEXTS + ", source string").withColumn("size", mixing.word_count("text"))
    mixed = mixing.mix_sources(docs.withColumn("target", F.lit("clash")))
    found = mixed.drop("text").collect()
    assert len(found) == len(rows)
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs).drop("text").collect()))
    copies = mixing.mixed_documents(docs)
    assert copies.where(mixing.word_count("text") != F.col("size")).count() == 0  # whole texts only
    near = [(r.source, r.size * int(r.taken / r.size + 0.5)) for r in found if r.size]
    sums = copies.groupBy("source").agg(F.sum("size").alias("n")).collect()
    assert {r.source: r.n for r in sums} == {s: sum(n for x, n in near if x == s) for s in ("a", "b", "c", None)}
    for r in sums:
        assert r.n == pytest.approx(next(x.target for x in found if x.source == r.source), rel=0.02)
    assert mixing.mix_sources(docs.where("false")).collect() == []


def test_small_sources_of_a_large_mix_come_near_their_targets(spark):
    words = {"a": (300, 5), "b": (300, 10), "c": (300, 100), "d": (100_000, 1000)}
    rows = [spark.range(n).select(F.col("id").alias("doc_id"), F.lit(s).alias("source"), F.lit(k).alias("size")) for s, (n, k) in words.items()]
    docs = rows[0].union(rows[1]).union(rows[2]).union(rows[3])
    sums = mixing.mix_sources(docs).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert {r.source for r in sums} == set(words)
    for r in sums:
        assert r.taken == pytest.approx(r.target, rel=0.02)


def test_queries_return_a_row_per_document(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    for query in (queries.document_languages, queries.document_secrets, queries.source_mix, queries.document_tokens):
        rows = query(spark, small_dir).collect()
        assert len({r.doc_id for r in rows}) == len(rows) == n


def test_pipeline_stages_keep_clean_documents(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60)
    columns = docs.columns
    rng = random.Random(1)
    clean = " ".join(f"thing{rng.randrange(999)}" for _ in range(80))
    extra = [(10_001, clean, "en", "web", 0), (10_002, clean, "en", "web", 0), (10_003, "?!", None, "web", 0), (10_004, None, None, None, None)]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    ids = {r.doc_id for r in docs.where("doc_id > 10000").collect()}
    assert ids == {10_001}


def test_pipeline_stages_on_empty_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).collect() == []
