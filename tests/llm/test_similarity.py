"""Near-duplicate texts and embeddings against brute force on small rows made
up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratepath.llm import ngram_join, pivots
from ratepath.operators.components import components

TEXTS = "doc_id long, text string"


def reachable(ids, links):
    """The smallest id that each id reaches."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def shingles(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def made_up_texts(rng):
    """Families of texts that differ from a common one by a few words."""
    texts = []
    for _ in range(25):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(3, 160))]
        for _ in range(rng.randrange(1, 9)):
            words = list(base)
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(4000)}"
            texts.append(" ".join(words))
    return texts


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (101, 101), (103, 100)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == reachable({i for x in links for i in x}, links)
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_similar_documents_equal_brute_force(spark):
    texts = made_up_texts(random.Random(5))
    odd = [None, "", " \n\t", "One two", "one  TWO", "a b c d e", "A B\tC d\ne", "é É", "x" * 50_000]
    rows = list(enumerate(texts + odd))
    sets = {i: shingles(t) for i, t in rows}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = reachable(sets, links)
    found = ngram_join.similar_documents(spark.createDataFrame(rows, TEXTS).withColumn("component_id", F.lit("clash")))
    assert sorted(map(tuple, found.collect())) == [(i, len(sets[i]), want[i]) for i in sorted(sets)]


def test_similar_documents_on_odd_tables(spark):
    empty = spark.createDataFrame([], TEXTS)
    assert ngram_join.similar_documents(empty).collect() == []
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f")]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted(map(tuple, found), key=str) == [(7, 2, 7), (7, 2, 7), (9, 2, 7), (None, 2, None)]
    kept = ngram_join.one_of_each_group(spark.createDataFrame(rows, TEXTS)).collect()
    assert [r.doc_id for r in kept] == [7]


def test_a_large_group_is_not_expanded_into_its_pairs(spark, monkeypatch):
    rng = random.Random(11)
    base = [f"w{k}" for k in range(140)]
    texts = []
    for _ in range(400):
        words = list(base)
        for _ in range(2):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    ids = rng.sample(range(10_000), len(texts))
    compared = []
    linked = ngram_join._linked

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return linked(pairs, *rest)

    monkeypatch.setattr(ngram_join, "_linked", counted)
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), TEXTS)
    found = {r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert found == {min(ids)}
    assert compared[-1] < len(texts)


def test_full_counts_rule_nothing_out():
    """Two equal points of 200,000 shingles in each group."""
    full = np.full((1, ngram_join.GROUPS), ngram_join.MOST_COUNTED, np.uint16)
    n = np.array([200_000 * ngram_join.GROUPS])
    assert ngram_join._may_link(full, full, n, n, 75).all()
    assert not ngram_join._may_link(full, full // 2, n, n, 75).any()


def test_large_cells_are_dealt_out_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 4)
    monkeypatch.setattr(ngram_join, "STAR_ROUNDS", 1)
    rng = random.Random(3)
    base = [f"w{k}" for k in range(60)]
    texts = [" ".join(base[:k] + [f"x{rng.random()}"] + base[k + 1 :]) for k in range(1, 59, 2)]
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), TEXTS)).collect()
    assert {r.doc_id: r.component_id for r in found} == reachable(sets, links)


@pytest.mark.parametrize("block_rows", [2048, 5])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(pivots, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=24) for _ in range(60)]
    for base in vectors[:20]:
        vectors += [base + rng.normal(size=24) * rng.choice([0.05, 0.2, 0.35]) for _ in range(4)]
    vectors += [vectors[0], vectors[0] * 3]
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    want = reachable(range(len(vectors)), [(int(a), int(b)) for a, b in np.argwhere(linked)])
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [float("inf")] * 24, []]
    rows += [(1000 + i, v, "clash") for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), "clash")]
    found = pivots.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept string"))
    by_id = {r.vec_id: r for r in found.collect()}
    got = sum(by_id[i].n_links for i in range(len(vectors)))
    assert 0.9 * linked.sum() <= got <= linked.sum()
    assert all(by_id[i].n_links <= linked[i].sum() for i in range(len(vectors)))
    assert np.mean([by_id[i].component_id == want[i] for i in want]) >= 0.9
    for i in range(1000, 1000 + len(odd)):
        assert tuple(by_id[i]) == (i, 0, i, True)
    assert tuple(by_id[None]) == (None, 0, None, False)


def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0]), (3, [3.0, -1.0, 0.0]), (4, [1.0, 2.0]), (5, [2.0, 4.0]), (6, [1.0, 2.0])]
    found = pivots.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4)}


def test_similar_vectors_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert pivots.similar_vectors(empty).collect() == []
