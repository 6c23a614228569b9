"""Nearest neighbours, hard negatives and periodic runs against brute force on
small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratepath.llm import hard_negatives, nearest, repeats

VECTORS = "vec_id long, embedding array<double>, label int, score string"


def made_up_vectors(rows, size, seed):
    """Vectors around a few centres, with some equal ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    vectors = centres[rng.integers(12, size=rows)] + rng.normal(size=(rows, size)) * 0.6
    vectors[rows // 2 : rows // 2 + 40] = vectors[3]
    return vectors


def odd_vectors(size):
    values = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]
    return [(10_000 + 100 * k, v, 1, "clash") for k, v in enumerate(values)] + [(None, [1.0] * size, 1, "clash")]


def test_exact_scores_of_large_numbers():
    rng = np.random.default_rng(2)
    for size, most in [(64, 300), (700, 2**20), (3, 2**29)]:
        a, b = (rng.integers(-most, most, size=(n, size)) for n in (5, 7))
        want = [[sum(x * y for x, y in zip(r, s, strict=True)) for s in b.tolist()] for r in a.tolist()]
        assert hard_negatives.exact_scores(a, b).tolist() == want


def negatives_by_brute_force(rows, step):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    found = []
    for anchor in (i for i in whole if i % step == 0):
        label, mine = whole[anchor]
        scores = [(-sum(x * y for x, y in zip(mine, v, strict=True)), i, other) for i, (other, v) in whole.items() if i != anchor]
        scores.sort()
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fit = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("numbers", [1 << 21, 100])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(hard_negatives, "ANCHOR_NUMBERS", numbers)
    vectors = made_up_vectors(300, 12, 4)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = odd_vectors(12) + [(20_000, [1.0] * 12, None, "clash"), (30_000, [1.0, 2.0], 1, "clash")]
    table = spark.createDataFrame([(*r, "clash") for r in rows] + odd, VECTORS)
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 25 == 0)
    assert sorted(map(tuple, found.collect())) == negatives_by_brute_force(rows, 25)


def test_hard_negatives_of_odd_tables(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 2 == 0).collect() == []
    rows = [(2, [1.0], 0, ""), (2, [1.0], 0, ""), (3, [0.9], 1, "")]
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 2 == 0)
    assert sorted(map(tuple, found.collect())) == [(2, 2, 1, 3, 65536, 58880)] * 2


def nearest_by_brute_force(rows, step, count):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    want = {}
    for i in ids[ids % step == 0].tolist():
        scores = np.einsum("ij,j->i", vectors, vectors[ids == i][0])
        order = [k for k in np.lexsort((ids, -np.round(scores, 9))).tolist() if ids[k] != i][:count]
        want[i] = [(int(ids[k]), scores[k]) for k in order]
    return want


@pytest.mark.parametrize("numbers", [1 << 20, 500])
def test_nearest_vectors(spark, monkeypatch, numbers):
    monkeypatch.setattr(nearest, "BLOCK_NUMBERS", numbers)
    vectors = made_up_vectors(3000, 16, 5)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0, "clash") for i, v in enumerate(vectors)]
    want = nearest_by_brute_force(rows, 20, 20)
    odd = [*odd_vectors(16), (5000, [0.0] * 16, 0, ""), (6000, [1.0, 1.0], 0, ""), (6001, [2.0, 0.0], 0, "")]
    table = spark.createDataFrame(rows + odd, VECTORS)
    found = nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    by_query = {}
    for r in sorted(found):
        by_query.setdefault(r.query_id, []).append(r)
    assert [tuple(r) for r in by_query.pop(6000)] == [(6000, 1, 6001, 2.0)]
    assert set(by_query) == set(want)
    hits = 0
    for i, best in want.items():
        assert [r.rank for r in by_query[i]] == list(range(1, 21))
        assert by_query[i] == sorted(by_query[i], key=lambda r: (-r.score, r.vec_id))
        hits += len({r.vec_id for r in by_query[i]} & {k for k, _ in best})
    assert hits >= 0.9 * 20 * len(want)
    # Copies: equal scores, smaller ids first, the query itself left out.
    copies = [3, *range(1500, 1540)]
    assert [r.vec_id for r in by_query[1500]] == [i for i in copies if i != 1500][:20]


def test_nearest_vectors_of_few_rows(spark):
    assert nearest.nearest_vectors(spark.createDataFrame([], VECTORS), F.col("vec_id") % 2 == 0).collect() == []
    rows = [(2, [1.0, 0.0], 0, ""), (2, [1.0, 0.0], 0, ""), (3, [0.5, 9.0], 1, "")]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 2 == 0)
    assert sorted(map(tuple, found.collect())) == [(2, 1, 2, 1.0)] * 2 + [(2, 2, 3, 0.5)] * 2


def runs_by_brute_force(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            smaller = any(run[p:] == run[:-p] for p in range(1, q))
            if len(run) >= max(6, 4 * q) and not smaller:
                found.append((start, len(run), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def report_by_brute_force(text):
    words = [w for w in re.split("[ \t-\r]+", text or "") if w]
    runs = runs_by_brute_force(words)
    dropped = {k for a, n, q in runs for k in range(a + q, a + n)}
    kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
    longest = (None,) * 4
    if runs:
        a, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2]))
        longest = (a, n, q, 1000 * n // q)
    listed = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
    return (len(runs), *longest, *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, kept)))


@pytest.mark.parametrize("held", [200_000, 50])
def test_periodic_passages_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(repeats, "WORDS_HELD", held)
    rng = random.Random(9)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            piece = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
            words += piece * rng.randrange(1, 9) + piece[: rng.randrange(len(piece))]
        texts.append(" ".join(words))
    texts += [None, "", " \n", "a a a a a", "a a a a a a", "A a " * 9, "é b é b\t" * 5, "x " * 40, "w " * 70_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "b b b b b b b", ""), (7, texts[7], "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_runs string")
    found = sorted(map(tuple, repeats.periodic_passages(table).collect()), key=str)
    short = {t: report_by_brute_force(t) for _, t, _ in rows if t != texts[-1]}
    short[texts[-1]] = (1, 0, 70_000, 1, 70_000_000, *(hashlib.sha256(x).hexdigest() for x in (b"0,70000,1\n", b"w")))
    assert found == sorted(((i, *short[t]) for i, t, _ in rows), key=str)


def test_periodic_passages_of_an_empty_table(spark):
    assert repeats.periodic_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
