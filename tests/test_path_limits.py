"""Bounded path searches do not list the longest paths to count or compare them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ratepath.operators import graph

SCHEMA = "src string, dst string, weight int"


def _edges(spark):
    draw = random.Random(3)
    names = ["S", *"abcdef"]
    return spark.createDataFrame([(draw.choice(names), draw.choice(names), draw.randint(-2, 3)) for _ in range(45)], SCHEMA)


@pytest.mark.parametrize("hops", [1, 2, 3, 4])
def test_results_equal_those_of_all_paths(spark, monkeypatch, hops):
    edges = _edges(spark)
    paths = graph.simple_paths(edges, "S", hops).collect()
    listed, whole = [], graph.simple_paths
    monkeypatch.setattr(graph, "simple_paths", lambda e, s, n, *more: listed.append(n) or whole(e, s, n, *more))
    counts = {r.node: (r.n_paths, r.min_hops) for r in graph.simple_path_counts(edges, "S", hops).collect()}
    best = {r.node: (r.distance, r.hops, r.path) for r in graph.cheapest_simple_paths(edges, "S", hops).collect()}
    n = Counter(r.node for r in paths)
    assert counts == {v: (n[v], min(r.hops for r in paths if r.node == v)) for v in n}
    assert best == {v: min((r.distance, r.hops, r.path) for r in paths if r.node == v) for v in n}
    assert listed == [max(hops - 1, 1)] * 2


def test_longest_paths_are_not_written_first(spark):
    plan = graph.simple_paths(_edges(spark), "S", 3)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan
