"""Properties checked against brute force on small generated inputs."""

from __future__ import annotations

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F
from ratepath.operators import shortest as sp
from ratepath.operators.graph import simple_paths

NODES = ["S", "A", "B", "N1", "N10", "C"]

edge_lists = st.lists(
    st.tuples(st.sampled_from(NODES), st.sampled_from(NODES), st.integers(0, 9)), min_size=1, max_size=12
)
rating_lists = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u2 ", "u3"]), st.sampled_from(["1", "01", "10", "9", "x"]), st.integers(-1, 11)),
    min_size=1,
    max_size=25,
)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def brute_force_report(edges, source):
    """Cheapest simple route per node by listing every simple path."""
    out = {}
    nodes = {a for a, _, _ in edges} | {b for _, b, _ in edges}
    weight = {}
    for a, b, w in edges:
        if a != b:
            weight[(a, b)] = min(w, weight.get((a, b), w))
    best = {}

    def walk(path, cost):
        last = path[-1]
        for (a, b), w in weight.items():
            if a == last and b not in path:
                key = (cost + w, len(path), path + [b])
                if b not in best or key < best[b]:
                    best[b] = key
                walk(path + [b], cost + w)

    if source in nodes:
        walk([source], 0)
    for n in nodes - {source}:
        out[n] = (best[n][0], "-".join(best[n][2])) if n in best else (-1, "")
    return out


@SLOW
@given(edge_lists)
def test_relaxation_matches_brute_force(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string, weight int")
    got = {r.node: (r.distance, r.path) for r in sp.shortest_path_report(df, "S").collect()}
    assert got == brute_force_report(edges, "S")


@SLOW
@given(edge_lists)
def test_hub_splitting_does_not_change_routes(spark, edges):
    df = sp.routing_edges(spark.createDataFrame(edges, "src string, dst string, weight int"))
    plain = sp.relax(df, ["S"]).state.collect()
    split = sp.relax(df, ["S"], max_fanout=1).state.collect()
    def key(r):
        return (r.node, r.distance, r.hops, tuple(r.path or ()))

    assert sorted(map(key, plain)) == sorted(map(key, split))


def brute_force_pairs(rows):
    out = Counter()
    for (u1, i1, r1), (u2, i2, r2) in itertools.combinations(rows, 2):
        if u1 == u2 and i1 != i2:
            if i1 < i2:
                out[(i1, i2, u1, r1, r2)] += 1
            else:
                out[(i2, i1, u1, r2, r1)] += 1
    return out


@SLOW
@given(edge_lists)
def test_simple_paths_match_brute_force(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string, weight int")
    got = Counter((r.node, r.distance, r.hops, tuple(r.path)) for r in simple_paths(df, "S", 3).collect())
    split = Counter(
        (r.node, r.distance, r.hops, tuple(r.path)) for r in simple_paths(df, "S", 3, max_fanout=1).collect()
    )
    assert split == got
    want = Counter()

    def walk(path, cost):
        if len(path) > 1:
            want[(path[-1], cost, len(path) - 1, tuple(path))] += 1
        if len(path) == 4:
            return
        for a, b, w in edges:
            if a == path[-1] and b not in path:
                walk(path + [b], cost + w)

    walk(["S"], 0)
    assert got == want
    longer = simple_paths(df, "S").where("hops > 3")
    assert longer.where(F.size(F.array_distinct("path")) != F.size("path")).isEmpty()
    assert longer.where("hops = 4").isEmpty() or not simple_paths(df, "S", 4).where("hops = 4").isEmpty()


def test_expanding_copies_in_chunks(spark, monkeypatch):
    from ratepath.operators import pairs

    monkeypatch.setattr(pairs, "EXPAND_CHUNK", 3)
    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 3), ("d", 6)], "k string, n bigint")
    got = Counter(r.k for r in pairs.expand_copies(df).collect())
    assert got == {"a": 1, "b": 7, "c": 3, "d": 6}
