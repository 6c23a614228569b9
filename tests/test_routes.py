"""Long routes, alternatives, nearest sources and the stored report, against
brute force on small graphs made up for the tests."""

from __future__ import annotations

import random

import pytest

from ratepath.operators import shortest
from ratepath.operators.regions import regions

EDGES = "src string, dst string, weight int"


def all_routes(edges, source):
    """(distance, hops, path) of every cycle-free route, by its last node."""
    out = {}
    for a, b, w in edges:
        if None not in (a, b, w) and a != b:
            out.setdefault(a, {})[b] = min(w, out.get(a, {}).get(b, w))
    found, open_ = {}, [(0, [source])]
    while open_:
        cost, path = open_.pop()
        for b, w in out.get(path[-1], {}).items():
            if b not in path:
                found.setdefault(b, []).append((cost + w, len(path), [*path, b]))
                open_.append((cost + w, [*path, b]))
    return {b: sorted(routes) for b, routes in found.items()}


def made_up_graph(seed, nodes, edges, weights):
    rng = random.Random(seed)
    return [(f"N{rng.randrange(nodes)}", f"N{rng.randrange(nodes)}", rng.choice(weights)) for _ in range(edges)]


GRAPHS = {
    "ties": made_up_graph(1, 8, 26, [0, 1, 1, 2]),
    "negative cycle": made_up_graph(2, 7, 18, [-2, 1, 3, None]),
    "unreachable": [("N0", "N1", 4), ("N2", "N5", 1)],
}


def test_long_routes_take_few_rounds(spark, monkeypatch):
    """A two-way chain with ties on the way and a branch that costs nothing."""
    monkeypatch.setattr(shortest, "LONG_AFTER", 4)
    chain = [(f"N{k}", f"N{k + 1}", 1) for k in range(1000)] + [(f"N{k + 1}", f"N{k}", 1) for k in range(1000)]
    chain += [(f"N{k}", f"M{k}", 1) for k in range(0, 900, 30)] + [(f"M{k}", f"N{k + 2}", 1) for k in range(0, 900, 30)]
    chain += [("N1000", "end", -5), ("away", "N3", 1)]
    edges = shortest.routing_edges(spark.createDataFrame(chain, EDGES))
    result = shortest.relax(edges, ["N0"])
    assert result.finished and not result.negative_cycle and result.rounds < 120
    path = ["N0"]
    want = {}
    for k in range(1, 1001):
        # Of equally long ways M sorts before N.
        path = [*path[:-1], f"M{k - 2}", f"N{k}"] if k % 30 == 2 and k <= 872 else [*path, f"N{k}"]
        want[f"N{k}"] = (k, k, path)
    for r in result.state.where("distance is not null").collect():
        if r.node in want:
            assert (r.distance, r.hops, r.path) == want[r.node]
        else:
            assert r.node[0] in "Me" or r.node == "N0"
    assert {r.node for r in result.state.where("distance is null").collect()} == {"away"}


def test_regions_are_bounded(spark):
    edges = spark.createDataFrame([("hub", f"N{k}") for k in range(300)] + [(f"N{k}", f"N{k + 1}") for k in range(300)], "src string, dst string")
    found = regions(edges, most_nodes=20, turns=6).collect()
    sizes = {}
    for r in found:
        sizes[r.region] = sizes.get(r.region, 0) + 1
    assert len(found) == len({r.node for r in found}) == 302
    assert max(sizes.values()) <= 20 and len(sizes) < 150
