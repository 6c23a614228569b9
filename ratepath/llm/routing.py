"""A small classifier that knows in which partitions the neighbours of a vector
lie. It is fitted on a bounded sample: the sample's neighbour graph is cut into
partitions of even size with few edges between them, and the classifier learns
from a vector the partitions of its neighbours.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Neighbours of a sampled vector in the graph.
NEIGHBOURS = 16
# How much larger than the average a partition may become.
SLACK = 1.1
SWEEPS = 8
HALVING_STEPS = 60
HIDDEN = 192
EPOCHS = 40
BATCH = 256
# Share of the sample that only measures how many partitions to search.
MEASURED = 8


class Router(NamedTuple):
    """Weights of the classifier, and how many of the most probable partitions
    hold the wanted share of a vector's neighbours."""

    weights: tuple[np.ndarray, ...]
    probes: int

    @classmethod
    def single(cls, length: int) -> Router:
        """The router of a table too small to cut into partitions."""
        return cls((np.zeros((length, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)), 1)

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        return _forward(self.weights, directions(vectors))[1]


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that extreme values neither
    overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, count: int = NEIGHBOURS) -> np.ndarray:
    """For each vector the places of the ``count`` others with the largest
    inner product."""
    count = min(count, len(vectors) - 1)
    near = np.zeros((len(vectors), count), np.int64)
    for at in range(0, len(vectors), 512):
        scores = vectors[at : at + 512] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        near[at : at + 512] = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return near


def _halve(near: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two halves of ``nodes`` with few edges between them: the side of the
    median in the slowest mode of averaging over neighbours."""
    place = np.full(len(near), -1)
    place[nodes] = np.arange(len(nodes))
    starts, ends = np.repeat(np.arange(len(nodes)), near.shape[1]), place[near[nodes]].ravel()
    starts, ends = starts[ends >= 0], ends[ends >= 0]
    starts, ends = np.append(starts, ends), np.append(ends, starts)
    degree = np.bincount(starts, minlength=len(nodes)) + 1.0
    mode = np.random.default_rng(len(nodes)).normal(size=len(nodes))
    for _ in range(HALVING_STEPS):
        mode -= (mode * degree).sum() / degree.sum()
        mode = (mode + (np.bincount(starts, mode[ends], len(nodes)) + mode) / degree) / 2
        mode /= np.abs(mode).max() or 1
    order = np.argsort(mode, kind="stable")
    return nodes[order[: len(nodes) // 2]], nodes[order[len(nodes) // 2 :]]


def cut_evenly(near: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each node, for a power of two of ``parts``: the graph is
    halved again and again, then nodes move to where most of their neighbours
    are, the greatest gain first, as long as there is room."""
    n = len(near)
    pieces = [np.arange(n)]
    while len(pieces) < parts:
        pieces = [half for piece in pieces for half in _halve(near, piece)]
    part = np.zeros(n, np.int64)
    for k, piece in enumerate(pieces):
        part[piece] = k
    ends = [near[a].tolist() for a in range(n)]
    for a, row in enumerate(near.tolist()):
        for b in row:
            ends[b].append(a)
    links = np.zeros((n, parts), np.int32)
    for a in range(n):
        np.add.at(links[a], part[ends[a]], 1)
    room = np.full(parts, int(SLACK * n / parts) + 1) - np.bincount(part, minlength=parts)
    for _ in range(SWEEPS):
        gain = links.max(axis=1) - links[np.arange(n), part]
        moved = 0
        for a in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)].tolist():
            old, new = part[a], int(np.argmax(np.where(room > 0, links[a], -1)))
            if links[a, new] > links[a, old]:
                part[a] = new
                room[old] += 1
                room[new] -= 1
                np.add.at(links, (ends[a], old), -1)
                np.add.at(links, (ends[a], new), 1)
                moved += 1
        if not moved:
            break
    return part


def _forward(weights: tuple[np.ndarray, ...], units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, inner_bias, outer, outer_bias = weights
    hidden = np.maximum(units @ inner + inner_bias, 0)
    return hidden, hidden @ outer + outer_bias


def fit_classifier(units: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, ...]:
    """Weights of one hidden layer that predicts ``shares`` from ``units``,
    fitted by gradient steps of adapted size (Adam)."""
    rng = np.random.default_rng(7)
    size, parts = units.shape[1], shares.shape[1]
    weights = [
        rng.normal(size=(size, HIDDEN)) * (2 / size) ** 0.5 * size**0.5 / 4,
        np.zeros(HIDDEN),
        rng.normal(size=(HIDDEN, parts)) / HIDDEN**0.5,
        np.zeros(parts),
    ]
    mean, spread, step = [0.0] * 4, [0.0] * 4, 0
    for epoch in range(EPOCHS):
        rate = 0.004 * (1 - epoch / EPOCHS)
        order = rng.permutation(len(units))
        for at in range(0, len(order), BATCH):
            x, y = units[order[at : at + BATCH]], shares[order[at : at + BATCH]]
            hidden, odds = _forward(tuple(weights), x)
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - y) / len(x)
            back = (error @ weights[2].T) * (hidden > 0)
            slopes = (x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))
            step += 1
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.999 * spread[k] + 0.001 * slope**2
                weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8
                )
    return tuple(weights)


def fit_router(vectors: np.ndarray, parts: int, recall: float) -> Router:
    """A router over ``parts`` partitions from a sample of vectors. An eighth
    of the sample is kept from the classifier and gives the number of partitions
    to search for a share ``recall`` of its neighbours."""
    near = neighbour_graph(vectors)
    part = cut_evenly(near, parts)
    shares = np.zeros((len(vectors), parts))
    np.add.at(shares, (np.arange(len(near))[:, None], part[near]), 1)
    shares[np.arange(len(near)), part] += 1
    shares /= shares.sum(axis=1, keepdims=True)
    units = directions(vectors)
    kept = np.arange(len(vectors)) % MEASURED == 0
    weights = fit_classifier(units[~kept], shares[~kept])
    odds = _forward(weights, units)[1]
    home = odds.argmax(axis=1)
    rank = np.argsort(np.argsort(-odds[kept], axis=1), axis=1)
    needed = np.take_along_axis(rank, home[near[kept]], axis=1)
    found = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return Router(weights, int(np.searchsorted(found, recall) + 1))
