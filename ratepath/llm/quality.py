"""Text quality from trusted good examples and unlabelled text.

A text is described by how often each run of three character classes (capital,
small letter, digit, space, stop, symbol and so on) occurs in it, which tells
prose from shouting, tables and debris in any language, and by how much its
words repeat. A linear model over
these shares minimises the non-negative unbiased risk of positive-unlabelled
learning: unlabelled texts count as bad, corrected by the good ones expected
among them, and the corrected part may not fall below zero. The share of good
texts among the unlabelled is estimated from the data.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ratepath.llm.sampling import draw

CLASSES = 8
FEATURES = CLASSES**3 + 3
_PIECE = 1 << 20
_BY_CATEGORY = {"Lu": 0, "Lt": 0, "Ll": 1, "Lm": 1, "Lo": 1, "Mn": 1, "Mc": 1, "Nd": 2, "Zs": 3, "Cc": 4, "Zl": 4, "Zp": 4}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every character: 0 capital, 1 other letter, 2 digit, 3
    space, 4 line break or control, 5 mark within sentences, 6 mark around
    words, 7 other symbol."""
    table = np.full(0x110000, 7, np.uint16)
    for c in range(0x110000):
        table[c] = _BY_CATEGORY.get(unicodedata.category(chr(c)), 7)
    for mark in ".,;:!?":
        table[ord(mark)] = 5
    for mark in "'\"()-‘’“”«»–—¿¡":
        table[ord(mark)] = 6
    return table


def describe(text: str | None) -> np.ndarray:
    """Square roots of the shares of all class runs in a whole text, of words
    that repeat the one before and of repeated words, and the length on a log
    scale."""
    words = (text or "").split()
    again = sum(map(str.__eq__, words, words[1:]))
    repeats = np.sqrt([again / max(1, len(words)), 1 - len(set(words)) / max(1, len(words))])
    text = f"\n{text or ''}\n"
    counts = np.zeros(CLASSES**3, np.int64)
    for at in range(0, len(text), _PIECE):
        points = np.frombuffer(text[at : at + _PIECE + 2].encode("utf-32-le"), np.uint32)
        kinds = _classes()[points]
        runs = (kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:]
        counts += np.bincount(runs, minlength=CLASSES**3)
    shares = np.sqrt(counts / max(1, counts.sum()))
    return np.concatenate([shares, repeats, [np.log1p(len(text)) / 16]]).astype(np.float32)


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, described: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(described @ self.weights + self.bias, -30, 30)))


def _fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise prior * E_good[l(s)] + max(0, E_unlabelled[l(-s)] - prior *
    E_good[l(-s)]) with the logistic loss l by gradient steps (Adam). While the
    corrected part is below zero, its gradient is turned round."""
    w, first, second = (np.zeros(good.shape[1] + 1, np.float32) for _ in range(3))
    good, unlabelled = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (good, unlabelled))
    for step in range(1, steps + 1):
        a, b = np.clip(good @ w, -30, 30), np.clip(unlabelled @ w, -30, 30)
        up, down = 1 / (1 + np.exp(-a)), 1 / (1 + np.exp(-b))
        rest = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        pull = unlabelled.T @ down / len(down) - prior * (good.T @ up) / len(up)
        slope = -prior * (good.T @ (1 - up)) / len(up) + pull if rest >= 0 else -pull
        slope[:-1] += penalty * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w = w - (0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return w[:-1], float(w[-1])


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores of held-back
    rows of both: above any threshold the unlabelled hold at least that share
    of what the good ones hold, and the tightest threshold tells, less an
    allowance for small samples."""
    cuts = np.quantile(good, np.linspace(0, 0.95, 96))
    above_good = (good[None] >= cuts[:, None]).mean(axis=1)
    above_all = (unlabelled[None] >= cuts[:, None]).mean(axis=1)
    slack = np.sqrt(np.log(20) / (2 * len(good))) + np.sqrt(np.log(20) / (2 * len(unlabelled)))
    best = np.argmin((above_all + slack) / above_good)
    return float(np.clip(above_all[best] / above_good[best], 0.01, 0.99))


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, steps: int = 600) -> QualityModel:
    """Estimate the prior with a first model fitted on half of the rows, then
    fit on all of them."""
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(FEATURES), 0.0, 0.5)
    half_good, half_all = good[::2], unlabelled[::2]
    w, b = _fit(half_good, half_all, 0.5, steps // 2)
    prior = estimate_prior(good[1::2] @ w + b, unlabelled[1::2] @ w + b) if len(good) > 1 and len(unlabelled) > 1 else 0.5
    return QualityModel(*_fit(good, unlabelled, prior, steps), prior)


def learn_quality(docs: DataFrame, good: DataFrame, rows: int = 8000) -> QualityModel:
    """A model from ``docs`` (doc_id, text) and the ids of trusted good ones
    (doc_id), fitted on at most ``rows`` of each, drawn by a hash of doc_id.
    Without examples every text scores 0.5."""

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"place": frame["place"], "features": [describe(t).tobytes() for t in frame["text"]]})

    samples = []
    for ids in (good, docs.select("doc_id")):
        # In hash order, so that halves of a sample are alike whatever the
        # order of the table.
        placed = draw(docs.select("doc_id", "text"), ids, rows).withColumn("place", F.xxhash64("doc_id"))
        drawn = sorted(placed.mapInPandas(features, "place long, features binary").collect())
        samples.append(np.array([np.frombuffer(r["features"], np.float32) for r in drawn], np.float32))
    return fit_quality(*samples)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the chance that the whole text is good, and
    ``predicted``, 1 from 0.5 on. A null text scores as an empty one. Columns
    of ``docs`` with these names are replaced."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.score(np.array([describe(t) for t in texts])).astype(float))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
