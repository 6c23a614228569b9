"""Toxic sentences learned from labels of whole documents.

A document is a bag of sentences and is toxic if any of them is: its chance is
the noisy-or of the sentences' chances. A sentence's chance is a logistic
function of its words, and a word stands for itself and for its first letters,
so inflected forms count. Weights are fitted to document labels only; the
sentences that cause a high score can then be named.

A sentence without weighted words says nothing, and one that holds the same
weighted words as an earlier one says nothing new. Neither adds to the chance,
so a text is not toxic for being long.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ratepath.llm.sampling import draw
from ratepath.session import scratch_path
from ratepath.sources.store import materialize

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
# Word scores a task remembers before it starts over.
REMEMBERED = 500_000


def features(word: str) -> list[str]:
    """The word itself and its first letters, marked as such."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    bias: float

    def weighted(self, word: str) -> list[str]:
        return [f for f in features(word) if f in self.weights]


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_bags(
    doc: np.ndarray, sentence: np.ndarray, feature: np.ndarray, toxic: np.ndarray, width: int, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Fit sentence weights to document labels by gradient steps (Adam) on the
    likelihood of the noisy-or.

    ``sentence`` and ``feature`` list which features each sentence has, and
    ``doc`` gives each sentence's document."""
    w, first, second = (np.zeros(width + 1) for _ in range(3))
    w[-1] = -6.0
    for step in range(1, steps + 1):
        logits = w[-1] + np.bincount(sentence, w[feature], len(doc))
        p = _chance(logits)
        clean = np.bincount(doc, np.log1p(-p), len(toxic))
        chance = np.clip(-np.expm1(clean), 1e-9, 1)
        # Slope of the loss by the log-chance of being clean.
        pull = np.where(toxic, np.exp(clean) / chance, -1.0) / len(toxic)
        by_sentence = -pull[doc] * p
        slope = np.append(np.bincount(feature, by_sentence[sentence], width), by_sentence.sum())
        slope[:-1] += 1e-5 * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return w[:-1], float(w[-1])


def learn_toxicity(labelled: DataFrame, docs: DataFrame, rows: int = 20_000, vocabulary: int = 4096) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labelled`` (doc_id, toxic 0
    or 1), fitted on at most ``rows`` documents drawn by a hash of doc_id.

    Only the ``vocabulary`` features that toxic documents hold most often in
    excess of clean ones get a weight. Rows with a null label are ignored;
    without toxic examples every text scores near 0."""
    spark = docs.sparkSession
    run = scratch_path(spark, "toxicity")
    labels = labelled.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = materialize(draw(docs.select("doc_id", "text"), labels, rows).select("doc_id", "text", "toxic"), f"{run}/sample")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = totals.get(1, 0), totals.get(0, 0)

    def held(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                names = {f for w in set(WORD.findall((text or "").lower())) for f in features(w)}
                if names:
                    yield pd.DataFrame({"feature": list(names), "toxic": toxic})

    counts = sample.mapInPandas(held, "feature string, toxic int").groupBy("feature")
    # The gap between the smoothed log-shares, weighed by the number of
    # toxic documents behind it.
    gap = F.log((F.col("t") + 0.5) / (toxic_docs + 1.0)) - F.log((F.col("c") + 0.5) / (clean_docs + 1.0))
    top = (
        counts.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        .where("t >= 3")
        .withColumn("gap", gap)
        .where("gap > 1")
        .orderBy(F.desc(F.col("gap") * F.col("t")), "feature")
        .limit(vocabulary)
    )
    names = [r["feature"] for r in top.select("feature").collect()]
    place = {f: k for k, f in enumerate(names)}

    def bags(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text in frame["text"]:
                held = {
                    tuple(sorted({place[f] for w in WORD.findall(s) for f in features(w) if f in place}))
                    for s in SENTENCE.findall((text or "").lower())
                }
                found.append([list(h) for h in sorted(held) if h])
            yield pd.DataFrame({"toxic": frame["toxic"], "held": found})

    if not names:
        return ToxicityModel({}, -10.0)
    rows_ = sample.mapInPandas(bags, "toxic int, held array<array<int>>").collect()
    sentences = [(d, s) for d, r in enumerate(rows_) for s in r["held"]]
    weights, bias = fit_bags(
        np.array([d for d, _ in sentences], int),
        np.repeat(np.arange(len(sentences)), [len(s) for _, s in sentences]),
        np.array([f for _, s in sentences for f in s], int),
        np.array([r["toxic"] == 1 for r in rows_]),
        len(names),
    )
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), bias)


_SENTENCE = StructType(
    [StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType())]
)
_FOUND = StructType([StructField("score", DoubleType()), StructField("sentences", ArrayType(_SENTENCE))])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the chance that the whole text is toxic,
    ``predicted``, 1 from 0.5 on, and ``offending``, the sentences that are
    likelier toxic than not, as (start, end, score) in code points; where a
    toxic text has none, the likeliest of its sentences.

    A null or empty text scores 0. Columns of ``docs`` with these names are
    replaced."""

    @F.pandas_udf(_FOUND)
    def judge(texts: pd.Series) -> pd.DataFrame:
        known: dict[str, list[str]] = {}
        found = []
        for text in texts:
            clean, sentences, chances = 0.0, [], {}
            for s in SENTENCE.finditer(text or ""):
                held = set()
                for word in WORD.findall(s[0].lower()):
                    some = known.get(word)
                    if some is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        some = known[word] = model.weighted(word)
                    if some:
                        held.update(some)
                if not held:
                    continue
                held = frozenset(held)
                chance = chances.get(held)
                if chance is None:
                    logit = model.bias + math.fsum(model.weights[f] for f in held)
                    chance = chances[held] = 1 / (1 + math.exp(-min(30.0, max(-30.0, logit))))
                    clean += math.log1p(-chance)
                    sentences.append((chance, s.start(), s.end()))
                elif chance >= 0.5:
                    sentences.append((chance, s.start(), s.end()))
            score = -math.expm1(clean)
            offending = [x for x in sentences if x[0] >= 0.5]
            if score >= 0.5 and not offending:
                offending = [max(sentences)]
            found.append((score, [{"start": a, "end": b, "score": chance} for chance, a, b in offending]))
        return pd.DataFrame(found, columns=["score", "sentences"])

    return (
        docs.withColumn("_judged", judge("text"))
        .withColumns({"score": F.col("_judged.score"), "offending": F.col("_judged.sentences")})
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .drop("_judged")
    )
