"""Language identification by ranked n-gram profiles.

A profile lists a language's most frequent letter n-grams (one to three
letters, a word's edge counting as a blank) in order of frequency. A document
is ranked the same way, and every n-gram it shares with a profile costs the
difference of the two ranks, every other one the full profile length. The
language with the lowest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
PROFILE_LENGTH = 300
# A text of a learned language may score this share of what almost all labelled
# ones do.
MARGIN = 0.72
# Labelled texts that score lower than the others are taken for mistakes.
STRAY = 0.02
_PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _count(codes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order and how often each occurs."""
    if weights is not None:
        order = np.argsort(codes)
        codes, weights = codes[order], weights[order]
    else:
        codes = np.sort(codes)
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, int)
    if weights is not None:
        return codes[first], np.add.reduceat(weights, first) if len(first) else weights
    return codes[first], np.diff(np.append(first, len(codes)))


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The letter n-grams of a whole text, each packed into one integer (21
    bits a character), and their counts. Long texts are read piece by piece."""
    text = f" {text or ''} "
    codes, counts = [], []
    for at in range(0, len(text), _PIECE):
        piece = text[at : at + _PIECE + 2]
        lower = piece.lower()
        points = np.frombuffer((lower if len(lower) == len(piece) else piece).encode("utf-32-le"), np.uint32)
        points = np.where(_letters()[points], points, 0).astype(np.int64)
        a, b, c = points[:_PIECE], points[1 : _PIECE + 1], points[2:]
        two = (a[: len(b)] << 21) | b
        three = (two[: len(c)] << 21) | c
        two = two | (1 << 62)  # apart from a three-letter code that starts with a blank
        found = _count(
            np.concatenate([a[a > 0], two[(a[: len(b)] > 0) | (b > 0)], three[(b[: len(c)] > 0)]])
        )
        codes.append(found[0])
        counts.append(found[1])
    if len(codes) == 1:
        return codes[0], counts[0]
    return _count(np.concatenate(codes), np.concatenate(counts))


def _labelled(labelled: DataFrame, rows_per_language: int | None) -> DataFrame:
    """(lang, text) of all documents with both, or of about
    ``rows_per_language`` of each language, chosen by a hash of doc_id."""
    labelled = labelled.where("lang is not null and text is not null")
    if rows_per_language is None:
        return labelled.select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return labelled.select("lang", "text").where("false")
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("profile")), F.lit(1 << 20)) / (1 << 20)
    return labelled.where(draw < share[F.col("lang")]).select("lang", "text")


def learn_profiles(labelled: DataFrame, rows_per_language: int | None = 2000, length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """Profiles from ``labelled`` (doc_id, text, lang), best n-gram first.

    About ``rows_per_language`` documents of each language are read, chosen by
    a hash of doc_id; a language with fewer gives all of its own, and with None
    all of them do. Rows without
    lang or text are left out. The result is bounded by the number of
    languages times ``length``."""
    def grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (whole[at : at + 500] for whole in frames for at in range(0, len(whole), 500)):
            for lang, texts in frame.groupby("lang")["text"]:
                found = [gram_counts(t) for t in texts]
                codes, counts = _count(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))
                if len(codes):
                    yield pd.DataFrame({"lang": lang, "gram": codes, "n": counts})

    counts = (
        _labelled(labelled, rows_per_language)
        .mapInPandas(grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= length).select("lang", "gram", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], length: int = PROFILE_LENGTH) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1: the share of the
    largest possible distance that the document stays clear of).

    A text that is null or has no letters, and every text when there are no
    profiles, gets ``und`` and 0. Equal distances go to the first language by
    name. Columns of ``docs`` with these two names are replaced."""
    names = sorted(profiles)
    known = np.unique(np.array([g for n in names for g in profiles[n]], np.int64))
    ranks = np.full((len(known) + 1, len(names)), length, np.int64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        codes, counts = gram_counts(text)
        if not len(codes) or not names:
            return UNKNOWN, 0.0
        top = codes[np.argsort(-counts, kind="stable")[:length]]
        at = np.searchsorted(known, top).clip(max=len(known) - 1)
        theirs = ranks[np.where(known[at] == top, at, len(known))]
        away = np.where(theirs == length, length, np.abs(theirs - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return names[best], 1.0 - float(away[best]) / (length * len(top))

    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

    @F.pandas_udf(kind)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    found = docs.withColumn("_language", predict("text"))
    return found.withColumns(
        {"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}
    ).drop("_language")


def lowest_score(labelled: DataFrame, profiles: dict[str, list[int]]) -> float:
    """The least score of texts in the learned languages, from all rows of
    ``labelled`` (text, lang): a little under what nearly all of them
    score in their own language. Their first 16, 64 and 256 characters count as
    texts too, so that a corpus of long texts does not set a limit that short
    ones miss. A few wrong labels do not lower it."""
    text = F.col("text")
    starts = F.array(text, *(F.substring(text, 1, n) for n in (16, 64, 256)))
    pieces = _labelled(labelled, None).select("lang", F.posexplode(starts).alias("piece", "text"))
    found = identify(pieces, profiles).where((F.col("lang_pred") == F.col("lang")) & (F.col("lang_pred") != UNKNOWN))
    limits = found.groupBy("lang", "piece").agg(F.percentile_approx("score", STRAY).alias("least"))
    return MARGIN * (limits.agg(F.min("least")).first()[0] or 0.0)


def in_known_language(docs: DataFrame, profiles: dict[str, list[int]], least: float) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages:
    those without letters, or that score under ``least``, the
    :func:`lowest_score` of texts in these languages, are left out."""
    return identify(docs.withColumn("_doc", F.struct(*docs.columns)), profiles).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)
    ).select("_doc.*")
