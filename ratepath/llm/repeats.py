"""Passages that repeat themselves over and over: runs of words with a period.

A run with period q reads the same q words later, at least four times in a row.
Runs are found through the dictionary of basic factors: for every power of two,
each place in a text has a number that tells which sequence of that many words
starts there. Names of twice the length are pairs of names, so the dictionary
takes one sort per length. Where a factor occurs again after more than half its
length and at most its whole length, again and again at neighbouring places,
the distance is a period, and the stretch of such places covers the whole run.
Since each period belongs to a single factor length, no run is found twice.

A factor that occurs once in its text can't be part of a run any more, nor can
any longer one that starts there, so ordinary text drops out after a few lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_TURNS = 4
# Words of one dictionary; a longer text has one of its own.
WORDS_HELD = 200_000

_FIELDS = (
    "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
)


def periodic_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs in ``words``, numbers that stand for
    the words of several texts one after the other; ``text`` has the text that
    each word belongs to, and no run reaches from one into the next."""
    n = len(words)
    limit = np.bincount(text).max() // LEAST_TURNS if n else 0
    found = [np.zeros((0, 3), np.int64)]
    at, name = np.arange(n), text * (int(words.max(initial=0)) + 1) + words
    size = 1
    while len(at) and size < 2 * limit:
        order = np.argsort(name, kind="stable")
        same = name[order][1:] == name[order][:-1]
        gap = np.zeros(len(at), np.int64)
        gap[order[:-1]] = np.where(same, at[order][1:] - at[order][:-1], 0)

        # Neighbouring places with one distance to the next occurrence.
        here = np.flatnonzero((gap > size // 2) & (gap <= size))
        place, period = at[here], gap[here]
        first = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(period) != 0)))[: len(here)]
        last = np.append(first, len(here))[1:] - 1
        start, period = place[first], period[first]
        length = place[last] - start + period + size
        long = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
        found.append(np.stack([start, length, period], axis=1)[long])

        # Factors of twice the length, from those that occur more than once.
        number = np.zeros(len(at), np.int64)
        number[order] = np.cumsum(np.append(0, ~same))[: len(at)]
        again = np.zeros(len(at), bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        number[~again] = -1
        after = np.minimum(np.searchsorted(at, at + size), len(at) - 1)
        whole = again & (at[after] == at + size) & (number[after] >= 0)
        name = number[whole] * len(at) + number[after[whole]]
        at, size = at[whole], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _report(words: list[bytes], runs: np.ndarray) -> tuple:
    """The values of ``_FIELDS`` for one text and the runs in it."""
    longest = (None,) * 4
    kept = words
    if len(runs):
        start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0], -runs[:, 1]))[0]].tolist()
        longest = (start, length, period, 1000 * length // period)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs.tolist())
    return len(runs), *longest, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(kept)).hexdigest()


def _reports(texts: list[list[bytes]]) -> list[tuple]:
    """Reports of several texts, which share one dictionary."""
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for words in texts for w in words), np.int64)
    ends = np.cumsum([0, *map(len, texts)])
    runs = periodic_runs(numbers, np.repeat(np.arange(len(texts)), np.diff(ends)))
    cuts = np.searchsorted(runs[:, 0], ends)
    return [
        _report(words, runs[a:b] - [start, 0, 0])
        for words, start, a, b in zip(texts, ends.tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=False)
    ]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _FIELDS.split(", ")]
    kinds = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
    for batch in batches:
        done, texts, held = 0, [], 0
        for k, text in enumerate(batch["text"].cast(pa.binary())):
            # Bytes split at the space and at tab to carriage return only.
            texts.append((text.as_py() or b"").split())
            held += len(texts[-1])
            if held >= WORDS_HELD or k == batch.num_rows - 1:
                columns = zip(*_reports(texts), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(texts)), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                    ["doc_id", *names],
                )
                done, texts, held = k + 1, [], 0


def periodic_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256) for every row of ``docs`` (doc_id, text).

    A run is a stretch of words with smallest period ``period``, of six words and
    four periods or more, that is as long as its period allows. n_runs counts
    the runs of a text; start, length and period describe the longest, ties by
    smaller start, and exponent_milli says how often the period fits, in
    thousandths. runs_sha256 is the digest of all runs, one line
    ``start,length,period`` each, and collapsed_sha256 that of the words, joined
    by spaces, that are left when each run keeps its first period only.

    A null or empty text has no runs. Rows without doc_id and repeated rows are
    scanned like all others; other columns are ignored."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan, f"doc_id long, {_FIELDS}")
