"""Hard negatives for contrastive training: vectors of another label that score
almost as high with an anchor as its positives do.

Scores are exact whole numbers. Vectors are scaled and rounded down, and their
matrices are multiplied as residues modulo several small primes, each product in
32-bit floats, where sums of residues stay exact. The Chinese remainder theorem
puts the signed scores together from the products' residues.

Anchors are taken a bounded number at a time; every task holds those and reads
its part of the table past them, so no vector is shuffled. The first pass finds
the positives, whose scores give the window that the second one selects in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratepath.llm.vectors import first_of_each, highest, matrices, usable_vectors
from ratepath.session import scratch_path
from ratepath.sources.store import materialize

# The product of two centred residues, summed over this many columns, stays
# below 2**24, up to which 32-bit floats hold every whole number.
PRIMES = (509, 503, 499, 491, 487, 479, 467)
COLUMNS = 256
# Numbers in the anchors that a task holds at once, on average.
ANCHOR_NUMBERS = 1 << 21
ANCHOR_SLICE = 1024
# Positives of an anchor, at most.
MOST_SLOTS = 256
NONE = np.iinfo(np.int64).min

_BEST = "anchor long, slot int, row long, vec_id long, score long"


def _residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    half = prime // 2
    return ((vectors + half) % prime - half).astype(np.float32)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner products of the rows of two matrices of whole numbers, whose
    lengths are 2**30 at most."""
    longest = [np.linalg.norm(m.astype(np.float64), axis=1).max(initial=0) for m in (left, right)]
    bound = 2 * int(longest[0] * longest[1] * (1 + 1e-9)) + 3
    scores, scale = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        if scale > bound:
            break
        a, b = _residues(left, prime), _residues(right, prime)
        product = np.zeros(scores.shape, np.int64)
        for k in range(0, left.shape[1], COLUMNS):
            product += (a[:, k : k + COLUMNS] @ b[:, k : k + COLUMNS].T).astype(np.int64)
        # The next digit of the score in the mixed base of the primes so far.
        digit = (product - scores) % prime * pow(scale, -1, prime) % prime
        digit[digit > prime // 2] -= prime
        scores += digit * np.int64(scale)
        scale *= prime
    return scores


def whole_numbers(vectors: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``vectors`` times ``scale``, rounded down, and which of them are no
    longer than 2**30, so that all scores fit into 64 bits."""
    scaled = np.floor(vectors * scale)
    fits = np.linalg.norm(scaled / 2**30, axis=1) <= 1
    return np.where(fits[:, None], scaled, 0).astype(np.int64), fits


class Anchors(NamedTuple):
    """Anchors of one vector length. ``least`` and ``most`` bound the scores
    looked for, in one column per slot; positives have a single open slot."""

    row: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray


def _collect_anchors(table: pa.Table, scale: int) -> dict[int, Anchors]:
    found: dict[int, list] = {}
    for batch in table.to_batches():
        row, label = (batch[c].to_numpy(zero_copy_only=False) for c in ("row", "label"))
        for places, vectors in matrices(batch):
            whole, fits = whole_numbers(vectors, scale)
            found.setdefault(vectors.shape[1], []).append((row[places[fits]], label[places[fits]], whole[fits]))
    joined = {n: [np.concatenate(x) for x in zip(*parts, strict=True)] for n, parts in found.items()}
    return {
        n: Anchors(row, label, v, np.full((len(row), 1), NONE + 1), np.full((len(row), 1), -(NONE + 1)))
        for n, (row, label, v) in joined.items()
    }


def _best_partners(anchors, scale: int, count: int, same_label: bool) -> Callable:
    """The ``count`` highest-scoring rows of a task for each anchor and slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64) for _ in range(5)]
        for batch in batches:
            found = [[column] for column in best]
            row, vec_id, label = (batch[c].to_numpy(zero_copy_only=False) for c in ("row", "vec_id", "label"))
            for places, vectors in matrices(batch):
                own = anchors.value.get(vectors.shape[1])
                if own is None:
                    continue
                whole, fits = whole_numbers(vectors, scale)
                places, whole = places[fits], whole[fits]
                for at in range(0, len(own.row), ANCHOR_SLICE):
                    some = Anchors(*(x[at : at + ANCHOR_SLICE] for x in own))
                    scores = exact_scores(some.vectors, whole)
                    allowed = (some.label[:, None] == label[places]) == same_label
                    allowed &= some.row[:, None] != row[places]
                    for slot in range(own.least.shape[1]):
                        least, most = some.least[:, slot, None], some.most[:, slot, None]
                        a, c = highest(np.where(allowed & (scores >= least) & (scores <= most), scores, NONE), count, NONE)
                        at_c = places[c]
                        more = (some.row[a], np.full(len(a), slot), row[at_c], vec_id[at_c], scores[a, c])
                        for held, new in zip(found, more, strict=True):
                            held.append(new)
            best = [np.concatenate(x) for x in found]
            kept = first_of_each(best[0] * MOST_SLOTS + best[1], best[4], best[3], count)
            best = [x[kept] for x in best]
        names = [field.split()[0] for field in _BEST.split(", ")]
        arrays = [pa.array(x, pa.int32() if n == "slot" else pa.int64()) for n, x in zip(names, best, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def _windows(anchors: dict[int, Anchors], positives: pa.Table, count: int, low: int, high: int) -> dict[int, Anchors]:
    """The anchors with a slot per positive, whose score a negative's must come
    up to by ``low`` to ``high`` percent."""
    anchor, slot, score = (positives[c].to_numpy() for c in ("anchor", "slot", "score"))
    hundreds, rest = np.divmod(score, 100)
    least, most = low * hundreds - (-low * rest) // 100, high * hundreds + high * rest // 100
    made = {}
    for n, own in anchors.items():
        order = np.argsort(own.row)
        at = np.minimum(np.searchsorted(own.row[order], anchor), len(own.row) - 1)
        mine = own.row[order][at] == anchor
        bounds = [np.full((len(own.row), count), x) for x in (0, -1)]  # nothing lies between
        for bound, values in zip(bounds, (least, most), strict=True):
            bound[order[at[mine]], slot[mine]] = values[mine]
        made[n] = own._replace(least=bounds[0], most=bounds[1])
    return made


def mine_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) for the rows of ``embeddings`` (vec_id, embedding, label) for
    which ``anchors``, a condition on vec_id, is true.

    A score is the inner product of two vectors whose numbers are multiplied by
    ``scale`` and rounded down. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores; for each of them the first
    ``negatives`` rows of other labels follow whose score is ``low`` to ``high``
    percent of the positive's. Ties go to the smaller vec_id. Anchors without
    positives, and positives without such negatives, give no row.

    Rows without vec_id or label and vectors that are null, empty or hold null
    or non-finite numbers take no part, nor do vectors whose length, times
    ``scale``, exceeds 2**30. Rows that repeat a vec_id are rows of their own, and
    vectors are compared with those of their own length."""
    if positives > MOST_SLOTS:
        raise ValueError(f"an anchor can have {MOST_SLOTS} positives at most")
    spark = embeddings.sparkSession
    run = scratch_path(spark, "negatives")
    rows = materialize(usable_vectors(embeddings, "label").where("label is not null"), f"{run}/vectors")
    chosen = rows.where(anchors)
    numbers = chosen.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0]
    turns = numbers // ANCHOR_NUMBERS + 1
    kept = []
    for turn in range(turns):
        some = chosen.where(F.pmod(F.xxhash64("row", F.lit("turn")), F.lit(turns)) == turn)
        held = _collect_anchors(some.select("row", "label", "vector").toArrow(), scale)

        def best(held: dict[int, Anchors], count: int, same_label: bool, name: str, turn: int = turn) -> DataFrame:
            shared = spark.sparkContext.broadcast(held)
            found = rows.mapInArrow(_best_partners(shared, scale, count, same_label), _BEST)
            order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id", "row")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            return materialize(found, f"{run}/{name}-{turn}")

        near = best(held, positives, True, "positives").select(
            "anchor", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        scores = near.select("anchor", "slot", F.col("positive_score").alias("score")).toArrow()
        far = best(_windows(held, scores, positives, low, high), negatives, False, "negatives").select(
            "anchor", "slot", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
        )
        kept.append(near.join(far, ["anchor", "slot"]))
    names = chosen.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return reduce(DataFrame.union, kept).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
