"""Log-probabilities of texts under a word n-gram model, as a weighted backoff
automaton.

The model's states are the words and pairs of words that occur ``LEAST`` times or
more in the training texts. A word follows an arc out of the current state if it
came after that state in training; otherwise the failure arc leads to the state
one word shorter, at a price, down to the smoothed probability of the word alone.
An arc's chance counts the shorter state's opinion as ``TRUST`` more occurrences,
so the price of a failure follows from how often its state occurs. A text is read
once from left to right; the state is carried from word to word.

The automaton grows with the training texts and no task ever holds it. The texts
are dealt into packs. A pack sends the hashes of its distinct n-grams to the
buckets they belong to, which add up what all packs say of an n-gram and send the
sums back. The first exchange settles how often words and pairs occur, the second
how often three words do whose first two are a state. After that a pack has all
arcs that its own texts can take.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratepath.llm.words import hashed_words, mix
from ratepath.session import scratch_path
from ratepath.sources.store import materialize

LEAST = 2
# What the shorter state's chances weigh, in occurrences of a word or a pair.
TRUST = (200.0, 50.0)
ADDED = 0.1
# Positions that one lane of a traversal covers.
LANE = 512
# Text bytes of a pack; a longer text is a pack of its own.
PACK_BYTES = 6 << 20
# Words of the corpus per bucket, and the number of buckets of a small corpus.
BUCKET_WORDS = 4_000_000
LEAST_BUCKETS = 64

# Lets Spark delete what an exchange shuffled as soon as its sums are stored. Only
# the session of a run's own exchanges has it set.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The last two bits of an n-gram's key are its number of words. No word has
# the keys of the state before a text and of a text's end.
_LENGTH = np.uint64(3)
_START, _END = np.uint64(1), np.uint64(5)
_STEP = np.uint64(0xBF58476D1CE4E5B9)

_PACK = "doc_ids array<long>, learn binary, words binary, data binary, tokens long, trained long"
_SENT = "bucket int, pack long, keys binary, data binary"
_SUMS = "pack long, bucket int, data binary, known long"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _press(values: np.ndarray) -> bytes:
    """Compressed with the first bytes of all values together, then the second
    ones and so on, since the high bytes are mostly zero."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return values.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpress(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*(field.split() for field in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], list(names))


def _grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """The rows of each value of ``key``, by which they arrive in order."""
    held: list[dict] = []
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch[name][k].as_py() for name in batch.schema.names}
            if held and held[0][key] != row[key]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _read_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs of whole texts. Each text is its words between a start and an end."""
    for whole in batches:
        if not whole.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(whole["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = (np.flatnonzero(np.diff(size // PACK_BYTES)) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, whole.num_rows], strict=True):
            batch = whole.slice(a, b - a)
            hashes, bounds = hashed_words(batch["text"])
            sizes = np.diff(bounds) + 2
            ends = np.cumsum(sizes)
            line = np.zeros(ends[-1], np.uint64)
            line[ends - sizes], line[ends - 1] = _START, _END
            line[line == 0] = hashes & ~_LENGTH | np.uint64(1)
            words, places = np.unique(line, return_inverse=True)
            learn = batch["learn"].to_numpy(zero_copy_only=False).astype(bool)
            tokens = int(sizes.sum()) - len(sizes)
            trained = int((sizes - 1)[learn].sum())
            row = (batch["doc_id"].to_pylist(), _press(learn), _press(words), _press(places.astype(np.int32)), tokens, trained)
            yield _rows([row], _PACK)


class Pack(NamedTuple):
    """The texts of a pack, one after the other. ``keys`` are its distinct
    words and pairs in order, then those of three words. ``at`` has the place
    among them of the n-gram of each length that ends at each position, or of a
    key 0 where there is none."""

    starts: np.ndarray
    learn: np.ndarray
    keys: np.ndarray
    at: np.ndarray


def _open(row: dict) -> Pack:
    line = _unpress(row["words"], np.uint64)[_unpress(row["data"], np.int32)]
    start = line == _START
    pairs = np.append(np.uint64(0), _joined(line[:-1], line[1:], 2))
    pairs[start] = 0
    keys, at = np.unique(np.stack([line, pairs]), return_inverse=True)
    starts = np.flatnonzero(start)
    learn = np.repeat(_unpress(row["learn"], bool), np.diff(np.append(starts, len(line))))
    return Pack(starts, learn, keys, at.reshape(2, -1))


def _joined(before: np.ndarray, word: np.ndarray, length: int) -> np.ndarray:
    return mix(before * _STEP + word) & ~_LENGTH | np.uint64(length)


def _with_threes(pack: Pack, counts: np.ndarray) -> Pack:
    """The pack with its n-grams of three words whose first two are a state."""
    word, pair = pack.at
    here = np.flatnonzero((counts[pair[:-1]] >= LEAST) & (pack.keys[pair[1:]] > 0)) + 1
    threes = np.zeros(len(word), np.uint64)
    threes[here] = _joined(pack.keys[pair[here - 1]], pack.keys[word[here]], 3)
    keys, at = np.unique(threes, return_inverse=True)
    return pack._replace(keys=np.append(pack.keys, keys), at=np.stack([word, pair, at + len(pack.keys)]))


def _send(pack: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows for the buckets that keys fall into; they split the range evenly."""
    bucket = keys // np.uint64(2**64 // buckets + 1)
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(keys)]
    return _rows(
        [
            (int(bucket[a]), pack, _press(np.diff(keys[a:b], prepend=np.uint64(0))), _press(counts[a:b]))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)
        ],
        _SENT,
    )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pack, the sums over all packs of what it sent to a bucket.
    ``known`` counts a bucket's words with a sum, in one row of it."""
    for rows in _grouped(batches, "bucket"):
        keys = [np.cumsum(_unpress(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_unpress(r["data"], np.int64) for r in rows])
        sums = np.bincount(at, counts, len(every)).astype(np.int64)
        known = int(((every & _LENGTH == 1) & (every != _START) & (sums > 0)).sum())
        end = 0
        for row, own in zip(rows, keys, strict=True):
            start, end = end, end + len(own)
            yield _rows([(row["pack"], row["bucket"], _press(sums[at[start:end]]), known)], _SUMS)
            known = 0


def _counts(rows: list[dict], turn: int) -> np.ndarray:
    """How often a pack's n-grams of an exchange occur in training."""
    counts = np.concatenate([_unpress(r["data"], np.int64) for r in rows if r["turn"] == turn])
    counts[0] = 0  # the place of missing n-grams
    return counts


class Automaton(NamedTuple):
    """The part of the model that a pack needs, by n-gram of the pack. The first
    one stands for the state without words.

    An n-gram is the arc that its last word follows out of the state of the
    words before: ``exists`` tells whether there is one, ``gain`` is its log10
    probability and ``next`` the state it leads to. As a state, an n-gram has a
    ``size`` in words and a failure arc to ``shorter`` that costs ``price``."""

    exists: np.ndarray
    gain: np.ndarray
    next: np.ndarray
    size: np.ndarray
    shorter: np.ndarray
    price: np.ndarray


def _automaton(pack: Pack, counts: np.ndarray, floor: float) -> Automaton:
    size = (pack.keys & _LENGTH).astype(np.int64)
    state, shorter = np.zeros((2, len(size)), np.int64)
    for k in (1, 2):
        state[pack.at[k, 1:]] = pack.at[k - 1, :-1]
        shorter[pack.at[k]] = pack.at[k - 1]
    shorter[size == 0] = 0
    chance = (counts + ADDED) / floor
    follow = np.where(counts >= LEAST, np.arange(len(size)), 0)
    price = np.zeros(len(size))
    for k, trust in enumerate(TRUST, 1):
        arcs = np.flatnonzero(size == k + 1)
        chance[arcs] = (counts[arcs] + trust * chance[shorter[arcs]]) / (counts[state[arcs]] + trust)
        stays = (counts[arcs] >= LEAST) & (k == 1)
        follow[arcs] = np.where(stays, arcs, follow[shorter[arcs]])
        price[size == k] = np.log10(trust / (counts[size == k] + trust))
    return Automaton((counts > 0) | (size == 1), np.log10(chance), follow, size, shorter, price)


def _traverse(model: Automaton, at: np.ndarray) -> np.ndarray:
    """The log10 probability of the word at each position. Lanes of positions are
    read side by side. Each starts two words early, after which its state is the
    one that the lane before ends in."""
    lanes = -(-at.shape[1] // LANE)
    at = np.pad(at, ((0, 0), (2, lanes * LANE - at.shape[1])))
    first = np.arange(lanes) * LANE
    state = np.zeros(lanes, np.int64)
    gains = np.zeros((LANE + 2, lanes))
    for step in range(LANE + 2):
        arc = at[model.size[state], first + step]
        for _ in TRUST:
            fails = np.flatnonzero(~model.exists[arc] & (state > 0))
            gains[step, fails] += model.price[state[fails]]
            state[fails] = model.shorter[state[fails]]
            arc[fails] = at[model.size[state[fails]], first[fails] + step]
        gains[step] += model.gain[arc]
        state = model.next[arc]
    return gains[2:].T.ravel()


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every
    row of ``docs`` (doc_id, text), with a model of the rows for which
    ``training`` is true.

    Tokens are the words and one end per text; a null text has only the end.
    n_known counts those that occur in training, train_tokens all training
    tokens. base_score adds up the log10 probabilities of the tokens alone, each
    count raised by a tenth, with one more for unknown words; score is the
    log10 probability of the text under the n-gram model. Without training
    texts both scores are those of unknown words only."""
    spark = docs.sparkSession
    run = scratch_path(spark, "likelihood")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("learn"))
    materialize(texts.mapInArrow(_read_packs, _PACK).withColumn("pack", F.monotonically_increasing_id()), f"{run}/packs")
    own_session = spark.newSession()
    own_session.conf.set(_FREE_SHUFFLES, "true")
    packs = own_session.read.parquet(f"{run}/packs")
    tokens, total, n = packs.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "trained")), F.count("pack")).first()
    buckets = max(LEAST_BUCKETS, tokens // BUCKET_WORDS)
    least_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def exchange(sent: DataFrame, name: str) -> DataFrame:
        dealt = sent.repartition(max(least_parts, buckets), "bucket").sortWithinPartitions("bucket")
        return materialize(dealt.mapInArrow(_add_up, _SUMS), f"{run}/{name}")

    def with_sums(*sums: DataFrame) -> DataFrame:
        """Each pack, followed by its sums in the order of its keys."""
        rows = packs.select("pack", F.lit(-1).alias("turn"), F.lit(-1).alias("bucket"), "data", "doc_ids", "learn", "words")
        for turn, more in enumerate(sums):
            rows = rows.unionByName(more.select("pack", F.lit(turn).alias("turn"), "bucket", "data"), allowMissingColumns=True)
        return rows.repartition(max(least_parts, n // 4), "pack").sortWithinPartitions("pack", "turn", "bucket")

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (row,) in _grouped(batches, "pack"):
            pack = _open(row)
            times = sum(np.bincount(at[pack.learn], minlength=len(pack.keys)) for at in pack.at)
            yield _send(row["pack"], pack.keys, times, buckets)

    def send_threes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, *rest in _grouped(batches, "pack"):
            pack = _open(row)
            first = len(pack.keys)
            pack = _with_threes(pack, _counts(rest, 0))
            times = np.bincount(pack.at[2][pack.learn] - first, minlength=len(pack.keys) - first)
            yield _send(row["pack"], pack.keys[first:], times, buckets)

    counted = exchange(packs.mapInArrow(send_counts, _SENT), "counts")
    distinct = counted.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    floor = total + ADDED * (distinct + 1)
    threes = exchange(with_sums(counted).mapInArrow(send_threes, _SENT), "threes")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, *rest in _grouped(batches, "pack"):
            counts = _counts(rest, 0)
            pack = _with_threes(_open(row), counts)
            model = _automaton(pack, np.append(counts, _counts(rest, 1)), floor)
            word = pack.at[0]
            known, alone, whole = counts[word] > 0, model.gain[word], _traverse(model, pack.at)[: len(word)]
            for values in (known, alone, whole):
                values[pack.starts] = 0
            sizes = np.diff(np.append(pack.starts, len(word))) - 1
            sums = (np.add.reduceat(x, pack.starts).tolist() for x in (known.astype(np.int64), alone, whole))
            yield _rows(list(zip(row["doc_ids"], sizes.tolist(), *sums, strict=True)), _SCORES)

    materialize(with_sums(counted, threes).mapInArrow(score, _SCORES), f"{run}/scores")
    return spark.read.parquet(f"{run}/scores").select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )
