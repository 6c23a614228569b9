"""Near-duplicate embeddings through a pivot permutation index.

Reference vectors, the pivots, are drawn from the data. Every vector is
described by its nearest pivots in order and is entered in the list of each of
them. Vectors that share enough pivots meet in those lists and are compared
there; a pair is settled in the list of its first common pivot only. Equal
vectors are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepath.operators.components import components
from ratepath.session import scratch_path
from ratepath.sources.store import materialize

NEAREST = 10
LEAST_SHARED = 2
MOST_PIVOTS = 8192
# Pivots closer to each other than this cosine would describe a group of
# near-duplicates in an arbitrary order.
PIVOT_COSINE = 0.7
# A longer list is dealt out as pairs of blocks.
BLOCK_ROWS = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that extreme values neither
    overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, rows: int) -> np.ndarray:
    """About four pivots per square root of the number of vectors, MOST_PIVOTS
    at most, from a sample of twice as many drawn by a hash of the id."""
    sample = 2 * min(MOST_PIVOTS, max(32, int(4 * rows**0.5)))
    drawn = vectors.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(sample).select("vector").collect()
    units = _unit(np.array([r["vector"] for r in drawn], np.float64))
    pivots, found = np.zeros((sample // 2, units.shape[1])), 0
    for vector in units:
        if found < len(pivots) and (pivots[:found] @ vector).max(initial=-1) < PIVOT_COSINE:
            pivots[found] = vector
            found += 1
    return pivots[:found]


def _describe(pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
                units = _unit(flat.reshape(batch.num_rows, -1))
                k = min(NEAREST, len(pivots.value))
                near = np.argsort(-(units @ pivots.value.T), axis=1, kind="stable")[:, :k]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"],
                        batch["copies"],
                        pa.array(list(near.astype(np.int32)), pa.list_(pa.int32())),
                        pa.array([u.tobytes() for u in units], pa.binary()),
                    ],
                    ["id", "copies", "near", "unit"],
                )

    return run


def _link_lists(cosine: float):
    """Count the links found in each list, and give every linked vector the
    smallest id that links within the list reach."""

    def settle(rows: pa.Table, pivot: int, own: bool) -> pa.RecordBatch:
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        units = np.frombuffer(b"".join(rows["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
        near = np.stack(rows["near"].to_pylist())
        names, at = np.unique(near, return_inverse=True)
        holds = np.zeros((len(ids), len(names)), np.float32)
        holds[np.arange(len(ids))[:, None], at.reshape(near.shape)] = 1
        earlier = holds[:, names < pivot]
        linked = units @ units.T >= cosine
        linked &= holds @ holds.T >= min(LEAST_SHARED, near.shape[1])
        linked &= earlier @ earlier.T == 0
        np.fill_diagonal(linked, False)
        if not own:
            linked &= block[:, None] != block[None]
        some = linked.any(axis=1)
        ids, linked, weight = ids[some], linked[some][:, some], copies[some]
        reach = ids
        while len(ids):
            further = np.minimum(reach, np.where(linked, reach[None], np.iinfo(np.int64).max).min(axis=1))
            if (further == reach).all():
                break
            reach = further
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(linked @ weight, pa.int64()), pa.array(reach)], ["id", "links", "reach"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("pivot", "low", "high")], axis=1)
            edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            for a, b in pairwise([0, *edges.tolist(), len(keys)]):
                if a == b:
                    continue
                key = tuple(keys[a].tolist())
                if held and key != last:
                    yield settle(pa.Table.from_batches(held), last[0], last[1] == last[2])
                    held = []
                held.append(batch.slice(a, b - a))
                last = key
        if held:
            yield settle(pa.Table.from_batches(held), last[0], last[1] == last[2])

    return run


def _link(usable: DataFrame, cosine: float, run: str) -> DataFrame:
    """(vector, n_links, component_id) for the distinct vectors of ``usable``
    (id, vector), which all have one length."""
    spark = usable.sparkSession
    alike = materialize(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("id").alias("copies")), f"{run}/alike")
    pivots = spark.sparkContext.broadcast(choose_pivots(alike, alike.count()))

    described = materialize(
        alike.mapInArrow(_describe(pivots), "id long, copies long, near array<int>, unit binary"), f"{run}/described"
    )
    entries = described.select("id", F.explode("near").alias("pivot"))
    lists = (
        entries.groupBy("pivot")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("pivot", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        described.withColumn("pivot", F.explode("near"))
        .join(F.broadcast(lists), "pivot")  # one row per pivot
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("pivot", "low", "high", "block", "id", "copies", "near", "unit")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(
        dealt.repartition(parts, "pivot", "low", "high")
        .sortWithinPartitions("pivot", "low", "high")
        .mapInArrow(_link_lists(cosine), "id long, links long, reach long"),
        f"{run}/found",
    )

    group = components(found.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (
        alike.join(counted, "id", "left")
        .join(group, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )


def similar_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``
    (vec_id, embedding).

    n_links counts the other vectors with a cosine of at least ``cosine``,
    component_id is the smallest vec_id reachable by links, and kept marks the
    vector that stands for its component. Vectors are compared with those of
    their own length. Those that are null, zero or hold a null or non-finite
    component link with nothing. Rows without vec_id are not compared and have a null
    component. Rows that repeat a vec_id count as copies of their own."""
    spark = embeddings.sparkSession
    run = scratch_path(spark, "pivots")
    ids = embeddings.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = ids.where(F.col("id").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))
    lengths = sorted(r["n"] for r in usable.select(F.size("vector").alias("n")).distinct().collect())
    if not lengths:
        return ids.select(
            F.col("id").alias("vec_id"),
            F.lit(0).cast("long").alias("n_links"),
            F.col("id").alias("component_id"),
            F.col("id").isNotNull().alias("kept"),
        )
    firsts = reduce(
        DataFrame.union, (_link(usable.where(F.size("vector") == n), cosine, f"{run}/{n}") for n in lengths)
    )
    return (
        ids.join(firsts, "vector", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
        .select(
            F.col("id").alias("vec_id"),
            F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
        )
    )
