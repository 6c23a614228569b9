"""Approximate nearest neighbours through learned partitions.

A router fitted on a bounded sample (see :mod:`ratepath.llm.routing`) sends
every vector to the partition it most probably belongs to, and every query to
as many of its most probable partitions as it takes to find ``RECALL`` of the
neighbours in the sample. Inside a partition a query meets all vectors.

Equal vectors are as near to a query as each other, so only the first of them
can be among its nearest: a group of copies enters the index with no more rows
than a query returns, and is searched for once however many of them are queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratepath.llm.routing import Router, fit_router
from ratepath.llm.vectors import first_of_each, matrices, usable_vectors
from ratepath.session import scratch_path
from ratepath.sources.store import materialize

# Numbers in the vectors of the sample, and its vectors, at most.
SAMPLE_NUMBERS = 1 << 23
SAMPLE_ROWS = 8192
RECALL = 0.95
# Numbers in the vectors that one task holds; a larger partition is dealt out.
BLOCK_NUMBERS = 1 << 20

_ROUTED = "row long, vec_id long, vector array<double>, query boolean, part int"
_FOUND = "query long, row long, vec_id long, score double"


def partitions(rows: int) -> int:
    """A power of two that grows with the square root of the number of vectors,
    up to one partition for every 32 vectors of the sample."""
    return 2 ** int(np.clip(np.log2(max(rows, 1)) / 2 - 3, 1, np.log2(SAMPLE_ROWS / 32)))


def _sample(vectors: DataFrame, length: int) -> np.ndarray:
    """Vectors drawn by a hash of their row, as a matrix on the driver."""
    rows = max(2, min(SAMPLE_ROWS, SAMPLE_NUMBERS // length))
    drawn = vectors.where(F.size("vector") == length).orderBy(F.xxhash64("row", F.lit("sample")), "row").limit(rows)
    flat = drawn.select("vector").toArrow()["vector"].combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(-1, length)


def _route(router, length: int):
    """Each vector with its partition; a query once per partition to search.
    Vectors of another length than the sample's share partition -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query = batch["query"].to_numpy(zero_copy_only=False).astype(bool)
            for places, vectors in matrices(batch):
                own = query[places]
                if vectors.shape[1] == length:
                    odds = router.value.log_odds(vectors)
                    parts = np.argsort(-odds, axis=1, kind="stable")[:, : router.value.probes]
                else:
                    parts = np.full((len(places), 1), -1)
                wanted = np.arange(parts.shape[1]) < np.where(own, parts.shape[1], 1)[:, None]
                at, rank = np.nonzero(wanted)
                rows = batch.take(pa.array(places[at]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(parts[at, rank].astype(np.int32))], [*rows.schema.names, "part"]
                )

    return run


def _search(count: int):
    """The ``count`` best vectors of a block for each query that meets it."""

    def compare(held: list, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for places, wanted in matrices(queries):
            ids = queries["row"].to_numpy()[places]
            parts = []
            for rows, vec_ids, vectors in held:
                if vectors.shape[1] != wanted.shape[1]:
                    continue
                scores = wanted @ vectors.T
                # The product may differ in its last bits between equal
                # vectors, so what is close to the limit is worked out alike.
                limit = -np.inf
                if scores.shape[1] > count:
                    limit = np.partition(scores, -count, axis=1)[:, -count, None]
                    limit = limit - 1e-9 * np.abs(scores).max(axis=1, keepdims=True)
                q, c = np.nonzero(scores >= limit)
                parts.append((ids[q], rows[c], vec_ids[c], np.einsum("ij,ij->i", wanted[q], vectors[c])))
            if parts:
                query, row, vec_id, score = (np.concatenate(x) for x in zip(*parts, strict=True))
                best = first_of_each(query, score, vec_id, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[best]) for x in (query, row, vec_id, score)], ["query", "row", "vec_id", "score"]
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("part", "block", "query")], axis=1)
            edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            for a, b in pairwise([0, *edges.tolist(), len(keys)]):
                if a == b:
                    continue
                some = batch.slice(a, b - a)
                if tuple(keys[a, :2]) != last:
                    held, last = [], tuple(keys[a, :2])
                if keys[a, 2]:
                    yield from compare(held, some)
                else:
                    held += [(some["row"].to_numpy()[p], some["vec_id"].to_numpy()[p], v) for p, v in matrices(some)]

    return run


def nearest_vectors(embeddings: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``embeddings`` (vec_id,
    embedding) for which ``queries``, a condition on vec_id, is true, the
    ``count`` other rows with the largest inner product that the index finds,
    ties by smaller vec_id, or all where there are fewer.

    Rows without vec_id and vectors that are null, empty, zero or hold null or
    non-finite numbers take no part. Rows that repeat a vec_id are rows of their
    own. Vectors are compared with those of their own length only; all but the
    most common length are searched in full."""
    spark = embeddings.sparkSession
    run = scratch_path(spark, "nearest")
    usable = usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0))
    usable = materialize(usable.withColumn("query", F.coalesce(queries, F.lit(False))), f"{run}/vectors")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _sample(usable, lengths["n"])
    router = fit_router(sample, partitions(lengths["count"]), RECALL) if len(sample) > 64 else None
    router = spark.sparkContext.broadcast(router or Router.single(lengths["n"]))

    copies = Window.partitionBy("vector").orderBy("vec_id", "row")
    # One more than asked for, since a query leaves itself out.
    firsts = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    asked = usable.where("query").groupBy("vector").agg(F.min("row").alias("row"))
    entries = firsts.select("row", "vec_id", "vector", F.lit(False).alias("query")).unionByName(
        asked.select("row", F.lit(0).cast("long").alias("vec_id"), "vector", F.lit(True).alias("query"))
    )
    routed = materialize(entries.mapInArrow(_route(router, lengths["n"]), _ROUTED), f"{run}/routed")
    blocks = (
        routed.where("not query")
        .groupBy("part")
        .agg(F.ceil(F.sum(F.size("vector")) / BLOCK_NUMBERS).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    dealt = routed.join(F.broadcast(blocks), "part").withColumn(  # one row per partition
        "block", F.explode(F.when(F.col("query"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own)))
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (
        dealt.select("part", "block", "query", "row", "vec_id", "vector")
        .repartition(tasks, "part", "block")
        .sortWithinPartitions("part", "block", "query")
        .mapInArrow(_search(count + 1), _FOUND)
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))
    found = materialize(found.withColumn("place", place).where(F.col("place") <= count + 1), f"{run}/found")

    searched = usable.where("query").select("vector", F.col("row").alias("own"), F.col("vec_id").alias("query_id"))
    searched = searched.join(asked.select("vector", F.col("row").alias("query")), "vector").drop("vector")
    rank = F.row_number().over(Window.partitionBy("own").orderBy("place"))
    return (
        searched.join(found, "query")
        .where("row != own")
        .withColumn("rank", rank)
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
