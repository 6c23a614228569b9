"""Mixing of document sources to target weights, in words.

Sources get target sizes by weight, none above a limit of repeats. Documents
are dealt into shards by a seeded hash. In every shard, equal blocks of words
are allocated to the sources by highest quotients (Sainte-Lague: a source's
wish divided by 1, 3, 5, ...), which gives each source a whole number of
blocks. The blocks are then cut from the source's documents in a seeded order,
starting over when all of them are used. A small source keeps to few shards,
where its documents make up many blocks, and what a shard rounds off a source's
wish is part of its wish in the next one.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratepath.session import join_small, scratch_path
from ratepath.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 16
SHARD_WORDS = 250_000
# Words of a source in one shard, at least, if it has as many.
SOURCE_WORDS = 16_384


def word_count(text: Column | str) -> Column:
    """The number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sainte_lague(votes: list[float], seats: int, most: list[int]) -> list[int]:
    """Seats by highest quotients votes / (2k + 1), at most ``most`` each.
    Equal quotients go to the earlier claimant."""
    total = sum(votes)
    if total <= 0 or seats <= 0:
        return [0] * len(votes)
    # Rounding all votes by one divisor is already the right allocation for
    # its own number of seats; the few missing or surplus ones follow.
    won = [min(m, int(v * seats / total + 0.5)) for v, m in zip(votes, most, strict=True)]
    left = seats - sum(won)
    if left > 0:
        heap = [(-v / (2 * w + 1), k) for k, (v, w, m) in enumerate(zip(votes, won, most, strict=True)) if w < m and v > 0]
        heapq.heapify(heap)
        while left and heap:
            _, k = heapq.heappop(heap)
            won[k] += 1
            left -= 1
            if won[k] < most[k]:
                heapq.heappush(heap, (-votes[k] / (2 * won[k] + 1), k))
    elif left < 0:
        heap = [(v / (2 * w - 1), -k) for k, (v, w) in enumerate(zip(votes, won, strict=True)) if w]
        heapq.heapify(heap)
        while left:
            k = -heapq.heappop(heap)[1]
            won[k] -= 1
            left += 1
            if won[k]:
                heapq.heappush(heap, (votes[k] / (2 * won[k] - 1), -k))
    return won


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources take ``weights`` in turn, by code point with null last, and share
    the sum of all sizes. A target stops at ``repeats`` times its source's
    size; what is cut off goes to the others by weight. The table has one row
    per source, which a single task orders."""
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)).withColumn(
        "_cap", F.col("source_size") * F.lit(float(repeats))
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_cap") / F.col("_w"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    # With sources in the order in which they reach their limits, the common
    # size per weight rises while limits bind and falls after that.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    )
    return (
        weighted.withColumn("_level", level)
        .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("_w")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` (doc_id, source, size in words) with ``source_size``,
    ``target`` and ``taken``, the words the mix takes of a document, repeats
    counted; never more than ``repeats`` times its size.

    Null sources form one source of their own. A document without words is
    taken 0 times. Rows that repeat a doc_id are separate documents. The same
    rows and seed always give the same mix. Columns of ``docs`` with the
    three new names are replaced."""
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "taken")
    run = scratch_path(spark, "mix")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, repeats), f"{run}/targets")
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    shards = 1 + words // SHARD_WORDS
    spread = targets.select(
        F.col("source").alias("_of"),
        F.least(F.lit(shards), F.floor(F.col("source_size") / SOURCE_WORDS) + 1).alias("_own"),
    )
    place = F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)) % shards + F.pmod(F.xxhash64("doc_id", F.lit(seed)), "_own")
    placed = join_small(docs, spread, F.col("source").eqNullSafe(F.col("_of")))
    placed = placed.withColumn("_shard", F.pmod(place, F.lit(shards))).drop("_of", "_own")

    def allot(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["source"], na_position="last")
        most = (shard["here"] * repeats // block_words).tolist()
        # Blocks due up to this shard, less those that earlier ones rounded to.
        votes = (shard["before"] + shard["wish"]) / block_words - np.floor(shard["before"] / block_words + 0.5)
        votes = votes.clip(lower=0)
        shard["quota"] = sainte_lague(votes.tolist(), round(votes.sum()), most)
        return shard[["_shard", "source", "source_size", "target", "here", "quota"]]

    here = placed.groupBy("_shard", "source").agg(F.sum("size").alias("here"))
    wish = here.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).withColumn(
        "wish", F.when(F.col("source_size") > 0, F.col("here") * F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    earlier = Window.partitionBy("source").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    wish = wish.withColumn("before", F.coalesce(F.sum("wish").over(earlier), F.lit(0.0)))
    kind = f"_shard long, source {dict(docs.dtypes)['source']}, source_size long, target double, here long, quota long"
    quotas = materialize(wish.drop("_of").groupBy("_shard").applyInPandas(allot, kind), f"{run}/quotas")

    theirs = quotas.withColumnsRenamed({"source": "_of", "_shard": "_in"})
    order = Window.partitionBy("_shard", "source").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    wanted = F.col("quota") * block_words
    rest = wanted % F.col("here") - F.col("_before")
    taken = F.col("size") * F.floor(wanted / F.col("here")) + F.greatest(F.lit(0), F.least("size", rest))
    return (
        placed.withColumn("_before", before)
        .join(theirs, (F.col("_shard") == F.col("_in")) & F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("taken", F.when(F.col("size") > 0, taken).otherwise(0).cast("long"))
        .select(*docs.columns, "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: a row of ``docs`` (doc_id, text, source) for every time
    a document is taken, with ``copy`` counting from 0. Texts stay whole: the
    document in which a source's blocks end is taken once more if at least half
    of its words belong to them."""
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("_doc"))
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    mixed = mix_sources(sized, **how).where("taken > 0").withColumn("_times", times).where("_times > 0")
    copies = mixed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    return copies.select(*(F.col("_doc")[c].alias(c) for c in docs.columns if c != "copy"), "copy")
