"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Every document is the set of its distinct shingles. Shingles are hashed into
groups, and the numbers of a document's shingles per group make it a point.
The overlap of two sets is at most the sum of the smaller coordinates of
their points, so most pairs are ruled out without reading the sets. The
points are indexed in a two-level tree:

* the upper level files each document under cells, the smallest hashes of its
  set under several permutations, two per cell. Two sets with similarity s
  miss every common cell with probability (1 - s^2)^cells, under 3e-9 at 0.75
  with the default of 24;
* inside a cell, points ordered by set size are packed into leaves, and a
  leaf's bounding box is tested before its points.

Pairs that survive are compared shingle by shingle. Documents with equal sets
are treated as one from the start. Large groups of copies are joined through
one member of each cell first, and only pairs not yet connected are looked
for after that, so a group is never expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepath.llm.words import mix, shingle_sets
from ratepath.operators.components import components
from ratepath.session import join_small, scratch_path
from ratepath.sources.store import materialize

GROUPS = 128
# Coordinates stop here.
MOST_COUNTED = 65535
LEAF_ROWS = 32
# A cell with more documents than this is dealt out as pairs of blocks.
BLOCK_ROWS = 2048
# Rounds in which all documents of a cell are compared with one of them only.
STAR_ROUNDS = 2

_POINT = "id long, n_shingles long, set_key binary, cells array<long>, counts binary"


def _points(width: int, cells: int):
    rng = np.random.default_rng(7)
    flips = rng.integers(0, 2**63, 2 * cells, dtype=np.uint64)
    turns = rng.integers(0, 2**63, 2 * cells, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sets, ends = shingle_sets(batch.column(1), width)
                sizes = np.diff(ends)
                full = np.flatnonzero(sizes)
                starts = ends[:-1][full]
                keys = np.zeros((len(full), 2), np.uint64)
                lows = np.zeros((2 * cells, len(full)), np.uint64)
                points = np.zeros((len(full), GROUPS), np.uint16)
                if len(full):
                    keys[:, 0] = np.add.reduceat(mix(sets), starts)
                    keys[:, 1] = np.add.reduceat(mix(sets ^ flips[0]), starts)
                    for k in range(2 * cells):
                        lows[k] = np.minimum.reduceat((sets ^ flips[k]) * turns[k], starts)
                    row = np.repeat(np.arange(len(full)), sizes[full])
                    slot = row * GROUPS + (sets % np.uint64(GROUPS)).astype(np.int64)
                    points = np.bincount(slot, minlength=points.size).clip(max=MOST_COUNTED).astype(np.uint16).reshape(points.shape)
                cell = mix(lows[0::2] + mix(lows[1::2] + np.arange(cells, dtype=np.uint64)[:, None])).astype(np.int64).T
                place = np.full(batch.num_rows, -1)
                place[full] = np.arange(len(full))
                found = [i if i >= 0 else None for i in place.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array([None if i is None else keys[i].tobytes() for i in found], pa.binary()),
                        pa.array([None if i is None else cell[i] for i in found], pa.list_(pa.int64())),
                        pa.array([None if i is None else points[i].tobytes() for i in found], pa.binary()),
                    ],
                    ["id", "n_shingles", "set_key", "cells", "counts"],
                )

    return run


def _may_link(a: np.ndarray, b: np.ndarray, na: np.ndarray, nb: np.ndarray, percent: int) -> np.ndarray:
    """Whether overlaps bounded by the coordinate minima can reach the
    similarity: overlap * (100 + percent) >= percent * (na + nb). A minimum
    of MOST_COUNTED may stand for more and rules nothing out."""
    least = np.minimum(a, b)
    near = least.sum(axis=-1, dtype=np.int64) * (100 + percent) >= percent * (na + nb)
    if a.max(initial=0) == MOST_COUNTED:
        near |= (least == MOST_COUNTED).any(axis=-1)
    return near


def _cell_pairs(points: np.ndarray, n: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of one cell, sorted by size, whose overlap bound allows a
    link, found leaf by leaf."""
    leaves = np.arange(0, len(n), LEAF_ROWS)
    box = np.maximum.reduceat(points, leaves, axis=0)
    least, most = np.minimum.reduceat(n, leaves), np.maximum.reduceat(n, leaves)
    for i in range(len(leaves)):
        near = np.flatnonzero(
            (100 * most[i] >= percent * least[i:]) & _may_link(box[i], box[i:], least[i], least[i:], percent)
        )
        for j in (near + i).tolist():
            a = slice(leaves[i], leaves[i] + LEAF_ROWS)
            b = slice(leaves[j], leaves[j] + LEAF_ROWS)
            ok = _may_link(points[a][:, None], points[b][None], n[a][:, None], n[b][None], percent)
            x, y = np.nonzero(np.triu(ok, 1) if i == j else ok)
            yield x + leaves[i], y + leaves[j]


def _tree_pairs(percent: int):
    """Search each cell's points. Batches arrive ordered by cell, so a cell
    that spans batches is carried over until it is whole; a cell holds at most
    two blocks."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        cell = rows["cell"].to_numpy()
        ids, comp, n = (rows[c].to_numpy() for c in ("id", "component", "n_shingles"))
        points = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint16).reshape(-1, GROUPS)
        part = rows["part"].to_numpy()
        cells = rows["cells"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
        edge = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0)) + 1
        lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip([0, *edge.tolist()], [*edge.tolist(), len(cell)], strict=True):
            if comp[a:b].min() == comp[a:b].max():
                continue
            for x, y in _cell_pairs(points[a:b], n[a:b], percent):
                x, y = x + a, y + a
                apart = comp[x] != comp[y]
                x, y = x[apart], y[apart]
                # A pair that meets in several cells is left to the first.
                first = np.argmax(cells[x] == cells[y], axis=1)
                own = cells[x, first] == cell[a]
                lefts.append(ids[x[own]])
                rights.append(ids[y[own]])
        x, y = np.concatenate(lefts), np.concatenate(rights)
        pairs = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell, part = batch["cell"].to_numpy(), batch["part"].to_numpy()
            start = int(np.flatnonzero((cell != cell[-1]) | (part != part[-1])).max(initial=-1)) + 1
            if held:
                same = (held[-1]["cell"][-1].as_py(), held[-1]["part"][-1].as_py()) == (cell[0], part[0])
            if start or (held and not same):
                yield search(pa.Table.from_batches([*held, batch.slice(0, start)]))
                held = []
            held.append(batch.slice(start))
        if held:
            yield search(pa.Table.from_batches(held))

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets, ends = shingle_sets(batch.column(1), width)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "shingles"])

    return run


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int, path: str) -> DataFrame:
    """The pairs whose sets, built again from the texts of the documents
    concerned, reach the similarity."""
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{path}/ids")
    sets = materialize(
        join_small(texts, ids, "id", "left_semi").mapInArrow(_sets(width), "id long, shingles array<long>"),
        f"{path}/sets",
    )
    met = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    found = met.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both"))
    return materialize(
        found.where(F.col("common") * (100 + percent) >= F.col("both") * percent).select("a", "b"), f"{path}/links"
    )


def _joined_so_far(links: DataFrame) -> DataFrame:
    """(id, component): the smallest neighbour of each document's smallest
    neighbour. Equal only for documents that links connect, and often equal for
    those, which leaves out most pairs that add nothing between two rounds."""
    near = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))
    least = near.groupBy("id").agg(F.min("other").alias("other"))
    least = least.select("id", F.least("id", "other").alias("low"))
    further = least.select(F.col("id").alias("low"), F.col("low").alias("component"))
    return least.join(further, "low").select("id", "component")


def _bounded(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs whose points allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, GROUPS) for c in ("pa", "pb")
            )
            ok = _may_link(a, b, batch["na"].to_numpy(), batch["nb"].to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(ok))

    first, second = (
        points.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n{x}"), F.col("counts").alias(f"p{x}"))
        for x in "ab"
    )
    sized = pairs.join(first, "a").join(second, "b")
    near = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    return sized.where(near).mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75, cells: int = 24) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id,
    text).

    Two documents are linked when their sets of distinct ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100;
    component_id is the smallest doc_id reachable by links. A text with fewer
    words counts as one shingle. A null, empty or blank text has no shingles
    and forms its own component. Rows that share a doc_id count as one
    document; a row without one has a null component. An empty table gives an
    empty result."""
    spark = docs.sparkSession
    run = scratch_path(spark, "ngram-join")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    points = materialize(texts.mapInArrow(_points(width, cells), _POINT), f"{run}/points")
    known = points.where("id is not null and set_key is not null")
    alike = known.groupBy("set_key").agg(F.min("id").alias("first_id"))
    copies = materialize(known.select("id", "set_key").join(alike, "set_key").select("id", "first_id"), f"{run}/copies")
    firsts = materialize(
        known.join(copies.where("id = first_id").select("id").distinct(), "id", "left_semi").drop("set_key"),
        f"{run}/firsts",
    )

    filed = firsts.select("id", F.explode("cells").alias("cell"))
    shared = filed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("cell")
    filed = materialize(filed.join(shared, "cell").withColumn("component", F.col("id")), f"{run}/filed")
    links = None
    for turn in range(STAR_ROUNDS):
        # At first the same document leads all cells of a group; after that,
        # those still apart meet another one in every cell.
        lot = F.xxhash64("id", "cell", F.lit(turn)) if turn else F.col("id")
        leaders = (
            filed.groupBy("cell")
            .agg(
                F.min_by("id", lot).alias("leader"),
                F.min_by("component", lot).alias("theirs"),
                F.min("component").alias("low"),
                F.max("component").alias("high"),
            )
            .where("low < high")
        )
        stars = filed.join(leaders, "cell").where("component <> theirs")
        pairs = stars.select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b")).distinct()
        near = materialize(_bounded(pairs, firsts, percent), f"{run}/near-{turn}")
        more = _linked(near, texts, width, percent, f"{run}/star-{turn}")
        links = more if links is None else links.union(more)
        # All pairs that are still apart are compared next. A large group must
        # have one label by then, or it would be expanded into its pairs.
        group = _joined_so_far(links) if turn + 1 < STAR_ROUNDS else components(links)
        filed = materialize(
            filed.select("cell", "id").join(group, "id", "left").withColumn("component", F.coalesce("component", "id")),
            f"{run}/grouped-{turn}",
        )
    open_cells = (
        filed.groupBy("cell")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("cell", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        filed.join(open_cells, "cell")
        .withColumn("block", block)
        .withColumn("other", other)
        .withColumn("part", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
        .join(firsts.select("id", "n_shingles", "counts", "cells"), "id")
        .select("cell", "part", "id", "component", "n_shingles", "counts", "cells")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (
        dealt.repartition(parts, "cell", "part")
        .sortWithinPartitions("cell", "part", "n_shingles")
        .mapInArrow(_tree_pairs(percent), "a long, b long")
        .distinct()
    )
    rest = _linked(materialize(found, f"{run}/found"), texts, width, percent, f"{run}/rest")
    group = components(group.select(F.col("id").alias("a"), F.col("component").alias("b")).union(rest))

    named = copies.distinct().join(group.withColumnRenamed("id", "first_id"), "first_id", "left")
    named = named.groupBy("id").agg(F.min(F.coalesce("component", "first_id")).alias("component"))
    return points.join(named, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, one with the
    smallest doc_id; rows without doc_id come last. Documents without text
    stay."""
    run = scratch_path(docs.sparkSession, "one-copy")
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), f"{run}/rows")
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), **how)
    groups = materialize(groups.select(F.col("doc_id").alias("_row"), "component_id"), f"{run}/groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    extra = materialize(groups.select("_row").join(first.select("_row"), "_row", "left_anti"), f"{run}/extra")
    return join_small(rows, extra, "_row", "left_anti").select(*docs.columns)
