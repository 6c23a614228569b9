"""Operators on a directed, weighted multigraph held as an edge table
(``src``, ``dst``, ``weight``). Node ids are strings compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepath.operators.skew import fan_out, split_hot_sources
from ratepath.session import scratch_path
from ratepath.sources.store import materialize

# Out-edges of one node that one task adds to the paths ending there; a node
# with more is split. Many paths may end at a hub.
MAX_FANOUT = 10_000


def usable_edges(edges: DataFrame) -> DataFrame:
    """Edges with a start, an end and a weight; all others are ignored."""
    return edges.select("src", "dst", "weight").where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("weight").isNotNull()
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every distinct node that starts or ends a usable edge."""
    e = usable_edges(edges)
    return (
        e.select(F.explode(F.array("src", "dst")).alias("node"))
        .distinct()
    )


def origin_nodes(edges: DataFrame) -> DataFrame:
    """Nodes with an outgoing edge, how many edges leave each and to how many
    distinct targets."""
    return (
        usable_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.count(F.lit(1)).alias("out_edges"), F.count_distinct("dst").alias("n_targets"))
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Per node: edges leaving, edges entering and self-loops."""
    e = usable_edges(edges)
    loop = (F.col("src") == F.col("dst")).cast("bigint")
    ends = e.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).cast("bigint").alias("o"), F.lit(0).cast("bigint").alias("i"), loop.alias("s")),
                F.struct(F.col("dst").alias("node"), F.lit(0).cast("bigint").alias("o"), F.lit(1).cast("bigint").alias("i"), F.lit(0).cast("bigint").alias("s")),
            )
        ).alias("x")
    )
    return ends.groupBy(F.col("x.node").alias("node")).agg(
        F.sum("x.o").alias("out_edges"), F.sum("x.i").alias("in_edges"), F.sum("x.s").alias("self_loops")
    )


def sink_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that edges reach but that start no edge, with their in-degree."""
    return (
        node_degrees(edges)
        .where(F.col("out_edges") == 0)
        .select("node", "in_edges")
    )


def cheapest_parallel_edges(edges: DataFrame) -> DataFrame:
    """One edge per ordered (src, dst) pair, src != dst, with the least weight
    and the number of rows collapsed into it."""
    return (
        usable_edges(edges)
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"), F.count(F.lit(1)).alias("n_edges"))
    )


def seed_paths(edges: DataFrame, source: str) -> DataFrame:
    """One-hop paths: every usable edge leaving ``source`` for another node,
    as (node, distance, path)."""
    return (
        usable_edges(edges)
        .where((F.col("src") == F.lit(source)) & (F.col("dst") != F.lit(source)))
        .select(
            F.col("dst").alias("node"),
            F.col("weight").cast("bigint").alias("distance"),
            F.array(F.col("src"), F.col("dst")).alias("path"),
        )
    )


def extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each path by every usable edge leaving its last node, skipping a
    step onto a node already on the path (ids compared whole)."""
    return _extend(paths, usable_edges(edges).withColumn("part", F.lit(0)), None)


def _extend(paths: DataFrame, parted_edges: DataFrame, hot: DataFrame | None) -> DataFrame:
    """One step of path extension over edges split by (src, part)."""
    e = parted_edges.select(F.col("src").alias("node"), "part", "dst", "weight").alias("e")
    p = fan_out(paths, hot).alias("p")
    joined = p.join(e, (F.col("p.node") == F.col("e.node")) & (F.col("p.part") == F.col("e.part")))
    return joined.where(~F.array_contains(F.col("p.path"), F.col("e.dst"))).select(
        F.col("e.dst").alias("node"),
        (F.col("p.distance") + F.col("e.weight")).alias("distance"),
        F.array_append(F.col("p.path"), F.col("e.dst")).alias("path"),
    )


def simple_paths(
    edges: DataFrame, source: str, max_hops: int | None = None, max_fanout: int = MAX_FANOUT
) -> DataFrame:
    """Every cycle-free path from ``source`` of at most ``max_hops`` edges, or
    of any length, with its cost and hop count. Parallel edges give separate
    rows.

    The number of such paths can grow exponentially with their length. Each
    length but the last is written out before the next is built from it."""
    if max_hops is not None and max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    e = usable_edges(edges)
    run = scratch_path(e.sparkSession, "simple-paths")
    # A hub's out-edges are spread over several parts so that the paths
    # reaching it are extended by many tasks, not one.
    parted, hot = split_hot_sources(e, max_fanout, f"{run}/edges")
    found = frontier = materialize(seed_paths(e, source), f"{run}/1")
    hops = 1
    while hops != max_hops and not frontier.isEmpty():
        hops += 1
        frontier = _extend(frontier, parted, hot)
        if hops != max_hops:
            frontier = materialize(frontier, f"{run}/{hops}")
        found = found.unionByName(frontier)
    return found.select("node", "distance", (F.size("path") - 1).cast("int").alias("hops"), "path")


def simple_paths_within(edges: DataFrame, source: str, graph: str) -> DataFrame:
    """Every cycle-free path from ``source``, of any length, in each of many
    small graphs that the column ``graph`` tells apart: (graph, node, distance,
    hops, path). Graphs share no node, even where the ids are equal."""
    e = edges.where("src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL").select(
        graph, F.col("src").alias("last"), F.col("dst").alias("next"), F.col("weight").cast("bigint").alias("weight")
    )
    run = scratch_path(e.sparkSession, "graph-paths")
    start = F.array(F.lit(source))
    frontier = e.select(graph).distinct().select(
        graph, F.lit(source).alias("node"), F.lit(0).cast("bigint").alias("distance"), start.alias("path")
    )
    found, hops = None, 0
    while found is None or not frontier.isEmpty():
        hops += 1
        steps = frontier.withColumnRenamed("node", "last").join(e, [graph, "last"])
        grown = steps.where(~F.array_contains("path", F.col("next"))).select(
            graph,
            F.col("next").alias("node"),
            (F.col("distance") + F.col("weight")).alias("distance"),
            F.array_append("path", F.col("next")).alias("path"),
        )
        frontier = materialize(grown, f"{run}/{hops}")
        found = frontier if found is None else found.unionByName(frontier)
    return found.select(graph, "node", "distance", (F.size("path") - 1).cast("int").alias("hops"), "path")


def cheapest_simple_paths(edges: DataFrame, source: str, max_hops: int | None) -> DataFrame:
    """Per node, the cheapest cycle-free path of at most ``max_hops`` edges
    (None: of any length):
    least cost, then fewest edges, then smallest node sequence.

    The paths of ``max_hops`` edges are not listed. What counts is the best
    path to the node before the last, and for every node on that path, the best
    one that leaves it out."""
    steps = cheapest_parallel_edges(edges).select("src", "dst", "weight")
    if max_hops is None or max_hops < 2:
        found = simple_paths(steps, source, max_hops)
    else:
        run = scratch_path(edges.sparkSession, "cheapest-paths")
        shorter = materialize(simple_paths(steps, source, max_hops - 1), f"{run}/shorter")
        long = shorter.where(F.col("hops") == max_hops - 1).select("node", F.struct("distance", "path").alias("way"))
        best = materialize(long.groupBy("node").agg(F.min("way").alias("best")), f"{run}/best")
        on_best = best.select("node", F.explode("best.path").alias("dst")).where((F.col("dst") != source) & (F.col("dst") != F.col("node")))
        around = (
            long.join(on_best, "node")
            .where(~F.array_contains("way.path", F.col("dst")))
            .groupBy("node", "dst")
            .agg(F.min("way").alias("way"))
        )
        onward = steps.withColumnRenamed("src", "node")
        last = (
            best.join(onward, "node")
            .where(~F.array_contains("best.path", F.col("dst")))
            .select("dst", "weight", F.col("best").alias("way"))
            .unionByName(around.join(onward, ["node", "dst"]).select("dst", "weight", "way"))
        )
        found = shorter.unionByName(
            last.select(
                F.col("dst").alias("node"),
                (F.col("way.distance") + F.col("weight")).alias("distance"),
                F.lit(max_hops).alias("hops"),
                F.array_append("way.path", F.col("dst")).alias("path"),
            )
        )
    return (
        found.groupBy("node")
        .agg(F.min(F.struct("distance", "hops", "path")).alias("b"))
        .select("node", "b.distance", "b.hops", "b.path")
    )


def simple_path_counts(edges: DataFrame, source: str, max_hops: int) -> DataFrame:
    """Per node, the number of cycle-free paths of at most ``max_hops`` edges
    from ``source`` ending there, and the fewest edges among them.

    The paths of ``max_hops`` edges are counted without listing them: all ways
    to add an edge to a shorter path, less those that lead back onto it."""
    counts = [F.count(F.lit(1)).alias("n_paths"), F.min("hops").alias("min_hops")]
    if max_hops < 2:
        return simple_paths(edges, source, max_hops).groupBy("node").agg(*counts)
    run = scratch_path(edges.sparkSession, "path-counts")
    shorter = materialize(simple_paths(edges, source, max_hops - 1), f"{run}/shorter")
    long = shorter.where(F.col("hops") == max_hops - 1)
    steps = cheapest_parallel_edges(edges).select(F.col("src").alias("last"), F.col("dst").alias("node"), "n_edges")
    onward = long.groupBy(F.col("node").alias("last")).agg(F.count(F.lit(1)).alias("ways"))
    back = long.select(F.col("node").alias("last"), F.explode("path").alias("node")).groupBy("last", "node")
    added = (
        onward.join(steps, "last")
        .select("node", (F.col("ways") * F.col("n_edges")).alias("n"))
        .unionByName(
            back.agg(F.count(F.lit(1)).alias("ways"))
            .join(steps, ["last", "node"])
            .select("node", (-F.col("ways") * F.col("n_edges")).alias("n"))
        )
        .groupBy("node")
        .agg(F.sum("n").alias("n_paths"))
        .where("n_paths > 0")
        .withColumn("min_hops", F.lit(max_hops))
    )
    return (
        shorter.groupBy("node")
        .agg(*counts)
        .unionByName(added)
        .groupBy("node")
        .agg(F.sum("n_paths").alias("n_paths"), F.min("min_hops").alias("min_hops"))
    )


EDGE_ISSUES = [
    "null_field",
    "self_loop",
    "exact_repeat",
    "parallel",
    "negative_weight",
    "zero_weight",
    "padded_id",
]


def edge_quality_report(edges: DataFrame) -> DataFrame:
    """How many rows carry each kind of dirt the path jobs must tolerate."""
    e = edges.select("src", "dst", "weight")
    has_null = F.col("src").isNull() | F.col("dst").isNull() | F.col("weight").isNull()

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    def padded(c):
        return F.col(c).startswith(" ") | F.col(c).endswith(" ")

    clean = ~has_null
    per_row = e.agg(
        count_if(has_null).alias("null_field"),
        count_if(clean & (F.col("src") == F.col("dst"))).alias("self_loop"),
        count_if(clean & (F.col("weight") < 0)).alias("negative_weight"),
        count_if(clean & (F.col("weight") == 0)).alias("zero_weight"),
        count_if(clean & (padded("src") | padded("dst"))).alias("padded_id"),
    )
    usable = usable_edges(e)
    repeats = (
        usable.groupBy("src", "dst", "weight")
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("exact_repeat"))
    )
    parallel = (
        usable.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("parallel"))
    )
    stacked = None
    for part in (per_row, repeats, parallel):
        rows = part.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("issue"), F.col(c).alias("n_rows")) for c in part.columns])
            ).alias("x")
        ).select("x.issue", "x.n_rows")
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked
