"""Cheapest routes by frontier relaxation (Bellman-Ford over DataFrames).

State holds one row per (source, node) for every node of the graph: the best
route found so far as (distance, hops[, via], path), or nulls while the node
is unreached. Each round joins only the nodes that improved in the previous
round (the frontier) to the edges, keeps the best candidate per target with a
map-side combined ``min``, and merges it into the state with a left join.
Routes compare by least distance, then fewest hops, then (by default) the
smallest node sequence in byte order; an exact tie keeps the old route. The
loop ends when no route improves.

Scale notes:

* The state is written as a Parquet table in the shared checkpoint folder
  every round, bucketed by (source, node), and read back: that cuts the
  lineage, survives the loss of executors, lets a stopped run resume, and
  lets the next merge join the state without shuffling it. The count of
  changed routes and the negative-cycle test are observed while that table
  is written, so a round costs one job.
* Edges are prepared once (self-loops dropped, cheapest of parallel edges
  kept), split by (src, part) and materialized. A hub whose out-degree
  exceeds ``max_fanout`` has its edges spread over several parts, and only
  its frontier row is copied once per part, so a hub that starts a third of
  all edges still spreads over many tasks.
* A round carries routes one edge further. Where routes are still getting
  better after ``LONG_AFTER`` rounds, they are long, as in a road network. The
  graph is then cut into regions that each fit into a task, and before every
  further round each task carries the routes on inside its regions until they
  no longer change. Rounds then follow the number of regions on a route.
* Because the hop count takes part in the comparison, a zero-weight cycle
  never wins. A route that wins while visiting a node twice can only come
  from a cycle of negative total weight; the run then fails (or reports it).
"""

from __future__ import annotations

import heapq
import uuid
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratepath.operators.graph import cheapest_simple_paths, graph_nodes, usable_edges
from ratepath.operators.regions import regions
from ratepath.operators.skew import fan_out, split_hot_sources
from ratepath.session import bucketed_table, list_dir, path_exists, remove_own, scratch_path

# Edges of one node handled by one task of the frontier join.
MAX_FANOUT = 1_000_000
# A frontier whose routes hold at most this many node ids (a bound from the
# count observed in the previous round) is shipped whole to the tasks reading
# the edges.
BROADCAST_FRONTIER_IDS = 1_000_000
# Rounds after which routes are carried on inside regions of the graph.
LONG_AFTER = 30

_STATE = "source string, node string, distance bigint, hops int, via string, path array<string>, changed boolean"


class NegativeCycleError(RuntimeError):
    """A cycle of negative total weight is reachable, so cheapest routes are
    undefined."""


@dataclass
class Relaxed:
    """Outcome of a relaxation run."""

    state: DataFrame  # source, node, distance, hops, via, path (nulls when unreached)
    rounds: int
    negative_cycle: bool
    finished: bool  # False when stopped early by ``stop_after_rounds``


def routing_edges(edges: DataFrame) -> DataFrame:
    """Edges that can lie on a cheapest route: usable rows without
    self-loops, one per (src, dst) with the least weight."""
    return (
        usable_edges(edges)
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"))
    )


def reversed_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("weight")
    )


def may_cycle_below_zero(edges: DataFrame) -> bool:
    """Whether some edge of negative weight can lie on a cycle: one that
    starts where another edge ends and ends where another starts."""
    below = edges.where(F.col("weight") < 0)
    if below.isEmpty():
        return False
    starts, ends = edges.select(F.col("src").alias("dst")), edges.select(F.col("dst").alias("src"))
    return not below.join(starts, "dst", "left_semi").join(ends, "src", "left_semi").isEmpty()


def relax_costs(edges: DataFrame, sources: list[str], tie: str = "path", max_fanout: int = MAX_FANOUT) -> Relaxed:
    """The relaxation for callers that need no node sequences, which are kept
    only where a negative cycle is possible. Fails on a reachable one."""
    paths = may_cycle_below_zero(edges)
    return require_no_negative_cycle(relax(edges, sources, tie=tie, max_fanout=max_fanout, paths=paths))


def _route_key(tie: str, paths: bool) -> list[str]:
    key = ["distance", "hops"]
    if tie == "via":
        key.append("via")
    if paths:
        key.append("path")
    return key


def _initial_state(nodes: DataFrame, sources: list[str], paths: bool = True) -> DataFrame:
    """Every (source, node) pair, with each source reached from itself at
    cost 0. The sources are a short list given by the caller."""
    with_source = nodes.select(
        F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"), "node"
    )
    at_source = F.col("source") == F.col("node")
    return with_source.select(
        "source",
        "node",
        F.when(at_source, F.lit(0)).cast("bigint").alias("distance"),
        F.when(at_source, F.lit(0)).cast("int").alias("hops"),
        F.lit(None).cast("string").alias("via"),
        (F.when(at_source, F.array(F.col("node"))) if paths else F.lit(None))
        .cast(T.ArrayType(T.StringType()))
        .alias("path"),
        at_source.alias("changed"),
    ).repartition("source", "node")


def relax(
    edges: DataFrame,
    sources: list[str],
    tie: str = "path",
    max_fanout: int = MAX_FANOUT,
    nodes: DataFrame | None = None,
    progress_dir: str | None = None,
    stop_after_rounds: int | None = None,
    paths: bool = True,
    start: DataFrame | None = None,
) -> Relaxed:
    """Run the relaxation from each of ``sources`` over prepared
    ``edges`` (see :func:`routing_edges`).

    ``tie`` picks the last tie-breaker after distance and hops: ``"path"``
    (smallest node sequence) or ``"via"`` (smallest node the route arrives
    from).

    Every round's state is written as a Parquet table under
    ``progress_dir`` (a fresh folder under the checkpoint folder when not
    given); the next round reads it back, which cuts the lineage and survives
    the loss of executors. A later call with the same ``progress_dir``
    resumes from the last completely written round instead of starting over.
    ``stop_after_rounds`` ends the call after that many new rounds (to pause
    a run); the returned state is then partial.

    With ``paths=False`` no node sequence is kept or compared, which makes
    every round lighter; negative cycles can then not be detected, so it is
    refused when there could be one (see :func:`may_cycle_below_zero`).

    ``start`` gives routes to go on from instead of none, with the columns of
    the state and ``changed`` for those whose onward edges are to be tried.
    """
    spark: SparkSession = edges.sparkSession
    if not paths and may_cycle_below_zero(edges):
        raise ValueError("routes without paths need edges that form no negative cycle")
    run_dir = progress_dir or scratch_path(spark, "relax")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared, hot = split_hot_sources(edges, max_fanout, f"{run_dir}/edges-{uuid.uuid4().hex}")

    saved = _last_saved_round(spark, run_dir)
    written_here: list[str] = []
    if saved is None:
        if nodes is None:
            nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        start_round = 0
        changed, cycles, state, where = _write_round(
            _initial_state(nodes, sources, paths) if start is None else start.repartition("source", "node"),
            run_dir,
            0,
            buckets,
        )
        written_here.append(where)
    else:
        start_round, where = saved
        state = spark.read.parquet(where)
        changed, cycles = _progress(state)

    key = _route_key(tie, paths)
    rounds = start_round
    homes = None
    while not cycles and changed > 0:
        if stop_after_rounds is not None and rounds - start_round >= stop_after_rounds:
            break
        settled = []
        if rounds >= LONG_AFTER and homes is None:
            homes = False if may_cycle_below_zero(edges) else regions(edges)
        if homes:
            where = f"{run_dir.rstrip('/')}/settled-{uuid.uuid4().hex}"
            state = bucketed_table(_settle_regions(state, edges, homes, key), where, ["source", "node"], buckets)
            settled = [where]
            changed, longest = state.where("changed").agg(F.count(F.lit(1)), F.max("hops")).first()
        length = 2 if not paths else longest + 2 if homes else rounds + 3  # a route gains one node a round
        small = hot is None and changed * length <= BROADCAST_FRONTIER_IDS
        changed, cycles, state, where = _write_round(
            _round(state, prepared, hot, key, small), run_dir, rounds + 1, buckets
        )
        rounds += 1
        for old in written_here + settled:
            remove_own(spark, old)
        written_here = [where]
    finished = cycles or changed == 0
    return Relaxed(state=state, rounds=rounds, negative_cycle=cycles, finished=finished)


def _revisit() -> Column:
    return F.coalesce(
        F.array_contains(F.slice("path", 1, F.size("path") - 1), F.col("node")), F.lit(False)
    )


def _write_round(
    state: DataFrame, run_dir: str, k: int, buckets: int
) -> tuple[int, bool, DataFrame, str]:
    """Write one round's state, bucketed by (source, node), into a new
    folder of its own, and return how many routes changed, whether a changed
    route visits a node twice (both observed during the write itself), the
    state read back and its folder.

    Reading the state back through its bucketing lets the next round join it
    with the candidates, which are aggregated by the same keys, without
    shuffling the state. The catalog entry used for that is dropped at once;
    the frame that was read keeps the files and their bucketing."""
    where = f"{run_dir.rstrip('/')}/round-{k:06d}-{uuid.uuid4().hex}"
    obs = Observation(f"route-round-{k}-{uuid.uuid4().hex}")
    observed = state.observe(
        obs,
        F.coalesce(F.sum(F.col("changed").cast("long")), F.lit(0)).alias("n"),
        F.coalesce(F.max(F.col("changed") & _revisit()), F.lit(False)).alias("cycle"),
    )
    table = bucketed_table(observed, where, ["source", "node"], buckets, aligned=True)
    metrics = obs.get
    return int(metrics["n"]), bool(metrics["cycle"]), table, where


def _progress(state: DataFrame) -> tuple[int, bool]:
    row = state.agg(
        F.coalesce(F.sum(F.col("changed").cast("int")), F.lit(0)).alias("n"),
        F.coalesce(F.max(F.col("changed") & _revisit()), F.lit(False)).alias("cycle"),
    ).first()
    return int(row["n"]), bool(row["cycle"])


def _round(
    state: DataFrame,
    edges: DataFrame,
    hot: DataFrame | None,
    key: list[str],
    small_frontier: bool = False,
) -> DataFrame:
    frontier = fan_out(
        state.where(F.col("changed")).select("source", "node", "distance", "hops", "path"), hot
    )
    e = edges.select(F.col("src").alias("node"), "part", "dst", "weight")
    if small_frontier:
        frontier = F.broadcast(frontier)
    candidates = frontier.join(e, ["node", "part"]).select(
        "source",
        F.col("dst").alias("node"),
        (F.col("distance") + F.col("weight")).alias("distance"),
        (F.col("hops") + 1).alias("hops"),
        F.col("node").alias("via"),
        (F.array_append(F.col("path"), F.col("dst")) if "path" in key else F.col("path")).alias("path"),
    )
    best = candidates.groupBy("source", "node").agg(
        F.min(F.struct(*key)).alias("cand")
    )
    merged = state.alias("s").join(best.alias("b"), ["source", "node"], "left")
    old = F.struct(*[F.col(f"s.{k}").alias(k) for k in key])
    wins = F.col("b.cand").isNotNull() & (F.col("s.distance").isNull() | (F.col("b.cand") < old))

    def pick(name: str) -> Column:
        return F.when(wins, F.col(f"b.cand.{name}")).otherwise(F.col(f"s.{name}"))

    if "via" in key:
        via = pick("via")
    elif "path" in key:
        via = F.when(wins, F.element_at(F.col("b.cand.path"), -2)).otherwise(F.col("s.via"))
    else:
        via = F.col("s.via")
    path = pick("path") if "path" in key else F.col("s.path")
    return merged.select(
        "source",
        "node",
        pick("distance").alias("distance"),
        pick("hops").alias("hops"),
        via.alias("via"),
        path.alias("path"),
        wins.alias("changed"),
    )


def _settle_regions(state: DataFrame, edges: DataFrame, homes: DataFrame, key: list[str]) -> DataFrame:
    """The state after routes were carried on along the edges inside each
    region, from the nodes that changed, until none gets better."""
    with_path, with_via = "path" in key, "via" in key
    columns = [field.split()[0] for field in _STATE.split(", ")]

    def settle(region, nodes: pd.DataFrame, inner: pd.DataFrame) -> pd.DataFrame:
        onward: dict[str, list] = {}
        for src, dst, weight in zip(inner["src"], inner["dst"], inner["weight"].tolist(), strict=True):
            onward.setdefault(src, []).append((dst, weight))
        done = []
        for source, rows in nodes.groupby("source"):
            best, better, heap = {}, set(), []
            for node, distance, hops, via, path, changed in rows[columns[1:]].itertuples(index=False):
                route = (int(distance), int(hops), *([via or ""] if with_via else []), *([tuple(path)] if with_path and hops >= 0 else []))
                best[node] = (route, via) if hops >= 0 else (None, None)
                if changed:
                    better.add(node)
                    heap.append((route, node))
            heapq.heapify(heap)
            while heap:
                route, node = heapq.heappop(heap)
                if route != best[node][0]:
                    continue
                for dst, weight in onward.get(node, ()):
                    ends = ([node] if with_via else []) + ([(*route[-1], dst)] if with_path else [])
                    further = (route[0] + weight, route[1] + 1, *ends)
                    if best[dst][0] is None or further < best[dst][0]:
                        best[dst] = (further, node if with_via or with_path else None)
                        better.add(dst)
                        heapq.heappush(heap, (further, dst))
            for node, (route, via) in best.items():
                if route is None:
                    done.append((source, node, 0, -1, None, None, False))
                else:
                    done.append((source, node, *route[:2], via, list(route[-1]) if with_path else None, node in better))
        return pd.DataFrame(done, columns=columns)

    placed = state.join(homes, "node", "left")
    # Whole numbers without nulls stay exact; hops tell an unreached node.
    placed = placed.withColumns({"distance": F.coalesce("distance", F.lit(0)), "hops": F.coalesce("hops", F.lit(-1))})
    active = placed.where("changed").select("region").distinct()
    source, target = (homes.withColumnsRenamed({"node": end, "region": f"{end}_region"}) for end in ("src", "dst"))
    inner = edges.join(source, "src").join(target, "dst").where("src_region = dst_region")
    inner = inner.select(F.col("src_region").alias("region"), "src", "dst", F.col("weight").cast("bigint").alias("weight"))
    busy = placed.join(active, "region", "left_semi").groupBy("region")
    moved = busy.cogroup(inner.join(active, "region", "left_semi").groupBy("region")).applyInPandas(settle, _STATE)
    idle = placed.join(active, "region", "left_anti").select(*columns)
    reached = F.col("hops") >= 0
    return moved.unionByName(idle).withColumns(
        {"distance": F.when(reached, F.col("distance")), "hops": F.when(reached, F.col("hops"))}
    )


def _last_saved_round(spark: SparkSession, progress_dir: str) -> tuple[int, str] | None:
    """(round, folder) of the last round written completely under
    ``progress_dir``; folders of rounds a stopped run left half-written are
    ignored."""
    done = []
    for name in list_dir(spark, progress_dir):
        parts = name.split("-")
        if len(parts) == 3 and parts[0] == "round" and parts[1].isdigit():
            where = f"{progress_dir.rstrip('/')}/{name}"
            if path_exists(spark, f"{where}/_SUCCESS"):
                done.append((int(parts[1]), where))
    return max(done) if done else None


def require_no_negative_cycle(result: Relaxed) -> Relaxed:
    if result.negative_cycle:
        raise NegativeCycleError(
            "A cycle of negative total weight is reachable from the source; "
            "cheapest routes are undefined."
        )
    return result


def cheapest_routes(edges: DataFrame, source: str, max_fanout: int = MAX_FANOUT) -> DataFrame:
    """Reached nodes other than ``source`` with (distance, hops, via, path)
    of the chosen route. Fails on a reachable negative cycle."""
    result = require_no_negative_cycle(relax(routing_edges(edges), [source], max_fanout=max_fanout))
    return result.state.where(
        F.col("distance").isNotNull() & (F.col("node") != F.lit(source))
    ).select("node", "distance", "hops", "via", "path")


def path_report(routes: DataFrame, nodes: DataFrame, source: str) -> DataFrame:
    """One row per node other than ``source``: distance and '-'-joined route,
    or -1 and '' for a node without a route."""
    all_nodes = nodes.where(F.col("node") != F.lit(source))
    joined = all_nodes.join(routes, "node", "left")
    return joined.select(
        "node",
        F.coalesce(F.col("distance"), F.lit(-1)).cast("bigint").alias("distance"),
        F.coalesce(F.array_join("path", "-"), F.lit("")).alias("path"),
    )


def shortest_path_report(edges: DataFrame, source: str, max_fanout: int = MAX_FANOUT) -> DataFrame:
    """The cheapest route from ``source`` to every other node of the graph,
    with unreachable nodes marked by distance -1 and an empty path.

    Where a negative cycle is reachable, going round it would always be
    cheaper; the cheapest cycle-free route is then found by listing all of
    them, which only small graphs allow."""
    result = relax(routing_edges(edges), [source], max_fanout=max_fanout)
    if result.negative_cycle:
        routes = cheapest_simple_paths(edges, source, None)
    else:
        routes = result.state.where(F.col("distance").isNotNull() & (F.col("node") != F.lit(source)))
    return path_report(routes.select("node", "distance", "path"), graph_nodes(edges), source)
