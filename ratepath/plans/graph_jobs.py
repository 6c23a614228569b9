"""Named path jobs over a folder of tables (``<folder>/edges.parquet``).

Each function takes a SparkSession and the folder and returns one result
DataFrame; sources, targets and bounds are parameters with the defaults the
jobs are run with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratepath.operators import alternatives
from ratepath.operators import graph as g
from ratepath.operators import routes as rs
from ratepath.operators import shortest as sp
from ratepath.session import read_table

HUBS = [f"N{i}" for i in range(16)]


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edges")


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node that starts or ends an edge."""
    return g.graph_nodes(_edges(spark, tables_dir))


def origin_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes with outgoing edges, with out-degree and distinct targets."""
    return g.origin_nodes(_edges(spark, tables_dir))


def sink_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes without outgoing edges, with their in-degree."""
    return g.sink_nodes(_edges(spark, tables_dir))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node: out-degree, in-degree and self-loops."""
    return g.node_degrees(_edges(spark, tables_dir))


def cheapest_parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The multigraph collapsed to its cheapest edge per ordered node pair."""
    return g.cheapest_parallel_edges(_edges(spark, tables_dir))


def edge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of dirt in the edge table."""
    return g.edge_quality_report(_edges(spark, tables_dir))


def seed_paths(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """One-hop paths out of the source."""
    return g.seed_paths(_edges(spark, tables_dir), source)


def extend_paths_once(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """Two-hop cycle-free paths out of the source."""
    e = _edges(spark, tables_dir)
    return g.extend_paths(g.seed_paths(e, source), e)


def simple_paths(
    spark: SparkSession, tables_dir: str, source: str = "N0", max_hops: int = 3
) -> DataFrame:
    """Every cycle-free path of 1 to ``max_hops`` edges from the source."""
    return g.simple_paths(_edges(spark, tables_dir), source, max_hops)


def all_simple_paths(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """Every cycle-free path from the source in each of the small networks."""
    return g.simple_paths_within(read_table(spark, tables_dir, "networks"), source, "network_id")


def cheapest_simple_paths(
    spark: SparkSession, tables_dir: str, source: str = "N0", max_hops: int = 3
) -> DataFrame:
    """Per node, the cheapest cycle-free path of at most ``max_hops`` edges."""
    return g.cheapest_simple_paths(_edges(spark, tables_dir), source, max_hops)


def simple_path_counts(
    spark: SparkSession, tables_dir: str, source: str = "N0", max_hops: int = 3
) -> DataFrame:
    """Per node, how many cycle-free paths of at most ``max_hops`` reach it."""
    return g.simple_path_counts(_edges(spark, tables_dir), source, max_hops)


def shortest_path_report(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """Cheapest route from the source to every other node, or -1 and ''."""
    return sp.shortest_path_report(_edges(spark, tables_dir), source)


def unreachable_nodes(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """Nodes no directed route from the source reaches."""
    return rs.unreachable_nodes(_edges(spark, tables_dir), source)


def hop_distances(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """Least number of edges from the source to each reachable node."""
    return rs.hop_distances(_edges(spark, tables_dir), source)


def shortest_path_tree(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """Parent, edge cost and totals of every chosen cheapest route."""
    return rs.shortest_path_tree(_edges(spark, tables_dir), source)


def route_to_target(
    spark: SparkSession, tables_dir: str, source: str = "N0", target: str = "N15"
) -> DataFrame:
    """The chosen cheapest route from the source to one node, edge by edge."""
    return rs.route_to_target(_edges(spark, tables_dir), source, target)


def multi_source_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least route costs from each of the 16 hubs, in one batch."""
    return rs.multi_source_shortest_paths(_edges(spark, tables_dir), HUBS)


def reverse_shortest_paths(spark: SparkSession, tables_dir: str, target: str = "N0") -> DataFrame:
    """Least route cost from every node to the target, with the next node."""
    return rs.reverse_shortest_paths(_edges(spark, tables_dir), target)


def negative_cycle_check(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """Whether a negative cycle is reachable from the source."""
    return rs.negative_cycle_check(_edges(spark, tables_dir), source)


def route_load(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """How many other chosen routes pass through each reached node."""
    return rs.route_load(_edges(spark, tables_dir), source)


def path_report_summary(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """One-row summary of the shortest-path report."""
    return rs.path_report_summary(_edges(spark, tables_dir), source)


def cost_budget_reach(
    spark: SparkSession, tables_dir: str, source: str = "N0", budget: int = 100
) -> DataFrame:
    """Nodes within a total route cost budget of the source."""
    return rs.cost_budget_reach(_edges(spark, tables_dir), source, budget)


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components: each node with its component (smallest
    node id in it) and the component's size."""
    from ratepath.operators.components import component_sizes, weak_components

    return component_sizes(weak_components(_edges(spark, tables_dir)))


def k_shortest_routes(
    spark: SparkSession, tables_dir: str, source: str = "N0", target: str = "N15", count: int = 10
) -> DataFrame:
    """The cheapest cycle-free routes from the source to one node."""
    return alternatives.cheapest_alternatives(_edges(spark, tables_dir), source, target, count)


def k_nearest_hubs(spark: SparkSession, tables_dir: str, count: int = 3) -> DataFrame:
    """The hubs with the cheapest routes to each node."""
    return alternatives.nearest_sources(_edges(spark, tables_dir), HUBS, count).withColumnRenamed("source", "hub")
