"""Regions: parts of a graph that hang together and fit into one task.

Nodes start as regions of their own. In every turn a coin sorts the regions into
hosts and guests, and each guest joins a neighbouring host as long as that has
room. The number of regions falls by about a quarter a turn, whatever the shape
of the graph, so even a long chain ends up in few regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepath.session import scratch_path
from ratepath.sources.store import materialize

REGION_NODES = 4096
TURNS = 14


def regions(edges: DataFrame, most_nodes: int = REGION_NODES, turns: int = TURNS) -> DataFrame:
    """(node, region) for every node of ``edges`` (src, dst): connected regions of
    at most ``most_nodes`` nodes each."""
    run = scratch_path(edges.sparkSession, "regions")
    links = edges.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("x"))
    links = materialize(links.select(F.col("x.src").alias("a"), F.col("x.dst").alias("b")).distinct(), f"{run}/links")
    home = materialize(links.select(F.col("a").alias("node"), F.col("a").alias("region")).distinct(), f"{run}/home")
    for turn in range(turns):

        def hosts(region: str, turn: int = turn):
            return F.pmod(F.xxhash64(region, F.lit(turn)), F.lit(2)) == 0

        offers = links.where("a != b").where(~hosts("a") & hosts("b")).groupBy("a")
        offers = offers.agg(F.min_by("b", F.xxhash64("b", F.lit(turn))).alias("b"))
        sizes = home.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
        order = Window.partitionBy("b").orderBy(F.xxhash64("a"), "a")
        moves = (
            # No more guests than would fill a host, before their sizes are added up.
            offers.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") < most_nodes)
            .join(sizes.select(F.col("region").alias("a"), "n"), "a")
            .join(sizes.select(F.col("region").alias("b"), F.col("n").alias("own")), "b")
            .withColumn("filled", F.col("own") + F.sum("n").over(order))
            .where(F.col("filled") <= most_nodes)
            .select(F.col("a").alias("region"), F.col("b").alias("host"))
        )
        moves = materialize(moves, f"{run}/moves-{turn}")
        if turn and moves.isEmpty():
            break
        home = home.join(moves, "region", "left").select("node", F.coalesce("host", "region").alias("region"))
        home = materialize(home, f"{run}/home-{turn}")
        for end in ("a", "b"):
            moved = moves.select(F.col("region").alias(end), "host")
            other = "b" if end == "a" else "a"
            links = links.join(moved, end, "left").select(F.coalesce("host", end).alias(end), other)
        links = materialize(links.where("a != b").distinct(), f"{run}/links-{turn}")
    return home
