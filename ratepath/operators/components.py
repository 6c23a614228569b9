"""Connected components of links between ids of any type that orders, for link
tables of any size and shape, and of the edge table.

A node with very many neighbours is no bottleneck: its neighbours are combined
inside every task where only their smallest counts, and the joins let Spark
split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratepath.operators.graph import graph_nodes, usable_edges
from ratepath.session import remove_own, scratch_path


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of an id to the id's smallest neighbour.

    With ``both_ways`` only larger neighbours move (their links shorten at
    once); otherwise only smaller neighbours count (chains fold up)."""
    near = links.select(F.col("hi").alias("at"), F.col("lo").alias("to"))
    if both_ways:
        near = near.union(links.select("lo", "hi"))
    least = near.groupBy("at").agg(F.least(F.min("to"), F.first("at")).alias("least"))
    met = near.join(least, "at")
    if both_ways:
        moved = met.where(F.col("to") > F.col("at")).select(F.col("to").alias("hi"), F.col("least").alias("lo"))
    else:
        moved = met.select(F.col("to").alias("hi"), F.col("least").alias("lo")).union(
            least.select(F.col("at").alias("hi"), F.col("least").alias("lo"))
        )
    return moved.where(F.col("hi") != F.col("lo")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component): for every id in ``links`` (columns a, b) the smallest
    id it can reach.

    Alternates two local rewrites of the link table until it is a star around
    each component's smallest id, which takes a number of rounds that grows
    with the logarithm of the longest chain. Each round is a table in the
    checkpoint folder, so the lineage stays short and lost executors cost at
    most one round. Null ends are ignored."""
    spark = links.sparkSession
    run = scratch_path(spark, "components")
    current = links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    before, turn = None, 0
    while True:
        seen = Observation(f"links-{turn}")
        current.observe(
            seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("sum")
        ).write.parquet(f"{run}/{turn}")
        state = (seen.get["n"], seen.get["sum"])
        current = spark.read.parquet(f"{run}/{turn}")
        if turn > 1:
            remove_own(spark, f"{run}/{turn - 2}")
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
        current = _to_smallest(_to_smallest(current, True), False)
    return current.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
        current.select("lo", "lo").distinct()
    )


def weak_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id of each node's weakly
    connected component, for every node of the usable edges."""
    found = components(usable_edges(edges).select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return graph_nodes(edges).join(found.withColumnRenamed("id", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def component_sizes(components: DataFrame) -> DataFrame:
    """Each node with its component and the component's node count."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select("node", "component", "component_size")
