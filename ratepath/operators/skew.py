"""Splitting of hot keys.

A key that holds a large share of the rows (one user who rated a third of
everything, one hub node that starts a third of all edges) would otherwise
put all of its work in one task. The helpers here find such keys with a
partial (map-side combined) count, so finding them is never skewed itself,
and give each one a number of splits proportional to its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepath.session import bucketed_table, checkpointed, join_small


def hot_key_splits(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """Keys of ``df`` with more than ``max_rows`` rows, each with
    ``_splits = ceil(rows / max_rows)``.

    The result holds at most ``count(df) / max_rows`` rows and is
    materialized, so callers can count it cheaply before deciding how to join
    it.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > F.lit(max_rows)).select(
        *keys, F.ceil(F.col("_rows") / F.lit(max_rows)).cast("int").alias("_splits")
    )
    return checkpointed(hot)


def split_hot_sources(
    edges: DataFrame, max_fanout: int, path: str
) -> tuple[DataFrame, DataFrame | None]:
    """Edges with a ``part`` column: 0 for most sources, and for a source
    with more than ``max_fanout`` edges a hash of the target spread over
    ``ceil(edges / max_fanout)`` parts. Returns the edges written at
    ``path`` bucketed by their join keys (src, plus part when a source was
    split), so repeated joins against them shuffle only the other side, and
    the table of split sources (None when no source needs splitting)."""
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_key_splits(edges, ["src"], max_fanout)
    if hot.isEmpty():
        return bucketed_table(edges.withColumn("part", F.lit(0)), path, ["src"], buckets), None
    splits = F.coalesce(F.col("_splits"), F.lit(1))
    parted = (
        join_small(edges, hot, "src", "left")
        .withColumn("part", F.pmod(F.xxhash64("dst"), splits).cast("int"))
        .drop("_splits")
    )
    return bucketed_table(parted, path, ["src", "part"], buckets), hot


def fan_out(rows: DataFrame, hot: DataFrame | None, node: str = "node") -> DataFrame:
    """Give each row a ``part`` to meet split edges: one copy per part for a
    row at a split source, a single copy with part 0 otherwise."""
    if hot is None:
        return rows.withColumn("part", F.lit(0))
    return (
        join_small(rows, hot.withColumnRenamed("src", node), node, "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)))
        .drop("_splits")
    )
