"""Making a ratings table fit to share: no thin users or items, and numbers in
place of user ids."""

from __future__ import annotations

import secrets
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepath.operators.numbering import number_in_order
from ratepath.session import join_small
from ratepath.sources.store import materialize


def dense_core(ratings: DataFrame, least: int, run_dir: str) -> DataFrame:
    """The largest part of ``ratings`` in which every user and every item has at
    least ``least`` rows.

    Users and items with too few rows are taken out in turn until none is left.
    A turn writes only the ids it takes out, under ``run_dir``; the ratings
    themselves are written once and filtered by those ids."""
    spark = ratings.sparkSession
    rows = materialize(ratings, f"{run_dir}/rows")
    gone: dict[str, list[str]] = {"user_id": [], "item_id": []}

    def left() -> DataFrame:
        kept = rows
        for key, paths in gone.items():
            if paths:
                kept = join_small(kept, spark.read.parquet(*paths), key, "left_anti")
        return kept.select(*rows.columns)

    settled = 0
    for turn in count():
        key = ("user_id", "item_id")[turn % 2]
        thin = left().groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < least).select(key)
        path = f"{run_dir}/thin-{turn}"
        if materialize(thin, path).isEmpty():
            settled += 1
            if settled == 2:
                return left()
        else:
            settled = 0
            gone[key].append(path)


def numbered_users(ratings: DataFrame) -> DataFrame:
    """(user_id, user_no): a number for every user. Numbers follow a hash with
    a secret that is made for this call and kept nowhere, so neither a number
    nor the order of numbers tells anything about an id."""
    hashed = F.sha2(F.concat(F.lit(secrets.token_hex(32)), F.col("user_id")), 256)
    users = ratings.select("user_id").distinct().withColumn("_hash", hashed)
    return number_in_order(users, ["_hash"]).select("user_id", F.col("position").alias("user_no"))
