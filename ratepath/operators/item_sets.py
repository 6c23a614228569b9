"""Groups of items that many users rated together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepath.operators.ratings import usable_ratings
from ratepath.session import checkpointed


def frequent_item_sets(ratings: DataFrame, min_users: int = 20, one_in: int = 1000, min_items: int = 3) -> DataFrame:
    """(items, n_users): every set of ``min_items`` items or more that at least
    ``min_users`` users, and at least one user in ``one_in``, have all rated.

    Frequent-pattern growth needs no list of candidates. Since an item must
    reach a fixed share of the users, the number of items that take part depends
    on how many items a user rates, not on how many users there are."""
    spark = ratings.sparkSession
    baskets = checkpointed(usable_ratings(ratings).groupBy("user_id").agg(F.collect_set("item_id").alias("items")).select("items"))
    users = baskets.count()
    least = max(min_users, -(-users // one_in))
    if users < least:
        return spark.createDataFrame([], "items array<string>, n_users bigint")
    # Half a user less, so that rounding the share back cannot raise the limit.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / users, numPartitions=parts).fit(baskets)
    sets = model.freqItemsets.where(F.size("items") >= min_items)
    return sets.select(F.sort_array("items").alias("items"), F.col("freq").alias("n_users"))
