"""Per-user and per-item operators over typed ratings
(``user_id``, ``item_id``, ``rating`` and optional time columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepath.functions.ordering import latest_rating_key


def usable_ratings(ratings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a user, an item and a rating; every other row is kept as it
    is, copies, re-ratings and out-of-range values included."""
    return ratings.select("user_id", "item_id", "rating", *extra).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    )


def user_histories(ratings: DataFrame) -> DataFrame:
    """One row per user with every (item_id, rating) entry of theirs, sorted
    by item id bytes, then rating, and the entry count ``n_items``."""
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("item_id"), F.col("rating")))
    )
    return (
        usable_ratings(ratings)
        .groupBy("user_id")
        .agg(entries.alias("items"))
        .select("user_id", "items", F.size("items").alias("n_items"))
    )


def multi_rating_users(histories: DataFrame) -> DataFrame:
    """Histories with more than one entry: the only users that form pairs."""
    return histories.where(F.col("n_items") > 1)


def unnest_histories(histories: DataFrame) -> DataFrame:
    """Typed histories back to one (user_id, item_id, rating) row per entry."""
    return histories.select("user_id", F.inline("items")).select("user_id", "item_id", "rating")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the current rating, chosen by the
    greatest rated_at (missing is oldest), then loaded_at, then rating.

    Keeps ``rating``, ``rated_at``, ``loaded_at`` of the winner and
    ``n_versions``, the number of rows of the pair."""
    best = F.max(latest_rating_key()).alias("_best")
    return (
        usable_ratings(ratings, ("rated_at", "loaded_at"))
        .groupBy("user_id", "item_id")
        .agg(best, F.count(F.lit(1)).alias("n_versions"))
        .select(
            "user_id",
            "item_id",
            F.col("_best.rating").alias("rating"),
            F.col("_best.rated_at").alias("rated_at"),
            F.col("_best.loaded_at").alias("loaded_at"),
            "n_versions",
        )
    )


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    return (
        usable_ratings(ratings)
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.countDistinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    return (
        usable_ratings(ratings, ("rated_at",))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("item_id").alias("n_items"),
            F.avg("rating").alias("mean_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def heavy_raters(ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most rows, ties by user id bytes."""
    per_user = (
        usable_ratings(ratings)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("item_id").alias("n_items"))
    )
    # A global top-k: each task keeps its own best k before the final merge.
    top = per_user.orderBy(F.col("n_rows").desc(), F.col("user_id")).limit(k)
    order = Window.orderBy(F.col("n_rows").desc(), F.col("user_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank_no"), "user_id", "n_rows", "n_items"
    )


def item_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per item, the count of each rating value 1 to 10 and of all others."""
    r = F.col("rating")
    buckets = [F.sum(F.when(r == v, 1).otherwise(0)).cast("bigint") for v in range(1, 11)]
    outside = F.sum(F.when((r < 1) | (r > 10), 1).otherwise(0)).cast("bigint")
    return (
        usable_ratings(ratings)
        .groupBy("item_id")
        .agg(F.array(*buckets).alias("counts"), outside.alias("n_out_of_range"))
    )


RATING_ISSUES = [
    "null_user_id",
    "null_item_id",
    "null_rating",
    "null_rated_at",
    "rating_out_of_range",
    "exact_repeat",
    "late",
    "future",
    "padded_id",
    "short_item_id",
    "rerated_pair",
]


def ratings_quality_report(ratings: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How many rows carry each kind of dirt downstream jobs must tolerate."""
    cols = ["user_id", "item_id", "rating", "rated_at", "loaded_at"]
    r = ratings.select(*cols)
    late = F.timestamp_diff("MICROSECOND", "rated_at", "loaded_at") > F.lit(
        late_after_days * 86400 * 1_000_000
    )

    def padded(c):
        return F.col(c).startswith(" ") | F.col(c).endswith(" ")

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    row_counts = r.agg(
        count_if(F.col("user_id").isNull()).alias("null_user_id"),
        count_if(F.col("item_id").isNull()).alias("null_item_id"),
        count_if(F.col("rating").isNull()).alias("null_rating"),
        count_if(F.col("rated_at").isNull()).alias("null_rated_at"),
        count_if(F.col("rating").isNotNull() & ~F.col("rating").between(1, 10)).alias(
            "rating_out_of_range"
        ),
        count_if(late).alias("late"),
        count_if(F.col("rated_at") > F.col("loaded_at")).alias("future"),
        count_if(padded("user_id") | padded("item_id")).alias("padded_id"),
        count_if(F.col("item_id").rlike("^[0-9]{1,6}$")).alias(
            "short_item_id"
        ),
    )
    repeats = (
        r.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("bigint").alias("exact_repeat"))
    )
    rerated = (
        r.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.countDistinct("rating").alias("v"))
        .agg(count_if(F.col("v") > 1).alias("rerated_pair"))
    )
    parts = [row_counts, repeats, rerated]
    stacked = None
    for part in parts:
        rows = part.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("issue"), F.col(c).alias("n")) for c in part.columns])
            ).alias("x")
        ).select("x.issue", "x.n")
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked
