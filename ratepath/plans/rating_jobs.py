"""Named rating jobs over a folder of tables (``<folder>/ratings.parquet``).

Each function takes a SparkSession and the folder and returns one result
DataFrame; the fixed parameters of each job are stated in its signature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratepath.operators import approx as ax
from ratepath.operators import co_ratings as co
from ratepath.operators import item_sets, prior
from ratepath.operators import ratings as rt
from ratepath.operators import similarity as sim
from ratepath.session import read_table


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def user_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's (item, rating) entries in one sorted list, repeats kept."""
    return rt.user_histories(_ratings(spark, tables_dir))


def multi_rating_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histories of users with more than one entry: the users that form pairs."""
    return rt.multi_rating_users(rt.user_histories(_ratings(spark, tables_dir)))


def rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat pair rows of the co-rating self-join, before grouping."""
    return co.rating_pairs(_ratings(spark, tables_dir))


def co_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per co-rated item pair, every common user with both ratings."""
    return co.co_ratings(_ratings(spark, tables_dir))


def co_rater_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per co-rated item pair, common users and co-rating entries."""
    return co.co_rater_counts(_ratings(spark, tables_dir))


def frequent_item_pairs(spark: SparkSession, tables_dir: str, min_users: int = 20) -> DataFrame:
    """Co-ratings of item pairs with at least ``min_users`` common users."""
    return co.frequent_item_pairs(_ratings(spark, tables_dir), min_users)


def co_ratings_for_item(spark: SparkSession, tables_dir: str, item: str = "0000001") -> DataFrame:
    """Everything co-rated with one item."""
    return co.co_ratings_for_item(_ratings(spark, tables_dir), item)


def user_pair_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair rows each user adds to the self-join, and their share."""
    return co.user_pair_volume(_ratings(spark, tables_dir))


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: rows, distinct users, mean, least and greatest rating."""
    return rt.item_rating_stats(_ratings(spark, tables_dir))


def heavy_raters(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the most ratings."""
    return rt.heavy_raters(_ratings(spark, tables_dir), k)


def latest_co_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-ratings over each user's current rating of each item."""
    return co.latest_co_ratings(_ratings(spark, tables_dir))


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, distinct items, mean rating and time span."""
    return rt.user_rating_stats(_ratings(spark, tables_dir))


def item_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, counts of each rating value 1 to 10 and of other values."""
    return rt.item_rating_histogram(_ratings(spark, tables_dir))


def ratings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of dirt in the ratings table."""
    return rt.ratings_quality_report(_ratings(spark, tables_dir))


def sampled_co_ratings(
    spark: SparkSession, tables_dir: str, rate: float = 0.01, seed: int = 42
) -> DataFrame:
    """Co-ratings of a reproducible sample of whole users."""
    return co.sampled_co_ratings(_ratings(spark, tables_dir), rate, seed)


def co_rating_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely common users' current ratings of two items agree."""
    return sim.co_rating_agreement(_ratings(spark, tables_dir))


def user_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common items of every two users and how their ratings agree."""
    return sim.user_overlap(_ratings(spark, tables_dir))


def top_rated_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated items of every catalogue category."""
    return sim.top_rated_by_category(_ratings(spark, tables_dir), read_table(spark, tables_dir, "item_catalogue"))


def item_cosine_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of every co-rated item pair."""
    return sim.item_cosine_similarity(_ratings(spark, tables_dir))


def item_pearson_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of item pairs with at least two common users."""
    return sim.item_pearson_similarity(_ratings(spark, tables_dir), min_users=2)


def top_similar_items(spark: SparkSession, tables_dir: str, k: int = 10, min_users: int = 5) -> DataFrame:
    """Each item's ``k`` most similar items by cosine."""
    return sim.top_similar_items(_ratings(spark, tables_dir), k, min_users)


def also_rated_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each item's ``k`` items most often rated by the same users."""
    return sim.also_rated_items(_ratings(spark, tables_dir), k)


def item_neighbors_recommendation(
    spark: SparkSession, tables_dir: str, k: int = 10, liked_at: int = 8
) -> DataFrame:
    """``k`` unrated items per user, scored by similarity to liked items."""
    return sim.item_neighbors_recommendation(_ratings(spark, tables_dir), k, liked_at)


def item_based_rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active user's newest rating predicted from their other ratings."""
    predictions, _ = sim.item_based_predictions(_ratings(spark, tables_dir))
    return predictions


def rating_prediction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the item-based predictions against a per-item mean baseline."""
    predictions, training = sim.item_based_predictions(_ratings(spark, tables_dir))
    return sim.prediction_error(predictions, training)


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, rows and an estimate of distinct raters within 5%."""
    return ax.approx_distinct_raters(_ratings(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, approximate median and 90th percentile rating."""
    return ax.approx_rating_quantiles(_ratings(spark, tables_dir))


def approx_top_item_pairs(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` item pairs with the most common users."""
    return ax.top_item_pairs(_ratings(spark, tables_dir), k)


def jaccard_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs whose rater sets overlap strongly (Jaccard >= 0.5), among
    items with at least 20 raters."""
    return ax.jaccard_similar_items(_ratings(spark, tables_dir), min_raters=20, threshold=0.5)


def rating_factorization_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latent-factor (ALS) predictions of each active user's held-out rating."""
    return ax.rating_factorization(_ratings(spark, tables_dir))


def item_pair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often two items share raters than their popularity
    alone predicts."""
    return co.item_pair_lift(_ratings(spark, tables_dir))


def ratings_with_prior_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with what was known of its item and user when it was made."""
    return prior.ratings_with_prior_means(_ratings(spark, tables_dir))


def similar_items_category_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how often an item's ten most similar items share it, next
    to what chance would give."""
    return sim.neighbor_categories(_ratings(spark, tables_dir), read_table(spark, tables_dir, "item_catalogue"))


def recommendation_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often ten recommended items hold the newest one a user liked, by item
    similarity and by popularity alone."""
    return sim.recommendation_hits(_ratings(spark, tables_dir))


def frequent_item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more items that many users rated together."""
    return item_sets.frequent_item_sets(_ratings(spark, tables_dir))
