"""Item pairs formed within each user's ratings: the self-join at the heart of
every co-rating job.

For each user, every two of their rows on different items form one pair row,
oriented so that ``item_1 < item_2`` in byte order with each row's values
next to its item. The work is quadratic in a user's row count, so two things
keep it distributed:

* Identical rows are collapsed first (a partial aggregate, combined map-side)
  into one row with a multiplicity ``n``; a pair row carries the product of
  the two multiplicities instead of being repeated. Copies never multiply the
  join's work, and callers that only count never expand them.
* A user with more than ``block_rows`` distinct rows is split into
  ``B = ceil(rows / block_rows)`` hash blocks of their rows. The join key
  becomes (user, lower block, upper block), so the user's pairs are spread
  over ``B(B+1)/2`` independent join tasks, each producing at most about
  ``block_rows ** 2`` pair rows. Each row is copied ``B`` times, which is
  small next to the ``rows ** 2 / 2`` pairs the user yields.

Results per item pair come from :func:`per_pair`, which sends no pair row
through a shuffle, only short lists of them.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratepath.operators.skew import hot_key_splits
from ratepath.session import checkpointed, join_small, scratch_path
from ratepath.sources.store import materialize

# Distinct rows of one user handled by one block; one pair of blocks yields
# at most about 4 million pair rows.
PAIR_BLOCK_ROWS = 2048
# Pair rows that one task brings together by item pair.
TASK_PAIRS = 1_000_000
# Rows of the heaviest users that every task holds while pairs are formed.
SHARED_ROWS = 2_000_000


def collapse_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct value of ``keys`` with its multiplicity ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def item_pairs(
    rows: DataFrame,
    values: list[str],
    user: str = "user_id",
    item: str = "item_id",
    block_rows: int = PAIR_BLOCK_ROWS,
) -> DataFrame:
    """Pair rows of ``rows`` within each user.

    ``rows`` holds ``user``, ``item``, the ``values`` columns and a
    multiplicity ``n`` (see :func:`collapse_copies`); rows are expected to be
    distinct. The result has ``item_1, item_2, user, <v>_1, <v>_2`` for every
    value column and ``n``, the number of original row combinations the pair
    row stands for. Rows of one user on the same item never pair.
    """
    # Written once: the search for heavy users and both sides of the join read it.
    base = materialize(rows.select(user, item, *values, "n"), scratch_path(rows.sparkSession, "pair-rows"))
    hot = hot_key_splits(base, [user], block_rows)
    if hot.isEmpty():
        return _plain_pairs(base, values, user, item)
    return _blocked_pairs(base, hot, values, user, item)


def _side(df: DataFrame, values: list[str], item: str, tag: str, extra: list[Column]):
    return df.select(
        *extra,
        F.col(item).alias(f"_item_{tag}"),
        *[F.col(v).alias(f"_{v}_{tag}") for v in values],
        F.col("n").alias(f"_n_{tag}"),
    )


def _oriented(joined: DataFrame, values: list[str], user: str) -> DataFrame:
    swap = F.col("_item_l") > F.col("_item_r")

    def pick(first: str, second: str) -> Column:
        return F.when(swap, F.col(second)).otherwise(F.col(first))

    return joined.select(
        pick("_item_l", "_item_r").alias("item_1"),
        pick("_item_r", "_item_l").alias("item_2"),
        F.col(user),
        *[pick(f"_{v}_l", f"_{v}_r").alias(f"{v}_1") for v in values],
        *[pick(f"_{v}_r", f"_{v}_l").alias(f"{v}_2") for v in values],
        (F.col("_n_l") * F.col("_n_r")).alias("n"),
    )


def _plain_pairs(base: DataFrame, values: list[str], user: str, item: str) -> DataFrame:
    left = _side(base, values, item, "l", [F.col(user)])
    right = _side(base, values, item, "r", [F.col(user)])
    joined = left.join(right, user).where(F.col("_item_l") < F.col("_item_r"))
    return _oriented(joined, values, user)


def _blocked_pairs(
    base: DataFrame, hot: DataFrame, values: list[str], user: str, item: str
) -> DataFrame:
    blocks = F.coalesce(F.col("_splits"), F.lit(1))
    tagged = (
        join_small(base, hot, user, "left")
        .withColumn("_blocks", blocks)
        .withColumn(
            "_block",
            F.pmod(F.xxhash64(F.col(item), *[F.col(v) for v in values]), F.col("_blocks")).cast(
                "int"
            ),
        )
    )
    # A row of block b meets block j in the block pair (min(b, j), max(b, j)).
    left = _side(
        tagged,
        values,
        item,
        "l",
        [
            F.col(user),
            F.col("_block").alias("_lo"),
            F.explode(F.sequence(F.col("_block"), F.col("_blocks") - 1)).alias("_hi"),
        ],
    )
    right = _side(
        tagged,
        values,
        item,
        "r",
        [
            F.col(user),
            F.explode(F.sequence(F.lit(0), F.col("_block"))).alias("_lo"),
            F.col("_block").alias("_hi"),
        ],
    )
    joined = left.join(right, [user, "_lo", "_hi"]).where(
        (F.col("_item_l") < F.col("_item_r"))
        | ((F.col("_lo") < F.col("_hi")) & (F.col("_item_l") > F.col("_item_r")))
    )
    return _oriented(joined, values, user)


def per_pair(
    rows: DataFrame,
    values: list[str],
    aggregates: list[Column],
    user: str = "user_id",
    item: str = "item_id",
    block_rows: int = PAIR_BLOCK_ROWS,
    shared_rows: int = SHARED_ROWS,
) -> DataFrame:
    """``item_1, item_2`` and the ``aggregates`` over the pair rows that
    :func:`item_pairs` gives for them; ``rows`` and the columns to aggregate
    are the same as there.

    A user's rows are put in order, and each meets those after it in the task of
    its item, where the pairs are formed and aggregated at once. Items that many
    users rated come last in the order, the most rated one at the very end: the
    pairs of a popular item lie with the other items, not in one task.

    The lists of the users with the most rows, up to ``shared_rows`` rows in all,
    are held by every task, so what is sent for such a user grows with their rows
    and not with their pairs. Rows of other users are sent with the list of those
    after them; if such a user has more than ``block_rows`` rows, several tasks
    send them."""
    spark = rows.sparkSession
    known = rows.where(F.col(user).isNotNull() & F.col(item).isNotNull())
    base = materialize(known.select(user, item, *values, "n"), scratch_path(spark, "pair-rows"))
    sizes = base.groupBy(user).agg(F.count(F.lit(1)).alias("_size"))
    size = F.col("_size").cast("double")
    # Users by the binary digits of their row counts, those with most rows first.
    classes = (
        sizes.groupBy(F.length(F.bin("_size")).alias("digits"))
        .agg(F.max("_size").alias("most"), F.sum("_size").alias("rows"), F.sum(size * (size - 1) / 2).alias("pairs"))
        .orderBy(F.desc("digits"))
        .collect()
    )
    parts = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(sum(c["pairs"] for c in classes) / TASK_PAIRS)
    )
    held = itertools.accumulate(c["rows"] for c in classes)
    shared = sum(1 for total in held if total <= shared_rows)
    most = classes[shared]["most"] if shared < len(classes) else 0
    heavy = checkpointed(sizes.where(F.col("_size") > most).select(user))
    popular = base.groupBy(item).agg(F.count(F.lit(1)).alias("_raters")).where(F.col("_raters") > block_rows)
    popular = checkpointed(popular)

    fields = [item, *values, "n"]
    entry = F.struct(F.coalesce("_raters", F.lit(0)).alias("_raters"), *fields)

    def lists(rows: DataFrame) -> DataFrame:
        return (
            join_small(rows, popular, item, "left")
            .repartition(parts, user)
            .groupBy(user)
            .agg(F.sort_array(F.collect_list(entry)).alias("_row"))
            .select(user, F.size("_row").alias("_size"), *(F.col("_row")[f].alias(f"_all_{f}") for f in fields))
            .where("_size > 1")
        )

    def each(lists: DataFrame, at: Column, *rest: Column) -> DataFrame:
        placed = lists.withColumn("_at", F.explode(at)).where("_at + 1 < _size")
        return placed.select(user, *(F.get(f"_all_{f}", "_at").alias(f"_{f}_l") for f in fields), *rest)

    light = lists(join_small(base, heavy, user, "left_anti"))
    first, last = F.lit(0), F.col("_size") - 1
    if most > block_rows:
        blocks = F.sequence(F.lit(0), F.floor(last / block_rows).cast("int"))
        light = light.withColumn("_block", F.explode(blocks)).repartition(parts, user, "_block")
        first = F.col("_block") * block_rows
        last = F.least(last, first + (block_rows - 1))
    after = (F.slice(f"_all_{f}", F.col("_at") + 2, F.col("_size")).alias(f"_rest_{f}") for f in fields)
    sent = each(light, F.sequence(first, last), F.lit(0).alias("_next"), *after)
    if shared:
        whole = materialize(lists(join_small(base, heavy, user, "left_semi")), scratch_path(spark, "shared-lists"))
        none = (F.lit(None).cast(sent.schema[f"_rest_{f}"].dataType).alias(f"_rest_{f}") for f in fields)
        own = each(whole, F.sequence(F.lit(0), F.col("_size") - 1), (F.col("_at") + 1).alias("_next"), *none)
        sent = (own if most < 2 else sent.unionByName(own)).repartition(parts, f"_{item}_l")
        sent = sent.join(F.broadcast(whole.drop("_size")), user, "left").withColumns(
            {f"_rest_{f}": F.coalesce(f"_rest_{f}", f"_all_{f}") for f in fields}
        )
    else:
        sent = sent.repartition(parts, f"_{item}_l")
    own = [user, *(f"_{f}_l" for f in fields)]
    others = F.sequence("_next", F.size(f"_rest_{item}") - 1)
    met = sent.select(*own, *(f"_rest_{f}" for f in fields), F.explode(others).alias("_at"))
    met = met.select(*own, *(F.get(f"_rest_{f}", "_at").alias(f"_{f}_r") for f in fields))

    left, right = F.col(f"_{item}_l"), F.col(f"_{item}_r")
    oriented = met.where(left != right).select(
        left.alias("_item_l"),
        right.alias("_item_r"),
        user,
        *(F.when(left < right, F.col(f"_{v}_l")).otherwise(F.col(f"_{v}_r")).alias(f"{v}_1") for v in values),
        *(F.when(left < right, F.col(f"_{v}_r")).otherwise(F.col(f"_{v}_l")).alias(f"{v}_2") for v in values),
        (F.col("_n_l") * F.col("_n_r")).alias("n"),
    )
    found = oriented.groupBy("_item_l", "_item_r").agg(*aggregates)
    return found.select(
        F.least("_item_l", "_item_r").alias("item_1"), F.greatest("_item_l", "_item_r").alias("item_2"), *found.columns[2:]
    )


def pairs_between(
    rows: DataFrame,
    others: DataFrame,
    values: list[str],
    user: str = "user_id",
    item: str = "item_id",
    block_rows: int = PAIR_BLOCK_ROWS,
) -> DataFrame:
    """Pair each user's ``rows`` with their ``others`` on different items, and
    never two rows of one table; columns as in :func:`item_pairs`.

    A user with many rows in either table is split into blocks of both, and
    every block of the one meets every block of the other in a task of its
    own."""
    run = scratch_path(rows.sparkSession, "pairs-between")
    sides = [materialize(df.select(user, item, *values, "n"), f"{run}/{k}") for k, df in enumerate((rows, others))]
    hot = [hot_key_splits(df, [user], block_rows).withColumnRenamed("_splits", f"_s{k}") for k, df in enumerate(sides)]
    splits = checkpointed(hot[0].join(hot[1], user, "full"))

    def dealt(k: int, block: str, other: str, tag: str) -> DataFrame:
        own = F.pmod(F.xxhash64(item, *values), F.coalesce(F.col(f"_s{k}"), F.lit(1))).cast("int")
        every = F.sequence(F.lit(0), F.coalesce(F.col(f"_s{1 - k}"), F.lit(1)) - 1)
        keys = [F.col(user), own.alias(block), F.explode(every).alias(other)]
        return _side(join_small(sides[k], splits, user, "left"), values, item, tag, keys)

    joined = dealt(0, "_lo", "_hi", "l").join(dealt(1, "_hi", "_lo", "r"), [user, "_lo", "_hi"])
    return _oriented(joined.where("_item_l != _item_r"), values, user)


def canonical_pairs(pairs: DataFrame) -> DataFrame:
    """Orient pair rows (item_1, item_2, user_id, rating_1, rating_2) so that
    item_1 < item_2 in byte order, each rating moving with its item, and
    drop pairs of an item with itself."""
    swap = F.col("item_1") > F.col("item_2")

    def pick(a: str, b: str) -> Column:
        return F.when(swap, F.col(b)).otherwise(F.col(a))

    return pairs.where(F.col("item_1") != F.col("item_2")).select(
        pick("item_1", "item_2").alias("item_1"),
        pick("item_2", "item_1").alias("item_2"),
        "user_id",
        pick("rating_1", "rating_2").alias("rating_1"),
        pick("rating_2", "rating_1").alias("rating_2"),
    )


# Largest array built while repeating one row.
EXPAND_CHUNK = 1 << 20


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``n`` times and drop ``n``.

    The copies are made in two steps, chunks and then rows within a chunk,
    so no array held in memory grows past about ``EXPAND_CHUNK`` elements
    however large ``n`` is."""
    cols = [c for c in df.columns if c != "n"]
    n = F.col("n").cast("bigint")
    chunked = df.select(
        *cols,
        "n",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(EXPAND_CHUNK)))).alias("_chunk"),
    )
    size = F.least(F.lit(EXPAND_CHUNK).cast("bigint"), n - F.col("_chunk") * F.lit(EXPAND_CHUNK))
    return chunked.select(
        *cols, F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_copy")
    ).drop("_copy")


def repeated_entries(sorted_entries: Column, fields: list[str]) -> Column:
    """Expand an array of structs carrying a multiplicity ``n`` into the same
    entries repeated ``n`` times, keeping their order."""
    return F.flatten(
        F.transform(
            sorted_entries,
            lambda e: F.array_repeat(
                F.struct(*[e[f].alias(f) for f in fields]), e["n"].cast("int")
            ),
        )
    )
