"""Benchmark passages in a corpus, found by spaced seeds.

A mask picks some of the next words and ignores the others. The picked words
of every position are hashed for each mask, in the benchmark and in the
corpus, and equal hashes are hits: a replaced word is no obstacle wherever some
mask ignores it. Around a hit, the words of passage and document are compared
place by place, and the best stretch of the comparison decides.

Everything is built from DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratepath.session import join_small, scratch_path
from ratepath.sources.store import materialize

# Words that a seed spans, by the longest passages it is for. Passages of up to
# four words are looked for as they are. In longer ones up to two words may be
# replaced (one in those under ten) and some seed still ignores them.
SPANS = ((3, 3), (4, 4), (5, 5), (9, 6), (11, 5), (13, 6), (None, 7))
# Matching words in one stretch that make a leak, or the share of a passage's
# words that stand in their place.
LEAK_WORDS = 13
LEAK_SHARE = 0.8
# More passages than this are joined by a shuffle instead of sent to all tasks.
PASSAGES_SENT = 50_000
# What a replaced word takes from a stretch of matching ones.
PENALTY = 2


def tokens(text: Column | str) -> Column:
    """Runs of letters and digits in lower case, so that punctuation, case
    and line breaks make no difference."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _span(n: Column) -> Column:
    """The span of the seeds for a passage of ``n`` words."""
    return F.coalesce(*(F.when(n <= most, F.least(n, F.lit(span))) for most, span in SPANS[:-1]), F.lit(SPANS[-1][1]))


def masks(span: int) -> list[list[int]]:
    """The places that each mask of a span picks: all of them in a short span,
    else all but every third, so that any one place is ignored by some mask."""
    places = range(span)
    return [list(places)] if span < 5 else [[k for k in places if k % 3 != out] for out in range(3)]


def _seeds(rows: DataFrame, spans: list[int], own: bool = False) -> DataFrame:
    """(id, place, seed) for every mask of ``spans`` at every word of (id,
    words), or with ``own`` for the masks of each row's own span only."""
    hashed = rows.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    # Unrolled before hashing, so that the hashes are compiled code.
    placed = hashed.select("id", "h", F.size("h").alias("n"), F.posexplode("h").alias("place", "_word"))
    seeds = []
    for span in spans:
        fits = F.col("place") + span <= F.col("n")
        if own:
            fits &= _span(F.col("n")) == span
        for number, picked in enumerate(masks(span)):
            words = [F.get("h", F.col("place") + k) for k in picked]
            seeds.append(F.when(fits, F.xxhash64(F.lit(10 * span + number), *words)))
    return placed.select("id", "place", F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def _best_stretch(equal: Column) -> Column:
    """The most matching words, less the penalty for others, in one stretch of
    a comparison."""
    start = F.struct(F.lit(0).alias("here"), F.lit(0).alias("best"))

    def step(state: Column, same: Column) -> Column:
        here = F.greatest(F.lit(0), state["here"] + F.when(same, 1).otherwise(-PENALTY))
        return F.struct(here.alias("here"), F.greatest(state["best"], here).alias("best"))

    return F.aggregate(equal, start, step, lambda s: s["best"])


def _text_id() -> Column:
    """Equal texts are searched as one, whatever their doc_id."""
    return F.xxhash64("text", F.length("text"))


def _leaking_texts(docs: DataFrame, items: DataFrame, run: str) -> DataFrame:
    """(id, item, first_word, matched) of the texts that repeat a passage of
    ``items`` (id, words)."""
    texts = docs.where("text is not null").select(_text_id().alias("id"), "text")
    spans = sorted(r[0] for r in items.select(_span(F.size("words"))).distinct().collect())
    if not spans:
        return items.select("id", F.col("id").alias("item"), F.lit(0).alias("first_word"), F.lit(0).alias("matched"))
    wanted = materialize(
        _seeds(items, spans, own=True).select(F.col("id").alias("item"), F.col("place").alias("item_place"), "seed"),
        f"{run}/seeds",
    )
    hits = join_small(_seeds(texts.select("id", tokens("text").alias("words")), spans), wanted, "seed")
    lines = materialize(
        hits.select("id", "item", (F.col("place") - F.col("item_place")).alias("first_word")).distinct(), f"{run}/hits"
    )

    hit_ids = materialize(lines.select("id").distinct(), f"{run}/ids")
    found = join_small(texts, hit_ids, "id", "left_semi").dropDuplicates(["id"]).select("id", tokens("text").alias("words"))
    passages = items.select(F.col("id").alias("item"), F.col("words").alias("passage"))
    start = F.greatest(F.lit(0), -F.col("first_word"))
    part = F.slice("words", F.greatest(F.lit(0), F.col("first_word")) + 1, F.size("passage") - start)
    equal = F.zip_with(part, F.slice("passage", start + 1, F.size("passage")), lambda a, b: F.coalesce(a == b, F.lit(False)))
    scored = (
        join_small(lines, passages, "item", max_rows=PASSAGES_SENT)
        .join(found, "id")
        .select("id", "item", "first_word", F.size("passage").alias("n"), equal.alias("equal"))
        .withColumn("matched", _best_stretch(F.col("equal")))
    )
    in_place = F.size(F.filter("equal", lambda same: same))
    return (
        scored.where((F.col("matched") >= LEAK_WORDS) | (in_place >= F.ceil(F.col("n") * LEAK_SHARE)))
        .groupBy("id", "item")
        .agg(F.max(F.struct("matched", "first_word")).alias("best"))
        .select("id", "item", "best.first_word", "best.matched")
    )


def _passages(benchmark: DataFrame) -> DataFrame:
    words = tokens("text")
    return benchmark.select(F.xxhash64(words).alias("id"), words.alias("words"), "item_id").where(F.size("words") >= SPANS[0][0])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, matched) for every row of ``docs``
    (doc_id, text) and passage of ``benchmark`` (item_id, text) that it repeats,
    with the place of the document word where the passage begins (negative if
    its beginning is missing) and the matching words of its best stretch, less
    the penalty for replaced ones.

    A document repeats a passage if four fifths of the passage's words stand in
    their place, or a stretch of ``LEAK_WORDS`` words. Rows with equal texts and
    passages with equal words are all reported, those without an id too.
    Passages of one or two words and null texts match nothing."""
    run = scratch_path(docs.sparkSession, "leaks")
    passages = materialize(_passages(benchmark), f"{run}/passages")
    items = passages.select("id", "words").dropDuplicates(["id"])
    leaks = materialize(_leaking_texts(docs, items, run), f"{run}/leaks")
    rows = docs.where("text is not null").select("doc_id", _text_id().alias("id"))
    return (
        join_small(rows, leaks, "id")
        .join(passages.select(F.col("id").alias("item"), "item_id"), "item")
        .select("doc_id", "item_id", "first_word", "matched")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark passage; those without a
    text stay."""
    run = scratch_path(docs.sparkSession, "leaks")
    items = materialize(_passages(benchmark).select("id", "words").dropDuplicates(["id"]), f"{run}/passages")
    leaks = materialize(_leaking_texts(docs, items, run).select(F.col("id").alias("_text")).distinct(), f"{run}/leaking")
    return join_small(docs, leaks, F.when(F.col("text").isNotNull(), _text_id()) == F.col("_text"), "left_anti")
