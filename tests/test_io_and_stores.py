"""Readers and sinks on real files, repeatable loads, stored-table merges,
resumable runs and streams, each checked by a round trip or against the
batch result."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from ratepath.operators import shortest as sp
from ratepath.plans import file_jobs
from ratepath.session import read_table
from ratepath.sources import formats as fmt
from tests.compare import norm


def rows_of(df):
    return sorted(norm(tuple(r)) for r in df.collect())


def test_loading_a_file_again_replaces_it(spark, scratch):
    # Made-up rating files: one with a numeric name, one that gets corrected.
    schema = "file string, offset bigint, line string"

    def load(*rows):
        table = file_jobs.load_rating_files(spark.createDataFrame(list(rows), schema), f"{scratch}/t")
        return rows_of(table.select("file", "user_id", "rating")), rows_of(
            file_jobs.quarantined_lines(spark, f"{scratch}/t").select("file", "line", "reason")
        )

    first = load(("0012", 0, "u::1::5"), ("x", 0, "u::1::seven"), ("x", 12, "v::1::7"))
    assert first == ([("0012", "u", 5), ("x", "v", 7)], [("x", "u::1::seven", "bad_rating")])
    assert load(("0012", 0, "u::1::5")) == first
    assert load(("x", 0, "u::1::7")) == ([("0012", "u", 5), ("x", "u", 7)], [])
    assert load(("x", 0, "nothing valid")) == ([("0012", "u", 5)], [("x", "nothing valid", "too_few_fields")])


def test_numbers_end_where_the_field_does(spark):
    lines = ["u::1::7\r", "u::1::7\n", "u::1:: 7 ::0001234567890123", "u::1::7::99999999999999999999"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, offset bigint, line string")
    got = fmt.parse_rating_lines(df, with_time=True).select("offset", F.year("rated_at").alias("y")).collect()
    assert sorted(map(tuple, got)) == [(2, 41091), (3, None)]
    assert fmt.rating_line_rejects(df).count() == 2


def test_resumed_run_equals_uninterrupted(spark, small_dir, scratch):
    edges = read_table(spark, small_dir, "edges")
    assert file_jobs.resumable_path_report(edges, "N0", f"{scratch}/p", stop_after_rounds=2) is None
    assert file_jobs.resumable_path_report(edges, "N0", f"{scratch}/p", stop_after_rounds=1) is None
    resumed = file_jobs.resumable_path_report(edges, "N0", f"{scratch}/p")
    assert rows_of(resumed) == rows_of(sp.shortest_path_report(edges, "N0"))


def _table(store, kind, **how):
    return rows_of(store.current(**how).drop("last_loaded_at"))


def test_canonical_pairs(spark):
    from ratepath.operators.pairs import canonical_pairs

    rows = [("9", "10", "u", 1, 2), ("10", "9", "v", 3, 4), ("7", "7", "w", 5, 6)]
    df = spark.createDataFrame(rows, "item_1 string, item_2 string, user_id string, rating_1 int, rating_2 int")
    assert sorted(map(tuple, canonical_pairs(df).collect())) == [("10", "9", "u", 2, 1), ("10", "9", "v", 3, 4)]

@pytest.mark.parametrize("block_rows", [2048, 3])
def test_pairs_between_two_tables(spark, block_rows):
    from ratepath.operators.pairs import pairs_between

    schema = "user_id string, item_id string, rating int, n bigint"
    rows = [("u", f"{k}", k, 1 + k % 2) for k in range(8)] + [("v", "1", 5, 1), ("w", "2", 6, 1)]
    others = [("u", f"{k}", 10 + k, 2) for k in range(5, 12)] + [("v", "3", 7, 1), ("x", "1", 1, 1)]
    want = []
    for u, i, a, n in rows:
        for v, j, b, m in others:
            if u == v and i != j:
                want.append((i, j, u, a, b, n * m) if i < j else (j, i, u, b, a, n * m))
    found = pairs_between(*(spark.createDataFrame(x, schema) for x in (rows, others)), ["rating"], block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == sorted(want)
