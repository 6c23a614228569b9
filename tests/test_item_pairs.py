"""Results per item pair: equal to brute force, and no pair row is shuffled."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from ratepath.operators.pairs import per_pair

ROWS = [(f"u{u}", f"i{i}", (u * i) % 10 + 1) for u in range(7) for i in range(9) if (u + i) % 3 or i == 0]


@pytest.mark.parametrize("shared_rows", [1000, 20, 0])
@pytest.mark.parametrize("block_rows", [2048, 1, 3])
def test_pairs_are_counted_once(spark, block_rows, shared_rows):
    rows = spark.createDataFrame([*ROWS, (None, "i1", 1), ("u1", None, 1)], "user_id string, item_id string, rating int")
    entries = F.collect_list(F.struct("user_id", "rating_1", "rating_2")).alias("e")
    found = per_pair(rows.withColumn("n", F.lit(1)), ["rating"], [entries], block_rows=block_rows, shared_rows=shared_rows).collect()
    assert len({(r.item_1, r.item_2) for r in found}) == len(found)
    got = Counter((r.item_1, r.item_2, *e) for r in found for e in r.e)
    assert got == Counter((a[1], b[1], a[0], a[2], b[2]) for a, b in combinations(sorted(ROWS), 2) if a[0] == b[0])


def _shuffled_bytes(node):
    """Bytes that the exchanges of an executed plan wrote."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return _shuffled_bytes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _shuffled_bytes(node.plan())
    metrics, children = node.metrics(), node.children()
    own = metrics.apply("shuffleBytesWritten").value() if metrics.contains("shuffleBytesWritten") else 0
    return own + sum(_shuffled_bytes(children.apply(k)) for k in range(children.size()))


def test_a_heavy_user_is_not_sent_pair_by_pair(spark):
    """A user with 3,000 items forms 4.5 million pairs; what is sent for them
    grows with the items."""
    rows = spark.range(3000).selectExpr("'u' AS user_id", "printf('%07d', id) AS item_id", "1 AS n")
    total = per_pair(rows, [], [F.count(F.lit(1)).alias("n_users")]).agg(F.count(F.lit(1)), F.sum("n_users"))
    assert total.collect() == [(4498500, 4498500)]
    assert 0 < _shuffled_bytes(total._jdf.queryExecution().executedPlan()) < 1_000_000
