"""Item sets against counting every subset, and scores of popular items."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from ratepath.operators.item_sets import frequent_item_sets

SCHEMA = "user_id string, item_id string, rating int"


def test_item_sets_equal_all_subsets_counted(spark):
    rng = random.Random(5)
    baskets = {f"u{u}": rng.sample("abcdefg", rng.randrange(1, 7)) for u in range(60)}
    rows = [(u, i, 5) for u, items in baskets.items() for i in items for _ in range(rng.randrange(1, 3))]
    odd = [(None, "a", 5), ("u0", None, 5), ("x", "a", None)]
    found = frequent_item_sets(spark.createDataFrame(rows + odd, SCHEMA), min_users=6, one_in=8).collect()
    counts = Counter(s for items in baskets.values() for n in range(3, 8) for s in combinations(sorted(items), n))
    assert {tuple(r["items"]): r.n_users for r in found} == {s: n for s, n in counts.items() if n >= 8}
    assert len(found) == len({tuple(r["items"]) for r in found}) > 0
    assert frequent_item_sets(spark.createDataFrame(odd, SCHEMA)).collect() == []
