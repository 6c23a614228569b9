"""The table of ratings fit to share, against taking thin users and items out one
by one; and what is known of a rating when others arrive late."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from ratepath.operators.release import dense_core
from ratepath.plans.file_jobs import run_rating_release
from ratepath.sources import formats as fmt


def plain_core(pairs: set, least: int) -> set:
    while True:
        thin = [{v for v, n in Counter(p[side] for p in pairs).items() if n < least} for side in (0, 1)]
        if not any(thin):
            return pairs
        pairs = {p for p in pairs if p[0] not in thin[0] and p[1] not in thin[1]}


def test_thin_users_and_items_go_until_none_is_left(spark, scratch):
    # Taking out one end of the chain makes the next user or item thin.
    chain = {(f"u{k}", f"i{k + d}") for k in range(6) for d in (0, 1)}
    square = {(u, i) for u in ("a", "b") for i in ("x", "y")}
    rows = spark.createDataFrame(sorted(chain | square), "user_id string, item_id string")
    assert {tuple(r) for r in dense_core(rows, 2, f"{scratch}/two").collect()} == plain_core(chain | square, 2) == square
    assert dense_core(rows, 3, f"{scratch}/three").collect() == []
    assert dense_core(rows.where("false"), 2, f"{scratch}/none").collect() == []


def test_release_of_rating_lines(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/rating_lines.parquet")
    release = run_rating_release(lines, scratch)
    best = {}
    for r in fmt.parse_rating_lines(lines, with_time=True).collect():
        key = (r.rated_at is not None, r.rated_at or datetime.min, r.rating)
        best[r.user_id, r.item_id] = max(best.get((r.user_id, r.item_id), key), key)
    core = plain_core(set(best), 5)
    numbers = spark.read.parquet(f"{scratch}/private/user_numbers").collect()
    users = {r.user_no: r.user_id for r in numbers}
    assert len(users) == len(numbers) == len({u for u, _ in core}) > 0
    found = [(users[r.user_no], r.item_id, r.rated_at, r.rating) for r in release.collect()]
    assert len(found) == len(core)
    assert set(found) == {(u, i, best[u, i][1] if best[u, i][0] else None, best[u, i][2]) for u, i in core}
    assert [users[k] for k in sorted(users)] != sorted(users.values())
    rejects = spark.read.parquet(f"{scratch}/private/rejects")
    assert rejects.count() == fmt.rating_line_rejects(lines).count()
