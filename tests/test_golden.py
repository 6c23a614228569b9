"""Small hand-worked cases: the text formats byte for byte, strict parsing,
and the cheapest-route rules (ties, cycles, unreachable nodes, costs past 32
bits)."""

from __future__ import annotations

import glob
import os

import pytest
from ratepath.operators import shortest as sp
from ratepath.operators.graph import simple_paths_within
from ratepath.plans import file_jobs
from ratepath.session import bucketed_table
from ratepath.sources import formats as fmt

# Made-up rating lines: string order of ids and leading zeros (u1), missing
# and extra trailing fields (u2), one rating (u3), a re-rated item (u4) and a
# user with two rows for one item (u5).
RATING_LINES = [
    "u1::10::5::100",
    "u1::9::3::101",
    "u1::007::4::102",
    "u2::9::1",
    "u2::10::2::103::extra",
    "u3::10::7::104",
    "u4::9::6::105",
    "u4::9::8::106",
    "u4::10::9::107",
    "u5::9::2::108",
    "u5::9::2::109",
]


def lines_df(spark, lines, file="golden.dat"):
    rows, offset = [], 0
    for line in lines:
        rows.append((file, offset, line))
        offset += len(line.encode()) + 1
    return spark.createDataFrame(rows, "file string, offset bigint, line string")


def text_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_history_and_co_rating_lines(spark, scratch):
    file_jobs.run_co_rating_job(lines_df(spark, RATING_LINES), scratch)
    assert text_lines(f"{scratch}/histories") == [
        "u1\t007,4 10,5 9,3 ",
        "u2\t10,2 9,1 ",
        "u3\t10,7 ",
        "u4\t10,9 9,6 9,8 ",
        "u5\t9,2 9,2 ",
    ]
    assert text_lines(f"{scratch}/co_ratings") == [
        "(007,10)\t[(u1,4,5)]",
        "(007,9)\t[(u1,4,3)]",
        "(10,9)\t[(u1,5,3),(u2,2,1),(u4,9,6),(u4,9,8)]",
    ]


@pytest.mark.parametrize("bad", ["", "u1::10", "u1::10::4.5", "u1::10::2147483648", "u1::10::"])
def test_strict_rating_reader_fails_on_malformed_line(spark, bad):
    df = fmt.parse_rating_lines(lines_df(spark, ["u1::9::3", bad]), mode=fmt.STRICT)
    with pytest.raises(Exception, match="malformed rating line"):
        df.collect()


def test_strict_job_fails_before_writing(spark, scratch):
    with pytest.raises(file_jobs.MalformedInputError):
        file_jobs.run_co_rating_job(lines_df(spark, RATING_LINES + ["u9::1"]), scratch, strict=True)
    assert not os.path.exists(f"{scratch}/co_ratings")
    assert os.path.exists(f"{scratch}/rejects")


def test_reader_field_rules(spark):
    lines = [
        "a:: b:: 7 ",  # spaces kept in ids, trimmed around the number
        "a::b::+7::x::y",
        "a::b::7::",
        "a::b::::7",  # empty third field
        ":::",
        "a::b::007",
    ]
    got = {r.offset: (r.user_id, r.item_id, r.rating) for r in fmt.parse_rating_lines(lines_df(spark, lines)).collect()}
    rejects = {r.line: r.reason for r in fmt.rating_line_rejects(lines_df(spark, lines)).collect()}
    assert sorted(got.values()) == sorted([("a", " b", 7), ("a", "b", 7), ("a", "b", 7), ("a", "b", 7)])
    assert rejects == {"a::b::::7": "bad_rating", ":::": "too_few_fields"}


def test_history_reader(spark):
    lines = ["u\ta,1 b,2 a,1 ", "v\t", "w a,1", "x\ta1", "y\ta,1.5", "z\tp,q,3  r,-4"]
    parsed = {r.user_id: [(e.item_id, e.rating) for e in r.items] for r in fmt.parse_history_lines(lines_df(spark, lines)).collect()}
    assert parsed == {"u": [("a", 1), ("b", 2), ("a", 1)], "v": []}
    reasons = {r.line: r.reason for r in fmt.history_line_rejects(lines_df(spark, lines)).collect()}
    assert reasons == {"w a,1": "no_tab", "x\ta1": "bad_entry", "y\ta,1.5": "bad_entry", "z\tp,q,3  r,-4": "bad_entry"}


GRAPH_CASES = [
    ("S,A,10 S,B,1 B,C,1 C,A,1", "B,1,S-B C,2,S-B-C A,3,S-B-C-A"),
    ("S,A,10 S,B,9", "B,9,S-B A,10,S-A"),
    ("S,A,2 X,Y,1 X,S,1", "A,2,S-A X,-1, Y,-1,"),
    ("A,B,1", "A,-1, B,-1,"),
    ("S,A,1 X,X,1", "A,1,S-A X,-1,"),
    ("S,A,5 S,A,2", "A,2,S-A"),
    ("S,A,0 A,B,0 B,A,0", "A,0,S-A B,0,S-A-B"),
    ("S,A,2 A,B,-3", "B,-1,S-A-B A,2,S-A"),
    ("S,N10,1 N10,N1,1", "N10,1,S-N10 N1,2,S-N10-N1"),
    ("S,A,1 S,B,1 A,C,1 B,C,1", "A,1,S-A B,1,S-B C,2,S-A-C"),
    ("S,A,1 A,Z,1 S,Z,2", "A,1,S-A Z,2,S-Z"),
    ("S,S,3 S,A,1", "A,1,S-A"),
    ("S,A,2147483647 A,B,1", "A,2147483647,S-A B,2147483648,S-A-B"),
]


def edges_df(spark, text):
    rows = [(a, b, int(w)) for a, b, w in (e.split(",") for e in text.split())]
    return spark.createDataFrame(rows, "src string, dst string, weight int")


@pytest.mark.parametrize("edges", ["S,A,1 A,B,-2 B,A,1", "S,A,1 A,S,-5"])
def test_negative_cycle_fails_where_routes_are_relaxed(spark, edges):
    with pytest.raises(sp.NegativeCycleError):
        sp.cheapest_routes(edges_df(spark, edges), "S").collect()


@pytest.mark.parametrize(
    "edges,expected",
    [
        ("S,A,1 A,B,-2 B,A,1 B,C,4", {("A", 1, "S-A"), ("B", -1, "S-A-B"), ("C", 3, "S-A-B-C")}),
        ("S,A,1 A,S,-5 S,B,9 A,B,3 X,Y,1", {("A", 1, "S-A"), ("B", 4, "S-A-B"), ("X", -1, ""), ("Y", -1, "")}),
    ],
)
def test_report_with_a_negative_cycle_has_the_cheapest_cycle_free_routes(spark, edges, expected):
    assert set(map(tuple, sp.shortest_path_report(edges_df(spark, edges), "S").collect())) == expected


def test_paths_in_many_small_graphs(spark):
    rows = [(1, "S", "A", 1), (1, "A", "S", -9), (1, "A", "AA", 2), (2, "A", "B", 1), (2, None, "B", 1), (3, "S", "A", 5), (3, "S", "A", 5)]
    df = spark.createDataFrame(rows, "graph long, src string, dst string, weight int")
    got = sorted(map(tuple, simple_paths_within(df, "S", "graph").collect()))
    assert got == [(1, "A", 1, 1, ["S", "A"]), (1, "AA", 3, 2, ["S", "A", "AA"]), (3, "A", 5, 1, ["S", "A"]), (3, "A", 5, 1, ["S", "A"])]
    assert simple_paths_within(df.where("false"), "S", "graph").collect() == []


def test_bucketed_tables_have_a_file_per_bucket(spark, scratch):
    rows = spark.range(0, 500, 1, 16)
    assert bucketed_table(rows, f"{scratch}/t", ["id"], 4).count() == 500
    assert len(glob.glob(f"{scratch}/t/part-*")) == 4


def test_empty_graph_gives_empty_report(spark):
    empty = spark.createDataFrame([], "src string, dst string, weight int")
    assert sp.shortest_path_report(empty, "S").collect() == []


def test_null_fields_are_ignored(spark):
    rows = [("S", "A", 1), ("S", None, 1), (None, "B", 1), ("A", "C", None), ("A", "D", 2)]
    df = spark.createDataFrame(rows, "src string, dst string, weight int")
    got = sorted((r.node, r.distance, r.path) for r in sp.shortest_path_report(df, "S").collect())
    assert got == [("A", 1, "S-A"), ("D", 3, "S-A-D")]


def test_ids_with_brackets_pass_through_the_co_rating_job(spark, scratch):
    lines = [("f", 0, "u(1)::a::5"), ("f", 11, "u(1)::b)::6")]  # made-up ids
    df = spark.createDataFrame(lines, "file string, offset bigint, line string")
    file_jobs.run_co_rating_job(df, scratch)
    assert text_lines(f"{scratch}/co_ratings") == ["(a,b))\t[(u(1),5,6)]"]
