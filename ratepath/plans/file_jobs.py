"""Whole jobs from raw text lines to written outputs.

* The co-rating job: rating lines -> per-user history lines and per-pair
  co-rating lines, with malformed lines quarantined.
* Its two stages alone: rating lines -> history lines, and history lines ->
  co-rating lines.
* The shortest-path job: edge lines -> one report file.
* The release job: rating lines -> a table fit to share.
* Loads of raw files into typed tables that can be repeated safely.
* A shortest-path run that can be stopped and resumed.

Every job writes under an output folder given by the caller; the functions
of (spark, tables_dir) at the end run them on a table folder, writing into a
fresh folder under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepath.functions.text import holds_any
from ratepath.operators.co_ratings import CO_RATING_FIELDS, co_ratings
from ratepath.operators.graph import graph_nodes
from ratepath.operators.pairs import collapse_copies, per_pair, repeated_entries
from ratepath.operators.release import dense_core, numbered_users
from ratepath.operators.route_store import RouteStore
from ratepath.operators.shortest import (
    path_report,
    relax,
    require_no_negative_cycle,
    routing_edges,
)
from ratepath.session import join_small, path_exists, read_table, scratch_path
from ratepath.sources import formats as fmt
from ratepath.sources.files import write_co_ratings, write_shortest_paths
from ratepath.sources.lines import write_ordered_lines
from ratepath.sources.store import begin_load, finish_load, materialize, read_loaded, write_load

REJECT_COLUMNS = ["file", "offset", "line", "reason"]


class MalformedInputError(ValueError):
    """Strict mode found lines the readers cannot accept."""


def _fail_if_rejected(rejects: DataFrame, what: str) -> None:
    if not rejects.isEmpty():
        raise MalformedInputError(f"{what}: malformed lines were quarantined; nothing else was written")


# Co-rating job -------------------------------------------------------------

def _unsafe_rating_ids() -> Column:
    """Valid rating lines whose ids the history and co-rating formats cannot
    carry: a tab or comma in the user id; a space, tab or comma in the item."""
    return holds_any(F.col("user_id"), "\t,") | holds_any(F.col("item_id"), " \t,")


def rating_lines_split(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """(kept typed rows, rejected lines with reason) of raw rating lines, which
    are parsed once, into a table at ``path``."""
    unsafe = F.when(_unsafe_rating_ids(), F.lit("unsafe_id"))
    judged = fmt.judge_rating_lines(lines).withColumn("reason", F.coalesce("reason", unsafe))
    staged = materialize(judged.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), path)
    return (
        staged.where("reason IS NULL").select("user_id", "item_id", "rating"),
        staged.where("reason IS NOT NULL").select(*REJECT_COLUMNS),
    )


def history_lines_of(ratings: DataFrame) -> DataFrame:
    """(user_id, line, n_entries): each user's entries, sorted by item id
    bytes then rating, in the history line format."""
    entries = F.sort_array(F.collect_list(F.struct("item_id", "rating")))
    return (
        ratings.groupBy("user_id")
        .agg(entries.alias("items"))
        .select(
            "user_id",
            fmt.render_history_line(F.col("user_id"), F.col("items")).alias("line"),
            F.size("items").cast("bigint").alias("n_entries"),
        )
    )


def run_user_history_job(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Rating lines to history lines written in user byte order under
    ``out_dir``/histories; rejected lines go to ``out_dir``/rejects.
    Returns (user_id, line, n_entries)."""
    kept, rejects = rating_lines_split(lines, f"{out_dir}/parsed")
    rejects = materialize(rejects, f"{out_dir}/rejects")
    if strict:
        _fail_if_rejected(rejects, "rating lines")
    histories = materialize(history_lines_of(kept), f"{out_dir}/history_table")
    write_ordered_lines(histories, f"{out_dir}/histories", ["user_id"])
    return histories


def run_co_rating_job(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """The whole co-rating job: quarantine bad lines, write each user's
    history line, then each item pair's co-rating line. In strict mode any
    rejected line fails the job before the outputs are written. Returns the
    co-ratings (item_1, item_2, co_ratings)."""
    kept, rejects = rating_lines_split(lines, f"{out_dir}/parsed")
    rejects = materialize(rejects, f"{out_dir}/rejects")
    if strict:
        _fail_if_rejected(rejects, "rating lines")
    histories = materialize(history_lines_of(kept), f"{out_dir}/history_table")
    write_ordered_lines(histories, f"{out_dir}/histories", ["user_id"])
    table = materialize(co_ratings(kept), f"{out_dir}/co_rating_table")
    # Ids come from lines that were accepted, so none of them stops the job.
    write_co_ratings(table, f"{out_dir}/co_ratings", unsafe="")
    return table


def co_ratings_from_history_lines(parsed: DataFrame) -> DataFrame:
    """Co-ratings of parsed history lines, pairing entries within each line
    only; repeated lines and entries repeat co-rating entries."""
    entries = parsed.select(
        F.concat_ws("\u0000", "file", F.col("offset").cast("string")).alias("_line"),
        "user_id",
        F.explode("items").alias("e"),
    ).select("_line", "user_id", F.col("e.item_id").alias("item_id"), F.col("e.rating").alias("rating"))
    rows = collapse_copies(entries, ["_line", "user_id", "item_id", "rating"])
    entry = F.struct(F.col("user_id_1").alias("user_id"), "rating_1", "rating_2", "n")
    entries = F.sort_array(F.collect_list(entry)).alias("_entries")
    return per_pair(rows, ["rating", "user_id"], [entries], user="_line").select(
        "item_1", "item_2", repeated_entries(F.col("_entries"), CO_RATING_FIELDS).alias("co_ratings")
    )


def run_co_rating_from_histories_job(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """History lines to co-rating lines under ``out_dir``/co_ratings, with
    rejected lines quarantined. Returns (item_1, item_2, co_ratings)."""
    rejects = materialize(fmt.history_line_rejects(lines), f"{out_dir}/rejects")
    if strict:
        _fail_if_rejected(rejects, "history lines")
    parsed = fmt.parse_history_lines(lines)
    table = materialize(co_ratings_from_history_lines(parsed), f"{out_dir}/co_rating_table")
    # Ids come from lines that were accepted, so none of them stops the job.
    write_co_ratings(table, f"{out_dir}/co_ratings", unsafe="")
    return table


# Shortest-path job ---------------------------------------------------------

def run_shortest_path_job(
    lines: DataFrame, source: str, out_dir: str, strict: bool = False
) -> DataFrame:
    """Edge lines to one report file of node,distance,path lines under
    ``out_dir``/report. Fails on a reachable negative cycle. Returns the
    report (node, distance, path)."""
    rejects = materialize(fmt.edge_line_rejects(lines), f"{out_dir}/rejects")
    if strict:
        _fail_if_rejected(rejects, "edge lines")
    edges = materialize(fmt.parse_edge_lines(lines).select("src", "dst", "weight"), f"{out_dir}/edges")
    result = require_no_negative_cycle(relax(routing_edges(edges), [source]))
    routes = result.state.where(
        F.col("distance").isNotNull() & (F.col("node") != F.lit(source))
    )
    report = materialize(path_report(routes, graph_nodes(edges), source), f"{out_dir}/report_table")
    write_shortest_paths(report, f"{out_dir}/report")
    return report


def resumable_path_report(
    edges: DataFrame, source: str, progress_dir: str, stop_after_rounds: int | None = None
) -> DataFrame | None:
    """The shortest-path report, saving progress under ``progress_dir``.

    Each finished round is saved; calling again with the same folder resumes
    from the last saved round and never repeats one. The report table is
    written only once the run is complete, and a later call returns it
    directly. Returns None when stopped by ``stop_after_rounds``."""
    spark = edges.sparkSession
    report_path = f"{progress_dir}/report"
    if path_exists(spark, f"{report_path}/_SUCCESS"):
        return spark.read.parquet(report_path).select("node", "distance", "path")
    result = relax(
        routing_edges(edges),
        [source],
        progress_dir=f"{progress_dir}/rounds",
        stop_after_rounds=stop_after_rounds,
    )
    if not result.finished:
        return None
    require_no_negative_cycle(result)
    routes = result.state.where(
        F.col("distance").isNotNull() & (F.col("node") != F.lit(source))
    )
    return materialize(path_report(routes, graph_nodes(edges), source), report_path)


# Release job ----------------------------------------------------------------

def run_rating_release(lines: DataFrame, out_dir: str, least: int = 5) -> DataFrame:
    """Rating lines to a table that can be shared, at ``out_dir``/release:
    (user_no, item_id, rating, rated_at), one row per user and item, with at
    least ``least`` rows for every user and every item in it.

    All that names users stays under ``out_dir``/private: rejected lines, which
    id each number stands for (user_numbers), and working tables."""
    private = f"{out_dir}/private"
    materialize(fmt.rating_line_rejects(lines), f"{private}/rejects")
    newest = F.max(F.struct(F.col("rated_at").isNotNull().alias("has_time"), "rated_at", "rating")).alias("_newest")
    current = (
        fmt.parse_rating_lines(lines, with_time=True)
        .groupBy("user_id", "item_id")
        .agg(newest)
        .select("user_id", "item_id", "_newest.rating", "_newest.rated_at")
    )
    core = dense_core(current, least, f"{private}/core")
    numbers = materialize(numbered_users(core), f"{private}/user_numbers")
    release = join_small(core, numbers, "user_id").select("user_no", "item_id", "rating", "rated_at")
    # Rows are dealt out anew, so that no file tells which ids hash alike.
    return materialize(release.repartition("user_no", "item_id"), f"{out_dir}/release")


# Repeatable loads ----------------------------------------------------------

def _load(lines: DataFrame, rows: DataFrame, rejects: DataFrame, table_dir: str) -> None:
    load = begin_load(lines.sparkSession, table_dir)
    write_load(rows, table_dir, "rows", load)
    write_load(rejects, table_dir, "rejects", load)
    finish_load(lines.select("file").distinct(), table_dir, load)


def load_rating_files(lines: DataFrame, table_dir: str) -> DataFrame:
    """Load raw rating lines into the typed table at ``table_dir``, with the
    lines it cannot accept beside it (see :func:`quarantined_lines`). Loading
    a file again replaces its rows. Returns the rows of all files loaded."""
    _load(lines, fmt.parse_rating_lines(lines, with_time=True), fmt.rating_line_rejects(lines), table_dir)
    columns = "file string, offset bigint, user_id string, item_id string, rating int, rated_at timestamp_ntz"
    return read_loaded(lines.sparkSession, table_dir, "rows", columns, "file")


def load_edge_files(lines: DataFrame, table_dir: str) -> DataFrame:
    """Load raw edge lines into the typed table at ``table_dir``, as
    :func:`load_rating_files` does."""
    _load(lines, fmt.parse_edge_lines(lines), fmt.edge_line_rejects(lines), table_dir)
    columns = "file string, offset bigint, src string, dst string, weight int"
    return read_loaded(lines.sparkSession, table_dir, "rows", columns, "file")


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rejected lines of all files loaded so far, with their reasons."""
    return read_loaded(spark, table_dir, "rejects", "file string, offset bigint, line string, reason string", "file")


# Named jobs over a table folder -------------------------------------------

def co_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole co-rating job over the raw rating lines."""
    lines = read_table(spark, tables_dir, "rating_lines")
    return run_co_rating_job(lines, scratch_path(spark, "co-rating-job"))


def user_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first stage alone: raw rating lines to history lines."""
    lines = read_table(spark, tables_dir, "rating_lines")
    return run_user_history_job(lines, scratch_path(spark, "user-history-job"))


def co_rating_from_histories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second stage alone: history lines to co-rating lines."""
    lines = read_table(spark, tables_dir, "history_lines")
    return run_co_rating_from_histories_job(lines, scratch_path(spark, "co-rating-histories-job"))


def shortest_path_job(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """The whole shortest-path job over the raw edge lines."""
    lines = read_table(spark, tables_dir, "edge_lines")
    return run_shortest_path_job(lines, source, scratch_path(spark, "shortest-path-job"))


def shortest_path_incremental(spark: SparkSession, tables_dir: str, source: str = "N0") -> DataFrame:
    """The shortest-path report kept current while the raw edge files are loaded
    one by one, with the file that last changed each node's route."""
    store = RouteStore(spark, scratch_path(spark, "route-store"), source)
    store.load(read_table(spark, tables_dir, "edge_lines"))
    return store.report()


def public_rating_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rating lines as a table fit to share: no users or items with
    under five ratings, and numbers in place of user ids."""
    lines = read_table(spark, tables_dir, "rating_lines")
    return run_rating_release(lines, scratch_path(spark, "rating-release"))


def ingest_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw rating files into a typed table with a quarantine."""
    lines = read_table(spark, tables_dir, "rating_lines")
    return load_rating_files(lines, scratch_path(spark, "rating-ingest"))


def ingest_edge_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw edge files into a typed table with a quarantine."""
    lines = read_table(spark, tables_dir, "edge_lines")
    return load_edge_files(lines, scratch_path(spark, "edge-ingest"))


def shortest_path_restart(
    spark: SparkSession, tables_dir: str, source: str = "N0", pause_after_rounds: int = 3
) -> DataFrame:
    """The shortest-path report from a run that is paused after a few rounds
    and then resumed from its saved progress until complete."""
    edges = read_table(spark, tables_dir, "edges")
    progress = scratch_path(spark, "path-progress")
    partial = resumable_path_report(edges, source, progress, stop_after_rounds=pause_after_rounds)
    if partial is not None:
        return partial
    return resumable_path_report(edges, source, progress)
