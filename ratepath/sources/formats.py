"""Readers and writers of the three delimited record formats.

* Rating lines: ``user::item::rating[::epoch_seconds[::...]]``.
* History lines: ``user<TAB>item,rating item,rating `` (each entry followed
  by a space).
* Edge lines: ``src,dst,weight[,...]``.
* Co-rating lines: ``(item_1,item_2)<TAB>[(user,r1,r2),(user,r1,r2)]``.
* Path report lines: ``node,distance,path`` with the path's ids joined by
  ``-``; an unreachable node reads ``node,-1,``.

Each reader takes (file, offset, line) rows and has a lenient mode (invalid
lines give no row; see the matching ``*_rejects`` function for them) and a
strict mode that fails the job on the first invalid line. Fields are taken
positionally and never trimmed, except the number fields, which may carry
surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratepath.functions.ordering import from_epoch_seconds
from ratepath.functions.text import as_int32, fail_if, fields, holds_any, is_int32, trimmed_spaces

# A timestamp counts microseconds in 64 bits.
MOST_SECONDS = (2**63 - 1) // 1_000_000

STRICT = "strict"
LENIENT = "lenient"


def _line_error(prefix: str) -> Column:
    return F.concat(
        F.lit(prefix), F.lit(" in "), F.col("file"), F.lit(" at byte "), F.col("offset").cast("string")
    )


def _strict(df: DataFrame, valid: Column, what: str) -> DataFrame:
    return df.where(F.when(~valid, F.raise_error(_line_error(what))).otherwise(F.lit(True)))


# Rating lines ---------------------------------------------------------------

def _rating_parts(lines: DataFrame) -> DataFrame:
    f = fields("line", "::")
    return lines.select(
        "file",
        "offset",
        "line",
        F.size(f).alias("_n"),
        F.try_element_at(f, F.lit(1)).alias("_f1"),
        F.try_element_at(f, F.lit(2)).alias("_f2"),
        trimmed_spaces(F.try_element_at(f, F.lit(3))).alias("_f3"),
        trimmed_spaces(F.try_element_at(f, F.lit(4))).alias("_f4"),
    )


def _rating_reason() -> Column:
    return F.when(F.col("_n") < 3, F.lit("too_few_fields")).when(
        ~is_int32(F.col("_f3")), F.lit("bad_rating")
    )


def parse_rating_lines(lines: DataFrame, mode: str = LENIENT, with_time: bool = False) -> DataFrame:
    """Typed (file, offset, user_id, item_id, rating) rows of the valid
    rating lines; with ``with_time`` also ``rated_at`` from the fourth field
    read as whole epoch seconds (null when missing, not a whole number or
    beyond what a timestamp can hold)."""
    parts = _rating_parts(lines)
    valid = _rating_reason().isNull()
    parts = _strict(parts, valid, "malformed rating line") if mode == STRICT else parts.where(valid)
    cols = [
        "file",
        "offset",
        F.col("_f1").alias("user_id"),
        F.col("_f2").alias("item_id"),
        as_int32(F.col("_f3")).alias("rating"),
    ]
    if with_time:
        seconds = F.when(F.col("_f4").rlike(r"^[+-]?[0-9]+\z"), F.col("_f4").try_cast("bigint"))
        epoch = F.when(F.abs(seconds) <= MOST_SECONDS, seconds)
        cols.append(from_epoch_seconds(epoch).alias("rated_at"))
    return parts.select(*cols)


def judge_rating_lines(lines: DataFrame) -> DataFrame:
    """Every rating line in one pass: (file, offset, user_id, item_id, rating,
    line, reason), with the raw line and the reason only where the reader
    cannot accept it."""
    return _rating_parts(lines).withColumn("reason", _rating_reason()).select(
        "file",
        "offset",
        F.col("_f1").alias("user_id"),
        F.col("_f2").alias("item_id"),
        as_int32(F.col("_f3")).alias("rating"),
        "line",
        "reason",
    )


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """The rating lines the reader cannot accept, with the reason:
    ``too_few_fields`` or ``bad_rating``."""
    parts = _rating_parts(lines).withColumn("reason", _rating_reason())
    return parts.where(F.col("reason").isNotNull()).select("file", "offset", "line", "reason")


# Edge lines -----------------------------------------------------------------

def _edge_parts(lines: DataFrame) -> DataFrame:
    f = fields("line", ",")
    return lines.select(
        "file",
        "offset",
        "line",
        F.size(f).alias("_n"),
        F.try_element_at(f, F.lit(1)).alias("_f1"),
        F.try_element_at(f, F.lit(2)).alias("_f2"),
        trimmed_spaces(F.try_element_at(f, F.lit(3))).alias("_f3"),
    )


def _edge_reason() -> Column:
    return F.when(F.col("_n") < 3, F.lit("too_few_fields")).when(
        ~is_int32(F.col("_f3")), F.lit("bad_weight")
    )


def parse_edge_lines(lines: DataFrame, mode: str = LENIENT) -> DataFrame:
    """Typed (file, offset, src, dst, weight) rows of the valid edge lines."""
    parts = _edge_parts(lines)
    valid = _edge_reason().isNull()
    parts = _strict(parts, valid, "malformed edge line") if mode == STRICT else parts.where(valid)
    return parts.select(
        "file",
        "offset",
        F.col("_f1").alias("src"),
        F.col("_f2").alias("dst"),
        as_int32(F.col("_f3")).alias("weight"),
    )


def edge_line_rejects(lines: DataFrame) -> DataFrame:
    """The edge lines the reader cannot accept: ``too_few_fields`` or
    ``bad_weight``."""
    parts = _edge_parts(lines).withColumn("reason", _edge_reason())
    return parts.where(F.col("reason").isNotNull()).select("file", "offset", "line", "reason")


# History lines --------------------------------------------------------------

def _history_parts(lines: DataFrame) -> DataFrame:
    tab = F.instr(F.col("line"), "\t")
    rest = F.substr("line", tab + 1)
    tokens = F.filter(F.split(F.when(tab > 0, rest), " ", -1), lambda t: t != F.lit(""))

    def well_formed(t: Column) -> Column:
        comma = F.instr(t, ",")
        return (comma > 0) & is_int32(F.substr(t, comma + 1))

    return lines.select(
        "file",
        "offset",
        "line",
        (tab > 0).alias("_has_tab"),
        F.when(tab > 0, F.substring(F.col("line"), 1, tab - 1)).alias("_user"),
        tokens.alias("_tokens"),
        F.forall(tokens, well_formed).alias("_ok"),
    )


def _history_reason() -> Column:
    return F.when(~F.col("_has_tab"), F.lit("no_tab")).when(~F.col("_ok"), F.lit("bad_entry"))


def _entries(tokens: Column) -> Column:
    def entry(t: Column) -> Column:
        comma = F.instr(t, ",")
        return F.struct(
            F.substring(t, 1, comma - 1).alias("item_id"),
            as_int32(F.substr(t, comma + 1)).alias("rating"),
        )

    return F.transform(tokens, entry)


def parse_history_lines(lines: DataFrame, mode: str = LENIENT) -> DataFrame:
    """One row per valid history line: (file, offset, user_id, items,
    n_items) with the entries in the order of the line."""
    parts = _history_parts(lines)
    valid = _history_reason().isNull()
    parts = _strict(parts, valid, "malformed history line") if mode == STRICT else parts.where(valid)
    return parts.select(
        "file",
        "offset",
        F.col("_user").alias("user_id"),
        _entries(F.col("_tokens")).alias("items"),
        F.size("_tokens").cast("int").alias("n_items"),
    )


def history_line_rejects(lines: DataFrame) -> DataFrame:
    """History lines the reader cannot accept: ``no_tab`` or ``bad_entry``."""
    parts = _history_parts(lines).withColumn("reason", _history_reason())
    return parts.where(F.col("reason").isNotNull()).select("file", "offset", "line", "reason")


def unnest_history_lines(lines: DataFrame) -> DataFrame:
    """One row per entry of each valid history line, with its 1-based
    position among the line's entries."""
    parsed = parse_history_lines(lines)
    return parsed.select(
        "file", "offset", "user_id", F.posexplode("items").alias("pos", "e")
    ).select(
        "file",
        "offset",
        (F.col("pos") + 1).cast("int").alias("position"),
        "user_id",
        F.col("e.item_id").alias("item_id"),
        F.col("e.rating").alias("rating"),
    )


# Rendering ------------------------------------------------------------------

def render_history_line(user: Column, sorted_items: Column) -> Column:
    """``user<TAB>item,rating item,rating `` with a space after every entry."""
    body = F.array_join(
        F.transform(
            sorted_items,
            lambda e: F.concat(e["item_id"], F.lit(","), e["rating"].cast("string"), F.lit(" ")),
        ),
        "",
    )
    return F.concat(user, F.lit("\t"), body)


def history_ids_fit() -> Column:
    """Rows whose ids the history format can carry; raises on others."""
    bad = holds_any(F.col("user_id"), "\t\n") | holds_any(F.col("item_id"), " ,\t\n")
    return fail_if(bad, "an id holds a character the history line format cannot carry")


def render_co_rating_line(item_1: Column, item_2: Column, entries: Column) -> Column:
    """``(item_1,item_2)<TAB>[(user,r1,r2),(user,r1,r2)]``."""
    body = F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(
                F.lit("("),
                e["user_id"],
                F.lit(","),
                e["rating_1"].cast("string"),
                F.lit(","),
                e["rating_2"].cast("string"),
                F.lit(")"),
            ),
        ),
        ",",
    )
    return F.concat(
        F.lit("("), item_1, F.lit(","), item_2, F.lit(")\t["), body, F.lit("]")
    )


def co_rating_ids_fit() -> Column:
    """Rows whose ids the co-rating format can carry; raises on others."""
    bad = holds_any(F.col("user_id"), ",\t()\n") | holds_any(F.col("item_id"), ",\t()\n")
    return fail_if(bad, "an id holds a character the co-rating line format cannot carry")


def render_report_line(node: Column, distance: Column, path: Column) -> Column:
    """``node,distance,path``; an unreachable node reads ``node,-1,``."""
    return F.concat_ws(",", node, distance.cast("string"), F.coalesce(path, F.lit("")))
