"""Column expressions for the delimited text formats.

Everything here is a built-in Spark expression, so parsing and rendering run
inside whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647

# A whole number with an optional sign; at most ten significant digits can
# still be a 32-bit value, so longer ones are rejected before any cast. The
# number must end where the text does: ``$`` would also allow a line break.
_WHOLE = r"^[+-]?0*[0-9]{1,10}\z"


def fields(line: Column | str, delimiter: str) -> Column:
    """Split ``line`` on a literal ``delimiter`` and drop the empty fields at
    the end, as line-oriented Java readers do.

    A line without the delimiter is a single field, even when it is empty.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, _regex_literal(delimiter), -1)
    # 1-based position of the last non-empty field, 0 when all are empty.
    nonempty_from_end = F.array_position(
        F.transform(F.reverse(parts), lambda x: x != F.lit("")), True
    )
    keep = F.when(
        nonempty_from_end > 0, F.size(parts) - nonempty_from_end + F.lit(1)
    ).otherwise(F.lit(0))
    return F.when(~line.contains(delimiter), F.array(line)).otherwise(
        F.slice(parts, 1, keep)
    )


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def is_int32(text: Column) -> Column:
    """True when ``text`` is a whole number with optional sign within 32 bits
    (no surrounding characters allowed)."""
    wide = F.when(text.rlike(_WHOLE), text.cast("bigint"))
    return F.coalesce(wide.between(INT_MIN, INT_MAX), F.lit(False))


def trimmed_spaces(text: Column) -> Column:
    """``text`` without leading and trailing space characters."""
    return F.regexp_replace(text, r"^ +| +\z", "")


def as_int32(text: Column) -> Column:
    """The 32-bit value of a string accepted by :func:`is_int32`, else null."""
    return F.when(is_int32(text), text.cast("bigint").cast("int"))


def fail_if(condition: Column, message: str) -> Column:
    """A boolean column that raises ``message`` on rows where ``condition``
    holds; use it in ``where`` so the check can never be pruned away."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True))


def holds_any(text: Column, characters: str) -> Column:
    """True when ``text`` contains one of ``characters``."""
    cond = F.lit(False)
    for ch in characters:
        cond = cond | text.contains(ch)
    return cond
