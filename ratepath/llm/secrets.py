"""Secret scan of whole texts.

One Aho-Corasick pass over a text finds the keywords that every kind of secret
but long hex strings contains. Regular expressions are then tried only at
those places, and tokens that embed a checksum must carry the right one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_fits(token: str) -> bool:
    """Whether the last six characters of a platform token are the CRC-32 of
    the thirty before them, in base 62."""
    crc, digits = zlib.crc32(token[-36:-6].encode()), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return token[-6:] == digits


class Kind(NamedTuple):
    """A kind of secret: lower-case keywords that its matches start with, the
    pattern tried there (its last group, if any, is the secret itself), and a
    test that a match must pass."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        lambda m: len(m[2]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (), re.compile(r"[0-9a-f]{24,}"), lambda m: True),
    Kind(
        "platform",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(?:gh[pousr]|npm)_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
        lambda m: checksum_fits(m[0]),
    ),
    Kind(
        "private_key",
        ("-----begin ",),
        re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )?PRIVATE KEY-----"),
        lambda m: True,
    ),
)
NAMES = tuple(k.name for k in KINDS)


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for place, kind in enumerate(KINDS):
        for word in kind.keywords:
            words.add_word(word, (place, len(word)))
    words.make_automaton()
    return words


_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def find_secrets(text: str | None) -> list[tuple[int, int, int, int]]:
    """(start, end, place of the kind in KINDS, start of the secret value) of
    all secrets in a text, in order of start, then kind; positions count code
    points. Matches of one kind do not overlap: the leftmost goes first, and
    one that fails its test still uses up its characters."""
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # some capitals lower to two characters
        lower = text.translate(_ASCII_LOWER)
    found = [(m.start(), m.end(), 2, m.start()) for m in KINDS[2].pattern.finditer(text)]
    free = [0] * len(KINDS)
    for last, (place, length) in _keywords().iter(lower):
        start = last - length + 1
        if start >= free[place] and (m := KINDS[place].pattern.match(text, start)):
            free[place] = m.end()
            if KINDS[place].holds(m):
                found.append((m.start(), m.end(), place, m.start(m.lastindex or 0)))
    return sorted(found, key=lambda s: (s[0], s[2]))


_SPAN = StructType(
    [StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]
)


@F.pandas_udf(ArrayType(_SPAN))
def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": NAMES[k], "start": a, "end": b} for a, b, k, _ in find_secrets(t)] for t in texts])


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end) per text,
    empty for a null or empty text. A column of that name is replaced."""
    return docs.withColumn("secrets", _spans("text"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _blanked(text: str | None) -> str | None:
    at, parts = 0, []
    for _, end, place, start in sorted(find_secrets(text), key=lambda s: (s[3], s[1])):
        if start >= at:
            parts += [text[at:start], f"[{NAMES[place]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


@F.pandas_udf(StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(_blanked, na_action="ignore")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in square
    brackets; the name in front of an assigned secret stays. Secrets that
    overlap give one mark. Other texts, nulls included, are unchanged."""
    return docs.withColumn("text", _redacted("text"))
