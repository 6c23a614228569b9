"""Token counts of whole texts under a SentencePiece BPE vocabulary.

Pieces of such a vocabulary never join a word to the space after it, nor, here,
letters to the punctuation next to them. Texts are cut at those places into
pre-tokens, which can be encoded apart from each other. Each distinct pre-token
is encoded once, and a document's count is the sum over its pre-tokens; token
ids are never kept.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepath.llm.lexicon import count_units, frequent_units, look_up, read_documents
from ratepath.session import scratch_path
from ratepath.sources.store import materialize

SPACE = "▁"  # how the vocabulary writes a space
JOINING = "_²"  # pieces join these to letters and to marks
# Spaces and the letters, or the marks, after them. A run next to a joining
# character goes on to the next space.
PRE_TOKEN = re.compile(
    rf"[ {SPACE}]*+(?:[^\W{JOINING}{SPACE}]++(?![{JOINING}])|[^\w {JOINING}{SPACE}]++(?![{JOINING}])|[^ {SPACE}]+)|[ {SPACE}]+"
)


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, which counts as starting with a space."""
    return PRE_TOKEN.findall(f" {text}") if text else []


def check_vocabulary(model: bytes) -> None:
    """Raise ValueError if a piece of the vocabulary crosses a place where
    texts are cut, so that counts would be wrong."""
    words = sentencepiece.SentencePieceProcessor(model_proto=model)
    for k in range(words.get_piece_size()):
        piece = words.id_to_piece(k)
        if not (words.is_control(k) or words.is_unknown(k) or words.is_byte(k)) and len(PRE_TOKEN.findall(piece)) != 1:
            raise ValueError(f"piece {piece!r} spans two pre-tokens")


def count_tokens(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``
    (doc_id, text): the text's UTF-8 bytes, its tokens without begin, end or
    other added ones, and whether they exceed ``limit``.

    ``model_path`` is a SentencePiece BPE model on the driver; by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names. Null and empty
    texts have no tokens."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    check_vocabulary(model)
    run = scratch_path(docs.sparkSession, "token-counts")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A line break is no part of any piece. In front, it keeps the
        # encoder from adding a space, at the cost of two tokens.
        for batch in batches:
            ids = words.encode([f"\n{u}" for u in batch["unit"].to_pylist()], num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [batch["unit"], batch["n"], pa.array([len(i) - 2 for i in ids], pa.int64())], ["unit", "n", "pieces"]
            )

    table = materialize(
        count_units(docs, pre_tokens).mapInArrow(encode, "unit string, n long, pieces long"), f"{run}/table"
    )
    frequent = frequent_units(table).select("unit", "pieces").toArrow()
    pieces_of = dict(zip(*(column.to_pylist() for column in frequent.columns), strict=True))
    known = docs.sparkSession.sparkContext.broadcast(pieces_of)

    def read(text: str) -> tuple[tuple, dict]:
        tokens, rest, pieces = 0, {}, known.value
        for unit, times in Counter(pre_tokens(text)).items():
            count = pieces.get(unit)
            if count is None:
                rest[unit] = times
            else:
                tokens += count * times
        return (len(text.encode()), tokens), rest

    totals = {
        "n_bytes": F.sum("bytes"),
        "n_tokens": F.sum(F.col("tokens") + F.col("times") * F.coalesce("pieces", F.lit(0))),
    }
    rows = read_documents(docs, read, "bytes long, tokens long")
    return look_up(rows, table.select("unit", "pieces"), totals).withColumn("over_limit", F.col("n_tokens") > limit)
