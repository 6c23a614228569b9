"""Bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """The rows of ``docs`` for at most ``rows`` of the doc_ids in ``ids``,
    with the other columns of ``ids``. The choice follows a hash of doc_id, so
    it is the same in every run. Null ids are never drawn."""
    chosen = ids.where("doc_id is not null").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows
