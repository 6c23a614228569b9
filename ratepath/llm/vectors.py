"""Vectors of a table as matrices inside tasks, and the best scores among them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors of one matrix.
SLICE_ROWS = 1024


def usable_vectors(embeddings: DataFrame, *more: str) -> DataFrame:
    """(row, vec_id, *more, vector) for the rows of ``embeddings`` with a
    vec_id and a vector of finite numbers, as doubles. ``row`` tells rows apart
    that repeat a vec_id; store the result before relying on it."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = embeddings.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        *more,
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~odd)


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of rows of ``batch`` and their vectors as a matrix, for each
    length of vectors and ``SLICE_ROWS`` rows at a time."""
    lengths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for at in range(0, len(places), SLICE_ROWS):
            here = places[at : at + SLICE_ROWS]
            flat = batch["vector"].take(pa.array(here)).flatten().to_numpy(zero_copy_only=False)
            yield here, flat.reshape(len(here), length)


def highest(scores: np.ndarray, count: int, least: float | int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` highest scores of each row and of all
    that equal the last of them, leaving out those not above ``least``."""
    limit = least
    if scores.shape[1] > count:
        limit = np.partition(scores, -count, axis=1)[:, -count, None]
    return np.nonzero((scores >= limit) & (scores > least))


def first_of_each(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each group, ties by vec_id."""
    order = np.lexsort((vec_id, -score, group))
    sorted_group = group[order]
    starts = np.flatnonzero(np.append(True, sorted_group[1:] != sorted_group[:-1]))[: len(group)]
    rank = np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
    return order[rank < count]
