"""Values of text units (words, pre-tokens) looked up for whole documents when
the table of units may be far too large for one task.

A corpus repeats few units very often. Those are held in every task, by a
bounded table, and settled while a text is read. Only a document's rare units
leave the task, once each with their number, to be joined to the full table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct units counted in a task before they are handed on.
HELD_UNITS = 400_000
# Units that every task holds, at most.
FREQUENT_UNITS = 200_000


def count_units(texts: DataFrame, split: Callable[[str], list]) -> DataFrame:
    """(unit, n): how often each unit of ``split`` occurs in ``texts`` (text).
    Null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def hand_on() -> pa.RecordBatch:
            units = pa.array(list(held), pa.binary() if isinstance(next(iter(held)), bytes) else pa.string())
            return pa.RecordBatch.from_arrays([units.cast(pa.string()), pa.array(held.values(), pa.int64())], ["unit", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.update(split(text.as_py() or ""))
                if len(held) >= HELD_UNITS:
                    yield hand_on()
                    held.clear()
        if held:
            yield hand_on()

    return texts.select("text").mapInArrow(run, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))


def frequent_units(counts: DataFrame, most: int = FREQUENT_UNITS) -> DataFrame:
    """The rows of ``counts`` (unit, n) with the highest n, ``most`` of them at
    most: all those over a limit that a histogram of n gives."""
    level = F.floor(F.log2("n") * 8).cast("int")
    steps = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    total, least = 0, None
    for step, rows in steps:
        total += rows
        if total > most:
            break
        least = step
    return counts.where(level >= least if least is not None else F.lit(False))


def read_documents(
    docs: DataFrame, read: Callable[[str], tuple[tuple, dict]], fields: str
) -> DataFrame:
    """Rows (row, doc_id, unit, times, *fields) from ``read``, which gives a
    text's own values, a number for each of ``fields``, and the units still to
    be looked up with how often they occur.

    A document has one row with its own values, whose ``times`` is 0, and a
    row per unit, whose values are 0: sums over ``row`` put it together
    again. The first has a unit of its own, so that a join spreads those rows
    evenly."""
    kinds = [f.split() for f in fields.split(",")]
    arrow = {"long": pa.int64(), "double": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = [read(t.as_py() or "") for t in batch["text"]]
                sizes = np.array([1 + len(units) for _, units in found])
                place = np.repeat(np.arange(len(found)), sizes)
                heads = np.cumsum(sizes) - sizes
                rows = batch["row"].to_pylist()
                units, times = [], np.zeros(int(sizes.sum()), np.int64)
                for head, row, (_, rest) in zip(heads.tolist(), rows, found, strict=True):
                    units.append(f"\n{row}")
                    units += [u.decode() if isinstance(u, bytes) else u for u in rest]
                    times[head + 1 : head + 1 + len(rest)] = list(rest.values())
                columns = [batch["row"].take(place), batch["doc_id"].take(place), pa.array(units, pa.string()), pa.array(times)]
                for k, (_, kind) in enumerate(kinds):
                    values = np.zeros(len(times), np.int64 if kind == "long" else np.float64)
                    values[heads] = [own[k] for own, _ in found]
                    columns.append(pa.array(values, arrow[kind]))
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "unit", "times", *(n for n, _ in kinds)])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return numbered.mapInArrow(run, f"row long, doc_id long, unit string, times long, {fields}")


def look_up(rows: DataFrame, table: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """(doc_id, *totals) per document from :func:`read_documents`, with the
    columns of ``table`` (unit, ...) for its units, null where missing."""
    found = rows.join(table, "unit", "left")
    return found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(c.alias(n) for n, c in totals.items())).drop("row")
