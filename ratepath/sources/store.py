"""Stored Parquet tables: staging a result once, and tables that grow by loads
of whole files or batches.

A load writes folders of its own and, last of all, the list of the files or
batches it holds. Readers take each of those from the last load that lists it.
Loading a file again therefore replaces all its rows, even by none, and a load
that was stopped halfway shows nothing and harms nothing.

A table may also be published whole, with the last load that is part of it. Its
versions are folders of their own, and one small file names the current one; it
is replaced in a single step, so readers see either the old version or the new.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepath.session import list_dir, path_exists, read_small_file, replace_small_file


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return it read back, so
    later uses read the stored rows instead of recomputing them."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def _read_loads(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The partitioned table at ``path`` with the columns of ``schema``, its
    partition column among them; without rows when nothing was written yet.
    Partition names stay the text they are."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def begin_load(spark: SparkSession, path: str) -> str:
    """The name of a new load into the tables under ``path``; names ascend."""
    return f"load={len(list_dir(spark, f'{path}/log')):08d}-{uuid.uuid4().hex}"


def write_load(rows: DataFrame, path: str, name: str, load: str) -> DataFrame:
    """Write what ``load`` adds to table ``name`` and return it read back."""
    target = f"{path}/{name}/{load}"
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def finish_load(keys: DataFrame, path: str, load: str) -> None:
    """Make ``load`` count, for the files or batches listed in ``keys``."""
    keys.write.parquet(f"{path}/log/{load}")


def read_loaded(
    spark: SparkSession, path: str, name: str, columns: str, key: str, after: str = ""
) -> DataFrame:
    """The rows of table ``name`` under ``path``, each file or batch (``key``)
    from the last finished load that listed it, if that came ``after``."""
    last = _read_loads(spark, f"{path}/log", f"{key} string, load string").groupBy(key).agg(F.max("load").alias("load"))
    last = last.where(F.col("load") > after)
    rows = _read_loads(spark, f"{path}/{name}", f"{columns}, load string")
    return rows.where(F.col("load") > after).join(last, [key, "load"], "left_semi").drop("load")


def last_load(spark: SparkSession, path: str) -> str:
    """The name of the last finished load, empty before the first."""
    done = [n for n in list_dir(spark, f"{path}/log") if path_exists(spark, f"{path}/log/{n}/_SUCCESS")]
    return max(done, default="").removeprefix("load=")


def publish(rows: DataFrame, path: str, load: str) -> None:
    """Make ``rows`` the current version of the table at ``path``, which then
    holds everything up to ``load``."""
    folder = f"version-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{folder}")
    replace_small_file(rows.sparkSession, f"{path}/current.json", json.dumps({"folder": folder, "load": load}))


def read_published(spark: SparkSession, path: str) -> tuple[DataFrame | None, str]:
    """The current version of the table at ``path`` and the last load that is
    part of it; None and an empty name before the first."""
    found = read_small_file(spark, f"{path}/current.json")
    if found is None:
        return None, ""
    current = json.loads(found)
    return spark.read.parquet(f"{path}/{current['folder']}"), current["load"]


def loaded_keys(spark: SparkSession, path: str, key: str) -> set[str]:
    """The batches loaded so far: one short value per batch, few enough for
    the driver."""
    return {r[0] for r in _read_loads(spark, f"{path}/log", f"{key} string").distinct().collect()}
