"""Session-level helpers: the shared checkpoint folder, scratch tables and
size-checked broadcasts.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which writes
to the folder the cluster names in ``spark.checkpoint.dir``. Stored tables
that a job creates for itself (progress of a restartable run, stores that
receive upserts) also go under that folder, because it is the one location
every executor and the driver are guaranteed to share.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a table may hold to be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the SparkContext if one was set there, else from the
    ``spark.checkpoint.dir`` setting. A local-mode session without either gets
    a fresh folder on the local disk; on a cluster neither being set is an
    error, because a machine-local folder would not survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if sc.master.startswith("local"):
        # In local mode the driver's own disk is the whole cluster's storage.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratepath-checkpoints-"))
        return sc._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder shared by "
        "the whole cluster before running iterative or stored-table jobs."
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for a job's own tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ratepath-{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage.

    The result keeps the partitioning of ``df``, so a table hash-partitioned
    on a key stays co-partitioned with later joins and aggregates on it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only when its row count is
    checked to be at most ``max_rows``; otherwise a shuffled join.

    ``small`` should already be materialized (see :func:`checkpointed`), so
    counting it costs one cheap scan.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder that holds ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem object and Path for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty if the folder does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a file of a few lines, None if there is no such file."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a file of a few lines, or put it in the place of the one at
    ``path`` in a single step."""
    sc = spark.sparkContext
    fs, jpath = hadoop_fs(spark, path)
    written = sc._jvm.org.apache.hadoop.fs.Path(f"{path}-{uuid.uuid4().hex}")
    stream = fs.create(written)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename = getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename")
    how = sc._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(written), fs.makeQualified(jpath), how)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself created earlier in the
    same run and no longer reads."""
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)


def bucketed_table(
    df: DataFrame, path: str, keys: list[str], buckets: int, aligned: bool = False
) -> DataFrame:
    """Write ``df`` at ``path`` bucketed by ``keys`` and return it read back.

    Rows are first sent to one task per bucket, so that there is one file per
    bucket and not one per task and bucket. ``aligned`` leaves that out for
    frames that already have those partitions.

    Joins and aggregates on ``keys`` then read it without a shuffle. The
    catalog entry that carries the bucketing is dropped at once; the frame
    already read keeps the files and their bucketing."""
    spark = df.sparkSession
    name = f"ratepath_{uuid.uuid4().hex}"
    if not aligned:
        df = df.repartition(buckets, *keys)
    df.write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return table
