"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every welltide job relies on: UTC session clock, ANSI arithmetic,
# adaptive execution (runtime coalescing, skew splitting, size-checked
# broadcasts) and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Rows that one task sorts: some 120 MB of the widest table.
ROWS_PER_TASK = 250_000


def build_session(master: str | None = None, app_name: str = "welltide",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the welltide defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for tables that jobs stage between steps.

    It is the one named by ``spark.checkpoint.dir``, which on a cluster is a
    shared store every executor can read.  A session without that setting
    uses its checkpoint folder or else a folder in the warehouse, which
    executors share as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return path or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_staged")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` where none is set.

    ``spark.checkpoint.dir`` itself can only be set when the session is built.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current or fallback)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint root and read it back.

    This cuts lineage so that a table used by several downstream plans is
    computed once and survives the loss of executors.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's output under :func:`checkpoint_root`."""
    return scratch_path(spark, name)


def stage_table(df: DataFrame, name: str = "staged") -> DataFrame:
    """Materialise a table that several branches of one plan read.

    The rows are written once to the shared folder as Parquet and read back:
    lineage is cut, so later stages (and retries after a lost executor) read
    the written rows, and the input is computed once (an eager RDD checkpoint
    would compute it twice).
    """
    return materialize(df, name)


def tasks_for(df: DataFrame) -> int:
    """Into how many tasks to shuffle the rows of ``df``, so that each can sort its share in memory.

    Spark merges small tasks of a shuffle by itself but never adds any to
    ``spark.sql.shuffle.partitions``, so with more rows every task would grow
    and spill.
    """
    return _tasks(df.sparkSession, df.count())


def _tasks(spark: SparkSession, rows: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def repartition_by_range(df: DataFrame, *keys: str, shared: Sequence[list[str]] = ()) -> DataFrame:
    """Shuffle rows into ranges of ``keys``, in at least as many tasks as :func:`tasks_for` asks for.

    Each list in ``shared`` names columns, other than keys, whose values many
    rows share, such as an operator's id and name.  Where there are more rows
    than one task sorts, their combinations are numbered, only the numbers are
    shuffled, and the values are joined back afterwards.
    """
    rows, columns = df.count(), df.columns
    tasks = _tasks(df.sparkSession, rows)
    numbered = {f"_shared{i}": names for i, names in enumerate(shared)} if rows > ROWS_PER_TASK else {}
    combinations = {number: stage_table(df.select(*names).distinct().withColumn(number, F.monotonically_increasing_id()), "shared-values")
                    for number, names in numbered.items()}
    for number, names in numbered.items():
        c = combinations[number]
        same = reduce(and_, [df[n].eqNullSafe(c[n]) for n in names])
        df = df.join(c, same).select(*[df[n] for n in df.columns if n not in names], c[number])
    more = tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartitionByRange(tasks, *keys) if more else df.repartitionByRange(*keys)
    for number, c in combinations.items():
        df = df.join(c, number)
    return df.select(*columns)


def stage_bucketed(df: DataFrame, name: str, keys: list[str], buckets: int | None = None) -> DataFrame:
    """Write a table to the shared folder in buckets by ``keys`` and read it back.

    Two tables staged by the same keys in equally many buckets join on these
    without being shuffled again.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex}"
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).format("parquet")
     .option("path", scratch_path(spark, name)).saveAsTable(table))
    return spark.table(table)
