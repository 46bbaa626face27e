"""Published tables: a folder whose current version readers find by the folder alone.

Each write goes to a version folder of its own.  Numbered pointer files in
``_current`` say which version counts: the highest number wins.  A writer
claims the number after the one it started from by renaming its pointer into
place, which fails if another writer was faster; that writer's version then
stays unpublished, and nothing is overwritten or removed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_POINTERS = "_current"


class PublishedMeanwhile(RuntimeError):
    """Another writer published a version of the table after this one had started."""


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def current_number(spark: SparkSession, folder: str) -> int:
    """How many versions were published so far; writers start from it."""
    pointers = _path(spark, os.path.join(folder, _POINTERS))
    fs = pointers.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(pointers):
        return 0
    return max([int(s.getPath().getName()) for s in fs.listStatus(pointers) if s.getPath().getName().isdigit()], default=0)


def current_version(spark: SparkSession, folder: str) -> str:
    """Path of the version that counts now."""
    number = current_number(spark, folder)
    if not number:
        raise FileNotFoundError(f"no version of {folder} is published")
    version = spark.read.text(os.path.join(folder, _POINTERS, f"{number:012d}"), wholetext=True).first()[0]
    return os.path.join(folder, version)


def new_version(folder: str) -> str:
    """A path for the next version's data."""
    return os.path.join(folder, f"version={uuid.uuid4().hex}")


def publish_version(spark: SparkSession, folder: str, version: str, after: int) -> None:
    """Make ``version``, a path from :func:`new_version`, the current one, unless a number above ``after`` exists."""
    target = _path(spark, os.path.join(folder, _POINTERS, f"{after + 1:012d}"))
    pointer = _path(spark, os.path.join(folder, _POINTERS, f"_{os.path.basename(version)}"))
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    out = pointer.getFileSystem(conf).create(pointer, False)
    out.write(bytearray(os.path.basename(version).encode()))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        if current_number(spark, folder) > after:
            raise PublishedMeanwhile(f"{folder} has a newer version than number {after}")
        context.rename(context.makeQualified(pointer), context.makeQualified(target), options)
    except Exception as e:
        if "FileAlreadyExists" in str(e):
            raise PublishedMeanwhile(f"{folder} has a newer version than number {after}") from e
        raise


def publish(df: DataFrame, folder: str, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write ``df`` as the table's next version and return its rows as written.

    ``check`` gets the written rows and raises an error if they must not be
    published; the version before then stays current.
    """
    spark = df.sparkSession
    after, version = current_number(spark, folder), new_version(folder)
    df.write.mode("errorifexists").parquet(version)
    written = spark.read.schema(df.schema).parquet(version)
    if check:
        check(written)
    publish_version(spark, folder, version, after)
    return written


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the current version."""
    return spark.read.parquet(current_version(spark, folder))
