"""File checks shared by the sinks: content hashes, byte counts and bundle digests.

``file_hashes`` reads each written file whole with the ``binaryFile`` source,
one file per row, so it suits release files, which grow with entities and
months.  Files that grow with the declarations are checked line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_hashes(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """One row per data file under ``folder``: relative path, bytes and SHA-256."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.regexp_replace("path", "^.*?" + folder.rstrip("/").split("/")[-1] + "/", "").alias("file"),
                        F.col("length").alias("bytes"), F.sha2("content", 256).alias("sha256"))


def lines_digest(lines: DataFrame) -> DataFrame:
    """SHA-256 over the number of lines and sums of their hashes, and the bytes of all lines.

    The order of the lines and their files doesn't matter, so large files are
    read in splits.  ``lines`` has the column value.
    """
    # Sums of 28-bit slices fit a long for 2**35 lines.
    hashes = [F.xxhash64(F.lit(salt), "value") for salt in range(4)]
    slices = [F.shiftrightunsigned(h, by).bitwiseAND((1 << 28) - 1) for h in hashes for by in (0, 36)]
    return lines.agg(F.sha2(F.concat_ws(":", F.count(F.lit(1)), *[F.coalesce(F.sum(s), F.lit(0)) for s in slices]), 256).alias("digest"),
                     F.coalesce(F.sum(F.octet_length("value") + F.lit(1)), F.lit(0)).alias("bytes"))


def folder_digest(hashes: DataFrame) -> DataFrame:
    """SHA-256 over the sorted file hashes (bounded by the number of files)."""
    return hashes.agg(F.sha2(F.array_join(F.array_sort(F.collect_list(F.concat_ws(" ", "file", "sha256"))), "\n"),
                             256).alias("digest"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("files"))
