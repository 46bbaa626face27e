"""Versioned state folders for streaming jobs.

A job writes each micro-batch's new data under a fresh version folder and
then commits a small JSON manifest naming the current folder of every piece
of state.  The manifest is written to a temporary name and renamed into
place last, so a batch that dies midway leaves the previous version current
and a replayed batch (whose manifest exists) is skipped.  Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession


def _path(spark: SparkSession, p: str):
    return spark._jvm.org.apache.hadoop.fs.Path(p)


def exists(spark: SparkSession, path: str) -> bool:
    p = _path(spark, path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def manifest_path(state_dir: str, batch_id: int) -> str:
    return os.path.join(state_dir, "_manifests", f"{batch_id:012d}.json")


def current_manifest(spark: SparkSession, state_dir: str) -> tuple[int, dict]:
    """The newest committed manifest: (batch id, content); (-1, {}) before the first batch."""
    folder = os.path.join(state_dir, "_manifests")
    if not exists(spark, folder):
        return -1, {}
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
               .select("path").collect())
    if not listing:
        return -1, {}
    newest = max(listing, key=lambda r: r["path"])["path"]
    batch = int(os.path.basename(newest).split(".")[0])
    text = spark.read.text(newest, wholetext=True).collect()[0][0]
    return batch, json.loads(text)


def commit_manifest(spark: SparkSession, state_dir: str, batch_id: int, manifest: dict) -> None:
    """Write the manifest under a temporary folder, then rename its file into place."""
    tmp = manifest_path(state_dir, batch_id) + ".tmp"
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "errorifexists").text(tmp)
    src = _path(spark, tmp)
    fs = src.getFileSystem(spark._jsc.hadoopConfiguration())
    part = [s.getPath() for s in fs.listStatus(src) if s.getPath().getName().startswith("part-")][0]
    fs.rename(part, _path(spark, manifest_path(state_dir, batch_id)))
