"""Release files: mart export, delivery shards and their verified read-back, prices, CSV reports.

Every writer refuses to overwrite (``errorifexists``) and writes its manifest
last, so a present manifest means complete files.  Manifests hold per-file
byte counts and SHA-256 digests computed on the executors.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.operators.valuation import with_price_validity
from welltide.sources.files import file_hashes, folder_digest

# Fields that describe an entity within its dimension; the basin rows drop them.
ENTITY_ONLY_FIELDS = ["volume_rank", "top5_share_pct", "yoy_top5_share_pct", "top5_share_yoy_pp",
                      "yoy_contribution_selected", "yoy_rest_rate_delta"]
RELEASE_ORDER = ["fluid", "dimension", "entity_id", "periodo"]


def release_rows(mart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(basin rows, entity rows) as released: unvalued rows relabelled, area provenance cleared."""
    relabel = F.when(F.col("estimated_value_usd").isNull(), F.lit("unavailable")).otherwise(F.col("valuation_method"))
    m = mart.withColumn("valuation_method", relabel)
    basin = m.filter(F.col("dimension") == "basin").drop(*ENTITY_ONLY_FIELDS)
    prov_type = mart.schema["legal_operator_provenance"].dataType
    entities = m.filter(F.col("dimension") != "basin").withColumn(
        "legal_operator_provenance",
        F.when(F.col("dimension") == "area", F.lit(None).cast(prov_type)).otherwise(F.col("legal_operator_provenance")))
    return basin, entities


def _write_json(df: DataFrame, folder: str, compression: str | None = None,
                partition_by: list[str] | None = None) -> None:
    w = df.write.mode("errorifexists").option("ignoreNullFields", "false")
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(folder)


def _write_manifest(spark: SparkSession, folder: str, manifest: dict) -> None:
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True, default=str),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(os.path.join(folder, "_manifest"))


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """The manifest of a release folder; fails if its writer has not finished."""
    return json.loads(spark.read.text(os.path.join(folder, "_manifest")).first()[0])


def release_export(mart: DataFrame, folder: str) -> DataFrame:
    """Write basin and entity release rows as sorted JSON; return the per-file manifest.

    The sort is a range-partitioned global sort, so files are ordered without
    a single-task bottleneck.
    """
    spark = mart.sparkSession
    basin, entities = release_rows(mart)
    counts = {}
    for name, df in (("basin", basin), ("entities", entities)):
        _write_json(df.orderBy(*RELEASE_ORDER), os.path.join(folder, name))
        counts[name] = spark.read.text(os.path.join(folder, name)).count()
    hashes = file_hashes(spark, folder, "*.json")
    d = folder_digest(hashes).collect()[0]
    _write_manifest(spark, folder, {"rows": counts, "sha256": d["digest"], "bytes": d["bytes"], "files": d["files"]})
    return hashes.withColumn("release_sha256", F.lit(d["digest"]))


def delivery_shards(mart: DataFrame, folder: str, n: int = 5) -> DataFrame:
    """An overview shard (basin plus the top n) and gzip shards per fluid and dimension.

    Returns one manifest row per shard: shard name, rows, bytes and SHA-256
    over its files.
    """
    spark = mart.sparkSession
    basin, entities = release_rows(mart)
    overview = basin.unionByName(entities.filter(F.col("volume_rank") <= n), allowMissingColumns=True)
    _write_json(overview.orderBy(*RELEASE_ORDER), os.path.join(folder, "overview"), "gzip")
    _write_json(entities.repartition("fluid", "dimension").sortWithinPartitions("entity_id", "periodo"),
                os.path.join(folder, "detail"), "gzip", ["fluid", "dimension"])
    hashes = file_hashes(spark, folder, "*.json.gz").withColumn(
        "shard", F.when(F.col("file").startswith("overview"), F.lit("overview"))
        .otherwise(F.regexp_extract("file", r"detail/fluid=([^/]+)/dimension=([^/]+)/", 0)))
    rows = (overview.select(F.lit("overview").alias("shard"))
            .unionByName(entities.select(F.concat(F.lit("detail/fluid="), "fluid", F.lit("/dimension="), "dimension",
                                                  F.lit("/")).alias("shard")))
            .groupBy("shard").agg(F.count(F.lit(1)).alias("rows")))
    per_shard = hashes.groupBy("shard").agg(
        F.sum("bytes").alias("bytes"),
        F.sha2(F.array_join(F.array_sort(F.collect_list(F.concat_ws(" ", "file", "sha256"))), "\n"), 256)
        .alias("sha256"))
    manifest = per_shard.join(rows, "shard", "left")
    _write_manifest(spark, folder, {"shards": [r.asDict() for r in manifest.collect()]})
    return manifest


def verified_shard_scan(spark: SparkSession, folder: str, manifest: DataFrame, schema) -> tuple[DataFrame, DataFrame]:
    """Read shards whose bytes, hash and row count match the manifest.

    Returns (detail rows of verified shards, check table).  The check table
    has one row per shard with ``verified`` and, for the overview, whether
    every overview row reappears unchanged in the detail (``exceptAll``).
    """
    hashes = file_hashes(spark, folder, "*.json.gz").withColumn(
        "shard", F.when(F.col("file").startswith("overview"), F.lit("overview"))
        .otherwise(F.regexp_extract("file", r"detail/fluid=([^/]+)/dimension=([^/]+)/", 0)))
    now = hashes.groupBy("shard").agg(
        F.sum("bytes").alias("bytes_now"),
        F.sha2(F.array_join(F.array_sort(F.collect_list(F.concat_ws(" ", "file", "sha256"))), "\n"), 256)
        .alias("sha_now"))
    detail = spark.read.schema(schema).json(os.path.join(folder, "detail"))
    overview = spark.read.schema(schema).json(os.path.join(folder, "overview"))
    rows_now = (overview.select(F.lit("overview").alias("shard"))
                .unionByName(detail.select(F.concat(F.lit("detail/fluid="), "fluid", F.lit("/dimension="),
                                                    "dimension", F.lit("/")).alias("shard")))
                .groupBy("shard").agg(F.count(F.lit(1)).alias("rows_now")))
    check = manifest.join(now, "shard", "left").join(rows_now, "shard", "left").withColumn(
        "verified", F.coalesce((F.col("bytes") == F.col("bytes_now")) & (F.col("sha256") == F.col("sha_now"))
                               & (F.col("rows") == F.col("rows_now")), F.lit(False)))
    cols = [c for c in schema.fieldNames() if c not in ("fluid", "dimension")]
    ov_entities = overview.filter(F.col("dimension") != "basin").select(*cols, "fluid", "dimension")
    missing = ov_entities.exceptAll(detail.select(*cols, "fluid", "dimension"))
    overview_ok = missing.agg((F.count(F.lit(1)) == 0).alias("overview_in_detail"))
    check = check.join(F.broadcast(overview_ok.withColumn("shard", F.lit("overview"))), "shard", "left")
    ok_shards = check.filter("verified").select("shard")
    verified = detail.withColumn("shard", F.concat(F.lit("detail/fluid="), "fluid", F.lit("/dimension="),
                                                   "dimension", F.lit("/"))).join(
        F.broadcast(ok_shards), "shard", "left_semi").drop("shard")
    return verified, check


def row_digest(*cols: str) -> Column:
    """Stable digest of a row's canonical content (equal rows, equal digests)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def price_export(prices: DataFrame) -> DataFrame:
    """Both price series: product-months with exactly one benchmark row, that row valid."""
    p = with_price_validity(prices).filter((F.col("key_rows") == 1) & F.col("price_valid"))
    cols = ["product", "periodo", "benchmark", "price", "price_unit", "energy_basis", "snapshot_id"]
    return p.select(*cols, row_digest(*cols).alias("row_digest"))


def write_price_export(export: DataFrame, folder: str, release_folder: str) -> dict:
    """Write the price export sorted by product and month, with a digest over all rows.

    The manifest also names the release in ``release_folder`` by its digest,
    so that prices can't be paired with another release.
    """
    spark = export.sparkSession
    release_sha256 = read_manifest(spark, release_folder)["sha256"]
    _write_json(export.orderBy("product", "periodo"), os.path.join(folder, "prices"))
    d = export.agg(F.sha2(F.array_join(F.array_sort(F.collect_list("row_digest")), "\n"), 256).alias("d"),
                   F.count(F.lit(1)).alias("n")).collect()[0]
    manifest = {"rows_sha256": d["d"], "rows": d["n"], "release_sha256": release_sha256}
    _write_manifest(spark, folder, manifest)
    return manifest


# Report headers carry their units; gas is reported in cubic metres.
def report_headers(fluid: str) -> dict[str, str]:
    unit = "bbl" if fluid == "oil" else "m3"
    return {"entity_id": "entity_id", "period": "period", "volume": f"volume_{unit}",
            "selected": f"selected_{unit}", "share_pct": "share_pct", "productive_wells": "productive_wells",
            "comparison_base": "comparison_base", "base_value": f"base_value_{unit}",
            "delta": f"delta_{unit}", "pct": "pct"}


def write_operator_report(report: DataFrame, folder: str, fluid: str = "oil") -> None:
    """One CSV per entity with unit-bearing headers; NULL written as an empty field."""
    h = report_headers(fluid)
    out = report.select(*[F.col(k).alias(v) for k, v in h.items()]).withColumn("entity", F.col("entity_id"))
    (out.repartition("entity").sortWithinPartitions("period").write.mode("errorifexists")
     .option("header", "true").option("nullValue", "").option("emptyValue", "")
     .partitionBy("entity").csv(folder))


def write_fluid_reports(report: DataFrame, folder: str, month: str, with_unit: dict[str, str]) -> None:
    """One CSV per fluid, months ascending, NULL as an empty field.

    ``with_unit`` names the columns whose header carries the fluid's volume
    unit, as a pattern such as ``volume_{unit}``.  A report has one row per
    month, so a single file holds it.
    """
    for fluid, unit in (("oil", "bbl"), ("gas", "m3")):
        rows = report.where(F.col("fluid") == fluid).coalesce(1).sortWithinPartitions(month)
        (rows.select(*[F.col(c).alias(with_unit.get(c, c).format(unit=unit)) for c in report.columns])
         .write.mode("errorifexists").option("header", "true").option("nullValue", "").option("emptyValue", "")
         .csv(os.path.join(folder, fluid)))
