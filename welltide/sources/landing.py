"""Landing of raw declarations: contract validation, typed partitioned table, receipt, NDJSON.

A landing run never modifies an earlier run: each run writes a new version
folder under the table folder, a receipt and, last, the pointer that makes the
version current.  A run that fails midway leaves the previous version current.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from welltide.functions import columns as X
from welltide.sources.files import lines_digest
from welltide.sources.published import current_number, current_version, new_version, publish_version
from welltide.sources.schemas import DECLARATIONS, DECLARATION_COLUMNS


def _non_finite(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & (F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def rejection_reasons() -> Column:
    """Array of the contract rules a declaration breaks (empty when it lands)."""
    return F.array_compact(F.array(
        F.when(~F.coalesce(F.col("mes").between(1, 12), F.lit(False)), F.lit("month_out_of_range")),
        F.when(F.coalesce(F.col("idpozo") <= 0, F.lit(False)), F.lit("well_id_not_positive")),
        F.when(F.col("periodo").isNotNull() & (F.year("periodo") != F.col("anio")), F.lit("year_mismatch")),
        *[F.when(_non_finite(c), F.lit(f"non_finite_{c}")) for c in ("prod_pet", "prod_gas", "prod_agua", "tef")]))


def validate_declarations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw declarations into (landed rows unchanged, rejected rows with reasons)."""
    r = raw.withColumn("_reasons", rejection_reasons())
    landed = r.filter(F.size("_reasons") == 0).select(*DECLARATION_COLUMNS)
    rejected = r.filter(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    return landed, rejected


def land_declarations(raw: DataFrame, table_dir: str) -> dict:
    """Land valid rows partitioned by load month, rejected rows with their reasons beside them, then a receipt.

    Returns the receipt and makes the new version current.  The raw table is
    read once; Spark splits large load months between files and puts small
    ones together.  The landed row count is observed while writing and checked
    against the written table before the receipt is written.
    """
    from pyspark.sql import Observation
    spark = raw.sparkSession
    after, path = current_number(spark, table_dir), new_version(table_dir)
    version, landed = os.path.basename(path), F.col("outcome") == "landed"
    checked = raw.withColumn("reasons", rejection_reasons()).select(
        *DECLARATION_COLUMNS, "reasons", F.when(F.size("reasons") == 0, "landed").otherwise("rejected").alias("outcome"),
        F.date_format(X.business_month("_sdc_batched_at", "UTC"), "yyyy-MM").alias("load_month"))
    obs = Observation("landing")
    (checked.hint("rebalance", "outcome", "load_month").observe(obs, F.count_if(landed).alias("rows"), F.count_if(~landed).alias("rejected"))
     .write.mode("errorifexists").partitionBy("outcome", "load_month").parquet(path))
    receipt = {"version": version, "rows": int(obs.get["rows"]), "rejected": int(obs.get["rejected"])}
    written = read_landed(spark, table_dir, version).count()
    if written != receipt["rows"]:
        raise ValueError(f"landing receipt mismatch: observed {receipt['rows']} rows, table holds {written}")
    spark.createDataFrame([(json.dumps(receipt, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "errorifexists").text(os.path.join(table_dir, f"_receipt-{version}"))
    publish_version(spark, table_dir, path, after)
    return receipt


def _read_outcome(spark: SparkSession, table_dir: str, version: str | None, outcome: str) -> DataFrame:
    path = os.path.join(table_dir, version) if version else current_version(spark, table_dir)
    schema = StructType([*DECLARATIONS.fields, StructField("outcome", StringType()), StructField("reasons", ArrayType(StringType()))])
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == outcome)


def read_landed(spark: SparkSession, table_dir: str, version: str | None = None) -> DataFrame:
    """The landed rows of a version, by default the current one, in the fixed 44-column schema."""
    return _read_outcome(spark, table_dir, version, "landed").select(*DECLARATION_COLUMNS)


def read_rejected(spark: SparkSession, table_dir: str, version: str | None = None) -> DataFrame:
    """The rejected rows of a version with the reasons."""
    return _read_outcome(spark, table_dir, version, "rejected").select(*DECLARATION_COLUMNS, "reasons")


# A compressed file is read by one task, so this bounds what one task reads.
NDJSON_ROWS_PER_FILE = 250_000


def write_ndjson(landed: DataFrame, folder: str, compression: str = "none") -> dict:
    """Write rows as newline-delimited JSON, keys sorted, NULLs explicit; write and return the checksum.

    The checksum is taken from the written lines, whatever their order, and
    lies in ``_checksum`` beside them; ``compression`` (such as gzip) doesn't
    change it.  Every line repeats all keys, so large tables need compression.

    Non-finite doubles are written as NaN / Infinity / -Infinity tokens and
    read back by the same reader.
    """
    cols = sorted(landed.columns)
    (landed.select(*cols).write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("compression", compression).option("maxRecordsPerFile", NDJSON_ROWS_PER_FILE)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder))
    spark = landed.sparkSession
    lines = spark.read.text(folder)
    d = lines_digest(lines).first()
    checksum = {"sha256": d["digest"], "bytes": d["bytes"], "files": len(lines.inputFiles())}
    spark.createDataFrame([(json.dumps(checksum, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "errorifexists").text(os.path.join(folder, "_checksum"))
    return checksum


def read_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Read NDJSON back under the fixed schema, failing on any malformed line."""
    return (spark.read.schema(DECLARATIONS).option("mode", "FAILFAST").option("allowNonNumericNumbers", "true")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
            .select(*DECLARATION_COLUMNS))
