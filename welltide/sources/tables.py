"""Readers for the landed tables, always with their fixed schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from welltide.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def folder_state(spark: SparkSession, tables_dir: str) -> tuple:
    """Where the tables lie and the size and time of each, which differ once a table has been replaced."""
    path = spark._jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(path))
    return fs.makeQualified(path).toString(), *tables


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table under ``tables_dir`` with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "well_declarations")


def benchmark_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark_prices")


def price_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_pages")


def operator_groups_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "operator_groups")


def area_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "area_shapes")


def source_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_catalog")


def membership_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "membership_revisions")


def annual_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "annual_files")


def month_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "month_deliveries")


def monitor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monitor_runs")
