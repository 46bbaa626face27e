"""Rollups of the well-month fact: operator and area months, dimensions, headline.

All are hash aggregations with map-side partial aggregation, so a hot
operator (one legal id may hold a tenth of all rows) is reduced before the
shuffle.  Wells of a month are its rows less the few repeats; the dimensions
count wells by bitmaps that each task builds for a range of well numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from welltide import config as C
from welltide.functions import columns as X
from welltide.operators.fact import WELL_MONTH_FACT_CTE as _FACT
from welltide.operators.fact import repeated_wells


def _period_fields() -> list:
    return [F.year("periodo").cast("bigint").alias("anio"),
            F.month("periodo").cast("bigint").alias("mes"),
            X.days_in_month("periodo").alias("days_in_month")]


_SUMS = ("prod_pet_m3", "prod_gas_km3", "prod_agua_m3", "tef")


def _months(fact: DataFrame, key: str, name: str) -> DataFrame:
    """Monthly totals of each ``key``: first per operator and name, by hash, then over these; wells are rows less their repeats."""
    oil = X.is_positive("prod_pet_m3")
    parts = fact.groupBy(*dict.fromkeys((key, name, "periodo", "idempresa"))).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.lit(1)).alias("wells"), F.count_if(oil).alias("oil_wells"),
        F.sum(X.exact_decimal("prod_pet_m3")).alias("exact_oil"), *[F.sum(c).alias(c) for c in _SUMS],
        F.max("source_batched_at").alias("source_batched_at"), F.max("fecha_data").alias("fecha_data"))
    repeats = repeated_wells(fact, key, oil.alias("oil")).groupBy(key, "periodo", "idpozo").agg(
        (1 - F.count(F.lit(1))).alias("wells"), (1 - F.greatest(F.count_if("oil"), F.lit(1))).alias("oil_wells"))
    return parts.unionByName(repeats.drop("idpozo"), allowMissingColumns=True).groupBy(key, "periodo").agg(
        F.max(name).alias(name), F.sum("rows").alias("well_month_row_count"), F.sum("wells").alias("well_count"),
        F.size(F.collect_set("idempresa")).cast("bigint").alias("company_count"),
        F.sum("oil_wells").alias("wells_with_oil"), F.sum("exact_oil").alias("exact_oil"),
        *[F.sum(c).alias("tef_sum" if c == "tef" else c) for c in _SUMS],
        F.max("source_batched_at").alias("source_batched_at_max"), F.max("fecha_data").alias("fecha_data_max"))


COMPANY_MONTH_COLUMNS = ["well_month_row_count", "well_count", "wells_with_oil", "prod_pet_m3", "prod_gas_km3", "prod_agua_m3",
                         "tef_sum", "source_batched_at_max", "fecha_data_max"]
AREA_MONTH_COLUMNS = [*COMPANY_MONTH_COLUMNS[:2], "company_count", *COMPANY_MONTH_COLUMNS[2:]]


def company_month(fact: DataFrame) -> DataFrame:
    """Per legal operator and month: rows, distinct and oil-producing wells, volume sums."""
    return _months(fact, "idempresa", "empresa").select("idempresa", "periodo", *_period_fields(), "empresa", *COMPANY_MONTH_COLUMNS)


def area_month(fact: DataFrame) -> DataFrame:
    """Per concession area and month, as :func:`company_month` plus distinct companies."""
    return _months(fact, "idareapermisoconcesion", "areapermisoconcesion").select(
        "idareapermisoconcesion", "periodo", *_period_fields(), "areapermisoconcesion", *AREA_MONTH_COLUMNS)


def _dimension(fact: DataFrame, key: str, name: str) -> DataFrame:
    """One row per ``key``; its name is that of the latest month with one, ties to the smallest (binary) name."""
    latest = F.when(F.col(name).isNotNull(), F.struct((-X.month_index("periodo")).alias("month"), F.col(name).alias("name")))
    parts = fact.groupBy(key, X.well_range().alias("well_range")).agg(
        F.min(latest).alias("latest"), F.bitmap_count(X.well_bitmap()).alias("wells"), F.collect_set("idempresa").alias("companies"),
        F.min("periodo").alias("first_periodo"), F.max("periodo").alias("last_periodo"))
    return parts.groupBy(key).agg(
        F.min("latest")["name"].alias(name), F.sum("wells").alias("well_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("companies")))).cast("bigint").alias("company_count"),
        F.min("first_periodo").alias("first_periodo"), F.max("last_periodo").alias("last_periodo"))


def dim_company(fact: DataFrame) -> DataFrame:
    """One row per legal operator: latest declared name, distinct wells, first and last month."""
    return _dimension(fact, "idempresa", "empresa").drop("company_count")


def dim_area(fact: DataFrame) -> DataFrame:
    """One row per concession area: latest name, distinct wells and companies, month range."""
    return _dimension(fact, "idareapermisoconcesion", "areapermisoconcesion")


def headline_rate(fact: DataFrame) -> DataFrame:
    """Basin oil rate per calendar day and per producing day for the fact's latest month.

    The fact is already cut at the accepted window's end, so its latest month
    is the cutoff.  The monthly aggregate is tiny; the top-1 is a global
    ordered limit over at most one row per month.
    """
    monthly = fact.groupBy("periodo").agg(
        F.sum("prod_pet_m3").alias("prod_pet_m3"),
        F.sum("tef").alias("tef_sum"),
        F.count(F.lit(1)).alias("well_month_row_count"),
        F.max("source_batched_at").alias("source_batched_at_max"),
        F.max("fecha_data").alias("fecha_data_max"))
    latest = monthly.orderBy(F.col("periodo").desc()).limit(1)
    rate = F.col("prod_pet_m3") / X.days_in_month("periodo")
    productivity = F.try_divide(F.col("prod_pet_m3"), F.when(F.col("tef_sum") != 0, F.col("tef_sum")))
    return latest.select(
        "periodo", *_period_fields(), "prod_pet_m3", "tef_sum", "well_month_row_count",
        rate.alias("rate_m3_per_day"),
        (rate * F.lit(C.OIL_BBL_PER_M3)).alias("rate_bbl_per_day"),
        productivity.alias("productivity_m3_per_day"),
        (productivity * F.lit(C.OIL_BBL_PER_M3)).alias("productivity_bbl_per_day"),
        "source_batched_at_max", "fecha_data_max")


def check_headline_at_cutoff(headline: DataFrame, window: C.Window = C.DEFAULT_WINDOW) -> None:
    """Fail when the headline is not exactly one row at the window end."""
    rows = headline.select("periodo").collect()
    if len(rows) != 1 or rows[0]["periodo"] != window.end:
        raise ValueError(f"headline month {[r['periodo'] for r in rows]} differs from the cutoff {window.end}")


def monthly_leaderboard(fact: DataFrame) -> DataFrame:
    """Company-month and area-month rows numbered by month and oil, both descending.

    The ordinal is a global order within each kind, so it is a window over the
    kind; the input is one row per entity-month (already aggregated), which
    bounds it by entities x months rather than by the raw data.  Oil compares
    by its exact total, NaN and NULL last.
    """
    both = reduce(DataFrame.unionByName, [
        _months(fact, key, name).select(F.lit(kind).alias("kind"), F.col(key).alias("entity_id"), "periodo", "prod_pet_m3",
                                        "well_count", "exact_oil")
        for kind, key, name in (("company", "idempresa", "empresa"), ("area", "idareapermisoconcesion", "areapermisoconcesion"))])
    missing = F.coalesce(F.isnan("prod_pet_m3"), F.lit(True))
    oil = both.withColumn("oil", F.when(~missing, F.col("prod_pet_m3")))
    w = W.partitionBy("kind").orderBy(F.col("periodo").desc(), *X.descending("oil", "exact_oil")[:2],
                                      F.when(~missing, F.col("exact_oil")).desc_nulls_last(), F.col("entity_id").asc_nulls_last())
    return oil.withColumn("ordinal", F.row_number().over(w).cast("bigint")).drop("oil", "exact_oil")


def approx_distinct_wells(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct and oil-producing wells per operator-month.

    Unlike an exact distinct count this needs no (group, well) shuffle: each
    partition builds a fixed-size sketch and only sketches are shuffled.
    """
    return fact.groupBy("idempresa", "periodo").agg(
        F.approx_count_distinct("idpozo", rsd).alias("approx_wells"),
        F.approx_count_distinct(F.when(X.is_positive("prod_pet_m3"), F.col("idpozo")), rsd)
        .alias("approx_wells_with_oil"))


# DuckDB statements of the rollups over the fact CTE, for cross-checking.
COMPANY_MONTH_SQL = "WITH " + _FACT + """
SELECT idempresa, periodo, CAST(year(periodo) AS BIGINT) AS anio, CAST(month(periodo) AS BIGINT) AS mes,
       CAST(day(last_day(periodo)) AS BIGINT) AS days_in_month, max(empresa) AS empresa,
       count(*) AS well_month_row_count, count(DISTINCT idpozo) AS well_count,
       count(DISTINCT CASE WHEN prod_pet_m3 > 0 AND NOT lower(CAST(prod_pet_m3 AS VARCHAR)) IN ('nan', '-nan') THEN idpozo END) AS wells_with_oil,
       sum(prod_pet_m3) AS prod_pet_m3, sum(prod_gas_km3) AS prod_gas_km3, sum(prod_agua_m3) AS prod_agua_m3,
       sum(tef) AS tef_sum, max(source_batched_at) AS source_batched_at_max, max(fecha_data) AS fecha_data_max
FROM fact GROUP BY idempresa, periodo"""

AREA_MONTH_SQL = "WITH " + _FACT + """
SELECT idareapermisoconcesion, periodo, CAST(year(periodo) AS BIGINT) AS anio,
       CAST(month(periodo) AS BIGINT) AS mes, CAST(day(last_day(periodo)) AS BIGINT) AS days_in_month,
       max(areapermisoconcesion) AS areapermisoconcesion,
       count(*) AS well_month_row_count, count(DISTINCT idpozo) AS well_count,
       count(DISTINCT idempresa) AS company_count,
       count(DISTINCT CASE WHEN prod_pet_m3 > 0 AND NOT lower(CAST(prod_pet_m3 AS VARCHAR)) IN ('nan', '-nan') THEN idpozo END) AS wells_with_oil,
       sum(prod_pet_m3) AS prod_pet_m3, sum(prod_gas_km3) AS prod_gas_km3, sum(prod_agua_m3) AS prod_agua_m3,
       sum(tef) AS tef_sum, max(source_batched_at) AS source_batched_at_max, max(fecha_data) AS fecha_data_max
FROM fact GROUP BY idareapermisoconcesion, periodo"""

DIM_COMPANY_SQL = "WITH " + _FACT + """
, latest AS (
  SELECT idempresa, max(periodo) AS p FROM fact WHERE empresa IS NOT NULL GROUP BY idempresa
)
SELECT f.idempresa,
       (SELECT min(x.empresa) FROM fact x, latest l
         WHERE x.idempresa IS NOT DISTINCT FROM f.idempresa AND l.idempresa IS NOT DISTINCT FROM f.idempresa
           AND x.periodo = l.p AND x.empresa IS NOT NULL) AS empresa,
       count(DISTINCT idpozo) AS well_count, min(periodo) AS first_periodo, max(periodo) AS last_periodo
FROM fact f GROUP BY f.idempresa"""

DIM_AREA_SQL = "WITH " + _FACT + """
, latest AS (
  SELECT idareapermisoconcesion, max(periodo) AS p FROM fact
  WHERE areapermisoconcesion IS NOT NULL GROUP BY idareapermisoconcesion
)
SELECT f.idareapermisoconcesion,
       (SELECT min(x.areapermisoconcesion) FROM fact x, latest l
         WHERE x.idareapermisoconcesion IS NOT DISTINCT FROM f.idareapermisoconcesion
           AND l.idareapermisoconcesion IS NOT DISTINCT FROM f.idareapermisoconcesion
           AND x.periodo = l.p AND x.areapermisoconcesion IS NOT NULL) AS areapermisoconcesion,
       count(DISTINCT idpozo) AS well_count, count(DISTINCT idempresa) AS company_count,
       min(periodo) AS first_periodo, max(periodo) AS last_periodo
FROM fact f GROUP BY f.idareapermisoconcesion"""

HEADLINE_RATE_SQL = "WITH " + _FACT + """
, m AS (
  SELECT periodo, sum(prod_pet_m3) AS prod_pet_m3, sum(tef) AS tef_sum, count(*) AS well_month_row_count,
         max(source_batched_at) AS source_batched_at_max, max(fecha_data) AS fecha_data_max
  FROM fact GROUP BY periodo
)
SELECT periodo, CAST(year(periodo) AS BIGINT) AS anio, CAST(month(periodo) AS BIGINT) AS mes,
       CAST(day(last_day(periodo)) AS BIGINT) AS days_in_month, prod_pet_m3, tef_sum, well_month_row_count,
       prod_pet_m3 / day(last_day(periodo)) AS rate_m3_per_day,
       prod_pet_m3 / day(last_day(periodo)) * 6.28981077::DOUBLE AS rate_bbl_per_day,
       CASE WHEN tef_sum <> 0 THEN prod_pet_m3 / tef_sum END AS productivity_m3_per_day,
       CASE WHEN tef_sum <> 0 THEN prod_pet_m3 / tef_sum * 6.28981077::DOUBLE END AS productivity_bbl_per_day,
       source_batched_at_max, fecha_data_max
FROM m WHERE periodo = (SELECT max(periodo) FROM m)"""

MONTHLY_LEADERBOARD_SQL = COMPANY_MONTH_SQL.replace("\nSELECT idempresa, periodo,", "\n, cm AS (SELECT idempresa, periodo,", 1) \
    .replace("FROM fact GROUP BY idempresa, periodo", "FROM fact GROUP BY idempresa, periodo)", 1) + """
, am AS (SELECT idareapermisoconcesion, periodo, sum(prod_pet_m3) AS prod_pet_m3, count(DISTINCT idpozo) AS well_count
         FROM fact GROUP BY idareapermisoconcesion, periodo)
, both_kinds AS (
  SELECT 'company' AS kind, idempresa AS entity_id, periodo, prod_pet_m3, well_count FROM cm
  UNION ALL SELECT 'area', idareapermisoconcesion, periodo, prod_pet_m3, well_count FROM am
)
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY periodo DESC,
          CASE WHEN lower(CAST(prod_pet_m3 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE round(prod_pet_m3, 9) END
            DESC NULLS LAST, entity_id ASC NULLS LAST) AS ordinal
FROM both_kinds"""
