"""The in-scope, deduplicated well-month fact.

raw declarations -> scope filter -> one row per (well, year, month) -> accepted window.

The scope filter runs before deduplication so that Parquet pushdown removes
out-of-scope rows at the scan.  Rows are then shuffled once, by ranges of month
and well: equal well-months meet in one task, which keeps the first by a window,
and the kept rows already lie as they are written.  Of many rows, names and other
shared texts are shuffled as numbers, as they take most of a row.  Only these tasks sort, and
their share is bounded, as more rows make more tasks, while a task that scans
files could hold any number of wide rows.  The key is the well-month, so no
operator or area skew reaches this shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from welltide import config as C
from welltide.functions import columns as X
from welltide.session import repartition_by_range

KEY = ["idpozo", "anio", "mes"]
# The key in the order in which the fact is laid out.
LAYOUT = ["anio", "mes", "idpozo"]

# Texts that describe the operator, the place and the kind of a well.  There are few
# of them for any number of declarations.
SHARED_TEXTS = [
    ["idempresa", "empresa"],
    ["idareapermisoconcesion", "areapermisoconcesion", "idareayacimiento", "areayacimiento", "cuenca", "provincia"],
    ["formacion", "tipo_de_recurso", "sub_tipo_recurso", "formprod", "tipopozo", "tipoestado"],
]

FACT_COLUMNS = [
    "well_month_id", "idpozo", "sigla", "anio", "mes", "periodo", "days_in_month",
    "prod_pet_m3", "prod_gas_km3", "prod_agua_m3", "tef", "empresa", "idempresa", "formacion",
    "formprod", "tipo_de_recurso", "sub_tipo_recurso", "cuenca", "provincia",
    "areapermisoconcesion", "idareapermisoconcesion", "areayacimiento", "idareayacimiento",
    "tipopozo", "tipoestado", "fecha_data", "source_batched_at",
]


def in_scope(formation: str = C.SCOPE_FORMATION, resource: str = C.SCOPE_RESOURCE) -> Column:
    """Exact, case- and blank-sensitive scope predicate; NULL counts as out of scope."""
    return F.coalesce((F.col("formacion") == F.lit(formation))
                      & (F.col("tipo_de_recurso") == F.lit(resource)), F.lit(False))


def valid_grain() -> Column:
    return (F.col("idpozo").isNotNull() & F.col("anio").isNotNull() & F.col("mes").isNotNull()
            & F.col("mes").between(1, 12))


def scope_filter(raw: DataFrame, formation: str = C.SCOPE_FORMATION,
                 resource: str = C.SCOPE_RESOURCE) -> DataFrame:
    """Rows in scope with a usable key.  Bare comparisons, which drop NULL too, reach the Parquet scan."""
    return raw.filter((F.col("formacion") == formation) & (F.col("tipo_de_recurso") == resource) & valid_grain())


def with_period(df: DataFrame) -> DataFrame:
    """The landed month, or the first day of year-month when it is missing."""
    return df.withColumn("periodo", F.coalesce(F.col("periodo"), X.first_of_month("anio", "mes")))


# Final tie-break among rows still tied after amendment, batch and extraction
# time: the largest content in this order of columns, so the kept row does not
# depend on the partitioning or on the engine.
TIE_BREAK = ["_sdc_received_at", "_source_sha256", "id", "periodo", "idempresa", "empresa", "idareapermisoconcesion",
             "areapermisoconcesion", "prod_pet", "prod_gas", "prod_agua", "tef", "fecha_data", "sigla", "formprod",
             "sub_tipo_recurso", "cuenca", "provincia", "idareayacimiento", "areayacimiento", "tipopozo", "tipoestado"]


def dedupe_order() -> list[Column]:
    """Amended first, then latest batch, then latest extraction (NULL times as 1970),
    then :data:`TIE_BREAK` (NULLs last) so the choice among still-tied rows is deterministic."""
    return [
        X.amended_flag().desc(),
        X.epoch_if_null("_sdc_batched_at").desc(),
        X.epoch_if_null("_sdc_extracted_at").desc(),
        *[F.col(c).desc_nulls_last() for c in TIE_BREAK],
    ]


def dedupe_declarations(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Keep one row per key by :func:`dedupe_order`; rows come out in ranges of the key."""
    w = W.partitionBy(*key).orderBy(*dedupe_order())
    rows = repartition_by_range(df, *key, shared=SHARED_TEXTS)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def fact_projection(df: DataFrame) -> DataFrame:
    """Rename volumes with their units, add the surrogate key and calendar days."""
    return df.select(
        X.surrogate_key("idpozo", "anio", "mes").alias("well_month_id"),
        "idpozo", "sigla", "anio", "mes", "periodo",
        X.days_in_month("periodo").alias("days_in_month"),
        F.col("prod_pet").alias("prod_pet_m3"),
        F.col("prod_gas").alias("prod_gas_km3"),
        F.col("prod_agua").alias("prod_agua_m3"),
        "tef", "empresa", "idempresa", "formacion", "formprod", "tipo_de_recurso",
        "sub_tipo_recurso", "cuenca", "provincia", "areapermisoconcesion",
        "idareapermisoconcesion", "areayacimiento", "idareayacimiento", "tipopozo",
        "tipoestado", "fecha_data", F.col("_sdc_batched_at").alias("source_batched_at"),
    )


def build_well_month_fact(raw: DataFrame, window: C.Window = C.DEFAULT_WINDOW,
                          formation: str = C.SCOPE_FORMATION,
                          resource: str = C.SCOPE_RESOURCE) -> DataFrame:
    """The deduplicated in-scope well-month fact for the accepted window.

    The window applies after deduplication: a newer load may move a well-month
    in or out of the window, so it cannot be pushed below the window function.
    """
    staged = with_period(scope_filter(raw, formation, resource))
    kept = dedupe_declarations(staged, LAYOUT)
    kept = kept.filter(F.col("periodo").between(F.lit(window.start), F.lit(window.end)))
    return fact_projection(kept)


def key_violations(fact: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Keys that occur more than once (must be empty for a valid fact)."""
    return fact.groupBy(*key).count().filter(F.col("count") > 1)


def repeated_wells(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Rows of wells that have several rows in one month, with ``columns``.

    A well has one row for each year and month, but the landed months of two of
    them can agree.  Counts of wells are counts of rows less these repeats, so
    only the well, its month and ``columns`` are shuffled.
    """
    well = W.partitionBy("periodo", "idpozo")
    return (rows.select("periodo", "idpozo", *columns).withColumn("_rows", F.count(F.lit(1)).over(well))
            .where("_rows > 1").drop("_rows"))


def write_fact(fact: DataFrame, path: str) -> int:
    """Write the fact once, partitioned by business year and clustered by month.

    :func:`build_well_month_fact` leaves the rows in ranges of year, month and
    well, so write tasks are balanced and each touches few year folders; they
    aren't shuffled again.  The row count is observed during the write.  Afterwards the key
    is checked on the written table (three narrow columns), and a repeated key
    fails the step.  Returns the row count.
    """
    from pyspark.sql import Observation

    obs = Observation("fact_receipt")
    (fact.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").partitionBy("anio").parquet(path))
    rows = int(obs.get["rows"])
    written = fact.sparkSession.read.parquet(path)
    if key_violations(written.select(*KEY)).limit(1).count() > 0:
        raise ValueError("well-month key (idpozo, anio, mes) repeats in the written fact")
    return rows


# DuckDB statement of the fact over the landed tables, used to cross-check the
# Spark plan.  It is written as a plain ranked CTE, independent of the plan.
WELL_MONTH_FACT_CTE = """
fact AS (
  SELECT md5(concat_ws('-', coalesce(CAST(idpozo AS VARCHAR), '_null_'),
                            coalesce(CAST(anio AS VARCHAR), '_null_'),
                            coalesce(CAST(mes AS VARCHAR), '_null_'))) AS well_month_id,
         idpozo, sigla, anio, mes, periodo,
         CAST(day(last_day(periodo)) AS BIGINT) AS days_in_month,
         prod_pet AS prod_pet_m3, prod_gas AS prod_gas_km3, prod_agua AS prod_agua_m3, tef,
         empresa, idempresa, formacion, formprod, tipo_de_recurso, sub_tipo_recurso, cuenca,
         provincia, areapermisoconcesion, idareapermisoconcesion, areayacimiento,
         idareayacimiento, tipopozo, tipoestado, fecha_data, _sdc_batched_at AS source_batched_at
  FROM (
    SELECT * EXCLUDE (periodo),
           coalesce(periodo, make_date(CAST(anio AS INTEGER), CAST(mes AS INTEGER), 1)) AS periodo,
           row_number() OVER (
             PARTITION BY idpozo, anio, mes
             ORDER BY coalesce(lower(rectificado) = 't', false) DESC,
                      coalesce(_sdc_batched_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') DESC,
                      coalesce(_sdc_extracted_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') DESC,
                      """ + ", ".join(
    f"{'coalesce(periodo, make_date(CAST(anio AS INTEGER), CAST(mes AS INTEGER), 1))' if c == 'periodo' else c} "
    "DESC NULLS LAST" for c in TIE_BREAK) + """) AS rn
    FROM well_declarations
    WHERE formacion = 'vaca muerta' AND tipo_de_recurso = 'NO CONVENCIONAL'
      AND idpozo IS NOT NULL AND anio IS NOT NULL AND mes BETWEEN 1 AND 12
  ) s
  WHERE rn = 1 AND periodo BETWEEN DATE '2022-01-01' AND DATE '2026-08-01'
)"""

WELL_MONTH_FACT_SQL = "WITH " + WELL_MONTH_FACT_CTE + "\nSELECT * FROM fact"
