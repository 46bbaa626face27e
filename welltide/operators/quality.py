"""Data-quality gates and reconciliations.

Each gate returns a DataFrame of counters or violations; :func:`require_empty`
and :func:`require_passed` turn one into a failed step.  Clocks are always a
``now`` parameter, never the system time.  Raw-table gates aggregate first by
(well, year, month, file) -- a key that no operator or file skew concentrates
-- and then by month, so the heavy shuffle is partially aggregated and the
second one is tiny.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from welltide import config as C
from welltide.functions import columns as X
from welltide.operators.fact import WELL_MONTH_FACT_CTE as _FACT_SQL_CTE
from welltide.operators.fact import in_scope
from welltide.operators.valuation import with_price_validity

GRAIN = ["idpozo", "anio", "mes", "_source_sha256"]


def require_empty(violations: DataFrame, what: str) -> None:
    """Fail the step when a violation table has any row."""
    first = violations.limit(1).collect()
    if first:
        raise ValueError(f"{what} failed: {first[0].asDict()}")


def require_passed(report: DataFrame, flag: str, what: str) -> None:
    require_empty(report.filter(~F.coalesce(F.col(flag), F.lit(False))), what)


def _lit_ts(now: dt.datetime) -> Column:
    return F.lit(now).cast("timestamp")


def _non_finite_or_negative(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & (F.isnan(x) | (F.abs(x) == F.lit(float("inf"))) | (x < 0))


# ------------------------------------------------------------------ raw declarations

def grain_check(raw: DataFrame) -> DataFrame:
    """Rows breaking the grain: bad month, non-positive well, year not matching the period,
    or a well-month repeated within one source file.  One aggregation by (grain, file)."""
    year_bad = F.col("periodo").isNotNull() & (F.year("periodo") != F.col("anio"))
    g = raw.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("n"), F.count_if(year_bad).alias("n_year"))
    checks = F.array(
        F.when(~F.col("mes").between(1, 12), F.struct(F.lit("month_out_of_range").alias("check"),
                                                      F.col("n").alias("cnt"))),
        F.when(F.col("idpozo") <= 0, F.struct(F.lit("well_id_not_positive").alias("check"),
                                              F.col("n").alias("cnt"))),
        F.when(F.col("n_year") > 0, F.struct(F.lit("year_mismatch").alias("check"),
                                             F.col("n_year").alias("cnt"))),
        F.when(F.col("n") > 1, F.struct(F.lit("repeated_well_month").alias("check"), F.col("n").alias("cnt"))))
    out = g.select(*GRAIN, F.explode(F.array_compact(checks)).alias("c"))
    return out.select(F.col("c.check").alias("check"), "idpozo", "anio", "mes", "_source_sha256",
                      F.col("c.cnt").alias("n"))


def period_counts(raw: DataFrame) -> DataFrame:
    """Rows per raw month overall and in scope, with in-scope oil and gas totals."""
    s = in_scope()
    return raw.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(s).alias("in_scope_rows"),
        F.sum(F.when(s, F.col("prod_pet"))).alias("oil_m3"),
        F.sum(F.when(s, F.col("prod_gas"))).alias("gas_km3"))


def raw_history_gate(raw: DataFrame) -> DataFrame:
    """Per raw month: row, key, volume, negative-field and stamp-order counters, in-scope totals,
    and the table-wide count of repeated (well, year, month, file) groups."""
    s = in_scope()
    neg = sum((F.coalesce(F.col(c) < 0, F.lit(False))).cast("bigint") for c in ("prod_pet", "prod_gas", "prod_agua"))
    stamp_bad = (F.coalesce(F.col("_sdc_extracted_at") > F.col("_sdc_batched_at"), F.lit(False))
                 | F.coalesce(F.col("_sdc_received_at") < F.col("_sdc_batched_at"), F.lit(False)))
    per_key = raw.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(s).alias("in_scope_rows"),
        F.count_if(s & (_non_finite_or_negative("prod_pet") | _non_finite_or_negative("prod_gas")
                        | _non_finite_or_negative("prod_agua"))).alias("invalid_volume_rows"),
        F.sum(F.when(~s, neg).otherwise(F.lit(0))).alias("out_of_scope_negative_fields"),
        F.count_if(stamp_bad).alias("stamp_order_violations"),
        F.sum(F.when(s, F.col("prod_pet"))).alias("oil_m3"),
        F.sum(F.when(s, F.col("prod_gas"))).alias("gas_km3"))
    key_bad = (F.col("idpozo") <= 0) | ~F.col("mes").between(1, 12)
    per_month = per_key.groupBy("anio", "mes").agg(
        F.sum("rows").alias("rows"), F.sum("in_scope_rows").alias("in_scope_rows"),
        F.sum(F.when(key_bad, F.col("rows")).otherwise(F.lit(0))).alias("invalid_key_rows"),
        F.sum("invalid_volume_rows").alias("invalid_volume_rows"),
        F.sum("out_of_scope_negative_fields").alias("out_of_scope_negative_fields"),
        F.sum("stamp_order_violations").alias("stamp_order_violations"),
        F.sum("oil_m3").alias("oil_m3"), F.sum("gas_km3").alias("gas_km3"),
        F.count_if(F.col("rows") > 1).alias("_rep"))
    return per_month.withColumn("repeated_groups", F.sum("_rep").over(W.partitionBy())).select(
        "anio", "mes", F.col("rows").cast("bigint"), F.col("in_scope_rows").cast("bigint"),
        F.col("invalid_key_rows").cast("bigint"), F.col("invalid_volume_rows").cast("bigint"),
        F.col("out_of_scope_negative_fields").cast("bigint"), F.col("stamp_order_violations").cast("bigint"),
        "oil_m3", "gas_km3", F.col("repeated_groups").cast("bigint"))


def raw_history_errors(gate: DataFrame) -> DataFrame:
    """Months where an error counter of :func:`raw_history_gate` is above zero."""
    return gate.filter((F.col("invalid_key_rows") > 0) | (F.col("invalid_volume_rows") > 0)
                       | (F.col("stamp_order_violations") > 0) | (F.col("repeated_groups") > 0))


def payload_lineage(raw: DataFrame) -> DataFrame:
    """Per source file: one year, one load time, consistent periods and present stamps."""
    expected = X.first_of_month("anio", "mes")
    mismatch = F.col("periodo").isNotNull() & (expected.isNull() | (F.col("periodo") != expected))
    missing = (F.col("_sdc_extracted_at").isNull() | F.col("_sdc_batched_at").isNull()
               | F.col("_sdc_received_at").isNull())
    g = raw.groupBy("_source_sha256").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("anio").alias("n_years"),
        F.count_distinct("_sdc_batched_at").alias("n_batches"),
        F.count_if(mismatch).alias("period_mismatch_rows"), F.count_if(missing).alias("missing_stamp_rows"))
    return g.withColumn("passes", (F.col("n_years") == 1) & (F.col("n_batches") == 1)
                        & (F.col("period_mismatch_rows") == 0) & (F.col("missing_stamp_rows") == 0))


def source_manifest(raw: DataFrame) -> DataFrame:
    """Per source file and for the bundle: year, rows, oldest extraction and the bundle hash.

    The bundle hash covers the sorted distinct file hashes, one per file, so
    the collected list is bounded by the number of files, not rows.
    """
    files = raw.groupBy("_source_sha256").agg(
        F.min("anio").alias("year"), F.count(F.lit(1)).alias("rows"),
        F.min("_sdc_extracted_at").alias("oldest_extracted_at"))
    whole = W.partitionBy()
    bundle_hash = F.sha2(F.array_join(F.array_sort(F.collect_list("_source_sha256").over(whole)), "\n"), 256)
    files = files.withColumn("bundle_hash", bundle_hash)
    bundle = files.groupBy().agg(F.sum("rows").alias("rows"), F.min("oldest_extracted_at").alias("oldest_extracted_at"),
                                 F.first("bundle_hash").alias("bundle_hash"))
    return (files.select(F.lit("file").alias("level"), "_source_sha256", "year", "rows",
                         "oldest_extracted_at", "bundle_hash")
            .unionByName(bundle.select(F.lit("bundle").alias("level"), F.lit(None).cast("string").alias("_source_sha256"),
                                       F.lit(None).cast("bigint").alias("year"), F.col("rows").cast("bigint"),
                                       "oldest_extracted_at", "bundle_hash")))


def negative_volume_policy(raw: DataFrame, policy: str = "lenient", tolerance: float = 1e-12) -> DataFrame:
    """Negative volume fields: an error in scope; kept or rejected out of scope by policy."""
    if policy not in ("lenient", "strict"):
        raise ValueError(f"unknown policy {policy!r}")
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
                       for c in ("prod_pet", "prod_gas", "prod_agua")])
    rows = raw.select("idpozo", "anio", "mes", in_scope().alias("in_scope"), F.inline(fields)).filter(
        F.col("value") < 0)
    if policy == "lenient":
        out_action = F.lit("kept")
    else:
        out_action = F.when(F.col("value") >= -tolerance, "kept").otherwise("error")
    return rows.select("idpozo", "anio", "mes", "field", "value", "in_scope",
                       F.when(F.col("in_scope"), "error").otherwise(out_action).alias("action"))


def period_set_difference(raw: DataFrame, fact: DataFrame, window: C.Window = C.DEFAULT_WINDOW) -> DataFrame:
    """Months seen but not accepted, and accepted fluid-months without fact rows."""
    seen = raw.select(X.first_of_month("anio", "mes").alias("periodo")).filter(
        F.col("periodo").isNotNull()).distinct()
    outside = seen.filter(~F.col("periodo").between(F.lit(window.start), F.lit(window.end))).select(
        F.lit("seen_not_accepted").alias("kind"), F.lit(None).cast("string").alias("fluid"), "periodo")
    have = fact.groupBy("periodo").agg(F.count_if(F.col("prod_pet_m3").isNotNull()).alias("oil"),
                                       F.count_if(F.col("prod_gas_km3").isNotNull()).alias("gas"))
    spine = seen.limit(1).select(F.explode(F.sequence(F.lit(window.start), F.lit(window.end),
                                                      F.expr("INTERVAL 1 MONTH"))).alias("periodo"))
    spine = spine.select("periodo", F.explode(F.array(F.lit("oil"), F.lit("gas"))).alias("fluid"))
    j = spine.join(F.broadcast(have), "periodo", "left")
    n = F.when(F.col("fluid") == "oil", F.col("oil")).otherwise(F.col("gas"))
    missing = j.filter(F.coalesce(n, F.lit(0)) == 0).select(
        F.lit("expected_not_seen").alias("kind"), "fluid", "periodo")
    return outside.unionByName(missing)


def source_freshness(raw: DataFrame, prices: DataFrame, now: dt.datetime,
                     warn_after: dt.timedelta = dt.timedelta(days=5),
                     error_after: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Age of the newest load of each source against ``now``; warn and error thresholds."""
    def one(df: DataFrame, name: str, col: str) -> DataFrame:
        return df.agg(F.max(col).alias("newest")).select(F.lit(name).alias("source"), "newest")
    both = one(raw, "well_declarations", "_sdc_batched_at").unionByName(
        one(prices, "benchmark_prices", "retrieved_at"))
    age_s = F.unix_timestamp(_lit_ts(now)) - F.unix_timestamp("newest")
    status = (F.when(F.col("newest").isNull(), "error")
              .when(age_s > error_after.total_seconds(), "error")
              .when(age_s > warn_after.total_seconds(), "warn").otherwise("pass"))
    return both.select("source", "newest", F.floor(age_s / 3600).cast("bigint").alias("age_hours"),
                       status.alias("status"))


# ------------------------------------------------------------------ fact and rollups

def column_constraints(fact: DataFrame) -> DataFrame:
    """Declared column rules of the fact, one row per rule with its failure count."""
    def ge0(name: str) -> Column:
        return F.coalesce(F.isnan(F.col(name)) | (F.col(name) < 0), F.lit(False))
    tef = F.col("tef")
    tef_bad = F.coalesce(F.isnan(tef) | (tef < 0) | (tef > F.col("days_in_month")), F.lit(False))
    counts = fact.agg(
        F.count_if(F.col("idpozo").isNull()).alias("nn_idpozo"),
        F.count_if(F.col("periodo").isNull()).alias("nn_periodo"),
        F.count_if(F.col("idempresa").isNull()).alias("nn_idempresa"),
        F.count_if(F.col("idareapermisoconcesion").isNull()).alias("nn_area"),
        F.count_if(~F.coalesce(F.col("mes").between(1, 12), F.lit(False))).alias("av_mes"),
        F.count_if(ge0("prod_pet_m3")).alias("rg_pet"),
        F.count_if(ge0("prod_gas_km3")).alias("rg_gas"),
        F.count_if(tef_bad).alias("rg_tef"))
    dups = fact.groupBy("idpozo", "anio", "mes").count().filter(F.col("count") > 1).agg(
        F.count(F.lit(1)).alias("uq"))
    rules = [("not_null", "idpozo", "error", "nn_idpozo"), ("not_null", "periodo", "error", "nn_periodo"),
             ("not_null", "idempresa", "error", "nn_idempresa"),
             ("not_null", "idareapermisoconcesion", "error", "nn_area"),
             ("unique", "idpozo,anio,mes", "error", "uq"), ("accepted_values", "mes", "error", "av_mes"),
             ("range", "prod_pet_m3", "warn", "rg_pet"), ("range", "prod_gas_km3", "warn", "rg_gas"),
             ("range", "tef", "warn", "rg_tef")]
    both = counts.unionByName(dups, allowMissingColumns=True).agg(*[F.max(c).alias(c) for _, _, _, c in rules])
    arr = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(col).alias("column_name"), F.lit(sev).alias("severity"),
                             F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("failures"))
                    for r, col, sev, c in rules])
    out = both.select(F.inline(arr))
    return out.withColumn("passed", F.col("failures") == 0)


def name_conflicts(fact: DataFrame) -> DataFrame:
    """Ids with more than one declared name within one month (renames across months are fine)."""
    def one(kind: str, id_col: str, name_col: str) -> DataFrame:
        g = (fact.filter(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
             .groupBy(id_col, "periodo").agg(F.array_sort(F.collect_set(name_col)).alias("names")))
        return g.filter(F.size("names") > 1).select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"),
                                                    "periodo", "names",
                                                    F.size("names").cast("bigint").alias("n_names"))
    return one("company", "idempresa", "empresa").unionByName(
        one("area", "idareapermisoconcesion", "areapermisoconcesion"))


def rollup_reconciliation(fact: DataFrame, company: DataFrame, area: DataFrame, headline: DataFrame,
                          tolerance: float = 1e-4) -> DataFrame:
    """Monthly oil of each rollup against the fact; a month missing on either side fails."""
    f = fact.groupBy("periodo").agg(F.sum("prod_pet_m3").alias("fact_oil"))

    def both_nan() -> Column:
        return F.isnan("fact_oil") & F.isnan("rollup_oil")

    def cmp(name: str, r: DataFrame, how: str) -> DataFrame:
        j = f.join(r, "periodo", how)
        ok = ((F.col("fact_oil").isNotNull() & F.col("rollup_oil").isNotNull()
               & (F.abs(F.col("fact_oil") - F.col("rollup_oil")) <= tolerance)) | both_nan())
        return j.select(F.lit(name).alias("rollup"), "periodo", "fact_oil", "rollup_oil",
                        F.coalesce(ok, F.lit(False)).alias("passes"))
    c = company.groupBy("periodo").agg(F.sum("prod_pet_m3").alias("rollup_oil"))
    a = area.groupBy("periodo").agg(F.sum("prod_pet_m3").alias("rollup_oil"))
    h = headline.select("periodo", F.col("prod_pet_m3").alias("rollup_oil"))
    return cmp("company", c, "full_outer").unionByName(cmp("area", a, "full_outer")).unionByName(
        cmp("headline", h, "right"))


# ------------------------------------------------------------------ valuation and mart

def valuation_contract(valued: DataFrame) -> DataFrame:
    """Per fluid and status: rows, valued rows and rows breaking the valuation rules."""
    def tol(v: Column) -> Column:
        return F.greatest(F.lit(0.01), F.lit(1e-12) * F.abs(v))
    oil = valued.select(
        F.lit("oil").alias("fluid"), F.col("oil_status").alias("status"), F.col("oil_value_usd").alias("v"),
        ((F.col("oil_status") == C.OIL_AVAILABLE) != F.col("oil_value_usd").isNotNull()).alias("avail_bad"),
        F.coalesce(F.abs(F.col("oil_value_usd") - F.col("oil_volume_bbl") * F.col("oil_price_usd_per_bbl"))
                   > tol(F.col("oil_value_usd")), F.lit(False)).alias("value_bad"),
        F.lit(False).alias("factor_bad"))
    factor = F.try_divide(F.col("gas_mmbtu"), F.col("gas_volume_m3"))
    gas = valued.select(
        F.lit("gas").alias("fluid"), F.col("gas_status").alias("status"), F.col("gas_value_usd").alias("v"),
        ((F.col("gas_status") == C.GAS_AVAILABLE) != F.col("gas_value_usd").isNotNull()).alias("avail_bad"),
        F.coalesce(F.abs(F.col("gas_value_usd") - F.col("gas_mmbtu") * F.col("gas_price_usd_per_mmbtu"))
                   > tol(F.col("gas_value_usd")), F.lit(False)).alias("value_bad"),
        F.coalesce((F.col("gas_volume_m3") != 0) & (F.abs(factor - F.lit(C.GAS_MMBTU_PER_M3)) > 1e-15),
                   F.lit(False)).alias("factor_bad"))
    both = oil.unionByName(gas)
    return both.groupBy("fluid", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.count("v").alias("with_value"),
        F.count_if(F.col("avail_bad") | F.col("value_bad") | F.col("factor_bad")).alias("violations"))


def entity_reconciliation(grid: DataFrame, rel: float = 1e-10) -> DataFrame:
    """Company and area totals against the basin per fluid and month (volume, USD, USD nullness)."""
    basin = grid.filter(F.col("dimension") == "basin").select(
        "fluid", "periodo", F.col("volume").alias("basin_volume"), F.col("estimated_value_usd").alias("basin_usd"))
    parts = grid.filter(F.col("dimension").isin("company", "area")).groupBy("fluid", "periodo", "dimension").agg(
        F.sum("volume").alias("sum_volume"),
        F.when(F.count_if(F.col("estimated_value_usd").isNull()) == 0, F.sum("estimated_value_usd")).alias("sum_usd"))
    j = parts.join(F.broadcast(basin), ["fluid", "periodo"], "left")

    usd_ok = (F.col("sum_usd").isNull() & F.col("basin_usd").isNull()) | X.is_close("sum_usd", "basin_usd", rel)
    return j.select("fluid", "periodo", "dimension", "basin_volume", "sum_volume", "basin_usd", "sum_usd",
                    X.is_close("sum_volume", "basin_volume", rel).alias("volume_ok"), usd_ok.alias("usd_ok"))


def period_enforcement(grid: DataFrame, fact_all: DataFrame, headline: DataFrame,
                       window: C.Window = C.DEFAULT_WINDOW) -> DataFrame:
    """Basin rows in every fluid-month of the window; no fact row outside; headline at the cutoff.

    ``fact_all`` is the fact built without the window cut, so rows outside
    the window can be counted.
    """
    inside = F.col("periodo").between(F.lit(window.start), F.lit(window.end))
    outside = fact_all.agg(F.count_if(~inside).alias("fact_rows_outside_window"))
    head = headline.agg((F.count(F.lit(1)) == 1).alias("_one"), F.max("periodo").alias("_p")).select(
        (F.col("_one") & F.coalesce(F.col("_p") == F.lit(window.end), F.lit(False))).alias("headline_at_cutoff"))
    flags = outside.unionByName(head, allowMissingColumns=True).agg(
        F.max("fact_rows_outside_window").alias("fact_rows_outside_window"),
        F.max("headline_at_cutoff").alias("headline_at_cutoff"))
    basin = grid.filter((F.col("dimension") == "basin") & inside).select(
        "fluid", "periodo", F.col("reported_well_rows").alias("basin_reported_rows"))
    spine = flags.select(F.explode(F.sequence(F.lit(window.start), F.lit(window.end),
                                              F.expr("INTERVAL 1 MONTH"))).alias("periodo"),
                         "fact_rows_outside_window", "headline_at_cutoff")
    spine = spine.select("*", F.explode(F.array(F.lit("oil"), F.lit("gas"))).alias("fluid"))
    j = spine.join(basin, ["fluid", "periodo"], "left")
    return j.select("fluid", "periodo", F.col("basin_reported_rows").cast("bigint"),
                    F.coalesce(F.col("basin_reported_rows") > 0, F.lit(False)).alias("has_data"),
                    F.col("fact_rows_outside_window").cast("bigint"), "headline_at_cutoff")


def price_contract(prices: DataFrame, now: dt.datetime, expected_urls: dict[str, str],
                   max_age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Each benchmark price row with the sorted list of contract rules it fails."""
    p = with_price_validity(prices)
    url = F.coalesce(*[F.when(F.col("product") == k, F.lit(v)) for k, v in expected_urls.items()])
    rules = F.array(
        F.when(~F.col("price_valid"), F.lit("invalid_price")),
        F.when(~F.coalesce(F.col("source_sha256").rlike("^[0-9a-f]{64}$")
                           & (F.col("source_sha256") == F.col("snapshot_id")), F.lit(False)), F.lit("bad_hash")),
        F.when(~F.coalesce(F.col("source_url") == url, F.lit(False)), F.lit("unexpected_url")),
        F.when(~F.coalesce(F.dayofmonth("periodo") == 1, F.lit(False)), F.lit("not_first_of_month")),
        F.when(F.coalesce(F.col("source_updated_at") > F.to_date("retrieved_at"), F.lit(False)),
               F.lit("release_after_retrieval")),
        F.when(F.coalesce(F.col("retrieved_at") > _lit_ts(now), F.lit(False)), F.lit("retrieved_in_future")),
        F.when(F.coalesce(F.unix_timestamp(_lit_ts(now)) - F.unix_timestamp("retrieved_at") > max_age.total_seconds(),
                          F.lit(False)), F.lit("stale")),
        F.when(F.col("key_rows") > 1, F.lit("repeated_key")))
    return p.select("product", "periodo", "price", F.array_sort(F.array_compact(rules)).alias("failed"))


def quote_binding(context: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every mart price against the quote parsed from the retained pages for that month."""
    q = quotes.select(F.col("product").alias("fluid"), "periodo", F.col("price").alias("quote_price"))
    m = context.filter(F.col("price_usd_per_unit").isNotNull()).select(
        "fluid", "periodo", F.col("price_usd_per_unit").alias("mart_price"))
    j = m.join(F.broadcast(q), ["fluid", "periodo"], "left")
    return j.select("fluid", "periodo", "mart_price", "quote_price",
                    F.coalesce(F.col("quote_price") == F.col("mart_price"), F.lit(False)).alias("bound"))


def independent_valuation_check(fact: DataFrame, prices: DataFrame, valued: DataFrame, entities: DataFrame,
                                grid: DataFrame, period: dt.date = C.DEFAULT_CUTOFF,
                                rel: float = 1e-10) -> DataFrame:
    """Recompute one month's basin USD in exact decimal from physical totals and compare it
    with the well, entity and mart values."""
    from welltide.operators.valuation import monthly_price_columns
    dec = "decimal(38,12)"

    def d(c: Column) -> Column:
        return c.cast("string").cast(dec)
    at = F.col("periodo") == F.lit(period)
    f = fact.filter(at)
    ok_oil, ok_gas = X.valid_volume("prod_pet_m3"), X.valid_volume("prod_gas_km3")
    phys = f.agg(F.sum(F.when(ok_oil, d(F.col("prod_pet_m3")))).alias("oil_sum"),
                 F.sum(F.when(ok_gas, d(F.col("prod_gas_km3")))).alias("gas_sum"))
    w = valued.filter(at).agg(
        F.when(F.count_if(F.col("oil_status") != C.OIL_AVAILABLE) == 0, F.sum("oil_value_usd")).alias("oil_w"),
        F.when(F.count_if(F.col("gas_status") != C.GAS_AVAILABLE) == 0, F.sum("gas_value_usd")).alias("gas_w"),
        (F.count_if(F.col("oil_status") != C.OIL_AVAILABLE) == 0).alias("oil_all"),
        (F.count_if(F.col("gas_status") != C.GAS_AVAILABLE) == 0).alias("gas_all"),
        F.count(F.lit(1)).alias("n"))
    p = monthly_price_columns(prices).filter(at)
    e = entities.filter(at & (F.col("entity_type") == "basin")).select(
        F.col("oil_value_usd").alias("oil_e"), F.col("gas_value_usd").alias("gas_e"))
    g = grid.filter(at & (F.col("dimension") == "basin")).groupBy().agg(
        F.max(F.when(F.col("fluid") == "oil", F.col("estimated_value_usd"))).alias("oil_m"),
        F.max(F.when(F.col("fluid") == "gas", F.col("estimated_value_usd"))).alias("gas_m"))
    one = (phys.unionByName(w, allowMissingColumns=True).unionByName(p.drop("periodo"), allowMissingColumns=True)
           .unionByName(e, allowMissingColumns=True).unionByName(g, allowMissingColumns=True))
    one = one.agg(*[F.max(c).alias(c) for c in one.columns])
    # Narrow types: a product of two decimals with 38 digits would keep only six decimals.
    def usd(volume: str, factor: Decimal, price: str) -> Column:
        rate = (F.lit(factor) * F.col(price).cast("decimal(14,6)")).cast("decimal(20,12)")
        return (F.col(volume).cast("decimal(22,8)") * rate).cast("double")
    oil_factor, gas_factor = Decimal(str(C.OIL_BBL_PER_M3)), 1000 * Decimal(str(C.GAS_MMBTU_PER_M3))
    rows = one.select(F.inline(F.array(
        F.struct(F.lit("oil").alias("fluid"),
                 F.when(F.col("oil_all") & F.col("oil_price_valid") & (F.col("n") > 0),
                        usd("oil_sum", oil_factor, "oil_price")).alias("recomputed_usd"),
                 F.col("oil_w").alias("well_sum_usd"), F.col("oil_e").alias("entity_usd"),
                 F.col("oil_m").alias("mart_usd")),
        F.struct(F.lit("gas").alias("fluid"),
                 F.when(F.col("gas_all") & F.col("gas_price_valid") & F.col("gas_basis_valid") & (F.col("n") > 0),
                        usd("gas_sum", gas_factor, "gas_price")).alias("recomputed_usd"),
                 F.col("gas_w").alias("well_sum_usd"), F.col("gas_e").alias("entity_usd"),
                 F.col("gas_m").alias("mart_usd")))))
    vals = ["well_sum_usd", "entity_usd", "mart_usd"]
    all_null = F.col("recomputed_usd").isNull()
    for v in vals:
        all_null = all_null & F.col(v).isNull()
    all_close = F.col("recomputed_usd").isNotNull()
    for v in vals:
        all_close = all_close & X.is_close(v, "recomputed_usd", rel)
    return rows.select("fluid", F.lit(period).alias("periodo"), "recomputed_usd", "well_sum_usd", "entity_usd",
                       "mart_usd", (all_close | all_null).alias("agrees"))


# ------------------------------------------------------------------ publication gates

MART_KEY = ["fluid", "dimension", "entity_id", "periodo"]


def publication_contract(mart: DataFrame) -> DataFrame:
    """Rules the mart must meet before release, one row per rule with its failing rows."""
    dup = F.count(F.lit(1)).over(W.partitionBy(*MART_KEY)) > 1
    oil = F.col("fluid") == "oil"

    def finite_nonneg(c: str) -> Column:
        return X.is_finite(F.col(c).cast("double")) & (F.col(c) >= 0)
    basin_months = mart.filter((F.col("dimension") == "basin") & (F.col("reported_well_rows") > 0)).select(
        "fluid", "periodo", F.lit(True).alias("_basin"))
    m = (mart.join(F.broadcast(basin_months), ["fluid", "periodo"], "left")
         .withColumn("_dup", dup))
    method_ok = F.when(F.col("estimated_value_usd").isNull(), F.lit(True)).otherwise(
        F.col("valuation_method") == F.when(oil, F.lit(C.OIL_METHOD)).otherwise(F.lit(C.GAS_METHOD)))
    rules = {
        "unique_grain": F.col("_dup"),
        "finite_non_negative_measures": ~(finite_nonneg("volume") & finite_nonneg("rate")
                                          & finite_nonneg("reported_well_rows")
                                          & finite_nonneg("positive_producing_wells")
                                          & (F.col("estimated_value_usd").isNull() | finite_nonneg("estimated_value_usd"))),
        "valid_rows_equal_reported": F.col("valid_volume_rows") != F.col("reported_well_rows"),
        "volume_unit": F.col("volume_unit") != F.when(oil, F.lit(C.OIL_VOLUME_UNIT)).otherwise(F.lit(C.GAS_VOLUME_UNIT)),
        "valuation_method": ~method_ok,
        "energy_basis": F.when(oil, F.col("energy_basis").isNotNull()).otherwise(
            ~F.coalesce(F.col("energy_basis") == C.GAS_ENERGY_BASIS, F.lit(False))),
        "availability": F.col("estimated_value_usd").isNotNull() & (F.col("valuation_method") == "unavailable"),
        "entity_without_basin_month": (F.col("dimension") != "basin") & (F.col("reported_well_rows") > 0)
                                      & F.col("_basin").isNull(),
    }
    agg = m.agg(*[F.count_if(F.coalesce(v, F.lit(True))).alias(k) for k, v in rules.items()])
    out = agg.select(F.inline(F.array(*[F.struct(F.lit(k).alias("rule"), F.col(k).cast("bigint").alias("failures"))
                                        for k in rules])))
    return out.withColumn("passed", F.col("failures") == 0)


def release_gate(mart: DataFrame, window: C.Window, now: dt.datetime,
                 extraction_warn_days: int = 40, extraction_fail_days: int = 70,
                 lag_warn_months: int = 2, lag_fail_months: int = 3, rel: float = 1e-10,
                 generated_at: dt.datetime | None = None, ingested_at: dt.datetime | None = None,
                 max_delay: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Gate a release: contiguous accepted months ending at the cutoff, source and period age, timing,
    and company and area totals reconciling with the basin.

    A release is generated after its data was ingested, within ``max_delay``
    and not in the future, and no load may be newer than the ingestion.  By
    default both happened at ``now``.  A fluid without basin rows fails.
    """
    generated, ingested = (F.lit(t or now).cast("timestamp") for t in (generated_at, ingested_at))
    clock = F.lit(now).cast("timestamp")
    basin = mart.filter((F.col("dimension") == "basin") & (F.col("reported_well_rows") > 0))
    fluids = mart.sparkSession.range(1).select(F.explode(F.array(F.lit("oil"), F.lit("gas"))).alias("fluid"))
    months = fluids.join(basin.groupBy("fluid").agg(
        F.min("periodo").alias("first"), F.max("periodo").alias("last"),
        F.count_distinct("periodo").alias("n"), F.max("source_loaded_at").alias("loaded")), "fluid", "left")
    span = F.months_between(F.col("last"), F.col("first")).cast("int") + 1

    def check(df: DataFrame, name: Column, fail: Column, detail: Column, warn: Column = F.lit(False)) -> DataFrame:
        """What can't be told counts as failed."""
        status = F.when(F.coalesce(fail, F.lit(True)), "fail").when(warn, "warn").otherwise("pass")
        return df.select(name.alias("check"), status.alias("status"), detail.cast("string").alias("detail"))

    loads = months.agg(F.max("loaded").alias("loaded"))
    age_days = (F.unix_timestamp(clock) - F.unix_timestamp("loaded")) / 86400
    lag = F.months_between(F.trunc(clock, "month"), F.lit(window.end)).cast("int")
    late = F.unix_timestamp(generated) - F.unix_timestamp(ingested) > max_delay.total_seconds()
    totals = entity_reconciliation(mart, rel).agg(F.count_if(~(F.col("volume_ok") & F.col("usd_ok"))).alias("bad"))
    return reduce(DataFrame.unionByName, [
        check(months, F.concat(F.lit("contiguous_months_"), "fluid"), (F.col("n") != span) | (F.col("last") != F.lit(window.end)),
              F.concat_ws(" ", "first", "last", "n")),
        check(loads, F.lit("extraction_age"), (age_days > extraction_fail_days) | (age_days < 0), F.round(age_days, 2),
              age_days > extraction_warn_days),
        check(loads, F.lit("period_lag"), lag > lag_fail_months, lag, lag > lag_warn_months),
        check(loads, F.lit("generation_timing"), (F.col("loaded") > ingested) | (ingested > generated) | (generated > clock) | late,
              F.concat_ws(" ", "loaded", ingested, generated)),
        check(totals, F.lit("totals_reconcile"), F.col("bad") > 0, F.col("bad"))])


# DuckDB statements of the raw-table gates, written independently of the
# Spark plans (plain GROUP BY and CASE), for cross-checking.
_SCOPE = "(formacion = 'vaca muerta' AND tipo_de_recurso = 'NO CONVENCIONAL')"

PERIOD_COUNTS_SQL = f"""
SELECT anio, mes, count(*) AS rows,
       count(*) FILTER (WHERE coalesce({_SCOPE}, false)) AS in_scope_rows,
       sum(CASE WHEN coalesce({_SCOPE}, false) THEN prod_pet END) AS oil_m3,
       sum(CASE WHEN coalesce({_SCOPE}, false) THEN prod_gas END) AS gas_km3
FROM well_declarations GROUP BY anio, mes"""

GRAIN_CHECK_SQL = """
WITH g AS (
  SELECT idpozo, anio, mes, _source_sha256, count(*) AS n,
         count(*) FILTER (WHERE periodo IS NOT NULL AND year(periodo) <> anio) AS n_year
  FROM well_declarations GROUP BY idpozo, anio, mes, _source_sha256
)
SELECT 'month_out_of_range' AS "check", idpozo, anio, mes, _source_sha256, n FROM g WHERE NOT (mes BETWEEN 1 AND 12)
UNION ALL SELECT 'well_id_not_positive', idpozo, anio, mes, _source_sha256, n FROM g WHERE idpozo <= 0
UNION ALL SELECT 'year_mismatch', idpozo, anio, mes, _source_sha256, n_year FROM g WHERE n_year > 0
UNION ALL SELECT 'repeated_well_month', idpozo, anio, mes, _source_sha256, n FROM g WHERE n > 1"""

PAYLOAD_LINEAGE_SQL = """
SELECT _source_sha256, count(*) AS rows, count(DISTINCT anio) AS n_years,
       count(DISTINCT _sdc_batched_at) AS n_batches,
       count(*) FILTER (WHERE periodo IS NOT NULL AND (NOT (mes BETWEEN 1 AND 12)
              OR periodo <> make_date(CAST(anio AS INTEGER), CAST(mes AS INTEGER), 1))) AS period_mismatch_rows,
       count(*) FILTER (WHERE _sdc_extracted_at IS NULL OR _sdc_batched_at IS NULL
              OR _sdc_received_at IS NULL) AS missing_stamp_rows,
       count(DISTINCT anio) = 1 AND count(DISTINCT _sdc_batched_at) = 1
         AND count(*) FILTER (WHERE periodo IS NOT NULL AND (NOT (mes BETWEEN 1 AND 12)
              OR periodo <> make_date(CAST(anio AS INTEGER), CAST(mes AS INTEGER), 1))) = 0
         AND count(*) FILTER (WHERE _sdc_extracted_at IS NULL OR _sdc_batched_at IS NULL
              OR _sdc_received_at IS NULL) = 0 AS passes
FROM well_declarations GROUP BY _source_sha256"""

RAW_HISTORY_GATE_SQL = f"""
WITH r AS (
  SELECT *, coalesce({_SCOPE}, false) AS s FROM well_declarations
), rep AS (
  SELECT count(*) AS repeated_groups FROM (
    SELECT 1 FROM well_declarations GROUP BY idpozo, anio, mes, _source_sha256 HAVING count(*) > 1) x
)
SELECT anio, mes, count(*) AS rows, count(*) FILTER (WHERE s) AS in_scope_rows,
       count(*) FILTER (WHERE idpozo <= 0 OR NOT (mes BETWEEN 1 AND 12)) AS invalid_key_rows,
       count(*) FILTER (WHERE s AND (lower(CAST(prod_pet AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') OR prod_pet < 0
                                  OR lower(CAST(prod_gas AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') OR prod_gas < 0
                                  OR lower(CAST(prod_agua AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity') OR prod_agua < 0)) AS invalid_volume_rows,
       coalesce(sum(CASE WHEN NOT s THEN (CASE WHEN prod_pet < 0 THEN 1 ELSE 0 END)
                                       + (CASE WHEN prod_gas < 0 THEN 1 ELSE 0 END)
                                       + (CASE WHEN prod_agua < 0 THEN 1 ELSE 0 END) END), 0)
         AS out_of_scope_negative_fields,
       count(*) FILTER (WHERE _sdc_extracted_at > _sdc_batched_at OR _sdc_received_at < _sdc_batched_at)
         AS stamp_order_violations,
       sum(CASE WHEN s THEN prod_pet END) AS oil_m3, sum(CASE WHEN s THEN prod_gas END) AS gas_km3,
       (SELECT repeated_groups FROM rep) AS repeated_groups
FROM r GROUP BY anio, mes"""

NEGATIVE_VOLUME_POLICY_SQL = f"""
SELECT idpozo, anio, mes, field, value, s AS in_scope, CASE WHEN s THEN 'error' ELSE 'kept' END AS action
FROM (
  SELECT idpozo, anio, mes, coalesce({_SCOPE}, false) AS s, 'prod_pet' AS field, prod_pet AS value FROM well_declarations
  UNION ALL SELECT idpozo, anio, mes, coalesce({_SCOPE}, false), 'prod_gas', prod_gas FROM well_declarations
  UNION ALL SELECT idpozo, anio, mes, coalesce({_SCOPE}, false), 'prod_agua', prod_agua FROM well_declarations
) u WHERE value < 0"""

SOURCE_MANIFEST_SQL = """
WITH files AS (
  SELECT _source_sha256, min(anio) AS year, count(*) AS rows, min(_sdc_extracted_at) AS oldest_extracted_at
  FROM well_declarations GROUP BY _source_sha256
), b AS (
  SELECT sha256(string_agg(_source_sha256, chr(10) ORDER BY _source_sha256)) AS bundle_hash FROM files
)
SELECT 'file' AS level, _source_sha256, year, rows, oldest_extracted_at, (SELECT bundle_hash FROM b) AS bundle_hash
FROM files
UNION ALL
SELECT 'bundle', NULL, NULL, sum(rows), min(oldest_extracted_at), (SELECT bundle_hash FROM b) FROM files"""


# ------------------------------------------------------------------ evidence gates

# Barrels per cubic metre at full precision, used when matching published anchors.
ANCHOR_BBL_PER_M3 = 6.289810770432105


def anchor_reconciliation(raw: DataFrame, anchors: DataFrame, window: C.Window = C.DEFAULT_WINDOW,
                          rel: float = 1e-9, abs_tol: float = 1e-6) -> DataFrame:
    """Each accepted fluid-month against exactly one complete published anchor.

    Raw side: in-scope rows and volumes per month (oil in barrels at the full
    factor, gas in million cubic metres).  ``anchors`` has periodo, fluid,
    is_complete, reported_well_rows and volume.
    """
    counts = period_counts(raw).withColumn("periodo", X.first_of_month("anio", "mes")).filter(
        F.col("periodo").between(F.lit(window.start), F.lit(window.end)))
    fluids = counts.select("periodo", F.col("in_scope_rows").alias("raw_rows"), F.inline(F.array(
        F.struct(F.lit("oil").alias("fluid"), (F.col("oil_m3") * F.lit(ANCHOR_BBL_PER_M3)).alias("raw_volume")),
        F.struct(F.lit("gas").alias("fluid"), (F.col("gas_km3") / F.lit(1000.0)).alias("raw_volume")))))
    a = anchors.groupBy("periodo", "fluid").agg(
        F.count(F.lit(1)).alias("anchors"), F.count_if(F.col("is_complete")).alias("complete"),
        F.max(F.when(F.col("is_complete"), F.col("reported_well_rows"))).alias("anchor_rows"),
        F.max(F.when(F.col("is_complete"), F.col("volume"))).alias("anchor_volume"))
    j = fluids.join(F.broadcast(a), ["periodo", "fluid"], "left")
    one = F.coalesce((F.col("anchors") == 1) & (F.col("complete") == 1), F.lit(False))
    rows_ok = F.coalesce(F.col("raw_rows") == F.col("anchor_rows"), F.lit(False))
    vol_ok = is_close_or_both_null("raw_volume", "anchor_volume", rel, abs_tol)
    return j.select("periodo", "fluid", F.coalesce("anchors", F.lit(0)).cast("bigint").alias("anchors"),
                    "raw_rows", "anchor_rows", "raw_volume", "anchor_volume", one.alias("one_complete_anchor"),
                    rows_ok.alias("rows_ok"), vol_ok.alias("volume_ok"), (one & rows_ok & vol_ok).alias("passes"))


def is_close_or_both_null(a: str, b: str, rel: float, abs_tol: float) -> Column:
    return X.is_close(a, b, rel, abs_tol) & F.col(a).isNotNull() & F.col(b).isNotNull()


def baseline_anchor_check(mart: DataFrame, baseline: DataFrame, rel: float = 1e-10,
                          abs_tol: float = 1e-8) -> DataFrame:
    """Every baseline key must exist in the mart with matching volume, rate and well counts.

    Money is not compared.  ``baseline`` has the mart key (fluid, dimension,
    entity_id, periodo) with volume, rate, reported_well_rows and
    positive_producing_wells.
    """
    keys = ["fluid", "dimension", "entity_id", "periodo"]
    m = mart.select(*keys, F.col("volume").alias("m_volume"), F.col("rate").alias("m_rate"),
                    F.col("reported_well_rows").alias("m_rows"), F.col("positive_producing_wells").alias("m_wells"),
                    F.lit(True).alias("_found"))
    j = baseline.join(m, keys, "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    vol = X.is_close("volume", "m_volume", rel, abs_tol)
    rate = X.is_close("rate", "m_rate", rel, abs_tol)
    wells = F.coalesce((F.col("reported_well_rows") == F.col("m_rows"))
                       & (F.col("positive_producing_wells") == F.col("m_wells")), F.lit(False))
    return j.select(*keys, found.alias("found"), vol.alias("volume_ok"), rate.alias("rate_ok"),
                    wells.alias("wells_ok"), (found & vol & rate & wells).alias("passes"))


def snapshot_counters(raw: DataFrame, year: int, month: int, cutoff) -> DataFrame:
    """Counters of one raw year-month: rows, wrong years, NULL keys, repeated well-months,
    periods after the cutoff, invalid in-scope volumes and values with more than two decimals."""
    r = raw.filter((F.col("anio") == year) & (F.col("mes") == month))
    vm = in_scope()
    bad_vol = vm & (_non_finite_or_negative("prod_pet") | _non_finite_or_negative("prod_gas")
                    | _non_finite_or_negative("prod_agua"))
    round_off = F.lit(False)
    for c in ("prod_pet", "prod_gas", "prod_agua"):
        x = F.col(c)
        round_off = round_off | F.coalesce(X.is_finite(x) & (F.round(x, 2) != x), F.lit(False))
    per_key = r.groupBy("idpozo", "anio", "mes").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("periodo").isNotNull() & (F.year("periodo") != F.col("anio"))).alias("wrong_year"),
        F.count_if(F.col("idpozo").isNull() | F.col("idempresa").isNull()).alias("null_keys"),
        F.count_if(F.col("periodo") > F.lit(cutoff)).alias("future_periods"),
        F.count_if(bad_vol).alias("bad_volumes"), F.count_if(round_off).alias("round_off"),
        F.min("_sdc_extracted_at").alias("extracted"), F.max("_sdc_batched_at").alias("loaded"))
    return per_key.agg(
        F.sum("n").alias("rows"), F.sum("wrong_year").alias("wrong_year"), F.sum("null_keys").alias("null_keys"),
        F.sum(F.when(F.col("n") > 1, F.col("n") - 1).otherwise(0)).alias("duplicates"),
        F.sum("future_periods").alias("future_periods"), F.sum("bad_volumes").alias("bad_volumes"),
        F.sum("round_off").alias("round_off"), F.min("extracted").alias("extracted_at"),
        F.max("loaded").alias("loaded_at"))


SNAPSHOT_COUNTERS = ["rows", "wrong_year", "null_keys", "duplicates", "future_periods", "bad_volumes", "round_off"]


def raw_snapshot_gate(raw: DataFrame, evidence: DataFrame, year: int, month: int, now: dt.datetime,
                      window: C.Window = C.DEFAULT_WINDOW, max_age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """One year-month of the raw snapshot against reviewed evidence; one row per check.

    ``evidence`` is one row: year, month, the counters of
    :data:`SNAPSHOT_COUNTERS`, ``extracted_at`` and ``accepted`` (whether the
    month is accepted).  Counters must be equal; extraction must not follow
    loading, loading must not follow ``now`` and be within ``max_age``; the
    month must be accepted.
    """
    got = snapshot_counters(raw, year, month, window.end)
    ev = evidence.filter((F.col("year") == year) & (F.col("month") == month))
    ev = ev.select(*[F.col(c).alias(f"e_{c}") for c in SNAPSHOT_COUNTERS], F.col("extracted_at").alias("e_extracted"),
                   F.col("accepted").alias("e_accepted"))
    j = got.withColumn("_k", F.lit(1)).join(ev.withColumn("_k", F.lit(1)), "_k", "left")
    now_ts = F.lit(now).cast("timestamp")
    checks = [F.struct(F.lit(c).alias("check"), F.col(f"e_{c}").cast("string").alias("expected"),
                       F.col(c).cast("string").alias("actual"),
                       F.coalesce(F.col(c) == F.col(f"e_{c}"), F.lit(False)).alias("passes"))
              for c in SNAPSHOT_COUNTERS]
    checks += [
        F.struct(F.lit("accepted").alias("check"), F.lit("true").alias("expected"),
                 F.col("e_accepted").cast("string").alias("actual"),
                 F.coalesce(F.col("e_accepted"), F.lit(False)).alias("passes")),
        F.struct(F.lit("stamp_order").alias("check"), F.lit("extracted <= loaded <= now").alias("expected"),
                 F.concat_ws(" ", F.col("extracted_at").cast("string"), F.col("loaded_at").cast("string")).alias("actual"),
                 F.coalesce((F.col("extracted_at") <= F.col("loaded_at")) & (F.col("loaded_at") <= now_ts),
                            F.lit(False)).alias("passes")),
        F.struct(F.lit("fresh").alias("check"), F.lit(str(max_age)).alias("expected"),
                 F.col("loaded_at").cast("string").alias("actual"),
                 F.coalesce(F.unix_timestamp(now_ts) - F.unix_timestamp("loaded_at") <= max_age.total_seconds(),
                            F.lit(False)).alias("passes")),
        F.struct(F.lit("extraction_matches").alias("check"), F.col("e_extracted").cast("string").alias("expected"),
                 F.col("extracted_at").cast("string").alias("actual"),
                 F.coalesce(F.col("e_extracted") == F.col("extracted_at"), F.lit(False)).alias("passes")),
    ]
    return j.select(F.inline(F.array(*checks)))


def loaded_lineage(raw: DataFrame, prices: DataFrame, raw_manifest: DataFrame, price_manifest: DataFrame,
                   cutoff=C.DEFAULT_CUTOFF) -> DataFrame:
    """Loaded tables against their manifests row by row, one cutoff quote per product, no repeats.

    Manifests list the expected row digests (``row_digest``) per table; a row
    is matched by its digest, with multiplicity.  NULLs are part of the
    digest, so a NULL where a value is expected is a mismatch.
    """
    from welltide.sources.release import row_digest
    from welltide.sources.schemas import BENCHMARK_PRICES, DECLARATION_COLUMNS

    def compare(name: str, table: DataFrame, cols: list[str], manifest: DataFrame) -> DataFrame:
        have = table.select(row_digest(*cols).alias("row_digest")).groupBy("row_digest").agg(
            F.count(F.lit(1)).alias("have"))
        want = manifest.groupBy("row_digest").agg(F.count(F.lit(1)).alias("want"))
        j = have.join(want, "row_digest", "full_outer")
        return j.agg(
            F.lit(name).alias("table"),
            F.coalesce(F.sum("have"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("want"), F.lit(0)).cast("bigint").alias("manifest_rows"),
            F.count_if(~F.coalesce(F.col("have") == F.col("want"), F.lit(False))).cast("bigint").alias("mismatched_digests"),
            F.coalesce(F.sum(F.when(F.col("have") > 1, F.col("have") - 1)), F.lit(0)).cast("bigint").alias("repeats"))
    d = compare("well_declarations", raw, DECLARATION_COLUMNS, raw_manifest)
    p = compare("benchmark_prices", prices, BENCHMARK_PRICES.fieldNames(), price_manifest)
    quotes = prices.filter(F.col("periodo") == F.lit(cutoff)).groupBy("product").count()
    cutoff_ok = quotes.agg(F.count_if(F.col("count") == 1).alias("_one"), F.count(F.lit(1)).alias("_n")) \
        .select((F.col("_one") == 2).alias("one_cutoff_quote_per_product"))
    out = d.unionByName(p).withColumn("_k", F.lit(1)).join(cutoff_ok.withColumn("_k", F.lit(1)), "_k").drop("_k")
    return out.withColumn("passes", (F.col("mismatched_digests") == 0) & (F.col("repeats") == 0)
                          & F.col("one_cutoff_quote_per_product"))

NAME_CONFLICTS_SQL = "WITH " + _FACT_SQL_CTE + """
, n AS (
  SELECT 'company' AS kind, idempresa AS id, periodo, empresa AS name FROM fact
  WHERE idempresa IS NOT NULL AND empresa IS NOT NULL
  UNION ALL
  SELECT 'area', idareapermisoconcesion, periodo, areapermisoconcesion FROM fact
  WHERE idareapermisoconcesion IS NOT NULL AND areapermisoconcesion IS NOT NULL
)
SELECT kind, id, periodo, list_sort(list(DISTINCT name)) AS names, count(DISTINCT name) AS n_names
FROM n GROUP BY kind, id, periodo HAVING count(DISTINCT name) > 1"""

PERIOD_SET_DIFFERENCE_SQL = "WITH " + _FACT_SQL_CTE + """
, seen AS (SELECT DISTINCT make_date(CAST(anio AS INTEGER), CAST(mes AS INTEGER), 1) AS periodo
           FROM well_declarations WHERE mes BETWEEN 1 AND 12)
, months AS (SELECT CAST(m AS DATE) AS periodo FROM range(DATE '2022-01-01', DATE '2026-08-02', INTERVAL 1 MONTH) t(m))
SELECT 'seen_not_accepted' AS kind, CAST(NULL AS VARCHAR) AS fluid, periodo FROM seen
WHERE periodo NOT BETWEEN DATE '2022-01-01' AND DATE '2026-08-01'
UNION ALL
SELECT 'expected_not_seen', f.fluid, m.periodo FROM months m, (VALUES ('oil'), ('gas')) f(fluid)
WHERE NOT EXISTS (SELECT 1 FROM fact x WHERE x.periodo = m.periodo
                  AND ((f.fluid = 'oil' AND x.prod_pet_m3 IS NOT NULL) OR (f.fluid = 'gas' AND x.prod_gas_km3 IS NOT NULL)))"""
