"""End-to-end candidate build: land, gate, build, value, publish gates, export.

Stages run in order and the build stops at the first failed gate; passing a
gate is never approval to publish, it only lets the build continue.  Every
stage is a Spark job over the landed tables; only gate counters return to
the driver.  The result is a stage report.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide import config as C
from welltide.operators import fact as FACT
from welltide.operators import mart as MART
from welltide.operators import quality as Q
from welltide.operators import rollups as R
from welltide.operators import valuation as V
from welltide.session import new_folder
from welltide.sources import landing as LD
from welltide.sources import price_pages as PP
from welltide.sources import release as RL
from welltide.sources import tables as T
from welltide.sources.groups import operator_group_scan

REPORT_SCHEMA = "stage string, status string, detail string, seconds double"


class GateFailed(RuntimeError):
    pass


def run_candidate_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        window: C.Window = C.DEFAULT_WINDOW, now: dt.datetime = C.DEFAULT_NOW,
                        stop_on_warn: bool = True) -> DataFrame:
    """Run the whole build and return its stage report (stops at the first failed gate).

    The release is generated at ``now``, when its data was landed as well.
    """
    out = out_dir or new_folder(spark, "candidate")
    report: list[tuple] = []

    def stage(name, fn):
        t0 = time.perf_counter()
        try:
            detail = fn()
            report.append((name, "pass", str(detail) if detail is not None else None,
                           round(time.perf_counter() - t0, 3)))
            return True
        except GateFailed as e:
            report.append((name, "fail", str(e)[:500], round(time.perf_counter() - t0, 3)))
            return False

    raw = T.declarations(spark, tables_dir)
    ctx: dict = {}

    def land():
        receipt = LD.land_declarations(raw, os.path.join(out, "landed"))
        ctx["landed"] = LD.read_landed(spark, os.path.join(out, "landed"), receipt["version"])
        return receipt

    def gate(df: DataFrame, bad, what: str):
        first = df.filter(bad).limit(1).collect()
        if first:
            raise GateFailed(f"{what}: {first[0].asDict()}")

    def grain():
        gate(Q.grain_check(ctx["landed"]), F.lit(True), "grain")

    def raw_gates():
        gate(Q.raw_history_errors(Q.raw_history_gate(ctx["landed"])), F.lit(True), "raw history")
        gate(Q.payload_lineage(ctx["landed"]), ~F.col("passes"), "payload lineage")

    def freshness():
        bad = F.col("status") != "pass" if stop_on_warn else F.col("status") == "error"
        gate(Q.source_freshness(ctx["landed"], T.benchmark_prices(spark, tables_dir), now), bad, "freshness")

    def prices():
        quotes, _ = PP.load_reference_prices(T.price_pages(spark, tables_dir), window.end)
        try:
            PP.refuse_without_cutoff(quotes, window.end)
        except ValueError as e:
            raise GateFailed(str(e))
        ctx["quotes"] = quotes

    def build_fact():
        path = os.path.join(out, "well_month_fact")
        n = FACT.write_fact(FACT.build_well_month_fact(ctx["landed"], window), path)
        ctx["fact"] = spark.read.parquet(path).select(*FACT.FACT_COLUMNS)
        return n

    def fact_gates():
        f = ctx["fact"]
        gate(Q.column_constraints(f), (F.col("severity") == "error") & ~F.col("passed"), "column constraints")
        gate(Q.rollup_reconciliation(f, R.company_month(f), R.area_month(f), R.headline_rate(f)),
             ~F.col("passes"), "rollup reconciliation")
        try:
            R.check_headline_at_cutoff(R.headline_rate(f), window)
        except ValueError as e:
            raise GateFailed(str(e))

    def valuation():
        p = T.benchmark_prices(spark, tables_dir)
        valued = V.value_well_months(ctx["fact"], p)
        gate(Q.valuation_contract(valued), F.col("violations") > 0, "valuation contract")
        gate(V.missing_prices(ctx["fact"], p), F.lit(True), "missing prices")

    def mart():
        p = T.benchmark_prices(spark, tables_dir)
        groups = operator_group_scan(T.operator_groups_text(spark, tables_dir))
        path = os.path.join(out, "dashboard_mart")
        MART.dashboard_mart(ctx["fact"], p, groups, window).write.mode("errorifexists") \
            .partitionBy("fluid", "dimension").parquet(path)
        ctx["mart"] = spark.read.parquet(path)

    def quotes():
        used = ctx["mart"].filter(F.col("dimension") == "basin").select("fluid", "periodo", "price_usd_per_unit")
        gate(Q.quote_binding(used, ctx["quotes"]), ~F.col("bound"), "quote binding")

    def publication():
        m = ctx["mart"]
        gate(Q.publication_contract(m), ~F.col("passed"), "publication contract")
        gate(Q.entity_reconciliation(m), ~(F.col("volume_ok") & F.col("usd_ok")), "entity reconciliation")
        gate(Q.release_gate(m, window, now), F.col("status") == "fail", "release gate")

    def export():
        release = os.path.join(out, "release")
        files = RL.release_export(ctx["mart"], release).count()
        RL.write_price_export(RL.price_export(T.benchmark_prices(spark, tables_dir)), os.path.join(out, "prices"), release)
        return files

    for name, fn in [("land", land), ("grain", grain), ("raw_gates", raw_gates), ("freshness", freshness), ("prices", prices),
                     ("fact", build_fact), ("fact_gates", fact_gates), ("valuation", valuation),
                     ("mart", mart), ("quote_binding", quotes), ("publication_gates", publication), ("export", export)]:
        if not stage(name, fn):
            break
    return spark.createDataFrame(report, REPORT_SCHEMA)
