"""Gates catch faulty rows; reviewed revisions change only what they name and conserve totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import decl, decl_df, price, price_df
from welltide.config import DEFAULT_NOW, PRICE_SOURCE_URLS
from welltide.operators import quality as Q
from welltide.operators import revisions as RV


def test_grain_check_flags_each_rule(spark):
    rows = [decl(idpozo=1), decl(idpozo=1), decl(idpozo=0), decl(idpozo=3, mes=13),
            decl(idpozo=4, anio=2023, periodo=dt.date(2024, 1, 1))]
    got = {(r["check"], r["idpozo"]): r["n"] for r in Q.grain_check(decl_df(spark, rows)).collect()}
    assert got == {("repeated_well_month", 1): 2, ("well_id_not_positive", 0): 1,
                   ("month_out_of_range", 3): 1, ("year_mismatch", 4): 1}


def test_price_contract_lists_failed_rules(spark):
    jan = dt.date(2024, 1, 1)
    rows = [price("oil", jan, 80.0), price("oil", dt.date(2024, 1, 2), 0.0, source_sha256="x"),
            price("gas", jan, 2.0), price("gas", jan, 2.0)]
    got = [r["failed"] for r in Q.price_contract(price_df(spark, rows), DEFAULT_NOW, PRICE_SOURCE_URLS)
           .orderBy("product", "periodo").collect()]
    assert got[0] == ["repeated_key"] and got[1] == ["repeated_key"]
    assert got[2] == [] and got[3] == ["bad_hash", "invalid_price", "not_first_of_month"]


def _grid(spark, rows):
    return spark.createDataFrame(rows, "dimension string, entity_id string, fluid string, periodo date, "
                                       "days_in_month bigint, volume double, positive_producing_wells bigint")


def test_membership_revision_adds_volume_and_a_well(spark):
    p = dt.date(2024, 1, 1)
    base = _grid(spark, [("basin", "vaca_muerta", "gas", p, 31, 10.0, 2), ("company", "C", "gas", p, 31, 4.0, 1),
                         ("area", "A", "gas", p, 31, 6.0, 1)])
    rec = spark.createDataFrame([(7, "C", "A", p, 1.0, dt.datetime(2024, 3, 1))],
                                "well_id bigint, company_id string, area_id string, periodo date, "
                                "gas_delta_million_m3 double, reviewed_at timestamp")
    got = {r["dimension"]: (r["volume"], r["positive_producing_wells"]) for r in
           RV.apply_membership_revision(base, rec).collect()}
    assert got == {"basin": (11.0, 3), "company": (5.0, 2), "area": (7.0, 2)}
    bad = rec.withColumn("area_id", F.lit(None).cast("string"))
    assert RV.apply_membership_revision(base, bad).count() == 0


def test_area_transfers_conserve_totals(spark):
    p = dt.date(2024, 1, 1)
    base = _grid(spark, [("area", "A", "oil", p, 31, 10.0, 2), ("area", "A", "gas", p, 31, 1.0, 2)])
    t = spark.createDataFrame([(p, "C", "C", "A", "B", 1, 4.0, 0.5, 1, 1, 0)],
                              "periodo date, old_company_id string, new_company_id string, old_area_id string, "
                              "new_area_id string, well_months bigint, oil_volume double, gas_volume double, "
                              "oil_positive_wells bigint, gas_positive_wells bigint, changed_volumes bigint")
    out = RV.apply_area_transfers(base, t)
    got = {(r["entity_id"], r["fluid"]): r["volume"] for r in out.collect()}
    assert got == {("A", "oil"): 6.0, ("B", "oil"): 4.0, ("A", "gas"): 0.5, ("B", "gas"): 0.5}


def test_snapshot_diff_classes(spark):
    kw = dict(anio=2024, mes=1)
    before = spark.createDataFrame([(1, 2024, 1, 1.0, 1.0), (2, 2024, 1, 1.0, None), (3, 2024, 1, 1.0, 1.0)],
                                   "idpozo bigint, anio bigint, mes bigint, prod_pet_m3 double, prod_gas_km3 double")
    after = spark.createDataFrame([(1, 2024, 1, 1.0, 1.0), (2, 2024, 1, 1.0, None), (4, 2024, 1, 2.0, 1.0),
                                   (3, 2024, 1, 1.5, 1.0)],
                                  "idpozo bigint, anio bigint, mes bigint, prod_pet_m3 double, prod_gas_km3 double")
    got = {r["classification"]: r["rows"] for r in RV.snapshot_diff(before, after).collect()}
    assert got == {"added": 1, "removed": 0, "modified": 1, "identical": 2} and kw
