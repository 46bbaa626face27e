"""Valuation statuses and values, all-or-nothing USD, complete YTD and exact calendar bases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import decl, decl_df, price, price_df
from welltide.config import Window
from welltide.operators.fact import build_well_month_fact
from welltide.operators.rollups import headline_rate
from welltide.operators.valuation import missing_prices, value_entities, value_well_months

W = Window(dt.date(2024, 1, 1), dt.date(2024, 4, 1))
JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))


def _valued(spark, decls, prices):
    fact = build_well_month_fact(decl_df(spark, decls), W)
    return value_well_months(fact, price_df(spark, prices))


def test_oil_value_and_gas_energy_match_the_reference_figures(spark):
    v = _valued(spark, [decl(prod_pet=10.0, prod_gas=1.0)],
                [price("oil", JAN, 80.0), price("gas", JAN, 2.0)]).collect()[0]
    assert v["oil_value_usd"] == 5031.848615999999 and v["oil_status"] == "available"
    assert v["gas_mmbtu"] == 36.585994723462186 and v["gas_value_usd"] == 73.17198944692437
    assert v["gas_status"] == "reference_scenario"


@pytest.mark.parametrize("decl_kw,price_rows,oil_status,gas_status", [
    ({}, [], "missing_price", "missing_price"),
    ({"prod_pet": -1.0, "prod_gas": float("nan")}, [price("oil", JAN, 80.0), price("gas", JAN, 2.0)],
     "invalid_volume", "invalid_volume"),
    ({}, [price("oil", JAN, 0.0), price("gas", JAN, 2.0, energy_basis=None)], "invalid_price", "invalid_energy_basis"),
    ({}, [price("oil", JAN, 80.0), price("gas", JAN, 2.0), price("gas", JAN, 2.5)], "available", "missing_price"),
    ({"prod_gas": None}, [price("oil", JAN, 80.0, currency="EUR"), price("gas", JAN, float("inf"))],
     "invalid_price", "invalid_price"),
])
def test_status_order(spark, decl_kw, price_rows, oil_status, gas_status):
    v = _valued(spark, [decl(**decl_kw)], price_rows).collect()
    assert len(v) == 1
    assert (v[0]["oil_status"], v[0]["gas_status"]) == (oil_status, gas_status)


def test_zero_volume_is_worth_zero(spark):
    v = _valued(spark, [decl(prod_pet=0.0)], [price("oil", JAN, 80.0)]).collect()[0]
    assert v["oil_value_usd"] == 0.0


def test_ytd_needs_every_month_and_bases_never_cross_a_gap(spark):
    decls = [decl(mes=1, prod_pet=80 / 6.28981077 / 1.0), decl(mes=3, prod_pet=90 / 6.28981077)]
    prices = [price("oil", JAN, 1.0), price("oil", MAR, 1.0)]
    e = value_entities(_valued(spark, decls, prices)).filter("entity_type = 'basin'")
    mar = e.filter(f"periodo = '{MAR}'").collect()[0]
    assert mar["oil_ytd_usd"] is None and mar["oil_prev_month_usd"] is None


def test_zero_base_gives_delta_but_no_percent(spark):
    decls = [decl(mes=1, prod_pet=0.0), decl(mes=2, prod_pet=90 / 6.28981077)]
    prices = [price("oil", JAN, 1.0), price("oil", FEB, 1.0)]
    e = value_entities(_valued(spark, decls, prices)).filter("entity_type = 'basin'")
    feb = e.filter(f"periodo = '{FEB}'").collect()[0]
    assert feb["oil_ytd_usd"] == pytest.approx(90.0) and feb["oil_prev_month_usd"] == 0.0
    assert feb["oil_mom_pct"] is None


def test_one_unvalued_well_makes_the_month_null(spark):
    decls = [decl(idpozo=1), decl(idpozo=2, prod_pet=-5.0)]
    e = value_entities(_valued(spark, decls, [price("oil", JAN, 80.0)])).filter("entity_type = 'basin'").collect()
    assert e[0]["oil_value_usd"] is None


def test_company_and_area_sums_equal_the_basin(spark, sf0001):
    from welltide.plans import jobs as J
    e = J.entity_valuation(spark, sf0001)
    b = {r["periodo"]: r["oil_volume_bbl"] for r in e.filter("entity_type = 'basin'").collect()}
    for kind in ("company", "area"):
        s = {r["periodo"]: r["s"] for r in e.filter(f"entity_type = '{kind}'").groupBy("periodo")
             .agg({"oil_volume_bbl": "sum"}).withColumnRenamed("sum(oil_volume_bbl)", "s").collect()}
        for p, v in b.items():
            if v == v:
                assert s[p] == pytest.approx(v, rel=1e-12)


def test_missing_prices_reasons(spark):
    decls = [decl(mes=1), decl(mes=2), decl(mes=3)]
    fact = build_well_month_fact(decl_df(spark, decls), W)
    prices = price_df(spark, [price("oil", JAN, 80.0), price("gas", JAN, 2.0), price("oil", FEB, 1.0),
                              price("oil", FEB, 1.0), price("gas", FEB, 0.0), price("oil", MAR, 1.0),
                              price("gas", MAR, 1.0)])
    got = {(r["product"], r["periodo"]): r["reason"] for r in missing_prices(fact, prices).collect()}
    assert got == {("oil", FEB): "repeated", ("gas", FEB): "invalid"}


@pytest.mark.parametrize("rows,rate,prod", [
    ([dict(mes=1, prod_pet=62.0, tef=15.5), dict(idpozo=2, mes=1, prod_pet=0.0, tef=0.0)], 2.0, 4.0),
    ([dict(mes=4, prod_pet=60.0, tef=0.0)], 2.0, None),
    ([dict(mes=1, prod_pet=100.0), dict(mes=2, prod_pet=56.0, tef=14.0)], 2.0, 4.0),
])
def test_headline_rate_fixtures(spark, rows, rate, prod):
    # 2025 is not a leap year, as in the reference's fixture months.
    w = Window(dt.date(2025, 1, 1), dt.date(2025, 4, 1) if any(r["mes"] == 4 for r in rows) else
               dt.date(2025, max(r["mes"] for r in rows), 1))
    fact = build_well_month_fact(decl_df(spark, [decl(anio=2025, **r) for r in rows]), w)
    h = headline_rate(fact).collect()
    assert len(h) == 1 and h[0]["rate_m3_per_day"] == rate and h[0]["productivity_m3_per_day"] == prod
    if rate == 2.0 and prod == 4.0 and h[0]["mes"] == 1:
        assert h[0]["rate_bbl_per_day"] == 12.57962154
