"""Totals of operators, areas and the basin on small built rows, against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import decl, decl_df
from welltide.config import Window
from welltide.operators import rollups as R
from welltide.operators.fact import build_well_month_fact
from welltide.sources.groups import operator_group_scan

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
WINDOW = Window(JAN, FEB)
NAN = float("nan")
# Well 7 has two declarations of one month: its year was off by one in the first. Well 40000 lies in another range of wells.
ROWS = [
    dict(idpozo=7, prod_pet=0.1, prod_gas=0.0), dict(idpozo=7, anio=2023, mes=1, periodo=JAN, prod_pet=0.2, prod_gas=3.0),
    dict(idpozo=40000, prod_pet=5.0, prod_gas=None), dict(idpozo=8, idempresa="OP2", empresa="Two", prod_pet=0.3),
    dict(idpozo=9, idempresa="OP3", empresa="Three", idareapermisoconcesion="A2", prod_pet=-1.0, prod_gas=NAN),
    dict(idpozo=9, mes=2, idempresa=None, empresa=None, idareapermisoconcesion=None, areapermisoconcesion=None),
    dict(idpozo=10, mes=2, idempresa="OP2", empresa="Deux")]


@pytest.fixture(scope="module")
def fact(spark):
    return build_well_month_fact(decl_df(spark, [decl(**r) for r in ROWS]), WINDOW)


def test_months_count_each_well_once(fact):
    months = {(r.idempresa, r.periodo): r for r in R.company_month(fact).collect()}
    one = months["OP1", JAN]
    assert (one.well_month_row_count, one.well_count, one.wells_with_oil) == (3, 2, 2)
    assert one.prod_pet_m3 == pytest.approx(5.3) and one.prod_gas_km3 == 3.0
    assert months["OP3", JAN].wells_with_oil == 0 and (None, FEB) in months
    areas = {(r.idareapermisoconcesion, r.periodo): r for r in R.area_month(fact).collect()}
    assert (areas["A1", JAN].well_count, areas["A1", JAN].company_count) == (3, 2)
    assert areas[None, FEB].company_count == 0


def test_dimensions_take_the_latest_name_and_count_over_all_months(fact):
    companies = {r.idempresa: tuple(r)[1:] for r in R.dim_company(fact).collect()}
    assert companies["OP2"] == ("Deux", 2, JAN, FEB) and companies["OP1"][1] == 2 and companies[None][0] is None
    areas = {r.idareapermisoconcesion: (r.well_count, r.company_count) for r in R.dim_area(fact).collect()}
    assert areas == {"A1": (4, 2), "A2": (1, 1), None: (1, 0)}
