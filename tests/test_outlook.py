"""Completeness by waiting time, type curves and the decline forecast on small made-up wells."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.builders import decl, decl_df
from welltide.operators import fact as FACT
from welltide.operators import outlook as OUT

UTC = dt.timezone.utc


def at(year: int, month: int, day: int = 10) -> dt.datetime:
    return dt.datetime(year, month, day, tzinfo=UTC)


def test_triangle_equals_the_fact_built_at_each_cut(spark):
    rows = [
        decl(idpozo=1, mes=1, prod_pet=10.0, _sdc_batched_at=at(2024, 2)),
        decl(idpozo=1, mes=1, prod_pet=30.0, _sdc_batched_at=at(2024, 4), rectificado="t"),
        decl(idpozo=1, mes=1, prod_pet=99.0, _sdc_batched_at=at(2024, 5)),       # later, but not amended: never current
        decl(idpozo=2, mes=1, prod_pet=float("nan"), prod_gas=-1.0, _sdc_batched_at=at(2024, 4, 1).replace(hour=0)),
        decl(idpozo=3, mes=2, prod_pet=7.0, _sdc_batched_at=at(2024, 2, 20)),
        decl(idpozo=3, mes=2, prod_pet=8.0, _sdc_batched_at=at(2024, 6), periodo=dt.date(2024, 3, 1)),  # moves to March
        decl(idpozo=4, mes=5, formacion="other", _sdc_batched_at=at(2024, 6, 30)),
    ]
    raw = decl_df(spark, rows)
    got = {(r.periodo.month, r.lag_months): r for r in OUT.reporting_triangle(raw).collect()}
    wanted = {}
    for month in (1, 3):
        for lag in range(1, max(1, 6 - month) + 1):
            cut = at(2024, month + lag + 1, 1).replace(hour=0)
            known = FACT.build_well_month_fact(raw.where(raw["_sdc_batched_at"] < cut)).where(f"month(periodo) = {month}").collect()
            wanted[month, lag] = (len(known), *[sum(v for r in known if (v := r[c]) is not None and v >= 0)
                                                for c in ("prod_pet_m3", "prod_gas_km3")])
    assert {k: (r.well_months, r.oil_m3, r.gas_km3) for k, r in got.items()} == wanted
    assert got[1, 1].oil_pct == pytest.approx(100 / 3) and got[1, 5].oil_pct == 100


def test_type_curves_count_calendar_months_from_the_first_oil(spark):
    rows = [decl(idpozo=1, anio=2022, mes=1), decl(idpozo=1, anio=2022, mes=2)]      # may be older than the data
    rows += [decl(idpozo=2, anio=2023, mes=m, prod_pet=v) for m, v in ((1, 0.0), (2, 28.0), (4, 30.0))]
    rows += [decl(idpozo=3, anio=2023, mes=m, prod_pet=v) for m, v in ((4, 60.0), (5, None), (6, 0.0))]
    got = {(r.vintage, r.month_on_production): (r.wells, r.mean_rate / 6.28981077, r.median_rate / 6.28981077)
           for r in OUT.vintage_type_curves(FACT.build_well_month_fact(decl_df(spark, rows))).collect()}
    assert set(got) == {(2023, 1), (2023, 3)}
    assert got[2023, 1] == pytest.approx((2, 1.5, 1.5)) and got[2023, 3] == pytest.approx((2, 0.5, 0.5))


def test_forecast_follows_a_decline_and_never_rises(spark):
    month = {6: 30, 7: 31, 8: 31}
    rows = [decl(idpozo=1, anio=2026, mes=m, prod_pet=100 * 0.5 ** (m - 6) * month[m]) for m in month]       # halves monthly
    rows += [decl(idpozo=2, anio=2026, mes=8, prod_pet=31.0, idareapermisoconcesion=None)]                    # one point
    rows += [decl(idpozo=3, anio=2026, mes=7)]                                                                # stopped
    curves = OUT.decline_curves(FACT.build_well_month_fact(decl_df(spark, rows)))
    assert {r.idpozo: round(math.exp(r.slope), 9) for r in curves.collect()} == {1: 0.5, 2: 1.0}
    got = {(r.area_id, r.periodo): (r.wells, r.oil_bbl / 6.28981077) for r in OUT.base_decline_forecast(curves).collect()}
    assert len(got) == 24 and max(p for _, p in got) == dt.date(2027, 8, 1)
    assert got["A1", dt.date(2026, 9, 1)] == pytest.approx((1, 12.5 * 30))
    assert got[None, dt.date(2027, 2, 1)] == pytest.approx((1, 28))
