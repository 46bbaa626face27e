"""Histories of single wells against plain Python, on made-up wells and on the sample tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from tests.builders import decl, decl_df
from welltide.config import Window
from welltide.operators import outlook as OUT
from welltide.operators import well_history as WH
from welltide.operators.fact import build_well_month_fact
from welltide.plans import jobs as J

WINDOW = Window(dt.date(2022, 1, 1), dt.date(2024, 6, 1))
VOLUMES = {"oil": lambda r: r.prod_pet_m3, "gas": lambda r: r.prod_gas_km3}


def month(index):
    return dt.date(index // 12, index % 12 + 1, 1)


def usable(v):
    return v if v is not None and math.isfinite(v) and v > 0 else 0.0


@pytest.fixture(scope="module")
def fact(spark):
    """Wells that change hands, pause, and slip a unit now and then."""
    rng, rows = random.Random(4), []
    for well in range(1, 60):
        owner, level = rng.choice(["A", "B", "C"]), rng.uniform(1, 50)
        for i in range(30):
            if rng.random() < 0.15:
                continue
            owner = rng.choice(["A", "B", "C", None]) if rng.random() < 0.1 else owner
            oil = level * rng.uniform(0.5, 1.5) * (1000 if rng.random() < 0.03 else 1) * (rng.random() > 0.2)
            rows.append(decl(idpozo=well, anio=2022 + i // 12, mes=i % 12 + 1, idempresa=owner, prod_pet=rng.choice([oil, oil, oil, float("nan"), -1.0]),
                             prod_gas=rng.choice([oil / 2, None]), idareapermisoconcesion=rng.choice(["X"] * 12 + ["Y", None])))
    return build_well_month_fact(decl_df(spark, rows), WINDOW).cache()


def test_growth_equals_a_plain_comparison_and_adds_up(fact):
    rows = fact.withColumn("company_id", fact["idempresa"]).fillna("none", "company_id")
    held, first = {}, {}
    for r in rows.collect():
        for fluid, unit in (("oil", 6.28981077), ("gas", 0.001)):
            if v := usable(VOLUMES[fluid](r)) * unit:
                at = r.anio * 12 + r.mes - 1
                held[fluid, r.idpozo, at] = r.company_id, v
                first[fluid, r.idpozo] = min(first.get((fluid, r.idpozo), at), at)
    wanted = defaultdict(lambda: dict.fromkeys(["base_volume", *WH.GROWTH, "volume"], 0.0))
    for at in range(2023 * 12, 2024 * 12 + 6):
        for fluid, well in first:
            (now, v), (base, b) = (held.get((fluid, well, m), (None, 0.0)) for m in (at, at - 12))
            if now:
                kind = ("continuing" if base == now else "acquired") if base else "new_wells" if first[fluid, well] > at - 12 else "restarted"
                own = wanted[fluid, month(at), now]
                own["volume"] += v
                own[kind] += v - b if base == now else v
            if base:
                own = wanted[fluid, month(at), base]
                own["base_volume"] += b
                if base != now:
                    own["divested" if now else "stopped"] -= b
    got = {(r.fluid, r.periodo, r.company_id): r.asDict() for r in WH.growth_attribution(rows, WINDOW).collect()}
    assert got.keys() == wanted.keys()
    for key, want in wanted.items():
        assert {c: got[key][c] for c in want} == pytest.approx(want, abs=1e-6)
        assert want["base_volume"] + sum(want[c] for c in WH.GROWTH) == pytest.approx(want["volume"], abs=1e-6)


def test_periods_of_holders_have_no_gaps(fact):
    wells = defaultdict(list)
    for r in sorted(fact.collect(), key=lambda r: (r.anio, r.mes)):
        if r.idempresa is not None and r.idareapermisoconcesion is not None:
            periods, holder = wells[r.idpozo], (r.idempresa, r.idareapermisoconcesion)
            if not periods or periods[-1][0] != holder:
                periods.append([holder, r.anio * 12 + r.mes - 1, 0])
            periods[-1][2] += 1
    wanted = {(well, *holder, month(start), month(after[1] - 1) if after else None, n)
              for well, periods in wells.items() for (holder, start, n), after in zip(periods, [*periods[1:], None])}
    assert set(map(tuple, WH.ownership_history(fact).collect())) == wanted


def test_suspect_volumes_stand_out_from_the_months_around(fact):
    volumes, totals = defaultdict(dict), defaultdict(float)
    for r in fact.collect():
        for fluid, of in VOLUMES.items():
            if v := usable(of(r)):
                volumes[r.idpozo, fluid][r.anio * 12 + r.mes - 1] = v
                totals[fluid, r.anio * 12 + r.mes - 1] += v
    wanted = {}
    for (well, fluid), own in volumes.items():
        for at, v in own.items():
            near = [x for m, x in own.items() if m != at and abs(m - at) <= 12]
            if len(near) >= 3 and v >= 100 * statistics.median(near):
                wanted[well, month(at), fluid] = v, statistics.median(near), 100 * v / totals[fluid, at]
    got = {(r.idpozo, r.periodo, r.fluid): (r.volume, r.usual_volume, r.month_share_pct) for r in WH.suspect_volumes(fact).collect()}
    assert len(wanted) > 10 and got.keys() == wanted.keys()
    assert all(got[k] == pytest.approx(v) for k, v in wanted.items())


def test_estimates_multiply_the_steps_ahead(spark):
    # Lags of three months: the oldest has all, the newest only the first; gas of the first lag is not known at all.
    lags = [(1, 1, 50.0, 0.0), (1, 2, 80.0, 4.0), (1, 3, 100.0, 4.0), (2, 1, 50.0, 0.0), (2, 2, 120.0, 6.0), (3, 1, 10.0, 7.0)]
    triangle = spark.createDataFrame([(dt.date(2024, m, 1), *rest) for m, *rest in lags], "periodo date, lag_months int, oil_m3 double, gas_km3 double")
    got = {r.periodo.month: tuple(r)[1:] for r in OUT.recent_month_estimates(triangle).collect()}
    assert got[1] == (3, 100.0, 4.0, 100.0, 4.0) and got[2] == pytest.approx((2, 120.0, 6.0, 150.0, 6.0))
    assert got[3] == pytest.approx((1, 10.0, 7.0, 10 * 2.0 * 1.25, 7.0))


def test_the_oldest_sample_month_is_complete(spark, sf0001):
    rows = sorted(J.recent_month_estimates(spark, sf0001).collect(), key=lambda r: r.periodo)
    assert (rows[0].expected_oil_m3, rows[0].expected_gas_km3) == (rows[0].oil_m3, rows[0].gas_km3)
