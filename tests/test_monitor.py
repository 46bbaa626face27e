"""Fingerprint invariances and observation replay."""

from __future__ import annotations

import datetime as dt

from tests.builders import T0, decl, decl_df
from welltide.operators import monitor as M


def _fp(spark, rows):
    return {r["periodo"]: (r["fingerprint"], r["vm_fingerprint"]) for r in
            M.monthly_fingerprint(decl_df(spark, rows)).collect()}


def test_fingerprint_is_blind_to_order_number_form_and_arrival_fields(spark):
    a = [decl(idpozo=1, prod_pet=1.0), decl(idpozo=2, prod_pet=2.5)]
    b = [decl(idpozo=2, prod_pet=2.50, fecha_data=T0, idusuario=7), decl(idpozo=1, prod_pet=1.00)]
    assert _fp(spark, a) == _fp(spark, b)


def test_fingerprint_sees_an_operator_change_with_equal_totals(spark):
    a = [decl(idpozo=1, idempresa="A")]
    b = [decl(idpozo=1, idempresa="B")]
    assert _fp(spark, a) != _fp(spark, b)


def test_replay_counts_confirmations_and_resets_on_change(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=6)
    rows = [decl(idpozo=1, _sdc_batched_at=t1), decl(idpozo=1, _sdc_batched_at=t2),
            decl(idpozo=1, prod_pet=99.0, _sdc_batched_at=t3), decl(idpozo=2, mes=2, _sdc_batched_at=t3)]
    got = {r["periodo"].month: r for r in M.advance_observations(decl_df(spark, rows)).collect()}
    assert got[1]["observations"] == 1 and got[1]["stable_since"].replace(tzinfo=None) == t3.replace(tzinfo=None)
    rows2 = rows[:2]
    got2 = M.advance_observations(decl_df(spark, rows2)).collect()[0]
    assert got2["observations"] == 2 and got2["rows"] == 1


def test_profile_counts_repeats_in_the_latest_load(spark):
    rows = [decl(idpozo=1), decl(idpozo=1), decl(idpozo=2, formacion="otra", prod_gas=-1.0)]
    p = M.monthly_profile(decl_df(spark, rows)).collect()[0]
    assert (p["rows"], p["vm_rows"], p["duplicate_rows"], p["negative_fields_outside_product"]) == (3, 2, 1, 1)
    assert str(p["oil_m3"]) == "20.000000"


def test_the_latest_load_is_found_without_a_second_shuffle(spark):
    rows = [decl(idpozo=1), decl(idpozo=1, prod_pet=2.0, _sdc_batched_at=T0 + dt.timedelta(days=1)), decl(idpozo=2)]
    latest = M.latest_parts(M.load_parts(decl_df(spark, rows)))
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r["idpozo"], r["oil_m3"]) for r in latest.collect()) == [(1, 2), (2, 10)]
