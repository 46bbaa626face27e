"""Scope, deduplication order and window of the well-month fact."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests.builders import T0, decl, decl_df
from welltide.config import Window
from welltide.operators.fact import build_well_month_fact, key_violations
from welltide.sources.tables import table_path

W = Window(dt.date(2024, 1, 1), dt.date(2024, 3, 1))
LATER = T0 + dt.timedelta(days=30)


def _oil(spark, rows):
    f = build_well_month_fact(decl_df(spark, rows), W)
    return {(r["idpozo"], r["mes"]): r["prod_pet_m3"] for r in f.collect()}


def test_amended_row_wins_over_a_later_load(spark):
    rows = [decl(prod_pet=1.0, rectificado="T"), decl(prod_pet=2.0, _sdc_batched_at=LATER)]
    assert _oil(spark, rows) == {(1, 1): 1.0}


def test_latest_batch_then_latest_extraction_win(spark):
    rows = [decl(prod_pet=1.0), decl(prod_pet=2.0, _sdc_batched_at=LATER),
            decl(idpozo=2, prod_pet=3.0, _sdc_extracted_at=None),
            decl(idpozo=2, prod_pet=4.0, _sdc_extracted_at=T0 - dt.timedelta(days=1))]
    assert _oil(spark, rows) == {(1, 1): 2.0, (2, 1): 4.0}


def test_scope_is_exact_and_bad_months_are_dropped(spark):
    rows = [decl(idpozo=1), decl(idpozo=2, formacion="Vaca Muerta"), decl(idpozo=3, tipo_de_recurso="NO CONVENCIONAL "),
            decl(idpozo=4, mes=13), decl(idpozo=5, anio=2023, mes=12)]
    assert set(_oil(spark, rows)) == {(1, 1)}


def test_missing_period_falls_back_to_year_and_month_and_nan_is_kept(spark):
    rows = [decl(idpozo=7, mes=2, periodo=None, prod_pet=float("nan"))]
    f = build_well_month_fact(decl_df(spark, rows), W).collect()
    assert f[0]["periodo"] == dt.date(2024, 2, 1) and f[0]["days_in_month"] == 29
    assert f[0]["prod_pet_m3"] != f[0]["prod_pet_m3"]


def test_window_applies_after_dedupe(spark):
    # The newer load moves the well-month out of the window, so it must vanish.
    rows = [decl(idpozo=9, mes=3), decl(idpozo=9, mes=3, periodo=dt.date(2024, 4, 1), _sdc_batched_at=LATER)]
    assert _oil(spark, rows) == {}


def test_key_is_unique_on_the_sample(spark, sf0001):
    from welltide.plans.jobs import fact_of
    assert key_violations(fact_of(spark, sf0001)).count() == 0


def test_rows_are_shuffled_once_and_unsorted(spark):
    plan = build_well_month_fact(decl_df(spark, [decl()]), W)._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange ")
    assert before.startswith("rangepartitioning(anio") and "Sort " in after and "Sort " not in before


def test_more_rows_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("welltide.session.ROWS_PER_TASK", 2)
    fact = build_well_month_fact(decl_df(spark, [decl(idpozo=k) for k in range(1, 61)]), W)
    assert fact.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert fact.count() == 60


def test_names_of_many_rows_are_shuffled_as_numbers(spark, monkeypatch):
    rows = [decl(idpozo=k, empresa=name, idempresa=op, provincia=None if k % 3 else "Sur", prod_pet=float(k), rectificado=flag)
            for k in range(1, 31) for name, op, flag in ((None, "OP1", "f"), ("Operator One", None, "t" if k % 2 else "f"))]
    raw = decl_df(spark, rows)
    plain = build_well_month_fact(raw, W).collect()
    monkeypatch.setattr("welltide.session.ROWS_PER_TASK", 20)
    fact = build_well_month_fact(raw, W)
    assert sorted(fact.collect()) == sorted(plain) and len(plain) == 30
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan[plan.index("RepartitionByExpression"):].splitlines()[1]
    assert "_shared0" in shuffled and "empresa" not in shuffled and "provincia" not in shuffled


def test_the_stored_fact_leaves_out_its_hashed_id(spark):
    from welltide.plans.jobs import fact_of
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = decl_df(spark, [decl(idpozo=k, mes=m) for k in (1, 2) for m in (1, 2)])
    raw.write.parquet(table_path(folder, "well_declarations"))
    fact = fact_of(spark, folder)
    assert "well_month_id" not in spark.read.parquet(*fact.inputFiles()).columns
    assert sorted(fact.collect()) == sorted(build_well_month_fact(raw).collect()) and fact.count() == 4
