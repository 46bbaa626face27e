"""Facts stored in buckets join without a shuffle and compare as before."""

from __future__ import annotations

import datetime as dt

from tests.builders import decl, decl_df
from welltide.config import Window
from welltide.operators import revisions as RV
from welltide.operators.fact import build_well_month_fact
from welltide.plans import jobs as J
from welltide.session import stage_bucketed


def facts(spark):
    window = Window(dt.date(2024, 1, 1), dt.date(2024, 2, 1))
    before = [decl(idpozo=w) for w in range(1, 5)] + [decl(idpozo=9, prod_gas=float("nan"))]
    after = [decl(idpozo=1), decl(idpozo=2, prod_pet=11.0), decl(idpozo=3, idempresa="OP2"), decl(idpozo=5), decl(idpozo=9, prod_gas=float("nan"))]
    return [stage_bucketed(build_well_month_fact(decl_df(spark, rows), window).select(*RV.COMPARED_COLUMNS), name, RV.KEY)
            for name, rows in (("before", before), ("after", after))]


def test_buckets_compare_without_a_shuffle(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        before, after = facts(spark)
        diff = RV.snapshot_diff(before, after)
        moved = RV.dimension_transitions(before, after)
        assert {r.classification: r.rows for r in diff.collect()} == {"added": 1, "removed": 1, "modified": 1, "identical": 3}
        assert [(r.old_company_id, r.new_company_id, r.well_months, r.changed_volumes) for r in moved.collect()] == [("OP1", "OP2", 1, 0)]
        for df in (diff, moved):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "hashpartitioning(idpozo" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_more_rows_make_more_buckets(spark, sf0001, monkeypatch):
    monkeypatch.setattr(J, "_STORED", {})
    monkeypatch.setattr("welltide.session.ROWS_PER_TASK", 100)
    before, after = J._compared_facts(spark, sf0001)
    buckets = -(-after.count() // 100)
    assert buckets > int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = before.join(after.hint("merge"), RV.KEY)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"out of {buckets}") == 2 and "Exchange" not in plan
