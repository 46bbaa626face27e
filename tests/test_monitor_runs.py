"""Runs of the source monitor on small built deliveries (made-up wells and volumes)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import price, price_df
from welltide.operators import monitor_runs as MR
from welltide.sources.schemas import MONITOR_RUNS, MONTH_DELIVERIES

APRIL, MAY, JUNE = (dt.date(2026, m, 1) for m in (4, 5, 6))
MARCH = dt.date(2026, 3, 1)


def at(day, hour=6, month=7):
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def test_events_go_to_the_next_run_and_of_equal_runs_to_the_first(spark):
    runs = spark.createDataFrame([(3, at(2)), (2, at(2)), (5, at(4)), (4, at(4))], "run_id long, run_at timestamp")
    events = [(1, at(1)), (2, at(2)), (3, at(2, 7)), (4, at(4)), (5, at(5)), (6, None), (7, at(1))]
    found = MR.assign_to_runs(spark.createDataFrame(events, "event int, happened_at timestamp"), runs)
    assert {r.event: r.run_id for r in found.collect()} == {1: 2, 2: 2, 3: 4, 4: 4, 5: None, 6: None, 7: 2}


def delivery(when, wells, month=JUNE, oil=10.0):
    return [(when, month, w, "OP1", "vaca muerta", "NO CONVENCIONAL", oil, 5.0) for w in wells]


@pytest.fixture(scope="module")
def judged(spark):
    wells = list(range(1, 101))
    deliveries = (delivery(at(1, 5), wells[:50]) + delivery(at(2, 5), wells) + delivery(at(3, 5), wells) + delivery(at(4, 5), wells)
                  + delivery(at(5, 6), wells + [1]) + delivery(at(6, 5), wells) + delivery(at(9, 5), wells) + delivery(at(10, 5), wells, oil=1000.0))
    runs = [(i, at(i), MAY, "timeout" if i in (7, 8) else None) for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)] + [(0, at(30, month=6), MAY, None)]
    profiles = spark.createDataFrame([(m, 100, 100, 100, 100, 1000.0, 500.0) for m in (MARCH, APRIL, MAY)],
                                     "periodo date, rows long, vm_rows long, oil_wells long, gas_wells long, oil_m3 double, gas_km3 double")
    prices = price_df(spark, [price("oil", JUNE, 80.0), price("gas", JUNE, 2.5)])
    observed = MR.deliveries_observed(spark.createDataFrame(deliveries, MONTH_DELIVERIES).repartition(4))
    return MR.run_readiness(spark.createDataFrame(runs, MONITOR_RUNS), observed, profiles, prices)


def test_a_month_is_ready_once_complete_and_stable(judged):
    june = {r.run_id: (r.ready, r.degraded, r.reasons) for r in judged.collect() if r.periodo == JUNE}
    low = [f"low_{c}" for c in ("rows", "vm_rows", "oil_wells", "gas_wells")]
    assert 0 not in june and june[1] == (False, False, low + ["not_stable"])
    assert june[2][2] == june[3][2] == ["not_stable"] and june[4] == (True, False, [])
    # A delivery at the very time of a run counts for it; this one repeats a well.
    assert june[5] == (False, True, ["duplicate_well_months", "not_stable"])
    assert june[8] == (False, True, ["observation_stale", "not_stable"]) and june[9] == (True, False, [])
    assert june[10][2] == ["unusual_oil_m3", "not_stable"]


def test_report_counts_events_and_withdraws_a_month_once(judged):
    events = MR.run_events(judged)
    report = {r.run_id: (r.status, r.ready_months, r.events, r.kinds) for r in MR.monitor_report(judged, events).collect()}
    assert report[0] == report[1] == ("observed", [], 0, [])
    assert report[4] == ("observed", [JUNE], 1, ["month_ready_for_review"])
    assert report[5] == ("degraded", [], 1, ["month_readiness_withdrawn"])
    assert report[7] == report[8] == ("degraded", [], 1, ["source_observation_failed"])
    assert report[9][1:] == ([JUNE], 1, ["month_ready_for_review"]) and report[10][1:] == ([], 1, ["month_readiness_withdrawn"])
