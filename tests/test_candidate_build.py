"""The build passes clean tables and stops at the gate that a faulty one breaks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests.builders import decl, decl_df, groups_df, price, price_df
from welltide.config import Window
from welltide.plans.candidate_build import run_candidate_build
from welltide.sources.schemas import PRICE_PAGES

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
LOADED = dt.datetime(2024, 3, 9, 12, tzinfo=dt.timezone.utc)
NOW = LOADED + dt.timedelta(hours=12)
PRICES = {"oil": ("80.00", "81.50"), "gas": ("2.50", "2.25")}


def declarations():
    """Made-up declarations of two wells in two months, one source file for all."""
    return [decl(idpozo=w, idempresa=f"OP{w}", mes=m, _sdc_extracted_at=LOADED, _sdc_batched_at=LOADED, _sdc_received_at=LOADED)
            for w in (1, 2) for m in (1, 2)]


def prices():
    stamps = dict(retrieved_at=LOADED, source_updated_at=LOADED.date(), accepted_cutoff=FEB)
    return [price(p, m, float(v), **stamps) for p, values in PRICES.items() for m, v in zip((JAN, FEB), values)]


def build(spark, rows=None, price_rows=None, quotes=PRICES, now=NOW, window=Window(JAN, FEB)):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    html = {p: "<p>Release Date: 3/8/2024</p><table><tr><td>2024</td>" + "".join(f"<td>{v}</td>" for v in (*values, *[""] * 10)) + "</tr></table>"
            for p, values in quotes.items()}
    for name, df in {
            "well_declarations": decl_df(spark, rows or declarations()), "benchmark_prices": price_df(spark, price_rows or prices()),
            "operator_groups": groups_df(spark, [("OP1", "G", "Group", "2020-01-01", "", "v1")]),
            "price_pages": spark.createDataFrame([(i, p, "u", LOADED, h) for i, (p, h) in enumerate(html.items())], PRICE_PAGES)}.items():
        df.write.parquet(os.path.join(d, f"{name}.parquet"))
    return run_candidate_build(spark, d, os.path.join(d, "out"), window, now).collect()


def test_clean_tables_pass_every_gate(spark):
    report = build(spark)
    assert {r.status for r in report} == {"pass"}, report[-1]
    assert report[-1].stage == "export"


def changed(rows, **values):
    return [rows[0] | values, *rows[1:]]


@pytest.mark.parametrize(("faulty", "stage"), [
    (lambda: dict(rows=declarations() + declarations()[:1]), "grain"),
    (lambda: dict(rows=changed(declarations(), prod_pet=-1.0)), "raw_gates"),
    (lambda: dict(now=NOW + dt.timedelta(days=30)), "freshness"),
    (lambda: dict(quotes=PRICES | {"gas": ("2.50", "")}), "prices"),
    (lambda: dict(rows=[r for r in declarations() if r["mes"] == 1]), "fact_gates"),
    (lambda: dict(price_rows=prices()[1:]), "valuation"),
    (lambda: dict(quotes=PRICES | {"oil": ("80.00", "81.51")}), "quote_binding"),
], ids=["repeated row", "negative volume", "old load", "no quote for the cutoff", "no row at the cutoff", "missing price", "other quote"])
def test_a_fault_stops_the_build_at_its_gate(spark, faulty, stage):
    report = build(spark, **faulty())
    assert (report[-1].stage, report[-1].status) == (stage, "fail") and all(r.status == "pass" for r in report[:-1]), report[-1]
