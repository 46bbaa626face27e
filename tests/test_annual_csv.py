"""Intake of annual CSV files, price snapshots and the fluid reports.  All file and page texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F
from welltide.plans import jobs as J
from welltide.sources import price_pages as PP
from welltide.sources.release import write_fluid_reports
from welltide.sources.schemas import PRICE_PAGES, SOURCE_COLUMNS


def csv_file(*records: dict, header=SOURCE_COLUMNS, end: str = "\n", more: str = "") -> str:
    lines = [",".join(str(r.get(f, "")) for f in header) for r in records]
    return end.join([",".join(header), *lines, ""]) + more


def page(*years: tuple[int, list[str]], release: str = "Release Date: 9/9/2026") -> str:
    return release + "".join(f"<tr><td>{y}</td>{''.join(f'<td>{c}</td>' for c in cells)}</tr>" for y, cells in years)


def test_price_snapshots_name_every_failure(spark):
    cells = ["1.00"] * 8 + ["-"] * 4
    pages = [("gas", page((2026, cells))), ("Oil", page((2026, cells), (2026, cells), release="")), ("oil", None),
             ("oil", page((2026, ["1.5"] * 12), release="Release Date: 12/9/2026")), ("oil", page((2026, ["2.00"] * 12)))]
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    report, prices = PP.price_snapshots(spark.createDataFrame(
        [(i, product, "", at, html) for i, (product, html) in enumerate(pages)], PRICE_PAGES))
    got = {r.page_id: r for r in report.collect()}
    assert [got[i].failures for i in range(5)] == [
        [], ["no_release_date", "repeated_month", "unknown_product"], ["missing_cutoff_price", "no_data_rows", "no_release_date"],
        ["malformed_price", "missing_cutoff_price", "release_after_retrieval"], []]
    assert got[0].price_unit == "MMBTU" and got[0].quotes == 8 and got[2].snapshot_id is None and got[3].quotes is None
    assert {(r.page_id, r.snapshot_id): r["count"] for r in prices.groupBy("page_id", "snapshot_id").count().collect()} == {
        (i, got[i].snapshot_id): 8 for i in (0, 4)}


def test_fluid_reports_use_report_units(spark, sf0001, tmp_path):
    mart = J.mart_of(spark, sf0001).where("dimension = 'basin'")
    basin = {(r.fluid, r.periodo): r for r in mart.collect()}
    report = J.production_report_csv(spark, sf0001)
    rows = {(r.fluid, r.period): r for r in report.collect()}
    assert set(rows) == set(basin)
    for key, r in rows.items():
        assert r.volume == basin[key].volume * (1e6 if key[0] == "gas" else 1)
        assert (r.benchmark is not None) == (key[0] == "gas" and r.estimated_value_usd is not None)
    activity = {(r.fluid, r.periodo): r for r in J.activity_report_csv(spark, sf0001).collect()}
    assert {k: r.positive_producing_wells for k, r in activity.items()} == {k: r.positive_producing_wells for k, r in basin.items()}
    assert all(r.yoy_base == r.periodo.replace(year=r.periodo.year - 1) for r in activity.values())
    write_fluid_reports(report, str(tmp_path / "csv"), "period", {"volume": "volume_{unit}"})
    gas = spark.read.option("header", "true").csv(str(tmp_path / "csv/gas"))
    assert gas.columns[2] == "volume_m3" and gas.where(F.col("mom_pct").isNull()).count() >= 1
    months = [r.period for r in gas.collect()]
    assert months == sorted(months)
