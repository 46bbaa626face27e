"""Price pages, the refresh plan, and ranking and filter rules of the dashboard views."""

from __future__ import annotations

import datetime as dt

from tests.builders import  price
from welltide.config import Window
from welltide.operators import monitor as MON
from welltide.operators.fact import build_well_month_fact
from welltide.sources import price_pages as PP
from welltide.sources.groups import operator_group_scan
from welltide.sources.schemas import PRICE_PAGES, SOURCE_CATALOG


def _page(year_rows: list[str], release: str = "9/9/2026") -> str:
    """A made-up price page: a header, data rows and a release date line."""
    head = "<tr><th>Year</th>" + "".join(f"<th>{m}</th>" for m in range(1, 13)) + "</tr>"
    return (f"<html><p>Release Date: {release}</p><table>{head}" + "".join(year_rows)
            + "<tr><td colspan='13'>Source note</td></tr></table></html>")


def _row(year: int, cells: list[str]) -> str:
    return f"<tr><td>{year}</td>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def _pages(spark, rows):
    return spark.createDataFrame(rows, PRICE_PAGES)


def test_page_quotes_skip_blanks_and_stop_at_the_cutoff(spark):
    # Nine quotes then three blanks; an August cutoff keeps eight, the last 91.08.
    cells = ["80.00", "81.00", "82.00", "83.00", "84.00", "85.00", "86.00", "91.08", "92.00", "", "-", "NA"]
    html = _page([_row(2026, cells)])
    t = dt.datetime(2026, 9, 24, 12, tzinfo=dt.timezone.utc)
    pages = _pages(spark, [(1, "oil", "u", t, html)])
    quotes, report = PP.load_reference_prices(pages, dt.date(2026, 8, 1))
    got = sorted((r["periodo"].month, r["price"]) for r in quotes.collect())
    assert len(got) == 8 and got[-1] == (8, 91.08)
    assert report.collect()[0]["failure"] is None
    late, report2 = PP.load_reference_prices(pages, dt.date(2026, 10, 1))
    assert late.count() == 0 and report2.collect()[0]["failure"] == "no_cutoff_quote"


def test_page_failures(spark):
    t = dt.datetime(2026, 9, 24, 12, tzinfo=dt.timezone.utc)
    ok = ["1.00"] * 8 + [""] * 4
    rows = [(1, "oil", "u", t, _page([_row(2026, ok), _row(2026, ok)])),
            (2, "gas", "u", t, _page([_row(2026, ["1.0"] + ok[1:])])),
            (3, "gas", "u", t - dt.timedelta(days=1), _page([_row(2026, ok)], release="12/1/2026")),
            (4, None, "u", t, None)]
    _, report = PP.parse_pages(_pages(spark, rows), dt.date(2026, 8, 1))
    got = {r["page_id"]: r["failure"] for r in report.collect()}
    assert got == {1: "repeated_month", 2: "malformed_cell", 3: "release_after_retrieval", 4: "no_product"}


def test_refresh_plan_reasons(spark):
    d = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(d, "r9", None, "f", "u9", None, d)]
    for day, size in ((0, 10), (1, 10), (2, 11), (9, 11)):
        t = d + dt.timedelta(days=day)
        rows += [(t, "r1", 2025, "f", "u1", size, d), (t, "r2", 2026, "f", "u2", 10, d)]
    plan = MON.refresh_plan(spark.createDataFrame(rows + rows[:1], SOURCE_CATALOG))
    got = {(r["resource_id"], r["listed_at"].day): (r["due"], r["reason"], r["review"]) for r in plan.collect()}
    assert got[("r1", 1)] == (True, "unseen", False) and got[("r2", 1)] == (True, "unseen", False)
    assert got[("r1", 2)] == (False, None, False) and got[("r1", 3)] == (True, "changed", False)
    assert got[("r1", 10)] == (True, "age", False) and got[("r9", 1)] == (False, None, True)
    assert got[("r2", 2)] == (True, "newest", False) and len(got) == 9
