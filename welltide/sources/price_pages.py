"""Benchmark quotes from retained price web pages.

Each page holds a table whose data rows are a year cell and twelve month
cells, plus a ``Release Date: M/D/YYYY`` line.  Parsing is a set of regular
expressions and a ``posexplode`` over every page at once; no page is handled
on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from welltide import config as C

# Cell texts that stand for "no quote this month".
BLANK_CELLS = ["", "-", "--", "NA", "W"]
ROW_PATTERN = r"(?is)<tr[^>]*>(.*?)</tr>"
CELL_PATTERN = r"(?is)<td[^>]*>(.*?)</td>"
RELEASE_PATTERN = r"Release Date:\s*(\d{1,2}/\d{1,2}/\d{4})"
PRICE_PATTERN = r"^[0-9]+\.[0-9]{2}$"


def page_cells(pages: DataFrame) -> DataFrame:
    """One row per month cell of every data row: page, year, month, trimmed text."""
    rows = pages.select("page_id", "product", "retrieved_at",
                        F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(ROW_PATTERN), 1))
                        .alias("tr"))
    cells = rows.select("page_id", "product", "retrieved_at",
                        F.regexp_extract_all("tr", F.lit(CELL_PATTERN), 1).alias("td"))
    data = cells.filter((F.size("td") == 13) & F.trim(F.col("td")[0]).rlike(r"^[0-9]{4}$"))
    data = data.select("page_id", "product", "retrieved_at",
                       F.trim(F.col("td")[0]).cast("int").alias("year"),
                       F.posexplode(F.slice("td", 2, 12)).alias("pos", "cell"))
    return data.select("page_id", "product", "retrieved_at", "year", (F.col("pos") + 1).alias("month"),
                       F.trim("cell").alias("cell"))


def parse_pages(pages: DataFrame, cutoff: dt.date | None = C.DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Parse every page; return (quotes, page report).

    The report has one row per page with its release date, data-row count and
    the failure reason (NULL when the page parsed).  Quotes are the month
    cells that hold a number, for every page; callers pick pages.  With a
    cutoff, a page without a quote for the cutoff month fails.
    """
    cells = page_cells(pages)
    blank = F.col("cell").isin(*BLANK_CELLS)
    cells = cells.withColumn("periodo", F.make_date("year", "month", F.lit(1)))
    cells = cells.withColumn("malformed", ~blank & ~(F.col("cell").rlike(PRICE_PATTERN)
                                                     & (F.col("cell").try_cast("double") > 0)))
    per_page = cells.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("_cells"),
        (F.count(F.lit(1)) - F.count_distinct("periodo")).alias("_repeats"),
        F.count_if("malformed").alias("_malformed"),
        F.count_if(~blank & (F.col("periodo") == F.lit(cutoff)) if cutoff else F.lit(False)).alias("_cutoff"))
    rel = F.try_to_date(F.regexp_extract(F.coalesce("html", F.lit("")), RELEASE_PATTERN, 1), "M/d/yyyy")
    report = pages.select("page_id", "product", "url", "retrieved_at", rel.alias("release_date")).join(
        per_page, "page_id", "left")
    has_data = F.coalesce(F.col("_cells"), F.lit(0)) > 0
    reason = (F.when(F.col("product").isNull(), "no_product")
              .when(~has_data, "no_table")
              .when(F.col("_repeats") > 0, "repeated_month")
              .when(F.col("_malformed") > 0, "malformed_cell")
              .when(F.col("release_date").isNull(), "no_release_date")
              .when(F.col("release_date") > F.to_date("retrieved_at"), "release_after_retrieval"))
    if cutoff is not None:
        reason = reason.when(F.col("_cutoff") == 0, "no_cutoff_quote")
    report = report.select("page_id", "product", "url", "retrieved_at", "release_date",
                           has_data.alias("has_data"), reason.alias("failure"))
    quotes = cells.filter(~blank & ~F.col("malformed")).select(
        "page_id", "product", "periodo", F.col("cell").cast("double").alias("price"))
    return quotes, report


def load_reference_prices(pages: DataFrame, cutoff: dt.date = C.DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """One quote per product and month up to the cutoff, from each product's latest data page.

    Returns (quotes, page report).  A product whose latest data page fails
    gets no rows; the report names the reason.
    """
    quotes, report = parse_pages(pages, cutoff)
    latest = W.partitionBy("product").orderBy(F.col("retrieved_at").desc(), F.col("page_id").desc())
    chosen = (report.filter(F.col("has_data") & F.col("product").isNotNull())
              .withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
              .filter(F.col("failure").isNull())
              .select("page_id", "release_date", "retrieved_at"))
    out = quotes.join(F.broadcast(chosen), "page_id").filter(F.col("periodo") <= F.lit(cutoff))
    return out.select("product", "periodo", "price", "release_date", "retrieved_at", "page_id"), report


def refuse_without_cutoff(quotes: DataFrame, cutoff: dt.date = C.DEFAULT_CUTOFF,
                          products: tuple[str, ...] = ("oil", "gas")) -> None:
    """Fail when a product lacks a quote for the cutoff month."""
    have = {r["product"] for r in quotes.filter(F.col("periodo") == F.lit(cutoff)).select("product")
            .distinct().collect()}
    missing = [p for p in products if p not in have]
    if missing:
        raise ValueError(f"no quote for the cutoff month {cutoff} for {missing}")


def price_snapshots(pages: DataFrame, cutoff: dt.date = C.DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Every page as a snapshot, or all the reasons why it failed; and the price rows of the good ones.

    The hash of a page's text names its snapshot.  A failed page keeps the hash
    but has no benchmark, dates or price rows.  ``cutoff`` must be quoted.
    """
    cells = page_cells(pages).withColumn("periodo", F.make_date("year", "month", F.lit(1)))
    filled = ~F.col("cell").isin(*BLANK_CELLS)
    good = F.coalesce(F.col("cell").rlike(PRICE_PATTERN) & (F.col("cell").try_cast("double") > 0), F.lit(False))
    cells = cells.select("page_id", "periodo", F.when(filled & good, F.col("cell").cast("double")).alias("price"),
                         (filled & ~good).alias("malformed"))
    early = F.col("price").isNotNull() & (F.col("periodo") <= F.lit(cutoff))
    found = cells.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("cells"), F.count_distinct("periodo").alias("months"), F.max("malformed").alias("malformed"),
        F.count_if(early).alias("quotes"), F.min(F.when(early, F.col("periodo"))).alias("first_periodo"),
        F.max(F.when(early, F.col("periodo"))).alias("last_periodo"))
    oil, released = F.col("product") == "oil", F.col("release_date")
    checks = {
        "unknown_product": ~F.coalesce(F.col("product").isin("oil", "gas"), F.lit(False)),
        "no_data_rows": F.col("cells").isNull(),
        "repeated_month": F.col("cells") > F.col("months"),
        "malformed_price": F.col("malformed"),
        "no_release_date": released.isNull(),
        "release_after_retrieval": released > F.to_date("retrieved_at"),
        "missing_cutoff_price": ~F.coalesce(F.col("last_periodo") == F.lit(cutoff), F.lit(False)),
    }
    release = F.try_to_date(F.regexp_extract(F.coalesce("html", F.lit("")), RELEASE_PATTERN, 1), "M/d/yyyy")
    judged = pages.select("page_id", "product", "retrieved_at", F.sha2("html", 256).alias("snapshot_id"), release.alias("release_date"))
    judged = judged.join(found, "page_id", "left").withColumn(
        "failures", F.array_sort(F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))))
    details = {
        "benchmark": F.when(oil, C.OIL_BENCHMARK).otherwise(C.GAS_BENCHMARK),
        "price_unit": F.when(oil, C.OIL_PRICE_UNIT).otherwise(C.GAS_PRICE_UNIT),
        "energy_basis": F.when(~oil, F.lit(C.GAS_ENERGY_BASIS)),
        **{c: F.col(c) for c in ("release_date", "quotes", "first_periodo", "last_periodo")},
    }
    passes = F.size("failures") == 0
    report = judged.select("page_id", "product", "failures", "snapshot_id",
                           *[F.when(passes, value).alias(name) for name, value in details.items()])
    kept = judged.where(passes).select("page_id", "product", "retrieved_at", "snapshot_id", F.col("release_date").alias("source_updated_at"),
                                       *[details[c].alias(c) for c in ("benchmark", "price_unit", "energy_basis")])
    prices = cells.where(early).select("page_id", "periodo", "price").join(kept, "page_id").withColumns(
        {"currency": F.lit(C.PRICE_CURRENCY), "accepted_cutoff": F.lit(cutoff)})
    return report, prices


def price_revision_events(pages: DataFrame, window: C.Window = C.DEFAULT_WINDOW) -> DataFrame:
    """Accepted months whose quote changed or vanished between consecutive usable pages."""
    quotes, report = parse_pages(pages, cutoff=None)
    # A release dated after retrieval still yields comparable quotes here.
    usable = report.filter(F.col("failure").isNull() | (F.col("failure") == "release_after_retrieval")).withColumn(
        "ord", F.row_number().over(W.partitionBy("product").orderBy("retrieved_at", "page_id")))
    q = quotes.join(F.broadcast(usable.select("page_id", "ord")), "page_id")
    acc = F.col("periodo").between(F.lit(window.start), F.lit(window.end))
    before = q.filter(acc).select("product", F.col("ord").alias("b_ord"), "periodo", F.col("price").alias("before"))
    nxt = usable.select("product", (F.col("ord") - 1).alias("b_ord"), "retrieved_at")
    after = q.select("product", (F.col("ord") - 1).alias("b_ord"), "periodo", F.col("price").alias("after"))
    pairs = before.join(nxt, ["product", "b_ord"]).join(after, ["product", "b_ord", "periodo"], "left")
    kind = (F.when(F.col("after").isNull(), "accepted_price_missing")
            .when(F.col("after") != F.col("before"), "accepted_price_revised"))
    return pairs.select(kind.alias("kind"), F.col("product").alias("fluid"), "periodo", "retrieved_at",
                        "before", "after").filter(F.col("kind").isNotNull())
