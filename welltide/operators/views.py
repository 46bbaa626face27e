"""Dashboard views over the dense mart: histories, KPIs, rankings, filters, top-k.

Every view reads the stored mart (one row per fluid, dimension, entity and
month).  Selections (fluid, month, mode, comparison) are parameters; where a
view serves one month, it filters the mart first so the windows run over a
single (fluid, dimension) slice.  Calendar bases use range frames over a
month index, so a gap never borrows the previous observed row.  Global
orderings (positions, sort orders) are windows over one month's entities,
bounded by the entity count, never by the raw data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from welltide import config as C
from welltide.functions import columns as X

DEFAULT_PERIOD = C.DEFAULT_CUTOFF
RANGES = (12, 24, 36, 0)


def _d(period: dt.date) -> Column:
    return F.lit(period)


def measure(mode: str) -> Column:
    """Volume, or stored USD when finite and not negative (never recomputed from prices)."""
    if mode == "volume":
        return F.col("volume")
    if mode == "usd":
        usd = F.col("estimated_value_usd")
        return F.when(X.is_finite(usd) & (usd >= 0), usd)
    raise ValueError(f"unknown mode {mode!r}")


def basin(mart: DataFrame, fluid: str | None = None) -> DataFrame:
    b = mart.filter(F.col("dimension") == "basin")
    return b.filter(F.col("fluid") == fluid) if fluid else b


def _offset_value(col: str, keys: list[str], k: int) -> Column:
    w = W.partitionBy(*keys).orderBy("_mi").rangeBetween(-k, -k)
    return F.first(col).over(w)


def _with_mi(df: DataFrame) -> DataFrame:
    return df.withColumn("_mi", X.month_index("periodo"))


# ------------------------------------------------------------------ history window

def history_window(mart: DataFrame, fluid: str = "oil", period: dt.date = DEFAULT_PERIOD,
                   ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Months of each history range ending at ``period``, clipped at the first basin month."""
    b = basin(mart, fluid).filter(F.col("periodo") <= _d(period)).select("periodo")
    first = b.agg(F.min("periodo").alias("first"))
    span = F.months_between(_d(period), F.col("first")).cast("int") + 1
    r = first.select("first", F.explode(F.array(*[F.lit(x) for x in ranges])).alias("range_months"))
    r = r.withColumn("requested", F.when(F.col("range_months") == 0, span).otherwise(F.col("range_months")))
    months = r.select("range_months", "requested", "first", F.explode(F.sequence(
        F.add_months(_d(period), -(F.col("requested") - 1)), _d(period),
        F.expr("INTERVAL 1 MONTH"))).alias("periodo")).filter(F.col("periodo") >= F.col("first"))
    obs = b.select("periodo", F.lit(True).alias("_obs")).distinct()
    j = months.join(F.broadcast(obs), "periodo", "left")
    out = j.withColumn("observed", F.coalesce("_obs", F.lit(False)))
    wr = W.partitionBy("range_months")
    out = out.withColumn("available", F.count_if(F.col("observed")).over(wr).cast("int"))
    return out.select(F.col("range_months").cast("int"), "periodo", "observed",
                      F.col("requested").cast("int"), "available",
                      (F.col("available") < F.col("requested")).alias("partial"))


def _window_months(mart: DataFrame, fluid: str, period: dt.date, months: int) -> DataFrame:
    return (history_window(mart, fluid, period, (months,))
            .select("periodo").distinct())


# ------------------------------------------------------------------ basin series

def production_series(mart: DataFrame, fluid: str = "oil", period: dt.date = DEFAULT_PERIOD,
                      months: int = 36, mode: str = "volume") -> DataFrame:
    """Basin value, rate and price with exact monthly and yearly bases over a history range."""
    b = _with_mi(basin(mart, fluid)).withColumn("value", measure(mode))
    for c, k in (("mom", 1), ("yoy", 12)):
        b = (b.withColumn(f"{c}_base_periodo", _offset_value("periodo", ["fluid"], k))
             .withColumn(f"_{c}_value", _offset_value("value", ["fluid"], k))
             .withColumn(f"_{c}_rate", _offset_value("rate", ["fluid"], k)))
    for c in ("mom", "yoy"):
        b = (b.withColumn(f"{c}_delta", F.col("value") - F.col(f"_{c}_value"))
             .withColumn(f"{c}_pct", X.ratio_pct("value", f"_{c}_value"))
             .withColumn(f"{c}_rate_pct", X.ratio_pct("rate", f"_{c}_rate")))
    sel = b.join(F.broadcast(_window_months(mart, fluid, period, months)), "periodo", "inner")
    return sel.select("periodo", "value", "rate", F.col("price_usd_per_unit").alias("price"),
                      "mom_base_periodo", "yoy_base_periodo", "mom_delta", "yoy_delta", "mom_pct",
                      "yoy_pct", "mom_rate_pct", "yoy_rate_pct")


def production_kpis(mart: DataFrame, period: dt.date = DEFAULT_PERIOD, offset: int = 12,
                    mode: str = "volume") -> DataFrame:
    """Per fluid: value at the month, change against the base, YTD, prior YTD and growth."""
    b = basin(mart).withColumn("value", measure(mode))
    base_p = F.add_months(_d(period), -offset)
    y, m = period.year, period.month
    in_ytd = (F.year("periodo") == y) & (F.month("periodo") <= m)
    in_prior = (F.year("periodo") == y - 1) & (F.month("periodo") <= m)
    at = F.col("periodo") == _d(period)
    if mode == "volume":
        ytd = F.when(F.count_if(in_ytd) == m, F.sum(F.when(in_ytd, F.col("volume"))))
        prior = F.when(F.count_if(in_prior) == m, F.sum(F.when(in_prior, F.col("volume"))))
    else:
        def ok(c):
            return F.when(X.is_finite(c) & (c >= 0), c)
        ytd = F.max(F.when(at, ok(F.col("estimated_ytd_value_usd"))))
        prior = F.max(F.when(at, ok(F.col("yoy_estimated_ytd_value_usd"))))
    agg = b.groupBy("fluid").agg(
        F.max(F.when(at, F.col("value"))).alias("value"),
        F.max(F.when(F.col("periodo") == base_p, F.col("value"))).alias("base_value"),
        ytd.alias("ytd"), prior.alias("prior_ytd"))
    return agg.select("fluid", "value", "base_value",
                      (F.col("value") - F.col("base_value")).alias("delta"),
                      X.ratio_pct("value", "base_value").alias("pct"), "ytd", "prior_ytd",
                      X.ratio_pct("ytd", "prior_ytd").alias("ytd_growth_pct"))


def record_month(mart: DataFrame, period: dt.date = DEFAULT_PERIOD, mode: str = "volume") -> DataFrame:
    """Highest basin month up to ``period`` per fluid (latest wins a tie); none if any is unvalued.

    NaN ranks below every number, so it is the record only if all months are NaN.
    """
    b = basin(mart).filter(F.col("periodo") <= _d(period)).withColumn("value", measure(mode))
    agg = b.groupBy("fluid").agg(
        F.count_if(F.col("value").isNull()).alias("_nulls"),
        F.max(F.struct((~F.isnan("value")).alias("number"), F.col("value").alias("v"), F.col("periodo").alias("p"))).alias("_best"),
        F.min("periodo").alias("history_start"))
    ok = F.col("_nulls") == 0
    return agg.select("fluid", F.when(ok, F.col("_best.p")).alias("record_periodo"),
                      F.when(ok, F.col("_best.v")).alias("record_value"), "history_start")


def headline_metrics(mart: DataFrame) -> DataFrame:
    """Basin rate, volume, producing wells and USD with monthly and yearly percent change."""
    kinds = F.array(
        F.struct(F.lit("rate").alias("kind"), F.col("rate").alias("value")),
        F.struct(F.lit("volume").alias("kind"), F.col("volume").alias("value")),
        F.struct(F.lit("wells").alias("kind"), F.col("positive_producing_wells").cast("double").alias("value")),
        F.struct(F.lit("usd").alias("kind"), measure("usd").alias("value")))
    b = _with_mi(basin(mart).select("fluid", "periodo", F.inline(kinds)))
    for c, k in (("mom", 1), ("yoy", 12)):
        b = b.withColumn(f"{c}_pct", X.ratio_pct("value", _offset_value("value", ["fluid", "kind"], k)))
    return b.select("fluid", "periodo", "kind", "value", "mom_pct", "yoy_pct")


def price_changes(context: DataFrame, prices_checked: DataFrame) -> DataFrame:
    """Price per fluid and month with monthly and yearly percent, preferring the mart's price.

    ``context`` is the per fluid-month price context of the fact months;
    ``prices_checked`` holds benchmark rows with ``price_valid`` and ``key_rows``.
    """
    ctx = context.select("fluid", "periodo", F.when(F.col("all_valued"), F.col("price_usd_per_unit"))
                         .alias("_mart_price"))
    table = prices_checked.select(F.col("product").alias("fluid"), "periodo",
                                  F.when((F.col("key_rows") == 1) & F.col("price_valid"), F.col("price"))
                                  .alias("_table_price")).distinct()
    months = ctx.select("fluid", "periodo").unionByName(table.select("fluid", "periodo")).distinct()
    j = months.join(ctx, ["fluid", "periodo"], "left").join(table, ["fluid", "periodo"], "left")
    j = _with_mi(j.withColumn("price", F.coalesce("_mart_price", "_table_price")))
    for c, k in (("mom", 1), ("yoy", 12)):
        j = j.withColumn(f"{c}_pct", X.ratio_pct("price", _offset_value("price", ["fluid"], k)))
    return j.select("fluid", "periodo", "price", "mom_pct", "yoy_pct")


def _activity(mart: DataFrame, fluid: str | None = None) -> DataFrame:
    b = _with_mi(basin(mart, fluid))
    vol = F.when(F.col("fluid") == "gas", F.col("volume") * F.lit(1_000_000.0)).otherwise(F.col("volume"))
    wells = F.col("positive_producing_wells")
    b = b.withColumn("wells", wells).withColumn(
        "average", F.when(wells != 0, vol / F.col("days_in_month") / wells))
    for c, k in (("mom", 1), ("yoy", 12)):
        b = (b.withColumn(f"_{c}_wells", _offset_value("wells", ["fluid"], k))
             .withColumn(f"_{c}_average", _offset_value("average", ["fluid"], k)))
    return b


def activity_series(mart: DataFrame, fluid: str = "oil", period: dt.date = DEFAULT_PERIOD,
                    months: int = 36) -> DataFrame:
    """Producing wells, their net change against both bases, and daily volume per well."""
    b = _activity(mart, fluid)
    b = b.join(F.broadcast(_window_months(mart, fluid, period, months)), "periodo", "inner")
    return b.select("periodo", F.col("wells").cast("bigint"),
                    (F.col("wells") - F.col("_mom_wells")).cast("bigint").alias("mom"),
                    (F.col("wells") - F.col("_yoy_wells")).cast("bigint").alias("yoy"), "average")


def activity_kpis(mart: DataFrame, period: dt.date = DEFAULT_PERIOD, comparison: str = "yoy") -> DataFrame:
    """Per fluid at one month: producing wells, change and percent, per-well average and percent."""
    c = {"yoy": "yoy", "mom": "mom"}[comparison]
    b = _activity(mart).filter(F.col("periodo") == _d(period))
    return b.select("fluid", F.col("wells").cast("bigint"),
                    (F.col("wells") - F.col(f"_{c}_wells")).cast("bigint").alias("delta"),
                    X.ratio_pct(F.col("wells").cast("double"), F.col(f"_{c}_wells").cast("double")).alias("pct"),
                    "average", X.ratio_pct("average", f"_{c}_average").alias("average_pct"))


# ------------------------------------------------------------------ rankings and histories

def ranking(mart: DataFrame, dimension: str, fluid: str = "oil", period: dt.date = DEFAULT_PERIOD,
            mode: str = "volume", offset: int = 12) -> DataFrame:
    """Every entity of a dimension at one fluid-month, with value, base, delta, percent, share.

    Share and order always use volume, also in USD mode; the mart ranks all
    entities of a month by their exact volume, and NaN comes first here.  Filters applied
    later never change a share's denominator or a row's position.
    """
    rows = mart.filter((F.col("fluid") == fluid) & (F.col("dimension") == dimension))
    cur = rows.filter(F.col("periodo") == _d(period)).withColumn("value", measure(mode))
    base = rows.filter(F.col("periodo") == F.add_months(_d(period), -offset)).select(
        "entity_id", measure(mode).alias("base_value"))
    bas = basin(mart, fluid).filter(F.col("periodo") == _d(period)).select(
        "fluid", "periodo", F.col("volume").alias("_basin"))
    position = W.partitionBy("fluid", "dimension", "periodo").orderBy(F.isnan("volume").desc(), "volume_rank")
    j = cur.join(base, "entity_id", "left").join(F.broadcast(bas), ["fluid", "periodo"], "left")
    return j.select(
        "fluid", "periodo",
        "entity_id", "entity_name", X.display_name("entity_name").alias("display_name"),
        F.row_number().over(position).cast("bigint").alias("position"), "volume_rank", "volume", "value",
        "base_value", (F.col("value") - F.col("base_value")).alias("delta"),
        X.ratio_pct("value", "base_value").alias("pct"),
        F.when(X.is_positive("_basin"), 100 * F.col("volume") / F.col("_basin")).alias("share_pct"),
        "positive_producing_wells", "reported_well_rows", "is_absent_current")


def entity_history(mart: DataFrame, dimension: str, fluid: str = "oil", period: dt.date = DEFAULT_PERIOD,
                   months: int = 36, mode: str = "volume", offset: int = 12) -> DataFrame:
    """Per entity and month of a history range: value, base, delta, percent, share and wells."""
    rows = _with_mi(mart.filter((F.col("fluid") == fluid) & (F.col("dimension") == dimension)))
    rows = rows.withColumn("value", measure(mode)).withColumn(
        "base_value", _offset_value("value", ["entity_id"], offset)).withColumn(
        "comparison_base", F.when(_offset_value("periodo", ["entity_id"], offset).isNotNull(),
                                  F.add_months("periodo", -offset)))
    bas = basin(mart, fluid).select("periodo", F.col("volume").alias("_basin"))
    j = (rows.join(F.broadcast(_window_months(mart, fluid, period, months)), "periodo", "inner")
         .join(F.broadcast(bas), "periodo", "left"))
    return j.select(
        "entity_id", "periodo", "volume", "value", "base_value", "comparison_base",
        (F.col("value") - F.col("base_value")).alias("delta"),
        X.ratio_pct("value", "base_value").alias("pct"),
        F.when(X.is_positive("_basin"), 100 * F.col("volume") / F.col("_basin")).alias("share_pct"),
        F.col("positive_producing_wells").alias("wells"))


def operator_report(history: DataFrame, fluid: str = "oil") -> DataFrame:
    """Operator history in report units: gas in cubic metres, oil in barrels, no rounding."""
    k = F.lit(1_000_000.0 if fluid == "gas" else 1.0)
    return history.select(
        "entity_id", F.col("periodo").alias("period"), (F.col("volume") * k).alias("volume"),
        (F.col("value") * k).alias("selected"), "share_pct",
        F.col("wells").alias("productive_wells"), "comparison_base",
        (F.col("base_value") * k).alias("base_value"), (F.col("delta") * k).alias("delta"), "pct")


def production_report(mart: DataFrame, period: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """Monthly basin production of both fluids since the first month: oil in barrels, gas in cubic metres."""
    reports = []
    for fluid in ("oil", "gas"):
        k = F.lit(1_000_000.0 if fluid == "gas" else 1.0)
        usd = basin(mart, fluid).select("periodo", measure("usd").alias("estimated_value_usd"))
        rows = production_series(mart, fluid, period, 0).join(usd, "periodo")
        valued = F.col("estimated_value_usd").isNotNull() & F.lit(fluid == "gas")
        reports.append(rows.select(
            F.lit(fluid).alias("fluid"), F.col("periodo").alias("period"), (F.col("value") * k).alias("volume"),
            (F.col("rate") * k).alias("daily_rate"), "price", "estimated_value_usd",
            F.col("mom_base_periodo").alias("mom_base_period"), (F.col("mom_delta") * k).alias("mom_absolute"), "mom_pct",
            F.col("yoy_base_periodo").alias("yoy_base_period"), (F.col("yoy_delta") * k).alias("yoy_absolute"), "yoy_pct",
            F.when(valued, C.GAS_BENCHMARK).alias("benchmark"), F.when(valued, C.GAS_ENERGY_BASIS).alias("energy_basis"),
            F.when(valued, C.GAS_MMBTU_PER_M3).alias("m3_to_mmbtu")))
    return reports[0].unionByName(reports[1])


def activity_report(mart: DataFrame, period: dt.date = DEFAULT_PERIOD) -> DataFrame:
    """Producing wells, their net changes and daily output per well of both fluids since the first month."""
    reports = [activity_series(mart, fluid, period, 0).select(
        F.lit(fluid).alias("fluid"), "periodo", F.col("wells").alias("positive_producing_wells"),
        F.col("average").alias("average_per_well_day"), F.col("mom").alias("net_wells_mom"),
        F.add_months("periodo", -1).alias("mom_base"), F.col("yoy").alias("net_wells_yoy"),
        F.add_months("periodo", -12).alias("yoy_base")) for fluid in ("oil", "gas")]
    return reports[0].unionByName(reports[1])


def _fold(c: Column) -> Column:
    return X.fold_text(c)


def _matches(query: str, *texts: Column) -> Column:
    q = query.strip()
    if not q:
        return F.lit(True)
    hit = F.lit(False)
    for t in texts:
        hit = hit | F.coalesce(F.contains(_fold(t), _fold(F.lit(q))), F.lit(False))
    return hit


def filter_operators(ranked: DataFrame, query: str = "sur", direction: str = "growing",
                     sort: str = "growth") -> DataFrame:
    """Accent- and case-blind search, growth direction and sort, keeping ranking columns."""
    out = ranked.filter(_matches(query, F.col("display_name"), F.col("entity_id"), F.col("entity_name")))
    d = F.col("delta")
    cond = {"all": F.lit(True), "growing": X.is_positive(d), "declining": d < 0,
            "no-base": F.col("base_value").isNull()}[direction]
    out = out.filter(F.coalesce(cond, F.lit(False)))
    order = {"growth": [d.desc_nulls_last(), F.col("position")], "volume": [F.col("position")],
             "name": [F.col("display_name"), F.col("position")]}[sort]
    return out.withColumn("sort_position", F.row_number().over(W.orderBy(*order)).cast("bigint"))


def filter_areas(ranked: DataFrame, query: str = "cerro", activity: str = "producing",
                 direction: str = "all", sort: str = "change") -> DataFrame:
    """Search by name and id, filter by activity and change direction, sort by rank, name, wells or change."""
    out = ranked.filter(_matches(query, F.concat_ws(" ", F.col("entity_name"), F.col("entity_id"))))
    act = {"all": F.lit(True), "producing": X.is_positive("volume"), "inactive": F.col("volume") == 0}[activity]
    dirn = {"all": F.lit(True), "up": X.is_positive("delta"), "down": F.col("delta") < 0}[direction]
    out = out.filter(F.coalesce(act & dirn, F.lit(False)))
    rank = F.col("volume_rank")
    order = {"change": [F.col("pct").desc_nulls_last(), rank], "volume": [rank],
             "wells": [F.col("positive_producing_wells").desc(), rank],
             "name": [F.col("entity_name"), rank]}[sort]
    return out.withColumn("sort_position", F.row_number().over(W.orderBy(*order)).cast("bigint"))


def top_entities(mart: DataFrame, n: int = 5) -> DataFrame:
    """The n largest companies and areas per fluid and month with volume and USD shares."""
    bas = basin(mart).select("fluid", "periodo", F.col("volume").alias("_bv"),
                             F.col("estimated_value_usd").alias("_bu"))
    top = mart.filter((F.col("dimension") != "basin") & (F.col("volume_rank") <= n))
    j = top.join(F.broadcast(bas), ["fluid", "periodo"], "left")
    return j.select(
        "fluid", "dimension", "periodo", "entity_id", "volume_rank", "volume",
        F.when(F.col("_bv") != 0, 100 * F.col("volume") / F.col("_bv")).alias("share_pct"),
        F.when(F.col("_bu") != 0, 100 * F.col("estimated_value_usd") / F.col("_bu")).alias("usd_share_pct"),
        F.col("yoy_volume_delta"), F.col("yoy_volume_pct"))


def contribution_breakdown(mart: DataFrame) -> DataFrame:
    """Flagged year-on-year rate contributors by signed change, then one row for the rest."""
    keys = ["fluid", "dimension", "periodo"]
    ent = mart.filter(F.col("dimension") != "basin")
    sel = ent.filter(F.col("yoy_contribution_selected")).select(
        *keys, "entity_id", F.col("yoy_rate_delta").alias("rate_delta"), F.lit(0).alias("_last"))
    rest = (ent.filter(F.col("yoy_contribution_selected")).groupBy(*keys)
            .agg(F.first("yoy_rest_rate_delta").alias("rate_delta"))
            .select(*keys, F.lit(C.REST_ID).alias("entity_id"), "rate_delta", F.lit(1).alias("_last")))
    both = sel.unionByName(rest)
    w = W.partitionBy(*keys).orderBy("_last", F.col("rate_delta").desc(), "entity_id")
    return both.withColumn("ordinal", F.row_number().over(w).cast("bigint")).drop("_last")


def entity_overview(mart: DataFrame) -> DataFrame:
    """Per fluid, dimension and month: producing and reported counts, leader, top-5 share, mover."""
    ent = mart.filter(F.col("dimension") != "basin")
    d = F.col("yoy_volume_delta")
    mover_key = F.when(d.isNotNull(), F.struct((-F.abs(d)).alias("a"), F.col("volume_rank").alias("r")))
    return ent.groupBy("fluid", "dimension", "periodo").agg(
        F.count_if(X.is_positive("volume")).alias("producing_entities"),
        F.count_if(~F.col("is_absent_current")).alias("reported_entities"),
        F.min_by("entity_id", "volume_rank").alias("leader_id"),
        F.first("top5_share_pct").alias("top5_share_pct"),
        F.min_by("entity_id", mover_key).alias("mover_id"),
        F.min_by(d, mover_key).alias("mover_delta"))


def leader_histories(mart: DataFrame, fluid: str = "oil", period: dt.date = DEFAULT_PERIOD,
                     n: int = 3, months: int = 36) -> DataFrame:
    """Aligned monthly histories of the n current leading operator groups."""
    comp = mart.filter((F.col("fluid") == fluid) & (F.col("dimension") == "company"))
    leaders = comp.filter((F.col("periodo") == _d(period)) & (F.col("volume_rank") <= n)).select("entity_id")
    lo = F.add_months(_d(period), -(months - 1))
    rows = comp.join(F.broadcast(leaders), "entity_id", "left_semi").filter(
        (F.col("periodo") >= lo) & (F.col("periodo") <= _d(period)))
    bas = basin(mart, fluid).select("periodo", F.col("volume").alias("_bv"))
    j = rows.join(F.broadcast(bas), "periodo", "left")
    return j.select("entity_id", "periodo", "volume",
                    F.when(F.col("_bv") != 0, 100 * F.col("volume") / F.col("_bv")).alias("share_pct"),
                    "positive_producing_wells")


def yearly_comparison(mart: DataFrame, fluid: str = "oil", period: dt.date = DEFAULT_PERIOD,
                      mode: str = "volume") -> DataFrame:
    """Twelve months by the three latest observed years up to ``period``; gaps NULL."""
    b = basin(mart, fluid).filter(F.col("periodo") <= _d(period)).withColumn("value", measure(mode))
    years = b.select(F.year("periodo").alias("y")).distinct()
    years = years.withColumn("k", F.row_number().over(W.orderBy(F.col("y").desc())) - 1).filter(F.col("k") < 3)
    vals = (b.select(F.year("periodo").alias("y"), F.month("periodo").alias("month"), "value")
            .join(F.broadcast(years), "y"))
    piv = vals.groupBy("month").pivot("k", [0, 1, 2]).agg(F.first("value"))
    spine = b.agg(F.count(F.lit(1)).alias("_n")).select(F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    out = spine.join(piv, "month", "left")
    return out.select(F.col("month").cast("int"), F.col("0").alias("y0"), F.col("1").alias("y1"),
                      F.col("2").alias("y2"))


def map_values(area_ranked: DataFrame, scale: float = 28.0) -> DataFrame:
    """Value shown per area on the map and a symbol radius scaled by sqrt(value / max)."""
    mv = F.when(~F.col("is_absent_current") & (F.col("reported_well_rows") != 0), F.col("value"))
    out = area_ranked.withColumn("map_value", mv)
    finite_pos = X.is_finite("map_value") & (F.col("map_value") > 0)
    month = W.partitionBy("fluid", "periodo")
    j = out.withColumn("max_value", F.coalesce(F.max(F.when(finite_pos, F.col("map_value"))).over(month),
                                               F.lit(0.0)))
    radius = F.when(finite_pos & (F.col("max_value") > 0),
                    F.lit(scale) * F.sqrt(F.col("map_value") / F.col("max_value"))).otherwise(F.lit(0.0))
    return j.select("entity_id", "map_value", radius.alias("radius"), "volume", "max_value")


def map_coverage(values: DataFrame, matched: DataFrame) -> DataFrame:
    """How much of the month's area ranking the map covers."""
    m = matched.filter(F.col("matched")).select(F.col("area_id").alias("entity_id"), F.lit(True).alias("_m"))
    j = values.join(F.broadcast(m), "entity_id", "left")
    reported = F.col("map_value").isNotNull()
    mapped = reported & F.coalesce(F.col("_m"), F.lit(False))
    return j.agg(
        F.count_if(reported).alias("reported_areas"),
        F.count_if(mapped).alias("mapped_areas"),
        F.sum(F.when(mapped, F.col("volume"))).alias("mapped_volume"),
        F.sum("volume").alias("total_volume"),
        F.max(F.when(mapped, F.col("map_value"))).alias("max_mapped_value"))
