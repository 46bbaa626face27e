"""How complete recent months are, how wells of each year perform, and what today's wells will produce."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from welltide import config as C
from welltide.functions import columns as X
from welltide.operators import fact as FACT


def _month() -> Column:
    """Month index of a fact row by its year and month."""
    return (F.col("anio") * 12 + F.col("mes") - 1).cast("int")


def _oil_rate() -> Column:
    """Oil in barrels per calendar day."""
    return X.m3_to_bbl("prod_pet_m3") / F.col("days_in_month")


def reporting_triangle(raw: DataFrame, window: C.Window = C.DEFAULT_WINDOW) -> DataFrame:
    """Well-months and volumes known of each production month, by months waited.

    After ``lag_months`` full months, everything loaded up to then counts, as
    the fact would have held it at that time.  The last lag of a month is the
    first one that sees every load, so it equals the fact of today.  A row is
    the current one of its well-month from its own load until the first load of
    a row that ranks before it, so one pass gives all lags; rows are summed by
    that span before they are spread over lags.
    """
    def month_of(ts: str) -> Column:
        return X.month_index(X.business_month(ts, "UTC")).cast("int")

    newest = raw.agg(F.max("_sdc_batched_at").alias("at")).select(month_of("at")).first()[0]
    before = W.partitionBy(*FACT.KEY).orderBy(*FACT.dedupe_order()).rowsBetween(W.unboundedPreceding, -1)
    rows = (FACT.with_period(FACT.scope_filter(raw)).withColumn("beaten", F.min("_sdc_batched_at").over(before))
            .where(F.col("periodo").between(F.lit(window.start), F.lit(window.end)))
            .where("beaten is null or beaten > _sdc_batched_at"))
    own = X.month_index("periodo").cast("int")
    spans = rows.select(
        "periodo",
        F.greatest(F.lit(1), month_of("_sdc_batched_at") - own).alias("since"), (month_of("beaten") - own - 1).alias("until"),
        *[F.when(X.valid_volume(c), F.col(c)).alias(c) for c in ("prod_pet", "prod_gas")])
    spans = (spans.groupBy("periodo", "since", "until")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("prod_pet").alias("oil"), F.sum("prod_gas").alias("gas"))
             .withColumn("last", F.greatest(F.lit(1), F.lit(newest) - own)))
    lags = F.explode(F.sequence(F.lit(1), "last")).alias("lag_months")
    months = spans.where("until is null").select("periodo", "last").distinct().select("periodo", "last", lags)
    stop = F.least(F.coalesce("until", "last"), "last")
    known = (spans.where(F.col("since") <= stop)
             .select("periodo", F.explode(F.sequence("since", stop)).alias("lag_months"), "n", "oil", "gas")
             .groupBy("periodo", "lag_months").agg(*[F.sum(c).alias(c) for c in ("n", "oil", "gas")]))
    out = months.join(known, ["periodo", "lag_months"], "left").select(
        "periodo", "lag_months", "last", F.coalesce("n", F.lit(0)).alias("well_months"),
        *[F.coalesce(c, F.lit(0.0)).alias(to) for c, to in (("oil", "oil_m3"), ("gas", "gas_km3"))])
    month = W.partitionBy("periodo")

    def percent(c: str) -> Column:
        final = F.max(F.when(F.col("lag_months") == F.col("last"), F.col(c))).over(month)
        return F.when(final != 0, 100 * F.col(c) / final)

    return out.select("periodo", "lag_months", "well_months", "oil_m3", "gas_km3",
                      percent("oil_m3").alias("oil_pct"), percent("gas_km3").alias("gas_pct"))


def recent_month_estimates(triangle: DataFrame) -> DataFrame:
    """What each month will come to once late declarations have arrived, from how earlier months filled up.

    ``triangle`` comes from :func:`reporting_triangle`.  The step from one lag
    to the next is the ratio of both totals over all months that have both; the
    steps that a month still lies ahead of multiply what is known of it.
    """
    fluids = ("oil_m3", "gas_km3")
    own = W.partitionBy("periodo").orderBy("lag_months")
    steps = triangle.select("lag_months", *fluids, *[F.lead(f).over(own).alias(f"next_{f}") for f in fluids],
                            F.lead("lag_months").over(own).alias("next_lag")).where("next_lag IS NOT NULL")
    factor = lambda f: F.when(F.sum(f) == 0, 1.0).otherwise(F.try_divide(F.sum(f"next_{f}"), F.sum(f)))
    steps = steps.groupBy("lag_months").agg(*[factor(f).alias(f) for f in fluids])
    ahead = W.orderBy("lag_months").rowsBetween(0, W.unboundedFollowing)  # one row per lag
    ahead = steps.select(F.col("lag_months").alias("last_lag"), *[F.product(f).over(ahead).alias(f"factor_{f}") for f in fluids])
    last = triangle.groupBy("periodo").agg(F.max(F.struct("lag_months", *fluids)).alias("known"))
    known = last.select("periodo", F.col("known.lag_months").alias("last_lag"), *[f"known.{f}" for f in fluids])
    return known.join(ahead, "last_lag", "left").select(
        "periodo", "last_lag", *fluids, *[(F.col(f) * F.coalesce(f"factor_{f}", F.lit(1.0))).alias(f"expected_{f}") for f in fluids])


def vintage_type_curves(fact: DataFrame, history_start: dt.date = C.DEFAULT_WINDOW.start) -> DataFrame:
    """Average and median oil rate by month on production, for the wells that started in each year.

    A well starts in its first month with oil.  Wells already producing in the
    first month of the history may be older, so they are left out.
    """
    rows = fact.where(X.valid_volume("prod_pet_m3")).select("idpozo", _month().alias("month"), "prod_pet_m3", _oil_rate().alias("rate"))
    start = F.min(F.when(F.col("prod_pet_m3") > 0, F.col("month"))).over(W.partitionBy("idpozo"))
    first = history_start.year * 12 + history_start.month - 1
    rows = rows.withColumn("start", start).where((F.col("start") > first) & (F.col("month") >= F.col("start")))
    return (rows.groupBy(F.floor(F.col("start") / 12).cast("int").alias("vintage"),
                         (F.col("month") - F.col("start") + 1).alias("month_on_production"))
            .agg(F.count(F.lit(1)).alias("wells"), F.avg("rate").alias("mean_rate"), F.median("rate").alias("median_rate")))


def decline_curves(fact: DataFrame, today: dt.date = C.DEFAULT_CUTOFF) -> DataFrame:
    """The exponential decline of every well that produces oil in the month ``today``.

    A line is fitted to the logarithm of the rate from the well's best month on:
    ln(rate) = ``level`` + ``slope`` x months since ``peak``.  Where it would
    rise, or has one point only, the mean takes its place.
    """
    now = today.year * 12 + today.month - 1
    rate = _oil_rate()
    rows = (fact.select("idpozo", "idareapermisoconcesion", _month().alias("month"), rate.alias("rate"))
            .where(X.is_finite("rate") & (F.col("rate") > 0) & (F.col("month") <= now)))
    best = F.max(F.struct("rate", (-F.col("month")).alias("early"))).over(W.partitionBy("idpozo"))
    rows = rows.withColumn("peak", -best["early"]).where("month >= peak").withColumn("x", F.col("month") - F.col("peak"))
    y = F.ln("rate")
    wells = rows.groupBy("idpozo").agg(
        F.max(F.when(F.col("month") == now, F.col("idareapermisoconcesion"))).alias("area_id"), F.max("month").alias("latest"),
        F.first("peak").alias("peak"), F.count(F.lit(1)).alias("points"), F.avg(y).alias("mean"),
        F.regr_slope(y, F.col("x")).alias("fitted"), F.regr_intercept(y, F.col("x")).alias("intercept"))
    falls = F.coalesce(F.col("fitted") <= 0, F.lit(False)) & (F.col("points") > 1)
    return wells.where(F.col("latest") == now).select(
        "idpozo", "area_id", X.month_from_index("peak").alias("peak"), "points",
        F.when(falls, F.col("intercept")).otherwise(F.col("mean")).alias("level"),
        F.when(falls, F.col("fitted")).otherwise(0.0).alias("slope"))


def base_decline_forecast(curves: DataFrame, today: dt.date = C.DEFAULT_CUTOFF, months: int = 12) -> DataFrame:
    """Oil that the wells of each area will produce in the months after ``today`` if their decline goes on."""
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(months)), lambda k: F.add_months(F.lit(today), k)))
    rows = curves.select("*", ahead.alias("periodo"))
    x = X.month_index("periodo") - X.month_index("peak")
    oil = F.exp(F.col("level") + F.col("slope") * x) * X.days_in_month("periodo")
    return rows.groupBy("area_id", "periodo").agg(F.count(F.lit(1)).alias("wells"), F.sum(oil).alias("oil_bbl"))
