"""What single wells did over time: their holders, unlikely volumes, and their part in each operator's growth.

Here a declaration belongs to the year and month that it was made for.  All
steps follow one well at a time, so the fact is dealt out once by well and no
hot operator gathers in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from welltide import config as C
from welltide.functions import columns as X

YEAR = 12


def _month() -> Column:
    return (F.col("anio") * 12 + F.col("mes") - 1).cast("int")


def _produced(fact: DataFrame, volumes: dict[str, Column], *keep: str) -> DataFrame:
    """One row per well, month and fluid with a usable volume above 0, dealt out by well."""
    fluids = F.array(*[F.struct(F.lit(f).alias("fluid"), v.alias("volume")) for f, v in volumes.items()])
    rows = fact.select("idpozo", _month().alias("month"), *keep, F.inline(fluids))
    return rows.where(X.is_finite("volume") & (F.col("volume") > 0)).repartition("idpozo")


def ownership_history(fact: DataFrame) -> DataFrame:
    """Each well's legal operators and areas as periods without gaps; the last one is open.

    Declarations without an operator or area don't tell the holder and are left
    out.  Months without a declaration don't end a period, and a holder who
    returns begins a new one.
    """
    holder = ["idempresa", "idareapermisoconcesion"]
    told = fact.select("idpozo", _month().alias("month"), *holder).dropna(subset=holder)
    months = W.partitionBy("idpozo").orderBy("month")
    same = reduce(Column.__and__, [F.lag(c).over(months).eqNullSafe(F.col(c)) for c in holder])
    periods = (told.withColumn("begins", F.when(same, 0).otherwise(1)).withColumn("period", F.sum("begins").over(months))
               .groupBy("idpozo", "period", *holder).agg(F.min("month").alias("month"), F.count(F.lit(1)).alias("months")))
    following = F.lead("month").over(months)
    return periods.select("idpozo", *holder, X.month_from_index("month").alias("valid_from"),
                          X.month_from_index(following - 1).alias("valid_to"), "months")


def suspect_volumes(fact: DataFrame, times: float = 100, reach: int = YEAR, least: int = 3) -> DataFrame:
    """Well-months whose volume is at least ``times`` the well's usual one, as after a slip of the unit.

    The usual volume is the median of the well's other months at most ``reach``
    months away, if there are ``least`` of them.
    """
    rows = _produced(fact, {"oil": F.col("prod_pet_m3"), "gas": F.col("prod_gas_km3")})
    near = F.collect_list(F.struct("month", "volume")).over(W.partitionBy("idpozo", "fluid").orderBy("month").rangeBetween(-reach, reach))
    rows = rows.withColumn("near", near)  # at most 2 * reach + 1 months
    others = F.array_sort(F.transform(F.filter("near", lambda n: n["month"] != F.col("month")), lambda n: n["volume"]))
    rows = rows.withColumn("others", others).where(F.size("others") >= least)
    middle = lambda up: F.get("others", F.floor((F.size("others") - 1 + up) / 2).cast("int"))
    totals = _produced(fact, {"oil": F.col("prod_pet_m3"), "gas": F.col("prod_gas_km3")}).groupBy("fluid", "month").agg(F.sum("volume").alias("total"))
    found = rows.withColumn("usual_volume", (middle(0) + middle(1)) / 2).where(F.col("volume") >= times * F.col("usual_volume"))
    return found.join(F.broadcast(totals), ["fluid", "month"]).select(  # one row per fluid and month
        "idpozo", X.month_from_index("month").alias("periodo"), "fluid", "volume", "usual_volume",
        (100 * F.col("volume") / F.col("total")).alias("month_share_pct"))


GROWTH = ["new_wells", "restarted", "acquired", "continuing", "divested", "stopped"]


def growth_attribution(grouped: DataFrame, window: C.Window = C.DEFAULT_WINDOW) -> DataFrame:
    """Why each operator group produces more or less than a year before, by what its wells did.

    ``grouped`` is the fact with ``company_id``.  Each well counts once for a
    group: as new, restarted, taken over or continuing, or, with minus its old
    volume, as handed over or stopped.  The old volume and all changes add up to
    the new one.  Volumes are in barrels and million cubic metres; months begin
    a year after ``window`` does.
    """
    rows = _produced(grouped, {"oil": X.m3_to_bbl("prod_pet_m3"), "gas": F.col("prod_gas_km3") / 1000}, "company_id")
    rows = rows.withColumn("first", F.min("month").over(W.partitionBy("idpozo", "fluid")))
    # Each volume is that of its own month and the base of the month a year later.
    now = F.struct(F.col("company_id").alias("company"), F.col("volume").alias("volume"))
    none = F.lit(None).cast("struct<company: string, volume: double>")
    sides = F.array(F.struct(F.col("month").alias("at"), now.alias("now"), none.alias("base")),
                    F.struct((F.col("month") + YEAR).alias("at"), none.alias("now"), now.alias("base")))
    wells = rows.select("idpozo", "fluid", "first", F.inline(sides)).groupBy("idpozo", "fluid", "at").agg(
        F.min("first").alias("first"), F.max("now").alias("now"), F.max("base").alias("base"))
    produces, produced = F.col("now").isNotNull(), F.col("base").isNotNull()
    same = F.col("now.company") == F.col("base.company")
    gained = (F.when(produced, F.when(same, "continuing").otherwise("acquired"))
              .when(F.col("first") > F.col("at") - YEAR, "new_wells").otherwise("restarted"))
    part = lambda company, kind, change, volume, base: F.struct(
        company.alias("company_id"), kind.alias("kind"), change.alias("change"), volume.alias("volume"), base.alias("base_volume"))
    nothing, volume, base = F.lit(0.0), F.col("now.volume"), F.col("base.volume")
    parts = F.array_compact(F.array(
        F.when(produces, part(F.col("now.company"), gained, F.when(produced & same, volume - base).otherwise(volume), volume,
                              F.when(produced & same, base).otherwise(nothing))),
        F.when(produced & ~F.coalesce(same, F.lit(False)), part(F.col("base.company"), F.when(produces, "divested").otherwise("stopped"),
                                                                -base, nothing, base))))
    first, last = (12 * d.year + d.month - 1 for d in (window.start, window.end))
    return (wells.where(F.col("at").between(first + YEAR, last)).select("fluid", "at", F.inline(parts))
            .groupBy("fluid", "at", "company_id").agg(
                F.sum("base_volume").alias("base_volume"),
                *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("change"))), nothing).alias(k) for k in GROWTH], F.sum("volume").alias("volume"))
            .select("fluid", X.month_from_index("at").alias("periodo"), "company_id", "base_volume", *GROWTH, "volume"))
