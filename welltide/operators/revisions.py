"""Snapshot audits and reviewed revisions of the released mart.

Before/after comparisons join two facts on the well-month key, which no hot
operator skews; facts stored in buckets by that key are not shuffled for it.  Reviewed revisions are applied as signed
deltas that are aggregated per mart key and joined back, so totals are
conserved by construction.  An invalid revision rejects the whole batch: the
output is empty rather than partly applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide import config as C
from welltide.functions import columns as X
from welltide.operators.fact import KEY, build_well_month_fact

COMPARED_COLUMNS = [*KEY, "periodo", "idempresa", "idareapermisoconcesion", "prod_pet_m3", "prod_gas_km3"]
CLASSES = ["added", "removed", "modified", "identical"]


def fact_as_of(raw: DataFrame, loaded_by: dt.datetime, window: C.Window = C.DEFAULT_WINDOW) -> DataFrame:
    """The fact as it stood when only loads up to ``loaded_by`` had landed."""
    return build_well_month_fact(raw.filter(F.col("_sdc_batched_at") <= F.lit(loaded_by).cast("timestamp")), window)


def _same(a: Column, b: Column) -> Column:
    """Equal, NULL equal to NULL and NaN equal to NaN."""
    return a.eqNullSafe(b) | (F.isnan(a) & F.isnan(b))


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify keys as added, removed, modified or identical; one count per class."""
    b = before.select(*KEY, F.col("prod_pet_m3").alias("b_oil"), F.col("prod_gas_km3").alias("b_gas"),
                      F.lit(True).alias("_b"))
    a = after.select(*KEY, F.col("prod_pet_m3").alias("a_oil"), F.col("prod_gas_km3").alias("a_gas"),
                     F.lit(True).alias("_a"))
    j = b.join(a, KEY, "full_outer")
    same = F.coalesce(_same(F.col("b_oil"), F.col("a_oil")) & _same(F.col("b_gas"), F.col("a_gas")), F.lit(False))
    cls = (F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "removed")
           .when(same, "identical").otherwise("modified"))
    counts = j.select(cls.alias("c")).agg(*[F.count_if(F.col("c") == k).alias(k) for k in CLASSES])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(k).alias("classification"),
                                                     F.col(k).cast("bigint").alias("rows")) for k in CLASSES])))


def dimension_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Well-months whose operator or area changed, grouped by month and old and new ids."""
    def ids(df: DataFrame, p: str) -> list[Column]:
        return [F.coalesce("idempresa", F.lit(C.MISSING_ID)).alias(f"{p}_company"),
                F.coalesce("idareapermisoconcesion", F.lit(C.MISSING_ID)).alias(f"{p}_area"),
                F.col("prod_pet_m3").alias(f"{p}_oil"), F.col("prod_gas_km3").alias(f"{p}_gas")]
    b = before.select(*KEY, *ids(before, "b"))
    a = after.select(*KEY, "periodo", *ids(after, "a"))
    j = b.join(a, KEY, "inner").filter((F.col("b_company") != F.col("a_company")) | (F.col("b_area") != F.col("a_area")))
    changed = (F.coalesce(F.col("b_oil") != F.col("a_oil"), F.lit(False))
               | F.coalesce(F.col("b_gas") != F.col("a_gas"), F.lit(False)))
    return j.groupBy("periodo", F.col("b_company").alias("old_company_id"), F.col("a_company").alias("new_company_id"),
                     F.col("b_area").alias("old_area_id"), F.col("a_area").alias("new_area_id")).agg(
        F.count(F.lit(1)).alias("well_months"),
        F.sum(F.col("a_oil") * F.lit(C.OIL_BBL_PER_M3)).alias("oil_volume"),
        F.sum(F.col("a_gas") / F.lit(1000.0)).alias("gas_volume"),
        F.count_if(X.is_positive("a_oil")).alias("oil_positive_wells"),
        F.count_if(X.is_positive("a_gas")).alias("gas_positive_wells"),
        F.count_if(changed).alias("changed_volumes"))


def _all_or_none(rows: DataFrame, problems: DataFrame) -> DataFrame:
    """``rows`` when ``problems`` is empty, else no rows (the whole batch is rejected)."""
    flag = problems.agg(F.count(F.lit(1)).alias("_bad")).filter(F.col("_bad") == 0).select(F.lit(1).alias("_ok"))
    return rows.withColumn("_ok", F.lit(1)).join(F.broadcast(flag), "_ok", "left_semi").drop("_ok")


def apply_membership_revision(baseline_gas: DataFrame, records: DataFrame) -> DataFrame:
    """Add reviewed gas and one producing well to the basin, company and area rows of each record.

    ``baseline_gas`` is the gas slice of the dense grid.  A record with a
    missing id, a delta that is NULL, not finite or not positive, or one
    without all three target rows rejects the whole revision.  So does a year
    in which a dimension gains another total than was reviewed.
    """
    keys = ["dimension", "entity_id", "periodo"]
    fan = F.array(F.struct(F.lit("basin").alias("dimension"), F.lit(C.BASIN_ID).alias("entity_id")),
                  F.struct(F.lit("company").alias("dimension"), F.col("company_id").alias("entity_id")),
                  F.struct(F.lit("area").alias("dimension"), F.col("area_id").alias("entity_id")))
    r = records
    targets = r.select("periodo", "gas_delta_million_m3", F.inline(fan))
    base_keys = baseline_gas.select(*keys, F.lit(True).alias("_hit"))
    found = targets.join(base_keys, keys, "left")
    bad_record = (F.col("well_id").isNull() | F.col("company_id").isNull() | F.col("area_id").isNull()
                  | F.col("periodo").isNull() | ~X.is_finite("gas_delta_million_m3")
                  | ~F.coalesce(F.col("gas_delta_million_m3") > 0, F.lit(False)))
    problems = r.filter(bad_record).select(F.lit(1).alias("_p")).unionByName(
        found.filter(F.col("_hit").isNull()).select(F.lit(1).alias("_p")))
    adds = targets.groupBy(*keys).agg(F.sum("gas_delta_million_m3").alias("_dv"), F.count(F.lit(1)).alias("_dw"))
    j = baseline_gas.join(adds, keys, "left")
    vol = F.col("volume") + F.coalesce(F.col("_dv"), F.lit(0.0))
    problems = problems.unionByName(unreviewed_gains(j.withColumn("gain", vol - F.col("volume")), r).select(F.lit(1).alias("_p")))
    out = j.select(*keys, vol.alias("volume"), (vol / F.col("days_in_month")).alias("rate"),
                   (F.col("positive_producing_wells") + F.coalesce(F.col("_dw"), F.lit(0))).cast("bigint")
                   .alias("positive_producing_wells"))
    return _all_or_none(out, problems)


def annual_delta_totals(records: DataFrame) -> DataFrame:
    """Reviewed gas added per year, for comparison with the declared annual totals."""
    return records.groupBy(F.year("periodo").alias("year")).agg(
        F.sum("gas_delta_million_m3").alias("gas_delta_million_m3"), F.count(F.lit(1)).alias("records"))


def unreviewed_gains(revised: DataFrame, records: DataFrame, rel: float = 1e-6) -> DataFrame:
    """Years and dimensions whose rows gain another total than the records of that year add up to.

    ``revised`` has one row per entity and month with its ``gain``.  A year
    with a volume that is not a number has no total and is left out.
    """
    gains = revised.groupBy(F.year("periodo").alias("year"), "dimension").agg(F.sum("gain").alias("gain"))
    reviewed = annual_delta_totals(records).select("year", F.col("gas_delta_million_m3").alias("reviewed"))
    compared = gains.join(F.broadcast(reviewed), "year", "left").fillna(0.0, ["reviewed"])
    return compared.where(X.is_finite("gain") & ~X.is_close("gain", "reviewed", rel, 1e-9))


def apply_area_transfers(baseline_area: DataFrame, transitions: DataFrame) -> DataFrame:
    """Move volume and producing wells between areas for reviewed transfers, conserving totals.

    ``baseline_area`` is the area slice of the dense grid.  A missing origin
    row or a negative or non-finite transfer volume rejects the batch; a
    missing destination row is created with zeros first.
    """
    t = transitions.filter(F.col("old_area_id") != F.col("new_area_id"))
    per_fluid = t.select("periodo", "old_area_id", "new_area_id", F.inline(F.array(
        F.struct(F.lit("oil").alias("fluid"), F.col("oil_volume").alias("v"), F.col("oil_positive_wells").alias("w")),
        F.struct(F.lit("gas").alias("fluid"), F.col("gas_volume").alias("v"), F.col("gas_positive_wells").alias("w")))))
    moves = per_fluid.select("periodo", "fluid", F.inline(F.array(
        F.struct(F.col("old_area_id").alias("entity_id"), (-F.col("v")).alias("dv"), (-F.col("w")).alias("dw"),
                 F.lit(True).alias("origin")),
        F.struct(F.col("new_area_id").alias("entity_id"), F.col("v").alias("dv"), F.col("w").alias("dw"),
                 F.lit(False).alias("origin")))))
    keys = ["entity_id", "fluid", "periodo"]
    base = baseline_area.select(*keys, "volume", "positive_producing_wells", "days_in_month",
                                F.lit(True).alias("_base"))
    origins = moves.filter("origin").select(*keys).distinct()
    missing_origin = origins.join(base, keys, "left_anti").select(F.lit(1).alias("_p"))
    bad_volume = per_fluid.filter(~X.is_finite("v") | (F.col("v") < 0)).select(F.lit(1).alias("_p"))
    delta = moves.groupBy(*keys).agg(F.sum("dv").alias("_dv"), F.sum("dw").alias("_dw"))
    j = base.join(delta, keys, "full_outer")
    dim = F.coalesce(F.col("days_in_month"), X.days_in_month("periodo"))
    vol = F.coalesce(F.col("volume"), F.lit(0.0)) + F.coalesce(F.col("_dv"), F.lit(0.0))
    out = j.select(*keys, vol.alias("volume"), (vol / dim).alias("rate"),
                   (F.coalesce(F.col("positive_producing_wells"), F.lit(0)) + F.coalesce(F.col("_dw"), F.lit(0)))
                   .cast("bigint").alias("positive_producing_wells"))
    return _all_or_none(out, missing_origin.unionByName(bad_volume))
