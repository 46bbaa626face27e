"""The mart's window results recomputed by independent joins and aggregations."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from welltide.plans import jobs as J

KEY = ["dimension", "entity_id", "fluid", "periodo"]


def test_calendar_bases_ytd_and_ranks_by_joins(spark, sf0001):
    m = J.dashboard_mart(spark, sf0001).select(
        *KEY, "volume", "rate", "estimated_value_usd", "volume_rank", "mom_volume", "yoy_rate",
        "mom_estimated_value_usd", "estimated_ytd_value_usd")
    g = m.select(*KEY, "volume", "rate", "estimated_value_usd")
    prev = g.select("dimension", "entity_id", "fluid", F.add_months("periodo", 1).alias("periodo"),
                    F.col("volume").alias("b_mom_volume"), F.col("estimated_value_usd").alias("b_mom_usd"))
    prev_y = g.select("dimension", "entity_id", "fluid", F.add_months("periodo", 12).alias("periodo"),
                      F.col("rate").alias("b_yoy_rate"))
    months = g.alias("a").join(g.alias("b"), ["dimension", "entity_id", "fluid"]).filter(
        (F.year("a.periodo") == F.year("b.periodo")) & (F.col("b.periodo") <= F.col("a.periodo")))
    ytd = months.groupBy("dimension", "entity_id", "fluid", F.col("a.periodo").alias("periodo")).agg(
        F.when((F.count(F.lit(1)) == F.month(F.col("a.periodo")))
               & (F.count_if(F.col("b.estimated_value_usd").isNull()) == 0),
               F.sum("b.estimated_value_usd")).alias("b_ytd"))
    # Volumes compare at 1e-6, as the mart ranks them.
    yv, xv = F.round("y.volume", 6), F.round("x.volume", 6)
    ahead = g.alias("x").join(g.alias("y"), ["fluid", "dimension", "periodo"]).filter(
        (yv > xv) | ((yv == xv) & (F.col("y.entity_id") < F.col("x.entity_id"))))
    ranks = ahead.groupBy("fluid", "dimension", "periodo", F.col("x.entity_id").alias("entity_id")).agg(
        (F.count(F.lit(1)) + 1).alias("b_rank"))
    brute = (g.join(prev, KEY, "left").join(prev_y, KEY, "left").join(ytd, KEY, "left")
             .join(ranks, KEY, "left").withColumn("b_rank", F.coalesce("b_rank", F.lit(1))))
    want = brute.select(*KEY, "b_rank", "b_mom_volume", "b_yoy_rate", "b_mom_usd", "b_ytd")
    got = m.select(*KEY, "volume_rank", "mom_volume", "yoy_rate", "mom_estimated_value_usd",
                   "estimated_ytd_value_usd")
    cols_w, cols_g = want.columns, got.columns
    assert_same_rows(spark_rows(got, cols_g), spark_rows(want, cols_w), rel=1e-9, label="mart windows")
