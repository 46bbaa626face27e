"""Dense grid, ranks, contributions and reconciliation of the dashboard mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from welltide.config import Window
from welltide.operators.fact import build_well_month_fact
from welltide.sources.groups import operator_group_scan

W = Window(dt.date(2024, 1, 1), dt.date(2024, 3, 1))


def test_sample_mart_reconciles_and_keeps_its_grain(spark, sf0001):
    from welltide.operators.quality import entity_reconciliation
    from welltide.plans import jobs as J
    m = J.dashboard_mart(spark, sf0001)
    assert m.groupBy("fluid", "dimension", "entity_id", "periodo").count().filter("count > 1").count() == 0
    rec = entity_reconciliation(m)
    assert rec.filter(~F.col("volume_ok")).count() == 0
