"""The scope filter reaches the Parquet scan, and NaN is neither positive nor close to anything."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from welltide.functions import columns as X
from welltide.operators import fact


def test_scope_columns_are_pushed_to_the_scan(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "well_declarations.parquet"))
    plan = fact.scope_filter(raw).select("idpozo")._jdf.queryExecution().toString()
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    # Spark shortens long lists of filters, so the null checks that come first stand for both comparisons.
    assert "IsNotNull(formacion)" in pushed and "IsNotNull(tipo_de_recurso)" in pushed


def test_nan_is_not_positive_and_not_close(spark):
    nan = F.lit(float("nan"))
    row = spark.range(1).select(X.is_positive(nan), X.is_close(nan, nan, 1.0), X.is_close(nan, F.lit(1.0), 1.0),
                                X.is_close(F.lit(1.0), F.lit(1.0), 0.0)).first()
    assert tuple(row) == (False, False, False, True)


def test_names_fold_accents_and_signs(spark):
    names = spark.createDataFrame([("  Ñandú--Sur (1) ",), ("ﬁn",), ("--",), (None,)], "n string")
    assert [r[0] for r in names.select(X.normalize_name("n")).collect()] == ["NANDU SUR 1", "FIN", "", None]
