"""Operator-group mapping: legal operator code -> reviewed operator group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def operator_group_scan(groups_text: DataFrame, validate: bool = True) -> DataFrame:
    """Type the all-text mapping: dates from YYYY-MM-DD text, empty ``valid_to`` open-ended.

    Texts are copied exactly (blanks kept).  With ``validate`` the scan fails
    when a legal id repeats or a date does not parse; the mapping is one row
    per legal operator, so these checks run over a bounded table.
    """
    typed = groups_text.select(
        "legal_operator_id", "operator_group_id", "operator_group_name",
        F.try_to_date(F.col("valid_from"), "yyyy-MM-dd").alias("valid_from"),
        F.when(F.col("valid_to") != "", F.try_to_date(F.col("valid_to"), "yyyy-MM-dd")).alias("valid_to"),
        "rule_version",
        F.col("valid_from").alias("_from_text"), F.col("valid_to").alias("_to_text"))
    if validate:
        bad = typed.filter(
            F.col("valid_from").isNull()
            | (F.coalesce(F.col("_to_text"), F.lit("")) != "") & F.col("valid_to").isNull()).limit(1).collect()
        if bad:
            raise ValueError(f"operator group dates do not parse: {bad[0].asDict()}")
        dup = (groups_text.groupBy("legal_operator_id").count().filter(F.col("count") > 1)
               .limit(1).collect())
        if dup:
            raise ValueError(f"legal operator id repeats in the group mapping: {dup[0]['legal_operator_id']}")
    return typed.drop("_from_text", "_to_text")
