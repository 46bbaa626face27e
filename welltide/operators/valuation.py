"""Benchmark price validity and valuation of well-months and entities.

Prices are one row per product and month, so the price side is bounded by
2 x months and is broadcast to the fact; the fact is never shuffled for
valuation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from welltide import config as C
from welltide.functions import columns as X


def price_valid() -> Column:
    """A usable benchmark price row; NULL anywhere counts as invalid."""
    p = F.col("price")
    oil = ((F.col("product") == "oil") & (F.col("benchmark") == C.OIL_BENCHMARK)
           & (F.col("price_unit") == C.OIL_PRICE_UNIT) & F.col("energy_basis").isNull())
    gas = ((F.col("product") == "gas") & (F.col("benchmark") == C.GAS_BENCHMARK)
           & (F.upper(F.col("price_unit")) == C.GAS_PRICE_UNIT)
           & (F.col("energy_basis") == C.GAS_ENERGY_BASIS))
    return F.coalesce(X.is_finite(p) & (p > 0) & (F.col("currency") == C.PRICE_CURRENCY)
                      & (F.col("periodo") <= F.col("accepted_cutoff")) & (oil | gas), F.lit(False))


def with_price_validity(prices: DataFrame) -> DataFrame:
    """Adds ``price_valid`` and ``key_rows`` (rows sharing the product-month)."""
    w = W.partitionBy("product", "periodo")
    return (prices.withColumn("price_valid", price_valid())
            .withColumn("key_rows", F.count(F.lit(1)).over(w)))


def unique_prices(prices: DataFrame) -> DataFrame:
    """Rows whose product-month occurs exactly once; a repeated month keeps no row."""
    return with_price_validity(prices).filter(F.col("key_rows") == 1).drop("key_rows")


def monthly_price_columns(prices: DataFrame) -> DataFrame:
    """One row per month with the unique oil and gas price rows side by side."""
    u = unique_prices(prices)
    oil = u.filter((F.col("product") == "oil") & (F.col("benchmark") == C.OIL_BENCHMARK)).select(
        "periodo", F.col("price").alias("oil_price"), F.col("price_valid").alias("oil_price_valid"),
        F.lit(True).alias("oil_price_found"))
    gas = u.filter((F.col("product") == "gas") & (F.col("benchmark") == C.GAS_BENCHMARK)).select(
        "periodo", F.col("price").alias("gas_price"), F.col("price_valid").alias("gas_price_valid"),
        F.lit(True).alias("gas_price_found"),
        F.coalesce(F.col("energy_basis") == C.GAS_ENERGY_BASIS, F.lit(False)).alias("gas_basis_valid"))
    return oil.join(gas, "periodo", "full_outer")


def value_well_months(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Oil and gas of each well-month valued at that month's unique valid price.

    Zero volume is worth 0.  The status is the first failing condition:
    missing price, (gas) invalid energy basis, invalid price, invalid volume.
    """
    p = F.broadcast(monthly_price_columns(prices))
    j = fact.join(p, "periodo", "left")
    oil_ok = X.valid_volume("prod_pet_m3")
    gas_ok = X.valid_volume("prod_gas_km3")
    oil_price_ok = F.coalesce(F.col("oil_price_valid"), F.lit(False))
    gas_price_ok = F.coalesce(F.col("gas_price_valid"), F.lit(False))
    basis_ok = F.coalesce(F.col("gas_basis_valid"), F.lit(False))
    oil_bbl = F.col("prod_pet_m3") * F.lit(C.OIL_BBL_PER_M3)
    gas_m3 = F.col("prod_gas_km3") * F.lit(1000.0)
    gas_mmbtu = F.when(gas_ok, gas_m3 * F.lit(C.GAS_MMBTU_PER_M3))
    oil_status = (F.when(F.col("oil_price_found").isNull(), "missing_price")
                  .when(~oil_price_ok, "invalid_price")
                  .when(~oil_ok, "invalid_volume").otherwise(C.OIL_AVAILABLE))
    gas_status = (F.when(F.col("gas_price_found").isNull(), "missing_price")
                  .when(~basis_ok, "invalid_energy_basis")
                  .when(~gas_price_ok, "invalid_price")
                  .when(~gas_ok, "invalid_volume").otherwise(C.GAS_AVAILABLE))
    return j.select(
        "idpozo", "anio", "mes", "periodo", "idempresa", "idareapermisoconcesion",
        oil_bbl.alias("oil_volume_bbl"),
        F.col("oil_price").alias("oil_price_usd_per_bbl"),
        F.when(oil_price_ok & oil_ok, oil_bbl * F.col("oil_price")).alias("oil_value_usd"),
        oil_status.alias("oil_status"),
        gas_m3.alias("gas_volume_m3"),
        gas_mmbtu.alias("gas_mmbtu"),
        F.col("gas_price").alias("gas_price_usd_per_mmbtu"),
        F.when(gas_price_ok & basis_ok & gas_ok, gas_mmbtu * F.col("gas_price")).alias("gas_value_usd"),
        gas_status.alias("gas_status"),
    )


def all_or_nothing_sum(value: Column, ok: Column) -> Column:
    """Sum of ``value`` only when every row of the group is ``ok``; else NULL."""
    return F.when(F.count_if(~ok) == 0, F.sum(value))


def complete_ytd(value: str, keys: list[str], period: str = "periodo") -> Column:
    """Running sum of the year, NULL unless every month from January is present and non-NULL."""
    w = (W.partitionBy(*keys, F.year(period)).orderBy(period)
         .rowsBetween(W.unboundedPreceding, W.currentRow))
    v = F.col(value)
    return F.when((F.count(F.lit(1)).over(w) == F.month(period))
                  & (F.count_if(v.isNull()).over(w) == 0), F.sum(v).over(w))


def at_month_offset(value: str, keys: list[str], months: int, index: str = "_mi") -> Column:
    """The same key's value exactly ``months`` calendar months earlier (NULL across gaps)."""
    w = W.partitionBy(*keys).orderBy(F.col(index)).rangeBetween(-months, -months)
    return F.first(F.col(value)).over(w)


def entity_rows(valued: DataFrame) -> DataFrame:
    """Fan each valued well-month out to basin, legal company and area entities."""
    fan = F.array(
        F.struct(F.lit("basin").alias("entity_type"), F.lit(C.BASIN_ID).alias("entity_id")),
        F.struct(F.lit("company").alias("entity_type"),
                 F.coalesce("idempresa", F.lit(C.MISSING_ID)).alias("entity_id")),
        F.struct(F.lit("area").alias("entity_type"),
                 F.coalesce("idareapermisoconcesion", F.lit(C.MISSING_ID)).alias("entity_id")))
    return valued.select("*", F.inline(fan))


def value_entities(valued: DataFrame) -> DataFrame:
    """Monthly valued totals per basin, legal company and area, with YTD and calendar bases.

    USD is all-or-nothing: one unvalued well makes the entity-month NULL.
    Comparisons use the exact calendar month through a range frame over a
    month index, never the previous observed row.
    """
    agg = entity_rows(valued).groupBy("entity_type", "entity_id", "periodo").agg(
        F.sum("oil_volume_bbl").alias("oil_volume_bbl"),
        all_or_nothing_sum(F.col("oil_value_usd"), F.col("oil_status") == C.OIL_AVAILABLE).alias("oil_value_usd"),
        F.sum("gas_volume_m3").alias("gas_volume_m3"),
        all_or_nothing_sum(F.col("gas_value_usd"), F.col("gas_status") == C.GAS_AVAILABLE).alias("gas_value_usd"),
    ).withColumn("_mi", X.month_index("periodo"))
    keys = ["entity_type", "entity_id"]
    out = agg
    for fluid in ("oil", "gas"):
        v = f"{fluid}_value_usd"
        out = (out.withColumn(f"{fluid}_ytd_usd", complete_ytd(v, keys))
               .withColumn(f"{fluid}_prev_month_usd", at_month_offset(v, keys, 1))
               .withColumn(f"{fluid}_prev_year_usd", at_month_offset(v, keys, 12)))
        out = (out.withColumn(f"{fluid}_mom_pct", X.sql_pct(v, f"{fluid}_prev_month_usd"))
               .withColumn(f"{fluid}_yoy_pct", X.sql_pct(v, f"{fluid}_prev_year_usd")))
    return out.select(
        "entity_type", "entity_id", "periodo",
        "oil_volume_bbl", "oil_value_usd", "oil_ytd_usd", "oil_prev_month_usd", "oil_prev_year_usd",
        "oil_mom_pct", "oil_yoy_pct",
        "gas_volume_m3", "gas_value_usd", "gas_ytd_usd", "gas_prev_month_usd", "gas_prev_year_usd",
        "gas_mom_pct", "gas_yoy_pct")


def missing_prices(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Required product-months (every fact month, both products) without one valid price."""
    periods = fact.select("periodo").distinct()
    required = periods.select("periodo", F.explode(F.array(F.lit("oil"), F.lit("gas"))).alias("product"))
    per_key = with_price_validity(prices).groupBy("product", "periodo").agg(
        F.count(F.lit(1)).alias("n"), F.bool_and("price_valid").alias("valid"))
    j = required.join(F.broadcast(per_key), ["product", "periodo"], "left")
    reason = (F.when(F.col("n").isNull(), "absent").when(F.col("n") > 1, "repeated")
              .when(~F.col("valid"), "invalid"))
    return j.select("product", "periodo", reason.alias("reason")).filter(F.col("reason").isNotNull())


def check_well_count(valued: DataFrame, fact: DataFrame) -> None:
    """Fail if the price join lost or repeated a well-month."""
    counts = valued.count(), fact.count()
    if counts[0] != counts[1]:
        raise ValueError(f"{counts[0]} valued well-months differ from the fact's {counts[1]}")


def check_entity_sums(valued: DataFrame, rel: float = 1e-12) -> None:
    """Fail unless companies and areas add up to the basin in every month, in volume and, where it has one, in USD.

    Spark counts NaN and infinity as equal to themselves.
    """
    measures = ["oil_volume_bbl", "oil_value_usd", "gas_volume_m3", "gas_value_usd"]
    sums = valued.groupBy("periodo").pivot("entity_type", ["basin", "company", "area"]).agg(*[F.sum(m).alias(m) for m in measures])
    differ = [~(X.is_close(f"basin_{m}", f"{kind}_{m}", rel) | F.col(f"basin_{m}").eqNullSafe(F.col(f"{kind}_{m}"))) & F.col(f"basin_{m}").isNotNull()
              for kind in ("company", "area") for m in measures]
    found = sums.where(F.coalesce(reduce(Column.__or__, differ), F.lit(True))).limit(1).collect()
    if found:
        raise ValueError(f"company or area totals differ from the basin: {found[0].asDict()}")
