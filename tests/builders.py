"""Small made-up inputs for unit tests (invented rows, not real declarations or prices)."""

from __future__ import annotations

import datetime as dt

from welltide.sources.schemas import BENCHMARK_PRICES, DECLARATIONS, OPERATOR_GROUPS_TEXT

GAS_BASIS = "EIA_US_AVERAGE_1036_BTU_PER_CUBIC_FOOT_SCENARIO_V1"
T0 = dt.datetime(2024, 2, 6, 10, 0, tzinfo=dt.timezone.utc)


def decl(**kw) -> dict:
    """One made-up declaration with every field filled by a plain default."""
    anio, mes = kw.get("anio", 2024), kw.get("mes", 1)
    row = {f.name: None for f in DECLARATIONS.fields}
    row.update(idempresa="OP1", anio=anio, mes=mes, idpozo=1, prod_pet=10.0, prod_gas=5.0, prod_agua=1.0,
               iny_agua=0.0, iny_gas=0.0, iny_co2=0.0, iny_otro=0.0, tef=20.0, rectificado="f",
               empresa="Operator One", sigla="W-1", formacion="vaca muerta", tipo_de_recurso="NO CONVENCIONAL",
               idareapermisoconcesion="A1", areapermisoconcesion="AREA UNO",
               periodo=dt.date(anio, mes, 1) if 1 <= mes <= 12 else None,
               _sdc_extracted_at=T0, _sdc_batched_at=T0, _sdc_received_at=T0, _source_sha256="f" * 64)
    row.update(kw)
    return row


def decl_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in DECLARATIONS.fields) for r in rows], DECLARATIONS)


def price(product: str, periodo: dt.date, value: float, **kw) -> dict:
    """One made-up valid benchmark price row."""
    oil = product == "oil"
    row = dict(product=product, periodo=periodo, benchmark="EIA_BRENT_MONTHLY" if oil else "EIA_HENRY_HUB_MONTHLY",
               price=value, currency="USD", price_unit="bbl" if oil else "MMBTU",
               source_url=f"https://prices.example.org/series/{product}-monthly.htm", source_sha256="a" * 64,
               source_updated_at=periodo, retrieved_at=dt.datetime(2026, 10, 10, tzinfo=dt.timezone.utc),
               accepted_cutoff=dt.date(2026, 8, 1), snapshot_id="a" * 64, energy_basis=None if oil else GAS_BASIS)
    row.update(kw)
    return row


def price_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in BENCHMARK_PRICES.fields) for r in rows], BENCHMARK_PRICES)


def groups_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, OPERATOR_GROUPS_TEXT)
