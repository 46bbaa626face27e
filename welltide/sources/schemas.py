"""Fixed schemas.  Nothing is ever inferred: every read passes one of these."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _TS, _DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()

# The 38 source fields of a declaration, in the source's order, with types.
SOURCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("idempresa", _S), ("anio", _L), ("mes", _L), ("idpozo", _L),
    ("prod_pet", _D), ("prod_gas", _D), ("prod_agua", _D),
    ("iny_agua", _D), ("iny_gas", _D), ("iny_co2", _D), ("iny_otro", _D), ("tef", _D), ("vida_util", _D),
    ("tipoextraccion", _S), ("tipoestado", _S), ("tipopozo", _S), ("observaciones", _S),
    ("fechaingreso", _TS), ("rectificado", _S), ("habilitado", _S), ("idusuario", _L),
    ("empresa", _S), ("sigla", _S), ("formprod", _S), ("profundidad", _D), ("formacion", _S),
    ("idareapermisoconcesion", _S), ("areapermisoconcesion", _S),
    ("idareayacimiento", _S), ("areayacimiento", _S),
    ("cuenca", _S), ("provincia", _S), ("tipo_de_recurso", _S), ("proyecto", _S),
    ("clasificacion", _S), ("subclasificacion", _S), ("sub_tipo_recurso", _S), ("fecha_data", _TS),
]

# Fields added at landing: optional row id, month, load stamps and file hash.
LANDING_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _L), ("periodo", _DT),
    ("_sdc_extracted_at", _TS), ("_sdc_batched_at", _TS), ("_sdc_received_at", _TS),
    ("_source_sha256", _S),
]

SOURCE_COLUMNS = [n for n, _ in SOURCE_FIELDS]
DECLARATION_COLUMNS = SOURCE_COLUMNS + [n for n, _ in LANDING_FIELDS]
VOLUME_FIELDS = ["prod_pet", "prod_gas", "prod_agua"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DECLARATIONS = _struct(SOURCE_FIELDS + LANDING_FIELDS)

BENCHMARK_PRICES = _struct([
    ("product", _S), ("periodo", _DT), ("benchmark", _S), ("price", _D), ("currency", _S),
    ("price_unit", _S), ("source_url", _S), ("source_sha256", _S), ("source_updated_at", _DT),
    ("retrieved_at", _TS), ("accepted_cutoff", _DT), ("snapshot_id", _S), ("energy_basis", _S),
])

PRICE_PAGES = _struct([
    ("page_id", _L), ("product", _S), ("url", _S), ("retrieved_at", _TS), ("html", _S),
])

OPERATOR_GROUPS_TEXT = _struct([
    ("legal_operator_id", _S), ("operator_group_id", _S), ("operator_group_name", _S),
    ("valid_from", _S), ("valid_to", _S), ("rule_version", _S),
])

AREA_SHAPES = T.StructType([
    T.StructField("feature_id", _L, True),
    T.StructField("properties", _struct([("SIGLA", _S), ("NOMBRE", _S)]), True),
    T.StructField("geometry", _S, True),
])

SOURCE_CATALOG = _struct([
    ("listed_at", _TS), ("resource_id", _S), ("year", _L), ("name", _S), ("url", _S),
    ("size_bytes", _L), ("last_modified", _TS),
])

MEMBERSHIP_REVISIONS = _struct([
    ("well_id", _L), ("company_id", _S), ("area_id", _S), ("periodo", _DT),
    ("gas_delta_million_m3", _D), ("reviewed_at", _TS),
])

ANNUAL_FILES = _struct([
    ("file_id", _L), ("year", _L), ("name", _S), ("retrieved_at", _TS), ("content", _S),
])

MONTH_DELIVERIES = _struct([
    ("delivered_at", _TS), ("periodo", _DT), ("idpozo", _L), ("idempresa", _S), ("formacion", _S),
    ("tipo_de_recurso", _S), ("prod_pet", _D), ("prod_gas", _D),
])

MONITOR_RUNS = _struct([
    ("run_id", _L), ("run_at", _TS), ("accepted_through", _DT), ("failure", _S),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "well_declarations": DECLARATIONS,
    "benchmark_prices": BENCHMARK_PRICES,
    "price_pages": PRICE_PAGES,
    "operator_groups": OPERATOR_GROUPS_TEXT,
    "area_shapes": AREA_SHAPES,
    "source_catalog": SOURCE_CATALOG,
    "membership_revisions": MEMBERSHIP_REVISIONS,
    "annual_files": ANNUAL_FILES,
    "month_deliveries": MONTH_DELIVERIES,
    "monitor_runs": MONITOR_RUNS,
}

# Polygons as GeoJSON nests them: polygon -> ring -> point -> [lon, lat].
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(_D))))
