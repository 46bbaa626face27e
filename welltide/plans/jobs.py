"""Table jobs: each takes a session and the folder of landed tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each builds one
lazy plan from the landed tables with the default parameters; the operators
they compose take every parameter explicitly.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide import config as C
from welltide.functions import columns as X
from welltide.operators import fact as FACT
from welltide.operators import geo as G
from welltide.operators import mart as MART
from welltide.operators import monitor as M
from welltide.operators import monitor_runs as MR
from welltide.operators import outlook as OUT
from welltide.operators import revisions as RV
from welltide.operators import rollups as R
from welltide.operators import valuation as V
from welltide.operators import quality as Q
from welltide.operators import views as VW
from welltide.operators import well_history as WH
from welltide.session import checkpoint_root, new_folder, scratch_path, stage_bucketed, stage_table, tasks_for
from welltide.sources import annual_csv as AC
from welltide.sources import landing as LD
from welltide.sources import price_pages as PP
from welltide.sources import published as P
from welltide.sources import release as RL
from welltide.sources import tables as T
from welltide.sources.groups import operator_group_scan as _scan_groups


# ---------------------------------------------------------------- shared inputs

# Tables written once per application and read by every later job: the fact
# and the mart are inputs of many jobs, and writing them to the shared
# checkpoint folder both avoids recomputation and cuts lineage so a lost
# executor does not replay the whole plan.  Keyed by application, table,
# state of the source folder and window.
_STORED: dict[tuple, DataFrame] = {}


def _store_key(spark: SparkSession, name: str, tables_dir: str, window: C.Window) -> tuple:
    return (spark.sparkContext.applicationId, name, T.folder_state(spark, tables_dir), window)


def fact_of(spark: SparkSession, tables_dir: str, window: C.Window = C.DEFAULT_WINDOW) -> DataFrame:
    """The well-month fact, written once per application to the shared folder.

    Its hashed row id does not compress and takes about half of the table, so it
    is not stored but computed from the key by whoever reads it.
    """
    key = _store_key(spark, "fact", tables_dir, window)
    if key in _STORED:
        return _STORED[key]
    fact = FACT.build_well_month_fact(T.declarations(spark, tables_dir), window)
    path = scratch_path(spark, "well-month-fact")
    written = fact.drop("well_month_id")
    FACT.write_fact(written, path)
    stored = spark.read.schema(written.schema).parquet(path).withColumn("well_month_id", X.surrogate_key(*FACT.KEY)).select(*FACT.FACT_COLUMNS)
    _STORED[key] = stored
    return stored


def table_folder(spark: SparkSession, name: str) -> str:
    """Where a published table lies; :func:`welltide.sources.published.read_published` finds its current version."""
    return os.path.join(checkpoint_root(spark), "tables", name)


def _published(df: DataFrame, name: str, check=None) -> DataFrame:
    return P.publish(df, table_folder(df.sparkSession, name), check)


def groups_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan_groups(T.operator_groups_text(spark, tables_dir))


class MartParts:
    """The mart's intermediate tables, built once per job from one fact plan."""

    def __init__(self, spark: SparkSession, tables_dir: str, window: C.Window = C.DEFAULT_WINDOW):
        self.window = window
        self.fact = fact_of(spark, tables_dir, window)
        self.prices = T.benchmark_prices(spark, tables_dir)
        self.groups = groups_of(spark, tables_dir)
        self.rows = MART.well_rows(self.fact, self.prices, self.groups)
        key = _store_key(spark, "entity_month_aggregates", tables_dir, window)
        if key not in _STORED:
            _STORED[key] = stage_table(MART.entity_month_aggregates(self.rows))
        self.month_aggregates = _STORED[key]
        self.aggregates = self.month_aggregates.select(*MART.AGGREGATE_COLUMNS)
        self.names = MART.names_from_aggregates(self.month_aggregates)
        self.context = MART.price_context(self.aggregates, self.prices)
        self.grid = MART.dense_month_grid(self.names, self.aggregates, self.context, window)

    @property
    def ranked(self) -> DataFrame:
        return MART.entity_volume_ranks(self.grid)

    @property
    def concentration(self) -> DataFrame:
        return MART.top5_concentration(self.ranked)

    @property
    def compared(self) -> DataFrame:
        return MART.calendar_comparisons(self.grid)


# ---------------------------------------------------------------- fact and rollups

def well_month_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope, deduplicated well-month fact for the accepted window."""
    return fact_of(spark, tables_dir)


def company_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(R.company_month(fact_of(spark, tables_dir)), "company-month")


def area_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(R.area_month(fact_of(spark, tables_dir)), "area-month")


def dim_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(R.dim_company(fact_of(spark, tables_dir)), "companies")


def dim_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(R.dim_area(fact_of(spark, tables_dir)), "areas")


def headline_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline of the accepted cutoff; fails if the fact has no row in that month."""
    return _published(R.headline_rate(fact_of(spark, tables_dir)), "headline-rate", R.check_headline_at_cutoff)


def monthly_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_leaderboard(fact_of(spark, tables_dir))


def approx_distinct_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_wells(fact_of(spark, tables_dir))


def reporting_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OUT.reporting_triangle(T.declarations(spark, tables_dir))


def recent_month_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OUT.recent_month_estimates(stage_table(reporting_triangle(spark, tables_dir), "reporting-triangle"))


def growth_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.growth_attribution(MART.operator_group_join(fact_of(spark, tables_dir), groups_of(spark, tables_dir)))


def well_ownership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.ownership_history(fact_of(spark, tables_dir))


def suspect_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.suspect_volumes(fact_of(spark, tables_dir))


def vintage_type_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OUT.vintage_type_curves(fact_of(spark, tables_dir))


def base_decline_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast by area; the fitted curve of each well is written too."""
    curves = stage_table(OUT.decline_curves(fact_of(spark, tables_dir)), "decline-curves")
    return OUT.base_decline_forecast(curves)


# ---------------------------------------------------------------- valuation

def well_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published valuation of every well-month of the fact, none lost or repeated by the price join."""
    fact = fact_of(spark, tables_dir)
    valued = V.value_well_months(fact, T.benchmark_prices(spark, tables_dir))
    return _published(valued, "well-valuation", lambda written: V.check_well_count(written, fact))


def entity_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published valuation of the basin, companies and areas, whose totals agree."""
    valued = V.value_well_months(fact_of(spark, tables_dir), T.benchmark_prices(spark, tables_dir))
    return _published(V.value_entities(valued), "entity-valuation", V.check_entity_sums)


def missing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.missing_prices(fact_of(spark, tables_dir), T.benchmark_prices(spark, tables_dir))


# ---------------------------------------------------------------- mart parts

def operator_group_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fact_of(spark, tables_dir)
    m = MART.operator_group_join(f, groups_of(spark, tables_dir))
    return m.select("idpozo", "anio", "mes", "periodo", "idempresa", "company_id", "company_name",
                    "area_id", "area_name", "rule_version")


def entity_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MartParts(spark, tables_dir).aggregates.drop("exact_volume")


def entity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MartParts(spark, tables_dir).names


def price_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MartParts(spark, tables_dir).context


def dense_month_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MartParts(spark, tables_dir).grid.drop("exact_volume", "_agg_loaded_at")


def entity_volume_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MartParts(spark, tables_dir).ranked.select(
        "dimension", "entity_id", "fluid", "periodo", "volume", "volume_rank")


def top5_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MART.top5_concentration(MartParts(spark, tables_dir).ranked)


def calendar_comparisons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MartParts(spark, tables_dir).compared.select(
        "dimension", "entity_id", "fluid", "periodo", *MART.CALENDAR_COLUMNS)


def yoy_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MART.yoy_contributions(MartParts(spark, tables_dir).compared).select(
        "dimension", "entity_id", "fluid", "periodo", "yoy_rate_delta", "selected", "rest_rate_delta")


def dashboard_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship dense dashboard mart (built and stored once per application)."""
    return stored_mart(spark, tables_dir)


def stored_mart(spark: SparkSession, tables_dir: str, window: C.Window = C.DEFAULT_WINDOW) -> DataFrame:
    """The mart as the views read it: written once per application when a shared folder is set."""
    key = _store_key(spark, "mart", tables_dir, window)
    if key in _STORED:
        return _STORED[key]
    parts = MartParts(spark, tables_dir, window)
    mart = MART.dashboard_mart(parts.fact, parts.prices, parts.groups, window,
                               stage=lambda _: parts.month_aggregates)
    _STORED[key] = stage_table(mart, "dashboard-mart")
    return _STORED[key]


# ---------------------------------------------------------------- views over the mart


def mart_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_mart(spark, tables_dir)


def history_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.history_window(mart_of(spark, tables_dir))


def production_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.production_series(mart_of(spark, tables_dir))


def production_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.production_kpis(mart_of(spark, tables_dir))


def record_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.record_month(mart_of(spark, tables_dir))


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.headline_metrics(mart_of(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = MartParts(spark, tables_dir)
    checked = V.with_price_validity(parts.prices)
    return VW.price_changes(parts.context, checked)


def activity_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.activity_series(mart_of(spark, tables_dir))


def activity_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.activity_kpis(mart_of(spark, tables_dir))


def operator_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = VW.entity_history(mart_of(spark, tables_dir), "company")
    return h.select("entity_id", "periodo", "volume", "value", "base_value", "delta", "pct", "share_pct",
                    "wells")


def area_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = VW.entity_history(mart_of(spark, tables_dir), "area")
    return h.select("entity_id", "periodo", "value", "volume", "wells", "delta", "pct")


def operator_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = VW.ranking(mart_of(spark, tables_dir), "company")
    return r.select("entity_id", "display_name", "position", "volume", "value", "base_value", "delta", "pct",
                    "share_pct")


def area_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = VW.ranking(mart_of(spark, tables_dir), "area")
    return r.select("entity_id", "entity_name", "volume_rank", "volume", "value", "base_value", "delta",
                    "pct", "share_pct", "positive_producing_wells")


def filter_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = VW.ranking(mart_of(spark, tables_dir), "company")
    return VW.filter_operators(r).select("entity_id", "display_name", "position", "delta", "pct",
                                         "share_pct", "sort_position")


def filter_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = VW.ranking(mart_of(spark, tables_dir), "area")
    return VW.filter_areas(r).select("entity_id", "entity_name", "volume_rank", "pct", "share_pct",
                                     "sort_position")


def top_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.top_entities(mart_of(spark, tables_dir))


def contribution_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.contribution_breakdown(mart_of(spark, tables_dir))


def entity_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.entity_overview(mart_of(spark, tables_dir))


def leader_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.leader_histories(mart_of(spark, tables_dir))


def yearly_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.yearly_comparison(mart_of(spark, tables_dir))


def map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = VW.ranking(mart_of(spark, tables_dir), "area")
    return VW.map_values(r).select("entity_id", "map_value", "radius")


def operator_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VW.operator_report(VW.entity_history(mart_of(spark, tables_dir), "company"), "oil")


# ---------------------------------------------------------------- quality gates

def grain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.grain_check(T.declarations(spark, tables_dir))


def period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.period_counts(T.declarations(spark, tables_dir))


def raw_history_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.raw_history_gate(T.declarations(spark, tables_dir))


def payload_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.payload_lineage(T.declarations(spark, tables_dir))


def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.source_manifest(T.declarations(spark, tables_dir))


def negative_volume_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.negative_volume_policy(T.declarations(spark, tables_dir), "lenient")


def period_set_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.period_set_difference(T.declarations(spark, tables_dir), fact_of(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.source_freshness(T.declarations(spark, tables_dir), T.benchmark_prices(spark, tables_dir),
                              C.DEFAULT_NOW)


def column_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.column_constraints(fact_of(spark, tables_dir))


def name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.name_conflicts(fact_of(spark, tables_dir))


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fact_of(spark, tables_dir)
    return Q.rollup_reconciliation(f, R.company_month(f), R.area_month(f), R.headline_rate(f))


def valuation_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.valuation_contract(well_valuation(spark, tables_dir))


def entity_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.entity_reconciliation(mart_of(spark, tables_dir))


def period_enforcement(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = fact_of(spark, tables_dir)
    return Q.period_enforcement(mart_of(spark, tables_dir), fact, R.headline_rate(fact))


def price_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.price_contract(T.benchmark_prices(spark, tables_dir), C.DEFAULT_NOW, C.PRICE_SOURCE_URLS)


def reference_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes, _ = PP.load_reference_prices(T.price_pages(spark, tables_dir))
    return quotes


def price_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report = PP.load_reference_prices(T.price_pages(spark, tables_dir))
    return report


def quote_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quote_binding(MartParts(spark, tables_dir).context, reference_prices(spark, tables_dir))


def price_revision_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PP.price_revision_events(T.price_pages(spark, tables_dir))


def independent_valuation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fact_of(spark, tables_dir)
    prices = T.benchmark_prices(spark, tables_dir)
    valued = V.value_well_months(f, prices)
    return Q.independent_valuation_check(f, prices, valued, V.value_entities(valued),
                                         mart_of(spark, tables_dir))


# ---------------------------------------------------------------- revision monitor

def parts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (well-month, load) parts of the declarations, stored once per application in buckets by well-month."""
    key = _store_key(spark, "load_parts", tables_dir, C.DEFAULT_WINDOW)
    if key not in _STORED:
        raw = T.declarations(spark, tables_dir)
        buckets = tasks_for(raw)
        _STORED[key] = stage_bucketed(M.load_parts(raw, buckets), "load_parts", M.KEY, buckets)
    return _STORED[key]


def monthly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_profile(T.declarations(spark, tables_dir), parts=parts_of(spark, tables_dir))


def monthly_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_fingerprint(T.declarations(spark, tables_dir), parts=parts_of(spark, tables_dir))


def advance_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.advance_observations(T.declarations(spark, tables_dir), parts_of(spark, tables_dir))


def revision_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.revision_events(T.declarations(spark, tables_dir), parts=parts_of(spark, tables_dir))


def refresh_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.refresh_plan(T.source_catalog(spark, tables_dir))


# ---------------------------------------------------------------- snapshot audits and revisions

def _compared_facts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The fact at the audit cutoff and the current one, stored once in buckets by well-month so that they join in place."""
    facts, buckets = [], tasks_for(fact_of(spark, tables_dir))
    for name in ("fact_before", "fact_after"):
        key = _store_key(spark, name, tables_dir, C.DEFAULT_WINDOW)
        if key not in _STORED:
            fact = RV.fact_as_of(T.declarations(spark, tables_dir), C.DEFAULT_SNAPSHOT_T0) if name == "fact_before" else fact_of(spark, tables_dir)
            _STORED[key] = stage_bucketed(fact.select(*RV.COMPARED_COLUMNS), name, RV.KEY, buckets)
        facts.append(_STORED[key])
    return facts[0], facts[1]


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RV.snapshot_diff(*_compared_facts(spark, tables_dir))


def dimension_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RV.dimension_transitions(*_compared_facts(spark, tables_dir))


def apply_membership_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    gas = mart_of(spark, tables_dir).filter(F.col("fluid") == "gas")
    return RV.apply_membership_revision(gas, T.membership_revisions(spark, tables_dir))


def apply_area_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    area = mart_of(spark, tables_dir).filter(F.col("dimension") == "area")
    return RV.apply_area_transfers(area, dimension_transitions(spark, tables_dir))


# ---------------------------------------------------------------- geometry

def geojson_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.geojson_scan(T.area_shapes(spark, tables_dir))


def validate_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.validate_polygons(geojson_scan(spark, tables_dir))


def match_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which areas have a shape; fails if none has."""
    names = MartParts(spark, tables_dir).names
    return G.require_match(stage_table(G.match_geometry(geojson_scan(spark, tables_dir), G.area_catalog(names)), "area-shapes"))


def _matched_area_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = geojson_scan(spark, tables_dir)
    return G.area_polygons(feats, match_geometry(spark, tables_dir), G.validate_polygons(feats))


def polygon_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.polygon_measures(_matched_area_polygons(spark, tables_dir))


def interior_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    polys = _matched_area_polygons(spark, tables_dir)
    return G.interior_anchors(polys, G.polygon_measures(polys))


def points_in_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The centre of each feature's bounds: whether the feature itself holds it, and which features do."""
    feats = geojson_scan(spark, tables_dir)
    own = G.points_in_polygons(G.bbox_centre_points(feats), feats.select("feature_id", "polygons"), "feature_id")
    return G.locate_points(own, feats, "feature_id", "feature_id")


def prepare_area_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map layer, also written as JSON with a summary; no rows and no files if a matched shape is invalid."""
    feats, matched = geojson_scan(spark, tables_dir), match_geometry(spark, tables_dir)
    layer = stage_table(G.prepare_area_map(feats, matched, G.validate_polygons(feats)), "area-map")
    G.write_area_map(layer, matched, new_folder(spark, "area-map-layer"))
    return layer


def map_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = VW.map_values(VW.ranking(mart_of(spark, tables_dir), "area"))
    return VW.map_coverage(values, match_geometry(spark, tables_dir))


# ---------------------------------------------------------------- landing and release files

def land_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and land the raw declarations; returns the landed rows read back from the new version."""
    table = table_folder(spark, "landed-declarations")
    receipt = LD.land_declarations(T.declarations(spark, tables_dir), table)
    return LD.read_landed(spark, table, receipt["version"])


def ndjson_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows written as compressed, normalised NDJSON with a checksum and read back under the fixed schema."""
    landed, _ = LD.validate_declarations(T.declarations(spark, tables_dir))
    folder = new_folder(spark, "declarations-ndjson")
    LD.write_ndjson(landed, folder, "gzip")
    return LD.read_ndjson(spark, folder)


def operator_group_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups_of(spark, tables_dir)


def release_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RL.release_export(mart_of(spark, tables_dir), new_folder(spark, "release"))


def delivery_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RL.delivery_shards(mart_of(spark, tables_dir), new_folder(spark, "delivery"))


def verified_shard_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = mart_of(spark, tables_dir)
    folder = new_folder(spark, "delivery")
    manifest = RL.delivery_shards(mart, folder)
    _, check = RL.verified_shard_scan(spark, folder, manifest, mart.schema)
    return check


def price_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both valid price series; the written export names the release that was valued with them."""
    export, release = RL.price_export(T.benchmark_prices(spark, tables_dir)), new_folder(spark, "release")
    RL.release_export(mart_of(spark, tables_dir), release)
    RL.write_price_export(export, new_folder(spark, "price-export"), release)
    return export


def operator_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = VW.operator_report(VW.entity_history(mart_of(spark, tables_dir), "company"), "oil")
    RL.write_operator_report(report, new_folder(spark, "operator-report"), "oil")
    return report


def production_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly production of both fluids, also written as one CSV per fluid."""
    report = stage_table(VW.production_report(mart_of(spark, tables_dir)), "production-report")
    RL.write_fluid_reports(report, new_folder(spark, "production-report-csv"), "period", {
        "volume": "volume_{unit}", "daily_rate": "daily_rate_{unit}_per_day", "price": "price_usd", "mom_absolute": "mom_absolute_{unit}",
        "yoy_absolute": "yoy_absolute_{unit}"})
    return report


def activity_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producing wells and output per well of both fluids, also written as one CSV per fluid."""
    report = stage_table(VW.activity_report(mart_of(spark, tables_dir)), "activity-report")
    RL.write_fluid_reports(report, new_folder(spark, "activity-report-csv"), "periodo", {
        "average_per_well_day": "average_{unit}_per_well_day"})
    return report


def land_annual_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the annual CSV files, landed or rejected with a reason."""
    return AC.land_annual_files(T.annual_files(spark, tables_dir), new_folder(spark, "annual-files"))


def price_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per price page; the quotes of good pages are written as price rows."""
    report, prices = PP.price_snapshots(T.price_pages(spark, tables_dir))
    prices.write.mode("errorifexists").parquet(new_folder(spark, "price-snapshots"))
    return report


def publication_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.publication_contract(mart_of(spark, tables_dir))


def release_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.release_gate(mart_of(spark, tables_dir), C.DEFAULT_WINDOW, C.DEFAULT_NOW)


def candidate_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    from welltide.plans.candidate_build import run_candidate_build
    return run_candidate_build(spark, tables_dir)


def monitor_events_as_of(spark: SparkSession, tables_dir: str, loaded_by=None) -> DataFrame:
    """All monitor events (source revisions and price revisions) seen by a run at ``loaded_by``."""
    raw, parts = T.declarations(spark, tables_dir), parts_of(spark, tables_dir)
    pages = T.price_pages(spark, tables_dir)
    if loaded_by is not None:
        ts = F.lit(loaded_by).cast("timestamp")
        raw, parts = (t.filter(F.col("_sdc_batched_at") <= ts) for t in (raw, parts))
        pages = pages.filter(F.col("retrieved_at") <= ts)
    return M.source_events(M.revision_events(raw, parts=parts)).unionByName(
        M.price_events(PP.price_revision_events(pages)))


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the current run not delivered by the earlier run at the audit cutoff."""
    delivered = M.event_identity(monitor_events_as_of(spark, tables_dir, C.DEFAULT_SNAPSHOT_T0))
    return M.dedupe_events(monitor_events_as_of(spark, tables_dir), delivered)


def _readiness_at(spark: SparkSession, tables_dir: str, now) -> DataFrame:
    raw = T.declarations(spark, tables_dir).filter(F.col("_sdc_batched_at") <= F.lit(now).cast("timestamp"))
    prices = T.benchmark_prices(spark, tables_dir).filter(F.col("retrieved_at") <= F.lit(now).cast("timestamp"))
    parts = parts_of(spark, tables_dir).filter(F.col("_sdc_batched_at") <= F.lit(now).cast("timestamp"))
    return M.month_readiness(M.replay(raw, parts), M.monthly_profile(raw, parts=parts), prices, now)


def month_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readiness of every unaccepted month at the default clock."""
    return _readiness_at(spark, tables_dir, C.DEFAULT_NOW)


def readiness_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readiness changes between the run a week before the default clock and the run at it."""
    clocks = [C.DEFAULT_NOW - dt.timedelta(days=7 * k) for k in (2, 1, 0)]
    failures = M.revision_events(T.declarations(spark, tables_dir), parts=parts_of(spark, tables_dir)).filter(
        F.col("kind") == "source_quality_failure")
    earlier, recent = (failures.filter((F.col("observed_at") > F.lit(a).cast("timestamp")) & (F.col("observed_at") <= F.lit(b).cast("timestamp")))
                       for a, b in zip(clocks, clocks[1:]))
    return M.readiness_events(_readiness_at(spark, tables_dir, clocks[1]), _readiness_at(spark, tables_dir, clocks[2]), recent, earlier)


def monitor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report of the source monitor; the events behind its counts are published beside it."""
    runs = T.monitor_runs(spark, tables_dir)
    observed = MR.deliveries_observed(T.month_deliveries(spark, tables_dir))
    profiles = monthly_profile(spark, tables_dir)
    readiness = stage_table(MR.run_readiness(runs, observed, profiles, T.benchmark_prices(spark, tables_dir)), "run-readiness")
    catalog = refresh_plan(spark, tables_dir).where("review").select(F.lit("annual_resource_requires_review").alias("kind"), F.col("listed_at").alias("happened_at"))
    others = (revision_events(spark, tables_dir).select("kind", "periodo", F.col("observed_at").alias("happened_at"))
              .unionByName(price_revision_events(spark, tables_dir).select("kind", "fluid", "periodo", F.col("retrieved_at").alias("happened_at")),
                           allowMissingColumns=True).unionByName(catalog, allowMissingColumns=True))
    events = _published(MR.run_events(readiness).unionByName(MR.assign_to_runs(others, runs)), "monitor-events")
    return _published(MR.monitor_report(readiness, events), "monitor-report")


def bootstrap_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor state seeded from accepted months that match the released basin rows."""
    raw = T.declarations(spark, tables_dir)
    basin = mart_of(spark, tables_dir).filter(F.col("dimension") == "basin")
    parts = parts_of(spark, tables_dir)
    return M.bootstrap_state(M.replay(raw, parts), M.monthly_profile(raw, parts=parts), basin)
