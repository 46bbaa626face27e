"""Independent DuckDB statements of the queries, keyed by query name.

Each statement sits beside the operator it checks; this module only gathers
them with the job they state, for tests and cross-engine checks.
"""

from __future__ import annotations

from welltide.operators import fact, quality, rollups
from welltide.plans import jobs as J

ORACLE_JOBS = {
    "build_well_month_fact": J.well_month_fact,
    "build_company_month": J.company_month,
    "build_area_month": J.area_month,
    "build_dim_company": J.dim_company,
    "build_dim_area": J.dim_area,
    "headline_rate": J.headline_rate,
    "period_counts": J.period_counts,
    "grain_check": J.grain_check,
    "payload_lineage": J.payload_lineage,
    "raw_history_gate": J.raw_history_gate,
    "negative_volume_policy": J.negative_volume_policy,
    "source_manifest": J.source_manifest,
    "name_conflicts": J.name_conflicts,
    "period_set_difference": J.period_set_difference,
    "monthly_leaderboard": J.monthly_leaderboard,
}

_SQL = {
    "build_well_month_fact": fact.WELL_MONTH_FACT_SQL,
    "build_company_month": rollups.COMPANY_MONTH_SQL,
    "build_area_month": rollups.AREA_MONTH_SQL,
    "build_dim_company": rollups.DIM_COMPANY_SQL,
    "build_dim_area": rollups.DIM_AREA_SQL,
    "headline_rate": rollups.HEADLINE_RATE_SQL,
    "period_counts": quality.PERIOD_COUNTS_SQL,
    "grain_check": quality.GRAIN_CHECK_SQL,
    "payload_lineage": quality.PAYLOAD_LINEAGE_SQL,
    "raw_history_gate": quality.RAW_HISTORY_GATE_SQL,
    "negative_volume_policy": quality.NEGATIVE_VOLUME_POLICY_SQL,
    "source_manifest": quality.SOURCE_MANIFEST_SQL,
    "name_conflicts": quality.NAME_CONFLICTS_SQL,
    "period_set_difference": quality.PERIOD_SET_DIFFERENCE_SQL,
    "monthly_leaderboard": rollups.MONTHLY_LEADERBOARD_SQL,
}


def oracle_sql() -> dict[str, str]:
    return dict(_SQL)
