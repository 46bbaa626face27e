"""Business constants and defaults.

Scope literals, unit factors, labels and the accepted window are parameters of
the operators; these are their defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The formation and resource type kept in scope (case- and blank-sensitive).
SCOPE_FORMATION = "vaca muerta"
SCOPE_RESOURCE = "NO CONVENCIONAL"

# Unit factors: barrels per cubic metre of oil, and the fixed gas energy
# scenario of 1036 Btu per cubic foot expressed as MMBtu per cubic metre
# (1036 / 0.028316846592 / 1e6).
OIL_BBL_PER_M3 = 6.28981077
GAS_MMBTU_PER_M3 = 0.03658599472346218

# Benchmarks, units and the gas energy basis identifier a valid price carries.
OIL_BENCHMARK = "EIA_BRENT_MONTHLY"
GAS_BENCHMARK = "EIA_HENRY_HUB_MONTHLY"
OIL_PRICE_UNIT = "bbl"
GAS_PRICE_UNIT = "MMBTU"
GAS_ENERGY_BASIS = "EIA_US_AVERAGE_1036_BTU_PER_CUBIC_FOOT_SCENARIO_V1"
PRICE_CURRENCY = "USD"

# Entity labels and sentinels used by the dashboard mart.
BASIN_ID = "vaca_muerta"
BASIN_NAME = "Vaca Muerta"
MISSING_ID = "__missing__"
NO_OPERATOR_NAME = "Sin operador declarado"
NO_AREA_NAME = "Sin área declarada"
REST_ID = "__rest__"

# Display units and valuation methods per fluid.
OIL_VOLUME_UNIT = "bbl"
GAS_VOLUME_UNIT = "million_m3"
OIL_PRICE_LABEL = "USD/bbl"
GAS_PRICE_LABEL = "USD/MMBtu"
OIL_METHOD = "estimated_reference"
GAS_METHOD = "estimated_reference_scenario"
OIL_AVAILABLE = "available"
GAS_AVAILABLE = "reference_scenario"

# Local time zone of the source's business calendar.
BUSINESS_ZONE = "America/Argentina/Buenos_Aires"

# Constant coverage fields of a published mart built from an approved snapshot.
MART_COVERAGE = 1.0
MART_ACCEPTANCE_BASIS = "approved_complete_snapshot"


@dataclass(frozen=True)
class Window:
    """Inclusive range of accepted months, both given as first-of-month dates.

    The end is the accepted cutoff.  It is always an input and never the
    newest month found in the data.
    """

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        for d in (self.start, self.end):
            if d.day != 1:
                raise ValueError(f"window bounds must be first-of-month dates: {d}")
        if self.start > self.end:
            raise ValueError(f"window start {self.start} is after its end {self.end}")

    @staticmethod
    def ending(end: dt.date, start: dt.date | None = None) -> "Window":
        return Window(start or end, end)

    def contains(self, d: dt.date) -> bool:
        return self.start <= d <= self.end


DEFAULT_WINDOW = Window(dt.date(2022, 1, 1), dt.date(2026, 8, 1))
DEFAULT_CUTOFF = DEFAULT_WINDOW.end

# Default evaluation clock of the scheduled gates (a parameter, never the
# system time) and the expected source address of each price series.
DEFAULT_NOW = dt.datetime(2026, 10, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
PRICE_SOURCE_URLS = {
    "oil": "https://prices.example.org/series/oil-monthly.htm",
    "gas": "https://prices.example.org/series/gas-monthly.htm",
}
# Earlier load cutoff compared against the current fact by the snapshot audits.
DEFAULT_SNAPSHOT_T0 = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
