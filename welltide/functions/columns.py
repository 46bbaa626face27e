"""Scalar Column helpers: keys, calendar arithmetic, units, percents, validity.

Everything here is a built-in Spark expression so that it stays inside
whole-stage code generation.  The only Python function is the Unicode name
folding, which runs as an Arrow-batched pandas UDF over small catalogs.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welltide import config as C

__all__ = [
    "col_of", "surrogate_key", "days_in_month", "month_index", "month_from_index",
    "shift_month", "first_of_month", "m3_to_bbl", "km3_to_million_m3", "km3_to_mmbtu",
    "is_finite", "valid_volume", "is_positive", "sql_pct", "ratio_pct", "is_close",
    "display_name", "normalize_name", "fold_text", "canonical_digest", "business_month",
    "null_safe_differs", "amended_flag", "epoch_if_null",
]

_INF = float("inf")
_EPOCH = "1970-01-01 00:00:00"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Stable string key over a grain: md5 of the parts joined by '-', NULL marked."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("_null_")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def days_in_month(d: str | Column) -> Column:
    """Calendar length of the month of ``d`` (leap-aware)."""
    return F.dayofmonth(F.last_day(col_of(d))).cast("bigint")


def month_index(d: str | Column) -> Column:
    """Months since year 0: year * 12 + month - 1, for range frames over months."""
    d = col_of(d)
    return (F.year(d) * 12 + F.month(d) - 1).cast("bigint")


def month_from_index(i: str | Column) -> Column:
    i = col_of(i)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def shift_month(d: str | Column, k: int | Column) -> Column:
    return F.add_months(col_of(d), k)


def first_of_month(year: str | Column, month: str | Column) -> Column:
    """First day of year-month; NULL when the month is outside 1-12."""
    y, m = col_of(year), col_of(month)
    return F.when(m.between(1, 12) & y.between(1, 9999),
                  F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def m3_to_bbl(x: str | Column) -> Column:
    return col_of(x) * F.lit(C.OIL_BBL_PER_M3)


def km3_to_million_m3(x: str | Column) -> Column:
    return col_of(x) / F.lit(1000.0)


def km3_to_mmbtu(x: str | Column) -> Column:
    """Thousand cubic metres of gas to MMBtu under the fixed energy scenario."""
    return col_of(x) * F.lit(1000.0) * F.lit(C.GAS_MMBTU_PER_M3)


def is_finite(x: str | Column) -> Column:
    """Not NULL, not NaN and not infinite (NULL input gives false)."""
    x = col_of(x)
    return F.coalesce(~F.isnan(x) & (F.abs(x) != F.lit(_INF)), F.lit(False))


def valid_volume(x: str | Column) -> Column:
    """A usable volume: present, finite and not negative."""
    x = col_of(x)
    return is_finite(x) & F.coalesce(x >= 0, F.lit(False))


def is_positive(x: str | Column) -> Column:
    """Strictly positive; NaN is not positive (Spark orders NaN above +inf)."""
    x = col_of(x)
    return F.coalesce((x > 0) & ~F.isnan(x), F.lit(False))


def sql_pct(value: str | Column, base: str | Column) -> Column:
    """(value - base) / base * 100, NULL when the base is 0 or NULL."""
    v, b = col_of(value), col_of(base)
    return F.try_divide(v - b, F.when(b != 0, b)) * 100


def ratio_pct(value: str | Column, base: str | Column) -> Column:
    """(value / base - 1) * 100, NULL unless the base is > 0 and value is present."""
    v, b = col_of(value), col_of(base)
    return F.when(is_positive(b) & v.isNotNull(), (v / b - 1) * 100)


def is_close(a: str | Column, b: str | Column, rel: float, abs_tol: float = 0.0) -> Column:
    """|a - b| within the larger of an absolute and a relative tolerance; NaN is close to nothing."""
    a, b = col_of(a), col_of(b)
    tol = F.greatest(F.lit(abs_tol), F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    return F.coalesce((F.abs(a - b) <= tol) & ~F.isnan(a - b), F.lit(False))


def display_name(s: str | Column) -> Column:
    """Trimmed, inner blank runs collapsed to one space, upper-cased."""
    return F.upper(F.regexp_replace(F.trim(col_of(s)), r"\s+", " "))


@F.pandas_udf(T.StringType())
def _without_accents(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFKD").str.encode("ascii", "ignore").str.decode("ascii")


def normalize_name(s: str | Column) -> Column:
    """Compatibility-decomposed, ASCII only, upper-cased, other runs as one space, trimmed."""
    return F.trim(F.regexp_replace(F.upper(_without_accents(col_of(s))), "[^A-Z0-9]+", " "))


def fold_text(s: str | Column) -> Column:
    """Accent- and case-blind form of a text for substring search."""
    return F.collate(col_of(s), "UNICODE_CI_AI")


def canonical_digest(*cols: str | Column) -> Column:
    """SHA-256 of the compact JSON of a struct with NULL fields written explicitly."""
    return F.sha2(F.to_json(F.struct(*[col_of(c) for c in cols]),
                            {"ignoreNullFields": "false"}), 256)


def business_month(ts: str | Column, zone: str = C.BUSINESS_ZONE) -> Column:
    """First day of the month of an instant in the source's local time."""
    return F.trunc(F.from_utc_timestamp(col_of(ts), zone), "month")


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    return ~col_of(a).eqNullSafe(col_of(b))


def amended_flag(rectificado: str | Column = "rectificado") -> Column:
    """True when a declaration is an amendment ('t' in any case)."""
    return F.coalesce(F.lower(col_of(rectificado)) == "t", F.lit(False))


def epoch_if_null(ts: str | Column) -> Column:
    return F.coalesce(col_of(ts), F.lit(_EPOCH).cast("timestamp"))


def well_range(well: str = "idpozo") -> Column:
    """Number of the range of 32,768 wells that a well belongs to; its bitmap covers exactly that range."""
    return F.bitmap_bucket_number(F.col(well))


def well_bitmap(well: str = "idpozo", when: Column | None = None) -> Column:
    """Aggregate: a bitmap of the wells of one range, so that distinct wells can be merged and counted later."""
    position = F.bitmap_bit_position(F.col(well))
    return F.bitmap_construct_agg(position if when is None else F.when(when, position))


def exact_decimal(value: str) -> Column:
    """The decimal number that a double's shortest text shows; NULL for NaN and infinity.

    Sums of these don't depend on the order of addition.
    """
    return F.when(is_finite(F.col(value)), F.col(value)).try_cast("decimal(38,18)")


def descending(value: str, exact: str) -> list[Column]:
    """Order from the largest exact total down: infinity, numbers, minus infinity, NaN, NULL."""
    v = F.col(value)
    infinite = F.when(is_finite(v), F.lit(0.0)).otherwise(F.when(~F.isnan(v), v))
    return [F.when(v.isNull(), 2).when(F.isnan(v), 1).otherwise(0).asc(), infinite.desc(), F.col(exact).desc()]
