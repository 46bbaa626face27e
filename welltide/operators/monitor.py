"""Source revision monitor: monthly profiles, content fingerprints, observation replay, events.

Fingerprints are order-blind multiset digests.  Each canonical row gets four
salted 64-bit hashes (``xxhash64`` over the fields plus a NULL bitmask, so
NULL placement cannot collide); the month's digest is built from the row
count and the sums of eight 28-bit slices of those hashes (224 bits), kept as
``bigint`` sums that cannot overflow below 2^35 rows per month.  Because
the digest is a sum, it aggregates partially like any other sum: no month's
rows are ever collected into one group, and the content of a month at any
observation time is a running sum of per-load changes.

Snapshot S(t): for every well-month, the rows of the latest load at or before
t that delivered it.  Observation replay uses that additivity: when a load
re-delivers a well-month, the month's content changes by (new rows' hash sums
- previous rows' hash sums), so a per-month running sum over loads gives the
content at every observation without rebuilding snapshots.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from welltide import config as C
from welltide.functions import columns as X
from welltide.operators.fact import in_scope
from welltide.sources.schemas import SOURCE_COLUMNS

KEY = ["idpozo", "anio", "mes"]
# Canonical content: the source fields except the arrival fields.
FINGERPRINT_EXCLUDED = ("fecha_data", "idusuario")
CANONICAL_COLUMNS = [c for c in SOURCE_COLUMNS if c not in FINGERPRINT_EXCLUDED]
SLICES = 8
DEC = "bigint"


def row_hash() -> Column:
    """SHA-256 hex of a row's canonical content (compact JSON, NULLs written)."""
    return X.canonical_digest(*CANONICAL_COLUMNS)


SLICE_MASK = (1 << 28) - 1


def row_hash_slices() -> list[Column]:
    """Eight non-negative 28-bit slices of four salted 64-bit hashes of the canonical content."""
    fields = [F.col(c) for c in CANONICAL_COLUMNS]
    nulls = F.concat(*[F.when(f.isNull(), F.lit("1")).otherwise(F.lit("0")) for f in fields])
    out = []
    for salt in range(SLICES // 2):
        h = F.xxhash64(F.lit(salt), nulls, *fields)
        out.append(h.bitwiseAND(SLICE_MASK))
        out.append(F.shiftrightunsigned(h, 36).bitwiseAND(SLICE_MASK))
    return out


def digest_parts(prefix: str, slices: list[Column], keep: Column | None = None) -> list[Column]:
    """Aggregates: row count and slice sums (optionally only rows in ``keep``)."""
    cond = keep if keep is not None else F.lit(True)
    parts = [F.count_if(cond).cast(DEC).alias(f"{prefix}_n")]
    for k, s in enumerate(slices):
        parts.append(F.coalesce(F.sum(F.when(cond, s)), F.lit(0).cast(DEC)).alias(f"{prefix}_s{k}"))
    return parts


def digest_columns(prefix: str) -> list[str]:
    return [f"{prefix}_n"] + [f"{prefix}_s{k}" for k in range(SLICES)]


def digest_text(prefix: str) -> Column:
    """Final hex digest of a multiset from its count and slice sums."""
    return F.sha2(F.concat_ws(":", *[F.col(c).cast("string") for c in digest_columns(prefix)]), 256)


def month_of() -> Column:
    return X.first_of_month("anio", "mes")


def snapshot(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Rows of S(t): per well-month, all rows of the latest load at or before ``at``."""
    r = raw.filter(F.col("mes").between(1, 12))
    if at is not None:
        r = r.filter(F.col("_sdc_batched_at") <= F.lit(at).cast("timestamp"))
    w = W.partitionBy(*KEY)
    return (r.withColumn("_last", F.max("_sdc_batched_at").over(w))
            .filter(F.col("_sdc_batched_at") == F.col("_last")).drop("_last"))


def _exact(c: str) -> Column:
    x = F.col(c)
    return F.when(X.is_finite(x), x.cast("string").cast("decimal(38,6)"))


def load_parts(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """One narrow row per (well-month, delivering load): counts, exact in-scope totals,
    producing flags, negative fields and the digest slices of the load's rows.

    Everything the profile, the fingerprint and the replay need is additive
    over the rows of one well-month in one load, so the wide raw rows are
    reduced here, once.  Few rows share a key, so their hashes are shuffled
    before they are added up, by well-month, which no operator or file skew
    concentrates.  Windows over well-months then need no shuffle of their own.
    ``tasks`` fixes into how many parts they are dealt.
    """
    vm = in_scope()
    neg = (F.coalesce(F.col("prod_pet") < 0, F.lit(False)).cast("int")
           + F.coalesce(F.col("prod_gas") < 0, F.lit(False)).cast("int"))
    r = raw.filter(F.col("mes").between(1, 12)).select(
        *KEY, "_sdc_batched_at", vm.alias("_vm"),
        F.when(vm, _exact("prod_pet")).alias("_oil"), F.when(vm, _exact("prod_gas")).alias("_gas"),
        (vm & X.is_positive("prod_pet")).alias("_oilpos"), (vm & X.is_positive("prod_gas")).alias("_gaspos"),
        F.when(~vm, neg).otherwise(F.lit(0)).alias("_neg"),
        *[h.alias(f"_h{k}") for k, h in enumerate(row_hash_slices())])
    r = r.repartition(tasks, *KEY) if tasks else r.repartition(*KEY)
    hs = [F.col(f"_h{k}") for k in range(SLICES)]
    return r.groupBy(*KEY, "_sdc_batched_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_vm").alias("vm_rows"),
        F.sum("_oil").alias("oil_m3"), F.sum("_gas").alias("gas_km3"),
        F.bool_or("_oilpos").alias("oil_pos"), F.bool_or("_gaspos").alias("gas_pos"),
        F.sum("_neg").cast("bigint").alias("neg_fields"),
        *digest_parts("all", hs), *digest_parts("vm", hs, F.col("_vm")))


def latest_parts(parts: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Per well-month, the parts of the latest load at or before ``at`` (the snapshot S(t))."""
    p = parts if at is None else parts.filter(F.col("_sdc_batched_at") <= F.lit(at).cast("timestamp"))
    w = W.partitionBy(*KEY).orderBy(F.col("_sdc_batched_at").desc())
    return p.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def monthly_profile(raw: DataFrame, at: dt.datetime | None = None, parts: DataFrame | None = None) -> DataFrame:
    """Per month of the snapshot: rows, in-scope rows, exact totals, repeats, producing wells,
    negative fields outside the product.  ``parts`` may pass stored :func:`load_parts`."""
    s = latest_parts(parts if parts is not None else load_parts(raw), at).withColumn("periodo", month_of())
    return s.groupBy("periodo").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("vm_rows").cast("bigint").alias("vm_rows"),
        F.sum("oil_m3").cast("decimal(38,6)").alias("oil_m3"),
        F.sum("gas_km3").cast("decimal(38,6)").alias("gas_km3"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count_if("oil_pos").cast("bigint").alias("oil_wells"),
        F.count_if("gas_pos").cast("bigint").alias("gas_wells"),
        F.sum("neg_fields").cast("bigint").alias("negative_fields_outside_product"))


def monthly_fingerprint(raw: DataFrame, at: dt.datetime | None = None,
                        parts: DataFrame | None = None) -> DataFrame:
    """Order-blind content digests per month of the snapshot, overall and in scope."""
    s = latest_parts(parts if parts is not None else load_parts(raw), at).withColumn("periodo", month_of())
    cols = digest_columns("all") + digest_columns("vm")
    g = s.groupBy("periodo").agg(F.sum("rows").cast("bigint").alias("rows"),
                                 *[F.sum(c).cast(DEC).alias(c) for c in cols])
    return g.select("periodo", "rows", digest_text("all").alias("fingerprint"),
                    digest_text("vm").alias("vm_fingerprint"))


def observation_content(raw: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Per month and observation time: the snapshot's digest parts, rows and distinct wells.

    Observations of a month are the load times of its year from the month's
    first delivery on.  One row per (month, observation).
    """
    per_load = parts if parts is not None else load_parts(raw)
    cols = digest_columns("all") + digest_columns("vm")
    prev = W.partitionBy(*KEY).orderBy("_sdc_batched_at")
    deltas = per_load.select(
        *KEY, "_sdc_batched_at",
        (F.lag(F.lit(1)).over(prev).isNull()).cast("bigint").alias("d_keys"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(prev), F.lit(0).cast(DEC))).alias(f"d_{c}") for c in cols])
    # One row per month and delivering load: small, and read twice below, so it is staged once.
    from welltide.session import stage_table
    month_deltas = stage_table(deltas.groupBy("anio", "mes", "_sdc_batched_at").agg(
        F.sum("d_keys").alias("d_keys"), *[F.sum(f"d_{c}").alias(f"d_{c}") for c in cols]), "month-deltas")
    first = month_deltas.groupBy("anio", "mes").agg(F.min("_sdc_batched_at").alias("_first"))
    loads = raw.select("anio", F.col("_sdc_batched_at").alias("observed_at")).distinct()
    obs = first.join(loads, "anio").filter(F.col("observed_at") >= F.col("_first"))
    j = obs.join(month_deltas.withColumnRenamed("_sdc_batched_at", "observed_at"),
                 ["anio", "mes", "observed_at"], "left")
    run = W.partitionBy("anio", "mes").orderBy("observed_at").rowsBetween(W.unboundedPreceding, W.currentRow)
    out = j.select("anio", "mes", "observed_at",
                   F.sum(F.coalesce("d_keys", F.lit(0))).over(run).alias("wells"),
                   *[F.sum(F.coalesce(f"d_{c}", F.lit(0).cast(DEC))).over(run).cast(DEC).alias(c) for c in cols])
    return out.withColumn("periodo", month_of()).withColumn("rows", F.col("all_n").cast("bigint"))


def _changed(prefix: str, w: W) -> Column:
    diff = F.lit(False)
    for c in digest_columns(prefix):
        diff = diff | F.coalesce(F.col(c) != F.lag(c).over(w), F.lit(False))
    return diff


def replay(raw: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Observation history per month with change flags, stability start and confirmation count."""
    o = observation_content(raw, parts)
    w = W.partitionBy("periodo").orderBy("observed_at")
    o = (o.withColumn("_seq", F.row_number().over(w))
         .withColumn("changed", (F.col("_seq") == 1) | _changed("all", w))
         .withColumn("vm_changed", _changed("vm", w)))
    upto = w.rowsBetween(W.unboundedPreceding, W.currentRow)
    o = o.withColumn("stable_since", F.max(F.when(F.col("changed"), F.col("observed_at"))).over(upto))
    o = o.withColumn("_epoch", F.sum(F.col("changed").cast("int")).over(upto))
    o = o.withColumn("observations", F.row_number().over(W.partitionBy("periodo", "_epoch").orderBy("observed_at")))
    return o.withColumn("duplicate_rows", F.col("rows") - F.col("wells"))


def advance_observations(raw: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Per month after the last observation: when, stable since when, how many confirmations, rows."""
    r = replay(raw, parts)
    last = W.partitionBy("periodo").orderBy(F.col("observed_at").desc())
    return (r.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1)
            .select("periodo", "observed_at", "stable_since", F.col("observations").cast("bigint"), "rows"))


def revision_events(raw: DataFrame, window: C.Window = C.DEFAULT_WINDOW,
                    parts: DataFrame | None = None) -> DataFrame:
    """Events of the replay: accepted months revised, new months observed, repeated well-months."""
    r = replay(raw, parts)
    accepted = F.col("periodo").between(F.lit(window.start), F.lit(window.end))
    ev = F.array(
        F.when(accepted & (F.col("_seq") > 1) & F.col("changed"),
               F.struct(F.lit("accepted_month_revised").alias("kind"), F.col("vm_changed").alias("vm_changed"),
                        F.lit(None).cast("string").alias("reason"))),
        F.when(~accepted & (F.col("_seq") == 1),
               F.struct(F.lit("new_month_observed").alias("kind"), F.lit(None).cast("boolean").alias("vm_changed"),
                        F.lit(None).cast("string").alias("reason"))),
        F.when(F.col("duplicate_rows") > 0,
               F.struct(F.lit("source_quality_failure").alias("kind"), F.lit(None).cast("boolean").alias("vm_changed"),
                        F.lit("duplicate_well_month").alias("reason"))))
    out = r.select("periodo", "observed_at", F.explode(F.array_compact(ev)).alias("e"))
    return out.select(F.col("e.kind").alias("kind"), "periodo", "observed_at", F.col("e.vm_changed").alias("vm_changed"),
                      F.col("e.reason").alias("reason"))


EVENT_COLUMNS = ["event_id", "kind", "fluid", "periodo", "observed_at", "details"]


def source_events(events: DataFrame) -> DataFrame:
    """Revision-monitor events in the common event shape (no fluid; details as JSON)."""
    details = F.to_json(F.struct("vm_changed", "reason"), {"ignoreNullFields": "false"})
    return events.select("kind", F.lit(None).cast("string").alias("fluid"), "periodo", "observed_at",
                         details.alias("details"))


def price_events(events: DataFrame) -> DataFrame:
    """Price revision events in the common event shape (observed at the later retrieval)."""
    details = F.to_json(F.struct("before", "after"), {"ignoreNullFields": "false"})
    return events.select("kind", "fluid", "periodo", F.col("retrieved_at").alias("observed_at"),
                         details.alias("details"))


def event_identity(events: DataFrame) -> DataFrame:
    """Adds ``event_id``: SHA-256 over kind, fluid, month, observation time and details.

    The fluid is part of the identity, so an oil and a gas event of the same
    month and time stay distinct.
    """
    return events.withColumn("event_id", X.canonical_digest("kind", "fluid", "periodo", "observed_at",
                                                            "details")).select(*EVENT_COLUMNS)


def dedupe_events(events: DataFrame, delivered: DataFrame) -> DataFrame:
    """Events with their identity, once each, skipping ids already delivered in earlier runs."""
    e = event_identity(events).dropDuplicates(["event_id"])
    return e.join(delivered.select("event_id").distinct(), "event_id", "left_anti")


def refresh_plan(catalog: DataFrame, max_age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Which annual files are due at each listing; unknown resources flagged for review.

    The age rule depends on the previous due listing, so each resource's
    listings are sorted and folded in time order, carrying the listing before
    and when the file was last due.  One fold holds one resource's listings,
    which grow with the listing frequency and not with the data.
    """
    fields = ["year", "url", "size_bytes", "last_modified"]
    newest = F.coalesce(F.col("year") == F.max("year").over(W.partitionBy("listed_at")), F.lit(False))
    listings = catalog.dropDuplicates().withColumn("newest", newest).groupBy("resource_id").agg(
        F.array_sort(F.collect_list(F.struct("listed_at", *fields, "newest"))).alias("listings"))
    kind = listings.schema["listings"].dataType.elementType.simpleString()
    start = F.struct(F.lit(None).cast("timestamp").alias("last_due"), F.lit(None).cast(kind).alias("before"),
                     F.array().cast("array<struct<listed_at: timestamp, year: bigint, due: boolean, reason: string, review: boolean>>").alias("plan"))

    def step(carried: Column, listing: Column) -> Column:
        before, review = carried["before"], listing["year"].isNull()
        old = F.unix_micros(listing["listed_at"]) - F.unix_micros(carried["last_due"]) >= int(max_age.total_seconds() * 1_000_000)
        same = reduce(Column.__and__, [listing[f].eqNullSafe(before[f]) for f in fields[1:]])
        reason = F.when(~review, F.when(before.isNull(), "unseen").when(listing["newest"], "newest").when(old, "age").when(~same, "changed"))
        entry = F.struct(listing["listed_at"], listing["year"], reason.isNotNull().alias("due"), reason.alias("reason"), review.alias("review"))
        return F.struct(F.when(reason.isNotNull(), listing["listed_at"]).otherwise(carried["last_due"]).alias("last_due"),
                        listing.alias("before"), F.concat(carried["plan"], F.array(entry)).alias("plan"))

    plan = listings.select("resource_id", F.inline(F.aggregate("listings", start, step, lambda carried: carried["plan"])))
    return plan.select("listed_at", "resource_id", "year", "due", "reason", "review")


# ------------------------------------------------------------------ readiness review

READINESS_COUNTS = ["rows", "vm_rows", "oil_wells", "gas_wells"]
READINESS_VOLUMES = ["oil_m3", "gas_km3"]


def month_readiness(replayed: DataFrame, profiles: DataFrame, prices: DataFrame, now: dt.datetime,
                    window: C.Window = C.DEFAULT_WINDOW, zone: str = C.BUSINESS_ZONE,
                    fresh_hours: float = 36, stable_hours: float = 48, min_observations: int = 2,
                    count_ratio: float = 0.98, volume_band: tuple[float, float] = (0.5, 2.0)) -> DataFrame:
    """Whether each unaccepted month is ready for review, with the reasons it is not and its ratios.

    ``replayed`` is the per-month observation state (latest row per month of
    :func:`replay`), ``profiles`` the monthly profiles.  Coverage compares four
    counts and both volumes with the median of the three latest accepted
    months before the candidate (an inequality join, top three per candidate).
    """
    from welltide.operators.valuation import monthly_price_columns
    ts_now = F.lit(now).cast("timestamp")
    last = W.partitionBy("periodo").orderBy(F.col("observed_at").desc())
    state = replayed.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1).select(
        "periodo", "observed_at", "stable_since", "observations", "duplicate_rows")
    cand = state.filter(F.col("periodo") > F.lit(window.end)).join(profiles.drop("duplicate_rows"), "periodo", "left")
    acc = profiles.filter(F.col("periodo").between(F.lit(window.start), F.lit(window.end))).select(
        F.col("periodo").alias("_ap"), *[F.col(c).cast("double").alias(f"_a_{c}") for c in
                                         READINESS_COUNTS + READINESS_VOLUMES])
    pairs = cand.select("periodo").join(acc, F.col("_ap") < F.col("periodo"))
    top3 = pairs.withColumn("_k", F.row_number().over(W.partitionBy("periodo").orderBy(F.col("_ap").desc()))) \
        .filter(F.col("_k") <= 3)
    med = top3.groupBy("periodo").agg(*[F.median(f"_a_{c}").alias(f"_m_{c}")
                                        for c in READINESS_COUNTS + READINESS_VOLUMES])
    p = monthly_price_columns(prices).select(
        "periodo", (F.coalesce("oil_price_valid", F.lit(False))
                    & F.coalesce("gas_price_valid", F.lit(False))
                    & F.coalesce("gas_basis_valid", F.lit(False))).alias("_prices"))
    j = cand.join(med, "periodo", "left").join(F.broadcast(p), "periodo", "left")
    ratios = {c: F.try_divide(F.col(c).cast("double"), F.col(f"_m_{c}")) for c in READINESS_COUNTS + READINESS_VOLUMES}
    month_end = F.to_utc_timestamp(F.add_months(F.col("periodo"), 1).cast("timestamp"), zone)

    def hours(a: Column, b: Column) -> Column:
        return (F.unix_timestamp(a) - F.unix_timestamp(b)) / 3600
    lo, hi = volume_band
    reasons = F.array(
        F.when(month_end > ts_now, F.lit("month_not_elapsed")),
        F.when(hours(ts_now, F.col("observed_at")) > fresh_hours, F.lit("observation_stale")),
        F.when(F.col("duplicate_rows") > 0, F.lit("duplicate_well_months")),
        *[F.when(~F.coalesce(ratios[c] >= count_ratio, F.lit(False)), F.lit(f"low_{c}")) for c in READINESS_COUNTS],
        *[F.when(~F.coalesce(ratios[c].between(lo, hi), F.lit(False)), F.lit(f"unusual_{c}"))
          for c in READINESS_VOLUMES],
        F.when((hours(F.col("observed_at"), F.col("stable_since")) < stable_hours)
               | (F.col("observations") < min_observations), F.lit("not_stable")),
        F.when(~F.coalesce(F.col("_prices"), F.lit(False)), F.lit("missing_prices")))
    reasons = F.array_compact(reasons)
    return j.select("periodo", (F.size(reasons) == 0).alias("ready"), reasons.alias("reasons"),
                    F.create_map(*[x for c in READINESS_COUNTS + READINESS_VOLUMES
                                   for x in (F.lit(c), ratios[c])]).alias("ratios"),
                    "observed_at", "stable_since", "observations")


def readiness_events(previous: DataFrame, current: DataFrame, failures: DataFrame,
                     previous_failures: DataFrame | None = None) -> DataFrame:
    """Ready and withdrawn events between two runs; any source failure demotes every pending month.

    ``failures`` holds the run's source errors or quality failures; when it
    has any row the run is degraded and no month counts as ready.  The same
    holds for the run before with ``previous_failures``.
    """
    if previous_failures is not None and previous_failures.limit(1).count():
        previous = previous.withColumn("ready", F.lit(False))
    degraded = failures.agg((F.count(F.lit(1)) > 0).alias("degraded"))
    # ``degraded`` is one row; attach it to every month by a constant key.
    cur = current.withColumn("_k", F.lit(1)).join(F.broadcast(degraded.withColumn("_k", F.lit(1))), "_k").drop("_k")
    cur = cur.withColumn("ready_now", F.col("ready") & ~F.col("degraded"))
    prev = previous.select("periodo", F.col("ready").alias("ready_before"))
    j = cur.join(prev, "periodo", "full_outer")
    before, now_ = F.coalesce("ready_before", F.lit(False)), F.coalesce("ready_now", F.lit(False))
    kind = (F.when(now_ & ~before, "month_ready_for_review").when(before & ~now_, "month_readiness_withdrawn"))
    return j.select(kind.alias("kind"), "periodo", F.coalesce("degraded", F.lit(False)).alias("degraded"),
                    "reasons").filter(F.col("kind").isNotNull())


def bootstrap_state(replayed: DataFrame, profiles: DataFrame, released_basin: DataFrame,
                    window: C.Window = C.DEFAULT_WINDOW, rel: float = 1e-9) -> DataFrame:
    """Seed monitor state from accepted months whose profile matches the published release.

    A month seeds only when its in-scope rows and, for oil and for gas, its
    volume in release units and its producing wells equal the released basin
    rows; the rest are listed with the reasons they do not match.
    """
    last = W.partitionBy("periodo").orderBy(F.col("observed_at").desc())
    state = replayed.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1).select(
        "periodo", "observed_at", "stable_since", "observations")
    j = profiles.filter(F.col("periodo").between(F.lit(window.start), F.lit(window.end))).join(state, "periodo", "left")
    reasons = []
    for fluid, volume in (("oil", F.col("oil_m3").cast("double") * F.lit(C.OIL_BBL_PER_M3)), ("gas", F.col("gas_km3").cast("double") / 1000)):
        released = released_basin.filter(F.col("fluid") == fluid).select(
            "periodo", *[F.col(c).alias(f"_{fluid}_{c}") for c in ("volume", "reported_well_rows", "positive_producing_wells")])
        j = j.join(released, "periodo", "left")
        same = {"volume_differs": X.is_close(volume, F.col(f"_{fluid}_volume"), rel),
                "rows_differ": F.col("vm_rows") == F.col(f"_{fluid}_reported_well_rows"),
                "wells_differ": F.col(f"{fluid}_wells") == F.col(f"_{fluid}_positive_producing_wells")}
        missing = F.col(f"_{fluid}_reported_well_rows").isNull()
        reasons += [F.when(missing, f"{fluid}_not_released"), *[F.when(~missing & ~F.coalesce(ok, F.lit(False)), f"{fluid}_{r}") for r, ok in same.items()]]
    reasons = F.array_compact(F.array(*reasons))
    return j.select("periodo", "observed_at", "stable_since", "observations",
                    (F.size(reasons) == 0).alias("seeded"), reasons.alias("reasons"))
