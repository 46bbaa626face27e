"""What each run of the source monitor found: readiness of open months, and the events that belong to it.

The source delivers whole months.  Deliveries are reduced to one profile each;
from there on everything is bounded by runs, months and deliveries.  Times are
matched by sorting both sides together and carrying values along: the latest
delivery forwards to the runs, the next run backwards to the events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from welltide import config as C
from welltide.functions import columns as X
from welltide.operators.fact import in_scope
from welltide.operators.monitor import READINESS_COUNTS, READINESS_VOLUMES
from welltide.operators.valuation import monthly_price_columns

REFERENCE_MONTHS = 3
EVENT_COLUMNS = ["kind", "periodo", "fluid", "happened_at"]


def deliveries_observed(deliveries: DataFrame) -> DataFrame:
    """One row per month and delivery: its profile, since when its content is stable and how many deliveries confirmed it."""
    vm = in_scope()
    content = sorted(c for c in deliveries.columns if c != "delivered_at")
    hashed = [F.xxhash64(F.lit(salt), *content).cast("decimal(20,0)") for salt in (1, 2)]
    wells = {"wells": None, "oil_wells": vm & X.is_positive("prod_pet"), "gas_wells": vm & X.is_positive("prod_gas")}
    sums = {"oil_m3": F.when(vm, X.exact_decimal("prod_pet")), "gas_km3": F.when(vm, X.exact_decimal("prod_gas")), "hash1": hashed[0], "hash2": hashed[1]}
    ranges = deliveries.groupBy("periodo", "delivered_at", X.well_range().alias("well_range")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(vm).alias("vm_rows"),
        *[F.bitmap_count(X.well_bitmap(when=when)).alias(w) for w, when in wells.items()], *[F.sum(c).alias(n) for n, c in sums.items()])
    profile = ranges.groupBy("periodo", "delivered_at").agg(*[F.sum(c).alias(c) for c in ("rows", "vm_rows", *wells, *sums)])
    earlier = W.partitionBy("periodo").orderBy("delivered_at")
    same = reduce(Column.__and__, [F.lag(c).over(earlier).eqNullSafe(F.col(c)) for c in ("rows", "hash1", "hash2")])
    since = F.last(F.when(~F.col("same"), F.col("delivered_at")), True).over(earlier)
    return (profile.withColumn("same", same).withColumn("stable_since", since)
            .withColumn("observations", F.row_number().over(W.partitionBy("periodo", "stable_since").orderBy("delivered_at")))
            .withColumn("duplicate_rows", F.col("rows") - F.col("wells")).drop("same", "hash1", "hash2", "wells"))


def _reference(runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Medians of the last accepted months' profiles for each run that has all of them."""
    measures = READINESS_COUNTS + READINESS_VOLUMES
    months = runs.select("run_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(REFERENCE_MONTHS - 1)),
                                                         lambda k: F.add_months("accepted_through", -k))).alias("periodo"))
    return (months.join(profiles, "periodo").groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("months"), *[F.median(F.col(m).cast("double")).alias(f"usual_{m}") for m in measures])
            .where(F.col("months") == REFERENCE_MONTHS).drop("months"))


def run_readiness(runs: DataFrame, observed: DataFrame, profiles: DataFrame, prices: DataFrame, zone: str = C.BUSINESS_ZONE,
                  fresh_hours: float = 36, stable_hours: float = 48, min_observations: int = 2, count_ratio: float = 0.98,
                  volume_band: tuple[float, float] = (0.5, 2.0)) -> DataFrame:
    """For each run and month that is not accepted yet: ``ready``, the ``reasons`` why not, and whether the run is ``degraded``.

    ``observed`` comes from :func:`deliveries_observed`; ``profiles`` has the
    profiles of accepted months.  A run is degraded if a source failed or a
    month's latest delivery repeats a well; no month is ready in such a run.
    """
    open_months = runs.select("run_id", "run_at", F.explode_outer(F.expr(
        "CASE WHEN add_months(accepted_through, 1) <= trunc(to_date(run_at), 'MM') "
        "THEN sequence(add_months(accepted_through, 1), trunc(to_date(run_at), 'MM'), INTERVAL 1 MONTH) END")).alias("periodo"))
    seen = F.struct("delivered_at", "stable_since", "observations", "duplicate_rows", *READINESS_COUNTS, *READINESS_VOLUMES)
    both = observed.select("periodo", F.col("delivered_at").alias("at"), F.lit(None).cast("bigint").alias("run_id"), seen.alias("seen")
                           ).unionByName(open_months.select("periodo", F.col("run_at").alias("at"), "run_id"), allowMissingColumns=True)
    # A delivery at the very time of a run counts for it: rows without a run come first.
    latest = F.last("seen", True).over(W.partitionBy("periodo").orderBy("at", F.col("run_id").asc_nulls_first()))
    j = (both.withColumn("seen", latest).where("run_id IS NOT NULL").select("run_id", "periodo", F.col("at").alias("run_at"), "seen.*")
         .where("delivered_at IS NOT NULL").join(_reference(runs, profiles), "run_id", "left"))
    priced = monthly_price_columns(prices).where("oil_price_valid AND gas_price_valid AND gas_basis_valid").select("periodo", F.lit(True).alias("priced"))
    j = j.join(F.broadcast(priced), "periodo", "left")  # one row per month

    def hours(later: str, earlier: str) -> Column:
        return (F.unix_timestamp(later) - F.unix_timestamp(earlier)) / 3600

    def ratio(measure: str) -> Column:
        return F.try_divide(F.col(measure).cast("double"), F.col(f"usual_{measure}"))

    ended = F.to_utc_timestamp(F.add_months("periodo", 1).cast("timestamp"), zone) <= F.col("run_at")
    rules = {"month_not_elapsed": ended, "observation_stale": hours("run_at", "delivered_at") <= fresh_hours,
             "duplicate_well_months": F.col("duplicate_rows") == 0, "no_accepted_reference": F.col("usual_rows").isNotNull(),
             **{f"low_{m}": ratio(m) >= count_ratio for m in READINESS_COUNTS}, **{f"unusual_{m}": ratio(m).between(*volume_band) for m in READINESS_VOLUMES},
             "not_stable": (hours("delivered_at", "stable_since") >= stable_hours) & (F.col("observations") >= min_observations),
             "missing_prices": F.col("priced")}
    reasons = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), name) for name, ok in rules.items()]))
    judged = j.select("run_id", "periodo", reasons.alias("reasons"), (F.col("duplicate_rows") > 0).alias("repeats"))
    every = runs.select("run_id", "run_at", "failure").join(judged, "run_id", "left")
    degraded = F.col("failure").isNotNull() | F.coalesce(F.bool_or("repeats").over(W.partitionBy("run_id")), F.lit(False))
    return every.withColumn("degraded", degraded).select(
        "run_id", "run_at", "failure", "degraded", "periodo", "reasons",
        (F.coalesce(F.size("reasons") == 0, F.lit(False)) & ~F.col("degraded")).alias("ready"))


def run_events(readiness: DataFrame) -> DataFrame:
    """Months that became ready or lost it since the run before, and failed sources; each with its run.

    What counts is how the run before left a month, so one that was withdrawn
    in a degraded run is not withdrawn again.
    """
    before = F.coalesce(F.lag("ready").over(W.partitionBy("periodo").orderBy("run_at", "run_id")), F.lit(False))
    months = readiness.where("periodo IS NOT NULL").withColumn("before", before).where(F.col("ready") != F.col("before"))
    months = months.select("run_id", F.when(F.col("ready"), "month_ready_for_review").otherwise("month_readiness_withdrawn").alias("kind"),
                           "periodo", F.col("run_at").alias("happened_at"))
    failed = readiness.where("failure IS NOT NULL").select("run_id", F.lit("source_observation_failed").alias("kind"), F.col("run_at").alias("happened_at")).distinct()
    return months.unionByName(failed, allowMissingColumns=True).withColumn("fluid", F.lit(None).cast("string")).select("run_id", *EVENT_COLUMNS)


def assign_to_runs(events: DataFrame, runs: DataFrame, at: str = "happened_at") -> DataFrame:
    """Add ``run_id``, the earliest run at or after each event; of runs at one time the lowest id, and null if none follows.

    Only the distinct times are sorted, which are as many as loads and
    listings, not as events.
    """
    times = events.where(F.col(at).isNotNull()).select(F.col(at).alias("time")).distinct().withColumn("run", F.lit(None).cast("bigint"))
    both = times.unionByName(runs.groupBy(F.col("run_at").alias("time")).agg(F.min("run_id").alias("run")))
    following = W.orderBy(F.col("time").desc(), F.col("run").desc_nulls_last())
    found = both.withColumn("run_id", F.last("run", True).over(following)).where("run IS NULL").select("time", "run_id")
    return events.join(found, events[at] == found["time"], "left").drop("time")


def monitor_report(readiness: DataFrame, events: DataFrame) -> DataFrame:
    """One row per run: its status, the months ready in it and how many events of which kinds belong to it."""
    per_run = events.where("run_id IS NOT NULL").groupBy("run_id").agg(F.count(F.lit(1)).alias("events"), F.array_sort(F.collect_set("kind")).alias("kinds"))
    runs = readiness.groupBy("run_id", "run_at").agg(
        F.when(F.bool_or("degraded"), "degraded").otherwise("observed").alias("status"),
        F.array_sort(F.collect_set(F.when(F.col("ready"), F.col("periodo")))).alias("ready_months"))
    return runs.join(per_run, "run_id", "left").select(
        "run_id", "run_at", "status", "ready_months", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("kinds", F.array().cast("array<string>")).alias("kinds"))
