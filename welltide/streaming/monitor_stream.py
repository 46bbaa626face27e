"""Streaming source monitor: consume declaration loads, advance per-month state, emit events.

Each micro-batch holds one or more whole loads.  The batch is reduced to
per-(well-month, load) parts (:func:`welltide.operators.monitor.load_parts`)
and merged with the stored per-well-month parts of the touched years, which
gives each well-month's change in the month digest.  Months then advance
through the batch's load times in order, seeded with their stored state:
a changed digest resets ``stable_since`` and the count, an equal one adds a
confirmation.  No month is ever closed by age.

State lives in versioned folders committed by a manifest
(:mod:`welltide.streaming.versioned`): per-well-month parts by year, the
small per-month table, and one events folder per batch.  A replayed batch is
skipped; a load older than a stored observation, or different content at a
stored observation time, fails the batch.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window as W

from welltide import config as C
from welltide.operators import monitor as M
from welltide.sources.schemas import DECLARATIONS, DECLARATION_COLUMNS
from welltide.streaming import versioned as VS

KEY = M.KEY
DIGEST = M.digest_columns("all") + M.digest_columns("vm")
PART_COLUMNS = KEY + ["_sdc_batched_at", "rows"] + DIGEST
MONTH_COLUMNS = ["anio", "mes", "periodo", "first_at", "observed_at", "stable_since", "observations", "rows",
                 "wells"] + DIGEST
EVENT_SCHEMA = "kind string, periodo date, observed_at timestamp, vm_changed boolean, reason string"


class MonitorInputError(ValueError):
    pass


def _read(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    paths = [p for p in paths if p]
    if not paths:
        return None
    return spark.read.parquet(*paths)


def process_batch(batch: DataFrame, batch_id: int, state_dir: str,
                  window: C.Window = C.DEFAULT_WINDOW) -> None:
    spark = batch.sparkSession
    done, manifest = VS.current_manifest(spark, state_dir)
    if batch_id <= done:
        return
    batch = batch.select(*DECLARATION_COLUMNS)
    # Reused several times within the batch; its lineage is only the batch's own files.
    parts_b = M.load_parts(batch).select(*PART_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    loads_b = batch.select("anio", F.col("_sdc_batched_at").alias("observed_at")).distinct()
    years = sorted({r["anio"] for r in loads_b.select("anio").distinct().collect()})
    keys_manifest: dict = dict(manifest.get("keys", {}))
    key_old = _read(spark, [keys_manifest.get(str(y)) for y in years])
    months_old = _read(spark, [manifest["months"]] if manifest.get("months") else [])

    # Checks against the stored per-well-month parts, then the genuinely new parts.
    if key_old is not None:
        stored = key_old.select(*KEY, F.col("_sdc_batched_at").alias("_st"),
                                *[F.col(c).alias(f"_o_{c}") for c in DIGEST])
        chk = parts_b.join(stored, KEY, "left")
        if chk.filter(F.col("_sdc_batched_at") < F.col("_st")).limit(1).count():
            raise MonitorInputError("a load is older than the stored observation of a well-month")
        differs = F.lit(False)
        for c in DIGEST:
            differs = differs | (F.col(c) != F.col(f"_o_{c}"))
        if chk.filter((F.col("_sdc_batched_at") == F.col("_st")) & differs).limit(1).count():
            raise MonitorInputError("different content at an already stored observation time")
        parts_new = chk.filter(F.col("_st").isNull() | (F.col("_sdc_batched_at") > F.col("_st"))) \
            .select(*PART_COLUMNS)
        timeline = key_old.select(*PART_COLUMNS).withColumn("_old", F.lit(True)).unionByName(
            parts_new.withColumn("_old", F.lit(False)))
    else:
        parts_new = parts_b
        timeline = parts_b.withColumn("_old", F.lit(False))

    # One layout for all that follows: the windows over well-months and the stored parts.
    timeline = timeline.repartitionByRange("anio", "mes", "idpozo").persist(StorageLevel.MEMORY_AND_DISK)

    # Per well-month change of the month digest at each new load.
    prev = W.partitionBy(*KEY).orderBy("_sdc_batched_at")
    deltas = timeline.select(
        *KEY, "_sdc_batched_at", "_old",
        F.lag(F.lit(1)).over(prev).isNull().cast("bigint").alias("d_wells"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(prev), F.lit(0).cast(M.DEC))).alias(f"d_{c}") for c in DIGEST]
    ).filter(~F.col("_old"))
    month_deltas = deltas.groupBy("anio", "mes", F.col("_sdc_batched_at").alias("observed_at")).agg(
        F.sum("d_wells").alias("d_wells"), *[F.sum(f"d_{c}").alias(f"d_{c}") for c in DIGEST])

    # Months to advance: stored months of the batch's years, and months first delivered now.
    new_first = month_deltas.groupBy("anio", "mes").agg(F.min("observed_at").alias("first_at"))
    if months_old is not None:
        seed = months_old.filter(F.col("anio").isin(years)).select(*MONTH_COLUMNS)
        late = new_first.join(seed.select("anio", "mes", F.col("observed_at").alias("_last")), ["anio", "mes"]) \
            .filter(F.col("first_at") <= F.col("_last"))
        # Repeated content left no change above, so a change at the stored time is other content: a new well, say.
        for row in late.limit(1).collect():
            raise MonitorInputError("a load is older than a stored month observation" if row["first_at"] < row["_last"]
                                    else "different content at an already stored observation time")
        fresh = new_first.join(seed.select("anio", "mes"), ["anio", "mes"], "left_anti")
    else:
        seed = None
        fresh = new_first
    starts = fresh.select("anio", "mes", "first_at", F.lit(None).cast("timestamp").alias("_last"))
    if seed is not None:
        starts = starts.unionByName(seed.select("anio", "mes", "first_at", F.col("observed_at").alias("_last")))
    obs = starts.join(loads_b, "anio").filter(
        (F.col("observed_at") >= F.col("first_at"))
        & (F.col("_last").isNull() | (F.col("observed_at") > F.col("_last"))))
    j = obs.join(month_deltas, ["anio", "mes", "observed_at"], "left")
    if seed is not None:
        base = seed.select("anio", "mes", F.col("stable_since").alias("_s_since"),
                           F.col("observations").alias("_s_obs"), F.col("wells").alias("_s_wells"),
                           *[F.col(c).alias(f"_s_{c}") for c in DIGEST])
        j = j.join(base, ["anio", "mes"], "left")
    else:
        j = j.select("*", F.lit(None).cast("timestamp").alias("_s_since"), F.lit(None).cast("bigint").alias("_s_obs"),
                     F.lit(None).cast("bigint").alias("_s_wells"),
                     *[F.lit(None).cast(M.DEC).alias(f"_s_{c}") for c in DIGEST])
    run = W.partitionBy("anio", "mes").orderBy("observed_at").rowsBetween(W.unboundedPreceding, W.currentRow)
    order = W.partitionBy("anio", "mes").orderBy("observed_at")
    cur = j.select(
        "anio", "mes", "first_at", "observed_at", "_s_since", "_s_obs",
        (F.coalesce("_s_wells", F.lit(0)) + F.sum(F.coalesce("d_wells", F.lit(0))).over(run)).alias("wells"),
        *[(F.coalesce(f"_s_{c}", F.lit(0).cast(M.DEC)) + F.sum(F.coalesce(f"d_{c}", F.lit(0).cast(M.DEC))).over(run))
          .cast(M.DEC).alias(c) for c in DIGEST],
        *[F.col(f"_s_{c}") for c in DIGEST])
    cur = cur.withColumn("_seq", F.row_number().over(order))

    def changed(prefix: str):
        d = F.lit(False)
        for c in M.digest_columns(prefix):
            before = F.when(F.col("_seq") == 1, F.col(f"_s_{c}")).otherwise(F.lag(c).over(order))
            d = d | F.coalesce(F.col(c) != before, F.lit(False))
        return d
    first_ever = (F.col("_seq") == 1) & F.col("_s_obs").isNull()
    cur = cur.withColumn("changed", first_ever | changed("all")).withColumn("vm_changed", changed("vm"))
    upto = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    cur = cur.withColumn("_epoch", F.sum(F.col("changed").cast("int")).over(upto))
    in_epoch = F.row_number().over(W.partitionBy("anio", "mes", "_epoch").orderBy("observed_at"))
    cur = (cur.withColumn("observations", F.when(F.col("_epoch") == 0, F.col("_s_obs") + in_epoch)
                          .otherwise(in_epoch).cast("bigint"))
           .withColumn("stable_since", F.when(F.col("_epoch") == 0, F.col("_s_since"))
                       .otherwise(F.max(F.when(F.col("changed"), F.col("observed_at"))).over(upto)))
           .withColumn("periodo", M.month_of()).withColumn("rows", F.col("all_n").cast("bigint"))
           .withColumn("_first_ever", first_ever))
    cur = cur.persist(StorageLevel.MEMORY_AND_DISK)

    accepted = F.col("periodo").between(F.lit(window.start), F.lit(window.end))
    ev = F.array(
        F.when(accepted & ~F.col("_first_ever") & F.col("changed"),
               F.struct(F.lit("accepted_month_revised").alias("kind"), F.col("vm_changed").alias("vm_changed"),
                        F.lit(None).cast("string").alias("reason"))),
        F.when(~accepted & F.col("_first_ever"),
               F.struct(F.lit("new_month_observed").alias("kind"), F.lit(None).cast("boolean").alias("vm_changed"),
                        F.lit(None).cast("string").alias("reason"))),
        F.when(F.col("rows") - F.col("wells") > 0,
               F.struct(F.lit("source_quality_failure").alias("kind"),
                        F.lit(None).cast("boolean").alias("vm_changed"), F.lit("duplicate_well_month").alias("reason"))))
    events = cur.select("periodo", "observed_at", F.explode(F.array_compact(ev)).alias("e")).select(
        F.col("e.kind").alias("kind"), "periodo", "observed_at", F.col("e.vm_changed").alias("vm_changed"),
        F.col("e.reason").alias("reason"))

    last = W.partitionBy("anio", "mes").orderBy(F.col("observed_at").desc())
    advanced = (cur.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1).select(*MONTH_COLUMNS))
    months_new = advanced if months_old is None else months_old.select(*MONTH_COLUMNS).join(
        advanced.select("anio", "mes"), ["anio", "mes"], "left_anti").unionByName(advanced)

    out = os.path.join(state_dir, f"v={batch_id:012d}")
    keys_latest = M.latest_parts(timeline.drop("_old"))
    (keys_latest.withColumn("year_part", F.col("anio"))
     .write.mode("errorifexists").partitionBy("year_part").parquet(os.path.join(out, "keys")))
    for y in {r["anio"] for r in parts_new.select("anio").distinct().collect()}:
        keys_manifest[str(y)] = os.path.join(out, "keys", f"year_part={y}")
    months_new.repartition(1).write.mode("errorifexists").parquet(os.path.join(out, "months"))
    events.write.mode("errorifexists").parquet(os.path.join(out, "events"))
    VS.commit_manifest(spark, state_dir, batch_id, {
        "keys": keys_manifest, "months": os.path.join(out, "months"),
        "events": list(manifest.get("events", [])) + [os.path.join(out, "events")]})
    cur.unpersist()
    timeline.unpersist()
    parts_b.unpersist()


def start_monitor_stream(spark: SparkSession, announced_dir: str, state_dir: str, checkpoint_dir: str,
                         loads_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream announced loads into the monitor state.

    A load may have any number of files.  Once all of them are in place, its
    producer adds a text file to ``announced_dir`` that holds the path of the
    load's folder; the stream reads these and takes each load as a whole.
    """
    def process(announced: DataFrame, batch_id: int) -> None:
        folders = sorted({r["value"].strip() for r in announced.collect()} - {""})
        if folders:
            process_batch(spark.read.schema(DECLARATIONS).parquet(*folders), batch_id, state_dir)

    # Old loads are never skipped for their age.
    stream = (spark.readStream.option("maxFilesPerTrigger", loads_per_trigger)
              .option("maxFileAge", "36500d").text(announced_dir))
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monitor_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per month: last observation, stable since, confirmations and rows."""
    _, manifest = VS.current_manifest(spark, state_dir)
    if not manifest.get("months"):
        return spark.createDataFrame([], "periodo date, observed_at timestamp, stable_since timestamp, "
                                         "observations bigint, rows bigint")
    return spark.read.parquet(manifest["months"]).select("periodo", "observed_at", "stable_since",
                                                         "observations", "rows")


def monitor_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every event emitted so far, once each."""
    _, manifest = VS.current_manifest(spark, state_dir)
    paths = manifest.get("events", [])
    if not paths:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).parquet(*paths)
