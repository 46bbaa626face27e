"""Keep the well-month fact current from a stream of declaration loads.

The state is the winning in-scope declaration of every well-month *before* the
window cut, as a later load may move one in or out of the window.  It is an
aggregate without a watermark, so Spark keeps it by key in its state store: a
batch costs what it changes, rows for any old month are merged like others, and
a restart resumes from the checkpoint.  The largest row by amendment, load and
extraction time and then content wins, so neither the order in which loads
arrive nor a repeated load changes the result.

The current fact is read from the checkpoint itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from welltide import config as C
from welltide.functions import columns as X
from welltide.operators.fact import KEY, TIE_BREAK, fact_projection, scope_filter, with_period
from welltide.sources.schemas import DECLARATIONS

STREAM_COLUMNS = ["idpozo", "anio", "mes", "periodo", "prod_pet_m3", "prod_gas_km3", "idempresa",
                  "idareapermisoconcesion", "source_batched_at"]
# Keeps state on disk and writes only changes to the checkpoint.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def winning_declarations(declarations: DataFrame) -> DataFrame:
    """Per well-month the row ``kept``, the same one that the batch job keeps."""
    order = [X.amended_flag().alias("amended"), X.epoch_if_null("_sdc_batched_at").alias("batched"),
             X.epoch_if_null("_sdc_extracted_at").alias("extracted")]
    rest = [c for c in DECLARATIONS.fieldNames() if c not in (*KEY, *TIE_BREAK)]
    return with_period(scope_filter(declarations)).groupBy(*KEY).agg(F.max(F.struct(*order, *TIE_BREAK, *rest)).alias("kept"))


def start_fact_stream(spark: SparkSession, loads_dir: str, checkpoint_dir: str, files_per_trigger: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Stream declaration load files from ``loads_dir`` into the fact state under ``checkpoint_dir``."""
    # Old loads are never skipped for their age.
    stream = (spark.readStream.schema(DECLARATIONS).option("maxFilesPerTrigger", files_per_trigger)
              .option("maxFileAge", "36500d").parquet(loads_dir))
    writer = winning_declarations(stream).writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query takes the settings of its start along; the session keeps its own.
    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    try:
        for k, v in STATE_STORE.items():
            spark.conf.set(k, v)
        return writer.start()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def current_fact(spark: SparkSession, checkpoint_dir: str, window: C.Window = C.DEFAULT_WINDOW) -> DataFrame:
    """The fact after the last committed batch: the window cut and the fact projection."""
    state = spark.read.format("statestore").load(checkpoint_dir)
    value = state.schema["value"].dataType.fieldNames()[0]
    rows = state.select("key.*", F.col("value")[value].alias("kept")).select(*KEY, "kept.*")
    return fact_projection(rows.where(F.col("periodo").between(F.lit(window.start), F.lit(window.end)))).select(*STREAM_COLUMNS)
