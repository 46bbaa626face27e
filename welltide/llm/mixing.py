"""Mix documents of several sources so that each gets its share of the words.

Weighted fair queueing: the documents of a source queue in shuffled order, and
each has a virtual finish time, the words its source has sent so far divided
by the source's target.  Sending in order of finish time keeps all sources at
their shares throughout; the mix ends where the total budget is used up.  A source
with a high weight queues again from its start, up to ``repeats`` times.

Running totals are summed in two levels, cells of nearby positions and rows
within a cell, so a source with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltide.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
REPEATS = 2
SEED = 20
WORD = r"[^\x20\x09-\x0D]+"
CELL_ROWS = 20_000


def running_total(df: DataFrame, by: list[str], position: str, ties: list[str], value: str, cells: int) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the group up to and with this one, in order of position.

    ``position`` is a number that spreads the rows; ``cells`` is how many cells
    each unit of it is cut into.  Rows equal in position and ``ties`` are summed
    in any order.
    """
    df = df.withColumn("cell", F.floor(F.col(position) * cells))
    sums = df.groupBy(*by, "cell").agg(F.sum(value).alias("sum"))
    earlier = Window.partitionBy(*by).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*by, "cell", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*by, "cell").orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(before, [*by, "cell"])
            .withColumn("total", F.col("before") + F.sum(value).over(within)).drop("cell", "before"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """Words each source should give: source, source_no, source_size and target.

    Sources in order of code point, null last, take the weights in turn.  The
    targets share ``share`` times all words by weight; none exceeds ``repeats``
    times its source's size, and what is cut off is shared again by weight.
    The table has one row per source; ``sizes`` has source and size.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    turn = F.pmod(F.col("source_no") - 1, F.lit(len(weights))).cast("int") + 1
    queue = (per_source.withColumn("source_no", number)
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
             .withColumn("most", F.lit(float(repeats)) * F.col("source_size")))
    # Sources fill up in order of most / weight.  The level at which the rest shares what is left is the
    # one reached by the first source that it does not fill.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    budget = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy())
    levels = queue.withColumn("level", (budget - full) / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(Window.partitionBy())
    target = F.least("most", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS,
             seed: int = SEED) -> DataFrame:
    """How often the mix takes each document, and when.

    Returns one row per input row: the id, ``text_key`` (hash of the text),
    ``source``, ``size`` (words; 0 for null), ``source_size``, ``target`` of
    the source, ``finish`` (virtual finish time of the first copy), ``lap``
    (what each further copy adds to it) and ``copies`` (0 to ``repeats``).
    Runs over the same rows agree.  A source without words, or an empty
    table, has target 0 and gives nothing.
    """
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64(text_col)
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), key), 11) / float(1 << 53)
    sizes = materialize(docs.select(F.col(id_col).alias("id"), key.alias("text_key"), F.col(source_col).alias("source"),
                                    words.alias("size"), shuffled.alias("position")), "document-sizes")
    cells = max(1, sizes.count() // CELL_ROWS)
    targets = source_targets(sizes, weights, share, repeats)
    queued = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    queued = running_total(queued, ["source_no"], "position", ["id", "text_key"], "size", cells)
    finish, lap = F.col("total") / F.col("target"), F.col("source_size") / F.col("target")
    # The targets add up to the total budget, so it is used up at time 1. The copy under way then is taken if half of it fits.
    half = F.col("size") / 2 / F.col("target")
    taken = sum((F.when(finish + lap * t - half <= 1 + 1e-9, 1).otherwise(0) for t in range(repeats)), F.lit(0))
    used = F.col("target") > 0
    return queued.select(F.col("id").alias(id_col), "text_key", "source", "size", "source_size", "target",
                         F.when(used, finish).alias("finish"), F.when(used, lap).alias("lap"),
                         F.when(used, taken).otherwise(0).alias("copies"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  **settings) -> DataFrame:
    """The mix itself: documents repeated as the plan says, sorted by finish time, with the columns of ``docs``."""
    plan = mix_plan(docs, id_col, text_col, source_col, **settings).where("copies > 0")
    plan = plan.groupBy(F.col(id_col).alias("_id"), F.col("text_key").alias("_key"), F.col("source").alias("_source")).agg(
        F.max("copies").alias("_copies"), F.min("finish").alias("_finish"), F.min("lap").alias("_lap"))
    same = (docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_key"))
            & docs[source_col].eqNullSafe(F.col("_source")))
    copies = docs.join(plan, same).withColumn("_turn", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    return copies.orderBy(F.col("_finish") + F.col("_turn") * F.col("_lap")).select(*[F.col(c) for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the default mix takes of every document."""
    plan = mix_plan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
