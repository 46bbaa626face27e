"""Exact deduplication of texts with an extendible-hash index on shared files.

Every text gets a 64-bit hash, and the directory assigns ranges of hash
prefixes to buckets: it starts with one bucket and doubles its depth only where
a bucket holds more keys than it may.  Texts are dealt out once by bucket and
hash.  Their owner chains texts whose hashes collide and compares them byte by
byte, and the index gets one entry for each different text: which row stays and
how many share it.  Each bucket is one contiguous key range in the index files.
Every document then looks its own entry up.

All work is done with DataFrame functions.  Equal texts are combined in each
task before they are shuffled, so a text that a third of all rows share costs no
task more than others do, and the plan is the same for any number of texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.session import materialize

# Deepest directory level: at most 2**16 buckets, so the directory is small enough to broadcast.
MAX_DEPTH = 16
BUCKET_KEYS = 1_000_000


def _prefix() -> Column:
    return F.shiftrightunsigned("hash", 64 - MAX_DEPTH).alias("prefix")


def bucket_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The bucket and depth of every hash prefix in use; a bucket is named by its first prefix.

    A bucket at depth d holds all keys that agree in their first d bits.  One
    with more than ``bucket_keys`` distinct keys is split in two, down to the
    deepest level.  ``keys`` holds one row per distinct ``hash``.
    """
    start = lambda prefix, depth: F.expr(f"shiftleft(shiftright({prefix}, {MAX_DEPTH} - ({depth})), {MAX_DEPTH} - ({depth}))")
    nodes = (keys.groupBy(_prefix()).agg(F.count(F.lit(1)).alias("keys"))
             .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))))
             .groupBy("depth", start("prefix", "depth").alias("bucket")).agg(F.sum("keys").alias("held")))
    # The buckets are the nodes that fit while the one above them doesn't.
    split = nodes.where(F.col("held") > bucket_keys).select((F.col("depth") + 1).alias("depth"), F.col("bucket").alias("above"))
    fitting = nodes.where((F.col("held") <= bucket_keys) | (F.col("depth") == MAX_DEPTH)).withColumn("above", start("bucket", "depth - 1"))
    buckets = fitting.where("depth = 0").drop("above").unionByName(
        fitting.where("depth > 0").join(split, ["depth", "above"], "left_semi").drop("above"))
    last = F.col("bucket") + F.expr(f"shiftleft(1L, {MAX_DEPTH} - depth)") - 1
    return buckets.select(F.explode(F.sequence("bucket", last)).alias("prefix"), "bucket", "depth")


def write_index(texts: DataFrame, directory: DataFrame) -> DataFrame:
    """Write one entry per different text in key order and read them back.

    ``texts`` has id, text and hash; an entry has bucket, depth, hash, the
    text's SHA-256 ``sha``, ``keep_id`` and ``group_size``.
    """
    # Grouping by the text itself compares the bytes of texts with one hash.
    entries = (texts.withColumn("prefix", _prefix()).join(F.broadcast(directory), "prefix")  # at most 2**16 rows
               .groupBy("bucket", "depth", "hash", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("bucket", "depth", "hash", F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size"))
    entries = materialize(entries, "hash-entries")
    return materialize(entries.repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash"), "hash-index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_keys: int = BUCKET_KEYS,
                     hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group equal texts and keep the row with the largest id of each group.

    Returns one row per input row: the id, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the UTF-8
    bytes).  Texts are compared as they are; null counts as the empty text.
    Rows that repeat both id and text all count in ``group_size`` and carry
    the same answer; a null id loses against any other.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("hash", hash_of(F.col("text")).cast("long"))
    signatures = materialize(texts.select("id", "hash", F.unhex(F.sha2("text", 256)).alias("sha")), "text-signatures")
    index = write_index(texts, bucket_directory(signatures.select("hash").distinct(), bucket_keys))
    # A merge join at every size: Spark splits the rows of a frequent text.
    found = signatures.join(index.select("hash", "sha", "keep_id", "group_size").hint("merge"), ["hash", "sha"])
    return found.select(F.col("id").alias(id_col), "keep_id", F.col("group_size").cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def exact_document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts among all documents: which row stays and how many share its text."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
