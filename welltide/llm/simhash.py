"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one for each bit of the hashes of the document's
word shingles: 1 if more than half of the hashes have it set.  Documents are
linked if their fingerprints differ in at most two bits.

Fingerprints are cut into four blocks of 16 bits.  Two that differ in at most
two bits agree in at least two blocks, so each is filed under its six pairs of
blocks, and only fingerprints filed together are compared.  Where a pair of
blocks holds very many different fingerprints, comparing all of them would
grow with the square; there, each fingerprint names all values at most one bit
away from it.  Two fingerprints name a common value exactly if they differ in
at most two bits, and no value is named by more than 65.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltide.llm.components import connected_components
from welltide.session import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
BLOCK_BITS = 16
# Different fingerprints under one pair of blocks that are still compared with each other.
COMPARED = 128
# Row b holds the eight bits of byte value b, lowest first.
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; words are split at ASCII white space and A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = min(shingle_words, len(words))
    starts = (ends - lengths)[:len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[n - 1:].tolist())], np.uint64)
    # Count the values of each byte position once, then weigh them by their bits.
    places = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE).ravel()
    value = int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: id and ``print``, its fingerprint as a signed 64-bit number."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {kind}, print long")


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``print`` differing in at most two bits.

    Fingerprints in crowded blocks may be linked through others that are as
    close, so not every close pair is listed, but each is connected.
    """
    blocks = [F.shiftrightunsigned("print", BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for i in range(4)]
    shared = [F.struct(F.lit(n).alias("pair"), (blocks[i] * F.lit(1 << BLOCK_BITS) + blocks[j]).alias("block"))
              for n, (i, j) in enumerate(combinations(range(4), 4 - MAX_BITS))]
    filed = prints.select("print", F.inline(F.array(*shared)))
    together = filed.groupBy("pair", "block").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    filed = materialize(filed.join(together, ["pair", "block"]), "fingerprint-blocks")
    few = filed.where(F.col("held") <= COMPARED)
    other = few.select("pair", "block", F.col("print").alias("other"))
    compared = (few.join(other, ["pair", "block"]).where(F.col("print") < F.col("other"))
                .where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= MAX_BITS)
                .select(F.col("print").alias("a"), F.col("other").alias("b")))
    flips = F.array(F.lit(0), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    named = (filed.where(F.col("held") > COMPARED).select("print").distinct()
             .select("print", F.explode(flips).alias("flip"))
             .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value")))
    smallest = F.min("print").over(Window.partitionBy("value"))  # at most 65 rows
    crowded = named.select(F.col("print").alias("a"), smallest.alias("b")).where("a <> b")
    return compared.unionByName(crowded)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row per input row: the id, ``print`` (signed 64-bit
    fingerprint) and ``component_id``, the smallest id of all documents that
    can be reached over links, itself included.  A text of fewer than
    ``shingle_words`` words is one shingle; null and blank texts have
    fingerprint 0 and are linked like any other.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = materialize(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_pairs(firsts.select("print")))
    grouped = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    components = grouped.join(smallest, "root").select("print", "component_id")
    return prints.join(components, "print").select(F.col("id").alias(id_col), "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one row of each component, with all its columns.

    It is the one with the smallest id, and among equal ids the one with the
    smallest hash of its text; a null id comes after all others.  Of rows that
    repeat both id and text, any one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"),
                   F.unhex(F.sha2(F.col(text_col).cast("binary"), 256)).alias("text"))
    found = near_duplicates(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", shingle_words)
    stays = materialize(found.where(F.col("key") == F.col("component_id")).groupBy(F.col("key").alias("_stays"))
                        .agg(F.count(F.lit(1)).alias("_rows")), "kept-documents")
    keyed = docs.withColumn("_key", key)
    once, repeated = (keyed.join(stays.where(rows), F.col("_key") == F.col("_stays"), "left_semi") for rows in ("_rows = 1", "_rows > 1"))
    if not stays.where("_rows > 1").isEmpty():
        once = once.unionByName(repeated.dropDuplicates(["_key"]))
    return once.drop("_key")


def hex_fingerprint(signed: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(signed), 16, "0"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", hex_fingerprint("print").alias("fingerprint"), "component_id")
