"""Token ids in compressed bit planes with a chunk index.

Documents are encoded in order of their ids and packed into chunks of whole
documents.  The ids of a chunk are cut into blocks of a fixed size; each block
is transposed, so that the first bytes (or bits) of all its ids lie together,
then the second ones, and each such plane is compressed with zstandard.  The
high planes of small ids are almost constant and take next to no space.

A shard folder holds two Parquet tables.  ``chunks`` has one row per chunk:
its shard, number and first document, the ids and token counts of its
documents, the plane width, the block size and the planes.  ``index`` has one
row per chunk without the planes, with ``start``, the number of tokens before
it in the whole corpus.  Any chunk can be read without the others.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from welltide.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
# Distinct words, and as many stems, whose ids a worker process remembers, and up to twice as many; about 150 bytes each.
CACHED_WORDS = 300_000
# Last letter of the Latin alphabets; words of other scripts are encoded as they are.
LAST_LATIN = "\u024f"
ID = np.dtype("<u4")
CHUNK_SCHEMA = ("shard int, chunk int, first_doc long, doc_ids array<long>, n_tokens array<long>, n_ids long, "
                "plane_bits int, block_ids int, planes array<binary>")


class RecentIds:
    """Ids of the words used most recently: at least ``most`` of them, if there were as many, and about twice that at most."""

    def __init__(self, most: int = CACHED_WORDS):
        self.most, self.now, self.before = most, {}, {}

    def unknown(self, words: set) -> set:
        """Those of ``words`` whose ids must be found; all others are in ``now`` afterwards."""
        if len(self.now) > self.most:
            self.before, self.now = self.now, {}
        new = words.difference(self.now)
        unknown = new.difference(self.before)
        older = new - unknown
        self.now.update(zip(older, map(self.before.__getitem__, older)))
        return unknown


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, each distinct word once.

    This is exact for tokenizers that drop white space and never join text
    across it, which a trial shows; for others, whole texts are encoded.
    Words that differ only in case or in the marks after them share an entry
    where a trial shows that this changes nothing.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = not self._ids(" \n") and all(
            self._ids(a + b + c) == self._ids(a) + self._ids(c)
            for a, b, c in (("ab", " ", "cd"), ("It's", "\t", "so."), ("é,", "  ", "́x"), ("1", "\n", "2")))
        self.folds = all(self._ids(w) == self._ids(w.lower()) for w in ("ABCDEFGHIJKLM", "NOPQRSTUVWXYZ", "ÀÉÎÕÜÇŁŽ"))
        # Tokens that end a word, in vocabularies that mark them.
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known, self.stems = RecentIds(), RecentIds()
        self.marks: dict[str, bytes | None] = {"": b""}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _bytes(self, text: str) -> bytes:
        return np.array(self._ids(text), ID).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of UTF-8 texts."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
            return [np.array(e.ids, ID).tobytes() for e in found]
        # Bytes are split at ASCII white space only; the tokenizer sees to the rest.
        split = [t.split() for t in texts]
        self._learn(self.known.unknown(set().union(*split)))
        return [b"".join(map(self.known.now.__getitem__, words)) for words in split]

    def _parts(self, word: str) -> tuple[str, bytes]:
        """What to encode of a word, and the ids of the marks after it."""
        stem = word.rstrip(string.punctuation)
        if not stem.isalpha() or not stem.isascii() and max(stem) > LAST_LATIN:
            return word, b""
        marks = word[len(stem):]
        if marks not in self.marks:
            apart = self._ids("ab" + marks) == self._ids("ab") + self._ids(marks)
            self.marks[marks] = self._bytes(marks) if apart else None
        if self.marks[marks] is None:
            return word, b""
        return stem.lower() if self.folds else stem, self.marks[marks]

    def _learn(self, words: set[bytes]) -> None:
        if len(self.marks) > CACHED_WORDS:
            self.marks = {"": b""}
        parts = [self._parts(w.decode()) for w in words]
        new = self.stems.unknown({stem for stem, _ in parts})
        letters = [w for w in new if w.isalpha()]
        self._encode_new(letters, " ".join(letters))
        self._encode_new([w for w in new if w not in self.stems.now])
        self.known.now.update((word, self.stems.now[stem] + marks) for word, (stem, marks) in zip(words, parts))

    def _encode_new(self, words: list[str], joined: str = "") -> None:
        """Remember the ids of words; in a joined text they are told apart by the tokens that end a word, if that works out."""
        if not words:
            return
        if joined:
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, ID)
            at = np.r_[0, np.flatnonzero(self.ends[ids]) + 1]
            if len(at) != len(words) + 1 or at[-1] != len(ids):
                return
        else:
            found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            ids, at = np.array(found.ids, ID), np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1))
        data, at = ids.tobytes(), (at * ID.itemsize).tolist()
        self.stems.now.update(zip(words, map(data.__getitem__, map(slice, at, at[1:]))))


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so that its words serve all tasks."""
    return WordEncoder(tokenizer_json)


def pack(ids: np.ndarray, plane_bits: int = 8, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Cut ids into blocks and compress each block's planes: 4 of bytes, or 32 of bits."""
    compress = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for at in range(0, len(ids), block_ids):
        rows = ids[at:at + block_ids].astype(ID).view(np.uint8).reshape(-1, 4)
        if plane_bits == 1:
            rows = np.unpackbits(rows, axis=1, bitorder="little")
            planes += [compress(np.packbits(column, bitorder="little").tobytes()) for column in rows.T]
        else:
            planes += [compress(column.tobytes()) for column in rows.T]
    return planes


def unpack(planes: list[bytes], n_ids: int, plane_bits: int = 8, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    decompress = zstandard.ZstdDecompressor().decompress
    ids, per_block = np.empty(n_ids, ID), 32 // plane_bits
    for block, at in enumerate(range(0, n_ids, block_ids)):
        n = min(block_ids, n_ids - at)
        own = [np.frombuffer(decompress(p), np.uint8) for p in planes[block * per_block:(block + 1) * per_block]]
        if plane_bits == 1:
            own = np.packbits(np.stack([np.unpackbits(p, count=n, bitorder="little") for p in own], axis=1),
                              axis=1, bitorder="little").T
        ids[at:at + n] = np.ascontiguousarray(np.stack(list(own), axis=1)).view(ID).ravel()
    return ids


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                       end_id: int = END_ID, plane_bits: int = 8, block_ids: int = BLOCK_IDS,
                       chunk_ids: int = CHUNK_IDS, sort: bool = True) -> None:
    """Encode all documents in ascending order of id and write them to the new folder ``path``.

    Without ``sort``, each shard holds one partition of ``docs`` in its own
    order, as a mix of sources needs it.  Each document ends with ``end_id``; a null text is empty.  Rows that repeat
    an id lie next to each other in order of their text; a null id comes first.
    An empty table writes a folder without chunks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, shard = encoder_for(tokenizer.value), np.array([end_id], ID).tobytes(), TaskContext.get().partitionId()
        chunk, doc_ids, encoded, held = 0, [], [], 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), ID)
            row = {"shard": shard, "chunk": chunk, "first_doc": doc_ids[0], "doc_ids": doc_ids,
                   "n_tokens": [len(e) // ID.itemsize for e in encoded], "n_ids": len(ids), "plane_bits": plane_bits,
                   "block_ids": block_ids, "planes": pack(ids, plane_bits, block_ids)}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("first_doc", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                            ("plane_bits", pa.int32()), ("block_ids", pa.int32()), ("planes", pa.list_(pa.binary()))])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    doc_ids.append(doc)
                    encoded.append(ids + end)
                    held += len(encoded[-1]) // ID.itemsize
                    if held >= chunk_ids:
                        yield flush()
                        chunk, doc_ids, encoded, held = chunk + 1, [], [], 0
        if doc_ids:
            yield flush()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    texts = texts.repartitionByRange("id").sortWithinPartitions("id", "text") if sort else texts
    chunks = texts.mapInArrow(write, CHUNK_SCHEMA)
    chunks.write.option("compression", "none").parquet(os.path.join(path, "chunks"))
    written = docs.sparkSession.read.schema(CHUNK_SCHEMA).parquet(os.path.join(path, "chunks"))
    chunk_index(written).write.parquet(os.path.join(path, "index"))


def chunk_index(chunks: DataFrame) -> DataFrame:
    """Where each chunk starts in the corpus: totals of whole shards first, then of the chunks within a shard."""
    sizes = chunks.select("shard", "chunk", "first_doc", F.size("doc_ids").alias("n_docs"), "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("held"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = shards.select("shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("own", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(shards, "shard")
            .select("shard", "chunk", "first_doc", "n_docs", "n_ids", (F.col("before") + F.col("own")).alias("start")))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a shard folder: doc_id, ``start`` (tokens before it), ``n_tokens`` and ``ids`` (little-endian 32 bits)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                data = unpack(row["planes"], row["n_ids"], row["plane_bits"], row["block_ids"]).tobytes()
                ends = np.cumsum(np.array(row["n_tokens"], np.int64))
                starts = ends - row["n_tokens"]
                ids = [data[s * ID.itemsize:e * ID.itemsize] for s, e in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["n_tokens"], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(os.path.join(path, "chunks"))
    index = spark.read.parquet(os.path.join(path, "index")).select("shard", "chunk", "start")
    return chunks.join(index, ["shard", "chunk"]).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Replace the ids of each document by their unsigned CRC-32."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, sort: bool = True) -> DataFrame:
    """Write documents as token shards to the shared folder and read back their digests.

    ``sort`` is as in :func:`write_token_shards`.
    """
    path = scratch_path(docs.sparkSession, "token-shards")
    write_token_shards(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), sort=sort)
    return token_digests(read_token_shards(docs.sparkSession, path))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token shards of the whole table."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
