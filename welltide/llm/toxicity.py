"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, and a passage the
mean of its words, where a repeated word counts as nothing after the first time
and a few neutral words are added to steady short texts; a softmax over that mean gives the probability that the
passage is toxic.  Vectors and softmax are trained together.  As misspelt words
keep most of their n-grams, they keep most of their vector.  A document scores
as its most toxic passage, so a long text does not hide a short insult.

Training takes a bounded sample of labelled passages to the driver.  Scoring
only needs one number per n-gram bucket, the part of its vector that the
softmax looks at.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 17
NGRAMS = (3, 4, 5)
DIMENSIONS = 4
PASSAGE_WORDS = 200
NEUTRAL_WORDS = 20
# Most documents and passages of each label that training takes: about 20 MB of text.
SAMPLE_DOCUMENTS = 4000
SAMPLE_PASSAGES = 6000
STEPS = 200
BATCH = 256
RATE = 0.05
DECAY = 0.1
THRESHOLD = 0.7
SEED = 7
# Distinct words whose score a task remembers.
CACHED_WORDS = 400_000


class Model(NamedTuple):
    """What each n-gram bucket adds to the log-odds of a passage, and where these start."""
    weights: np.ndarray
    bias: float


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all words, marked at both ends, and the word each belongs to."""
    text = np.frombuffer(("<" + "><".join(words) + ">").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text))
    buckets, owners = [], []
    for n in NGRAMS:
        whole = np.flatnonzero(left >= n)
        value = np.full(len(whole), n, np.uint64)
        for i in range(n):
            value = (value ^ text[whole + i]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        buckets.append((value % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(word[whole])
    return np.concatenate(buckets), np.concatenate(owners)


def passage_starts(n_words: int, most: int = PASSAGE_WORDS) -> np.ndarray:
    """First words of equal passages of at most ``most`` words."""
    passages = max(1, -(-n_words // most))
    return np.arange(passages) * n_words // passages


def _mean(values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Mean of the rows of each owner."""
    sums = np.stack([np.bincount(owners, column, n) for column in values.T], axis=1)
    return sums / np.maximum(np.bincount(owners, minlength=n), 1)[:, None]


def _bag(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of a passage and the share of each in its mean."""
    buckets, word = subwords(list(dict.fromkeys(words)))
    used, compact = np.unique(buckets, return_inverse=True)
    shares = np.bincount(compact, (1 / np.bincount(word))[word] / (len(words) + NEUTRAL_WORDS))
    return used.astype(np.int32), shares.astype(np.float32)


def train(passages: list[str], toxic: np.ndarray, steps: int = STEPS, seed: int = SEED) -> Model:
    """Fit n-gram vectors and softmax together with Adam on small batches.

    Without passages of both labels there is nothing to tell apart; all texts
    then get the share of toxic passages as their score.
    """
    if len(passages) == 0 or toxic.min() == toxic.max():
        share = (toxic.sum() + 1) / (len(toxic) + 2) if len(toxic) else 0.5
        return Model(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    bags = [_bag(p.split()) for p in passages]
    sizes = np.array([len(b) for b, _ in bags])
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    queue = np.empty(0, np.int64)
    for step in range(1, steps + 1):
        if len(queue) < min(BATCH, len(passages)):
            queue = np.concatenate([queue, rng.permutation(len(passages))])
        chosen, queue = queue[:BATCH], queue[BATCH:]
        used, compact = np.unique(np.concatenate([bags[i][0] for i in chosen]), return_inverse=True)
        shares = np.concatenate([bags[i][1] for i in chosen])
        owner = np.repeat(np.arange(len(chosen)), sizes[chosen])
        vectors, softmax, bias = params
        own = vectors[used]
        hidden = np.stack([np.bincount(owner, shares * column[compact], len(chosen)) for column in own.T], axis=1)
        logits = hidden @ softmax + bias
        error = np.exp(logits - logits.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(chosen)), toxic[chosen]] -= 1
        error /= len(chosen)
        back = np.stack([np.bincount(compact, shares * column[owner], len(used)) for column in (error @ softmax.T).T], axis=1)
        for value, (mean, square), gradient, rows in zip(
                params, moments, (back, hidden.T @ error, error.sum(0)), (used, slice(None), slice(None))):
            mean[rows] = 0.9 * mean[rows] + 0.1 * gradient
            square[rows] = 0.99 * square[rows] + 0.01 * gradient ** 2
            value[rows] *= 1 - RATE * DECAY
            value[rows] -= RATE * (mean[rows] / (1 - 0.9 ** step)) / (np.sqrt(square[rows] / (1 - 0.99 ** step)) + 1e-8)
    vectors, softmax, bias = params
    return Model(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


class Scorer:
    """Scores texts with a model and remembers what each word adds."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            buckets, word = subwords(part)
            self.known.update(zip(part, _mean(self.model.weights[buckets, None], word, len(part))[:, 0].tolist()))

    def score(self, text: str) -> float:
        words = text.lower().split()
        distinct = set(words)
        if not distinct <= self.known.keys():
            self._learn(distinct)
        ends = [*passage_starts(len(words)).tolist(), len(words)]
        odds = self.model.bias + max(sum(map(self.known.__getitem__, set(words[a:b]))) / (b - a + NEUTRAL_WORDS)
                                     for a, b in zip(ends, ends[1:]))
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def sample_passages(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    documents: int = SAMPLE_DOCUMENTS, passages: int = SAMPLE_PASSAGES) -> tuple[list[str], np.ndarray]:
    """Passages of labelled documents, at most ``passages`` of each label, from at most ``documents`` documents each.

    ``labels`` has the id and toxic (0 or 1).  The choice depends on hashes
    only, so it is the same in each run.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.lower().split()
                ends = [*passage_starts(len(words)).tolist(), len(words)]
                parts = [" ".join(words[a:b]) for a, b in zip(ends, ends[1:]) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(parts), pa.int32()), pa.array(parts, pa.string())],
                                                 ["toxic", "passage"])

    known = labels.select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("_id"), "_id").limit(documents) for y in (0, 1)]
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    parts = (texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "_id").select("toxic", "text")
             .mapInArrow(split, "toxic int, passage string"))
    rows = [r for y in (0, 1) for r in parts.where(F.col("toxic") == y).orderBy(F.xxhash64("passage"), "passage")
            .limit(passages).collect()]
    return [r["passage"] for r in rows], np.array([r["toxic"] for r in rows], np.int64)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``score``, from 0 to 1.  Null and blank texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = [scorer.score(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {kind}, score double").withColumnRenamed("id", id_col)


def held_out(id_col: Column | str) -> Column:
    """Whether a document's label is kept from training, for evaluation."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of the labels that are not held out."""
    return train(*sample_passages(docs, labels.where(~held_out("doc_id"))))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents that score below ``threshold``, with all their columns.

    Each row is judged by its own text, so rows without an id or with the same
    one are kept or dropped each for itself.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(*sample_passages(docs, labels.where(~held_out("doc_id")), id_col, text_col)))
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model.value)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(t.as_py() or "") < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, train_on(docs, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
