"""Find credentials in texts: known forms by pattern, unknown ones by entropy.

Strings of key-like characters are candidates.  Within a candidate, each run of
one character class is searched with a sliding window whose Shannon entropy is
kept up to date by counts: a step changes two of them.  Windows above the
class's limit are joined to one span, unless the candidate is on the allow list.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds of known credentials: pattern, the group that holds the value and how long that must be.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
ENTROPY = "entropy"
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes and the bits per character above which a window looks random.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]{%d,}" % WINDOW), 3.0),
    (re.compile(r"[0-9a-z]{%d,}" % WINDOW), 3.4),
    (re.compile(r"[0-9A-Z]{%d,}" % WINDOW), 3.4),
    (re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW), 3.9),
)
# Long strings that are no secrets: words without a digit, UUIDs, paths of words and numbers.
# Each takes time in proportion to the string, which can be very long.
ALLOWED = (
    re.compile(r"[^0-9]*"),
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]))[^+]*"),
)
# What marks a made-up value; only the part of a path that holds it is left out, as a real key may follow.
PLACEHOLDERS = ("example", "placeholder", "0123456789", "abcdefgh")
_TERM = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def random_spans(run: str, limit: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Joined windows of ``run`` whose entropy is at least ``limit`` bits per character."""
    counts = Counter(run[:window])
    # The entropy of a window is log2(n) - sum(c * log2(c)) / n over its character counts c.
    total, most = sum(_TERM[c] for c in counts.values()), window * (math.log2(window) - limit)
    start = end = None
    for at in range(len(run) - window + 1):
        if at:
            gone, new = run[at - 1], run[at + window - 1]
            total += _TERM[counts[gone] - 1] - _TERM[counts[gone]]
            counts[gone] -= 1
            total += _TERM[counts[new] + 1] - _TERM[counts[new]]
            counts[new] += 1
        if total <= most + 1e-9:
            if start is not None and at > end:
                yield start, end
                start = None
            start, end = at if start is None else start, at + window
    if start is not None:
        yield start, end


def candidates(text: str) -> Iterator[tuple[int, str]]:
    """Starts and texts of key-like strings, split where a part between slashes is a placeholder."""
    for found in CANDIDATE.finditer(text):
        lowered = found[0].lower()
        if not any(p in lowered for p in PLACEHOLDERS):
            yield found.start(), found[0]
            continue
        at = start = 0
        for part in lowered.split("/"):
            if any(p in part for p in PLACEHOLDERS):
                yield found.start() + start, found[0][start:max(start, at - 1)]
                start = at + len(part) + 1
            at += len(part) + 1
        yield found.start() + start, found[0][start:]


def find_secrets(text: str, allowed: Sequence[re.Pattern] = ALLOWED) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, end exclusive, by start and then kind as listed."""
    found = [(m.start(), m.end(), kind) for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = sorted((start, end) for start, end, _ in found)
    # The furthest end of all known spans up to each one tells whether one of them covers a new span.
    furthest = list(accumulate((end for _, end in known), max))
    for at, candidate in candidates(text):
        if len(candidate) < WINDOW or any(a.fullmatch(candidate) for a in allowed):
            continue
        spans = {(at + run.start() + s, at + run.start() + e)
                 for pattern, limit in CLASSES for run in pattern.finditer(candidate) for s, e in random_spans(run[0], limit)}
        last = -1
        for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
            before = bisect_right(known, (start, math.inf))
            if end > last and not (before and end <= furthest[before - 1]):
                found.append((start, end, ENTROPY))
                last = end
    rank = {kind: i for i, kind in enumerate([*PATTERNS, ENTROPY])}
    return sorted(found, key=lambda s: (s[0], rank[s[2]], s[1]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``, an array of start, end and kind.

    A null text is empty.  Rows without a secret have an empty array; repeated
    rows are scanned each for itself, and other columns are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["id", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(scan, f"id {kind}, spans array<struct<start: long, end: long, kind: string>>")
    return found.withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of known forms, a digest of their spans, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts,
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != ENTROPY)), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
