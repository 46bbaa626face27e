"""Find stretches of a text that repeat one sequence of words over and over.

A run is a stretch of words with smallest period q that is several times as
long as q and can't be extended without breaking the period.  Every run holds a
Lyndon root: the longest Lyndon word that starts there, in the order of words
or in its reverse.  So each word gives at most two candidates, and a candidate
is extended as far as it goes in both directions by longest common extensions.

Those come from two suffix trees, one of the text and one of its reversal, built
by Ukkonen's algorithm.  An Euler tour of a tree turns the lowest common
ancestor of two leaves into a range minimum, which a sparse table answers at
once, for all candidates of a text together.

A word that occurs less often than a run must repeat can't be part of one.
Such words cut a text into stretches before any tree is built, so ordinary prose
costs little more than being read, and no run is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_REPEATS = 4
# Rounds of cutting at rare words; more would only spare some work.
_ROUNDS = 20


def suffix_tree(words: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Ukkonen's suffix tree: the children of each node by first word, and each node's edge (start, end in ``words``).

    The last word must occur once.  Node 0 is the root; leaves have no children.
    """
    n = len(words)
    children, starts, ends, links = [{}], [0], [0], [0]
    node = edge = length = pending = 0
    for i, word in enumerate(words):
        pending += 1
        inner = 0  # the inner node made last, which still needs its suffix link
        while pending:
            if not length:
                edge = i
            child = children[node].get(words[edge])
            if child is None:
                children[node][words[edge]] = len(starts)
                children.append({})
                starts.append(i)
                ends.append(n)
                links.append(0)
                if inner:
                    links[inner] = node
                    inner = 0
            else:
                size = min(ends[child], i + 1) - starts[child]
                if length >= size:
                    node, edge, length = child, edge + size, length - size
                    continue
                at = starts[child] + length
                if words[at] == word:
                    length += 1
                    if inner:
                        links[inner] = node
                    break
                split, leaf = len(starts), len(starts) + 1
                children[node][words[edge]] = split
                children += [{words[at]: child, word: leaf}, {}]
                starts += [starts[child], i]
                ends += [at, n]
                links += [0, 0]
                starts[child] = at
                if inner:
                    links[inner] = split
                inner = split
            pending -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return children, starts, ends


class CommonPrefixes:
    """Longest common prefixes of suffixes in constant time, and the order of all suffixes."""

    def __init__(self, words: np.ndarray) -> None:
        """``words`` are numbers from 1."""
        n = len(words)
        children, starts, ends = suffix_tree([*words.tolist(), 0])
        # The tour visits the leaves in order; the depth at which it turns from one to the next is that of their common ancestor.
        order, turns, stack = [], [], [(0, 0, 0)]
        while stack:
            node, depth, turn = stack.pop()
            below = children[node]
            if below:
                depth += ends[node] - starts[node]
                first, *rest = sorted(below)
                stack += [(below[w], depth, depth) for w in reversed(rest)]
                stack.append((below[first], depth, turn))
            else:
                order.append(starts[node] - depth)
                turns.append(turn)
        self.rank = np.empty(n + 1, np.int64)
        self.rank[order] = np.arange(n + 1)
        self.minima = [np.array(turns, np.int32)]
        while (step := 1 << (len(self.minima) - 1)) * 2 <= n + 1:
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix lengths of the suffixes at ``a`` and at ``b``, which differ; the end of the text is a suffix too."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        return found


def _next_smaller(values: list[int]) -> list[int]:
    """For each value the place of the next smaller one after it, or the end."""
    found, open_ = [len(values)] * len(values), []
    for i, v in enumerate(values):
        while open_ and values[open_[-1]] > v:
            found[open_.pop()] = i
        open_.append(i)
    return found


def all_runs(words: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of every run of ``words``, which are numbers from 1; ``min_repeats`` is at least 2."""
    n = len(words)
    forward, backward = CommonPrefixes(words), CommonPrefixes(words[::-1])
    rank = forward.rank[:n]
    # The longest Lyndon word at a place ends before the next smaller suffix, or the next greater one in the reversed order.
    roots = [np.array(_next_smaller(r.tolist()), np.int64) for r in (rank, -rank)]
    start, after = np.tile(np.arange(n), 2), np.concatenate(roots)
    # A greater suffix that never comes leaves no Lyndon word; runs up to the end have their root in the plain order.
    whole = (after < n) | (np.arange(2 * n) < n)
    start, after = start[whole], after[whole]
    period = after - start
    right = forward(start, after)
    left = backward(n - start, n - after)
    start, length = start - left, period + left + right
    kept = length >= np.maximum(min_length, min_repeats * period)
    return np.unique(np.stack([start[kept], length[kept], period[kept]], axis=1), axis=0)


def _stretches(words: np.ndarray, min_length: int, times: int) -> Iterator[tuple[int, int]]:
    """Parts of a text outside of which no run can lie: each of their words occurs ``times`` times there."""
    todo = [(0, len(words), 0)]
    while todo:
        start, end, rounds = todo.pop()
        if end - start < min_length:
            continue
        part = words[start:end]
        if rounds:
            part = np.unique(part, return_inverse=True)[1]
        rare = np.flatnonzero(np.bincount(part)[part] < times)
        if not len(rare) or rounds == _ROUNDS:
            yield start, end
            continue
        cuts = np.concatenate([[-1], rare, [end - start]])
        long = np.flatnonzero(np.diff(cuts) > min_length)
        todo += [(start + int(cuts[k]) + 1, start + int(cuts[k + 1]), rounds + 1) for k in long]


def find_runs(words: list[bytes], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (start, length, period) by start, then period, of all runs of a text at least ``min_repeats`` periods long."""
    numbers: dict[bytes, int] = {}
    text = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found = [np.empty((0, 3), np.int64)]
    for start, end in _stretches(text, min_length, min_repeats):
        runs = all_runs(np.unique(text[start:end], return_inverse=True)[1] + 1, min_length, min_repeats)
        found.append(runs + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per input row: the id, ``runs`` and ``collapsed``, the text with each run cut to its first period.

    Words are separated by ASCII white space, and ``runs`` holds start (a word
    number from 0), length and period, by start and then period.  In
    ``collapsed`` one space joins the words that stay.  A null or blank text has
    no runs and collapses to the empty text.  Repeated rows and null ids are
    kept as they are, and other columns are ignored.  Memory grows with the
    longest stretch of repeated words, about 1 KB for each of them.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()  # of bytes: splits at ASCII white space only
                own = find_runs(words, min_length, min_repeats) if len(words) >= min_length else []
                if len(own):
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, own[:, 0] + own[:, 2], 1)
                    np.add.at(depth, own[:, 0] + own[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                runs.append([dict(zip(("start", "length", "period"), map(int, r))) for r in own])
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary())],
                                             ["id", "runs", "collapsed"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(scan, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_digests(found: DataFrame) -> DataFrame:
    """Replace the runs of each text by their number, the one that repeats most often, and digests.

    Of runs that repeat equally often the first counts, then that of the
    smallest period; without a run its four columns are null.
    """
    # Quotients of numbers below 2**26 are equal or differ as doubles too.
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"),
                                                              (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
                    (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
