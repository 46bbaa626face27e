"""Runs of repeated words against their definition."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from welltide.llm.periodic_runs import CommonPrefixes, all_runs, find_runs, periodic_runs, run_digests


def plain_runs(words, min_length=6, min_repeats=4):
    """Maximal stretches of each period, without those of a smaller one."""
    n, found = len(words), {}
    for q in range(1, n // min_repeats + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(min_length, min_repeats * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def made_up_texts(seed, n):
    """Random words with repeated blocks pasted in."""
    rng = random.Random(seed)
    for _ in range(n):
        words = []
        while len(words) < rng.randrange(5, 90):
            block = [rng.choice("abc") for _ in range(rng.randrange(1, 7))]
            words += (block * 12)[:rng.randrange(1, 6 * len(block) + 1)]
        yield words


def test_runs_equal_their_definition():
    for words in [*made_up_texts(1, 600), ["a"] * 5, ["a"] * 6, ["a"] * 50, list("ab" * 4), list("ab" * 20 + "b"), list("aab" * 9 + "aab")]:
        assert list(map(tuple, find_runs([w.encode() for w in words]).tolist())) == plain_runs(words), words


def test_candidates_alone_give_all_runs_of_two_periods():
    for words in made_up_texts(2, 300):
        numbers = np.array([ord(w) - 96 for w in words])
        assert sorted(map(tuple, all_runs(numbers, 2, 2).tolist())) == plain_runs(words, 2, 2), words


def test_common_prefixes_equal_a_plain_comparison():
    rng = random.Random(3)
    for n in (1, 2, 3, 40):
        words = np.array([rng.randrange(1, 3) for _ in range(n)])
        a, b = np.array([(i, j) for i in range(n + 1) for j in range(n + 1) if i != j]).T
        plain = [next(k for k in range(n + 1) if max(i, j) + k == n or words[i + k] != words[j + k]) for i, j in zip(a, b)]
        assert CommonPrefixes(words)(a, b).tolist() == plain


TEXTS = [None, "", " \n", "one", "a b " * 3, "x a b\ta b\x0ba b  a b a y", "no no no no no no", "a\xa0a " * 7, "é ü " * 50_000 + "end",
         "a a a a a a b b b b b b"]


@pytest.mark.parametrize("repeats", [1, 2])
def test_digests_tell_the_most_repeated_run_and_what_stays(spark, repeats):
    docs = spark.createDataFrame([(i if i else None, t, 1, "x") for i, t in enumerate(TEXTS)] * repeats,
                                 "doc_id long, text string, runs int, period string")
    expected = []
    for i, t in enumerate(TEXTS):
        words = [w.decode() for w in (t or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1000 else [(0, 100_000, 2)]
        s, length, q = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        dropped = {k for a, b, c in runs for k in range(a + c, a + b)}
        texts = "".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(w for k, w in enumerate(words) if k not in dropped)
        expected.append((i or None, len(runs), s, length, q, runs and 1000 * length // q or None, *(hashlib.sha256(x.encode()).hexdigest() for x in texts)))
    assert sorted(map(repr, map(tuple, run_digests(periodic_runs(docs)).collect()))) == sorted(map(repr, expected * repeats))


def test_no_rows_have_no_runs(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
