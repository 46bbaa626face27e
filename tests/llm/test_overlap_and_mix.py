"""Benchmark overlap and source mixing against plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from welltide.llm import decontamination
from welltide.llm.decontamination import benchmark_overlap, remove_contaminated
from welltide.llm.mixing import REPEATS, SHARE, WEIGHTS, mix_documents, mix_plan

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected_overlap(text, items, n=10):
    own, hit, found = words(text), set(), set()
    for item, said in items:
        theirs = words(said)
        for s in range(max(1, len(theirs) - n + 1)) if theirs else ():
            window = theirs[s:s + n]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast", [decontamination.MAX_BROADCAST_WINDOWS, 0])
def test_words_inside_benchmark_windows(spark, sf0001, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast)
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text")
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).collect()]
    items += [(100, "Short one"), (101, None), (102, "--"), (103, "É a b c d e f g h i j"), (104, "one")]
    extra = [(None, "one"), (-8, "one"), (-8, "one"), (-1, None), (-2, ""), (-3, "a SHORT, one"), (-4, "é a b c d e f g h i j"), (-5, "É a-b c d e f g h i j É a b c d e f g h i"),
             (-6, ".short one short one."), (-7, "short\none " * 3000)]
    docs = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    found = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert got == {r["doc_id"]: expected_overlap(r["text"], items) for r in docs.collect()}
    assert sum(n > 0 for _, n, _ in got.values()) > 4


def test_only_contaminated_documents_go(spark):
    docs = spark.createDataFrame([(1, "one two three", "x"), (1, "other", "y"), (2, None, "z"), (2, None, "z")],
                                 "doc_id long, text string, anchor string")
    kept = remove_contaminated(docs, spark.createDataFrame([(1, "Two three")], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "other", "y"), (2, None, "z"), (2, None, "z")]
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert remove_contaminated(docs, nothing).count() == 4 and remove_contaminated(docs.limit(0), nothing).count() == 0


def expected_targets(sizes):
    """Share by weight; cut off what is too much and share it again until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    left, full = SHARE * sum(sizes.values()), {}
    while True:
        rest = {s: left * w / sum(weight[o] for o in order if o not in full) for s, w in weight.items() if s not in full}
        over = {s for s, t in rest.items() if t > REPEATS * sizes[s]}
        if not over:
            return full | rest
        full |= {s: REPEATS * sizes[s] for s in over}
        left = SHARE * sum(sizes.values()) - sum(full.values())


def test_each_source_comes_near_its_target(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text", "source")
    hot = spark.range(3000).select((F.col("id") + 10_000).alias("doc_id"), F.lit("a b c").alias("text"), F.lit("hot").alias("source"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "w " * 500, None), (-3, "", "empty")], docs.schema)
    docs = docs.unionByName(hot).unionByName(odd)
    plan = mix_plan(docs).cache()
    rows = plan.collect()
    sizes, taken, largest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        target[r["source"]] = r["target"]
    expected = expected_targets(sizes)
    assert len(rows) == docs.count() and all(0 <= r["copies"] <= REPEATS for r in rows)
    assert all(abs(target[s] - expected[s]) < 1e-6 * (1 + expected[s]) for s in expected)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in expected), (taken, target)
    again = {(r["doc_id"], r["copies"]) for r in mix_plan(docs.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in rows}
    assert mix_documents(docs).count() == sum(r["copies"] for r in rows)
    assert mix_documents(docs).columns == docs.columns and mix_documents(docs.limit(0)).count() == 0
