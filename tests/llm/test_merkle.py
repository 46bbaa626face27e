"""The manifest against a plain Merkle tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from welltide.llm.merkle import dataset_manifest, folded_root, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, at int, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes, fanout=3):
    """Root and, for each node, its siblings level by level."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for own in owners[k]:
                    proofs[own] += [nodes[j] for j in run if j != k]
        owners = [[o for k in run for o in owners[k]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([leaf(r) for r in groups[s]]) for s in names}
    root, upper = tree([built[s][0] for s in names])
    return sorted(repr((r[0], leaf(r), built[s][0], root, sha("".join(p + upper[i]))))
                  for i, s in enumerate(names) for r, p in zip(groups[s], built[s][1]))


def rows_of(sizes):
    rows = [(10 * i + k, source, "en", i, f"text {i}\né", "x", 1, "y") for k, (source, n) in enumerate(sizes) for i in range(n)]
    return rows


@pytest.mark.parametrize("rows", [
    rows_of([("a", 1)]),
    rows_of([("a", 4), (None, 3), ("", 1), ("B", 10), ("é", 28), ("z", 2)]),
    rows_of([(f"s{i}", 1) for i in range(5)]),
    [(None, None, None, None, None, None, None, None), (None, None, None, None, "", None, None, None),
     (7, "a", "en", 1, "b", None, 2, None), (7, "a", "en", 1, "b", None, 2, None), (7, "a", "de", 1, "x" * 100_000, None, 2, None)],
], ids=["one row", "groups of many sizes", "groups of one", "nulls, repeated rows and a long text"])
def test_manifest_equals_a_plain_tree(spark, rows):
    found = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = found.withColumn("folded", folded_root(F.col("leaf"), F.col("siblings"))).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof"), "folded").collect()
    assert sorted(repr(tuple(r)[:5]) for r in found) == expected(rows)
    assert all(r["folded"] == r["root"] for r in found)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame(rows_of([("a", 5), ("b", 1)]), SCHEMA)
    found = dataset_manifest(docs, keep={"other": F.sha2(F.lit("another row"), 256)})
    assert not found.where(folded_root(F.col("other"), F.col("siblings")) == F.col("root")).count()


def test_an_empty_table_has_an_empty_manifest(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
