"""Fingerprints, components and repeated passages against plain Python."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F
from welltide.llm import simhash as S
from welltide.llm.components import connected_components


def components(n, links):
    """Smallest reachable node of each node, by repeated relabelling."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)] + [(rng.randrange(90, 300), rng.randrange(90, 300)) for _ in range(90)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links + links[:5], "a long, b long")).collect()}
    root = components(300, links)
    assert got == {i: root[i] for i in range(300) if any(i in e and e[0] != e[1] for e in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_components(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away from here to there "
    texts = [None, "", " \n", "One", "one", "a b", "A\tb", "a\u00a0b c", "Éa é b c", base * 3, base * 3 + "x", base * 40, base * 40 + "tail", "a b " * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("print", F.lit("clash"))
    got = {r["doc_id"]: (int(r["f"], 16), r["component_id"]) for r in
           S.near_duplicates(docs).withColumn("f", S.hex_fingerprint("print")).collect()}
    prints = [expected_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert got == dict(enumerate(zip(prints, components(len(texts), links))))
    assert S.drop_near_duplicates(docs).columns == docs.columns


def test_one_row_of_each_group_stays_with_null_and_repeated_ids(spark):
    # Made-up words.
    rng = random.Random(9)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(5))
    docs = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, c), (2, c), (None, c), (3, e), (None, e), (None, None), (4, "")]
    kept = S.drop_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").withColumn("more", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "more"]
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(map(str, [(None, a), (None, b), (1, c), (1, d), (3, e), (4, "")]))


def test_crowded_blocks_link_the_same_fingerprints(spark, monkeypatch):
    rng, prints = random.Random(3), set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(25)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 2]
    root = components(len(prints), links)
    linked = {i for e in links for i in e}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    for compared in (S.COMPARED, 3):
        monkeypatch.setattr(S, "COMPARED", compared)
        got = {r["node"]: r["root"] for r in connected_components(S.close_pairs(table)).collect()}
        assert got == {prints[i]: prints[root[i]] for i in linked}
