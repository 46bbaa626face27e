"""Exact duplicates and URL rules against plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from welltide.llm.exact_dedup import bucket_directory, exact_duplicates
from welltide.llm.url_filter import DEFAULT_RULES, judge_urls

TEXTS = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, "a "), (7, "é" * 5000), (8, "é" * 5000), (9, "a"), (9, "a")]


@pytest.mark.parametrize("hash_of", [F.xxhash64, lambda c: F.length(c) % 3], ids=["hash", "colliding hash"])
def test_equal_texts_are_grouped_and_the_largest_id_stays(spark, hash_of):
    docs = spark.createDataFrame([(i, t, 0, 1) for i, t in TEXTS], "doc_id long, text string, hash int, keep_id int")
    groups = defaultdict(list)
    for i, t in TEXTS:
        groups[t or ""].append(i)
    expected = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                       hashlib.sha256((t or "").encode()).hexdigest()) for i, t in TEXTS)
    assert sorted(map(tuple, exact_duplicates(docs, hash_of=hash_of).collect())) == expected


def test_no_rows_give_no_groups(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_buckets_split_until_they_hold_few_enough_keys(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("hash"))
    directory = bucket_directory(keys, bucket_keys=100)
    held = (keys.withColumn("prefix", F.shiftrightunsigned("hash", 48)).join(directory, "prefix")
            .groupBy("bucket", "depth").count().collect())
    assert sum(r["count"] for r in held) == 4000 and max(r["count"] for r in held) <= 100
    assert len({r["bucket"] for r in held}) == len(held) > 40


def expected_verdict(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end].translate({c: c + 32 for c in range(65, 91)}), rest[end:]
        path = path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fits = [(len(h + p), h + p, a) for a, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits) if fits else (0, None, default)
    return host, path, best[1], best[2]


def test_longest_fitting_rule_decides(spark):
    rules = DEFAULT_RULES + [("block", "example.net", "/en/private"), ("allow", "shop.example.com", "/"), ("block", "example.com", "/"),
                             ("block", "exam", "")]
    urls = [None, "", "no scheme", "http://", "http://NET/", "http://a.net", "http://a.net/x", "https://example.net/en/a",
            "https://w.Example.net/en/private/b?q#f", "http://notexample.net/en/", "http://example.com/de/1", "http://example.com/d",
            "http://shop.example.com/de/", "http://x.shop.example.com/", "http://b.org/fr/x", "http://b.org/en?x=/fr/", "http://a.exam", "http://b.example", "x://y://z.net/",
            "http://éa.org/fr/\n", "http://a..net/", "http://b.org/fr/x"]
    pages = spark.createDataFrame([(i // 2, u, "k") for i, u in enumerate(urls * 2)], "page_id long, url string, key string")
    table = spark.createDataFrame(rules, "action string, host string, path string")
    got = sorted(map(repr, map(tuple, judge_urls(pages, table, sweeps=3).collect())))
    assert got == sorted(repr((i // 2, *expected_verdict(u, rules))) for i, u in enumerate(urls * 2))
