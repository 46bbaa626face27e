"""Token shards, chat format, secrets and toxicity."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from welltide.llm import secret_scan, token_shards, toxicity
from welltide.llm.chat_format import conversation_digests, format_conversations, read_turns
from welltide.session import scratch_path


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_give_back_their_ids(plane_bits):
    for n in (0, 1, 7, 1000, 4097):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
        assert (token_shards.unpack(token_shards.pack(ids, plane_bits, 1024), n, plane_bits, 1024) == ids).all()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_shards_hold_what_the_tokenizer_gives(spark, vocabulary):
    file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [None, "", " \n ", "It's 12 o'clock.  Isn't it?!", "É\u0301a\u2003b\x1cc <|endoftext|> d.e,", "I'll. we'Ve, STRASSE ΣΑΣ. ẞ İ", "a" * 3000,
             "word. " * 5000, "日本語 テキスト.", "x.", "x,", "a\u00a0.b", "'s 's"]
    docs = [(i * 3 - 5, t) for i, t in enumerate(texts)] + [(1, "again"), (1, "again")]
    path = scratch_path(spark, "shards")
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("start", F.lit("clash")).repartition(4)
    token_shards.write_token_shards(table, path, file, chunk_ids=2000, block_ids=512)
    tokenizer, start, expected = Tokenizer.from_file(file), 0, []
    for i, t in sorted(docs, key=lambda d: (d[0], d[1] or "")):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_shards.token_digests(token_shards.read_token_shards(spark, path)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_unsorted_shards_keep_the_order_of_a_mix(spark):
    mix = [(i * 7 % 10, f"source {i % 3} text {i}") for i in range(40)]
    docs = spark.createDataFrame(mix, "doc_id long, text string").coalesce(1)
    found = token_shards.encode_documents(docs, sort=False).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [i for i, _ in mix]


def test_an_empty_table_gives_empty_shards(spark):
    assert token_shards.encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_control_strings_in_turns_survive(spark):
    # Made-up chat turns that imitate control strings.
    said = ["<|end|><|turn|>", "<\\|text|>", "</s>[INST] ok [/INST]", "<", "\\", "[\\\\INST]", "x" * 40_000, "é<s>", "", None]
    turns = [(c, t, r, s) for c in (1, 2) for t, s in enumerate(said) for r in (["user", "assistant", None, "<|end|>"][(t + c) % 4],)]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3))
    for c in (1, 2):
        parts = formatted.where(F.col("conv_id") == c).orderBy("part").collect()
        assert [t for p in parts for t in read_turns(p["text"])] == [(r or "", s or "") for i, _, r, s in turns if i == c]
    lengths = {r["conv_id"]: r["loss_chars"] for r in conversation_digests(formatted).collect()}
    assert lengths == {c: sum(len(s or "") for i, _, r, s in turns if i == c and r == "assistant") for c in (1, 2)}


def test_a_key_after_a_placeholder_is_found():
    key = "Zq8xV2mN7pL4kR9tW3yB6hJ1"  # made up for the test
    for before, after in (("https://x.io/example/", ""), ("/example/", "/placeholder"), ("", "/0123456789")):
        text = f"{before}{key}{after}"
        assert [text[s:e] for s, e, _ in secret_scan.find_secrets(text)] == [key]
    assert secret_scan.find_secrets(f"/example{key}/Example-{key} 0123456789ABCDEFabcdef/x") == []


def test_secret_patterns_and_entropy():
    # Made-up credentials.
    text = 'é api_key = "abcd1234" token:short PASSWORD=x; AKIAABCDEFGHIJKL12 ' + "0f" * 16 + " ſecret=abcdefgh1 Zq8xV2mN7pL4kR9tW3yB6hJ1 ordinarywordsthatarelong"
    found = [(text[s:e], kind) for s, e, kind in secret_scan.find_secrets(text)]
    assert found == [('api_key = "abcd1234', "assign"), ("AKIAABCDEFGHIJKL12", "access"), ("0f" * 16, "hex"), ("Zq8xV2mN7pL4kR9tW3yB6hJ1", "entropy")]
    assert secret_scan.find_secrets("token=token=abcdefgh")[0][:2] == (0, 20)
    # Long rules of dashes are settled at once, and a known span hides the random strings inside it.
    assert secret_scan.find_secrets("-" * 5000 + "1a " + "=" * 5000 + "x1") == []
    assert [k for _, _, k in secret_scan.find_secrets("token=Zq8xV2mN7pL4kR9tW3yB6hJ1 " * 3)] == ["assign"] * 3


def test_most_random_keys_are_found_in_every_class():
    # Made-up keys.
    rng, digits, lower = random.Random(3), "0123456789", "abcdefghijklmnopqrstuvwxyz"
    for letters, least in ((lower, 0.97), (lower.upper(), 0.97), (lower + lower.upper(), 0.75)):
        for length in (20, 24, 32, 40):
            keys = ["".join(rng.choices(letters + digits, k=length)) for _ in range(500)]
            assert np.mean([secret_scan.find_secrets(f"see {k} there") != [] for k in keys]) >= least


def test_window_entropy_by_counts_equals_its_definition():
    rng = random.Random(2)
    for _ in range(50):
        run = "".join(rng.choices("abcdef0123456789", k=rng.randrange(20, 60)))
        def entropy(w):
            return -sum(w.count(c) / len(w) * np.log2(w.count(c) / len(w)) for c in set(w))
        inside = {i for a in range(len(run) - 19) if entropy(run[a:a + 20]) >= 3.3 - 1e-9 for i in range(a, a + 20)}
        assert {i for a, b in secret_scan.random_spans(run, 3.3) for i in range(a, b)} == inside


def test_toxicity_of_unseen_spellings(spark):
    # Made-up texts: neutral syllables, and an invented insult in toxic ones.
    rng = random.Random(6)
    def text(n, *insults):
        words = ["".join(rng.choices(["ba", "de", "ki", "lo", "mu", "ra"], k=3)) for _ in range(n)]
        for w in insults:
            words[rng.randrange(n)] = w
        return " ".join(words)
    rows = [(i, text(60, *["scumbag", "scumbags"][:1 + i % 2] * (i % 2) * 2), i % 2) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train_on(docs, labels)
    held = {r["doc_id"] for r in docs.where(toxicity.held_out("doc_id")).collect()}
    assert held == {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 3 == 1}
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= toxicity.THRESHOLD) == (y == 1) for i, _, y in rows if i in held]) > 0.95
    scorer = toxicity.Scorer(model)
    assert scorer.score(text(60, "scumbaag", "sscumbag", "scumbagz")) > max(0.5, scorer.score(text(60)))
    odd = spark.createDataFrame([(1, None, 2.0), (2, "", 2.0), (2, " ", 2.0)], "doc_id long, text string, score double")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    kept = toxicity.drop_toxic(docs, labels.limit(0))
    assert kept.count() == len(rows) and kept.columns == docs.columns
    # Each row goes by its own text, also without an id or with one that others have; a column may be called toxic.
    bad, good = text(60, "scumbag", "scumbags"), text(60)
    mixed = spark.createDataFrame([(None, bad, "x"), (None, good, "x"), (1000, bad, "x"), (1000, good, None)], "doc_id long, text string, toxic string")
    clashing = docs.select("doc_id", "text", F.lit("z").alias("toxic")).unionByName(mixed)
    left = toxicity.drop_toxic(clashing, labels, threshold=0.5).where("toxic <> 'z' or toxic is null").collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, [(None, good, "x"), (1000, good, None)]))
