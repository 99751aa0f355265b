"""Joined CRCs, weights and draws against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loglens.llm.queries import documents_like_benchmark
from loglens.llm.word_codes import WordScanner, draw_like_target, join_crcs

SCHEMA = "doc_id bigint, text string, rank string"


def plain_draw(docs, target, percent=5, least=20, buckets=10_000):
    """doc_id, n_features, weight, score and rank of every document."""

    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    found = {i: features(text) for i, text in docs}
    ours, theirs = (Counter(b for own in lists for b in own) for lists in ([f for _, f in found.values()], [features(t)[1] for t in target]))
    s, t = sum(ours.values()), sum(theirs.values())
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * (s + buckets) / ((ours[b] + 1) * (t + buckets))))
    rows = []
    for i, (n, own) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        rows.append((i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-score, i) for i, n, _, _, score in rows if n >= least)
    ranks = {i: at + 1 for at, (_, i) in enumerate(able[: percent * len(able) // 100])}
    return {(i, n, weight, score, ranks.get(i)) for i, _, n, weight, score in rows}


def test_joined_crcs():
    rng = random.Random(6)
    pairs = [(rng.randbytes(rng.randrange(9)), rng.randbytes(rng.choice([0, 1, 2, 63, 5000]))) for _ in range(50)]
    crcs = [np.array([zlib.crc32(p[side]) for p in pairs], np.uint32) for side in (0, 1)]
    joined = join_crcs(*crcs, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_scanner_finds_words_it_has_and_has_not_learned():
    scanner, rng = WordScanner(most_words=3000), random.Random(7)
    for _ in range(12):
        words = [f"w{rng.randrange(1500)}" for _ in range(3000)] + [f"x{rng.random()}" for _ in range(200)]
        ends = np.cumsum([len(w) + 1 for w in words])
        found = scanner.scan(" " + " ".join(words) + " ", ends - [len(w) for w in words], ends)
        assert found.tolist() == [zlib.crc32(w.encode()) | len(w) << 32 for w in words]


def test_draws_match_plain_draws(spark):
    rng = random.Random(8)
    some = lambda words: " ".join(rng.choice(words) for _ in range(rng.randrange(60)))
    docs = [None, "", " ,;", "One", "É é-ß 漢字 x", "z" * 100_000, "the " * 30_000, "a b"] + [some(["ab", "CD", "é", "x9", "of", "-", "to"]) for _ in range(400)]
    docs = list(enumerate(docs))
    target = [some(["of", "to", "é"]) for _ in range(30)] + [None]
    left = spark.createDataFrame([(*d, "old") for d in docs], SCHEMA).repartition(7)
    right = spark.createDataFrame([(t,) for t in target], "text string")
    found = draw_like_target(left, right)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = plain_draw(docs, target)
    assert {tuple(r) for r in found.collect()} == want
    drawn = {i: text for (i, text) in docs if i in {r[0] for r in want if r[4]}}
    assert len(drawn) == 5 * found.where("n_features >= 57").count() // 100
    assert draw_like_target(left.limit(0), right).count() == 0
    repeated = left.withColumn("doc_id", F.lit(None).cast("bigint"))
    assert draw_like_target(repeated, right.limit(0)).where("rank is not null").count() == len(drawn)


def test_stored_documents(spark, small_tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()]
    assert {tuple(r) for r in documents_like_benchmark(spark, small_tables).collect()} == plain_draw(docs, target)
