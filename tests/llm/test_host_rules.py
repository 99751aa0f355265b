"""Text counts and host verdicts against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.llm.host_rules import host_rates, judge_by_host
from loglens.llm.queries import host_quality

SCHEMA = "doc_id bigint, source string, text string, kept string"
ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), len("".join(words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_counts_match_plain_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a\x0bb c", "é 😀   $#", "x\n\nx\n x\nx", "the " * 30_000, "y" * 100_000, "a b c d e f g h " * 2, "a " * 8, "a " * 9]
    texts += ["".join(rng.choice(["a", "b", "c d e f g h i j k ", "\n", " ", " ", "<", "é"]) for _ in range(rng.randrange(200))) for _ in range(200)]
    docs = spark.createDataFrame([(i, "s", t, "") for i, t in enumerate(texts)], SCHEMA)
    found = judge_by_host(docs, limit=1.0)
    assert found.columns == ["doc_id", "source", "text", *ADDED, "base_failed", "host_rate", "kept"]
    for r in found.collect():
        want = plain_counts(texts[r.doc_id])
        assert tuple(r[c] for c in ADDED) == want and r.text == texts[r.doc_id]
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) == (not r.kept)


def test_whole_hosts_are_rejected(spark):
    good, poor = " ".join(f"word{i}" for i in range(40)), "too short"
    rows = [("good", good)] * 97 + [("good", poor)] * 3 + [("bad", good)] * 10 + [("bad", poor)] * 90 + [("new", poor), (None, good), (None, poor)]
    rows += [(f"s{i}", text) for i in range(30) for text in [good] * 20]
    docs = spark.createDataFrame([(i, s, t, "") for i, (s, t) in enumerate(rows)], SCHEMA)
    found = judge_by_host(docs, keep_text=False)
    kept = {tuple(r) for r in found.groupBy("source", "base_failed").agg(F.min("kept"), F.max("kept")).collect()}
    assert {("good", False, True, True), ("good", True, False, False), ("bad", False, False, False), (None, False, True, True)} <= kept
    rates = {r.source: r.host_rate for r in found.dropDuplicates(["source"]).collect()}
    assert "text" not in found.columns and rates[None] is None
    assert 0.03 < rates["good"] < 0.05 and 0.8 < rates["bad"] < 0.9 and 94 / 801 < rates["new"] < 1
    assert judge_by_host(docs.limit(0)).count() == 0


def test_hosts_that_differ_by_chance_share_one_rate(spark):
    hosts = spark.createDataFrame([("a", 100, 10), ("b", 100, 11), ("c", 10, 1)], "host string, docs bigint, failed bigint")
    assert [r.rate for r in host_rates(hosts).collect()] == [pytest.approx(22 / 210)] * 3
    assert [r.rate for r in host_rates(hosts.withColumn("failed", F.lit(0))).collect()] == [0.0] * 3


def test_stored_documents(spark, small_tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    rows = host_quality(spark, small_tables).collect()
    assert len(rows) == len(texts) and all(tuple(r[c] for c in ADDED) == plain_counts(texts[r.doc_id]) for r in rows)
