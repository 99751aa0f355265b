"""Word-for-word passages found by suffix search, against a plain scan of all windows."""

from __future__ import annotations

import random
import re

from loglens.llm.decontaminate import find_passages, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(text, items, size):
    doc, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(size, len(item))
        spots = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1) if n else ():
            if tuple(doc[i : i + n]) in spots:
                hit |= set(range(i, i + n))
                if item_id is not None:
                    ids.add(str(item_id))
    return len(doc), len(hit), sorted(ids)


def made_up_rows():
    """Made-up texts over few words, so that many windows repeat and overlap."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "b", "É", "d1"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 2, 3, 4, 5, 9, 12, 30, 30])]
    items += [(9, items[-1][1]), (9, "x y"), (10, None), (11, " ,. "), (None, "q r s"), (12, "A-b;É D1 b b b")]
    docs = [(i, text(rng.randrange(0, 60))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, items[7][1] * 2), (103, "Q, r! S"), (1, "x\ny"), (None, "x y"), (104, "word " * 300_000 + "x y")]
    return docs, items


def test_matches_a_plain_scan(spark):
    docs, items = made_up_rows()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for size in (1, 4, 10):
        found = find_passages(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark, window=size)
        got = sorted((str(r.doc_id), r.text or "", r.n_words, r.n_hit, r.item_ids) for r in found.collect())
        assert got == sorted((str(i), t or "", *scan(t, items, size)) for i, t in docs)
        assert all(r.n_items == len(r.item_ids) for r in found.select("n_items", "item_ids").collect())


def test_longest_match_and_location(spark):
    docs = spark.createDataFrame([(1, "one two a b c d e three")], "doc_id bigint, text string")
    item = spark.createDataFrame([(7, "z a b c d e y")], "item_id bigint, text string")
    assert [tuple(m) for m in find_passages(docs, item, window=3).first().matches] == [("7", 1, 2, 5)]


def test_benchmark_in_blocks_gives_the_same(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_tables}/benchmark.parquet")
    columns = ["doc_id", "n_hit", "item_ids"]
    whole = find_passages(docs, benchmark).select(*columns)
    parts = find_passages(docs, benchmark, block_bytes=2000).select(*columns)
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))


def test_removal_keeps_columns_and_clean_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 5), (2, "d", None), (3, None, 7)], "matches bigint, text string, n_hit int")
    items = spark.createDataFrame([(1, "b c")], "item_id int, text string")
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.matches for r in kept.collect()) == [2, 3]
    assert remove_contaminated(docs, items.limit(0)).count() == 3
    assert remove_contaminated(docs.limit(0), items).count() == 0
