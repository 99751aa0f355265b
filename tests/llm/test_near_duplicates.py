"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from loglens.llm.near_duplicates import drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def all_pairs(rows, size, percent):
    """doc_id to its group's smallest doc_id, by comparing every document with every other."""
    sets = [(i, shingles(t, size)) for i, t in rows if i is not None]
    group = {i: i for i, _ in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                group[y] = x
    return {i: top(i) for i in group}


def made_up_rows():
    """Made-up documents: chains of edited copies, copies in other case, short and blank texts."""
    rng = random.Random(11)
    rows, n = [], 0
    for family in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 12, 40, 150]))]
        for copy in range(rng.choice([1, 2, 6, 25])):
            if copy and rng.random() < 0.7:
                words = words.copy()
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            rows.append((n := n + 1, " ".join(words)))
            if rng.random() < 0.2:
                rows.append((n := n + 1, "  ".join(words).upper() + "\n"))
    rows += [(901, None), (902, ""), (903, " \t"), (904, "one"), (905, "ONE"), (906, "one two"), (907, "é è"), (908, "É è"), (900, "one")]
    rng.shuffle(rows)
    return rows


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for size, percent in ((3, 85), (5, 80)):
        got = near_duplicates(docs, shingle=size, percent=percent).collect()
        assert {r.doc_id: r.component_id for r in got} == all_pairs(rows, size, percent)
        assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, size)) for i, t in rows}
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_groups_on_stored_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle=3, percent=85).collect()}
    assert got == all_pairs(rows, 3, 85)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d", 1), (1, "a b c d", 1), (2, "A b c d", 2), (None, "a b c d", 3), (None, None, 4), (5, None, 5)],
        "doc_id bigint, text string, kept int",
    )
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.kept for r in kept.collect()) == [1, 1, 3, 4, 5]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
