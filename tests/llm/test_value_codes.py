"""Compressed vectors against codebooks that are learned one vector at a time."""

from __future__ import annotations

import hashlib
import math
import random

from loglens.llm.queries import vector_codes
from loglens.llm.value_codes import encode_vectors

SCHEMA = "vec_id bigint, embedding array<double>, code string"


def plain_codes(rows, parts, entries, rounds):
    """Code and error by id, and the codebooks' digest. All vectors have one length."""
    fit = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cuts = [len(fit[0][1]) * i // parts for i in range(parts + 1)]
    cut = lambda v: [v[a:b] for a, b in zip(cuts, cuts[1:])]
    books = [list(part) for part in zip(*(cut(v) for _, v in fit[:entries]))]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v: [min((far(x, e), at) for at, e in enumerate(book)) for x, book in zip(cut(v), books)]
    for _ in range(rounds):
        own = [[[] for _ in book] for book in books]
        for _, v in fit:
            for part, x, (_, at) in zip(own, cut(v), near(v)):
                part[at].append(x)
        books = [[[sum(x) // len(vs) for x in zip(*vs)] if vs else e for e, vs in zip(book, part)] for book, part in zip(books, own)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: ("".join(f"{at:02x}" for _, at in near(v)), sum(e for e, _ in near(v))) for i, v in fit}, digest


def check(spark, rows, **sizes):
    coded, books = encode_vectors(spark.createDataFrame([(*r, "old") for r in rows], SCHEMA).repartition(3), **sizes)
    assert coded.columns == ["vec_id", "embedding", "code", "error"]
    want, digest = plain_codes(rows, **sizes)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want and books.digest() == digest


def test_matches_plain_learning(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.0, 0.5, rng.gauss(0, 1)]) for _ in range(7)]) for i in range(400)]
    check(spark, rows, parts=3, entries=5, rounds=4)
    check(spark, rows[:4], parts=8, entries=16, rounds=2)


def test_large_components_and_missing_values(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) * 10 ** rng.randrange(5) for _ in range(4)]) for i in range(90)]
    rows += [(90, None), (91, [None, 1.0, 1.0, 1.0]), (92, [float("nan")] * 4), (93, [1.0, float("-inf"), 0.0, 0.0])]
    check(spark, rows, parts=2, entries=4, rounds=3)
    huge = [(0, [1e30, 0.0], ""), (1, [-1e30, 1.0], ""), (2, [1e30, 1.0], ""), (3, [1.0], ""), (4, [5e29, 0.0], "")]
    coded, _ = encode_vectors(spark.createDataFrame(huge, SCHEMA), parts=2, entries=2, rounds=1)
    assert [(r.code, r.error is None) for r in coded.orderBy("vec_id").collect()] == [("0000", True), ("0101", False), ("0001", True), (None, True), ("0000", True)]


def test_nothing_to_code(spark):
    none = spark.createDataFrame([(1, None, "")], SCHEMA)
    for rows in (none, none.limit(0), spark.createDataFrame([(1, [], "")], SCHEMA)):
        coded, books = encode_vectors(rows)
        assert coded.where("error is not null or code is not null").count() == 0 and books.digest() == hashlib.sha256(b"").hexdigest()


def test_stored_vectors(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()
    want, digest = plain_codes([(r.vec_id, r.embedding) for r in rows], 8, 16, 6)
    losses = {}
    for r in rows:
        losses[r.label] = losses.get(r.label, 0) + want[r.vec_id][1]
    got = vector_codes(spark, small_tables)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in got.collect()} == {(r.vec_id, *want[r.vec_id], losses[r.label], digest) for r in rows}
