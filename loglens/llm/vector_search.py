"""Exact search for the vectors with the highest inner products, by reading sorted lists.

Vectors and queries are dealt into blocks that meet once. In a block each component has a list of the
vectors, sorted by its value; a query reads the lists from the end that adds most to its scores. What it has
read gives each vector a lower and an upper bound. Vectors whose upper bound is below the k-th best lower
bound are out, and reading stops when no others than the best can remain or the lists are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.rows import finite_vector

QUERIES_PER_BLOCK, VECTORS_PER_BLOCK = 16_384, 4096
#: Queries that are worked through at a time.
QUERIES_AT_ONCE = 1024
#: Vectors that a group of queries meets in one task.
VECTORS_PER_TASK = 16_384
SCALE = 1024
#: Up to here, whole components have products that float64 adds exactly.
LARGEST = 10_000 * SCALE
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def best_in_block(vectors: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query at least its k best vectors of the block (all, if fewer), with their whole scores.

    Components are whole numbers small enough for float64 to add their products exactly.
    """
    n = len(vectors)
    lists = np.sort(vectors, axis=0)
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    open_queries, inside = np.arange(len(queries)), np.ones((len(queries), n), bool)
    for depth in {max(1, n * part // 8) for part in (4, 6, 7)} if n > 4 * k else ():
        top, low = lists[n - depth], lists[depth - 1]
        up, down = rising[open_queries], falling[open_queries]
        upper = up @ np.maximum(vectors, top).T + down @ np.minimum(vectors, low).T
        lower = up @ np.where(vectors >= top, vectors, lists[0]).T + down @ np.where(vectors <= low, vectors, lists[-1]).T
        bar = np.partition(lower, n - k, axis=1)[:, n - k]
        inside[open_queries] &= upper >= bar[:, None]
        open_queries = open_queries[inside[open_queries].sum(1) > k]
        if not len(open_queries):
            break
    for i, query in enumerate(queries):
        own = np.flatnonzero(inside[i])
        yield i, own, vectors[own] @ query


def exact_scores(vectors: np.ndarray, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All scores of each query, in Python's integers, cut off at the limits of 64 bits; for components of any size."""
    whole = lambda x: np.array([[int(v) for v in row] for row in x], object)
    vectors = whole(vectors)
    for i, query in enumerate(whole(queries)):
        yield i, np.arange(len(vectors)), np.array([min(max(s, _LEAST), _MOST) for s in vectors @ query], np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, vector) as blocks of whole vectors of one length, in 32 bits a component if all fit."""
    for batch in batches:
        ids, lists = batch.column(0).to_numpy(), batch.column(1)
        sizes = np.diff(lists.offsets.to_numpy())
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            for i in range(0, len(own), VECTORS_PER_BLOCK):
                some = own[i : i + VECTORS_PER_BLOCK]
                flat = np.floor(SCALE * lists.take(pa.array(some)).flatten().to_numpy(zero_copy_only=False).astype(float))
                flat = flat.astype(np.int32) if abs(flat).max(initial=0) <= LARGEST else flat
                yield pa.record_batch(
                    [pa.array([int(size)], pa.int32()), pa.array([ids[some].tobytes()]), pa.array([flat.tobytes()])], ["size", "ids", "flat"]
                )


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                small = len(row["flat"]) == 4 * len(ids) * row["size"], len(row["query_flat"]) == 4 * len(query_ids) * row["size"]
                vectors, queries = (
                    np.frombuffer(row[name], np.int32 if fits else float).reshape(-1, row["size"]).astype(float)
                    for name, fits in zip(("flat", "query_flat"), small)
                )
                for first in range(0, len(queries), QUERIES_AT_ONCE):
                    some, own_ids = queries[first : first + QUERIES_AT_ONCE], query_ids[first : first + QUERIES_AT_ONCE]
                    found: list[tuple[np.ndarray, ...]] = []
                    for i, own, scores in best_in_block(vectors, some, k + 1) if all(small) else exact_scores(vectors, some):
                        scores, other = scores.astype(np.int64), ids[own] != own_ids[i]
                        own, scores = own[other], scores[other]
                        best = np.lexsort((ids[own], ~scores))[:k]
                        found.append((np.full(len(best), own_ids[i]), ids[own[best]], scores[best]))
                    yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return search


def search_vectors(
    vectors: DataFrame, queries: Column, *, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10
) -> DataFrame:
    """The k rows with the highest scores for each row for which queries is true.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the components as whole numbers,
    floor(1024 * x). A score that doesn't fit 64 bits becomes the nearest that does. Vectors that are null,
    empty or hold a component that is null or not finite take no part, nor do rows without an id. Ties go to the
    smaller id. A row is never found for its own id, and only among vectors of its length. Of rows with one
    id, each can be found, but only one is searched for.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("wanted"))
    rows = rows.where(F.col("id").isNotNull() & finite_vector(F.col("v"), SCALE) & (F.size("v") > 0))
    wanted = rows.where("wanted").select("id", "v").dropDuplicates(["id"])
    blocks, parts = -(-wanted.count() // QUERIES_PER_BLOCK), -(-rows.count() // VECTORS_PER_TASK)
    if not blocks:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    packed = "size int, ids binary, flat binary"
    asked = wanted.repartition(blocks, "id").mapInArrow(_pack, packed)
    asked = asked.select("size", F.col("ids").alias("query_ids"), F.col("flat").alias("query_flat"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_ids"), F.lit(blocks))).withColumn("part", every(parts))
    held = rows.select("id", "v").mapInArrow(_pack, packed)
    held = held.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))
    found = held.join(asked, ["size", "block", "part"]).mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
