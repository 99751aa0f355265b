"""Compresses vectors into one small code a part (product quantisation), in whole numbers throughout.

Each part position has a codebook, improved in rounds. Components repeat a lot once they are whole numbers, so
every block of vectors keeps, for each dimension, a dictionary of its distinct values. A round tabulates the
squared differences of these values to all codebook entries; distances are then sums of table rows, looked
up by the vectors' dictionary codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.rows import finite_vector, packed
from loglens.plans.iterate import Checkpointer

SCALE = 4096
VECTORS_PER_BLOCK = 16_384
#: Sums travel as digits to this base, so that no total is too large for a column.
BASE = 1 << 32


def whole_vectors(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and components, floor(4096 * x), of the vectors of each length, some thousand at a time."""
    sizes = np.diff(lists.offsets.to_numpy())
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        for i in range(0, len(same), VECTORS_PER_BLOCK):
            some = same[i : i + VECTORS_PER_BLOCK]
            flat = lists.take(pa.array(some)).flatten().to_numpy(zero_copy_only=False).astype(float)
            yield some, np.floor(flat * SCALE).reshape(len(some), size)


@dataclass
class Block:
    """Vectors as one array of dictionary codes for each dimension, beside its distinct values in order."""

    codes: list[np.ndarray]
    values: list[np.ndarray]
    n: int

    @classmethod
    def of(cls, whole: np.ndarray) -> Block:
        both = [np.unique(column, return_inverse=True) for column in whole.T]
        return cls([codes.astype(np.uint16) for _, codes in both], [values for values, _ in both], len(whole))


def _exact(numbers: np.ndarray, limit: float) -> np.ndarray:
    """Whole floats as 64-bit integers, or as Python's if their products may not fit."""
    return numbers.astype(np.int64) if limit < 1 << 62 else np.array([int(x) for x in numbers.ravel()], object).reshape(numbers.shape)


class Codebooks:
    """For each part position, the entries (rows) over its dimensions. Parts are as equal as possible."""

    def __init__(self, first: np.ndarray, parts: int):
        """Starts from whole vectors, one a row; without any, nothing can be coded."""
        self.size = first.shape[1]
        self.bounds = [self.size * i // parts for i in range(parts + 1)]
        self.entries = [[[int(x) for x in row[a:b]] for row in first] for a, b in zip(self.bounds, self.bounds[1:])]

    def _values(self, block: Block) -> list[np.ndarray]:
        """The block's values as integers in which squared distances can't overflow."""
        reach = max((float(abs(v).max()) for v in block.values if len(v)), default=0.0)
        reach = max(reach, *(float(abs(x)) for part in self.entries for entry in part for x in entry), 0.0)
        return [_exact(v, 4 * reach * reach * max(self.size, 1)) for v in block.values]

    def assign(self, block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each part, the nearest entry of every vector (the first of equals) and its squared distance."""
        values = self._values(block)
        for a, b, entries in zip(self.bounds, self.bounds[1:], self.entries):
            kind = object if any(v.dtype == object for v in values) else np.int64
            apart = np.zeros((block.n, len(entries)), kind)
            for i in range(a, b):
                table = (values[i][:, None] - np.array([e[i - a] for e in entries], kind)) ** 2
                apart += table[block.codes[i]]
            nearest = apart.argmin(1)
            yield nearest, apart[np.arange(block.n), nearest]

    def totals(self, block: Block) -> np.ndarray:
        """Flat sums: for each part and entry the number of its vectors, then the sum of each of its dimensions."""
        out, values = [], self._values(block)
        for (nearest, _), a, b, entries in zip(self.assign(block), self.bounds, self.bounds[1:], self.entries):
            sums = [np.bincount(nearest, minlength=len(entries)).astype(object)]
            for i in range(a, b):
                kinds = len(values[i])
                often = np.bincount(nearest * kinds + block.codes[i], minlength=len(entries) * kinds).reshape(-1, kinds)
                sums.append((often.astype(values[i].dtype) @ values[i]).astype(object))
            out.append(np.stack(sums, 1).ravel())
        return np.concatenate(out)

    def move(self, totals: dict[int, int]) -> None:
        """Each entry that has vectors becomes their mean, rounded down."""
        at = 0
        for entries in self.entries:
            for entry in entries:
                n = totals.get(at, 0)
                if n:
                    entry[:] = [totals.get(at + 1 + i, 0) // n for i in range(len(entry))]
                at += 1 + len(entry)

    def digest(self) -> str:
        numbers = (str(x) for part in self.entries for entry in part for x in entry)
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def _pack(size: int):
    """Vectors of one length as blocks: their codes, the sizes of the dictionaries, and the dictionaries."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, whole in whole_vectors(batch.column(0)):
                if whole.shape[1] == size:
                    block = Block.of(whole)
                    parts = (block.codes, [np.array([len(v) for v in block.values], np.int64)], block.values)
                    binary = [pa.array([b"".join(x.tobytes() for x in part)], pa.binary()) for part in parts]
                    yield pa.record_batch([pa.array([block.n], pa.int32()), *binary], ["n", "codes", "kinds", "dictionary"])

    return pack


def _unpack(row: dict, size: int) -> Block:
    codes = np.frombuffer(row["codes"], np.uint16).reshape(size, row["n"])
    ends = np.cumsum(np.frombuffer(row["kinds"], np.int64))
    return Block(list(codes), np.split(np.frombuffer(row["dictionary"], float), ends[:-1]), row["n"])


def _sum_up(shared, size: int):
    """One set of totals for each task, as (place, digit, total)."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = 0
        for batch in batches:
            for row in batch.to_pylist():
                totals = totals + shared.value.totals(_unpack(row, size))
        found = []
        for place, total in enumerate(totals if isinstance(totals, np.ndarray) else []):
            sign, left, digit = (-1 if total < 0 else 1), abs(int(total)), 0
            while left:
                left, low = divmod(left, BASE)
                found.append((place, digit, sign * low))
                digit += 1
        columns = zip(*found) if found else ((), (), ())
        kinds = (pa.int32(), pa.int32(), pa.int64())
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["place", "digit", "total"])

    return sum_up


def learn_codebooks(vectors: DataFrame, vec_id: str, vector: str, parts: int, entries: int, rounds: int) -> Codebooks:
    """Codebooks from all usable vectors as long as the first, starting from those with the smallest ids.

    The vectors are stored once as dictionary codes; each round reads these and sends the driver one sum
    for each entry and dimension.
    """
    spark = vectors.sparkSession
    own = vectors.where(finite_vector(F.col(vector), SCALE) & (F.size(vector) > 0)).select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    first = [r.v for r in own.orderBy(F.asc_nulls_last("id"), "v").limit(entries).collect()]
    size = len(first[0]) if first else 0
    first = [v for v in first if len(v) == size]
    books = Codebooks(np.floor(np.array(first, float).reshape(len(first), size) * SCALE), parts)
    if not first:
        return books
    blocks = Checkpointer(spark).cut(own.select("v").mapInArrow(_pack(size), "n int, codes binary, kinds binary, dictionary binary"))
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sum_up(spark.sparkContext.broadcast(books), size), "place int, digit int, total bigint")
        totals: dict[int, int] = {}
        for r in sums.groupBy("place", "digit").agg(F.sum("total").alias("total")).collect():
            totals[r.place] = totals.get(r.place, 0) + r.total * BASE**r.digit
        books.move(totals)
    return books


def encode_vectors(
    vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, Codebooks]:
    """Adds code (two hex digits a part) and error (the squared distance to what it stands for); also returns the codebooks.

    They replace columns of the same name. Rows whose vector is null, or has a component that is null or not
    finite, are left out. An empty vector, or one of another length than that of the smallest id, has no code and no error. An
    error that doesn't fit 64 bits is null; the code is right all the same. Equal rows get equal codes, and an
    empty table gives an empty one. entries is at most 256.
    """
    spark = vectors.sparkSession
    books = learn_codebooks(vectors, vec_id, vector, parts, entries, rounds)
    shared = spark.sparkContext.broadcast(books)

    def encode(lists: pa.Array) -> pa.Array:
        codes, errors = np.full(len(lists), None, object), np.full(len(lists), None, object)
        for places, whole in whole_vectors(lists):
            if whole.shape[1] == shared.value.size and any(shared.value.entries):
                nearest, apart = zip(*shared.value.assign(Block.of(whole)))
                codes[places] = [row.tobytes().hex() for row in np.stack(nearest, 1).astype(np.uint8)]
                errors[places] = [e if e < 1 << 63 else None for e in map(int, np.sum(np.stack(apart).astype(object), 0))]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors, pa.int64())], ["code", "error"])

    rows = packed(vectors.where(finite_vector(F.col(vector), SCALE)), vector=vector)
    found = F.arrow_udf(encode, "struct<code: string, error: bigint>")(F.col("vector").cast("array<double>"))
    own = [F.col(f"row.`{c}`") for c in vectors.columns if c not in ("code", "error")]
    return rows.select("row", found.alias("found")).select(*own, "found.code", "found.error"), books
