"""Draws the documents that look most like a target text collection, by hashed runs of words.

A run's bucket is a CRC-32 of its letters. CRCs of joined strings follow from those of their parts, so only
distinct words are ever hashed: they stand in an Aho-Corasick automaton, each between two spaces, with
their CRC and length. A scan of the texts gives the CRCs of all words in order, and neighbours are combined.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.rows import packed
from loglens.llm.words import ALPHANUMERIC, split_words
from loglens.plans.iterate import number_rows

_SPACE = np.uint32(zlib.crc32(b" "))


@lru_cache(maxsize=64)
def _zeros(bit: int) -> np.ndarray:
    """Four tables, one for each byte of a CRC, that give the CRC after 2**bit more zero bytes."""
    if bit:
        half = _zeros(bit - 1)
        return np.stack([_through(half, row) for row in half])
    plain = np.array([zlib.crc32(bytes([i]), 0xFFFFFFFF) ^ 0xFFFFFFFF for i in range(256)], np.uint32)
    values = np.arange(256, dtype=np.uint32)
    return np.stack([plain, values, values << np.uint32(8), values << np.uint32(16)])


def _through(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = tables[0][crc & np.uint32(255)]
    for i in (1, 2, 3):
        out = out ^ tables[i][(crc >> np.uint32(8 * i)) & np.uint32(255)]
    return out


def join_crcs(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each left string followed by its right one, whose length is given."""
    left = left.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero((lengths >> bit) & 1)
        left[some] = _through(_zeros(bit), left[some])
    return left ^ right


class WordScanner:
    """An automaton over the words seen so far; it takes in new ones when they have become many."""

    def __init__(self, most_words: int = 300_000):
        self.most_words = most_words
        self._clear()

    def _clear(self) -> None:
        self.automaton = ahocorasick.Automaton()
        self.new: dict[str, int] = {}

    def scan(self, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """CRC and length, as the lower and upper half of a number, of the words at these places, each between two spaces."""
        found = np.full(len(text), -1, np.int64)
        if len(self.automaton):
            hits = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64)
            found[hits[::2]] = hits[1::2]
        out = found[ends]
        missed = np.flatnonzero(out < 0)
        for i, start, end in zip(missed.tolist(), starts[missed].tolist(), ends[missed].tolist()):
            word = text[start:end]
            if word not in self.new:
                self.new[word] = zlib.crc32(word.encode("latin-1")) | len(word) << 32
            out[i] = self.new[word]
        self._take_in()
        return out

    def _take_in(self) -> None:
        if len(self.automaton) + len(self.new) > self.most_words:
            self._clear()
        elif len(self.new) > 1000 + len(self.automaton) // 4:
            for word, payload in self.new.items():
                self.automaton.add_word(f" {word} ", payload)
            self.automaton.make_automaton()
            self.new = {}


@lru_cache(maxsize=1)
def _scanner() -> WordScanner:
    """One scanner serves all tasks of a worker."""
    return WordScanner()


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, row splits and buckets of some texts at a time.

    Row n of the buckets has, for each word, that of the run of n + 1 words which starts there, or the number of
    buckets where the text ends before. Bytes are read as characters of their own, so that places match.
    """
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.binary_join_element_wise(empty, texts.cast(pa.large_string()).fill_null(""), space)
    for part in split_words(texts, ALPHANUMERIC):
        spaced = np.where(ALPHANUMERIC[part.text], part.text, np.uint8(32)).tobytes().decode("latin-1")
        payloads = _scanner().scan(spaced + " ", part.starts, part.ends)
        words, lengths = payloads.astype(np.uint32), payloads >> 32
        left = np.repeat(part.splits[1:], np.diff(part.splits)) - np.arange(len(words))
        runs, out = words, np.full((longest, len(words)), buckets)
        for n in range(longest):
            if n:
                after = join_crcs(runs[:-1], np.full(max(len(runs) - 1, 0), _SPACE), np.ones(max(len(runs) - 1, 0), np.int64))
                runs = join_crcs(after, words[n:], lengths[n:])
            whole = np.flatnonzero(left[: len(runs)] > n)
            out[n, whole] = runs[whole] % np.uint32(buckets)
        yield part.first_row, part.splits, out


def _count_buckets(longest: int, buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for _, _, found in run_buckets(batch.column(0), longest, buckets):
                total += np.bincount(found.ravel(), minlength=buckets + 1)
        seen = np.flatnonzero(total[:-1])
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    return count


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> list[int]:
    """How many runs of all texts fall into each bucket. Every task adds up its own before they are put together."""
    counts = texts.select(text).mapInArrow(_count_buckets(longest, buckets), "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = [0] * buckets
    for r in counts.collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """For each bucket, 1000 times the log of its share in the target over that in the source, one added to each count."""
    ours, theirs = float(sum(source) + len(source)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1) * ours / ((s + 1) * theirs))) for s, t in zip(source, target)]


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = 5,
    least_words: int = 20,
    longest: int = 3,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Draws so many percent of the documents, without replacement, the likelier the more they look like the target.

    Returns all documents without their texts, and adds n_features (runs of up to longest words), weight (1000
    times the log of how much likelier the target's buckets make them), score (weight plus Gumbel noise fixed by
    seed and doc_id) and rank: 1 for the highest score, ties by doc_id, and null if not drawn. They replace
    columns of the same name. Texts with fewer than least_words words are never drawn and don't count towards
    the percentage. A null text has no words; words are lower-cased runs of digits, letters and non-ASCII
    characters. Repeated rows each take part; among equal ones any comes first.
    """
    spark = docs.sparkSession
    counts = bucket_counts(docs, text, longest, buckets)
    gains = np.array(bucket_gains(counts, bucket_counts(target, target_text, longest, buckets)) + [0])
    shared = spark.sparkContext.broadcast(gains)

    def weigh(texts: pa.Array) -> pa.Array:
        words, weights = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for row, splits, found in run_buckets(texts, longest, buckets):
            sums = np.concatenate(([0], np.cumsum(shared.value[found].sum(0))))
            rows = slice(row, row + len(splits) - 1)
            words[rows], weights[rows] = np.diff(splits), np.diff(sums[splits])
        return pa.StructArray.from_arrays([pa.array(words), pa.array(weights)], ["n_words", "weight"])

    found = F.arrow_udf(weigh, "struct<n_words: bigint, weight: bigint>")(F.col("text")).alias("found")
    rows = packed(docs, doc_id=doc_id, text=text).select(F.col("row").dropFields(text).alias("row"), "doc_id", found)
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("found.weight") + F.floor(-1000 * F.ln(-F.ln(chance)))
    rows = rows.select("row", "doc_id", "found.*", score.alias("score"), (F.col("found.n_words") >= least_words).alias("open"))
    rows = number_rows(rows, [F.desc("open"), F.desc("score"), F.asc_nulls_last("doc_id")])
    drawn = percent * rows.where("open").count() // 100
    features = sum((F.greatest(F.col("n_words") - n, F.lit(0)) for n in range(longest)), F.lit(0)).cast("bigint")
    added = {"n_features": features, "weight": F.col("weight"), "score": F.col("score"), "rank": F.when(F.col("place") <= drawn, F.col("place"))}
    own = [F.col(f"row.`{c}`") for c in docs.columns if c != text and c not in added]
    return rows.select(*own, *(c.alias(name) for name, c in added.items()))
