"""Finds evaluation passages that documents repeat word for word, and removes those documents.

Every task sorts the suffixes of the words it reads (a suffix array of its shard, ordered by as many words as a
passage window has) and finds each window in it by binary search, so the documents are never shuffled. Words are
lower-cased runs of digits, letters and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.rows import packed
from loglens.llm.words import ALPHANUMERIC, Words, split_words, windows
from loglens.plans.iterate import Checkpointer

MATCH = "struct<item_id: string, item_word: int, doc_word: int, n_words: int>"
_MATCHES = f"struct<n_words: bigint, matches: array<{MATCH}>>"


@dataclass
class Passages:
    """The different windows of each evaluation item: where each starts in the joined words, its length and its hash."""

    ids: list[str | None]
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    first_word: np.ndarray


def index_passages(ids: list[str | None], texts: list[str | None], window: int) -> Passages:
    """An item with fewer words than a window is one window; an item without words has none.

    Of equal windows of one item only the first is kept: a text that repeats itself doesn't multiply its matches.
    """
    words, starts, sizes, keys, items, first, total = [], [], [], [], [], [], 0
    for part in split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC):
        for row in range(len(part.splits) - 1):
            own = part.hashes[part.splits[row] : part.splits[row + 1]]
            if len(own):
                size = min(window, len(own))
                key, begin = np.unique(windows(own, size), return_index=True)
                keys.append(key)
                words.append(own)
                starts.append(begin + total)
                sizes.append(np.full(len(begin), size))
                items.append(np.full(len(begin), part.first_row + row))
                first.append(np.full(len(begin), total))
                total += len(own)
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return Passages(
        ids, join(words, np.uint64), join(starts, np.int64), join(sizes, np.int64), join(keys, np.uint64), join(items, np.int64), join(first, np.int64)
    )


def _same_windows(shard: Words, ends: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Passage windows and the suffixes that begin with them."""
    which, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in np.unique(passages.sizes).tolist():
        if size > len(shard.hashes):
            break
        own = np.flatnonzero(passages.sizes == size)
        keys = windows(shard.hashes, size)
        suffixes = np.argsort(keys)
        keys = keys[suffixes]
        first = np.searchsorted(keys, passages.keys[own], "left")
        count = np.searchsorted(keys, passages.keys[own], "right") - first
        found = np.repeat(own, count)
        places = suffixes[np.arange(len(found)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
        same = places + size <= ends[places]
        for i in range(size):  # equal hashes nearly always mean equal words
            same &= shard.hashes[places + i] == passages.words[passages.starts[found] + i]
        which.append(found[same])
        at.append(places[same])
    return np.concatenate(which), np.concatenate(at)


def find_in_shard(shard: Words, passages: Passages) -> tuple[np.ndarray, ...]:
    """Longest matches of passage windows in the shard's texts: row, item, item word, text word, length."""
    none = (np.zeros(0, np.int64),) * 5
    if not len(shard.hashes) or not len(passages.starts):
        return none
    rows = np.repeat(np.arange(len(shard.splits) - 1), np.diff(shard.splits))
    ends = shard.splits[1:][rows]
    which, at = _same_windows(shard, ends, passages)
    if not len(which):
        return none

    start, item = passages.starts[which], passages.items[which]
    order = np.lexsort((at, at - start, item))
    which, at, start, item = which[order], at[order], start[order], item[order]
    joins = (np.diff(item) == 0) & (np.diff(rows[at]) == 0) & (np.diff(at - start) == 0) & (np.diff(at) == 1)
    begin = np.flatnonzero(np.concatenate(([True], ~joins)))
    end = np.concatenate((begin[1:], [len(at)])) - 1
    length = at[end] - at[begin] + passages.sizes[which[end]]
    found = (rows[at[begin]], item[begin], start[begin] - passages.first_word[which[begin]], at[begin], length)
    order = np.argsort(found[0], kind="stable")
    row, item, item_word, word, length = (x[order] for x in found)
    return row, item, item_word, word - shard.splits[row], length


def _matcher(passages: Broadcast) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n_words, per_row = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            parts: list[tuple[np.ndarray, ...]] = []
            for shard in split_words(texts, ALPHANUMERIC):
                rows = slice(shard.first_row, shard.first_row + len(shard.splits) - 1)
                n_words[rows] = np.diff(shard.splits)
                found = find_in_shard(shard, passages.value)
                per_row[rows] = np.bincount(found[0], minlength=len(shard.splits) - 1)
                parts.append(found[1:])
            item, item_word, word, length = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int),) * 4
            ids = pa.array([passages.value.ids[i] for i in item], pa.string())
            flat = pa.StructArray.from_arrays(
                [ids, *(pa.array(x, pa.int32()) for x in (item_word, word, length))],
                ["item_id", "item_word", "doc_word", "n_words"],
            )
            splits = np.concatenate(([0], np.cumsum(per_row)))
            yield pa.StructArray.from_arrays(
                [pa.array(n_words), pa.ListArray.from_arrays(pa.array(splits, pa.int32()), flat)], ["n_words", "matches"]
            )

    return match


def covered_words(matches: Column) -> Column:
    """How many words of a text lie inside its matches, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("a"), (m["doc_word"] + m["n_words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach"))
    add = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], acc["reach"]))).cast("bigint").alias("n"),
        F.greatest(acc["reach"], s["b"]).alias("reach"),
    )
    return F.aggregate(spans, start, add, lambda acc: acc["n"])


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Adds to each document its words, its word-for-word matches with benchmark items, and totals.

    Columns added (they replace any of the same name): n_words, n_hit (words inside an occurrence of a
    window of an item), n_items (items with occurring windows), item_ids (those, sorted as strings) and
    matches (longest matches: item_id, item_word, doc_word, n_words; positions count from 0; a passage that an
    item repeats is found where it stands first).

    A null or empty text has no words and no matches; an item that is null or has no words matches
    nothing; an item without an id marks words but isn't listed. Equal items are each listed. The items
    are broadcast in blocks of about block_bytes, with one pass over the documents for each block.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    out = docs.withColumn("matches", F.array().cast(f"array<{MATCH}>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect() if size else []
        passages = spark.sparkContext.broadcast(index_passages([r.id for r in rows], [r.text for r in rows], window))
        found = F.arrow_udf(_matcher(passages), _MATCHES)(F.col(text))
        out = out.withColumn("_found", found).withColumns(
            {"n_words": F.col("_found.n_words"), "matches": F.concat("matches", "_found.matches")}
        ).drop("_found")
        if blocks > 1:
            out = Checkpointer(spark).cut(out)
    ids = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda x: x.isNotNull())))
    return out.withColumns({"n_hit": covered_words(F.col("matches")), "item_ids": ids}).withColumn(
        "n_items", F.size("item_ids").cast("bigint")
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The documents, with their own columns, in which no window of any benchmark item occurs."""
    found = find_passages(packed(docs, text=text), benchmark, **options)
    return found.where("n_hit = 0").select("row.*")
