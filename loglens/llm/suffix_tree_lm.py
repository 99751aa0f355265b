"""A probabilistic suffix tree over letters, learned from a corpus, that scores texts.

A text is its lower-cased words, joined by single spaces, and an end mark. The tree keeps the contexts that
occur often enough and after which the next letter is distributed otherwise than after the next shorter
context; each letter is scored by the longest kept context before it. The tree grows with the corpus, so no
task holds all of it: it is dealt into branches by the last three letters of the contexts. Each part of the
texts sends every branch the runs of letters that it has, and gets back their probabilities. The texts themselves
travel once, as compressed letters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import CHUNK_BYTES, FOLD, NOT_SPACE, mix, split_words, text_bytes
from loglens.plans.iterate import Checkpointer, scratch_path

#: Letters of the longest possible context: with the letter after it, it fills 64 bits.
DEPTH = 7
#: Letters of the contexts that all branches share.
TRUNK = 2
END, SPACE = 10, 32
#: Logarithms travel as whole numbers of this fraction: sorted, they compress well, and their sums are exact.
UNIT = float(1 << 40)
#: Words whose counts every worker gets.
FREQUENT = 300_000
_SYMBOLS = np.where(NOT_SPACE, FOLD, SPACE).astype(np.uint8)


def letters(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, letters and row splits of about a megabyte of texts at a time.

    Each row ends with DEPTH end marks: one to score, the others so that no context reaches into the next.
    """
    marks = pa.scalar("\n" * DEPTH, pa.large_string())
    texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), marks, pa.scalar("", pa.large_string()))
    data, offsets = text_bytes(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        out = _SYMBOLS[data[offsets[row] : offsets[last]]]
        ends = offsets[row + 1 : last + 1] - offsets[row]
        for i in range(DEPTH):
            out[ends - 1 - i] = END
        before = np.concatenate(([END], out[:-1]))
        out = out[(out != SPACE) | (before > SPACE)]
        out = out[(out != SPACE) | (np.concatenate((out[1:], [END])) != END)]
        marks = np.flatnonzero(out == END)
        yield row, out, np.concatenate(([0], marks[DEPTH - 1 :: DEPTH] + 1))
        row = last


class Tally:
    """Sums counts by key; as long as it grows, it holds each distinct key at most about twice."""

    def __init__(self) -> None:
        self.parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > max(2_000_000, len(self.parts[0][0])):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys in order, and their sums."""
        if self.waiting:
            keys, counts = (np.concatenate(x) for x in zip(*self.parts))
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            self.parts, self.waiting = [(keys[first], np.add.reduceat(counts[order], first))], 0
        return self.parts[0]


def _low(grams: np.ndarray, size: int) -> np.ndarray:
    """The last size letters of each gram."""
    return grams & np.uint64((1 << 8 * size) - 1)


def _grams(out: np.ndarray, splits: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams of the letters of some texts, and the places of surplus end marks.

    A gram holds a letter in its lowest byte and the depth letters before it above.
    """
    out = np.concatenate((np.full(DEPTH, END, np.uint8), out)).astype(np.uint64)
    grams = np.zeros(len(out) - DEPTH, np.uint64)
    for i in range(DEPTH - depth, DEPTH + 1):
        grams = (grams << np.uint64(8)) | out[i : len(out) - DEPTH + i]
    return grams, (splits[1:, None] - np.arange(1, DEPTH)).ravel()


def _pack(values: np.ndarray) -> bytes:
    """Compressed; bytes of one rank stand together, as the high ones are mostly alike."""
    return zlib.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Neighbouring rows of one part at a time, with its number."""
    for batch in batches:
        parts = batch.column("part").to_numpy()
        starts = np.flatnonzero(np.diff(parts, prepend=parts[:1] - 1))
        for start, end in zip(starts, [*starts[1:], len(parts)]):
            yield int(parts[start]), batch.slice(start, end - start)


def _count_grams(depth: int, branches: int):
    """Per branch, the grams of each part's texts and how often each occurs in those to learn from.

    Branch -1 has the grams of the trunk.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in groupby(_runs(batches), lambda run: run[0]):
            tally = Tally()
            for _, batch in own:
                for learn in (True, False):
                    texts = batch.column("text").filter(pc.equal(batch.column("learn"), learn))
                    for _, out, splits in letters(texts):
                        grams, surplus = _grams(out, splits, depth)
                        found, counts = np.unique(np.delete(grams, surplus), return_counts=True)
                        tally.add(found, counts * learn)
            yield from _by_branch(part, *tally.total(), branches)

    return count


def _by_branch(part: int, grams: np.ndarray, counts: np.ndarray, branches: int) -> Iterator[pa.RecordBatch]:
    branch = (mix(_low(grams >> np.uint64(8), TRUNK + 1)) % np.uint64(branches)).astype(np.int32)
    order = np.argsort(branch, kind="stable")
    ends = np.searchsorted(branch[order], np.arange(branches + 1))
    trunk = Tally()
    trunk.add(_low(grams[counts > 0], TRUNK + 1), counts[counts > 0])
    rows = [(-1, *trunk.total())] + [(i, grams[own], counts[own]) for i in range(branches) if len(own := order[ends[i] : ends[i + 1]])]
    for i, own, n in rows:
        columns = [pa.array([i], pa.int32()), pa.array([part], pa.int32()), pa.array([_pack_sorted(own)]), pa.array([_pack(n)])]
        yield pa.record_batch(columns, ["branch", "part", "grams", "data"])


def _sum_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = Tally()
    for batch in batches:
        for grams, data in zip(batch.column("grams").to_pylist(), batch.column("data").to_pylist()):
            tally.add(_unpack_sorted(grams), _unpack(data, np.int64))
    grams, counts = tally.total()
    yield pa.record_batch([pa.array([_pack_sorted(grams)]), pa.array([_pack(counts)])], ["grams", "data"])


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in a sorted table that isn't empty, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Contexts:
    """The contexts of one length that occur at least so often, and the letters that follow them."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, size: int, least: int):
        tally = Tally()
        tally.add(_low(grams, size + 1), counts)
        grams, counts = tally.total()
        contexts = grams >> np.uint64(8)
        first = np.flatnonzero(np.diff(contexts, prepend=~contexts[:1]))
        kinds = np.diff(first, append=len(grams))
        totals = np.add.reduceat(counts, first) if len(first) else counts
        often = totals >= least
        each = np.repeat(often, kinds)
        self.size, self.grams, self.counts = size, grams[each], counts[each]
        self.contexts, self.kinds, self.totals = contexts[first][often], kinds[often], totals[often]
        self.kept = np.ones(len(self.contexts), bool)

    def refine(self, grams: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The chance of each gram's letter after its context of this length, if kept, smoothed towards the given one."""
        if not len(self.contexts):
            return chance
        at, known = _find(self.contexts, _low(grams >> np.uint64(8), self.size))
        place, seen = _find(self.grams, _low(grams, self.size + 1))
        better = (np.where(seen, self.counts[place], 0) + self.kinds[at] * chance) / (self.totals[at] + self.kinds[at])
        return np.where(known & self.kept[at], better, chance)


def chances(levels: list[Contexts], grams: np.ndarray) -> np.ndarray:
    """The probability of each gram's letter after the longest kept context before it."""
    chance = np.full(len(grams), 1 / 256)
    for level in levels:
        chance = level.refine(grams, chance)
    return chance


def grow_branch(trunk: list[Contexts], grams: np.ndarray, counts: np.ndarray, depth: int, least: int, divergence: float) -> list[Contexts]:
    """The trunk and the contexts of a branch, by length.

    A context stays if counts times the Kullback-Leibler divergence from the next shorter one is over
    divergence, or if a longer one that ends with it stays. Those of the trunk always stay.
    """
    levels, passed = list(trunk), []
    for size in range(TRUNK + 1, depth + 1):
        level = Contexts(grams, counts, size, least)
        if not len(level.contexts):
            break
        share = level.counts / np.repeat(level.totals, level.kinds)
        gain = level.counts * np.log(share / chances(levels, level.grams))
        passed.append(np.add.reduceat(gain, np.cumsum(level.kinds) - level.kinds) > divergence)
        levels.append(level)
    longer = None
    for level, stays in zip(reversed(levels), reversed(passed)):
        if longer is not None:
            stays[_find(level.contexts, _low(longer.contexts[longer.kept], level.size))[0]] = True
        level.kept, longer = stays, level
    return levels


def _answer(trunk, depth: int, least: int, divergence: float):
    """Grows each branch from the counts of all parts, then gives each part the log10 probabilities of its grams."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch = levels = None
        tally = Tally()
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["branch"] != branch:
                    branch, levels, tally = row["branch"], None, Tally()
                grams = _unpack_sorted(row["grams"])
                if row["data"] is not None:
                    counts = _unpack(row["data"], np.int64)
                    tally.add(grams[counts > 0], counts[counts > 0])
                    continue
                if levels is None:
                    levels = grow_branch(trunk.value, *tally.total(), depth, least, divergence)
                logs, which = np.unique(np.rint(-np.log10(chances(levels, grams)) * UNIT).astype(np.uint64), return_inverse=True)
                columns = [pa.array([row["part"]], pa.int32()), *(pa.array([x]) for x in (row["grams"], _pack(which), _pack_sorted(logs)))]
                yield pa.record_batch(columns, ["part", "grams", "data", "logs"])

    return answer


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters of about a megabyte of texts in each row, compressed, with their keys."""
    names = ["part", "letters", "sizes", "keys"]
    for part, batch in _runs(batches):
        keys = batch.column("key").to_numpy().view(np.uint64)
        for row, out, splits in letters(batch.column("text")):
            packed = zlib.compress(out.tobytes(), 1), _pack(np.diff(splits)), _pack_sorted(keys[row : row + len(splits) - 1])
            yield pa.record_batch([pa.array([part], pa.int32()), *(pa.array([x]) for x in packed)], names)


def _add_up(depth: int):
    """The log10 probability of each text, from those of its part's grams, which come before the texts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known, logs, waiting = None, None, None, []
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["part"] != last:
                    last, waiting = row["part"], []
                if row["letters"] is None:
                    waiting.append((_unpack_sorted(row["grams"]), _unpack_sorted(row["logs"])[_unpack(row["data"], np.int64)]))
                    continue
                if waiting:
                    known, logs = (np.concatenate(x) for x in zip(*waiting))
                    known, first = np.unique(known, return_index=True)
                    known, logs, waiting = pd.Index(known), logs[first], []
                splits = np.concatenate(([0], np.cumsum(_unpack(row["sizes"], np.int64))))
                grams, surplus = _grams(np.frombuffer(zlib.decompress(row["letters"]), np.uint8), splits, depth)
                values = logs[known.get_indexer(grams)]
                values[surplus] = 0
                keys, sums = _unpack_sorted(row["keys"]).view(np.int64), np.add.reduceat(values, splits[:-1])
                yield pa.record_batch([pa.array(keys), pa.array(sums / -UNIT)], ["key", "score"])

    return add_up


def tree_scores(texts: DataFrame, *, depth: int, least: int, divergence: float) -> DataFrame:
    """The log10 probability of each text, as (key, score), under the tree of those for which learn is true.

    texts has part, key, text and learn. It is read twice and has to be stored, so that the parts stay the same.
    """
    spark = texts.sparkSession
    branches = min(max(64, texts.rdd.getNumPartitions()), 4096)
    used = texts.select("part", "text", "learn").mapInArrow(_count_grams(depth, branches), "branch int, part int, grams binary, data binary")
    used = Checkpointer(spark).cut(used)
    sums = used.where("branch < 0").coalesce(16).mapInArrow(_sum_grams, "grams binary, data binary").collect()
    tally = Tally()
    for r in sums:
        tally.add(_unpack_sorted(r.grams), _unpack(r.data, np.int64))
    trunk = spark.sparkContext.broadcast([Contexts(*tally.total(), size, least) for size in range(TRUNK + 1)])

    used = used.where("branch >= 0")
    asked = used.withColumn("data", F.lit(None).cast("binary"))
    rows = used.union(asked).repartition("branch").sortWithinPartitions("branch", F.col("data").isNull())
    answers = rows.mapInArrow(_answer(trunk, depth, least, divergence), "part int, grams binary, data binary, logs binary")
    packed = texts.select("part", "key", "text").mapInArrow(_pack_texts, "part int, letters binary, sizes binary, keys binary")
    both = answers.unionByName(packed, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.col("letters").isNotNull())
    return both.mapInArrow(_add_up(depth), "key bigint, score double")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = Tally()
    for batch in batches:
        for part in split_words(batch.column(0), NOT_SPACE):
            tally.add(*np.unique(part.hashes, return_counts=True))
    words, counts = tally.total()
    for i in range(0, len(words), 100_000):
        yield pa.record_batch([pa.array(words[i : i + 100_000].view(np.int64)), pa.array(counts[i : i + 100_000])], ["word", "n"])


def _least_count(words: DataFrame, most: int) -> float:
    """A count that at most so many words reach, but nearly as many. Counts are told apart to an eighth of a doubling."""
    step = F.floor(F.log2("n") * 8)
    steps = words.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).collect()
    least = float("inf")
    for row in steps:
        most -= row.words
        if most < 0:
            break
        least = float(row.n)
    return least


def _known_words(words: np.ndarray, counts: np.ndarray, spark) -> object:
    """An Arrow function: a text's tokens, those among the given words, the log10 of their counts plus 1, and the rest."""
    shared = spark.sparkContext.broadcast((words, np.log10(counts + 1.0)))

    def look_up(texts: pa.Array) -> pa.Array:
        table, logs = shared.value
        n, known, sums, rest, rest_n = [], [], [], [], []
        for part in split_words(texts, NOT_SPACE):
            at = np.searchsorted(table, part.hashes) if len(table) else np.zeros(len(part.hashes), np.int64)
            hit = table[np.minimum(at, len(table) - 1)] == part.hashes if len(table) else np.zeros(len(at), bool)
            value = np.concatenate(([0.0], np.cumsum(np.where(hit, logs[np.minimum(at, len(table) - 1)] if len(table) else 0.0, 0.0))))
            hits = np.concatenate(([0], np.cumsum(hit)))
            n.append(np.diff(part.splits))
            known.append(np.diff(hits[part.splits]))
            sums.append(np.diff(value[part.splits]))
            rest.append(part.hashes[~hit])
            rest_n.append(n[-1] - known[-1])
        join = lambda x, kind: np.concatenate(x).astype(kind) if x else np.zeros(0, kind)
        splits = np.concatenate(([0], np.cumsum(join(rest_n, np.int64))))
        others = pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(join(rest, np.uint64).view(np.int64)))
        columns = [pa.array(join(n, np.int64)), pa.array(join(known, np.int64)), pa.array(join(sums, float)), others]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_known", "logs", "rest"])

    return F.arrow_udf(look_up, "struct<n_words: bigint, n_known: bigint, logs: double, rest: array<bigint>>")


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    *,
    text: str = "text",
    least: int = 100,
    divergence: float = 12.0,
    depth: int = 6,
    keep_text: bool = True,
) -> DataFrame:
    """Adds to each document the score of a suffix tree and that of single words, both as log10 probabilities.

    The tree and the word counts are learned from the rows for which learn_from is true. Columns added
    (they replace any of the same name): n_tokens (words and one end), n_known (those seen in learning),
    train_tokens, base_score and score (the tree's). In base_score, words are independent of each other; one is
    added to the count of each distinct token and of one unknown one. A null text counts as empty: its only
    token is the end. With nothing to learn from, that is the only possible token, so base_score is 0.

    The tree has the contexts of up to depth letters (at most 7) that occur at least so often; both mean the
    same for a corpus of any size. Without keep_text, the texts themselves are left out, which moves less.

    Counts of the most frequent words are broadcast (at most FREQUENT); the other words of the documents, a small part
    of all, are joined with theirs.
    """
    spark = docs.sparkSession
    cut = Checkpointer(spark).cut
    learn = F.coalesce(learn_from, F.lit(False))
    training = docs.where(learn).select(F.col(text).alias("text"))
    words = cut(training.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    ends = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    frequent = words.where(F.col("n") >= _least_count(words, FREQUENT)).toArrow()
    hashes, counts = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(hashes)

    own = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(docs[f"`{c}`"] for c in own)).alias("row"), docs[f"`{text}`"].alias("text"), learn.alias("learn"))
    rows = rows.withColumn("w", _known_words(hashes[order], counts[order], spark)("text"))
    path = scratch_path(spark, "texts")
    rows = rows.withColumns({"key": F.monotonically_increasing_id(), "part": F.spark_partition_id()})
    rows.write.option("compression", "zstd").parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    scores = tree_scores(rows, depth=depth, least=least, divergence=divergence)
    rare = (
        rows.select("key", F.explode("w.rest").alias("word"))
        .join(words, "word")
        .groupBy("key")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    tokens = F.col("w.n_words") + 1
    each = float(np.log10(total + distinct + 1.0))
    logs = F.col("w.logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1.0))
    added = {
        "n_tokens": tokens,
        "n_known": F.col("w.n_known") + F.coalesce("more", F.lit(0)) + int(ends > 0),
        "train_tokens": F.lit(total).cast("bigint"),
        "base_score": logs - tokens * F.lit(each),
        "score": F.col("score"),
    }
    kept = [F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c not in added and (keep_text or c != text)]
    rows = rows.select("key", "row", "w", *["text"] * keep_text)
    return rows.join(scores, "key").join(rare, "key", "left").select(*kept, *(c.alias(name) for name, c in added.items()))
