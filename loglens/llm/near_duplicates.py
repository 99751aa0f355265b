"""Groups documents whose sets of word shingles are nearly equal.

Documents with equal sets are folded into one node first. MinHash bands put likely partners into the
same bucket; odd sketches, parity bitmaps whose XOR counts how much two sets differ, drop the others; the
full shingle sets decide every link. Each bucket first links its members to one of them. Members that
this leaves outside of the bucket's largest group are then compared with all others, in blocks, so that no link
between groups is missed while the pairs inside a group are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import components
from loglens.llm.rows import packed
from loglens.llm.words import NOT_SPACE, mix, split_words, windows
from loglens.plans.iterate import Checkpointer

SAMPLES = 192
SAMPLE_BITS, SET_BITS = 1024, 2048
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Compared with each other at once: members of a bucket in a task.
BLOCK = 512
_PROFILE = "struct<n_shingles: bigint, print: bigint, bands: array<bigint>, sample_bits: binary, set_bits: binary>"


def _parity(rows: np.ndarray, bits: np.ndarray, n_rows: int, size: int) -> list[bytes]:
    """For each row, a bitmap in which a bit is set if an odd number of values fell on it."""
    counts = np.bincount(rows * size + bits.astype(np.int64), minlength=n_rows * size)
    return [x.tobytes() for x in np.packbits((counts & 1).astype(np.uint8).reshape(n_rows, size), axis=1)]


def _sets(texts: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """The distinct shingle hashes of each text, for a few hundred texts at a time."""
    for part in split_words(texts, NOT_SPACE):
        rows = [
            np.unique(windows(part.hashes[a:b], size)) for a, b in zip(part.splits[:-1].tolist(), part.splits[1:].tolist())
        ]
        for i in range(0, len(rows), 256):
            yield rows[i : i + 256]


def profile(size: int, percent: int):
    """An Arrow function: from texts to set size, fingerprint, band keys and the two parity bitmaps.

    A band has 6 MinHash values, or 5 if less than 85 % has to be shared: of two sets just similar enough,
    all bands differ once in 4 million pairs.
    """
    in_band = 6 if percent >= 85 else 5
    n_bands = SAMPLES // in_band

    def of(texts: pa.Array) -> pa.Array:
        n_shingles, prints, bands, splits, sampled, whole = [], [], [], [], [], []
        for sets in _sets(texts, size):
            n = np.array([len(x) for x in sets])
            full = np.flatnonzero(n)
            n_shingles.append(n)
            prints.append(np.zeros(len(n), np.uint64))
            part = np.zeros((len(n), n_bands), np.int64)
            sample = whole_set = [b""] * len(n)
            if len(full):
                hashes = np.concatenate(sets)
                starts = (np.cumsum(n) - n)[full]
                prints[-1][full] = mix(np.add.reduceat(mix(hashes ^ np.uint64(0x5BD1E995)), starts) + n[full].astype(np.uint64))
                least = np.empty((len(full), SAMPLES), np.uint64)
                for k, seed in enumerate(_SEEDS):
                    least[:, k] = np.minimum.reduceat(hashes * seed, starts)
                keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(full), 1))
                for r in range(in_band):
                    keys = mix(keys * np.uint64(31) + least[:, r : n_bands * in_band : in_band])
                part[full] = keys.view(np.int64)
                rows = np.repeat(np.arange(len(full)), SAMPLES)
                values = mix(least + np.arange(SAMPLES, dtype=np.uint64)).ravel() % np.uint64(SAMPLE_BITS)
                sample = _spread(_parity(rows, values, len(full), SAMPLE_BITS), full, len(n))
                rows = np.repeat(np.arange(len(full)), n[full])
                whole_set = _spread(_parity(rows, mix(hashes) % np.uint64(SET_BITS), len(full), SET_BITS), full, len(n))
            bands.append(part[full].ravel())
            splits.append(np.where(n > 0, n_bands, 0))
            sampled += sample
            whole += whole_set
        join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
        splits = np.concatenate(([0], np.cumsum(join(splits))))
        return pa.StructArray.from_arrays(
            [
                pa.array(join(n_shingles).astype(np.int64)),
                pa.array(join(prints).astype(np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(join(bands), pa.int64())),
                pa.array(sampled, pa.binary()),
                pa.array(whole, pa.binary()),
            ],
            ["n_shingles", "print", "bands", "sample_bits", "set_bits"],
        )

    return F.arrow_udf(of, _PROFILE)


def _spread(values: list[bytes], at: np.ndarray, n: int) -> list[bytes]:
    out = [b""] * n
    for i, x in zip(at.tolist(), values):
        out[i] = x
    return out


def shingle_sets(size: int):
    """An Arrow function: from texts to their sorted distinct shingle hashes, 8 bytes each."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for sets in _sets(texts, size) for x in sets], pa.binary())

    return F.arrow_udf(of, "binary")


def similar_sets(percent: int):
    """An Arrow function: whether 100 * intersection >= percent * union holds for two shingle sets."""

    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(z.as_buffer(), np.uint64) for z in (x, y))
            both = np.sort(np.concatenate((x, y)))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(of, "boolean")


def may_be_similar(n_a, n_b, sample_a, sample_b, set_a, set_b, percent: int) -> np.ndarray:
    """False where two sets can't be similar enough; the last axis of the bitmaps is 64-bit words.

    Set sizes and the XOR count of the whole sets' bitmaps are strict bounds: parity can only hide
    differences. The XOR count of the sampled bitmaps estimates the similarity; its limit lies six
    standard deviations from the count expected at the threshold.
    """
    small, large = np.minimum(n_a, n_b), np.maximum(n_a, n_b)
    out = 100 * small >= percent * large
    differ = np.bitwise_count(set_a ^ set_b).sum(-1, dtype=np.int64)
    out &= (200 - (100 - percent)) * differ <= (100 - percent) * (n_a + n_b)
    apart = 1 - percent / 100
    worst = 2 * (SAMPLES * apart + 6 * np.sqrt(SAMPLES * apart * (1 - apart)))
    return out & (np.bitwise_count(sample_a ^ sample_b).sum(-1, dtype=np.int64) <= worst)


def _bitmaps(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _pair_filter(percent: int):
    def of(n_a: pa.Array, n_b: pa.Array, sample_a: pa.Array, sample_b: pa.Array, set_a: pa.Array, set_b: pa.Array) -> pa.Array:
        if not len(n_a):
            return pa.array([], pa.bool_())
        maps = [_bitmaps(x) for x in (sample_a, sample_b, set_a, set_b)]
        return pa.array(may_be_similar(n_a.to_numpy(), n_b.to_numpy(), *maps, percent))

    return F.arrow_udf(of, "boolean")


def _compare_blocks(percent: int):
    """Pairs of different groups that may be similar: some outsiders of a bucket (side 0) against some of its members."""

    def of(block: pa.Table) -> pa.Table:
        node, group, n = (block[c].to_numpy() for c in ("node", "component", "n_shingles"))
        side = block["side"].to_numpy()
        sample, whole = _bitmaps(block["sample_bits"]), _bitmaps(block["set_bits"])
        a, b, members = [], [], np.flatnonzero(side == 1)
        for i in np.flatnonzero(side == 0).tolist():
            others = members[group[members] != group[i]]
            others = others[may_be_similar(n[i], n[others], sample[i], sample[others], whole[i], whole[others], percent)]
            a.append(np.full(len(others), node[i]))
            b.append(node[others])
        join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
        return pa.table({"a": pa.array(join(a), pa.int64()), "b": pa.array(join(b), pa.int64())})

    return of


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose full shingle sets are similar enough."""
    cut = Checkpointer(docs.sparkSession).cut
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = docs.join(wanted, "node", "left_semi")
    sets = cut(texts.select("node", shingle_sets(size)("text").alias("hashes")))
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("hashes").alias("set_b")), "b"
    )
    return cut(both.where(similar_sets(percent)("set_a", "set_b")).select("a", "b"))


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """For each document the size of its shingle set, its component and whether it is the one to keep.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links reach, itself included) and
    kept (doc_id = component_id). Two documents are linked if 100 * shared shingles >= percent * all
    shingles of both; percent has to be 80 or more. A text with fewer words than a shingle is one shingle.
    A null or blank text has no shingles and links with nothing. Rows with one doc_id count as one
    document. A row without a doc_id is kept as it is, in no component.
    """
    spark = docs.sparkSession
    cut = Checkpointer(spark).cut
    named = docs.select(F.col(doc_id).cast("bigint").alias("node"), F.col(text).alias("text"))
    profiles = cut(named.select("node", profile(shingle, percent)("text").alias("p")).select("node", "p.*"))
    copies = profiles.where("n_shingles > 0 and node is not null").groupBy("print", "n_shingles").agg(F.min("node").alias("first"))
    first = cut(
        profiles.join(copies.select("print", F.col("first").alias("node")), ["print", "node"], "left_semi").dropDuplicates(
            ["node", "print"]
        )
    )

    members = first.select("node", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    shared = cut(members.join(hubs.select("bucket", "hub"), "bucket"))
    bits = first.select("node", "n_shingles", "sample_bits", "set_bits")
    side = lambda name: bits.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in bits.columns[1:]))
    stars = shared.where("hub != node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    columns = [f"{c}_{x}" for c in bits.columns[1:] for x in "ab"]
    stars = cut(stars.join(side("a"), "a").join(side("b"), "b").where(_pair_filter(percent)(*columns)).select("a", "b"))
    links = _confirmed(stars, named, shingle, percent)
    groups = components(links)

    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    apart = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("members"), F.count("*").alias("groups"))
        .where("groups > 1 and members > 2")
        .select("bucket", F.col("main.component").alias("main"), "members", (F.col("members") - F.col("main.n")).alias("outsiders"))
    )
    blocks = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
    own = lambda size: F.pmod(F.xxhash64("node", "bucket"), blocks(size)).cast("int")
    every = lambda size: F.explode(F.sequence(F.lit(0), blocks(size) - 1))
    mixed = placed.join(apart, "bucket")
    columns = ["node", "component", "bucket"]
    outside = mixed.where("component != main").select(*columns, own("outsiders").alias("i"), every("members").alias("j"), F.lit(0).alias("side"))
    inside = mixed.select(*columns, every("outsiders").alias("i"), own("members").alias("j"), F.lit(1).alias("side"))
    dealt = outside.union(inside).join(bits, "node")
    rest = dealt.groupBy("bucket", "i", "j").applyInArrow(_compare_blocks(percent), "a bigint, b bigint")
    rest = cut(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(stars, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        more = _confirmed(rest, named, shingle, percent)
        if not more.isEmpty():
            groups = components(links.union(more))

    reached = copies.select("print", F.col("n_shingles").alias("size"), F.col("first").alias("node")).join(groups, "node", "left")
    found = reached.select("print", "size", F.coalesce("component", "node").alias("component_id"))
    out = profiles.select("node", "n_shingles", "print").join(
        found, (profiles["print"] == found["print"]) & (profiles["n_shingles"] == found["size"]), "left"
    )
    component = F.when(F.col("node").isNotNull(), F.coalesce("component_id", "node"))
    return out.select(F.col("node").alias("doc_id"), "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near duplicates, with its own columns; rows without a doc_id stay.

    Of rows that repeat a doc_id all stay or go together.
    """
    dropped = near_duplicates(docs, doc_id=doc_id, **options).where("not kept").select(F.col("doc_id").alias("id")).distinct()
    return packed(docs, id=doc_id).join(dropped, "id", "left_anti").select("row.*")
