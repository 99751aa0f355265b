"""How many requests a cache would answer at each size, all sizes at once.

A cache that drops what was asked for longest ago answers a request if, since the last one for the same endpoint,
fewer different endpoints were asked for than it holds. With all requests numbered in order, that number follows
from how many earlier requests have their own predecessor at or before this request's. Those are counted in
three parts, so that no task needs more than one block of requests: in the same block by order, in the same
block by predecessor, and in blocks that are earlier in both ways, from a table of block sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.keys import with_seconds
from loglens.plans.iterate import Checkpointer, number_rows

#: Requests that one task holds, and blocks at most; a longer log gets larger blocks.
BLOCK, BLOCKS = 1 << 20, 2000


def smaller_before(keys: np.ndarray) -> np.ndarray:
    """For each key the number of smaller or equal ones before it, halving the range of keys from level to level."""
    n = len(keys)
    ranks = np.empty(n, np.int64)
    ranks[np.argsort(keys, kind="stable")] = np.arange(n)
    found, order = np.zeros(n, np.int64), np.arange(n)
    for bit in range(int(n).bit_length() - 1, -1, -1):
        # In order: by the higher bits of the rank, then by place.
        own = ranks[order]
        low = (own >> bit) & 1 == 0
        group = own >> (bit + 1)
        before = np.cumsum(low) - low
        first = np.flatnonzero(np.diff(group, prepend=-1))
        before -= np.repeat(before[first], np.diff(first, append=n))
        found[order[~low]] += before[~low]
        order = order[np.argsort(own >> bit, kind="stable")]
    return found


def reuse_distances(requests: DataFrame) -> DataFrame:
    """For requests (endpoint, place), numbered from 1: the different endpoints since the same one's last request, as distance.

    The first request for an endpoint has none.
    """
    cut = Checkpointer(requests.sparkSession).cut
    total = requests.count()
    size = max(BLOCK, -(-total // BLOCKS))
    block = lambda place: F.floor((F.col(place) - 1) / size).cast("int")
    # A very frequent endpoint is looked at block by block; only its first and last request of each meet.
    inside = Window.partitionBy("endpoint", "block").orderBy("place")
    near = requests.withColumn("block", block("place")).withColumn("last", F.lag("place").over(inside))
    edges = requests.groupBy("endpoint", block("place").alias("block")).agg(F.max("place").alias("latest"))
    edges = edges.select("endpoint", "block", F.lag("latest").over(Window.partitionBy("endpoint").orderBy("block")).alias("earlier"))
    linked = near.join(edges, ["endpoint", "block"]).select("place", "block", F.coalesce("last", "earlier", F.lit(0)).alias("last"))
    linked = cut(linked.withColumn("last_block", F.when(F.col("last") > 0, block("last")).otherwise(-1)))

    blocks = -(-total // size)
    sizes = np.zeros((blocks + 1, blocks + 1), np.int64)
    for r in linked.groupBy("block", "last_block").agg(F.count("*").alias("n")).collect():
        sizes[r.block + 1, r.last_block + 1] = r.n
    # Requests in earlier blocks whose predecessors lie in earlier blocks too, or that have none.
    earlier = requests.sparkSession.sparkContext.broadcast(sizes.cumsum(0).cumsum(1))

    def in_order(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        return pa.table([rows["place"], pa.array(smaller_before(rows["last"].to_numpy()))], ["place", "n"])

    def by_last(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("last")
        own, last = rows["block"].to_numpy(), rows["last_block"].to_numpy()
        before = smaller_before(own) - _equal_before(own)
        return pa.table([rows["place"], pa.array(before + earlier.value[own, last])], ["place", "n"])

    again = linked.where("last > 0")
    counted = linked.groupBy("block").applyInArrow(in_order, "place bigint, n bigint").union(
        again.groupBy("last_block").applyInArrow(by_last, "place bigint, n bigint")
    )
    sums = counted.groupBy("place").agg(F.sum("n").alias("n"))
    return again.join(sums, "place").select("place", (F.col("n") - F.col("last")).alias("distance"))


def _equal_before(keys: np.ndarray) -> np.ndarray:
    """For each key the number of equal ones before it."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    found = np.empty(len(keys), np.int64)
    found[order] = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
    return found


def cache_hit_curve(logs: DataFrame) -> DataFrame:
    """Per capacity 1, 2, 4 and so on, up to one that holds all endpoints: requests, hits and their share.

    ``logs`` hold each file line once, with ``file`` and ``line_no``. Requests are GETs answered 200 or 304, in the
    order of their stamps; the cache starts empty and makes room by dropping the endpoint asked for longest ago.
    """
    spark = logs.sparkSession
    wanted = logs.where((F.col("method") == "GET") & F.col("response_code").isin(200, 304))
    order = [F.col(c) for c in ("secs", "file", "line_no")]
    requests = number_rows(with_seconds(wanted, "endpoint", "file", "line_no"), order).select("endpoint", "place")
    total, endpoints = requests.agg(F.count("*"), F.count_distinct("endpoint")).first()
    if not total:
        return spark.createDataFrame([], "capacity bigint, requests bigint, hits bigint, hit_share double")
    capacity = F.expr("if(distance = 0, 1L, 1L << length(bin(distance)))")  # the first power of two above the distance
    hits = {r.capacity: r.n for r in reuse_distances(requests).groupBy(capacity.alias("capacity")).agg(F.count("*").alias("n")).collect()}
    rows, held, size = [], 0, 1
    while True:
        held += hits.get(size, 0)
        rows.append((size, total, held, held / total))
        if size >= endpoints:
            return spark.createDataFrame(rows, "capacity bigint, requests bigint, hits bigint, hit_share double")
        size *= 2
