"""Link importance of the site's pages: PageRank over the referer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.iterate import Checkpointer


def link_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """PageRank of every node of a weighted edge table (source_path -> endpoint, requests).

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) w(u,v) / W(u) + dangling mass / N),
    where nodes without out-edges spread their rank evenly. Power iteration
    runs until the L1 change of a round is at most ``tolerance``; the error
    left is then below tolerance * d / (1 - d). Each round is one join of the
    out-normalised edges with the ranks and one aggregation by target. Every
    round's ranks are checkpointed to the shared folder next to the previous
    ones, so lineage never grows and the convergence test is one aggregate.

    The edges are checkpointed first, so the log behind them is read once, and then hash-partitioned by source and the ranks by
    node, into the same number of partitions, and checkpoints keep that
    partitioning: the edge-rank join then moves no data, and a round shuffles
    only the per-target contributions, which combine map-side.
    """
    spark = edges.sparkSession
    ckpt = Checkpointer(spark)
    e = edges.select(
        F.col("source_path").alias("src"), F.col("endpoint").alias("dst"), F.col("requests").cast("double").alias("w")
    )
    e = ckpt.cut(e, force=True)
    out_weight = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = e.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    norm = ckpt.cut(norm.repartition(parts, "src"), force=True)
    nodes = nodes.select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    nodes = ckpt.cut(nodes.repartition(parts, "node"), force=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "endpoint STRING, rank DOUBLE")
    ranks = ckpt.cut(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")), force=True)
    while True:
        mass = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        inflow = (
            norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"))
        )
        stepped = ranks.join(inflow, "node", "left").select(
            "node",
            "has_out",
            F.col("rank").alias("old"),
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + mass / F.lit(float(n)))
            ).alias("rank"),
        )
        stepped = ckpt.cut(stepped, force=True)
        delta = stepped.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = stepped.drop("old")
        if delta is None or delta <= tolerance:
            break
    return ranks.select(F.col("node").alias("endpoint"), "rank")
