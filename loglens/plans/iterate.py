"""Shared storage for jobs: the cluster's checkpoint folder, lineage cuts and scratch tables.

Iterative jobs (label propagation, link rank) and jobs that write tables need
a folder every executor can reach. On a cluster it is the one named in
``spark.checkpoint.dir``; only a local-mode session, whose one machine is the
whole cluster, gets a temporary folder when it names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from the SparkContext or ``spark.checkpoint.dir``.

    A session in local mode runs on one machine, so when it names no folder
    a fresh temporary folder is the shared folder. On a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "this job needs a shared folder: set spark.checkpoint.dir to a location every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="loglens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique location under the shared folder for one run's intermediate table."""
    return f"{shared_dir(spark).rstrip('/')}/loglens-{purpose}-{uuid.uuid4().hex}"


class Checkpointer:
    """Cuts the lineage of iterated DataFrames with reliable checkpoints.

    A reliable checkpoint is written to the shared folder, so a lost executor
    does not force the loop to recompute from its first round.
    """

    def __init__(self, spark: SparkSession, every: int = 1):
        shared_dir(spark)
        self.every = max(1, every)
        self.calls = 0

    def cut(self, df: DataFrame, force: bool = False) -> DataFrame:
        """Checkpoint ``df`` on every ``every``-th call (or when forced); otherwise return it as is."""
        self.calls += 1
        if force or self.calls % self.every == 0:
            return df.checkpoint(eager=True)
        return df


def number_rows(rows: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """Adds each row's place in the given order, from 1, and stores the rows sorted.

    Rows are sorted by ranges, so no task sees them all; a range starts where the one before it ended. Equal
    rows may come in any order.
    """
    cut = Checkpointer(rows.sparkSession).cut
    rows = cut(cut(rows).repartitionByRange(*order).sortWithinPartitions(*order))
    # The lower 33 bits of these ids number the rows of one partition.
    own = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = rows.withColumns({"_part": F.spark_partition_id(), "_row": own})
    before, starts = 0, []
    for part, n in sorted(map(tuple, rows.groupBy("_part").count().collect())):
        starts.append((part, before))
        before += n
    starts = rows.sparkSession.createDataFrame(starts, "_part int, _before bigint")
    places = rows.join(F.broadcast(starts), "_part").withColumn(name, F.col("_before") + F.col("_row") + 1)
    return places.drop("_part", "_row", "_before")
