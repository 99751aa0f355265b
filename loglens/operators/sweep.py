"""Peaks of a level that rises and falls over time, found in bounded pieces of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_levels(steps: DataFrame, keys: Sequence[str], span: int) -> DataFrame:
    """Per key: ``peak``, the highest level, and ``peak_at``, the earliest instant with it.

    ``steps`` has the keys, an instant ``at`` (BIGINT), the ``step`` by which the level changes there, and
    ``counts``, whether the instant may be a peak. Running sums are taken within spans of ``span`` units and
    then moved by the level at each span's start, so a key with very many steps is shared among tasks.
    """
    at = F.col("at")
    net = steps.groupBy(*keys, "at").agg(F.sum("step").alias("step"), F.max("counts").alias("counts"))
    in_span = Window.partitionBy(*keys, "span").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        net.withColumn("span", at - F.pmod(at, F.lit(span)))
        .withColumn("level", F.sum("step").over(in_span))
        .groupBy(*keys, "span")
        .agg(F.sum("step").alias("change"), F.max(F.when(F.col("counts"), F.struct("level", (-at).alias("back")))).alias("top"))
    )
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("top.level") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (
        spans.select(*keys, level.alias("level"), F.col("top.back").alias("back"))
        .where(F.col("level").isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct("level", "back")).alias("top"))
        .select(*keys, F.col("top.level").alias("peak"), (-F.col("top.back")).alias("peak_at"))
    )
