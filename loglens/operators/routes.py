"""Routes that many visitors take through the site, page after page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.keys import page_path, with_seconds
from loglens.plans.iterate import Checkpointer, number_rows

#: Neighbouring views that one task looks at together.
BLOCK = 1 << 20


def views_by_visit(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Page views as (visit, place, path): place counts all views by host and time, visit is the place of the first.

    Views are put in order over all hosts and looked at in blocks of equal size, so a host with very many views
    is shared among tasks. Each block also gets the last view of the one before.
    """
    path = page_path()
    views = with_seconds(logs.where(path.isNotNull()), "host", path.alias("path"), "file", "line_no")
    views = number_rows(views, [F.col(c) for c in ("host", "secs", "file", "line_no")]).select("host", "secs", "path", "place")
    block = F.floor((F.col("place") - 1) / BLOCK)
    blocks = views.withColumn("block", F.explode(F.array_distinct(F.array(block, F.floor(F.col("place") / BLOCK)))))
    near = Window.partitionBy("block").orderBy("place")
    goes_on = (F.col("host") == F.lag("host").over(near)) & (F.col("secs") - F.lag("secs").over(near) <= gap_seconds)
    begun = blocks.withColumn("begin", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("place"))).where(block == F.col("block"))
    begun = begun.withColumn("visit", F.max("begin").over(near))
    last = begun.groupBy("block").agg(F.max("begin").alias("last"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select("block", F.max("last").over(earlier).alias("before"))
    return begun.join(last, "block").select(F.coalesce("visit", "before").alias("visit"), "place", "path")


def frequent_routes(logs: DataFrame, percent: int = 1, gap_seconds: int = 1800) -> DataFrame:
    """Runs of two or more views that occur in at least so many percent of the visits with two views, and in two visits.

    ``logs`` hold each file line once. A run can only be frequent if both runs that are one view shorter are, so
    each round joins neighbouring frequent runs and counts the visits of the results. The rounds end with
    the longest frequent route.
    """
    cut = Checkpointer(logs.sparkSession).cut
    views = cut(views_by_visit(logs, gap_seconds))
    total = views.where(F.col("place") == F.col("visit") + 1).count()
    least = max(2, -(-total * percent // 100))
    runs, pages, found = views.select("visit", "place", F.col("path").alias("route"), F.col("path").alias("last")), 1, []
    while True:
        counts = runs.select("visit", "route").distinct().groupBy("route").agg(F.count("*").alias("visits"))
        counts = cut(counts.where(F.col("visits") >= least))
        if pages > 1:
            found.append(counts.select("route", F.lit(pages).alias("pages"), "visits", (F.col("visits") / total).alias("share")))
        if counts.isEmpty():
            return reduce(DataFrame.union, found) if found else counts.select("route", F.lit(1).alias("pages"), "visits", F.lit(0.0).alias("share"))
        runs = runs.join(counts, "route", "left_semi")
        after = runs.select("visit", (F.col("place") - 1).alias("place"), F.col("last").alias("next"))
        runs = runs.join(after, ["visit", "place"])
        runs = cut(runs.select("visit", "place", F.concat_ws(" ", "route", "next").alias("route"), F.col("next").alias("last")))
        pages += 1
