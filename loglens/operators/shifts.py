"""Hours at which a server's level of requests shifts for good."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.keys import file_server, instant, with_seconds

_SHIFTS = "server string, hour bigint, requests_before double, requests_after double"


def best_cuts(values: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Where to cut a series into stretches with one level each, so that squared errors and penalties for cuts are least.

    Each stretch has at least the shortest length. Exact: for each end, every possible last cut is tried.
    """
    n = len(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    least, last = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    least[0] = -penalty
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        error = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        costs = least[start] + error + penalty
        last[end] = costs.argmin()
        least[end] = costs[last[end]]
    cuts, end = [], n
    while end and last[end]:
        end = int(last[end])
        cuts.append(end)
    return cuts[::-1]


def level_shifts(hours: np.ndarray, requests: np.ndarray, shortest: int = 24) -> list[tuple[int, float, float]]:
    """The first hour of each new level, with the mean requests an hour before and after it.

    Levels are compared as logarithms, after taking out how far the hour of the day usually is from its day's
    median; the penalty for a cut follows from how much neighbouring hours differ by chance.
    """
    first = hours.min()
    counts = np.zeros(hours.max() - first + 1)
    counts[hours - first] = requests
    levels = np.log1p(counts)
    day, of_day = np.divmod(np.arange(len(counts)) + first, 24)
    apart = levels - np.array([np.median(levels[day == d]) for d in np.unique(day)])[day - day[0]]
    for hour in np.unique(of_day):
        levels[of_day == hour] -= np.median(apart[of_day == hour])
    noise = (np.median(abs(np.diff(levels))) / 0.954) ** 2 if len(levels) > 1 else 0.0
    cuts = best_cuts(levels, 6 * max(noise, 1e-4) * np.log(len(levels) + 1), shortest)
    edges = [0, *cuts, len(counts)]
    means = [counts[a:b].mean() for a, b in zip(edges, edges[1:])]
    return [(int(first + cut), before, after) for cut, before, after in zip(cuts, means, means[1:])]


def traffic_change_points(logs: DataFrame) -> DataFrame:
    """Per server the hours from which it gets lastingly more or fewer requests, and its level before and after.

    ``logs`` have ``file``. Requests are counted by hour first, so a server's series is as long as the time that
    the logs span, however much traffic it has. A level has to last for a day.
    """

    def shifts(series: pa.Table) -> pa.Table:
        found = level_shifts(series["hour"].to_numpy(), series["requests"].to_numpy())
        hour, before, after = zip(*found) if found else ((), (), ())
        names = pa.array([series["server"][0].as_py()] * len(found), pa.string())
        columns = [names, pa.array(hour, pa.int64()), pa.array(before, pa.float64()), pa.array(after, pa.float64())]
        return pa.table(columns, ["server", "hour", "requests_before", "requests_after"])

    hour = F.floor(F.col("secs") / 3600)
    counts = with_seconds(logs, file_server().alias("server")).groupBy("server", hour.alias("hour")).agg(F.count("*").alias("requests"))
    found = counts.groupBy("server").applyInArrow(shifts, _SHIFTS)
    return found.select("server", instant("SECOND", F.col("hour") * 3600).alias("changed_at"), "requests_before", "requests_after")
