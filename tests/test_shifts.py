"""Level shifts: the best cuts against trying all, and made-up series with known shifts."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

import numpy as np
import pytest

from loglens.operators.shifts import best_cuts, level_shifts, traffic_change_points


def test_cuts_equal_the_best_of_all(spark):
    rng = np.random.default_rng(1)
    for _ in range(20):
        values = np.repeat(rng.normal(0, 3, 4), 3)[:11] + rng.normal(0, 0.5, 11)
        cost = lambda cuts: len(cuts) * 2.0 + sum(((x - x.mean()) ** 2).sum() for x in np.split(values, cuts))
        every = (c for n in range(4) for c in itertools.combinations(range(2, 10), n) if all(b - a > 1 for a, b in itertools.pairwise(c)))
        best = min(map(list, every), key=cost)
        assert cost(best_cuts(values, 2.0, 2)) == pytest.approx(cost(best))


def test_daily_rhythm_is_no_shift():
    rng, hours = np.random.default_rng(2), np.arange(1000, 1000 + 24 * 20)
    usual = 200 + 150 * np.sin(hours / 24 * 2 * np.pi)
    assert level_shifts(hours, rng.poisson(usual)) == []
    found = level_shifts(hours, rng.poisson(np.where(hours < 1200, usual, usual / 3)))
    assert len(found) == 1 and abs(found[0][0] - 1200) <= 2 and found[0][1] > 2 * found[0][2]
    assert level_shifts(hours[:1], np.array([5])) == []


def test_servers_are_judged_apart(spark):
    """Made-up requests: one server loses most of its traffic at noon of the sixth day, the other doesn't."""
    rows, start = [], datetime(2026, 6, 1)
    for server in ("a", "b"):
        for hour in range(24 * 12):
            at = start + timedelta(hours=hour)
            rows += [(f"/logs/{server}/x", at.year, at.month, at.day, at.hour, 0, 0)] * (4 if server == "a" and hour >= 132 else 20)
    logs = spark.createDataFrame(rows, "file string, year int, month int, day int, hour int, minute int, second int")
    assert [tuple(r) for r in traffic_change_points(logs).collect()] == [("a", datetime(2026, 6, 6, 12), 20.0, 4.0)]
    assert traffic_change_points(logs.limit(0)).count() == 0
