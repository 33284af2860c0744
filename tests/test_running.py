"""Running medians against sorting the whole history for every point."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayer.operators.running import History, with_running_median


def _plain(values):
    if not values:
        return None, None
    # numpy sorts NaN behind all numbers
    ordered = np.sort(np.array(values))
    n = len(ordered)
    with np.errstate(invalid="ignore"):
        median = ordered[n // 2] if n % 2 else (ordered[n // 2 - 1] + ordered[n // 2]) / 2
        apart = np.sort(np.abs(ordered - median))
        return median, apart[n // 2] if n % 2 else (apart[n // 2 - 1] + apart[n // 2]) / 2


@pytest.mark.parametrize("odd", [(), (math.inf,), (math.nan, -math.inf, math.inf)])
def test_every_prefix(odd):
    rng = random.Random(4)
    for _ in range(60):
        history, seen = History(), []
        for _ in range(rng.randint(0, 40)):
            assert np.array_equal(np.array(history.middle(), float), np.array(_plain(seen), float), equal_nan=True)
            seen.append(rng.choice([rng.gauss(0, 9), float(rng.randint(-3, 3)), *odd]))
            history.add(seen[-1])


def test_long_series_take_little_more_than_their_length(spark):
    rng, history, start = random.Random(6), History(), time.perf_counter()
    for _ in range(100_000):
        history.middle()
        history.add(rng.random())
    assert time.perf_counter() - start < 60
    assert np.allclose(history.middle(), (0.5, 0.25), atol=0.01)


def test_series_are_kept_apart(spark):
    rows = [("a", i, float(i % 7), True) for i in range(50)] + [("b", i, None if i == 3 else -float(i), True) for i in range(9)] + [(None, 1, 5.0, False)]
    points = spark.createDataFrame(rows, "s string, at int, value double, some boolean").repartition(5)
    found = with_running_median(points, ("s",), ("at",), F.col("some"), "median", "mad").collect()
    assert len(found) == len(rows)
    for r in found:
        earlier = [v for s, at, v, some in rows if s == r.s and at < r.at and v is not None and some]
        assert (r.median, r.mad) == _plain(earlier)
