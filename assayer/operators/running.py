"""Median and median absolute deviation of all earlier values, kept up point by point.

Each task holds the values of one series at a time in ascending order. A new value
is put in its place, the median is read from the middle, and the values closest to
it are neighbours, so their greatest distance is found by bisection. A series costs
its own length in memory and about the logarithm of it per point, where collecting
the history for every row would cost its square.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nearest(values: list[float], middle: float, n: int) -> float:
    """The n-th smallest distance to ``middle`` among ascending values."""
    low, high = 0, len(values) - n
    while low < high:
        at = (low + high) // 2
        if middle - values[at] > values[at + n] - middle:
            low = at + 1
        else:
            high = at
    return max(abs(values[low] - middle), abs(values[low + n - 1] - middle))


class History:
    """The values of a series so far."""

    def __init__(self) -> None:
        self.values: list[float] = []
        self.nans = 0
        self.infinite = 0

    def add(self, value: float) -> None:
        if math.isnan(value):
            self.nans += 1
        else:
            self.infinite += math.isinf(value)
            insort(self.values, value)

    def middle(self) -> tuple[float | None, float | None]:
        """Median and median absolute deviation; NaN counts as greater than all numbers."""
        n = len(self.values) + self.nans
        if not n:
            return None, None
        if self.nans or self.infinite:
            values = np.array(self.values + [math.nan] * self.nans)
            with np.errstate(invalid="ignore"):
                median = (values[(n - 1) // 2] + values[n // 2]) / 2 if n % 2 == 0 else values[n // 2]
                apart = np.sort(np.abs(values - median))
                return float(median), float(apart[n // 2] if n % 2 else (apart[n // 2 - 1] + apart[n // 2]) / 2)
        if n % 2:
            median = self.values[n // 2]
            return median, nearest(self.values, median, n // 2 + 1)
        median = (self.values[n // 2 - 1] + self.values[n // 2]) / 2
        return median, (nearest(self.values, median, n // 2) + nearest(self.values, median, n // 2 + 1)) / 2


def with_running_median(
    points: DataFrame, series: tuple[str, ...], order: tuple[str, ...], wanted: Column, median: str, deviation: str, value: str = "value"
) -> DataFrame:
    """Adds median and median absolute deviation of the earlier values of each point's series.

    They are null for the first point and where ``wanted`` is false; a series is
    either wanted as a whole or not. Null values are no history.
    """
    names = points.columns
    schema = T.StructType([*points.schema.fields, T.StructField(median, T.DoubleType()), T.StructField(deviation, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, history = None, History()
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in series))
            medians, deviations = [], []
            for key, x, some in zip(keys, batch.column(value).to_pylist(), batch.column("_wanted").to_pylist()):
                if key != current:
                    current, history = key, History()
                m, d = history.middle() if some else (None, None)
                medians.append(m)
                deviations.append(d)
                if some and x is not None:
                    history.add(x)
            columns = [batch.column(name) for name in names] + [pa.array(medians, pa.float64()), pa.array(deviations, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, median, deviation])

    marked = points.withColumn("_wanted", F.coalesce(wanted, F.lit(False)))
    return marked.repartition(*series).sortWithinPartitions(*series, *order).mapInArrow(run, schema)
