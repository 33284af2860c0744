"""Places in ordered series, and series cut into pieces of equal length.

A series (the values or verdicts of one rule of one dataset) may hold a large share
of all rows, so none is ever gathered in one task. Rows are dealt to tasks by ranges
of series and order; each task counts what it holds of each series, and the
counts of the tasks before it give every row its place.

A frame of earlier rows then needs a piece of the series and the last rows of
the piece before: those are copied to the next piece, so the work grows with the
number of rows, whatever the time between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.config import HISTORY_LIMIT, cut

#: Rows of a series in one piece; larger pieces copy fewer rows, smaller ones spread a series over more tasks.
PIECE = 10_000


def numbered(rows: DataFrame, series: tuple[str, ...], order: tuple[str | Column, ...], name: str = "position") -> DataFrame:
    """Adds each row's place in its series, from 1; with no series columns, its place among all rows.

    ``order`` must leave no ties for the places to be the same on every run.
    """
    ranges = rows.repartitionByRange(*series, *order).sortWithinPartitions(*series, *order)
    # Ids ascend within a task, and their upper bits are the task's number.
    ranges = cut(ranges.withColumn("_id", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_id", 33)))
    keys = [F.col(k).alias(f"_key{i}") for i, k in enumerate(series)]
    counts = ranges.groupBy(*keys, F.col("_task").alias("_part")).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    # One row for each task that holds rows of a series.
    earlier = Window.partitionBy(*[f"_key{i}" for i in range(len(series))]).orderBy("_part")
    counts = counts.withColumn("_before", F.sum("_n").over(earlier) - F.col("_n")).drop("_n")
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(series)], F.col("_task") == F.col("_part"))
    place = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return ranges.join(counts, same).select(*[F.col(f"`{c}`") for c in rows.columns], place.alias(name))


def in_pieces(rows: DataFrame, size: int = PIECE, overlap: int = HISTORY_LIMIT, position: str = "position") -> DataFrame:
    """Adds ``_piece``; the last ``overlap`` rows of a piece come again in the next one, marked ``_earlier``."""
    if overlap > size:
        raise ValueError(f"pieces of {size} rows can't pass on {overlap}")
    place = F.col(position) - 1
    piece = F.floor(place / size)
    own = F.struct(piece.alias("_piece"), F.lit(False).alias("_earlier"))
    following = F.struct((piece + 1).alias("_piece"), F.lit(True).alias("_earlier"))
    both = F.when(place % size >= size - overlap, F.array(own, following)).otherwise(F.array(own))
    return rows.select("*", F.inline(both))
