"""Profiles: many measures of many columns in a single scan.

* :func:`column_profile`: rows, nulls, null rate, distinct and duplicate counts
  of every column in one scan (or, optionally, with one single-column branch
  per distinct count); each batch of rows is reduced to its values with their
  counts, so a hot value costs one row per batch and a task holds one batch.
* :func:`key_duplicates`: per key column, values seen twice or more. All key
  columns of a table are grouped in one shuffle by (column, value).
* :func:`repeated_rows`: rows identical in every column.
* :func:`latest_values`: newest value of each timestamp column and its age.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.functions.canonical import canonical_type
from assayer.functions.columns import quote
from assayer.operators.rules import aggregate, minutes_between


TEXT_IS_EXACT = (T.IntegralType, T.DecimalType, T.BooleanType, T.DateType, T.TimestampNTZType)


def exact_text(column: Column, kind: T.DataType) -> Column | None:
    """The column as text that is equal exactly where its values are; None for types without one."""
    if isinstance(kind, T.FractionalType) and not isinstance(kind, T.DecimalType):
        return (column.cast("double") + F.lit(0.0)).cast("string")  # -0.0 equals 0.0
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(column).cast("string")
    return column.cast("string") if kind == T.StringType() or isinstance(kind, TEXT_IS_EXACT) else None


def value_counts(df: DataFrame) -> DataFrame:
    """Rows (ordinal, value, n): how often each value of each text column occurs, null included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, column in enumerate(batch.columns):
                value, n = column.value_counts().flatten()
                yield pa.RecordBatch.from_pydict({"ordinal": pa.array([i] * len(n), pa.int32()), "value": value, "n": n})

    counted = df.mapInArrow(count, "ordinal int, value string, n long")
    # Most values of a key column are new in every batch: they are summed up after the shuffle only.
    return counted.repartition("ordinal", "value").groupBy("ordinal", "value").agg(F.sum("n").alias("n"))


def column_counts(df: DataFrame, columns: list[str], single_scan: bool) -> DataFrame:
    """One row per column: its ordinal in ``columns``, rows, nulls and distinct_values."""
    texts = [exact_text(F.col(quote(c)), df.select(quote(c)).schema[0].dataType) for c in columns]
    if single_scan and all(t is not None for t in texts):
        values = value_counts(df.select(*[t.alias(f"_v{i}") for i, t in enumerate(texts)]))
        return values.groupBy("ordinal").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
        )
    plain = [F.count(F.lit(1)).alias("_rows")]
    plain += [F.count_if(F.col(quote(c)).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    distinct = [F.count_distinct(F.col(quote(c))).alias(f"_d{i}") for i, c in enumerate(columns)]
    entries = [
        F.struct(
            F.lit(i).alias("ordinal"),
            F.col("_rows").alias("rows"),
            F.col(f"_n{i}").alias("nulls"),
            F.col(f"_d{i}").alias("distinct_values"),
        )
        for i in range(len(columns))
    ]
    return aggregate(df, [], plain, distinct, single_scan).select(F.inline(F.array(*entries)))


def column_profile(df: DataFrame, columns: list[str] | None = None, single_scan: bool = True) -> DataFrame:
    """One row per column: column_name, canonical_type, rows, nulls, null_rate,
    distinct_values, duplicates.

    By default one scan computes everything; ``single_scan=False`` gives each
    distinct count its own single-column branch (see
    :func:`assayer.operators.rules.aggregate`)."""
    columns = columns or df.columns
    types = {f.name: canonical_type(f.dataType) for f in df.schema.fields}
    names = df.sparkSession.createDataFrame(
        [(i, c, types.get(c, "unknown")) for i, c in enumerate(columns)], "ordinal int, column_name string, canonical_type string"
    )
    counts = names.join(column_counts(df, columns, single_scan), "ordinal", "left")
    return counts.na.fill(0, ["rows", "nulls", "distinct_values"]).select(
        "column_name",
        "canonical_type",
        "rows",
        "nulls",
        F.when(F.col("rows") == 0, F.lit(0.0))
        .otherwise(F.col("nulls").cast("double") / F.col("rows").cast("double"))
        .alias("null_rate"),
        "distinct_values",
        (F.col("rows") - F.col("nulls") - F.col("distinct_values")).alias("duplicates"),
    )


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: column_name, rows, nulls (NaN is not null). One fused scan."""
    columns = columns or df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(quote(c)).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*entries)))


def key_duplicates(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """Per key column: non_null, distinct_values, duplicates, keys_repeated.

    Key values are compared as text, which is exact for integer and string keys.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast("string").alias("v")) for c in columns]
    )
    per_value = (
        df.select(F.inline(pairs))
        .where(F.col("v").isNotNull())
        .groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_if(F.col("n") >= 2).alias("keys_repeated"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per_column, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        (F.coalesce("non_null", F.lit(0)) - F.coalesce("distinct_values", F.lit(0))).cast("long").alias("duplicates"),
        F.coalesce("keys_repeated", F.lit(0)).cast("long").alias("keys_repeated"),
    )


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct_rows and repeated_rows comparing every column (nulls equal, NaN equal)."""
    groups = df.groupBy(*[F.col(quote(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def timestamp_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]


def latest_values(df: DataFrame, table_name: str, as_of: Column) -> DataFrame:
    """Per timestamp column: max_ts and freshness_minutes at ``as_of`` (one scan)."""
    cols = timestamp_columns(df.schema)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, max_ts timestamp, freshness_minutes double"
        )
    wide = df.agg(*[F.max(F.col(quote(c))).alias(f"_m{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("max_ts")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries))).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "max_ts",
        minutes_between(F.col("max_ts"), as_of).alias("freshness_minutes"),
    )
