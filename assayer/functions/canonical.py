"""Canonical type vocabulary shared by every source.

Schema rules compare canonical names, so a column stored as ``bigint`` in one
engine and ``int`` in another is still an ``integer``. The mapping depends only
on the schema, never on the rows, so it also works for empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The canonical type names, as written in expected schemas.
CANONICAL_TYPES = ("string", "integer", "float", "decimal", "boolean", "timestamp", "date", "unknown")


def canonical_type(data_type: T.DataType) -> str:
    """Canonical name of a Spark data type."""
    if isinstance(data_type, (T.StringType, T.CharType, T.VarcharType)):
        return "string"
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return "float"
    if isinstance(data_type, T.DecimalType):
        return "decimal"
    if isinstance(data_type, T.BooleanType):
        return "boolean"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(data_type, T.DateType):
        return "date"
    return "unknown"


def canonical_columns(schema: T.StructType) -> list[tuple[str, int, str]]:
    """(column_name, 1-based ordinal, canonical_type) of the top-level columns."""
    return [(f.name, i + 1, canonical_type(f.dataType)) for i, f in enumerate(schema.fields)]


COLUMN_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("canonical_type", T.StringType(), False),
    ]
)


def column_types_frame(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per (table, column) with its canonical type, built from schemas only."""
    rows = [
        (table, name, ordinal, ctype)
        for table, schema in schemas.items()
        for name, ordinal, ctype in canonical_columns(schema)
    ]
    return spark.createDataFrame(rows, COLUMN_TYPES_SCHEMA)
