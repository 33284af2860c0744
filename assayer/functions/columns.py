"""Safe column references.

Names are always quoted so spaces, dots or back-ticks in a column name cannot
change the meaning of an expression. A dotted name means the flat column when
one exists with exactly that name, otherwise a path into nested structs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_ref(schema: T.StructType, name: str) -> Column:
    """Column for ``name``: the flat column if present, else the nested path."""
    if name in schema.fieldNames():
        return F.col(quote(name))
    parts = name.split(".")
    return F.col(".".join(quote(p) for p in parts))


def has_column(schema: T.StructType, name: str) -> bool:
    """True if ``name`` resolves to a flat column or a nested struct path."""
    if name in schema.fieldNames():
        return True
    current: T.DataType = schema
    for part in name.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return False
        current = current[part].dataType
    return True


def resolve_type(schema: T.StructType, name: str) -> T.DataType:
    """Data type of a flat column or nested path."""
    if name in schema.fieldNames():
        return schema[name].dataType
    current: T.DataType = schema
    for part in name.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            raise KeyError(f"column {name!r} not found")
        current = current[part].dataType
    return current
