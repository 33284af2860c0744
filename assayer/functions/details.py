"""Reading the recorded judge details of stored verdicts.

Details are stored as a JSON object whose keys depend on the strategy. Old
records may hold bare ``Infinity`` / ``NaN`` numbers, which Spark's JSON reader
accepts. Two parses are kept side by side: a typed struct (a field is a number
only when the JSON value is a number; strings, booleans and nulls give NULL)
and a string map used to tell whether a key exists at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every numeric key any built-in strategy writes.
NUMERIC_KEYS = (
    "actual",
    "min",
    "max",
    "baseline",
    "deviation",
    "max_deviation",
    "mean",
    "stddev",
    "median",
    "mad_scaled",
    "lower",
    "upper",
    "n_sigma",
    "n_mad",
    "n_history",
    "n_history_in_bucket",
    "n_history_total",
)

_SCHEMA = ", ".join([f"`{k}` double" for k in NUMERIC_KEYS] + ["`method` string", "`dimension` string", "`note` string"])


def parse_details(details: Column) -> Column:
    """Typed struct of the known keys; NULL for null or unparsable text."""
    return F.from_json(details, _SCHEMA, {"allowNonNumericNumbers": "true"})


def details_keys(details: Column) -> Column:
    """map<string,string> of the raw object, used for key-existence checks."""
    return F.from_json(details, "map<string,string>", {"allowNonNumericNumbers": "true"})


def has_key(keys: Column, key: str) -> Column:
    """True when the details object holds ``key`` (whatever its value)."""
    return F.coalesce(F.map_contains_key(keys, F.lit(key)), F.lit(False))
