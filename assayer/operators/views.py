"""Read models over the run store: health, latest runs, priorities, bands.

Building blocks shared by the history views. Each is a DataFrame expression
over the committed store tables; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.details import details_keys, has_key, parse_details
from assayer.operators.incidents import PRIORITY_RANK, map_lookup

HEALTH_ORDER = {"critical": 1, "degraded": 2, "unknown": 3, "healthy": 4}


def latest_run_per_dataset(runs: DataFrame) -> DataFrame:
    """The run with the greatest started_at per dataset (ties: greatest run_id)."""
    return runs.groupBy("dataset_id").agg(
        F.max_by(
            F.struct("run_id", "started_at", "status"), F.struct("started_at", "run_id")
        ).alias("r")
    ).select("dataset_id", "r.run_id", "r.started_at", "r.status")


def highest_priority(priority: Column) -> Column:
    """Aggregate: highest priority label (info < warning < high < critical), NULL if none."""
    return F.max_by(priority, map_lookup(PRIORITY_RANK, priority))


def priority_per_run(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("run_id").agg(
        highest_priority(F.col("priority")).alias("highest_incident_priority"),
        F.count(F.lit(1)).alias("n_incidents"),
        F.count_if(F.col("priority") == "critical").alias("n_critical"),
    )


def health_label(n_incidents: Column, n_critical: Column, has_run: Column) -> Column:
    return (
        F.when(~has_run, F.lit("unknown"))
        .when(F.coalesce(n_incidents, F.lit(0)) == 0, F.lit("healthy"))
        .when(n_critical > 0, F.lit("critical"))
        .otherwise(F.lit("degraded"))
    )


def _numeric_side(struct_value: Column, keys: Column, key: str) -> Column:
    """A numeric value only if the JSON value was a number (not a string)."""
    raw = F.element_at(keys, F.lit(key))
    # a JSON string spelling a special number is text, not a number
    text_special = raw.rlike(r"^[+-]?(Infinity|NaN|INF|inf|nan)$")
    return F.when(F.coalesce(text_special, F.lit(False)), F.lit(None).cast("double")).otherwise(struct_value)


def band_from_details(details: Column) -> tuple[Column, Column]:
    """(lower, upper) edge a stored verdict was judged against, from its details."""
    d = parse_details(details)
    keys = details_keys(details)
    empty = details.isNull() | (F.trim(details) == "") | keys.isNull() | (F.size(keys) == 0)
    lower = _numeric_side(d["lower"], keys, "lower")
    upper = _numeric_side(d["upper"], keys, "upper")
    mn = _numeric_side(d["min"], keys, "min")
    mx = _numeric_side(d["max"], keys, "max")
    base = _numeric_side(d["baseline"], keys, "baseline")
    md = _numeric_side(d["max_deviation"], keys, "max_deviation")
    has_bounds = has_key(keys, "lower") | has_key(keys, "upper")
    is_static = F.coalesce(d["method"] == "static", F.lit(False)) | has_key(keys, "min") | has_key(keys, "max")
    has_pct = base.isNotNull() & md.isNotNull()
    null = F.lit(None).cast("double")
    lo = (
        F.when(empty, null)
        .when(has_bounds, lower)
        .when(is_static, mn)
        .when(has_pct, base - F.abs(base) * md)
        .otherwise(null)
    )
    hi = (
        F.when(empty, null)
        .when(has_bounds, upper)
        .when(is_static, mx)
        .when(has_pct, base + F.abs(base) * md)
        .otherwise(null)
    )
    return lo, hi
