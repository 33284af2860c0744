"""The registry of watched datasets: registration events, latest valid one wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CRITICALITY_LEVELS = ("low", "medium", "high", "critical")
REGISTRY_COLUMNS = (
    "dataset_id",
    "name",
    "source_type",
    "environment",
    "owner",
    "criticality",
    "config_reference",
    "registered_at",
)


def is_valid_registration() -> F.Column:
    """Criticality must be exactly one of the four levels (case and spaces matter)."""
    return F.coalesce(F.col("criticality").isin(*CRITICALITY_LEVELS), F.lit(False))


def current_registry(registrations: DataFrame) -> DataFrame:
    """One row per dataset_id: its valid registration with the latest registered_at.

    ``max_by`` over a struct keeps one row per dataset in a single aggregation
    (partial aggregation map-side, no sort).
    """
    valid = registrations.where(is_valid_registration())
    latest = valid.groupBy("dataset_id").agg(
        F.max_by(F.struct(*[c for c in REGISTRY_COLUMNS if c != "dataset_id"]), F.col("registered_at")).alias("r")
    )
    return latest.select("dataset_id", "r.*").select(*REGISTRY_COLUMNS)


def quarantined_registrations(registrations: DataFrame) -> DataFrame:
    """Registration rows set aside for an invalid criticality."""
    return registrations.where(~is_valid_registration()).dropDuplicates()
