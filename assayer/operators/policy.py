"""Policies: the rules of each watched dataset, one row per rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.sources.tables import read_table


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Active policy rules; a repeated (dataset_id, rule_name) row counts once."""
    return read_table(spark, folder, "policy_rules").dropDuplicates(["dataset_id", "rule_name"])


def rules_of(rules: DataFrame, dataset_id: str) -> DataFrame:
    return rules.where(F.col("dataset_id") == F.lit(dataset_id))


def attach_rules(
    points: DataFrame, rules: DataFrame, name_col: str = "metric_name"
) -> DataFrame:
    """Join measured points to their rule by (dataset_id, rule name).

    Spark broadcasts the rules where they are small enough.
    """
    r = rules.withColumnRenamed("dataset_id", "_rule_dataset")
    joined = points.join(
        r,
        (points["dataset_id"] == r["_rule_dataset"]) & (points[name_col] == r["rule_name"]),
        "inner",
    )
    return joined.drop("_rule_dataset")


def local_policy(spark: SparkSession, rules: DataFrame) -> tuple[DataFrame, list]:
    """Collect one dataset's policy (its configuration) once.

    Returns the rows and a local DataFrame of them: Spark knows
    its size when it joins it, and checks run on the rows directly.
    """
    rows = rules.collect()
    return spark.createDataFrame(rows, rules.schema), rows
