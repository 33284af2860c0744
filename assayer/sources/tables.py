"""Declared schemas of the watched feeds and of the run store, and a reader for
a folder of Parquet tables (one ``<name>.parquet`` per table).

Reading with the declared schema keeps types stable across files and lets the
scan skip inference; Parquet column pruning and predicate pushdown then apply
to every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_FEED = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("load_day", T.DateType()),
        T.StructField("note", T.StringType()),
        T.StructField("coupon_code", T.StringType()),
    ]
)

SHIPMENT_FEED = T.StructType(
    [
        T.StructField("shipment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("weight_kg", T.DecimalType(10, 3)),
        T.StructField("insured", T.BooleanType()),
        T.StructField("shipped_at", T.TimestampType()),
    ]
)

REVIEW_DOCS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("product_sku", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("doc", T.StringType()),
    ]
)

VALIDATION_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("policy_version", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

RUN_METRICS = T.StructType(
    [
        T.StructField("metric_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
)

QUALITY_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("metric_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("strategy_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("blocking", T.BooleanType()),
        T.StructField("details", T.StringType()),
    ]
)

COMPONENTS = T.StructType(
    [
        T.StructField("severity", T.DoubleType()),
        T.StructField("criticality", T.DoubleType()),
        T.StructField("deviation", T.DoubleType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("components", COMPONENTS),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)

DATASET_REGISTRY = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("criticality", T.StringType()),
        T.StructField("config_reference", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

POLICY_RULES = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("policy_version", T.StringType()),
        T.StructField("rule_ord", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("rule_type", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_schema", T.MapType(T.StringType(), T.StringType())),
        T.StructField("severity", T.StringType()),
        T.StructField("blocking", T.BooleanType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("max_deviation", T.DoubleType()),
        T.StructField("n_sigma", T.DoubleType()),
        T.StructField("n_mad", T.DoubleType()),
        T.StructField("min_history", T.IntegerType()),
        T.StructField("dimension", T.StringType()),
    ]
)

ANOMALY_LABELS = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "order_feed": ORDER_FEED,
    "shipment_feed": SHIPMENT_FEED,
    "review_docs": REVIEW_DOCS,
    "validation_runs": VALIDATION_RUNS,
    "run_metrics": RUN_METRICS,
    "quality_events": QUALITY_EVENTS,
    "incidents": INCIDENTS,
    "dataset_registry": DATASET_REGISTRY,
    "policy_rules": POLICY_RULES,
    "anomaly_labels": ANOMALY_LABELS,
}

STORE_TABLES = ("validation_runs", "run_metrics", "quality_events", "incidents")

# The watched feeds: dataset id -> table name.
FEED_DATASETS = {
    "shop.order_feed": "order_feed",
    "logistics.shipment_feed": "shipment_feed",
    "shop.review_docs": "review_docs",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
