"""Validating datasets that are not plain tables: a document collection read
as raw JSON text, and a filtered view of a feed treated as a dataset of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.config import new_work_dir
from assayer.operators.policy import read_rules, rules_of
from assayer.operators.rules import document_measurable, measure, table_measurable
from assayer.plans.validate import policy_specs
from assayer.sources.documents import parse_documents
from assayer.sources.tables import read_table

AS_OF = "2026-07-08 00:00:00"


def validate_documents(docs: DataFrame, rules: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Measure document rules in one pass over the raw JSON text.

    Unparsable documents count as rows whose fields are all null and are
    counted in ``bad_documents``; with ``quarantine_path`` they are also
    written aside for inspection.
    """
    parsed = parse_documents(docs)
    if quarantine_path is not None:
        parsed.where(F.col("_doc_bad")).drop("_doc_v", "_doc_bad").write.mode("errorifexists").parquet(quarantine_path)
    specs = policy_specs(rules)
    out = measure(
        document_measurable(parsed),
        specs,
        extra={"bad_documents": F.count_if(F.col("_doc_bad"))},
    )
    return out.select("rule_name", "rule_type", "value", F.col("bad_documents").cast("long"))


def document_collection_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review documents validated against their policy: nulls, duplicates, volume."""
    docs = read_table(spark, tables_dir, "review_docs")
    rules = rules_of(read_rules(spark, tables_dir), "shop.review_docs")
    return validate_documents(docs, rules, new_work_dir(spark, "bad-documents") + "/documents")


ROW_LEVEL_TYPES = ("row_count", "null_rate", "uniqueness", "freshness")


def validate_view(view: DataFrame, rules: DataFrame, as_of: str) -> DataFrame:
    """Row-level rules over a view; static rules judged by their limits, others unjudged.

    A view has no history of its own, so adaptive strategies give no status.
    """
    rules = rules.where(F.col("rule_type").isin(*ROW_LEVEL_TYPES))
    values = measure(table_measurable(view), policy_specs(rules), as_of=F.to_timestamp(F.lit(as_of)))
    limits = rules.select("rule_name", "strategy", "min_value", "max_value")
    v = F.col("value")
    static_ok = (
        v.isNotNull()
        & ~F.isnan(v)
        & (F.col("min_value").isNull() | (v >= F.col("min_value")))
        & (F.col("max_value").isNull() | (v <= F.col("max_value")))
    )
    status = F.when(F.col("strategy") == "static", F.when(static_ok, F.lit("pass")).otherwise(F.lit("fail")))
    return values.join(limits, "rule_name").select("rule_name", "rule_type", "value", status.alias("status"))


def validate_view_dataset(spark: SparkSession, tables_dir: str, channel: str = "partner") -> DataFrame:
    """Partner-channel orders validated as a dataset of their own with the feed's row-level rules."""
    view = read_table(spark, tables_dir, "order_feed").where(F.col("channel") == channel)
    rules = rules_of(read_rules(spark, tables_dir), "shop.order_feed")
    return validate_view(view, rules, AS_OF)


# --- reference SQL (DuckDB, tables as views) ------------------------------------

VALIDATE_VIEW_DATASET_SQL = """
WITH v AS (SELECT * FROM order_feed WHERE channel = 'partner'),
r AS (SELECT DISTINCT ON (dataset_id, rule_name) * FROM policy_rules
      WHERE dataset_id = 'shop.order_feed' AND rule_type IN ('row_count','null_rate','uniqueness','freshness')),
m AS (
  SELECT r.rule_name, r.rule_type, r.strategy, r.min_value, r.max_value,
    CASE r.rule_type
      WHEN 'row_count' THEN (SELECT count(*) FROM v)::DOUBLE
      WHEN 'null_rate' THEN CASE WHEN (SELECT count(*) FROM v) = 0 THEN 0.0 ELSE
        (CASE r.column_name WHEN 'customer_id' THEN (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM v)
                            WHEN 'amount' THEN (SELECT count(*) FILTER (WHERE amount IS NULL) FROM v) END)::DOUBLE
        / (SELECT count(*) FROM v) END
      WHEN 'uniqueness' THEN (CASE r.column_name WHEN 'order_id' THEN (SELECT count(order_id) - count(DISTINCT order_id) FROM v)
                                                  WHEN 'customer_id' THEN (SELECT count(customer_id) - count(DISTINCT customer_id) FROM v) END)::DOUBLE
      WHEN 'freshness' THEN coalesce((epoch_us(TIMESTAMPTZ '2026-07-08 00:00:00+00') - epoch_us(
        CASE r.column_name WHEN 'created_at' THEN (SELECT max(created_at) FROM v) WHEN 'ingested_at' THEN (SELECT max(ingested_at) FROM v) END))::DOUBLE / 6e7,
        'Infinity'::DOUBLE)
    END AS value
  FROM r
)
SELECT rule_name, rule_type, value,
  CASE WHEN strategy = 'static' THEN
    CASE WHEN NOT isnan(value) AND (min_value IS NULL OR value >= min_value) AND (max_value IS NULL OR value <= max_value)
         THEN 'pass' ELSE 'fail' END END AS status
FROM m
"""

DOCUMENT_COLLECTION_VALIDATION_SQL = """
WITH d AS (SELECT *, json_valid(doc) AS ok FROM review_docs),
r AS (SELECT DISTINCT ON (dataset_id, rule_name) * FROM policy_rules WHERE dataset_id = 'shop.review_docs'),
bad AS (SELECT count(*) FILTER (WHERE doc IS NOT NULL AND NOT ok) AS n FROM d)
SELECT r.rule_name, r.rule_type,
  CASE r.rule_type
    WHEN 'row_count' THEN (SELECT count(*) FROM d)::DOUBLE
    WHEN 'null_rate' THEN (SELECT count(*) FILTER (WHERE NOT coalesce(ok, false)
                              OR json_type(doc, '$.' || r.column_name) IS NULL
                              OR json_type(doc, '$.' || r.column_name) = 'NULL') FROM d)::DOUBLE / (SELECT count(*) FROM d)
    WHEN 'uniqueness' THEN (SELECT count(review_id) - count(DISTINCT review_id) FROM d)::DOUBLE
  END AS value,
  (SELECT n FROM bad) AS bad_documents
FROM r
"""
