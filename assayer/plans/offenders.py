"""The records behind a finding, written out so that their owners can repair them:
rows that a feed's null-rate and uniqueness rules count, and orders and shipments
that don't match each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.config import cut, new_work_dir
from assayer.operators.policy import read_rules, rules_of
from assayer.operators.rules import Measurable, RuleSpec, check_rule_specs
from assayer.plans.validate import measurable_for, policy_specs
from assayer.sources.documents import PARSED
from assayer.sources.tables import FEED_DATASETS, read_table

# The column that names a record of each feed.
RECORD_IDS = {"shop.order_feed": "order_id", "logistics.shipment_feed": "shipment_id", "shop.review_docs": "review_id"}


def offending_rows(m: Measurable, rules: list[RuleSpec]) -> DataFrame:
    """The rows of a table that its null_rate and uniqueness rules count, with ``column_name`` and ``problem``.

    ``null``: the rule's column is null. ``repeated``: another row has the same
    value; all rows that share it are listed, exact copies included. A row comes
    once for each column and problem. Columns are resolved as they are when the
    rules are measured, so both see the same values.

    All null checks share one scan. A repeated value is found by a count of that
    column alone, and its rows by a semi join, which Spark broadcasts where few
    values repeat and splits where one value holds many rows.
    """
    rules = [r for r in rules if r.rule_type in ("null_rate", "uniqueness")]
    check_rule_specs(m, rules)
    nullable = sorted({r.column_name for r in rules if r.rule_type == "null_rate"})
    unique = sorted({r.column_name for r in rules if r.rule_type == "uniqueness"})
    own = [F.col(f"`{c}`") for c in m.df.columns if c not in (PARSED, "_doc_bad")]

    missing = F.array_compact(F.array(*[F.when(m.resolve(c, False).isNull(), F.lit(c)) for c in nullable]).cast("array<string>"))
    parts = [m.df.select(F.explode(missing).alias("column_name"), F.lit("null").alias("problem"), *own)]
    for column in unique:
        value = m.resolve(column, True).alias("_value")
        repeated = m.df.select(value).where(F.col("_value").isNotNull()).groupBy("_value").count().where("count > 1").select("_value")
        rows = m.df.select(F.lit(column).alias("column_name"), F.lit("repeated").alias("problem"), *own, value)
        parts.append(rows.join(repeated, "_value", "left_semi").drop("_value"))
    return reduce(DataFrame.unionByName, parts)


def list_offending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of the three feeds behind missing and repeated values, and how many rows each has.

    The rows themselves, with all their columns, are written to a table for each
    dataset, from which the list is read.
    """
    folder = new_work_dir(spark, "offending-rows")
    rules = read_rules(spark, tables_dir)
    listed = []
    for dataset_id in FEED_DATASETS:
        path = f"{folder}/{dataset_id}"
        offending_rows(measurable_for(spark, tables_dir, dataset_id), policy_specs(rules_of(rules, dataset_id))).write.parquet(path)
        record_id = F.col(RECORD_IDS[dataset_id]).cast("long").alias("record_id")
        listed.append(spark.read.parquet(path).select(F.lit(dataset_id).alias("dataset_id"), "column_name", "problem", record_id))
    rows = reduce(DataFrame.unionByName, listed)
    return rows.groupBy("dataset_id", "column_name", "problem", "record_id").agg(F.count("*").alias("rows"))


def reconcile(orders: DataFrame, shipments: DataFrame, offenders_path: str) -> DataFrame:
    """Shipments of unknown orders, and shipped orders without a shipment, day by day.

    ``unknown_order`` checks every shipment on the day it was shipped (null: a day
    of its own). ``missing_shipment`` checks every order whose latest rows hold the
    status ``shipped``, on the day they came in; where several rows came in last,
    one such row is enough. An order id of null matches nothing.

    The offenders are written to ``offenders_path`` (check_name, day, order_id,
    shipment_id), one row for each. Days without any are returned with 0.
    """
    # Time and status in one number, time first: its maximum needs no sort, unlike that of a struct.
    shipped = F.coalesce(F.col("status") == "shipped", F.lit(False)).cast("long")
    last = F.max(F.shiftleft(F.unix_micros("ingested_at"), 1).bitwiseOR(shipped)).alias("last")
    latest = orders.groupBy("order_id").agg(last).where(F.col("last").bitwiseAND(1) == 1)
    # One narrow row for each shipped order; the feed isn't grouped a second time to list offenders.
    shipped = cut(latest.select(F.to_date(F.timestamp_micros(F.shiftright("last", 1))).alias("day"), "order_id"))
    sent = shipments.select(F.to_date("shipped_at").alias("day"), "order_id", "shipment_id")

    unknown = sent.join(orders.select("order_id"), "order_id", "left_anti").withColumn("check_name", F.lit("unknown_order"))
    missing = shipped.join(shipments.select("order_id"), "order_id", "left_anti").withColumn("check_name", F.lit("missing_shipment"))
    offenders = unknown.unionByName(missing, allowMissingColumns=True).select("check_name", "day", "order_id", "shipment_id")
    offenders.write.parquet(offenders_path)

    checked = sent.select(F.lit("unknown_order").alias("check_name"), "day").unionByName(
        shipped.select(F.lit("missing_shipment").alias("check_name"), "day")
    )
    found = orders.sparkSession.read.parquet(offenders_path).select("check_name", "day", F.lit(1).alias("violation"))
    rows = checked.withColumn("violation", F.lit(0)).unionByName(found)
    days = rows.groupBy("check_name", "day").agg(
        F.count_if(F.col("violation") == 0).alias("checked"), F.sum("violation").cast("long").alias("violations")
    )
    return days.withColumn("violation_rate", F.col("violations") / F.col("checked"))


def reconcile_orders_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order feed and the shipment feed held against each other; offenders go to a table of the run's work folder."""
    orders, shipments = read_table(spark, tables_dir, "order_feed"), read_table(spark, tables_dir, "shipment_feed")
    return reconcile(orders, shipments, new_work_dir(spark, "reconciliation") + "/offenders")


# --- reference SQL (DuckDB, tables as views) ------------------------------------


def _offending_sql(dataset_id: str, table: str, record_id: str, column: str, problem: str, value: str) -> str:
    test = f"{value} IS NULL" if problem == "null" else f"count(*) OVER (PARTITION BY {value}) > 1 AND {value} IS NOT NULL"
    return f"""SELECT '{dataset_id}' AS dataset_id, '{column}' AS column_name, '{problem}' AS problem, record_id, count(*) AS rows
FROM (SELECT {record_id} AS record_id, {test} AS offends FROM {table}) WHERE offends GROUP BY record_id"""


_COUNTRY = "json_extract_string(CASE WHEN json_valid(doc) THEN doc END, '$.author.country')"
_COMMENT = "json_extract_string(CASE WHEN json_valid(doc) THEN doc END, '$.comment')"

# The columns that the feeds' policies watch for nulls and repeats.
LIST_OFFENDING_ROWS_SQL = "\nUNION ALL\n".join((
    _offending_sql("shop.order_feed", "order_feed", "order_id", "customer_id", "null", "customer_id"),
    _offending_sql("shop.order_feed", "order_feed", "order_id", "order_id", "repeated", "order_id"),
    _offending_sql("logistics.shipment_feed", "shipment_feed", "shipment_id", "carrier", "null", "carrier"),
    _offending_sql("logistics.shipment_feed", "shipment_feed", "shipment_id", "order_id", "repeated", "order_id"),
    _offending_sql("shop.review_docs", "review_docs", "review_id", "author.country", "null", _COUNTRY),
    _offending_sql("shop.review_docs", "review_docs", "review_id", "comment", "null", _COMMENT),
    _offending_sql("shop.review_docs", "review_docs", "review_id", "review_id", "repeated", "review_id"),
))

RECONCILE_ORDERS_SHIPMENTS_SQL = """
WITH latest AS (
  SELECT order_id, ingested_at, bool_or(coalesce(status = 'shipped', false)) AS shipped
  FROM (SELECT *, max(ingested_at) OVER (PARTITION BY order_id) AS last_at FROM order_feed)
  WHERE ingested_at = last_at GROUP BY order_id, ingested_at
), checked AS (
  SELECT 'unknown_order' AS check_name, (shipped_at AT TIME ZONE 'UTC')::DATE AS day,
    NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.order_id = s.order_id) AS violates
  FROM shipment_feed s
  UNION ALL
  SELECT 'missing_shipment', (ingested_at AT TIME ZONE 'UTC')::DATE,
    NOT EXISTS (SELECT 1 FROM shipment_feed s WHERE s.order_id = l.order_id)
  FROM latest l WHERE shipped
)
SELECT check_name, day, count(*) AS checked, count(*) FILTER (WHERE violates) AS violations,
  (count(*) FILTER (WHERE violates))::DOUBLE / count(*) AS violation_rate
FROM checked GROUP BY ALL
"""
