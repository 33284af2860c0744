"""Validating a large fact table partition by partition: all partitions and rules are
measured in one grouped scan, and each partition is judged on those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.config import HISTORY_LIMIT
from assayer.operators.rules import measure, specs_from_rows, table_measurable
from assayer.operators.thresholds import RULE_PARAMS, check_rules, judge
from assayer.sources.tables import SCHEMAS, table_path

MAX_NULL_RATE = 0.02
N_MAD = 3.0
MIN_HISTORY = 7


def partition_policy(spark: SparkSession, dataset_id: str, columns: list[str]) -> DataFrame:
    """A policy for the partitions of a table: a usual number of rows, and few nulls in each of ``columns``."""
    volume = {"rule_name": "volume", "rule_type": "row_count", "strategy": "median_mad", "n_mad": N_MAD, "min_history": MIN_HISTORY}
    nulls = [
        {"rule_name": f"{c}_nulls", "rule_type": "null_rate", "column_name": c, "strategy": "static", "max_value": MAX_NULL_RATE}
        for c in columns
    ]
    schema = SCHEMAS["policy_rules"]
    common = {"dataset_id": dataset_id, "policy_version": "1", "severity": "warning", "blocking": False}
    rules = [common | {"rule_ord": i} | rule for i, rule in enumerate((volume, *nulls))]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rules], schema)


def validate_partitions(table: DataFrame, keys: dict[str, Column], day: Column, rules: DataFrame) -> DataFrame:
    """Measure ``rules`` on every partition of a table and judge each on earlier days.

    A partition is all rows with the same ``keys`` and ``day``; null is a value of
    its own in each. A rule's history are its values on the up to 90 earlier days of the
    same keys that have rows. Partitions without a day have no history and belong
    to none. Returns the keys, ``day``, rule_name, value and status.

    The table is scanned once, for a row of counts for each partition; only those are judged.
    """
    check_rules(rules)
    # Rules are configuration, a handful of rows.
    specs = specs_from_rows(rules.orderBy("rule_ord").collect())
    keyed = table.withColumns({f"_key_{name}": key for name, key in keys.items()} | {"_day": day})
    names = [f"_key_{name}" for name in keys]
    values = measure(table_measurable(keyed), specs, by=[*names, "_day"]).drop("rule_type", "rule_ord")
    points = values.join(rules.select("rule_name", *RULE_PARAMS), "rule_name").withColumn("_dated", F.col("_day").isNotNull())
    judged = judge(points, (*names, "_dated", "rule_name"), ("_day",), HISTORY_LIMIT, weekday_of="_day")
    return judged.select(*[F.col(f"_key_{name}").alias(name) for name in keys], F.col("_day").alias("day"), "rule_name", "value", "status")


def validate_lineitem_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every return flag and ship day of the order lines: row counts against earlier ship days, null rates against a limit."""
    lines = spark.read.parquet(table_path(tables_dir, "lineitem"))
    rules = partition_policy(spark, "warehouse.lineitem", [c for c in lines.columns if c not in ("l_returnflag", "l_shipdate")])
    judged = validate_partitions(lines, {"l_returnflag": F.col("l_returnflag")}, F.to_date("l_shipdate"), rules)
    return judged.withColumnRenamed("day", "ship_day")


# --- reference SQL (DuckDB, tables as views) ------------------------------------

_LINE_COLUMNS = (
    "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_linestatus",
)

VALIDATE_LINEITEM_PARTITIONS_SQL = f"""
WITH p AS (
  SELECT l_returnflag, l_shipdate::DATE AS ship_day, count(*)::DOUBLE AS n,
    {", ".join(f"(count(*) - count({c}))::DOUBLE / count(*) AS {c}_nulls" for c in _LINE_COLUMNS)}
  FROM lineitem GROUP BY ALL
), h AS (
  SELECT *, list(n) OVER (PARTITION BY l_returnflag, ship_day IS NULL ORDER BY ship_day
                          ROWS BETWEEN {HISTORY_LIMIT} PRECEDING AND 1 PRECEDING) AS hist
  FROM p
), m AS (SELECT *, list_median(hist) AS med FROM h),
b AS (SELECT *, {N_MAD} * 1.4826 * list_median(list_transform(hist, lambda x: abs(x - med))) AS width FROM m)
SELECT l_returnflag, ship_day, 'volume' AS rule_name, n AS value,
  CASE WHEN coalesce(len(hist), 0) < {MIN_HISTORY} THEN 'skipped' WHEN n BETWEEN med - width AND med + width THEN 'pass' ELSE 'fail' END AS status
FROM b
""" + "".join(
    f"""UNION ALL
SELECT l_returnflag, ship_day, '{c}_nulls', {c}_nulls, CASE WHEN {c}_nulls <= {MAX_NULL_RATE} THEN 'pass' ELSE 'fail' END FROM p
"""
    for c in _LINE_COLUMNS
)
