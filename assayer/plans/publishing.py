"""Publishing daily loads only after they passed: loads are validated in date order,
those without a blocking failure go to the published table, the others to a table of
held loads.

A batch of loads is written first and then entered in a log, which is what makes it
visible: readers look only at batches of the log. So a load appears whole or not at
all, and what a stopped job left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.config import cut, new_work_dir
from assayer.operators.policy import read_rules, rules_of
from assayer.operators.store import Store
from assayer.plans.replay import DAILY_DATASET, FEED_DATASET, INCREMENTAL_VALIDATE_NEW_LOADS_SQL, validate_new_loads
from assayer.sources.files import list_dir, path_exists
from assayer.sources.tables import read_table

BLOCKING_RULES = ("volume_seasonal", "nulls_static")
PUBLISHED, HELD = "published", "held"
_LOG = "load_day date, outcome string, batch string"


def load_gates(store: Store, dataset_id: str) -> DataFrame:
    """(load_day, failed_rules, gate) of every recorded load, by the blocking rules of the policy it was judged under."""
    failed = store.events(dataset_id, columns=("event_id", "metric_id", "status", "blocking")).where("blocking AND status = 'fail'")
    names = store.metrics(dataset_id, columns=("metric_id", "metric_name")).select("metric_id", "metric_name")
    failed = failed.join(names, "metric_id").groupBy("run_id").agg(F.array_sort(F.collect_set("metric_name")).alias("failed_rules"))
    runs = store.runs("run_id", "dataset_id", "started_at").where(F.col("dataset_id") == dataset_id)
    rules = F.coalesce("failed_rules", F.array().cast("array<string>"))
    return runs.join(failed, "run_id", "left").select(
        F.to_date("started_at").alias("load_day"), rules.alias("failed_rules"), F.when(F.size(rules) > 0, 2).otherwise(0).alias("gate")
    )


def publication_log(spark: SparkSession, root: str) -> DataFrame:
    """(load_day, outcome, batch) of every load that was published or held."""
    finished = [f"{root}/log/{name}" for name in list_dir(spark, f"{root}/log") if path_exists(spark, f"{root}/log/{name}/_SUCCESS")]
    return spark.read.schema(_LOG).parquet(*finished) if finished else spark.createDataFrame([], _LOG)


def loads(spark: SparkSession, root: str, schema: T.StructType, outcome: str = PUBLISHED) -> DataFrame:
    """The published rows, or with ``outcome=HELD`` those held back."""
    # One row for each load at most, so for each day.
    batches = [r.batch for r in publication_log(spark, root).where(F.col("outcome") == outcome).select("batch").distinct().collect()]
    paths = [f"{root}/{outcome}/{batch}" for batch in batches]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def publish_new_loads(store: Store, feed: DataFrame, rules: DataFrame, root: str, dataset_id: str = DAILY_DATASET) -> None:
    """Validate the loads without a recorded run, then publish or hold every load that isn't in the log yet.

    Values of held loads stay in the history that later loads are judged on. A load
    is judged and moved once, so it should be complete; running the job again
    changes nothing.
    """
    spark = store.spark
    validate_new_loads(store, feed, rules, dataset_id)
    decided = load_gates(store, dataset_id).join(publication_log(spark, root), "load_day", "left_anti")
    decided = cut(decided.select("load_day", F.when(F.col("gate") == 2, HELD).otherwise(PUBLISHED).alias("outcome")))
    outcomes = [r.outcome for r in decided.select("outcome").distinct().collect()]
    batch = str(uuid.uuid4())
    for outcome in outcomes:
        days = decided.where(F.col("outcome") == outcome).select("load_day")
        feed.join(days, "load_day", "left_semi").select(*feed.columns).write.parquet(f"{root}/{outcome}/{batch}")
    if outcomes:
        decided.withColumn("batch", F.lit(batch)).coalesce(1).write.parquet(f"{root}/log/{batch}")


def publish_passed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order feed's daily loads with their blocking failures, gate and rows in the published table."""
    feed = read_table(spark, tables_dir, "order_feed")
    rules = rules_of(read_rules(spark, tables_dir), FEED_DATASET).withColumn("blocking", F.col("rule_name").isin(*BLOCKING_RULES))
    store, root = Store(spark, None, new_work_dir(spark, "publish-runs")), new_work_dir(spark, "publish-loads")
    publish_new_loads(store, feed, rules, root)
    rows = feed.groupBy("load_day").agg(F.count("*").alias("rows"))
    published = loads(spark, root, feed.schema).groupBy("load_day").agg(F.count("*").alias("published_rows"))
    report = rows.join(load_gates(store, DAILY_DATASET), "load_day").join(published, "load_day", "left")
    return report.select("load_day", "rows", "failed_rules", "gate", F.coalesce("published_rows", F.lit(0)).alias("published_rows"))


# --- reference SQL (DuckDB, tables as views) ------------------------------------

PUBLISH_PASSED_LOADS_SQL = f"""
WITH v AS ({INCREMENTAL_VALIDATE_NEW_LOADS_SQL}),
f AS (SELECT load_day, coalesce(list(rule_name ORDER BY rule_name) FILTER (WHERE status = 'fail' AND rule_name IN {BLOCKING_RULES}), []) AS failed_rules
      FROM v GROUP BY load_day),
n AS (SELECT load_day, count(*) AS rows FROM order_feed GROUP BY load_day)
SELECT load_day, rows, failed_rules, CASE WHEN len(failed_rules) > 0 THEN 2 ELSE 0 END AS gate,
  CASE WHEN len(failed_rules) > 0 THEN 0 ELSE rows END AS published_rows
FROM n JOIN f USING (load_day)
"""
