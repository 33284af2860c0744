"""Publishing checked loads, drafting policies, and the details behind verdicts."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F
from tests.support import compare, duck, rows_of

from assayer.operators.policy import read_rules, rules_of
from assayer.operators.rules import measure, specs_from_rows, table_measurable
from assayer.operators.store import Store
from assayer.plans import drafting as D
from assayer.plans import judging as J
from assayer.plans import publishing as P
from assayer.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_publish_passed_loads(spark, request, folder):
    tables = request.getfixturevalue(folder)
    compare(P.publish_passed_loads(spark, tables), tables, P.PUBLISH_PASSED_LOADS_SQL, ["load_day"])


def test_a_load_is_published_once_and_whole_after_a_stop(spark, sf0001, tmp_path):
    feed = read_table(spark, sf0001, "order_feed")
    rules = rules_of(read_rules(spark, sf0001), "shop.order_feed").withColumn("blocking", F.col("rule_name") == "nulls_static")
    store, root = Store(spark, None, str(tmp_path / "runs")), str(tmp_path / "loads")
    # what a job leaves that stopped before its log entry
    feed.limit(5).write.parquet(f"{root}/published/stopped")
    assert P.loads(spark, root, feed.schema).count() == 0
    early = feed.where("load_day < '2026-03-01'")
    P.publish_new_loads(store, early, rules, root)
    for _ in range(2):
        P.publish_new_loads(store, feed, rules, root)
    published, held = P.loads(spark, root, feed.schema), P.loads(spark, root, feed.schema, P.HELD)
    assert published.exceptAll(feed).isEmpty() and feed.exceptAll(published.unionByName(held)).isEmpty()
    assert published.count() + held.count() == feed.count()
    assert published.join(held, "load_day", "left_semi").isEmpty() and not held.isEmpty()


def test_tables_pass_their_drafted_policies(spark, odd):
    drafts = rows_of(D.draft_starter_policies(spark, odd))
    con = duck(odd)
    for name in D.WAREHOUSE_TABLES:
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        rules = D.as_policy_rules(D.draft_policy(table, name)).collect()
        limits = {r.rule_name: r for r in rules}
        for r in measure(table_measurable(table), specs_from_rows(rules)).collect():
            limit = limits[r.rule_name]
            assert limit.min_value is None or r.value >= limit.min_value, r
            assert limit.max_value is None or r.value <= limit.max_value, r
        rows = con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        unique = set()
        for column, kind in zip(table.columns, (t for _, t in table.dtypes)):
            nulls, distinct = con.sql(f'SELECT count(*) - count("{column}"), count(DISTINCT "{column}") FROM {name}').fetchall()[0]
            assert limits[f"{column}_null_rate"].max_value == math.ceil(round(100 * nulls / rows, 9)) / 100
            if distinct == rows and kind != "double" and not kind.startswith("decimal"):
                unique.add(column)
        assert {r["column_name"] for r in drafts if r["table_name"] == name and r["rule_type"] == "uniqueness"} == unique


def test_an_empty_table_gets_its_schema_rule_only(spark):
    empty = spark.createDataFrame([], "id long, at timestamp, tags array<string>")
    (rule,) = D.draft_policy(empty, "empty").collect()
    assert (rule.rule_type, rule.names, rule.types) == ("schema", ["id", "at", "tags"], ["integer", "timestamp", "unknown"])


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_rejudged_verdict_details(spark, request, folder):
    tables = request.getfixturevalue(folder)
    details = J.rejudged_verdict_details(spark, tables)
    compare(details, tables, J.REJUDGED_BANDS_SQL, ["metric_id"], ["strategy", "lower", "upper", "note"])
    judged = {r["metric_id"]: r for r in rows_of(J.judge_seasonal(spark, tables))}
    days = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
    for r in details.where("strategy = 'seasonal'").collect():
        figures, row = json.loads(r.details), judged[r.metric_id]
        assert figures["bucket"] == days[row["weekday"]]
        assert (figures["actual"], figures["mean"], figures["n_history_total"]) == (row["value"], row["mean"], row["n_history_total"])
