"""Jobs that write to a store, replays, backtests and extensions."""

from __future__ import annotations

import pytest
from tests.support import compare, rows_of
from pyspark.sql import functions as F
from assayer.plans import datasets as D
from assayer.plans import extensions as X


def test_validate_view_dataset(spark, sf001):
    compare(D.validate_view_dataset(spark, sf001), sf001, D.VALIDATE_VIEW_DATASET_SQL, ["rule_name"])


def test_document_collection_validation(spark, sf001):
    compare(
        D.document_collection_validation(spark, sf001), sf001, D.DOCUMENT_COLLECTION_VALIDATION_SQL, ["rule_name"]
    )


def test_bad_documents_are_counted_not_dropped(spark, tmp_path):

    # made-up documents for the test, one of them deliberately broken JSON
    docs = spark.createDataFrame(
        [(1, "a", None, '{"author": {"country": "NL"}}'), (2, "b", None, "{not json"), (3, "c", None, '{"author": null}')],
        "review_id long, product_sku string, received_at timestamp, doc string",
    )
    rules = spark.createDataFrame(
        [("shop.x", "v", 0, "volume", "row_count", None, None), ("shop.x", "v", 1, "country_nulls", "null_rate", "author.country", None)],
        "dataset_id string, policy_version string, rule_ord int, rule_name string, rule_type string, column_name string, expected_schema map<string,string>",
    )
    out = {r["rule_name"]: r for r in rows_of(D.validate_documents(docs, rules, str(tmp_path / "bad")))}
    assert out["volume"]["value"] == 3.0
    assert out["country_nulls"]["value"] == pytest.approx(2 / 3)
    assert out["volume"]["bad_documents"] == 1
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 1


def test_custom_rule_type(spark, sf001):
    from assayer.operators.rules import RuleConfigError, RuleSpec, measure, register_rule_type, table_measurable

    X.ensure_registered()
    with pytest.raises(ValueError, match="already registered"):
        register_rule_type(X.MAX_VALUE)
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    with pytest.raises(RuleConfigError, match="needs a column"):
        measure(table_measurable(feed), [RuleSpec("broken", "max_value")])
    rows = rows_of(X.custom_rule_measure(spark, sf001))
    assert {r["rule_name"] for r in rows} == {"amount_max", "volume"}


def test_custom_strategy_runs_beside_builtin(spark, sf001):
    rows = rows_of(X.custom_strategy_verdicts(spark, sf001))
    assert rows and {r["custom_status"] for r in rows} <= {"pass", "fail", "skipped"}


def test_command_line_exit_status_is_the_gate(spark, sf0001, tmp_path):
    from assayer.__main__ import main

    code = main([
        "validate", "--tables", sf0001, "--dataset", "logistics.shipment_feed",
        "--as-of", "2026-07-08 00:00:00", "--store", str(tmp_path / "store"), "--reference", f"{sf0001}/shipment_feed.parquet",
    ])
    assert code in (0, 1, 2)
    from assayer.operators.store import Store

    runs = Store(spark, None, str(tmp_path / "store")).runs().collect()
    assert len(runs) == 1
    assert main(["validate", "--tables", sf0001, "--dataset", "no.such", "--as-of", "2026-07-08 00:00:00",
                 "--store", str(tmp_path / "other")]) == 3


def _feed(spark, folder, rows, **changed):
    feed = spark.range(rows).select(
        F.col("id").alias("order_id"), F.lit("c").alias("customer_id"), F.lit(1.0).alias("amount"), F.lit("EUR").alias("currency")
    )
    feed.withColumns(changed).write.mode("overwrite").parquet(f"{folder}/order_feed.parquet")
