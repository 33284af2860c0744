"""Records behind findings, and fact tables validated partition by partition."""

from __future__ import annotations

import pytest
from tests.support import compare, rows_of

from assayer.operators.rules import RuleSpec, table_measurable
from assayer.plans import offenders as O
from assayer.plans import partitions as P


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_list_offending_rows(spark, request, folder):
    tables = request.getfixturevalue(folder)
    compare(O.list_offending_rows(spark, tables), tables, O.LIST_OFFENDING_ROWS_SQL, ["dataset_id", "column_name", "problem", "record_id"])


def test_every_row_that_shares_a_value_offends(spark):
    table = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (3, "A"), (4, None), (5, None)], "id long, name string")
    rules = [RuleSpec("r1", "uniqueness", "name"), RuleSpec("r2", "null_rate", "name"), RuleSpec("r3", "null_rate", "name"), RuleSpec("r4", "row_count")]
    rows = O.offending_rows(table_measurable(table), rules)
    assert sorted((r.problem, r.id) for r in rows.collect()) == [("null", 4), ("null", 5), ("repeated", 1), ("repeated", 2), ("repeated", 2)]
    assert O.offending_rows(table_measurable(table), rules[3:]).count() == 0
    assert O.offending_rows(table_measurable(table.limit(0)), rules).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reconcile_orders_shipments(spark, request, folder):
    tables = request.getfixturevalue(folder)
    compare(O.reconcile_orders_shipments(spark, tables), tables, O.RECONCILE_ORDERS_SHIPMENTS_SQL, ["check_name", "day"])


def test_reconciliation_writes_its_offenders(spark, tmp_path):
    orders = spark.sql("""SELECT * FROM VALUES
        (1L, 'new', TIMESTAMP '2026-01-01 10:00:00'), (1L, 'shipped', TIMESTAMP '2026-01-02 10:00:00'), (1L, 'paid', TIMESTAMP '2026-01-02 10:00:00'),
        (2L, 'shipped', TIMESTAMP '2026-01-01 10:00:00'), (2L, 'returned', TIMESTAMP '2026-01-03 10:00:00'),
        (3L, 'shipped', TIMESTAMP '2026-01-02 23:59:59') AS t(order_id, status, ingested_at)""")
    shipments = spark.sql("SELECT * FROM VALUES (7L, 3L, NULL), (8L, 3L, TIMESTAMP '2026-01-03 00:00:00'), (9L, 99L, NULL) AS t(shipment_id, order_id, shipped_at)")
    days = {(r["check_name"], str(r["day"])): (r["checked"], r["violations"]) for r in rows_of(O.reconcile(orders, shipments, str(tmp_path / "offenders")))}
    assert days == {("missing_shipment", "2026-01-02"): (2, 1), ("unknown_order", "None"): (2, 1), ("unknown_order", "2026-01-03"): (1, 0)}
    offenders = spark.read.parquet(str(tmp_path / "offenders")).collect()
    assert sorted((r.check_name, r.order_id, r.shipment_id) for r in offenders) == [("missing_shipment", 1, None), ("unknown_order", 99, 9)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_validate_lineitem_partitions(spark, request, folder):
    tables = request.getfixturevalue(folder)
    compare(P.validate_lineitem_partitions(spark, tables), tables, P.VALIDATE_LINEITEM_PARTITIONS_SQL, ["l_returnflag", "ship_day", "rule_name"])


def test_partitions_are_measured_in_one_scan(spark, sf0001):
    plan = P.validate_lineitem_partitions(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
