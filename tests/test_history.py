"""History views over the run store, checked against reference SQL."""

from __future__ import annotations

import pytest
from tests.support import compare, rows_of

from assayer.plans import history as H


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fleet_health(spark, folder, request):
    d = request.getfixturevalue(folder)
    compare(H.fleet_health(spark, d), d, H.FLEET_HEALTH_SQL, ["dataset_id"])


def test_quality_history(spark, sf001):
    compare(H.quality_history(spark, sf001), sf001, H.QUALITY_HISTORY_SQL, ["run_id"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_failing_rules_window(spark, folder, request):
    d = request.getfixturevalue(folder)
    compare(H.failing_rules_window(spark, d), d, H.FAILING_RULES_WINDOW_SQL, ["dataset_id", "rule_name"])


def test_incident_history(spark, sf001):
    compare(H.incident_history(spark, sf001), sf001, H.INCIDENT_HISTORY_SQL, ["incident_id"])


def test_recurring_failures(spark, sf001):
    compare(H.recurring_failures(spark, sf001), sf001, H.RECURRING_FAILURES_SQL, ["dataset_id", "rule_name"])


def test_recent_runs_failed_rules(spark, sf001):
    compare(H.recent_runs_failed_rules(spark, sf001), sf001, H.RECENT_RUNS_FAILED_RULES_SQL, ["run_id"])


def test_rule_names_by_dataset(spark, odd):
    compare(H.rule_names_by_dataset(spark, odd), odd, H.RULE_NAMES_BY_DATASET_SQL, ["dataset_id", "rule_name"])


def test_run_gate_codes(spark, odd):
    compare(H.run_gate_codes(spark, odd), odd, H.RUN_GATE_CODES_SQL, ["run_id"])


def test_run_drilldown(spark, sf001):
    compare(H.run_drilldown(spark, sf001), sf001, H.RUN_DRILLDOWN_SQL, ["metric_id"])


def test_display_order_is_a_permutation(spark, sf001):
    rows = rows_of(H.fleet_display_order(spark, sf001))
    ranks = sorted(r["display_rank"] for r in rows)
    assert ranks == list(range(1, len(rows) + 1))
    order = {"critical": 1, "degraded": 2, "unknown": 3, "healthy": 4}
    by_rank = sorted(rows, key=lambda r: r["display_rank"])
    assert [order[r["health"]] for r in by_rank] == sorted(order[r["health"]] for r in rows)


def test_dataset_health_unknown_is_an_error(spark, sf001):
    with pytest.raises(H.UnknownDatasetError, match="no.such"):
        H.dataset_health(spark, sf001, "no.such")
    rows = rows_of(H.dataset_health(spark, sf001))
    assert len(rows) == 1 and rows[0]["dataset_id"] == "logistics.shipment_feed"


def test_overview_counts(spark, sf001):
    r = rows_of(H.overview_counts(spark, sf001))[0]
    assert r["datasets"] == r["healthy"] + r["degraded"] + r["critical"] + r["unknown"]
    assert r["incidents_in_window"] == H.incident_history(spark, sf001).count()


def test_band_from_details(spark):
    from pyspark.sql import functions as F
    from assayer.operators.views import band_from_details

    cases = [
        ('{"method": "mean_stddev", "lower": 90.5, "upper": 110.0}', (90.5, 110.0)),
        ('{"method": "static", "min": 1000, "max": null}', (1000.0, None)),
        ('{"method": "static", "min": null, "max": 0.01}', (None, 0.01)),
        ('{"method": "percentage_deviation", "baseline": 1000.0, "max_deviation": 0.1}', (900.0, 1100.0)),
        ('{"method": "percentage_deviation", "baseline": -200.0, "max_deviation": 0.5}', (-300.0, -100.0)),
        ('{"method": "x"}', (None, None)),
        ('{"lower": "5", "upper": Infinity}', (None, float("inf"))),
        (None, (None, None)),
        ("", (None, None)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "details string")
    lo, hi = band_from_details(F.col("details"))
    got = [(r["lo"], r["hi"]) for r in df.select(lo.alias("lo"), hi.alias("hi")).collect()]
    for (c, want), g in zip(cases, got):
        assert g == pytest.approx(want) if None not in want else g == want, (c, g)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_operations_report(spark, request, tables):
    folder = request.getfixturevalue(tables)
    compare(H.operations_report(spark, folder), folder, H.OPERATIONS_REPORT_SQL, ["section", "position"])


def test_freshness_sla_by_dataset(spark, odd):
    compare(H.freshness_sla_by_dataset(spark, odd), odd, H.FRESHNESS_SLA_BY_DATASET_SQL, ["dataset_id"])
