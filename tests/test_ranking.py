"""Incident ranking over stored verdicts."""

from __future__ import annotations

from tests.support import compare, rows_of

from assayer.plans import ranking as R


def test_failure_history_summary(spark, sf001):
    compare(R.failure_history_summary(spark, sf001), sf001, R.FAILURE_HISTORY_SUMMARY_SQL, ["event_id"])


def test_failure_history_summary_odd(spark, odd):
    compare(R.failure_history_summary(spark, odd), odd, R.FAILURE_HISTORY_SUMMARY_SQL, ["event_id"])


SCORE_CASES = [
    # severity, criticality, ratio, total, occurrences, consecutive, strategy, n, expected score, priority
    ("warning", "high", (1 / 12 - 0.01) / 0.01, 0, 0, 0, "static", None, 60.0, "high"),
    ("warning", "high", abs(12 - 1000) / 1000, 0, 0, 0, "static", None, 49.9, "warning"),
    ("warning", "medium", (1000 - 859.4) / 859.4 / 0.10, 28, 0, 0, "percentage_deviation", 28, 47.2, "warning"),
    ("critical", "critical", 4.0, 2, 1, 1, "static", None, 91.7, "critical"),
    ("info", "low", 3.0, 0, 0, 0, "static", None, 33.0, "warning"),
]


def test_scores_of_worked_examples(spark):
    from pyspark.sql import functions as F

    from assayer.operators.incidents import confidence, reasons, score_incidents

    rows = [
        (sev, crit, ratio, total, occ, cons, strat, n, occ == 0, (occ / total) if total else 0.0)
        for sev, crit, ratio, total, occ, cons, strat, n, _, _ in SCORE_CASES
    ]
    df = spark.createDataFrame(
        rows,
        "severity string, criticality string, ratio double, total int, occurrences int, consecutive int, "
        "strategy_type string, n_history int, is_first boolean, rate double",
    ).withColumn("confidence", confidence(F.col("strategy_type"), F.col("n_history"), F.col("consecutive")))
    out = rows_of(reasons(score_incidents(df)))
    for case, r in zip(SCORE_CASES, out):
        assert r["score"] == case[8], (case, r)
        assert r["priority"] == case[9]
    assert out[0]["reasons"][2] == "Deviation: 733% of the tolerance edge (strategy: static)"
    assert out[0]["reasons"][3] == "Failure frequency: first-ever recorded evaluation of this rule"
    assert out[0]["reasons"][4] == "Anomaly confidence: 0.60 (static, n=n/a)"
    assert out[3]["reasons"][3] == "Failure frequency: 1 occurrence(s) in the last 2 observations (1 consecutive)"


def test_reasons_have_five_lines(spark, sf001):
    rows = rows_of(R.incident_reasons(spark, sf001))
    assert rows and all(len(r["reasons"]) == 5 for r in rows)
    assert all(r["reasons"][0].startswith("Dataset criticality: ") for r in rows)


def test_failure_episodes(spark, odd):
    compare(R.failure_episodes(spark, odd), odd, R.FAILURE_EPISODES_SQL, ["first_event_id"])
