"""Judge strategies over the stored history, checked against reference SQL."""

from __future__ import annotations

from tests.support import compare

from assayer.plans import judging as J


def test_judge_static(spark, sf001):
    compare(J.judge_static(spark, sf001), sf001, J.JUDGE_STATIC_SQL, ["metric_id"])


def test_judge_percentage_deviation(spark, sf001):
    compare(J.judge_percentage_deviation(spark, sf001), sf001, J.JUDGE_PERCENTAGE_DEVIATION_SQL, ["metric_id"])


def test_judge_statistical(spark, sf001):
    compare(J.judge_statistical(spark, sf001), sf001, J.JUDGE_STATISTICAL_SQL, ["metric_id"])


def test_judge_median_mad(spark, sf001):
    compare(J.judge_median_mad(spark, sf001), sf001, J.JUDGE_MEDIAN_MAD_SQL, ["metric_id"])


def test_judge_seasonal(spark, sf001):
    compare(J.judge_seasonal(spark, sf001), sf001, J.JUDGE_SEASONAL_SQL, ["metric_id"])


def test_metric_history_lookup(spark, sf001):
    compare(J.metric_history_lookup(spark, sf001), sf001, J.METRIC_HISTORY_LOOKUP_SQL, ["dataset_id", "metric_name"])


def test_judges_on_odd_tables(spark, odd):
    compare(J.judge_statistical(spark, odd), odd, J.JUDGE_STATISTICAL_SQL, ["metric_id"])
    compare(J.judge_median_mad(spark, odd), odd, J.JUDGE_MEDIAN_MAD_SQL, ["metric_id"])
    compare(J.judge_seasonal(spark, odd), odd, J.JUDGE_SEASONAL_SQL, ["metric_id"])
