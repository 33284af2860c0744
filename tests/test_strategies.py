"""Strategy verdicts on small made-up series."""

from __future__ import annotations

import random
import statistics
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from assayer.operators.thresholds import judge

FIRST_MONDAY = datetime(2026, 1, 5, tzinfo=UTC)


STRATEGIES = {
    "static": {"min_value": 800.0, "max_value": 1200.0},
    "percentage_deviation": {"max_deviation": 0.15},
    "statistical": {"n_sigma": 3.0},
    "median_mad": {"n_mad": 3.0},
    "seasonal": {"n_sigma": 3.0},
}

PARAMS = ("min_value", "max_value", "max_deviation", "n_sigma", "n_mad")


def _points(spark, series: dict[str, list[tuple[float, bool]]], strategies=STRATEGIES):
    rows = []
    for name, values in series.items():
        for i, (value, anomalous) in enumerate(values):
            for strategy, params in strategies.items():
                rows.append(
                    (name, "row_count", f"r{i:04d}", FIRST_MONDAY + timedelta(days=i), float(value), anomalous, strategy)
                    + tuple(params.get(p) for p in PARAMS)
                    + (params.get("min_history"),)
                )
    schema = (
        "dataset_id string, metric_name string, run_id string, computed_at timestamp, value double, "
        "anomalous boolean, strategy string, min_value double, max_value double, max_deviation double, "
        "n_sigma double, n_mad double, min_history int"
    )
    return spark.createDataFrame(rows, schema).withColumn("dimension", F.lit(None).cast("string"))


def _band(middle, width, value):
    return middle - 3.0 * width <= value <= middle + 3.0 * width


def _plain_verdict(strategy, history, weekday, value):
    """A plain judge with the parameters above; ``history`` holds (weekday, value)."""
    values = [v for _, v in history]
    if strategy == "static":
        return "pass" if 800.0 <= value <= 1200.0 else "fail"
    if strategy == "seasonal":
        values = [v for day, v in history if day == weekday]
    if len(values) < (1 if strategy == "percentage_deviation" else 2):
        return "skipped"
    if strategy == "percentage_deviation":
        mean = statistics.fmean(values)
        inside = value == 0 if mean == 0 else abs(value - mean) / abs(mean) <= 0.15
    elif strategy == "median_mad":
        median = statistics.median(values)
        inside = _band(median, 1.4826 * statistics.median(abs(v - median) for v in values), value)
    else:
        inside = _band(statistics.fmean(values), statistics.stdev(values), value)
    return "pass" if inside else "fail"


def _made_up_series() -> dict[str, list[float]]:
    """Made-up loads: a slow rise with a wave and two odd days, quiet Sundays, a level below zero, one that starts at zero."""
    rise = [900.0 + 4.0 * i + 15.0 * (i % 5) for i in range(40)]
    rise[17], rise[33] = 1700.0, 310.0
    sundays = [640.0 + 7.0 * (i % 3) if i % 7 == 6 else 1130.0 + 11.0 * (i % 4) for i in range(45)]
    sundays[40] = 655.0
    below = [-52.0 - 3.0 * (i % 4) - (40.0 if i == 25 else 0.0) for i in range(30)]
    return {"rise": rise, "sundays": sundays, "below": below, "zero": [0.0, 0.0, 0.0, 0.0, 3.0, 0.0]}


def test_verdicts_match_a_plain_judge(spark):
    series = _made_up_series()
    points = _points(spark, {name: [(v, False) for v in values] for name, values in series.items()})
    judged = judge(points, series=("dataset_id", "metric_name", "strategy"), history_limit=None)
    seen = set()
    for r in judged.collect():
        i, values = int(r.run_id[1:]), series[r.dataset_id]
        history = [(j % 7, v) for j, v in enumerate(values[:i])]
        assert r.status == _plain_verdict(r.strategy, history, i % 7, values[i]), (r.dataset_id, r.strategy, i)
        seen.add((r.strategy, r.status))
    assert len(seen) == 14  # every strategy passes and fails, all but the static one also skip


def test_constant_fractional_history_passes_the_same_value(spark):
    judged = judge(_points(spark, {"rate": [(0.1, False)] * 30}, {"statistical": {"n_sigma": 3.0}, "seasonal": {"n_sigma": 3.0}}), series=("dataset_id", "metric_name", "strategy"))
    assert {r.status for r in judged.collect()} <= {"pass", "skipped"}


def _judge_one(spark, history, value, strategy, params):
    values = [(float(v), False) for v in history] + [(float(value), False)]
    df = _points(spark, {"s": values}, {strategy: params})
    out = judge(df, series=("dataset_id", "metric_name", "strategy")).orderBy(F.col("computed_at").desc()).first()
    return out


def test_deviation_from_a_zero_baseline_is_undefined(spark):
    by_run = {r.run_id: r for r in judge(_points(spark, {"s": [(0.0, False)] * 3 + [(7.5, False)]}, {"percentage_deviation": {"max_deviation": 0.2}})).collect()}
    assert by_run["r0002"].deviation == 0.0
    assert by_run["r0003"].deviation is None and by_run["r0003"].baseline == 0.0


def test_history_is_capped(spark):
    values = [(float(v), False) for v in range(1, 7)]
    df = _points(spark, {"s": values}, {"statistical": {}})
    out = judge(df, series=("dataset_id", "metric_name", "strategy"), history_limit=2).orderBy("computed_at").collect()
    last = out[-1]
    assert last["n_history"] == 2 and last["mean"] == pytest.approx(4.5)


def test_nan_and_infinity_fail(spark):
    r = _judge_one(spark, [1.0, 2.0, 3.0], float("nan"), "statistical", {})
    assert r["status"] == "fail"
    r = _judge_one(spark, [1.0, float("inf"), 3.0], 2.0, "statistical", {})
    assert r["status"] == "fail"
    r = _judge_one(spark, [], float("inf"), "static", {"max_value": 10.0})
    assert r["status"] == "fail"


def test_skipped_rows_are_dropped_before_medians_are_taken(spark):
    # made-up values with a missing one, NaN and infinity among them
    values = [(v, False) for v in (1.0, -1.0, 3.0, float("nan"), 2.0, float("inf"), 2.5)]
    points = _points(spark, {"odd": values}).withColumn("value", F.nullif("value", F.lit(-1.0)))
    judged = judge(points, series=("dataset_id", "metric_name", "strategy"))
    kept = judged.where(F.col("status") != "skipped")
    filters = [x for x in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x]
    assert filters and not any("array_sort" in x for x in filters)
    expected = [r for r in judged.collect() if r.status != "skipped"]
    assert {r.status for r in expected} == {"pass", "fail"}
    assert sorted(map(str, kept.collect())) == sorted(map(str, expected))


def test_series_in_pieces_give_the_same_verdicts(spark):
    # a long daily series judged whole and in pieces of 100 points
    rng = random.Random(5)
    values = [(1000.0 + rng.uniform(-30, 30) + (400.0 if i % 37 == 0 else 0.0), False) for i in range(400)]
    strategies = {"statistical": {}, "median_mad": {}, "seasonal": {}, "percentage_deviation": {"max_deviation": 0.05}}
    pts = _points(spark, {"s": values}, strategies)
    cols = ["run_id", "strategy", "status", "n_history", "n_history_in_bucket", "lower", "upper", "baseline", "median"]
    whole = judge(pts, series=("dataset_id", "metric_name", "strategy")).select(*cols)
    pieces = judge(pts, series=("dataset_id", "metric_name", "strategy"), piece=100).select(*cols)
    assert whole.exceptAll(pieces).count() == 0 and pieces.exceptAll(whole).count() == 0
