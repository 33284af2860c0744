"""Judging measurements: threshold strategies over history window frames.

A series is the ordered sequence of values of one rule of one dataset. The
history of a point is a bounded window frame of earlier points of its series
(``rowsBetween(-90, -1)``), so every point of every series is judged in one
plan: one shuffle by series key, one sort, then frame aggregates. No loop over
rules, no per-rule query.

Built-in strategies:

* ``static``: fixed inclusive limits, history unused;
* ``percentage_deviation``: relative deviation from the mean of history;
* ``statistical``: mean +/- n_sigma sample standard deviations;
* ``median_mad``: median +/- n_mad scaled median absolute deviations
  (median over a frame is done with a sorted ``collect_list`` of at most 90
  values and array arithmetic; Spark has no framed median);
* ``seasonal``: the statistical band over history points on the same UTC
  weekday, inside the same bounded history (a range frame on the row number
  within ``(series, weekday)``).

Any NaN value or bound fails; too short a history gives ``skipped``.
User strategies register a function of the same frame columns (see
:func:`register_strategy`), so they run inside the same plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F

from assayer.config import HISTORY_LIMIT
from assayer.operators.running import with_running_median
from assayer.operators.series import in_pieces, numbered

MAD_SCALE = 1.4826  # scales the MAD to a standard deviation for normal data
DEFAULT_N_SIGMA = 3.0
DEFAULT_N_MAD = 3.0

STAT_COLUMNS = ("baseline", "deviation", "mean", "stddev", "median", "mad_scaled", "lower", "upper")


def mean_and_deviation(value: Column, frame: WindowSpec, mean: str, deviation: str) -> dict[str, Column]:
    """Mean and sample standard deviation over a frame; equal values are their own mean, to the last digit."""
    low, std = F.min(value).over(frame), F.stddev_samp(value).over(frame)
    equal = (low == F.max(value).over(frame)) & (F.abs(low) < float("inf"))
    return {mean: F.when(equal, low).otherwise(F.avg(value).over(frame)), deviation: F.when(equal & std.isNotNull(), F.lit(0.0)).otherwise(std)}


class ThresholdConfigError(ValueError):
    """A rule's strategy parameters are missing or invalid; raised before any work."""


class InsufficientHistoryError(RuntimeError):
    """A rule has too little history and the caller asked not to skip it."""


@dataclass(frozen=True)
class Frame:
    """Columns a strategy can use for one point (all are Column expressions)."""

    value: Column
    n_history: Column
    mean: Column
    stddev: Column
    history_sorted: Column
    history_median: Column
    history_mad: Column
    weekday: Column
    n_bucket: Column
    bucket_mean: Column
    bucket_stddev: Column
    min_value: Column
    max_value: Column
    max_deviation: Column
    n_sigma: Column
    n_mad: Column
    min_history: Column
    dimension: Column


@dataclass(frozen=True)
class Strategy:
    """A threshold strategy as Column builders.

    ``required`` and ``available`` give the history needed and present;
    ``evaluate`` returns ``passed`` (boolean Column) plus any of STAT_COLUMNS.
    """

    name: str
    required: Callable[[Frame], Column]
    available: Callable[[Frame], Column]
    evaluate: Callable[[Frame], dict[str, Column]]
    needs_values: bool = False
    """True when ``evaluate`` reads ``history_sorted`` (the frame's values)."""


_STRATEGIES: dict[str, Strategy] = {}


def register_strategy(strategy: Strategy) -> Strategy:
    """Register a threshold strategy; a duplicate name is an error."""
    if strategy.name in _STRATEGIES:
        raise ValueError(f"threshold strategy {strategy.name!r} is already registered")
    _STRATEGIES[strategy.name] = strategy
    return strategy


def unregister_strategy(name: str) -> None:
    _STRATEGIES.pop(name, None)


def strategies() -> dict[str, Strategy]:
    return dict(_STRATEGIES)


def _not_nan(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def _inside(value: Column, lower: Column, upper: Column) -> Column:
    return _not_nan(value, lower, upper) & (value >= lower) & (value <= upper)


def median_of_sorted(h: Column) -> Column:
    """Median of a sorted, non-empty array; mean of the two middle values if even."""
    n = F.size(h)
    lo = F.element_at(h, ((n + 1) / 2).cast("int"))
    hi = F.element_at(h, (n / 2).cast("int") + 1)
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, lo).otherwise(
        (F.element_at(h, (n / 2).cast("int")) + hi) / 2.0
    )


def _static(f: Frame) -> dict[str, Column]:
    lower, upper = f.min_value, f.max_value
    ok = (
        _not_nan(f.value)
        & (lower.isNull() | (f.value >= lower))
        & (upper.isNull() | (f.value <= upper))
    )
    return {"passed": ok, "lower": lower, "upper": upper}


def _pct(f: Frame) -> dict[str, Column]:
    b = f.mean
    dev = F.when(b == 0, F.when(f.value == 0, F.lit(0.0))).otherwise((f.value - b) / b)
    ok = F.when(b == 0, f.value == 0).otherwise(
        _not_nan(dev, f.max_deviation) & (F.abs(dev) <= f.max_deviation)
    )
    return {"passed": F.coalesce(ok, F.lit(False)), "baseline": b, "deviation": dev}


def _statistical(f: Frame) -> dict[str, Column]:
    k = F.coalesce(f.n_sigma, F.lit(DEFAULT_N_SIGMA))
    lower = f.mean - k * f.stddev
    upper = f.mean + k * f.stddev
    return {
        "passed": F.coalesce(_inside(f.value, lower, upper), F.lit(False)),
        "mean": f.mean,
        "stddev": f.stddev,
        "lower": lower,
        "upper": upper,
    }


def _median_mad(f: Frame) -> dict[str, Column]:
    k = F.coalesce(f.n_mad, F.lit(DEFAULT_N_MAD))
    med = f.history_median
    mad_scaled = f.history_mad * F.lit(MAD_SCALE)
    lower = med - k * mad_scaled
    upper = med + k * mad_scaled
    return {
        "passed": F.coalesce(_inside(f.value, lower, upper), F.lit(False)),
        "median": med,
        "mad_scaled": mad_scaled,
        "lower": lower,
        "upper": upper,
    }


def _seasonal(f: Frame) -> dict[str, Column]:
    k = F.coalesce(f.n_sigma, F.lit(DEFAULT_N_SIGMA))
    lower = f.bucket_mean - k * f.bucket_stddev
    upper = f.bucket_mean + k * f.bucket_stddev
    return {
        "passed": F.coalesce(_inside(f.value, lower, upper), F.lit(False)),
        "mean": f.bucket_mean,
        "stddev": f.bucket_stddev,
        "lower": lower,
        "upper": upper,
    }


def _at_least(f: Frame, default: int, floor: int) -> Column:
    return F.greatest(F.coalesce(f.min_history, F.lit(default)), F.lit(floor))


register_strategy(Strategy("static", lambda f: F.lit(0), lambda f: f.n_history, _static))
register_strategy(
    Strategy("percentage_deviation", lambda f: _at_least(f, 1, 1), lambda f: f.n_history, _pct)
)
register_strategy(
    Strategy("statistical", lambda f: _at_least(f, 2, 2), lambda f: f.n_history, _statistical)
)
register_strategy(
    Strategy("median_mad", lambda f: _at_least(f, 2, 1), lambda f: f.n_history, _median_mad, needs_values=True)
)
register_strategy(
    Strategy("seasonal", lambda f: _at_least(f, 2, 2), lambda f: f.n_bucket, _seasonal)
)

ADAPTIVE = ("percentage_deviation", "statistical", "median_mad", "seasonal")

RULE_PARAMS = (
    "strategy",
    "min_value",
    "max_value",
    "max_deviation",
    "n_sigma",
    "n_mad",
    "min_history",
    "dimension",
)


def check_rule_rows(rows) -> None:
    """The checks of :func:`check_rules` on already collected policy rows."""
    known = set(_STRATEGIES)
    bad = []
    for r in rows:
        s = r["strategy"]
        if (
            s not in known
            or (s == "static" and r["min_value"] is None and r["max_value"] is None)
            or (s == "percentage_deviation" and r["max_deviation"] is None)
            or (s == "seasonal" and (r["dimension"] or "day_of_week") != "day_of_week")
        ):
            bad.append(f"{r['dataset_id']}/{r['rule_name']} ({s})")
    if bad:
        raise ThresholdConfigError(
            f"invalid threshold configuration for: {', '.join(bad[:20])}; known strategies: {sorted(known)}"
        )


def check_rules(rules: DataFrame) -> None:
    """Reject bad strategy parameters before any data is read.

    The check reads only the (small) rules table: unknown strategies, a static
    rule with neither limit, percentage_deviation without max_deviation and a
    seasonal dimension other than day_of_week.
    """
    known = list(_STRATEGIES)
    bad = rules.where(
        (~F.col("strategy").isin(known))
        | ((F.col("strategy") == "static") & F.col("min_value").isNull() & F.col("max_value").isNull())
        | ((F.col("strategy") == "percentage_deviation") & F.col("max_deviation").isNull())
        | (
            (F.col("strategy") == "seasonal")
            & (F.coalesce(F.col("dimension"), F.lit("day_of_week")) != "day_of_week")
        )
    ).select("dataset_id", "rule_name", "strategy", "dimension")
    problems = bad.limit(20).collect()
    if problems:
        listed = ", ".join(f"{r.dataset_id}/{r.rule_name} ({r.strategy})" for r in problems)
        raise ThresholdConfigError(
            f"invalid threshold configuration for: {listed}; known strategies: {sorted(known)}"
        )


def judge(
    points: DataFrame,
    series: tuple[str, ...] = ("dataset_id", "metric_name"),
    order: tuple[str, ...] = ("computed_at", "run_id"),
    history_limit: int | None = HISTORY_LIMIT,
    weekday_of: str = "computed_at",
    judged: Column | None = None,
    piece: int | None = None,
) -> DataFrame:
    """Judge every point of every series against its own earlier points.

    ``points`` carries ``value``, the series and order columns and the rule
    parameters (RULE_PARAMS). ``history_limit`` bounds the frame (None: all
    earlier points). ``judged`` optionally restricts which rows are returned
    (history still comes from all points). Adds n_history, weekday,
    n_history_in_bucket, the STAT_COLUMNS and ``status`` (pass/fail/skipped).

    ``piece`` (with a bounded history) cuts each series into pieces of so many
    points (see :mod:`assayer.operators.series`), so one very long series is judged
    by many tasks instead of one; verdicts are the same. A ``history_limit`` of 0
    suits policies of static rules: no history is looked at.
    """
    if history_limit == 0:
        none = {"_mean": "double", "_std": "double", "_bmean": "double", "_bstd": "double", "_hist": "array<double>"}
        df = points.withColumns({k: F.lit(None).cast(t) for k, t in none.items()} | {k: F.lit(0) for k in ("n_history", "n_history_in_bucket")})
        return _verdicts(df.withColumn("weekday", F.weekday(F.col(weekday_of))), judged)
    split = piece is not None and history_limit is not None
    if split:
        points = in_pieces(numbered(points, series, order, "_rn"), piece, history_limit, "_rn")
        series, order = (*series, "_piece"), ("_rn",)
    w = Window.partitionBy(*series).orderBy(*order)
    if not split:
        points = points.withColumn("_rn", F.row_number().over(w))
    start = -history_limit if history_limit is not None else Window.unboundedPreceding
    frame = w.rowsBetween(start, -1)
    value = F.col("value")
    listed = [name for name, strategy in _STRATEGIES.items() if strategy.needs_values]
    if history_limit is None:
        # All earlier values of every row would be the square of a series; their median is kept up instead.
        points = with_running_median(points, series, order, F.col("strategy") == "median_mad", "_running_median", "_running_mad")
        listed.remove("median_mad")
    df = (
        points.withColumn("weekday", F.weekday(F.col(weekday_of)))
        .withColumn("n_history", F.count(value).over(frame).cast("int"))
        .withColumns(mean_and_deviation(value, frame, "_mean", "_std"))
    )
    if listed:
        df = df.withColumn("_hist", F.when(F.col("strategy").isin(*listed), F.array_sort(F.collect_list(value).over(frame))))
    else:
        df = df.withColumn("_hist", F.lit(None).cast("array<double>"))
    # same-weekday history inside the bounded frame: a range on the row number
    wb = Window.partitionBy(*series, "weekday").orderBy("_rn")
    bstart = -history_limit if history_limit is not None else Window.unboundedPreceding
    bframe = wb.rangeBetween(bstart, -1)
    df = (
        df.withColumn("n_history_in_bucket", F.count(value).over(bframe).cast("int"))
        .withColumns(mean_and_deviation(value, bframe, "_bmean", "_bstd"))
    )
    if split:
        df = df.where(~F.col("_earlier")).drop("_earlier", "_piece")
    return _verdicts(df, judged)


def _verdicts(df: DataFrame, judged: Column | None) -> DataFrame:
    """Verdicts of points that carry what is known of their history."""
    if judged is not None:
        df = df.where(judged)
    value = F.col("value")
    # median and MAD of the frame values, computed once per row as columns
    df = df.withColumn("_hmed", F.when(F.size("_hist") > 0, median_of_sorted(F.col("_hist"))))
    df = df.withColumn(
        "_hdev",
        F.when(F.col("_hmed").isNotNull(), F.array_sort(F.transform("_hist", lambda x: F.abs(x - F.col("_hmed"))))),
    )
    df = df.withColumn("_hmad", median_of_sorted(F.col("_hdev")))
    if "_running_median" in df.columns:
        df = df.withColumns({"_hmed": F.coalesce("_running_median", "_hmed"), "_hmad": F.coalesce("_running_mad", "_hmad")})
        df = df.drop("_running_median", "_running_mad")
    f = Frame(
        value=value,
        n_history=F.col("n_history"),
        mean=F.col("_mean"),
        stddev=F.col("_std"),
        history_sorted=F.col("_hist"),
        history_median=F.col("_hmed"),
        history_mad=F.col("_hmad"),
        weekday=F.col("weekday"),
        n_bucket=F.col("n_history_in_bucket"),
        bucket_mean=F.col("_bmean"),
        bucket_stddev=F.col("_bstd"),
        min_value=F.col("min_value"),
        max_value=F.col("max_value"),
        max_deviation=F.col("max_deviation"),
        n_sigma=F.col("n_sigma"),
        n_mad=F.col("n_mad"),
        min_history=F.col("min_history"),
        dimension=F.col("dimension"),
    )
    strategy = F.col("strategy")
    required = F.lit(None).cast("int")
    available = F.lit(None).cast("int")
    passed = F.lit(None).cast("boolean")
    stats: dict[str, Column] = {c: F.lit(None).cast("double") for c in STAT_COLUMNS}
    for name, s in _STRATEGIES.items():
        is_s = strategy == name
        required = F.when(is_s, s.required(f)).otherwise(required)
        available = F.when(is_s, s.available(f)).otherwise(available)
        out = s.evaluate(f)
        passed = F.when(is_s, out["passed"]).otherwise(passed)
        for c in STAT_COLUMNS:
            if c in out:
                stats[c] = F.when(is_s, out[c].cast("double")).otherwise(stats[c])
    df = df.withColumn("required_history", required.cast("int")).withColumn(
        "_enough", available >= F.col("required_history")
    )
    enough = F.col("_enough")
    df = df.withColumns({c: F.when(enough, col) for c, col in stats.items()})
    # Nested, so that a filter on skipped rows comes down to the length of the history; it is applied before any median is taken.
    verdict = F.when(passed, F.lit("pass")).otherwise(F.lit("fail"))
    df = df.withColumn("status", F.when(~enough, F.lit("skipped")).otherwise(verdict))
    return df.drop("_rn", "_mean", "_std", "_hist", "_hmed", "_hdev", "_hmad", "_bmean", "_bstd", "_enough")
