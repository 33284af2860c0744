"""Extending the engine: a user rule type and a user threshold strategy, each
registered once and then used in the same single-scan / single-window plans
as the built-in ones.

* ``max_value`` rule type: the largest non-null value of a column as a double
  (NaN counts as largest).
* ``history_range`` strategy: pass when the value stays within the range of
  the earlier values, widened on both sides by ``max_deviation`` (default
  10%) of that range; needs five earlier values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.policy import attach_rules, read_rules
from assayer.operators.rules import RuleSpec, RuleType, measure, register_rule_type, rule_types, table_measurable
from assayer.operators.series import PIECE
from assayer.operators.store import Store
from assayer.operators.thresholds import Frame, Strategy, check_rules, judge, register_strategy, strategies
from assayer.sources.tables import read_table


def _max_aggregates(m, r):
    return {f"max:{r.column_name}": F.max(m.resolve(r.column_name, False))}


MAX_VALUE = RuleType(
    "max_value",
    True,
    _max_aggregates,
    lambda r, a, as_of, m: a(f"max:{r.column_name}").cast("double"),
)

HISTORY_RANGE_MIN_HISTORY = 5
HISTORY_RANGE_MARGIN = 0.10


def _history_range(f: Frame) -> dict:
    h = f.history_sorted
    lo, hi = F.element_at(h, 1), F.element_at(h, -1)
    margin = F.coalesce(f.max_deviation, F.lit(HISTORY_RANGE_MARGIN)) * (hi - lo)
    lower, upper = lo - margin, hi + margin
    ok = f.value.isNotNull() & ~F.isnan(f.value) & (f.value >= lower) & (f.value <= upper)
    return {"passed": F.coalesce(ok, F.lit(False)), "lower": lower, "upper": upper}


HISTORY_RANGE = Strategy(
    "history_range",
    lambda f: F.greatest(F.coalesce(f.min_history, F.lit(HISTORY_RANGE_MIN_HISTORY)), F.lit(1)),
    lambda f: f.n_history,
    _history_range,
    needs_values=True,
)


def ensure_registered() -> None:
    """Register the user extensions once per process."""
    if "max_value" not in rule_types():
        register_rule_type(MAX_VALUE)
    if "history_range" not in strategies():
        register_strategy(HISTORY_RANGE)


def custom_rule_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user rule type (largest amount) measured with a built-in one over each load day."""
    ensure_registered()
    rules = [
        RuleSpec("amount_max", "max_value", "amount", rule_ord=0),
        RuleSpec("volume", "row_count", rule_ord=1),
    ]
    feed = read_table(spark, tables_dir, "order_feed")
    return measure(table_measurable(feed), rules, by=["load_day"]).select("load_day", "rule_name", "value")


def custom_strategy_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored metric judged by its rule's built-in strategy and by the user strategy.

    Each point is expanded into two rows (its own strategy and the user one)
    and the strategy is part of the window partition, so both run in one plan.
    """
    ensure_registered()
    rules = read_rules(spark, tables_dir)
    check_rules(rules)
    points = attach_rules(Store(spark, tables_dir).metrics(), rules)
    both = points.withColumn("builtin_strategy", F.col("strategy")).withColumn(
        "strategy", F.explode(F.array(F.col("strategy"), F.lit("history_range")))
    )
    both = both.withColumn(
        "max_deviation", F.when(F.col("strategy") == "history_range", F.lit(None)).otherwise(F.col("max_deviation"))
    ).withColumn(
        "min_history", F.when(F.col("strategy") == "history_range", F.lit(None)).otherwise(F.col("min_history"))
    )
    judged = judge(both, series=("dataset_id", "metric_name", "strategy"), piece=PIECE)
    own = judged.where(F.col("strategy") == F.col("builtin_strategy")).select(
        "metric_id", "dataset_id", F.col("metric_name").alias("rule_name"), "value",
        F.col("strategy").alias("builtin_strategy"), F.col("status").alias("builtin_status"),
    )
    user = judged.where(F.col("strategy") == "history_range").select(
        "metric_id", F.col("status").alias("custom_status"), F.col("lower").alias("custom_lower"),
        F.col("upper").alias("custom_upper"),
    )
    return own.join(user, "metric_id", "inner").withColumn("custom_strategy", F.lit("history_range"))
