"""Re-judging the stored history: every stored metric value judged under the
current policy with the series' own earlier stored values as history.

Stored verdicts are never used here: history holds values, not decisions, so a
policy change can be replayed over the whole store in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.config import HISTORY_LIMIT, new_work_dir
from assayer.functions.details import parse_details
from assayer.operators.expected import expected_text
from assayer.operators.policy import attach_rules, read_rules
from assayer.operators.series import PIECE
from assayer.operators.store import Store
from assayer.operators.thresholds import ADAPTIVE, check_rules, judge
from assayer.operators.verdicts import ZERO_BASELINE_NOTE, details_json
from assayer.operators.views import band_from_details


def rejudged(spark: SparkSession, tables_dir: str, strategies: tuple[str, ...] | None = None) -> DataFrame:
    """Judge stats of every committed stored metric whose series has a rule.

    Series are cut into pieces of equal length, so a series holding a large share
    of the store is judged by many tasks; the verdicts equal those of judging
    each series whole. Static rules alone need no history.
    """
    rules = read_rules(spark, tables_dir)
    if strategies is not None:
        rules = rules.where(F.col("strategy").isin(list(strategies)))
    check_rules(rules)
    points = attach_rules(Store(spark, tables_dir).metrics(), rules)
    history_limit = 0 if strategies == ("static",) else HISTORY_LIMIT
    return judge(points, history_limit=history_limit, piece=PIECE).withColumnRenamed("metric_name", "rule_name_")


def _base(df: DataFrame) -> DataFrame:
    return df.withColumn("rule_name", F.col("rule_name_"))


def rejudge_stored_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every committed stored metric with a policy rule, re-judged."""
    return _base(rejudged(spark, tables_dir)).select(
        "metric_id", "dataset_id", "rule_name", "strategy", "value", "n_history", "status"
    )


def judge_static(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(rejudged(spark, tables_dir, ("static",))).select(
        "metric_id", "dataset_id", "rule_name", "value", "lower", "upper", "status"
    )


def judge_percentage_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(rejudged(spark, tables_dir, ("percentage_deviation",))).select(
        "metric_id", "dataset_id", "rule_name", "value", "n_history", "baseline", "deviation", "status"
    )


def judge_statistical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(rejudged(spark, tables_dir, ("statistical",))).select(
        "metric_id", "dataset_id", "rule_name", "value", "n_history", "mean", "stddev", "lower", "upper", "status"
    )


def judge_median_mad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(rejudged(spark, tables_dir, ("median_mad",))).select(
        "metric_id", "dataset_id", "rule_name", "value", "n_history", "median", "mad_scaled", "lower", "upper", "status"
    )


def judge_seasonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(rejudged(spark, tables_dir, ("seasonal",))).select(
        "metric_id",
        "dataset_id",
        "rule_name",
        "value",
        "weekday",
        F.col("n_history").alias("n_history_total"),
        "n_history_in_bucket",
        "mean",
        "stddev",
        "lower",
        "upper",
        "status",
    )


def expected_range_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected-range line of every non-skipped re-judged stored metric."""
    df = _base(rejudged(spark, tables_dir)).where(F.col("status") != "skipped")
    return expected_text(df).select("metric_id", "strategy", "expected")


def rejudged_verdict_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures behind every re-judged value's verdict, and the band that readers recover from them.

    The details are written to a table of the run's work folder; note and band are
    read back from what was written.
    """
    path = new_work_dir(spark, "verdict-details") + "/details"
    judged = _base(rejudged(spark, tables_dir)).where(F.col("status") != "skipped")
    judged.select("metric_id", "strategy", details_json().alias("details")).write.parquet(path)
    lower, upper = band_from_details(F.col("details"))
    note = parse_details(F.col("details"))["note"]
    return spark.read.parquet(path).select("*", note.alias("note"), lower.alias("lower"), upper.alias("upper"))


def metric_history_lookup(spark: SparkSession, tables_dir: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """The last 90 values before ``as_of`` of every stored series, newest first.

    The newest-first row number is filtered to 90 before collecting, so Spark
    applies the group limit before the shuffle and no series is gathered whole.
    """
    m = Store(spark, tables_dir).metrics()
    cutoff = F.to_timestamp(F.lit(as_of))
    newest_first = Window.partitionBy("dataset_id", "metric_name").orderBy(
        F.col("computed_at").desc(), F.col("run_id").desc()
    )
    recent = (
        m.where(F.col("computed_at") < cutoff)
        .withColumn("_rk", F.row_number().over(newest_first))
        .where(F.col("_rk") <= HISTORY_LIMIT)
        .groupBy("dataset_id", "metric_name")
        .agg(F.sort_array(F.collect_list(F.struct("_rk", "value"))).alias("_h"))
    )
    first_at = m.groupBy("dataset_id", "metric_name").agg(F.min("computed_at").alias("first_at"))
    return recent.join(first_at, ["dataset_id", "metric_name"], "inner").select(
        "dataset_id",
        "metric_name",
        F.size("_h").cast("int").alias("n_values"),
        F.transform("_h", lambda s: s["value"]).alias("recent_values"),
        "first_at",
    )


def insufficient_history_check(spark: SparkSession, tables_dir: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Every adaptive rule with its history size at ``as_of`` and whether it suffices."""
    rules = read_rules(spark, tables_dir).where(F.col("strategy").isin(list(ADAPTIVE)))
    m = Store(spark, tables_dir).metrics().where(F.col("computed_at") < F.to_timestamp(F.lit(as_of)))
    newest_first = Window.partitionBy("dataset_id", "metric_name").orderBy(
        F.col("computed_at").desc(), F.col("run_id").desc()
    )
    w = m.withColumn("_rk", F.row_number().over(newest_first)).where(F.col("_rk") <= HISTORY_LIMIT)
    as_of_weekday = F.weekday(F.to_timestamp(F.lit(as_of)))
    counts = w.groupBy("dataset_id", "metric_name").agg(
        F.count("*").cast("int").alias("n_history"),
        F.count_if(F.weekday("computed_at") == as_of_weekday).cast("int").alias("_n_same_day"),
    )
    r = rules.join(
        counts,
        (rules["dataset_id"] == counts["dataset_id"]) & (rules["rule_name"] == counts["metric_name"]),
        "left",
    ).select(rules["*"], F.coalesce(counts["n_history"], F.lit(0)).alias("n_history"), F.coalesce(counts["_n_same_day"], F.lit(0)).alias("_n_same_day"))
    s = F.col("strategy")
    mh = F.col("min_history")
    required = (
        F.when(s == "percentage_deviation", F.greatest(F.coalesce(mh, F.lit(1)), F.lit(1)))
        .when(s == "median_mad", F.greatest(F.coalesce(mh, F.lit(2)), F.lit(1)))
        .otherwise(F.greatest(F.coalesce(mh, F.lit(2)), F.lit(2)))
    )
    n_bucket = F.when(s == "seasonal", F.col("_n_same_day")).otherwise(F.col("n_history"))
    return r.select(
        "dataset_id",
        "rule_name",
        "strategy",
        F.col("n_history").cast("int").alias("n_history"),
        n_bucket.cast("int").alias("n_bucket"),
        required.cast("int").alias("required"),
        (n_bucket >= required).alias("sufficient"),
    )


# --- reference SQL (DuckDB, tables as views) ------------------------------------

COMMITTED_METRICS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM validation_runs),
metrics AS (SELECT DISTINCT * FROM run_metrics)
SELECT m.*, r.dataset_id FROM metrics m JOIN (SELECT DISTINCT run_id, dataset_id FROM runs) r USING (run_id)
"""

_JUDGE_FRAMES_SQL = f"""
WITH m AS ({COMMITTED_METRICS_SQL}),
rules AS (SELECT DISTINCT ON (dataset_id, rule_name) * FROM policy_rules),
p AS (
  SELECT m.metric_id, m.run_id, m.dataset_id, m.metric_name AS rule_name, m.value, m.computed_at,
         r.strategy, r.min_value, r.max_value, r.max_deviation, r.n_sigma, r.n_mad, r.min_history, r.severity,
         isodow(m.computed_at AT TIME ZONE 'UTC') - 1 AS weekday,
         row_number() OVER (PARTITION BY m.dataset_id, m.metric_name ORDER BY m.computed_at, m.run_id) AS rn
  FROM m JOIN rules r ON r.dataset_id = m.dataset_id AND r.rule_name = m.metric_name
),
f AS (
  SELECT *,
    count(value) OVER w AS n_history,
    avg(value) OVER w AS h_mean,
    stddev_samp(value) OVER w AS h_std,
    median(value) OVER w AS h_median,
    count(value) OVER wb AS n_bucket,
    avg(value) OVER wb AS b_mean,
    stddev_samp(value) OVER wb AS b_std
  FROM p
  WINDOW w AS (PARTITION BY dataset_id, rule_name ORDER BY rn ROWS BETWEEN {HISTORY_LIMIT} PRECEDING AND 1 PRECEDING),
         wb AS (PARTITION BY dataset_id, rule_name, weekday ORDER BY rn RANGE BETWEEN {HISTORY_LIMIT} PRECEDING AND 1 PRECEDING)
)
"""

JUDGE_STATIC_SQL = f"""
{_JUDGE_FRAMES_SQL}
SELECT metric_id, dataset_id, rule_name, value, min_value AS lower, max_value AS upper,
  CASE WHEN NOT isnan(value) AND (min_value IS NULL OR value >= min_value) AND (max_value IS NULL OR value <= max_value)
       THEN 'pass' ELSE 'fail' END AS status
FROM f WHERE strategy = 'static'
"""

JUDGE_PERCENTAGE_DEVIATION_SQL = f"""
{_JUDGE_FRAMES_SQL}
, g AS (SELECT *, n_history >= greatest(coalesce(min_history, 1), 1) AS enough FROM f WHERE strategy = 'percentage_deviation')
SELECT metric_id, dataset_id, rule_name, value, n_history::INTEGER AS n_history,
  CASE WHEN enough THEN h_mean END AS baseline,
  CASE WHEN enough THEN (CASE WHEN h_mean = 0 THEN (CASE WHEN value = 0 THEN 0.0 END) ELSE (value - h_mean) / h_mean END) END AS deviation,
  CASE WHEN NOT enough THEN 'skipped'
       WHEN h_mean = 0 THEN (CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END)
       WHEN NOT isnan((value - h_mean) / h_mean) AND abs((value - h_mean) / h_mean) <= max_deviation THEN 'pass'
       ELSE 'fail' END AS status
FROM g
"""

JUDGE_STATISTICAL_SQL = f"""
{_JUDGE_FRAMES_SQL}
, g AS (SELECT *, n_history >= greatest(coalesce(min_history, 2), 2) AS enough,
          h_mean - coalesce(n_sigma, 3.0) * h_std AS lo, h_mean + coalesce(n_sigma, 3.0) * h_std AS hi
        FROM f WHERE strategy = 'statistical')
SELECT metric_id, dataset_id, rule_name, value, n_history::INTEGER AS n_history,
  CASE WHEN enough THEN h_mean END AS mean, CASE WHEN enough THEN h_std END AS stddev,
  CASE WHEN enough THEN lo END AS lower, CASE WHEN enough THEN hi END AS upper,
  CASE WHEN NOT enough THEN 'skipped'
       WHEN NOT isnan(value) AND NOT isnan(lo) AND NOT isnan(hi) AND value >= lo AND value <= hi THEN 'pass'
       ELSE 'fail' END AS status
FROM g
"""

JUDGE_MEDIAN_MAD_SQL = f"""
{_JUDGE_FRAMES_SQL}
, g AS (
  SELECT f.*, n_history >= greatest(coalesce(min_history, 2), 1) AS enough,
    (SELECT median(abs(x - f.h_median)) FROM unnest(hist) t(x)) * 1.4826 AS mad_s
  FROM (SELECT *, list(value) OVER (PARTITION BY dataset_id, rule_name ORDER BY rn
                   ROWS BETWEEN {HISTORY_LIMIT} PRECEDING AND 1 PRECEDING) AS hist FROM f) f
  WHERE strategy = 'median_mad'
), h AS (SELECT *, h_median - coalesce(n_mad, 3.0) * mad_s AS lo, h_median + coalesce(n_mad, 3.0) * mad_s AS hi FROM g)
SELECT metric_id, dataset_id, rule_name, value, n_history::INTEGER AS n_history,
  CASE WHEN enough THEN h_median END AS median, CASE WHEN enough THEN mad_s END AS mad_scaled,
  CASE WHEN enough THEN lo END AS lower, CASE WHEN enough THEN hi END AS upper,
  CASE WHEN NOT enough THEN 'skipped'
       WHEN NOT isnan(value) AND NOT isnan(lo) AND NOT isnan(hi) AND value >= lo AND value <= hi THEN 'pass'
       ELSE 'fail' END AS status
FROM h
"""

JUDGE_SEASONAL_SQL = f"""
{_JUDGE_FRAMES_SQL}
, g AS (SELECT *, n_bucket >= greatest(coalesce(min_history, 2), 2) AS enough,
          b_mean - coalesce(n_sigma, 3.0) * b_std AS lo, b_mean + coalesce(n_sigma, 3.0) * b_std AS hi
        FROM f WHERE strategy = 'seasonal')
SELECT metric_id, dataset_id, rule_name, value, weekday::INTEGER AS weekday,
  n_history::INTEGER AS n_history_total, n_bucket::INTEGER AS n_history_in_bucket,
  CASE WHEN enough THEN b_mean END AS mean, CASE WHEN enough THEN b_std END AS stddev,
  CASE WHEN enough THEN lo END AS lower, CASE WHEN enough THEN hi END AS upper,
  CASE WHEN NOT enough THEN 'skipped'
       WHEN NOT isnan(value) AND NOT isnan(lo) AND NOT isnan(hi) AND value >= lo AND value <= hi THEN 'pass'
       ELSE 'fail' END AS status
FROM g
"""

METRIC_HISTORY_LOOKUP_SQL = f"""
WITH m AS ({COMMITTED_METRICS_SQL}),
b AS (SELECT * FROM m WHERE computed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
r AS (SELECT dataset_id, metric_name,
        list(value ORDER BY computed_at DESC, run_id DESC)[1:{HISTORY_LIMIT}] AS recent_values
      FROM b GROUP BY ALL)
SELECT r.dataset_id, r.metric_name, len(r.recent_values)::INTEGER AS n_values, r.recent_values, fa.first_at
FROM r JOIN (SELECT dataset_id, metric_name, min(computed_at) AS first_at FROM m GROUP BY ALL) fa
  USING (dataset_id, metric_name)
"""


def run_status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status per committed run from its re-judged verdicts (skipped counts as pass)."""
    j = _base(rejudged(spark, tables_dir))
    s = F.col("status")
    return j.groupBy("run_id", "dataset_id").agg(
        F.count(F.lit(1)).cast("int").alias("rules_evaluated"),
        F.count_if(s == "fail").cast("int").alias("rules_failed"),
        F.count_if(s == "skipped").cast("int").alias("skipped"),
    ).withColumn("status", F.when(F.col("rules_failed") > 0, F.lit("fail")).otherwise(F.lit("pass")))

_ALL_VERDICTS_SQL = f"""
{_JUDGE_FRAMES_SQL}
, h AS (
  SELECT f.*, (SELECT median(abs(x - f.h_median)) FROM unnest(hist) t(x)) * 1.4826 AS mad_s
  FROM (SELECT *, list(value) OVER (PARTITION BY dataset_id, rule_name ORDER BY rn
                   ROWS BETWEEN {HISTORY_LIMIT} PRECEDING AND 1 PRECEDING) AS hist FROM f) f
), b AS (
  SELECT *,
    CASE strategy
      WHEN 'static' THEN 0
      WHEN 'percentage_deviation' THEN greatest(coalesce(min_history, 1), 1)
      WHEN 'median_mad' THEN greatest(coalesce(min_history, 2), 1)
      ELSE greatest(coalesce(min_history, 2), 2) END AS required,
    CASE strategy WHEN 'seasonal' THEN n_bucket ELSE n_history END AS available,
    CASE strategy
      WHEN 'static' THEN min_value
      WHEN 'statistical' THEN h_mean - coalesce(n_sigma, 3.0) * h_std
      WHEN 'median_mad' THEN h_median - coalesce(n_mad, 3.0) * mad_s
      WHEN 'seasonal' THEN b_mean - coalesce(n_sigma, 3.0) * b_std END AS lo,
    CASE strategy
      WHEN 'static' THEN max_value
      WHEN 'statistical' THEN h_mean + coalesce(n_sigma, 3.0) * h_std
      WHEN 'median_mad' THEN h_median + coalesce(n_mad, 3.0) * mad_s
      WHEN 'seasonal' THEN b_mean + coalesce(n_sigma, 3.0) * b_std END AS hi
  FROM h
), v AS (
  SELECT *,
    CASE
      WHEN available < required THEN 'skipped'
      WHEN strategy = 'static' THEN
        CASE WHEN NOT isnan(value) AND (lo IS NULL OR value >= lo) AND (hi IS NULL OR value <= hi) THEN 'pass' ELSE 'fail' END
      WHEN strategy = 'percentage_deviation' THEN
        CASE WHEN h_mean = 0 THEN (CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END)
             WHEN NOT isnan((value - h_mean) / h_mean) AND abs((value - h_mean) / h_mean) <= max_deviation THEN 'pass'
             ELSE 'fail' END
      ELSE CASE WHEN NOT isnan(value) AND NOT isnan(lo) AND NOT isnan(hi) AND value >= lo AND value <= hi
                THEN 'pass' ELSE 'fail' END
    END AS status
  FROM b
)
"""

REJUDGE_STORED_METRICS_SQL = f"""
{_ALL_VERDICTS_SQL}
SELECT metric_id, dataset_id, rule_name, strategy, value, n_history::INTEGER AS n_history, status FROM v
"""

# The band and note that each verdict's details must give back; the details' text isn't stated.
REJUDGED_BANDS_SQL = f"""
{_ALL_VERDICTS_SQL}
SELECT metric_id, strategy,
  CASE strategy WHEN 'percentage_deviation' THEN h_mean - abs(h_mean) * max_deviation ELSE lo END AS lower,
  CASE strategy WHEN 'percentage_deviation' THEN h_mean + abs(h_mean) * max_deviation ELSE hi END AS upper,
  CASE WHEN strategy = 'percentage_deviation' AND h_mean = 0 AND value <> 0 THEN '{ZERO_BASELINE_NOTE}' END AS note
FROM v WHERE status <> 'skipped'
"""

RUN_STATUS_ROLLUP_SQL = f"""
{_ALL_VERDICTS_SQL}
SELECT run_id, dataset_id, count(*)::INTEGER AS rules_evaluated,
  (count(*) FILTER (WHERE status = 'fail'))::INTEGER AS rules_failed,
  (count(*) FILTER (WHERE status = 'skipped'))::INTEGER AS skipped,
  CASE WHEN count(*) FILTER (WHERE status = 'fail') > 0 THEN 'fail' ELSE 'pass' END AS status
FROM v GROUP BY run_id, dataset_id
"""

_SHORTEST = "CASE WHEN {x} = floor({x}) AND abs({x}) < 1e16 THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) ELSE format('{{}}', {x}) END"
_G4 = "format('{{:.4g}}', {x})"

EXPECTED_RANGE_TEXT_SQL = f"""
{_ALL_VERDICTS_SQL}
SELECT metric_id, strategy,
  CASE strategy
    WHEN 'static' THEN
      CASE WHEN min_value IS NOT NULL AND max_value IS NOT NULL
             THEN {_SHORTEST.format(x='min_value')} || ' <= ' || rule_name || ' <= ' || {_SHORTEST.format(x='max_value')}
           WHEN min_value IS NOT NULL THEN rule_name || ' >= ' || {_SHORTEST.format(x='min_value')}
           ELSE rule_name || ' <= ' || {_SHORTEST.format(x='max_value')} END
    WHEN 'percentage_deviation' THEN
      rule_name || ' within ±' || format('{{:.0f}}', max_deviation * 100) || '% of baseline ' || {_G4.format(x='h_mean')}
    WHEN 'statistical' THEN
      rule_name || ' within [' || {_G4.format(x='lo')} || ', ' || {_G4.format(x='hi')} || '] (mean=' || {_G4.format(x='h_mean')}
      || ', ±' || {_SHORTEST.format(x='coalesce(n_sigma, 3.0)')} || 'σ, n=' || n_history || ')'
    WHEN 'median_mad' THEN
      rule_name || ' within [' || {_G4.format(x='lo')} || ', ' || {_G4.format(x='hi')} || '] (median=' || {_G4.format(x='h_median')}
      || ', ±' || {_SHORTEST.format(x='coalesce(n_mad, 3.0)')} || ' scaled MAD, n=' || n_history || ')'
    WHEN 'seasonal' THEN
      rule_name || ' within [' || {_G4.format(x='lo')} || ', ' || {_G4.format(x='hi')} || '] for '
      || ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][weekday + 1]
      || ' (mean=' || {_G4.format(x='b_mean')} || ', ±' || {_SHORTEST.format(x='coalesce(n_sigma, 3.0)')} || 'σ, n=' || n_bucket || ')'
  END AS expected
FROM v WHERE status <> 'skipped'
"""

INSUFFICIENT_HISTORY_CHECK_SQL = f"""
WITH m AS ({COMMITTED_METRICS_SQL}),
rules AS (SELECT DISTINCT ON (dataset_id, rule_name) * FROM policy_rules
          WHERE strategy IN ('percentage_deviation', 'statistical', 'median_mad', 'seasonal')),
recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, metric_name ORDER BY computed_at DESC, run_id DESC) AS rk
    FROM m WHERE computed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  ) WHERE rk <= {HISTORY_LIMIT}
),
c AS (SELECT dataset_id, metric_name, count(*) AS n,
        count(*) FILTER (WHERE isodow(computed_at AT TIME ZONE 'UTC') - 1 = 2) AS n_wed
      FROM recent GROUP BY ALL),
j AS (
  SELECT r.dataset_id, r.rule_name, r.strategy, coalesce(c.n, 0) AS n_history,
    CASE WHEN r.strategy = 'seasonal' THEN coalesce(c.n_wed, 0) ELSE coalesce(c.n, 0) END AS n_bucket,
    CASE r.strategy WHEN 'percentage_deviation' THEN greatest(coalesce(r.min_history, 1), 1)
                    WHEN 'median_mad' THEN greatest(coalesce(r.min_history, 2), 1)
                    ELSE greatest(coalesce(r.min_history, 2), 2) END AS required
  FROM rules r LEFT JOIN c ON c.dataset_id = r.dataset_id AND c.metric_name = r.rule_name
)
SELECT dataset_id, rule_name, strategy, n_history::INTEGER AS n_history, n_bucket::INTEGER AS n_bucket,
  required::INTEGER AS required, n_bucket >= required AS sufficient
FROM j
"""

REJUDGE_AND_RANK_INCIDENTS_SQL = f"""
{_ALL_VERDICTS_SQL}
, fh AS (
  SELECT *,
    count(*) OVER w AS total,
    count(*) FILTER (WHERE status = 'fail') OVER w AS occurrences,
    max(CASE WHEN status <> 'fail' THEN rn END) OVER w AS last_pass
  FROM v WINDOW w AS (PARTITION BY dataset_id, rule_name ORDER BY rn ROWS BETWEEN {HISTORY_LIMIT} PRECEDING AND 1 PRECEDING)
),
reg AS (
  SELECT dataset_id, criticality FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY registered_at DESC) AS rk
    FROM (SELECT DISTINCT * FROM dataset_registry) WHERE criticality IN ('low','medium','high','critical')
  ) WHERE rk = 1
),
x AS (
  SELECT fh.*, reg.criticality,
    CASE WHEN last_pass IS NULL THEN total ELSE rn - 1 - last_pass END AS consecutive,
    CASE WHEN h_mean = 0 THEN (CASE WHEN value = 0 THEN 0.0 END) ELSE (value - h_mean) / h_mean END AS dev,
    CASE strategy WHEN 'seasonal' THEN n_bucket WHEN 'static' THEN NULL ELSE n_history END AS n_used
  FROM fh JOIN reg USING (dataset_id) WHERE status = 'fail'
),
y AS (
  SELECT *,
    CASE
      WHEN strategy = 'static' THEN
        CASE WHEN lo IS NOT NULL AND value < lo THEN (CASE WHEN lo = 0 THEN 2.0 ELSE abs(value - lo) / abs(lo) END)
             WHEN hi IS NOT NULL AND value > hi THEN (CASE WHEN hi = 0 THEN 2.0 ELSE abs(value - hi) / abs(hi) END)
             ELSE 0.0 END
      WHEN strategy = 'percentage_deviation' THEN
        CASE WHEN dev IS NULL OR max_deviation IS NULL OR max_deviation = 0 THEN 2.0 ELSE abs(dev) / max_deviation END
      ELSE CASE WHEN lo IS NULL OR hi IS NULL THEN NULL WHEN (hi - lo) / 2 = 0 THEN 2.0
                ELSE abs(value - (hi + lo) / 2) / ((hi - lo) / 2) END
    END AS ratio,
    greatest(0.0, least(1.0,
      (CASE strategy WHEN 'static' THEN 0.60 WHEN 'percentage_deviation' THEN 0.60 WHEN 'statistical' THEN 0.65
                     WHEN 'median_mad' THEN 0.75 WHEN 'seasonal' THEN 0.80 ELSE 0.50 END)::DOUBLE
      * (CASE WHEN strategy = 'static' THEN 1.0 WHEN n_used IS NULL THEN 0.5
              ELSE 0.5 + 0.5 * least(greatest(n_used, 0), 30)::DOUBLE / 30.0 END)
      * least(1.0 + 0.03 * consecutive, 1.15))) AS confidence
  FROM x
),
z AS (
  SELECT metric_id, dataset_id, rule_name,
    CAST(format('{{:.1f}}',
      (CASE severity WHEN 'info' THEN 10.0 WHEN 'warning' THEN 40.0 WHEN 'high' THEN 70.0 WHEN 'critical' THEN 100.0 END) * 0.30
      + (CASE criticality WHEN 'low' THEN 10.0 WHEN 'medium' THEN 40.0 WHEN 'high' THEN 70.0 WHEN 'critical' THEN 100.0 END) * 0.30
      + (CASE WHEN ratio IS NULL THEN 50.0 ELSE least(greatest(ratio, 0.0), 2.0) / 2.0 * 100.0 END) * 0.20
      + (CASE WHEN occurrences = 0 THEN 10.0
              ELSE least(CASE WHEN total = 0 THEN 0.0 ELSE occurrences::DOUBLE / total END * 100.0
                         + least(consecutive * 5.0, 30.0), 100.0) END) * 0.10
      + confidence * 100.0 * 0.10) AS DOUBLE) AS score
  FROM y
)
SELECT *, CASE WHEN score >= 75 THEN 'critical' WHEN score >= 50 THEN 'high' WHEN score >= 25 THEN 'warning' ELSE 'info' END AS priority
FROM z
"""
