"""Ranking stored failures: failure history of every verdict, deviation ratio,
confidence, incident score and priority, and the five explanation lines.

Inputs are the committed store rows (exact repeats removed, facts joined to
their run). One window over (dataset, rule) ordered by the metric's time gives
every verdict its failure history; the rest is per-row arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.config import cut, new_work_dir
from assayer.operators.incidents import (
    confidence,
    deviation_ratio_from_details,
    failure_episodes as episodes_of,
    failure_history,
    n_history_from_details,
    reasons,
    score_incidents,
)
from assayer.operators.registry import current_registry
from assayer.operators.series import PIECE
from assayer.operators.store import Store
from assayer.sources.tables import read_table


def stored_verdicts(store: Store, *columns: str) -> DataFrame:
    """Committed verdicts with their metric's name and time (metric must exist), and ``columns`` of the verdicts."""
    metrics = store.table("run_metrics", "metric_id", "metric_name", "computed_at")
    return store.events(columns=("event_id", "metric_id", "status", *columns)).join(metrics, "metric_id", "inner")


def verdicts_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored verdict with its failure history; long texts don't travel with it."""
    return failure_history(stored_verdicts(Store(spark, tables_dir)), piece=PIECE)


def failure_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored verdict with a summary of the earlier verdicts of its rule."""
    return verdicts_with_history(spark, tables_dir).select(
        "event_id",
        "dataset_id",
        F.col("metric_name").alias("rule_name"),
        "total",
        "occurrences",
        "consecutive",
        "is_first",
        "rate",
    )


def deviation_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stored non-pass verdict lay beyond its tolerance."""
    ev = Store(spark, tables_dir).events().where(F.col("status") != "pass")
    ratio = deviation_ratio_from_details(F.col("strategy_type"), F.col("details"))
    return ev.select("event_id", "strategy_type", ratio.alias("ratio")).withColumn(
        "deviation_score",
        F.when(F.col("ratio").isNull(), F.lit(50.0)).otherwise(
            F.least(F.greatest(F.col("ratio"), F.lit(0.0)), F.lit(2.0)) / 2.0 * 100.0
        ),
    )


def _non_pass_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = Store(spark, tables_dir).table("quality_events", "event_id", "status", "strategy_type", "severity", "details").where(F.col("status") != "pass")
    v = verdicts_with_history(spark, tables_dir).where(F.col("status") != "pass").join(texts.drop("status"), "event_id")
    return v.withColumns(
        {
            "ratio": deviation_ratio_from_details(F.col("strategy_type"), F.col("details")),
            "n_history": n_history_from_details(F.col("details")),
        }
    ).withColumn("confidence", confidence(F.col("strategy_type"), F.col("n_history"), F.col("consecutive")))


def incident_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence that each stored non-pass verdict is a real anomaly."""
    return _non_pass_ranked(spark, tables_dir).select(
        "event_id",
        "n_history",
        "confidence",
        (F.col("confidence") * 100.0).alias("confidence_score"),
    )


def with_criticality(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    """Attach the dataset's current criticality; datasets without one drop out."""
    reg = current_registry(read_table(spark, tables_dir, "dataset_registry")).select("dataset_id", "criticality")
    return df.join(reg, "dataset_id", "inner")


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_incidents(with_criticality(spark, tables_dir, _non_pass_ranked(spark, tables_dir)))


def incident_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explainable 0-100 score and priority of every stored non-pass verdict."""
    return _scored(spark, tables_dir).select(
        "event_id",
        "severity_score",
        "criticality_score",
        "deviation_score",
        "frequency_score",
        "confidence_score",
        "score",
        "priority",
    )


def incident_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five explanation lines of every ranked stored verdict."""
    return reasons(_scored(spark, tables_dir)).select("event_id", "reasons")


def failure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's consecutive failures as one episode, with its length, peak score and time to recovery."""
    store = Store(spark, tables_dir)
    scores = store.table("incidents", "incident_id", "event_id", "score").groupBy("event_id").agg(F.max("score").alias("score"))
    verdicts = stored_verdicts(store).join(scores, "event_id", "left").withColumnRenamed("metric_name", "rule_name")
    return episodes_of(verdicts, ("dataset_id", "rule_name"), ("computed_at", "run_id", "event_id")).select(
        "first_event_id", "dataset_id", "rule_name", "started_at", "last_failed_at", "failures", "peak_score", "recovered_at", "minutes_to_recovery"
    )


# --- reference SQL (DuckDB, tables as views) ------------------------------------

STORED_VERDICTS_SQL = """
WITH runs AS (SELECT DISTINCT run_id, dataset_id FROM (SELECT DISTINCT * FROM validation_runs)),
m AS (SELECT DISTINCT * FROM run_metrics),
e AS (SELECT DISTINCT * FROM quality_events)
SELECT e.*, r.dataset_id, m.metric_name, m.computed_at, m.value
FROM e JOIN runs r USING (run_id) JOIN m ON m.metric_id = e.metric_id
"""

FAILURE_EPISODES_SQL = f"""
WITH v AS ({STORED_VERDICTS_SQL}),
s AS (SELECT event_id, max(score) AS score FROM incidents GROUP BY event_id),
n AS (SELECT v.*, s.score, row_number() OVER w AS rn,
        count(*) FILTER (WHERE status = 'pass') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS passes
      FROM v LEFT JOIN s USING (event_id) WINDOW w AS (PARTITION BY dataset_id, metric_name ORDER BY computed_at, run_id, event_id))
SELECT arg_min(event_id, rn) FILTER (WHERE status <> 'pass') AS first_event_id, dataset_id, metric_name AS rule_name,
  min(computed_at) FILTER (WHERE status <> 'pass') AS started_at, max(computed_at) FILTER (WHERE status <> 'pass') AS last_failed_at,
  count(*) FILTER (WHERE status <> 'pass') AS failures, max(score) FILTER (WHERE status <> 'pass') AS peak_score,
  max(computed_at) FILTER (WHERE status = 'pass') AS recovered_at,
  (epoch_us(max(computed_at) FILTER (WHERE status = 'pass')) - epoch_us(min(computed_at) FILTER (WHERE status <> 'pass'))) / 6e7 AS minutes_to_recovery
FROM n GROUP BY dataset_id, metric_name, passes HAVING count(*) FILTER (WHERE status <> 'pass') > 0
"""

FAILURE_HISTORY_SUMMARY_SQL = f"""
WITH v AS ({STORED_VERDICTS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY dataset_id, metric_name ORDER BY computed_at, run_id) AS rn FROM v),
f AS (
  SELECT *,
    count(*) OVER w AS total,
    count(*) FILTER (WHERE status <> 'pass') OVER w AS occurrences,
    max(CASE WHEN status = 'pass' THEN rn END) OVER w AS last_pass
  FROM n WINDOW w AS (PARTITION BY dataset_id, metric_name ORDER BY rn ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)
)
SELECT event_id, dataset_id, metric_name AS rule_name, total::INTEGER AS total, occurrences::INTEGER AS occurrences,
  (CASE WHEN last_pass IS NULL THEN total ELSE rn - 1 - last_pass END)::INTEGER AS consecutive,
  occurrences = 0 AS is_first,
  CASE WHEN total = 0 THEN 0.0 ELSE occurrences::DOUBLE / total END AS rate
FROM f
"""


def rejudge_and_rank(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Re-judge the whole stored history, rank every new failure, record both.

    The failure history of a verdict is the re-judged verdicts of its series
    (skipped counts as pass). New verdicts and incidents are written as a
    separate store version under ``out_root``; stored verdicts are untouched.
    """
    from assayer.operators.expected import expected_text
    from assayer.operators.verdicts import event_rows, incident_rows, rank_judged
    from assayer.plans.judging import rejudged

    judged = expected_text(rejudged(spark, tables_dir).withColumn("rule_name", F.col("rule_name_")))
    judged = judged.withColumn("metric_name", F.col("rule_name_"))
    history_status = F.when(F.col("status") == "skipped", F.lit("pass")).otherwise(F.col("status"))
    with_fh = failure_history(judged.withColumn("_fh_status", history_status), status_col="_fh_status", piece=PIECE)
    fails = with_criticality(spark, tables_dir, with_fh.where(F.col("status") == "fail"))
    ranked = cut(rank_judged(fails))
    store = Store(spark, None, out_root)
    store.append("quality_events", event_rows(with_fh))
    store.append("incidents", incident_rows(ranked))
    return ranked.select("metric_id", "dataset_id", "rule_name", "score", "priority")


def rejudge_and_rank_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every re-judged failure of the stored history ranked as an incident."""
    return rejudge_and_rank(spark, tables_dir, new_work_dir(spark, "rejudged"))


def _num(key: str) -> str:
    """DuckDB: a details key as a double when the JSON value is a number."""
    return (
        f"CASE WHEN json_type(details, '$.{key}') IN ('DOUBLE','BIGINT','UBIGINT') "
        f"THEN json_extract(details, '$.{key}')::DOUBLE END"
    )


_RATIO_SQL = f"""
CASE
  WHEN details IS NULL OR NOT json_valid(details) THEN NULL
  WHEN strategy_type = 'percentage_deviation' THEN
    CASE WHEN {_num('deviation')} IS NULL OR {_num('max_deviation')} IS NULL OR {_num('max_deviation')} = 0 THEN 2.0
         ELSE abs({_num('deviation')}) / {_num('max_deviation')} END
  WHEN strategy_type = 'static' THEN
    CASE WHEN {_num('actual')} IS NULL THEN NULL
         WHEN {_num('min')} IS NOT NULL AND {_num('actual')} < {_num('min')} THEN
           CASE WHEN {_num('min')} = 0 THEN 2.0 ELSE abs({_num('actual')} - {_num('min')}) / abs({_num('min')}) END
         WHEN {_num('max')} IS NOT NULL AND {_num('actual')} > {_num('max')} THEN
           CASE WHEN {_num('max')} = 0 THEN 2.0 ELSE abs({_num('actual')} - {_num('max')}) / abs({_num('max')}) END
         ELSE 0.0 END
  WHEN strategy_type IN ('statistical', 'median_mad', 'seasonal') THEN
    CASE WHEN {_num('actual')} IS NULL OR {_num('lower')} IS NULL OR {_num('upper')} IS NULL THEN NULL
         WHEN ({_num('upper')} - {_num('lower')}) / 2 = 0 THEN 2.0
         ELSE abs({_num('actual')} - ({_num('upper')} + {_num('lower')}) / 2) / (({_num('upper')} - {_num('lower')}) / 2) END
END
"""

_DEVSCORE = "CASE WHEN ratio IS NULL THEN 50.0 ELSE least(greatest(ratio, 0.0), 2.0) / 2.0 * 100.0 END"

DEVIATION_RATIO_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM quality_events WHERE run_id IN (SELECT run_id FROM validation_runs) AND status <> 'pass'),
r AS (SELECT event_id, strategy_type, {_RATIO_SQL} AS ratio FROM e)
SELECT event_id, strategy_type, ratio, {_DEVSCORE} AS deviation_score FROM r
"""

_NON_PASS_SQL = f"""
WITH v AS ({STORED_VERDICTS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY dataset_id, metric_name ORDER BY computed_at, run_id) AS rn FROM v),
f AS (
  SELECT *,
    count(*) OVER w AS total,
    count(*) FILTER (WHERE status <> 'pass') OVER w AS occurrences,
    max(CASE WHEN status = 'pass' THEN rn END) OVER w AS last_pass
  FROM n WINDOW w AS (PARTITION BY dataset_id, metric_name ORDER BY rn ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)
),
g AS (
  SELECT *, CASE WHEN last_pass IS NULL THEN total ELSE rn - 1 - last_pass END AS consecutive,
    CASE WHEN details IS NULL OR NOT json_valid(details) THEN NULL
         WHEN json_exists(details, '$.n_history_in_bucket') THEN trunc({_num('n_history_in_bucket')})::INTEGER
         ELSE trunc({_num('n_history')})::INTEGER END AS n_history,
    {_RATIO_SQL} AS ratio
  FROM f WHERE status <> 'pass'
),
c AS (
  SELECT *,
    greatest(0.0, least(1.0,
      (CASE strategy_type WHEN 'static' THEN 0.60 WHEN 'percentage_deviation' THEN 0.60 WHEN 'statistical' THEN 0.65
                          WHEN 'median_mad' THEN 0.75 WHEN 'seasonal' THEN 0.80 ELSE 0.50 END)::DOUBLE
      * (CASE WHEN strategy_type = 'static' THEN 1.0 WHEN n_history IS NULL THEN 0.5
              ELSE 0.5 + 0.5 * least(greatest(n_history, 0), 30)::DOUBLE / 30.0 END)
      * least(1.0 + 0.03 * consecutive, 1.15))) AS confidence
  FROM g
)
"""

INCIDENT_CONFIDENCE_SQL = f"""
{_NON_PASS_SQL}
SELECT event_id, n_history, confidence, confidence * 100.0 AS confidence_score FROM c
"""

INCIDENT_SCORES_SQL = f"""
{_NON_PASS_SQL},
reg AS (
  SELECT dataset_id, criticality FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY registered_at DESC) AS rk
    FROM (SELECT DISTINCT * FROM dataset_registry) WHERE criticality IN ('low','medium','high','critical')
  ) WHERE rk = 1
),
s AS (
  SELECT c.event_id,
    (CASE c.severity WHEN 'info' THEN 10.0 WHEN 'warning' THEN 40.0 WHEN 'high' THEN 70.0 WHEN 'critical' THEN 100.0 END) AS severity_score,
    (CASE reg.criticality WHEN 'low' THEN 10.0 WHEN 'medium' THEN 40.0 WHEN 'high' THEN 70.0 WHEN 'critical' THEN 100.0 END) AS criticality_score,
    {_DEVSCORE} AS deviation_score,
    CASE WHEN c.occurrences = 0 THEN 10.0
         ELSE least(CASE WHEN c.total = 0 THEN 0.0 ELSE c.occurrences::DOUBLE / c.total END * 100.0
                    + least(c.consecutive * 5.0, 30.0), 100.0) END AS frequency_score,
    least(greatest(c.confidence, 0.0), 1.0) * 100.0 AS confidence_score
  FROM c JOIN reg USING (dataset_id)
),
t AS (
  SELECT *, CAST(format('{{:.1f}}', severity_score * 0.30 + criticality_score * 0.30 + deviation_score * 0.20
                                  + frequency_score * 0.10 + confidence_score * 0.10) AS DOUBLE) AS score
  FROM s
)
SELECT *, CASE WHEN score >= 75 THEN 'critical' WHEN score >= 50 THEN 'high' WHEN score >= 25 THEN 'warning' ELSE 'info' END AS priority
FROM t
"""

INCIDENT_REASONS_SQL = f"""
{_NON_PASS_SQL},
reg AS (
  SELECT dataset_id, criticality FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY registered_at DESC) AS rk
    FROM (SELECT DISTINCT * FROM dataset_registry) WHERE criticality IN ('low','medium','high','critical')
  ) WHERE rk = 1
)
SELECT c.event_id, [
  'Dataset criticality: ' || upper(reg.criticality),
  'Validation severity: ' || upper(c.severity),
  CASE WHEN c.ratio IS NULL THEN 'Deviation: unavailable for strategy ''' || c.strategy_type || ''' (no details recorded)'
       ELSE 'Deviation: ' || format('{{:.0f}}', c.ratio * 100) || '% of the tolerance edge (strategy: ' || c.strategy_type || ')' END,
  CASE WHEN c.total = 0 THEN 'Failure frequency: first-ever recorded evaluation of this rule'
       WHEN c.occurrences = 0 THEN 'Failure frequency: first recorded failure (0 prior failures in the last ' || c.total || ' observations)'
       ELSE 'Failure frequency: ' || c.occurrences || ' occurrence(s) in the last ' || c.total || ' observations ('
            || c.consecutive || ' consecutive)' END,
  'Anomaly confidence: ' || format('{{:.2f}}', c.confidence) || ' (' || c.strategy_type || ', n='
    || coalesce(CAST(c.n_history AS VARCHAR), 'n/a') || ')'
] AS reasons
FROM c JOIN reg USING (dataset_id)
"""
