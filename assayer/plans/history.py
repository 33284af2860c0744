"""History views over the run store: fleet and dataset health, run history,
trends with bands, failing and recurring rules, incident history, drill-downs,
gates and overview counts.

Every view takes its time window explicitly (``as_of`` and a number of days;
the lower bound is inclusive and there is no upper bound), so results do not
depend on the clock of the machine that runs them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.config import new_work_dir
from assayer.functions.text import g4
from assayer.operators.registry import current_registry
from assayer.operators.rules import minutes_between
from assayer.operators.series import numbered
from assayer.operators.store import Store
from assayer.operators.views import (
    HEALTH_ORDER,
    band_from_details,
    health_label,
    highest_priority,
    latest_run_per_dataset,
    priority_per_run,
)
from assayer.operators.incidents import map_lookup
from assayer.sources.tables import read_table

AS_OF = "2026-07-01 00:00:00"
WINDOW_DAYS = 30
#: How old a dataset's latest run may be, by criticality.
SLA_MINUTES = {"critical": 1440, "high": 2880, "medium": 5760, "low": 10080}


def health_order() -> tuple:
    """Critical datasets first, then degraded, unknown and healthy ones."""
    return map_lookup(HEALTH_ORDER, F.col("health")), "dataset_name", "dataset_id"


def recurring_order() -> tuple:
    """Persistent failures first, then recurring ones and first occurrences."""
    classes = F.array(*map(F.lit, ("persistent", "recurring", "first_occurrence")))
    return F.array_position(classes, F.col("classification")), F.desc("failure_count"), "dataset_id", "rule_name"


def _cutoff(as_of: str, days: int):
    return F.to_timestamp(F.lit(as_of)) - F.make_interval(days=F.lit(days))


def fleet_health_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of every currently registered dataset from its latest stored run."""
    store = Store(spark, tables_dir)
    datasets = current_registry(read_table(spark, tables_dir, "dataset_registry")).select(
        "dataset_id", F.col("name").alias("dataset_name")
    )
    latest = latest_run_per_dataset(store.runs())
    latest_ids = latest.select("run_id")
    failed = (
        store.table("quality_events", "event_id", "run_id", "status")
        .join(latest_ids, "run_id", "left_semi")
        .groupBy("run_id")
        .agg(F.count_if(F.col("status") != "pass").alias("failed_rules"))
    )
    prio = priority_per_run(store.incidents("incident_id", "run_id", "priority").join(latest_ids, "run_id", "left_semi"))
    runs = latest.join(failed, "run_id", "left").join(prio, "run_id", "left")
    out = datasets.join(runs, "dataset_id", "left")
    has_run = F.col("run_id").isNotNull()
    return out.select(
        "dataset_id",
        "dataset_name",
        health_label(F.col("n_incidents"), F.col("n_critical"), has_run).alias("health"),
        F.col("started_at").alias("latest_validation_at"),
        F.col("status").alias("latest_run_status"),
        "highest_incident_priority",
        F.when(has_run, F.coalesce(F.col("failed_rules"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("failed_rules"),
    )


def fleet_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_health_frame(spark, tables_dir)


class UnknownDatasetError(LookupError):
    """Raised for a dataset id without a current registration."""


def dataset_health(spark: SparkSession, tables_dir: str, dataset_id: str = "logistics.shipment_feed") -> DataFrame:
    """Health of one dataset; an unknown dataset id is an error, not an empty result."""
    reg = current_registry(read_table(spark, tables_dir, "dataset_registry"))
    if reg.where(F.col("dataset_id") == dataset_id).limit(1).count() == 0:
        raise UnknownDatasetError(f"dataset {dataset_id!r} has no current registration")
    return fleet_health_frame(spark, tables_dir).where(F.col("dataset_id") == dataset_id)


def fleet_display_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet rows ranked for display: critical, degraded, unknown, healthy; then name, id."""
    ranked = numbered(fleet_health_frame(spark, tables_dir), (), health_order(), "display_rank")
    return ranked.select("dataset_id", "dataset_name", "health", F.col("display_rank").cast("int"))


def quality_history(
    spark: SparkSession,
    tables_dir: str,
    dataset_id: str = "shop.order_feed",
    as_of: str = AS_OF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Runs of one dataset in a window, newest first, with rules evaluated and failed and top priority."""
    store = Store(spark, tables_dir)
    runs = store.runs().where((F.col("dataset_id") == dataset_id) & (F.col("started_at") >= _cutoff(as_of, days)))
    ev = store.table("quality_events", "event_id", "run_id", "status").join(runs.select("run_id"), "run_id", "left_semi")
    per_run = ev.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("rules_evaluated"),
        F.count_if(F.col("status") != "pass").cast("int").alias("rules_failed"),
    )
    prio = store.incidents("incident_id", "run_id", "priority").join(runs.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(
        highest_priority(F.col("priority")).alias("highest_incident_priority")
    )
    return (
        runs.join(per_run, "run_id", "inner")
        .join(prio, "run_id", "left")
        .select(
            "run_id",
            "started_at",
            "rules_evaluated",
            "rules_failed",
            F.col("status").alias("overall_status"),
            "highest_incident_priority",
        )
        .orderBy(F.desc("started_at"), "run_id")
    )


def expected_band_from_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower and upper edge of every committed stored verdict, from its details."""
    ev = Store(spark, tables_dir).events(columns=("event_id", "details"))
    lo, hi = band_from_details(F.col("details"))
    return ev.select("event_id", lo.alias("lower"), hi.alias("upper"))


def metric_trend_with_band(
    spark: SparkSession,
    tables_dir: str,
    dataset_id: str = "shop.order_feed",
    metric_name: str = "volume_statistical",
    as_of: str = AS_OF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Values of one rule in a window, oldest first, with the band each was judged against."""
    store = Store(spark, tables_dir)
    m = store.metrics(dataset_id).where(
        (F.col("metric_name") == metric_name)
        & (F.col("computed_at") >= _cutoff(as_of, days))
    )
    ev = store.table("quality_events", "event_id", "metric_id", "status", "details").drop("event_id")
    j = m.join(ev, "metric_id", "left")
    lo, hi = band_from_details(F.col("details"))
    return j.select(
        "metric_id",
        "computed_at",
        "value",
        "status",
        "details",
        lo.alias("lower"),
        hi.alias("upper"),
        F.when(F.col("status").isNull() | (F.col("status") == "pass"), F.lit("passed"))
        .otherwise(F.lit("not passed"))
        .alias("result"),
    ).orderBy("computed_at", "metric_id")


def _evaluations(store: Store) -> DataFrame:
    """Committed verdicts joined to their metric (name, time)."""
    metrics = store.table("run_metrics", "metric_id", "metric_name", "computed_at")
    return store.events(columns=("event_id", "metric_id", "status")).join(metrics, "metric_id", "inner")


def failing_rules_window(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Rules failing in a window: count, latest failure, priority of the latest incident."""
    store = Store(spark, tables_dir)
    failures = _evaluations(store).where(
        (F.col("status") != "pass") & (F.col("computed_at") >= _cutoff(as_of, days))
    )
    inc = store.incidents("incident_id", "event_id", "priority").drop("incident_id")
    j = failures.join(inc, "event_id", "left")
    return j.groupBy("dataset_id", F.col("metric_name").alias("rule_name")).agg(
        F.count(F.lit(1)).alias("failure_count"),
        F.max("computed_at").alias("latest_failure_at"),
        F.max_by(
            F.col("priority"), F.when(F.col("priority").isNotNull(), F.struct("computed_at", "run_id"))
        ).alias("current_priority"),
    ).orderBy(F.desc("failure_count"), "dataset_id", "rule_name")


def incident_history_frame(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = AS_OF,
    days: int = WINDOW_DAYS,
    dataset_id: str | None = None,
    priority: str | None = None,
    rule_name: str | None = None,
) -> DataFrame:
    store = Store(spark, tables_dir)
    inc = store.incidents("incident_id", "run_id", "event_id", "priority", "score", "reasons")
    runs = store.table("validation_runs", "run_id", "dataset_id")
    ev = store.table("quality_events", "event_id", "metric_id")
    metrics = store.table("run_metrics", "metric_id", "metric_name", "computed_at")
    j = (
        inc.join(runs, "run_id", "inner")
        .join(ev, "event_id", "inner")
        .join(metrics, "metric_id", "inner")
        .where(F.col("computed_at") >= _cutoff(as_of, days))
    )
    if dataset_id is not None:
        j = j.where(F.col("dataset_id") == dataset_id)
    if priority is not None:
        j = j.where(F.col("priority") == priority)
    if rule_name is not None:
        j = j.where(F.col("metric_name") == rule_name)
    return j.select(
        "incident_id",
        F.col("computed_at").alias("occurred_at"),
        "dataset_id",
        F.col("metric_name").alias("rule_name"),
        "priority",
        "score",
        F.try_element_at(F.col("reasons"), F.lit(1)).alias("top_reason"),
    )


def incident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored incidents of the last 30 days before as_of, newest first, with dataset, rule and top reason."""
    return incident_history_frame(spark, tables_dir).orderBy(F.desc("occurred_at"), "incident_id")


def recurring_failures(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Rules failing in a window, persistent ones first, then recurring and first occurrences."""
    store = Store(spark, tables_dir)
    ev = _evaluations(store)
    keys = ["dataset_id", "metric_name"]
    window_fail = ev.where((F.col("status") != "pass") & (F.col("computed_at") >= _cutoff(as_of, days)))
    counts = window_fail.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("failure_count"), F.max("computed_at").alias("last_seen_at")
    )
    latest = ev.join(counts.select(*keys), keys, "left_semi").groupBy(*keys).agg(
        F.max_by(F.col("status"), F.struct("computed_at", "run_id")).alias("_latest_status")
    )
    j = counts.join(latest, keys, "left")
    cls = (
        F.when(F.col("failure_count") <= 1, F.lit("first_occurrence"))
        .when(F.col("_latest_status") != "pass", F.lit("persistent"))
        .otherwise(F.lit("recurring"))
    )
    return j.select(
        "dataset_id", F.col("metric_name").alias("rule_name"), "failure_count", "last_seen_at", cls.alias("classification")
    ).orderBy(*recurring_order())


def recent_runs_failed_rules(
    spark: SparkSession, tables_dir: str, dataset_id: str = "shop.order_feed", limit: int = 10
) -> DataFrame:
    """The most recent runs of a dataset with the sorted names of rules that failed."""
    store = Store(spark, tables_dir)
    runs = (
        store.runs()
        .where(F.col("dataset_id") == dataset_id)
        .orderBy(F.col("started_at").desc(), F.col("run_id").desc())
        .limit(limit)
    )
    fails = (
        store.table("quality_events", "event_id", "run_id", "metric_id", "status")
        .where(F.col("status") == "fail")
        .join(runs.select("run_id"), "run_id", "left_semi")
        .join(store.table("run_metrics", "metric_id", "metric_name"), "metric_id", "inner")
        .select("run_id", "metric_name")
    )
    return (
        runs.join(fails, "run_id", "left")
        .groupBy("run_id", "started_at", "status")
        .agg(F.array_sort(F.collect_list("metric_name")).alias("failed_rules"))
    )


def rule_names_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rule names ever measured per dataset, including retired names."""
    store = Store(spark, tables_dir)
    # Names are few; repeats go before the join with the runs.
    names = store.raw("run_metrics").select("run_id", "metric_name").distinct().join(store.runs("run_id", "dataset_id"), "run_id")
    return names.select("dataset_id", F.col("metric_name").alias("rule_name")).distinct()


def _latest_run_of(store: Store, dataset_id: str) -> DataFrame:
    return latest_run_per_dataset(store.runs().where(F.col("dataset_id") == dataset_id)).select("run_id")


def run_drilldown(spark: SparkSession, tables_dir: str, dataset_id: str = "shop.order_feed") -> DataFrame:
    """Every measurement of the latest run of a dataset with verdict and incident parts."""
    store = Store(spark, tables_dir)
    run = _latest_run_of(store, dataset_id)
    m = store.table("run_metrics").join(run, "run_id", "left_semi")
    ev = store.table("quality_events", "metric_id", "event_id", "status", "expected", "severity", "blocking", "details")
    inc = store.incidents("incident_id", "event_id", "priority", "score", "reasons").drop("incident_id")
    return (
        m.join(ev, "metric_id", "left")
        .join(inc, "event_id", "left")
        .select(
            "metric_id",
            F.col("metric_name").alias("rule_name"),
            "value",
            "status",
            "expected",
            "severity",
            "blocking",
            "details",
            "priority",
            "score",
            "reasons",
        )
        .orderBy(F.desc_nulls_last("score"), "rule_name")
    )


def run_summary_rows(spark: SparkSession, tables_dir: str, dataset_id: str = "shop.order_feed") -> DataFrame:
    """Summary lines of the latest run: mark, value, expected, priority, score, top reason."""
    store = Store(spark, tables_dir)
    run = _latest_run_of(store, dataset_id)
    ev = store.table("quality_events", "event_id", "run_id", "metric_id", "status", "expected").join(run, "run_id", "left_semi")
    m = store.table("run_metrics", "metric_id", "metric_name", "value")
    inc = store.incidents("incident_id", "event_id", "priority", "score", "reasons").drop("incident_id")
    j = ev.join(m, "metric_id", "left").join(inc, "event_id", "left")
    return j.select(
        F.col("metric_name").alias("rule_name"),
        F.when(F.col("status") == "pass", F.lit("✓")).otherwise(F.lit("✗")).alias("mark"),
        g4(F.col("value")).alias("actual"),
        "expected",
        F.upper(F.col("priority")).alias("priority"),
        "score",
        F.try_element_at(F.col("reasons"), F.lit(1)).alias("top_reason"),
    )


def run_gate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate of every stored run: 2 blocking failure, 1 warning, 0 pass."""
    store = Store(spark, tables_dir)
    ev = store.table("quality_events", "event_id", "run_id", "status", "blocking")
    per_run = ev.groupBy("run_id").agg(
        F.count_if((F.col("status") == "fail") & F.col("blocking")).cast("int").alias("blocking_failures"),
        F.count_if(F.col("status") == "warn").alias("_warns"),
    )
    runs = store.table("validation_runs", "run_id", "dataset_id")
    j = runs.join(per_run, "run_id", "left")
    gate = (
        F.when(F.coalesce(F.col("blocking_failures"), F.lit(0)) > 0, F.lit(2))
        .when(F.coalesce(F.col("_warns"), F.lit(0)) > 0, F.lit(1))
        .otherwise(F.lit(0))
    )
    return j.select(
        "run_id",
        "dataset_id",
        gate.cast("int").alias("gate"),
        F.element_at(F.array(F.lit("PASS"), F.lit("WARN"), F.lit("FAIL (blocking)")), gate + 1).alias("headline"),
        F.coalesce(F.col("blocking_failures"), F.lit(0)).cast("int").alias("blocking_failures"),
    )


def overview_counts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """One-row fleet overview: datasets by health, incidents in the window."""
    fh = fleet_health_frame(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("datasets"),
        F.count_if(F.col("health") == "healthy").alias("healthy"),
        F.count_if(F.col("health") == "degraded").alias("degraded"),
        F.count_if(F.col("health") == "critical").alias("critical"),
        F.count_if(F.col("health") == "unknown").alias("unknown"),
    ).withColumn("_k", F.lit(1))
    ih = incident_history_frame(spark, tables_dir, as_of, days).agg(
        F.count(F.lit(1)).alias("incidents_in_window"),
        F.count_if(F.col("priority").isin("high", "critical")).alias("high_or_critical"),
    ).withColumn("_k", F.lit(1))
    # both sides are single-row aggregates
    return fh.join(F.broadcast(ih), "_k").drop("_k")


def freshness_sla_by_dataset(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Minutes since each registered dataset's latest run against what its criticality allows.

    A dataset that never ran is infinitely late; a run exactly as old as allowed is in time.
    """
    runs = Store(spark, tables_dir).runs("run_id", "dataset_id", "started_at")
    latest = runs.groupBy("dataset_id").agg(F.max("started_at").alias("latest_run_at"))
    watched = current_registry(read_table(spark, tables_dir, "dataset_registry")).join(latest, "dataset_id", "left")
    minutes = minutes_between(F.col("latest_run_at"), F.to_timestamp(F.lit(as_of)))
    rows = watched.withColumns({"minutes_since_run": minutes, "sla_minutes": map_lookup(SLA_MINUTES, F.col("criticality"))})
    return rows.select(
        "dataset_id", "owner", "criticality", "latest_run_at", "minutes_since_run", "sla_minutes", (F.col("minutes_since_run") > F.col("sla_minutes")).alias("breached")
    )


def operations_report(spark: SparkSession, tables_dir: str, dataset_id: str = "shop.order_feed") -> DataFrame:
    """The operators' daily report: health, failing rules, incidents, recurring failures and the latest run.

    Each section is written as a table of its own in reading order, below the
    session's work folder. Returns them together: section, position (from 1),
    dataset_id, rule_name, label and failure_count.
    """
    latest_run = run_drilldown(spark, tables_dir, dataset_id).withColumn("dataset_id", F.lit(dataset_id))
    newest, worst = F.desc("occurred_at"), F.desc("failure_count")
    sections = {
        "health": (fleet_health_frame(spark, tables_dir), health_order(), "health"),
        "failing_rules": (failing_rules_window(spark, tables_dir), (worst, "dataset_id", "rule_name"), "current_priority"),
        "incidents": (incident_history_frame(spark, tables_dir), (newest, "incident_id"), "priority"),
        "recurring": (recurring_failures(spark, tables_dir), recurring_order(), "classification"),
        "latest_run": (latest_run, (F.desc_nulls_last("score"), "rule_name", "metric_id"), "status"),
    }
    root, parts = new_work_dir(spark, "operations-report"), []
    for section, (rows, order, label) in sections.items():
        placed = numbered(rows, (), order).withColumn("position", F.col("position").cast("int"))
        placed.orderBy("position").write.parquet(f"{root}/{section}")
        written = spark.read.schema(placed.schema).parquet(f"{root}/{section}")
        missing = {"rule_name": "string", "failure_count": "long"}
        written = written.withColumns({c: F.lit(None).cast(t) for c, t in missing.items() if c not in written.columns})
        parts.append(written.select(F.lit(section).alias("section"), "position", "dataset_id", "rule_name", F.col(label).alias("label"), "failure_count"))
    return reduce(DataFrame.unionByName, parts)


# --- reference SQL (DuckDB, tables as views) ------------------------------------

_REG_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY registered_at DESC) AS rk
  FROM (SELECT DISTINCT * FROM dataset_registry) WHERE criticality IN ('low','medium','high','critical')
) WHERE rk = 1
"""

_PRIO_RANK = "CASE priority WHEN 'info' THEN 1 WHEN 'warning' THEN 2 WHEN 'high' THEN 3 WHEN 'critical' THEN 4 END"

FLEET_HEALTH_SQL = f"""
WITH reg AS ({_REG_SQL}),
runs AS (SELECT DISTINCT * FROM validation_runs),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY started_at DESC, run_id DESC) AS rk FROM runs) WHERE rk = 1),
ev AS (SELECT DISTINCT * FROM quality_events),
inc AS (SELECT DISTINCT * FROM incidents),
f AS (SELECT run_id, count(*) FILTER (WHERE status <> 'pass') AS failed FROM ev GROUP BY run_id),
p AS (SELECT run_id, arg_max(priority, {_PRIO_RANK}) AS top, count(*) AS n, count(*) FILTER (WHERE priority = 'critical') AS nc FROM inc GROUP BY run_id)
SELECT reg.dataset_id, reg.name AS dataset_name,
  CASE WHEN latest.run_id IS NULL THEN 'unknown' WHEN coalesce(p.n, 0) = 0 THEN 'healthy' WHEN p.nc > 0 THEN 'critical' ELSE 'degraded' END AS health,
  latest.started_at AS latest_validation_at, latest.status AS latest_run_status, p.top AS highest_incident_priority,
  (CASE WHEN latest.run_id IS NULL THEN 0 ELSE coalesce(f.failed, 0) END)::INTEGER AS failed_rules
FROM reg LEFT JOIN latest USING (dataset_id) LEFT JOIN f ON f.run_id = latest.run_id LEFT JOIN p ON p.run_id = latest.run_id
"""

QUALITY_HISTORY_SQL = f"""
WITH runs AS (SELECT DISTINCT * FROM validation_runs WHERE dataset_id = 'shop.order_feed'
               AND started_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAYS),
ev AS (SELECT DISTINCT * FROM quality_events), inc AS (SELECT DISTINCT * FROM incidents)
SELECT r.run_id, r.started_at, count(*)::INTEGER AS rules_evaluated,
  (count(*) FILTER (WHERE ev.status <> 'pass'))::INTEGER AS rules_failed, r.status AS overall_status,
  (SELECT arg_max(priority, {_PRIO_RANK}) FROM inc WHERE inc.run_id = r.run_id) AS highest_incident_priority
FROM runs r JOIN ev ON ev.run_id = r.run_id GROUP BY r.run_id, r.started_at, r.status
"""

FAILING_RULES_WINDOW_SQL = """
WITH runs AS (SELECT DISTINCT run_id, dataset_id FROM validation_runs),
m AS (SELECT DISTINCT * FROM run_metrics), ev AS (SELECT DISTINCT * FROM quality_events),
inc AS (SELECT DISTINCT * FROM incidents),
f AS (SELECT r.dataset_id, m.metric_name, m.computed_at, ev.run_id, inc.priority
      FROM ev JOIN runs r USING (run_id) JOIN m ON m.metric_id = ev.metric_id
      LEFT JOIN inc ON inc.event_id = ev.event_id
      WHERE ev.status <> 'pass' AND m.computed_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAYS)
SELECT dataset_id, metric_name AS rule_name, count(*) AS failure_count, max(computed_at) AS latest_failure_at,
  arg_max(priority, (computed_at, run_id)) FILTER (WHERE priority IS NOT NULL) AS current_priority
FROM f GROUP BY ALL
"""

INCIDENT_HISTORY_SQL = """
WITH runs AS (SELECT DISTINCT run_id, dataset_id FROM validation_runs),
m AS (SELECT DISTINCT * FROM run_metrics), ev AS (SELECT DISTINCT * FROM quality_events),
inc AS (SELECT DISTINCT * FROM incidents)
SELECT inc.incident_id, m.computed_at AS occurred_at, r.dataset_id, m.metric_name AS rule_name, inc.priority, inc.score,
  inc.reasons[1] AS top_reason
FROM inc JOIN runs r ON r.run_id = inc.run_id JOIN ev ON ev.event_id = inc.event_id JOIN m ON m.metric_id = ev.metric_id
WHERE m.computed_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAYS
"""

RECURRING_FAILURES_SQL = """
WITH runs AS (SELECT DISTINCT run_id, dataset_id FROM validation_runs),
m AS (SELECT DISTINCT * FROM run_metrics), ev AS (SELECT DISTINCT * FROM quality_events),
e AS (SELECT r.dataset_id, m.metric_name, m.computed_at, ev.run_id, ev.status
      FROM ev JOIN runs r USING (run_id) JOIN m ON m.metric_id = ev.metric_id),
w AS (SELECT dataset_id, metric_name, count(*) AS failure_count, max(computed_at) AS last_seen_at FROM e
      WHERE status <> 'pass' AND computed_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAYS GROUP BY ALL),
l AS (SELECT dataset_id, metric_name, arg_max(status, (computed_at, run_id)) AS latest_status FROM e GROUP BY ALL)
SELECT w.dataset_id, w.metric_name AS rule_name, w.failure_count, w.last_seen_at,
  CASE WHEN failure_count <= 1 THEN 'first_occurrence' WHEN l.latest_status <> 'pass' THEN 'persistent' ELSE 'recurring' END AS classification
FROM w JOIN l USING (dataset_id, metric_name)
"""

RECENT_RUNS_FAILED_RULES_SQL = """
WITH runs AS (SELECT DISTINCT * FROM validation_runs WHERE dataset_id = 'shop.order_feed' ORDER BY started_at DESC, run_id DESC LIMIT 10),
m AS (SELECT DISTINCT * FROM run_metrics), ev AS (SELECT DISTINCT * FROM quality_events)
SELECT r.run_id, r.started_at, r.status,
  coalesce(list_sort(list(m.metric_name) FILTER (WHERE m.metric_name IS NOT NULL)), []) AS failed_rules
FROM runs r LEFT JOIN ev ON ev.run_id = r.run_id AND ev.status = 'fail' LEFT JOIN m ON m.metric_id = ev.metric_id
GROUP BY r.run_id, r.started_at, r.status
"""

RULE_NAMES_BY_DATASET_SQL = """
SELECT DISTINCT r.dataset_id, m.metric_name AS rule_name
FROM run_metrics m JOIN validation_runs r USING (run_id)
"""

RUN_GATE_CODES_SQL = """
WITH runs AS (SELECT DISTINCT run_id, dataset_id FROM validation_runs), ev AS (SELECT DISTINCT * FROM quality_events),
g AS (SELECT run_id, count(*) FILTER (WHERE status = 'fail' AND blocking) AS bf, count(*) FILTER (WHERE status = 'warn') AS w FROM ev GROUP BY run_id)
SELECT r.run_id, r.dataset_id,
  (CASE WHEN coalesce(bf, 0) > 0 THEN 2 WHEN coalesce(w, 0) > 0 THEN 1 ELSE 0 END)::INTEGER AS gate,
  CASE WHEN coalesce(bf, 0) > 0 THEN 'FAIL (blocking)' WHEN coalesce(w, 0) > 0 THEN 'WARN' ELSE 'PASS' END AS headline,
  coalesce(bf, 0)::INTEGER AS blocking_failures
FROM runs r LEFT JOIN g USING (run_id)
"""

RUN_DRILLDOWN_SQL = """
WITH runs AS (SELECT DISTINCT * FROM validation_runs),
latest AS (SELECT run_id FROM runs WHERE dataset_id = 'shop.order_feed' ORDER BY started_at DESC, run_id DESC LIMIT 1),
m AS (SELECT DISTINCT * FROM run_metrics), ev AS (SELECT DISTINCT * FROM quality_events), inc AS (SELECT DISTINCT * FROM incidents)
SELECT m.metric_id, m.metric_name AS rule_name, m.value, ev.status, ev.expected, ev.severity, ev.blocking, ev.details,
  inc.priority, inc.score, inc.reasons
FROM m JOIN latest USING (run_id) LEFT JOIN ev ON ev.metric_id = m.metric_id LEFT JOIN inc ON inc.event_id = ev.event_id
"""


def _num(key: str) -> str:
    return (
        f"CASE WHEN json_type(details, '$.{key}') IN ('DOUBLE','BIGINT','UBIGINT') "
        f"THEN json_extract(details, '$.{key}')::DOUBLE END"
    )


EXPECTED_BAND_FROM_DETAILS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM quality_events WHERE run_id IN (SELECT run_id FROM validation_runs)),
k AS (SELECT event_id, details,
        details IS NULL OR trim(details) = '' OR NOT json_valid(details) OR json_keys(details) = [] AS empty,
        json_exists(details, '$.lower') OR json_exists(details, '$.upper') AS has_bounds,
        coalesce(json_extract_string(details, '$.method') = 'static', false)
          OR json_exists(details, '$.min') OR json_exists(details, '$.max') AS is_static
      FROM e)
SELECT event_id,
  CASE WHEN empty THEN NULL WHEN has_bounds THEN {_num('lower')} WHEN is_static THEN {_num('min')}
       WHEN {_num('baseline')} IS NOT NULL AND {_num('max_deviation')} IS NOT NULL
         THEN {_num('baseline')} - abs({_num('baseline')}) * {_num('max_deviation')} END AS lower,
  CASE WHEN empty THEN NULL WHEN has_bounds THEN {_num('upper')} WHEN is_static THEN {_num('max')}
       WHEN {_num('baseline')} IS NOT NULL AND {_num('max_deviation')} IS NOT NULL
         THEN {_num('baseline')} + abs({_num('baseline')}) * {_num('max_deviation')} END AS upper
FROM k
"""

METRIC_TREND_WITH_BAND_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id, dataset_id FROM validation_runs),
m AS (SELECT DISTINCT * FROM run_metrics), ev AS (SELECT DISTINCT * FROM quality_events),
t AS (SELECT m.metric_id, m.computed_at, m.value, ev.status, ev.details
      FROM m JOIN runs r USING (run_id) LEFT JOIN ev ON ev.metric_id = m.metric_id
      WHERE r.dataset_id = 'shop.order_feed' AND m.metric_name = 'volume_statistical'
        AND m.computed_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAYS),
k AS (SELECT *,
        details IS NULL OR trim(details) = '' OR NOT json_valid(details) OR json_keys(details) = [] AS empty,
        json_exists(details, '$.lower') OR json_exists(details, '$.upper') AS has_bounds,
        coalesce(json_extract_string(details, '$.method') = 'static', false)
          OR json_exists(details, '$.min') OR json_exists(details, '$.max') AS is_static
      FROM t)
SELECT metric_id, computed_at, value, status, details,
  CASE WHEN empty IS NOT FALSE THEN NULL WHEN has_bounds THEN {_num('lower')} WHEN is_static THEN {_num('min')}
       WHEN {_num('baseline')} IS NOT NULL AND {_num('max_deviation')} IS NOT NULL
         THEN {_num('baseline')} - abs({_num('baseline')}) * {_num('max_deviation')} END AS lower,
  CASE WHEN empty IS NOT FALSE THEN NULL WHEN has_bounds THEN {_num('upper')} WHEN is_static THEN {_num('max')}
       WHEN {_num('baseline')} IS NOT NULL AND {_num('max_deviation')} IS NOT NULL
         THEN {_num('baseline')} + abs({_num('baseline')}) * {_num('max_deviation')} END AS upper,
  CASE WHEN status IS NULL OR status = 'pass' THEN 'passed' ELSE 'not passed' END AS result
FROM k
"""

RUN_SUMMARY_ROWS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM validation_runs),
latest AS (SELECT run_id FROM runs WHERE dataset_id = 'shop.order_feed' ORDER BY started_at DESC, run_id DESC LIMIT 1),
m AS (SELECT DISTINCT * FROM run_metrics), ev AS (SELECT DISTINCT * FROM quality_events), inc AS (SELECT DISTINCT * FROM incidents)
SELECT m.metric_name AS rule_name, CASE WHEN ev.status = 'pass' THEN '✓' ELSE '✗' END AS mark,
  format('{:.4g}', m.value) AS actual, ev.expected, upper(inc.priority) AS priority, inc.score, inc.reasons[1] AS top_reason
FROM ev JOIN latest USING (run_id) LEFT JOIN m ON m.metric_id = ev.metric_id LEFT JOIN inc ON inc.event_id = ev.event_id
"""

FLEET_DISPLAY_ORDER_SQL = f"""
WITH f AS ({FLEET_HEALTH_SQL})
SELECT dataset_id, dataset_name, health,
  (row_number() OVER (ORDER BY CASE health WHEN 'critical' THEN 1 WHEN 'degraded' THEN 2 WHEN 'unknown' THEN 3 ELSE 4 END,
                               dataset_name COLLATE "C" , dataset_id))::INTEGER AS display_rank
FROM f
"""

DATASET_HEALTH_SQL = f"SELECT * FROM ({FLEET_HEALTH_SQL}) WHERE dataset_id = 'logistics.shipment_feed'"

OVERVIEW_COUNTS_SQL = f"""
WITH f AS ({FLEET_HEALTH_SQL}), i AS ({INCIDENT_HISTORY_SQL})
SELECT (SELECT count(*) FROM f) AS datasets,
  (SELECT count(*) FROM f WHERE health = 'healthy') AS healthy,
  (SELECT count(*) FROM f WHERE health = 'degraded') AS degraded,
  (SELECT count(*) FROM f WHERE health = 'critical') AS critical,
  (SELECT count(*) FROM f WHERE health = 'unknown') AS unknown,
  (SELECT count(*) FROM i) AS incidents_in_window,
  (SELECT count(*) FROM i WHERE priority IN ('high', 'critical')) AS high_or_critical
"""


def _section(name: str, query: str, order: str, label: str, dataset: str = "dataset_id", rule: str = "rule_name", failures: str = "NULL") -> str:
    return f"""
SELECT '{name}' AS section, (row_number() OVER (ORDER BY {order}))::INTEGER AS position, {dataset} AS dataset_id, {rule} AS rule_name,
  {label} AS label, ({failures})::BIGINT AS failure_count FROM ({query})"""


OPERATIONS_REPORT_SQL = "\nUNION ALL\n".join((
    _section("health", FLEET_DISPLAY_ORDER_SQL, "display_rank", "health", rule="NULL"),
    _section("failing_rules", FAILING_RULES_WINDOW_SQL, "failure_count DESC, dataset_id, rule_name", "current_priority", failures="failure_count"),
    _section("incidents", INCIDENT_HISTORY_SQL, "occurred_at DESC, incident_id", "priority"),
    _section(
        "recurring", RECURRING_FAILURES_SQL,
        "list_position(['persistent', 'recurring', 'first_occurrence'], classification), failure_count DESC, dataset_id, rule_name",
        "classification", failures="failure_count",
    ),
    _section("latest_run", RUN_DRILLDOWN_SQL, "score DESC NULLS LAST, rule_name, metric_id", "status", dataset="'shop.order_feed'"),
))

FRESHNESS_SLA_BY_DATASET_SQL = """
WITH reg AS (SELECT DISTINCT ON (dataset_id) * FROM dataset_registry WHERE criticality IN ('low', 'medium', 'high', 'critical')
             ORDER BY dataset_id, registered_at DESC),
l AS (SELECT dataset_id, max(started_at) AS latest_run_at FROM validation_runs GROUP BY dataset_id),
m AS (SELECT reg.dataset_id, owner, criticality, latest_run_at,
        coalesce((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(latest_run_at)) / 6e7, 'Infinity'::DOUBLE) AS minutes_since_run,
        CASE criticality WHEN 'critical' THEN 1440 WHEN 'high' THEN 2880 WHEN 'medium' THEN 5760 ELSE 10080 END AS sla_minutes
      FROM reg LEFT JOIN l USING (dataset_id))
SELECT *, minutes_since_run > sla_minutes AS breached FROM m
"""
