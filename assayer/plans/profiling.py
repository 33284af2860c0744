"""Profiling the watched feeds: one-pass column profiles, per-load measures,
null rates (document fields included), duplicates, repeats, freshness, schema
differences, canonical types, distinct counts and volume spines.

Every query reads the feed with its declared schema; Parquet column pruning
means each query scans only the columns it measures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.canonical import canonical_columns, column_types_frame
from assayer.operators.policy import read_rules
from assayer.operators.profile import column_profile, key_duplicates, latest_values, null_counts, repeated_rows
from assayer.operators.rules import aggregate, minutes_between
from assayer.operators.thresholds import judge
from assayer.sources.documents import field, parse_documents, top_level_fields
from assayer.sources.tables import FEED_DATASETS, SCHEMAS, read_table, table_path

FEEDS = ("order_feed", "shipment_feed", "review_docs")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_end(day_col: str = "load_day"):
    """End of a daily load: its day at 00:00 UTC plus 24 hours."""
    return F.col(day_col).cast("timestamp") + F.expr("INTERVAL 24 HOURS")


def profile_one_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the order feed profiled in a single scan."""
    return column_profile(read_table(spark, tables_dir, "order_feed"))


def daily_load_measures(feed: DataFrame) -> DataFrame:
    """Per load_day: rows, missing customers, duplicate orders, distinct customers, freshness."""
    plain = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.count("order_id").alias("_orders"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.max("created_at").alias("_max_created"),
    ]
    distinct = [
        F.count_distinct("order_id").alias("_distinct_orders"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    ]
    return aggregate(feed, ["load_day"], plain, distinct, single_scan=False).select(
        "load_day",
        "rows",
        "null_customers",
        (F.col("null_customers").cast("double") / F.col("rows").cast("double")).alias("null_rate"),
        (F.col("_orders") - F.col("_distinct_orders")).alias("duplicate_order_ids"),
        "distinct_customers",
        "null_amounts",
        minutes_between(F.col("_max_created"), load_end()).alias("freshness_minutes"),
    )


def profile_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All daily loads of the order feed measured at once, one row per load_day."""
    return daily_load_measures(read_table(spark, tables_dir, "order_feed"))


def document_field_null_counts(spark: SparkSession, docs: DataFrame, table_name: str) -> DataFrame:
    """Null counts of every top-level document field (absent or JSON null is null)."""
    rows = docs.agg(F.count(F.lit(1)).alias("rows")).withColumn("_k", F.lit(1))
    present = (
        top_level_fields(spark, docs)
        .groupBy("key")
        .agg(F.count_if(F.col("json_type") != "null").alias("non_null"))
        .withColumn("_k", F.lit(1))
    )
    # the row count is a single-row aggregate: broadcasting it is size-safe
    return present.join(F.broadcast(rows), "_k").select(
        F.lit(table_name).alias("table_name"),
        F.concat(F.lit("doc."), F.col("key")).alias("column_name"),
        "rows",
        (F.col("rows") - F.col("non_null")).alias("nulls"),
    )


def null_rates_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rate of every column of the three feeds plus every document field."""
    frames = []
    for t in FEEDS:
        p = null_counts(read_table(spark, tables_dir, t))
        frames.append(p.select(F.lit(t).alias("table_name"), "column_name", "rows", "nulls"))
    docs = read_table(spark, tables_dir, "review_docs").select("doc")
    frames.append(document_field_null_counts(spark, docs, "review_docs"))
    out = _union(frames)
    return out.select(
        "table_name",
        "column_name",
        F.col("rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.when(F.col("rows") == 0, F.lit(0.0))
        .otherwise(F.col("nulls").cast("double") / F.col("rows").cast("double"))
        .alias("null_rate"),
    )


KEY_COLUMNS = {
    "order_feed": ["order_id", "customer_id"],
    "shipment_feed": ["shipment_id", "order_id"],
    "review_docs": ["review_id"],
}


def duplicate_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate values of the feeds' key columns, nulls ignored."""
    return _union(
        [key_duplicates(read_table(spark, tables_dir, t), cols, t) for t, cols in KEY_COLUMNS.items()]
    )


def exact_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows identical to another row in every column, per feed."""
    return _union([repeated_rows(read_table(spark, tables_dir, t), t) for t in FEEDS])


def freshness_minutes(spark: SparkSession, tables_dir: str, as_of: str = "2026-07-08 00:00:00") -> DataFrame:
    """Minutes since the newest value of each timestamp column of the feeds."""
    ts = F.to_timestamp(F.lit(as_of))
    return _union([latest_values(read_table(spark, tables_dir, t), t, ts) for t in FEEDS])


def freshness_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staleness of each daily load at its end and how many rows arrived late."""
    feed = read_table(spark, tables_dir, "order_feed")
    lag = (F.unix_micros("ingested_at") - F.unix_micros("created_at")).cast("double") / 6e7
    return (
        feed.groupBy("load_day")
        .agg(
            F.max("created_at").alias("max_created_at"),
            F.count_if(F.to_date("created_at") < F.col("load_day")).alias("late_rows"),
            F.max(lag).alias("max_lag_minutes"),
        )
        .select(
            "load_day",
            "max_created_at",
            minutes_between(F.col("max_created_at"), load_end()).alias("freshness_minutes"),
            "late_rows",
            "max_lag_minutes",
        )
    )


def schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's columns and canonical types compared with its schema rule.

    The table side is metadata only (no scan); the expected side is the policy.
    """
    rules = read_rules(spark, tables_dir).where(
        (F.col("rule_type") == "schema")
        & F.col("dataset_id").isin(["shop.order_feed", "logistics.shipment_feed"])
    )
    actual = spark.createDataFrame(
        [
            (ds, c, t)
            for ds, table in FEED_DATASETS.items()
            if ds in ("shop.order_feed", "logistics.shipment_feed")
            for c, _, t in canonical_columns(spark.read.parquet(table_path(tables_dir, table)).schema)
        ],
        "dataset_id string, column_name string, actual_type string",
    )
    expected = rules.select(
        "dataset_id", "rule_name", F.explode_outer("expected_schema").alias("column_name", "expected_type")
    )
    per_rule_actual = rules.select("dataset_id", "rule_name").join(actual, "dataset_id")
    both = expected.join(per_rule_actual, ["dataset_id", "rule_name", "column_name"], "full_outer")
    out = both.groupBy("dataset_id", "rule_name").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("actual_type").isNull() & F.col("expected_type").isNotNull(), F.col("column_name")))
        ).alias("missing_columns"),
        F.array_sort(
            F.collect_list(F.when(F.col("expected_type").isNull() & F.col("actual_type").isNotNull(), F.col("column_name")))
        ).alias("unexpected_columns"),
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("expected_type").isNotNull()
                    & F.col("actual_type").isNotNull()
                    & (F.col("expected_type") != F.col("actual_type")),
                    F.col("column_name"),
                )
            )
        ).alias("mismatched_columns"),
    )
    return out.select(
        "dataset_id",
        "rule_name",
        "missing_columns",
        "unexpected_columns",
        "mismatched_columns",
        (F.size("missing_columns") + F.size("unexpected_columns") + F.size("mismatched_columns"))
        .cast("double")
        .alias("value"),
    )


COLUMN_TYPE_TABLES = ("order_feed", "shipment_feed", "review_docs", "validation_runs", "run_metrics", "quality_events", "incidents")


def column_canonical_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the feeds and store tables with its canonical type (schema only)."""
    schemas = {t: spark.read.parquet(table_path(tables_dir, t)).schema for t in COLUMN_TYPE_TABLES}
    return column_types_frame(spark, schemas)


def document_field_types(
    spark: SparkSession, tables_dir: str, sample_size: int | None = None, seed: int = 7
) -> DataFrame:
    """Type of each top-level field of the review documents; unknown if mixed.

    All documents are read by default; ``sample_size`` infers from a
    repeatable sample instead (for very large collections).
    """
    docs = read_table(spark, tables_dir, "review_docs")
    if sample_size is not None:
        docs = seeded_sample(docs, sample_size, seed)
    fields = top_level_fields(spark, docs.select("doc"))
    agg = fields.groupBy("key").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.array_sort(F.collect_set(F.when(F.col("json_type") != "null", F.col("json_type")))).alias("types"),
    )
    single = F.element_at("types", 1)
    canonical = F.when(
        (F.size("types") == 1) & single.isin("string", "integer", "float", "boolean"), single
    ).otherwise(F.lit("unknown"))
    return agg.select(F.col("key").alias("field"), canonical.alias("canonical_type"), F.col("occurrences").cast("long"))


def nested_field_null_rate(spark: SparkSession, tables_dir: str, path: str = "author.country") -> DataFrame:
    """Daily null rate of a nested document field; absent counts as null."""
    docs = parse_documents(read_table(spark, tables_dir, "review_docs").select("received_at", "doc"))
    return (
        docs.groupBy(F.to_date("received_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(field(path).isNull()).alias("nulls"))
        .select("day", "rows", "nulls", (F.col("nulls").cast("double") / F.col("rows").cast("double")).alias("null_rate"))
    )


def distinct_counts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct customers and orders per daily load and channel."""
    feed = read_table(spark, tables_dir, "order_feed")
    return aggregate(
        feed,
        ["load_day", "channel"],
        [F.count(F.lit(1)).alias("rows")],
        [F.count_distinct("customer_id").alias("distinct_customers"), F.count_distinct("order_id").alias("distinct_orders")],
        single_scan=False,
    )


def approx_distinct_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per daily load (1% relative standard error)."""
    feed = read_table(spark, tables_dir, "order_feed")
    return feed.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def max_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest order id, amount (NaN largest) and creation time per channel."""
    feed = read_table(spark, tables_dir, "order_feed")
    return feed.groupBy("channel").agg(
        F.max("order_id").alias("max_order_id"),
        F.max("amount").alias("max_amount"),
        F.max("created_at").alias("max_created_at"),
    )


def daily_volume_calendar_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (calendar day, channel), days without rows as zero.

    The spine is generated per channel from the one-row day range (a broadcast
    of a single row), then the per-(day, channel) counts are joined on.
    """
    feed = read_table(spark, tables_dir, "order_feed").select("load_day", "channel")
    counts = feed.groupBy("load_day", "channel").agg(F.count(F.lit(1)).alias("rows"))
    bounds = feed.agg(F.min("load_day").alias("first_day"), F.max("load_day").alias("last_day")).withColumn(
        "_k", F.lit(1)
    )
    channels = counts.where(F.col("channel").isNotNull()).select("channel").distinct().withColumn("_k", F.lit(1))
    spine = channels.join(F.broadcast(bounds), "_k").select(
        F.explode(F.sequence("first_day", "last_day")).alias("day"), "channel"
    )
    return spine.join(
        counts.withColumnRenamed("load_day", "day"), ["day", "channel"], "left"
    ).select("day", "channel", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def segment_volume_anomalies(spark: SparkSession, tables_dir: str, n_sigma: float = 3.0) -> DataFrame:
    """Daily loads whose per-channel volume falls outside the same-weekday band."""
    feed = read_table(spark, tables_dir, "order_feed").select("load_day", "channel")
    points = (
        feed.groupBy("channel", "load_day")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("value", F.col("rows").cast("double"))
        .withColumn("_ts", F.col("load_day").cast("timestamp"))
        .withColumn("strategy", F.lit("seasonal"))
        .withColumn("n_sigma", F.lit(n_sigma))
    )
    for c in ("min_value", "max_value", "max_deviation", "n_mad", "dimension"):
        points = points.withColumn(c, F.lit(None).cast("string" if c == "dimension" else "double"))
    points = points.withColumn("min_history", F.lit(2))
    judged = judge(points, series=("channel",), order=("load_day",), weekday_of="_ts")
    return judged.where(F.col("status") == "fail").select(
        "channel",
        "load_day",
        "rows",
        F.col("n_history_in_bucket").alias("n_bucket"),
        "mean",
        "stddev",
        "lower",
        "upper",
    )


def seeded_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """A repeatable sample of ``n`` rows, each input row picked at most once.

    Rows are ranked by a seeded hash of their content, so the sample does not
    depend on how the input is split; the global top-n keeps at most n rows
    per task before the final merge.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_k", key).orderBy("_k", *df.columns).limit(n).drop("_k")


def sample_rows_seeded(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """A repeatable random sample of ``n`` review documents."""
    return seeded_sample(read_table(spark, tables_dir, "review_docs"), n, seed)


# --- reference SQL (DuckDB, tables as views) ------------------------------------

ORDER_FEED_COLUMNS = [f.name for f in SCHEMAS["order_feed"].fields]

_CANON_SQL = """CASE
  WHEN typeof({c}) IN ('VARCHAR') THEN 'string'
  WHEN typeof({c}) IN ('TINYINT','SMALLINT','INTEGER','BIGINT','HUGEINT','UTINYINT','USMALLINT','UINTEGER','UBIGINT') THEN 'integer'
  WHEN typeof({c}) IN ('FLOAT','DOUBLE') THEN 'float'
  WHEN typeof({c}) LIKE 'DECIMAL%' THEN 'decimal'
  WHEN typeof({c}) = 'BOOLEAN' THEN 'boolean'
  WHEN typeof({c}) LIKE 'TIMESTAMP%' THEN 'timestamp'
  WHEN typeof({c}) = 'DATE' THEN 'date'
  ELSE 'unknown' END"""

PROFILE_ONE_PASS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, any_value({_CANON_SQL.format(c=c)}) AS canonical_type,
  count(*) AS rows, count(*) - count({c}) AS nulls,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count({c}))::DOUBLE / count(*) END AS null_rate,
  count(DISTINCT {c}) AS distinct_values, count({c}) - count(DISTINCT {c}) AS duplicates
FROM order_feed"""
    for c in ORDER_FEED_COLUMNS
)

PROFILE_BY_LOAD_DAY_SQL = """
SELECT load_day, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_customers,
  (count(*) FILTER (WHERE customer_id IS NULL))::DOUBLE / count(*) AS null_rate,
  count(order_id) - count(DISTINCT order_id) AS duplicate_order_ids,
  count(DISTINCT customer_id) AS distinct_customers,
  count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
  coalesce((epoch_us(load_day::TIMESTAMP AT TIME ZONE 'UTC' + INTERVAL 24 HOURS) - epoch_us(max(created_at)))::DOUBLE / 6e7,
           'Infinity'::DOUBLE) AS freshness_minutes
FROM order_feed GROUP BY load_day
"""

DUPLICATE_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, coalesce(sum(n), 0) AS non_null, count(*) AS distinct_values,
  coalesce(sum(n), 0) - count(*) AS duplicates, count(*) FILTER (WHERE n >= 2) AS keys_repeated
FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})"""
    for t, cols in KEY_COLUMNS.items()
    for c in cols
)

EXACT_REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"""
    for t in FEEDS
)

_TS_COLUMNS = {"order_feed": ["created_at", "ingested_at"], "shipment_feed": ["shipped_at"], "review_docs": ["received_at"]}

FRESHNESS_MINUTES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, max({c}) AS max_ts,
  coalesce((epoch_us(TIMESTAMPTZ '2026-07-08 00:00:00+00') - epoch_us(max({c})))::DOUBLE / 6e7, 'Infinity'::DOUBLE) AS freshness_minutes
FROM {t}"""
    for t, cols in _TS_COLUMNS.items()
    for c in cols
)

FRESHNESS_BY_LOAD_SQL = """
SELECT load_day, max(created_at) AS max_created_at,
  coalesce((epoch_us(load_day::TIMESTAMP AT TIME ZONE 'UTC' + INTERVAL 24 HOURS) - epoch_us(max(created_at)))::DOUBLE / 6e7,
           'Infinity'::DOUBLE) AS freshness_minutes,
  count(*) FILTER (WHERE (created_at AT TIME ZONE 'UTC')::DATE < load_day) AS late_rows,
  max((epoch_us(ingested_at) - epoch_us(created_at))::DOUBLE / 6e7) AS max_lag_minutes
FROM order_feed GROUP BY load_day
"""

DISTINCT_COUNTS_EXACT_SQL = """
SELECT load_day, channel, count(*) AS rows, count(DISTINCT customer_id) AS distinct_customers,
  count(DISTINCT order_id) AS distinct_orders
FROM order_feed GROUP BY load_day, channel
"""

MAX_VALUES_SQL = """
SELECT channel, max(order_id) AS max_order_id, max(amount) AS max_amount, max(created_at) AS max_created_at
FROM order_feed GROUP BY channel
"""

DAILY_VOLUME_CALENDAR_SPINE_SQL = """
WITH b AS (SELECT min(load_day) AS lo, max(load_day) AS hi FROM order_feed),
d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b),
c AS (SELECT DISTINCT channel FROM order_feed WHERE channel IS NOT NULL)
SELECT d.day, c.channel, count(o.load_day) AS rows
FROM d CROSS JOIN c LEFT JOIN order_feed o ON o.load_day = d.day AND o.channel = c.channel
GROUP BY d.day, c.channel
"""

NESTED_FIELD_NULL_RATE_SQL = """
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows,
  count(*) FILTER (WHERE NOT json_valid(doc) OR json_type(doc, '$.author.country') IS NULL
                   OR json_type(doc, '$.author.country') = 'NULL') AS nulls,
  (count(*) FILTER (WHERE NOT json_valid(doc) OR json_type(doc, '$.author.country') IS NULL
                   OR json_type(doc, '$.author.country') = 'NULL'))::DOUBLE / count(*) AS null_rate
FROM review_docs GROUP BY 1
"""

DOCUMENT_FIELD_TYPES_SQL = """
WITH k AS (
  SELECT key, json_type(doc, '$."' || key || '"') AS jt
  FROM (SELECT doc, unnest(json_keys(doc)) AS key FROM review_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
), t AS (
  SELECT key, count(*) AS occurrences,
    list(DISTINCT CASE WHEN jt = 'VARCHAR' THEN 'string' WHEN jt IN ('BIGINT','UBIGINT') THEN 'integer'
                       WHEN jt = 'DOUBLE' THEN 'float' WHEN jt = 'BOOLEAN' THEN 'boolean'
                       WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'ARRAY' THEN 'array' ELSE 'other' END)
      FILTER (WHERE jt <> 'NULL') AS types
  FROM k GROUP BY key
)
SELECT key AS field,
  CASE WHEN len(types) = 1 AND types[1] IN ('string','integer','float','boolean') THEN types[1] ELSE 'unknown' END AS canonical_type,
  occurrences
FROM t
"""

SEGMENT_VOLUME_ANOMALIES_SQL = """
WITH p AS (SELECT channel, load_day, count(*) AS rows, isodow(load_day) - 1 AS weekday,
             row_number() OVER (PARTITION BY channel ORDER BY load_day) AS rn
           FROM order_feed GROUP BY channel, load_day),
b AS (SELECT *, count(rows) OVER w AS n_bucket, avg(rows) OVER w AS mean, stddev_samp(rows) OVER w AS stddev
      FROM p WINDOW w AS (PARTITION BY channel, weekday ORDER BY rn RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING)),
c AS (SELECT *, mean - 3 * stddev AS lower, mean + 3 * stddev AS upper FROM b WHERE n_bucket >= 2)
SELECT channel, load_day, rows, n_bucket::INTEGER AS n_bucket, mean, stddev, lower, upper
FROM c WHERE NOT (rows >= lower AND rows <= upper) OR isnan(lower) OR isnan(upper)
"""

CUSTOM_RULE_MEASURE_SQL = """
SELECT load_day, 'amount_max' AS rule_name, max(amount) AS value FROM order_feed GROUP BY load_day
UNION ALL
SELECT load_day, 'volume' AS rule_name, count(*)::DOUBLE AS value FROM order_feed GROUP BY load_day
"""

NULL_RATES_ALL_COLUMNS_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count({c}))::DOUBLE / count(*) END AS null_rate FROM {t}"""
        for t in FEEDS
        for c in [f.name for f in SCHEMAS[t].fields]
    ]
    + [
        """SELECT 'review_docs' AS table_name, 'doc.' || key AS column_name, (SELECT count(*) FROM review_docs) AS rows,
  (SELECT count(*) FROM review_docs) - count(*) FILTER (WHERE jt <> 'NULL') AS nulls,
  ((SELECT count(*) FROM review_docs) - count(*) FILTER (WHERE jt <> 'NULL'))::DOUBLE / (SELECT count(*) FROM review_docs) AS null_rate
FROM (SELECT key, json_type(doc, '$."' || key || '"') AS jt
      FROM (SELECT doc, unnest(json_keys(doc)) AS key FROM review_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'))
GROUP BY key"""
    ]
)

_CANON_TYPE_SQL = """CASE
  WHEN data_type = 'VARCHAR' THEN 'string'
  WHEN data_type IN ('TINYINT','SMALLINT','INTEGER','BIGINT','HUGEINT','UTINYINT','USMALLINT','UINTEGER','UBIGINT') THEN 'integer'
  WHEN data_type IN ('FLOAT','DOUBLE') THEN 'float'
  WHEN data_type LIKE 'DECIMAL%' THEN 'decimal'
  WHEN data_type = 'BOOLEAN' THEN 'boolean'
  WHEN data_type IN ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'timestamp'
  WHEN data_type = 'DATE' THEN 'date'
  ELSE 'unknown' END"""

COLUMN_CANONICAL_TYPES_SQL = f"""
SELECT table_name, column_name, column_index::INTEGER AS ordinal, {_CANON_TYPE_SQL} AS canonical_type
FROM duckdb_columns()
WHERE table_name IN ({", ".join(f"'{t}'" for t in COLUMN_TYPE_TABLES)})
"""

SCHEMA_DIFF_SQL = f"""
WITH rules AS (SELECT DISTINCT ON (dataset_id, rule_name) * FROM policy_rules
               WHERE rule_type = 'schema' AND dataset_id IN ('shop.order_feed', 'logistics.shipment_feed')),
actual AS (
  SELECT CASE table_name WHEN 'order_feed' THEN 'shop.order_feed' ELSE 'logistics.shipment_feed' END AS dataset_id,
    column_name, {_CANON_TYPE_SQL} AS actual_type
  FROM duckdb_columns() WHERE table_name IN ('order_feed', 'shipment_feed')
),
expected AS (SELECT dataset_id, rule_name, unnest(map_keys(expected_schema)) AS column_name,
               unnest(map_values(expected_schema)) AS expected_type FROM rules),
per_rule AS (SELECT r.dataset_id, r.rule_name, a.column_name, a.actual_type FROM rules r JOIN actual a USING (dataset_id)),
j AS (SELECT coalesce(e.dataset_id, p.dataset_id) AS dataset_id, coalesce(e.rule_name, p.rule_name) AS rule_name,
        coalesce(e.column_name, p.column_name) AS column_name, e.expected_type, p.actual_type
      FROM expected e FULL OUTER JOIN per_rule p
        ON e.dataset_id = p.dataset_id AND e.rule_name = p.rule_name AND e.column_name = p.column_name),
g AS (
  SELECT dataset_id, rule_name,
    coalesce(list_sort(list(column_name) FILTER (WHERE actual_type IS NULL)), []) AS missing_columns,
    coalesce(list_sort(list(column_name) FILTER (WHERE expected_type IS NULL)), []) AS unexpected_columns,
    coalesce(list_sort(list(column_name) FILTER (WHERE expected_type IS NOT NULL AND actual_type IS NOT NULL
                                                 AND expected_type <> actual_type)), []) AS mismatched_columns
  FROM j GROUP BY ALL
)
SELECT *, (len(missing_columns) + len(unexpected_columns) + len(mismatched_columns))::DOUBLE AS value FROM g
"""
