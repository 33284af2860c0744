"""First policies for tables that nobody watches yet, drafted from what their data
and schema hold today, for their owners to review.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.config import new_work_dir
from assayer.functions.canonical import canonical_columns
from assayer.operators.rules import aggregate
from assayer.sources.tables import SCHEMAS, table_path

# Tables of the warehouse beside the watched feeds.
WAREHOUSE_TABLES = ("customer", "supplier", "part", "nation", "region", "orders", "lineitem", "events")
KEY_TYPES = ("string", "integer", "date", "timestamp")
ESTIMATE_ERROR = 0.01

_DRAFT = (
    "table_name string, rule_ord int, rule_name string, rule_type string, column_name string, "
    "min_value double, max_value double, names array<string>, types array<string>"
)


def unique_columns(table: DataFrame, columns: list[str]) -> tuple[int, dict[str, int], set[str]]:
    """(rows, nulls of each column, those of ``columns`` that hold neither a null nor any value twice).

    One scan counts rows and nulls and estimates the distinct values. Only columns
    whose estimate comes within ten standard errors of the rows are then counted exactly,
    so just the likely keys of a large table are shuffled.
    """
    names = table.columns
    estimates = [F.approx_count_distinct(F.col(f"`{c}`"), ESTIMATE_ERROR) for c in columns]
    found = table.agg(F.count(F.lit(1)), *[F.count(F.col(f"`{c}`")) for c in names], *estimates).first()
    rows = found[0]
    nulls = {c: rows - n for c, n in zip(names, found[1:])}
    estimated = dict(zip(columns, found[1 + len(names) :]))
    likely = [c for c in columns if not nulls[c] and estimated[c] >= rows * (1 - 10 * ESTIMATE_ERROR)]
    if not rows or not likely:
        return rows, nulls, set()
    exact = aggregate(table, [], [F.count(F.lit(1)).alias("_rows")], [F.count_distinct(F.col(f"`{c}`")).alias(c) for c in likely], single_scan=False)
    counts = exact.first().asDict()
    return rows, nulls, {c for c in likely if counts[c] == rows}


def draft_policy(table: DataFrame, name: str) -> DataFrame:
    """Static rules that the table passes as it is now.

    At least one row; the present schema; for each column a null rate up to the
    next whole hundredth; uniqueness of every text, whole-number, date or time column
    without nulls and repeats. NaN is not null. An empty table gets its schema rule only.
    Freshness depends on what readers need and is left to the owners.
    """
    schema = canonical_columns(table.schema)
    rows, nulls, unique = unique_columns(table, [c for c, _, kind in schema if kind in KEY_TYPES])
    rules = [("schema", "schema", None, None, 0.0, [c for c, _, _ in schema], [kind for _, _, kind in schema])]
    if rows:
        rules.insert(0, ("row_count", "row_count", None, 1.0, None, None, None))
        # whole numbers, since 100 * rate may come out just above a whole hundredth
        rules += [(f"{c}_null_rate", "null_rate", c, None, -(-100 * nulls[c] // rows) / 100, None, None) for c, _, _ in schema]
        rules += [(f"{c}_uniqueness", "uniqueness", c, None, 0.0, None, None) for c, _, _ in schema if c in unique]
    return table.sparkSession.createDataFrame([(name, i, *rule) for i, rule in enumerate(rules)], _DRAFT)


def as_policy_rules(drafts: DataFrame, severity: str = "warning") -> DataFrame:
    """Drafts in the form of ``policy_rules``, not blocking, ready for validation."""
    known = {
        "dataset_id": F.concat(F.lit("warehouse."), "table_name"),
        "policy_version": F.lit("draft"),
        "expected_schema": F.map_from_arrays("names", "types"),
        "severity": F.lit(severity),
        "blocking": F.lit(False),
        "strategy": F.lit("static"),
    }
    columns = [known.get(f.name, F.col(f.name) if f.name in drafts.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["policy_rules"]]
    return drafts.select(*columns)


def draft_starter_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drafted rules of all warehouse tables; the policies are also written to the run's work folder."""
    drafts = reduce(DataFrame.unionByName, [draft_policy(spark.read.parquet(table_path(tables_dir, t)), t) for t in WAREHOUSE_TABLES])
    as_policy_rules(drafts).coalesce(1).write.parquet(new_work_dir(spark, "drafts") + "/policy_rules.parquet")
    expected = F.zip_with("names", "types", lambda name, kind: F.concat(name, F.lit(":"), kind)).alias("expected_schema")
    return drafts.select("table_name", "rule_name", "rule_type", "column_name", "min_value", "max_value", expected)
