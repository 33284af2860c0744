"""Profiles of the feeds, checked against reference SQL."""

from __future__ import annotations

from pyspark.sql import functions as F
from tests.support import compare, duck, rows_of

from assayer.plans import profiling as P


def test_profile_one_pass(spark, sf001):
    compare(P.profile_one_pass(spark, sf001), sf001, P.PROFILE_ONE_PASS_SQL, ["column_name"])


def test_profile_one_pass_odd(spark, odd):
    compare(P.profile_one_pass(spark, odd), odd, P.PROFILE_ONE_PASS_SQL, ["column_name"])


def test_profile_by_load_day(spark, sf001):
    compare(P.profile_by_load_day(spark, sf001), sf001, P.PROFILE_BY_LOAD_DAY_SQL, ["load_day"])


def test_duplicate_key_counts(spark, sf001):
    compare(P.duplicate_key_counts(spark, sf001), sf001, P.DUPLICATE_KEY_COUNTS_SQL, ["table_name", "column_name"])


def test_exact_repeated_rows(spark, odd):
    compare(P.exact_repeated_rows(spark, odd), odd, P.EXACT_REPEATED_ROWS_SQL, ["table_name"])


def test_freshness_minutes(spark, sf001):
    compare(P.freshness_minutes(spark, sf001), sf001, P.FRESHNESS_MINUTES_SQL, ["table_name", "column_name"])


def test_freshness_by_load(spark, sf001):
    compare(P.freshness_by_load(spark, sf001), sf001, P.FRESHNESS_BY_LOAD_SQL, ["load_day"])


def test_distinct_counts_exact(spark, odd):
    compare(P.distinct_counts_exact(spark, odd), odd, P.DISTINCT_COUNTS_EXACT_SQL, ["load_day", "channel"])


def test_max_values(spark, odd):
    compare(P.max_values(spark, odd), odd, P.MAX_VALUES_SQL, ["channel"])


def test_calendar_spine(spark, sf001):
    compare(P.daily_volume_calendar_spine(spark, sf001), sf001, P.DAILY_VOLUME_CALENDAR_SPINE_SQL, ["day", "channel"])


def test_nested_field_null_rate(spark, sf001):
    compare(P.nested_field_null_rate(spark, sf001), sf001, P.NESTED_FIELD_NULL_RATE_SQL, ["day"])


def test_document_field_types(spark, sf001):
    compare(P.document_field_types(spark, sf001), sf001, P.DOCUMENT_FIELD_TYPES_SQL, ["field"])


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["load_day"]: r for r in rows_of(P.approx_distinct_by_day(spark, sf001))}
    exact = dict(
        duck(sf001)
        .sql("SELECT load_day, count(DISTINCT customer_id) FROM order_feed GROUP BY 1")
        .fetchall()
    )
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day]["approx_customers"] - n) <= 0.05 * n


def test_schema_diff(spark, sf001):
    rows = {r["dataset_id"]: r for r in rows_of(P.schema_diff(spark, sf001))}
    # amount is a double in the feed but declared decimal in the policy
    assert rows["shop.order_feed"]["mismatched_columns"] == ["amount"]
    assert rows["shop.order_feed"]["value"] == 1.0
    assert rows["logistics.shipment_feed"]["value"] == 0.0


def test_column_canonical_types(spark, sf001):
    rows = {(r["table_name"], r["column_name"]): r for r in rows_of(P.column_canonical_types(spark, sf001))}
    assert rows[("order_feed", "order_id")]["canonical_type"] == "integer"
    assert rows[("shipment_feed", "weight_kg")]["canonical_type"] == "decimal"
    assert rows[("incidents", "components")]["canonical_type"] == "unknown"
    assert rows[("incidents", "reasons")]["ordinal"] == 7


def test_sample_is_repeatable_and_bounded(spark, sf001):
    a = P.sample_rows_seeded(spark, sf001)
    b = P.sample_rows_seeded(spark, sf001)
    ra, rb = rows_of(a), rows_of(b)
    assert len(ra) == 1000
    assert sorted(map(repr, ra)) == sorted(map(repr, rb))


def test_null_rates_cover_document_fields(spark, sf001):
    rows = {(r["table_name"], r["column_name"]): r for r in rows_of(P.null_rates_all_columns(spark, sf001))}
    assert ("review_docs", "doc.comment") in rows
    con = duck(sf001)
    n, absent = con.sql(
        "SELECT count(*), count(*) FILTER (WHERE json_type(doc, '$.comment') IS NULL OR json_type(doc, '$.comment') = 'NULL') FROM review_docs"
    ).fetchall()[0]
    assert rows[("review_docs", "doc.comment")]["nulls"] == absent
    assert rows[("review_docs", "doc.comment")]["rows"] == n


def test_field_types_from_a_sample(spark, sf001):
    full = {r["field"]: r for r in rows_of(P.document_field_types(spark, sf001))}
    sampled = {r["field"]: r for r in rows_of(P.document_field_types(spark, sf001, sample_size=200))}
    assert set(sampled) <= set(full)
    assert sum(r["occurrences"] for r in sampled.values()) <= 200 * len(sampled)


def test_branch_layout_equals_single_scan(spark, odd):
    from assayer.operators.profile import column_profile

    feed = spark.read.parquet(f"{odd}/order_feed.parquet")
    one = sorted(map(tuple, column_profile(feed).collect()))
    branches = sorted(map(tuple, column_profile(feed, single_scan=False).collect()))
    assert one == branches


def test_profile_holds_no_table_of_values_before_the_shuffle(spark):
    from assayer.operators.profile import column_profile

    # made-up values for the test: both zeros, NaN, nulls, trailing spaces, two types of fraction
    rows = [(1, 0.0, 0.1, "a", True), (1, -0.0, 0.1, "a ", None), (2, float("nan"), None, None, None), (None, float("nan"), 0.2, "", True)]
    frame = spark.createDataFrame(rows, "k long, x double, f float, s string, `b.c` boolean")
    profile = column_profile(frame)
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values, r.duplicates) for r in profile.collect()}
    assert got == {"k": (4, 1, 2, 1), "x": (4, 0, 2, 2), "f": (4, 1, 2, 1), "s": (4, 1, 3, 0), "b.c": (4, 2, 1, 1)}
    assert {tuple(r)[2:] for r in column_profile(frame.limit(0)).collect()} == {(0, 0, 0.0, 0, 0)}
    arrays = frame.select("k", F.array("s").alias("a"))
    assert {r.column_name: r.distinct_values for r in column_profile(arrays).collect()} == {"k": 2, "a": 4}
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "RepartitionByExpression" in plan
