"""Streamed daily measures: the files that a batch leaves behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from assayer.sources.tables import ORDER_FEED
from assayer.streaming import loads
from assayer.streaming.loads import FILES_PER_DAY, daily_measures, start_daily_measures


def test_a_batch_writes_few_files_for_each_day(spark, tmp_path):
    # made-up orders for the test: two days, every order twice
    orders = spark.range(2000).select((F.col("id") % 1000).alias("order_id"), F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 2).cast("int")).alias("load_day"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER_FEED if f.name not in orders.columns]
    orders.select("*", *missing).write.parquet(str(tmp_path / "source"))
    start_daily_measures(spark, str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt"), max_files_per_trigger=100).awaitTermination()
    for day in ("2026-01-01", "2026-01-02"):
        assert 1 <= len(list((tmp_path / "out/keys").glob(f"load_day={day}/batch_id=0/*.parquet"))) <= FILES_PER_DAY
    assert sorted((r.rows, r.duplicate_order_ids) for r in daily_measures(spark, str(tmp_path / "out")).collect()) == [(1000, 500)] * 2


def test_a_batch_reads_only_the_keys_of_earlier_batches(spark, tmp_path, monkeypatch):
    # made-up orders for the test: two loads with a day in common, repeated and missing ids, and one without a day
    first = [(1, "2026-01-01"), (1, "2026-01-01"), (None, "2026-01-01"), (2, "2026-01-02"), (3, None)]
    second = [(1, "2026-01-01"), (4, "2026-01-01"), (None, "2026-01-01"), (5, "2026-01-03")]
    read = []
    measures = loads.measures_from_keys
    monkeypatch.setattr(loads, "measures_from_keys", lambda keys: read.append({r[0] for r in keys.select(F.input_file_name()).collect()} - {""}) or measures(keys))
    for rows in (first, second):
        orders = spark.createDataFrame(rows, "order_id long, day string").select("order_id", F.to_date("day").alias("load_day"))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER_FEED if f.name not in orders.columns]
        orders.coalesce(1).select("*", *missing).write.mode("append").parquet(str(tmp_path / "source"))
        start_daily_measures(spark, str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert read[0] == set()
    assert read[1] and all("load_day=2026-01-01/batch_id=0/" in x for x in read[1])
    found = {str(r.load_day): (r.rows, r.null_customers, r.duplicate_order_ids) for r in daily_measures(spark, str(tmp_path / "out")).collect()}
    assert found == {"2026-01-01": (6, 6, 2), "2026-01-02": (1, 1, 0), "2026-01-03": (1, 1, 0)}
