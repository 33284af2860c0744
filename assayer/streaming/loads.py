"""Per-load-day measures of a feed, kept current while the feed streams in.

The feed is read with ``readStream`` and a declared schema. Each micro-batch
is reduced to one row per (load_day, order_id) with its row count, missing
customers, newest creation time and late rows, and written to a ``keys``
table partitioned by (load_day, batch_id) with dynamic partition overwrite:
a batch that is replayed after a restart overwrites exactly its own
partitions, so nothing is lost or counted twice. The per-day ``measures``
table is then recomputed for the days the batch touched only (a late row
updates its own load day) and overwritten partition by partition, so it is an
updatable table readers can query at any time.

Exact duplicate counts need every distinct key of a day; the keys table holds
them once per (day, key, batch) and shrinks repeats within a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from assayer.sources.tables import ORDER_FEED

FILES_PER_DAY = 4
"""Files that a batch writes at most for one load day, however many tasks the batch has."""

KEYS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("null_customers", T.LongType()),
        T.StructField("max_created_at", T.TimestampType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("load_day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def batch_keys(batch: DataFrame, batch_id: int) -> DataFrame:
    """One row per (load_day, order_id) of a micro-batch."""
    return (
        batch.groupBy("load_day", "order_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
            F.max("created_at").alias("max_created_at"),
            F.count_if(F.to_date("created_at") < F.col("load_day")).alias("late_rows"),
        )
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
    )


def measures_from_keys(keys: DataFrame) -> DataFrame:
    """Per-day measures from the accumulated keys of those days."""
    per_key = keys.groupBy("load_day", "order_id").agg(
        F.sum("n").alias("n"),
        F.sum("null_customers").alias("null_customers"),
        F.max("max_created_at").alias("max_created_at"),
        F.sum("late_rows").alias("late_rows"),
    )
    return per_key.groupBy("load_day").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("null_customers").cast("long").alias("null_customers"),
        (F.sum(F.when(F.col("order_id").isNotNull(), F.col("n"))) - F.count("order_id")).cast("long").alias(
            "duplicate_order_ids"
        ),
        F.max("max_created_at").alias("max_created_at"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    ).withColumn("null_rate", F.col("null_customers").cast("double") / F.col("rows").cast("double"))


def _update(out_root: str):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = batch_keys(batch, batch_id).cache()
        days = [r.load_day for r in keys.select("load_day").distinct().collect()]
        if not days:
            keys.unpersist()
            return
        (
            keys.repartition("load_day", F.pmod(F.hash("order_id"), F.lit(FILES_PER_DAY)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_day", "batch_id")
            .parquet(f"{out_root}/keys")
        )
        # This batch's keys are at hand; only those of earlier batches are read.
        earlier = spark.read.schema(KEYS_SCHEMA).parquet(f"{out_root}/keys").where(F.col("batch_id") != batch_id)
        touched = earlier.unionByName(keys).where(F.col("load_day").isin(days))
        (
            measures_from_keys(touched)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_day")
            .parquet(f"{out_root}/measures")
        )
        keys.unpersist()

    return per_batch


def start_daily_measures(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    schema: T.StructType = ORDER_FEED,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the source is drained."""
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    )
    writer = stream.writeStream.foreachBatch(_update(out_root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_measures(spark: SparkSession, out_root: str) -> DataFrame:
    """The current per-load-day measures table."""
    return spark.read.parquet(f"{out_root}/measures").select(
        "load_day", "rows", "null_customers", "null_rate", "duplicate_order_ids", "max_created_at", "late_rows"
    )
