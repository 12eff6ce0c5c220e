"""Structured Streaming jobs: latest order state, daily review scores and daily experiment
enrolment.

Each job reads its table as a file stream, keeps its progress (offsets and
aggregation state) in a checkpoint folder, and writes through
``foreachBatch`` into a versioned parquet table whose version number is the
batch id.  A batch replayed after a failure takes the place of the same version, so a
stop and restart neither loses nor duplicates rows.  An upsert rewrites only the parts
of the table that its keys fall into.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecart.plans.experiment import hash_bucket
from lifecart.plans.incremental import commit_version, merge_into, read_current
from lifecart.sources.schemas import SCHEMAS


def _source(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    name = os.path.basename(path)
    if name in map(os.path.basename, spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()):
        # a table stored as one file: watch its folder, restricted to that file name
        return reader.option("pathGlobFilter", name).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool = True, stop_after_batches: int | None = None):
    """Start a query that processes what is available, then wait for it to end."""
    q = writer.option("checkpointLocation", checkpoint)
    q = (q.trigger(availableNow=True) if available_now else q.trigger(processingTime="0 seconds")).start()
    if stop_after_batches is None:
        q.awaitTermination()
    else:
        # used to exercise restarts: stop once the given number of batches completed
        import time
        while q.isActive and (q.lastProgress is None
                              or q.lastProgress["batchId"] + 1 < stop_after_batches):
            time.sleep(0.2)
        q.stop()
    return q


def order_latest_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Upsert every batch of order records into ``target`` keyed by order_id."""
    stream = _source(spark, source, "shop_orders", max_files)
    cols = stream.columns
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # the record that arrived last: by file time, file name and place in the file
        latest = (batch.groupBy("order_id")
                  .agg(F.max_by(F.struct(*[c for c in cols if c != "order_id"]), "_arrival").alias("r"))
                  .select("order_id", "r.*"))
        merge_into(spark, latest.select(*cols), target, "order_id", version=batch_id + 1)

    _run(stream.withColumn("_arrival", arrival).writeStream.foreachBatch(upsert), checkpoint, stop_after_batches=stop_after_batches)
    return read_current(spark, target)


def review_daily_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files: int | None = None,
                        stop_after_batches: int | None = None) -> DataFrame:
    """Running per-day review counts and mean score (state = one row per day)."""
    stream = _source(spark, source, "order_reviews", max_files)
    daily = (stream.where(F.col("review_creation_date").isNotNull())
             .groupBy(F.to_date("review_creation_date").alias("review_date"))
             .agg(F.count(F.lit(1)).alias("review_rows"),
                  F.count("review_score").alias("scored_rows"),
                  F.sum("review_score").alias("score_sum"),
                  F.count_if(F.col("review_score") <= 2).alias("low_score_rows")))

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_version(spark, batch, target, batch_id + 1)

    _run(daily.writeStream.outputMode("complete").foreachBatch(write), checkpoint,
         stop_after_batches=stop_after_batches)
    return finish_review_daily(read_current(spark, target))


def finish_review_daily(state: DataFrame | None) -> DataFrame | None:
    if state is None:
        return None
    return state.select(
        "review_date", "review_rows", "scored_rows",
        F.round(F.try_divide(F.col("score_sum").cast("decimal(24,4)"),
                             F.col("scored_rows").cast("decimal(24,4)")), 4).cast("double")
        .alias("avg_score"),
        "low_score_rows")


def enrollment_stream(spark: SparkSession, source: str, customers: DataFrame, target: str,
                      checkpoint: str, max_files: int | None = None,
                      stop_after_batches: int | None = None) -> DataFrame:
    """Per-person earliest delivered purchase date kept as streaming state; the daily
    enrolment per arm follows from the merged person table."""
    stream = _source(spark, source, "shop_orders", max_files)
    persons = (stream.where(F.col("order_status") == "delivered")
               .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
               .groupBy("customer_unique_id")
               .agg(F.min(F.to_date("order_purchase_timestamp")).alias("enrol_date")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, batch, target, "customer_unique_id", version=batch_id + 1)

    _run(persons.writeStream.outputMode("update").foreachBatch(upsert), checkpoint,
         stop_after_batches=stop_after_batches)
    return daily_enrolment(read_current(spark, target))


def daily_enrolment(persons: DataFrame) -> DataFrame:
    b = hash_bucket(F.col("customer_unique_id"))
    return (persons.where(F.col("enrol_date").isNotNull())
            .groupBy("enrol_date", F.when(b < 50, "treatment").otherwise("control").alias("arm"))
            .agg(F.count(F.lit(1)).alias("enrolled")))


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
ORDER_STATUS_STREAM_LATEST_SQL = "SELECT * FROM shop_orders"

REVIEW_STREAM_DAILY_SCORES_SQL = """
SELECT CAST(review_creation_date AS DATE) AS review_date, COUNT(*) AS review_rows,
       COUNT(review_score) AS scored_rows, ROUND(AVG(review_score), 4) AS avg_score,
       COUNT(*) FILTER (WHERE review_score <= 2) AS low_score_rows
FROM order_reviews WHERE review_creation_date IS NOT NULL GROUP BY 1"""
