"""Incremental upsert of order-grain delivery facts.

The target is a table split into parts by a hash of its key.  A commit log (``<target>/_commits``)
has one row per finished version, which names the folder that holds each part.  A merge compares
the updates with the parts that their keys fall into, and writes only the parts with new or changed
rows; all others stay where they are.  Keys that the updates lack are kept.  Re-running on
unchanged input finds no changed row and writes nothing.  Every write has a folder of its own and
counts only once its commit row exists, so a run that stops half-way changes nothing, and readers
of an earlier version aren't disturbed.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from lifecart.functions.columns import day_diff, delayed_flag
from lifecart.sources.tables import read_parquet_if_present

#: Parts of a new target; large tables want more, so that a part is a few files.
PARTS = 64
PART = "_part"

FACT_COLUMNS = ("order_id", "customer_unique_id", "order_status", "purchase_date", "delivery_days",
                "delay_days", "is_delayed")


def order_facts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    o = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    return o.select(
        "order_id", "customer_unique_id", "order_status",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        day_diff("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        day_diff("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay_days"),
        delayed_flag("order_delivered_customer_date", "order_estimated_delivery_date")
        .alias("is_delayed"))


@dataclass(frozen=True)
class Snapshot:
    """One version of a split table: where each part lies, relative to the table's folder."""

    version: int
    parts: int
    schema: str
    folders: dict[int, str]

    def read(self, spark: SparkSession, target: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of the given parts, or of all."""
        wanted = self.folders if parts is None else self.folders.keys() & set(parts)
        schema = StructType.fromJson(json.loads(self.schema))
        if not wanted:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(os.path.join(target, self.folders[p]) for p in sorted(wanted)))


def _commit_log(target: str) -> str:
    return os.path.join(target, "_commits")


def versions(spark: SparkSession, target: str) -> list[int]:
    """Committed version numbers of a split table, oldest first."""
    log = read_parquet_if_present(spark, _commit_log(target))
    if log is None:
        return []
    return [r["version"] for r in log.select("version").distinct().orderBy("version").collect()]


def current_snapshot(spark: SparkSession, target: str) -> Snapshot | None:
    """The highest version; of one that was committed again, the last commit."""
    log = read_parquet_if_present(spark, _commit_log(target))
    row = log and log.orderBy(F.desc("version"), F.desc("committed")).first()
    return Snapshot(row["version"], row["parts"], row["schema"], row["folders"]) if row else None


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    now = current_snapshot(spark, target)
    return now.read(spark, target) if now else None


def part_of(key: str | None, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int") if key else F.lit(0)


def write_parts(df: DataFrame, target: str, version: int, part: Column) -> dict[int, str]:
    """Write the rows split by ``part`` into a new folder; the folder of each part that has rows.

    Rows are dealt by part, and Spark splits or joins the pieces to files of a good size.
    """
    folder = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
    path = os.path.join(target, folder)
    df.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
    written = read_parquet_if_present(df.sparkSession, path)
    found = written.select(PART).distinct().collect() if written else []
    return {r[PART]: os.path.join(folder, f"{PART}={r[PART]}") for r in found}


def commit(spark: SparkSession, target: str, snapshot: Snapshot) -> None:
    """Make the snapshot the current version: one row in the log."""
    row = (snapshot.version, time.time_ns(), snapshot.parts, snapshot.schema, snapshot.folders)
    (spark.createDataFrame([row], "version int, committed bigint, parts int, schema string, folders map<int,string>")
     .coalesce(1).write.mode("append").parquet(_commit_log(target)))


def commit_version(spark: SparkSession, df: DataFrame, target: str, version: int | None,
                   key: str | None = None, parts: int = PARTS) -> list[int]:
    """Write ``df`` as a whole new version, split by ``key`` if there is one; the parts written."""
    now = current_snapshot(spark, target)
    number = version if version is not None else (now.version + 1 if now else 1)
    split = parts if key else 1
    folders = write_parts(df, target, number, part_of(key, split))
    commit(spark, target, Snapshot(number, split, df.schema.json(), folders))
    return sorted(folders)


def changed_rows(source: DataFrame, target: DataFrame, key: str = "order_id") -> DataFrame:
    """Source rows that are new or differ from the target row of the same key (null-safe)."""
    cols = [c for c in source.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in cols])
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    joined = source.join(t.withColumn("_present", F.lit(True)), key, "left")
    return joined.where(F.col("_present").isNull() | ~same).select(*source.columns)


def merge_into(spark: SparkSession, updates: DataFrame, target: str, key: str = "order_id",
               version: int | None = None, parts: int = PARTS) -> list[int] | None:
    """Upsert ``updates`` (one row per key) into the split ``target``.

    Returns the parts that were written anew, or None when nothing changed.  ``parts`` counts
    for a new target only.
    """
    now = current_snapshot(spark, target)
    if now is None:
        return commit_version(spark, updates, target, version, key, parts)
    part = part_of(key, now.parts)
    touched = [r[PART] for r in updates.select(part.alias(PART)).distinct().collect()]
    delta = changed_rows(updates, now.read(spark, target, touched), key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = [r[PART] for r in delta.select(part.alias(PART)).distinct().collect()]
        if not changed:
            return None
        number = version if version is not None else now.version + 1
        kept = now.read(spark, target, changed).join(delta.select(key), key, "left_anti")
        folders = write_parts(kept.unionByName(delta), target, number, part)
    finally:
        delta.unpersist()
    commit(spark, target, replace(now, version=number, folders=now.folders | folders))
    return sorted(changed)


def incremental_merge(spark: SparkSession, orders: DataFrame, customers: DataFrame,
                      target: str) -> DataFrame:
    """Merge the current order facts into ``target`` and return the target's current rows."""
    merge_into(spark, order_facts(orders, customers), target)
    return read_current(spark, target)


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
INCREMENTAL_ORDER_MART_MERGE_SQL = """
SELECT o.order_id, c.customer_unique_id, o.order_status, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delivery_days,
       date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delay_days,
       CASE WHEN o.order_delivered_customer_date IS NULL OR o.order_estimated_delivery_date IS NULL THEN NULL
            WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS is_delayed
FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id"""
