"""Output folders and writers with audience routing.

Customer- or order-grain tables go only to the private folder.  Aggregate
tables for the public folder must not carry an identifier column (a column
whose name ends in ``_id``); the public writer refuses such a table.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lifecart.session import CHECKPOINT_KEY

OUTPUT_KEY = "lifecart.output.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables.

    Uses ``lifecart.output.dir`` or else the cluster's ``spark.checkpoint.dir``.
    Only a local-mode session without either setting gets a fresh folder of its
    own, which is then recorded in the session so later steps share it.
    """
    for key in (OUTPUT_KEY, CHECKPOINT_KEY):
        value = spark.conf.get(key, None)
        if value:
            return value
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for written tables")
    folder = tempfile.mkdtemp(prefix="lifecart-")
    spark.conf.set(OUTPUT_KEY, folder)
    return folder


def new_run() -> str:
    """Name of a folder of its own for one write, so that runs never overwrite each other."""
    return f"run-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, audience: str, name: str, run: str) -> str:
    if audience not in ("private", "public", "tables"):
        raise ValueError(f"unknown audience {audience!r}")
    return os.path.join(work_dir(spark), "outputs", audience, name, run)


def id_columns(df: DataFrame) -> list[str]:
    """Columns whose name ends in '_id' (case-insensitive)."""
    return [c for c in df.columns if c.lower().endswith("_id")]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Full-overwrite parquet write; returns the written table read back (lineage cut)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_private(df: DataFrame, name: str) -> DataFrame:
    """Write a customer- or order-grain table to the private folder."""
    return write_table(df, output_path(df.sparkSession, "private", name, new_run()))


def write_public(df: DataFrame, name: str, order_by: list[str] | None = None) -> DataFrame:
    """Write an aggregate table as one ordered CSV file with header to the public folder.

    The aggregate is computed once: it is written as parquet under the
    ``tables`` folder, the CSV is made from that copy, and the copy is returned
    (typed, lineage cut).  Public tables are small aggregates (bounded by the
    number of groups), so a single ordered CSV file is cheap.  Refuses tables
    with identifier columns.
    """
    ids = id_columns(df)
    if ids:
        raise ValueError(f"public output {name!r} carries identifier columns {ids}")
    spark, run = df.sparkSession, new_run()
    written = write_table(df, output_path(spark, "tables", name, run))
    ordered = written.orderBy(*order_by) if order_by else written
    ordered.coalesce(1).write.mode("overwrite").option("header", True).csv(
        output_path(spark, "public", name, run))
    return written
