"""The raw tables from CSV extracts: ``<table>.csv`` files or folders with a header line.

Columns get their declared types.  A record ends at a line feed outside quotes, a quote inside a
quoted field is doubled, an empty field is null, and all other text arrives as it stands.  A file
with quoted line breaks can't be split, so large extracts should come as folders of many files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecart.sources.schemas import SCHEMAS, TABLE_NAMES
from lifecart.sources.tables import store_tables

#: How fields and records are written, for readers and writers alike.
CSV_FORMAT = {"header": True, "encoding": "UTF-8", "lineSep": "\n", "escape": '"', "emptyValue": "",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.csv")


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table; a value that doesn't fit its declared type, or another header, is an error."""
    return spark.read.schema(SCHEMAS[name]).options(
        **CSV_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST").csv(csv_path(folder, name))


def load_csv_tables(spark: SparkSession, folder: str, target_dir: str,
                    tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Store each extract under ``target_dir``; (table_name, row_count, status) as for parquet."""
    def read(name: str) -> DataFrame:
        spark.read.text(csv_path(folder, name))  # raises if nothing is there
        return read_csv_table(spark, folder, name)

    return store_tables(spark, read, target_dir, tables)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: records, nulls, distinct values and, for text, its total length.

    Equal values are counted together before the shuffle, so frequent ones cost little.
    """
    def values(name: str, df: DataFrame) -> DataFrame:
        # adding zero turns -0.0 into 0.0, which is the same number
        cells = [F.struct(F.lit(f.name).alias("column_name"),
                          (F.col(f.name) + 0.0 if f.dataType.typeName() == "double" else F.col(f.name))
                          .cast("string").alias("value")) for f in df.schema]
        return df.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))

    columns = next(iter(tables.values())).sparkSession.createDataFrame(
        [(name, f.name, f.dataType.typeName() == "string") for name, df in tables.items() for f in df.schema],
        "table_name string, column_name string, is_text boolean")
    key = ["table_name", "column_name"]
    found = (reduce(DataFrame.union, [values(name, df) for name, df in tables.items()])
             .groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*key).agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                                F.count("value").alias("distinct"), F.sum(F.length("value") * F.col("n")).alias("length")))

    def known(c: str):
        return F.coalesce(c, F.lit(0)).cast("bigint")

    return columns.join(found, key, "left").select(
        *key, known("rows").alias("row_count"), known("nulls").alias("null_count"),
        known("distinct").alias("distinct_count"), F.when(F.col("is_text"), known("length")).alias("text_length"))


def load_and_profile(spark: SparkSession, folder: str, target_dir: str) -> DataFrame:
    """Store the extracts and profile every column of those that loaded."""
    report = load_csv_tables(spark, folder, target_dir).where("status = 'ok'").collect()
    if not report:
        raise FileNotFoundError(f"no table could be loaded from {folder}")
    return profile_columns({r.table_name: spark.read.parquet(os.path.join(target_dir, r.table_name)) for r in report})
