"""Table access: read each raw table with its declared schema.

``read_table`` never infers types; a file whose stored types differ from the
declared ones is reported by ``schema_contract_check`` and ``load_raw_tables``
rather than silently coerced.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lifecart.sources.schemas import SCHEMAS, TABLE_NAMES


#: Spark's conditions for a path that holds no table.
NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def collated(df: DataFrame, collation: str) -> DataFrame:
    """The table with its text compared under a collation, e.g. UNICODE_CI_AI for neither case nor accents.

    Joins, groups, distinct counts, filters and ties on these columns then follow the collation;
    the values stay as they are, and a group shows one of its spellings.
    """
    text = StringType(collation)
    return df.select(*[F.col(f.name).cast(text).alias(f.name) if isinstance(f.dataType, StringType) else f.name
                       for f in df.schema.fields])


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a parquet path, or None when nothing is stored there (works for any store
    Spark can read; only the footers are touched until an action runs)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in NOTHING_THERE:
            return None
        raise


def input_manifest(spark: SparkSession, data_dir: str, tables: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """One row per table that is there: its files, their bytes, and a checksum of names, sizes and times.

    Only the file listing is read, on any storage that Spark reads.  A table that was written anew
    has another checksum.
    """
    def listed(name: str) -> DataFrame | None:
        try:
            return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
                    .select(F.lit(name).alias("table_name"), "path", "length", "modificationTime"))
        except AnalysisException as e:
            if e.getCondition() in NOTHING_THERE:
                return None
            raise

    found = [files for files in map(listed, tables) if files is not None]
    files = reduce(DataFrame.union, found) if found else spark.createDataFrame(
        [], "table_name string, path string, length bigint, modificationTime timestamp")
    return files.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("checksum"))


def _stored_schema(spark: SparkSession, path: str) -> StructType:
    """Schema recorded in the parquet footers (metadata only, no data scan)."""
    return spark.read.parquet(path).schema


def schema_contract_check(spark: SparkSession, data_dir: str,
                          tables: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """One row per declared (table, column): whether it exists and has the declared type."""
    rows = []
    for name in tables or TABLE_NAMES:
        path = table_path(data_dir, name)
        try:
            stored = {f.name: f.dataType for f in _stored_schema(spark, path).fields}
        except Exception:  # missing or unreadable: every column reported as not found
            stored = {}
        for field in SCHEMAS[name].fields:
            found = field.name in stored
            rows.append((name, field.name, field.dataType.simpleString(), found,
                         bool(found and stored[field.name] == field.dataType)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, found boolean, "
              "type_ok boolean")


def _declared_schema_ok(spark: SparkSession, path: str, name: str) -> bool:
    stored = {f.name: f.dataType for f in _stored_schema(spark, path).fields}
    return all(stored.get(f.name) == f.dataType for f in SCHEMAS[name].fields)


def store_tables(spark: SparkSession, read: Callable[[str], DataFrame], target_dir: str,
                 tables: Iterable[str]) -> DataFrame:
    """Write each table that ``read`` gives to ``target_dir/<name>``, replacing the earlier one.

    One row per table: name, stored rows and status.  A table that isn't there is "missing", one
    that can't be read or doesn't fit its declaration is "failed"; neither stops the others.
    """
    report = []
    for name in tables:
        try:
            stored = os.path.join(target_dir, name)
            read(name).write.mode("overwrite").parquet(stored)
            report.append((name, spark.read.parquet(stored).count(), "ok"))
        except Exception as problem:
            missing = isinstance(problem, AnalysisException) and problem.getCondition() in NOTHING_THERE
            report.append((name, None, "missing" if missing else "failed"))
    return spark.createDataFrame(report, "table_name string, row_count bigint, status string")


def load_raw_tables(spark: SparkSession, data_dir: str, target_dir: str,
                    tables: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Store the raw tables whose files hold the declared types; see :func:`store_tables`."""
    def read(name: str) -> DataFrame:
        if not _declared_schema_ok(spark, table_path(data_dir, name), name):
            raise TypeError(f"{name} is not stored with its declared types")
        return read_table(spark, data_dir, name)

    return store_tables(spark, read, target_dir, tables or TABLE_NAMES)
