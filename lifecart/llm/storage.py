"""Intermediate tables and row numbering shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lifecart.sinks.outputs import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then read files instead of repeating the work, a lost executor costs only its
    own tasks, and Spark knows the table's size when it picks a join.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/text/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: list[str], key: Column, order: list[str], into: str,
             ranges: int = 1024) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in column ``into``, without gaps.

    A group may hold a large part of all rows, so it is split by a hash of ``key`` into
    ``ranges`` parts that are numbered side by side; each part starts where the parts before it
    end.  The order is by part, then by the columns in ``order``, which must tell rows apart
    for the numbers to be the same in every run.  ``df`` is read twice.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(ranges)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select(*group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*group, "_part").orderBy(*order)
    return (parts.withColumn("_row", F.row_number().over(inside) - 1)
            .join(starts, [*group, "_part"])
            .withColumn(into, F.col("_start") + F.col("_row"))
            .drop("_part", "_row", "_start"))
