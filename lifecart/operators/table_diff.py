"""Which rows of two tables with the same key differ, without joining what is equal.

Rows are dealt into buckets by a hash of the key.  Each table is reduced to one row count and
checksum per bucket; only rows of buckets that differ are then compared by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_sums(table: DataFrame, bucket: Column, columns: list[str]) -> DataFrame:
    """(bucket, rows, low, high): the row count and the sums of both halves of the row hashes.

    Sums, unlike exclusive or, also change where a row stands twice.  Which columns are null is
    hashed too, since a null alone leaves a hash as it is.
    """
    row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    halves = F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(row, 32))
    return table.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"), halves[0].alias("low"), halves[1].alias("high"))


def table_differences(before: DataFrame, after: DataFrame, key: str, buckets: int = 1 << 16) -> DataFrame:
    """(key, change, columns): rows that were 'added', 'removed' or 'changed', and in what.

    Both tables have the same columns in any order, and no key twice or null.  ``columns`` names
    the columns with new values; it is empty for added and removed rows.  Values compare by their
    types' equality; two nulls are equal.  With many changes spread over all buckets this costs
    as much as a full join, so large tables want more buckets.
    """
    columns = sorted(before.columns)
    if columns != sorted(after.columns):
        raise ValueError(f"tables have different columns: {sorted(set(before.columns) ^ set(after.columns))}")
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    old, new = (bucket_sums(table, bucket, columns) for table in (before, after))
    same = F.lit(True)
    for name in ("rows", "low", "high"):
        same = same & old[name].eqNullSafe(new[name])
    unequal = old.join(new, old["bucket"] == new["bucket"], "full").where(~same).select(F.coalesce(old["bucket"], new["bucket"]).alias("bucket"))

    def suspects(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(key).alias("key"), F.struct(*columns).alias("row"), bucket.alias("bucket"))
        return rows.join(unequal, "bucket", "left_semi").drop("bucket")

    pairs = suspects(before).withColumnRenamed("row", "old").join(suspects(after).withColumnRenamed("row", "new"), "key", "full")
    differing = F.array_compact(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changed = F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
    return (pairs.select(F.col("key").alias(key), change.alias("change"), changed.alias("columns"))
            .where((F.col("change") != "changed") | (F.size("columns") > 0)))
