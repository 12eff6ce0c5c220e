"""Grouping operators: winner per group, share of total, multiplicity histograms,
rare-value folding and dimension unpivot.

All of them are expressed with built-in aggregates and windows so that
Catalyst plans them: winners use ``row_number() == 1``, which Spark turns into
a ``WindowGroupLimit`` that keeps one row per group *before* the shuffle, so a
hot key never ships more than one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def winner_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under a total order (deterministic tie-breaks
    are the caller's duty: the last order column should make the order total)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_total(df: DataFrame, agg: Column, name: str) -> DataFrame:
    """Attach a whole-table aggregate as a column via a one-row broadcast cross join."""
    total = df.agg(agg.alias(name))
    return df.crossJoin(F.broadcast(total))


def share_of_total(df: DataFrame, count_col: str, out: str = "share_pct", digits: int = 2,
                   partition: Sequence[str] = ()) -> DataFrame:
    """100 * count / total count (per ``partition`` group, or over everything)."""
    from lifecart.functions.columns import pct
    if partition:
        totals = df.groupBy(*partition).agg(F.sum(count_col).alias("_total"))
        joined = df.join(totals, list(partition), "left")
    else:
        joined = with_total(df, F.sum(count_col), "_total")
    return joined.withColumn(out, pct(F.col(count_col), F.col("_total"), digits)).drop("_total")


def multiplicity_histogram(df: DataFrame, key: str) -> DataFrame:
    """(rows_per_key, key_count): how many keys occur exactly k times."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows_per_order"))
            .groupBy("rows_per_order").agg(F.count(F.lit(1)).alias("order_count")))


def fold_rare(df: DataFrame, column: str, min_count: int, other: str = "other",
              out: str | None = None, count_expr: Column | None = None) -> DataFrame:
    """Replace values seen fewer than ``min_count`` times by ``other`` (count per value,
    then a join back; the per-value table is small and AQE broadcasts it at run time)."""
    out = out or column
    counts = df.groupBy(column).agg((count_expr if count_expr is not None
                                     else F.count(F.lit(1))).alias("_n"))
    keep = counts.where(F.col("_n") >= min_count).select(column, F.lit(True).alias("_keep"))
    joined = df.join(keep, column, "left")
    return joined.withColumn(out, F.when(F.col("_keep"), F.col(column)).otherwise(F.lit(other))) \
        .drop("_keep")


def unpivot_dimensions(df: DataFrame, dims: Sequence[tuple[str, Column]], carry: Sequence[str],
                       name_col: str = "dimension", value_col: str = "label") -> DataFrame:
    """One row per (input row, dimension): melt several label columns into (dimension, label)."""
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), c.cast("string").alias(value_col))
                      for n, c in dims])
    return df.select(*carry, F.explode(pairs).alias("_d")).select(
        *carry, F.col(f"_d.{name_col}").alias(name_col), F.col(f"_d.{value_col}").alias(value_col))
