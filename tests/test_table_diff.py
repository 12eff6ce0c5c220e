"""Differences between two versions of a table."""

import pytest
from pyspark.sql import functions as F

from lifecart.operators.table_diff import table_differences
from lifecart.plans.incremental import order_facts


def test_changed_rows_are_listed(spark, sf001):
    orders, customers = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("shop_orders", "customers"))
    before = order_facts(orders, customers).persist()
    keys = [r.order_id for r in before.where("delay_days IS NOT NULL").orderBy("order_id").limit(3).collect()]
    key = F.col("order_id")
    after = before.where(key != keys[0]).select(
        F.when(key == keys[1], "new").otherwise(key).alias("order_id"),
        *(F.when(key == keys[2], F.lit(None)).otherwise(F.col(c)).alias(c) if c == "delay_days" else c for c in reversed(before.columns[1:])))
    found = {tuple(map(str, r)) for r in table_differences(before, after, "order_id", 500).collect()}
    assert found == {(keys[0], "removed", "[]"), (keys[1], "removed", "[]"), ("new", "added", "[]"), (keys[2], "changed", "['delay_days']")}
    assert table_differences(before, before.repartition(3), "order_id").count() == 0
    before.unpersist()


def test_odd_tables(spark):
    rows = spark.createDataFrame([(1, None, 5), (2, 5, None), (3, 0, 0)], "id int, bucket int, row int")
    swapped = spark.createDataFrame([(1, 5, None), (2, 5, None), (3, 0, 0)], "id int, bucket int, row int")
    assert [(r.id, r.columns) for r in table_differences(rows, swapped, "id", 1).collect()] == [(1, ["bucket", "row"])]
    assert table_differences(rows, rows.limit(0), "id").where("change = 'removed'").count() == 3
    assert table_differences(rows.limit(0), rows.limit(0), "id").count() == 0
    with pytest.raises(ValueError, match="row"):
        table_differences(rows, rows.drop("row"), "id")
