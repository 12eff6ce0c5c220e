"""The reconciliation finds a mart that is wrong, and grouped medians equal sorted ones."""

import statistics

from pyspark.sql import functions as F

from lifecart.plans import validation
from lifecart.plans.loyalty import group_medians
from lifecart.plans.pipeline import Results


def test_a_doubled_payment_in_the_mart_fails(spark, odd_dir):
    r = Results(spark, odd_dir)
    wrong = r.order_mart.withColumn("payment_amount", F.col("payment_amount") * F.when(
        F.col("order_id") == r.order_mart.where("order_status = 'delivered' AND payment_amount > 1").agg(
            F.min("order_id")).first()[0], 2).otherwise(1))
    found = validation.headline_reconciliation(wrong, r.base_money, r.delivery_sample, r.cohort_retention, r.orders,
                                               r.customers, r.payments, r.raw_reviews).collect()
    assert len(found) == 11
    assert {x.metric for x in found if x.status == "FAIL"} >= {"money_received"}
    assert {x.metric for x in found if x.status == "FAIL"} <= {"money_received", "money_per_order"}
    assert not spark.catalog.listTables()


def test_ids_and_rates_out_of_line_are_counted(spark):
    people = spark.createDataFrame([(0.5, 1.0), (1.5, None)], "delayed_order_rate double, low_score_rate double")
    cells = spark.createDataFrame([("m", 0, 1.0), ("m", 0, 1.0), ("m", 1, -0.1)],
                                  "cohort_month string, month_index int, retention_rate double")
    orders = spark.createDataFrame([("delivered", 1, 5), ("delivered", None, 5), ("shipped", 1, 5)],
                                   "order_status string, is_delayed int, review_score int")
    ids = spark.createDataFrame([("0f" * 16,), ("0F" * 16,), ("0f" * 16 + "\n",)], "customer_unique_id string")
    found = validation.mart_value_checks(people, cells, spark.range(1), orders, ids).collect()
    assert {tuple(r) for r in found} == {
        ("delayed_rate_range", 1, 2, False), ("low_score_rate_range", 1, 1, True), ("retention_rate_range", 2, 3, False),
        ("cohort_cells_unique", 2, 3, False), ("delivery_sample_rows", 1, 1, True), ("campaign_id_format", 1, 3, False)}


def test_group_medians(spark):
    values = {"a": [3.0, 1.0, 2.5, 2.4], "b": [7.0], "c": [1.0, 1.0, 1.0, 90.0, 91.0], "d": [0.1, 50.0]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs] + [("a", None)], "g string, v double")
    assert dict(map(tuple, group_medians(rows, "g", "v", 1).collect())) == {
        g: statistics.median(vs) for g, vs in values.items()}
