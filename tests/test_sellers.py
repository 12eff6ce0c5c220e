"""Seller performance and the clauses of other reports on small invented rows."""

import datetime as dt
from decimal import Decimal

import pytest

from lifecart import jobs
from lifecart.operators.glm import fit_logistic
from lifecart.plans.delivery import rank_sum_stats
from lifecart.plans.sellers import SELLER_DELIVERY_PERFORMANCE_SQL, seller_performance
from lifecart.streaming.streams import order_latest_stream
from lifecart.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows, duck


def test_seller_performance_on_known_rows(spark):
    day = [dt.datetime(2023, 1, d) for d in range(1, 9)]
    orders = spark.createDataFrame(
        [("a", "delivered", day[3], day[4]), ("b", "delivered", day[5], day[4]), ("c", "delivered", None, day[4]), ("d", "shipped", day[5], day[4])],
        "order_id string, order_status string, order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")
    items = spark.createDataFrame(
        [("a", "s", Decimal("1.50")), ("a", "s", Decimal("2.00")), ("b", "s", None), ("c", "s", Decimal("4.00")), ("d", "s", Decimal("9.00")), ("a", None, Decimal("7.00"))],
        "order_id string, seller_id string, price decimal(10,2)")
    scores = spark.createDataFrame([("a", 5), ("b", 2)], "order_id string, review_score int")
    sellers = spark.createDataFrame([], "seller_id string, seller_state string")
    found = seller_performance(orders, items, scores, sellers, min_orders=3).collect()
    assert [tuple(r) for r in found] == [("s", None, 3, Decimal("7.50"), 50.0, 3.5)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_seller_performance_matches_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    columns, expected = duck(data_dir, SELLER_DELIVERY_PERFORMANCE_SQL)
    assert_same_rows([tuple(r) for r in jobs.seller_delivery_performance(spark, data_dir).select(*columns).collect()], expected, columns)


def test_rank_sum_with_millions_of_equal_scores(spark):
    sample = spark.range(2_200_000).selectExpr("5 AS review_score", "CAST(id % 2 AS INT) AS is_delayed")
    assert rank_sum_stats(sample)["n_on_time"] == 1_100_000


def test_a_fit_that_is_stopped_early_says_so(spark):
    rows = spark.range(100).selectExpr("CAST(id % 3 = 0 AS INT) AS y", "id AS x")
    with pytest.raises(ArithmeticError):
        fit_logistic(rows, "y", ["x"], max_iter=1)


def test_the_later_record_of_a_file_wins(spark, tmp_path):
    schema = SCHEMAS["shop_orders"]
    rows = [tuple({"order_id": "o", "customer_id": "c", "order_status": status}.get(f.name) for f in schema) for status in ("shipped", "delivered", "created")]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "orders"))
    found = order_latest_stream(spark, str(tmp_path / "orders"), str(tmp_path / "target"), str(tmp_path / "checkpoint"))
    assert [r.order_status for r in found.collect()] == ["created"]
