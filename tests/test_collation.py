"""Marts under a collation: spellings that differ in case or accents join and group as one."""

import datetime as dt
from decimal import Decimal

import pytest

from lifecart.plans.shop import Shop
from lifecart.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def tables(spark):
    """One person with two orders, made up for the test; keys and names vary in their spelling."""
    day = dt.datetime(2023, 5, 1, 12)
    rows = {
        "shop_orders": [{"order_id": "o1", "customer_id": "C1", "order_status": "delivered", "order_purchase_timestamp": day,
                         "order_delivered_customer_date": day, "order_estimated_delivery_date": day},
                        {"order_id": "O2", "customer_id": "c2", "order_status": "Delivered", "order_purchase_timestamp": day}],
        "customers": [{"customer_id": "c1", "customer_unique_id": "José", "customer_city": "São Paulo", "customer_state": "SP"},
                      {"customer_id": "c2", "customer_unique_id": "JOSE", "customer_city": "SAO PAULO", "customer_state": "sp"}],
        "order_items": [{"order_id": order, "order_item_id": i, "product_id": product, "seller_id": seller, "price": Decimal(price)}
                        for i, (order, product, seller, price) in enumerate(
                            [("O1", "p1", "s", "30"), ("o1", "p2", "S", "30"), ("o1", "p3", "s", "50"), ("o2", "P1", "s", "9")])],
        "order_payments": [{"order_id": "O1", "payment_sequential": i, "payment_type": kind, "payment_value": Decimal("55")}
                           for i, kind in enumerate(("Voucher", "voucher"))],
        "products": [{"product_id": "p1", "product_category_name": "São"}, {"product_id": "p2", "product_category_name": "SAO"},
                     {"product_id": "p3", "product_category_name": "books"}],
        "order_reviews": [{"review_id": "r", "order_id": "o1", "review_score": 5, "review_comment_title": "  "}]}
    return {name: spark.createDataFrame([{f.name: row.get(f.name) for f in SCHEMAS[name]} for row in found], SCHEMAS[name])
            for name, found in rows.items()}


def test_spellings_count_as_one(spark, tables):
    shop = Shop(spark, tables=tables, collation="UNICODE_CI_AI")
    orders = {row.order_id.lower(): row for row in shop.order_mart.collect()}
    first = orders["o1"]
    assert (first.item_count, first.seller_count, first.product_category_count) == (3, 1, 2)
    # both spellings together outweigh the dearer single line
    assert first.main_category in ("São", "SAO")
    assert (first.payment_amount, first.customer_city, first.has_review_comment) == (110, "São Paulo", 0)
    assert orders["o2"].item_count == 1
    (person,) = shop.features.collect()
    assert (person.order_count, person.customer_unique_id in ("José", "JOSE")) == (2, True)


def test_text_compares_exactly_by_default(spark, tables):
    shop = Shop(spark, tables=tables)
    first = {row.order_id: row for row in shop.order_mart.collect()}["o1"]
    assert (first.item_count, first.seller_count, first.main_category, first.customer_city) == (2, 2, "books", None)
    assert shop.features.count() == 0


def test_marts_keep_their_rows(spark, odd_dir):
    """Ids that differ in no other way than case don't occur, so only names may merge."""
    exact, loose = Shop(spark, odd_dir), Shop(spark, odd_dir, collation="UNICODE_CI_AI")
    money = ["order_id", "goods_amount", "payment_amount", "review_score", "delivery_days"]
    assert sorted(map(str, exact.order_mart.select(*money).collect())) == sorted(map(str, loose.order_mart.select(*money).collect()))
    assert exact.features.count() == loose.features.count()
