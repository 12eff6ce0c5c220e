"""Customer (person) grain features.

A person is ``customer_unique_id``; ``customer_id`` is one id per order.  The
population is delivered orders whose customer_id has a customers row.  Every
person-level measure is a grouped aggregate with map-side partial
aggregation, so a person owning a large share of orders (a business buyer)
is pre-reduced on every input partition before the shuffle.  Winners
(favourite category, favourite payment type, latest state) are the least or
greatest structs of such an aggregate.  The feature mart takes all of them from
the orders' facts, so that no table is joined again for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecart.functions.columns import (day_diff, delayed_flag, exact_ratio, largest_first,
                                        low_score_flag, mean_exact, money)
from lifecart.plans.shop_sql import with_shop_views


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with a customers row, one row per order, tagged with the person."""
    return (orders.where(F.col("order_status") == "delivered")
            .join(customers.select("customer_id", "customer_unique_id", "customer_state"),
                  "customer_id", "inner")
            .select("order_id", "customer_unique_id", "customer_state",
                    "order_purchase_timestamp",
                    F.to_date("order_purchase_timestamp").alias("purchase_date"),
                    "order_delivered_customer_date", "order_estimated_delivery_date"))


def base_features(person_orders_df: DataFrame, item_agg: DataFrame, payment_agg: DataFrame,
                  dates: DataFrame) -> DataFrame:
    """First/last purchase, tenure, recency, order count, money totals and averages per person."""
    o = (person_orders_df.select("order_id", "customer_unique_id", "purchase_date")
         .join(item_agg.select("order_id", "goods_amount", "freight_amount", "item_count"),
               "order_id", "left")
         .join(payment_agg.select("order_id", "payment_amount"), "order_id", "left"))
    return _base_columns(o.groupBy("customer_unique_id").agg(*_base_sums()), dates)


def _base_sums() -> list[Column]:
    return [
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("order_count"),
        money(F.sum("goods_amount")).alias("total_goods_amount"),
        money(F.sum("freight_amount")).alias("total_freight_amount"),
        money(F.sum("payment_amount")).alias("total_payment"),
        mean_exact("item_count", 2).alias("average_item_count")]


def _base_columns(per: DataFrame, dates: DataFrame) -> DataFrame:
    """The measures made of a person's sums; further columns are kept."""
    made = ("first_purchase_date", "last_purchase_date", "order_count", "total_goods_amount",
            "total_freight_amount", "total_payment", "average_item_count")
    others = [c for c in per.columns if c not in ("customer_unique_id", *made)]
    per = per.crossJoin(F.broadcast(dates.select("analysis_date")))
    return per.select(
        "customer_unique_id", "first_purchase_date", "last_purchase_date",
        F.datediff("last_purchase_date", "first_purchase_date").alias("customer_tenure_days"),
        F.datediff("analysis_date", "last_purchase_date").alias("recency_days"),
        "order_count",
        F.when(F.col("order_count") >= 2, 1).otherwise(0).alias("repeat_purchase_flag"),
        "total_goods_amount", "total_freight_amount", "total_payment",
        money(F.try_divide(F.col("total_payment"), F.col("order_count").cast("decimal(20,0)")))
        .alias("average_order_value"),
        "average_item_count", *others)


def category_spend(person_orders_df: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(person, category, spend) over delivered lines with a product row and a category."""
    lines = (items.select("order_id", "product_id", "price")
             .join(person_orders_df.select("order_id", "customer_unique_id"), "order_id", "inner")
             .join(products.where(F.col("product_category_name").isNotNull())
                   .select("product_id", "product_category_name"), "product_id", "inner"))
    return lines.groupBy("customer_unique_id", "product_category_name").agg(
        F.sum("price").alias("spend"))


def favorite_category(spend: DataFrame) -> DataFrame:
    """Category with the largest spend per person (tie -> smallest name) and its share."""
    top = spend.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.sum("spend").alias("_total"),
        F.min(largest_first("spend", "product_category_name")).alias("_top"))
    return top.select("customer_unique_id", "_total", "_top.product_category_name",
                      (-F.col("_top")["less"]).alias("spend")).select(
        "customer_unique_id",
        F.col("product_category_name").alias("favorite_category"),
        F.col("spend").cast("decimal(20,2)").alias("favorite_spend"),
        exact_ratio("spend", "_total", 4).alias("top_category_share"),
        F.try_divide(F.col("spend").cast("decimal(18,2)"), F.col("_total").cast("decimal(18,2)"))
        .alias("_share_exact"))


def favorite_payment_type(person_orders_df: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment type with the largest paid value per person (ties -> null type first, then
    smallest type; a null sum ranks lowest) and whether any record used installments."""
    recs = (payments.select("order_id", "payment_type", "payment_installments", "payment_value")
            .join(person_orders_df.select("order_id", "customer_unique_id"), "order_id", "inner"))
    return _favorite_type(recs.groupBy("customer_unique_id", "payment_type").agg(
        F.sum("payment_value").alias("value"), F.max("payment_installments").alias("installments")))


def _favorite_type(by_type: DataFrame) -> DataFrame:
    return by_type.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.min(largest_first("value", "payment_type"))["payment_type"].alias("favorite_payment_type"),
        F.max(F.when(F.col("installments") > 1, 1).otherwise(0)).alias("any_installments"))


def experience_profile(person_orders_df: DataFrame, review_agg: DataFrame) -> DataFrame:
    """Delivery and review experience per person, plus the state of the latest order."""
    o = person_orders_df.join(review_agg.select("order_id", "review_score"), "order_id", "left") \
        .select("order_id", "customer_unique_id", "customer_state", "purchase_date",
                day_diff("order_delivered_customer_date", "order_purchase_timestamp")
                .alias("delivery_days"),
                day_diff("order_delivered_customer_date", "order_estimated_delivery_date")
                .alias("delay_days"),
                delayed_flag("order_delivered_customer_date", "order_estimated_delivery_date")
                .alias("is_delayed"),
                "review_score", low_score_flag("review_score").alias("is_low_score"))
    return o.groupBy("customer_unique_id").agg(*_experience_sums())


def _experience_sums() -> list[Column]:
    latest = F.max(F.struct("purchase_date", "order_id", "customer_state"))["customer_state"]
    return [
        mean_exact("delivery_days", 2).alias("average_delivery_days"),
        F.sum("is_delayed").cast("bigint").alias("delayed_order_count"),
        exact_ratio(F.sum("is_delayed"), F.count("is_delayed"), 4).alias("delayed_order_rate"),
        mean_exact("delay_days", 2).alias("average_delay_days"),
        mean_exact("review_score", 2).alias("average_review_score"),
        F.sum("is_low_score").cast("bigint").alias("low_score_order_count"),
        exact_ratio(F.sum("is_low_score"), F.count("is_low_score"), 4).alias("low_score_rate"),
        F.when(F.col("customer_unique_id").isNotNull(), latest).alias("latest_state")]


FEATURE_COLUMNS = (
    "customer_unique_id", "first_purchase_date", "last_purchase_date", "customer_tenure_days",
    "recency_days", "order_count", "repeat_purchase_flag", "total_goods_amount",
    "total_freight_amount", "total_payment", "average_order_value", "average_item_count",
    "favorite_category", "favorite_payment_type", "average_delivery_days", "delayed_order_count",
    "delayed_order_rate", "average_delay_days", "average_review_score", "low_score_order_count",
    "low_score_rate", "customer_state")


def bought(facts: DataFrame) -> DataFrame:
    """The facts of delivered orders with a customers row, named as in :func:`person_orders`."""
    return facts.where((F.col("order_status") == "delivered") & F.col("has_customer")).withColumnsRenamed({
        "purchase_datetime": "order_purchase_timestamp", "delivered_datetime": "order_delivered_customer_date",
        "estimated_delivery_datetime": "order_estimated_delivery_date"})


def customer_features(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """The feature mart (one row per person) from the orders' facts."""
    own = bought(facts)
    person = F.col("customer_unique_id")
    spend = (own.select(person, F.inline("category_prices"))
             .groupBy(person, F.col("category").alias("product_category_name"))
             .agg(F.sum("price").cast("decimal(20,2)").alias("spend")))
    by_type = own.select(person, F.inline("type_payments")).groupBy(person, "payment_type").agg(
        F.sum("value").alias("value"), F.max("installments").alias("installments"))
    per = _base_columns(own.groupBy(person).agg(*_base_sums(), *_experience_sums()), dates)
    return (per.join(favorite_category(spend).drop("favorite_spend"), "customer_unique_id", "left")
            .join(_favorite_type(by_type), "customer_unique_id", "left")
            .withColumnRenamed("latest_state", "customer_state"))


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
CUSTOMER_BASE_FEATURES_SQL = with_shop_views("SELECT * FROM base")

CUSTOMER_FAVORITE_CATEGORY_SQL = with_shop_views("""
SELECT customer_unique_id, favorite_category, favorite_spend, ROUND(share, 4) AS top_category_share
FROM fav_cat""")

CUSTOMER_FAVORITE_PAYMENT_TYPE_SQL = with_shop_views("""
SELECT customer_unique_id, favorite_payment_type, any_installments FROM fav_pay""")

CUSTOMER_EXPERIENCE_PROFILE_SQL = with_shop_views("SELECT * FROM experience")
