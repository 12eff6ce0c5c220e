"""Order-grain marts.

One-to-many child tables (lines, payments, reviews) are aggregated to one row
per order *before* they meet the order table, so joins never fan out.  All
three aggregates are keyed by ``order_id``; lines and payments are shuffled once, by order, and
summed up by category or type and then by order in the same place.  With adaptive execution the joins
into the order mart are co-partitioned sort-merge joins (or broadcasts when a
side turns out small at run time).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lifecart.functions.columns import day_diff, delayed_flag, has_text, largest_first, low_score_flag, money
from lifecart.operators.grouping import winner_per_group
from lifecart.plans.shop_sql import with_shop_views

# Column order that decides which raw row of a review_id survives de-duplication.
REVIEW_ORDER_COLUMNS = ("review_creation_date", "order_id", "review_score", "review_comment_title",
                        "review_comment_message", "review_answer_timestamp")
REVIEW_COLUMNS = (
    "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp")


def _review_order():
    return [F.col(c).asc_nulls_first() for c in REVIEW_ORDER_COLUMNS]


def dedup_reviews(raw_reviews: DataFrame) -> DataFrame:
    """One row per review_id: the first under REVIEW_ORDER_COLUMNS (ascending, nulls first).

    Rows tying on every order column are identical, so the survivor is
    deterministic as a value.
    """
    return winner_per_group(raw_reviews, ["review_id"], _review_order()).select(*REVIEW_COLUMNS)


def dropped_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Raw review rows that de-duplication drops, with their rank (2, 3, ...)."""
    from pyspark.sql import Window
    w = Window.partitionBy("review_id").orderBy(*_review_order())
    return (raw_reviews.withColumn("drop_rank", F.row_number().over(w))
            .where(F.col("drop_rank") > 1).select(*REVIEW_COLUMNS, "drop_rank"))


def _value_set(items: DataFrame, column: str) -> Column:
    """The different values of a column in a group, also where its text has a collation."""
    plain = items.schema[column].dataType == StringType()
    return F.collect_set(column) if plain else F.array_distinct(F.collect_list(column))


def _distinct_values(sets: str) -> Column:
    """How many different values a group's sets hold."""
    return F.size(F.array_distinct(F.flatten(F.collect_list(sets)))).cast("bigint")


def order_item_agg(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: line count, distinct products/sellers/categories, goods/freight/item amounts
    the main category (largest price sum; tie -> smallest name; null categories excluded) and the
    price sum of each category."""
    lines = items.select("order_id", "product_id", "seller_id", "price", "freight_value").join(
        products.select("product_id", F.col("product_category_name").alias("category")),
        "product_id", "left")
    by_category = lines.repartition("order_id").groupBy("order_id", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        _value_set(items, "product_id").alias("products"), _value_set(items, "seller_id").alias("sellers"))
    named = F.col("category").isNotNull()
    agg = by_category.groupBy("order_id").agg(
        F.sum("lines").alias("item_count"),
        _distinct_values("products").alias("distinct_product_count"),
        _distinct_values("sellers").alias("seller_count"),
        F.count("category").alias("product_category_count"),
        money(F.sum("price")).alias("goods_amount"),
        money(F.sum("freight")).alias("freight_amount"),
        F.min(F.when(named, largest_first("price", "category")))["category"].alias("main_category"),
        F.collect_list(F.when(named, F.struct("category", "price"))).alias("category_prices"))
    return agg.select("order_id", "item_count", "distinct_product_count", "seller_count",
                      "product_category_count", "goods_amount", "freight_amount",
                      (F.col("goods_amount") + F.col("freight_amount")).cast("decimal(21,2)")
                      .alias("item_amount"),
                      "main_category", "category_prices")


def order_payment_agg(payments: DataFrame) -> DataFrame:
    """Per order: paid amount, record and type counts, main type (largest value; ties -> null
    type first, then smallest type; a null sum ranks lowest), max installments and both per type."""
    by_type = payments.repartition("order_id").groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("records"), F.sum("payment_value").alias("value"),
        F.max("payment_installments").alias("installments"))
    return by_type.groupBy("order_id").agg(
        money(F.sum("value")).alias("payment_amount"),
        F.sum("records").alias("payment_record_count"),
        F.count("payment_type").alias("payment_type_count"),
        F.min(largest_first("value", "payment_type"))["payment_type"].alias("main_payment_type"),
        F.max("installments").alias("max_installments"),
        F.collect_list(F.struct("payment_type", "value", "installments")).alias("type_payments"))


def order_review_agg(reviews: DataFrame) -> DataFrame:
    """Per order over de-duplicated reviews: count, best score, comment flag and the response
    days of the review answered last (tie -> smallest review_id)."""
    answered, written = F.col("review_answer_timestamp"), F.col("review_creation_date")
    age = F.lit(datetime(2000, 1, 1)).cast("timestamp_ntz") - answered
    last = F.min(F.when(answered.isNotNull() & written.isNotNull(),
                        F.struct(age, "review_id", day_diff(answered, written).alias("days"))))["days"]
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.max("review_score").alias("review_score"),
        F.max(F.when(has_text("review_comment_title") | has_text("review_comment_message"), 1)
              .otherwise(0)).alias("has_review_comment"),
        F.when(F.col("order_id").isNotNull(), last).alias("review_response_days"))


def order_delivery_metrics(orders: DataFrame, customers: DataFrame,
                           review_agg: DataFrame) -> DataFrame:
    """Per order: person, place, purchase date/month, delivery and delay days and flags."""
    o = orders.join(customers.select("customer_id", "customer_unique_id", "customer_state"),
                    "customer_id", "left").join(
        review_agg.select("order_id", "review_score"), "order_id", "left")
    return o.select(
        "order_id", "customer_unique_id", "customer_state", "order_status",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"),
        day_diff("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        day_diff("order_estimated_delivery_date", "order_purchase_timestamp")
        .alias("estimated_delivery_days"),
        day_diff("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay_days"),
        delayed_flag("order_delivered_customer_date", "order_estimated_delivery_date")
        .alias("is_delayed"),
        "review_score",
        low_score_flag("review_score").alias("is_low_score"))


#: What an order's facts hold beyond the order mart.
DETAILS = ("has_customer", "category_prices", "type_payments")


def order_mart(orders: DataFrame, customers: DataFrame, item_agg: DataFrame,
               payment_agg: DataFrame, review_agg: DataFrame) -> DataFrame:
    """Exactly one 32-column row per order: times, place, item/payment/review aggregates and
    delivery measures."""
    return order_facts(orders, customers, item_agg, payment_agg, review_agg).drop(*DETAILS)


def order_facts(orders: DataFrame, customers: DataFrame, item_agg: DataFrame,
                payment_agg: DataFrame, review_agg: DataFrame) -> DataFrame:
    """The order mart with the ``DETAILS`` that person features need: whether the customer is known,
    and what was spent by category and by payment type."""
    o = (orders.join(customers.withColumn("has_customer", F.lit(True)), "customer_id", "left")
         .join(item_agg, "order_id", "left")
         .join(payment_agg, "order_id", "left")
         .join(review_agg, "order_id", "left"))
    return o.select(
        "order_id", "customer_id", "customer_unique_id", "order_status",
        F.col("order_purchase_timestamp").alias("purchase_datetime"),
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"),
        F.col("order_approved_at").alias("approved_datetime"),
        F.col("order_delivered_carrier_date").alias("carrier_datetime"),
        F.col("order_delivered_customer_date").alias("delivered_datetime"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_datetime"),
        "customer_city", "customer_state",
        "item_count", "distinct_product_count", "seller_count", "product_category_count",
        "goods_amount", "freight_amount", "item_amount",
        "payment_amount", "main_payment_type", "max_installments",
        "main_category", "review_count", "review_score", "has_review_comment",
        day_diff("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        day_diff("order_estimated_delivery_date", "order_purchase_timestamp")
        .alias("estimated_delivery_days"),
        day_diff("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay_days"),
        delayed_flag("order_delivered_customer_date", "order_estimated_delivery_date")
        .alias("is_delayed"),
        low_score_flag("review_score").alias("is_low_score"), *DETAILS)


def with_reviews(facts: DataFrame, review_agg: DataFrame) -> DataFrame:
    """The orders' facts with the scores of other reviews."""
    return facts.drop("review_score", "is_low_score").join(
        review_agg.select("order_id", "review_score"), "order_id", "left").withColumn(
        "is_low_score", low_score_flag("review_score"))


def analysis_dates(orders: DataFrame) -> DataFrame:
    """One row: last delivered purchase date, analysis date (+1 day) and last full month."""
    last = (orders.where(F.col("order_status") == "delivered")
            .agg(F.max(F.to_date("order_purchase_timestamp")).alias("last_purchase_date")))
    return last.select(
        "last_purchase_date",
        F.date_add("last_purchase_date", 1).alias("analysis_date"),
        F.trunc(F.add_months(F.date_add("last_purchase_date", 1), -1), "month")
        .alias("last_full_month"))


def status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status with rank by count desc, status asc (a tiny grouped result)."""
    from pyspark.sql import Window
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    w = Window.orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def monthly_delivered_revenue(orders: DataFrame, payment_agg: DataFrame) -> DataFrame:
    delivered = orders.where(F.col("order_status") == "delivered").select(
        "order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"))
    return (delivered.join(payment_agg.select("order_id", "payment_amount"), "order_id", "left")
            .groupBy("purchase_month").agg(
                F.count(F.lit(1)).alias("delivered_orders"),
                F.round(F.sum("payment_amount"), 2).cast("decimal(30,2)").alias("revenue")))


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
ORDER_ITEM_AGG_SQL = with_shop_views("""
SELECT order_id, item_count, distinct_product_count, seller_count, product_category_count,
       goods_amount, freight_amount, item_amount, main_category FROM item_agg""")

ORDER_PAYMENT_AGG_SQL = with_shop_views("""
SELECT order_id, payment_amount, payment_record_count, payment_type_count, main_payment_type,
       max_installments FROM payment_agg""")

ORDER_REVIEW_AGG_SQL = with_shop_views("""
SELECT order_id, review_count, review_score, has_review_comment, review_response_days FROM review_agg""")

REVIEW_DEDUP_LOAD_SQL = with_shop_views("SELECT * FROM reviews")

ANALYSIS_DATE_SQL = with_shop_views("SELECT last_purchase_date, analysis_date, last_full_month FROM dates")

ORDER_DELIVERY_METRICS_SQL = with_shop_views("""
SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_status,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
       date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delivery_days,
       date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_estimated_delivery_date AS DATE)) AS estimated_delivery_days,
       date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delay_days,
       CASE WHEN o.order_delivered_customer_date IS NULL OR o.order_estimated_delivery_date IS NULL THEN NULL
            WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS is_delayed,
       ra.review_score,
       CASE WHEN ra.review_score IS NULL THEN NULL WHEN ra.review_score <= 2 THEN 1 ELSE 0 END AS is_low_score
FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN review_agg ra ON o.order_id = ra.order_id""")

ORDER_STATUS_COUNTS_SQL = with_shop_views("""
SELECT order_status, COUNT(*) AS order_count,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, order_status ASC NULLS FIRST) AS INTEGER) AS rank
FROM shop_orders GROUP BY order_status""")

MONTHLY_DELIVERED_REVENUE_SQL = with_shop_views("""
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, COUNT(*) AS delivered_orders,
       SUM(pa.payment_amount) AS revenue
FROM shop_orders o LEFT JOIN payment_agg pa ON o.order_id = pa.order_id
WHERE o.order_status = 'delivered' GROUP BY 1""")
