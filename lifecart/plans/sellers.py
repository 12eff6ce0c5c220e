"""Delivery performance of sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.functions.columns import delayed_flag, mean_exact, pct


def seller_performance(orders: DataFrame, items: DataFrame, review_agg: DataFrame, sellers: DataFrame,
                       min_orders: int = 100) -> DataFrame:
    """Per seller with ``min_orders`` delivered orders or more: orders, revenue, delay rate, mean score.

    An order counts once for each seller with a line in it.  Revenue is the price of the seller's
    own lines, without freight.  Orders without both delivery times stay out of the delay rate,
    orders without a score out of the mean.  Lines are summed per order and seller first, so a
    seller with very many lines is reduced on every map task.
    """
    delivered = orders.where(F.col("order_status") == "delivered").select(
        "order_id", delayed_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("late"))
    sold = items.where(F.col("seller_id").isNotNull()).groupBy("order_id", "seller_id").agg(F.sum("price").alias("price"))
    rows = sold.join(delivered, "order_id").join(review_agg.select("order_id", "review_score"), "order_id", "left")
    per_seller = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("price").cast("decimal(20,2)").alias("revenue"),
        pct(F.sum("late"), F.count("late")).alias("delay_rate_pct"), mean_exact("review_score", 2).alias("avg_score"))
    return (per_seller.where(F.col("delivered_orders") >= min_orders)
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("seller_id", "seller_state", "delivered_orders", "revenue", "delay_rate_pct", "avg_score"))


# DuckDB statement over views named like the raw tables; the tests compare both.
SELLER_DELIVERY_PERFORMANCE_SQL = """
WITH kept AS (
  SELECT order_id, MAX(review_score) AS score
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY review_creation_date NULLS FIRST,
                                     order_id NULLS FIRST, review_score NULLS FIRST) AS place
        FROM order_reviews) WHERE place = 1 GROUP BY order_id),
per_order AS (
  SELECT i.seller_id, i.order_id, SUM(i.price) AS price,
         ANY_VALUE(CAST(o.order_delivered_customer_date > o.order_estimated_delivery_date AS INTEGER)) AS late,
         ANY_VALUE(k.score) AS score
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id AND o.order_status = 'delivered'
  LEFT JOIN kept k ON k.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL GROUP BY i.seller_id, i.order_id)
SELECT p.seller_id, ANY_VALUE(s.seller_state) AS seller_state, COUNT(*) AS delivered_orders,
       SUM(price) AS revenue, ROUND(100.0 * SUM(late) / COUNT(late), 2) AS delay_rate_pct,
       ROUND(AVG(score), 2) AS avg_score
FROM per_order p LEFT JOIN sellers s ON s.seller_id = p.seller_id
GROUP BY p.seller_id HAVING COUNT(*) >= 100"""
