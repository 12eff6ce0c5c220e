"""Where late deliveries come from: routes, the seller's handover, and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.functions.columns import day_diff, delayed_flag, mean_exact, pct

DELIVERED = "order_delivered_customer_date", "order_estimated_delivery_date"


def _timed_deliveries(orders: DataFrame) -> DataFrame:
    """Delivered orders with both times, and whether they were late."""
    return (orders.where(F.col("order_status") == "delivered").dropna(subset=list(DELIVERED))
            .withColumn("late", delayed_flag(*DELIVERED)))


def delay_by_route(orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame,
                   min_orders: int = 100) -> DataFrame:
    """Delay rate from seller state to customer state, for routes with ``min_orders`` orders or more.

    An order counts once on each of its routes; an unknown state is a state of its own (null).
    """
    origins = (items.select("order_id", "seller_id").distinct()
               .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
               .select("order_id", "seller_state").distinct())
    routes = (_timed_deliveries(orders).select("order_id", "customer_id", "late").join(origins, "order_id")
              .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    return (routes.groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("late").alias("delayed_orders"))
            .where(F.col("order_count") >= min_orders)
            .withColumn("delay_rate_pct", pct("delayed_orders", "order_count")))


def delay_by_handover(orders: DataFrame, items: DataFrame, review_agg: DataFrame) -> DataFrame:
    """Delay rate and score per purchase month, by whether the carrier got the parcel in time.

    In time means not after the latest shipping limit of the order's lines.
    """
    limits = items.groupBy("order_id").agg(F.max("shipping_limit_date").alias("limit"))
    given = F.col("order_delivered_carrier_date")
    rows = (_timed_deliveries(orders).join(limits, "order_id", "left")
            .join(review_agg.select("order_id", "review_score"), "order_id", "left"))
    return rows.groupBy(
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"),
        F.when(given > F.col("limit"), "late").when(given <= F.col("limit"), "in_time").otherwise("unknown").alias("handover"),
    ).agg(F.count(F.lit(1)).alias("order_count"), F.sum("late").alias("delayed_orders"),
          pct(F.sum("late"), F.count(F.lit(1))).alias("delay_rate_pct"), mean_exact("review_score", 2).alias("avg_score"))


def seller_distances(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                     geolocation: DataFrame, review_agg: DataFrame, radius_km: float = 6371.0) -> DataFrame:
    """Great-circle distance from customer to seller per delivered order and seller.

    A postal prefix stands at the mean of its distinct readings; without any the distance is null.
    """
    places = (geolocation.distinct().where("geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL")
              .groupBy("geolocation_zip_code_prefix")
              .agg(F.radians(F.avg("geolocation_lat")).alias("lat"), F.radians(F.avg("geolocation_lng")).alias("lng")))

    def placed(df: DataFrame, key: str, prefix: str, side: str) -> DataFrame:
        return df.select(key, F.col(prefix).alias(f"{side}_prefix")).join(
            places.select(F.col("geolocation_zip_code_prefix").alias(f"{side}_prefix"),
                          F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng")), f"{side}_prefix", "left")

    pairs = (items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
             .join(orders.where(F.col("order_status") == "delivered"), "order_id")
             .join(placed(customers, "customer_id", "customer_zip_code_prefix", "to"), "customer_id", "left")
             .join(placed(sellers, "seller_id", "seller_zip_code_prefix", "from"), "seller_id", "left")
             .join(review_agg.select("order_id", "review_score"), "order_id", "left"))
    chord = (F.pow(F.sin((F.col("to_lat") - F.col("from_lat")) / 2), 2) + F.cos("to_lat") * F.cos("from_lat")
             * F.pow(F.sin((F.col("to_lng") - F.col("from_lng")) / 2), 2))
    return pairs.select(
        "order_id", "seller_id",
        F.round(2 * radius_km * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord))), 3).alias("distance_km"),
        day_diff(*DELIVERED).alias("delay_days"), delayed_flag(*DELIVERED).alias("is_delayed"), "review_score")


# DuckDB statements over views named like the raw tables; the tests compare both.
DELAY_BY_ROUTE_SQL = """
SELECT seller_state, customer_state, COUNT(*) AS order_count, SUM(late) AS delayed_orders,
       ROUND(100.0 * SUM(late) / COUNT(*), 2) AS delay_rate_pct
FROM (SELECT DISTINCT o.order_id, s.seller_state, c.customer_state,
             CAST(order_delivered_customer_date > order_estimated_delivery_date AS INTEGER) AS late
      FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
      LEFT JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN customers c ON c.customer_id = o.customer_id
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL)
GROUP BY seller_state, customer_state HAVING COUNT(*) >= 100"""

SCORES = """
scores AS (
  SELECT order_id, MAX(review_score) AS score
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY review_creation_date NULLS FIRST,
                                     order_id NULLS FIRST, review_score NULLS FIRST) AS place
        FROM order_reviews) WHERE place = 1 GROUP BY order_id)"""

DELAY_BY_HANDOVER_SQL = f"""
WITH {SCORES},
rows_used AS (
  SELECT o.*, (SELECT MAX(shipping_limit_date) FROM order_items i WHERE i.order_id = o.order_id) AS latest, score
  FROM shop_orders o LEFT JOIN scores ON scores.order_id = o.order_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       CASE order_delivered_carrier_date > latest WHEN true THEN 'late' WHEN false THEN 'in_time' ELSE 'unknown' END AS handover,
       COUNT(*) AS order_count, COUNT(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS delayed_orders,
       ROUND(100.0 * delayed_orders / COUNT(*), 2) AS delay_rate_pct, ROUND(AVG(score), 2) AS avg_score
FROM rows_used GROUP BY 1, 2"""

SELLER_DISTANCES_SQL = f"""
WITH {SCORES},
places AS (
  SELECT geolocation_zip_code_prefix AS prefix, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM geolocation)
  WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY 1)
SELECT o.order_id, i.seller_id,
       ROUND(12742 * ASIN(SQRT(POW(SIN(RADIANS(a.lat - b.lat) / 2), 2) + COS(RADIANS(a.lat))
             * COS(RADIANS(b.lat)) * POW(SIN(RADIANS(a.lng - b.lng) / 2), 2))), 3) AS distance_km,
       date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delay_days,
       CAST(order_delivered_customer_date > order_estimated_delivery_date AS INTEGER) AS is_delayed, score AS review_score
FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL) i
JOIN shop_orders o ON o.order_id = i.order_id AND order_status = 'delivered'
LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN places a ON a.prefix = c.customer_zip_code_prefix
LEFT JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN places b ON b.prefix = s.seller_zip_code_prefix
LEFT JOIN scores ON scores.order_id = o.order_id"""
