"""90-day repeat-purchase study of first orders.

The first order and the second purchase date are per-person aggregates (no
per-person window, so a person with very many orders is pre-reduced on every
partition).  Groups are column arithmetic; quartile edges and the median gap
come from exact histogram selection, and the global figures are broadcast
back as one row.  What makes people come back is modelled in ``loyalty_drivers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecart.functions.columns import exact_ratio, pct
from lifecart.operators.quantiles import interpolated_percentiles
from lifecart.operators.grouping import fold_rare, unpivot_dimensions, winner_per_group
from lifecart.plans.shop_sql import with_shop_views

SAMPLE_COLUMNS = ("customer_unique_id", "first_order_id", "first_purchase_datetime",
                  "second_purchase_datetime", "days_to_second_purchase", "repeat_90d",
                  "customer_state", "main_category", "payment_amount", "item_amount", "is_delayed",
                  "review_score")


def first_orders(person_orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Per person: first delivered order (earliest time, tie -> smallest id) and the earliest
    purchase time on a later calendar date than the first (same-day orders ignored)."""
    po = person_orders.select("customer_unique_id", "order_id", "order_purchase_timestamp",
                              "purchase_date")
    first = winner_per_group(po, ["customer_unique_id"],
                             [F.col("order_purchase_timestamp").asc_nulls_last(),
                              F.col("order_id").asc()]).select(
        "customer_unique_id", F.col("order_id").alias("first_order_id"),
        F.col("order_purchase_timestamp").alias("first_purchase_datetime"),
        F.col("purchase_date").alias("first_purchase_date"))
    # pre-aggregate to one row per (person, purchase day), so a person with a huge number of
    # orders contributes at most one row per calendar day to the per-person step
    daily = po.groupBy("customer_unique_id", "purchase_date").agg(
        F.min("order_purchase_timestamp").alias("_day_first"))
    second = (daily.withColumn("_first_date", F.min("purchase_date").over(
                  Window.partitionBy("customer_unique_id")))
              .where(F.col("purchase_date") > F.col("_first_date"))
              .groupBy("customer_unique_id")
              .agg(F.min("_day_first").alias("second_purchase_datetime")))
    return (first.join(second, "customer_unique_id", "left")
            .crossJoin(F.broadcast(dates.select("analysis_date"))))


def first_order_frame(person_orders: DataFrame, dates: DataFrame, order_mart: DataFrame,
                      window_days: int = 90, mature_only: bool = True) -> DataFrame:
    """First-order sample with every first-order attribute the study uses."""
    f = first_orders(person_orders, dates)
    if mature_only:
        f = f.where(F.datediff("analysis_date", "first_purchase_date") >= window_days)
    gap = F.datediff(F.to_date("second_purchase_datetime"), F.col("first_purchase_date"))
    rep = F.when(gap.between(1, window_days), 1).otherwise(0)
    attrs = order_mart.select(
        F.col("order_id").alias("first_order_id"), "customer_state", "main_category",
        "payment_amount", "item_amount", "freight_amount", "item_count", "seller_count",
        "max_installments", "main_payment_type", "is_delayed", "review_score", "has_review_comment")
    return (f.select("customer_unique_id", "first_order_id", "first_purchase_datetime",
                     "first_purchase_date", "second_purchase_datetime", "analysis_date",
                     F.when(rep == 1, gap).cast("int").alias("days_to_second_purchase"),
                     rep.cast("int").alias("repeat_90d"))
            .join(attrs, "first_order_id", "left"))


def first_order_sample(frame: DataFrame) -> DataFrame:
    return frame.select(*SAMPLE_COLUMNS)


def sample_checks(frame: DataFrame) -> DataFrame:
    """Label is 0/1, one row per person, no negative gap - as one row of counts."""
    return frame.agg(F.count(F.lit(1)).alias("rows"),
                     F.countDistinct("customer_unique_id").alias("persons"),
                     F.count_if(~F.col("repeat_90d").isin(0, 1)).alias("bad_labels"),
                     F.count_if(F.col("days_to_second_purchase") < 0).alias("negative_gaps"))


def rate_groups(frame: DataFrame, min_category_persons: int = 500) -> DataFrame:
    """First orders with the group that each belongs to in every dimension of the rate table."""
    def if_several(count: str, several: str, one: str):
        return F.when(F.col(count) > 1, several).otherwise(one)

    paid = F.greatest(F.coalesce("payment_amount", F.lit(0)), F.lit(0)).cast("decimal(20,2)")
    edges = interpolated_percentiles(frame.select(paid.alias("paid")), "paid", (0.25, 0.5, 0.75), 2)
    quartile = F.lit("Q4_high")
    for name, edge in reversed(list(zip(("Q1_low", "Q2", "Q3"), edges))):
        quartile = F.when(paid.cast("double") <= F.lit(edge).cast("double"), name).otherwise(quartile)
    score = F.col("review_score")
    grouped = frame.withColumns({
        "delivery_status": F.when(F.col("is_delayed") == 1, "delayed").when(F.col("is_delayed") == 0, "on_time")
        .otherwise("unknown"),
        "review_group": F.when(score <= 2, "low_1_2").when(score == 3, "neutral_3").when(score >= 4, "high_4_5")
        .otherwise("missing"),
        "payment_type": F.coalesce("main_payment_type", F.lit("unknown")),
        "installment_flag": if_several("max_installments", "installment", "single_payment"),
        "item_count_group": if_several("item_count", "multi_item", "single_item"),
        "seller_count_group": if_several("seller_count", "multi_seller", "single_seller"),
        "order_value_quartile": quartile,
        "category_group": F.coalesce("main_category", F.lit("unknown"))})
    return fold_rare(grouped, "category_group", min_category_persons, "other")


RATE_DIMENSIONS = ("delivery_status", "review_group", "payment_type", "installment_flag",
                   "order_value_quartile", "item_count_group", "seller_count_group",
                   "category_group")


def segment_rates(features: DataFrame) -> DataFrame:
    dims = [("overall", F.lit("all"))] + [(d, F.col(d)) for d in RATE_DIMENSIONS]
    long = unpivot_dimensions(features, dims, carry=["repeat_90d"], value_col="group")
    g = long.groupBy("dimension", "group").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("repeat_90d").cast("bigint").alias("repeat_customers"))
    total = features.agg(F.count(F.lit(1)).alias("_all"))
    return g.crossJoin(F.broadcast(total)).select(
        "dimension", "group", "customers", "repeat_customers",
        pct("repeat_customers", "customers", 4).alias("repeat_rate_pct"),
        pct("customers", "_all", 4).alias("share_pct"))


def segment_rate_reconciliation(rates: DataFrame) -> DataFrame:
    overall = rates.where(F.col("dimension") == "overall").select(
        F.col("customers").alias("overall_customers"), F.col("repeat_customers").alias("overall_repeat"))
    dims = rates.where(F.col("dimension") != "overall").groupBy("dimension").agg(
        F.sum("customers").cast("bigint").alias("customers_sum"),
        F.sum("repeat_customers").cast("bigint").alias("repeat_sum"),
        F.round(F.sum(F.col("share_pct").cast("decimal(24,4)")), 2).cast("double").alias("share_sum"))
    return dims.crossJoin(F.broadcast(overall)).select(
        "dimension", "customers_sum", "repeat_sum", "overall_customers", "overall_repeat",
        "share_sum", ((F.col("customers_sum") == F.col("overall_customers"))
                      & (F.col("repeat_sum") == F.col("overall_repeat"))).alias("pass"))


def repeat_overview(frame: DataFrame, window_days: int = 90) -> DataFrame:
    (median_gap,) = interpolated_percentiles(
        frame.where(F.col("repeat_90d") == 1).select("days_to_second_purchase"),
        "days_to_second_purchase", (0.5,))
    return frame.agg(
        F.count(F.lit(1)).alias("mature_customers"),
        F.sum("repeat_90d").cast("bigint").alias("repeat_customers"),
        F.lit(median_gap).cast("double").alias("median_days_to_second"),
        F.max("analysis_date").alias("analysis_date"),
        F.max("first_purchase_date").alias("latest_first_purchase_date")).select(
        "mature_customers", F.coalesce("repeat_customers", F.lit(0)).alias("repeat_customers"),
        pct(F.coalesce("repeat_customers", F.lit(0)), "mature_customers", 4).alias("repeat_rate_pct"),
        "median_days_to_second", F.lit(window_days).cast("int").alias("window_days"),
        "analysis_date", "latest_first_purchase_date")


def observed_repeat_rate(frame: DataFrame) -> DataFrame:
    """Observed 90-day repeat rate as a fraction (one row)."""
    return frame.agg(exact_ratio(F.sum("repeat_90d"), F.count(F.lit(1)), 10).alias("rate"))


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
FIRST_ORDER_SAMPLE_SQL = with_shop_views("""
SELECT f.customer_unique_id, f.first_order_id, f.first_purchase_datetime, f.second_purchase_datetime,
       CASE WHEN f.gap BETWEEN 1 AND 90 THEN f.gap END AS days_to_second_purchase,
       CASE WHEN f.gap BETWEEN 1 AND 90 THEN 1 ELSE 0 END AS repeat_90d,
       c.customer_state, ia.main_category, pa.payment_amount, ia.item_amount,
       CASE WHEN o.order_delivered_customer_date IS NULL OR o.order_estimated_delivery_date IS NULL THEN NULL
            WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS is_delayed,
       ra.review_score
FROM first_sample f JOIN shop_orders o ON f.first_order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN item_agg ia ON f.first_order_id = ia.order_id
LEFT JOIN payment_agg pa ON f.first_order_id = pa.order_id
LEFT JOIN review_agg ra ON f.first_order_id = ra.order_id
WHERE date_diff('day', f.first_purchase_date, f.analysis_date) >= 90""")

REPEAT_OVERVIEW_SQL = with_shop_views("""
SELECT COUNT(*) AS mature_customers, SUM(r) AS repeat_customers, ROUND(100.0 * SUM(r) / COUNT(*), 4) AS repeat_rate_pct,
       MEDIAN(CASE WHEN r = 1 THEN gap END) AS median_days_to_second, 90 AS window_days,
       MAX(analysis_date) AS analysis_date, MAX(first_purchase_date) AS latest_first_purchase_date
FROM (SELECT *, CASE WHEN gap BETWEEN 1 AND 90 THEN 1 ELSE 0 END AS r FROM first_sample
      WHERE date_diff('day', first_purchase_date, analysis_date) >= 90)""")
