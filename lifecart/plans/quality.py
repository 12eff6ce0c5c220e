"""Data-quality checks.

Checks on the same table are fused into one wide aggregate (one scan per
table), then unpivoted into report rows.  Orphan checks are ``left_anti``
joins.  Percentages use the checked population as denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecart.functions.columns import pct
from lifecart.operators.grouping import multiplicity_histogram, share_of_total


def _rows(agg_row: DataFrame, structs) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def key_uniqueness(orders, products, sellers, customers, raw_reviews) -> DataFrame:
    def check(cid, df, table, column):
        a = df.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.countDistinct(column).alias("distinct_values"))
        return a.select(F.lit(cid).alias("check_id"), F.lit(table).alias("table_name"),
                        F.lit(column).alias("column_name"), "total_rows", "distinct_values")
    cust = customers.agg(F.count(F.lit(1)).alias("n"),
                         F.countDistinct("customer_id").alias("d_id"),
                         F.countDistinct("customer_unique_id").alias("d_uid"))
    cust_rows = _rows(cust, [
        F.struct(F.lit("A4").alias("check_id"), F.lit("customers").alias("table_name"),
                 F.lit("customer_id").alias("column_name"), F.col("n").alias("total_rows"),
                 F.col("d_id").alias("distinct_values")),
        F.struct(F.lit("A5").alias("check_id"), F.lit("customers").alias("table_name"),
                 F.lit("customer_unique_id").alias("column_name"), F.col("n").alias("total_rows"),
                 F.col("d_uid").alias("distinct_values"))])
    out = (check("A1", orders, "shop_orders", "order_id")
           .unionByName(check("A2", products, "products", "product_id"))
           .unionByName(check("A3", sellers, "sellers", "seller_id"))
           .unionByName(cust_rows)
           .unionByName(check("A6", raw_reviews, "order_reviews", "review_id")))
    return out.select("check_id", "table_name", "column_name", "total_rows", "distinct_values",
                      (F.col("total_rows") - F.col("distinct_values")).alias("anomaly_count"),
                      pct(F.col("total_rows") - F.col("distinct_values"), "total_rows")
                      .alias("anomaly_pct"))


NULL_CHECKS = {
    "shop_orders": ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date"),
    "products": ("product_category_name",),
    "order_reviews": ("review_score",),
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_value",),
}


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, columns in NULL_CHECKS.items():
        a = tables[table].agg(F.count(F.lit(1)).alias("n"),
                              *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(_rows(a, [F.struct(F.lit(table).alias("table_name"),
                                        F.lit(c).alias("column_name"),
                                        F.col("n").alias("total_rows"),
                                        F.col(c).alias("null_count")) for c in columns]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("null_pct", pct("null_count", "total_rows"))


def value_distribution(orders, payments, raw_reviews) -> DataFrame:
    def dist(cid, df, column):
        c = df.groupBy(F.col(column).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("row_count"))
        return share_of_total(c, "row_count").select(F.lit(cid).alias("check_id"), "value",
                                                     "row_count", "share_pct")
    return (dist("C1", orders, "order_status")
            .unionByName(dist("C2", payments, "payment_type"))
            .unionByName(dist("C3", raw_reviews.where(F.col("review_score").isNotNull()),
                              "review_score")))


def time_inversions(orders: DataFrame) -> DataFrame:
    o = orders
    delivered = F.col("order_status") == "delivered"
    pur, app = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    car, dlv = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    est = F.col("order_estimated_delivery_date")
    checks = [
        ("D1", delivered & app.isNotNull(), pur > app),
        ("D2", delivered & app.isNotNull() & car.isNotNull(), app > car),
        ("D3", delivered & car.isNotNull() & dlv.isNotNull(), car > dlv),
        ("D4", delivered & dlv.isNotNull(), dlv < pur),
        ("D5", est.isNotNull(), est < pur),
    ]
    aggs = []
    for cid, pop, bad in checks:
        aggs += [F.count_if(pop).alias(f"{cid}_p"), F.count_if(pop & bad).alias(f"{cid}_a")]
    a = o.agg(*aggs)
    return _rows(a, [F.struct(F.lit(cid).alias("check_id"), F.col(f"{cid}_p").alias("population_rows"),
                              F.col(f"{cid}_a").alias("anomaly_count")) for cid, _, _ in checks]) \
        .withColumn("anomaly_pct", pct("anomaly_count", "population_rows"))


def value_ranges(items, payments, products) -> DataFrame:
    def two(df, specs):
        a = df.agg(*[x for cid, c, bad in specs for x in (
            F.count_if(F.col(c).isNotNull()).alias(f"{cid}_p"),
            F.count_if(F.col(c).isNotNull() & bad).alias(f"{cid}_a"))])
        return _rows(a, [F.struct(F.lit(cid).alias("check_id"), F.col(f"{cid}_p").alias("population_rows"),
                                  F.col(f"{cid}_a").alias("anomaly_count")) for cid, _, _ in specs])
    zero = F.lit(0)
    out = (two(items, [("E1", "price", F.col("price") <= zero),
                       ("E2", "freight_value", F.col("freight_value") < zero)])
           .unionByName(two(payments, [("E3", "payment_value", F.col("payment_value") <= zero),
                                       ("E4", "payment_installments",
                                        F.col("payment_installments") < zero)]))
           .unionByName(two(products, [("E5", "product_weight_g", F.col("product_weight_g") <= zero)])))
    return out.withColumn("anomaly_pct", pct("anomaly_count", "population_rows"))


def orphans(orders, customers, items, payments, raw_reviews, products, translation) -> DataFrame:
    def check(cid, child, key, parent, parent_key, total=None):
        anti = child.join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")
        t = (total if total is not None else child).agg(F.count(F.lit(1)).alias("total_rows"))
        return t.crossJoin(anti.agg(F.count(F.lit(1)).alias("orphan_count"))).select(
            F.lit(cid).alias("check_id"), "total_rows", "orphan_count")
    out = (check("F1", orders.select("customer_id"), "customer_id", customers, "customer_id")
           .unionByName(check("F2", items.select("order_id"), "order_id", orders, "order_id"))
           .unionByName(check("F3", payments.select("order_id"), "order_id", orders, "order_id"))
           .unionByName(check("F4", raw_reviews.select("order_id"), "order_id", orders, "order_id"))
           .unionByName(check("F5", items.select("product_id"), "product_id", products, "product_id"))
           .unionByName(check("F6", products.where(F.col("product_category_name").isNotNull())
                              .select("product_category_name"), "product_category_name",
                              translation, "product_category_name", total=products)))
    return out.withColumn("orphan_pct", pct("orphan_count", "total_rows"))


def multiplicity_histograms(items, payments, raw_reviews) -> DataFrame:
    def h(cid, df):
        return share_of_total(multiplicity_histogram(df, "order_id"), "order_count").select(
            F.lit(cid).alias("check_id"), F.col("rows_per_order").cast("bigint"),
            "order_count", "share_pct")
    return h("G1", items).unionByName(h("G2", payments)).unionByName(h("G3", raw_reviews))


def multi_review_orders(raw_reviews: DataFrame) -> DataFrame:
    per = raw_reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.count(F.lit(1)).alias("orders_with_reviews"),
                   F.count_if(F.col("n") >= 2).alias("multi_review_orders")).withColumn(
        "multi_review_pct", pct("multi_review_orders", "orders_with_reviews"))


# Report metadata per check: (name, severity, handling strategy, affects core analysis).
CHECK_INFO = {
    "A1": ("order id unique", "high", "primary key; stop if violated", "yes"),
    "A2": ("product id unique", "high", "primary key; stop if violated", "yes"),
    "A3": ("seller id unique", "high", "primary key; stop if violated", "yes"),
    "A4": ("customer id unique", "high", "primary key; stop if violated", "yes"),
    "A5": ("persons with several customer ids", "info", "analyse persons by customer_unique_id", "yes"),
    "A6": ("review id unique", "medium", "keep the first row per review_id, audit the rest", "yes"),
    "B1": ("order time nulls", "medium", "keep; null times drop out of time measures", "yes"),
    "B2": ("product category null", "low", "exclude from category rankings", "yes"),
    "B3": ("review score null", "low", "exclude from score averages", "yes"),
    "B4": ("item price/freight null", "low", "ignored in sums", "no"),
    "B5": ("payment value null", "low", "ignored in sums", "no"),
    "C1": ("order status distribution", "info", "analyse delivered orders", "yes"),
    "C2": ("payment type distribution", "info", "keep all types", "no"),
    "C3": ("review score distribution", "info", "score <= 2 is low", "yes"),
    "D1": ("purchase after approval", "low", "keep; flag only", "no"),
    "D2": ("approval after carrier handover", "low", "keep; flag only", "no"),
    "D3": ("carrier handover after delivery", "low", "keep; flag only", "no"),
    "D4": ("delivery before purchase", "medium", "keep; negative delivery days visible", "yes"),
    "D5": ("estimate before purchase", "low", "keep; flag only", "no"),
    "E1": ("non-positive price", "low", "keep; flag only", "no"),
    "E2": ("negative freight", "low", "keep; flag only", "no"),
    "E3": ("non-positive payment value", "low", "keep; flag only", "no"),
    "E4": ("negative installments", "low", "keep; flag only", "no"),
    "E5": ("non-positive product weight", "low", "keep; flag only", "no"),
    "F1": ("orders without customer", "medium", "drop from person-level analysis", "yes"),
    "F2": ("items without order", "medium", "excluded by joins", "no"),
    "F3": ("payments without order", "medium", "excluded by joins", "no"),
    "F4": ("reviews without order", "medium", "excluded by joins", "no"),
    "F5": ("items without product", "low", "category unknown", "yes"),
    "F6": ("category without translation", "low", "keep original name", "no"),
    "G1": ("items per order", "info", "aggregate to order grain before joining", "yes"),
    "G2": ("payments per order", "info", "aggregate to order grain before joining", "yes"),
    "G3": ("reviews per order", "info", "aggregate to order grain before joining", "yes"),
    "G4": ("orders with several reviews", "info", "take the highest score per order", "yes"),
}


def quality_report(spark: SparkSession, t: dict[str, DataFrame]) -> DataFrame:
    """One report of all 34 checks: counts, percentage, detail, severity and handling.

    Checks for nulls may look at several columns; their ``total_rows`` counts each row once per column.
    """
    orders, customers, items = t["shop_orders"], t["customers"], t["order_items"]
    payments, reviews, products = t["order_payments"], t["order_reviews"], t["products"]
    parts = [
        key_uniqueness(orders, products, t["sellers"], customers, reviews).select(
            "check_id", "total_rows", F.col("anomaly_count").alias("anomaly_or_null_count"),
            F.concat_ws(".", "table_name", "column_name").alias("issue_detail")),
        null_profile(t).groupBy("table_name").agg(
            F.sum("total_rows").alias("total_rows"), F.sum("null_count").alias("anomaly_or_null_count"),
            F.concat_ws("; ", F.sort_array(F.collect_list(F.concat_ws("=", "column_name",
                                                                      F.col("null_count").cast("string")))))
            .alias("issue_detail")).select(
            F.when(F.col("table_name") == "shop_orders", "B1")
            .when(F.col("table_name") == "products", "B2")
            .when(F.col("table_name") == "order_reviews", "B3")
            .when(F.col("table_name") == "order_items", "B4").otherwise("B5").alias("check_id"),
            "total_rows", "anomaly_or_null_count", "issue_detail"),
        value_distribution(orders, payments, reviews).groupBy("check_id").agg(
            F.sum("row_count").alias("total_rows"),
            F.lit(0).cast("bigint").alias("anomaly_or_null_count"),
            F.concat_ws("; ", F.sort_array(F.collect_list(F.concat_ws(
                "=", F.coalesce("value", F.lit("null")), F.col("row_count").cast("string")))))
            .alias("issue_detail")),
        time_inversions(orders).select("check_id", F.col("population_rows").alias("total_rows"),
                                       F.col("anomaly_count").alias("anomaly_or_null_count"),
                                       F.lit(None).cast("string").alias("issue_detail")),
        value_ranges(items, payments, products).select(
            "check_id", F.col("population_rows").alias("total_rows"),
            F.col("anomaly_count").alias("anomaly_or_null_count"),
            F.lit(None).cast("string").alias("issue_detail")),
        orphans(orders, customers, items, payments, reviews, products, t["category_translation"])
        .select("check_id", "total_rows", F.col("orphan_count").alias("anomaly_or_null_count"),
                F.lit(None).cast("string").alias("issue_detail")),
        multiplicity_histograms(items, payments, reviews).groupBy("check_id").agg(
            F.sum("order_count").alias("total_rows"),
            F.sum(F.when(F.col("rows_per_order") > 1, F.col("order_count")).otherwise(0))
            .alias("anomaly_or_null_count"),
            F.concat_ws("; ", F.sort_array(F.collect_list(F.concat_ws(
                "=", F.col("rows_per_order").cast("string"), F.col("order_count").cast("string")))))
            .alias("issue_detail")),
        multi_review_orders(reviews).select(
            F.lit("G4").alias("check_id"), F.col("orders_with_reviews").alias("total_rows"),
            F.col("multi_review_orders").alias("anomaly_or_null_count"),
            F.lit(None).cast("string").alias("issue_detail")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    info = spark.createDataFrame([(k,) + v for k, v in CHECK_INFO.items()],
                                 "check_id string, check_name string, severity string, "
                                 "handling_strategy string, affects_core_analysis string")
    return out.join(F.broadcast(info), "check_id").select(
        "check_id", "check_name", F.col("total_rows").cast("bigint"),
        F.col("anomaly_or_null_count").cast("bigint"),
        pct("anomaly_or_null_count", "total_rows").alias("anomaly_pct"),
        "issue_detail", "severity", "handling_strategy", "affects_core_analysis")


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
DQ_KEY_UNIQUENESS_SQL = """
SELECT 'A1' AS check_id, 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(*) AS total_rows,
       COUNT(DISTINCT order_id) AS distinct_values, COUNT(*) - COUNT(DISTINCT order_id) AS anomaly_count,
       ROUND(100.0 * (COUNT(*) - COUNT(DISTINCT order_id)) / COUNT(*), 2) AS anomaly_pct FROM shop_orders
UNION ALL SELECT 'A2', 'products', 'product_id', COUNT(*), COUNT(DISTINCT product_id), COUNT(*) - COUNT(DISTINCT product_id),
       ROUND(100.0 * (COUNT(*) - COUNT(DISTINCT product_id)) / COUNT(*), 2) FROM products
UNION ALL SELECT 'A3', 'sellers', 'seller_id', COUNT(*), COUNT(DISTINCT seller_id), COUNT(*) - COUNT(DISTINCT seller_id),
       ROUND(100.0 * (COUNT(*) - COUNT(DISTINCT seller_id)) / COUNT(*), 2) FROM sellers
UNION ALL SELECT 'A4', 'customers', 'customer_id', COUNT(*), COUNT(DISTINCT customer_id), COUNT(*) - COUNT(DISTINCT customer_id),
       ROUND(100.0 * (COUNT(*) - COUNT(DISTINCT customer_id)) / COUNT(*), 2) FROM customers
UNION ALL SELECT 'A5', 'customers', 'customer_unique_id', COUNT(*), COUNT(DISTINCT customer_unique_id),
       COUNT(*) - COUNT(DISTINCT customer_unique_id),
       ROUND(100.0 * (COUNT(*) - COUNT(DISTINCT customer_unique_id)) / COUNT(*), 2) FROM customers
UNION ALL SELECT 'A6', 'order_reviews', 'review_id', COUNT(*), COUNT(DISTINCT review_id), COUNT(*) - COUNT(DISTINCT review_id),
       ROUND(100.0 * (COUNT(*) - COUNT(DISTINCT review_id)) / COUNT(*), 2) FROM order_reviews"""

DQ_TIME_INVERSIONS_SQL = """
SELECT check_id, population_rows, anomaly_count,
       ROUND(100.0 * anomaly_count / NULLIF(population_rows, 0), 2) AS anomaly_pct FROM (
SELECT 'D1' AS check_id, COUNT(*) AS population_rows,
       COUNT(*) FILTER (WHERE order_purchase_timestamp > order_approved_at) AS anomaly_count
FROM shop_orders WHERE order_status = 'delivered' AND order_approved_at IS NOT NULL
UNION ALL SELECT 'D2', COUNT(*), COUNT(*) FILTER (WHERE order_approved_at > order_delivered_carrier_date)
FROM shop_orders WHERE order_status = 'delivered' AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
UNION ALL SELECT 'D3', COUNT(*), COUNT(*) FILTER (WHERE order_delivered_carrier_date > order_delivered_customer_date)
FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
UNION ALL SELECT 'D4', COUNT(*), COUNT(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp)
FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
UNION ALL SELECT 'D5', COUNT(*), COUNT(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp)
FROM shop_orders WHERE order_estimated_delivery_date IS NOT NULL)"""

DQ_ORPHANS_SQL = """
SELECT check_id, total_rows, orphan_count, ROUND(100.0 * orphan_count / NULLIF(total_rows, 0), 2) AS orphan_pct FROM (
SELECT 'F1' AS check_id, (SELECT COUNT(*) FROM shop_orders) AS total_rows,
       (SELECT COUNT(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)) AS orphan_count
UNION ALL SELECT 'F2', (SELECT COUNT(*) FROM order_items),
       (SELECT COUNT(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'F3', (SELECT COUNT(*) FROM order_payments),
       (SELECT COUNT(*) FROM order_payments p WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id))
UNION ALL SELECT 'F4', (SELECT COUNT(*) FROM order_reviews),
       (SELECT COUNT(*) FROM order_reviews r WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id))
UNION ALL SELECT 'F5', (SELECT COUNT(*) FROM order_items),
       (SELECT COUNT(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
UNION ALL SELECT 'F6', (SELECT COUNT(*) FROM products),
       (SELECT COUNT(*) FROM products p WHERE p.product_category_name IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)))"""

DQ_MULTIPLICITY_HISTOGRAMS_SQL = """
WITH g AS (
  SELECT 'G1' AS check_id, cnt AS rows_per_order, COUNT(*) AS order_count
  FROM (SELECT order_id, COUNT(*) AS cnt FROM order_items GROUP BY order_id) GROUP BY cnt
  UNION ALL SELECT 'G2', cnt, COUNT(*) FROM (SELECT order_id, COUNT(*) AS cnt FROM order_payments GROUP BY order_id) GROUP BY cnt
  UNION ALL SELECT 'G3', cnt, COUNT(*) FROM (SELECT order_id, COUNT(*) AS cnt FROM order_reviews GROUP BY order_id) GROUP BY cnt)
SELECT check_id, rows_per_order, order_count,
       ROUND(100.0 * order_count / SUM(order_count) OVER (PARTITION BY check_id), 2) AS share_pct FROM g"""

DQ_VALUE_DISTRIBUTION_SQL = """
WITH g AS (
  SELECT 'C1' AS check_id, order_status AS value, COUNT(*) AS row_count FROM shop_orders GROUP BY order_status
  UNION ALL SELECT 'C2', payment_type, COUNT(*) FROM order_payments GROUP BY payment_type
  UNION ALL SELECT 'C3', CAST(review_score AS VARCHAR), COUNT(*) FROM order_reviews
  WHERE review_score IS NOT NULL GROUP BY review_score)
SELECT check_id, value, row_count,
       ROUND(100.0 * row_count / SUM(row_count) OVER (PARTITION BY check_id), 2) AS share_pct FROM g"""
