"""Reporting tables: segment summaries and dashboard, headline metrics, high-value churn
list and profile, buyer-type comparison, payment histogram and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecart.functions.columns import mean_exact, pct
from lifecart.operators.quantiles import interpolated_percentiles
from lifecart.plans.shop_sql import with_shop_views

_DEC = "decimal(24,4)"


#: How each public table is ordered when it is written.
PUBLIC_ORDER = {
    "segment_dashboard": ["segment"],
    "cohort_export": ["cohort_month", "month_index"],
    "delivery_two_grain": ["grain", "dim_value"],
    "category_performance": ["main_category"],
    "campaign_summary": ["reason_code", "campaign_priority"],
    "customer_overview_metrics": [],
}


def segment_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("final_segment", "value_segment", "lifecycle_stage").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.round(F.sum("total_payment"), 2).cast("decimal(30,2)").alias("total_payment"),
        mean_exact("average_order_value", 2).alias("avg_aov"))


def segment_dashboard(summary: DataFrame, base: DataFrame) -> DataFrame:
    """Per final segment: customers, payment share and customer-weighted AOV."""
    all_pay = base.agg(F.round(F.sum("total_payment"), 2).alias("_all"))
    g = summary.groupBy("final_segment").agg(
        F.sum("customer_count").alias("customer_count"),
        F.sum("total_payment").alias("_pay"),
        F.sum(F.col("avg_aov").cast(_DEC) * F.col("customer_count")).alias("_w"))
    return g.crossJoin(F.broadcast(all_pay)).select(
        F.col("final_segment").alias("segment"), F.col("customer_count").cast("bigint"),
        pct("_pay", "_all").alias("payment_share"),
        F.round(F.try_divide(F.col("_w").cast(_DEC), F.col("customer_count").cast(_DEC)), 2)
        .cast("double").alias("average_order_value"))


def overview_metrics(base: DataFrame, segments: DataFrame, orders: DataFrame) -> DataFrame:
    """Eight headline metrics as (ord, metric, value) from one aggregate per input."""
    p = base.agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.sum("total_payment"), 2).alias("pay"),
        F.round(F.try_divide(F.sum(F.col("average_order_value").cast(_DEC)),
                             F.count("average_order_value").cast(_DEC)), 2).alias("aov"),
        F.count_if(F.col("order_count") == 1).alias("one"),
        F.count_if(F.col("order_count") >= 2).alias("rep"))
    s = segments.agg(
        F.count_if(F.col("value_segment") == "high_value").alias("hv"),
        F.count_if((F.col("value_segment") == "high_value")
                   & (F.col("lifecycle_stage") == "churned")).alias("hvc"))
    o = orders.agg(F.count_if(F.col("order_status") == "delivered").alias("valid"))
    row = p.crossJoin(s).crossJoin(o)
    def metric(i, name, value):
        return F.struct(F.lit(i).alias("ord"), F.lit(name).alias("metric"),
                        value.cast("double").alias("value"))
    metrics = F.array(
        metric(1, "total_customers", F.col("n")),
        metric(2, "valid_delivered_orders", F.col("valid")),
        metric(3, "total_payment_brl", F.col("pay")),
        metric(4, "average_order_value_brl", F.col("aov")),
        metric(5, "one_time_buyer_pct", pct("one", "n")),
        metric(6, "repeat_buyer_pct", pct("rep", "n")),
        metric(7, "high_value_customers", F.col("hv")),
        metric(8, "high_value_churned_customers", F.col("hvc")))
    return row.select(F.inline(metrics)).select(F.col("ord").cast("int"), "metric", "value")


def high_value_churned_list(segments: DataFrame) -> DataFrame:
    """High-value churned persons with profile columns and their shares of persons and payment."""
    totals = segments.agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_payment").alias("_pay"),
        F.count_if((F.col("value_segment") == "high_value")
                   & (F.col("lifecycle_stage") == "churned")).alias("_ln"),
        F.sum(F.when((F.col("value_segment") == "high_value")
                     & (F.col("lifecycle_stage") == "churned"), F.col("total_payment")))
        .alias("_lpay"))
    hv = segments.where((F.col("value_segment") == "high_value")
                        & (F.col("lifecycle_stage") == "churned"))
    return hv.crossJoin(F.broadcast(totals)).select(
        "customer_unique_id", "first_purchase_date", "last_purchase_date", "recency_days",
        "order_count", "total_payment", "average_order_value", "favorite_category",
        F.col("customer_state").alias("latest_state"), "average_review_score",
        "delayed_order_rate",
        pct("_ln", "_n").alias("customer_share_pct"), pct("_lpay", "_pay").alias("payment_share_pct"))


def high_value_churned_profile(churned: DataFrame) -> DataFrame:
    summary = churned.agg(
        F.count(F.lit(1)).cast("double").alias("customers"),
        F.round(F.sum("total_payment"), 2).cast("double").alias("total_payment"),
        mean_exact("total_payment", 2).alias("avg_total_payment"),
        mean_exact("recency_days", 2).alias("avg_recency_days"),
        mean_exact("average_review_score", 2).alias("avg_review_score"))
    srows = summary.select(F.inline(F.array(*[
        F.struct(F.lit("summary").alias("kind"), F.lit(c).alias("label"),
                 F.col(c).cast("double").alias("value"), F.lit(None).cast("int").alias("rank"))
        for c in ("customers", "total_payment", "avg_total_payment", "avg_recency_days",
                  "avg_review_score")])))

    def top(kind: str, column: str) -> DataFrame:
        counts = (churned.where(F.col(column).isNotNull()).groupBy(column)
                  .agg(F.count(F.lit(1)).alias("n")))
        w = Window.orderBy(F.col("n").desc(), F.col(column).asc())
        return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                .where(F.col("rank") <= 5)
                .select(F.lit(kind).alias("kind"), F.col(column).alias("label"),
                        F.col("n").cast("double").alias("value"), "rank"))

    return srows.unionByName(top("category", "favorite_category")).unionByName(
        top("state", "latest_state"))


def one_time_vs_repeat(features: DataFrame) -> DataFrame:
    return features.groupBy(
        F.when(F.col("order_count") >= 2, "repeat").otherwise("one_time").alias("buyer_type")).agg(
        F.count(F.lit(1)).alias("customers"),
        mean_exact("total_payment", 2).alias("avg_total_payment"),
        mean_exact("average_order_value", 2).alias("avg_order_value"),
        mean_exact("average_review_score", 2).alias("avg_review_score"),
        mean_exact("average_delivery_days", 2).alias("avg_delivery_days"))


def payment_histogram(base: DataFrame, bins: int = 60) -> DataFrame:
    """60 equal-width bins of per-person total payment clipped at the interpolated p99."""
    paid = base.where(F.col("total_payment").isNotNull()).select("total_payment")
    # exact interpolated percentiles by histogram selection; q = 0 is the minimum
    p20, p80, p99, lo = interpolated_percentiles(paid, "total_payment", (0.2, 0.8, 0.99, 0.0), 2)
    stats = base.sparkSession.createDataFrame([(p20, p80, p99, lo)],
                                              "p20 double, p80 double, p99 double, lo double")
    v = paid.select(F.col("total_payment").cast("double").alias("v"))
    width = (F.col("p99") - F.col("lo")) / bins
    clipped = v.crossJoin(F.broadcast(stats)).select(
        F.when(F.col("p99") <= F.col("lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.least("v", "p99") - F.col("lo")) / width), F.lit(bins - 1)))
        .cast("int").alias("bin"))
    counts = clipped.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("lo") + F.col("bin") * width).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_high"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), "p20", "p80")


def approx_monthly_active(orders: DataFrame, customers: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Orders and HyperLogLog++ estimate of distinct persons per purchase month."""
    o = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    return o.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month")) \
        .agg(F.count(F.lit(1)).alias("orders"),
             F.approx_count_distinct("customer_unique_id", rsd).alias("approx_persons"))


def approx_payment_quantiles(payments: DataFrame, qs=(0.25, 0.5, 0.75, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna sketch quantiles of payment value per type (rank error ~1/accuracy)."""
    p = payments.where(F.col("payment_value").isNotNull())
    g = p.groupBy("payment_type").agg(
        F.percentile_approx(F.col("payment_value").cast("double"), list(qs), accuracy).alias("vals"),
        F.count(F.lit(1)).alias("n"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return g.select("payment_type", "n", F.posexplode("vals").alias("i", "value")).select(
        "payment_type", F.element_at(qarr, F.col("i") + 1).alias("q"),
        F.col("value").cast("double"), "n")


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
SEGMENT_SUMMARY_SQL = with_shop_views("""
SELECT final_segment, value_segment, lifecycle_stage, COUNT(*) AS customer_count,
       SUM(total_payment) AS total_payment, ROUND(AVG(average_order_value), 2) AS avg_aov
FROM final_segments GROUP BY 1, 2, 3""")

ONE_TIME_VS_REPEAT_SQL = with_shop_views("""
SELECT CASE WHEN b.order_count >= 2 THEN 'repeat' ELSE 'one_time' END AS buyer_type, COUNT(*) AS customers,
       ROUND(AVG(b.total_payment), 2) AS avg_total_payment, ROUND(AVG(b.average_order_value), 2) AS avg_order_value,
       ROUND(AVG(x.average_review_score), 2) AS avg_review_score,
       ROUND(AVG(x.average_delivery_days), 2) AS avg_delivery_days
FROM base b LEFT JOIN experience x ON b.customer_unique_id = x.customer_unique_id GROUP BY 1""")
