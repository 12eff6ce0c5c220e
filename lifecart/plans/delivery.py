"""Delivery-experience study: the order sample, grouped comparisons and the
statistics (chi-square, rank-sum, adjusted logit).

Every statistic is reduced on Spark to a bounded summary - four cell counts,
one row per distinct score, or a k x k matrix - before any arithmetic runs
on the driver.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifecart.functions.columns import (DELAY_BUCKETS, day_diff, delay_bucket, delayed_flag,
                                        low_score_flag, mean_exact, pct, position_in)
from lifecart.functions.stats import chi_square_2x2, normal_two_sided_p
from lifecart.operators.glm import Z_95, fit_logistic
from lifecart.plans.shop_sql import with_shop_views


def delivery_sample(order_mart: DataFrame, value_tiers: DataFrame) -> DataFrame:
    """Delivered orders with known delivered/estimated times and a review score."""
    o = (order_mart.where((F.col("order_status") == "delivered") & F.col("is_delayed").isNotNull()
                          & F.col("review_score").isNotNull())
         .join(value_tiers.where(F.col("value_segment") == "high_value")
               .select("customer_unique_id", F.lit(1).alias("_hv")), "customer_unique_id", "left"))
    return o.select(
        "order_id", "customer_unique_id", "customer_state", "main_category", "delivery_days",
        "delay_days", "is_delayed", delay_bucket("is_delayed", "delay_days").alias("delay_bucket"),
        "review_score", "is_low_score",
        "item_amount", F.coalesce(F.col("_hv"), F.lit(0)).alias("is_high_value_customer"))


def core_comparison(sample: DataFrame) -> DataFrame:
    on = F.col("is_delayed") == 0
    late = F.col("is_delayed") == 1
    a = sample.agg(
        F.count_if(on).alias("on_time_orders"), F.count_if(late).alias("delayed_orders"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(on, F.col("review_score"))).alias("_s0"),
        F.sum(F.when(late, F.col("review_score"))).alias("_s1"),
        F.count_if(on & (F.col("is_low_score") == 1)).alias("_l0"),
        F.count_if(late & (F.col("is_low_score") == 1)).alias("_l1"))
    dec = "decimal(20,0)"
    m0 = F.try_divide(F.col("_s0").cast(dec), F.col("on_time_orders").cast(dec))
    m1 = F.try_divide(F.col("_s1").cast(dec), F.col("delayed_orders").cast(dec))
    return a.select(
        "on_time_orders", "delayed_orders",
        pct("delayed_orders", "_n").alias("delay_rate_pct"),
        F.round(m0, 2).cast("double").alias("on_time_avg_score"),
        F.round(m1, 2).cast("double").alias("delayed_avg_score"),
        F.round(m0 - m1, 2).cast("double").alias("score_diff"),
        F.round(F.try_divide((m0 - m1) * 100, m0), 2).cast("double").alias("score_drop_pct"),
        pct("_l0", "on_time_orders").alias("on_time_low_score_pct"),
        pct("_l1", "delayed_orders").alias("delayed_low_score_pct"))


def by_bucket(sample: DataFrame) -> DataFrame:
    return sample.groupBy("delay_bucket").agg(
        F.count(F.lit(1)).alias("order_count"),
        mean_exact("review_score", 2).alias("avg_score"),
        pct(F.sum("is_low_score"), F.count(F.lit(1))).alias("low_score_pct")).select(
        "delay_bucket", position_in("delay_bucket", DELAY_BUCKETS).alias("bucket_rank"),
        "order_count", "avg_score", "low_score_pct")


def _rate_by(sample: DataFrame, key: str, min_orders: int) -> DataFrame:
    return (sample.groupBy(key).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("is_delayed").cast("bigint").alias("delayed_orders"),
        mean_exact("review_score", 2).alias("avg_score"))
        .where(F.col("order_count") >= min_orders)
        .select(key, "order_count", "delayed_orders",
                pct("delayed_orders", "order_count").alias("delay_rate_pct"), "avg_score"))


def by_state(sample: DataFrame, min_orders: int = 100) -> DataFrame:
    return _rate_by(sample, "customer_state", min_orders)


def by_category(sample: DataFrame, min_orders: int = 100) -> DataFrame:
    return _rate_by(sample.where(F.col("main_category").isNotNull()), "main_category", min_orders)


def top_category_delay(sample: DataFrame, k: int = 15, min_orders: int = 100) -> DataFrame:
    """The k categories with the highest (rounded) delay rate; a top-k report by design."""
    cats = by_category(sample, min_orders)
    w = Window.orderBy(F.col("delay_rate_pct").desc(), F.col("main_category").asc())
    return (cats.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("main_category", "order_count", "delay_rate_pct", "rank"))


def high_value_comparison(sample: DataFrame) -> DataFrame:
    return sample.groupBy("is_high_value_customer", "is_delayed").agg(
        F.count(F.lit(1)).alias("order_count"), mean_exact("review_score", 2).alias("avg_score"))


def contingency(sample: DataFrame) -> DataFrame:
    return sample.groupBy("is_delayed").agg(
        F.count_if(F.col("is_low_score") == 1).alias("low_score_orders"),
        F.count_if(F.col("is_low_score") == 0).alias("normal_score_orders"),
        F.count(F.lit(1)).alias("total"))


def _cells(sample: DataFrame) -> tuple[int, int, int, int]:
    r = sample.agg(
        F.count_if((F.col("is_delayed") == 1) & (F.col("is_low_score") == 1)).alias("a"),
        F.count_if((F.col("is_delayed") == 1) & (F.col("is_low_score") == 0)).alias("b"),
        F.count_if((F.col("is_delayed") == 0) & (F.col("is_low_score") == 1)).alias("c"),
        F.count_if((F.col("is_delayed") == 0) & (F.col("is_low_score") == 0)).alias("d")).first()
    return int(r["a"]), int(r["b"]), int(r["c"]), int(r["d"])


def chi_square_stats(sample: DataFrame) -> dict:
    a, b, c, d = _cells(sample)
    stat, p, n = chi_square_2x2(a, b, c, d, yates=True)
    return {"chi2": None if stat is None else round(stat, 2), "p_value": p, "dof": 1,
            "cramers_v": None if stat is None else round(math.sqrt(stat / n), 4), "n": n,
            "_chi2_raw": stat}


def chi_square(spark: SparkSession, sample: DataFrame) -> DataFrame:
    s = chi_square_stats(sample)
    return spark.createDataFrame([(s["chi2"], s["p_value"], 1, s["cramers_v"], s["n"])],
                                 "chi2 double, p_value double, dof int, cramers_v double, n bigint")


def rank_sum_stats(sample: DataFrame, value: str = "review_score") -> dict:
    """Mann-Whitney U of the on-time group with mid-ranks, tie-corrected normal p-value.

    Works on the table of distinct values with per-group counts: ranks follow
    from cumulative counts over the distinct values (bounded by the value domain,
    here five scores), so no row-level sort is needed.
    """
    per = (sample.where(F.col(value).isNotNull() & F.col("is_delayed").isNotNull())
           .groupBy(value).agg(F.count_if(F.col("is_delayed") == 0).alias("n0"),
                               F.count_if(F.col("is_delayed") == 1).alias("n1")))
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per.withColumn("t", F.col("n0") + F.col("n1")).withColumn(
        "below", F.coalesce(F.sum("t").over(w), F.lit(0)))
    r = ranked.agg(
        F.sum(F.col("n0") * (F.col("below") + (F.col("t") + 1) / 2.0)).alias("r0"),
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"),
        F.sum(F.pow("t", F.lit(3)) - F.col("t")).alias("ties")).first()
    n0, n1 = int(r["n0"] or 0), int(r["n1"] or 0)
    if n0 == 0 or n1 == 0:
        return {"u_statistic": None, "p_value": None, "n_on_time": n0, "n_delayed": n1}
    u = float(r["r0"]) - n0 * (n0 + 1) / 2.0
    big_n = n0 + n1
    mean = n0 * n1 / 2.0
    var = n0 * n1 / 12.0 * ((big_n + 1) - float(r["ties"]) / (big_n * (big_n - 1)))
    if var <= 0:
        p = None
    else:
        z = (abs(u - mean) - 0.5) / math.sqrt(var)
        p = min(1.0, normal_two_sided_p(max(z, 0.0)) if z > 0 else 1.0)
    return {"u_statistic": u, "p_value": p, "n_on_time": n0, "n_delayed": n1}


def rank_sum_test(spark: SparkSession, sample: DataFrame) -> DataFrame:
    s = rank_sum_stats(sample)
    return spark.createDataFrame(
        [(s["u_statistic"], s["p_value"], s["n_on_time"], s["n_delayed"])],
        "u_statistic double, p_value double, n_on_time bigint, n_delayed bigint")


def logit_fit(sample: DataFrame):
    data = (sample.where(F.col("item_amount").isNotNull())
            .select("is_low_score", "is_delayed",
                    F.log1p(F.col("item_amount").cast("double")).alias("log_item_amount"),
                    "customer_state",
                    F.coalesce("main_category", F.lit("unknown")).alias("main_category")))
    return fit_logistic(data, "is_low_score", ["is_delayed", "log_item_amount"],
                        ["customer_state", "main_category"])


def logit_model(spark: SparkSession, sample: DataFrame) -> DataFrame:
    fit = logit_fit(sample)
    row = {r["term"]: r for r in fit.rows()}["is_delayed"]
    return spark.createDataFrame(
        [(fit.n_obs, round(row["odds_ratio"], 3), round(row["ci_low"], 3), round(row["ci_high"], 3),
          row["p_value"], round(fit.pseudo_r2, 4))],
        "n_obs bigint, delay_odds_ratio double, delay_or_ci_low double, delay_or_ci_high double, "
        "delay_p_value double, pseudo_r_squared double")


def statistics_summary(spark: SparkSession, sample: DataFrame) -> DataFrame:
    """Long metric table: core comparison, chi-square, rank-sum, logit and a conclusion."""
    # four summaries read the sample: build it once
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        core = core_comparison(sample).first().asDict()
        chi = chi_square_stats(sample)
        mw = rank_sum_stats(sample)
        fit = logit_fit(sample)
    finally:
        sample.unpersist()
    d = {r["term"]: r for r in fit.rows()}["is_delayed"]
    rows = [(k, core[k]) for k in ("on_time_orders", "delayed_orders", "delay_rate_pct",
                                   "on_time_avg_score", "delayed_avg_score", "score_diff",
                                   "score_drop_pct", "on_time_low_score_pct",
                                   "delayed_low_score_pct")]
    rows += [("chi_square_yates", chi["chi2"]), ("chi_square_p_value", chi["p_value"]),
             ("cramers_v", chi["cramers_v"]), ("mann_whitney_u", mw["u_statistic"]),
             ("mann_whitney_p_value", mw["p_value"]), ("logit_n_obs", fit.n_obs),
             ("delay_odds_ratio", round(d["odds_ratio"], 3)),
             ("delay_or_ci_low", round(d["ci_low"], 3)), ("delay_or_ci_high", round(d["ci_high"], 3)),
             ("delay_p_value", d["p_value"]), ("pseudo_r_squared", round(fit.pseudo_r2, 4))]
    significant = (chi["p_value"] is not None and chi["p_value"] < 0.05
                   and d["p_value"] < 0.05 and d["odds_ratio"] > 1)
    out = [(i + 1, k, None if v is None else float(v), None) for i, (k, v) in enumerate(rows)]
    out.append((len(out) + 1, "conclusion", None,
                "delay is associated with low review scores" if significant
                else "no significant association between delay and low scores"))
    return spark.createDataFrame(out, "ord int, metric string, value double, note string")


def two_grain(sample: DataFrame) -> DataFrame:
    """Bucket and state grains in one grouped pass (GROUPING SETS)."""
    g = sample.groupBy(F.col("delay_bucket"), F.col("customer_state")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_delayed").alias("_d"),
        F.sum("review_score").alias("_s"), F.count("review_score").alias("_c"))
    # roll the fine groups up to each grain (the fine table is bounded by buckets x states)
    def grain(name: str, key: str) -> DataFrame:
        return g.groupBy(key).agg(F.sum("orders").alias("orders"), F.sum("_d").alias("_d"),
                                  F.sum("_s").alias("_s"), F.sum("_c").alias("_c")).select(
            F.lit(name).alias("grain"), F.col(key).alias("dim_value"),
            F.col("orders").cast("bigint"), pct("_d", "orders").alias("delay_rate_pct"),
            F.round(F.try_divide(F.col("_s").cast("decimal(24,4)"), F.col("_c").cast("decimal(24,4)")), 2)
            .cast("double").alias("avg_score"))
    return grain("delay_bucket", "delay_bucket").unionByName(grain("state", "customer_state"))


def category_performance(order_mart: DataFrame) -> DataFrame:
    d = order_mart.where((F.col("order_status") == "delivered") & F.col("main_category").isNotNull())
    return d.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.round(F.sum("payment_amount"), 2).cast("decimal(30,2)").alias("revenue"),
        mean_exact("review_score", 2).alias("avg_score"),
        pct(F.sum("is_delayed"), F.count("is_delayed")).alias("delay_rate_pct"))


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
DELIVERY_SAMPLE_SQL = with_shop_views("""
SELECT order_id, customer_unique_id, customer_state, main_category, delivery_days, delay_days,
       is_delayed, delay_bucket, review_score, is_low_score, item_amount, is_high_value_customer
FROM sample_b""")

DELIVERY_CORE_COMPARISON_SQL = with_shop_views("""
SELECT COUNT(*) FILTER (WHERE is_delayed = 0) AS on_time_orders,
       COUNT(*) FILTER (WHERE is_delayed = 1) AS delayed_orders,
       ROUND(100.0 * COUNT(*) FILTER (WHERE is_delayed = 1) / COUNT(*), 2) AS delay_rate_pct,
       ROUND(AVG(review_score) FILTER (WHERE is_delayed = 0), 2) AS on_time_avg_score,
       ROUND(AVG(review_score) FILTER (WHERE is_delayed = 1), 2) AS delayed_avg_score,
       ROUND(AVG(review_score) FILTER (WHERE is_delayed = 0) - AVG(review_score) FILTER (WHERE is_delayed = 1), 2) AS score_diff,
       ROUND(100.0 * (AVG(review_score) FILTER (WHERE is_delayed = 0) - AVG(review_score) FILTER (WHERE is_delayed = 1))
             / AVG(review_score) FILTER (WHERE is_delayed = 0), 2) AS score_drop_pct,
       ROUND(100.0 * COUNT(*) FILTER (WHERE is_delayed = 0 AND is_low_score = 1) / COUNT(*) FILTER (WHERE is_delayed = 0), 2) AS on_time_low_score_pct,
       ROUND(100.0 * COUNT(*) FILTER (WHERE is_delayed = 1 AND is_low_score = 1) / COUNT(*) FILTER (WHERE is_delayed = 1), 2) AS delayed_low_score_pct
FROM sample_b""")

DELIVERY_BY_BUCKET_SQL = with_shop_views("""
SELECT delay_bucket,
       CAST(list_position(['on_time', 'delay_1_3', 'delay_4_7', 'delay_8_14', 'delay_15_plus'], delay_bucket) AS INTEGER) AS bucket_rank,
       COUNT(*) AS order_count, ROUND(AVG(review_score), 2) AS avg_score,
       ROUND(100.0 * SUM(is_low_score) / COUNT(*), 2) AS low_score_pct
FROM sample_b GROUP BY delay_bucket""")

DELIVERY_BY_STATE_SQL = with_shop_views("""
SELECT customer_state, COUNT(*) AS order_count, SUM(is_delayed) AS delayed_orders,
       ROUND(100.0 * SUM(is_delayed) / COUNT(*), 2) AS delay_rate_pct, ROUND(AVG(review_score), 2) AS avg_score
FROM sample_b GROUP BY customer_state HAVING COUNT(*) >= 100""")

DELIVERY_BY_CATEGORY_SQL = with_shop_views("""
SELECT main_category, COUNT(*) AS order_count, SUM(is_delayed) AS delayed_orders,
       ROUND(100.0 * SUM(is_delayed) / COUNT(*), 2) AS delay_rate_pct, ROUND(AVG(review_score), 2) AS avg_score
FROM sample_b WHERE main_category IS NOT NULL GROUP BY main_category HAVING COUNT(*) >= 100""")

DELIVERY_CONTINGENCY_SQL = with_shop_views("""
SELECT is_delayed, COUNT(*) FILTER (WHERE is_low_score = 1) AS low_score_orders,
       COUNT(*) FILTER (WHERE is_low_score = 0) AS normal_score_orders, COUNT(*) AS total
FROM sample_b GROUP BY is_delayed""")

DELIVERY_HIGH_VALUE_COMPARISON_SQL = with_shop_views("""
SELECT is_high_value_customer, is_delayed, COUNT(*) AS order_count, ROUND(AVG(review_score), 2) AS avg_score
FROM sample_b GROUP BY 1, 2""")

DELIVERY_TWO_GRAIN_SQL = with_shop_views("""
SELECT 'delay_bucket' AS grain, delay_bucket AS dim_value, COUNT(*) AS orders,
       ROUND(100.0 * SUM(is_delayed) / COUNT(*), 2) AS delay_rate_pct, ROUND(AVG(review_score), 2) AS avg_score
FROM sample_b GROUP BY delay_bucket
UNION ALL
SELECT 'state', customer_state, COUNT(*), ROUND(100.0 * SUM(is_delayed) / COUNT(*), 2), ROUND(AVG(review_score), 2)
FROM sample_b GROUP BY customer_state""")

CATEGORY_PERFORMANCE_SQL = with_shop_views("""
SELECT ia.main_category, COUNT(*) AS delivered_orders, SUM(pa.payment_amount) AS revenue,
       ROUND(AVG(ra.review_score), 2) AS avg_score,
       ROUND(100.0 * SUM(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END)
             FILTER (WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL)
             / NULLIF(COUNT(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL
                                        AND o.order_estimated_delivery_date IS NOT NULL), 0), 2) AS delay_rate_pct
FROM shop_orders o JOIN item_agg ia ON o.order_id = ia.order_id
LEFT JOIN payment_agg pa ON o.order_id = pa.order_id LEFT JOIN review_agg ra ON o.order_id = ra.order_id
WHERE o.order_status = 'delivered' AND ia.main_category IS NOT NULL GROUP BY ia.main_category""")
