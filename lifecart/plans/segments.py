"""RFM scores, value/lifecycle tiers, behaviour and experience labels, final segments.

Thresholds are exact nearest-rank percentiles found by histogram selection
(see :mod:`lifecart.operators.quantiles`), so no task holds all values of a
measure.  The resulting single row is broadcast to every task by a one-row
cross join, so segmentation is a single narrow pass over the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.functions.columns import (first_match, frequency_score, lifecycle_stage,
                                        monetary_score, recency_score, value_segment)
from lifecart.operators.grouping import share_of_total, unpivot_dimensions
from lifecart.operators.quantiles import nearest_rank_values
from lifecart.plans.shop_sql import with_shop_views

QUANTILES = (0.2, 0.4, 0.6, 0.8)


THRESHOLD_SCHEMA = ("customer_count bigint, r_p20 int, r_p40 int, r_p60 int, r_p80 int, "
                    "m_p20 decimal(20,2), m_p40 decimal(20,2), m_p60 decimal(20,2), "
                    "m_p80 decimal(20,2), aov_p20 decimal(20,2), aov_p80 decimal(20,2)")


def quantile_thresholds(base: DataFrame) -> DataFrame:
    """One row of nearest-rank 20/40/60/80 percentiles (nulls first, n counts every person).

    The values at the ranks come from exact histogram selection, so no task
    gathers all payment values.
    """
    specs = ([(f"r_p{int(q * 100)}", "recency_days", q, 0) for q in QUANTILES]
             + [(f"m_p{int(q * 100)}", "total_payment", q, 2) for q in QUANTILES]
             + [(f"aov_p{int(q * 100)}", "average_order_value", q, 2) for q in (0.2, 0.8)])
    count, values = nearest_rank_values(base, specs)
    return base.sparkSession.createDataFrame([(count, *[values[name] for name, *_ in specs])],
                                             THRESHOLD_SCHEMA)


def _with_thresholds(features: DataFrame, thresholds: DataFrame) -> DataFrame:
    return features.crossJoin(F.broadcast(thresholds.drop("customer_count")))


def rfm_scores(base: DataFrame, thresholds: DataFrame) -> DataFrame:
    t = _with_thresholds(base, thresholds)
    r = recency_score("recency_days", "r_p20", "r_p40", "r_p60", "r_p80")
    f = frequency_score("order_count")
    m = monetary_score("total_payment", "m_p20", "m_p40", "m_p60", "m_p80")
    return t.select("customer_unique_id", r.alias("r_score"), f.alias("f_score"),
                    m.alias("m_score")).withColumn(
        "rfm_score", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


def value_lifecycle(base: DataFrame, thresholds: DataFrame) -> DataFrame:
    t = _with_thresholds(base, thresholds)
    return t.select("customer_unique_id",
                    value_segment("total_payment", "m_p20", "m_p80").alias("value_segment"),
                    lifecycle_stage("recency_days", "order_count").alias("lifecycle_stage"))


def behavior_label(order_value, aov_p20, aov_p80, uses_installment, category_share, order_count):
    return first_match([
        (order_value >= aov_p80, "high_aov"),
        (uses_installment == 1, "installment_user"),
        (category_share >= 0.7, "category_focused"),
        (order_value <= aov_p20, "price_sensitive"),
        (order_count >= 2, "repeat_buyer"),
    ], "one_time_buyer")


def behavior_segment(features: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Behaviour label by priority: high_aov > installment_user > category_focused >
    price_sensitive > repeat_buyer > one_time_buyer (null comparisons are false)."""
    t = _with_thresholds(features, thresholds)
    label = behavior_label(F.col("average_order_value"), F.col("aov_p20"), F.col("aov_p80"),
                           F.col("any_installments"), F.col("_share_exact"), F.col("order_count"))
    return t.select("customer_unique_id", label.alias("behavior_segment"))


def experience_label(delayed_count, delayed_rate, avg_score):
    return first_match([
        ((delayed_count >= 1) & (avg_score <= 2), "service_recovery_needed"),
        (avg_score <= 2, "low_satisfaction"),
        ((delayed_rate >= 0.5) & (delayed_count >= 2), "frequent_delay"),
        (delayed_count >= 1, "delivery_delayed"),
    ], "delivery_normal")


def experience_segment(experience: DataFrame) -> DataFrame:
    """Experience label by priority over the rounded per-person rates and averages."""
    return experience.select("customer_unique_id", experience_label(
        F.col("delayed_order_count"), F.col("delayed_order_rate"),
        F.col("average_review_score")).alias("experience_segment"))


def final_segment_label(value, lifecycle, experience, order_count, recency):
    high = value == "high_value"
    return first_match([
        (experience == "service_recovery_needed", "fulfillment_damaged"),
        (high & lifecycle.isin("new_customer", "active_customer"), "high_value_active"),
        (high & (lifecycle == "at_risk"), "high_value_at_risk"),
        (high & (lifecycle == "churned"), "high_value_churned"),
        ((order_count >= 2) & (recency <= 180), "repeat_growth"),
        ((order_count == 1) & (recency <= 180), "one_time_not_repeated"),
        ((value == "low_value") & (lifecycle == "churned"), "low_value_silent"),
    ], "others")


def customer_segments(features: DataFrame, thresholds: DataFrame) -> DataFrame:
    """All segment labels and the final segment in one pass over the feature mart.

    Carries the measures later steps need (order count, recency, money, favourite
    category) so no re-join with the feature mart is required.
    """
    t = _with_thresholds(features, thresholds)
    value = value_segment("total_payment", "m_p20", "m_p80")
    life = lifecycle_stage("recency_days", "order_count")
    behavior = behavior_label(F.col("average_order_value"), F.col("aov_p20"), F.col("aov_p80"),
                              F.col("any_installments"), F.col("_share_exact"),
                              F.col("order_count"))
    exp = experience_label(F.col("delayed_order_count"), F.col("delayed_order_rate"),
                           F.col("average_review_score"))
    rfm = (recency_score("recency_days", "r_p20", "r_p40", "r_p60", "r_p80") * 100
           + frequency_score("order_count") * 10
           + monetary_score("total_payment", "m_p20", "m_p40", "m_p60", "m_p80")).cast("int")
    s = t.select("*", value.alias("value_segment"), life.alias("lifecycle_stage"),
                 behavior.alias("behavior_segment"), exp.alias("experience_segment"),
                 rfm.alias("rfm_score"))
    return s.withColumn("final_segment", final_segment_label(
        F.col("value_segment"), F.col("lifecycle_stage"), F.col("experience_segment"),
        F.col("order_count"), F.col("recency_days")))


SEGMENT_COLUMNS = ("customer_unique_id", "value_segment", "lifecycle_stage", "behavior_segment",
                   "experience_segment", "rfm_score", "final_segment")

SEGMENT_DIMENSIONS = ("value_segment", "lifecycle_stage", "behavior_segment",
                      "experience_segment", "final_segment")


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customer count and share per label of each of the five segment dimensions."""
    long = unpivot_dimensions(segments, [(d, F.col(d)) for d in SEGMENT_DIMENSIONS], carry=[])
    counts = long.groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("customer_count"))
    return share_of_total(counts, "customer_count", "share_pct", 2, partition=["dimension"])


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
QUANTILE_THRESHOLDS_SQL = with_shop_views("SELECT * FROM thresholds")

RFM_SCORES_SQL = with_shop_views("""
SELECT customer_unique_id, rfm_score // 100 AS r_score, (rfm_score // 10) % 10 AS f_score,
       rfm_score % 10 AS m_score, rfm_score FROM segments""")

VALUE_LIFECYCLE_SEGMENTS_SQL = with_shop_views("""
SELECT customer_unique_id, value_segment, lifecycle_stage FROM segments""")

BEHAVIOR_SEGMENT_SQL = with_shop_views("SELECT customer_unique_id, behavior_segment FROM segments")

EXPERIENCE_SEGMENT_SQL = with_shop_views("SELECT customer_unique_id, experience_segment FROM segments")

CUSTOMER_SEGMENTS_SQL = with_shop_views("""
SELECT customer_unique_id, value_segment, lifecycle_stage, behavior_segment, experience_segment,
       rfm_score, final_segment FROM final_segments""")

SEGMENT_DISTRIBUTION_SQL = with_shop_views("""
SELECT dimension, label, COUNT(*) AS customer_count,
       ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY dimension), 2) AS share_pct
FROM (UNPIVOT (SELECT value_segment, lifecycle_stage, behavior_segment, experience_segment,
                      final_segment FROM final_segments)
      ON value_segment, lifecycle_stage, behavior_segment, experience_segment, final_segment
      INTO NAME dimension VALUE label)
GROUP BY dimension, label""")
