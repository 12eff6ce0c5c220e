"""Rule-based campaign targeting, send schedule, per-rule samples and summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.functions.columns import first_match, lookup, pct, position_in
from lifecart.operators.grouping import winner_per_group
from lifecart.plans.shop_sql import with_shop_views

# Campaign reasons in priority order (first true rule wins).
REASONS = ("SERVICE_RECOVERY", "WINBACK_HIGH_VALUE", "SECOND_PURCHASE", "RETAIN_AT_RISK",
           "VIP_ENGAGE", "CATEGORY_PROMO")

PRIORITY = {"SERVICE_RECOVERY": "high", "WINBACK_HIGH_VALUE": "high", "SECOND_PURCHASE": "high",
            "RETAIN_AT_RISK": "high", "VIP_ENGAGE": "medium_high", "CATEGORY_PROMO": "medium"}

ACTION = {
    "SERVICE_RECOVERY": "apologise for the delivery problem and offer a service voucher",
    "WINBACK_HIGH_VALUE": "send a personal win-back offer",
    "SECOND_PURCHASE": "invite a second purchase with a time-limited coupon",
    "RETAIN_AT_RISK": "send a loyalty reminder before the customer lapses",
    "VIP_ENGAGE": "offer early access and member benefits",
    "CATEGORY_PROMO": "recommend new items from the favourite category",
}

CHANNEL = {"SERVICE_RECOVERY": "customer_service_call", "WINBACK_HIGH_VALUE": "email_and_sms",
           "SECOND_PURCHASE": "email", "RETAIN_AT_RISK": "app_push",
           "VIP_ENGAGE": "email", "CATEGORY_PROMO": "app_push"}

# Days after the analysis date on which each reason's message is scheduled.
SEND_OFFSET_DAYS = {"SERVICE_RECOVERY": 1, "WINBACK_HIGH_VALUE": 3, "RETAIN_AT_RISK": 5,
                    "SECOND_PURCHASE": 7, "VIP_ENGAGE": 10, "CATEGORY_PROMO": 14}

TARGET_COLUMNS = ("customer_unique_id", "value_segment", "lifecycle_stage", "behavior_segment",
                  "experience_segment", "favorite_category", "order_count", "total_payment",
                  "average_order_value", "recency_days", "reason_code", "campaign_priority",
                  "recommended_action", "recommended_channel")


def reason_code(segments: DataFrame):
    high = F.col("value_segment") == "high_value"
    life = F.col("lifecycle_stage")
    return first_match([
        (F.col("experience_segment") == "service_recovery_needed", "SERVICE_RECOVERY"),
        (high & (life == "churned"), "WINBACK_HIGH_VALUE"),
        ((F.col("order_count") == 1) & F.col("recency_days").between(14, 180), "SECOND_PURCHASE"),
        (high & (life == "at_risk"), "RETAIN_AT_RISK"),
        (high & life.isin("new_customer", "active_customer"), "VIP_ENGAGE"),
        (F.col("behavior_segment") == "category_focused", "CATEGORY_PROMO"),
    ])


def campaign_targets(segments: DataFrame) -> DataFrame:
    """One row per person hit by a rule (segments already carry the feature columns)."""
    hit = segments.withColumn("reason_code", reason_code(segments)).where(
        F.col("reason_code").isNotNull())
    return hit.select(
        "customer_unique_id", "value_segment", "lifecycle_stage", "behavior_segment",
        "experience_segment", "favorite_category", "order_count", "total_payment",
        "average_order_value", "recency_days", "reason_code",
        lookup("reason_code", PRIORITY).alias("campaign_priority"),
        lookup("reason_code", ACTION).alias("recommended_action"),
        lookup("reason_code", CHANNEL).alias("recommended_channel"))


def campaign_schedule(targets: DataFrame, dates: DataFrame) -> DataFrame:
    t = targets.crossJoin(F.broadcast(dates.select("analysis_date")))
    return t.select(
        "customer_unique_id", "reason_code", "campaign_priority", "recommended_channel",
        "total_payment",
        F.date_add("analysis_date", lookup("reason_code", SEND_OFFSET_DAYS)).alias("send_date"),
        F.lit("SIMULATED").alias("status"))


def reasons(segments: DataFrame) -> DataFrame:
    """(customer_unique_id, reason_code) of everyone whom a rule hits."""
    return campaign_targets(segments).select("customer_unique_id", "reason_code")


def campaign_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Who is on one list only, or on both for different reasons."""
    old, new = F.col("old_reason"), F.col("new_reason")
    change = F.when(old.isNull(), "new").when(new.isNull(), "gone").otherwise("changed")
    both = earlier.withColumnRenamed("reason_code", "old_reason").join(
        current.withColumnRenamed("reason_code", "new_reason"), "customer_unique_id", "full")
    return both.where(~old.eqNullSafe(new)).select("customer_unique_id", change.alias("change"), "old_reason", "new_reason")


def with_changes(earlier: DataFrame, changes: DataFrame) -> DataFrame:
    """The list that a contact system holds after it has taken in the changes."""
    kept = earlier.join(changes, "customer_unique_id", "left_anti")
    return kept.union(changes.where("change != 'gone'").select("customer_unique_id", "new_reason"))


def sample_per_rule(targets: DataFrame) -> DataFrame:
    """The target with the smallest customer id per reason, in rule order."""
    first = winner_per_group(targets, ["reason_code"], [F.col("customer_unique_id").asc()])
    return first.select(position_in("reason_code", REASONS).alias("rule_rank"), "reason_code",
                        "customer_unique_id", "campaign_priority", "total_payment", "recency_days")


def campaign_summary(targets: DataFrame) -> DataFrame:
    g = targets.groupBy("reason_code", "campaign_priority").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.round(F.sum("total_payment"), 2).cast("decimal(30,2)").alias("total_payment"),
        F.round(F.try_divide(F.sum(F.col("recency_days").cast("decimal(24,4)")),
                             F.count("recency_days").cast("decimal(24,4)")), 0).cast("double")
        .alias("avg_recency_days"))
    total = g.agg(F.sum("customer_count").alias("_all"))
    return g.crossJoin(F.broadcast(total)).select(
        "reason_code", "campaign_priority", "customer_count", "total_payment", "avg_recency_days",
        pct("customer_count", "_all").alias("share_pct"))


def campaign_checks(targets: DataFrame, features: DataFrame) -> DataFrame:
    """One row: target rows, distinct persons and persons missing from the feature mart."""
    ghosts = targets.select("customer_unique_id").join(
        features.select("customer_unique_id"), "customer_unique_id", "left_anti")
    a = targets.agg(F.count(F.lit(1)).alias("rows"),
                    F.countDistinct("customer_unique_id").alias("persons"))
    return a.crossJoin(ghosts.agg(F.count(F.lit(1)).alias("ghosts")))


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
CAMPAIGN_TARGETS_SQL = with_shop_views("""
SELECT customer_unique_id, reason_code,
       CASE WHEN reason_code = 'VIP_ENGAGE' THEN 'medium_high' WHEN reason_code = 'CATEGORY_PROMO' THEN 'medium'
            ELSE 'high' END AS campaign_priority, order_count, total_payment, average_order_value, recency_days
FROM (SELECT *, CASE
        WHEN experience_segment = 'service_recovery_needed' THEN 'SERVICE_RECOVERY'
        WHEN value_segment = 'high_value' AND lifecycle_stage = 'churned' THEN 'WINBACK_HIGH_VALUE'
        WHEN order_count = 1 AND recency_days BETWEEN 14 AND 180 THEN 'SECOND_PURCHASE'
        WHEN value_segment = 'high_value' AND lifecycle_stage = 'at_risk' THEN 'RETAIN_AT_RISK'
        WHEN value_segment = 'high_value' AND lifecycle_stage IN ('new_customer', 'active_customer') THEN 'VIP_ENGAGE'
        WHEN behavior_segment = 'category_focused' THEN 'CATEGORY_PROMO' END AS reason_code
      FROM final_segments) WHERE reason_code IS NOT NULL""")
