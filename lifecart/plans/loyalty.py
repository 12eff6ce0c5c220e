"""How customers develop: what cohorts are worth, how stages change, who comes back when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecart.functions.columns import lifecycle_stage
from lifecart.plans.shop_sql import with_shop_views

MONEY = "decimal(30,2)"


def cohort_lifetime_value(cohort: DataFrame, person_orders: DataFrame, payment_agg: DataFrame) -> DataFrame:
    """Revenue of each cell of the cohort table, summed up to it, and per acquired customer."""
    person = Window.partitionBy("customer_unique_id")
    spent = (person_orders.where(F.col("purchase_date").isNotNull())
             .join(payment_agg.select("order_id", "payment_amount"), "order_id", "left")
             .groupBy("customer_unique_id", F.trunc("purchase_date", "month").alias("activity_month"))
             .agg(F.sum("payment_amount").alias("paid"))
             .withColumn("cohort_month", F.min("activity_month").over(person))
             .groupBy("cohort_month", "activity_month").agg(F.sum("paid").alias("paid")))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("month_index")).cast(MONEY)
    return (cohort.join(spent, ["cohort_month", "activity_month"], "left")
            .withColumn("revenue", F.coalesce("paid", F.lit(0)).cast(MONEY))
            .select("cohort_month", "month_index", "cohort_size", "revenue", so_far.alias("cumulative_revenue"))
            .withColumn("value_per_customer", F.round(
                F.col("cumulative_revenue") / F.col("cohort_size").cast("decimal(20,0)"), 2).cast(MONEY)))


def lifecycle_migration(person_orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Customers by lifecycle stage on the first of each month and on the first of the month before.

    Orders are counted per person and day first.  Each purchase day then stands for the month
    starts up to the next one, so nobody is compared with all months.
    """
    person = Window.partitionBy("customer_unique_id")
    by_day = person.orderBy("purchase_date")
    days = (person_orders.where(F.col("purchase_date").isNotNull())
            .groupBy("customer_unique_id", "purchase_date").agg(F.count(F.lit(1)).alias("orders"))
            .select("customer_unique_id", "purchase_date", F.sum("orders").over(by_day).alias("orders"),
                    F.lead("purchase_date").over(by_day).alias("next_date"))
            .crossJoin(F.broadcast(dates.select("analysis_date")))
            .withColumn("from", F.add_months(F.trunc("purchase_date", "month"), 1))
            .withColumn("to", F.trunc(F.coalesce("next_date", "analysis_date"), "month")))
    stages = (days.where(F.col("from") <= F.col("to"))
              .withColumn("snapshot_date", F.explode(F.expr("sequence(from, to, interval 1 month)")))
              .select("customer_unique_id", "snapshot_date", lifecycle_stage(
                  F.datediff("snapshot_date", "purchase_date"), "orders").alias("to_stage")))
    before = F.lag("to_stage", 1, "none").over(person.orderBy("snapshot_date"))
    return (stages.withColumn("from_stage", before).groupBy("snapshot_date", "from_stage", "to_stage")
            .agg(F.count(F.lit(1)).alias("customers")))


def group_medians(df: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """(group, median): exact medians without sorting a whole group in one task.

    Values are counted in bins of ``width``; only the bins that hold the middle are sorted.
    """
    binned = df.where(F.col(value).isNotNull()).select(group, value, F.floor(F.col(value) / width).alias("bin"))
    whole = Window.partitionBy(group)
    bins = (binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("n"))
            .select(group, "bin", "n", F.sum("n").over(whole.orderBy("bin")).alias("upto"), F.sum("n").over(whole).alias("all"))
            .selectExpr(f"`{group}`", "bin", "upto - n AS below", "upto", "(all + 1) div 2 AS low", "all div 2 + 1 AS high")
            .where("upto >= low AND below < high"))
    place = F.col("below") + F.row_number().over(Window.partitionBy(group, "bin").orderBy(value))
    return (binned.join(bins, [group, "bin"]).withColumn("place", place).where("place IN (low, high)")
            .groupBy(group).agg(F.avg(value).alias("median")))


def repeat_rate_by_month(firsts: DataFrame, window_days: int = 90, z: float = 1.959964) -> DataFrame:
    """Share of first-time buyers who came back within ``window_days``, per month of first purchase.

    With its Wilson interval and the repeaters' median time to the second purchase in days.
    Only customers who have been observed for the whole window count.
    """
    gap = F.datediff(F.to_date("second_purchase_datetime"), "first_purchase_date")
    elapsed = F.expr("CAST(CAST(second_purchase_datetime - first_purchase_datetime AS INTERVAL SECOND) AS DECIMAL(20,6))")
    people = firsts.where(F.datediff("analysis_date", "first_purchase_date") >= window_days).select(
        F.date_format("first_purchase_datetime", "yyyy-MM").alias("first_purchase_month"),
        F.when(gap <= window_days, elapsed.cast("double") / 86400).alias("days"))
    n, k = F.col("customers"), F.col("repeat_customers")
    rate, spread = k / n, z * F.sqrt(k * (n - k) / n + z * z / 4)
    medians = group_medians(people, "first_purchase_month", "days", 1 / 1440)
    return (people.groupBy("first_purchase_month")
            .agg(F.count(F.lit(1)).alias("customers"), F.count("days").alias("repeat_customers"))
            .join(medians, "first_purchase_month", "left")
            .select("first_purchase_month", "customers", "repeat_customers", (100 * rate).alias("repeat_rate_pct"),
                    F.when(k == 0, 0.0).otherwise(100 * (k + z * z / 2 - spread) / (n + z * z)).alias("ci_low_pct"),
                    F.when(k == n, 100.0).otherwise(100 * (k + z * z / 2 + spread) / (n + z * z)).alias("ci_high_pct"),
                    F.col("median").alias("median_days_to_second")))


# DuckDB statements over views named like the raw tables; the tests compare both.
COHORT_LIFETIME_VALUE_SQL = with_shop_views("""
SELECT c.cohort_month, c.month_index, c.cohort_size, COALESCE(r.paid, 0) AS revenue,
       SUM(COALESCE(r.paid, 0)) OVER up AS cumulative_revenue,
       ROUND(SUM(COALESCE(r.paid, 0)) OVER up / c.cohort_size, 2) AS value_per_customer
FROM cohort c LEFT JOIN (
  SELECT cp.cohort_month, CAST(date_trunc('month', po.purchase_date) AS DATE) AS activity_month, SUM(p.payment_value) AS paid
  FROM person_orders po JOIN cohort_persons cp ON cp.customer_unique_id = po.customer_unique_id
  JOIN order_payments p ON p.order_id = po.order_id GROUP BY 1, 2) r
ON r.cohort_month = c.cohort_month AND r.activity_month = c.activity_month
WINDOW up AS (PARTITION BY c.cohort_month ORDER BY c.month_index)""")

LIFECYCLE_MIGRATION_SQL = with_shop_views("""
, starts AS (
  SELECT CAST(UNNEST(generate_series(date_trunc('month', (SELECT MIN(purchase_date) FROM person_orders)) + INTERVAL 1 MONTH,
                                     date_trunc('month', analysis_date), INTERVAL 1 MONTH)) AS DATE) AS day FROM dates),
staged AS (
  SELECT day, customer_unique_id AS person, day - MAX(purchase_date) AS idle, COUNT(*) AS n,
         CASE WHEN idle <= 30 AND n = 1 THEN 'new_customer' WHEN idle <= 90 THEN 'active_customer'
              WHEN idle <= 180 THEN 'at_risk' ELSE 'churned' END AS stage
  FROM starts JOIN person_orders ON purchase_date < day GROUP BY day, customer_unique_id)
SELECT s.day AS snapshot_date, COALESCE(b.stage, 'none') AS from_stage, s.stage AS to_stage, COUNT(*) AS customers
FROM staged s LEFT JOIN staged b ON b.person = s.person AND b.day = s.day - INTERVAL 1 MONTH GROUP BY 1, 2, 3""")

REPEAT_RATE_BY_MONTH_SQL = with_shop_views("""
, people AS (
  SELECT strftime(first_purchase_datetime, '%Y-%m') AS first_purchase_month,
         CASE WHEN gap <= 90 THEN date_diff('microsecond', first_purchase_datetime, second_purchase_datetime) / 86400e6 END AS days
  FROM first_sample WHERE analysis_date - first_purchase_date >= 90),
counted AS (SELECT first_purchase_month, COUNT(*) AS n, COUNT(days) AS k, k / n AS p, MEDIAN(days) AS med, 1.959964 AS z
            FROM people GROUP BY 1)
SELECT first_purchase_month, n AS customers, k AS repeat_customers, 100 * p AS repeat_rate_pct,
       CASE WHEN k = 0 THEN 0 ELSE 100 * (p + z*z/(2*n) - z * SQRT(p*(1-p)/n + z*z/(4*n*n))) / (1 + z*z/n) END AS ci_low_pct,
       CASE WHEN k = n THEN 100 ELSE 100 * (p + z*z/(2*n) + z * SQRT(p*(1-p)/n + z*z/(4*n*n))) / (1 + z*z/n) END AS ci_high_pct,
       med AS median_days_to_second
FROM counted""")
