"""Reconciliation checks across marts.

Each check is a pair (observed, expected) from one-row aggregates; a failed
check is reported as data (``pass`` false), never raised, so a run on dirty
data still delivers its full report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _checks(row: DataFrame, specs, observed_type: str = "bigint") -> DataFrame:
    """specs: (name, observed Column, expected Column, pass Column or None for equality)."""
    structs = []
    for name, obs, exp, ok in specs:
        o, e = obs.cast(observed_type), exp.cast(observed_type)
        structs.append(F.struct(F.lit(name).alias("check_name"), o.alias("observed"),
                                e.alias("expected"), (ok if ok is not None else o == e).alias("pass")))
    return row.select(F.inline(F.array(*structs)))


def mart_grain_checks(shop, targets: DataFrame) -> DataFrame:
    o = shop.orders
    row = (shop.item_agg.agg(F.count(F.lit(1)).alias("item_rows"))
           .crossJoin(shop.items.agg(F.countDistinct("order_id").alias("item_orders")))
           .crossJoin(shop.payment_agg.agg(F.count(F.lit(1)).alias("pay_rows")))
           .crossJoin(shop.payments.agg(F.countDistinct("order_id").alias("pay_orders")))
           .crossJoin(shop.review_agg.agg(F.count(F.lit(1)).alias("rev_rows")))
           .crossJoin(shop.reviews.agg(F.countDistinct("order_id").alias("rev_orders")))
           .crossJoin(shop.order_mart.agg(
               F.count(F.lit(1)).alias("mart_rows"),
               F.count_if((F.col("order_status") == "delivered") & F.col("item_count").isNotNull())
               .alias("dwi"),
               F.count_if(F.col("order_status") == "delivered").alias("delivered")))
           .crossJoin(o.agg(F.count(F.lit(1)).alias("orders")))
           .crossJoin(shop.features.agg(F.sum("order_count").alias("oc_sum"),
                                        F.count(F.lit(1)).alias("persons")))
           .crossJoin(shop.person_orders.agg(F.count(F.lit(1)).alias("po")))
           .crossJoin(shop.segments.agg(F.count(F.lit(1)).alias("seg_rows")))
           .crossJoin(targets.agg(F.countDistinct("customer_unique_id").alias("camp_d"),
                                  F.count(F.lit(1)).alias("camp_rows"))))
    c = F.col
    return _checks(row, [
        ("item_agg_rows", c("item_rows"), c("item_orders"), None),
        ("payment_agg_rows", c("pay_rows"), c("pay_orders"), None),
        ("review_agg_rows", c("rev_rows"), c("rev_orders"), None),
        ("order_mart_rows", c("mart_rows"), c("orders"), None),
        ("delivered_with_items", c("dwi"), c("delivered"), None),
        ("order_count_total", c("oc_sum"), c("po"), None),
        ("segment_rows", c("seg_rows"), c("persons"), None),
        ("campaign_distinct", c("camp_d"), c("camp_rows"), None)])


def amount_reconciliation(item_agg: DataFrame, payment_agg: DataFrame, items: DataFrame,
                          payments: DataFrame) -> DataFrame:
    both = item_agg.select("order_id", "item_amount").join(
        payment_agg.select("order_id", "payment_amount"), "order_id").where(
        F.col("item_amount").isNotNull() & F.col("payment_amount").isNotNull())
    diff = F.abs(F.col("item_amount") - F.col("payment_amount"))
    prof = both.agg(F.count(F.lit(1)).alias("orders_compared"),
                    F.count_if(diff == 0).alias("equal_orders"),
                    F.count_if(diff <= 0.05).alias("within_005"),
                    F.count_if(diff > 0.05).alias("above_005"),
                    F.round(F.avg(diff), 2).cast("double").alias("avg_abs_diff"))
    totals = (payment_agg.agg(F.sum("payment_amount").alias("pa"))
              .crossJoin(payments.agg(F.sum("payment_value").alias("pv")))
              .crossJoin(item_agg.agg(F.sum("goods_amount").alias("ga")))
              .crossJoin(items.agg(F.sum("price").alias("pr"))))
    ok = lambda a, b: F.when(F.abs(F.coalesce(F.col(a), F.lit(0)) - F.coalesce(F.col(b), F.lit(0)))
                             <= 0.05, 1).otherwise(0)
    return prof.crossJoin(totals).select(
        "orders_compared", "equal_orders", "within_005", "above_005", "avg_abs_diff",
        ok("pa", "pv").alias("payment_total_match"), ok("ga", "pr").alias("goods_total_match"))


def feature_mart_reconciliation(base: DataFrame, person_orders: DataFrame, payments: DataFrame,
                                dates: DataFrame) -> DataFrame:
    po = person_orders.agg(F.countDistinct("customer_unique_id").alias("persons"),
                           F.count(F.lit(1)).alias("orders"),
                           F.min("purchase_date").alias("earliest"))
    paid = payments.join(person_orders.select("order_id"), "order_id").agg(
        F.sum("payment_value").alias("paid"))
    fb = base.agg(F.count(F.lit(1)).alias("rows"), F.sum("order_count").alias("oc"),
                  F.sum("total_payment").alias("tp"), F.min("recency_days").alias("rmin"),
                  F.max("recency_days").alias("rmax"))
    row = fb.crossJoin(po).crossJoin(paid).crossJoin(F.broadcast(dates))
    c = F.col
    span = F.datediff("analysis_date", "earliest")
    return _checks(row, [
        ("feature_rows", c("rows"), c("persons"), None),
        ("order_count_sum", c("oc"), c("orders"), None),
        ("total_payment_sum", c("tp"), c("paid"),
         F.abs(F.coalesce(c("tp"), F.lit(0)) - F.coalesce(c("paid"), F.lit(0))) <= 0.05),
        ("min_recency", c("rmin"), F.lit(1), c("rmin") >= 1),
        ("max_recency", c("rmax"), span, c("rmax") == span)], "double")


def dashboard_reconciliation(dashboard: DataFrame, overview: DataFrame,
                             distribution: DataFrame) -> DataFrame:
    row = (dashboard.agg(F.sum("customer_count").alias("seg_c"), F.sum("payment_share").alias("share"))
           .crossJoin(overview.where(F.col("metric") == "total_customers")
                      .agg(F.max("value").alias("total")))
           .crossJoin(distribution.where(F.col("dimension") == "lifecycle_stage")
                      .agg(F.sum("share_pct").alias("life"))))
    c = F.col
    return _checks(row, [
        ("customers_match", c("seg_c"), c("total"), c("seg_c") == c("total")),
        ("payment_share_sum", F.round(c("share"), 4), F.lit(100.0),
         F.abs(c("share") - 100) <= 0.05),
        ("lifecycle_share_sum", F.round(c("life"), 4), F.lit(100.0),
         F.abs(c("life") - 100) <= 0.05)], "double")


def mart_value_checks(experience: DataFrame, cohort: DataFrame, sample: DataFrame, metrics: DataFrame,
                      targets: DataFrame) -> DataFrame:
    """Are published rates, cohort cells, the delivery sample and campaign ids as they should be?

    Each table is read once; (check_name, observed, expected, pass).
    """
    def counts(df: DataFrame, **checks) -> DataFrame:
        """Per check the rows for which its first condition holds, and its second."""
        return df.agg(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.count_if(holds).alias("observed"), F.count_if(of).alias("expected"))
            for name, (holds, of) in checks.items()]).alias("checks")).select(F.inline("checks"))

    def share(column: str):
        return F.col(column).between(0, 1), F.col(column).isNotNull()

    every = F.lit(True)
    cells = cohort.groupBy("cohort_month", "month_index").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(F.col("retention_rate").between(0, 1)).alias("within"))
    cell_checks = cells.agg(F.count(F.lit(1)).alias("pairs"), F.coalesce(F.sum("cells"), F.lit(0)).alias("cells"),
                            F.coalesce(F.sum("within"), F.lit(0)).alias("within")).selectExpr(
        "stack(2, 'retention_rate_range', within, cells, 'cohort_cells_unique', pairs, cells)")
    scored = (F.col("order_status") == "delivered") & F.col("is_delayed").isNotNull() & F.col("review_score").isNotNull()
    sampled = sample.agg(F.count(F.lit(1)).alias("observed")).crossJoin(metrics.agg(F.count_if(scored).alias("expected")))
    found = (counts(experience, delayed_rate_range=share("delayed_order_rate"), low_score_rate_range=share("low_score_rate"))
             .union(cell_checks)
             .union(sampled.select(F.lit("delivery_sample_rows"), "observed", "expected"))
             .union(counts(targets, campaign_id_format=(F.col("customer_unique_id").rlike(r"\A[0-9a-f]{32}\z"), every))))
    return found.withColumn("pass", F.col("observed") == F.col("expected"))


# Headline figures straight from the raw tables, one row per figure.
HEADLINES_FROM_RAW_SQL = """
WITH bought AS (
  SELECT c.customer_unique_id AS person, o.order_id, DATE(o.order_purchase_timestamp) AS day,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM {orders} o JOIN {customers} c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered'),
people AS (
  SELECT person, COUNT(*) AS times, MAX(day) AS latest, MIN(TRUNC(day, 'MM')) AS joined,
         COLLECT_SET(TRUNC(day, 'MM')) AS months
  FROM bought GROUP BY person),
today AS (SELECT DATE_ADD(MAX(DATE(order_purchase_timestamp)), 1) AS day FROM {orders} WHERE order_status = 'delivered'),
paid AS (
  SELECT p.order_id, SUM(p.payment_value) AS amount
  FROM {payments} p LEFT SEMI JOIN {orders} o ON p.order_id = o.order_id AND o.order_status = 'delivered'
  GROUP BY p.order_id),
kept AS (
  SELECT MIN(STRUCT(review_creation_date, order_id, review_score)) AS review FROM {reviews} GROUP BY review_id),
scored AS (
  SELECT o.order_id, MAX(k.review.review_score) AS score,
         ANY_VALUE(o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late
  FROM kept k JOIN {orders} o ON k.review.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND k.review.review_score IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
  GROUP BY o.order_id)
SELECT EXPLODE(MAP(
  'buyers', DOUBLE(COUNT(*)), 'orders_delivered', DOUBLE(SUM(times)),
  'bought_once_share', AVG(INT(times = 1)), 'came_back_share', AVG(INT(times > 1)),
  'lapsed_buyers', DOUBLE(COUNT_IF(DATEDIFF(day, latest) > 180)),
  'next_month_share', TRY_DIVIDE(
    COUNT_IF(ADD_MONTHS(joined, 2) <= day AND ARRAY_CONTAINS(months, ADD_MONTHS(joined, 1))),
    COUNT_IF(ADD_MONTHS(joined, 2) <= day)))) AS (metric, from_raw)
FROM people CROSS JOIN today
UNION ALL
SELECT EXPLODE(MAP('money_received', DOUBLE(SUM(amount)), 'money_per_order', TRY_DIVIDE(DOUBLE(SUM(amount)), COUNT(amount))))
FROM paid
UNION ALL
SELECT EXPLODE(MAP('late_share', AVG(INT(late)), 'score_if_punctual', AVG(IF(late, NULL, score)),
                   'score_if_late', AVG(IF(late, score, NULL))))
FROM scored"""


def headline_reconciliation(order_mart: DataFrame, people: DataFrame, sample: DataFrame, cohort: DataFrame,
                            orders: DataFrame, customers: DataFrame, payments: DataFrame,
                            reviews: DataFrame) -> DataFrame:
    """Eleven headline figures from the marts and, by a statement of its own, from the raw tables.

    ``people`` has each buyer's order count and recency.  Counts must be equal, money may differ by
    a cent, shares and means by a millionth.  No figure on either side counts as equal.
    """
    def figures(df: DataFrame, **aggregates) -> DataFrame:
        return df.agg(F.array(*[F.struct(F.lit(n).alias("metric"), a.cast("double").alias("from_marts"))
                                for n, a in aggregates.items()]).alias("all")).select(F.inline("all"))

    times, late, score = F.col("order_count"), F.col("is_delayed"), F.col("review_score")
    marts = (figures(people, buyers=F.count("customer_unique_id"), orders_delivered=F.sum(times),
                     bought_once_share=F.avg((times == 1).cast("int")), came_back_share=F.avg((times >= 2).cast("int")),
                     lapsed_buyers=F.count_if(F.col("recency_days") > 180))
             .union(figures(order_mart.where("order_status = 'delivered'"), money_received=F.sum("payment_amount"),
                            money_per_order=F.try_divide(F.sum("payment_amount").cast("double"), F.count("payment_amount"))))
             .union(figures(sample, late_share=F.avg(late), score_if_punctual=F.avg(F.when(late == 0, score)),
                            score_if_late=F.avg(F.when(late == 1, score))))
             .union(figures(cohort.where("month_index = 1"),
                            next_month_share=F.try_divide(F.sum("retained_customers"), F.sum("cohort_size")))))
    raw = order_mart.sparkSession.sql(HEADLINES_FROM_RAW_SQL, orders=orders, customers=customers,
                                      payments=payments, reviews=reviews)
    allowed = (F.when(F.col("metric").isin("money_received", "money_per_order"), 0.01)
               .when(F.col("metric").rlike("share|score"), 1e-6).otherwise(0.0))
    gap = F.abs(F.col("from_marts") - F.col("from_raw"))
    same = F.col("from_marts").eqNullSafe(F.col("from_raw")) | F.coalesce(gap <= F.col("tolerance"), F.lit(False))
    return marts.join(raw, "metric", "full").withColumn("tolerance", allowed).select(
        "metric", "from_marts", "from_raw", gap.alias("difference"), "tolerance",
        F.when(same, "PASS").otherwise("FAIL").alias("status"))


def public_export_guard(spark: SparkSession, outputs: dict[str, DataFrame]) -> DataFrame:
    from lifecart.sinks.outputs import id_columns
    rows = [(name, len(id_columns(df)), len(id_columns(df)) == 0) for name, df in outputs.items()]
    return spark.createDataFrame(rows, "output_name string, id_columns int, pass boolean")
