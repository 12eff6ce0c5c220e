"""Experiment design helpers: hash assignment, balance table, sample size, two-proportion
test, Cochran-Mantel-Haenszel by enrolment week, a Kaplan-Meier curve of the time to a
second purchase and a log-rank test comparing that time between arms.

Assignment is a pure function of the id (64-bit xxHash, seed 42), so it is
stable across runs, partitions and clusters.  Tests reduce to a few sums on
Spark; only the final closed-form step runs on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifecart.functions.columns import exact_ratio, mean_exact, pct
from lifecart.functions.stats import chi2_1dof_sf, normal_ppf, normal_two_sided_p
from lifecart.plans.shop_sql import with_shop_views


def hash_bucket(c, buckets: int = 100):
    """pmod(xxhash64(id, seed 42), buckets) - Spark's xxhash64 uses seed 42 on UTF-8 bytes."""
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def hash_split(person_orders: DataFrame, treatment_below: int = 50) -> DataFrame:
    persons = person_orders.select("customer_unique_id").distinct()
    b = hash_bucket(F.col("customer_unique_id"))
    return persons.select("customer_unique_id", b.alias("bucket"),
                          F.when(b < treatment_below, "treatment").otherwise("control").alias("arm"))


def balance_table(arms: DataFrame, base: DataFrame, experience: DataFrame) -> DataFrame:
    j = (arms.join(base.select("customer_unique_id", "total_payment", "order_count"),
                   "customer_unique_id", "left")
         .join(experience.select("customer_unique_id", "average_review_score"),
               "customer_unique_id", "left"))
    return j.groupBy("arm").agg(
        F.count(F.lit(1)).alias("customers"),
        mean_exact("total_payment", 4).alias("avg_total_payment"),
        mean_exact("order_count", 4).alias("avg_order_count"),
        mean_exact("average_review_score", 4).alias("avg_review_score"),
        pct(F.count_if(F.col("order_count") >= 2), F.count(F.lit(1)), 4).alias("repeat_pct"))


def sample_size(spark: SparkSession, baseline: float, lifts=(0.005, 0.01, 0.02),
                alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    za = normal_ppf(1 - alpha / 2)
    zb = normal_ppf(power)
    rows = []
    for lift in lifts:
        p1, p2 = baseline, baseline + lift
        pbar = (p1 + p2) / 2
        n = (za * math.sqrt(2 * pbar * (1 - pbar)) + zb * math.sqrt(p1 * (1 - p1) + p2 * (1 - p2))) ** 2
        rows.append((float(lift), float(baseline), int(math.ceil(n / lift ** 2 - 1e-9))))
    return spark.createDataFrame(rows, "lift double, baseline_rate double, n_per_arm bigint")


def conversion_frame(firsts: DataFrame, arms: DataFrame, window_days: int = 30) -> DataFrame:
    """Persons with a first purchase at least ``window_days`` before the analysis date and
    whether they bought again on a later date within 1..window_days days."""
    f = firsts.where(F.datediff("analysis_date", "first_purchase_date") >= window_days)
    gap = F.datediff(F.to_date("second_purchase_datetime"), F.col("first_purchase_date"))
    return f.join(arms, "customer_unique_id").select(
        "customer_unique_id", "arm", "first_purchase_date",
        F.when(gap.between(1, window_days), 1).otherwise(0).alias("converted"))


def two_proportion_test(spark: SparkSession, conv: DataFrame) -> DataFrame:
    r = conv.agg(F.count_if(F.col("arm") == "control").alias("nc"),
                 F.count_if((F.col("arm") == "control") & (F.col("converted") == 1)).alias("cc"),
                 F.count_if(F.col("arm") == "treatment").alias("nt"),
                 F.count_if((F.col("arm") == "treatment") & (F.col("converted") == 1)).alias("ct")).first()
    nc, cc, nt, ct = int(r["nc"]), int(r["cc"]), int(r["nt"]), int(r["ct"])
    diff = z = p = None
    if nc > 0 and nt > 0:
        diff = ct / nt - cc / nc
        pool = (cc + ct) / (nc + nt)
        var = pool * (1 - pool) * (1 / nt + 1 / nc)
        if var > 0:
            z = diff / math.sqrt(var)
            p = normal_two_sided_p(z)
    return spark.createDataFrame([(nc, cc, nt, ct, diff, z, p)],
                                 "n_control bigint, conv_control bigint, n_treatment bigint, "
                                 "conv_treatment bigint, rate_diff double, z double, p_value double")


def cmh_test(spark: SparkSession, conv: DataFrame) -> DataFrame:
    """Cochran-Mantel-Haenszel over ISO-week strata of the first purchase date."""
    t, c1 = F.col("arm") == "treatment", F.col("converted") == 1
    s = conv.groupBy(F.date_trunc("week", F.col("first_purchase_date")).alias("week")).agg(
        F.count_if(t & c1).alias("a"), F.count_if(t & ~c1).alias("b"),
        F.count_if(~t & c1).alias("c"), F.count_if(~t & ~c1).alias("d")).where(
        F.col("a") + F.col("b") + F.col("c") + F.col("d") >= 2)
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    r = s.agg(F.count(F.lit(1)).alias("strata"),
              F.sum(a * d / n).alias("num"), F.sum(b * c / n).alias("den"),
              F.sum(a - (a + b) * (a + c) / n).alias("dev"),
              F.sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))).alias("var")).first()
    strata = int(r["strata"] or 0)
    odds = stat = p = None
    if strata and r["den"]:
        odds = float(r["num"]) / float(r["den"])
    if strata and r["var"]:
        stat = (abs(float(r["dev"])) - 0.5) ** 2 / float(r["var"])
        p = chi2_1dof_sf(stat)
    return spark.createDataFrame([(strata, odds, stat, p)],
                                 "strata bigint, common_odds_ratio double, cmh_statistic double, "
                                 "p_value double")


def _survival_obs(firsts: DataFrame, *carry: str) -> DataFrame:
    """Days from first purchase to the second (event) or to the analysis date (censored)."""
    gap = F.datediff(F.to_date("second_purchase_datetime"), F.col("first_purchase_date"))
    return firsts.select(
        *carry,
        F.when(F.col("second_purchase_datetime").isNotNull(), gap)
        .otherwise(F.datediff("analysis_date", "first_purchase_date")).alias("time"),
        F.when(F.col("second_purchase_datetime").isNotNull(), 1).otherwise(0).alias("event"))


def kaplan_meier(firsts: DataFrame) -> DataFrame:
    """Survival of 'no second purchase yet', censored at the analysis date."""
    obs = _survival_obs(firsts)
    per = obs.groupBy("time").agg(F.count(F.lit(1)).alias("n"), F.sum("event").alias("events"))
    # the per-time table is bounded by the observation span in days
    later = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at = per.withColumn("at_risk", F.sum("n").over(later)).where(F.col("events") > 0)
    factor = 1 - F.col("events") / F.col("at_risk")
    upto = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return at.select(
        F.col("time").cast("int").alias("t"), F.col("at_risk").cast("bigint"),
        F.col("events").cast("bigint"),
        F.when(F.sum(F.when(factor <= 0, 1).otherwise(0)).over(upto) > 0, F.lit(0.0))
        .otherwise(F.exp(F.sum(F.log(F.when(factor > 0, factor))).over(upto))).alias("survival"))


def log_rank_test(spark: SparkSession, firsts: DataFrame, arms: DataFrame) -> DataFrame:
    """Log-rank test of the time to a second purchase, treatment versus control.

    Per distinct day: persons at risk and events in each arm (the per-day table
    is bounded by the observation span); observed minus expected treatment
    events and the hypergeometric variance are summed over event days.
    """
    obs = _survival_obs(firsts.join(arms.select("customer_unique_id", "arm"), "customer_unique_id"),
                        "arm")
    t = F.col("arm") == "treatment"
    per = obs.groupBy("time").agg(
        F.count_if(t).alias("n1"), F.count_if(~t).alias("n0"),
        F.count_if(t & (F.col("event") == 1)).alias("d1"),
        F.count_if(~t & (F.col("event") == 1)).alias("d0"))
    later = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    risk = (per.withColumn("r1", F.sum("n1").over(later)).withColumn("r0", F.sum("n0").over(later))
            .where(F.col("d1") + F.col("d0") > 0))
    r1, r0 = F.col("r1").cast("double"), F.col("r0").cast("double")
    d = (F.col("d1") + F.col("d0")).cast("double")
    n = r1 + r0
    var = F.when(n > 1, d * (r1 / n) * (r0 / n) * (n - d) / (n - 1)).otherwise(0.0)
    r = risk.agg(F.sum("d1").alias("o1"), F.sum("d0").alias("o0"),
                 F.sum(d * r1 / n).alias("e1"), F.sum(d * r0 / n).alias("e0"),
                 F.sum(var).alias("var")).first()
    sizes = arms.agg(F.count_if(F.col("arm") == "treatment").alias("n1"),
                     F.count_if(F.col("arm") == "control").alias("n0"))
    o1, o0 = int(r["o1"] or 0), int(r["o0"] or 0)
    e1, e0, v = float(r["e1"] or 0.0), float(r["e0"] or 0.0), float(r["var"] or 0.0)
    stat = (o1 - e1) ** 2 / v if v > 0 else None
    p = chi2_1dof_sf(stat) if stat is not None else None
    row = spark.createDataFrame(
        [(o1, e1, o0, e0, stat, p)],
        "events_treatment bigint, expected_treatment double, events_control bigint, "
        "expected_control double, chi_square double, p_value double")
    return sizes.select(F.col("n1").alias("persons_treatment"),
                        F.col("n0").alias("persons_control")).crossJoin(row)


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
KAPLAN_MEIER_SECOND_PURCHASE_SQL = with_shop_views("""
, obs AS (
  SELECT CASE WHEN second_purchase_datetime IS NOT NULL THEN gap
              ELSE date_diff('day', first_purchase_date, analysis_date) END AS time,
         CASE WHEN second_purchase_datetime IS NOT NULL THEN 1 ELSE 0 END AS event
  FROM first_sample),
per AS (SELECT time, COUNT(*) AS n, SUM(event) AS events FROM obs GROUP BY time),
risk AS (SELECT time, events, SUM(n) OVER (ORDER BY time DESC) AS at_risk FROM per)
SELECT CAST(time AS INTEGER) AS t, at_risk, events,
       EXP(SUM(LN(1 - events / at_risk)) OVER (ORDER BY time)) AS survival
FROM risk WHERE events > 0""")
