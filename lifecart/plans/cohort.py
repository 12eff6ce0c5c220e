"""First-purchase cohort retention.

Persons' first delivered month defines the cohort.  One aggregate by person gathers the months in
which they bought; a person has few, however many orders.  The months since the first are then
counted per cohort, which leaves a tiny table - it grows with the number of months, not rows -
and each cohort's counts are laid out over all months up to the last full one, zeros included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.functions.columns import exact_ratio, pct
from lifecart.plans.shop_sql import with_shop_views


def _months_between(later, earlier):
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohort_retention(person_orders: DataFrame, dates: DataFrame, max_index: int = 30) -> DataFrame:
    month = F.trunc("purchase_date", "month")
    active = (person_orders.where(F.col("purchase_date").isNotNull())
              .groupBy("customer_unique_id").agg(F.collect_set(month).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("activity_month")))
    retained = (active.groupBy("cohort_month", _months_between(F.col("activity_month"), F.col("cohort_month")).alias("month_index"))
                .agg(F.count(F.lit(1)).alias("customers")))
    cohorts = retained.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month_index", "customers"))).alias("retained"))
    last_index = F.least(F.lit(max_index), _months_between(F.col("last_full_month"), F.col("cohort_month")))
    cells = (cohorts.crossJoin(F.broadcast(dates.select("last_full_month")))
             .where(F.col("cohort_month") <= F.col("last_full_month"))
             .withColumn("month_index", F.explode(F.sequence(F.lit(0), last_index)))
             .withColumns({"cohort_size": F.col("retained")[0],
                           "retained_customers": F.coalesce(F.col("retained")[F.col("month_index")], F.lit(0))}))
    return cells.select(
        "cohort_month",
        F.add_months("cohort_month", F.col("month_index")).alias("activity_month"),
        F.col("month_index").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.col("retained_customers").cast("bigint"),
        exact_ratio("retained_customers", "cohort_size", 4)
        .alias("retention_rate"))


def mature_retention(cohort: DataFrame, months: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Month 1 customer-weighted, later months the simple mean of cohort rates."""
    cells = cohort.where(F.col("month_index").isin(*months))
    agg = cells.groupBy("month_index").agg(
        F.count(F.lit(1)).alias("mature_cohorts"),
        pct(F.sum("retained_customers"), F.sum("cohort_size"), 2).alias("_weighted"),
        pct(F.sum(F.col("retention_rate").cast("decimal(24,4)")), F.count(F.lit(1)), 2).alias("_simple"),
        F.min("cohort_month").alias("earliest_cohort"),
        F.max("cohort_month").alias("latest_cohort"))
    weighted = F.col("month_index") == 1
    return agg.select(
        F.col("month_index").cast("int"), "mature_cohorts",
        F.when(weighted, F.col("_weighted")).otherwise(F.col("_simple")).alias("retention_pct"),
        F.when(weighted, "weighted_customer_rate").otherwise("simple_cohort_average")
        .alias("aggregation_method"),
        "earliest_cohort", "latest_cohort")


def cohort_matrix(cohort: DataFrame, max_index: int = 30) -> DataFrame:
    """One row per cohort, m0..m{max_index} rates; missing (future) cells are null."""
    wide = (cohort.groupBy("cohort_month", "cohort_size")
            .pivot("month_index", list(range(max_index + 1)))
            .agg(F.first("retention_rate")))
    return wide.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"), "cohort_size",
        *[F.col(str(i)).cast("double").alias(f"m{i}") for i in range(max_index + 1)])


def cohort_export(cohort: DataFrame) -> DataFrame:
    return cohort.select(
        F.date_format("cohort_month", "yyyy-MM-dd").alias("cohort_month"),
        F.date_format("activity_month", "yyyy-MM-dd").alias("activity_month"),
        "month_index", "cohort_size", "retained_customers",
        F.round(F.col("retention_rate").cast("decimal(12,4)") * 100, 2).cast("double")
        .alias("retention_pct"))


def percent_matrix(export: DataFrame) -> DataFrame:
    """The long table in percent as one row per cohort, with columns M0, M1, ... as far as months go."""
    last = export.agg(F.max("month_index")).first()[0]
    months = list(range(0 if last is None else last + 1))
    wide = export.groupBy("cohort_month").pivot("month_index", months or [0]).agg(F.first("retention_pct"))
    return wide.select("cohort_month", *[F.col(str(m)).alias(f"M{m}") for m in months])


def m1_trend(cohort: DataFrame, min_size: int = 100) -> DataFrame:
    return cohort.where((F.col("month_index") == 1) & (F.col("cohort_size") >= min_size)).select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"), "cohort_size",
        F.round(F.col("retention_rate").cast("decimal(12,4)") * 100, 2).cast("double")
        .alias("m1_pct"))


def _check(name: str, observed, expected):
    return F.struct(F.lit(name).alias("check_name"), observed.cast("bigint").alias("observed"),
                    expected.cast("bigint").alias("expected"))


def cohort_reconciliation(cohort: DataFrame, person_orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Month-0 rates, rate arithmetic, cohort sizes and the observation window, one row per check."""
    d = F.broadcast(dates)
    cells = cohort.crossJoin(d).agg(
        F.count_if((F.col("month_index") == 0) & (F.col("retention_rate") == 1)).alias("m0_ones"),
        F.count_if(F.col("month_index") == 0).alias("cohorts"),
        F.count_if(F.col("retention_rate") == exact_ratio("retained_customers", "cohort_size", 4))
        .alias("rate_ok"),
        F.count(F.lit(1)).alias("cells"),
        F.sum(F.when(F.col("month_index") == 0, F.col("cohort_size"))).alias("size_total"),
        F.count_if(F.col("activity_month") > F.col("last_full_month")).alias("after"),
        F.count_if(F.col("retained_customers") <= F.col("cohort_size")).alias("not_above"))
    firsts = (person_orders.groupBy("customer_unique_id").agg(F.min("purchase_date").alias("first"))
              .crossJoin(d)
              .agg(F.count_if(F.col("first") < F.trunc("analysis_date", "month")).alias("persons")))
    row = cells.crossJoin(firsts)
    checks = F.array(
        _check("m0_all_one", F.col("m0_ones"), F.col("cohorts")),
        _check("rate_matches", F.col("rate_ok"), F.col("cells")),
        _check("size_total", F.coalesce(F.col("size_total"), F.lit(0)), F.col("persons")),
        _check("cells_after_window", F.col("after"), F.lit(0)),
        _check("retained_not_above_size", F.col("not_above"), F.col("cells")))
    return row.select(F.inline(checks)).select(
        "check_name", F.col("observed").cast("bigint"), F.col("expected").cast("bigint"),
        (F.col("observed") == F.col("expected")).alias("pass"))


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements over views named like the raw tables, written apart from
# the Spark plans above; the tests run both on the same tables and compare.
COHORT_RETENTION_SQL = with_shop_views("SELECT * FROM cohort")

MATURE_RETENTION_SQL = with_shop_views("""
SELECT month_index, COUNT(*) AS mature_cohorts,
       CASE WHEN month_index = 1 THEN ROUND(100.0 * SUM(retained_customers) / SUM(cohort_size), 2)
            ELSE ROUND(100.0 * AVG(retention_rate), 2) END AS retention_pct,
       CASE WHEN month_index = 1 THEN 'weighted_customer_rate' ELSE 'simple_cohort_average' END
         AS aggregation_method,
       MIN(cohort_month) AS earliest_cohort, MAX(cohort_month) AS latest_cohort
FROM cohort WHERE month_index BETWEEN 1 AND 3 GROUP BY month_index""")

M1_TREND_SQL = with_shop_views("""
SELECT strftime(cohort_month, '%Y-%m') AS cohort_month, cohort_size,
       ROUND(100 * retention_rate, 2) AS m1_pct
FROM cohort WHERE month_index = 1 AND cohort_size >= 100""")
