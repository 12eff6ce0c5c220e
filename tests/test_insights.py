"""Complaint words, cities and list changes on small rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lifecart import jobs
from lifecart.plans import campaign, insights
from lifecart.plans.shop import Shop


def test_someone_who_buys_everything_counts_once_per_pair(spark):
    rows = [("all", f"c{i:02}") for i in range(40)] + [("one", "c00"), ("two", "c00"), ("two", "c01")]
    found = {(r.category_a, r.category_b): r for r in insights.category_affinity(
        spark.createDataFrame(rows, "customer_unique_id string, product_category_name string")).collect()}
    assert len(found) == 40 * 39 // 2
    pair = found["c00", "c01"]
    assert (pair.customers_a, pair.customers_b, pair.customers_both, pair.lift) == (3, 2, 2, 2 * 3 / (3 * 2))


def test_words_of_complaints(spark):
    rows = [(1, "Não", "chegou2vezes não"), (2, "NÃO", None), (5, None, "chegou"), (None, "x", "x"), (5, "12 !", None), (4, "a", "b")]
    found = {r.term: r for r in insights.low_score_terms(spark.createDataFrame(
        rows, "review_score int, review_comment_title string, review_comment_message string")).collect()}
    # digits part words, and so does the border of title and message
    assert set(found) == {"não", "chegou", "vezes", "a", "b"}
    assert (found["não"].review_count, found["não"].low_score_rate_pct, found["não"].lift) == (2, 100, 2)
    assert (found["chegou"].review_count, found["chegou"].low_score_reviews, found["chegou"].lift) == (2, 1, 1)
    happy = spark.createDataFrame([(5, "bom", None)], "review_score int, review_comment_title string, review_comment_message string")
    assert insights.low_score_terms(happy).first().lift is None


def test_city_names(spark):
    names = [" São X", "SAO X\t", "São x", "  ", None, "Łódź"]
    rows = spark.createDataFrame([(name,) for name in names], "name string").select(insights.plain_name("name")).collect()
    assert [r[0] for r in rows] == ["sao x", "sao x", "sao x", None, None, "łodz"]


def test_supply_ignores_spelling(spark, odd_dir):
    """Capitals without accents in the raw tables change nothing."""
    s = Shop(spark, odd_dir)
    sellers = s.table("sellers")
    loud = sellers.withColumn("seller_city", F.concat(F.lit(" "), F.upper("seller_city")))
    first, second = (insights.local_supply(s.orders, s.customers, s.items, table).collect() for table in (sellers, loud))
    assert sorted(map(str, first)) == sorted(map(str, second))


def test_changes_lead_from_one_list_to_the_next(spark):
    lists = [[("a", "X"), ("b", "X"), ("c", "Y")], [("b", "X"), ("c", "Z"), ("d", "Y")]]
    earlier, current = (spark.createDataFrame(rows, "customer_unique_id string, reason_code string") for rows in lists)
    changes = campaign.campaign_changes(earlier, current)
    assert sorted(map(tuple, changes.collect())) == [("a", "gone", "X", None), ("c", "changed", "Y", "Z"), ("d", "new", None, "Y")]
    assert sorted(map(tuple, campaign.with_changes(earlier, changes).collect())) == lists[1]


@pytest.mark.parametrize("cutoff", [None, dt.datetime(2000, 1, 1)])
def test_campaign_delta(spark, odd_dir, cutoff):
    changes = jobs.campaign_delta_export(spark, odd_dir, cutoff)
    counts = dict(changes.groupBy("change").count().collect())
    assert changes.select("customer_unique_id").distinct().count() == sum(counts.values()) > 0
    if cutoff:
        assert counts == {"new": jobs.campaign_targets(spark, odd_dir).count()}


def test_null_checks_stay_below_all_cells(spark, sf001):
    rows = {r.check_id: r for r in jobs.data_quality_report(spark, sf001).collect()}
    nulls = jobs.dq_null_profile(spark, sf001).where("table_name = 'shop_orders'").collect()
    assert rows["B1"].anomaly_or_null_count == sum(r.null_count for r in nulls)
    assert rows["B1"].anomaly_pct == pytest.approx(100 * sum(r.null_count for r in nulls) / sum(r.total_rows for r in nulls), abs=0.005)
