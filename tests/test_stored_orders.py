"""Reports on several marts join lines, payments and reviews to the orders once, then read what was stored."""

import pytest

from lifecart import jobs
from lifecart.plans.pipeline import Results
from lifecart.sources.schemas import TABLE_NAMES


def raw_tables(df):
    """Raw tables that a frame still reads; the orders themselves also tell the analysis date."""
    files = df.inputFiles()
    return {name for name in TABLE_NAMES if any(f"/{name}.parquet" in f for f in files)} - {"shop_orders"}


@pytest.fixture
def handed_over(spark, monkeypatch):
    """Replaces a check by one that keeps what it is given."""
    def watch(name):
        kept = []
        monkeypatch.setattr(jobs.val, name, lambda *given: kept.extend(given) or spark.range(1))
        return kept
    return watch


def test_public_tables(spark, odd_dir, handed_over):
    given = handed_over("public_export_guard")
    jobs.public_export_guard(spark, odd_dir)
    assert {name: raw_tables(df) for name, df in given[1].items()} == dict.fromkeys(given[1], set())


def test_value_checks(spark, odd_dir, handed_over):
    given = handed_over("mart_value_checks")
    jobs.mart_value_checks(spark, odd_dir)
    assert [raw_tables(df) for df in given] == [set()] * 5


def test_grain_checks(spark, odd_dir, handed_over):
    given = handed_over("mart_grain_checks")
    jobs.mart_grain_checks(spark, odd_dir)
    shop, targets = given
    assert [raw_tables(df) for df in (shop.order_mart, shop.person_orders, shop.features, targets)] == [set()] * 4


def test_both_campaign_lists_share_lines_and_payments(spark, odd_dir, monkeypatch):
    summed, item_agg = [], jobs.ords.order_item_agg
    monkeypatch.setattr(jobs.ords, "order_item_agg", lambda *tables: summed.append(tables) or item_agg(*tables))
    jobs.campaign_delta_export(spark, odd_dir)
    assert len(summed) == 1


def test_batch(spark, odd_dir):
    results = Results(spark, odd_dir)
    assert raw_tables(results.features) == raw_tables(results.order_mart) == set()
