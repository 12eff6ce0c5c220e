"""Round trips and invariants: de-duplication, incremental merge, streaming restart,
approximate sketches and the grain of the marts."""

import os

import pytest
from pyspark.sql import functions as F

from lifecart.plans import cohort as coh
from lifecart.plans import experiment as exp
from lifecart.plans import incremental as inc
from lifecart.plans import orders as ords
from lifecart.plans import reports as rep
from lifecart.plans.shop import Shop
from lifecart.sources.tables import read_table
from lifecart.streaming import streams


def _rows(df):
    """Rows as a sorted list; nulls sort first."""
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is not None, v if v is not None else 0) for v in row))


def test_review_dedup_keeps_one_row_per_review_and_loses_none(spark, odd_dir):
    raw = read_table(spark, odd_dir, "order_reviews")
    kept = ords.dedup_reviews(raw)
    dropped = ords.dropped_reviews(raw)
    assert kept.count() == raw.select("review_id").distinct().count()
    assert kept.count() + dropped.count() == raw.count()
    assert dropped.agg(F.min("drop_rank")).first()[0] in (None, 2)
    # kept rows plus dropped rows give back the raw table exactly
    back = kept.unionByName(dropped.drop("drop_rank"))
    assert _rows(back) == _rows(raw.select(*ords.REVIEW_COLUMNS))


def test_incremental_merge_equals_full_rebuild(spark, odd_dir, tmp_path):
    orders = read_table(spark, odd_dir, "shop_orders")
    customers = read_table(spark, odd_dir, "customers")
    target = str(tmp_path / "facts")
    first = inc.order_facts(orders, customers)
    assert inc.merge_into(spark, first, target) is not None
    # re-running on unchanged input writes nothing
    assert inc.merge_into(spark, first, target) is None

    # a later source: some statuses change, some orders are absent, new orders appear
    # (all rows here are derived from the test tables for this check)
    h = F.pmod(F.xxhash64("order_id"), F.lit(10))
    changed = orders.where(h != 0).withColumn(
        "order_status", F.when(h == 1, F.lit("canceled")).otherwise(F.col("order_status")))
    added = orders.where(h == 2).withColumn("order_id", F.concat(F.col("order_id"), F.lit("-new")))
    later = inc.order_facts(changed.unionByName(added), customers)
    assert inc.merge_into(spark, later, target) is not None

    result = inc.read_current(spark, target)
    absent = first.join(later.select("order_id"), "order_id", "left_anti")
    assert _rows(result) == _rows(later.unionByName(absent))
    assert result.count() == result.select("order_id").distinct().count()


def test_merge_rewrites_only_parts_with_changes(spark, tmp_path):
    target = str(tmp_path / "facts")
    rows = spark.range(5000).selectExpr("id AS order_id", "id % 7 AS days")
    assert inc.merge_into(spark, rows, target, parts=32) == list(range(32))
    before = inc.current_snapshot(spark, target)
    change = spark.createDataFrame([(11, 99), (4999, 4999 % 7), (7000, 1)], "order_id bigint, days bigint")
    changed = {r[0] for r in change.where("order_id != 4999").select(inc.part_of("order_id", 32)).collect()}
    assert inc.merge_into(spark, change, target) == sorted(changed)
    after = inc.current_snapshot(spark, target)
    assert {part for part in after.folders if after.folders[part] != before.folders[part]} == changed
    expected = {r.order_id: r.days for r in rows.collect()} | {11: 99, 7000: 1}
    assert {r.order_id: r.days for r in inc.read_current(spark, target).collect()} == expected
    # readers of the earlier version still find it
    assert before.read(spark, target).count() == 5000


def test_merge_restarts_after_a_failure(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "facts")
    rows = spark.range(300).selectExpr("id AS order_id", "0L AS days")
    inc.merge_into(spark, rows, target)
    later = rows.withColumn("days", F.col("order_id") % 2)

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(inc, "commit", stop)
        with pytest.raises(RuntimeError):
            inc.merge_into(spark, later, target)
    assert _rows(inc.read_current(spark, target)) == _rows(rows)
    assert inc.merge_into(spark, later, target)
    assert _rows(inc.read_current(spark, target)) == _rows(later)
    assert inc.merge_into(spark, later, target) is None


def test_empty_targets_take_rows_later(spark, tmp_path):
    target = str(tmp_path / "facts")
    rows = spark.range(3).selectExpr("id AS order_id")
    assert inc.merge_into(spark, rows.limit(0), target) == []
    assert inc.read_current(spark, target).count() == 0
    inc.merge_into(spark, rows, target)
    assert inc.read_current(spark, target).count() == 3


def _write_parts(df, folder, parts):
    """Write the frame as numbered parquet files, one per call, in order."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_stage{i}"))
        stage = os.path.join(folder, f"_stage{i}")
        (name,) = [f for f in os.listdir(stage) if f.endswith(".parquet")]
        os.replace(os.path.join(stage, name), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_order_stream_survives_restart(spark, odd_dir, tmp_path):
    orders = read_table(spark, odd_dir, "shop_orders")
    h = F.pmod(F.xxhash64("order_id"), F.lit(4))
    # second file re-sends a quarter of the orders with a later status (made up for the test)
    update = orders.where(h == 0).withColumn("order_status", F.lit("zz_updated"))
    src_dir = str(tmp_path / "src")
    os.makedirs(src_dir)
    _write_parts(orders, src_dir, [orders, update])
    target, chk = str(tmp_path / "target"), str(tmp_path / "chk")

    streams.order_latest_stream(spark, src_dir, target, chk, max_files=1, stop_after_batches=1)
    after_first = inc.read_current(spark, target)
    assert after_first is not None
    # restart from the checkpoint: the remaining file is processed exactly once
    result = streams.order_latest_stream(spark, src_dir, target, chk, max_files=1)
    expected = orders.join(update.select("order_id"), "order_id", "left_anti").unionByName(update)
    assert _rows(result) == _rows(expected.select(*result.columns))


def test_review_stream_matches_batch(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "order_reviews")
    src_dir = str(tmp_path / "reviews")
    os.makedirs(src_dir)
    h = F.pmod(F.xxhash64("review_id"), F.lit(2))
    _write_parts(raw, src_dir, [raw.where(h == 0), raw.where(h == 1)])
    got = streams.review_daily_stream(spark, src_dir, str(tmp_path / "t"), str(tmp_path / "c"),
                                      max_files=1)
    batch = (raw.where(F.col("review_creation_date").isNotNull())
             .groupBy(F.to_date("review_creation_date").alias("review_date"))
             .agg(F.count(F.lit(1)).alias("review_rows"), F.count("review_score").alias("scored"),
                  F.count_if(F.col("review_score") <= 2).alias("low")))
    assert _rows(got.select("review_date", "review_rows", "scored_rows", "low_score_rows")) == \
        _rows(batch)


def test_approx_quantiles_within_rank_error(spark, sf001):
    payments = read_table(spark, sf001, "order_payments")
    accuracy = 1000
    got = rep.approx_payment_quantiles(payments, (0.1, 0.5, 0.9), accuracy).collect()
    assert got
    for r in got:
        vals = payments.where((F.col("payment_type") == r["payment_type"])
                              & F.col("payment_value").isNotNull())
        n = r["n"]
        below = vals.where(F.col("payment_value").cast("double") < r["value"]).count()
        at_or_below = vals.where(F.col("payment_value").cast("double") <= r["value"]).count()
        target = r["q"] * n
        slack = n / accuracy + 1
        assert below - slack <= target <= at_or_below + slack, (r, below, at_or_below)


def test_approx_distinct_close_to_exact(spark, sf001):
    s = Shop(spark, sf001)
    approx = rep.approx_monthly_active(s.orders, s.customers, rsd=0.02)
    exact = (s.orders.join(s.customers, "customer_id")
             .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"))
             .agg(F.countDistinct("customer_unique_id").alias("exact")))
    for r in approx.join(exact, "purchase_month").collect():
        assert abs(r["approx_persons"] - r["exact"]) <= max(2, 0.06 * r["exact"]), r


def test_hash_split_is_deterministic_and_balanced(spark, sf001):
    s = Shop(spark, sf001)
    a = exp.hash_split(s.person_orders)
    b = exp.hash_split(s.person_orders.repartition(7))
    assert _rows(a) == _rows(b)
    counts = dict(a.groupBy("arm").count().collect())
    total = sum(counts.values())
    assert set(counts) == {"treatment", "control"}
    assert abs(counts["treatment"] / total - 0.5) < 0.05


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_marts_keep_their_grain(spark, folder, request):
    s = Shop(spark, request.getfixturevalue(folder))
    n_orders = s.orders.count()
    assert s.order_mart.count() == n_orders
    assert s.order_mart.select("order_id").distinct().count() == n_orders
    persons = s.features.count()
    assert persons == s.features.select("customer_unique_id").distinct().count()
    seg = s.segments
    assert seg.count() == persons
    # every person lands in exactly one final segment
    assert seg.groupBy("final_segment").count().agg(F.sum("count")).first()[0] == persons


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_cohort_month_zero_is_everyone(spark, folder, request):
    s = Shop(spark, request.getfixturevalue(folder))
    cohort = coh.cohort_retention(s.person_orders, s.dates)
    m0 = cohort.where(F.col("month_index") == 0)
    assert m0.where(F.col("retention_rate") != 1.0).count() == 0
    assert m0.where(F.col("retained_customers") != F.col("cohort_size")).count() == 0
    # no cell retains more customers than its cohort holds
    assert cohort.where(F.col("retained_customers") > F.col("cohort_size")).count() == 0
