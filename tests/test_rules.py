"""Boundary cases of the per-row business rules, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from lifecart.functions import columns as C


def _one_col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_lifecycle_boundaries(spark):
    rows = [(30, 1), (30, 2), (31, 1), (90, 3), (91, 1), (180, 2), (181, 1), (0, 1)]
    got = _one_col(spark, rows, "r int, n int", C.lifecycle_stage("r", "n"))
    assert got == ["new_customer", "active_customer", "active_customer", "active_customer",
                   "at_risk", "at_risk", "churned", "new_customer"]


def test_value_segment_is_inclusive_at_thresholds(spark):
    rows = [(10.0,), (20.0,), (50.0,), (80.0,), (99.0,), (None,)]
    got = _one_col(spark, rows, "t double",
                   C.value_segment("t", F.lit(20.0), F.lit(80.0)))
    assert got == ["low_value", "mid_value", "mid_value", "high_value", "high_value", "low_value"]


def test_delay_bucket_edges(spark):
    rows = [(0, -5), (1, 0), (1, 3), (1, 4), (1, 7), (1, 8), (1, 14), (1, 15), (None, None)]
    got = _one_col(spark, rows, "d int, days int", C.delay_bucket("d", "days"))
    assert got == ["on_time", "delay_1_3", "delay_1_3", "delay_4_7", "delay_4_7", "delay_8_14",
                   "delay_8_14", "delay_15_plus", None]


def test_delayed_flag_grains(spark):
    late_same_day = (dt.datetime(2018, 1, 5, 18, 0), dt.datetime(2018, 1, 5, 0, 0))
    early = (dt.datetime(2018, 1, 4, 9, 0), dt.datetime(2018, 1, 5, 0, 0))
    missing = (None, dt.datetime(2018, 1, 5, 0, 0))
    df = spark.createDataFrame([late_same_day, early, missing], "a timestamp, e timestamp")
    ts = [r[0] for r in df.select(C.delayed_flag("a", "e")).collect()]
    day = [r[0] for r in df.select(C.delayed_flag("a", "e", grain="date")).collect()]
    assert ts == [1, 0, None]
    assert day == [0, 0, None]


def test_day_diff_ignores_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 2, 0, 1), dt.datetime(2018, 1, 1, 23, 59)),
                                (None, dt.datetime(2018, 1, 1))], "a timestamp, b timestamp")
    assert [r[0] for r in df.select(C.day_diff("a", "b")).collect()] == [1, None]


def test_low_score_flag_keeps_missing_scores_missing(spark):
    got = _one_col(spark, [(1,), (2,), (3,), (None,)], "s int", C.low_score_flag("s"))
    assert got == [1, 1, 0, None]


def test_frequency_score_bands(spark):
    got = _one_col(spark, [(n,) for n in (1, 2, 3, 4, 5, 9, 10)], "n int", C.frequency_score("n"))
    assert got == [1, 2, 3, 3, 4, 4, 5]


def test_exact_ratio_rounds_half_away_from_zero(spark):
    rows = [(1, 8), (3, 8), (5, 8), (1, 0), (None, 3)]
    got = _one_col(spark, rows, "a int, b int", C.exact_ratio("a", "b", 2))
    assert got == [0.13, 0.38, 0.63, None, None]
    assert _one_col(spark, [(1, 3)], "a int, b int", C.pct("a", "b")) == [33.33]


def test_first_match_takes_first_true_rule(spark):
    df = spark.createDataFrame([(5,), (15,), (25,)], "x int")
    rule = C.first_match([(F.col("x") > 20, "big"), (F.col("x") > 10, "mid")], "small")
    assert [r[0] for r in df.select(rule).collect()] == ["small", "mid", "big"]


def test_has_text_rejects_blank(spark):
    got = _one_col(spark, [("ok",), ("   ",), ("",), (None,)], "s string", C.has_text("s"))
    assert got == [True, False, False, False]


def test_position_in_gives_custom_order(spark):
    got = _one_col(spark, [("delay_4_7",), ("on_time",), ("other",)], "b string",
                   C.position_in("b", C.DELAY_BUCKETS))
    assert got == [3, 1, 0]
