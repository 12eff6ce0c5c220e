"""Exact rank selection against sorting in Python, on rows built here."""

from decimal import Decimal

import numpy as np
import pytest

from lifecart.operators.quantiles import RankRequest, double_percentiles, nearest_rank, values_at_ranks


def test_nearest_rank_is_exact():
    assert nearest_rank(0.6, 5) == 3
    assert nearest_rank(0.2, 5) == 1
    assert nearest_rank(0.2, 6) == 2
    assert nearest_rank(0.0, 4) == 1


@pytest.mark.parametrize("max_buckets", [2, 7, 4096])
def test_values_at_ranks_match_sorting(spark, max_buckets):
    rng = np.random.default_rng(13)
    days = [int(x) for x in rng.integers(-40, 900, 500)]
    # money with a hot value holding a third of the rows, plus nulls and repeats
    money = [Decimal("19.99")] * 200 + [Decimal(int(x)).scaleb(-2) for x in rng.integers(0, 10**7, 340)]
    rows = [(days[i % 500], money[i] if i < len(money) else None) for i in range(600)]
    rows += [(None, Decimal("0.01"))] * 30
    df = spark.createDataFrame(rows, "d int, m decimal(20,2)").repartition(6)
    n = len(rows)
    ranks = [1, 2, 29, 30, 31, 250, nearest_rank(0.6, n), n - 1, n]
    wanted = ([RankRequest(f"d{r}", "d", r) for r in ranks]
              + [RankRequest(f"m{r}", "m", r, 2) for r in ranks])
    count, got = values_at_ranks(df, wanted, max_buckets=max_buckets)
    assert count == n

    def nulls_first(values):
        return sorted(values, key=lambda v: (v is not None, v if v is not None else 0))

    d_sorted = nulls_first([r[0] for r in rows])
    m_sorted = nulls_first([r[1] for r in rows])
    for r in ranks:
        assert got[f"d{r}"] == d_sorted[r - 1], r
        assert got[f"m{r}"] == m_sorted[r - 1], r


def test_empty_input(spark):
    df = spark.createDataFrame([], "d int")
    assert values_at_ranks(df, [RankRequest("x", "d", 1)]) == (0, {"x": None})


@pytest.mark.parametrize("max_buckets", [2, 5, 4096])
def test_double_percentiles_match_numpy(spark, max_buckets):
    rng = np.random.default_rng(17)
    vals = list(rng.random(400) / 7.0) + [0.1] * 150 + [1.0 / 3.0] * 3 + [0.0]
    rows = [(float(x),) for x in vals] + [(None,)] * 20
    df = spark.createDataFrame(rows, "s double").repartition(5)
    qs = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = double_percentiles(df, "s", qs, max_buckets=max_buckets)
    srt = sorted(vals)
    m = len(srt)
    for q, g in zip(qs, got):
        pos = q * (m - 1)
        lo, hi = int(np.floor(pos)), int(np.ceil(pos))
        want = srt[lo] if lo == hi else (hi - pos) * srt[lo] + (pos - lo) * srt[hi]
        assert g == want, (q, g, want)
