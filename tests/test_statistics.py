"""Statistics computed by Spark jobs against brute-force NumPy/Python versions on rows built here."""

import datetime as dt
import math

import numpy as np
import pytest

from lifecart.functions.stats import chi2_1dof_sf, chi_square_2x2, normal_cdf, normal_ppf
from lifecart.operators.glm import fit_logistic
from lifecart.plans import delivery as dlv
from lifecart.plans import experiment as exp


def test_distribution_helpers():
    assert normal_ppf(0.975) == pytest.approx(1.959963984540054, abs=1e-12)
    assert normal_cdf(normal_ppf(0.01)) == pytest.approx(0.01, abs=1e-14)
    assert chi2_1dof_sf(3.841458820694124) == pytest.approx(0.05, abs=1e-12)
    assert chi_square_2x2(0, 0, 3, 4)[0] is None


def _chi2_numpy(t, yates):
    t = np.asarray(t, dtype=float)
    e = np.outer(t.sum(1), t.sum(0)) / t.sum()
    dev = np.abs(t - e)
    if yates:
        dev = np.clip(dev - 0.5, 0, None)
    return float((dev ** 2 / e).sum())


@pytest.mark.parametrize("cells", [(10, 20, 30, 40), (1, 50, 7, 300), (12, 3, 2, 9)])
def test_chi_square_matches_table_formula(spark, cells):
    a, b, c, d = cells
    rows = ([(1, 1)] * a + [(1, 0)] * b + [(0, 1)] * c + [(0, 0)] * d
            + [(None, 1), (1, None)])  # rows with a missing flag are outside the table
    sample = spark.createDataFrame(rows, "is_delayed int, is_low_score int")
    got = dlv.chi_square_stats(sample)
    want = _chi2_numpy([[a, b], [c, d]], yates=True)
    assert got["_chi2_raw"] == pytest.approx(want, rel=1e-12)
    assert got["n"] == a + b + c + d
    assert got["cramers_v"] == round(math.sqrt(want / (a + b + c + d)), 4)


def _u_pairwise(x, y):
    """U of x versus y by comparing every pair (ties count one half)."""
    return sum(1.0 if xi > yj else 0.5 if xi == yj else 0.0 for xi in x for yj in y)


def test_rank_sum_matches_pairwise_count(spark):
    rng = np.random.default_rng(7)
    on_time = rng.integers(1, 6, 140).tolist()
    delayed = rng.choice([1, 1, 2, 3, 5], 60).tolist()
    rows = ([(int(s), 0) for s in on_time] + [(int(s), 1) for s in delayed]
            + [(None, 0), (4, None)])
    sample = spark.createDataFrame(rows, "review_score int, is_delayed int")
    got = dlv.rank_sum_stats(sample)
    assert got["n_on_time"] == 140 and got["n_delayed"] == 60
    assert got["u_statistic"] == pytest.approx(_u_pairwise(on_time, delayed), abs=1e-9)
    # tie-corrected normal approximation with continuity correction
    allv = np.array(on_time + delayed)
    _, t = np.unique(allv, return_counts=True)
    n0, n1, n = 140, 60, 200
    var = n0 * n1 / 12.0 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1)))
    z = (abs(got["u_statistic"] - n0 * n1 / 2.0) - 0.5) / math.sqrt(var)
    assert got["p_value"] == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-9)


def _logit_numpy(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ beta))
        h = x.T @ (x * (mu * (1 - mu))[:, None])
        step = np.linalg.solve(h, x.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    mu = 1 / (1 + np.exp(-x @ beta))
    h = x.T @ (x * (mu * (1 - mu))[:, None])
    bread = np.linalg.inv(h)
    meat = x.T @ (x * ((y - mu) ** 2)[:, None])
    n, k = x.shape
    hc1 = bread @ meat @ bread * n / (n - k)
    return beta, np.sqrt(np.diag(bread)), np.sqrt(np.diag(hc1))


def test_logistic_fit_matches_numpy_newton(spark):
    rng = np.random.default_rng(11)
    n = 600
    x1 = rng.normal(size=n)
    grp = rng.choice(["a", "b", "c"], n)
    eta = -0.4 + 1.1 * x1 + np.where(grp == "b", 0.7, 0.0) + np.where(grp == "c", -0.5, 0.0)
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    df = spark.createDataFrame([(int(a), float(b), str(c)) for a, b, c in zip(y, x1, grp)],
                               "y int, x1 double, g string").repartition(5)
    design = np.column_stack([np.ones(n), x1, (grp == "b").astype(float), (grp == "c").astype(float)])
    beta, se, se_hc1 = _logit_numpy(design, y.astype(float))

    plain = fit_logistic(df, "y", ["x1"], ["g"])
    assert plain.terms == ["Intercept", "x1", "g[T.b]", "g[T.c]"]
    assert plain.n_obs == n and plain.converged
    np.testing.assert_allclose(plain.coef, beta, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(plain.se, se, rtol=1e-7)
    ybar = y.mean()
    assert plain.null_loglik == pytest.approx(n * (ybar * math.log(ybar)
                                                   + (1 - ybar) * math.log(1 - ybar)))

    robust = fit_logistic(df, "y", ["x1"], ["g"], cov_type="HC1")
    np.testing.assert_allclose(robust.se, se_hc1, rtol=1e-7)


def test_two_proportion_and_cmh_match_direct_formulas(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2018, 1, 1) + dt.timedelta(days=int(d)) for d in rng.integers(0, 35, 400)]
    arm = rng.choice(["control", "treatment"], 400)
    conv = (rng.random(400) < np.where(arm == "treatment", 0.3, 0.2)).astype(int)
    rows = [(f"p{i}", str(a), d, int(c)) for i, (a, d, c) in enumerate(zip(arm, days, conv))]
    df = spark.createDataFrame(rows, "customer_unique_id string, arm string, "
                                     "first_purchase_date date, converted int")

    tp = exp.two_proportion_test(spark, df).first()
    nt, nc = int((arm == "treatment").sum()), int((arm == "control").sum())
    ct, cc = int(conv[arm == "treatment"].sum()), int(conv[arm == "control"].sum())
    pool = (ct + cc) / (nt + nc)
    z = (ct / nt - cc / nc) / math.sqrt(pool * (1 - pool) * (1 / nt + 1 / nc))
    assert (tp["n_treatment"], tp["conv_treatment"], tp["n_control"], tp["conv_control"]) == \
        (nt, ct, nc, cc)
    assert tp["z"] == pytest.approx(z, rel=1e-12)

    # strata are Monday-starting weeks of the first purchase date
    weeks = {}
    for a, d, c in zip(arm, days, conv):
        wk = d - dt.timedelta(days=d.weekday())
        t = weeks.setdefault(wk, [0, 0, 0, 0])
        t[(0 if a == "treatment" else 2) + (0 if c == 1 else 1)] += 1
    num = den = dev = var = 0.0
    used = 0
    for a, b, c, d in weeks.values():
        n = a + b + c + d
        if n < 2:
            continue
        used += 1
        num += a * d / n
        den += b * c / n
        dev += a - (a + b) * (a + c) / n
        var += (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))
    cmh = exp.cmh_test(spark, df).first()
    assert cmh["strata"] == used
    assert cmh["common_odds_ratio"] == pytest.approx(num / den, rel=1e-12)
    assert cmh["cmh_statistic"] == pytest.approx((abs(dev) - 0.5) ** 2 / var, rel=1e-12)


def test_kaplan_meier_matches_product_limit(spark):
    rng = np.random.default_rng(5)
    analysis = dt.date(2018, 9, 1)
    rows, obs = [], []
    for i in range(300):
        first = analysis - dt.timedelta(days=int(rng.integers(1, 400)))
        if rng.random() < 0.3:
            gap = int(rng.integers(0, 200))
            second = dt.datetime.combine(first, dt.time(10)) + dt.timedelta(days=gap)
            if second.date() < analysis:
                rows.append((f"p{i}", first, second, analysis))
                obs.append((gap, 1))
                continue
        rows.append((f"p{i}", first, None, analysis))
        obs.append(((analysis - first).days, 0))
    df = spark.createDataFrame(rows, "customer_unique_id string, first_purchase_date date, "
                                     "second_purchase_datetime timestamp, analysis_date date")
    got = [(r["t"], r["at_risk"], r["events"], r["survival"])
           for r in exp.kaplan_meier(df).orderBy("t").collect()]
    want, s = [], 1.0
    for t in sorted({t for t, e in obs if e}):
        at_risk = sum(1 for u, _ in obs if u >= t)
        events = sum(1 for u, e in obs if u == t and e)
        s *= 1 - events / at_risk
        want.append((t, at_risk, events, s))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    np.testing.assert_allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-10)


def test_log_rank_matches_direct_sum(spark):
    rng = np.random.default_rng(9)
    analysis = dt.date(2018, 9, 1)
    firsts, arms, obs = [], [], []
    for i in range(250):
        arm = "treatment" if i % 2 else "control"
        first = analysis - dt.timedelta(days=int(rng.integers(5, 300)))
        rate = 0.5 if arm == "treatment" else 0.3
        second = None
        if rng.random() < rate:
            gap = int(rng.integers(0, 60))
            if first + dt.timedelta(days=gap) < analysis:
                second = dt.datetime.combine(first, dt.time(8)) + dt.timedelta(days=gap)
        time = (second.date() - first).days if second else (analysis - first).days
        firsts.append((f"p{i}", first, second, analysis))
        arms.append((f"p{i}", arm))
        obs.append((arm, time, 1 if second else 0))
    fdf = spark.createDataFrame(firsts, "customer_unique_id string, first_purchase_date date, "
                                        "second_purchase_datetime timestamp, analysis_date date")
    adf = spark.createDataFrame(arms, "customer_unique_id string, arm string")
    got = exp.log_rank_test(spark, fdf, adf).first()

    o1 = e1 = v = 0.0
    for t in sorted({t for _, t, e in obs if e}):
        r1 = sum(1 for a, u, _ in obs if a == "treatment" and u >= t)
        r0 = sum(1 for a, u, _ in obs if a == "control" and u >= t)
        d = sum(1 for _, u, e in obs if u == t and e)
        n = r1 + r0
        o1 += sum(1 for a, u, e in obs if a == "treatment" and u == t and e)
        e1 += d * r1 / n
        if n > 1:
            v += d * (r1 / n) * (r0 / n) * (n - d) / (n - 1)
    assert got["persons_treatment"] == 125 and got["persons_control"] == 125
    assert got["events_treatment"] == o1
    assert got["expected_treatment"] == pytest.approx(e1, rel=1e-12)
    assert got["chi_square"] == pytest.approx((o1 - e1) ** 2 / v, rel=1e-12)
