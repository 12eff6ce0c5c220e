"""The study of returning buyers against a plain NumPy fit of the same two models."""

import numpy as np
import pandas as pd
import pytest

from lifecart import jobs
from lifecart.functions.stats import chi2_1dof_sf, chi2_sf
from lifecart.operators import glm
from lifecart.plans import loyalty_drivers as drivers


def fitted(x, y):
    """Coefficients, robust errors and log-likelihood of a logit, by Newton steps on all rows at once."""
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        bread = np.linalg.pinv((x * (p * (1 - p))[:, None]).T @ x)
        beta = beta + bread @ x.T @ (y - p)
    meat = (x * ((y - p) ** 2)[:, None]).T @ x
    errors = np.sqrt(np.diag(bread @ meat @ bread) * len(y) / (len(y) - x.shape[1]))
    return beta, errors, float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))


@pytest.fixture(scope="module")
def features(spark):
    """First orders made up for the test; lateness and few stars keep people away."""
    rng = np.random.default_rng(4)
    n = 3000
    data = pd.DataFrame({effect.name: rng.normal(size=n) for effect in drivers.ORDER + drivers.SERVICE})
    data["late"] = (rng.random(n) < 0.3).astype(float)
    data["weekend"] = 1.0
    for name, levels in zip(drivers.WITHIN, (3, 2, 2)):
        data[name] = rng.integers(levels, size=n).astype(str)
    chance = 1 / (1 + np.exp(1 + 1.2 * data.late + 0.5 * data.stars_missing - 0.3 * data.basket_value))
    data["repeat_90d"] = (rng.random(n) < chance).astype(int)
    data.loc[:99, "late"] = np.nan
    frame = spark.createDataFrame(data.replace({np.nan: None}).astype({"late": object}), ", ".join(
        f"{c} {'string' if c in drivers.WITHIN else 'int' if c == 'repeat_90d' else 'double'}" for c in data.columns))
    return frame.repartition(7), data[100:]


@pytest.mark.parametrize("few", [64, 2])
def test_models_match_numpy(spark, features, monkeypatch, few):
    """With few sums for the driver, the partitions' sums are added in a tree."""
    monkeypatch.setattr(glm, "FEW", few)
    frame, data = features
    fits = drivers.compare_models(frame)
    rows = {row.effect: row for row in drivers.driver_table(spark, fits).collect()}
    assert "weekend" not in rows, "an effect that never varies can't be told"
    groups = pd.get_dummies(data[list(drivers.WITHIN)], drop_first=True).to_numpy(float)
    likelihoods = []
    for effects in (drivers.ORDER, drivers.ORDER + drivers.SERVICE):
        names = [effect.name for effect in effects if effect.name != "weekend"]
        x = np.column_stack([np.ones(len(data)), data[names].to_numpy(float), groups])
        beta, errors, likelihood = fitted(x, data.repeat_90d.to_numpy(float))
        likelihoods.append(likelihood)
    for i, name in enumerate(names, 1):
        assert rows[name].odds_ratio == pytest.approx(np.exp(beta[i]), rel=1e-6)
        assert rows[name].ci_high == pytest.approx(np.exp(beta[i] + 1.959963984540054 * errors[i]), rel=1e-6)
        assert rows[name].orders == len(data)
    gain, added, chance = drivers.service_matters(*fits)
    assert (gain, added) == (pytest.approx(2 * (likelihoods[1] - likelihoods[0]), rel=1e-6), 4)
    assert chance == rows["service"].p_value < 1e-9
    plot = drivers.odds_ratio_plot(drivers.driver_table(spark, fits)).collect()
    assert (plot[0].effect, plot[0].reading) == ("late", "keeps people away")


def test_chi_square_tails():
    assert chi2_sf(3.7, 1) == pytest.approx(chi2_1dof_sf(3.7), rel=1e-12)
    # 95 percent points from printed tables
    for dof, point in ((2, 5.991), (3, 7.815), (4, 9.488), (9, 16.919), (20, 31.410)):
        assert chi2_sf(point, dof) == pytest.approx(0.05, abs=2e-5)


def test_study_runs_on_the_shop(spark, sf001):
    rows = jobs.repeat_driver_models(spark, sf001).collect()
    assert {"late", "basket_value", "service"} <= {row.effect for row in rows}
    assert all(row.ci_low <= row.odds_ratio <= row.ci_high for row in rows if row.odds_ratio)
