"""Closed-form checks of the experiment tests, the decision rule and the regression."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarflow.plans import stats


def sample(spark, control, treatment):
    rows = [("c", float(v)) for v in control] + [("t", float(v)) for v in treatment]
    return spark.createDataFrame(rows, "customer_state string, delivery_days double")


def test_welch_and_interval_fixture(spark):
    s = sample(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])
    r = stats.sample_stats(s, stats.pair_frame(spark, "c", "t")).collect()[0]
    assert (r.n_control, r.n_treatment) == (5, 5)
    assert r.effect_size == pytest.approx(3.0)
    assert r.se == pytest.approx(1.581139, abs=1e-6)
    assert r.t_stat == pytest.approx(1.897367, abs=1e-6)
    assert r.df == pytest.approx(5.882353, abs=1e-6)
    assert r.p_value == pytest.approx(0.107531, abs=1e-6)
    assert (r.ci_low, r.ci_high) == (pytest.approx(-0.099032, abs=1e-6), pytest.approx(6.099032, abs=1e-6))


def test_small_or_constant_groups_give_null_tests(spark):
    pair = stats.pair_frame(spark, "c", "t")
    one = stats.sample_stats(sample(spark, [1], [2, 3]), pair).collect()[0]
    assert one.t_stat is None and one.p_value is None and one.se is None and one.control_mean == 1.0
    flat = stats.sample_stats(sample(spark, [2, 2], [2, 2]), pair).collect()[0]
    assert flat.se == 0.0 and flat.t_stat is None and flat.df is None
    empty = stats.sample_stats(sample(spark, [], [1, 2]), pair).collect()[0]
    assert empty.n_control == 0 and empty.control_mean is None


@pytest.mark.parametrize(
    "p, effect, low, high, expected",
    [
        (0.01, -2.0, -3.0, -1.0, "ship"),
        (0.20, -2.0, -4.0, 0.5, "needs_more_data"),
        (0.20, 0.1, -0.5, 0.7, "no_ship"),
        (None, None, None, None, "needs_more_data"),
        (0.01, -0.5, -0.8, -0.2, "no_ship"),
    ],
)
def test_decision_rule(spark, p, effect, low, high, expected):
    df = spark.createDataFrame([(p, effect, low, high)], "p_value double, effect_size double, ci_low double, ci_high double")
    r = stats.experiment_decision(df, min_effect=1.0).collect()[0]
    assert r.decision == expected
    if p is None:
        assert r.statistically_significant is None and r.practically_significant is None


def cohort(spark, rows):
    return spark.createDataFrame(
        rows, "first_order_value double, first_order_state string, first_order_category string, is_repeat_purchaser int"
    )


def test_state_only_logit_has_closed_form(spark):
    rows = [(None, "aa", "x", int(i < 2)) for i in range(10)] + [(None, "bb", "x", int(i < 5)) for i in range(10)]
    fit = stats.fit_repeat_logit(cohort(spark, rows), numeric=())
    terms = {r.term: r for r in stats.logit_terms(spark, fit).collect()}
    assert set(terms) == {"intercept", "first_order_state[T.bb]"}
    assert terms["intercept"].coefficient == pytest.approx(-math.log(4), abs=1e-6)
    assert terms["intercept"].std_error == pytest.approx(0.790569, abs=1e-6)
    assert terms["first_order_state[T.bb]"].coefficient == pytest.approx(math.log(4), abs=1e-6)
    assert terms["first_order_state[T.bb]"].std_error == pytest.approx(1.012423, abs=1e-6)
    fs = stats.logit_fit_stats(spark, fit).collect()[0]
    assert fs.converged and fs.n_obs == 20 and fs.df_model == 1 and fs.df_resid == 18
    assert fs.pseudo_r2 == pytest.approx(0.078264, abs=1e-6)
    assert 0 < fs.llr_p_value < 1


def test_separated_level_gives_null_estimates(spark):
    rows = [(float(i), "aa", "x", 0) for i in range(5)] + [(float(i), "bb", "x", i % 2) for i in range(6)]
    fit = stats.fit_repeat_logit(cohort(spark, rows))
    out = stats.logit_terms(spark, fit).collect()
    assert not fit.converged and all(r.coefficient is None and r.std_error is None for r in out)
    assert stats.logit_fit_stats(spark, fit).collect()[0].log_likelihood is None


def test_full_model_solves_the_score_equations(spark):
    random.seed(3)
    states = ["aa", "bb", "cc"]
    rows = []
    for _ in range(600):
        s = random.choice(states)
        v = random.uniform(10, 500)
        p = 1 / (1 + math.exp(-(-2 + 0.002 * v + {"aa": 0, "bb": 0.5, "cc": -0.4}[s])))
        rows.append((v, s, "x", int(random.random() < p)))
    fit = stats.fit_repeat_logit(cohort(spark, rows))
    assert fit.converged
    coef = dict(zip(fit.terms, fit.coefficients))
    x = np.array([[1.0, v, float(s == "bb"), float(s == "cc")] for v, s, _, _ in rows])
    y = np.array([r[3] for r in rows], dtype=float)
    beta = np.array([coef["intercept"], coef["first_order_value"], coef["first_order_state[T.bb]"],
                     coef["first_order_state[T.cc]"]])
    p = 1 / (1 + np.exp(-x @ beta))
    assert np.abs(x.T @ (y - p)).max() < 1e-4
    info = x.T @ (x * (p * (1 - p))[:, None])
    se = np.sqrt(np.diag(np.linalg.inv(info)))
    assert np.allclose(se, fit.std_errors, rtol=1e-4)


def test_separation_by_a_number_gives_null_estimates(spark):
    rows = [(float(i), "aa" if i % 2 else "bb", "x", int(i >= 10)) for i in range(20)]
    fit = stats.fit_repeat_logit(cohort(spark, rows))
    assert not fit.converged and all(r.coefficient is None for r in stats.logit_terms(spark, fit).collect())
    assert not stats.logit_fit_stats(spark, fit).first().converged
    overlap = rows + [(3.0, "aa", "x", 1), (15.0, "bb", "x", 0)]
    assert stats.fit_repeat_logit(cohort(spark, overlap)).converged


def test_a_single_state_has_no_indicator(spark):
    rows = [(float(i), "aa", "x", int(i % 3 == 0)) for i in range(30)]
    fit = stats.fit_repeat_logit(cohort(spark, rows))
    assert fit.converged and fit.terms == ["intercept", "first_order_value"]
    only = stats.fit_repeat_logit(cohort(spark, rows), numeric=())
    assert only.coefficients == pytest.approx([math.log(0.5)]) and only.std_errors == pytest.approx([1 / math.sqrt(30 * 2 / 9)])
    assert stats.logit_fit_stats(spark, only).first().pseudo_r2 == pytest.approx(0)


def test_a_predictor_that_follows_from_others_gives_null_estimates(spark):
    constant = [(5.0, s, "x", i % 2) for i in range(8) for s in ("aa", "bb")]
    assert not stats.fit_repeat_logit(cohort(spark, constant)).converged
    twice = [(float(i), s, s, i % 2) for i in range(8) for s in ("aa", "bb")]
    fit = stats.fit_repeat_logit(cohort(spark, twice), categorical=("first_order_state", "first_order_category"))
    assert not fit.converged and len(stats.logit_terms(spark, fit).collect()) == 4


@pytest.mark.parametrize("seed", range(40))
def test_finite_maxima_are_told_from_separated_outcomes(seed):
    """Against the definition: outcomes separate if some direction puts them on either side of 0."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([np.ones(12), rng.integers(-3, 4, 12), rng.integers(0, 2, 12)]).astype(float)
    y = (rng.random(12) < 1 / (1 + np.exp(-rng.choice([0, 2, 9]) * x[:, 1]))).astype(float)
    if np.linalg.matrix_rank(x) < 3:
        return
    signed = x * np.where(y > 0, 1, -1)[:, None]
    # a separating direction, if any, can be turned until two rows lie on the border
    borders = [np.cross(a, b) for i, a in enumerate(x) for b in x[:i]]
    apart = any((signed @ (s * d) >= -1e-9).all() and np.abs(d).max() > 0 for d in borders for s in (1, -1))
    assert stats.has_finite_maximum(x, y) == (not apart)
