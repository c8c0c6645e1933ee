"""Statistics against brute-force NumPy versions, planted structure and exact fits.

Survey rows here are made up for the tests.
"""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.stats import descriptives as DS
from ledgerline.stats import factor as FA
from ledgerline.stats import regression as RG
from ledgerline.stats import reliability as RL
from ledgerline.stats import repeated as RM
from ledgerline.stats.distributions import chi2_upper, f_upper, t_quantile, t_two_sided


def test_distribution_tails():
    assert math.isclose(t_two_sided(2.0, 10), 0.0733880, rel_tol=1e-5)
    assert math.isclose(t_quantile(0.975, 25), 2.0595386, rel_tol=1e-6)
    assert math.isclose(f_upper(3.0, 3, 100), 0.0341645, rel_tol=1e-4)
    assert math.isclose(chi2_upper(3.84, 1), 0.0500435, rel_tol=1e-4)


def test_quantiles_and_hinges_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 30, 101)] + [None, None, 500.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "respondent_id long, x double")
    long = DS.long_measures(df, ["x"])
    got = DS.descriptives(long).first()
    arr = np.array([v for v in vals if v is not None])
    assert got.n == len(arr) and got.missing == 2
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert math.isclose(getattr(got, name), float(np.quantile(arr, p)), abs_tol=1e-12)
    s = np.sort(arr)
    n = len(s)
    k = math.floor((n + 3) / 2) / 2
    lo = (s[math.floor(k) - 1] + s[math.ceil(k) - 1]) / 2
    hi = (s[math.floor(n + 1 - k) - 1] + s[math.ceil(n + 1 - k) - 1]) / 2
    out = {r.value for r in DS.outliers(long).collect()}
    assert out == {v for v in arr if v < lo - 1.5 * (hi - lo) or v > hi + 1.5 * (hi - lo)} and 500.0 in out


def test_ols_matches_lstsq(spark):
    rng = np.random.default_rng(5)
    n = 300
    c, p = rng.normal(14, 3, n), rng.normal(90, 20, n)
    y = 1 + 0.3 * c + 0.1 * p - 0.001 * c * p + rng.normal(0, 4, n)
    pdf = pd.DataFrame({"credits": c, "pi_sum": p, "phq9_sum": y})
    pdf.loc[5, "pi_sum"] = None
    df = spark.createDataFrame(pdf)
    got = {r.term: r for r in RG.ols(df, "phq9_sum", RG.interaction_terms()).collect()}
    ok = pdf.dropna()
    x = np.column_stack([np.ones(len(ok)), ok.credits, ok.pi_sum, ok.credits * ok.pi_sum])
    beta, rss, *_ = np.linalg.lstsq(x, ok.phq9_sum, rcond=None)
    s2 = rss[0] / (len(ok) - 4)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * s2)
    for i, term in enumerate(["(Intercept)", "credits", "pi_sum", "credits:pi_sum"]):
        assert math.isclose(got[term].estimate, beta[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[term].std_error, se[i], rel_tol=1e-6)
    tss = ((ok.phq9_sum - ok.phq9_sum.mean()) ** 2).sum()
    assert math.isclose(got["credits"].r_squared, 1 - rss[0] / tss, rel_tol=1e-9)


def test_pairwise_covariance_matches_pandas(spark):
    rng = np.random.default_rng(7)
    items = RL.FORM_ITEMS["B"]
    data = rng.integers(1, 6, (80, len(items))).astype(float)
    data[rng.random(data.shape) < 0.1] = np.nan
    pdf = pd.DataFrame(data, columns=items)
    pdf.insert(0, "form", "B")
    pdf["p7"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None))
    got = {(r.item_a, r.item_b): r for r in RL.item_correlations(df).collect()}
    cov, corr = pdf[items].cov(), pdf[items].corr()
    for a, b in [("p1", "p2"), ("s3", "n10"), ("s14", "n1")]:
        assert math.isclose(got[(a, b)].covariance, cov.loc[a, b], rel_tol=1e-9)
        assert math.isclose(got[(a, b)].correlation, corr.loc[a, b], rel_tol=1e-9)
    assert len(got) == len(items) * (len(items) - 1) // 2


def test_cfa_recovers_exact_model():
    items = RL.FORM_ITEMS["A"]
    model = FA.CfaModel(FA.CFA_MODELS["A"]["established"], items)
    rng = np.random.default_rng(11)
    theta = model.start(np.eye(model.p))
    nl = len(model.free_load)
    theta[:nl] = rng.uniform(0.6, 1.4, nl)
    phi = np.array([[0.6, 0.2, 0.1], [0.2, 0.5, 0.15], [0.1, 0.15, 0.4]])
    for k, (a, b) in enumerate(model.phi_idx):
        theta[nl + k] = phi[a, b]
    theta[nl + len(model.phi_idx):] = rng.uniform(0.3, 0.8, model.p)
    s = model.sigma(theta)
    est, f_min, converged, _ = FA.fit_cfa(model, s, 500)
    assert converged and f_min < 1e-9
    assert np.allclose(est, theta, atol=1e-5)


def test_efa_recovers_planted_loadings():
    rng = np.random.default_rng(13)
    true = np.zeros((12, 3))
    for f in range(3):
        true[4 * f:4 * f + 4, f] = rng.uniform(0.6, 0.85, 4)
    r = true @ true.T
    np.fill_diagonal(r, 1.0)
    load = FA.arrange(FA.varimax(FA.minres(r, 3)))
    # Each planted block loads on one factor, recovered up to order.
    for f in range(3):
        block = np.abs(load[4 * f:4 * f + 4])
        col = int(np.argmax(block.sum(axis=0)))
        assert np.allclose(np.sort(block[:, col]), np.sort(true[4 * f:4 * f + 4, f]), atol=1e-4)


def _gls_loglik(y, x, lam, n):
    """Brute-force ML log-likelihood of the nested random-intercept model."""
    j8 = np.ones((8, 8))
    blocks = np.kron(np.eye(4), np.ones((2, 2)))
    # lam = (8 su + 2 sv + sr, 2 sv + sr, sr) -> variance components
    sr = lam[2]
    sv = (lam[1] - sr) / 2
    su = (lam[0] - lam[1]) / 8
    v = su * j8 + sv * blocks + sr * np.eye(8)
    vi = np.linalg.inv(v)
    xtx = sum(x.T @ vi @ x for _ in range(n))
    xty = sum(x.T @ vi @ y[i] for i in range(n))
    beta = np.linalg.solve(xtx, xty)
    ll = 0.0
    for i in range(n):
        r = y[i] - x @ beta
        ll += -0.5 * (8 * math.log(2 * math.pi) + np.linalg.slogdet(v)[1] + r @ vi @ r)
    return ll, beta


def test_mixed_models_match_brute_force(spark):
    rng = np.random.default_rng(17)
    n = 25
    cells = [(d, l) for d in RM.DRINK_LEVELS for l in ("dim", "bright")]
    rows = []
    for i in range(n):
        u = rng.normal(0, 5)
        v = {d: rng.normal(0, 3) for d in RM.DRINK_LEVELS}
        rows.append([i] + [60 - 3 * int(d) + (4 if l == "bright" else 0) + u + v[d] + rng.normal(0, 2)
                           for d, l in cells])
    cols = ["participant_id"] + [f"pints{d}_{l}" for d, l in cells]
    wide = spark.createDataFrame(pd.DataFrame(rows, columns=cols))
    fits = {r.model: r for r in RM.model_table(wide).collect()}
    y = np.array([r[1:] for r in rows])
    code = np.array([[RM.DRINK_CONTRASTS[c][RM.DRINK_LEVELS.index(d)] for c in RM.DRINK_CONTRASTS] for d, _ in cells])
    light = np.array([[-1 if l == "dim" else 1] for _, l in cells])
    x = np.column_stack([np.ones(8), code, light, code * light])
    fit = fits["interaction"]
    ll, beta = _gls_loglik(y, x, (fit.lambda1, fit.lambda2, fit.lambda3), n)
    assert math.isclose(fit.log_lik, ll, rel_tol=1e-9)
    est = {r.term: r.estimate for r in RM.contrasts(wide).collect()}
    assert math.isclose(est["(Intercept)"], beta[0], rel_tol=1e-9)
    assert math.isclose(est["drinkalcvno:lightsdimvbright"], beta[5], rel_tol=1e-6, abs_tol=1e-9)
    # The ML variances maximise the likelihood: nudging them lowers it.
    for k in range(3):
        lam = [fit.lambda1, fit.lambda2, fit.lambda3]
        lam[k] *= 1.05
        if lam[0] >= lam[1] >= lam[2]:
            assert _gls_loglik(y, x, lam, n)[0] < ll
    assert [fits[m].df for m in RM.MODELS] == [5, 8, 9, 12]


def test_parallel_analysis_finds_planted_factors(spark):
    rng = np.random.default_rng(19)
    n = 400
    traits = rng.normal(size=(n, 3))
    items = RL.FORM_ITEMS["A"]
    data = {}
    for it in items:
        k = "psn".index(it[0])
        data[it] = np.clip(np.round(3 + 0.9 * traits[:, k] + rng.normal(0, 0.7, n)), 1, 5)
    pdf = pd.DataFrame(data)
    pdf.insert(0, "form", "A")
    pdf.insert(0, "respondent_id", np.arange(n))
    for extra in ("s14",):
        pdf[extra] = None
    got = FA.parallel_analysis(spark.createDataFrame(pdf), replicates=10, forms={"A": items}).first()
    assert got.n_factors == 3


def test_fit_of_planted_factors(spark):
    rng = np.random.default_rng(23)
    n, items = 3000, RL.FORM_ITEMS["A"]
    weight = np.zeros((30, 3))
    for i, item in enumerate(items):
        weight[i, "psn".index(item[0])] = 0.7
    data = rng.normal(size=(n, 3)) @ weight.T + rng.normal(size=(n, 30)) * np.sqrt(0.51)
    frame = pd.DataFrame(data, columns=items).assign(form="A", s14=None)
    pairs = RL.pairwise(spark.createDataFrame(frame), {"A": items})
    size = spark.createDataFrame([("A", n)], "form string, n long")
    got = FA.efa_fit(pairs, size, {"A": 3}, {"A": items}).toPandas()
    assert got["cumulative"].iloc[-1] == pytest.approx(0.49, abs=0.02) and got["factor"].tolist() == [1, 2, 3]
    assert set(got["df"]) == {348} and set(got["respondents"]) == {n}
    # The right number of factors fits as closely as chance allows; too few do not.
    assert got["chi_square"][0] < 348 + 4 * np.sqrt(2 * 348) and got["rmsea_low"][0] <= got["rmsea"][0] <= got["rmsea_high"][0] < 0.02
    poor = FA.efa_fit(pairs, size, {"A": 2}, {"A": items}).first()
    assert poor.rmsea_low > 0.05
    r = np.corrcoef(data.T)
    load = FA.rotated_loadings(r, 3)
    implied = load @ load.T - np.diag((load ** 2).sum(axis=1)) + np.eye(30)
    want = (np.trace(np.linalg.inv(implied) @ r) - np.log(np.linalg.det(r) / np.linalg.det(implied)) - 30) * (n - 1 - 65 / 6 - 2)
    assert got["chi_square"][0] == pytest.approx(want, rel=1e-6)
    r[0, 1] = r[1, 0] = np.nan
    assert FA.loadings_fit(r, load, n)["rmsea"] is None


def test_random_correlations_are_those_of_random_answers():
    rng = np.random.default_rng(29)
    drawn = np.array([FA.random_correlations(rng, 12, 4)[2, 1] for _ in range(4000)])
    answers = np.array([np.corrcoef(rng.normal(size=(4, 12)))[2, 1] for _ in range(4000)])
    assert np.quantile(drawn, [0.1, 0.5, 0.9]) == pytest.approx(np.quantile(answers, [0.1, 0.5, 0.9]), abs=0.03)
