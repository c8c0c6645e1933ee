"""Exploratory and confirmatory factor analysis of the questionnaire forms.

Spark reduces the respondent rows to correlation or covariance matrices (see
``reliability.comoments``); each form's (or group's) small matrix is then
fitted on an executor in ``applyInPandas``:

* exploratory: minimum-residual (unweighted least squares) loadings by
  iterated principal axes, then Kaiser-normalised varimax rotation;
* parallel analysis: observed reduced-matrix eigenvalues against those of
  correlation matrices of unrelated items, drawn for the same number of answers;
* confirmatory: maximum-likelihood fit of correlated-factor models with marker
  loadings fixed at 1, by Fisher scoring, with chi-square, CFI, TLI, RMSEA
  (and interval), SRMR, AIC and BIC.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables
from .distributions import chi2_upper, rmsea_interval
from .reliability import FORM_ITEMS, listwise_covariance, pairwise

# Factors retained per form in the exploratory solution.
EFA_FACTORS = {"A": 8, "B": 5}

# Confirmatory models per form: the established three-scale model, and the
# model built from each form's exploratory solution (items may load on two factors).
CFA_MODELS = {
    "A": {
        "established": {
            "Prime": [f"p{i}" for i in range(1, 8)],
            "Second": [f"s{i}" for i in range(1, 14)],
            "Neutral": [f"n{i}" for i in range(1, 11)],
        },
        "exploratory": {
            "one": ["s1", "s2", "s3", "s5", "s7", "s10", "s11", "n4"],
            "two": ["s4", "s6", "s9"],
            "three": ["s2", "s3", "s7", "n1", "n3", "n8", "n9"],
            "four": ["p1", "p2", "p3"],
            "five": ["p6", "p7", "s13"],
            "six": ["p4", "p5"],
            "seven": ["s8", "n7"],
            "eight": ["n5", "n10"],
        },
    },
    "B": {
        "established": {
            "Prime": [f"p{i}" for i in range(1, 7)],
            "Second": [f"s{i}" for i in range(1, 15)],
            "Neutral": [f"n{i}" for i in range(1, 11)],
        },
        "exploratory": {
            "one": ["p4", "p5", "s4", "s7", "s8", "s13", "s14", "n1", "n2", "n3", "n5", "n6", "n7", "n8", "n9",
                    "n10"],
            "two": ["p6", "s1", "s2", "s3", "s5", "s7", "s8", "s10", "s11", "s12", "s14", "n4"],
            "three": ["p1", "p2", "p3"],
            "four": ["s4", "s6", "s9", "s10", "n2"],
            "five": ["p5", "p6", "s14", "n6"],
        },
    },
}

# ---------------------------------------------------------------- matrix helpers


def _matrix(pdf: pd.DataFrame, value: str, k: int, diag: float | None = None) -> np.ndarray:
    m = np.full((k, k), np.nan)
    a, b, v = pdf["pos_a"].to_numpy(int), pdf["pos_b"].to_numpy(int), pdf[value].to_numpy(float)
    m[a, b] = v
    m[b, a] = v
    if diag is not None:
        np.fill_diagonal(m, diag)
    return m


def smc(r: np.ndarray) -> np.ndarray:
    """Squared multiple correlations, the usual starting communalities."""
    try:
        inv = np.linalg.inv(r)
    except np.linalg.LinAlgError:
        inv = np.linalg.pinv(r)
    return np.clip(1.0 - 1.0 / np.diag(inv), 0.0, 1.0)


def minres(r: np.ndarray, m: int, tol: float = 1e-10) -> np.ndarray:
    """Unrotated minimum-residual loadings with communalities at most 1.

    Iterated principal axes give the free solution. Where an item's communality
    would exceed 1, the items' loadings are refitted under that bound. Each step
    lowers the residual, and steps end when it no longer falls.
    """
    h, last = smc(r), np.inf
    while True:
        rr = r.copy()
        np.fill_diagonal(rr, h)
        vals, vecs = np.linalg.eigh(rr)
        idx = np.argsort(vals)[::-1][:m]
        load = vecs[:, idx] * np.sqrt(np.clip(vals[idx], 0.0, None))
        residual = ((rr - load @ load.T) ** 2).sum()
        free = (load ** 2).sum(axis=1)
        change = np.max(np.abs(np.minimum(free, 1.0) - h))
        h = np.minimum(free, 1.0)
        if change < tol or residual >= last:
            return load if free.max() <= 1.0 else _bounded_minres(r, load, tol)
        last = residual


def _bounded_minres(r: np.ndarray, load: np.ndarray, tol: float) -> np.ndarray:
    """Minimum-residual loadings of length at most 1 per item, each item fitted to the others in turn."""
    load = load / np.maximum(np.sqrt((load ** 2).sum(axis=1)), 1.0)[:, None]
    others = ~np.eye(len(r), dtype=bool)
    last = np.inf
    while True:
        before = (load ** 2).sum(axis=1)
        for i, rest in enumerate(others):
            load[i] = _within_unit_ball(load[rest], r[i, rest])
        residual = ((r - load @ load.T)[others] ** 2).sum()
        if np.max(np.abs((load ** 2).sum(axis=1) - before)) < tol or residual >= last:
            return load
        last = residual


def _within_unit_ball(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x of length at most 1 with the smallest squared error of ``a @ x`` against ``b``."""
    free = np.linalg.lstsq(a, b, rcond=None)[0]
    if free @ free <= 1.0:
        return free
    vals, vecs = np.linalg.eigh(a.T @ a)
    c = vecs.T @ (a.T @ b)
    low, high = 0.0, float(np.linalg.norm(c))
    while low < (mid := (low + high) / 2) < high:
        if np.sum((c / (np.clip(vals, 0.0, None) + mid)) ** 2) > 1.0:
            low = mid
        else:
            high = mid
    return vecs @ (c / (np.clip(vals, 0.0, None) + high))


def varimax(load: np.ndarray, tol: float = 1e-12) -> np.ndarray:
    """Kaiser-normalised varimax rotation, turned until its criterion no longer grows."""
    p, m = load.shape
    if m < 2:
        return load
    norms = np.sqrt((load ** 2).sum(axis=1))
    norms[norms == 0] = 1.0
    x = load / norms[:, None]
    rot = np.eye(m)
    crit = 0.0
    while True:
        z = x @ rot
        grad = x.T @ (z ** 3 - z * ((z ** 2).sum(axis=0) / p))
        u, s, vt = np.linalg.svd(grad)
        rot = u @ vt
        new = s.sum()
        if new <= crit * (1 + tol):
            return (x @ rot) * norms[:, None]
        crit = new


def arrange(load: np.ndarray) -> np.ndarray:
    """Order factors by decreasing sum of squares; make each column sum positive."""
    order = np.argsort(-(load ** 2).sum(axis=0), kind="stable")
    load = load[:, order]
    signs = np.where(load.sum(axis=0) < 0, -1.0, 1.0)
    return load * signs


# ---------------------------------------------------------------- exploratory


EFA_SCHEMA = "form string, item string, factor int, loading double, communality double"


def rotated_loadings(r: np.ndarray, m: int) -> np.ndarray:
    """Varimax-rotated loadings of ``m`` factors; correlations that are not known count as 0."""
    return arrange(varimax(minres(np.where(np.isnan(r), 0.0, r), m)))


def efa(pairs: DataFrame, n_factors: dict[str, int] = EFA_FACTORS, forms=FORM_ITEMS) -> DataFrame:
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        form = pdf["form"].iloc[0]
        items = forms[form]
        k, m = len(items), n_factors[form]
        load = rotated_loadings(_matrix(pdf, "correlation", k, 1.0), m)
        comm = (load ** 2).sum(axis=1)
        rows = [(form, items[i], f + 1, float(load[i, f]), float(comm[i])) for i in range(k) for f in range(m)]
        return pd.DataFrame(rows, columns=["form", "item", "factor", "loading", "communality"])

    return pairs.groupBy("form").applyInPandas(fit, EFA_SCHEMA)


def salient(loadings: DataFrame, cutoff: float = 0.3) -> DataFrame:
    return loadings.where(F.abs("loading") >= cutoff).select("form", "item", "factor", "loading")


FIT_SCHEMA = ("form string, factor int, explained double, cumulative double, respondents long, df int, chi_square double, "
              "rmsea double, rmsea_low double, rmsea_high double")


def loadings_fit(r: np.ndarray, load: np.ndarray, n: int) -> dict:
    """How far the correlations that ``load`` implies are from ``r``, seen on ``n`` respondents.

    The test statistic is the likelihood discrepancy with Bartlett's correction. It is null, with
    the root mean square error of approximation, where either matrix is not positive definite.
    """
    p, k = load.shape
    df = ((p - k) ** 2 - (p + k)) // 2
    implied = load @ load.T
    np.fill_diagonal(implied, 1.0)
    out = {"df": df, "chi_square": None, "rmsea": None, "rmsea_low": None, "rmsea_high": None}
    if np.isnan(r).any() or min(np.linalg.eigvalsh(r)[0], np.linalg.eigvalsh(implied)[0]) < 1e-8:
        return out
    ratio = np.linalg.solve(implied, r)
    chi = (np.trace(ratio) - np.linalg.slogdet(ratio)[1] - p) * (n - 1 - (2 * p + 5) / 6 - 2 * k / 3)
    low, high = rmsea_interval(chi, df, n - 1)
    return out | {"chi_square": chi, "rmsea": float(np.sqrt(max(0.0, chi - df) / (df * (n - 1)))), "rmsea_low": low, "rmsea_high": high}


def efa_fit(pairs: DataFrame, respondents: DataFrame, n_factors: dict[str, int] = EFA_FACTORS, forms=FORM_ITEMS) -> DataFrame:
    """Variance that each factor explains, and the fit of each form's solution.

    ``respondents`` has the number ``n`` of a form's rows, missing answers or not.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        form = pdf["form"].iloc[0]
        r = _matrix(pdf, "correlation", len(forms[form]), 1.0)
        load = rotated_loadings(r, n_factors[form])
        n = int(pdf["respondents"].iloc[0])
        explained = (load ** 2).sum(axis=0) / len(r)
        return pd.DataFrame({"form": form, "factor": np.arange(1, load.shape[1] + 1), "explained": explained,
                             "cumulative": explained.cumsum(), "respondents": n} | loadings_fit(r, load, n))[
            [c.split()[0] for c in FIT_SCHEMA.split(", ")]]

    counted = pairs.join(F.broadcast(respondents.select("form", F.col("n").alias("respondents"))), "form")
    return counted.groupBy("form").applyInPandas(fit, FIT_SCHEMA)


# ---------------------------------------------------------------- parallel analysis


PARALLEL_SCHEMA = ("form string, factor int, observed double, random_mean double, random_q95 double, retained boolean, "
                   "n_factors int")


def reduced_eigenvalues(r: np.ndarray) -> np.ndarray:
    """Eigenvalues, largest first, with squared multiple correlations on the diagonal."""
    reduced = r.copy()
    np.fill_diagonal(reduced, smc(r))
    return np.sort(np.linalg.eigvalsh(reduced))[::-1]


def random_correlations(rng: np.random.Generator, n: int, p: int) -> np.ndarray:
    """Correlations of ``p`` unrelated normal items over ``n`` respondents, drawn without drawing the respondents.

    The items' co-moments are a triangular matrix times its transpose, with independent
    normal values below the diagonal and chi values of falling degrees of freedom on it.
    """
    root = np.tril(rng.normal(size=(p, p)), -1)
    root[np.diag_indices(p)] = np.sqrt(rng.chisquare(np.maximum(n - 1 - np.arange(p), 1)))
    root /= np.sqrt((root ** 2).sum(axis=1))[:, None]
    return root @ root.T


def parallel_analysis(df: DataFrame, replicates: int = 200, forms=FORM_ITEMS, seed: int = 17) -> DataFrame:
    """Per form and factor: observed reduced eigenvalue, mean and 95th percentile
    over random replicates, and the number of leading factors whose observed
    eigenvalue exceeds the replicate mean.

    Replicates have as many respondents as answered both items of a pair, on
    average over the pairs, which is how missing answers widen the random eigenvalues.
    """
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        form = pdf["form"].iloc[0]
        p = len(forms[form])
        r = _matrix(pdf, "correlation", p, 1.0)
        observed = reduced_eigenvalues(np.where(np.isnan(r), 0.0, r))
        rng = np.random.default_rng([seed, list(forms).index(form)])
        n = max(int(pdf["n"].mean()), 2)
        random = np.array([reduced_eigenvalues(random_correlations(rng, n, p)) for _ in range(replicates)])
        mean = random.mean(axis=0)
        kept = np.cumprod(observed > mean).astype(bool)
        return pd.DataFrame({"form": form, "factor": np.arange(1, p + 1), "observed": observed, "random_mean": mean,
                             "random_q95": np.quantile(random, 0.95, axis=0), "retained": kept, "n_factors": int(kept.sum())})

    return pairwise(df, forms).groupBy("form").applyInPandas(compare, PARALLEL_SCHEMA)


# ---------------------------------------------------------------- confirmatory


class CfaModel:
    """Correlated-factor model: factor -> items; each factor's first item is its marker."""

    def __init__(self, factors: dict[str, list[str]], items_order: list[str]):
        self.factors = factors
        used = {it for its in factors.values() for it in its}
        self.items = [it for it in items_order if it in used]
        self.pos = {it: i for i, it in enumerate(self.items)}
        self.names = list(factors)
        self.free_load = [(self.pos[it], f) for f, name in enumerate(self.names) for it in factors[name][1:]]
        self.marker = [(self.pos[factors[name][0]], f) for f, name in enumerate(self.names)]
        m = len(self.names)
        self.phi_idx = [(a, b) for a in range(m) for b in range(a, m)]
        self.p, self.m = len(self.items), m
        self.q = len(self.free_load) + len(self.phi_idx) + self.p

    def unpack(self, theta):
        lam = np.zeros((self.p, self.m))
        for i, f in self.marker:
            lam[i, f] = 1.0
        nl = len(self.free_load)
        for k, (i, f) in enumerate(self.free_load):
            lam[i, f] = theta[k]
        phi = np.zeros((self.m, self.m))
        for k, (a, b) in enumerate(self.phi_idx):
            phi[a, b] = phi[b, a] = theta[nl + k]
        psi = theta[nl + len(self.phi_idx):]
        return lam, phi, psi

    def sigma(self, theta):
        lam, phi, psi = self.unpack(theta)
        return lam @ phi @ lam.T + np.diag(psi)

    def derivatives(self, theta):
        lam, phi, _ = self.unpack(theta)
        a = lam @ phi
        out = np.zeros((self.q, self.p, self.p))
        k = 0
        for i, f in self.free_load:
            d = np.zeros((self.p, self.p))
            d[i, :] += a[:, f]
            d[:, i] += a[:, f]
            out[k] = d
            k += 1
        for fa, fb in self.phi_idx:
            la, lb = lam[:, fa][:, None], lam[:, fb][:, None]
            out[k] = la @ lb.T + (lb @ la.T if fa != fb else 0)
            k += 1
        for i in range(self.p):
            out[k, i, i] = 1.0
            k += 1
        return out

    def start(self, s):
        theta = []
        for i, f in self.free_load:
            mi = self.marker[f][0]
            theta.append(s[i, mi] / s[mi, mi] if s[mi, mi] > 0 else 0.5)
        for fa, fb in self.phi_idx:
            mi = self.marker[fa][0]
            theta.append(0.5 * s[mi, mi] if fa == fb else 0.0)
        theta += list(np.maximum(0.5 * np.diag(s), 1e-2))
        return np.array(theta, dtype=float)


def _discrepancy(s, sig, phi=None):
    """ML discrepancy; infinite unless the implied (and factor) covariance is positive definite."""
    try:
        chol = np.linalg.cholesky(sig)
        if phi is not None:
            np.linalg.cholesky(phi)
    except np.linalg.LinAlgError:
        return np.inf
    logdet = 2.0 * np.sum(np.log(np.diag(chol)))
    return logdet + np.trace(s @ np.linalg.inv(sig)) - np.linalg.slogdet(s)[1] - s.shape[0]


def fit_cfa(model: CfaModel, s: np.ndarray, n: int, max_iter: int = 500, lower: float = 1e-6):
    """Maximum-likelihood estimates by Fisher scoring with Levenberg-Marquardt
    damping (only improving steps are taken); residual variances are kept at or
    above ``lower``. Returns (theta, discrepancy, converged, standard errors)."""
    theta = model.start(s)
    npsi = model.p
    f_old = _discrepancy(s, model.sigma(theta), model.unpack(theta)[1])
    converged = False
    info = None
    mu = 1e-3
    for _ in range(max_iter):
        sig = model.sigma(theta)
        try:
            inv = np.linalg.inv(sig)
        except np.linalg.LinAlgError:
            break
        d = model.derivatives(theta)
        w = np.einsum("ab,kbc->kac", inv, d)
        info = np.einsum("iab,jba->ij", w, w)
        grad = np.einsum("kab,ba->k", w, inv @ (sig - s))
        if np.max(np.abs(grad)) < 1e-8:
            converged = True
            break
        scale = np.diag(info).copy()
        scale[scale <= 0] = 1.0
        accepted = False
        for _ in range(60):
            try:
                step = np.linalg.solve(info + mu * np.diag(scale), grad)
            except np.linalg.LinAlgError:
                mu *= 10
                continue
            cand = theta - step
            cand[-npsi:] = np.maximum(cand[-npsi:], lower)
            f_new = _discrepancy(s, model.sigma(cand), model.unpack(cand)[1])
            if np.isfinite(f_new) and f_new <= f_old:
                accepted = True
                break
            mu *= 4
        if not accepted:
            break
        gain = f_old - f_new
        theta, f_old = cand, f_new
        mu = max(mu / 3, 1e-12)
        if gain < 1e-14 and np.max(np.abs(step)) < 1e-8:
            converged = True
            break
    se = None
    if info is not None:
        try:
            se = np.sqrt(np.clip(np.diag(np.linalg.inv(info)) * 2.0 / n, 0, None))
        except np.linalg.LinAlgError:
            se = None
    return theta, f_old, converged, se


def fit_measures(model: CfaModel, s: np.ndarray, n: int, f_min: float) -> dict:
    p = model.p
    moments = p * (p + 1) / 2
    df = moments - model.q
    chisq = n * f_min
    base = n * (np.sum(np.log(np.diag(s))) - np.linalg.slogdet(s)[1])
    base_df = moments - p
    return {"chisq": chisq, "df": df, "base_chisq": base, "base_df": base_df, "n": n, "npar": model.q,
            "loglik": -0.5 * n * (p * math.log(2 * math.pi) + f_min + np.linalg.slogdet(s)[1] + p)}


def summarise(chisq, df, base, base_df, n, groups=1) -> dict:
    cfi_den = max(base - base_df, chisq - df, 0.0)
    cfi = 1.0 - max(chisq - df, 0.0) / cfi_den if cfi_den > 0 else 1.0
    tli = ((base / base_df) - (chisq / df)) / ((base / base_df) - 1.0) if df > 0 and base_df > 0 else None
    rmsea = math.sqrt(max(chisq - df, 0.0) / (df * n)) * math.sqrt(groups) if df > 0 else None
    lo, hi = rmsea_interval(chisq, df, n) if df > 0 else (None, None)
    if lo is not None:
        lo, hi = lo * math.sqrt(groups), hi * math.sqrt(groups)
    return {"cfi": cfi, "tli": tli, "rmsea": rmsea, "rmsea_lower": lo, "rmsea_upper": hi,
            "pvalue": chi2_upper(chisq, df) if df > 0 else None}


CFA_SCHEMA = ("form string, grp string, model string, lhs string, op string, rhs string, estimate double, "
              "std_error double, std_all double")


def _fit_rows(form, grp, name, model, s, n):
    spread = np.linalg.eigvalsh(s)
    if spread[0] <= 1e-10 * spread[-1]:
        # Too few complete respondents for this item set: no fit can be made.
        return [(form, grp, name, key, "fit", None, val, None, None)
                for key, val in (("n", float(n)), ("n_items", float(model.p)), ("converged", 0.0))]
    theta, f_min, converged, se = fit_cfa(model, s, n)
    lam, phi, psi = model.unpack(theta)
    sig = model.sigma(theta)
    sd = np.sqrt(np.diag(sig))
    rows = []
    k = 0
    free = {pos: idx for idx, pos in enumerate(model.free_load)}
    for f, fname in enumerate(model.names):
        for it in model.factors[fname]:
            i = model.pos[it]
            est = lam[i, f]
            err = float(se[free[(i, f)]]) if se is not None and (i, f) in free else None
            rows.append((form, grp, name, fname, "=~", it, float(est), err, float(est * math.sqrt(phi[f, f]) / sd[i])))
    nl = len(model.free_load)
    for k, (a, b) in enumerate(model.phi_idx):
        std = phi[a, b] / math.sqrt(phi[a, a] * phi[b, b]) if phi[a, a] > 0 and phi[b, b] > 0 else None
        rows.append((form, grp, name, model.names[a], "~~", model.names[b], float(phi[a, b]),
                     float(se[nl + k]) if se is not None else None, std))
    off = nl + len(model.phi_idx)
    for i, it in enumerate(model.items):
        rows.append((form, grp, name, it, "~~", it, float(psi[i]), float(se[off + i]) if se is not None else None,
                     float(psi[i] / sig[i, i])))
    fm = fit_measures(model, s, n, f_min)
    resid = (s - sig) / np.sqrt(np.outer(np.diag(s), np.diag(s)))
    iu = np.triu_indices(model.p)
    fm["srmr"] = float(np.sqrt(np.mean(resid[iu] ** 2)))
    fm["aic"] = -2 * fm["loglik"] + 2 * model.q
    fm["bic"] = -2 * fm["loglik"] + model.q * math.log(n)
    fm["converged"] = 1.0 if converged else 0.0
    fm["n_items"] = model.p
    fm.update(summarise(fm["chisq"], fm["df"], fm["base_chisq"], fm["base_df"], n))
    for key, val in fm.items():
        rows.append((form, grp, name, key, "fit", None, None if val is None else float(val), None, None))
    return rows


def cfa(cov: DataFrame, models: dict = CFA_MODELS, forms=FORM_ITEMS, which: tuple = ("established",)) -> DataFrame:
    """Fit the named models of each form (and group) to listwise ML covariances."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        form = pdf["form"].iloc[0]
        grp = pdf["group"].iloc[0]
        items = forms[form]
        n = int(pdf["n_complete"].iloc[0])
        s_full = _matrix(pdf, "cov_ml", len(items))
        rows = []
        for name in which:
            model = CfaModel(models[form][name], items)
            idx = [items.index(it) for it in model.items]
            s = s_full[np.ix_(idx, idx)]
            rows += _fit_rows(form, None if pd.isna(grp) else grp, name, model, s, n)
        return pd.DataFrame(rows, columns=["form", "grp", "model", "lhs", "op", "rhs", "estimate", "std_error",
                                           "std_all"])

    return cov.groupBy("form", "group").applyInPandas(fit, CFA_SCHEMA)


def compare(fits: DataFrame) -> DataFrame:
    """Chi-square difference, AIC and BIC of the exploratory against the
    established model of each form; no test when their item sets differ or a fit did not converge."""
    measures = ["chisq", "df", "aic", "bic", "n_items", "converged"]
    f = fits.groupBy("form", "model").agg(
        *[F.max(F.when((F.col("op") == "fit") & (F.col("lhs") == c), F.col("estimate"))).alias(c) for c in measures],
        F.sort_array(F.collect_set(F.when(F.col("op") == "=~", F.col("rhs")))).alias("items"))
    a, b = (f.where(F.col("model") == model).select("form", *[F.col(c).alias(f"{c}_{k}") for c in [*measures, "items"]])
            for k, model in ((1, "exploratory"), (2, "established")))
    j = a.join(b, "form")
    finished = [F.col(c) == 1 for c in ("converged_1", "converged_2")]
    same = (F.col("items_1") == F.col("items_2")) & finished[0] & finished[1]
    diff = F.abs(F.col("chisq_2") - F.col("chisq_1"))
    ddf = F.abs(F.col("df_2") - F.col("df_1"))

    @F.pandas_udf("double")
    def tail(x: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series([chi2_upper(a, b) if pd.notna(a) and b and b > 0 else None for a, b in zip(x, d)],
                         dtype="float64")

    return j.select(
        "form", F.lit("exploratory").alias("model_1"), F.lit("established").alias("model_2"),
        F.col("n_items_1").cast("int").alias("n_items_1"), F.col("n_items_2").cast("int").alias("n_items_2"),
        "chisq_1", "chisq_2", F.col("df_1").cast("int").alias("df_1"), F.col("df_2").cast("int").alias("df_2"),
        "aic_1", "aic_2", "bic_1", "bic_2", finished[0].alias("converged_1"), finished[1].alias("converged_2"),
        F.when(same, diff).alias("chisq_diff"),
        F.when(same, ddf).cast("int").alias("df_diff"), F.when(same, tail(diff, ddf)).alias("p_value"))


def multigroup_summary(fits: DataFrame) -> DataFrame:
    """Per-group chi-square and overall fit of a model fitted separately per group."""
    f = fits.where(F.col("op") == "fit").groupBy("form", "grp", "model").pivot(
        "lhs", ["chisq", "df", "base_chisq", "base_df", "n", "converged"]).agg(F.first("estimate"))

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        fitted = pdf["chisq"].notna().all()
        rows = [{"form": r.form, "model": r.model, "grp": r.grp, "n": int(r.n),
                 "chisq": r.chisq, "df": None if pd.isna(r.df) else int(r.df),
                 "converged": bool(r.converged)} for r in pdf.itertuples()]
        overall = {"form": pdf["form"].iloc[0], "model": pdf["model"].iloc[0], "grp": "all", "n": int(pdf["n"].sum()),
                   "converged": bool(fitted and pdf["converged"].min() > 0)}
        if fitted:
            chisq, df = pdf["chisq"].sum(), pdf["df"].sum()
            overall.update(chisq=chisq, df=int(df), **summarise(chisq, df, pdf["base_chisq"].sum(),
                                                                 pdf["base_df"].sum(), pdf["n"].sum(),
                                                                 groups=len(pdf)))
        rows.append(overall)
        return pd.DataFrame(rows).reindex(columns=["form", "model", "grp", "n", "chisq", "df", "pvalue", "cfi", "tli",
                                                   "rmsea", "rmsea_lower", "rmsea_upper", "converged"])

    return f.groupBy("form", "model").applyInPandas(
        total, "form string, model string, grp string, n long, chisq double, df long, pvalue double, cfi double, "
               "tli double, rmsea double, rmsea_lower double, rmsea_upper double, converged boolean")


# ---------------------------------------------------------------- jobs on a folder of tables


def _survey(spark, base_dir):
    return Tables(spark, base_dir).survey_responses


def exploratory_factor_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    return efa(pairwise(_survey(spark, base_dir)))


def salient_loadings(spark: SparkSession, base_dir: str, cutoff: float = 0.3) -> DataFrame:
    return salient(exploratory_factor_loadings(spark, base_dir), cutoff)


def exploratory_factor_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the exploratory factors describe the questionnaire: variance explained and goodness of fit."""
    survey = _survey(spark, base_dir)
    return efa_fit(pairwise(survey), survey.groupBy("form").agg(F.count("*").alias("n")))


def parallel_factor_count(spark: SparkSession, base_dir: str, replicates: int = 200) -> DataFrame:
    return parallel_analysis(_survey(spark, base_dir), replicates)


def confirmatory_factor_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cfa(listwise_covariance(_survey(spark, base_dir))).drop("grp")


def factor_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare(cfa(listwise_covariance(_survey(spark, base_dir)), which=("exploratory", "established")))


def multigroup_factor_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    cov = listwise_covariance(_survey(spark, base_dir).withColumn("status_group", F.col("status_group").cast("string")),
                              group="status_group")
    return multigroup_summary(cfa(cov, which=("exploratory",)))
