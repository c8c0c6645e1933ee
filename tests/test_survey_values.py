"""Survey and trial statistics against pandas and numerical integration over the same tables."""

import math

import numpy as np
import pandas as pd
import pytest

from ledgerline.stats import anova, descriptives, factor, reliability, repeated


@pytest.fixture(scope="module")
def survey(spark, sf01):
    return spark.read.parquet(f"{sf01}/survey_responses.parquet").toPandas()


def t_tail(t: float, df: float) -> float:
    """Chance of a t value further from 0 than ``t``, by Simpson's rule over its density."""
    x = np.linspace(0, t, 20_001)
    density = np.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi) * (1 + x * x / df) ** (-(df + 1) / 2)
    weight = np.ones(len(x))
    weight[1:-1:2], weight[2:-1:2] = 4, 2
    return 1 - 2 * float(weight @ density) * t / 20_000 / 3


def test_scale_scores_and_their_analysis_of_variance(spark, sf01, survey):
    scores = anova.scale_scores_report(spark, sf01).toPandas()
    found = {(r.form, r.factor): r for r in anova.scale_score_anova(spark, sf01).collect()}
    assert len(scores) == sum(len(anova.FACTOR_ITEMS[f]) for f in survey["form"])
    for form, factors in anova.FACTOR_ITEMS.items():
        own = survey[survey["form"] == form].set_index("respondent_id")
        for name, items in factors.items():
            want = own[items].astype(float).mean(axis=1, skipna=False)
            got = scores[(scores["form"] == form) & (scores["factor"] == name)].set_index("respondent_id")["score"]
            pd.testing.assert_series_equal(got.sort_index(), want.sort_index(), check_names=False)
            a, b = (want[own["status_group"] == g].dropna() for g in (1, 2))
            r = found[form, name]
            within = float(((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum())
            both = pd.concat([a, b])
            between = float(((both - both.mean()) ** 2).sum()) - within
            f = between / (within / (len(both) - 2))
            assert (r.n1, r.n2, r.df_between, r.df_within) == (len(a), len(b), 1, len(both) - 2)
            assert [r.mean1, r.mean2, r.estimate, r.ss_between, r.ss_within, r.f_value, r.eta_sq] == pytest.approx(
                [a.mean(), b.mean(), b.mean() - a.mean(), between, within, f, between / (between + within)])
            assert r.p_value == pytest.approx(t_tail(math.sqrt(f), len(both) - 2), abs=1e-8)


def alpha(items: pd.DataFrame) -> tuple[float, float]:
    k, cov = items.shape[1], items.cov().to_numpy()
    r = items.corr().to_numpy()[np.triu_indices(k, 1)].mean()
    return k / (k - 1) * (1 - np.trace(cov) / cov.sum()), k * r / (1 + (k - 1) * r)


def test_reliability_with_and_without_each_item(spark, sf01, survey):
    whole = {(r.form, r.scale): r for r in reliability.scale_reliability(spark, sf01).collect()}
    left = {(r.form, r.item): r for r in reliability.item_drop_reliability(spark, sf01).collect()}
    for form, names in reliability.FORM_ITEMS.items():
        for scale in "psn":
            items = survey.loc[survey["form"] == form, [n for n in names if n[0] == scale]].astype(float)
            r = whole[form, scale]
            assert r.n_items == items.shape[1] and (r.raw_alpha, r.std_alpha) == pytest.approx(alpha(items))
            for name in items:
                others = items.drop(columns=name)
                with_rest = items.cov().loc[name, others.columns].sum() / math.sqrt(items[name].var() * others.cov().to_numpy().sum())
                r = left[form, name]
                assert [r.raw_alpha, r.std_alpha, r.r_drop, r.item_mean, r.item_sd] == pytest.approx(
                    [*alpha(others), with_rest, items[name].mean(), items[name].std()])


def test_lines_per_credit_group(spark, sf01, survey):
    def group(c):
        bands = {"very low credits": (4, 9), "low credits": (10, 14), "medium credits": (15, 16), "high credits": (18, 20)}
        return None if pd.isna(c) else next((n for n, (low, high) in bands.items() if low <= c <= high), "NA")

    rows = survey.assign(group=[group(c) for c in survey["credits"]]).dropna(subset=["pi_sum", "phq9_sum"])
    got = {r.credit_group: r for r in descriptives.credit_group_regression_lines(spark, sf01).collect()}
    assert set(got) >= {None if pd.isna(g) else g for g in rows["group"].unique()}
    for name, r in got.items():
        own = rows[rows["group"].isna() if name is None else rows["group"] == name]
        assert r.n == len(own)
        if len(own) > 1 and own["pi_sum"].nunique() > 1:
            assert (r.slope, r.intercept) == pytest.approx(tuple(np.polyfit(own["pi_sum"], own["phq9_sum"], 1)))


def test_cell_summaries(spark, sf01):
    wide = spark.read.parquet(f"{sf01}/trial_scores.parquet").toPandas().set_index("participant_id")
    got = {(r.grouping, r.drink, r.lights): r for r in repeated.trial_cell_summary(spark, sf01).collect()}
    cells = {(f"{c[5]} Pints", c.split("_")[1].title()): wide[c].dropna() for c in wide}
    want = {("drink_lights", *cell): v for cell, v in cells.items()}
    want |= {("drink", d, None): pd.concat([v for c, v in cells.items() if c[0] == d]) for d, _ in cells}
    want |= {("lights", None, l): pd.concat([v for c, v in cells.items() if c[1] == l]) for _, l in cells}
    assert set(got) == set(want)
    for key, scores in want.items():
        r, error = got[key], scores.std() / math.sqrt(len(scores))
        assert [r.n, r.mean, r.sd, r.se, r.lower, r.upper] == pytest.approx(
            [len(scores), scores.mean(), scores.std(), error, scores.mean() - error, scores.mean() + error])
        assert t_tail(r.ci / error, len(scores) - 1) == pytest.approx(0.05, abs=1e-7)


def test_salient_loadings_are_the_large_ones(spark, sf01):
    every = {(r.form, r.item, r.factor): r.loading for r in factor.exploratory_factor_loadings(spark, sf01).collect()}
    got = {(r.form, r.item, r.factor): r.loading for r in factor.salient_loadings(spark, sf01).collect()}
    assert set(got) == {k for k, v in every.items() if abs(v) >= 0.3} and got == pytest.approx({k: every[k] for k in got})
