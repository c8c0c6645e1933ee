"""Bounded loadings, constant items, leaderboards and backfill restarts. All rows here are made up for the tests."""

import datetime as dt
import os
import uuid

import numpy as np
from pyspark.sql import functions as F

from ledgerline.operators.ranking import leaderboards
from ledgerline.plans import delinquency
from ledgerline.session import new_work_dir
from ledgerline.stats import factor
from ledgerline.stats.reliability import correlation


def _residual(r, load):
    return ((r - load @ load.T)[~np.eye(len(r), dtype=bool)] ** 2).sum()


def test_communalities_stay_within_one():
    # One factor: 0.9 * 0.9 / 0.6 = 1.35 is the free communality of the first item.
    r = np.array([[1, 0.9, 0.9], [0.9, 1, 0.6], [0.9, 0.6, 1]])
    load = factor.minres(r, 1)[:, 0]
    load *= np.sign(load[0])
    # With the first loading at its bound, the others are equal and a grid finds the best value.
    grid = np.linspace(0, 1, 100_001)
    best = grid[np.argmin(2 * (0.9 - grid) ** 2 + (0.6 - grid ** 2) ** 2)]
    assert np.allclose(load, [1, best, best], atol=1e-4)


def test_bounded_loadings_beat_projected_gradient():
    rng = np.random.default_rng(5)
    found = 0
    for _ in range(12):
        x = rng.normal(size=(25, 8)) + rng.normal(size=(25, 1))
        r = np.corrcoef(x.T)
        load = factor.minres(r, 3)
        assert (load ** 2).sum(axis=1).max() <= 1 + 1e-9
        found += (load ** 2).sum(axis=1).max() > 1 - 1e-6
        # An independent minimiser started from the result finds nothing better.
        near = load.copy()
        for _ in range(3000):
            gap = r - near @ near.T
            np.fill_diagonal(gap, 0)
            near = near + 0.02 * gap @ near
            near /= np.maximum(np.linalg.norm(near, axis=1), 1)[:, None]
        assert _residual(r, load) <= _residual(r, near) + 1e-6
        assert np.allclose(near @ near.T, load @ load.T, atol=0.01)
    assert found


def test_constant_items_are_known_at_any_row_count(spark):
    rows = []
    for n in (3, 10 ** 6 + 1, 10 ** 12 + 3):
        rows.append((n, 7.0 * n, 49.0 * n, 0))
        rows.append((n, 7.0 * n + 1, 49.0 * n + 15, 1))
    df = spark.createDataFrame(rows, "n long, s double, ss double, varies int")
    n, s, ss = (F.col(c) for c in ("n", "s", "ss"))
    for r in df.withColumn("r", correlation(n, s, s, ss, ss, ss)).collect():
        assert (r.r is not None) == bool(r.varies), r


def test_unfinished_fits_are_not_compared(spark):
    def fits(form, model, items, converged):
        values = {"chisq": 10.0 if model == "established" else 4.0, "df": 5.0 if model == "established" else 3.0,
                  "aic": 1.0, "bic": 1.0, "n_items": float(len(items)), "converged": converged}
        return ([(form, model, k, "fit", None, v) for k, v in values.items()]
                + [(form, model, "f", "=~", item, 1.0) for item in items])

    rows = (fits("same", "established", "ab", 1.0) + fits("same", "exploratory", "ba", 1.0)
            + fits("other items", "established", "ab", 1.0) + fits("other items", "exploratory", "ac", 1.0)
            + fits("unfinished", "established", "ab", 1.0) + fits("unfinished", "exploratory", "ab", 0.0))
    df = spark.createDataFrame(rows, "form string, model string, lhs string, op string, rhs string, estimate double")
    got = {r.form: r for r in factor.compare(df).collect()}
    assert got["same"].chisq_diff == 6 and got["same"].df_diff == 2 and abs(got["same"].p_value - np.exp(-3)) < 1e-9
    assert got["other items"].p_value is None and got["unfinished"].p_value is None
    assert not got["unfinished"].converged_1 and got["unfinished"].converged_2


def test_leaderboards_with_ties_and_null_names(spark):
    df = spark.createDataFrame([("b", 2, 1.0), ("a", 2, None), (None, 2, 5.0), ("c", 9, 1.0)], "name string, x int, y double")
    got = leaderboards(df, "name", {"by x": "x", "by y": "y"}, k=3).collect()
    assert sorted((r.board, r.place, r.name, r.value) for r in got) == [
        ("by x", 1, "c", 9.0), ("by x", 2, "a", 2.0), ("by x", 3, "b", 2.0),
        ("by y", 1, None, 5.0), ("by y", 2, "b", 1.0), ("by y", 3, "c", 1.0)]
    assert df.count() == 4


def test_backfill_knows_finished_and_empty_dates_without_its_catalog(spark):
    base, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), new_work_dir(spark, "test-backfill")
    # No loan existed on the first date.
    dates = [dt.date(1990, 1, 3), dt.date(2020, 7, 15), dt.date(2020, 7, 31)]
    first, second = (f"series_{uuid.uuid4().hex[:8]}" for _ in range(2))
    assert delinquency.backfill_snapshots(spark, base, dates[:2], first, f"{folder}/s", dates_per_commit=1) == dates[:2]
    assert delinquency.backfill_snapshots(spark, base, dates, second, f"{folder}/s") == dates[2:]
    assert {r.date for r in spark.table(second).select("date").distinct().collect()} == set(dates[1:])
