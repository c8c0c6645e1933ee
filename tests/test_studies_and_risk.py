"""Text files with study data, and the write-off risk model. All values are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerline.sources.delimited import read_delimited, write_delimited
from ledgerline.stats.logistic import fit_logistic, probability, scalings
from ledgerline.stats.observations import StudyFile, load_study_files

RNG = np.random.default_rng(11)


def test_study_files_of_both_separators(spark, tmp_path):
    (tmp_path / "survey").mkdir()
    (tmp_path / "survey" / "1.csv").write_text("note,respondent_id,credits\nx,1,2.5\n\"a,b\",2,NA\n")
    (tmp_path / "survey" / "2.csv").write_text("note,respondent_id,credits\nNA,3,\n")
    (tmp_path / "trial.tsv").write_text("participant_id\tdim\tbright\n7\tNaN\t-1\n")
    got = load_study_files(spark, [
        StudyFile("survey", str(tmp_path / "survey"), "respondent_id long, credits double"),
        StudyFile("trial", str(tmp_path / "trial.tsv"), "participant_id long, dim double, bright int", "\t")])
    assert [f.simpleString() for f in got.schema] == ["study:string", "subject_id:bigint", "measure:string", "value:double"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("survey", 1, "credits", 2.5), ("survey", 2, "credits", None), ("survey", 3, "credits", None),
        ("trial", 7, "dim", None), ("trial", 7, "bright", -1.0)], key=str)


def test_delimited_files_return_what_was_written(spark, tmp_path):
    rows = [(i, None if i % 5 == 0 else float("nan") if i % 7 == 0 else i / 3, f"a\t{i}") for i in range(50)]
    schema = "id long, x double, name string"
    for sep in (",", "\t"):
        path = str(tmp_path / f"files{ord(sep)}")
        write_delimited(spark.createDataFrame(rows, schema).repartition(4), path, sep)
        got = read_delimited(spark, path, schema, sep)
        assert sorted(map(tuple, got.collect())) == [(i, None if x != x else x, n) for i, x, n in rows]
    write_delimited(spark.createDataFrame([], schema), str(tmp_path / "none"))
    assert read_delimited(spark, str(tmp_path / "none"), schema).count() == 0


def test_wrong_columns_and_values_are_errors(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,x\n1,two\n")
    with pytest.raises(ValueError, match="no column y"):
        read_delimited(spark, str(tmp_path / "a.csv"), "id long, y double")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_delimited(spark, str(tmp_path / "a.csv"), "id long, x double").collect()
    (tmp_path / "b.csv").write_text("x,id\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, str(tmp_path), "id long, x string").collect()


def minimise(y, x, penalty):
    """Plain gradient descent with steps that the largest curvature allows, to check Newton's steps by another way."""
    x = np.hstack([np.ones((len(y), 1)), x])
    ridge = np.array([0.0] + [penalty] * (x.shape[1] - 1))
    rate = 1 / (np.linalg.eigvalsh(x.T @ x).max() / 4 + penalty)
    b = ahead = np.zeros(x.shape[1])
    for k in range(150_000):
        new = ahead - rate * (x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) + ridge * ahead)
        ahead, b = new + k / (k + 3) * (new - b), new
    return b


@pytest.mark.parametrize("spread", [1.0, 8.0])
def test_logistic_fit_equals_gradient_descent(spark, spread):
    x = RNG.normal(size=(400, 3)) * [spread, 1, 0.2]
    y = (RNG.random(400) < 1 / (1 + np.exp(2 - x @ [1.5, -1, 0.5]))).astype(int)
    rows = spark.createDataFrame([(int(a), *map(float, b)) for a, b in zip(y, x)], "y int, a double, b double, c double")
    got = fit_logistic(rows, "y", ["a", "b", "c"], penalty=1.0)
    assert got == pytest.approx(minimise(y, x, 1.0), abs=1e-6)
    chance = rows.select(F.sum(probability(got, [F.col(c) for c in "abc"])), F.sum("y")).first()
    assert chance[0] == pytest.approx(chance[1])


def test_separable_and_constant_outcomes(spark):
    rows = spark.createDataFrame([(i // 10, float(i)) for i in range(20)], "y int, a double")
    assert fit_logistic(rows, "y", ["a"])[1] > 0
    assert fit_logistic(rows.where("y = 1"), "y", ["a"]) is None and fit_logistic(rows.limit(0), "y", ["a"]) is None
    scale = scalings(spark.createDataFrame([(1.0, 5), (3.0, 5), (float("nan"), None)], "a double, b int"), ["a", "b"])
    assert (scale["a"].mean, scale["a"].spread, scale["b"].spread) == (2.0, 1.0, 0.0)
