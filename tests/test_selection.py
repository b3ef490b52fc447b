"""Cross-validated model selection against separate fits of every fold and setting."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from roomsense.modeling.fit import FitSettings, evaluate_models, fit_comfort_models
from roomsense.modeling.selection import fit_chosen, select_models
from roomsense.plans.model_jobs import comfort_study_on_request

SETTINGS = [FitSettings("elasticnet", C=c, l1_ratio=ratio) for c, ratio in ((0.05, 1.0), (1.0, 0.0), (1.0, 0.5))]
NAMES = ["many", "two", "rare", "one"]


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(240, 4)) * [1, 5, 0.1, 0] + 7
    x[:, 3] = x[:, 0]
    noise = rng.normal(size=240)
    many = np.clip(np.round(3 + x[:, 0] - 7 + 0.5 * noise), 2, 5).astype(int)
    rows = [
        (f"d{i}", "r", x[i].tolist(), {"many": int(many[i]), "two": 2 + int(x[i, 1] + 3 * noise[i] > 7), "rare": 3 + (i == 6) * 2, "one": 3}, i % 3)
        for i in range(240)
    ]
    return spark.createDataFrame(rows, "dt string, room string, features array<double>, labels map<string,int>, fold int").checkpoint()


def test_results_equal_separate_fits(spark, frame):
    results, models = select_models(frame, NAMES, SETTINGS)
    got = {(r.measure, r.c, r.l1_ratio): r for r in results.collect()}
    assert len(got) == 12
    for name in ("rare", "one"):  # one fold's fitting rows, or all, have a single class
        assert all(r.accuracy is None and r.mse is None and not r.chosen for k, r in got.items() if k[0] == name)
    for settings in SETTINGS:
        parts = [evaluate_models(t, fit_comfort_models(t, NAMES[:2], settings, feature_names=list("abcd"))) for t in (frame.withColumn("is_test", F.col("fold") == f) for f in range(3))]
        for name in NAMES[:2]:
            rows = [r for p in parts for r in p.collect() if r.measure == name]
            r = got[name, settings.C, settings.l1_ratio]
            assert abs(r.accuracy - sum(p.accuracy * p.n_test for p in rows) / 240) < 0.006
            assert abs(r.mse - sum(p.mse * p.n_test for p in rows) / 240) < 0.02
    for name in NAMES[:2]:
        best = min((r for k, r in got.items() if k[0] == name), key=lambda r: (-r.accuracy, r.c, r.l1_ratio))
        assert [r for k, r in got.items() if k[0] == name and r.chosen] == [best]
    assert {r.measure for r in models.collect()} == {"many", "two"}


def test_fitted_parameters_equal_a_separate_fit(spark, frame):
    settings = FitSettings("elasticnet", C=0.5, l1_ratio=0.5, tol=1e-10)
    apart = fit_comfort_models(frame.withColumn("is_test", F.lit(False)), NAMES[:2], settings, feature_names=list("abcd"))
    together = fit_chosen(frame, NAMES[:2] + ["x", "y"], dict.fromkeys(NAMES[:2], settings))
    for a, b in zip(apart.orderBy("measure").collect(), together.orderBy("measure").collect()):
        assert a.measure == b.measure and a.classes == b.classes
        a_margin, b_margin = (np.array(m.coef) @ np.random.default_rng(0).normal(size=(4, 50)) + np.array(m.intercept)[:, None] for m in (a, b))
        assert np.allclose(a_margin - a_margin[:1] * (len(a.coef) > 1), b_margin - b_margin[:1] * (len(b.coef) > 1), atol=2e-3)


def test_study_refuses_what_it_cannot_fit(spark, base):
    for wrong in ({"penalty": "l3"}, {"C": 0.0}, {"test_size": 1.0}, {"bucket": "1X"}, {"penalty": "elasticnet"}):
        with pytest.raises(ValueError):
            comfort_study_on_request(spark, base, **wrong)


def test_study_of_a_selection(spark, base):
    rows = comfort_study_on_request(spark, base, rooms=["A-001"], measures=["co2", "noise"], max_iter=50).collect()
    assert [r.measure for r in sorted(rows)] == ["co2", "noise"] and all(-1 <= r.corr <= 1 and r.n_rows == 61 for r in rows)
    assert comfort_study_on_request(spark, base, rooms=["no such room"]).collect() == []


def test_correlated_features_need_few_jobs(spark):
    # Made-up rows: six nearly equal features, of which two differ by what decides the label.
    rng = np.random.default_rng(5)
    common = rng.normal(size=(600, 1))
    x = common + 0.05 * rng.normal(size=(600, 6))
    y = np.clip(np.round(3 + common[:, 0] + 10 * (x[:, 1] - x[:, 2]) + 0.5 * rng.normal(size=600)), 1, 6).astype(int)
    rows = [(v.tolist(), {"m": int(label)}, 0) for v, label in zip(x, y)]
    frame = spark.createDataFrame(rows, "features array<double>, labels map<string,int>, fold int").checkpoint()
    assert fit_chosen(frame, list("abcdef"), {"m": FitSettings("elasticnet", C=100.0, l1_ratio=1.0)}).first().n_iter < 30


@pytest.mark.parametrize("settings", [FitSettings(), FitSettings("elasticnet", C=0.2, l1_ratio=1.0), FitSettings("elasticnet", C=1.0, l1_ratio=0.5)])
def test_few_jobs_reach_the_optimum(spark, frame, settings):
    train = frame.withColumn("is_test", F.lit(False))
    models = {r.measure: r for r in fit_comfort_models(train, NAMES[:2], settings, feature_names=list("abcd")).collect()}
    x, y = (np.array(v) for v in zip(*((r.features, [r.labels[n] for n in NAMES[:2]]) for r in frame.collect())))
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    for i, name in enumerate(NAMES[:2]):
        m = models[name]
        assert m.n_iter < 40
        idx = np.searchsorted(m.classes, y[:, i])
        rows = spark.createDataFrame([(Vectors.dense(v), float(k)) for v, k in zip(z, idx)], ["features", "label"])
        family = "binomial" if len(m.classes) == 2 else "multinomial"
        apart = LogisticRegression(family=family, standardization=False, maxIter=1000, tol=1e-10, **settings.mllib_params(len(z))).fit(rows)

        def objective(coef, intercept):
            margin = z @ np.array(coef).T + np.array(intercept)
            margin = np.column_stack([np.zeros(len(z)), margin]) if len(m.classes) == 2 else margin
            loss = np.log(np.exp(margin).sum(axis=1)) - margin[np.arange(len(z)), idx]
            p = settings.mllib_params(len(z))
            return loss.mean() + p["regParam"] * (p["elasticNetParam"] * np.abs(coef).sum() + (1 - p["elasticNetParam"]) / 2 * (np.array(coef) ** 2).sum())

        assert objective(m.coef, m.intercept) <= objective(apart.coefficientMatrix.toArray(), apart.interceptVector.toArray()) + 1e-6
