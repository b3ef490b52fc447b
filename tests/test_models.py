"""Comfort models: frame and scaling against reference SQL, scoring against NumPy,
and fitting on small planted-signal frames built here."""

import datetime as dt

import numpy as np
import pytest

from roomsense.modeling.fit import EMPTY, ONE_CLASS, FitSettings, fit_comfort_models
from roomsense.plans import model_jobs as mj
from roomsense.plans import model_sql as ms
from tests.frames import assert_same_rows


def test_training_frame_matches_sql(spark, base, duck):
    assert_same_rows(mj.comfort_training_frame(spark, base), duck.execute(ms.COMFORT_TRAINING_FRAME_SQL).df())


def test_feature_scaling_matches_sql(spark, base, duck):
    assert_same_rows(mj.feature_scaling(spark, base), duck.execute(ms.FEATURE_SCALING_SQL).df())


def _numpy_predict(model, x):
    z = (np.asarray(x) - np.asarray(model["mean"])) / np.asarray(model["scale"])
    coef = np.asarray(model["coef"])
    m = coef @ z + np.asarray(model["intercept"])
    classes = model["classes"]
    if len(classes) == 2:
        return classes[1] if m[0] > 0 else classes[0]
    return classes[int(np.argmax(m))]


@pytest.fixture(scope="module")
def stored(spark, base, duck):
    models = {r.measure: r.asDict() for r in mj.comfort_model_training(spark, base).collect()}
    frame = duck.execute(ms.COMFORT_TRAINING_FRAME_SQL).df()
    return models, frame


def test_models_have_expected_shapes(stored):
    models, _ = stored
    assert len(models) == 8
    for m in models.values():
        if m["error"] is None:
            k = len(m["classes"])
            assert m["classes"] == sorted(m["classes"])
            assert len(m["coef"]) == (1 if k == 2 else k)
            assert all(len(row) == 8 for row in m["coef"])
            assert m["features"] == sorted(m["features"])
            assert 0.0 <= m["accuracy"] <= 1.0


def test_evaluation_and_room_scores_match_numpy(spark, base, stored):
    models, frame = stored
    evaluation = {r.measure: r for r in mj.comfort_model_evaluation(spark, base).collect()}
    test_rows = frame[frame["is_test"]]
    for measure, model in models.items():
        if model["error"] is not None:
            assert measure not in evaluation
            continue
        preds = [_numpy_predict(model, x) for x in test_rows["features"]]
        truth = [labels[measure] for labels in test_rows["labels"]]
        hits = np.mean([p == t for p, t in zip(preds, truth)])
        mse = np.mean([(p - t) ** 2 for p, t in zip(preds, truth)])
        row = evaluation[measure]
        assert row.n_test == len(test_rows)
        assert row.accuracy == pytest.approx(hits, abs=1e-3)
        assert row.mse == pytest.approx(mse, abs=1e-2)
        assert model["accuracy"] == pytest.approx(row.accuracy)
    scores = mj.room_score_prediction(spark, base).toPandas()
    some = scores.sample(n=min(300, len(scores)), random_state=1)
    by_key = {(r.dt, r.room): r.features for r in frame.itertuples()}
    for r in some.itertuples():
        model = models[r.measure]
        assert r.score in model["classes"]
        assert r.score == _numpy_predict(model, by_key[(r.dt, r.room)])


def test_coefficients_rows(spark, base, stored):
    models, _ = stored
    rows = mj.model_coefficients(spark, base).collect()
    for measure, model in models.items():
        mine = [r for r in rows if r.measure == measure]
        if model["error"] is not None:
            assert not mine
            continue
        assert len(mine) == len(model["classes"]) * 9
        first = [r.weight for r in mine if r["class"] == model["classes"][0]]
        if len(model["classes"]) == 2:
            assert all(w == 0.0 for w in first)


def test_building_predictions_in_classes(spark, base, stored):
    models, _ = stored
    for r in mj.predicted_vs_voted(spark, base).collect():
        assert r.predicted in models[r.measure]["classes"]
        assert r.diff == pytest.approx(r.predicted - r.voted)


def _planted_frame(spark, n=400):
    # Synthetic rows made up for this test: label of "hot" follows the first
    # feature, "many" has three classes, "flat" has one class only.
    rng = np.random.default_rng(7)
    rows = []
    start = dt.datetime(2025, 9, 1)
    for i in range(n):
        x0, x1 = float(rng.normal()), float(rng.normal())
        hot = 5 if x0 > 0 else 1
        many = 1 if x1 < -0.5 else (3 if x1 < 0.5 else 5)
        rows.append((start + dt.timedelta(hours=i), f"R{i % 7}", [x0 * 10 + 20, x1, 1.0], {"hot": hot, "many": many, "flat": 3}, i % 3 == 0))
    return spark.createDataFrame(
        rows, "dt timestamp_ntz, room string, features array<double>, labels map<string,int>, is_test boolean"
    )


def test_planted_signal_is_learned_and_bad_measures_recorded(spark):
    frame = _planted_frame(spark)
    models = {r.measure: r for r in fit_comfort_models(frame, ["hot", "many", "flat", "none"], feature_names=["a", "b", "c"]).collect()}
    assert models["hot"].error is None and models["hot"].classes == [1, 5]
    assert models["hot"].accuracy > 0.95
    assert models["many"].error is None and models["many"].classes == [1, 3, 5]
    assert models["many"].accuracy > 0.9
    assert models["flat"].error == ONE_CLASS
    assert models["none"].error == EMPTY
    assert models["hot"].scale[2] == 1.0


def test_empty_frame_records_empty_dataset(spark):
    frame = _planted_frame(spark).where("false")
    models = fit_comfort_models(frame, ["hot"], feature_names=["a", "b", "c"]).collect()
    assert [m.error for m in models] == [EMPTY]


def test_regularised_fit_shrinks_weights(spark):
    frame = _planted_frame(spark)
    plain = {r.measure: r for r in fit_comfort_models(frame, ["many"], feature_names=["a", "b", "c"]).collect()}
    reg = {r.measure: r for r in fit_comfort_models(frame, ["many"], FitSettings("elasticnet", 1.0, 0.5), feature_names=["a", "b", "c"]).collect()}

    def penalty(m):
        w = np.asarray(m.coef)
        return 0.5 * np.abs(w).sum() + 0.25 * (w**2).sum()

    assert penalty(reg["many"]) <= penalty(plain["many"])
