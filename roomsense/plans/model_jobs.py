"""Comfort model jobs: training frame, scaling, fitting, evaluation, scoring, weights.

Training writes the model table (with the scaler and the fit settings) to
the shared checkpoint folder and reads it back with its explicit schema;
every consumer scores from that stored table, never from live model
objects. A consumer takes the path of a stored table; without one it uses
the table fitted on exactly the same training rows, or fits one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.modeling.fit import FitSettings, evaluate_models, fit_comfort_models, scored_rows
from roomsense.modeling.frame import feature_scaling as scaling_rows
from roomsense.modeling.frame import training_frame
from roomsense.modeling.scoring import coefficient_rows, predict_class
from roomsense.modeling.selection import select_models
from roomsense.operators.correlation import sensor_vote_correlations
from roomsense.operators.overview import measure_names
from roomsense.operators.reshape import pivot_across_rooms
from roomsense.plans.timeline_jobs import comfort_timeline_on_request, daily_comfort_timeline
from roomsense.plans.timelines import TimelineQuery, comfort_timeline, sensor_timeline, tagged_vote_scores
from roomsense.schemas import MODEL_TABLE
from roomsense.session import checkpoint_root, new_work_dir, share_package
from roomsense.sources.tables import Tables

DEFAULT_SETTINGS = FitSettings()
# The caller-chosen regularisation of the regularised variant.
REGULARISED_SETTINGS = FitSettings(penalty="elasticnet", C=1.0, l1_ratio=0.5, max_iter=1000)
# What cross-validation chooses from, and the number of folds; days go to folds in turn.
SELECTION_SETTINGS = [FitSettings("elasticnet", C=c, l1_ratio=ratio) for c in (0.01, 1.0) for ratio in (0.0, 1.0)]
SELECTION_FOLDS = 3
FIRST_DAY = "2025-09-01"
MODEL_COLUMNS = [c for c in MODEL_TABLE.fieldNames() if c != "params"]

_stored: dict[tuple, str] = {}


def _measures(spark: SparkSession, base_dir: str) -> list[str]:
    t = Tables(spark, base_dir)
    return measure_names(t.sensor_measures, t.reason_measures)


def comfort_training_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per day and room: sensor means as features, rounded vote means as labels, test flag."""
    return training_frame(daily_comfort_timeline(spark, base_dir), _measures(spark, base_dir))


def feature_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population std (1 when 0) of each feature over the training rows."""
    return scaling_rows(comfort_training_frame(spark, base_dir), _measures(spark, base_dir))


def store_models(models: DataFrame, path: str) -> None:
    """Write a model table (one small JSON file)."""
    models.coalesce(1).write.mode("errorifexists").json(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored model table with its explicit schema."""
    return spark.read.schema(MODEL_TABLE).json(path)


def _fit_and_store(frame: DataFrame, measures: list[str], settings: FitSettings, path: str) -> DataFrame:
    store_models(fit_comfort_models(frame, measures, settings), path)
    return load_models(frame.sparkSession, path)


def _content(frame: DataFrame) -> tuple:
    """Row count and order-free checksum of a training frame."""
    hashes = F.xxhash64("dt", "room", "features", F.sort_array(F.map_entries("labels")), "is_test")
    return tuple(frame.agg(F.count(F.lit(1)), F.sum(hashes.cast("decimal(38,0)"))).first())


def _stored_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training frame, computed once for all that read it."""
    checkpoint_root(spark)
    return comfort_training_frame(spark, base_dir).checkpoint()


def trained_models(
    spark: SparkSession, base_dir: str, settings: FitSettings = DEFAULT_SETTINGS, frame: DataFrame | None = None
) -> DataFrame:
    """Fit the models on the folder's data (or its stored training frame), store them and read them back."""
    frame = _stored_frame(spark, base_dir) if frame is None else frame
    path = new_work_dir(spark, "comfort_models")
    models = _fit_and_store(frame, _measures(spark, base_dir), settings, path)
    _stored[spark.sparkContext.applicationId, settings, _content(frame)] = path
    return models


def models_of(spark: SparkSession, base_dir: str, path: str | None = None, frame: DataFrame | None = None) -> DataFrame:
    """The models stored at ``path``; without one, those fitted on exactly this data, fitting them if there are none.

    ``frame`` is the stored training frame, if the caller has it already.
    """
    if path is None:
        frame = _stored_frame(spark, base_dir) if frame is None else frame
        path = _stored.get((spark.sparkContext.applicationId, DEFAULT_SETTINGS, _content(frame)))
    return load_models(spark, path) if path else trained_models(spark, base_dir, frame=frame)


def comfort_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, store and reload one practically unregularised classifier per measure."""
    return trained_models(spark, base_dir).select(*MODEL_COLUMNS)


def comfort_model_training_regularised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, store and reload the classifiers with elastic-net regularisation (C = 1, l1_ratio = 0.5)."""
    return trained_models(spark, base_dir, REGULARISED_SETTINGS).select(*MODEL_COLUMNS)


def comfort_model_evaluation(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Test accuracy and squared score error recomputed from the stored models."""
    frame = _stored_frame(spark, base_dir)
    return evaluate_models(frame, models_of(spark, base_dir, model_path, frame))


def room_score_prediction(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted comfort score per day, room and measure from the stored models."""
    frame = _stored_frame(spark, base_dir)
    return scored_rows(frame, models_of(spark, base_dir, model_path, frame)).select("dt", "room", "measure", "score")


def _building_scores(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    names = _measures(spark, base_dir)
    pivot = pivot_across_rooms(daily_comfort_timeline(spark, base_dir), names)
    rows = pivot.select(
        "dt",
        F.array(*[F.col(f"sensor_{m}") for m in names]).alias("x"),
        F.map_from_arrays(F.array(*[F.lit(m) for m in names]), F.array(*[F.col(f"vote_{m}") for m in names])).alias(
            "votes"
        ),
    )
    usable = models_of(spark, base_dir, model_path).where(F.col("error").isNull())
    joined = rows.crossJoin(F.broadcast(usable))
    return joined.select(
        "dt",
        "measure",
        predict_class(F.col("x")).alias("score"),
        F.element_at("votes", F.col("measure")).alias("voted"),
    )


def comfort_score_prediction(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted comfort score per day and measure from the building-wide mean sensor values."""
    return _building_scores(spark, base_dir, model_path).select("dt", "measure", "score")


def predicted_vs_voted(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Per day and measure, the predicted score, the mean vote over rooms, and their difference."""
    scores = _building_scores(spark, base_dir, model_path)
    return scores.select(
        "dt",
        "measure",
        F.col("score").alias("predicted"),
        F.col("voted"),
        (F.col("score") - F.col("voted")).alias("diff"),
    )


def model_coefficients(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Every stored weight: one row per measure, class and term (features, then intercept)."""
    return coefficient_rows(models_of(spark, base_dir, model_path))


def fit_for_later(spark: SparkSession, base_dir: str, path: str, first_day: str, last_day: str) -> None:
    """Fit the models on the given days alone and store them, with their scaler, at ``path``."""
    t, names = Tables(spark, base_dir), _measures(spark, base_dir)
    past = comfort_timeline(t.readings, t.surveys, t.sensor_measures, t.reason_measures, TimelineQuery(first_day, last_day))
    store_models(fit_comfort_models(training_frame(past, names), names), path)


def score_later_days(spark: SparkSession, base_dir: str, path: str, first_day: str, last_day: str) -> DataFrame:
    """Score every room and day of a period from the models stored at ``path``, next to the mean vote.

    Only the period's readings make the features; votes are shown and never used.
    """
    t, q = Tables(spark, base_dir), TimelineQuery(first_day, last_day)
    models = load_models(spark, path).where(F.col("error").isNull())
    sensed = sensor_timeline(t.readings, t.sensor_measures, q).groupBy("dt", "room")
    means = sensed.agg(F.map_from_entries(F.collect_list(F.struct("measure", "value_mean"))).alias("means"))
    features = F.transform("features", lambda name: F.coalesce(F.try_element_at("means", name), F.lit(0.0)))
    scores = means.crossJoin(F.broadcast(models)).select("dt", "room", "measure", predict_class(features).alias("score"))
    votes = tagged_vote_scores(t.surveys, t.reason_measures, t.sensor_measures, q)
    voted = votes.groupBy(F.to_date("time").cast("timestamp_ntz").alias("dt"), "room", "measure").agg(F.avg("value").alias("voted"))
    return scores.join(voted, ["dt", "room", "measure"], "left")


def later_comfort_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the first three months, keep the models in a folder, and score December from it."""
    path = new_work_dir(spark, "later_scoring")
    fit_for_later(spark, base_dir, path, "2025-09-01", "2025-11-30")
    return score_later_days(spark, base_dir, path, "2025-12-01", "2025-12-31")


def comfort_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated accuracy of every measure and setting, and which was chosen, fitted on all rows and stored."""
    share_package(spark)
    fold = F.pmod(F.datediff(F.to_date("dt"), F.lit(FIRST_DAY).cast("date")), F.lit(SELECTION_FOLDS))
    frame = comfort_training_frame(spark, base_dir).withColumn("fold", fold.cast("int"))
    results, models = select_models(frame, _measures(spark, base_dir), SELECTION_SETTINGS)
    store_models(models, new_work_dir(spark, "selected_models"))
    return results


def comfort_study_on_request(
    spark: SparkSession,
    base_dir: str,
    first_day: str = "2025-10-01",
    last_day: str = "2025-11-30",
    bucket: str = "1D",
    rooms: Sequence[str] = (),
    measures: Sequence[str] = ("co2", "noise", "temperature_hot"),
    test_size: float = 0.25,
    penalty: str = "l2",
    C: float = 1.0,
    l1_ratio: float | None = None,
    max_iter: int = 1000,
) -> DataFrame:
    """Timeline, correlations and models of the selection and fit settings that the caller names.

    One row per measure: the correlation of its sensor and vote means, the number of rows, and the
    model's test results. The full correlation matrix and the model table are stored next to each
    other in the working folder. An unknown bucket or an invalid setting is an error; an empty
    selection gives no rows.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    settings = FitSettings(penalty, C, l1_ratio, max_iter)
    settings.check()
    checkpoint_root(spark)
    merged = comfort_timeline_on_request(spark, base_dir, first_day, last_day, bucket, rooms, measures).checkpoint()
    names = sorted(r["measure"] for r in merged.select("measure").distinct().collect())
    if not names:
        return spark.createDataFrame([], "measure string, corr double, n_rows long, accuracy double, mse double, error string")
    path = new_work_dir(spark, "comfort_study")
    sensor_vote_correlations(merged, names).write.parquet(f"{path}/correlations")
    frame = training_frame(merged, names, test_size).checkpoint()
    models = _fit_and_store(frame, names, settings, f"{path}/models")
    matrix = spark.read.schema("var_a string, var_b string, corr double").parquet(f"{path}/correlations")
    own = matrix.where(F.concat(F.lit("vote_"), F.substring_index("var_a", "sensor_", -1)) == F.col("var_b"))
    own = own.select(F.expr("substring(var_b, 6)").alias("measure"), "corr").where("var_a like 'sensor%'")
    return own.join(models, "measure").select("measure", "corr", F.lit(frame.count()).cast("long").alias("n_rows"), "accuracy", "mse", "error")
