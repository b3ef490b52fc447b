"""Fit one comfort classifier per measure by logistic regression.

Every measure's model predicts that measure's rounded vote from all sensor
means. Features are standardised with the training rows' mean and
population std (a constant feature gets scale 1) before fitting. Classes are the sorted distinct training
labels: multinomial for k >= 3, binomial for k = 2; fewer classes or no rows record an error instead of
a model, and the other measures still fit.

The regularised objective is mean log-loss plus
``1 / (C * n_train) * (l1_ratio * |w|_1 + (1 - l1_ratio) / 2 * |w|_2^2)``,
which is MLlib's ``regParam`` / ``elasticNetParam`` form. The default
(``l2`` with ``C = 1e30``) is practically unregularised.

All measures are fitted together (``roomsense.modeling.newton``): a few dozen Spark jobs at most, each
reading the training rows once. A fit by gradients alone needs up to a thousand jobs per measure.
Only model parameters (a few numbers per measure) reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.modeling.frame import feature_moments
from roomsense.modeling.newton import Candidate, fit_together, spread_rows
from roomsense.modeling.scoring import predict_class
from roomsense.schemas import MODEL_TABLE
from roomsense.session import checkpoint_root

EMPTY = "all: empty dataset"
ONE_CLASS = "one class"
NO_LOSS = "no finite loss"


@dataclass(frozen=True)
class FitSettings:
    """Regularisation and iteration settings of a fit."""

    penalty: str = "l2"  # "l2", "l1", "elasticnet" or "none"
    C: float = 1e30
    l1_ratio: float | None = None
    max_iter: int = 1000
    tol: float = 1e-6

    def check(self) -> None:
        """Raise an error for settings that no fit can honour."""
        if self.penalty not in ("l2", "l1", "elasticnet", "none"):
            raise ValueError(f"unknown penalty {self.penalty!r}")
        if self.penalty == "elasticnet" and not (self.l1_ratio is not None and 0 <= self.l1_ratio <= 1):
            raise ValueError("elasticnet needs an l1_ratio from 0 to 1")
        if self.C <= 0 or self.max_iter < 1:
            raise ValueError("C and max_iter must be positive")

    def mllib_params(self, n_train: int) -> dict:
        if self.penalty == "none" or n_train == 0:
            return {"regParam": 0.0, "elasticNetParam": 0.0}
        reg = 1.0 / (self.C * n_train)
        alpha = {"l2": 0.0, "l1": 1.0}.get(self.penalty)
        if alpha is None:
            if self.l1_ratio is None:
                raise ValueError("elasticnet needs l1_ratio")
            alpha = float(self.l1_ratio)
        return {"regParam": reg, "elasticNetParam": alpha}


def fit_comfort_models(
    frame: DataFrame,
    measures: Sequence[str],
    settings: FitSettings = FitSettings(),
    feature_names: Sequence[str] | None = None,
) -> DataFrame:
    """The model table: one row per measure (see ``roomsense.schemas.MODEL_TABLE``).

    ``feature_names`` name the elements of the frame's feature vector; by
    default they are the measures themselves (the sensor mean of each).
    """
    spark = frame.sparkSession
    names = list(feature_names) if feature_names is not None else list(measures)
    checkpoint_root(spark)
    frame = frame.checkpoint(eager=True)
    moments = feature_moments(frame, len(names)).first()
    mean, scale = list(moments["mean"] or []), list(moments["scale"] or [])
    if not mean or any(m is None for m in mean):
        mean, scale = [0.0] * len(names), [1.0] * len(names)
    train = frame.where(~F.col("is_test"))
    counts = train.select(F.explode("labels").alias("measure", "label")).where("label is not null").groupBy("measure", "label").count().collect()
    models = []
    for measure in measures:
        seen = {r["label"]: r["count"] for r in counts if r["measure"] == measure}
        models.append(Candidate(measure, settings, None, sorted(seen), mean, scale, sum(seen.values())))
    if any(m.usable for m in models):
        fit_together(spread_rows(train.select("features", "labels", F.lit(0).alias("fold"))), models)

    params = {k: json.dumps(v) for k, v in asdict(settings).items()}
    empty = dict.fromkeys(MODEL_TABLE.fieldNames())
    records = []
    for m in models:
        if m.weights is not None:
            fitted = {**m.row(), "features": names, "n_iter": m.n_iter}
        else:
            fitted = {"error": EMPTY if not m.classes else NO_LOSS if m.usable else ONE_CLASS}
        records.append({**empty, "measure": m.measure, "params": params, **fitted})
    models = spark.createDataFrame(records, MODEL_TABLE)
    metrics = evaluate_models(frame, models)
    with_metrics = models.drop("accuracy", "mse").join(metrics.drop("n_test"), "measure", "left")
    return with_metrics.select(*MODEL_TABLE.fieldNames())


def scored_rows(frame: DataFrame, models: DataFrame) -> DataFrame:
    """Each frame row scored by each usable model: ``dt, room, measure, score, label``.

    The model table has one row per measure (bounded by the measure map), so
    it is broadcast to the frame's partitions.
    """
    usable = models.where(F.col("error").isNull()).select("measure", "classes", "coef", "intercept", "mean", "scale")
    joined = frame.crossJoin(F.broadcast(usable))
    return joined.select(
        "dt",
        "room",
        "measure",
        predict_class(F.col("features")).alias("score"),
        F.element_at(F.col("labels"), F.col("measure")).alias("label"),
        "is_test",
    )


def evaluate_models(frame: DataFrame, models: DataFrame) -> DataFrame:
    """Per usable model: test-row count, accuracy and mean squared score error."""
    scored = scored_rows(frame.where(F.col("is_test")), models)
    hit = (F.col("score") == F.col("label")).cast("double")
    err = (F.col("score") - F.col("label")).cast("double")
    return scored.groupBy("measure").agg(
        F.count("*").alias("n_test"), F.avg(hit).alias("accuracy"), F.avg(err * err).alias("mse")
    )
