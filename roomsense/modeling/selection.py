"""Choose each measure's regularisation by cross-validation.

All candidate models (every measure, setting and fold) are fitted together, see ``roomsense.modeling.newton``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.modeling.fit import EMPTY, NO_LOSS, ONE_CLASS, FitSettings
from roomsense.modeling.frame import feature_moments
from roomsense.modeling.newton import Candidate, fit_together, spread_rows
from roomsense.modeling.scoring import predict_class
from roomsense.schemas import MODEL_TABLE
from roomsense.session import checkpoint_root

def _candidates(frame: DataFrame, names: Sequence[str], settings: dict[str, Sequence[FitSettings]], folds: Sequence[int | None]) -> list[Candidate]:
    """A model for every measure, setting and fold, with the classes and scaling of its fitting rows."""
    seen = frame.select("fold", F.explode("labels").alias("measure", "label")).groupBy("fold", "measure", "label").count().collect()
    out = []
    for fold in folds:
        kept = frame.withColumn("is_test", F.lit(False) if fold is None else F.col("fold") == fold)
        moments = feature_moments(kept, len(names)).first()
        for measure, choices in settings.items():
            rows = [r for r in seen if r["measure"] == measure and (fold is None or r["fold"] != fold)]
            classes, n = sorted({r["label"] for r in rows}), sum(r["count"] for r in rows)
            out += [Candidate(measure, s, fold, classes, list(moments["mean"]), list(moments["scale"]), n) for s in choices]
    return out


def cross_validate(frame: DataFrame, names: Sequence[str], settings: Sequence[FitSettings]) -> DataFrame:
    """``measure, c, l1_ratio, accuracy, mse, chosen`` of every measure and setting.

    ``frame`` has ``features, labels, fold``. Each fold is predicted by a model fitted on the
    others; a label that was not seen there counts as missed. A measure with fewer than two classes in the
    fitting rows of a fold has no results and nothing chosen. Of equally accurate settings the one
    with the smaller C, then the smaller l1_ratio, is chosen.
    """
    spark = frame.sparkSession
    folds = sorted(r["fold"] for r in frame.select("fold").distinct().collect())
    models = _candidates(frame, names, {m: settings for m in names}, folds)
    complete = {m for m in names if all(c.usable for c in models if c.measure == m)} if folds else set()
    models = [m for m in models if m.measure in complete]
    fit_together(frame, models)
    rows = [{"measure": m.measure, "c": m.settings.C, "l1_ratio": m.settings.l1_ratio, "fold": m.fold, **m.row()} for m in models]
    parameters = "classes array<int>, coef array<array<double>>, intercept array<double>, mean array<double>, scale array<double>"
    fitted = spark.createDataFrame(rows, f"measure string, c double, l1_ratio double, fold int, {parameters}")
    scored = frame.join(F.broadcast(fitted), "fold")
    error = predict_class(F.col("features")) - F.element_at("labels", F.col("measure"))
    results = scored.withColumn("error", error).groupBy("measure", "c", "l1_ratio")
    results = results.agg(F.avg((F.col("error") == 0).cast("double")).alias("accuracy"), F.avg(F.col("error") * F.col("error")).alias("mse"))
    found = {(r.measure, r.c, r.l1_ratio): (r.accuracy, r.mse) for r in results.collect()}
    out = []
    for m in names if folds else []:
        scores = [(s.C, s.l1_ratio, *found.get((m, s.C, s.l1_ratio), (None, None))) for s in settings]
        best = min(scores, key=lambda s: (-s[2], s[0], s[1])) if m in complete else None
        out += [(m, *s, s is best) for s in scores]
    return spark.createDataFrame(out, "measure string, c double, l1_ratio double, accuracy double, mse double, chosen boolean")


def fit_chosen(frame: DataFrame, names: Sequence[str], chosen: dict[str, FitSettings]) -> DataFrame:
    """The model table with one model per measure, fitted on all rows with its own settings.

    ``accuracy`` and ``mse`` stay NULL, as no rows are left to test on.
    """
    models = _candidates(frame, names, {m: [s] for m, s in chosen.items()}, [None])
    fit_together(frame, models)
    empty = dict.fromkeys(MODEL_TABLE.fieldNames())
    rows = []
    for m in models:
        fitted = {**m.row(), "features": list(names), "n_iter": m.n_iter} if m.weights is not None else {"error": EMPTY if not m.classes else NO_LOSS if m.usable else ONE_CLASS}
        rows.append({**empty, "measure": m.measure, "params": {k: json.dumps(v) for k, v in asdict(m.settings).items()}, **fitted})
    return frame.sparkSession.createDataFrame(rows, MODEL_TABLE)


def select_models(frame: DataFrame, names: Sequence[str], settings: Sequence[FitSettings]) -> tuple[DataFrame, DataFrame]:
    """The results of ``cross_validate``, and the model table of the chosen settings."""
    checkpoint_root(frame.sparkSession)
    frame = spread_rows(frame.select("features", "labels", "fold"))
    results = cross_validate(frame, names, settings)
    by_value = {(s.C, s.l1_ratio): s for s in settings}
    chosen = {r.measure: by_value[r.c, r.l1_ratio] for r in results.where("chosen").collect()}
    return results, fit_chosen(frame, names, chosen)
