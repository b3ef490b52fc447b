"""The training frame and feature scaling of the comfort models.

One row per ``(dt, room)`` of a merged timeline: the sensor means of every
measure as the feature vector, and the vote mean of every measure rounded
half to even as that measure's label. A stable hash of ``(seed, dt, room)``
(md5 of the text ``seed|dt|room``) marks about 30% of rows as test rows, so the split never depends on
partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_FILL = 0.0
LABEL_FILL = 3.0
SPLIT_BUCKETS = 10_000


def split_bucket(dt, room, seed: int):
    """A stable bucket 0..9999 from the md5 of ``seed|dt|room`` (engine-independent)."""
    text = F.concat_ws("|", F.lit(str(seed)), dt.cast("string"), F.coalesce(room, F.lit("")))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(SPLIT_BUCKETS))


def training_frame(
    merged: DataFrame, measures: Sequence[str], test_fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """``dt, room, features array<double>, labels map<string,int>, is_test``."""
    names = list(measures)

    def cell(m: str, col: str):
        return F.first(F.when(F.col("measure") == m, F.col(col)), ignorenulls=True)

    aggs = [F.coalesce(cell(m, "value_mean_sensor"), F.lit(FEATURE_FILL)).alias(f"_f{i}") for i, m in enumerate(names)]
    aggs += [
        F.bround(F.coalesce(cell(m, "value_mean_vote"), F.lit(LABEL_FILL))).cast("int").alias(f"_l{i}")
        for i, m in enumerate(names)
    ]
    wide = merged.groupBy("dt", "room").agg(*aggs)
    split = split_bucket(F.col("dt"), F.col("room"), seed)
    return wide.select(
        "dt",
        "room",
        F.array(*[F.col(f"_f{i}") for i in range(len(names))]).alias("features"),
        F.map_from_arrays(
            F.array(*[F.lit(m) for m in names]), F.array(*[F.col(f"_l{i}") for i in range(len(names))])
        ).alias("labels"),
        (split < F.lit(int(test_fraction * SPLIT_BUCKETS))).alias("is_test"),
    )


def feature_moments(frame: DataFrame, n_features: int) -> DataFrame:
    """One row: ``mean`` and ``scale`` arrays over training rows (population std, 1 for a constant)."""
    train = frame.where(~F.col("is_test"))
    aggs = []
    for i in range(n_features):
        x = F.col("features")[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.when(F.min(x) < F.max(x), F.stddev_pop(x)).alias(f"s{i}")]
    moments = train.agg(*aggs)
    scale = [
        F.coalesce(F.col(f"s{i}"), F.lit(1.0))
        for i in range(n_features)
    ]
    return moments.select(
        F.array(*[F.col(f"m{i}") for i in range(n_features)]).alias("mean"), F.array(*scale).alias("scale")
    )


def feature_scaling(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per feature: ``feature, mean, scale`` over the training rows."""
    moments = feature_moments(frame, len(names))
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("feature"), F.col("mean")[i].alias("mean"), F.col("scale")[i].alias("scale"))
            for i, n in enumerate(names)
        ]
    )
    return moments.select(F.explode(rows).alias("e")).select("e.feature", "e.mean", "e.scale")
