"""Pearson correlation matrices over observations of several variables.

The long input (one row per observation and variable) is pivoted to one row
per observation. Each observation then contributes the outer product of the
vector ``r = [present flags, centred values, squared centred values]``
(missing values count as 0 and are flagged absent), and a single
aggregation sums those products (``Summarizer.sum``, map-side combined).
The summed matrix holds, for every pair of variables, the count, sums,
sums of squares and cross products over the observations where *both*
exist, so correlations use pairwise-complete observations. No pair rows
are generated and the expression size does not grow with the number of
pairs; only the small summed matrix (bounded by the number of variables,
which comes from the measure map) reaches the driver.

Values are centred on each variable's overall mean first, which keeps the
sums well conditioned. ``corr`` itself is not used: with ANSI mode it
raises on a constant column, and filled timelines make constant columns
routine. A constant variable, or fewer than two shared observations, gives
the sentinel ``-1e-12``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.session import checkpoint_root

UNDEFINED = -1e-12
# A variance below this share of the raw second moment is rounding noise: the variable is constant.
CONSTANT_TOLERANCE = 1e-12


def _pair_corr(g, i: int, j: int, v: int) -> float:
    n = g[i][j]
    if n < 2:
        return UNDEFINED
    sx, sy = g[v + i][j], g[i][v + j]
    sxx, syy = g[2 * v + i][j], g[i][2 * v + j]
    sxy = g[v + i][v + j]
    vx, vy = sxx - sx * sx / n, syy - sy * sy / n
    if vx <= CONSTANT_TOLERANCE * sxx or vy <= CONSTANT_TOLERANCE * syy or vx <= 0 or vy <= 0:
        return UNDEFINED
    return (sxy - sx * sy / n) / math.sqrt(vx * vy)


def correlation_matrix(wide: DataFrame, variables: Sequence[str]) -> DataFrame:
    """``(var_a, var_b, corr)`` for every ordered pair of variables present in ``wide``.

    ``wide`` has one row per observation and one column per variable (NULL
    where the observation lacks it). A variable is present when it has at
    least one value.
    """
    spark = wide.sparkSession
    names = list(variables)
    v = len(names)
    cols = wide.select(*[F.col(f"`{name}`").cast("double").alias(f"c{i}") for i, name in enumerate(names)])
    checkpoint_root(spark)
    cols = cols.checkpoint(eager=True)
    schema = "var_a string, var_b string, corr double"
    means = cols.agg(F.count("*").alias("n"), *[F.avg(f"c{i}").alias(f"m{i}") for i in range(v)]).first()
    if v == 0 or means["n"] == 0:
        return spark.createDataFrame([], schema)
    centre = [means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(v)]
    present = [F.when(F.col(f"c{i}").isNull(), F.lit(0.0)).otherwise(F.lit(1.0)) for i in range(v)]
    centred = [F.coalesce(F.col(f"c{i}") - F.lit(centre[i]), F.lit(0.0)) for i in range(v)]
    r = F.array(*present, *centred, *[c * c for c in centred])
    outer = F.flatten(F.transform(r, lambda a: F.transform(r, lambda b: a * b)))
    summed = cols.select(array_to_vector(outer).alias("g")).agg(Summarizer.sum(F.col("g")).alias("s")).first()
    flat = summed["s"].toArray().tolist()
    size = 3 * v
    g = [flat[k * size : (k + 1) * size] for k in range(size)]
    rows = []
    for i in range(v):
        if g[i][i] == 0:
            continue
        for j in range(v):
            if g[j][j] == 0:
                continue
            a, b = min(i, j), max(i, j)
            rows.append((names[i], names[j], float(_pair_corr(g, a, b, v))))
    return spark.createDataFrame(rows, schema)


def pivot_variables(
    long: DataFrame, obs_keys: Sequence[str], var_col: str, value_col: str, variables: Sequence[str]
) -> DataFrame:
    """One row per observation, one column per variable (NULL where absent)."""
    return long.groupBy(*obs_keys).pivot(var_col, list(variables)).agg(F.first(value_col, ignorenulls=True))


def sensor_correlations(timeline: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Correlations between measures' bucket means; an observation is one (dt, room)."""
    wide = pivot_variables(timeline, ["dt", "room"], "measure", "value_mean", measures)
    return correlation_matrix(wide, measures)


def sensor_vote_correlations(merged: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Correlations among ``sensor_<m>`` and ``vote_<m>`` means of a merged timeline."""
    long = merged.select(
        "dt",
        "room",
        F.explode(
            F.array(
                F.struct(F.concat(F.lit("sensor_"), F.col("measure")).alias("var"), F.col("value_mean_sensor").alias("v")),
                F.struct(F.concat(F.lit("vote_"), F.col("measure")).alias("var"), F.col("value_mean_vote").alias("v")),
            )
        ).alias("e"),
    ).select("dt", "room", "e.var", "e.v")
    variables = [f"sensor_{m}" for m in measures] + [f"vote_{m}" for m in measures]
    wide = pivot_variables(long, ["dt", "room"], "var", "v", variables)
    return correlation_matrix(wide, variables)
