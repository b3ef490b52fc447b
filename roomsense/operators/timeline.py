"""Bucket statistics and gap filling: the dense timeline of a measure per room.

A timeline has one row per ``(dt, measure, room)`` of a dense grid, with the
min, mean, max, sample std and count of the values in that cell. Filling
happens in three steps, in this order, because the order changes the
numbers:

1. in observed cells, a missing statistic (the std of a one-value cell, or
   all four when every value was NULL) takes the mean of its column over
   all observed cells, across measures and rooms;
2. the grid is every bucket from the first to the last observed one, times
   the observed measures, times the observed rooms; a cell without data takes
   the mean of each statistic over its series' observed cells;
3. anything still missing, such as a series never observed, takes a constant.

``cell_source`` records which step produced a cell. Rows without a room (or
measure) form a series of their own.

Plan shape: one partial/final hash aggregation of the raw rows (map-side
combine, so a hot room is reduced before the shuffle); everything after that
works on the much smaller cube. The cube feeds several branches (column
means, series means, grid bounds, the grid join), so it is checkpointed to
the shared checkpoint folder first: the raw rows are scanned once, and a
lost executor recomputes from the stored cube, not from the raw scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.buckets import Buckets
from roomsense.schemas import STAT_COLUMNS
from roomsense.session import checkpoint_root, shuffle_partitions

KEYS = ["dt", "measure", "room"]
SENSOR_ABSENT = -1e-12
VOTE_ABSENT = 3.0


def bucket_stats(
    tagged: DataFrame,
    buckets: Buckets,
    time_col: str = "time",
    value_col: str = "value",
    keys: Sequence[str] = ("measure", "room"),
) -> DataFrame:
    """Observed statistics per ``(dt, *keys)``: min, mean, max, sample std, count.

    Statistics skip NULL values; ``value_count`` counts the non-NULL ones and
    the std of fewer than two values is NULL.
    """
    v = F.col(value_col)
    return tagged.groupBy(buckets.label(F.col(time_col)).alias("dt"), *keys).agg(
        F.min(v).alias("value_min"),
        F.avg(v).alias("value_mean"),
        F.max(v).alias("value_max"),
        F.stddev_samp(v).alias("value_std"),
        F.count(v).alias("value_count"),
    )


def impute_column_means(stats: DataFrame) -> DataFrame:
    """Step 1: a NULL statistic takes its column's mean over all observed cells.

    The observed cube is stored first; its five column means are plain numbers in what follows.
    """
    stats = materialise(stats.withColumn("value_count", F.col("value_count").cast("double")))
    means = stats.agg(*[F.avg(c).alias(c) for c in STAT_COLUMNS]).first()
    filled = {c: F.coalesce(F.col(c), F.lit(means[c]).cast("double")) for c in STAT_COLUMNS}
    return stats.withColumns(filled)


def series_means(stats: DataFrame) -> DataFrame:
    """Unweighted mean of each statistic over a series' observed buckets."""
    return stats.groupBy("measure", "room").agg(*[F.avg(c).alias(c) for c in STAT_COLUMNS])


def _same_series(prefix: str) -> Column:
    """Match ``measure`` and ``room`` with their prefixed counterparts; a missing room is a room."""
    return F.col("measure").eqNullSafe(F.col(f"{prefix}measure")) & F.col("room").eqNullSafe(F.col(f"{prefix}room"))


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def dense_grid(stats: DataFrame, buckets: Buckets, per_series: DataFrame | None = None) -> DataFrame:
    """Every bucket from the first to the last observed × observed measures × observed rooms.

    ``per_series``, if given, has one row per observed ``(measure, room)``; its columns are attached, prefixed
    with ``_s_``, to the small table of series before their buckets are generated, so the far
    larger grid is never shuffled for them. The series are spread over the shuffle partitions; an
    explicit partition count keeps adaptive execution from packing the small table into one task.
    """
    bounds = stats.agg(
        F.min("dt").alias("_first"),
        F.max("dt").alias("_last"),
        F.collect_set(F.struct("measure")).alias("_measures"),
    )
    rooms = stats.select("room").distinct()
    series = rooms.crossJoin(F.broadcast(bounds)).select("room", F.explode("_measures").alias("m"), "_first", "_last")
    series = series.select("room", "m.measure", "_first", "_last")
    if per_series is not None:
        series = series.join(_prefixed(per_series, "_s_"), _same_series("_s_"), "left")
    spread = series.repartition(shuffle_partitions(stats.sparkSession), "room", "measure")
    spans = spread.withColumn("_span", F.explode(buckets.spans(F.col("_first"), F.col("_last"))))
    grid = spans.withColumn("dt", F.explode(buckets.grid(F.col("_span.first"), F.col("_span.last"))))
    return grid.select(*KEYS, *[c for c in series.columns if c.startswith("_s_")])


def missing_cells(stats: DataFrame, buckets: Buckets) -> DataFrame:
    """Grid cells with no observed row, and whether their series has any."""
    stats = materialise(stats.select(*KEYS))
    series = stats.select("measure", "room").distinct().withColumn("observed", F.lit(True))
    grid = dense_grid(stats, buckets, series)
    missing = grid.join(_prefixed(stats, "_o_"), (F.col("dt") == F.col("_o_dt")) & _same_series("_o_"), "left_anti")
    return missing.select(*KEYS, F.coalesce(F.col("_s_observed"), F.lit(False)).alias("series_observed"))


def materialise(stats: DataFrame) -> DataFrame:
    """The observed cube, written to the checkpoint folder so its branches share one scan."""
    checkpoint_root(stats.sparkSession)
    return stats.checkpoint(eager=True)


def fill_gaps(stats: DataFrame, buckets: Buckets, fill: float) -> DataFrame:
    """The dense, fully filled timeline of observed bucket statistics (steps 1-3)."""
    observed = impute_column_means(stats)
    series = series_means(observed).withColumn("observed", F.lit(True))
    grid = dense_grid(observed, buckets, series)
    joined = grid.join(_prefixed(observed, "_o_"), (F.col("dt") == F.col("_o_dt")) & _same_series("_o_"), "left")
    source = (
        F.when(F.col("_o_dt").isNotNull(), F.lit("observed"))
        .when(F.col("_s_observed"), F.lit("series_mean"))
        .otherwise(F.lit("constant"))
    )
    return joined.select(
        *KEYS,
        *[
            F.coalesce(F.col(f"_o_{c}"), F.col(f"_s_{c}"), F.lit(float(fill))).alias(c)
            for c in STAT_COLUMNS
        ],
        source.alias("cell_source"),
    )


def merge_timelines(sensor: DataFrame, vote: DataFrame) -> DataFrame:
    """Full outer join of a sensor and a vote timeline on ``(dt, measure, room)``.

    Columns are suffixed ``_sensor`` and ``_vote``. A key on one side only
    gets -1e-12 (sensor) or 3 (vote) in the absent side's statistics and
    ``cell_source`` ``absent``.
    """
    cols = STAT_COLUMNS + ["cell_source"]
    s = sensor.select(*KEYS, *[F.col(c).alias(f"{c}_sensor") for c in cols])
    v = vote.select(*[F.col(k).alias(f"_v_{k}") for k in KEYS], *[F.col(c).alias(f"{c}_vote") for c in cols])
    merged = s.join(v, (F.col("dt") == F.col("_v_dt")) & _same_series("_v_"), "full")
    out = [F.coalesce(k, f"_v_{k}").alias(k) for k in KEYS]
    for side, fill in (("sensor", SENSOR_ABSENT), ("vote", VOTE_ABSENT)):
        out += [F.coalesce(F.col(f"{c}_{side}"), F.lit(fill)).alias(f"{c}_{side}") for c in STAT_COLUMNS]
        out.append(F.coalesce(F.col(f"cell_source_{side}"), F.lit("absent")).alias(f"cell_source_{side}"))
    return merged.select(*out)
