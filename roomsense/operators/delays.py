"""How long it takes until a change in a room's conditions shows in the votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.buckets import parse_freq
from roomsense.operators.distribution import value_counts, value_ranks

SCORES = range(1, 6)


def hourly_changes(stats: DataFrame) -> DataFrame:
    """``measure, room, hour, change``: an hourly mean less the plain mean of the same hour of all days."""
    usual = Window.partitionBy("measure", "room", F.hour("dt"))
    means = stats.where(F.col("value_mean").isNotNull())
    return means.select("measure", "room", F.col("dt").alias("hour"), F.round(F.col("value_mean") - F.avg("value_mean").over(usual), 6).alias("change"))


def delay_correlations(votes: DataFrame, changes: DataFrame, longest: int = 12, least_pairs: int = 30) -> DataFrame:
    """``measure, lag_hours, n, corr, strongest``: rank correlation of scores with the changes some hours before.

    ``votes`` has ``room, date, measure, score`` with scores from 1 to 5. All lags are paired in one
    join. ``corr`` is NULL where a side is constant; ``strongest`` marks a measure's largest
    correlation over at least ``least_pairs`` pairs, the shortest lag of equal ones.

    Ranks come from counts per distinct change, so no task has to sort a measure's pairs.
    """
    lagged = votes.withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(longest))))
    lagged = lagged.withColumn("hour", parse_freq("1H").label(F.timestamp_add("HOUR", -F.col("lag_hours"), F.col("date"))))
    pairs = lagged.join(changes, ["measure", "room", "hour"]).select(F.struct("measure", "lag_hours").alias("series"), "change", "score")

    counts = [F.count_if(F.col("score") == s).alias(f"n{s}") for s in SCORES]
    ranked = value_ranks(value_counts(pairs, "series", "change", *counts), "series", "change")
    # Ranks less their mean, so a constant side gives exactly 0.
    rank = (F.col("_first") + F.col("_last") - F.col("_n") + 1) / 2
    sums = ranked.withColumn("rank", rank).groupBy("series").agg(
        F.sum("_c").alias("n"),
        F.sum(F.col("rank") * F.col("rank") * F.col("_c")).alias("xx"),
        *[F.sum(f"n{s}").alias(f"n{s}") for s in SCORES],
        *[F.sum(F.col("rank") * F.col(f"n{s}")).alias(f"x{s}") for s in SCORES],
    )
    lower, xy, yy = F.lit(0), F.lit(0.0), F.lit(0.0)
    for s in SCORES:
        y = lower + (F.col(f"n{s}") - F.col("n")) / 2
        xy, yy, lower = xy + y * F.col(f"x{s}"), yy + y * y * F.col(f"n{s}"), lower + F.col(f"n{s}")
    corr = F.when((F.col("xx") > 0) & (yy > 0), xy / F.sqrt(F.col("xx")) / F.sqrt(yy))
    found = sums.select("series.measure", "series.lag_hours", "n", corr.alias("corr"))
    size = F.when((F.col("n") >= least_pairs), F.round(F.abs("corr"), 9))
    best = F.max(F.struct(size, -F.col("lag_hours"))).over(Window.partitionBy("measure"))
    return found.withColumn("strongest", size.isNotNull() & (F.struct(size, -F.col("lag_hours")) == best))
