"""Reshape timelines into wide frames and plot series.

Wide frames use conditional aggregation with an explicit measure list (from
the maps), so the set of output columns is fixed and no extra job is needed
to discover pivot values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_measures(timeline: DataFrame, measures: Sequence[str], value: str = "value_mean") -> DataFrame:
    """One row per ``(dt, room)``, one column per measure holding ``value`` (NULL if absent)."""
    return timeline.groupBy("dt", "room").agg(
        *[F.first(F.when(F.col("measure") == m, F.col(value)), ignorenulls=True).alias(m) for m in measures]
    )


def pivot_across_rooms(merged: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per dt, the unweighted mean over rooms of each measure's sensor and vote means.

    Columns ``sensor_<m>`` and ``vote_<m>``; a measure without rows on a dt gives 0.
    """
    cols = []
    for side in ("sensor", "vote"):
        for m in measures:
            mean = F.avg(F.when(F.col("measure") == m, F.col(f"value_mean_{side}")))
            cols.append(F.coalesce(mean, F.lit(0.0)).alias(f"{side}_{m}"))
    return merged.groupBy("dt").agg(*cols)


def paired_series(merged: DataFrame) -> DataFrame:
    """Per ``(measure, room)``, the dt-ordered points ``(dt, vote, sensor)`` and their number.

    A series holds one point per bucket of the timeline, so its size is
    bounded by the period's bucket count, not by the data volume.
    """
    point = F.struct(
        F.col("dt").alias("dt"),
        F.col("value_mean_vote").alias("vote"),
        F.col("value_mean_sensor").alias("sensor"),
    )
    series = merged.groupBy("measure", "room").agg(F.sort_array(F.collect_list(point)).alias("points"))
    return series.withColumn("n_points", F.size("points").cast("int"))
