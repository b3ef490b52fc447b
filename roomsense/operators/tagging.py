"""Map sensor entries and vote reasons onto the shared measures.

The maps are lookup tables (``sensor_measures``, ``reason_measures``), read as
data so a deployment can change them without code changes. Both are many to
many: one value can feed several measures, and one measure pools several
sensors or reasons. Spark broadcasts the maps while they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.operators.filters import filter_measures


def sensor_pairs(sensor_map: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Distinct ``(sensor, measure)`` pairs, optionally for some measures only."""
    return filter_measures(sensor_map.select("sensor", "measure").distinct(), measures)


def reason_pairs(reason_map: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Distinct ``(reason, measure)`` pairs, optionally for some measures only."""
    return filter_measures(reason_map.select("reason", "measure").distinct(), measures)


def tag_sensor_measures(
    entries: DataFrame, sensor_map: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """One row per (entry, measure) its sensor feeds; unmapped sensors drop.

    Keys compare exactly (case-sensitive), so ``CO2`` is not ``co2``.
    """
    return entries.join(sensor_pairs(sensor_map, measures), "sensor", "inner")


def tag_vote_measures(
    votes: DataFrame,
    reason_map: DataFrame,
    sensor_map: DataFrame,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (vote, listed reason, measure), repeats kept.

    A reason maps by exact text. A NULL reason list speaks about every
    measure of the sensor map; an empty list, or unmapped reasons, give
    no rows. Output: the vote's columns plus ``reason`` and ``measure``.
    """
    wildcard = F.col("reasonsList").isNull()
    if "measure" in votes.columns:
        votes = votes.drop("measure")
    exploded = votes.withColumn("_all", wildcard).withColumn(
        "reason",
        F.explode(F.when(wildcard, F.array(F.lit(None).cast("string"))).otherwise(F.col("reasonsList"))),
    )
    by_reason = reason_pairs(reason_map, measures).select(
        F.lit(False).alias("_all"), F.col("reason").alias("_reason"), "measure"
    )
    every = sensor_pairs(sensor_map, measures).select("measure").distinct().select(
        F.lit(True).alias("_all"), F.lit(None).cast("string").alias("_reason"), "measure"
    )
    lookup = by_reason.unionByName(every)
    cond = (exploded["_all"] == lookup["_all"]) & exploded["reason"].eqNullSafe(lookup["_reason"])
    tagged = exploded.join(lookup, cond, "inner")
    return tagged.drop(lookup["_all"]).drop("_reason", "_all")


def measure_inputs(
    sensor_map: DataFrame, reason_map: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Reverse lookup: the sensors and reasons behind some measures.

    ``(measure, kind, name, polarity)`` with kind ``sensor`` (polarity NULL)
    or ``reason``. No list means every measure.
    """
    sensors = filter_measures(sensor_map, measures).select(
        "measure",
        F.lit("sensor").alias("kind"),
        F.col("sensor").alias("name"),
        F.lit(None).cast("string").alias("polarity"),
    )
    reasons = filter_measures(reason_map, measures).select(
        "measure", F.lit("reason").alias("kind"), F.col("reason").alias("name"), "polarity"
    )
    return sensors.unionByName(reasons).distinct()
