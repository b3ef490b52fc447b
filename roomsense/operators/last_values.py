"""The last value that every sensor type sent before given moments: an as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.values import epoch_micros
from roomsense.operators.flatten import sensor_entries


def last_values_before(moments: DataFrame, readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """``room, date, sensor, time, value`` of every distinct moment ``room, date`` and sensor with an earlier value.

    A value counts if it is a number and its time is at or before the moment; no value is too old.
    Of several values at the last time, that of the first ``_id`` counts.

    Moments and readings of a room and day are sorted together and the last value is carried
    forward, so no pairs are made and a busy room is spread over its days. A moment before the first value of its day
    takes the last one of the days before, from a small table with one row per sensor and day.
    """
    sensors = F.broadcast(sensors.select("sensor").distinct())
    series = ["room", "sensor", "day"]
    values = sensor_entries(readings.where(F.col("time").isNotNull())).where(F.col("value").isNotNull()).join(sensors, "sensor", "left_semi")
    values = values.select("room", "sensor", F.to_date("time").alias("day"), "time", "_id", F.struct("time", "value").alias("found"))
    asked = moments.select("room", "date").distinct().where(F.col("room").isNotNull() & F.col("date").isNotNull())
    asked = asked.withColumn("day", F.to_date("date"))

    same_day = values.join(asked.select("room", "day").distinct(), ["room", "day"], "left_semi")
    none = F.lit(None).cast(values.schema["found"].dataType)
    both = same_day.select(*series, F.col("time").alias("at"), F.lit(False).alias("asked"), "_id", "found").unionAll(
        asked.crossJoin(sensors).select(*series, F.col("date").alias("at"), F.lit(True).alias("asked"), F.lit(None).cast("string").alias("_id"), none.alias("found"))
    )
    so_far = Window.partitionBy(*series).orderBy("at", "asked", F.desc("_id")).rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where("asked")

    newest_first = F.struct(-epoch_micros(F.col("time")), F.col("_id"))
    ends = values.groupBy(*series).agg(F.min_by("found", newest_first).alias("end"))
    days = ends.unionByName(asked.select("room", "day").distinct().crossJoin(sensors), allowMissingColumns=True)
    days = days.groupBy(*series).agg(F.first("end", ignorenulls=True).alias("end"))
    before = Window.partitionBy("room", "sensor").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*series, F.last("end", ignorenulls=True).over(before).alias("earlier"))

    found = carried.join(days, series).withColumn("found", F.coalesce("found", "earlier")).where(F.col("found").isNotNull())
    return found.select("room", F.col("at").alias("date"), "sensor", "found.time", "found.value")
