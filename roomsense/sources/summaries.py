"""Stored hourly summaries of sensor values that answer which values were usual in any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.buckets import parse_freq
from roomsense.functions.values import ntz
from roomsense.sources.refresh import write_by_day

# Size parameter of the sketches: a rank error of about 0.5 %, however many hours are merged.
SKETCH_K = 800
SUMMARY_SCHEMA = "hour timestamp_ntz, measure string, room string, n long, v_min double, v_max double, sketch binary, day date"


def store_hourly_summaries(tagged: DataFrame, path: str) -> None:
    """Write one summary per hour, measure and room of ``time, measure, room, value``, partitioned by day.

    A summary is the number of values, the smallest, the largest and a quantile sketch of bounded size.
    """
    hour = parse_freq("1H").label(F.col("time")).alias("hour")
    summaries = tagged.where(F.col("value").isNotNull() & F.col("time").isNotNull()).groupBy(hour, "measure", "room").agg(
        F.count("*").alias("n"), F.min("value").alias("v_min"), F.max("value").alias("v_max"), F.kll_sketch_agg_double("value", SKETCH_K).alias("sketch")
    )
    write_by_day(summaries.withColumn("day", F.to_date("hour")), path, time_col="hour")


def period_quantiles(spark: SparkSession, path: str, start: str, end: str, shares: Sequence[float]) -> DataFrame:
    """Per measure and room: number, extremes and approximate quantiles ``q0, q1, ...`` of the values from ``start`` to before ``end``.

    Both are whole hours. Only the summaries of the period are read.
    """
    day = F.col("day").between(F.to_date(ntz(start)), F.to_date(ntz(end)))
    hours = spark.read.schema(SUMMARY_SCHEMA).parquet(path).where(day & (F.col("hour") >= ntz(start)) & (F.col("hour") < ntz(end)))
    merged = hours.groupBy("measure", "room").agg(
        F.sum("n").alias("n"), F.min("v_min").alias("v_min"), F.max("v_max").alias("v_max"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch")
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(f"q{i}") for i, q in enumerate(shares)]
    return merged.select("measure", "room", "n", "v_min", "v_max", *quantiles)
