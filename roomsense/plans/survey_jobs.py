"""Survey and reading lookups, flattening and catalogue checks, as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.operators import catalog, filters, flatten, sessions, tagging
from roomsense.plans.timelines import ENVIRONMENT_CATEGORY
from roomsense.schemas import FLAT_READINGS
from roomsense.session import new_work_dir
from roomsense.sources.refresh import write_by_day
from roomsense.sources.tables import Tables

# Parameters of the lookup jobs.
LOOKUP_AFTER = "2025-10-06 08:00:00"
LOOKUP_HOURS = 72
LOOKUP_ROOM = "A-001"
LOOKUP_LIMIT = 100
SPAN_START = "2025-10-06 08:00:00"
SPAN_DAYS = 7
INPUT_MEASURES = ["temperature_hot", "co2", "movement"]


def survey_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surveys of one room starting within 72 hours after a moment, oldest first, at most 100."""
    t = Tables(spark, base_dir)
    found = filters.lookup_surveys(t.surveys, LOOKUP_AFTER, LOOKUP_HOURS, room=LOOKUP_ROOM, limit=LOOKUP_LIMIT)
    return found.select("survey_id", "date", "duration", "room", "subjectId", "projectId")


def readings_in_time_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading documents taken from a start through seven days later, both ends included."""
    t = Tables(spark, base_dir)
    found = filters.filter_time_span(t.readings, "time", SPAN_START, days=SPAN_DAYS, closed="both")
    return found.select("_id", "time", "class")


def measure_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors and reasons behind three measures."""
    t = Tables(spark, base_dir)
    return tagging.measure_inputs(t.sensor_measures, t.reason_measures, INPUT_MEASURES)


def category_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category text used in votes, its catalogue category and its vote count."""
    t = Tables(spark, base_dir)
    votes = flatten.flatten_votes(t.surveys).where(F.col("category").isNotNull())
    counted = votes.groupBy(F.col("category").alias("category_text")).agg(F.count("*").alias("n_votes"))
    resolved = catalog.resolve_category(counted, t.vote_categories, col="category_text")
    return resolved.select("category_text", "resolved", "n_votes")


def reason_polarity_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed reason with its polarity within the vote's category."""
    t = Tables(spark, base_dir)
    return catalog.reason_polarity(flatten.flatten_votes(t.surveys), t.vote_categories)


def vote_measure_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Environment votes tagged with the measures their reasons speak about."""
    t = Tables(spark, base_dir)
    votes = filters.filter_category(flatten.flatten_votes(t.surveys), ENVIRONMENT_CATEGORY)
    tagged = tagging.tag_vote_measures(votes, t.reason_measures, t.sensor_measures)
    return tagged.select("survey_id", F.col("id").alias("vote_id"), "date", "room", "measure", "score")


def vote_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vote checked against the catalogue and score rules.

    Valid votes and quarantined ones (with their violation) are written as
    two partitions of one table; the result is that table read back.
    """
    t = Tables(spark, base_dir)
    checked = catalog.validate_votes(flatten.flatten_votes(t.surveys), t.vote_categories)
    out = checked.select(
        "survey_id",
        "id",
        "category",
        "score",
        "is_valid",
        "violation",
        F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    path = new_work_dir(spark, "vote_validation")
    out.write.partitionBy("outcome").parquet(path)
    schema = "survey_id string, id int, category string, score int, is_valid boolean, violation string, outcome string"
    return spark.read.schema(schema).parquet(path).drop("outcome")


def surveys_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every survey as one row per vote, all categories, nothing validated."""
    t = Tables(spark, base_dir)
    return flatten.flatten_votes(t.surveys)


def readings_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading as one row per sensor entry, stored partitioned by day, then read back."""
    t = Tables(spark, base_dir)
    flat = flatten.flatten_readings(t.readings)
    path = new_work_dir(spark, "readings_flatten")
    write_by_day(flat.withColumn("day", F.to_date("time")), path)
    schema = T.StructType(FLAT_READINGS.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(path).drop("day")


def session_sensor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per surveyed session, statistics of each sensor type's readings in its room and span."""
    t = Tables(spark, base_dir)
    return sessions.session_stats_by_type(t.surveys, t.readings)


def session_device_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per surveyed session, statistics of each device sensor's readings in its room and span."""
    t = Tables(spark, base_dir)
    return sessions.session_stats_by_device(t.surveys, t.readings)


def session_comfort_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each environment vote's score next to the session's mean of every measure it speaks about."""
    t = Tables(spark, base_dir)
    votes = filters.filter_category(flatten.flatten_votes(t.surveys), ENVIRONMENT_CATEGORY)
    tagged = tagging.tag_vote_measures(votes, t.reason_measures, t.sensor_measures)
    voted = tagged.groupBy("survey_id", "measure").agg(
        F.min_by("score", F.col("id")).alias("score")
    )
    means = sessions.session_measure_means(t.surveys, t.readings, t.sensor_measures)
    paired = voted.join(means, ["survey_id", "measure"], "left")
    return paired.select(
        "survey_id",
        "measure",
        "score",
        "sensor_mean",
        F.coalesce(F.col("sensor_count"), F.lit(0).cast("long")).alias("sensor_count"),
    )

