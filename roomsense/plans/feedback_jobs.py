"""Jobs on what respondents say and on the conditions that they met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.values import epoch_micros
from roomsense.operators import catalog, delays, feedback, flatten, last_values, rooms
from roomsense.operators.tagging import tag_sensor_measures
from roomsense.plans.survey_jobs import vote_measure_tags
from roomsense.plans.timeline_jobs import hourly_sensor_bucket_stats
from roomsense.session import checkpoint_root, new_work_dir
from roomsense.sources.summaries import period_quantiles, store_hourly_summaries
from roomsense.sources.tables import Tables


def last_reading_before_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per survey and sensor type, the last value that the room sent before the session began."""
    t = Tables(spark, base_dir)
    met = rooms.repair_rooms(t.surveys, t.readings).select("survey_id", "room")
    surveys = t.surveys.select("survey_id", "date").join(met, "survey_id")
    found = last_values.last_values_before(surveys, t.readings, t.sensor_measures)
    every = surveys.crossJoin(F.broadcast(t.sensor_measures.select("sensor").distinct()))
    age = (epoch_micros(F.col("date")) - epoch_micros(F.col("time"))) / F.lit(1_000_000.0)
    return every.join(found, ["room", "date", "sensor"], "left").select("survey_id", "sensor", "room", "time", "value", age.alias("age_seconds"))


def reason_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reasons that respondents give together, and whether they do so more often than chance."""
    checkpoint_root(spark)
    return feedback.reason_combinations(feedback.survey_reasons(Tables(spark, base_dir).surveys).checkpoint())


def course_feedback_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings of every course in every survey category, with totals."""
    t = Tables(spark, base_dir)
    votes = catalog.resolve_category(flatten.flatten_votes(t.surveys).where("score between 1 and 5"), t.vote_categories)
    votes = votes.where(F.col("resolved").isNotNull())
    return feedback.course_report(votes.select("survey_id", rooms.trimmed(F.col("subjectId")).alias("course"), F.col("resolved").alias("category"), "score"))


def vote_delay_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly votes follow a change in the room's conditions, for delays from 0 to 12 hours."""
    t = Tables(spark, base_dir)
    votes = vote_measure_tags(spark, base_dir).where("score between 1 and 5")
    votes = votes.select("survey_id", "vote_id", "date", "measure", "score").distinct()
    met = rooms.repair_rooms(t.surveys, t.readings).where("room is not null").select("survey_id", "room")
    return delays.delay_correlations(votes.join(met, "survey_id"), delays.hourly_changes(hourly_sensor_bucket_stats(spark, base_dir)))


def sensor_period_quantiles(
    spark: SparkSession, base_dir: str, start: str = "2025-10-06 08:00:00", end: str = "2025-11-21 20:00:00"
) -> DataFrame:
    """Which values were usual in each room from ``start`` to before ``end``, from stored hourly summaries."""
    t, path = Tables(spark, base_dir), new_work_dir(spark, "hourly_summaries")
    store_hourly_summaries(tag_sensor_measures(flatten.sensor_entries(t.readings), t.sensor_measures), path)
    found = period_quantiles(spark, path, start, end, (0.05, 0.5, 0.95))
    return found.withColumnsRenamed({"q0": "p05", "q1": "median", "q2": "p95"})
