"""Data-quality jobs over surveys, rooms and sensor devices, and what the ratings say about rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators import catalog, devices, distribution, filters, flatten, quality, rooms
from roomsense.plans.survey_jobs import session_comfort_pairs
from roomsense.plans.timelines import ENVIRONMENT_CATEGORY
from roomsense.sources.tables import Tables


def vote_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per room and week, the number of votes, the share that is valid, and counts per violated rule."""
    t = Tables(spark, base_dir)
    validated = catalog.validate_votes(flatten.flatten_votes(t.surveys), t.vote_categories)
    return quality.vote_quality_summary(validated)


def device_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor device, its reports, resends, empty and error reports, unparseable values and time range."""
    t = Tables(spark, base_dir)
    return quality.device_health(t.readings)


def survey_room_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every survey's typed room matched with the sensors' room codes."""
    t = Tables(spark, base_dir)
    return rooms.repair_rooms(t.surveys, t.readings)


def room_complaint_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, rooms ranked by how badly their environment is rated, with the complaint heard most."""
    t = Tables(spark, base_dir)
    votes = filters.filter_category(flatten.flatten_votes(t.surveys), ENVIRONMENT_CATEGORY)
    repaired = rooms.repair_rooms(t.surveys, t.readings).where("room is not null").select("survey_id", "room")
    rated = votes.where("score between 1 and 5").drop("room").join(repaired, "survey_id")
    month = F.trunc(F.to_date("date"), "month").alias("month")
    negative = t.vote_categories.where((F.col("category") == ENVIRONMENT_CATEGORY) & (F.col("polarity") == "negative"))
    return rooms.rank_complaints(rated.select(month, "room", "score", "reasonsList"), negative.select("reason"))


def comparable_entries(readings: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Numeric sensor entries of known rooms and mapped sensors, as the device checks compare them."""
    entries = flatten.flatten_readings(readings).where(F.col("value").isNotNull() & (rooms.trimmed(F.col("room")) != ""))
    return entries.join(sensor_map.select("sensor").distinct(), "sensor", "left_semi")


def device_bias_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices that read steadily higher or lower than the others in their room."""
    t = Tables(spark, base_dir)
    return devices.device_bias(comparable_entries(t.readings, t.sensor_measures))


def resent_reading_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every measurement once, without the copies that devices sent again under a new id."""
    return devices.drop_resent_readings(Tables(spark, base_dir).readings)


def comfort_response_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the environment score changes as each measure's sensed value rises, in ten equally filled bands."""
    pairs = session_comfort_pairs(spark, base_dir).where("score between 1 and 5 and sensor_mean is not null")
    return distribution.response_bands(pairs.select("measure", F.round("sensor_mean", 6).alias("x"), "score"))
