"""Analysis jobs over the daily timelines: correlations, pivots, distributions, lists.

Each job takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators import correlation, distribution, overview, reshape
from roomsense.plans.timeline_jobs import daily_comfort_timeline, daily_sensor_timeline
from roomsense.sources.tables import Tables


def _measures(t: Tables) -> list[str]:
    return overview.measure_names(t.sensor_measures, t.reason_measures)


def _vote_means(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = daily_comfort_timeline(spark, base_dir)
    return merged.select("measure", F.col("value_mean_vote").alias("v"))


def sensor_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations between measures' daily room means of the sensor timeline."""
    t = Tables(spark, base_dir)
    return correlation.sensor_correlations(daily_sensor_timeline(spark, base_dir), _measures(t))


def sensor_vote_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations among sensor and vote means of the merged daily timeline."""
    t = Tables(spark, base_dir)
    return correlation.sensor_vote_correlations(daily_comfort_timeline(spark, base_dir), _measures(t))


def pivot_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily sensor timeline as one row per (dt, room) and a mean column per measure."""
    t = Tables(spark, base_dir)
    return reshape.pivot_measures(daily_sensor_timeline(spark, base_dir), _measures(t))


def room_average_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the mean over rooms of each measure's sensor and vote means."""
    t = Tables(spark, base_dir)
    return reshape.pivot_across_rooms(daily_comfort_timeline(spark, base_dir), _measures(t))


def paired_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure and room, the dt-ordered (vote mean, sensor mean) points for plotting."""
    return reshape.paired_series(daily_comfort_timeline(spark, base_dir))


def vote_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure, count, min, quartiles, max and mean of daily room vote means."""
    return distribution.summary(_vote_means(spark, base_dir))


def vote_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure, exact count and sketch-based quartiles of daily room vote means."""
    return distribution.approx_quartiles(_vote_means(spark, base_dir))


def vote_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of daily room vote means per measure on 0.0..6.0."""
    return distribution.kernel_density(_vote_means(spark, base_dir))


def vote_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-point histogram of daily room vote means with per-measure, per-bin and total counts."""
    return distribution.histogram(_vote_means(spark, base_dir))


def room_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every room of the readings or the surveys, exact text, blanks dropped."""
    t = Tables(spark, base_dir)
    return overview.list_rooms(t.readings, t.surveys)


def measure_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every measure of the sensor map or the reason map."""
    t = Tables(spark, base_dir)
    return overview.list_measures(t.sensor_measures, t.reason_measures)


def data_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest time across readings and survey sessions."""
    t = Tables(spark, base_dir)
    return overview.date_range(t.readings, t.surveys)


def dashboard_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Room count, measure count and date range in one row."""
    t = Tables(spark, base_dir)
    return overview.overview(t.readings, t.surveys, t.sensor_measures, t.reason_measures)


def distinct_course_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct course names of the surveys, exactly as stored, with survey counts."""
    t = Tables(spark, base_dir)
    return overview.distinct_values(t.surveys, "subjectId", "n_surveys")


def survey_field_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest session start and session length."""
    t = Tables(spark, base_dir)
    return overview.field_extremes(t.surveys, "date", "duration")
