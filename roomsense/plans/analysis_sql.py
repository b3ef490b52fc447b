"""Reference SQL (DuckDB dialect) for the analysis jobs, used to test them."""

from __future__ import annotations

from roomsense.plans.timeline_sql import DAILY_COMFORT_TIMELINE_SQL, DAILY_SENSOR_TIMELINE_SQL

# The eight measures of the stored maps, alphabetical: the fixed wide columns.
MEASURES = [
    "co2",
    "humidity_cold",
    "humidity_hot",
    "luminosity",
    "movement",
    "noise",
    "temperature_cold",
    "temperature_hot",
]


def _corr_sql(long_sql: str) -> str:
    return f"""
    WITH long AS ({long_sql}),
    pairs AS (
        SELECT a.var AS var_a, b.var AS var_b, a.v AS x, b.v AS y
        FROM long a JOIN long b ON a.dt = b.dt AND a.room = b.room
    )
    SELECT var_a, var_b,
        CASE WHEN count(x) >= 2 AND max(x) > min(x) AND max(y) > min(y) THEN corr(y, x) ELSE -1e-12 END AS corr
    FROM pairs GROUP BY ALL"""


SENSOR_CORRELATIONS_SQL = _corr_sql(
    f"SELECT dt, room, measure AS var, value_mean AS v FROM ({DAILY_SENSOR_TIMELINE_SQL})"
)

SENSOR_VOTE_CORRELATIONS_SQL = _corr_sql(
    f"""SELECT dt, room, 'sensor_' || measure AS var, value_mean_sensor AS v FROM ({DAILY_COMFORT_TIMELINE_SQL})
        UNION ALL
        SELECT dt, room, 'vote_' || measure AS var, value_mean_vote AS v FROM ({DAILY_COMFORT_TIMELINE_SQL})"""
)

PIVOT_MEASURES_SQL = f"""
    SELECT dt, room, {", ".join(f"max(CASE WHEN measure = '{m}' THEN value_mean END) AS {m}" for m in MEASURES)}
    FROM ({DAILY_SENSOR_TIMELINE_SQL}) GROUP BY dt, room"""

ROOM_AVERAGE_PIVOT_SQL = f"""
    SELECT dt,
      {", ".join(f"coalesce(avg(CASE WHEN measure = '{m}' THEN value_mean_sensor END), 0.0) AS sensor_{m}" for m in MEASURES)},
      {", ".join(f"coalesce(avg(CASE WHEN measure = '{m}' THEN value_mean_vote END), 0.0) AS vote_{m}" for m in MEASURES)}
    FROM ({DAILY_COMFORT_TIMELINE_SQL}) GROUP BY dt"""

PAIRED_SERIES_SQL = f"""
    SELECT measure, room,
        list({{'dt': dt, 'vote': value_mean_vote, 'sensor': value_mean_sensor}} ORDER BY dt) AS points,
        CAST(count(*) AS INTEGER) AS n_points
    FROM ({DAILY_COMFORT_TIMELINE_SQL}) GROUP BY measure, room"""

_VOTE_MEANS = f"SELECT measure, value_mean_vote AS v FROM ({DAILY_COMFORT_TIMELINE_SQL})"

VOTE_DISTRIBUTION_SQL = f"""
    SELECT measure, count(v) AS n, min(v) AS v_min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, max(v) AS v_max, avg(v) AS mean
    FROM ({_VOTE_MEANS}) GROUP BY measure"""

VOTE_DENSITY_SQL = f"""
    WITH vals AS ({_VOTE_MEANS}),
    grid AS (SELECT round(i * 0.1, 10) AS x FROM range(0, 61) t(i))
    SELECT measure, x, sum(exp(-0.5 * ((x - v) / 0.25) * ((x - v) / 0.25)) / sqrt(2 * pi())) / (count(*) * 0.25) AS density
    FROM vals, grid WHERE v IS NOT NULL GROUP BY measure, x"""

VOTE_HISTOGRAM_SQL = f"""
    WITH b AS (SELECT measure, floor(v / 0.5) * 0.5 AS bin FROM ({_VOTE_MEANS}) WHERE v IS NOT NULL)
    SELECT CASE grouping(measure, bin) WHEN 0 THEN 'cell' WHEN 1 THEN 'measure' WHEN 2 THEN 'bin' ELSE 'all' END AS level,
           measure, CAST(bin AS DOUBLE) AS bin, count(*) AS n
    FROM b GROUP BY GROUPING SETS ((measure, bin), (measure), (bin), ())"""

ROOM_LIST_SQL = """
    SELECT DISTINCT room FROM (SELECT class AS room FROM readings UNION ALL SELECT room FROM surveys)
    WHERE room IS NOT NULL AND trim(room) <> ''"""

MEASURE_LIST_SQL = """
    SELECT DISTINCT measure FROM (SELECT measure FROM sensor_measures UNION ALL SELECT measure FROM reason_measures)"""

DATA_DATE_RANGE_SQL = """
    SELECT min(t) AS min_date, max(t) AS max_date
    FROM (SELECT time AS t FROM readings UNION ALL SELECT date AS t FROM surveys)"""

DASHBOARD_OVERVIEW_SQL = f"""
    SELECT (SELECT count(*) FROM ({ROOM_LIST_SQL})) AS n_rooms,
           (SELECT count(*) FROM ({MEASURE_LIST_SQL})) AS n_measures,
           r.min_date, r.max_date
    FROM ({DATA_DATE_RANGE_SQL}) r"""

DISTINCT_COURSE_NAMES_SQL = "SELECT subjectId, count(*) AS n_surveys FROM surveys GROUP BY subjectId"

SURVEY_FIELD_EXTREMES_SQL = """
    SELECT min(date) AS min_date, max(date) AS max_date, min(duration) AS min_duration, max(duration) AS max_duration
    FROM surveys"""
