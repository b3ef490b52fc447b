"""Reference SQL (DuckDB dialect) for the timeline jobs, used to test them.

The tables are expected as views named after the stored tables. Each
constant states the same result as the matching job in ``timeline_jobs``.
"""

from __future__ import annotations

PLAIN_DECIMAL_SQL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
PERIOD_LO = "TIMESTAMP '2025-09-01 00:00:00'"
PERIOD_HI = "TIMESTAMP '2026-01-01 00:00:00'"

# Bucket label of a time ``t`` and the grid of labels from ``lo`` to ``hi``.
BUCKETS = {
    "1D": ("date_trunc('day', t)", "SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS dt FROM bounds"),
    "1H": ("date_trunc('hour', t)", "SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS dt FROM bounds"),
    "5H": (
        f"time_bucket(INTERVAL 5 HOUR, t, {PERIOD_LO})",
        "SELECT unnest(generate_series(lo, hi, INTERVAL 5 HOUR)) AS dt FROM bounds",
    ),
    "1W": (
        "CAST(CAST(date_trunc('week', t) + INTERVAL 6 DAY AS DATE) AS TIMESTAMP)",
        "SELECT unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS dt FROM bounds",
    ),
    "1M": (
        "CAST(last_day(t) AS TIMESTAMP)",
        "SELECT CAST(last_day(m) AS TIMESTAMP) AS dt FROM (SELECT unnest(generate_series("
        "date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS m FROM bounds)",
    ),
    "1Q": (
        "CAST(last_day(date_trunc('quarter', t) + INTERVAL 2 MONTH) AS TIMESTAMP)",
        "SELECT CAST(last_day(q + INTERVAL 2 MONTH) AS TIMESTAMP) AS dt FROM (SELECT unnest(generate_series("
        "date_trunc('quarter', lo), date_trunc('quarter', hi), INTERVAL 3 MONTH)) AS q FROM bounds)",
    ),
}


def sensor_values_sql(lo: str = PERIOD_LO, hi: str = PERIOD_HI, where: str = "TRUE") -> str:
    """Tagged sensor values ``(t, room, measure, v)`` of readings in ``[lo, hi)``."""
    return f"""
    SELECT t, room, m.measure, v FROM (
        SELECT t, room, e.key AS sensor,
               CASE WHEN regexp_full_match(e.value, '{PLAIN_DECIMAL_SQL}') THEN TRY_CAST(e.value AS DOUBLE) END AS v
        FROM (SELECT time AS t, class AS room, unnest(map_entries(data)) AS e
              FROM readings WHERE time >= {lo} AND time < {hi})
        WHERE e.key <> 'error'
    ) x JOIN (SELECT DISTINCT sensor, measure FROM sensor_measures) m ON x.sensor = m.sensor
    WHERE {where}"""


def vote_values_sql(lo: str = PERIOD_LO, hi: str = PERIOD_HI, where: str = "TRUE") -> str:
    """Tagged environment vote scores ``(t, room, measure, v)`` of surveys in ``[lo, hi)``."""
    return f"""
    SELECT * FROM (
      WITH env AS (
        SELECT t, room, vote FROM (
            SELECT date AS t, room, unnest(votingTuple) AS vote FROM surveys
            WHERE date >= {lo} AND date < {hi})
        WHERE vote.category = 'Entorno'
      ), reasons AS (
        SELECT t, room, vote.score AS score, unnest(vote.reasonsList) AS reason
        FROM env WHERE vote.reasonsList IS NOT NULL
      )
      SELECT t, room, m.measure, CAST(score AS DOUBLE) AS v
      FROM reasons JOIN (SELECT DISTINCT reason, measure FROM reason_measures) m ON reasons.reason = m.reason
      UNION ALL
      SELECT t, room, m.measure, CAST(vote.score AS DOUBLE) AS v
      FROM env, (SELECT DISTINCT measure FROM sensor_measures) m WHERE vote.reasonsList IS NULL
    ) WHERE {where}"""


def filled_timeline_sql(values_sql: str, freq: str, fill: float) -> str:
    """Observed statistics, the three fill steps and ``cell_source``, over tagged values."""
    label, grid = BUCKETS[freq]
    return f"""
    WITH vals AS ({values_sql}),
    obs AS (
        SELECT {label} AS dt, measure, room, min(v) AS value_min, avg(v) AS value_mean,
               max(v) AS value_max, stddev_samp(v) AS value_std, CAST(count(v) AS DOUBLE) AS value_count
        FROM vals GROUP BY ALL
    ),
    cm AS (SELECT avg(value_min) a1, avg(value_mean) a2, avg(value_max) a3, avg(value_std) a4,
                  avg(value_count) a5 FROM obs),
    obs1 AS (
        SELECT dt, measure, room, coalesce(value_min, a1) AS value_min, coalesce(value_mean, a2) AS value_mean,
               coalesce(value_max, a3) AS value_max, coalesce(value_std, a4) AS value_std,
               coalesce(value_count, a5) AS value_count
        FROM obs, cm
    ),
    ser AS (
        SELECT measure, room, avg(value_min) AS value_min, avg(value_mean) AS value_mean, avg(value_max) AS value_max,
               avg(value_std) AS value_std, avg(value_count) AS value_count
        FROM obs1 GROUP BY ALL
    ),
    bounds AS (SELECT min(dt) AS lo, max(dt) AS hi FROM obs1),
    buckets AS ({grid}),
    grid AS (
        SELECT b.dt, m.measure, r.room FROM buckets b,
            (SELECT DISTINCT measure FROM obs1) m, (SELECT DISTINCT room FROM obs1) r
    )
    SELECT g.dt, g.measure, g.room,
        coalesce(o.value_min, s.value_min, {fill}) AS value_min,
        coalesce(o.value_mean, s.value_mean, {fill}) AS value_mean,
        coalesce(o.value_max, s.value_max, {fill}) AS value_max,
        coalesce(o.value_std, s.value_std, {fill}) AS value_std,
        coalesce(o.value_count, s.value_count, {fill}) AS value_count,
        CASE WHEN o.dt IS NOT NULL THEN 'observed' WHEN s.value_count IS NOT NULL THEN 'series_mean'
             ELSE 'constant' END AS cell_source
    FROM grid g
    LEFT JOIN obs1 o ON o.dt = g.dt AND o.measure IS NOT DISTINCT FROM g.measure AND o.room IS NOT DISTINCT FROM g.room
    LEFT JOIN ser s ON s.measure IS NOT DISTINCT FROM g.measure AND s.room IS NOT DISTINCT FROM g.room"""


def merged_timeline_sql(sensor_sql: str, vote_sql: str) -> str:
    """Full outer join of two filled timelines with the absent-side constants."""
    stats = ["value_min", "value_mean", "value_max", "value_std", "value_count"]
    cols = []
    for side, alias, fill in (("sensor", "s", "-1e-12"), ("vote", "v", "3.0")):
        cols += [f"coalesce({alias}.{c}, {fill}) AS {c}_{side}" for c in stats]
        cols.append(f"coalesce({alias}.cell_source, 'absent') AS cell_source_{side}")
    return f"""
    WITH s AS ({sensor_sql}), v AS ({vote_sql})
    SELECT coalesce(s.dt, v.dt) AS dt, coalesce(s.measure, v.measure) AS measure,
           coalesce(s.room, v.room) AS room, {", ".join(cols)}
    FROM s FULL OUTER JOIN v ON s.dt = v.dt AND s.measure IS NOT DISTINCT FROM v.measure AND s.room IS NOT DISTINCT FROM v.room"""


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


FILTER_WHERE = "room IN ('A-001', '1202') AND measure IN ('co2', 'temperature_hot')"

DAILY_SENSOR_TIMELINE_SQL = filled_timeline_sql(sensor_values_sql(), "1D", 0.0)
HOURLY_SENSOR_TIMELINE_SQL = filled_timeline_sql(sensor_values_sql(), "1H", 0.0)
MONTHLY_SENSOR_TIMELINE_SQL = filled_timeline_sql(sensor_values_sql(), "1M", 0.0)
DAILY_FEEDBACK_TIMELINE_SQL = filled_timeline_sql(vote_values_sql(), "1D", 3.0)
WEEKLY_FEEDBACK_TIMELINE_SQL = filled_timeline_sql(vote_values_sql(), "1W", 3.0)

DAILY_COMFORT_TIMELINE_SQL = merged_timeline_sql(DAILY_SENSOR_TIMELINE_SQL, DAILY_FEEDBACK_TIMELINE_SQL)
HOURLY_COMFORT_TIMELINE_SQL = merged_timeline_sql(
    HOURLY_SENSOR_TIMELINE_SQL, filled_timeline_sql(vote_values_sql(), "1H", 3.0)
)
MONTHLY_COMFORT_TIMELINE_SQL = merged_timeline_sql(
    MONTHLY_SENSOR_TIMELINE_SQL, filled_timeline_sql(vote_values_sql(), "1M", 3.0)
)
QUARTERLY_COMFORT_TIMELINE_SQL = merged_timeline_sql(
    filled_timeline_sql(sensor_values_sql(), "1Q", 0.0), filled_timeline_sql(vote_values_sql(), "1Q", 3.0)
)
FIVE_HOUR_COMFORT_TIMELINE_SQL = merged_timeline_sql(
    filled_timeline_sql(sensor_values_sql(), "5H", 0.0), filled_timeline_sql(vote_values_sql(), "5H", 3.0)
)
FILTERED_COMFORT_TIMELINE_SQL = merged_timeline_sql(
    filled_timeline_sql(sensor_values_sql(where=FILTER_WHERE), "1D", 0.0),
    filled_timeline_sql(vote_values_sql(where=FILTER_WHERE), "1D", 3.0),
)

HOURLY_SENSOR_BUCKET_STATS_SQL = f"""
    WITH vals AS ({sensor_values_sql("TIMESTAMP '0001-01-01'", "TIMESTAMP '9999-12-31'")})
    SELECT date_trunc('hour', t) AS dt, measure, room, min(v) AS value_min, avg(v) AS value_mean,
           max(v) AS value_max, stddev_samp(v) AS value_std, count(v) AS value_count
    FROM vals GROUP BY ALL"""

HOURLY_SENSOR_GAP_REPORT_SQL = f"""
    WITH vals AS ({sensor_values_sql()}),
    obs AS (SELECT DISTINCT date_trunc('hour', t) AS dt, measure, room FROM vals),
    bounds AS (SELECT min(dt) AS lo, max(dt) AS hi FROM obs),
    buckets AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS dt FROM bounds),
    grid AS (SELECT b.dt, m.measure, r.room FROM buckets b,
             (SELECT DISTINCT measure FROM obs) m, (SELECT DISTINCT room FROM obs) r),
    ser AS (SELECT DISTINCT measure, room, TRUE AS seen FROM obs)
    SELECT g.dt, g.measure, g.room, coalesce(s.seen, FALSE) AS series_observed
    FROM grid g
    LEFT JOIN ser s ON s.measure IS NOT DISTINCT FROM g.measure AND s.room IS NOT DISTINCT FROM g.room
    WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.dt = g.dt AND o.measure IS NOT DISTINCT FROM g.measure AND o.room IS NOT DISTINCT FROM g.room)"""
