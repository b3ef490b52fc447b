"""Reference SQL (DuckDB dialect) for the jobs on votes, room use and silent devices, used to test them."""

from __future__ import annotations

from roomsense.plans.survey_sql import VOTE_MEASURE_TAGS_SQL
from roomsense.plans.timeline_sql import HOURLY_SENSOR_BUCKET_STATS_SQL, PLAIN_DECIMAL_SQL


def _trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


_SURVEY_ROOMS = f"""
    SELECT survey_id, date, coalesce(exact.code, alike.only_code) AS room
    FROM surveys
    LEFT JOIN (SELECT DISTINCT class AS code FROM readings WHERE {_trimmed("class")} <> '') exact ON exact.code = surveys.room
    LEFT JOIN (SELECT lower({_trimmed("class")}) AS key, min(class) AS only_code FROM readings
               WHERE {_trimmed("class")} <> '' GROUP BY key HAVING count(DISTINCT class) = 1) alike
        ON alike.key = lower({_trimmed("surveys.room")})"""

_ENTRIES = f"""
    SELECT _id, time, class, hub, node, e.key AS sensor,
        CASE WHEN regexp_full_match(e.value, '{PLAIN_DECIMAL_SQL}') THEN TRY_CAST(e.value AS DOUBLE) END AS value
    FROM (SELECT *, unnest(map_entries(data)) AS e FROM readings WHERE time IS NOT NULL)"""

LAST_READING_BEFORE_VOTE_SQL = f"""
    WITH met AS ({_SURVEY_ROOMS}),
    entries AS ({_ENTRIES}),
    latest AS (SELECT class, sensor, time, arg_min(value, _id) AS value FROM entries WHERE value IS NOT NULL GROUP BY ALL),
    asked AS (SELECT * FROM met, (SELECT DISTINCT sensor FROM sensor_measures))
    SELECT survey_id, a.sensor, a.room, l.time, l.value, epoch_us(a.date - l.time) / 1e6 AS age_seconds
    FROM asked a ASOF LEFT JOIN latest l ON a.room = l.class AND a.sensor = l.sensor AND a.date >= l.time"""

COURSE_FEEDBACK_REPORT_SQL = f"""
    WITH names AS (SELECT category AS name, category FROM vote_categories
        UNION SELECT statement, min(category) FROM vote_categories
        WHERE statement NOT IN (SELECT category FROM vote_categories) GROUP BY statement),
    votes AS (SELECT survey_id, {_trimmed("subjectId")} AS course, v.category AS given, v.score AS score
              FROM (SELECT *, unnest(votingTuple) AS v FROM surveys)),
    rated AS (SELECT survey_id, course, names.category, score FROM votes JOIN names ON name = given WHERE score BETWEEN 1 AND 5)
    SELECT ['course and category', 'course', 'category', 'all'][1 + grouping(course, category)] AS level, course, category,
        count(DISTINCT survey_id) AS n_surveys, count(*) AS n_votes, avg(score) AS mean_score, avg(CAST(score < 3 AS INTEGER)) AS low_share
    FROM rated GROUP BY GROUPING SETS ((course, category), (course), (category), ())
    HAVING count(*) > 0"""

VOTE_DELAY_CORRELATION_SQL = f"""
    WITH met AS ({_SURVEY_ROOMS}),
    votes AS (SELECT DISTINCT survey_id, vote_id, measure, score FROM ({VOTE_MEASURE_TAGS_SQL}) WHERE score BETWEEN 1 AND 5),
    changes AS (SELECT measure, room, dt,
            round(value_mean - avg(value_mean) OVER (PARTITION BY measure, room, hour(dt)), 6) AS change
        FROM ({HOURLY_SENSOR_BUCKET_STATS_SQL}) WHERE value_mean IS NOT NULL),
    pairs AS (SELECT v.measure, lag_hours, change, score
        FROM votes v JOIN met USING (survey_id), (SELECT CAST(unnest(range(13)) AS INTEGER) AS lag_hours) l, changes c
        WHERE c.measure = v.measure AND c.room = met.room AND c.dt = date_trunc('hour', met.date - to_hours(lag_hours))),
    ranked AS (SELECT measure, lag_hours,
            rank() OVER (PARTITION BY measure, lag_hours ORDER BY change) + (count(*) OVER (PARTITION BY measure, lag_hours, change) - 1) / 2 AS x,
            rank() OVER (PARTITION BY measure, lag_hours ORDER BY score) + (count(*) OVER (PARTITION BY measure, lag_hours, score) - 1) / 2 AS y
        FROM pairs),
    found AS (SELECT measure, lag_hours, count(*) AS n,
            CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr FROM ranked GROUP BY ALL),
    best AS (SELECT *, row_number() OVER (PARTITION BY measure
            ORDER BY n < 30 OR corr IS NULL, round(abs(corr), 9) DESC, lag_hours) AS place FROM found)
    SELECT measure, lag_hours, n, corr, place = 1 AND n >= 30 AND corr IS NOT NULL AS strongest FROM best"""

STREAMING_ROOM_OCCUPANCY_SQL = f"""
    WITH moves AS (SELECT class AS room, time FROM ({_ENTRIES})
                   WHERE sensor = 'movement' AND value > 0 AND {_trimmed("class")} <> ''),
    marked AS (SELECT *, time - lag(time) OVER w <= INTERVAL 30 MINUTE AS goes_on FROM moves WINDOW w AS (PARTITION BY room ORDER BY time)),
    periods AS (SELECT *, sum(CAST(NOT coalesce(goes_on, FALSE) AS INTEGER)) OVER (PARTITION BY room ORDER BY time ROWS UNBOUNDED PRECEDING) AS period FROM marked)
    SELECT room, min(time) AS period_start, max(time) AS period_end, count(*) AS n_movements FROM periods GROUP BY room, period"""

STREAMING_SILENCE_ALERTS_SQL = f"""
    WITH reports AS (SELECT class, hub, node, time AS silent_since, lead(time) OVER (PARTITION BY class, hub, node ORDER BY time) AS back_at
        FROM readings WHERE time >= TIMESTAMP '2025-09-01' AND time < TIMESTAMP '2026-01-01' AND {_trimmed("class")} <> '')
    SELECT * FROM reports WHERE coalesce(back_at, TIMESTAMP '2026-01-01') - silent_since > INTERVAL 6 HOUR"""
