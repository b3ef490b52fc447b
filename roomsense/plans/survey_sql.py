"""Reference SQL (DuckDB dialect) for the survey, reading and session jobs, used to test them."""

from __future__ import annotations

from roomsense.plans.timeline_sql import PLAIN_DECIMAL_SQL

VALUE_SQL = f"CASE WHEN regexp_full_match(e.value, '{PLAIN_DECIMAL_SQL}') THEN TRY_CAST(e.value AS DOUBLE) END"

# Flat votes: one row per vote with its 0-based position.
FLAT_VOTES_SQL = """
    SELECT survey_id, subjectId, date, duration, room, vote, vote_id FROM (
        SELECT survey_id, subjectId, date, duration, room,
               unnest(votingTuple) AS vote, unnest(range(len(votingTuple))) AS vote_id
        FROM surveys)"""

_RESOLVED = f"""
    WITH v AS ({FLAT_VOTES_SQL}),
    names AS (SELECT DISTINCT category FROM vote_categories),
    st AS (SELECT statement, min(category) AS category FROM vote_categories GROUP BY statement)
    SELECT v.*, coalesce(n.category, s.category) AS resolved
    FROM v LEFT JOIN names n ON n.category = v.vote.category LEFT JOIN st s ON s.statement = v.vote.category"""

SURVEY_LOOKUP_SQL = """
    SELECT survey_id, date, duration, room, subjectId, projectId FROM surveys
    WHERE date > TIMESTAMP '2025-10-06 08:00:00' AND date <= TIMESTAMP '2025-10-06 08:00:00' + INTERVAL 72 HOUR
      AND room = 'A-001'
    ORDER BY date, survey_id LIMIT 100"""

READINGS_IN_TIME_SPAN_SQL = """
    SELECT _id, time, class FROM readings
    WHERE time >= TIMESTAMP '2025-10-06 08:00:00' AND time <= TIMESTAMP '2025-10-06 08:00:00' + INTERVAL 7 DAY"""

MEASURE_INPUTS_SQL = """
    SELECT DISTINCT * FROM (
        SELECT measure, 'sensor' AS kind, sensor AS name, CAST(NULL AS VARCHAR) AS polarity FROM sensor_measures
        WHERE measure IN ('temperature_hot', 'co2', 'movement')
        UNION ALL
        SELECT measure, 'reason' AS kind, reason AS name, polarity FROM reason_measures
        WHERE measure IN ('temperature_hot', 'co2', 'movement'))"""

CATEGORY_RESOLUTION_SQL = f"""
    SELECT vote.category AS category_text, any_value(resolved) AS resolved, count(*) AS n_votes
    FROM ({_RESOLVED}) WHERE vote.category IS NOT NULL GROUP BY vote.category"""

REASON_POLARITY_TAGS_SQL = f"""
    WITH r AS (
        SELECT survey_id, vote_id, resolved, unnest(vote.reasonsList) AS reason,
               unnest(range(len(vote.reasonsList))) AS reason_pos
        FROM ({_RESOLVED})),
    pol AS (SELECT DISTINCT category, reason, polarity FROM vote_categories)
    SELECT survey_id, CAST(vote_id AS INTEGER) AS vote_id, CAST(reason_pos AS INTEGER) AS reason_pos, r.reason,
           coalesce(pol.polarity, 'unknown') AS polarity
    FROM r LEFT JOIN pol ON pol.category = r.resolved AND pol.reason = r.reason"""

_VOTE_TAGS = f"""
    WITH env AS (SELECT * FROM ({FLAT_VOTES_SQL}) WHERE vote.category = 'Entorno'),
    reasons AS (SELECT survey_id, vote_id, date, room, vote.score AS score, unnest(vote.reasonsList) AS reason
                FROM env WHERE vote.reasonsList IS NOT NULL)
    SELECT survey_id, CAST(vote_id AS INTEGER) AS vote_id, date, room, m.measure, score
    FROM reasons JOIN (SELECT DISTINCT reason, measure FROM reason_measures) m ON reasons.reason = m.reason
    UNION ALL
    SELECT survey_id, CAST(vote_id AS INTEGER) AS vote_id, date, room, m.measure, vote.score AS score
    FROM env, (SELECT DISTINCT measure FROM sensor_measures) m WHERE vote.reasonsList IS NULL"""

VOTE_MEASURE_TAGS_SQL = _VOTE_TAGS


def _all_in(arr: str) -> str:
    return f"len(list_filter(vote.reasonsList, lambda r: NOT coalesce(list_contains({arr}, r), false))) = 0"


VOTE_VALIDATION_SQL = f"""
    WITH res AS ({_RESOLVED}),
    sets AS (
        SELECT category,
               list(reason) FILTER (WHERE polarity = 'positive') AS pos,
               list(reason) FILTER (WHERE polarity = 'negative') AS neg,
               list(reason) AS al
        FROM vote_categories GROUP BY category),
    checked AS (
        SELECT survey_id, CAST(vote_id AS INTEGER) AS id, vote.category AS category, vote.score AS score,
            CASE
                WHEN vote.category IS NULL OR vote.score IS NULL OR vote.reasonsList IS NULL
                     OR vote.reasonsString IS NULL THEN 'missing_field'
                WHEN vote.score < 1 OR vote.score > 5 THEN 'score_range'
                WHEN resolved IS NULL THEN 'unknown_category'
                WHEN NOT (CASE WHEN vote.score < 3 THEN {_all_in("coalesce(neg, [])")}
                               WHEN vote.score > 3 THEN {_all_in("coalesce(pos, [])")}
                               ELSE {_all_in("al")} END) THEN 'reason_mismatch'
            END AS violation
        FROM res LEFT JOIN sets ON sets.category = res.resolved)
    SELECT survey_id, id, category, score, violation IS NULL AS is_valid, violation FROM checked"""

SURVEYS_FLATTEN_SQL = f"""
    SELECT 'feedback' AS type, CAST(vote_id AS INTEGER) AS id, survey_id, subjectId, date, duration, room,
           vote.reasonsString AS reasonsString, vote.category AS category, vote.score AS score,
           vote.reasonsList AS reasonsList, epoch_us(date) / 1000000.0 AS timestamp,
           CAST(NULL AS VARCHAR) AS measure
    FROM ({FLAT_VOTES_SQL})"""

READINGS_FLATTEN_SQL = f"""
    SELECT 'sensor' AS type, _id AS id, room || '@' || hub || '@' || node || '@' || e.key AS custom_id, time, room,
           hub, node, e.key AS sensor, {VALUE_SQL} AS value, epoch_us(time) / 1000000.0 AS timestamp, time AS date
    FROM (SELECT _id, time, class AS room, hub, node, unnest(map_entries(data)) AS e
          FROM readings WHERE time IS NOT NULL)
    WHERE e.key <> 'error'"""

_SESSIONS = """
    SELECT survey_id, room AS s_room, date AS s0, date + duration * INTERVAL 1 HOUR AS s1
    FROM surveys WHERE duration IS NOT NULL"""

_ENTRIES = f"""
    SELECT room, t, hub, node, e.key AS sensor, {VALUE_SQL} AS v FROM (
        SELECT class AS room, time AS t, hub, node, unnest(map_entries(data)) AS e
        FROM readings WHERE time IS NOT NULL)"""

SESSION_SENSOR_STATS_SQL = f"""
    WITH s AS ({_SESSIONS}), x AS ({_ENTRIES})
    SELECT survey_id, sensor AS sensor_type, count(*) AS r_count, avg(v) AS r_avg, min(v) AS r_min, max(v) AS r_max,
           stddev_samp(v) AS r_std
    FROM s JOIN x ON x.room = s.s_room AND x.t >= s.s0 AND x.t <= s.s1
    GROUP BY survey_id, sensor"""

SESSION_DEVICE_STATS_SQL = f"""
    WITH s AS ({_SESSIONS}), x AS ({_ENTRIES})
    SELECT survey_id, room || '@' || hub || '@' || node || '@' || sensor AS sensor_id, sensor AS sensor_type,
           count(*) AS r_count, avg(v) AS r_avg, min(v) AS r_min, max(v) AS r_max, stddev_samp(v) AS r_std
    FROM s JOIN x ON x.room = s.s_room AND x.t >= s.s0 AND x.t <= s.s1
    GROUP BY ALL"""

SESSION_COMFORT_PAIRS_SQL = f"""
    WITH tags AS ({_VOTE_TAGS}),
    voted AS (SELECT survey_id, measure, arg_min(score, vote_id) AS score FROM tags GROUP BY survey_id, measure),
    s AS ({_SESSIONS}),
    x AS (SELECT x.*, m.measure FROM ({_ENTRIES}) x
          JOIN (SELECT DISTINCT sensor, measure FROM sensor_measures) m ON m.sensor = x.sensor
          WHERE v IS NOT NULL),
    means AS (
        SELECT survey_id, measure, count(v) AS sensor_count, avg(v) AS sensor_mean
        FROM s JOIN x ON x.room = s.s_room AND x.t >= s.s0 AND x.t <= s.s1
        GROUP BY survey_id, measure)
    SELECT voted.survey_id, voted.measure, voted.score, means.sensor_mean,
           coalesce(means.sensor_count, 0) AS sensor_count
    FROM voted LEFT JOIN means ON means.survey_id = voted.survey_id AND means.measure = voted.measure"""
