"""Reference SQL (DuckDB dialect) for the loading jobs, used to test them."""

from __future__ import annotations

from roomsense.functions.values import TIME_FORM
from roomsense.plans.survey_sql import READINGS_FLATTEN_SQL, SURVEYS_FLATTEN_SQL
from roomsense.plans.timeline_sql import PLAIN_DECIMAL_SQL, filled_timeline_sql

_TIME = f"""CASE WHEN regexp_full_match(inner_time, '{TIME_FORM}')
    THEN TRY_CAST(regexp_extract(inner_time, '{TIME_FORM}', 1) || ' ' ||
                  regexp_extract(inner_time, '{TIME_FORM}', 2) AS TIMESTAMP) END"""

_INNER = """CASE WHEN starts_with(time, '{') THEN json_extract_string(time, '$."$date"') ELSE time END"""

READING_TIME_REPAIR_SQL = f"""
    SELECT _id, time AS time_text, {_TIME} AS time
    FROM (SELECT *, {_INNER} AS inner_time FROM reading_dump)"""

_PARSED_DUMP = f"""
    SELECT _id, {_TIME} AS time, class, hub, node, id,
           CASE WHEN starts_with(ltrim(data), '{{') THEN json_transform(data, '"MAP(VARCHAR, VARCHAR)"') END AS data
    FROM (SELECT *, {_INNER} AS inner_time FROM reading_dump)"""

READING_DUMP_IMPORT_SQL = f"""
    WITH fresh AS (SELECT DISTINCT * FROM ({_PARSED_DUMP}) WHERE _id NOT IN (SELECT _id FROM readings)),
    single AS (SELECT _id FROM fresh GROUP BY _id HAVING count(*) = 1)
    SELECT _id, time, class, hub, node, id, data FROM readings
    UNION ALL
    SELECT _id, time, class, hub, node, id, data FROM fresh WHERE _id IN (SELECT _id FROM single)"""

STATISTICS_AFTER_IMPORT_SQL = f"""
    WITH once AS (
        SELECT time, class, hub, node, list_sort(map_entries(data)) AS entries
        FROM ({READING_DUMP_IMPORT_SQL}) WHERE time IS NOT NULL GROUP BY ALL),
    entries AS (SELECT CAST(time AS DATE) AS day, class AS room, unnest(entries) AS e FROM once),
    tagged AS (
        SELECT day, measure, room, CASE WHEN regexp_full_match(e.value, '{PLAIN_DECIMAL_SQL}') THEN TRY_CAST(e.value AS DOUBLE) END AS value
        FROM entries JOIN (SELECT DISTINCT sensor, measure FROM sensor_measures) m ON m.sensor = e.key)
    SELECT day, measure, room, min(value) AS value_min, avg(value) AS value_mean, max(value) AS value_max,
           stddev_samp(value) AS value_std, count(value) AS value_count
    FROM tagged GROUP BY day, measure, room"""

VOTE_CSV_EXPORT_SQL = SURVEYS_FLATTEN_SQL

_ELEM = r"""(?:'[^']*'|"[^"]*")"""
_ITEMS = rf"""(?:{_ELEM}(?:\s*,\s*{_ELEM})*\s*,?)?"""
_LIST = rf"""\s*(?:\[\s*{_ITEMS}\s*\]|\(\s*{_ITEMS}\s*\))\s*"""
_TOKEN = "'[^']*'|\"[^\"]*\""


def _cell(c: str) -> str:
    return f"nullif({c}, '')"


DECODED_EXPORT_SQL = f"""
    SELECT {_cell("type")} AS type, TRY_CAST({_cell("id")} AS INTEGER) AS id, CAST(NULL AS VARCHAR) AS survey_id,
        {_cell("subjectId")} AS subjectId,
        TRY_CAST(regexp_extract(date, '{TIME_FORM}', 1) || ' ' || regexp_extract(date, '{TIME_FORM}', 2)
                 AS TIMESTAMP) AS date,
        TRY_CAST({_cell("duration")} AS INTEGER) AS duration, {_cell("room")} AS room,
        {_cell("reasonsString")} AS reasonsString, {_cell("category")} AS category,
        TRY_CAST({_cell("score")} AS INTEGER) AS score,
        CASE WHEN nullif(reasonsList, '') IS NOT NULL THEN list_transform(
            regexp_extract_all(reasonsList, $${_TOKEN}$$),
            lambda t: t[2:-2]) END AS reasonsList,
        TRY_CAST({_cell("timestamp")} AS DOUBLE) AS timestamp, {_cell("measure")} AS measure
    FROM vote_export
    WHERE reasonsList IS NULL OR reasonsList = '' OR regexp_full_match(reasonsList, $${_LIST}$$)"""

VOTE_CSV_READ_SQL = DECODED_EXPORT_SQL

_EXPORT_VOTE_VALUES = f"""
    WITH env AS (SELECT * FROM ({DECODED_EXPORT_SQL})
                 WHERE category = 'Entorno' AND date >= TIMESTAMP '2025-09-01' AND date < TIMESTAMP '2026-01-01'),
    reasons AS (SELECT date AS t, room, score, unnest(reasonsList) AS reason FROM env WHERE reasonsList IS NOT NULL)
    SELECT t, room, m.measure, CAST(score AS DOUBLE) AS v
    FROM reasons JOIN (SELECT DISTINCT reason, measure FROM reason_measures) m ON reasons.reason = m.reason
    UNION ALL
    SELECT date AS t, room, m.measure, CAST(score AS DOUBLE) AS v
    FROM env, (SELECT DISTINCT measure FROM sensor_measures) m WHERE reasonsList IS NULL"""

FEEDBACK_TIMELINE_FROM_EXPORT_SQL = filled_timeline_sql(_EXPORT_VOTE_VALUES, "1D", 3.0)

DAILY_PARTITION_REFRESH_SQL = f"""
    SELECT * FROM ({READINGS_FLATTEN_SQL})
    WHERE time >= TIMESTAMP '2025-09-01' AND time < TIMESTAMP '2026-01-01'"""
