"""Reference SQL (DuckDB dialect) for the data-quality jobs, used to test them."""

from __future__ import annotations

from roomsense.plans.survey_sql import VOTE_VALIDATION_SQL
from roomsense.plans.timeline_sql import PLAIN_DECIMAL_SQL

_VALIDATED_WITH_ROOM = f"""
    SELECT s.room, s.date, v.is_valid, v.violation
    FROM ({VOTE_VALIDATION_SQL}) v JOIN surveys s ON s.survey_id = v.survey_id"""

VOTE_QUALITY_SUMMARY_SQL = f"""
    SELECT room, CAST(CAST(date_trunc('week', date) + INTERVAL 6 DAY AS DATE) AS TIMESTAMP) AS week,
        count(*) AS n_votes, sum(CAST(is_valid AS BIGINT)) AS n_valid,
        sum(CAST(is_valid AS BIGINT)) / count(*) AS valid_share,
        count(*) FILTER (WHERE violation = 'missing_field') AS n_missing_field,
        count(*) FILTER (WHERE violation = 'score_range') AS n_score_range,
        count(*) FILTER (WHERE violation = 'unknown_category') AS n_unknown_category,
        count(*) FILTER (WHERE violation = 'reason_mismatch') AS n_reason_mismatch
    FROM ({_VALIDATED_WITH_ROOM}) GROUP BY ALL"""

DEVICE_HEALTH_REPORT_SQL = f"""
    WITH r AS (
        SELECT class, hub, node, time, list_sort(map_entries(data)) AS entries,
            (data IS NULL OR cardinality(data) = 0) AS empty,
            coalesce(list_contains(map_keys(data), 'error'), false) AS has_error,
            coalesce(len(list_filter(map_entries(data), lambda e: e.key <> 'error'
                AND NOT coalesce(regexp_full_match(e.value, '{PLAIN_DECIMAL_SQL}'), false))), 0) AS unparsed
        FROM readings),
    c AS (
        SELECT class, hub, node, time, entries, count(*) AS copies, any_value(empty) AS empty,
               any_value(has_error) AS has_error, any_value(unparsed) AS unparsed
        FROM r GROUP BY class, hub, node, time, entries)
    SELECT class, hub, node, sum(copies) AS n_reports, sum(copies - 1) AS n_resent,
        sum(CASE WHEN empty THEN copies ELSE 0 END) AS n_empty,
        sum(CASE WHEN has_error THEN copies ELSE 0 END) AS n_error_reports,
        CAST(sum(unparsed * copies) AS BIGINT) AS n_unparsed_values,
        sum(CASE WHEN time IS NULL THEN copies ELSE 0 END) AS n_null_time,
        sum(CASE WHEN time < TIMESTAMP '2000-01-01' THEN copies ELSE 0 END) AS n_clock_reset,
        min(time) AS first_time, max(time) AS last_time
    FROM c GROUP BY class, hub, node"""
