"""Reference SQL (DuckDB dialect) for the training frame and the feature scaling."""

from __future__ import annotations

from roomsense.plans.analysis_sql import MEASURES
from roomsense.plans.timeline_sql import DAILY_COMFORT_TIMELINE_SQL

_FEATURES = ", ".join(
    f"coalesce(max(CASE WHEN measure = '{m}' THEN value_mean_sensor END), 0.0)" for m in MEASURES
)
_LABELS = ", ".join(
    f"CAST(round_even(coalesce(max(CASE WHEN measure = '{m}' THEN value_mean_vote END), 3.0), 0) AS INTEGER)"
    for m in MEASURES
)
_KEYS = ", ".join(f"'{m}'" for m in MEASURES)

COMFORT_TRAINING_FRAME_SQL = f"""
    SELECT dt, room, [{_FEATURES}] AS features, MAP([{_KEYS}], [{_LABELS}]) AS labels,
        (CAST('0x' || substr(md5('42|' || CAST(dt AS VARCHAR) || '|' || coalesce(room, '')), 1, 8) AS BIGINT)
            % 10000) < 3000 AS is_test
    FROM ({DAILY_COMFORT_TIMELINE_SQL}) GROUP BY dt, room"""

FEATURE_SCALING_SQL = f"""
    WITH f AS (
        SELECT unnest(features) AS x, unnest(range(len(features))) AS i
        FROM ({COMFORT_TRAINING_FRAME_SQL}) WHERE NOT is_test),
    names AS (SELECT unnest([{_KEYS}]) AS feature, unnest(range({len(MEASURES)})) AS i)
    SELECT names.feature, avg(x) AS mean,
           CASE WHEN coalesce(stddev_pop(x), 0) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
    FROM f JOIN names ON names.i = f.i GROUP BY names.feature"""
