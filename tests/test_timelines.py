"""Timeline jobs against their reference SQL on the stored tables."""

import pytest

from roomsense.plans import timeline_jobs as tj
from roomsense.plans import timeline_sql as ts
from tests.frames import assert_same_rows

CASES = [
    (tj.daily_sensor_timeline, ts.DAILY_SENSOR_TIMELINE_SQL),
    (tj.hourly_sensor_timeline, ts.HOURLY_SENSOR_TIMELINE_SQL),
    (tj.monthly_sensor_timeline, ts.MONTHLY_SENSOR_TIMELINE_SQL),
    (tj.daily_feedback_timeline, ts.DAILY_FEEDBACK_TIMELINE_SQL),
    (tj.weekly_feedback_timeline, ts.WEEKLY_FEEDBACK_TIMELINE_SQL),
    (tj.daily_comfort_timeline, ts.DAILY_COMFORT_TIMELINE_SQL),
    (tj.hourly_comfort_timeline, ts.HOURLY_COMFORT_TIMELINE_SQL),
    (tj.monthly_comfort_timeline, ts.MONTHLY_COMFORT_TIMELINE_SQL),
    (tj.quarterly_comfort_timeline, ts.QUARTERLY_COMFORT_TIMELINE_SQL),
    (tj.five_hour_comfort_timeline, ts.FIVE_HOUR_COMFORT_TIMELINE_SQL),
    (tj.filtered_comfort_timeline, ts.FILTERED_COMFORT_TIMELINE_SQL),
    (tj.hourly_sensor_bucket_stats, ts.HOURLY_SENSOR_BUCKET_STATS_SQL),
    (tj.hourly_sensor_gap_report, ts.HOURLY_SENSOR_GAP_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, job, sql):
    assert_same_rows(job(spark, base), duck.execute(sql).df())
