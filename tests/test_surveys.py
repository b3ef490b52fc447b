"""Survey, reading and session jobs against their reference SQL."""

import pytest

from roomsense.plans import survey_jobs as sj
from roomsense.plans import survey_sql as sq
from tests.frames import assert_same_rows

CASES = [
    (sj.survey_lookup, sq.SURVEY_LOOKUP_SQL),
    (sj.readings_in_time_span, sq.READINGS_IN_TIME_SPAN_SQL),
    (sj.measure_inputs, sq.MEASURE_INPUTS_SQL),
    (sj.category_resolution, sq.CATEGORY_RESOLUTION_SQL),
    (sj.reason_polarity_tags, sq.REASON_POLARITY_TAGS_SQL),
    (sj.vote_measure_tags, sq.VOTE_MEASURE_TAGS_SQL),
    (sj.vote_validation, sq.VOTE_VALIDATION_SQL),
    (sj.surveys_flatten, sq.SURVEYS_FLATTEN_SQL),
    (sj.readings_flatten, sq.READINGS_FLATTEN_SQL),
    (sj.session_sensor_stats, sq.SESSION_SENSOR_STATS_SQL),
    (sj.session_device_stats, sq.SESSION_DEVICE_STATS_SQL),
    (sj.session_comfort_pairs, sq.SESSION_COMFORT_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, job, sql):
    assert_same_rows(job(spark, base), duck.execute(sql).df())
