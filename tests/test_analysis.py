"""Analysis jobs against their reference SQL, plus properties of the approximate ones."""

import pytest
from pyspark.sql import functions as F

from roomsense.plans import analysis_jobs as aj
from roomsense.plans import analysis_sql as asq
from tests.frames import assert_same_rows

CASES = [
    (aj.sensor_correlations, asq.SENSOR_CORRELATIONS_SQL),
    (aj.sensor_vote_correlations, asq.SENSOR_VOTE_CORRELATIONS_SQL),
    (aj.pivot_measures, asq.PIVOT_MEASURES_SQL),
    (aj.room_average_pivot, asq.ROOM_AVERAGE_PIVOT_SQL),
    (aj.paired_series, asq.PAIRED_SERIES_SQL),
    (aj.vote_distribution, asq.VOTE_DISTRIBUTION_SQL),
    (aj.vote_density, asq.VOTE_DENSITY_SQL),
    (aj.vote_histogram, asq.VOTE_HISTOGRAM_SQL),
    (aj.room_list, asq.ROOM_LIST_SQL),
    (aj.measure_list, asq.MEASURE_LIST_SQL),
    (aj.data_date_range, asq.DATA_DATE_RANGE_SQL),
    (aj.dashboard_overview, asq.DASHBOARD_OVERVIEW_SQL),
    (aj.distinct_course_names, asq.DISTINCT_COURSE_NAMES_SQL),
    (aj.survey_field_extremes, asq.SURVEY_FIELD_EXTREMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, job, sql):
    assert_same_rows(job(spark, base), duck.execute(sql).df())


def test_correlations_symmetric_with_unit_diagonal(spark, base):
    rows = {(r.var_a, r.var_b): r.corr for r in aj.sensor_vote_correlations(spark, base).collect()}
    for (a, b), c in rows.items():
        assert rows[(b, a)] == pytest.approx(c)
        if a == b:
            assert c == pytest.approx(1.0) or c == -1e-12


def test_approx_quartiles_within_rank_error(spark, base, duck):
    approx = {r.measure: r for r in aj.vote_quantiles_approx(spark, base).collect()}
    from roomsense.plans.timeline_sql import DAILY_COMFORT_TIMELINE_SQL

    values = duck.execute(f"SELECT measure, value_mean_vote AS v FROM ({DAILY_COMFORT_TIMELINE_SQL})").df()
    for measure, grp in values.groupby("measure"):
        vs = sorted(grp["v"])
        n = len(vs)
        row = approx[measure]
        assert row.n == n
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert any(abs(q - v) <= 1e-9 for v in vs)
            lo = sum(1 for v in vs if v < q - 1e-9)
            hi = sum(1 for v in vs if v <= q + 1e-9)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_density_integrates_to_about_one(spark, base):
    totals = aj.vote_density(spark, base).groupBy("measure").agg((F.sum("density") * 0.1).alias("area")).collect()
    for r in totals:
        assert 0.9 < r.area < 1.1
