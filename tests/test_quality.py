"""Data-quality jobs against their reference SQL."""

import pytest

from roomsense.plans import quality_jobs as qj
from roomsense.plans import quality_sql as qs
from tests.frames import assert_same_rows

CASES = [
    (qj.vote_quality_summary, qs.VOTE_QUALITY_SUMMARY_SQL),
    (qj.device_health_report, qs.DEVICE_HEALTH_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, job, sql):
    assert_same_rows(job(spark, base), duck.execute(sql).df())


def test_device_health_counts_resends_by_payload(spark):
    from pyspark.sql import functions as F

    from roomsense.operators.quality import device_health

    t = "2025-10-02 09:00:00"
    rows = [
        # same payload in another key order: one resend
        ("1", t, "R1", "h1", "000001", {"co2": "400", "noise": "30"}),
        ("2", t, "R1", "h1", "000001", {"noise": "30", "co2": "400"}),
        # another value at the same time: not a resend
        ("3", t, "R1", "h1", "000001", {"co2": "401", "noise": "30"}),
        # a missing and an empty payload differ: no resend, two empty reports
        ("4", t, "R1", "h1", "000002", None),
        ("5", t, "R1", "h1", "000002", {}),
        # two empty payloads at one time: one resend
        ("6", t, "R1", "h1", "000003", {}),
        ("7", t, "R1", "h1", "000003", {}),
    ]
    readings = spark.createDataFrame(
        rows, "_id string, time string, class string, hub string, node string, data map<string,string>"
    ).select(
        "_id",
        F.col("time").cast("timestamp_ntz").alias("time"),
        "class",
        "hub",
        "node",
        F.lit(None).cast("string").alias("id"),
        "data",
    )
    got = {r["node"]: (r["n_reports"], r["n_resent"], r["n_empty"]) for r in device_health(readings).collect()}
    assert got == {"000001": (3, 1, 0), "000002": (2, 0, 2), "000003": (2, 1, 2)}
