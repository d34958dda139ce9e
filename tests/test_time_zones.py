"""Results do not depend on the session time zone."""

import pytest

from dealscope.operators import analytics, responses
from dealscope.plans import deals_table
from dealscope.sources.common import iso_timestamp
from tests.conftest import data_dir, rows_of

JOBS = [analytics.active_api_deals_by_day_job, analytics.expiring_api_deals_job,
        analytics.deal_duration_by_type_job, responses.api_response_health_job,
        analytics.weekly_discount_trend_job, deals_table.conform_api_extract]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_answer_in_another_zone(spark, job):
    folder = data_dir("odd")
    utc = rows_of(job(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = rows_of(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_zone_less_text_is_utc(spark):
    # Made-up time texts with and without a zone designator.
    df = spark.createDataFrame([("2026-01-01T10:00:00",), ("2026-01-01T10:00:00Z",),
                                ("2026-01-01T12:00:00+02:00",), ("2026-01-01",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r[0] for r in df.select(iso_timestamp("t").cast("long")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[:3] == [1767261600] * 3 and got[3] is None
