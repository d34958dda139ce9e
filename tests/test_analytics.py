"""Deal analytics against reference SQL, plus hand-built edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealscope.operators import analytics as an
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (an.discount_pct_by_type_job, an.DISCOUNT_PCT_BY_TYPE_SQL),
    (an.top_discounts_per_source_job, an.TOP_DISCOUNTS_PER_SOURCE_SQL),
    (an.negative_discount_deals_job, an.NEGATIVE_DISCOUNT_DEALS_SQL),
    (an.price_band_histogram_job, an.PRICE_BAND_HISTOGRAM_SQL),
    (an.weighted_rating_by_brand_job, an.WEIGHTED_RATING_BY_BRAND_SQL),
    (an.multi_item_share_by_brand_job, an.MULTI_ITEM_SHARE_BY_BRAND_SQL),
    (an.daily_deal_counts_job, an.DAILY_DEAL_COUNTS_SQL),
    (an.active_api_deals_by_day_job, an.ACTIVE_API_DEALS_BY_DAY_SQL),
    (an.deal_duration_by_type_job, an.DEAL_DURATION_BY_TYPE_SQL),
    (an.expiring_api_deals_job, an.EXPIRING_API_DEALS_SQL),
    (an.keyword_hit_counts_job, an.KEYWORD_HIT_COUNTS_SQL),
    (an.unclassified_titles_job, an.UNCLASSIFIED_TITLES_SQL),
    (an.weekly_discount_trend_job, an.WEEKLY_DISCOUNT_TREND_SQL),
    (an.monthly_rating_by_brand_job, an.MONTHLY_RATING_BY_BRAND_SQL),
    (an.price_range_share_job, an.PRICE_RANGE_SHARE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_top_k_keeps_ties(spark):
    # Made-up deals: twelve tied price differences and one larger.
    rows = [("s", f"t{i}", "$1.00", "$3.00") for i in range(12)] + [("s", "big", "$1", "$9")]
    df = spark.createDataFrame(rows, "data_source string, title string, deal_price string, "
                               "list_price string")
    for c in an.SNAPSHOT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    out = an.top_discounts_per_source(df.select(*an.SNAPSHOT_COLUMNS), k=3).collect()
    assert len(out) == 13 and sorted({r["rank"] for r in out}) == [1, 2]


def test_highlight_list_parsing(spark):
    # Made-up highlight texts, including malformed lists.
    texts = [("['4K UHD', 'HDR10', '4K UHD']",), ('["Kid\'s", \'x\']',), ("[]",), ("not a list",),
             (None,), ("['unclosed]",)]
    df = spark.createDataFrame(texts, "description string").withColumn(
        "data_source", F.lit("web_listing"))
    got = {r.highlight: (r.row_count, r.occurrences) for r in an.highlight_counts(df).collect()}
    assert got == {"4K UHD": (1, 2), "HDR10": (1, 1), "Kid's": (1, 1), "x": (1, 1)}


def test_active_days_with_a_gap_and_a_far_end(spark):
    # Made-up deals: two overlap, a third comes after a gap, a fourth ends a century later.
    ts = dt.datetime
    rows = [("api_feed", "a", ts(2026, 1, 1, 5), ts(2026, 1, 2, 5)),
            ("api_feed", "b", ts(2026, 1, 2, 1), ts(2026, 1, 2, 2)),
            ("api_feed", "c", ts(2026, 1, 5, 0), ts(2026, 1, 6, 0)),
            ("api_feed", "d", ts(2026, 2, 1, 0), ts(2126, 2, 1, 0))]
    df = spark.createDataFrame(rows, "data_source string, title string, deal_start timestamp, "
                               "deal_end timestamp").withColumn("brand", F.lit(None).cast("string"))
    got = sorted(tuple(r) for r in an.active_api_deals_by_day(df).collect())
    assert got[:4] == [(dt.date(2026, 1, 1), 1), (dt.date(2026, 1, 2), 2),
                       (dt.date(2026, 1, 5), 1), (dt.date(2026, 2, 1), 1)]
    assert got[-1] == (dt.date(2126, 1, 31), 1) and len(got) == 3 + 36524


def test_active_days_end_exclusive(spark):
    # Made-up repeated deal ending exactly at midnight.
    ts = dt.datetime
    rows = [("api_feed", "a", "b", ts(2026, 1, 1, 22), ts(2026, 1, 3, 0)),
            ("api_feed", "a", "b", ts(2026, 1, 1, 22), ts(2026, 1, 3, 0))]
    df = spark.createDataFrame(rows, "data_source string, title string, brand string, "
                               "deal_start timestamp, deal_end timestamp")
    got = sorted(tuple(r) for r in an.active_api_deals_by_day(df).collect())
    assert got == [(dt.date(2026, 1, 1), 1), (dt.date(2026, 1, 2), 1)]
