"""The six shipped aggregates and the dashboard tables against reference SQL,
on the small and the odd tables, plus the invariants between them."""

import pytest
from pyspark.sql import functions as F

from dealscope.operators import aggregates as agg
from dealscope.operators import reports
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (agg.count_by_source, agg.COUNT_BY_SOURCE_SQL),
    (agg.count_by_type, agg.COUNT_BY_TYPE_SQL),
    (agg.count_by_brand, agg.COUNT_BY_BRAND_SQL),
    (agg.avg_price_diff_by_source, agg.AVG_PRICE_DIFF_SQL),
    (agg.avg_price_diff_skip_missing, agg.AVG_PRICE_DIFF_SKIP_MISSING_SQL),
    (agg.rating_by_type, agg.RATING_BY_TYPE_SQL),
    (agg.rating_by_brand, agg.RATING_BY_BRAND_SQL),
    (agg.rating_by_source, agg.RATING_BY_SOURCE_SQL),
    (reports.count_by_filter_job, reports.COUNT_BY_FILTER_SQL),
    (reports.rating_by_filter_job, reports.RATING_BY_FILTER_SQL),
    (reports.price_diff_by_source_job, reports.PRICE_DIFF_BY_SOURCE_SQL),
    (reports.brand_type_counts_job, reports.BRAND_TYPE_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_counts_and_histograms_agree(spark):
    folder = data_dir("odd")
    total = agg.read_deals(spark, folder).count()
    for job in (agg.count_by_source, agg.count_by_type, agg.count_by_brand):
        assert job(spark, folder).agg(F.sum("count")).first()[0] == total
    by_type = {r.name: r["count"] for r in agg.count_by_type(spark, folder).collect()}
    rolled = (agg.rating_by_type(spark, folder).groupBy("name").agg(F.sum("count").alias("c"))
              .collect())
    assert {r.name: r.c for r in rolled} == by_type
    bins_type = {r.rating: r.c for r in agg.rating_by_type(spark, folder).groupBy("rating")
                 .agg(F.sum("count").alias("c")).collect()}
    bins_brand = {r.rating: r.c for r in agg.rating_by_brand(spark, folder).groupBy("rating")
                  .agg(F.sum("count").alias("c")).collect()}
    assert bins_type == bins_brand


def test_repartitioning_does_not_change_results(spark):
    deals = agg.read_deals(spark, data_dir("odd"))
    a = sorted(agg.count_by(deals, "brand").collect())
    b = sorted(agg.count_by(deals.repartition(7, "title"), "brand").collect())
    assert a == b
