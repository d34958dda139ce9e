"""Physical plan shapes: scans read only the columns they need, dashboards
take one scan and one shuffle, and Python runs only where it must."""

import pytest
from pyspark.errors import PySparkException

from dealscope.functions import price_amount
from dealscope.operators import aggregates as agg
from dealscope.operators import analytics, reports
from dealscope.plans import refresh
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(plan: str, needle: str) -> int:
    return plan.count(needle)


@pytest.fixture(scope="module")
def deals(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield agg.read_deals(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("build", [reports.count_by_filter, reports.rating_by_filter,
                                   refresh.shipped_aggregates,
                                   lambda d: agg.count_by(d, "brand"), agg.avg_price_diff])
def test_one_scan_one_shuffle_no_python(deals, build):
    plan = _plan(build(deals))
    assert _count(plan, "FileScan parquet") == 1
    assert _count(plan, "Exchange hashpartitioning") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(deals):
    plan = _plan(agg.count_by(deals, "data_source"))
    assert "ReadSchema: struct<data_source:string>" in plan
    plan = _plan(analytics.multi_item_share_by_brand(deals))
    assert "EqualTo(data_source,api_feed)" in plan
    assert "ReadSchema: struct<data_source:string,brand:string,multi_item_t_f:boolean>" in plan


@pytest.mark.parametrize("build", [analytics.top_discounts_per_source,
                                   ])
def test_copies_collapse_before_the_first_shuffle(deals, build):
    plan = _plan(build(deals))
    below_first_shuffle = plan[plan.rfind("Exchange hashpartitioning"):]
    assert "HashAggregate" in below_first_shuffle and "FileScan" in below_first_shuffle


def test_strict_prices_fail(spark):
    df = spark.createDataFrame([("See price in cart",)], "p string")
    with pytest.raises(PySparkException):
        df.select(price_amount("p", on_error="fail")).collect()
    assert df.select(price_amount("p")).first()[0] is None
    deals = df.selectExpr("'a' AS data_source", "p AS deal_price", "'$1' AS list_price")
    with pytest.raises(PySparkException):
        agg.avg_price_diff(deals, on_error="fail").collect()
