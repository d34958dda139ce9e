"""Damaged inputs neither stop a job nor cost the rows around them.

All bodies, pages and records here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from dealscope.operators.aggregates import avg_price_diff
from dealscope.functions.prices import price_amount
from dealscope.operators.analytics import python_list_items
from dealscope.plans.deals_table import json_text_array
from dealscope.plans.exports import export_deals_csv
from dealscope.sources.csv_lines import split_fields

CARD = '<div class="product-card tile"><a aria-label="{}"></a></div>'


def test_long_quoted_fields_take_no_stack(spark):
    field = '""' * 100_000
    rows = spark.createDataFrame([(f'a,"{field}",b', "['" + "x" * 100_000 + "', 'y']")],
                                 "record string, items string")
    fields, items = rows.select(split_fields(F.col("record")),
                                python_list_items(F.col("items"))).first()
    assert [len(f) for f in fields] == [1, 100_000, 1] and [len(i) for i in items] == [100_000, 1]


def test_source_without_counted_prices_has_no_mean(spark):
    rows = spark.createDataFrame([("a", "$3.00", "$1.00"), ("b", None, "$1.00")],
                                 "data_source string, list_price string, deal_price string")
    assert [tuple(r) for r in avg_price_diff(rows, missing="skip").collect()] == [("a", 2.0)]


def test_prices_are_rounded_once(spark):
    rows = spark.createDataFrame([("1.00049999999",), ("1.0005",)], "price string")
    assert [str(r[0]) for r in rows.select(price_amount("price")).collect()] == ["1.000", "1.001"]


def test_export_returns_one_header_and_one_row_per_deal(spark, tmp_path):
    rows = spark.createDataFrame([("a\nb", True), ('say "x", y', None), (None, False)],
                                 "title string, multi boolean").repartition(3)
    lines = [r.line for r in export_deals_csv(rows, str(tmp_path / "csv")).collect()]
    assert sorted(lines) == sorted(["title,multi", '"a\nb",True', '"say ""x"", y",', ",False"])


def test_highlight_text_escapes_quotes_and_backslashes_only(spark):
    rows = spark.createDataFrame([(['4K "HDR"', "a\\b", "x\ty"],), ([],), (None,)], "h array<string>")
    assert [r[0] for r in rows.select(json_text_array(F.col("h"))).collect()] == [
        '["4K \\"HDR\\"","a\\\\b","x\ty"]', "[]", None]
