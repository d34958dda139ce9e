"""File round trips: result folders written and scanned back, deals CSV
files exported and read back, CSV extracts read by column name."""

import pandas as pd
from pyspark.sql import functions as F

from dealscope.operators import aggregates as agg
from dealscope.operators import reports
from dealscope.operators.analytics import SNAPSHOT_COLUMNS
from dealscope.plans import exports, refresh
from dealscope.sources import files, results
from dealscope.sources.common import coerce_numeric
from tests.conftest import data_dir, rows_of


def test_result_folders_round_trip(spark, tmp_path):
    deals = agg.read_deals(spark, data_dir("odd"))
    root = str(tmp_path / "reports")
    refresh.refresh_reports(deals, root)
    scanned = files.scan_result_folders(spark, root)
    assert scanned.where(F.col("part_file").startswith("part-")).count() == scanned.count()
    # Feed the scanned lines to the line readers as a job-outputs table.
    lines = scanned.select(F.monotonically_increasing_id().alias("line_id"),
                           F.lit(1).cast("bigint").alias("run_id"), "folder", "part_file", "line")
    counts = results.read_count_results(lines).select("filter_type", "name", "count")
    assert rows_of(counts) == rows_of(reports.count_by_filter(deals))
    hist = results.read_rating_results(lines).select("filter_type", "name", "rating",
                                                     "rating_count")
    assert rows_of(hist) == rows_of(reports.rating_by_filter(deals))
    text = spark.read.text(f"{root}/output-count-brand").collect()
    keys = [r.value.split("\t")[0].encode() for r in text]
    assert keys == sorted(keys)


def test_deals_csv_files_round_trip(spark, tmp_path):
    deals = agg.read_deals(spark, data_dir("odd")).select(*SNAPSHOT_COLUMNS)
    path = str(tmp_path / "csv")
    exports.export_deals_csv(deals.withColumn("type", F.lit(None).cast("string"))
                             .select("data_source", "title", "type", *SNAPSHOT_COLUMNS[3:]), path)
    back = files.read_deals_csv_files(spark, path, multiline=True)
    assert back.count() == deals.count()
    assert rows_of(back.select("title", "brand", "deal_price")) == rows_of(
        deals.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                       for c in ("title", "brand", "deal_price")]))


def test_read_source_csv_by_name(spark, tmp_path):
    # Invented extract rows, written the way pandas writes CSV (index column first).
    frame = pd.DataFrame({"title": ['Acme 55" TV', "N/A", "x,y"], "rating": ["4.5", "nan", ""],
                          "extra": [1, 2, 3]})
    path = str(tmp_path / "extract.csv")
    frame.to_csv(path)
    df = files.read_source_csv(spark, path, ["title", "rating", "missing"])
    got = sorted(df.collect(), key=lambda r: str(r.title))
    assert [tuple(r) for r in got] == [('Acme 55" TV', "4.5", None), (None, None, None),
                                       ("x,y", None, None)]


def test_coerce_numeric(spark):
    # Made-up number texts.
    df = spark.createDataFrame([("",), (None,), ("4.5",), ("abc",)], "t string")
    assert [r[0] for r in df.select(coerce_numeric("t")).collect()] == [0.0, 0.0, 4.5, None]


def test_publish_dashboards(spark, tmp_path):
    deals = agg.read_deals(spark, data_dir("sf0.001"))
    refresh.publish_dashboards(deals, str(tmp_path), "csv")
    cols = spark.read.option("header", "true").csv(str(tmp_path / "rating_by_filter")).columns
    assert cols == ["filter_type", "name", "rating", "rating-count"]
