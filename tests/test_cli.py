"""The command-line entry runs the scheduled jobs in the current session."""

from dealscope import cli
from dealscope.operators import reports
from tests.conftest import data_dir, rows_of


def test_refresh_and_counts(spark, tmp_path):
    folder = data_dir("sf0.001")
    assert cli.main(["refresh-reports", folder, str(tmp_path / "out")]) == 0
    dash = spark.read.parquet(str(tmp_path / "out" / "dashboard" / "count_by_filter"))
    assert rows_of(dash) == rows_of(reports.count_by_filter_job(spark, folder))
    assert cli.main(["refresh-counts", folder, str(tmp_path / "state")]) == 0
    assert cli.main(["count", folder, "data_source", str(tmp_path / "counts")]) == 0
    names = spark.read.option("header", True).csv(str(tmp_path / "counts")).select("name").collect()
    assert [r.name for r in names] == ["api_feed", "web_listing"]


def test_export_and_build(spark, tmp_path):
    folder = data_dir("odd")
    assert cli.main(["export-csv", folder, str(tmp_path / "csv")]) == 0
    header = spark.read.text(str(tmp_path / "csv")).first().value
    assert header.startswith("snapshot_date,data_source,title")
    assert cli.main(["build-deals", folder, str(tmp_path / "deals")]) == 0
    assert spark.read.parquet(str(tmp_path / "deals" / "deals")).count() > 0
