"""Written outputs: exact line numbering across partitions, identical
reruns of the refresh job, and the text format of result lines."""

import random

import pytest

from pyspark.sql import functions as F

from dealscope.operators import aggregates as agg
from dealscope.operators.ordering import with_line_numbers
from dealscope.plans import refresh
from tests.conftest import assert_matches_sql, data_dir


def test_line_numbers_follow_byte_order(spark, tmp_path):
    rng = random.Random(11)
    keys = ["".join(rng.choice("aAbB:é ") for _ in range(rng.randrange(0, 6))) + str(i)
            for i in range(500)] + [""]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = with_line_numbers(df, [F.col("k")], str(tmp_path / "staged")).collect()
    got = sorted((r.line_no, r.k) for r in got)
    want = list(enumerate(sorted(keys, key=lambda s: s.encode("utf-8")), start=1))
    assert got == want


def test_refresh_rerun_gives_identical_outputs(spark, tmp_path):
    deals = agg.read_deals(spark, data_dir("odd"))
    root = str(tmp_path / "out")

    def snapshot():
        out = {}
        for folder in ("output-count-brand", "output-rating-type", "output-pricediffavg"):
            out[folder] = [r.value for r in spark.read.text(f"{root}/{folder}").collect()]
        out["dash"] = sorted(spark.read.parquet(f"{root}/dashboard/rating_by_filter").collect())
        return out
    refresh.refresh_reports(deals, root)
    first = snapshot()
    refresh.refresh_reports(deals, root)
    assert snapshot() == first


def test_result_line_format(spark):
    # Made-up histogram rows, including an empty name and a name with a colon.
    df = spark.createDataFrame([("", 4.0, 3), ("A:B", 4.5, 12), ("x", 0.0, 1)],
                               "name string, rating double, count bigint")
    lines = sorted(r.line for r in refresh.rating_text_lines(df).collect())
    assert lines == [":4\t3.0", "A:B:4.5\t12.0", "x:0\t1.0"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (refresh.write_kv_results, refresh.WRITE_KV_RESULTS_SQL),
    (refresh.write_rating_results, refresh.WRITE_RATING_RESULTS_SQL),
])
def test_result_lines_match_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_write_kv_lines_generic(spark, tmp_path):
    # Made-up aggregate rows with a missing key part.
    df = spark.createDataFrame([("b", None, 2), ("a", "x", 1), ("A", "y", 3)],
                               "k1 string, k2 string, n bigint")
    path = str(tmp_path / "kv")
    refresh.write_kv_lines(df, ["k1", "k2"], refresh.count_text(F.col("n")), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert sorted(lines, key=lambda s: s.split("\t")[0].encode()) == ["A:y\t3.0", "a:x\t1.0",
                                                                      "b:\t2.0"]
