"""Row-level rule views, product state over time, incremental refreshes,
cross-source matching and the CSV export round trip."""

import random

import pytest
from pyspark.sql import functions as F

from dealscope.functions.text import fold_series
from dealscope.operators import aggregates as agg
from dealscope.operators import matching, reports
from dealscope.operators.analytics import SNAPSHOT_COLUMNS
from dealscope.plans import exports, incremental
from dealscope.sources.csv_lines import assemble_records, parse_records, typed_deals
from tests.conftest import data_dir, rows_of


def _dates(deals):
    return sorted(r[0] for r in deals.select("snapshot_date").distinct().collect())


def test_incremental_counts_equal_full_counts(spark, tmp_path):
    root = str(tmp_path / "counts")
    n_dates = len(_dates(agg.read_deals(spark, data_dir("odd"))))
    got = incremental.incremental_count_refresh(spark, data_dir("odd"), root,
                                                dates_per_commit=n_dates // 4 + 1)
    want = reports.count_by_filter_job(spark, data_dir("odd"))
    assert rows_of(got) == rows_of(want)
    assert rows_of(spark.read.parquet(f"{root}/dashboard/count_by_filter")) == rows_of(want)
    rerun = incremental.incremental_count_refresh(spark, data_dir("odd"), root)
    assert rows_of(rerun) == rows_of(want)


def test_cross_source_matches_brute_force(spark):
    deals = agg.read_deals(spark, data_dir("odd"))
    pdf = agg.with_price_amounts(deals).select("data_source", "title", "deal_price",
                                               "deal_amount").toPandas()
    pdf["key"] = fold_series(pdf["title"])
    pdf["valid"] = pdf["deal_price"].notna() & (pdf["deal_price"].str.strip() != "") & \
        pdf["deal_amount"].notna()
    want = {}
    for key, g in pdf.groupby("key"):
        api, web = g[g.data_source == "api_feed"], g[g.data_source == "web_listing"]
        if len(api) and len(web):
            mean = lambda s: float(s[s.valid].deal_amount.astype(float).mean()) if s.valid.any() else None
            want[key] = (len(api), len(web), mean(api), mean(web))
    got = {r.title_key: (r.api_rows, r.web_rows, r.api_mean_deal, r.web_mean_deal)
           for r in matching.cross_source_title_matches(deals).collect()}
    assert set(got) == set(want)
    for k in want:
        g, w = got[k], want[k]
        assert g[:2] == w[:2]
        for a, b in zip(g[2:], w[2:]):
            assert (a is None and b is None) or abs(a - b) < 1e-6


def test_export_round_trip(spark, tmp_path):
    deals = agg.read_deals(spark, data_dir("odd")).select(*SNAPSHOT_COLUMNS)
    path = str(tmp_path / "csv")
    exports.export_deals_csv(deals, path)
    files = (spark.read.text(path, wholetext=True)
             .select(F.input_file_name().alias("file_name"), "value"))
    lines = files.select("file_name", F.posexplode(F.split("value", "\n")).alias("i", "line")).select(
        "file_name", (F.col("i") + 1).alias("line_no"), "line")
    cols = [c for c in SNAPSHOT_COLUMNS]
    back = typed_deals(parse_records(assemble_records(lines, columns=cols)), cols).select(*cols)
    want = deals.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                          if dict(deals.dtypes)[c] == "string" else F.col(c) for c in cols])
    back = back.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    assert rows_of(back) == rows_of(want)
