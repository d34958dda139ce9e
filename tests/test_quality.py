"""Data-quality jobs, label checks, input health and sketches."""

import math
import shutil

import pytest
from pyspark.sql import functions as F

from dealscope.functions.text import fold_series
from dealscope.operators import quality as q
from dealscope.operators import responses as resp
from dealscope.operators import sketches as sk
from dealscope.operators.aggregates import read_deals
from dealscope.operators.analytics import discount_rows
from tests.conftest import assert_matches_sql, data_dir, rows_of

CASES = [
    (q.validate_deals_job, q.VALIDATE_DEALS_SQL),
    (q.quarantine_bad_deals_job, q.QUARANTINE_BAD_DEALS_SQL),
    (q.duplicate_deal_rows_job, q.DUPLICATE_DEAL_ROWS_SQL),
    (q.dedup_deals_job, q.DEDUP_DEALS_SQL),
    (q.conflicting_labels_job, q.CONFLICTING_LABELS_SQL),
    (q.rule_vs_label_confusion_job, q.RULE_VS_LABEL_CONFUSION_SQL),
    (resp.late_ingestion_report_job, resp.LATE_INGESTION_REPORT_SQL),
    (resp.api_response_health_job, resp.API_RESPONSE_HEALTH_SQL),
    (resp.repeated_bodies_job, resp.REPEATED_BODIES_SQL),
    (resp.api_deals_by_category_job, resp.API_DEALS_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_clean_plus_quarantined_is_everything(spark, tmp_path):
    deals = read_deals(spark, data_dir("odd"))
    clean, bad = q.split_clean_and_quarantined(deals, str(tmp_path))
    assert clean.count() + bad.count() == deals.count()
    assert clean.columns == deals.columns


def test_fold_series():
    import pandas as pd
    got = fold_series(pd.Series(["  Ｈａｌｖｏｒａ  TV ", "halvora tv", None]))
    assert got.tolist()[:2] == ["halvora tv", "halvora tv"] and got.isna().tolist()[2]


def test_brand_variants_brute_force(spark):
    deals = read_deals(spark, data_dir("odd"))
    rows = deals.select("brand").collect()
    groups = {}
    import pandas as pd
    brands = [r.brand for r in rows if r.brand is not None]
    folded = fold_series(pd.Series(brands)).tolist()
    for b, f in zip(brands, folded):
        if f:
            groups.setdefault(f, []).append(b)
    want = {f: (sorted(set(bs), key=lambda s: s.encode()), len(bs))
            for f, bs in groups.items() if len(set(bs)) >= 2}
    got = {r.folded: (r.variants, r.row_count) for r in q.brand_variants(deals).collect()}
    assert got == want


def test_approx_distinct_within_bounds(spark):
    deals = read_deals(spark, data_dir("sf0.01"))
    exact = {r.brand: r.n for r in deals.groupBy(F.coalesce("brand", F.lit("")).alias("brand"))
             .agg(F.count_distinct("title").alias("n")).collect()}
    approx = {r.brand: r.approx_titles for r in sk.approx_distinct_titles_by_brand(deals).collect()}
    assert set(exact) == set(approx)
    for b, n in exact.items():
        if n < 100:
            assert approx[b] == n
        else:
            assert abs(approx[b] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    deals = read_deals(spark, data_dir("sf0.01"))
    pcts = {}
    for r in discount_rows(deals).where("pct IS NOT NULL").select("type", "pct").collect():
        pcts.setdefault(r.type, []).append(r.pct)
    for r in sk.approx_discount_quantiles(deals).collect():
        values = sorted(pcts[r.type])
        n = len(values)
        assert r.deals == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_top_brands_and_sample(spark, tmp_path):
    deals = read_deals(spark, data_dir("sf0.01"))
    n = deals.count()
    counts = {r.brand: r["count"] for r in deals.groupBy(F.coalesce("brand", F.lit("")).alias("brand"))
              .count().collect()}
    got = {r.brand: r.approx_count for r in sk.approx_top_brands(deals).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[b] >= 0.005 * n and abs(c - counts[b]) <= 0.001 * n for b, c in got.items())
    a = sk.stratified_deal_sample(deals, seed=7)
    assert rows_of(a) == rows_of(sk.stratified_deal_sample(deals, seed=7))
    copy = tmp_path / "elsewhere" / "deal_snapshots.parquet"
    copy.parent.mkdir()
    shutil.copyfile(f"{data_dir('sf0.01')}/deal_snapshots.parquet", copy)
    assert rows_of(a) == rows_of(sk.stratified_deal_sample(spark.read.parquet(str(copy)), seed=7))
    per_source = {r.data_source: r["count"] for r in deals.groupBy("data_source").count().collect()}
    for r in a.groupBy("data_source").count().collect():
        m = 0.01 * per_source[r.data_source]
        assert abs(r["count"] - m) <= 4 * math.sqrt(m) + 1
