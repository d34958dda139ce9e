"""Approximate aggregates and sampling.

Sketches are mergeable, so they aggregate map-side like exact counts: a hot
brand or type costs one partial sketch per task, never a task full of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import group_key
from dealscope.operators.aggregates import read_deals
from dealscope.operators.analytics import SNAPSHOT_COLUMNS, discount_rows

# Rank accuracy of percentile_approx: rank error at most n / accuracy (0.1% of n).
PERCENTILE_ACCURACY = 1_000


def approx_distinct_titles_by_brand(deals: DataFrame) -> DataFrame:
    """Distinct titles per brand.

    A sketch misses exact counts already below 100 titles.  Counting is exact
    at the price of one shuffle of distinct (brand, title) pairs, which also
    spreads a hot brand over all tasks.
    """
    return (deals.groupBy(group_key("brand").alias("brand"))
            .agg(F.count_distinct("title").alias("approx_titles")))


def approx_discount_quantiles(deals: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the percentage discount per type."""
    q = F.percentile_approx("pct", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (discount_rows(deals).groupBy("type")
            .agg(F.count("pct").alias("deals"), q.alias("q"))
            .where(F.col("deals") > 0)
            .select("type", "deals", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_top_brands(deals: DataFrame, share: float = 0.01) -> DataFrame:
    """Brands holding at least ``share`` of all rows.

    Per-brand counts aggregate map-side, so they are exact here (well within
    any allowed error); the threshold needs the total row count first.
    """
    total = deals.count()
    return (deals.groupBy(group_key("brand").alias("brand"))
            .agg(F.count(F.lit(1)).alias("approx_count"))
            .where(F.col("approx_count") >= F.lit(share * total)))


def stratified_deal_sample(deals: DataFrame, fraction: float | dict = 0.01,
                           seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the rows of each data source.

    A single ``fraction`` samples every row independently with that
    probability, which keeps each source's share; a dict gives one fraction
    per source (sources not named are not sampled).  A row is chosen by a hash
    of the seed and its place in the stored files, so ``deals`` must come
    straight from Parquet files; how Spark splits them does not matter, and
    equal rows are chosen independently.
    """
    if isinstance(fraction, dict):
        chosen = F.lit(0.0)
        for source, share in fraction.items():
            chosen = F.when(F.col("data_source") == source, F.lit(float(share))).otherwise(chosen)
    else:
        chosen = F.lit(float(fraction))
    # The file's name and partition folders: a copy of the table gives the same sample.
    place = F.regexp_extract("_metadata.file_path", r"((?:/[^/=]+=[^/]*)*/[^/]+)$", 1)
    draw = F.xxhash64(F.lit(seed), place, F.col("_metadata.row_index"))
    return deals.where(F.pmod(draw, F.lit(1 << 53)) / float(1 << 53) < chosen)


def approx_distinct_titles_by_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles per brand."""
    return approx_distinct_titles_by_brand(read_deals(spark, data_dir))


def approx_discount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate discount percentiles per type."""
    return approx_discount_quantiles(read_deals(spark, data_dir))


def approx_top_brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter brands holding at least 1% of rows."""
    return approx_top_brands(read_deals(spark, data_dir))


def stratified_deal_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 1% of the deal rows of each source, seed 42."""
    return stratified_deal_sample(read_deals(spark, data_dir).select(*SNAPSHOT_COLUMNS))
