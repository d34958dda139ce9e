"""Matching titles across data sources.

Titles are folded (NFKC, trimmed, white space collapsed, lower-cased) to a
match key.  Rows are first reduced to one row per (source, exact title) with
their counts and amount sums, so the Python fold runs once per distinct
title, and the folded keys are then aggregated again per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import price_amount, price_is_present
from dealscope.functions.text import fold_text
from dealscope.operators.aggregates import read_deals

API, WEB = "api_feed", "web_listing"


def cross_source_title_matches(deals: DataFrame) -> DataFrame:
    """Match keys present in both sources, with rows and mean valid deal amount per side."""
    amount = F.when(price_is_present("deal_price"), price_amount("deal_price"))
    per_title = (deals.where(F.col("data_source").isin(API, WEB))
                 .groupBy("data_source", "title")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("s"),
                      F.count(amount).alias("k")))
    keyed = per_title.withColumn("title_key", fold_text("title"))
    is_api = F.col("data_source") == API
    sides = keyed.groupBy("title_key").agg(
        F.sum(F.when(is_api, F.col("n"))).alias("api_rows"),
        F.sum(F.when(~is_api, F.col("n"))).alias("web_rows"),
        F.sum(F.when(is_api, F.col("s"))).alias("api_s"),
        F.sum(F.when(is_api, F.col("k"))).alias("api_k"),
        F.sum(F.when(~is_api, F.col("s"))).alias("web_s"),
        F.sum(F.when(~is_api, F.col("k"))).alias("web_k"))
    mean = lambda s, k: F.when(F.col(k) > 0, F.col(s).cast("double") / F.col(k))
    return (sides.where(F.col("api_rows").isNotNull() & F.col("web_rows").isNotNull())
            .select("title_key", F.col("api_rows").cast("bigint"), F.col("web_rows").cast("bigint"),
                    mean("api_s", "api_k").alias("api_mean_deal"),
                    mean("web_s", "web_k").alias("web_mean_deal")))


def cross_source_title_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles offered by both the API and the web listings."""
    return cross_source_title_matches(read_deals(spark, data_dir))
