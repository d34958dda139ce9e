"""Dashboard tables: stacked counts, stacked rating histograms and mean price
difference under the dashboard's column names.

The stacked tables use grouping sets, so every dimension comes from one scan
and one exchange instead of one job per dimension.  Missing keys are folded to
'' before grouping, which keeps them apart from the nulls grouping sets put in
rolled-up columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import group_key, product_type, rating_bin
from dealscope.functions.classify import duckdb_product_type
from dealscope.operators.aggregates import (AVG_PRICE_DIFF_SQL, COUNT_BY_BRAND_SQL,
                                            COUNT_BY_SOURCE_SQL, COUNT_BY_TYPE_SQL,
                                            RATING_BY_BRAND_SQL, RATING_BY_TYPE_SQL,
                                            avg_price_diff, read_deals)

# Dashboard labels of the dimensions and the deal columns they group by.
COUNT_DIMENSIONS = (("source", "data_source"), ("type", "type"), ("brand", "brand"))
RATING_DIMENSIONS = (("type", "type"), ("brand", "brand"))


def _dimension_keys(deals: DataFrame, dims) -> list:
    cols = []
    for label, column in dims:
        expr = product_type("title") if column == "type" and "type" not in deals.columns \
            else F.col(column)
        cols.append(group_key(expr).alias(f"k_{label}"))
    return cols


def _stack(grouped: DataFrame, dims, extra: list[str], measure: str) -> DataFrame:
    """Turn one grouping-sets result into (filter_type, name, *extra, measure)."""
    labels = [label for label, _ in dims]
    filter_type = F.coalesce(*[F.when(F.col(f"k_{label}").isNotNull(), F.lit(label))
                               for label in labels])
    name = F.coalesce(*[F.col(f"k_{label}") for label in labels])
    return grouped.select(filter_type.alias("filter_type"), name.alias("name"),
                          *extra, F.col("n").alias(measure))


def count_by_filter(deals: DataFrame, dims=COUNT_DIMENSIONS) -> DataFrame:
    """Deal counts stacked over several dimensions: (filter_type, name, count)."""
    keyed = deals.select(*_dimension_keys(deals, dims))
    key_cols = [f"k_{label}" for label, _ in dims]
    grouped = keyed.groupingSets([[c] for c in key_cols], *key_cols).agg(
        F.count(F.lit(1)).alias("n"))
    return _stack(grouped, dims, [], "count")


def rating_by_filter(deals: DataFrame, dims=RATING_DIMENSIONS,
                     count_column: str = "rating_count") -> DataFrame:
    """Rating histograms stacked over dimensions: (filter_type, name, rating, count)."""
    keyed = deals.select(*_dimension_keys(deals, dims),
                         rating_bin("avg_rating").alias("rating"))
    key_cols = [f"k_{label}" for label, _ in dims]
    grouped = keyed.groupingSets([[c, "rating"] for c in key_cols], *key_cols, "rating").agg(
        F.count(F.lit(1)).alias("n"))
    return _stack(grouped, dims, ["rating"], count_column)


def price_diff_by_source(deals: DataFrame) -> DataFrame:
    """Mean price difference per source as (datasource, pricediffavg)."""
    return avg_price_diff(deals, "zero").select(
        F.col("data_source").alias("datasource"), F.col("avg_price_diff").alias("pricediffavg"))


def brand_type_counts(deals: DataFrame) -> DataFrame:
    """Counts per (brand, type) with brand subtotals, type subtotals and a total.

    A cube over the two keys; ``level`` names the grouping and a null key
    means rolled up, never missing data.
    """
    keyed = deals.select(group_key("brand").alias("brand"),
                         group_key(product_type("title")).alias("type"))
    level = (F.when(F.grouping_id() == 0, "pair").when(F.grouping_id() == 1, "brand")
             .when(F.grouping_id() == 2, "type").otherwise("all"))
    return (keyed.cube("brand", "type")
            .agg(F.count(F.lit(1)).alias("count"), level.alias("level"))
            .select("level", "brand", "type", "count"))


# Entry points ---------------------------------------------------------------------------

def count_by_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table of deal counts by source, type and brand."""
    return count_by_filter(read_deals(spark, data_dir))


def rating_by_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table of rating histograms by type and brand."""
    return rating_by_filter(read_deals(spark, data_dir))


def price_diff_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table of mean price difference per source."""
    return price_diff_by_source(read_deals(spark, data_dir))


def brand_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand by type counts with subtotals."""
    return brand_type_counts(read_deals(spark, data_dir))


# Reference SQL (DuckDB) ---------------------------------------------------------------

COUNT_BY_FILTER_SQL = (
    f"SELECT 'source' AS filter_type, * FROM ({COUNT_BY_SOURCE_SQL}) "
    f"UNION ALL SELECT 'type', * FROM ({COUNT_BY_TYPE_SQL}) "
    f"UNION ALL SELECT 'brand', * FROM ({COUNT_BY_BRAND_SQL})")
RATING_BY_FILTER_SQL = (
    f"SELECT 'type' AS filter_type, name, rating, count AS rating_count FROM ({RATING_BY_TYPE_SQL}) "
    f"UNION ALL SELECT 'brand', name, rating, count FROM ({RATING_BY_BRAND_SQL})")
PRICE_DIFF_BY_SOURCE_SQL = (f"SELECT data_source AS datasource, avg_price_diff AS pricediffavg "
                            f"FROM ({AVG_PRICE_DIFF_SQL})")
BRAND_TYPE_COUNTS_SQL = (
    "SELECT CASE GROUPING(brand, type) WHEN 0 THEN 'pair' WHEN 1 THEN 'brand' "
    "WHEN 2 THEN 'type' ELSE 'all' END AS level, brand, type, count(*) AS count "
    f"FROM (SELECT coalesce(brand, '') AS brand, coalesce({duckdb_product_type('title')}, '') "
    "AS type FROM deal_snapshots) GROUP BY CUBE (brand, type)")
