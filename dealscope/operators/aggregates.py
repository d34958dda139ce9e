"""The shipped aggregates: counts, rating histograms and mean price difference.

All are one scan, a partial hash aggregate, one exchange on the group key and
a final aggregate.  Map-side partial aggregation keeps a hot key (one brand
holding a large share of the rows) from piling rows onto one reducer: each
task ships one partial row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import group_key, price_amount, price_is_present, product_type, rating_bin
from dealscope.functions.classify import duckdb_product_type
from dealscope.functions.prices import duckdb_amount
from dealscope.functions.ratings import duckdb_rating_bin
from dealscope.session import tables


def _key(df: DataFrame, key: str | Column) -> Column:
    if isinstance(key, str) and key == "type" and "type" not in df.columns:
        return product_type("title")
    return F.col(key) if isinstance(key, str) else key


def count_by(deals: DataFrame, key: str | Column = "data_source") -> DataFrame:
    """Rows per exact key value; missing and empty keys form the group ''.

    ``key`` is a column name or expression; ``"type"`` on a table without a
    type column means the product type derived from the title.
    """
    return (deals.select(group_key(_key(deals, key)).alias("name"))
            .groupBy("name").agg(F.count(F.lit(1)).alias("count")))


def rating_histogram(deals: DataFrame, key: str | Column = "data_source") -> DataFrame:
    """Deals per key and half-star rating bin; empty bins are absent."""
    return (deals.select(group_key(_key(deals, key)).alias("name"),
                         rating_bin("avg_rating").alias("rating"))
            .groupBy("name", "rating").agg(F.count(F.lit(1)).alias("count")))


def sum_by_key(df: DataFrame, keys: list[str], value: str, name: str = "sum") -> DataFrame:
    """Grouped sum, e.g. to roll a histogram up to counts per key."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def avg_by_key(df: DataFrame, keys: list[str], value: str, name: str = "avg") -> DataFrame:
    """Grouped mean computed as an exact sum cast to double over the row count."""
    return df.groupBy(*keys).agg(
        (F.sum(value).cast("double") / F.count(value)).alias(name))


def with_price_amounts(deals: DataFrame) -> DataFrame:
    """Add deal_amount, list_amount (decimal(18,3), null when malformed),
    price_diff = list minus deal, and price_ok."""
    return (deals
            .withColumn("deal_amount", price_amount("deal_price"))
            .withColumn("list_amount", price_amount("list_price"))
            .withColumn("price_diff", F.col("list_amount") - F.col("deal_amount"))
            .withColumn("price_ok", F.col("deal_amount").isNotNull()
                        & F.col("list_amount").isNotNull()))


def with_price_diff(deals: DataFrame) -> DataFrame:
    """Add ``price_diff`` = list amount minus deal amount (null when either
    price is malformed), with the two amounts and ``price_ok``."""
    return with_price_amounts(deals)


def avg_price_diff(deals: DataFrame, missing: str = "zero", on_error: str = "null") -> DataFrame:
    """Mean of list minus deal amount per data source.

    ``missing="zero"`` counts a missing price as 0 (so a deal without a list
    price adds minus its deal price); ``missing="skip"`` counts only deals that
    carry both prices.  Rows with a malformed price are left out of both sum
    and count, or stop the job with ``on_error="fail"``; a source with nothing
    to count has no row.  The sum is exact
    decimal, divided once as double.
    """
    if missing not in ("zero", "skip"):
        raise ValueError("missing must be 'zero' or 'skip'")
    diff = price_amount("list_price", on_error) - price_amount("deal_price", on_error)
    if missing == "skip":
        diff = F.when(price_is_present("deal_price") & price_is_present("list_price"), diff)
    # A malformed price makes diff null; sum and count both skip it, so no
    # filter is needed and the amounts are parsed once per row.
    rows = deals.select(group_key("data_source").alias("data_source"), diff.alias("price_diff"))
    means = avg_by_key(rows, ["data_source"], "price_diff", "avg_price_diff")
    return means.where(F.col("avg_price_diff").isNotNull())


# Entry points over the stored tables -------------------------------------------------

def read_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal snapshots table of ``data_dir``."""
    return tables(spark, data_dir, "deal_snapshots")


def count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of deals per data source."""
    return count_by(read_deals(spark, data_dir), "data_source")


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of deals per product type derived from the title."""
    return count_by(read_deals(spark, data_dir), "type")


def count_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of deals per exact brand text."""
    return count_by(read_deals(spark, data_dir), "brand")


def avg_price_diff_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price difference per source, missing prices counting as zero."""
    return avg_price_diff(read_deals(spark, data_dir), "zero")


def avg_price_diff_skip_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price difference per source over deals carrying both prices."""
    return avg_price_diff(read_deals(spark, data_dir), "skip")


def rating_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating histogram per product type."""
    return rating_histogram(read_deals(spark, data_dir), "type")


def rating_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating histogram per brand text."""
    return rating_histogram(read_deals(spark, data_dir), "brand")


def rating_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating histogram per data source, the histogram job's default key."""
    return rating_histogram(read_deals(spark, data_dir), "data_source")


# Reference SQL (DuckDB) ---------------------------------------------------------------

_TYPE = duckdb_product_type("title")
_BIN = duckdb_rating_bin("avg_rating")
_DIFF = f"({duckdb_amount('list_price')} - {duckdb_amount('deal_price')})"

COUNT_BY_SOURCE_SQL = ("SELECT coalesce(data_source, '') AS name, count(*) AS count "
                       "FROM deal_snapshots GROUP BY 1")
COUNT_BY_TYPE_SQL = (f"SELECT coalesce({_TYPE}, '') AS name, count(*) AS count "
                     "FROM deal_snapshots GROUP BY 1")
COUNT_BY_BRAND_SQL = ("SELECT coalesce(brand, '') AS name, count(*) AS count "
                      "FROM deal_snapshots GROUP BY 1")
AVG_PRICE_DIFF_SQL = (
    f"SELECT coalesce(data_source, '') AS data_source, "
    f"CAST(sum(d) AS DOUBLE) / count(*) AS avg_price_diff "
    f"FROM (SELECT data_source, {_DIFF} AS d FROM deal_snapshots) WHERE d IS NOT NULL GROUP BY 1")
AVG_PRICE_DIFF_SKIP_MISSING_SQL = (
    f"SELECT coalesce(data_source, '') AS data_source, "
    f"CAST(sum(d) AS DOUBLE) / count(*) AS avg_price_diff "
    f"FROM (SELECT data_source, {_DIFF} AS d FROM deal_snapshots "
    f"WHERE trim(deal_price) <> '' AND trim(list_price) <> '') WHERE d IS NOT NULL GROUP BY 1")
RATING_BY_TYPE_SQL = (f"SELECT coalesce({_TYPE}, '') AS name, {_BIN} AS rating, count(*) AS count "
                      "FROM deal_snapshots GROUP BY 1, 2")
RATING_BY_BRAND_SQL = (f"SELECT coalesce(brand, '') AS name, {_BIN} AS rating, count(*) AS count "
                       "FROM deal_snapshots GROUP BY 1, 2")
RATING_BY_SOURCE_SQL = (f"SELECT coalesce(data_source, '') AS name, {_BIN} AS rating, "
                        "count(*) AS count FROM deal_snapshots GROUP BY 1, 2")


# Row-level views of the rules ---------------------------------------------------------

def classify_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal row with ``type`` inserted after ``title``."""
    deals = read_deals(spark, data_dir)
    cols = deals.columns
    at = cols.index("title") + 1
    return deals.select(*cols[:at], product_type("title").alias("type"), *cols[at:])


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal row with numeric amounts, their difference and validity."""
    return with_price_amounts(read_deals(spark, data_dir).select(
        "data_source", "title", "brand", "deal_price", "list_price"))


def with_rating_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal row with the lower edge of its half-star rating bin."""
    return read_deals(spark, data_dir).select("data_source", "title", "brand", "avg_rating",
                                              rating_bin("avg_rating").alias("rating_bin"))


_SNAP = ("snapshot_date, data_source, title, {t}brand, deal_price, list_price, multi_item_t_f, "
         "avg_rating, amount_rating, deal_start, deal_end, description")
CLASSIFY_PRODUCT_TYPE_SQL = (f"SELECT {_SNAP.format(t=duckdb_product_type('title') + ' AS type, ')} "
                             "FROM deal_snapshots")
NORMALIZE_PRICES_SQL = (
    f"SELECT data_source, title, brand, deal_price, list_price, {duckdb_amount('deal_price')} "
    f"AS deal_amount, {duckdb_amount('list_price')} AS list_amount, {_DIFF} AS price_diff, "
    f"{duckdb_amount('deal_price')} IS NOT NULL AND {duckdb_amount('list_price')} IS NOT NULL "
    f"AS price_ok FROM deal_snapshots")
WITH_RATING_BIN_SQL = (f"SELECT data_source, title, brand, avg_rating, {_BIN} AS rating_bin "
                       "FROM deal_snapshots")
