"""Flattened API extracts: every field is text, price objects are stored as
Python-literal text, and missing values appear as tokens such as 'nan'.

Values are read by column name.  Price objects are never evaluated: the
quoted ``raw`` value is read with a pattern, so a literal holding ``None`` or
``True`` elsewhere still yields its raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.sources.common import iso_timestamp, missing_as_null, whole_number

_RAW_SINGLE = r"""['"]raw['"]\s*:\s*'([^']*)'"""
_RAW_DOUBLE = r"""['"]raw['"]\s*:\s*"([^"]*)\""""

EXTRACT_TEXT_COLUMNS = ("title", "merchant_name", "deal_price", "list_price", "type", "rating",
                        "ratings_total", "starts_at", "ends_at", "description")


def raw_from_literal(text: Column | str) -> Column:
    """The quoted value of key 'raw' in a price literal, exactly; else null."""
    text = missing_as_null(text)
    return (F.when(text.rlike(_RAW_SINGLE), F.regexp_extract(text, _RAW_SINGLE, 1))
            .when(text.rlike(_RAW_DOUBLE), F.regexp_extract(text, _RAW_DOUBLE, 1)))


def extract_raw_prices(extract: DataFrame) -> DataFrame:
    """(extract_id, deal_price_raw, list_price_raw)."""
    return extract.select("extract_id", raw_from_literal("deal_price").alias("deal_price_raw"),
                          raw_from_literal("list_price").alias("list_price_raw"))


def coerce_extract_numbers(extract: DataFrame) -> DataFrame:
    """Rating as double and review count as bigint; ``ok`` is false when a
    present value could not be read."""
    rating_text, total_text = missing_as_null("rating"), missing_as_null("ratings_total")
    rating, total = rating_text.try_cast("double"), whole_number(total_text)
    ok = ((rating_text.isNull() | rating.isNotNull()) & (total_text.isNull() | total.isNotNull()))
    return extract.select("extract_id", rating.alias("rating"), total.alias("ratings_total"),
                          ok.alias("ok"))


def conform_api_extract(extract: DataFrame, source: str = "api_feed") -> DataFrame:
    """API extract rows to the common deal columns, one row per extract row."""
    deal_type = missing_as_null("type")
    return extract.select(
        "extract_id",
        F.lit(source).alias("data_source"),
        missing_as_null("title").alias("title"),
        missing_as_null("merchant_name").alias("brand"),
        raw_from_literal("deal_price").alias("deal_price"),
        raw_from_literal("list_price").alias("list_price"),
        F.coalesce(deal_type == "multi_item", F.lit(False)).alias("multi_item_t_f"),
        missing_as_null("rating").try_cast("double").alias("avg_rating"),
        whole_number(missing_as_null("ratings_total")).alias("amount_rating"),
        iso_timestamp(missing_as_null("starts_at")).alias("deal_start"),
        iso_timestamp(missing_as_null("ends_at")).alias("deal_end"),
        missing_as_null("description").alias("description"))


# Reference SQL (DuckDB) ---------------------------------------------------------------

def _duck_missing(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR {col} IN ('', 'nan', 'NaN', 'N/A', 'NA', 'null', 'None') "
            f"THEN NULL ELSE {col} END")


def _duck_raw(col: str) -> str:
    m = _duck_missing(col)
    single, double = r"""'[''"]raw[''"]\s*:\s*''([^'']*)'''""", r"""'[''"]raw[''"]\s*:\s*"([^"]*)"'"""
    return (f"CASE WHEN regexp_matches({m}, {single}) THEN regexp_extract({m}, {single}, 1) "
            f"WHEN regexp_matches({m}, {double}) THEN regexp_extract({m}, {double}, 1) END")


def _duck_whole(col: str) -> str:
    d = f"TRY_CAST({_duck_missing(col)} AS DECIMAL(38,6))"
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END"


def _duck_time(col: str) -> str:
    m = _duck_missing(col)
    return (rf"CASE WHEN regexp_matches({m}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}') "
            f"THEN TRY_CAST({m} AS TIMESTAMPTZ) END")


EXTRACT_RAW_PRICES_SQL = (f"SELECT extract_id, {_duck_raw('deal_price')} AS deal_price_raw, "
                          f"{_duck_raw('list_price')} AS list_price_raw FROM api_extract")
COERCE_EXTRACT_NUMBERS_SQL = (
    f"SELECT extract_id, TRY_CAST({_duck_missing('rating')} AS DOUBLE) AS rating, "
    f"{_duck_whole('ratings_total')} AS ratings_total, "
    f"({_duck_missing('rating')} IS NULL OR TRY_CAST({_duck_missing('rating')} AS DOUBLE) IS NOT NULL) "
    f"AND ({_duck_missing('ratings_total')} IS NULL OR {_duck_whole('ratings_total')} IS NOT NULL) "
    f"AS ok FROM api_extract")
CONFORM_API_EXTRACT_SQL = (
    f"SELECT extract_id, 'api_feed' AS data_source, {_duck_missing('title')} AS title, "
    f"{_duck_missing('merchant_name')} AS brand, {_duck_raw('deal_price')} AS deal_price, "
    f"{_duck_raw('list_price')} AS list_price, "
    f"coalesce({_duck_missing('type')} = 'multi_item', false) AS multi_item_t_f, "
    f"TRY_CAST({_duck_missing('rating')} AS DOUBLE) AS avg_rating, "
    f"{_duck_whole('ratings_total')} AS amount_rating, {_duck_time('starts_at')} AS deal_start, "
    f"{_duck_time('ends_at')} AS deal_end, {_duck_missing('description')} AS description "
    f"FROM api_extract")
