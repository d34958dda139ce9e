"""Health of the stored raw inputs: ingestion delays, API response errors,
repeated bodies and deal volume per category.

Repeated bodies are found by grouping on a SHA-256 digest and length of the
body instead of the body text, so the exchange moves fixed-size keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators.analytics import utc_day
from dealscope.session import shared_dir, tables
from dealscope.sources.api import deal_counts, deal_elements, parse_bodies


def late_ingestion_report(responses: DataFrame, pages: DataFrame,
                          max_delay_hours: float = 1.0) -> DataFrame:
    """Responses and pages stored more than ``max_delay_hours`` after fetch."""
    def late(df, source, id_col):
        delay = (F.unix_micros("ingested_at") - F.unix_micros("fetched_at")) / 3_600_000_000
        return (df.select(F.lit(source).alias("source"), F.col(id_col).alias("id"), "fetched_at",
                          "ingested_at", delay.alias("delay_hours"))
                .where(F.col("delay_hours") > max_delay_hours))
    return late(responses, "api", "response_id").unionByName(late(pages, "web", "page_id"))


def api_response_health(responses: DataFrame) -> DataFrame:
    """Per UTC fetch day: responses, non-200 statuses, invalid bodies,
    valid bodies without deals, and deal elements."""
    counted = deal_counts(responses)
    return (counted.groupBy(utc_day("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count(F.when(F.col("status_code") != 200, 1)).alias("status_errors"),
                 F.count(F.when(~F.col("valid"), 1)).alias("invalid_json"),
                 F.count(F.when(F.col("valid") & (F.col("n_deals") == 0), 1)).alias("no_deals"),
                 F.sum("n_deals").cast("bigint").alias("deals")))


def body_key(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_digest", F.sha2("body", 256)).withColumn(
        "_len", F.length("body"))


def repeated_bodies(responses: DataFrame) -> DataFrame:
    """Responses whose body repeats an earlier one in (ingested_at, response_id)
    order, with the first response of that body.

    Bodies are read once: their digests, with the ids and times, are
    checkpointed, and both the first-per-body aggregate and the join back
    read that small table.  The aggregate is checkpointed too, so that adaptive
    execution can split the join at a body repeated very often.
    """
    shared_dir(responses.sparkSession)
    keyed = body_key(responses).select("response_id", "ingested_at", "_digest",
                                       "_len").checkpoint()
    first = keyed.groupBy("_digest", "_len").agg(
        F.min(F.struct("ingested_at", "response_id")).alias("_first")).checkpoint()
    return (keyed.join(first, ["_digest", "_len"])
            .where(F.col("response_id") != F.col("_first.response_id"))
            .select("response_id", F.col("_first.response_id").alias("first_response_id")))


def api_deals_by_category(responses: DataFrame) -> DataFrame:
    """Deal rows, distinct titles and multi-item deals per (category, page)."""
    deals = deal_elements(parse_bodies(responses), keep=("category_id", "page"))
    return (deals.groupBy("category_id", "page")
            .agg(F.count(F.lit(1)).alias("deals"), F.count_distinct("title").alias("distinct_titles"),
                 F.count(F.when(F.col("deal_type") == "multi_item", 1)).alias("multi_item_deals")))


def late_ingestion_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and pages stored more than an hour after fetch."""
    return late_ingestion_report(*tables(spark, data_dir, "api_responses", "listing_pages"))


def api_response_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health of stored API responses."""
    return api_response_health(tables(spark, data_dir, "api_responses"))


def repeated_bodies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses repeating an earlier body byte for byte."""
    return repeated_bodies(tables(spark, data_dir, "api_responses"))


def api_deals_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal volume per API category and result page."""
    return api_deals_by_category(tables(spark, data_dir, "api_responses"))


# Reference SQL (DuckDB) ---------------------------------------------------------------

LATE_INGESTION_REPORT_SQL = (
    "SELECT 'api' AS source, response_id AS id, fetched_at, ingested_at, "
    "(epoch_us(ingested_at) - epoch_us(fetched_at)) / 3600000000.0 AS delay_hours "
    "FROM api_responses WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 3600000000 "
    "UNION ALL SELECT 'web', page_id, fetched_at, ingested_at, "
    "(epoch_us(ingested_at) - epoch_us(fetched_at)) / 3600000000.0 FROM listing_pages "
    "WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 3600000000")
_VALID = "(json_valid(body) AND json_type(body) = 'OBJECT')"
_N = ("CASE WHEN json_type(body, '$.deals_results') = 'ARRAY' "
      "THEN json_array_length(body, '$.deals_results') ELSE 0 END")
API_RESPONSE_HEALTH_SQL = (
    "SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS responses, "
    "count(*) FILTER (WHERE status_code <> 200) AS status_errors, "
    f"count(*) FILTER (WHERE NOT {_VALID}) AS invalid_json, "
    f"count(*) FILTER (WHERE {_VALID} AND {_N} = 0) AS no_deals, "
    f"CAST(coalesce(sum(CASE WHEN {_VALID} THEN {_N} ELSE 0 END), 0) AS BIGINT) AS deals "
    "FROM api_responses GROUP BY 1")
REPEATED_BODIES_SQL = (
    "SELECT response_id, first_response_id FROM (SELECT response_id, first_value(response_id) "
    "OVER (PARTITION BY body ORDER BY ingested_at, response_id) AS first_response_id "
    "FROM api_responses) WHERE response_id <> first_response_id")
API_DEALS_BY_CATEGORY_SQL = (
    "WITH v AS (SELECT category_id, page, body FROM api_responses WHERE "
    f"{_VALID} AND json_type(body, '$.deals_results') = 'ARRAY'), "
    "e AS (SELECT category_id, page, unnest(json_extract(body, '$.deals_results[*]')) AS d FROM v) "
    "SELECT category_id, page, count(*) AS deals, "
    "count(DISTINCT CASE WHEN json_type(d, '$.title') <> 'NULL' THEN json_extract_string(d, '$.title') END) "
    "AS distinct_titles, count(*) FILTER (WHERE json_type(d, '$.type') = 'VARCHAR' "
    "AND json_extract_string(d, '$.type') = 'multi_item') AS multi_item_deals FROM e GROUP BY 1, 2")
