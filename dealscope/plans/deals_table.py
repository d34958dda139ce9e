"""The classified 12-column deals table from stored API responses and
listing pages.

API responses are parsed with a fixed schema, listing pages are parsed into
cards once (staged, since that is the Python step), and the two conformed
sources are appended without matching or de-duplication.  Invalid bodies,
incomplete sale cards and titleless deals go to a quarantine table with
their reason.  Everything before the writes is narrow: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import product_type
from dealscope.plans.outputs import stage, write_table
from dealscope.session import new_run_dir, tables
from dealscope.sources import api, listings
from dealscope.sources.csv_lines import deals_with_quarantine
from dealscope.sources import extract

API_SOURCE = "api_feed"
WEB_SOURCE = "web_listing"

DEAL_COLUMNS = ("data_source", "source_id", "item_pos", "title", "brand", "deal_price",
                "list_price", "multi_item_t_f", "avg_rating", "amount_rating", "deal_start",
                "deal_end", "description")
QUARANTINE_COLUMNS = ("data_source", "source_id", "item_pos", "reason")


def conform_api_deals(api_deals: DataFrame, source: str = API_SOURCE) -> DataFrame:
    """API deal elements to the common deal columns."""
    return api_deals.select(
        F.lit(source).alias("data_source"), F.col("response_id").alias("source_id"),
        F.col("deal_pos").alias("item_pos"), "title", F.col("merchant_name").alias("brand"),
        F.col("deal_price_raw").alias("deal_price"), F.col("list_price_raw").alias("list_price"),
        F.coalesce(F.col("deal_type") == "multi_item", F.lit(False)).alias("multi_item_t_f"),
        F.col("rating").alias("avg_rating"), F.col("ratings_total").alias("amount_rating"),
        F.col("starts_at").alias("deal_start"), F.col("ends_at").alias("deal_end"),
        "description")


def json_text_array(items: Column) -> Column:
    """Texts as a compact array in which only quotes and backslashes are escaped."""
    def quoted(item):
        escaped = F.replace(F.replace(item, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
        return F.coalesce(F.concat(F.lit('"'), escaped, F.lit('"')), F.lit("null"))
    return F.concat(F.lit("["), F.array_join(F.transform(items, quoted), ","), F.lit("]"))


def conform_web_deals(web_listings: DataFrame, source: str = WEB_SOURCE) -> DataFrame:
    """Sale listings to the common deal columns; highlights become compact
    JSON array text and the deal times are null."""
    return web_listings.select(
        F.lit(source).alias("data_source"), F.col("page_id").alias("source_id"),
        F.col("card_pos").alias("item_pos"), F.col("name").alias("title"), "brand",
        "deal_price", F.col("regular_price").alias("list_price"),
        F.lit(False).alias("multi_item_t_f"), F.col("avg_overall_rating").alias("avg_rating"),
        F.col("amount_of_ratings").alias("amount_rating"),
        F.lit(None).cast("timestamp").alias("deal_start"),
        F.lit(None).cast("timestamp").alias("deal_end"),
        json_text_array(F.col("product_highlights")).alias("description"))


def merge_deals(*conformed: DataFrame) -> DataFrame:
    """Append conformed sources by column name (no matching, no de-duplication)."""
    out = conformed[0]
    for df in conformed[1:]:
        out = out.unionByName(df)
    return out


def classify(deals: DataFrame) -> DataFrame:
    """Insert ``type`` after ``title``."""
    cols = list(deals.columns)
    at = cols.index("title") + 1
    return deals.select(*cols[:at], product_type("title").alias("type"), *cols[at:])


def _quarantine_rows(source: str, df: DataFrame, id_col: str, pos_col, reason) -> DataFrame:
    return df.select(F.lit(source).alias("data_source"), F.col(id_col).alias("source_id"),
                     (F.col(pos_col) if isinstance(pos_col, str) else pos_col).cast("int")
                     .alias("item_pos"),
                     (F.col(reason) if reason in df.columns else F.lit(reason)).alias("reason"))


def build_deals(responses: DataFrame, cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(classified deals, quarantine) from responses (raw, or already parsed
    by ``api.parse_bodies``) and staged product cards."""
    parsed = responses if {"valid", "deals"} <= set(responses.columns) else \
        api.parse_bodies(responses)
    api_rows = conform_api_deals(api.deal_elements(parsed))
    sales = listings.sale_cards(cards)
    web = sales.where(~F.col("incomplete")).select("page_id", "card_pos",
                                                   *listings.sale_listing_fields())
    merged = merge_deals(api_rows, conform_web_deals(web))
    deals = classify(merged.where(F.col("title").isNotNull()))
    quarantine = merge_deals(
        _quarantine_rows(API_SOURCE, parsed.where(~F.col("valid")).select(
            "response_id", F.lit("invalid_json").alias("reason")), "response_id", F.lit(None),
            "reason"),
        _quarantine_rows(WEB_SOURCE, listings.incomplete_sale_cards(cards), "page_id", "card_pos",
                         "reason"),
        merged.where(F.col("title").isNull()).select(
            "data_source", "source_id", "item_pos", F.lit("missing_title").alias("reason")))
    return deals, quarantine


def build_deals_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the deals table and its quarantine; return the deals."""
    out = out_dir or new_run_dir(spark, "deals-table")
    responses, pages = tables(spark, data_dir, "api_responses", "listing_pages")
    cards = stage(listings.extract_product_cards(pages), f"{out}/_cards")
    # Bodies are read and parsed once for both outputs; the parsed columns are
    # kept for the two writes and recomputed from the source if an executor is lost.
    parsed = api.parse_bodies(responses).select("response_id", "valid", "deals").persist()
    try:
        deals, quarantine = build_deals(parsed, cards)
        write_table(quarantine, f"{out}/quarantine")
        return write_table(deals, f"{out}/deals")
    finally:
        parsed.unpersist()


def merge_deal_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed API extract rows and web listing rows appended, unclassified."""
    extract_rows, pages = tables(spark, data_dir, "api_extract", "listing_pages")
    api_rows = extract.conform_api_extract(extract_rows).select(
        "data_source", F.col("extract_id").alias("source_id"), F.lit(0).alias("item_pos"),
        *DEAL_COLUMNS[3:])
    web = conform_web_deals(listings.extract_sale_listings(pages))
    return merge_deals(api_rows, web)


# Source jobs with their written outputs ---------------------------------------------------

def ingest_api_deals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse stored responses; write the api deals table and the quarantine of
    invalid bodies; return the api deals."""
    out = out_dir or new_run_dir(spark, "api-deals")
    responses = tables(spark, data_dir, "api_responses")
    parsed = api.parse_bodies(responses).select("response_id", "valid", "deals").persist()
    try:
        write_table(parsed.where(~F.col("valid")).select(
            "response_id", F.lit("invalid_json").alias("reason")), f"{out}/quarantine")
        return write_table(api.deal_elements(parsed), f"{out}/api_deals")
    finally:
        parsed.unpersist()


def extract_sale_listings(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Parse stored pages; write the web listings and the quarantine of
    incomplete sale cards; return the web listings."""
    out = out_dir or new_run_dir(spark, "web-listings")
    pages = tables(spark, data_dir, "listing_pages")
    cards = stage(listings.extract_product_cards(pages), f"{out}/_cards")
    write_table(listings.incomplete_sale_cards(cards), f"{out}/quarantine")
    web = listings.sale_cards(cards).where(~F.col("incomplete")).select(
        "page_id", "card_pos", *listings.sale_listing_fields())
    return write_table(web, f"{out}/web_listings")


def extract_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product card of the stored pages with its raw selector matches."""
    return listings.extract_product_cards(tables(spark, data_dir, "listing_pages"))


def read_deals_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse stored CSV lines; write the quarantine of bad records; return the
    typed deal rows."""
    return deals_with_quarantine(tables(spark, data_dir, "deal_csv_lines"),
                                 out_dir or new_run_dir(spark, "deals-csv"))


def conform_api_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """API extract rows conformed to the common deal columns."""
    return extract.conform_api_extract(tables(spark, data_dir, "api_extract"))


def extract_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price text read out of the extract's price literals."""
    return extract.extract_raw_prices(tables(spark, data_dir, "api_extract"))


def coerce_extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract's rating and review-count text as numbers."""
    return extract.coerce_extract_numbers(tables(spark, data_dir, "api_extract"))


def sale_card_share_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, sale cards and incomplete sale cards per stored page."""
    return listings.sale_card_share_by_page(tables(spark, data_dir, "listing_pages"))


def unparsed_rating_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale cards whose rating text the rating pattern cannot read."""
    return listings.unparsed_rating_texts(tables(spark, data_dir, "listing_pages"))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawls reached their last page, and which pages must be fetched again."""
    return listings.crawl_completeness(tables(spark, data_dir, "listing_pages"))
