"""Deal analytics over the deal snapshots table.

Grouped reports are one scan, a partial aggregate and one exchange.  Rankings
never sort a whole data source in one task: top-k rows are those that reach the
k-th largest value, and ranks of frequent titles come from a small table of
count-of-counts.  Scalars that steer a query (the hottest brand) are computed
first as a one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.functions import (group_key, keyword_table, price_amount, price_is_present,
                                 product_type)
from dealscope.functions.classify import duckdb_product_type
from dealscope.functions.prices import duckdb_amount
from dealscope.operators.aggregates import read_deals
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, shared_dir

SNAPSHOT_COLUMNS = ("snapshot_date", "data_source", "title", "brand", "deal_price", "list_price",
                    "multi_item_t_f", "avg_rating", "amount_rating", "deal_start", "deal_end",
                    "description")
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


# Discounts ------------------------------------------------------------------------------

def discount_pct(deal_amount: Column, list_amount: Column) -> Column:
    """Percentage discount, null unless both amounts are valid and the list
    amount is positive."""
    return F.when(deal_amount.isNotNull() & (list_amount > 0),
                  F.lit(100.0) * (list_amount - deal_amount).cast("double")
                  / list_amount.cast("double"))


def discount_rows(deals: DataFrame) -> DataFrame:
    """(data_source, type, pct) per row; pct is null for rows that do not count.

    Aggregates over pct skip the nulls, so the amounts are parsed once per
    row instead of once in a filter and again in the projection.
    """
    return deals.select("data_source", group_key(product_type("title")).alias("type"),
                        discount_pct(price_amount("deal_price"), price_amount("list_price"))
                        .alias("pct"))


def discount_pct_by_type(deals: DataFrame) -> DataFrame:
    """Mean percentage discount per (data_source, type)."""
    return (discount_rows(deals).groupBy("data_source", "type")
            .agg(F.count("pct").alias("deals"), F.avg("pct").alias("mean_discount_pct"))
            .where(F.col("deals") > 0))


def weekly_discount_trend(deals: DataFrame) -> DataFrame:
    """Mean percentage discount per snapshot week (weeks start on Monday),
    data source and product type, over rows with valid amounts and a
    positive list amount: how deep the discounts run over time."""
    week = F.date_trunc("week", F.col("snapshot_date")).cast("date")
    rows = deals.select(week.alias("week"), "data_source",
                        group_key(product_type("title")).alias("type"),
                        discount_pct(price_amount("deal_price"), price_amount("list_price"))
                        .alias("pct"))
    return (rows.groupBy("week", "data_source", "type")
            .agg(F.count("pct").alias("deals"), F.avg("pct").alias("mean_discount_pct"))
            .where(F.col("deals") > 0))


def top_discounts_per_source(deals: DataFrame, k: int = 10) -> DataFrame:
    """The k largest price differences per source after collapsing identical
    rows; ties share a rank, so a source may return more than k rows.

    A first pass over prices alone finds each source's k-th largest difference.
    Only rows that reach it are read in full, collapsed and ranked.
    """
    diff = price_amount("list_price") - price_amount("deal_price")
    counted = diff.isNotNull() & price_is_present("list_price")
    best = Window.partitionBy("source").orderBy(F.desc("price_diff"))
    floors = stage(deals.where(counted)
                   .select(F.col("data_source").alias("source"), diff.alias("price_diff")).distinct()
                   .withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k)
                   .groupBy("source").agg(F.min("price_diff").alias("floor")),
                   f"{new_run_dir(deals.sparkSession, 'top-discounts')}/floors")
    rows = (deals.where(counted).select(*SNAPSHOT_COLUMNS, diff.alias("price_diff"))
            .join(floors, F.col("data_source").eqNullSafe(F.col("source")))
            .where(F.col("price_diff") >= F.col("floor"))
            .dropDuplicates(list(SNAPSHOT_COLUMNS)))
    in_source = Window.partitionBy("data_source").orderBy(F.desc("price_diff"))
    return (rows.withColumn("rank", F.rank().over(in_source)).where(F.col("rank") <= k)
            .select("data_source", "rank", "snapshot_date", "title", "brand", "deal_price",
                    "list_price", "price_diff"))


def negative_discount_deals(deals: DataFrame) -> DataFrame:
    """Rows whose valid deal amount exceeds a positive list amount."""
    rows = deals.select("data_source", "snapshot_date", "title", "brand",
                        price_amount("deal_price").alias("deal_amount"),
                        price_amount("list_price").alias("list_amount"))
    return rows.where((F.col("list_amount") > 0) & (F.col("deal_amount") > F.col("list_amount")))


def price_band(amount: Column) -> Column:
    return (F.when(amount < 0, "<0").when(amount == 0, "0").when(amount < 50, "(0,50)")
            .when(amount < 200, "[50,200)").when(amount < 500, "[200,500)")
            .when(amount < 1000, "[500,1000)").when(amount < 2000, "[1000,2000)")
            .otherwise(">=2000"))


def price_band_histogram(deals: DataFrame) -> DataFrame:
    """Deals per product type and deal-price band (malformed prices left out)."""
    amount = price_amount("deal_price")
    return (deals.select(group_key(product_type("title")).alias("type"), amount.alias("a"))
            .where(F.col("a").isNotNull())
            .groupBy("type", price_band(F.col("a")).alias("band"))
            .agg(F.count(F.lit(1)).alias("count")))


# Ratings, brands and sources --------------------------------------------------------------

def weighted_rating_by_brand(deals: DataFrame) -> DataFrame:
    """Review-weighted and plain mean rating per brand over rated rows."""
    r, n = F.col("avg_rating"), F.col("amount_rating")
    rated = deals.where(r.isNotNull() & ~F.isnan(r) & (r >= 0) & (r <= 5))
    reviews = F.sum(F.coalesce(n, F.lit(0)))
    return (rated.groupBy(group_key("brand").alias("brand"))
            .agg(F.count(F.lit(1)).alias("rated_deals"), F.avg(r).alias("mean_rating"),
                 reviews.alias("reviews"),
                 F.sum(F.when(n.isNotNull(), r * n)).alias("_weighted"))
            .select("brand", "rated_deals", "mean_rating", F.col("reviews").cast("bigint"),
                    F.when(F.col("reviews") != 0, F.col("_weighted") / F.col("reviews"))
                    .alias("weighted_rating")))


def monthly_rating_by_brand(deals: DataFrame) -> DataFrame:
    """Per snapshot month and brand: rated rows, plain mean rating and the
    review-weighted mean, over ratings within 0..5 (how ratings move over time)."""
    r, n = F.col("avg_rating"), F.col("amount_rating")
    rated = deals.where(r.isNotNull() & ~F.isnan(r) & (r >= 0) & (r <= 5))
    reviews = F.sum(F.when(n.isNotNull(), n))
    return (rated.groupBy(F.trunc("snapshot_date", "month").alias("month"),
                          group_key("brand").alias("brand"))
            .agg(F.count(F.lit(1)).alias("rated_deals"), F.avg(r).alias("mean_rating"),
                 reviews.alias("_reviews"), F.sum(F.when(n.isNotNull(), r * n)).alias("_w"))
            .select("month", "brand", "rated_deals", "mean_rating",
                    F.when(F.col("_reviews") > 0, F.col("_w") / F.col("_reviews"))
                    .alias("weighted_rating")))


def price_range_share(deals: DataFrame) -> DataFrame:
    """Per data source and product type: deals whose deal price is shown as a
    range (two amounts around ' - '), and their share of the rows."""
    is_range = F.coalesce(F.translate("deal_price", ",$", "").contains(" - "), F.lit(False))
    return (deals.groupBy("data_source", group_key(product_type("title")).alias("type"))
            .agg(F.count(F.lit(1)).alias("deals"),
                 F.count(F.when(is_range, 1)).alias("range_priced"))
            .withColumn("share", F.col("range_priced") / F.col("deals")))


def multi_item_share_by_brand(deals: DataFrame, source: str = "api_feed") -> DataFrame:
    """Share of multi-item deals per brand among one source's deals."""
    return (deals.where(F.col("data_source") == source)
            .groupBy(group_key("brand").alias("brand"))
            .agg(F.count(F.lit(1)).alias("deals"),
                 F.count(F.when(F.col("multi_item_t_f"), 1)).alias("multi_item_deals"))
            .withColumn("share", F.col("multi_item_deals") / F.col("deals")))


def hottest_brand(deals: DataFrame) -> str | None:
    """The most frequent non-empty brand (ties: smallest in byte order)."""
    top = (deals.where(F.col("brand").isNotNull() & (F.col("brand") != ""))
           .groupBy("brand").count().orderBy(F.desc("count"), F.asc("brand")).first())
    return None if top is None else top["brand"]


def daily_deal_counts(deals: DataFrame) -> DataFrame:
    """Rows, distinct titles and the hottest brand's share per (day, source)."""
    hot = hottest_brand(deals)
    is_hot = (F.col("brand") == F.lit(hot)) if hot is not None else F.lit(False)
    return (deals.groupBy("snapshot_date", "data_source")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("title").alias("distinct_titles"),
                 (F.count(F.when(is_hot, 1)) / F.count(F.lit(1))).alias("hot_share")))


def active_api_deals_by_day(deals: DataFrame, source: str = "api_feed") -> DataFrame:
    """Distinct deals whose [start, end) interval overlaps each UTC day.

    A deal adds one on its first day and takes it back after its last one, so it
    costs two rows however long it runs.  The running sum sees one row per day.
    """
    s, e = F.col("deal_start"), F.col("deal_end")
    distinct = (deals.where((F.col("data_source") == source) & s.isNotNull() & e.isNotNull()
                            & (e > s))
                .select("title", "brand", "deal_start", "deal_end").distinct())
    last_day = utc_day(F.timestamp_micros(F.unix_micros(e) - 1))
    changes = (distinct.select(F.inline(F.array(
        F.struct(utc_day(s).alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add(last_day, 1).alias("day"), F.lit(-1).alias("change")))))
        .groupBy("day").agg(F.sum("change").alias("change")))
    in_order = Window.orderBy("day")
    spans = changes.select("day", F.lead("day").over(in_order).alias("next"),
                           F.sum("change").over(in_order).alias("active_deals"))
    return spans.where(F.col("active_deals") > 0).select(
        F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "active_deals")


def deal_duration_by_type(deals: DataFrame, source: str = "api_feed") -> DataFrame:
    """API deal durations in hours per type; non-positive ones are counted apart."""
    hours = (F.unix_micros("deal_end") - F.unix_micros("deal_start")) / 3_600_000_000
    rows = (deals.where((F.col("data_source") == source) & F.col("deal_start").isNotNull()
                        & F.col("deal_end").isNotNull())
            .select(group_key(product_type("title")).alias("type"), hours.alias("h")))
    good = F.when(F.col("h") > 0, F.col("h"))
    return rows.groupBy("type").agg(
        F.count(good).alias("deals"), F.avg(good).alias("mean_hours"),
        F.min(good).alias("min_hours"), F.max(good).alias("max_hours"),
        F.count(F.when(F.col("h") <= 0, 1)).alias("bad_intervals"))


def expiring_api_deals(deals: DataFrame, source: str = "api_feed") -> DataFrame:
    """API deals ending on the UTC day of the snapshot that saw them."""
    rows = deals.where((F.col("data_source") == source) & F.col("deal_end").isNotNull()
                       & (utc_day("deal_end") == F.col("snapshot_date")))
    return (rows.groupBy("snapshot_date", "title", group_key("brand").alias("brand"), "deal_end")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("type", group_key(product_type("title")))
            .select("snapshot_date", "title", "brand", "deal_end", "type", "row_count"))


# Highlights, keywords and titles ---------------------------------------------------------

# Possessive loops: long texts take no stack, and nothing here needs backtracking.
_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
PY_STRING_LIST = rf"^\[\s*(?:(?:{_QUOTED})\s*(?:,\s*(?:{_QUOTED})\s*)*+)?\]\z"


def python_list_items(text: Column) -> Column:
    """Elements of Python list text such as ['4K UHD', 'HDR10'], quotes
    removed; null when the text is not a list of quoted strings."""
    items = F.regexp_extract_all(text, F.lit(f"({_QUOTED})"), 1)
    return F.when(text.rlike(PY_STRING_LIST),
                  F.transform(items, lambda x: x.substr(F.lit(2), F.length(x) - 2)))


def highlight_counts(deals: DataFrame, source: str = "web_listing") -> DataFrame:
    """Rows containing each highlight and its total occurrences."""
    items = (deals.where(F.col("data_source") == source)
             .select(python_list_items(F.col("description")).alias("items"))
             .where(F.col("items").isNotNull()))
    per_row = items.select(F.explode(F.array_distinct("items")).alias("highlight"), "items")
    occurrences = F.size(F.filter("items", lambda x: x == F.col("highlight")))
    return per_row.groupBy("highlight").agg(F.count(F.lit(1)).alias("row_count"),
                                            F.sum(occurrences).cast("bigint").alias("occurrences"))


def keyword_hit_counts(deals: DataFrame) -> DataFrame:
    """Rows whose lower-cased title contains each rule keyword.

    One global aggregate with a conditional count per keyword: the table is
    scanned once and no row is shuffled.
    """
    pairs = keyword_table()
    lowered = F.lower(F.col("title"))
    counts = deals.agg(*[F.count(F.when(lowered.contains(k), 1)).alias(f"k{i}")
                         for i, (_, k) in enumerate(pairs)])
    stacked = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(k).alias("keyword"),
                                          F.col(f"k{i}").alias("row_count"))
                                 for i, (rule, k) in enumerate(pairs)]))
    return counts.select(stacked)


def ranked_by_count(counts: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """Keep the k keys with the largest counts, ties at the cut included;
    rank = 1 + keys with a strictly larger count.

    Ranks come from a small table of count values (one row per distinct
    count), so no task ever sorts all keys.
    """
    histogram = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_keys"))
    above = Window.orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(count_col, (F.coalesce(F.sum("_keys").over(above), F.lit(0)) + 1)
                             .cast("int").alias("rank"))
    kept = ranks.where(F.col("rank") <= k)
    return counts.join(F.broadcast(kept), count_col).select(key, count_col, "rank")


def unclassified_titles(deals: DataFrame, k: int = 100) -> DataFrame:
    """The most frequent titles that the keyword rule leaves without a type."""
    shared_dir(deals.sparkSession)
    counts = (deals.where(product_type("title").isNull()).groupBy("title")
              .agg(F.count(F.lit(1)).alias("row_count"))).checkpoint()
    return ranked_by_count(counts, "title", "row_count", k)


# Entry points ---------------------------------------------------------------------------

def _job(op):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(read_deals(spark, data_dir))
    run.__name__ = run.__qualname__ = f"{op.__name__}_job"
    run.__doc__ = op.__doc__
    return run


discount_pct_by_type_job = _job(discount_pct_by_type)
top_discounts_per_source_job = _job(top_discounts_per_source)
negative_discount_deals_job = _job(negative_discount_deals)
price_band_histogram_job = _job(price_band_histogram)
weighted_rating_by_brand_job = _job(weighted_rating_by_brand)
multi_item_share_by_brand_job = _job(multi_item_share_by_brand)
daily_deal_counts_job = _job(daily_deal_counts)
active_api_deals_by_day_job = _job(active_api_deals_by_day)
deal_duration_by_type_job = _job(deal_duration_by_type)
expiring_api_deals_job = _job(expiring_api_deals)
highlight_counts_job = _job(highlight_counts)
keyword_hit_counts_job = _job(keyword_hit_counts)
unclassified_titles_job = _job(unclassified_titles)
weekly_discount_trend_job = _job(weekly_discount_trend)
monthly_rating_by_brand_job = _job(monthly_rating_by_brand)
price_range_share_job = _job(price_range_share)


# Reference SQL (DuckDB) ---------------------------------------------------------------

_TYPE = f"coalesce({duckdb_product_type('title')}, '')"
_DEAL, _LIST = duckdb_amount("deal_price"), duckdb_amount("list_price")
_COLS = ", ".join(SNAPSHOT_COLUMNS)

DISCOUNT_PCT_BY_TYPE_SQL = (
    f"SELECT data_source, type, count(*) AS deals, avg(pct) AS mean_discount_pct FROM ("
    f"SELECT data_source, {_TYPE} AS type, 100.0 * CAST(l - d AS DOUBLE) / CAST(l AS DOUBLE) AS pct "
    f"FROM (SELECT *, {_DEAL} AS d, {_LIST} AS l FROM deal_snapshots) "
    f"WHERE d IS NOT NULL AND l > 0) GROUP BY 1, 2")
MONTHLY_RATING_BY_BRAND_SQL = (
    "SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month, coalesce(brand, '') AS brand, "
    "count(*) AS rated_deals, avg(avg_rating) AS mean_rating, "
    "CASE WHEN sum(amount_rating) > 0 THEN sum(avg_rating * amount_rating) "
    "FILTER (WHERE amount_rating IS NOT NULL) / sum(amount_rating) END AS weighted_rating "
    "FROM deal_snapshots WHERE avg_rating IS NOT NULL AND NOT isnan(avg_rating) "
    "AND avg_rating >= 0 AND avg_rating <= 5 GROUP BY 1, 2")
PRICE_RANGE_SHARE_SQL = (
    f"SELECT data_source, {_TYPE} AS type, count(*) AS deals, "
    f"count(*) FILTER (WHERE contains(replace(replace(deal_price, ',', ''), '$', ''), ' - ')) "
    f"AS range_priced, count(*) FILTER (WHERE contains(replace(replace(deal_price, ',', ''), "
    f"'$', ''), ' - ')) / count(*) AS share FROM deal_snapshots GROUP BY 1, 2")
WEEKLY_DISCOUNT_TREND_SQL = (
    f"SELECT week, data_source, type, count(*) AS deals, avg(pct) AS mean_discount_pct FROM ("
    f"SELECT CAST(date_trunc('week', snapshot_date) AS DATE) AS week, data_source, {_TYPE} AS type, "
    f"100.0 * CAST(l - d AS DOUBLE) / CAST(l AS DOUBLE) AS pct "
    f"FROM (SELECT *, {_DEAL} AS d, {_LIST} AS l FROM deal_snapshots) "
    f"WHERE d IS NOT NULL AND l > 0) GROUP BY 1, 2, 3")
TOP_DISCOUNTS_PER_SOURCE_SQL = (
    f"SELECT data_source, CAST(rank AS INTEGER) AS rank, snapshot_date, title, brand, deal_price, "
    f"list_price, price_diff FROM (SELECT *, rank() OVER (PARTITION BY data_source ORDER BY "
    f"price_diff DESC) AS rank FROM (SELECT DISTINCT {_COLS}, {_LIST} - {_DEAL} AS price_diff "
    f"FROM deal_snapshots WHERE trim(list_price) <> '') WHERE price_diff IS NOT NULL) "
    f"WHERE rank <= 10")
NEGATIVE_DISCOUNT_DEALS_SQL = (
    f"SELECT data_source, snapshot_date, title, brand, d AS deal_amount, l AS list_amount FROM "
    f"(SELECT *, {_DEAL} AS d, {_LIST} AS l FROM deal_snapshots) WHERE l > 0 AND d > l")
PRICE_BAND_HISTOGRAM_SQL = (
    f"SELECT type, band, count(*) AS count FROM (SELECT {_TYPE} AS type, CASE WHEN a < 0 THEN '<0' "
    f"WHEN a = 0 THEN '0' WHEN a < 50 THEN '(0,50)' WHEN a < 200 THEN '[50,200)' "
    f"WHEN a < 500 THEN '[200,500)' WHEN a < 1000 THEN '[500,1000)' WHEN a < 2000 "
    f"THEN '[1000,2000)' ELSE '>=2000' END AS band FROM (SELECT title, {_DEAL} AS a "
    f"FROM deal_snapshots) WHERE a IS NOT NULL) GROUP BY 1, 2")
WEIGHTED_RATING_BY_BRAND_SQL = (
    "SELECT coalesce(brand, '') AS brand, count(*) AS rated_deals, avg(avg_rating) AS mean_rating, "
    "CAST(sum(coalesce(amount_rating, 0)) AS BIGINT) AS reviews, "
    "CASE WHEN sum(coalesce(amount_rating, 0)) <> 0 THEN sum(CASE WHEN amount_rating IS NOT NULL "
    "THEN avg_rating * amount_rating END) / sum(coalesce(amount_rating, 0)) END AS weighted_rating "
    "FROM deal_snapshots WHERE avg_rating IS NOT NULL AND NOT isnan(avg_rating) "
    "AND avg_rating >= 0 AND avg_rating <= 5 GROUP BY 1")
MULTI_ITEM_SHARE_BY_BRAND_SQL = (
    "SELECT coalesce(brand, '') AS brand, count(*) AS deals, "
    "count(*) FILTER (WHERE multi_item_t_f) AS multi_item_deals, "
    "count(*) FILTER (WHERE multi_item_t_f) / count(*) AS share "
    "FROM deal_snapshots WHERE data_source = 'api_feed' GROUP BY 1")
DAILY_DEAL_COUNTS_SQL = (
    "WITH hot AS (SELECT brand FROM deal_snapshots WHERE brand IS NOT NULL AND brand <> '' "
    "GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1) "
    "SELECT snapshot_date, data_source, count(*) AS row_count, count(DISTINCT title) "
    "AS distinct_titles, count(*) FILTER (WHERE brand = (SELECT brand FROM hot)) / count(*) "
    "AS hot_share FROM deal_snapshots GROUP BY 1, 2")
ACTIVE_API_DEALS_BY_DAY_SQL = (
    "WITH d AS (SELECT DISTINCT title, brand, deal_start, deal_end FROM deal_snapshots "
    "WHERE data_source = 'api_feed' AND deal_start IS NOT NULL AND deal_end IS NOT NULL "
    "AND deal_end > deal_start), "
    "x AS (SELECT unnest(generate_series(CAST(timezone('UTC', deal_start) AS DATE), "
    "CAST(timezone('UTC', deal_end - INTERVAL 1 MICROSECOND) AS DATE), INTERVAL 1 DAY)) AS day "
    "FROM d) SELECT CAST(day AS DATE) AS day, count(*) AS active_deals FROM x GROUP BY 1")
DEAL_DURATION_BY_TYPE_SQL = (
    f"SELECT type, count(*) FILTER (WHERE h > 0) AS deals, avg(h) FILTER (WHERE h > 0) AS mean_hours, "
    f"min(h) FILTER (WHERE h > 0) AS min_hours, max(h) FILTER (WHERE h > 0) AS max_hours, "
    f"count(*) FILTER (WHERE h <= 0) AS bad_intervals FROM (SELECT {_TYPE} AS type, "
    f"(epoch_us(deal_end) - epoch_us(deal_start)) / 3600000000.0 AS h FROM deal_snapshots "
    f"WHERE data_source = 'api_feed' AND deal_start IS NOT NULL AND deal_end IS NOT NULL) "
    f"GROUP BY 1")
EXPIRING_API_DEALS_SQL = (
    f"SELECT snapshot_date, title, coalesce(brand, '') AS brand, deal_end, {_TYPE} AS type, "
    f"count(*) AS row_count FROM deal_snapshots WHERE data_source = 'api_feed' "
    f"AND deal_end IS NOT NULL AND CAST(timezone('UTC', deal_end) AS DATE) = snapshot_date "
    f"GROUP BY 1, 2, 3, 4, 5")
KEYWORD_HIT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, '{k}' AS keyword, count(*) FILTER (WHERE contains(lower(title), "
    f"'{k}')) AS row_count FROM deal_snapshots" for rule, k in keyword_table())
UNCLASSIFIED_TITLES_SQL = (
    f"SELECT title, row_count, CAST(rank AS INTEGER) AS rank FROM (SELECT title, row_count, "
    f"rank() OVER (ORDER BY row_count DESC) AS rank FROM (SELECT title, count(*) AS row_count "
    f"FROM deal_snapshots WHERE {duckdb_product_type('title')} IS NULL GROUP BY 1)) "
    f"WHERE rank <= 100")
