"""Data-quality checks, quarantine and de-duplication of the deals table,
plus brand spelling variants and hand-label consistency.

Row-level checks are one global aggregate of conditional counts (one scan,
no row shuffle).  Identical-row groups are a group-by over all twelve
columns, where partial aggregation collapses copies before the exchange;
Spark groups null with null and NaN with NaN, as the checks require.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import price_amount, product_type
from dealscope.functions.classify import duckdb_product_type
from dealscope.functions.prices import duckdb_amount
from dealscope.functions.text import fold_text
from dealscope.operators.aggregates import read_deals
from dealscope.operators.analytics import SNAPSHOT_COLUMNS
from dealscope.plans.outputs import write_table
from dealscope.session import new_run_dir, tables


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def check_conditions() -> dict[str, Column]:
    """Row-level checks: name -> condition that marks a violating row."""
    r = F.col("avg_rating")
    s, e = F.col("deal_start"), F.col("deal_end")
    return {
        "title_missing": _blank(F.col("title")),
        "brand_missing": _blank(F.col("brand")),
        "deal_price_malformed": price_amount("deal_price").isNull(),
        "list_price_malformed": price_amount("list_price").isNull(),
        "list_price_missing": F.col("list_price").isNull() | (F.col("list_price") == ""),
        "rating_missing": r.isNull(),
        "rating_invalid": r.isNotNull() & (F.isnan(r) | (r < 0) | (r > 5)),
        "interval_inverted": s.isNotNull() & e.isNotNull() & (e < s),
        "web_with_times": (F.col("data_source") == "web_listing") & (s.isNotNull() | e.isNotNull()),
    }


QUARANTINE_CHECKS = ("deal_price_malformed", "interval_inverted", "list_price_malformed",
                     "rating_invalid")


def validate_deals(deals: DataFrame) -> DataFrame:
    """Violations per check, all ten checks listed even at zero.

    Row checks are conditional counts of one scan.  Copies are counted by a digest
    of the description in place of the text, the one long column.
    """
    checks = check_conditions()
    rows = deals.agg(*[F.count(F.when(c, 1)).alias(n) for n, c in checks.items()])
    identity = [F.sha2("description", 256) if c == "description" else F.col(c)
                for c in SNAPSHOT_COLUMNS]
    copies = (deals.groupBy(*identity).agg(F.count(F.lit(1)).alias("copies"))
              .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("violations")))
    return rows.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations")) for n in checks]))
    ).unionByName(copies.select(F.lit("duplicate_rows").alias("check_name"), "violations"))


def with_reasons(deals: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed quarantine checks, sorted."""
    checks = check_conditions()
    reasons = F.array_compact(F.array(*[F.when(checks[n], F.lit(n)) for n in QUARANTINE_CHECKS]))
    return deals.withColumn("reasons", reasons)


def quarantine_bad_deals(deals: DataFrame) -> DataFrame:
    """Rows failing any quarantine check, with their reasons."""
    return with_reasons(deals).where(F.size("reasons") > 0)


def split_clean_and_quarantined(deals: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rows unchanged and quarantined rows with reasons."""
    flagged = with_reasons(deals)
    clean = write_table(flagged.where(F.size("reasons") == 0).drop("reasons"), f"{root}/clean")
    bad = write_table(flagged.where(F.size("reasons") > 0), f"{root}/quarantine")
    return clean, bad


def duplicate_groups(deals: DataFrame) -> DataFrame:
    """Every group of identical rows with its size."""
    return deals.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_deal_rows(deals: DataFrame) -> DataFrame:
    """Groups of identical rows with two or more copies."""
    return duplicate_groups(deals).where(F.col("copies") >= 2)


def dedup_deals(deals: DataFrame) -> DataFrame:
    """One row per group of identical rows."""
    return deals.dropDuplicates(list(SNAPSHOT_COLUMNS))


def brand_variants(deals: DataFrame) -> DataFrame:
    """Brand spellings that fold to the same text (case, Unicode form, spaces).

    Brands are counted first, so the fold runs once per distinct spelling.
    """
    per_brand = (deals.where(F.col("brand").isNotNull()).groupBy("brand")
                 .agg(F.count(F.lit(1)).alias("n")))
    folded = per_brand.withColumn("folded", fold_text("brand")).where(F.col("folded") != "")
    return (folded.groupBy("folded")
            .agg(F.array_sort(F.collect_list("brand")).alias("variants"),
                 F.sum("n").alias("row_count"))
            .where(F.size("variants") >= 2))


def conflicting_labels(labels: DataFrame) -> DataFrame:
    """Titles given two or more different hand labels."""
    return (labels.groupBy("title")
            .agg(F.array_sort(F.collect_set("product_type")).alias("labels"),
                 F.count(F.lit(1)).alias("row_count"))
            .where(F.size("labels") >= 2))


def rule_vs_label_confusion(labels: DataFrame) -> DataFrame:
    """Keyword rule versus hand label as (label, predicted, count)."""
    return (labels.where(F.col("product_type").isNotNull())
            .groupBy(F.col("product_type").alias("label"),
                     F.coalesce(product_type("title"), F.lit("None")).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("count")))


# Entry points ---------------------------------------------------------------------------

def validate_deals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per data-quality check of the deal snapshots."""
    return validate_deals(read_deals(spark, data_dir))


def quarantine_bad_deals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined deal rows; return the quarantined rows."""
    _, bad = split_clean_and_quarantined(read_deals(spark, data_dir),
                                         new_run_dir(spark, "quarantine"))
    return bad


def duplicate_deal_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical deal rows with their number of copies."""
    return duplicate_deal_rows(read_deals(spark, data_dir))


def dedup_deals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deals without exact repeated rows."""
    return write_table(dedup_deals(read_deals(spark, data_dir)),
                       f"{new_run_dir(spark, 'dedup')}/deals")


def brand_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand texts that differ only in case, Unicode form or spaces."""
    return brand_variants(read_deals(spark, data_dir))


def conflicting_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with different hand labels."""
    return conflicting_labels(tables(spark, data_dir, "title_labels"))


def rule_vs_label_confusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the keyword rule against hand labels."""
    return rule_vs_label_confusion(tables(spark, data_dir, "title_labels"))


# Reference SQL (DuckDB) ---------------------------------------------------------------

_COLS = ", ".join(SNAPSHOT_COLUMNS)


def _duck_blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


VALIDATE_DEALS_SQL = (
    "SELECT * FROM (SELECT unnest(['title_missing', 'brand_missing', 'deal_price_malformed', "
    "'list_price_malformed', 'list_price_missing', 'rating_missing', 'rating_invalid', "
    "'interval_inverted', 'web_with_times']) AS check_name, unnest([count(*) FILTER (WHERE "
    f"{_duck_blank('title')}), count(*) FILTER (WHERE {_duck_blank('brand')}), "
    f"count(*) FILTER (WHERE {duckdb_amount('deal_price')} IS NULL), "
    f"count(*) FILTER (WHERE {duckdb_amount('list_price')} IS NULL), "
    "count(*) FILTER (WHERE list_price IS NULL OR list_price = ''), "
    "count(*) FILTER (WHERE avg_rating IS NULL), "
    "count(*) FILTER (WHERE isnan(avg_rating) OR avg_rating < 0 OR avg_rating > 5), "
    "count(*) FILTER (WHERE deal_end < deal_start), "
    "count(*) FILTER (WHERE data_source = 'web_listing' AND (deal_start IS NOT NULL "
    "OR deal_end IS NOT NULL))]) AS violations FROM deal_snapshots) "
    f"UNION ALL SELECT 'duplicate_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_COLS} "
    "FROM deal_snapshots)) FROM deal_snapshots")
QUARANTINE_BAD_DEALS_SQL = (
    f"SELECT {_COLS}, reasons FROM (SELECT *, list_filter(["
    f"CASE WHEN {duckdb_amount('deal_price')} IS NULL THEN 'deal_price_malformed' END, "
    "CASE WHEN deal_end < deal_start THEN 'interval_inverted' END, "
    f"CASE WHEN {duckdb_amount('list_price')} IS NULL THEN 'list_price_malformed' END, "
    "CASE WHEN isnan(avg_rating) OR avg_rating < 0 OR avg_rating > 5 THEN 'rating_invalid' END], "
    "lambda x: x IS NOT NULL) AS reasons FROM deal_snapshots) WHERE len(reasons) > 0")
DUPLICATE_DEAL_ROWS_SQL = (f"SELECT {_COLS}, count(*) AS copies FROM deal_snapshots "
                           f"GROUP BY ALL HAVING count(*) >= 2")
DEDUP_DEALS_SQL = f"SELECT DISTINCT {_COLS} FROM deal_snapshots"
CONFLICTING_LABELS_SQL = (
    "SELECT title, list_sort(list_distinct(list(product_type))) AS labels, count(*) AS row_count "
    "FROM title_labels GROUP BY title HAVING count(DISTINCT product_type) >= 2")
RULE_VS_LABEL_CONFUSION_SQL = (
    f"SELECT product_type AS label, coalesce({duckdb_product_type('title')}, 'None') AS predicted, "
    "count(*) AS count FROM title_labels WHERE product_type IS NOT NULL GROUP BY 1, 2")
