"""Refreshing the shipped results and dashboards.

``refresh_reports`` recomputes the six shipped aggregates and the three
dashboard tables from a deals table in one application: the deals are read
once per output, the small aggregate results are written as key-sorted
``key<TAB>value`` text folders (``output-count-source`` ...) and as dashboard
tables, each replacing only its own path.  A failing step raises and stops
the run; a rerun rewrites identical outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import group_key, price_amount, product_type, rating_bin
from dealscope.functions.ratings import duckdb_rating_bin
from dealscope.operators import aggregates as agg
from dealscope.operators import reports
from dealscope.operators.ordering import with_line_numbers
from dealscope.plans import deals_table as dt
from dealscope.plans.outputs import stage, write_table
from dealscope.session import new_run_dir, tables
from dealscope.sources.csv_lines import deals_with_quarantine
from dealscope.sources import results


def count_text(value: Column) -> Column:
    """A count printed as a decimal with one fractional digit: 11 -> '11.0'."""
    return F.format_string("%.1f", value.cast("double"))


def bin_text(value: Column) -> Column:
    """A half-star bin printed bare when whole ('4') and with one digit otherwise ('4.5')."""
    return F.when(value == F.floor(value), F.floor(value).cast("string")).otherwise(
        F.format_string("%.1f", value))


def kv_text(result: DataFrame, key: Column, value_text: Column) -> DataFrame:
    """(key, line) rows where line = 'key<TAB>value'."""
    return result.select(key.alias("_key"), F.concat(key, F.lit("\t"), value_text).alias("line"))


def count_text_lines(counts: DataFrame) -> DataFrame:
    """(name, count) rows as 'name<TAB>11.0' lines."""
    return kv_text(counts, F.col("name"), count_text(F.col("count")))


def rating_text_lines(histogram: DataFrame, count_col: str = "count") -> DataFrame:
    """(name, rating, count) rows as 'name:bin<TAB>3.0' lines."""
    key = F.concat(F.col("name"), F.lit(":"), bin_text(F.col("rating")))
    return kv_text(histogram, key, count_text(F.col(count_col)))


def pricediff_text_lines(means: DataFrame) -> DataFrame:
    """(data_source, avg_price_diff) rows as 'source<TAB>mean' lines."""
    return kv_text(means, F.col("data_source"), F.col("avg_price_diff").cast("string"))


def write_sorted_text(lines: DataFrame, path: str) -> None:
    """Write lines in byte order of their key as one text folder, replacing
    earlier output.  Range partitioning keeps part files in key order."""
    lines.orderBy("_key").select("line").write.mode("overwrite").text(path)


def write_kv_lines(df: DataFrame, keys: list, value, path: str) -> None:
    """Save any aggregate as key-sorted 'key<TAB>value' text lines.

    ``keys`` are column names or expressions whose text is joined by ':'
    (a missing part is written as empty text, never dropped); ``value`` is a
    column name or an expression giving the value text.
    """
    parts = [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit(""))
             for k in keys]
    key = F.concat_ws(":", *parts)
    text = F.col(value).cast("string") if isinstance(value, str) else value
    write_sorted_text(kv_text(df, key, text), path)


def numbered_lines(lines: DataFrame, staging: str) -> DataFrame:
    """(line_no, line) with line_no following the byte order of the key."""
    return with_line_numbers(lines, [F.col("_key")], staging).select("line_no", "line")


def shipped_aggregates(deals: DataFrame) -> DataFrame:
    """Every shipped aggregate from one scan and one exchange.

    Grouping sets over (source), (type), (brand), (type, bin) and (brand,
    bin) carry the row count and the exact price-difference sum and count.
    The result has one row per group, so it is small whatever the table size.
    """
    keyed = deals.select(
        group_key("data_source").alias("source"),
        group_key(F.col("type") if "type" in deals.columns else product_type("title")).alias("type"),
        group_key("brand").alias("brand"),
        rating_bin("avg_rating").alias("rating"),
        (price_amount("list_price") - price_amount("deal_price")).alias("diff"))
    sets = [["source"], ["type"], ["brand"], ["type", "rating"], ["brand", "rating"]]
    return keyed.groupingSets(sets, "source", "type", "brand", "rating").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("count"),
        F.sum("diff").alias("diff_sum"), F.count("diff").alias("diff_n"))


# grouping_id bits, highest first: source, type, brand, rating (1 = rolled up).
_GID = {"source": 0b0111, "type": 0b1011, "brand": 0b1101, "type_rating": 0b1010,
        "brand_rating": 0b1100}


def _pick(shipped: DataFrame, key: str) -> DataFrame:
    return shipped.where(F.col("gid") == _GID[key])


def _split_shipped(shipped: DataFrame):
    """Counts, histograms and means, each picked out of the grouping-sets result."""
    counts = {dim: _pick(shipped, dim).select(F.col(dim).alias("name"), "count")
              for dim in ("source", "type", "brand")}
    hists = {dim: _pick(shipped, f"{dim}_rating").select(F.col(dim).alias("name"), "rating",
                                                         "count")
             for dim in ("type", "brand")}
    means = _pick(shipped, "source").where(F.col("diff_n") > 0).select(
        F.col("source").alias("data_source"),
        (F.col("diff_sum").cast("double") / F.col("diff_n")).alias("avg_price_diff"))
    return counts, hists, means


def write_dashboards(shipped: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the three dashboard tables from the staged grouping-sets result."""
    counts, hists, means = _split_shipped(shipped)
    rating_dash = None
    for dim in ("type", "brand"):
        part = hists[dim].select(F.lit(dim).alias("filter_type"), "name", "rating",
                                 F.col("count").alias("rating_count"))
        rating_dash = part if rating_dash is None else rating_dash.unionByName(part)
    count_dash = None
    for dim in ("source", "type", "brand"):
        part = counts[dim].select(F.lit(dim).alias("filter_type"), "name", "count")
        count_dash = part if count_dash is None else count_dash.unionByName(part)
    price_dash = means.select(F.col("data_source").alias("datasource"),
                              F.col("avg_price_diff").alias("pricediffavg"))
    return {
        "rating_by_filter": write_table(rating_dash, f"{root}/dashboard/rating_by_filter"),
        "pricediffavg": write_table(price_dash, f"{root}/dashboard/pricediffavg"),
        "count_by_filter": write_table(count_dash, f"{root}/dashboard/count_by_filter"),
    }


def refresh_reports(deals: DataFrame, root: str) -> DataFrame:
    """Recompute and replace the six result folders and three dashboard tables
    under ``root``; return the count dashboard rows."""
    shipped = stage(shipped_aggregates(deals), f"{root}/_aggregates")
    counts, hists, means = _split_shipped(shipped)
    outputs = {
        "output-count-source": count_text_lines(counts["source"]),
        "output-count-type": count_text_lines(counts["type"]),
        "output-count-brand": count_text_lines(counts["brand"]),
        "output-pricediffavg": pricediff_text_lines(means),
        "output-rating-type": rating_text_lines(hists["type"]),
        "output-rating-brand": rating_text_lines(hists["brand"]),
    }
    for folder, lines in outputs.items():
        write_sorted_text(lines, f"{root}/{folder}")
    return write_dashboards(shipped, root)["count_by_filter"]


def publish_dashboards(deals: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Write the three dashboard tables for a BI tool under the dashboard's
    own column names (``rating-count``, ``datasource``, ``pricediffavg``)."""
    options = {"header": "true"} if fmt == "csv" else {}
    tables_ = {
        "count_by_filter": reports.count_by_filter(deals),
        "rating_by_filter": reports.rating_by_filter(deals, count_column="rating-count"),
        "pricediffavg": reports.price_diff_by_source(deals),
    }
    for name, df in tables_.items():
        df.write.mode("overwrite").format(fmt).options(**options).save(f"{root}/{name}")


def refresh_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shipped outputs from the deal snapshots table."""
    return refresh_reports(agg.read_deals(spark, data_dir), new_run_dir(spark, "reports"))


def refresh_dashboard_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw responses and pages to the deals table, its quarantine and the
    three dashboard tables (one aggregation pass over the built deals);
    returns the rating dashboard."""
    root = new_run_dir(spark, "dashboard-from-raw")
    deals = dt.build_deals_table(spark, data_dir, f"{root}/deals-table")
    shipped = stage(shipped_aggregates(deals), f"{root}/_aggregates")
    return write_dashboards(shipped, root)["rating_by_filter"]


def write_kv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand count result as numbered 'name<TAB>count' lines, also
    written as the text folder output-count-brand."""
    root = new_run_dir(spark, "kv-results")
    lines = count_text_lines(agg.count_by(agg.read_deals(spark, data_dir), "brand"))
    numbered = numbered_lines(lines, f"{root}/_staged")
    numbered.orderBy("line_no").select("line").write.mode("overwrite").text(
        f"{root}/output-count-brand")
    return numbered


def write_rating_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand rating histogram as numbered 'name:bin<TAB>count' lines, also
    written as the text folder output-rating-brand."""
    root = new_run_dir(spark, "rating-results")
    hist = agg.rating_histogram(agg.read_deals(spark, data_dir), "brand")
    numbered = numbered_lines(rating_text_lines(hist), f"{root}/_staged")
    numbered.orderBy("line_no").select("line").write.mode("overwrite").text(
        f"{root}/output-rating-brand")
    return numbered


# The shipped jobs over merged CSV files -----------------------------------------------------

def _csv_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return deals_with_quarantine(tables(spark, data_dir, "deal_csv_lines"),
                                 new_run_dir(spark, "csv-deals"))


def count_by_filter_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by source, the type as written in the file, and brand."""
    return reports.count_by_filter(_csv_deals(spark, data_dir))


def rating_by_filter_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating histograms by the written type and by brand."""
    return reports.rating_by_filter(_csv_deals(spark, data_dir))


def avg_price_diff_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price difference per source over the CSV records."""
    return agg.avg_price_diff(_csv_deals(spark, data_dir))


# Dashboards rebuilt from stored result folders -------------------------------------------

def _quarantined(spark, lines, prefix, need_colon, job):
    root = new_run_dir(spark, job)
    write_table(results.bad_result_lines(lines, prefix, need_colon), f"{root}/quarantine")


def count_dashboard_from_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dashboard rows from every stored count result line."""
    lines = tables(spark, data_dir, "job_outputs")
    _quarantined(spark, lines, "output-count", False, "count-dashboard")
    return results.read_count_results(lines)


def rating_dashboard_from_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating dashboard rows from every stored histogram result line."""
    lines = tables(spark, data_dir, "job_outputs")
    _quarantined(spark, lines, "output-rating", True, "rating-dashboard")
    return results.read_rating_results(lines)


def pricediff_dashboard_from_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price difference dashboard rows from every stored result line."""
    return results.read_pricediff_results(tables(spark, data_dir, "job_outputs"))


def reconcile_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counts against stored rating histograms, name by name; lines that can't be
    read go to the run's quarantine."""
    compared, unreadable = results.reconcile_results(tables(spark, data_dir, "job_outputs"))
    write_table(unreadable, f"{new_run_dir(spark, 'reconcile')}/quarantine")
    return compared


def scan_result_dirs(spark: SparkSession, data_dir: str, prefix: str = "output-") -> DataFrame:
    """Every stored result line under folders starting with ``prefix``."""
    return results.scan_result_dirs(tables(spark, data_dir, "job_outputs"), prefix)


# Reference SQL (DuckDB) ---------------------------------------------------------------

_DUCK_BIN = ("CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) "
             "ELSE printf('%.1f', rating) END")

WRITE_KV_RESULTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS line_no, "
    "name || chr(9) || printf('%.1f', CAST(n AS DOUBLE)) AS line FROM ("
    "SELECT coalesce(brand, '') AS name, count(*) AS n FROM deal_snapshots GROUP BY 1)")
WRITE_RATING_RESULTS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS line_no, "
    f"k || chr(9) || printf('%.1f', CAST(n AS DOUBLE)) AS line FROM ("
    f"SELECT name || ':' || {_DUCK_BIN} AS k, n FROM ("
    f"SELECT coalesce(brand, '') AS name, {duckdb_rating_bin('avg_rating')} AS rating, "
    f"count(*) AS n FROM deal_snapshots GROUP BY 1, 2))")
