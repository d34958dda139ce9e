"""Archived deals CSV files into the dated deals table.

Files are read by byte ranges, so a large one is shared out among many tasks, and
quoted fields may still span lines, ranges included.  Each file is one slice of the
table: loading it again replaces its rows, whatever else the table holds.  The date
comes from the file's name, and the product type from the title, not from the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import product_type
from dealscope.plans.outputs import stage
from dealscope.plans.slices import SlicedTable
from dealscope.session import new_run_dir
from dealscope.sources.csv_lines import (DEALS_CSV_COLUMNS, join_record_lines, parse_records,
                                         record_lines, typed_deals)
from dealscope.sources.files import file_names, read_numbered_lines


def date_in_name(name: Column | str) -> Column:
    """The first run of exactly eight digits as year, month and day; null if there is
    none or it is no date."""
    digits = F.regexp_extract(name, r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")).cast("date")


def dated_deals(parsed: DataFrame) -> DataFrame:
    """Parsed CSV records as deals with their file's date and a type of their own."""
    typed = typed_deals(parsed).withColumn("type", product_type("title"))
    return typed.select("file_name", date_in_name("file_name").alias("snapshot_date"),
                        *DEALS_CSV_COLUMNS)


def load_deal_files(spark: SparkSession, path: str, root: str, chunk_lines: int = 100_000) -> DataFrame:
    """Load the CSV files under ``path`` into the table under ``root``; return the table.

    Records without twelve fields go to the run's ``quarantine``, line by line: one stray
    quote can make the rest of a file a single record, which no task could hold.
    """
    work = new_run_dir(spark, "backfill")
    lines = stage(record_lines(read_numbered_lines(spark, path, f"{work}/lines"), chunk_lines),
                  f"{work}/records")
    parsed = stage(parse_records(join_record_lines(lines, open_ends=True)), f"{work}/fields")
    bad = parsed.where("fields IS NULL").select("file_name", "first_line_no", "n_fields")
    quarantine = lines.join(bad, ["file_name", "first_line_no"]).select(
        "file_name", "first_line_no", "line_no", F.col("line").alias("text"), "n_fields",
        F.lit("field_count").alias("reason"))
    deals = dated_deals(parsed)
    table = SlicedTable(spark, root, "file_name", deals.schema)
    table.replace(deals, file_names(spark, path), quarantine=quarantine)
    return table.read()
