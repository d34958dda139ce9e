"""File-based readers: CSV extracts, merged deals CSV files and stored
result folders, read straight from storage.

These complement the table readers in ``extract``, ``csv_lines`` and
``results`` for inputs that still live as files.  CSV is read with every
field as text and bound by column name or position explicitly; doubled
quotes are the escape, and quoted line breaks are honoured where the files
may contain them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.plans.outputs import stage
from dealscope.sources.common import NULL_TOKENS, missing_as_null
from dealscope.sources.csv_lines import DEALS_CSV_COLUMNS, typed_deals

_BAD_RECORD = "_bad_record"


def read_source_csv(spark: SparkSession, path: str, columns: list[str],
                    null_tokens=NULL_TOKENS, multiline: bool = True) -> DataFrame:
    """Load a CSV extract with a header and keep ``columns`` by name.

    Extra columns, such as an unnamed index, are ignored; a listed column the
    file lacks is null.  Every value stays text, with the missing-value
    tokens turned into nulls.
    """
    raw = (spark.read.option("header", "true").option("escape", '"').option("quote", '"')
           .option("multiLine", str(multiline).lower()).option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("mode", "PERMISSIVE").csv(path))
    present = set(raw.columns)
    return raw.select(*[missing_as_null(F.col(f"`{c}`"), null_tokens).alias(c) if c in present
                        else F.lit(None).cast("string").alias(c) for c in columns])


def _file_name(path: Column) -> Column:
    """The name in a file's encoded path, or the value of a folder ``file_name=<value>`` above
    it, as Spark writes when text is partitioned by that column."""
    def decoded(text):
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    folder = F.regexp_extract(path, "/file_name=([^/]*)/", 1)
    return F.when(folder != "", decoded(decoded(folder))).otherwise(
        decoded(F.element_at(F.split(path, "/"), -1)))


def file_names(spark: SparkSession, path: str) -> DataFrame:
    """The names of all files under ``path``, empty ones included; none is opened."""
    files = spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
    return spark.createDataFrame([(f,) for f in files], "path string").select(
        _file_name(F.col("path")).alias("file_name")).distinct()


def read_numbered_lines(spark: SparkSession, path: str, staging_path: str) -> DataFrame:
    """Text files to (file_name, line_no, line), a file of any size read by many tasks.

    Spark cuts files into byte ranges at line ends, and knows each line's range.  The
    lines are stored with their place inside the range, and the ranges' line counts,
    a small table, then number them through.  Only a newline ends a line.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
             .select(_file_name(F.col("_metadata.file_path")).alias("file_name"),
                     F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    lines = stage(lines, staging_path)
    ranges = lines.groupBy("file_name", "start").agg(F.min("at").alias("first"),
                                                     F.count(F.lit(1)).alias("n"))
    in_file = Window.partitionBy("file_name").orderBy("start")
    ranges = ranges.withColumn("earlier", F.sum("n").over(in_file) - F.col("n")).drop("n")
    return lines.join(ranges, ["file_name", "start"]).select(
        "file_name", (F.col("earlier") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def _deals_csv_records(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType())
                           for c in (*DEALS_CSV_COLUMNS, _BAD_RECORD)])
    raw = (spark.read.schema(schema).option("header", "false").option("escape", '"')
           .option("quote", '"').option("multiLine", str(multiline).lower())
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _BAD_RECORD).csv(path))
    return raw.where(~F.col("data_source").eqNullSafe(DEALS_CSV_COLUMNS[0])).withColumn(
        "file_name", F.input_file_name())


def read_deals_csv_files(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Merged 12-column deals CSV files, bound by position, header lines
    skipped wherever they occur, values typed as in ``read_deals_csv``.
    Records with another field count are left to ``bad_deals_csv_records``.

    ``multiline`` honours quoted line breaks at the price of reading each
    file in one task; turn it off for large files without such breaks.
    """
    rows = _deals_csv_records(spark, path, multiline)
    as_fields = rows.select("file_name", F.lit(None).cast("int").alias("first_line_no"),
                            F.when(F.col(_BAD_RECORD).isNull(), F.array(*DEALS_CSV_COLUMNS))
                            .alias("fields"))
    return typed_deals(as_fields).drop("first_line_no")


def bad_deals_csv_records(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """(file_name, record) of the records whose field count is not 12."""
    return _deals_csv_records(spark, path, multiline).select(
        "file_name", *DEALS_CSV_COLUMNS, F.col(_BAD_RECORD).alias("record")).where(
        "record IS NOT NULL").select("file_name", "record")


def scan_result_folders(spark: SparkSession, root: str, prefix: str = "output-") -> DataFrame:
    """Lines of the part files of result folders under ``root`` whose name
    starts with ``prefix``: (folder, part_file, filter_type, line)."""
    lines = (spark.read.option("pathGlobFilter", "part-*").text(f"{root.rstrip('/')}/{prefix}*")
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("value").alias("line")))
    parts = F.split("file_path", "/")
    folder = F.element_at(parts, -2)
    return lines.select(folder.alias("folder"), F.element_at(parts, -1).alias("part_file"),
                        F.substring_index(folder, "-", -1).alias("filter_type"), "line")
