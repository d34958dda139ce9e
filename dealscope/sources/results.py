"""Text result folders written by earlier aggregate runs.

Each run stores folders named ``output-<job>-<dimension>`` whose part files
hold ``name<TAB>value`` lines, or ``name:bin<TAB>count`` for histograms.  The
readers here take those lines as a table (``job_outputs``: run_id, folder,
part_file, line_no, line) and rebuild the dashboard tables from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment() -> Column:
    """Last path segment of the folder."""
    return F.element_at(F.split(F.col("folder"), "/"), -1)


def scan_result_dirs(lines: DataFrame, prefix: str = "output-") -> DataFrame:
    """Lines of part files in folders whose last path segment starts with
    ``prefix``, tagged with the text after the segment's last '-'."""
    segment = _segment()
    return (lines.where(segment.startswith(prefix) & F.col("part_file").startswith("part-"))
            .select("line_id", "run_id", "folder",
                    F.substring_index(segment, "-", -1).alias("filter_type"), "line"))


def _first_tab_split(line: Column) -> tuple[Column, Column, Column]:
    pos = F.instr(line, "\t")
    has_tab = pos > 0
    key = F.when(has_tab, F.substring(line, F.lit(1), pos - 1))
    value = F.when(has_tab, F.substring(line, pos + 1, F.lit(1 << 30)))
    return has_tab, key, value


def _whole(number: Column) -> Column:
    return F.when(F.abs(number) < 9.2e18, number.cast("bigint"))


def read_kv_results(lines: DataFrame, *keep: str) -> DataFrame:
    """'name<TAB>value' lines to (*keep, name, value): the name exactly, the value
    trimmed and read as a double; lines without a tab are left out."""
    has_tab, key, value = _first_tab_split(F.col("line"))
    return lines.where(has_tab).select(*keep, key.alias("name"),
                                       F.trim(value).try_cast("double").alias("value"))


_LINE = ("line_id", "run_id", "filter_type")


def read_count_results(lines: DataFrame, prefix: str = "output-count", keep=_LINE) -> DataFrame:
    """Count result lines to (*keep, name, count);
    the count is read as a number and truncated.  Lines without a tab are
    left out (see ``bad_result_lines``)."""
    found = read_kv_results(scan_result_dirs(lines, prefix), *keep)
    return found.select(*keep, "name", _whole(F.col("value")).alias("count"))


def read_rating_results(lines: DataFrame, prefix: str = "output-rating", keep=_LINE) -> DataFrame:
    """Histogram lines to (*keep, name, rating, rating_count); the key splits at its last colon, so names may hold colons."""
    scanned = scan_result_dirs(lines, prefix)
    has_tab, key, value = _first_tab_split(F.col("line"))
    colon = F.length(key) - F.locate(":", F.reverse(key)) + 1
    has_colon = F.coalesce(F.instr(key, ":") > 0, F.lit(False))
    return (scanned.where(has_tab & has_colon)
            .select(*keep, F.substring(key, F.lit(1), colon - 1).alias("name"),
                    F.trim(F.substring(key, colon + 1, F.lit(1 << 30))).try_cast("double")
                    .alias("rating"),
                    _whole(F.trim(value).try_cast("double")).alias("rating_count")))


def read_pricediff_results(lines: DataFrame, prefix: str = "output-pricediffavg") -> DataFrame:
    """Mean price difference lines to (line_id, run_id, datasource, pricediffavg)."""
    found = read_kv_results(scan_result_dirs(lines, prefix), "line_id", "run_id")
    return found.withColumnsRenamed({"name": "datasource", "value": "pricediffavg"})


def bad_result_lines(lines: DataFrame, prefix: str, need_colon: bool) -> DataFrame:
    """Lines that cannot be split, with the reason."""
    scanned = scan_result_dirs(lines, prefix)
    has_tab, key, _ = _first_tab_split(F.col("line"))
    bad = ~has_tab
    if need_colon:
        bad = bad | ~F.coalesce(F.instr(key, ":") > 0, F.lit(False))
    return scanned.where(bad).select("line_id", "run_id", "folder", "line",
                                     F.lit("unsplittable_line").alias("reason"))


def reconcile_results(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(comparison, unreadable lines): the counts of each stored set of results against
    the sums of its rating histograms.

    A set is a parent folder and a dimension for which both kinds of line exist.  Names
    that only one kind has are compared too; lines without a readable number are left out.
    """
    keep = ("line_id", "run_id", "folder", "filter_type")
    counts = read_count_results(lines, keep=keep).withColumnRenamed("count", "counted")
    bins = read_rating_results(lines, keep=keep).withColumnRenamed("rating_count", "binned")
    both = counts.where("counted IS NOT NULL").select(*keep, "name", "counted").unionByName(
        bins.where("binned IS NOT NULL").select(*keep, "name", "binned"), allowMissingColumns=True)
    root = F.regexp_extract("folder", "(?s)^(.*)/[^/]*$", 1)
    names = both.groupBy(root.alias("root"), "filter_type", "name").agg(
        F.sum("counted").alias("counted"), F.sum("binned").alias("binned"))
    sets = names.groupBy("root", "filter_type").agg(
        F.count("counted").alias("c"), F.count("binned").alias("b")).where("c > 0 AND b > 0")
    compared = names.join(sets, ["root", "filter_type"], "left_semi").withColumn(
        "difference", F.coalesce("counted", F.lit(0)) - F.coalesce("binned", F.lit(0)))
    bad = [bad_result_lines(lines, "output-count", False), bad_result_lines(lines, "output-rating", True)]
    for found, value in ((counts, "counted"), (bins, "binned")):
        numberless = found.where(F.col(value).isNull()).select("line_id")
        bad.append(lines.join(numberless, "line_id", "left_semi").select(
            "line_id", "run_id", "folder", "line", F.lit("no_number").alias("reason")))
    return compared, reduce(DataFrame.unionByName, bad)


# Reference SQL (DuckDB) ---------------------------------------------------------------

_DUCK_SEGMENT = "split_part(folder, '/', -1)"


def _duck_scan(prefix: str) -> str:
    return (f"FROM job_outputs WHERE starts_with({_DUCK_SEGMENT}, '{prefix}') "
            f"AND starts_with(part_file, 'part-') ")


_KEY = "split_part(line, chr(9), 1)"
_VALUE = "substr(line, strpos(line, chr(9)) + 1)"

SCAN_RESULT_DIRS_SQL = (f"SELECT line_id, run_id, folder, split_part({_DUCK_SEGMENT}, '-', -1) "
                        f"AS filter_type, line {_duck_scan('output-')}")
COUNT_DASHBOARD_FROM_RESULT_FILES_SQL = (
    f"SELECT line_id, run_id, split_part({_DUCK_SEGMENT}, '-', -1) AS filter_type, {_KEY} AS name, "
    f"CAST(trunc(CAST(trim({_VALUE}) AS DOUBLE)) AS BIGINT) AS count "
    f"{_duck_scan('output-count')} AND strpos(line, chr(9)) > 0")
RATING_DASHBOARD_FROM_RESULT_FILES_SQL = (
    f"SELECT line_id, run_id, split_part({_DUCK_SEGMENT}, '-', -1) AS filter_type, "
    f"substr({_KEY}, 1, length({_KEY}) - strpos(reverse({_KEY}), ':')) AS name, "
    f"TRY_CAST(trim(split_part({_KEY}, ':', -1)) AS DOUBLE) AS rating, "
    f"CAST(trunc(CAST(trim({_VALUE}) AS DOUBLE)) AS BIGINT) AS rating_count "
    f"{_duck_scan('output-rating')} AND strpos(line, chr(9)) > 0 AND strpos({_KEY}, ':') > 0")
PRICEDIFF_DASHBOARD_FROM_RESULT_FILES_SQL = (
    f"SELECT line_id, run_id, {_KEY} AS datasource, TRY_CAST(trim({_VALUE}) AS DOUBLE) "
    f"AS pricediffavg {_duck_scan('output-pricediffavg')} AND strpos(line, chr(9)) > 0")
