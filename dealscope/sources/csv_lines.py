"""Merged 12-column deals CSV files, stored as physical lines.

A quoted field may span lines, so a line starts a record only when the lines
before it in its file hold an even number of quote characters.  That is a
prefix sum over each file, and one file may be very large, so it is computed
in two levels: lines are cut into fixed-size chunks of consecutive line
numbers, the small per-chunk parities are prefix-summed per file, and each
chunk then finishes its own lines.  No task ever holds more than one chunk.
Records are then split into fields with built-in pattern functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.plans.outputs import stage, write_table
from dealscope.session import shared_dir
from dealscope.sources.common import iso_timestamp, whole_number

DEALS_CSV_COLUMNS = ("data_source", "title", "type", "brand", "deal_price", "list_price",
                     "multi_item_t_f", "avg_rating", "amount_rating", "deal_start", "deal_end",
                     "description")

# One field after its leading comma: plain characters and quoted stretches, in
# which commas and doubled quotes belong to the field.
_FIELD = r',((?:[^",]++|"[^"]*+"?)*+)'
_QUOTED = r'"[^"]*+"?'


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _commas_outside_quotes(line: Column, opens_quoted: Column) -> Column:
    text = F.when(opens_quoted, F.concat(F.lit('"'), line)).otherwise(line)
    plain = F.regexp_replace(text, _QUOTED, "")
    return F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit("")))


def record_lines(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Give every physical line (file_name, line_no, line) its record: adds
    ``first_line_no``, where that starts, ``odd`` (the line's quotes modulo 2) and
    ``opens_quoted`` (the line begins inside quotes).

    Pass one shuffles lines by (file, chunk) and, inside each chunk, records
    the quote parity before every line and the last line that would start a
    record for either parity the chunk might open with.  The per-chunk
    summary (one row per chunk) is prefix-scanned per file and checkpointed.
    Pass two reuses the same partitioning to mark record starts and give
    every line the start of its record.
    """
    chunk = F.floor(F.col("line_no") / chunk_lines)
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    pass_one = (lines.select("file_name", "line_no", "line", chunk.alias("chunk"),
                             (_quote_count(F.col("line")) % 2).alias("odd"))
                .repartition("file_name", "chunk")
                .withColumn("parity_before", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2))
    summary = pass_one.groupBy("file_name", "chunk").agg(
        (F.sum("odd") % 2).alias("parity"),
        F.max(F.when(F.col("parity_before") == 0, F.col("line_no"))).alias("last_if_even"),
        F.max(F.when(F.col("parity_before") == 1, F.col("line_no"))).alias("last_if_odd"))
    by_file = Window.partitionBy("file_name").orderBy("chunk")
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    scanned = summary.withColumn(
        "parity_in", F.coalesce(F.sum("parity").over(earlier), F.lit(0)) % 2).withColumn(
        "last_start", F.when(F.col("parity_in") == 0, F.col("last_if_even"))
        .otherwise(F.col("last_if_odd")))
    shared_dir(lines.sparkSession)
    chunks = scanned.select("file_name", "chunk", "parity_in",
                            F.max("last_start").over(earlier).alias("carry_start")).checkpoint()
    upto_here = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    starts = F.when((F.col("parity_in") + F.col("parity_before")) % 2 == 0, F.col("line_no"))
    return (pass_one.join(chunks, ["file_name", "chunk"])
            .withColumn("first_line_no",
                        F.coalesce(F.max(starts).over(upto_here), F.col("carry_start")))
            .withColumn("opens_quoted", (F.col("parity_in") + F.col("parity_before")) % 2 == 1)
            .select("file_name", "first_line_no", "line_no", "line", "odd", "opens_quoted"))


def join_record_lines(resolved: DataFrame, columns=DEALS_CSV_COLUMNS,
                      open_ends: bool = False) -> DataFrame:
    """Lines that know their record to (file_name, first_line_no, record, n_lines,
    n_fields, closed), joining quoted line breaks with '\n'.  Blank lines and header
    records are left out.

    Fields are counted line by line, as commas outside quotes.  Only a record
    with one field per column and all its quotes closed is put together, at any
    length; for others ``record`` is null.  So a stray quote, which turns the
    rest of a file into one record, costs a count and not that much memory.
    With ``open_ends``, the end of the file closes a record's last quote.
    """
    key = ["file_name", "first_line_no"]
    is_first = F.col("line_no") == F.col("first_line_no")
    spans = (resolved.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum(_commas_outside_quotes(F.col("line"), F.col("opens_quoted"))) + 1).alias("n_fields"),
        (F.sum("odd") % 2 == 0).alias("closed"),
        F.max(is_first & F.split("line", ",")[0].isin(columns[0], f'"{columns[0]}"')).alias("header"),
        F.max(F.length("line")).alias("longest"))
        .where(~F.col("header") & ((F.col("n_lines") > 1) | (F.col("longest") > 0))))
    whole = (F.col("n_fields") == len(columns)) & (F.col("closed") | F.lit(open_ends))
    texts = (resolved.join(spans.where(whole).select(*key), key, "left_semi").groupBy(*key)
             .agg(F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "line")))["line"],
                               "\n").alias("record")))
    return spans.join(texts, key, "left").select(
        "file_name", F.col("first_line_no").cast("int").alias("first_line_no"), "record",
        "n_lines", F.col("n_fields").cast("int").alias("n_fields"), "closed")


def assemble_records(lines: DataFrame, chunk_lines: int = 100_000,
                     columns=DEALS_CSV_COLUMNS) -> DataFrame:
    """Physical lines (file_name, line_no, line) to records, see ``join_record_lines``."""
    return join_record_lines(record_lines(lines, chunk_lines), columns)


def split_fields(record: Column) -> Column:
    """Fields of a CSV record: commas outside quotes separate; a quoted field
    loses its outer quotes and doubled quotes become one; empty is null.  A quote
    that nothing closes reaches to the end of the record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        left_open = f.startswith('"') & (_quote_count(f) % 2 == 1)
        rest = F.replace(f.substr(F.lit(2), F.length(f)), F.lit('""'), F.lit('"'))
        value = F.when(left_open, rest).when(quoted, inner).otherwise(f)
        return F.when(value == "", F.lit(None)).otherwise(value)
    return F.transform(raw, unquote)


def _bool_text(text: Column) -> Column:
    return F.when(text == "True", True).when(text == "False", False)


def parse_records(records: DataFrame) -> DataFrame:
    """Records to (file_name, first_line_no, fields, n_fields, closed); a record
    that was not put together has no fields."""
    return records.select("file_name", "first_line_no",
                          split_fields(F.col("record")).alias("fields"), "n_fields", "closed")


def typed_deals(parsed: DataFrame, columns=DEALS_CSV_COLUMNS) -> DataFrame:
    """Records with exactly the expected field count as typed deal rows."""
    f = {name: F.get("fields", i) for i, name in enumerate(columns)}
    typed = {
        "multi_item_t_f": _bool_text(f["multi_item_t_f"]),
        "avg_rating": f["avg_rating"].try_cast("double"),
        "amount_rating": whole_number(f["amount_rating"]),
        "deal_start": iso_timestamp(f["deal_start"]),
        "deal_end": iso_timestamp(f["deal_end"]),
    }
    return (parsed.where(F.size("fields") == len(columns))
            .select("file_name", "first_line_no",
                    *[typed.get(c, f[c]).alias(c) for c in columns]))


def read_deals_csv(lines: DataFrame) -> DataFrame:
    """Physical CSV lines to typed 12-column deal rows."""
    return typed_deals(parse_records(assemble_records(lines)))


def bad_records(parsed: DataFrame) -> DataFrame:
    """Records with a wrong field count or a quote that never closes, for quarantine."""
    return parsed.where(F.col("fields").isNull()).select(
        "file_name", F.col("first_line_no").alias("line_no"), "n_fields",
        F.when(F.col("closed"), F.lit("field_count")).otherwise(F.lit("open_quote")).alias("reason"))


def deals_with_quarantine(lines: DataFrame, out_dir: str) -> DataFrame:
    """Typed deals of the lines; bad records are written to ``out_dir/quarantine``."""
    parsed = stage(parse_records(assemble_records(lines)), f"{out_dir}/_records")
    write_table(bad_records(parsed), f"{out_dir}/quarantine")
    return typed_deals(parsed)
