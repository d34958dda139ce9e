"""Deals as header-led CSV text that the line-based readers load back.

Values are first rendered as text with built-in expressions (booleans as
'True'/'False', times as ISO 8601 in UTC), then Spark's CSV writer quotes a
field holding a comma, quote or line break, doubles inner quotes, writes
null and empty text as an empty field, trims nothing, and starts every part
file with the header line, which the readers skip wherever it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.operators.aggregates import read_deals
from dealscope.session import new_run_dir

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true",
               "quoteAll": "false", "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "lineSep": "\n"}


def field_text(value: Column, data_type: T.DataType) -> Column:
    """The text form of a value in the deals CSV."""
    if isinstance(data_type, T.BooleanType):
        return F.when(value, F.lit("True")).when(~value, F.lit("False"))
    if isinstance(data_type, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(value, F.current_timezone()),
                             "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(data_type, T.DateType):
        return F.date_format(value, "yyyy-MM-dd")
    return value.cast("string")


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write any flat table as header-led CSV files, replacing earlier output;
    nested columns are written as JSON text."""
    def as_text(f):
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.to_json(F.col(f.name)).alias(f.name)
        return field_text(F.col(f.name), f.dataType).alias(f.name)
    df.select(*[as_text(f) for f in df.schema.fields]).write.mode("overwrite") \
        .options(**CSV_OPTIONS).csv(path)


def csv_record(columns: list[str]) -> Column:
    """Text columns as one CSV record, quoted as the CSV writer quotes them."""
    def field(name):
        text = F.coalesce(F.col(name), F.lit(""))
        return F.when(text.rlike('[,"\\r\\n]'), F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)
    return F.concat_ws(",", *[field(c) for c in columns])


def export_deals_csv(deals: DataFrame, path: str) -> DataFrame:
    """Write the deals as CSV files with a header, replacing earlier output,
    and return one header row and one record per deal (column ``line``)."""
    write_table_csv(deals, path)
    texts = deals.select(*[field_text(F.col(f.name), f.dataType).alias(f.name)
                           for f in deals.schema.fields])
    header = deals.sparkSession.range(1).select(F.lit(",".join(deals.columns)).alias("line"))
    return header.unionByName(texts.select(csv_record(deals.columns).alias("line")))


def export_deals_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal snapshots exported as CSV text."""
    return export_deals_csv(read_deals(spark, data_dir),
                            f"{new_run_dir(spark, 'deals-csv-export')}/deals")
