"""Typed readers for text fields shared by several sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that the flattened extracts use for a missing value.
NULL_TOKENS = ("nan", "NaN", "N/A", "NA", "null", "None")

# ISO 8601 date followed by a time of day; a bare date does not qualify.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"


# A trailing zone designator: Z, or an offset such as +02:00 or -0500.
ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})$"


def iso_timestamp(text: Column | str) -> Column:
    """ISO 8601 date-time text with a time of day as a timestamp, else null.

    Text without a zone designator is read as UTC, whatever the session
    time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), F.try_to_timestamp(zoned))


def missing_as_null(text: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null for null, empty text or one of the missing-value tokens."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNull() | (text == "") | text.isin(*tokens), F.lit(None)).otherwise(text)


def whole_number(text: Column | str) -> Column:
    """Text read as a decimal number, then as bigint when it has no fraction.

    '12.0' and '12' give 12; '12.5' and non-numeric text give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    number = text.try_cast("decimal(38,6)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def finite_double(value: Column) -> Column:
    """Null instead of NaN or infinity."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def coerce_numeric(text: Column | str) -> Column:
    """Number text as double with empty or missing text as 0; other text that
    is not a number gives null, so callers can tell garbage from zero."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNull() | (text == ""), F.lit(0.0)).otherwise(text.try_cast("double"))
