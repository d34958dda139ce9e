"""Price display text to amounts.

The amount rule: drop every ``,`` and ``$``.  If a ``-`` remains the text is a
range: split on `` - `` and average the first two parts, each of which must be
a plain decimal number after trimming spaces.  Otherwise null or empty text is
0 and anything else must be a plain decimal number.  Text that breaks the rule
is malformed and gives a null amount; callers exclude such rows instead of
treating them as zero, so garbage never passes for a free product.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional point and digits; \z so a trailing newline fails.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
AMOUNT_TYPE = "decimal(18,3)"
_WORK_TYPE = "decimal(34,16)"


def _plain_number(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast(_WORK_TYPE))


def price_amount(text: Column | str, on_error: str = "null") -> Column:
    """Amount of a price text as decimal(18,3), rounded half up.

    Malformed text gives null (``on_error="null"``), or stops the job with
    the offending text (``on_error="fail"``) for pipelines that must not
    silently leave rows out.
    """
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    text = F.col(text) if isinstance(text, str) else text
    stripped = F.translate(text, ",$", "")
    parts = F.split(stripped, " - ")
    midpoint = F.when(F.size(parts) >= 2,
                      (_plain_number(F.get(parts, 0)) + _plain_number(F.get(parts, 1)))
                      * F.lit(Decimal("0.5")))
    single = F.when(stripped.isNull() | (stripped == ""), F.lit(0)).otherwise(
        _plain_number(stripped))
    value = F.when(stripped.contains("-"), midpoint).otherwise(single)
    amount = F.round(value, 3).try_cast(AMOUNT_TYPE)
    if on_error == "fail":
        amount = F.when(amount.isNull(), F.raise_error(
            F.concat(F.lit("malformed price: "), text))).otherwise(amount)
    return amount


def price_is_present(text: Column | str) -> Column:
    """True when the price text is non-null and not empty after trimming."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (F.trim(text) != "")


def duckdb_amount(col: str) -> str:
    """The amount rule as a DuckDB SQL expression, for reference queries."""
    s = f"replace(replace({col}, ',', ''), '$', '')"
    num = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"
    p0 = f"trim(string_split({s}, ' - ')[1])"
    p1 = f"trim(string_split({s}, ' - ')[2])"
    one = f"trim({s})"
    return (
        f"CAST(round(CASE WHEN {s} LIKE '%-%' THEN "
        f"CASE WHEN len(string_split({s}, ' - ')) >= 2 AND regexp_full_match({p0}, {num}) "
        f"AND regexp_full_match({p1}, {num}) THEN "
        f"(CAST({p0} AS DECIMAL(34,16)) + CAST({p1} AS DECIMAL(34,16))) * 0.5 END "
        f"WHEN {s} IS NULL OR {s} = '' THEN CAST(0 AS DECIMAL(34,16)) "
        f"WHEN regexp_full_match({one}, {num}) THEN CAST({one} AS DECIMAL(34,16)) END, 3) "
        f"AS DECIMAL(18,3))")
