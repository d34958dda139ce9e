"""Half-star rating bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rating_bin(rating: Column | str) -> Column:
    """Lower edge of the rating's half-star bin, one of 0, 0.5, ..., 4.5.

    The rating is compared as a 32-bit float, so 4.4999999 falls in bin 4.5.
    Null, NaN, negative and sub-0.5 ratings share bin 0; 4.5 and above,
    including out-of-range values, are bin 4.5.  NaN is tested first because
    Spark orders NaN above every number.
    """
    rating = F.col(rating) if isinstance(rating, str) else rating
    r = rating.cast("float")
    return (F.when(r.isNull() | F.isnan(r) | (r < 0.5), F.lit(0.0))
            .when(r >= 4.5, F.lit(4.5))
            .otherwise(F.floor(r.cast("double") * 2) / 2)).cast("double")


DUCKDB_RATING_BIN = (
    "CASE WHEN CAST({c} AS FLOAT) IS NULL OR isnan(CAST({c} AS FLOAT)) "
    "OR CAST({c} AS FLOAT) < 0.5 THEN 0.0 "
    "WHEN CAST({c} AS FLOAT) >= 4.5 THEN 4.5 "
    "ELSE floor(CAST(CAST({c} AS FLOAT) AS DOUBLE) * 2) / 2 END")


def duckdb_rating_bin(col: str) -> str:
    """The bin rule as a DuckDB SQL expression, for reference queries."""
    return "CAST(" + DUCKDB_RATING_BIN.format(c=col) + " AS DOUBLE)"
