"""Group keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def group_key(value: Column | str) -> Column:
    """Exact text key: case-sensitive and untrimmed, with null folded into ''.

    Missing and empty values form one real group named '', kept apart from
    the nulls that grouping sets use for rolled-up columns.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.cast("string"), F.lit(""))
