"""Exact consecutive line numbers in sort order, without a single-task window.

The rows are range-partitioned and sorted, each row takes its partition's
index and its position inside the partition (from
``monotonically_increasing_id``), and the result is staged so those values
are fixed.  A tiny table of per-partition row counts, whose size is bounded
by the number of partitions, gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.plans.outputs import stage

_LOW_BITS = (1 << 33) - 1


def with_line_numbers(df: DataFrame, order_by: list, staging_path: str,
                      name: str = "line_no") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order_by``; ties keep an arbitrary
    but fixed order."""
    ordered = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    staged = stage(ordered, staging_path)
    part = F.shiftright("_mid", 33)
    counts = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = staged.join(F.broadcast(offsets),
                           F.shiftright(staged["_mid"], 33) == offsets["_part"])
    return numbered.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("int").alias(name))
