"""Vectors in Spark columns: which are usable, and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(column: str) -> F.Column:
    """Whether a vector is neither null, empty or zero, nor has null or non-finite parts."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(column, finite) & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """A column of equally long vectors, in double precision."""
    flat = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(table), -1).astype(np.float64)


def in_tiles(rows: DataFrame, blocks) -> DataFrame:
    """Each row once per tile of its block: tile (i, j), i <= j, holds blocks i and j."""
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    return rows.select("*", other).select(
        "*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
