"""Writing job outputs.

Outputs replace only the paths a job writes (overwrite of that path), and a
job returns its tables read back from storage, so callers see durable data
rather than a plan that would recompute the work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` to ``path``, replacing earlier output there, and read it back."""
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt != "text":
        reader = reader.schema(df.schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Materialise an intermediate result once so several outputs can be
    derived from it without repeating the work; also cuts the lineage."""
    return write_table(df, path)


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when its path doesn't exist yet.  Any other
    error stops the job, so a storage fault never passes for an empty past."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
