"""Incremental, restartable refreshes keyed by snapshot date.

State lives in versioned folders ``state/v=<n>`` under a root in shared
storage; after a version is fully written, a commit record naming the
snapshot dates it added is written to ``_commits/<n>``.  A run reads the
latest committed version and the set of committed dates, processes only
dates not yet committed, and commits again.  A stop at any point leaves at
worst an uncommitted version folder, which the next run rewrites: no date is
lost and none is counted twice.  Rerunning with nothing pending changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.operators import products, reports
from dealscope.operators.aggregates import read_deals, sum_by_key
from dealscope.plans.outputs import read_if_present, write_table
from dealscope.session import new_run_dir

_COMMIT = T.StructType([T.StructField("version", T.LongType()),
                        T.StructField("snapshot_date", T.DateType())])


class CommitLog:
    """Committed versions and the snapshot dates each one added."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def state_path(self, version: int) -> str:
        return f"{self.root}/state/v={version:06d}"

    def committed(self) -> tuple[int, set]:
        """(latest committed version, committed dates); (0, set()) when none."""
        log = read_if_present(
            lambda: self.spark.read.schema(_COMMIT).json(f"{self.root}/_commits/*"))
        rows = log.collect() if log is not None else []
        if not rows:
            return 0, set()
        return max(r.version for r in rows), {r.snapshot_date for r in rows}

    def commit(self, version: int, dates: list) -> None:
        rows = [(version, d) for d in dates]
        (self.spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("overwrite")
         .json(f"{self.root}/_commits/{version:06d}"))


def run_incremental(deals: DataFrame, root: str,
                    summarize: Callable[[DataFrame], DataFrame],
                    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                    dates: list | None = None, dates_per_commit: int | None = None,
                    after_commit: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Fold not-yet-committed snapshot dates into the stored state.

    ``summarize`` turns the deals of some dates into a partial state and
    ``merge`` folds it into the stored state.  ``dates`` limits the run to the
    dates that have arrived (default: all dates in ``deals``);
    ``dates_per_commit`` splits the pending dates into several commits.
    ``after_commit`` gets every committed state, and at the start the one of the
    last run, which may have stopped before passing it on.  Returns the latest
    committed state.
    """
    spark = deals.sparkSession
    log = CommitLog(spark, root)
    version, done = log.committed()
    if dates is None:
        dates = [r[0] for r in deals.select("snapshot_date").distinct().collect()]
    pending = sorted(d for d in set(dates) if d not in done)
    state = spark.read.parquet(log.state_path(version)) if version else None
    if state is not None and after_commit is not None:
        after_commit(state)
    step = dates_per_commit or max(len(pending), 1)
    for i in range(0, len(pending), step):
        chunk = pending[i:i + step]
        batch = summarize(deals.where(F.col("snapshot_date").isin(chunk)))
        version += 1
        state = write_table(merge(state, batch), log.state_path(version))
        log.commit(version, chunk)
        if after_commit is not None:
            after_commit(state)
    if state is None:
        state = summarize(deals.where(F.lit(False)))
    return state


def merge_counts(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add batch counts to running (filter_type, name, count) totals."""
    if state is None:
        return batch
    return sum_by_key(state.unionByName(batch), ["filter_type", "name"], "count", "count")


def incremental_count_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                              dates_per_commit: int | None = None) -> DataFrame:
    """Running count dashboard over snapshot dates, each added exactly once;
    the dashboard table is rewritten after every commit."""
    root = root or new_run_dir(spark, "count-refresh")
    deals = read_deals(spark, data_dir)

    def publish(state: DataFrame) -> None:
        state.write.mode("overwrite").parquet(f"{root}/dashboard/count_by_filter")

    return run_incremental(deals, root, reports.count_by_filter, merge_counts,
                           dates_per_commit=dates_per_commit, after_commit=publish)


def latest_deal_state(spark: SparkSession, data_dir: str, root: str | None = None,
                      dates_per_commit: int | None = None) -> DataFrame:
    """Current state per product, merged snapshot date by snapshot date."""
    root = root or new_run_dir(spark, "deal-state")
    return run_incremental(read_deals(spark, data_dir), root, products.product_state,
                           products.merge_product_state, dates_per_commit=dates_per_commit)
