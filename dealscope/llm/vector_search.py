"""Nearest neighbours by a forest of sorted hash prefixes.

Each tree gives every vector a string of 48 bits, one per random plane, and keeps
the strings sorted.  Vectors that share a prefix with a query are one stretch of
the array.  All trees are searched at the longest prefix first and ascend
together, one bit at a time, until their stretches hold ``visits`` times as many
entries as there are vectors; the vectors found are then ranked exactly.

Nearness is the inner product.  One more dimension gives all vectors of a block
the same length, which makes the largest product the smallest angle.

Vectors are indexed in blocks, and blocks of queries meet each of them in a task
of their own, so no task or broadcast grows with the data.  ``visits`` is a
ratio: recall doesn't depend on the number of vectors.  Vectors spread evenly in
64 dimensions have no near neighbours to speak of, and need the high default.

Defined cases: vectors that are null, zero or hold null or non-finite components
take no part, nor do those of another length than the query; equal products
go by vec_id; a query's own row is no neighbour, other rows with its id are not
either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.vectors import matrix, usable
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, tables

TREES, BITS = 32, 48
BLOCK, QUERY_BLOCK = 8192, 2048


class PrefixForest:
    """Sorted hash strings of a block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 42):
        sizes = np.linalg.norm(vectors, axis=1)
        top = sizes.max()
        extra = np.sqrt(np.maximum(0, 1 - (sizes / top) ** 2))
        self._planes = np.random.default_rng(seed).standard_normal(
            (TREES, BITS, vectors.shape[1] + 1))
        keys = self._hash(np.column_stack([vectors / top, extra]))
        self._order = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, self._order, axis=1)

    def _hash(self, points: np.ndarray) -> np.ndarray:
        out = np.zeros((TREES, len(points)), np.uint64)
        for tree, planes in enumerate(self._planes):
            for bit in (points @ planes.T > 0).T:
                out[tree] = out[tree] << np.uint64(1) | bit.astype(np.uint64)
        return out

    def candidates(self, queries: np.ndarray, visits: float):
        """Yield the rows found for each query."""
        keys = self._hash(np.column_stack([queries, np.zeros(len(queries))]))
        low = np.zeros((TREES, len(queries)), np.int64)
        high, open_ = low.copy(), np.arange(len(queries))
        for free in range(BITS + 1):  # bits below the prefix
            first = keys[:, open_] >> np.uint64(free) << np.uint64(free)
            last = first + np.uint64((1 << free) - 1)
            for tree in range(TREES):
                low[tree, open_] = np.searchsorted(self._keys[tree], first[tree], "left")
                high[tree, open_] = np.searchsorted(self._keys[tree], last[tree], "right")
            held = (high - low)[:, open_].sum(axis=0)
            open_ = open_[held < visits * self._keys.shape[1]]
            if not len(open_):
                break
        for q in range(len(queries)):
            found = np.zeros(self._keys.shape[1], bool)
            for tree in range(TREES):
                found[self._order[tree, low[tree, q]:high[tree, q]]] = True
            yield np.flatnonzero(found)


def _search(group: pa.Table, k: int, visits: float) -> pa.Table:
    asks = group["query"].to_numpy(zero_copy_only=False)
    names, vectors = group["vec_id"].to_numpy(), matrix(group, "embedding")
    rows, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
    out = [[], [], []]
    if len(rows) and len(queries):
        stored, ids = vectors[rows], names[rows]
        for q, at in zip(queries, PrefixForest(stored).candidates(vectors[queries], visits)):
            at = at[ids[at] != names[q]]
            score = (stored[at] * vectors[q]).sum(axis=1)
            best = np.lexsort((ids[at], -score))[:k]
            for column, values in zip(out, (np.full(len(best), names[q]), ids[at][best],
                                            score[best])):
                column.append(values)
    return pa.table({name: pa.array(np.concatenate(x) if x else [], kind) for name, x, kind in zip(
        ("query_id", "vec_id", "score"), out, (pa.int64(), pa.int64(), pa.float64()))})


def nearest(vectors: DataFrame, queries: DataFrame, path: str, k: int = 20,
            visits: float = 0.8) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each of ``queries`` (both vec_id,
    embedding): query_id, rank, vec_id, score."""
    ready = lambda df, name: stage(df.where(usable("embedding") & F.col("vec_id").isNotNull())
                                   .select("vec_id", "embedding",
                                           F.size("embedding").alias("size")), f"{path}/{name}")
    stored, asked = ready(vectors, "vectors"), ready(queries, "queries")
    blocks = max(1, -(-stored.count() // BLOCK))
    turns = max(1, -(-asked.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    both = stored.select("*", F.lit(False).alias("query"), dealt(blocks).alias("i"),
                         every(turns).alias("j")).unionByName(
        asked.select("*", F.lit(True).alias("query"), every(blocks).alias("i"),
                     dealt(turns).alias("j")))

    def search(group: pa.Table) -> pa.Table:
        return _search(group, k, visits)

    found = both.groupBy("size", "i", "j").applyInArrow(
        search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    vectors = tables(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), new_run_dir(spark, "vector-search"))
