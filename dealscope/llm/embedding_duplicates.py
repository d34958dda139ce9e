"""Near-duplicate embeddings by products of quantised tiles.

Vectors with equal labels are dealt into blocks, and every pair of blocks is one
tile for one task.  Unit vectors are rounded to 8-bit integers with a scale of
their own.  The rounding error's length is known for each vector, so the product
of two rounded vectors bounds their cosine from both sides.  Pairs whose upper
bound misses the threshold are no links, those whose lower bound reaches it are,
and only the pairs between are computed again in double precision.

A tile returns one row per linked vector, with its number of links and the
smallest vector that links lead to inside the tile, never a row per pair.

Defined cases: vectors with a null label, or that are null, zero or hold null or
non-finite components, are alone; vectors of different lengths aren't compared;
equal vectors are links of each other; repeated ids stay separate vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.vectors import in_tiles, matrix, usable
from dealscope.operators.graph import connected_components
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, tables

BLOCK = 2048


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each vector, and a bound on its rounding error."""
    scale = np.abs(units).max(axis=1, keepdims=True) / 127
    whole = np.rint(units / scale).astype(np.int8)
    return whole, scale, np.linalg.norm(units - whole * scale, axis=1, keepdims=True) + 1e-12


def links_between(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which vectors of ``x`` and ``y`` have a cosine of at least ``threshold``."""
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    (a, sa, ea), (b, sb, eb) = quantise(x), quantise(y)
    # Sums of products of 8-bit integers are exact in single precision below 2**24,
    # that is for up to a thousand dimensions; longer vectors need double.
    kind = np.float32 if x.shape[1] <= 1000 else np.float64
    near = (a.astype(kind) @ b.astype(kind).T) * (sa @ sb.T)
    error = ea + (1 + ea) * eb.T + 1e-9
    links = near - error >= threshold
    i, j = np.nonzero((near + error >= threshold) & ~links)
    for k in range(0, len(i), 1 << 16):
        part = slice(k, k + (1 << 16))
        links[i[part], j[part]] = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= threshold
    return links


def _roots(links: np.ndarray, left: np.ndarray, right: np.ndarray):
    """The smallest name that each row and column reaches through links."""
    left, right, last = left.copy(), right.copy(), np.iinfo(np.int64).max
    while True:
        new = np.minimum(right, np.where(links, left[:, None], last).min(axis=0, initial=last))
        far = np.minimum(left, np.where(links, new[None], last).min(axis=1, initial=last))
        if (new == right).all() and (far == left).all():
            return left, right
        left, right = far, new


def _tile(group: pa.Table, threshold: float) -> pa.Table:
    i, block = group["i"][0].as_py(), group["block"].to_numpy()
    same = i == group["j"][0].as_py()
    names, vectors = group["node"].to_numpy(), matrix(group, "embedding")
    a = block == i
    b = a if same else ~a
    links = links_between(vectors[a], vectors[b], threshold)
    if same:
        np.fill_diagonal(links, False)
    rows, columns = links.any(axis=1), links.any(axis=0)
    few = links[rows][:, columns]
    left, right = names[a][rows], names[b][columns]
    first, second = _roots(few, left, right)
    if same:
        right, second = right[:0], second[:0]
    return pa.table({"node": np.concatenate([left, right]),
                     "n": np.concatenate([few.sum(axis=1), few.sum(axis=0)[:len(right)]]),
                     "root": np.concatenate([first, second])})


def near_duplicate_vectors(vectors: DataFrame, path: str, threshold: float = 0.93) -> DataFrame:
    """Links among ``vectors`` (vec_id, embedding, label): vec_id, n_links,
    component_id (the smallest vec_id that links lead to) and kept."""
    rows = stage(vectors.select("vec_id", "embedding", "label").withColumn(
        "node", F.monotonically_increasing_id()), f"{path}/vectors")
    good = rows.where(usable("embedding") & F.col("label").isNotNull()).withColumn(
        "size", F.size("embedding"))
    counts = stage(good.groupBy("label", "size").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), f"{path}/blocks")
    dealt = good.join(counts, ["label", "size"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def tile(group: pa.Table) -> pa.Table:
        return _tile(group, threshold)

    found = stage(in_tiles(dealt, F.col("blocks")).groupBy("label", "size", "i", "j").applyInArrow(
        tile, "node long, n long, root long"), f"{path}/links")
    groups = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    linked = (rows.select("vec_id", "node")
              .join(found.groupBy("node").agg(F.sum("n").alias("n_links")), "node", "left")
              .join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    names = stage(linked.groupBy("component").agg(F.min("vec_id").alias("component_id")),
                  f"{path}/names")
    return linked.join(names, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.93."""
    return near_duplicate_vectors(tables(spark, data_dir, "embeddings"),
                                  new_run_dir(spark, "embedding-duplicates"))
