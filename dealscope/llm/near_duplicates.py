"""Near-duplicate documents by an LSH forest of MinHash signatures.

Two documents are linked when the sets of their word shingles have a Jaccard
similarity of at least ``similarity``; linked documents form groups.

1. One pass over the texts gives each document its shingle set's size, a
   fingerprint of the set, a MinHash signature, and a *sketch*: the last two bits
   of each of its values.  Documents with equal sets are one *node* from here on,
   however many copies there are.
2. The signature is cut into ``TREES`` keys of ``DEPTH`` values.  Each key sorts
   all nodes in an order of its own; nodes whose keys agree in a long prefix
   stand side by side.  A node is compared with its next neighbours that share
   at least ``MIN_PREFIX`` values; where a region is crowded, all but the
   nearest must share more than the crowd does, so the depth adapts to the
   region and the number of pairs stays linear in the number of nodes.  Sketches
   travel with the keys: where they are too different for a link, by a margin of
   more than four standard errors, no pair is formed.
3. Pairs are confirmed on their full sets.
4. Connected components of the confirmed links are groups so far.
5. Step 2 leaves out pairs in crowded regions and across the borders of tasks.
   Nodes there are joined on the rarest shingles of their sets.  Only shingles that
   several groups have in common count, and a pair is formed only where enough of
   them are left in both sets for the similarity: so no pair that can be linked is
   lost, and a set with many shingles of its own meets few members of a crowd.
   Pairs whose signatures are too different, by the same margin, are left out, the
   others are confirmed as in step 3, and their links merge groups.

Defined cases: words are runs of non-blank bytes, A-Z in lower case; a text
with fewer words than a shingle is one shingle; a text without words, or null,
has an empty set and is alone; a null doc_id can belong to a group but never
names one; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.words import hash_runs, hash_sequences, mix, text_slices, word_runs
from dealscope.operators.graph import connected_components
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, tables

TREES, DEPTH = 16, 8
#: Values that neighbours must share.  At similarity 0.8 an order misses a pair with
#: probability 1 - 0.8**3, and all sixteen do with probability 0.00001.
MIN_PREFIX = 3
#: A node meets its next ``CLOSE`` neighbours in every order, and up to ``NEIGHBOURS``
#: of them as long as they share more values than the last of these does.
CLOSE, NEIGHBOURS = 4, 12
#: Shingles that a Python worker hands to Spark at once.
SHINGLES_AT_ONCE = 1 << 18
_ODD = mix(np.arange(1, TREES * DEPTH + 1)).astype(np.uint32) | np.uint32(1)
_ADD = mix(np.arange(1001, TREES * DEPTH + 1001)).astype(np.uint32)


def _least_share(similarity: float, by_chance: float = 0.0) -> float:
    """The share of values in which the signatures of a link agree, less a margin of 4.2
    standard errors; different values agree ``by_chance`` with that probability."""
    share = similarity + (1 - similarity) * by_chance
    return share - 4.2 * (share * (1 - share) / (TREES * DEPTH)) ** 0.5


def shingle_sets(column: pa.Array, words: int):
    """Yield (first row, offsets, hashes): each text's distinct shingles, ascending."""
    for row, offsets, data in text_slices(column):
        starts, ends, first = word_runs(data, offsets)
        hashes, rows = hash_runs(data, starts, ends), len(offsets) - 1
        counts = np.diff(first)
        found = hash_sequences(hashes, words)
        owner = np.repeat(np.arange(rows), counts)
        whole = owner[:len(found)] == owner[words - 1:] if len(found) else np.zeros(0, bool)
        found, owner = found[whole], owner[:len(found)][whole]
        for k in np.flatnonzero((counts > 0) & (counts < words)):
            short = hash_sequences(hashes[first[k]:first[k + 1]], int(counts[k]))
            found, owner = np.append(found, short), np.append(owner, k)
        # The text's number in the slice leads, so that one sort serves all texts;
        # 48 bits are left to the hash.
        keys = np.unique((owner.astype(np.uint64) << np.uint64(48)) | (found >> np.uint64(16)))
        owner = (keys >> np.uint64(48)).astype(np.int64)
        yield row, np.searchsorted(owner, np.arange(rows + 1)), mix(keys << np.uint64(16))


def _signatures(batches, words: int):
    for batch in batches:
        for row, offsets, hashes in shingle_sets(batch.column(1), words):
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            starts = offsets[:-1][full]
            values = np.empty((len(full), TREES * DEPTH), ">u4")
            sets = np.zeros(len(sizes), np.uint64)
            if len(full):
                low = hashes.astype(np.uint32)
                for k in range(TREES * DEPTH):
                    mixed = low * _ODD[k] + _ADD[k]
                    mixed ^= mixed >> np.uint32(15)
                    mixed *= np.uint32(0x2C1B3C6D)
                    values[:, k] = np.minimum.reduceat(mixed, starts)
                sets[full] = mix(np.add.reduceat(mix(hashes), starts)
                                 + sizes[full].astype(np.uint64))
            signatures, sketches = np.full((2, len(sizes)), None, object)
            signatures[full] = [v.tobytes() for v in values]
            sketches[full] = [v.tobytes() for v in np.packbits(
                np.concatenate([values & 1, values >> 1 & 1], axis=1).astype(bool), axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sizes)), pa.array(sizes, pa.int64()),
                 pa.array(sets.view(np.int64), mask=sizes == 0),
                 pa.array(signatures, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "node", "signature", "sketch"])


def _agreement(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The share of values in which sketches agree: one half holds the last bit of every
    value, the other half the bit before."""
    last, other = np.split(x ^ y, 2, axis=1)
    return 1 - np.bitwise_count(last | other).sum(axis=1) / (TREES * DEPTH)


def _neighbours(batches, least: float = 0.0):
    """Pairs of nodes that stand near each other in a sorted order, and whose sketches
    agree in a share ``least`` of their values (0: there are no sketches).

    A node paired with itself may have alike nodes that it was not compared with:
    its region is crowded, or may go on in another task.
    """
    tail, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        tree = batch.column(0).to_numpy()
        keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(-1, DEPTH)
        nodes = batch.column(2).to_numpy()
        sketches = (np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64)
                    .reshape(len(nodes), -1) if least else np.zeros((len(nodes), 0), np.uint64))
        fresh = 0
        if tail is not None:
            fresh = len(tail[2])
            tree, keys, nodes, sketches = (
                np.concatenate([t, x]) for t, x in zip(tail, (tree, keys, nodes, sketches)))
        shared = {}
        for step in range(1, NEIGHBOURS + 1):
            same = (keys[:-step] == keys[step:]) & (tree[:-step] == tree[step:])[:, None]
            shared[step] = np.zeros(len(nodes), int)
            shared[step][:len(same)] = np.cumprod(same, axis=1).sum(axis=1)
        for step in range(1, NEIGHBOURS + 1):
            near = shared[step] >= MIN_PREFIX
            if step > CLOSE:
                near &= shared[step] > shared[NEIGHBOURS]
            i = np.flatnonzero(near)
            i = i[i + step >= fresh]  # earlier pairs were found with the batch before
            i = i[_agreement(sketches[i], sketches[i + step]) >= least]
            yield _pairs(nodes[i], nodes[i + step])
        # A region is crowded where the last neighbour still belongs to it.
        last = np.flatnonzero(shared[NEIGHBOURS] >= MIN_PREFIX)
        steps = np.zeros(len(nodes) + 1, int)
        steps[last] += 1
        np.subtract.at(steps, last + NEIGHBOURS + 1, 1)
        open_ended = np.cumsum(steps[:-1]) > 0
        if seen < NEIGHBOURS:
            open_ended[:NEIGHBOURS] |= _same_region(tree, keys, 0)[:NEIGHBOURS]
        yield _pairs(nodes[open_ended], nodes[open_ended])
        seen += batch.num_rows
        tail = tuple(x[-NEIGHBOURS:] for x in (tree, keys, nodes, sketches))
    if tail is not None:
        open_ended = tail[2][_same_region(tail[0], tail[1], -1)]
        yield _pairs(open_ended, open_ended)


def _same_region(tree: np.ndarray, keys: np.ndarray, row: int) -> np.ndarray:
    return (tree == tree[row]) & (keys[:, :MIN_PREFIX] == keys[row, :MIN_PREFIX]).all(axis=1)


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _alike(batches, least: float):
    """Pairs of signatures that agree in a share ``least`` of their values."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), ">u4")
                .reshape(batch.num_rows, -1) for c in (2, 3))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))


def _sets(batches, words: int):
    for batch in batches:
        for row, offsets, hashes in shingle_sets(batch.column(1), words):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(offsets) - 1),
                 pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])],
                          pa.binary())], ["node", "shingles"])


def _shingles(batches):
    """A row for each shingle of each set."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(2)).to_numpy() // 8
        part = np.cumsum(sizes) // SHINGLES_AT_ONCE
        for k in np.unique(part):
            rows = np.flatnonzero(part == k)
            shingles = b"".join(batch.column(2).take(pa.array(rows)).to_pylist())
            row = np.repeat(rows, sizes[rows])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(shingles, np.int64)), batch.column(0).take(pa.array(row)),
                 batch.column(1).take(pa.array(row)), pa.array(sizes[row], pa.int64())],
                ["shingle", "node", "component", "size"])


def _linked(batches, similarity: float):
    """Pairs whose full sets reach the similarity."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both >= similarity * (len(x) + len(y) - both) - 1e-9)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Each pair (a, b) with ``column`` of both its nodes."""
    return (pairs.join(values.select(F.col("node").alias("a"), F.col(column).alias("x")), "a")
            .join(values.select(F.col("node").alias("b"), F.col(column).alias("y")), "b")
            .select("a", "b", "x", "y"))


def _pairs_between_groups(sets: DataFrame, path: str, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``sets`` (node, component, shingles) that may be linked although
    their components differ.

    All sets list their shingles in one order, rare ones first.  Two sets have nothing
    in common before their first common shingle, so what is left of both from there on
    limits their intersection.  Shingles of one component are in no intersection.
    """
    shingles = stage(sets.mapInArrow(
        _shingles, "shingle long, node long, component long, size long"), f"{path}/shingles")
    common = stage(shingles.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
        F.max("component").alias("high")).where("low < high").select("shingle", "n"),
        f"{path}/common")
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), F.desc("shingle")))
    rarest = stage(shingles.join(common, "shingle").withColumn("left", left).where(
        F.col("left") >= similarity * F.col("size") - 1e-6).drop("n"), f"{path}/rarest")
    # An intersection is at least this share of both sizes together.
    share = similarity / (1 + similarity)
    small = rarest.where(F.col("left") >= 2 * share * F.col("size") - 1e-6).alias("s")
    large = rarest.alias("l")
    return small.join(large, (F.col("s.shingle") == F.col("l.shingle"))
                      & (F.struct("s.size", "s.node") < F.struct("l.size", "l.node"))
                      & (F.least("s.left", "l.left")
                         >= share * (F.col("s.size") + F.col("l.size")) - 1e-6)
                      & (F.col("s.component") != F.col("l.component"))).select(
        F.least("s.node", "l.node").alias("a"), F.greatest("s.node", "l.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, path: str, words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id, text).

    One row per document: doc_id, n_shingles, component_id (the smallest doc_id
    of its group) and kept (whether it is that document).  Intermediate tables
    go to ``path``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage(docs.mapInArrow(
        partial(_signatures, words=words),
        "doc_id long, n_shingles long, node long, signature binary, sketch binary"),
        f"{path}/signatures")
    nodes = stage(signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("signature").alias("signature"),
        F.min("sketch").alias("sketch")), f"{path}/nodes")
    keys = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.substring("signature", t * (DEPTH * 4) + 1, F.lit(DEPTH * 4))
        .alias("key")))
    # The node itself ends the sort key, so a crowd of equal keys spreads over tasks.
    near = stage(nodes.select(F.inline(keys), "node", "sketch")
                 .repartitionByRange("tree", "key", "node")
                 .sortWithinPartitions("tree", "key", "node")
                 .mapInArrow(partial(_neighbours, least=_least_share(similarity, by_chance=1 / 4)),
                             "a long, b long").distinct(), f"{path}/pairs")
    likely, crowd = near.where("a < b"), near.where("a = b").select(F.col("a").alias("node"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        return stage(_with_both(pairs, sets, "shingles").mapInArrow(
            partial(_linked, similarity=similarity), "a long, b long"), f"{path}/{name}")

    wanted = likely.select(F.explode(F.array("a", "b")).alias("node")).union(crowd).distinct().join(
        nodes.select("node", F.col("first_id").alias("doc_id")), "node")
    sets = stage(docs.join(wanted, "doc_id").select("node", "text").mapInArrow(
        partial(_sets, words=words), "node long, shingles binary"), f"{path}/sets")
    found = connected_components(linked(likely, "links").select(
        F.col("a").alias("u"), F.col("b").alias("v")))
    grouped = stage(nodes.select("node", "first_id").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node")), f"{path}/components")

    crowded = stage(crowd.join(grouped, "node").join(sets, "node").select(
        "node", "component", "shingles"), f"{path}/crowded")
    more_likely = stage(_with_both(
        _pairs_between_groups(crowded, path, similarity), nodes, "signature").mapInArrow(
            partial(_alike, least=_least_share(similarity)), "a long, b long"), f"{path}/more_likely")
    missed = linked(more_likely, "more_links")
    merged = connected_components(_with_both(missed, grouped, "component").select(
        F.col("x").alias("u"), F.col("y").alias("v"))).select(
            F.col("node").alias("component"), F.col("component").alias("whole"))
    grouped = grouped.join(merged, "component", "left").select(
        "node", "first_id", F.coalesce("whole", "component").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Written first: only then can Spark split the join below at a set with many copies.
    groups = stage(grouped.join(names, "component").select("node", "component_id"),
                   f"{path}/groups")
    component = F.coalesce("component_id", "doc_id")
    return signed.drop("signature", "sketch").join(groups, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles."""
    return near_duplicates(tables(spark, data_dir, "documents"),
                           new_run_dir(spark, "near-duplicates"), words=4)
