"""Merkle manifests: one digest for a whole table, and a proof for every row.

Rows are the leaves.  Inside each tree (one per language, say) every
``fan_out`` consecutive nodes, called a run here, are hashed into their parent,
until one node remains, the subroot.  The subroots form one more tree in the
same way, whose last node is the root.  A row's proof holds its siblings and
those of all its ancestors; hashing the row with them must give the root again.

Proofs are put together by pointer jumping.  A node starts with one step, its
own siblings, and a pointer to its parent.  Each round joins the nodes with the
nodes they point to, appends the steps found there and takes over the pointer,
so the distance to the ancestor doubles until every pointer has passed the
root.  The rows of one run share everything above it, so they are attached last.

Many nodes come to point at few ancestors.  Joins therefore also use a block
number: an ancestor is repeated once for each block of ``BLOCK_ROWS`` rows below
it, and no join key ever gets more than one block of nodes.

Trees are ordered by name, null first; a tree's rows by the order columns, null
first, then by leaf.  Rows may repeat: each is a leaf of its own.  A single row
is its own subroot, a single tree's subroot is the root, and an empty table
gives no proofs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, tables

#: Rows below an ancestor that one copy of it serves in a join.
BLOCK_ROWS = 1 << 15
_PART_BITS = 33  # monotonically_increasing_id keeps the partition above these bits
_STEPS = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its size in bytes, ':' and its text, or '-' for null."""
    def field(value):
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                          F.lit("-"))
    return digest(*[field(v) for v in values])


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def _siblings(kids: Column, at: Column) -> Column:
    """What stands left and right of one node of a run, digests joined."""
    def joined(start, size):
        return F.array_join(F.transform(F.slice(kids, start, size), lambda k: k["digest"]), "")
    return F.struct(joined(F.lit(1), at).alias("left"),
                    joined(at + 2, F.size(kids) - at - 1).alias("right"))


def _running_total(rows: DataFrame, name: str) -> DataFrame:
    """For each partition of a sorted table, the rows counted in earlier ones."""
    counts = rows.groupBy("part").agg(F.sum("n").alias("n"))
    return counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias(name))


def _number_rows(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """Give every leaf its place among all (``first``) and in its tree (``pos``), and
    its tree's number and size, from one range-partitioned sort and small counts."""
    keys = ["tree", *order, "leaf"]
    rows = stage(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .withColumn("at", F.monotonically_increasing_id()), path).withColumn(
        "part", F.shiftright("at", _PART_BITS))
    # One row per tree and partition that it touches.
    stretches = rows.groupBy("tree", "part").agg(F.min("at").alias("begin"),
                                                 F.count(F.lit(1)).alias("n"))
    in_part = F.col("begin").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    stretches = stretches.join(_running_total(stretches, "offset"), "part").select(
        F.col("tree").alias("name"), "part", "begin", "n", (in_part + F.col("offset")).alias("first"))
    trees = stretches.groupBy("name").agg(
        F.sum("n").alias("size"), F.min("first").alias("tree_first"), F.min("part").alias("part"))
    earlier = _running_total(trees.select("part", F.lit(1).alias("n")), "earlier")
    by_place = Window.partitionBy("part").orderBy("tree_first")
    trees = trees.join(earlier, "part").select(
        F.col("name").alias("tree"), "size", "tree_first",
        (F.row_number().over(by_place) - 1 + F.col("earlier")).alias("tree_no"))
    places = stretches.join(trees, F.col("name").eqNullSafe(F.col("tree"))).drop("tree", "n")
    return rows.join(places.withColumnRenamed("part", "in_part"),
                     (F.col("part") == F.col("in_part")) & F.col("tree").eqNullSafe(F.col("name"))
                     ).withColumn("first", F.col("first") + F.col("at") - F.col("begin")).select(
        "row", "leaf", "tree_no", "size", "first", (F.col("first") - F.col("tree_first")).alias("pos"))


def _hash_runs(nodes: DataFrame, level: int, fan_out: int) -> DataFrame:
    """The parents, at ``level``, of all nodes that aren't alone in their tree."""
    kid = F.struct("pos", "digest", "level", "first", "last")
    runs = nodes.where("size > 1").groupBy(
        "tree_no", F.floor(F.col("pos") / fan_out).alias("up")).agg(
        F.array_sort(F.collect_list(kid)).alias("kids"),
        F.ceil(F.first("size") / fan_out).alias("size"))
    return runs.select("tree_no", F.col("up").alias("pos"), "size", F.lit(level).alias("level"),
                       F.array_min("kids.first").alias("first"),
                       F.array_max("kids.last").alias("last"),
                       digest(F.array_join("kids.digest", "")).alias("digest"), "kids")


def _build(nodes: DataFrame, level: int, largest: int, path: str, fan_out: int
           ) -> tuple[list[DataFrame], int]:
    """Hash runs level by level until every tree has one node left."""
    levels = []
    while largest > 1:
        level += 1
        nodes = stage(_hash_runs(nodes, level, fan_out), f"{path}/{level}")
        levels.append(nodes)
        largest = -(-largest // fan_out)
    return levels, level


def _first_steps(levels: list[DataFrame], names_subroots: bool) -> list[DataFrame]:
    """Every child of the given runs with its siblings and a pointer to its parent."""
    hops = [runs.select("level", "first", "kids", F.posexplode("kids").alias("at", "kid"))
            for runs in levels]
    return [h.select(F.col("kid.level").alias("level"), F.col("kid.first").alias("first"),
                     F.col("kid.last").alias("last"), F.col("level").alias("up_level"),
                     F.col("first").alias("up_first"),
                     F.array(_siblings(F.col("kids"), F.col("at"))).alias("steps"),
                     (F.col("kid.digest") if names_subroots and i == 0 else
                      F.lit(None).cast("string")).alias("subroot")) for i, h in enumerate(hops)]


def _jump(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Append to every node the steps of the ancestor that it points to."""
    def block(name):
        return F.floor(F.col(name) / block_rows)
    above = nodes.select(
        F.col("level").alias("up_level"), F.col("first").alias("up_first"),
        F.explode(F.sequence(block("first"), block("last"))).alias("block"),
        F.col("up_level").alias("next_level"), F.col("up_first").alias("next_first"),
        F.col("steps").alias("more"), F.col("subroot").alias("above_subroot"))
    return nodes.withColumn("block", block("first")).join(
        above, ["up_level", "up_first", "block"], "left").select(
        "level", "first", "last", F.col("next_level").alias("up_level"),
        F.col("next_first").alias("up_first"),
        F.concat("steps", F.coalesce("more", F.array().cast(_STEPS))).alias("steps"),
        F.coalesce("subroot", "above_subroot").alias("subroot"))


def prove_rows(leaves: DataFrame, path: str, order: list[str], fan_out: int = 8,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hash the leaves into one root and return every leaf's proof.

    ``leaves`` has ``tree`` (the name of the leaf's tree), ``leaf`` (its digest),
    the columns of ``order``, and ``row``, a struct that is passed on.  Returns row,
    leaf, subroot, root and steps, from the leaf up.  Levels are kept under ``path``.
    """
    numbered = stage(_number_rows(leaves, order, f"{path}/ordered"), f"{path}/leaves")
    largest, trees = numbered.agg(F.max("size"), F.max("tree_no") + 1).first()
    if not trees:
        return numbered.select("row", "leaf", F.col("leaf").alias("subroot"),
                               F.col("leaf").alias("root"), F.array().cast(_STEPS).alias("steps"))
    # The rows of a run stay with it, so that they are grouped once.
    kids = F.array_sort(F.collect_list(F.struct("pos", F.col("leaf").alias("digest"), "first", "row")),
                        lambda a, b: (a["pos"] - b["pos"]).cast("int"))
    runs = numbered.groupBy("tree_no", F.floor(F.col("pos") / fan_out).alias("up")).agg(
        kids.alias("kids"), F.first("size").alias("rows"))
    runs = stage(runs.select(
        "tree_no", F.col("up").alias("pos"), F.ceil(F.col("rows") / fan_out).alias("size"),
        F.lit(1).alias("level"), F.array_min("kids.first").alias("first"),
        F.array_max("kids.first").alias("last"),
        F.when(F.col("rows") == 1, F.col("kids")[0]["digest"])
        .otherwise(digest(F.array_join("kids.digest", ""))).alias("digest"),
        "kids", (F.col("rows") > 1).alias("hashed")), f"{path}/1")
    nodes = runs.drop("kids", "hashed")
    below, top = _build(nodes, 1, -(-largest // fan_out), path, fan_out)
    tops = reduce(DataFrame.unionByName, [level.where("size = 1").select(
        F.lit(0).alias("tree_no"), F.col("tree_no").alias("pos"), F.lit(trees).alias("size"),
        "level", "first", "last", "digest") for level in [nodes, *below]])
    above, highest = _build(tops, top, trees, path, fan_out)
    root = F.lit((above[-1] if above else tops).select("digest").first()[0])

    paths = _first_steps(above, True) + _first_steps(below, False)
    proofs = runs.select("kids", "hashed", "level", "first")
    if paths:
        jumps, distance = reduce(DataFrame.unionByName, paths), 1
        while distance < highest - 1:
            distance *= 2
            jumps = stage(_jump(jumps, block_rows), f"{path}/distance-{distance}")
        proofs = proofs.join(jumps.select("level", "first", "steps", "subroot"),
                             ["level", "first"], "left")
    else:
        proofs = proofs.select("*", F.lit(None).cast(_STEPS).alias("steps"),
                               F.lit(None).cast("string").alias("subroot"))
    no_steps = F.array().cast(_STEPS)
    own = F.when(F.col("hashed"), F.array(_siblings(F.col("kids"), F.col("at")))).otherwise(no_steps)
    return proofs.select("*", F.posexplode("kids").alias("at", "kid")).select(
        "kid.row", F.col("kid.digest").alias("leaf"), F.coalesce("subroot", root).alias("subroot"),
        root.alias("root"), F.concat(own, F.coalesce("steps", no_steps)).alias("steps"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents by language, tried out on altered copies.

    The text of every third document (by the checksum of its id) is put in lower
    case before its proof is checked, so ``verified`` must be false exactly where
    that changed the text.
    """
    docs, path = tables(spark, data_dir, "documents"), new_run_dir(spark, "manifest")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = stage(docs.select(
        F.col("lang").alias("tree"), "doc_id", row_digest(*fields, F.col("text")).alias("leaf"),
        F.struct("doc_id", F.when(altered, row_digest(*fields, _lower_ascii(F.col("text"))))
                 .alias("altered")).alias("row")), f"{path}/digests")
    proofs = prove_rows(leaves, path, ["doc_id"])
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    checked = fold(F.coalesce("row.altered", "leaf"), F.col("steps"))
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        checked.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
