"""Merkle manifests against a plain version that hashes lists."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dealscope.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes, fan_out):
    """(last node, steps of every first node) of one tree."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, rows = [], []
        for start in range(0, len(nodes), fan_out):
            run = nodes[start:start + fan_out]
            for k, leaves in enumerate(below[start:start + fan_out]):
                for i in leaves:
                    steps[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            parents.append(sha("".join(run)))
            rows.append(sum(below[start:start + fan_out], []))
        nodes, below = parents, rows
    return nodes[0], steps


def plain_manifest(rows, fan_out):
    trees = defaultdict(list)
    for tree, number, leaf in rows:
        trees[tree].append(((number is not None, number), leaf))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = [plain_tree([leaf for _, leaf in sorted(trees[t])], fan_out) for t in names]
    root, above = plain_tree([subroot for subroot, _ in built], fan_out)
    return sorted((leaf, subroot, root, tuple(own + up))
                  for t, (subroot, steps), up in zip(names, built, above)
                  for (_, leaf), own in zip(sorted(trees[t]), steps))


@pytest.mark.parametrize("sizes,fan_out", [
    ({"en": 70, "de": 1, None: 9, "Zz": 8}, 8), ({"en": 1}, 8), ({None: 30}, 3),
    ({f"t{i:02}": i % 4 + 1 for i in range(20)}, 2)])
def test_proofs_match_a_plain_tree(spark, tmp_path, sizes, fan_out):
    rows = [(tree, i, sha(f"{tree}-{i}")) for tree, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, number long, leaf string").withColumn(
        "row", F.struct("number"))
    # Blocks of four rows put most ancestors into several join keys.
    got = manifest.prove_rows(leaves.repartition(5), str(tmp_path), ["number"], fan_out, block_rows=4)
    proofs = sorted((r.leaf, r.subroot, r.root, tuple(tuple(s) for s in r.steps))
                    for r in got.collect())
    assert proofs == plain_manifest(rows, fan_out)
    assert got.where(manifest.fold(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0
    other = manifest.fold(F.sha2("leaf", 256), F.col("steps"))
    assert got.where(other == F.col("root")).count() == 0


def test_repeated_rows_null_numbers_and_empty_tables(spark, tmp_path):
    rows = [("en", None, sha("a")), ("en", None, sha("b")), ("en", 1, sha("a")), ("en", 1, sha("a"))]
    leaves = spark.createDataFrame(rows, "tree string, number long, leaf string").withColumn(
        "row", F.struct("number"))
    got = manifest.prove_rows(leaves, f"{tmp_path}/some", ["number"]).collect()
    assert len(got) == 4 and len({r.root for r in got}) == 1
    assert got[0].root == sha("".join([*sorted([sha("a"), sha("b")]), sha("a"), sha("a")]))
    assert manifest.prove_rows(leaves.limit(0), f"{tmp_path}/none", ["number"]).collect() == []


def test_row_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(1, None, "é"), (None, "-", "")], "a int, b string, c string")
    got = [r[0] for r in df.select(manifest.row_digest(*map(F.col, "abc"))).collect()]
    assert got == [sha("1:1-2:é"), sha("-1:-0:")]
