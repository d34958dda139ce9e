"""Connected components against a union-find brute force, and title clusters."""

import random

from pyspark.sql import functions as F

from dealscope.operators import graph
from dealscope.operators.aggregates import read_deals
from tests.conftest import data_dir


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(300):03d}", f"n{rng.randrange(300):03d}") for _ in range(260)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]  # a long chain
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    want = _union_find(edges)
    assert got == {k: v for k, v in want.items()}


def test_brand_components_brute_force(spark):
    deals = read_deals(spark, data_dir("odd"))
    pairs = {(r.brand, r.title) for r in deals.where(F.col("brand") != "").collect()}
    edges = [("b" + b, "t" + t) for b, t in pairs]
    uf = _union_find(edges)
    members = {}
    for b, _ in pairs:
        members.setdefault(uf["b" + b], set()).add(b)
    want = {}
    for group in members.values():
        first = min(group, key=lambda s: s.encode())
        for b in group:
            want[b] = (first, len(group))
    got = {r.brand: (r.component, r.component_size)
           for r in graph.brand_title_components(deals).collect()}
    assert got == want


def test_title_clusters(spark):
    # Made-up title variants.
    titles = [("Halvora Wireless Headphones",), ("Halvora Wireless Headphones ™",),
              ("  halvora  wireless headphones ",), ('Acme 55" TV M1',), ("Acme 55-Inch TV M1",),
              ('Acme 55" TV M2',), ("Halvora Wireless Headphones",)]
    df = spark.createDataFrame(titles, "title string")
    got = {r.title: (r.cluster_key, r.cluster_titles) for r in graph.near_duplicate_titles(df).collect()}
    assert got["Halvora Wireless Headphones"] == ("halvora wireless headphones", 3)
    assert got['Acme 55" TV M1'] == ("acme 55 in tv m1", 2)
    assert got['Acme 55" TV M2'][1] == 1
    canon = {r.title: r.canonical_title for r in graph.near_duplicate_titles(df).collect()}
    assert canon["  halvora  wireless headphones "] == "Halvora Wireless Headphones"


def test_title_keys_keep_letters_of_every_script(spark):
    # Made-up titles.
    titles = [("Ōkura TV",), ("Kura TV",), ("テレビ",), ("电视",), ("ŌKURA  tv",)]
    got = {r.title: r.cluster_titles for r in graph.near_duplicate_titles(
        spark.createDataFrame(titles, "title string")).collect()}
    assert got == {"Ōkura TV": 2, "ŌKURA  tv": 2, "Kura TV": 1, "テレビ": 1, "电视": 1}


def test_reworded_titles_join_their_cluster(spark):
    # Made-up titles: the first three name one product, the others differ in maker, size or kind.
    same = ["Halvora Wireless Over Ear Headphones", "Halvora Over-Ear Headphones, Wireless",
            "Halvora Wireless Over Ear Headphones Black"]
    apart = ["Miix Wireless Over Ear Headphones", 'Acme 55" QLED Google TV', 'Acme 65" QLED Google TV',
             "Halvora Wireless Speaker"]
    got = {r.title: (r.canonical_title, r.cluster_titles) for r in graph.near_duplicate_titles(
        spark.createDataFrame([(t,) for t in same + apart], "title string")).collect()}
    assert {got[t] for t in same} == {(min(same), 3)}
    assert all(got[t] == (t, 1) for t in apart)


def test_every_pair_of_reworded_titles_is_found(spark):
    # Made-up titles of eight words: the two of a pair differ in one word, others in two.
    titles = [f"Halvora Wireless Over Ear Headphones Black {chr(97 + k // 26)}{chr(97 + k % 26)} {end}"
              for k in range(60) for end in (f"left{chr(97 + k // 26)}{chr(97 + k % 26)}",
                                             f"right{chr(97 + k // 26)}{chr(97 + k % 26)}")]
    got = graph.near_duplicate_titles(spark.createDataFrame([(t,) for t in titles], "title string"))
    assert {r.title: r.canonical_title for r in got.collect()} == {
        t: titles[k - k % 2] for k, t in enumerate(titles)}
