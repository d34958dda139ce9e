"""Connected components and the brand graph.

Components use the alternating large-star / small-star method (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014): each round
is a group-by for every node's smallest neighbour and a join back to the
edges, so a node with many neighbours costs one partial aggregate per task,
never a pair per neighbour.  Rounds repeat until the edge set stops
changing; each round is checkpointed to the shared checkpoint folder to keep
the plan short.  Aggregates are checkpointed before they are joined back, so
that adaptive execution can split the join at a node with very many edges.  At the end every component is a star around its smallest
node, which becomes the component label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.text import fold_text
from dealscope.operators.aggregates import read_deals
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, shared_dir

# Wording variants of a title: the share of words in common, and the MinHash bands
# of two values that find most of them.
SHARED_WORDS = 0.75
TITLE_BANDS = 8

# A component's nodes with one token are split into at most so many lists; so many
# lists of a token are compared with all its others in one task.
LISTS, LISTS_PER_TASK = 16, 500


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                           F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).checkpoint()
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = (_both_ways(edges).where(F.col("v") < F.col("u")))
    low = down.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    joined = down.join(low, "u")
    out = (joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(low.select("u", F.col("m").alias("v"))))
    return out.where(F.col("u") != F.col("v")).distinct()


def _differ(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge sets differ, in one job: an edge seen in
    only one of them has a side-sum other than 3."""
    tagged = a.select("u", "v", F.lit(1).alias("side")).unionByName(
        b.select("u", "v", F.lit(2).alias("side")))
    return tagged.groupBy("u", "v").agg(F.sum("side").alias("s")).where(
        F.col("s") != 3).limit(1).count() > 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of an undirected edge list (u, v);
    the component label is the smallest node of the component."""
    spark = edges.sparkSession
    shared_dir(spark)
    start = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    current = start
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        if not _differ(current, nxt):
            current = nxt
            break
        current = nxt
    else:
        raise RuntimeError("connected components did not converge")
    nodes = _both_ways(start).select(F.col("u").alias("node")).distinct()
    labels = _both_ways(current).groupBy("u").agg(F.min("v").alias("m"))
    return (nodes.join(labels, nodes["node"] == labels["u"], "left")
            .select("node", F.least(F.col("node"), F.coalesce("m", "node")).alias("component")))


def pairs_between(postings: DataFrame, path: str) -> DataFrame:
    """Pairs (a, b) of nodes in different components that have a token in common.

    ``postings`` has a row (token, component, node) for each token of a node.  Nodes
    of one component are never paired, so a large one costs no pair per two members.
    They travel in lists, and a common token's lists are dealt over several tasks.
    Intermediate tables go to ``path``.
    """
    lists = stage(postings.groupBy("token", "component", F.pmod(
        F.xxhash64("node"), F.lit(LISTS)).alias("list")).agg(
            F.collect_set("node").alias("nodes")), f"{path}/lists")
    mixed = stage(lists.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
        F.max("component").alias("high")).where("low < high").select(
            "token", F.ceil(F.col("n") / LISTS_PER_TASK).cast("int").alias("parts")),
        f"{path}/mixed")
    shared = stage(lists.join(mixed, "token"), f"{path}/shared")
    left = shared.select("token", "component", "nodes", F.pmod(
        F.xxhash64("component", "list"), "parts").cast("int").alias("part"))
    right = shared.select("token", F.col("component").alias("other"), F.col("nodes").alias("others"),
                          F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (left.join(right, ["token", "part"]).where("component < other")
            .select(F.explode("nodes").alias("a"), "others")
            .select("a", F.explode("others").alias("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def brand_title_components(deals: DataFrame) -> DataFrame:
    """Brands linked through shared exact titles, grouped transitively.

    Each title first links every brand carrying it to that title's smallest
    brand, a star of one edge per brand (never one per pair of brands), so
    the component rounds run on brands alone; a brand on no shared title is
    its own component.
    """
    shared_dir(deals.sparkSession)
    pairs = (deals.where(F.col("brand").isNotNull() & (F.col("brand") != ""))
             .select("brand", "title").distinct().checkpoint())
    hub = pairs.groupBy("title").agg(F.min("brand").alias("hub")).checkpoint()
    stars = (pairs.join(hub, "title").where(F.col("brand") != F.col("hub"))
             .select(F.col("brand").alias("u"), F.col("hub").alias("v")))
    linked = connected_components(stars)
    brands = pairs.select("brand").distinct()
    comps = (brands.join(linked, brands["brand"] == linked["node"], "left")
             .select("brand", F.coalesce("component", "brand").alias("component")).checkpoint())
    sizes = comps.groupBy("component").agg(
        F.count(F.lit(1)).alias("component_size")).checkpoint()
    return comps.join(sizes, "component").select("brand", "component", "component_size")


def title_key(title) -> F.Column:
    """Match key of a title: trademark signs dropped, NFKC, lower case, inch
    notations unified, then the runs of letters and digits of any script joined
    by single spaces."""
    stripped = F.regexp_replace(title, "[™®©℠]", "")
    folded = fold_text(stripped)
    inches = F.regexp_replace(folded, r"(\d)\s*(?:\"|''|”|″|-?\s*inch(?:es)?\b|\s*in\.)",
                              "$1 in ")
    return F.array_join(F.regexp_extract_all(inches, F.lit(r"([\p{L}\p{M}\p{N}]+(?:\.[0-9]+)?)"), 1), " ")


def _words(key: str) -> Column:
    return F.array_distinct(F.split(key, " "))


def _digits(words: Column) -> Column:
    return F.array_sort(F.filter(words, lambda w: w.rlike(r"\p{N}")))


def _shared(a: Column | str, b: Column | str) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _same_product(keys: DataFrame) -> DataFrame:
    """(node, component) for title keys that differ from another in a few words only.

    Both have the same first word, which names the maker, the same words with
    digits, which name sizes and models, and ``SHARED_WORDS`` of all their words in
    common.  Comparing each MinHash band with one of its keys forms most clusters
    without all pairs of a band; a join between these clusters finds every other link.
    """
    links = _banded_links(keys).checkpoint()
    return connected_components(links.unionByName(
        _links_between(keys, connected_components(links))))


def _links_between(keys: DataFrame, clusters: DataFrame) -> DataFrame:
    """All links (u, v) between keys of different clusters.

    Two keys with ``SHARED_WORDS`` in common share one of the rarest words of each.
    """
    path = new_run_dir(keys.sparkSession, "titles")
    words = _words("cluster_key")
    tokens = stage(keys.select("cluster_key", F.explode(F.transform(words, lambda w: F.xxhash64(
        F.get(words, F.lit(0)), _digits(words), w))).alias("token")), f"{path}/tokens")
    counts = stage(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")), f"{path}/counts")
    size = F.size("tokens")
    rarest = (tokens.join(counts, "token").groupBy("cluster_key")
              .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"))
              .select("cluster_key", F.explode(F.slice(
                  "tokens", F.lit(1), (size - F.ceil(size * SHARED_WORDS) + 1).cast("int")))
                  .alias("rare")))
    postings = stage(rarest.join(clusters, F.col("cluster_key") == F.col("node"), "left").select(
        F.col("rare.token").alias("token"), F.coalesce("component", "cluster_key").alias("component"),
        F.col("cluster_key").alias("node")), f"{path}/postings")
    return (pairs_between(postings, path).where(_shared(_words("a"), _words("b")) >= SHARED_WORDS)
            .select(F.col("a").alias("u"), F.col("b").alias("v")))


def _banded_links(keys: DataFrame) -> DataFrame:
    """Links (u, v) between each band's keys and one of them."""
    words = _words("cluster_key")
    digits = _digits(words)

    def lowest(seed: Column) -> Column:
        return F.array_min(F.transform("words", lambda w: F.xxhash64(seed, w)))

    banded = (keys.select("cluster_key", words.alias("words"), digits.alias("digits"))
              .select("cluster_key", "words", F.explode(F.transform(
                  F.sequence(F.lit(1), F.lit(TITLE_BANDS)), lambda band: F.xxhash64(
                      band, F.get("words", 0), "digits", lowest(band), lowest(-band)))).alias("band")))
    hubs = (banded.groupBy("band")
            .agg(F.min_by(F.struct("cluster_key", "words"), F.xxhash64("band", "cluster_key"))
                 .alias("hub"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).checkpoint())
    return (banded.join(hubs, "band")
            .where((F.col("cluster_key") != F.col("hub.cluster_key"))
                   & (_shared("words", "hub.words") >= SHARED_WORDS))
            .select(F.col("cluster_key").alias("u"), F.col("hub.cluster_key").alias("v")))


def near_duplicate_titles(deals: DataFrame) -> DataFrame:
    """Clusters of titles naming the same product apart from case, spacing,
    trademark signs, punctuation, inch notation, word order and a few words.

    One row per distinct title: its cluster key, the cluster's canonical
    title (its most frequent spelling; ties go to the smallest in byte order),
    the number of distinct titles and of deal rows in the cluster, and the
    title's own rows.  The cluster key is the smallest match key among its titles.
    """
    shared_dir(deals.sparkSession)
    titles = deals.groupBy("title").agg(F.count(F.lit(1)).alias("rows"))
    keyed = titles.withColumn("cluster_key", title_key(F.col("title"))).checkpoint()
    linked = _same_product(keyed.select("cluster_key").distinct())
    keyed = (keyed.join(linked, F.col("cluster_key") == F.col("node"), "left")
             .select("title", F.coalesce("component", "cluster_key").alias("cluster_key"), "rows")
             .checkpoint())
    clusters = keyed.groupBy("cluster_key").agg(
        F.min_by("title", F.struct(-F.col("rows"), F.col("title"))).alias("canonical_title"),
        F.count(F.lit(1)).alias("cluster_titles"), F.sum("rows").alias("cluster_rows")).checkpoint()
    return (keyed.join(clusters, "cluster_key")
            .select("title", "cluster_key", "canonical_title", "cluster_titles", "cluster_rows",
                    "rows"))


def brand_title_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand aliases and sellers connected through shared titles."""
    return brand_title_components(read_deals(spark, data_dir))


def near_duplicate_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal titles clustered by the product they name."""
    return near_duplicate_titles(read_deals(spark, data_dir))
