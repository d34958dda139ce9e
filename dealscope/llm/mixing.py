"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the number of copies it should have on average,
between 0 and ``max_copies``.  Among all rates that give each source its target
number of words and its share of documents, the chosen ones have the largest
entropy: they stay as close as possible to treating all documents alike.  They
have the form ``max_copies / (1 + exp(-(a + b * size)))`` with two numbers per
source, the unknowns of a convex dual problem that Newton's method solves.
With ``document_factor`` 1 a source keeps its mix of short and long documents;
below 1 the same words come from fewer, longer documents.

All steps are DataFrame operations.  Newton's sums run over one row per source
and size, counted before any shuffle, so a source holding most rows costs no
more than others, and all sources advance in the same job.

Defined cases: a null text has size 0; a null source is a source of its own,
the last; a source without words has target 0; equal rows share one fate; an
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators.ordering import with_line_numbers
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, tables

WORD = r"[^\x20\x09-\x0D]+"
#: Steps in which the share of documents with one more copy is adjusted.
_STEPS = 4096


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of the text."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)),
                                              F.lit(0)).cast("long"))


def _key(source) -> F.Column:
    """A join key of a source that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, path: str, weights: tuple[float, ...], volume: float,
                   max_copies: int) -> DataFrame:
    """One row per source: words, documents and target.

    Sources in code-point order (null last) take the repeating ``weights`` and
    share ``volume`` times all words; a target stops at ``max_copies`` times its
    source's words, and what is above goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"),
        F.avg("size").alias("mean"), F.greatest(F.stddev_pop("size"), F.lit(1.0)).alias("spread"))
    numbered = with_line_numbers(totals, [F.col("source").asc_nulls_last()], f"{path}/order", "k")
    turn = F.pmod(F.col("k") - 1, F.lit(len(weights))) + 1
    sources = stage(numbered.select(
        _key(F.col("source")).alias("key"), "source_size", "n", "mean", "spread",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.lit(float(max_copies)) * F.col("source_size")).alias("limit")), f"{path}/sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level > before:
        full = F.lit(level) * F.col("weight") >= F.col("limit")
        held, free = sources.agg(F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
                                 F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        if not free:
            break
        before, level = level, max(level, (volume * total - held) / free)
    share = F.col("limit") if total and not free else F.lit(level) * F.col("weight")
    return sources.withColumn("target", F.least(share, F.col("limit")))


def _rate(max_copies: int) -> F.Column:
    tilt = F.col("a") + F.col("b") * (F.col("size") - F.col("mean")) / F.col("spread")
    free = F.round(F.lit(float(max_copies)) / (1 + F.exp(-tilt)), 9)
    return F.when(F.col("full"), F.lit(float(max_copies))).otherwise(free)


def _solve(sizes: DataFrame, targets: DataFrame, path: str, max_copies: int,
           document_factor: float, max_steps: int = 60) -> DataFrame:
    """``targets`` with the two dual unknowns ``a`` and ``b`` of each source."""
    part = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    state = stage(targets.select(
        "*", (F.col("target") >= F.col("limit") * (1 - 1e-9)).alias("full"),
        (part * F.col("n") * document_factor).alias("documents"),
        F.lit(0.0).alias("a"), F.lit(0.0).alias("b"), F.lit(1.0).alias("off")), f"{path}/dual-0")
    cells = stage(sizes.groupBy(_key(F.col("source")).alias("key"), "size").agg(
        F.count(F.lit(1)).alias("rows")), f"{path}/cells")
    rate, x = _rate(max_copies), (F.col("size") - F.col("mean")) / F.col("spread")
    for step in range(1, max_steps + 1):
        rated = cells.join(state.where(~F.col("full")), "key").select(
            "key", "rows", x.alias("x"), rate.alias("r"))
        slope = F.col("rows") * F.col("r") * (1 - F.col("r") / max_copies)
        sums = rated.groupBy("key").agg(
            F.sum(F.col("rows") * F.col("r")).alias("r0"),
            F.sum(F.col("rows") * F.col("r") * F.col("x")).alias("r1"),
            (F.sum(slope) + 1e-9).alias("h00"), F.sum(slope * F.col("x")).alias("h01"),
            (F.sum(slope * F.col("x") * F.col("x")) + 1e-9).alias("h11"))
        e0 = F.col("documents") - F.col("r0")
        e1 = ((F.col("target") - F.col("mean") * F.col("documents")) / F.col("spread")
              - F.col("r1"))
        det = F.col("h00") * F.col("h11") - F.col("h01") * F.col("h01") + 1e-12
        bounded = lambda change: F.greatest(F.lit(-3.0), F.least(F.lit(3.0), change))
        state = stage(state.join(sums, "key", "left").select(
            *targets.columns, "full", "documents",
            F.coalesce(F.col("a") + bounded((F.col("h11") * e0 - F.col("h01") * e1) / det),
                       "a").alias("a"),
            F.coalesce(F.col("b") + bounded((F.col("h00") * e1 - F.col("h01") * e0) / det),
                       "b").alias("b"),
            F.coalesce((F.abs(e0) + F.abs(e1)) / (1 + F.col("documents")),
                       F.lit(0.0)).alias("off")), f"{path}/dual-{step}")
        if (state.agg(F.max("off")).first()[0] or 0.0) < 1e-5:
            return state
    raise ValueError("no document rates meet these targets; bring document_factor nearer to 1")


def _draw(seed: int, max_copies: int) -> tuple[F.Column, F.Column]:
    """Sure copies of a document, and its place in line for one more: below 1
    with the probability that its rate asks for."""
    rate = _rate(max_copies)
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 40)) / float(1 << 40)
    rest = rate - F.floor(rate)
    return F.floor(rate), F.when(rest > 0, F.least(chance / rest, F.lit(2.0))).otherwise(2.0)


def plan_mix(sizes: DataFrame, path: str, weights: tuple[float, ...] = (3, 1, 2),
             volume: float = 1.5, max_copies: int = 2, document_factor: float = 1.0,
             seed: int = 42) -> DataFrame:
    """The mix as one row per source, for ``with_copies``.

    ``sizes`` has doc_id, source and size.  Rounding rates into copies at random
    misses a target by chance; so the words waiting in line for one more copy
    are summed in narrow steps, and each source's line is cut where its total
    comes nearest to the target.
    """
    state = _solve(sizes, source_targets(sizes, path, weights, volume, max_copies), path,
                   max_copies, document_factor)
    sure, place = _draw(seed, max_copies)
    steps = (sizes.withColumn("key", _key(F.col("source"))).join(state, "key")
             .groupBy("key", F.floor(place * (_STEPS // 2)).alias("step"))
             .agg(F.sum(sure * F.col("size")).alias("sure"), F.sum("size").alias("waiting")))
    # At most _STEPS + 1 rows per source, however many documents it has.
    lines = steps.groupBy("key").agg(
        F.sum("sure").alias("sure"),
        F.sort_array(F.collect_list(F.when(F.col("step") < _STEPS,
                                           F.struct("step", "waiting")))).alias("line"))
    totals = F.aggregate(
        "line", F.struct(F.col("sure").cast("double").alias("words"), F.lit(0).cast("long").alias("cut"),
                         F.abs(F.col("target") - F.col("sure")).alias("miss")),
        lambda acc, s: F.struct(
            (acc["words"] + s["waiting"]).alias("words"),
            F.when(F.abs(F.col("target") - acc["words"] - s["waiting"]) < acc["miss"],
                   s["step"] + 1).otherwise(acc["cut"]).alias("cut"),
            F.least(acc["miss"], F.abs(F.col("target") - acc["words"] - s["waiting"])
                    ).alias("miss")))
    return stage(state.join(lines, "key").withColumn("cut", totals["cut"]).select(
        "key", "source_size", "target", "mean", "spread", "full", "a", "b", "cut",
        F.lit(seed).alias("seed"), F.lit(max_copies).alias("max_copies")), f"{path}/mix")


def with_copies(docs: DataFrame, mix: DataFrame, seed: int = 42,
                max_copies: int = 2) -> DataFrame:
    """``docs`` (doc_id, source, size and any others) with source_size, target and
    ``copies``, the number of times the mix takes the document."""
    sure, place = _draw(seed, max_copies)
    more = (F.floor(place * (_STEPS // 2)) < F.col("cut")).cast("long")
    return (docs.withColumn("key", _key(F.col("source"))).join(mix, "key")
            .select(*docs.columns, "source_size", "target", (sure + more).alias("copies")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, at one and a half times the corpus."""
    path = new_run_dir(spark, "mix")
    sizes = stage(sized(tables(spark, data_dir, "documents").select("doc_id", "source", "text"))
                  .drop("text"), f"{path}/sizes")
    return with_copies(sizes, plan_mix(sizes, path)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
