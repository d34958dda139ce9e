"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
writes every stage's result as Parquet and hands it to the next one.  All but
the last stage keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import language, mixing, near_duplicates, packing, toxicity
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir, tables


def _only(docs: DataFrame, keep: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``keep``; rows without one stay."""
    return docs.join(keep.select("doc_id").distinct(), "doc_id", "left_semi").unionByName(
        docs.where("doc_id IS NULL")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is more likely harmless than toxic."""
    model = toxicity.learn_toxicity(tables(spark, data_dir, "documents"),
                                    tables(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model, keep=docs.columns).where("score < 0.5").select(
        *docs.columns)


def drop_unreadable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a language that the corpus knows."""
    model = language.learn_languages(docs)
    return language.identify_languages(docs, model, keep=docs.columns).where(
        F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs, new_run_dir(spark, "near-duplicates"))
    return _only(docs, groups.where("kept"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their targets."""
    path = new_run_dir(spark, "mix")
    sizes = stage(mixing.sized(docs.select("doc_id", "source", "text")).drop("text"),
                  f"{path}/sizes")
    copies = mixing.with_copies(
        mixing.sized(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text")),
        mixing.plan_mix(sizes, path)).where("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
                         ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every remaining document's place in a training sequence."""
    return packing.pack_documents(
        docs, new_run_dir(spark, "packing"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [("toxicity", drop_toxic), ("language", drop_unreadable),
          ("near duplicates", drop_near_duplicates), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, path = tables(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, data_dir), f"{path}/{number}")
    return docs
