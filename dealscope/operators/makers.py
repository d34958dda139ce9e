"""Makers and sellers told apart, so that brand reports count makers rather than shops.

API deals often carry the seller as their brand.  A brand is a maker if some title
of its own deals names it.  Other deals get the maker that their title names first.

Titles aren't compared with every brand.  A title's phrases, of as many words as
makers have, are looked up in the dictionary of makers by an ordinary equality join,
so its cost grows with the titles and not with titles times makers.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.operators.aggregates import read_deals
from dealscope.plans.deals_table import API_SOURCE, WEB_SOURCE
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _compose(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC").str.lower()


# Never copied by the optimizer: each text is composed once.
_compose_once = _compose.asNondeterministic()


def _phrase(text: Column | str) -> Column:
    """The words of a composed text (letters, marks and numbers), joined by single spaces."""
    return F.array_join(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{M}\p{N}]+"),
                                             F.lit(0)), " ")


def _names(title: str, brand: str) -> Column:
    """True if the title holds the brand's words together and in order."""
    def padded(name):
        return F.concat(F.lit(" "), F.col(name), F.lit(" "))
    return (F.col(brand) != "") & padded(title).contains(padded(brand))


def makers_in_titles(titles: DataFrame, makers: DataFrame) -> DataFrame:
    """(title, named): the maker that each title names earliest, the longest if several
    start there; titles that name none are left out."""
    sizes = makers.agg(F.collect_set(F.size(F.split("maker", " ")))).first()[0]  # a few small numbers
    if not sizes:
        return titles.select("title", F.lit("").alias("named")).limit(0)
    words = F.split("title", " ")

    def phrases(n):
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda at: F.struct(
            at.alias("at"), F.lit(-n).alias("shorter"),
            F.array_join(F.slice(words, at, n), " ").alias("maker")))
    phrases = F.flatten(F.array(*[phrases(n) for n in sorted(sizes)]))
    found = titles.select("title", F.inline(phrases)).join(makers, "maker")
    return found.groupBy("title").agg(
        F.min(F.struct("at", "shorter", "maker"))["maker"].alias("named"))


def seller_brand_split(deals: DataFrame, path: str) -> DataFrame:
    """Deals per maker and seller; stages its distinct texts under ``path``."""
    rows = deals.groupBy("data_source", "title", "brand").agg(F.count(F.lit(1)).alias("n"))
    composed = rows.select("data_source", _compose_once("title").alias("title"),
                           _compose_once("brand").alias("brand"), "n")
    rows = stage(composed.select("data_source", _phrase("title").alias("title"),
                                 _phrase("brand").alias("brand"), "n")
                 .groupBy("data_source", "title", "brand").agg(F.sum("n").alias("n"))
                 .withColumn("named_by_own", _names("title", "brand")), f"{path}/texts")
    makers = stage(rows.where("named_by_own").select(F.col("brand").alias("maker")).distinct(),
                   f"{path}/makers")
    others = rows.where("NOT named_by_own")
    named = makers_in_titles(others.select("title").distinct(), makers)
    others = others.join(named, "title", "left").join(
        makers.select(F.col("maker").alias("brand"), F.lit(True).alias("makes")), "brand", "left")
    own = F.when(F.col("makes") | (F.col("data_source") == WEB_SOURCE), F.col("brand"))
    split = others.select("data_source", "brand", "n", F.coalesce("named", own, F.lit("")).alias("maker"))
    split = split.unionByName(rows.where("named_by_own").select(
        "data_source", "brand", "n", F.col("brand").alias("maker")))
    seller = F.when((F.col("data_source") == API_SOURCE) & (F.col("brand") != F.col("maker")), F.col("brand"))
    return split.groupBy("maker", F.coalesce(seller, F.lit("")).alias("seller")).agg(
        F.sum("n").alias("deals"))


def seller_brand_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals per maker and seller of the stored snapshots."""
    return seller_brand_split(read_deals(spark, data_dir), new_run_dir(spark, "makers"))
