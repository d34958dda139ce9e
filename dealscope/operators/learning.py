"""A title classifier trained on hand labels (Spark ML).

Titles are lower-cased before tokenising, so case never changes a
prediction.  Features are hashed word unigrams and bigrams weighted by IDF;
the model is multinomial logistic regression, trained where the data lives.
A held-out 20% of the distinct labelled titles, chosen by a hash of the
lower-cased title and a stated seed, measures accuracy against each title's majority
label; the model and its report are saved for reuse.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.session import new_run_dir, tables

LABELS = ("TV", "Accessory", "Mixed", "Other")
HOLDOUT_PERCENT = 20


def _features():
    return [
        RegexTokenizer(inputCol="title", outputCol="words", pattern="[^a-z0-9]+",
                       toLowercase=True, minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        HashingTF(inputCol="words", outputCol="tf1", numFeatures=1 << 13),
        HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=1 << 13),
    ]


def build_pipeline() -> Pipeline:
    from pyspark.ml.feature import VectorAssembler
    return Pipeline(stages=[
        StringIndexer(inputCol="product_type", outputCol="label", stringOrderType="alphabetAsc"),
        *_features(),
        VectorAssembler(inputCols=["tf1", "tf2"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(family="multinomial", maxIter=30, regParam=0.001,
                           elasticNetParam=0.0),
    ])


def split_labels(labels: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out titles with their majority label)."""
    rows = labels.where(F.col("product_type").isin(*LABELS)).select("title", "product_type")
    held = F.pmod(F.xxhash64(F.lit(seed), F.lower("title")), F.lit(100)) < HOLDOUT_PERCENT
    train = rows.where(~held)
    votes = rows.where(held).groupBy("title", "product_type").agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("title").orderBy(F.desc("n"), F.asc("product_type"))
    majority = (votes.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
                .select("title", F.col("product_type").alias("majority")))
    return train, majority


def predict(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """(title, predicted, confidence) for a table of titles."""
    indexer = model.stages[0]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted",
                             labels=indexer.labels)
    scored = to_label.transform(model.transform(titles))
    return scored.select("title", "predicted",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def train_title_classifier(labels: DataFrame, seed: int = 7) -> tuple[PipelineModel, dict]:
    """Fit on the training titles and measure held-out accuracy."""
    train, majority = split_labels(labels, seed)
    model = build_pipeline().fit(train)
    scored = predict(model, majority.select("title")).join(majority, "title")
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("predicted") == F.col("majority"), 1)).alias("hits")
                       ).first()
    per_label = {r.product_type: r["count"] for r in
                 train.groupBy("product_type").count().collect()}
    held = scored.groupBy("majority").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("predicted") == F.col("majority"), 1)).alias("hits")).collect()
    report = {"seed": seed, "holdout_titles": stats.n,
              "holdout_accuracy": (stats.hits / stats.n) if stats.n else None,
              "training_rows_per_label": per_label,
              "holdout_titles_per_label": {r.majority: r.n for r in held},
              "holdout_accuracy_per_label": {r.majority: r.hits / r.n for r in held}}
    return model, report


def learned_product_type(spark: SparkSession, data_dir: str, seed: int = 7,
                         out_dir: str | None = None) -> DataFrame:
    """Train on hand labels, save the model and its report, and predict the
    type of every distinct deal title."""
    out = out_dir or new_run_dir(spark, "title-classifier")
    labels, deals = tables(spark, data_dir, "title_labels", "deal_snapshots")
    model, report = train_title_classifier(labels, seed)
    model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string") \
        .coalesce(1).write.mode("overwrite").text(f"{out}/report")
    return predict(model, deals.select("title").distinct())
