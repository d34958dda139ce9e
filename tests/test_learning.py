"""The title classifier: held-out accuracy, case invariance, one prediction
per distinct title, and a saved model that reloads."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dealscope.operators import learning
from dealscope.session import tables
from tests.conftest import data_dir


def test_classifier(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path / "clf")
    preds = learning.learned_product_type(spark, folder, out_dir=out)
    titles = tables(spark, folder, "deal_snapshots").select("title").distinct().count()
    assert preds.count() == titles == preds.select("title").distinct().count()
    assert preds.where(~F.col("predicted").isin(*learning.LABELS)).count() == 0
    assert preds.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    report = spark.read.json(f"{out}/report").first()
    assert report.holdout_accuracy >= 0.85
    assert sum(report.holdout_titles_per_label.asDict().values()) == report.holdout_titles
    model = PipelineModel.load(f"{out}/model")
    # Made-up title in three letter cases.
    cases = spark.createDataFrame([("Acme 55\" Smart TV",), ("ACME 55\" SMART TV",),
                                   ("acme 55\" smart tv",)], "title string")
    assert learning.predict(model, cases).select("predicted").distinct().count() == 1


def test_case_variants_stay_on_one_side_of_the_hold_out(spark):
    # Made-up titles in two cases.
    rows = [(t, "TV") for i in range(60) for t in (f"Acme Set {i}", f"ACME SET {i}")]
    train, held = learning.split_labels(spark.createDataFrame(rows, "title string, product_type string"))
    sides = [{r.title.lower() for r in side.collect()} for side in (train, held)]
    assert sides[0] and sides[1] and not sides[0] & sides[1]
