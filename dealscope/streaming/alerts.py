"""Alerts for API deals that undercut every earlier price of their product.

The lowest price of each product is kept across micro-batches, as a log: a batch
adds only the products whose price fell, and every ``FOLD_BATCHES``-th batch
writes all lows, so a batch never reads more than that many folders.  A batch
looks only at folders of earlier ones and rewrites its own when it is replayed
after a stop, so no alert is lost or repeated.

Inside a batch the lows so far are a running minimum in order of arrival.  It is
taken inside short spans of time first and then carried from span to span, so
not even a product that holds most deals is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions import group_key, price_amount
from dealscope.functions.prices import duckdb_amount
from dealscope.plans.outputs import stage
from dealscope.session import new_run_dir
from dealscope.sources import api
from dealscope.streaming.jobs import API_RESPONSES, read_batches, read_landing, run_to_end

FOLD_BATCHES = 50
SPAN_SECONDS = 900
PRODUCT = ("title", "merchant_name")

_AMOUNT = T.DecimalType(18, 3)
LOWS = T.StructType([*[T.StructField(c, T.StringType()) for c in PRODUCT], T.StructField("low", _AMOUNT)])
ALERTS = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("deal_pos", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in PRODUCT],
    T.StructField("previous_low", _AMOUNT), T.StructField("amount", _AMOUNT)])


def priced_offers(responses: DataFrame) -> DataFrame:
    """The deals of a batch that have a title and an amount above 0."""
    deals = api.deal_elements(api.parse_bodies(responses), keep=("ingested_at",))
    return deals.select("response_id", "deal_pos", "ingested_at", "title",
                        group_key("merchant_name").alias("merchant_name"),
                        price_amount("deal_price_raw").alias("amount")).where(
        "title IS NOT NULL AND amount > 0")


def price_drops(offers: DataFrame, known: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Offers below the lowest earlier amount of their product, which is either in
    ``known`` (title, merchant_name, low) or among the offers that arrived before."""
    spans = offers.withColumn("span", F.floor(F.unix_seconds("ingested_at") / span_seconds))
    arrival = Window.partitionBy(*PRODUCT, "span").orderBy("ingested_at", "response_id", "deal_pos")
    before = Window.unboundedPreceding, -1
    running = spans.withColumn("low_in_span", F.min("amount").over(arrival.rowsBetween(*before)))
    by_product = Window.partitionBy(*PRODUCT).orderBy("span")
    carried = spans.groupBy(*PRODUCT, "span").agg(F.min("amount").alias("low_of_span")).select(
        *PRODUCT, "span", F.min("low_of_span").over(by_product.rowsBetween(*before)).alias("carried"))
    carried = carried.join(known, list(PRODUCT), "left").select(
        *PRODUCT, "span", F.least("carried", "low").alias("low_before_span"))
    return running.join(carried, [*PRODUCT, "span"]).withColumn(
        "previous_low", F.least("low_in_span", "low_before_span")).where(
        "amount < previous_low").select(*ALERTS.names)


def _lows(rows: DataFrame, amount: str) -> DataFrame:
    return rows.groupBy(*PRODUCT).agg(F.min(amount).alias("low"))


def _lows_before(spark: SparkSession, root: str, batch_id: int, fold_batches: int) -> DataFrame:
    """Every product's lowest amount in all earlier batches."""
    first = max(0, batch_id // fold_batches * fold_batches - 1)
    paths = [f"{root}/lows/batch_id={i:09d}" for i in range(first, batch_id)]
    return _lows(spark.read.schema(LOWS).parquet(*paths), "low") if paths else \
        spark.createDataFrame([], LOWS)


def _alerts_of_batch(root: str, fold_batches: int):
    """foreachBatch function: write a batch's alerts and new lows into its own folders."""
    def write(responses: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id:09d}"
        offers = stage(priced_offers(responses), f"{root}/_offers/{part}")
        earlier = _lows_before(responses.sparkSession, root, batch_id, fold_batches)
        price_drops(offers, earlier).write.mode("overwrite").parquet(f"{root}/alerts/{part}")
        lows = _lows(offers, "amount")
        if batch_id % fold_batches == fold_batches - 1:
            lows = _lows(lows.unionByName(earlier), "low")
        else:
            known = earlier.withColumnRenamed("low", "known")
            lows = lows.join(known, list(PRODUCT), "left").where(
                "known IS NULL OR low < known").drop("known")
        lows.write.mode("overwrite").parquet(f"{root}/lows/{part}")
    return write


def stream_price_drop_alerts(responses: DataFrame, root: str,
                             fold_batches: int = FOLD_BATCHES) -> DataFrame:
    """All alerts so far of a stream of responses, which arrives in order of
    (ingested_at, response_id).  A first price and an equal one raise no alert."""
    query = (responses.writeStream.option("checkpointLocation", f"{root}/_checkpoints/alerts")
             .foreachBatch(_alerts_of_batch(root, fold_batches)).trigger(availableNow=True).start())
    run_to_end(query)
    spark = responses.sparkSession
    return read_batches(spark, f"{root}/alerts", spark.createDataFrame([], ALERTS))


def stream_price_drop_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price drops among all stored responses, read as a stream."""
    return stream_price_drop_alerts(
        read_landing(spark, f"{data_dir.rstrip('/')}/api_responses.parquet", API_RESPONSES),
        new_run_dir(spark, "stream-alerts"))


# Reference SQL (DuckDB) ---------------------------------------------------------------

STREAM_PRICE_DROP_ALERTS_SQL = (
    "SELECT response_id, deal_pos, title, merchant_name, previous_low, amount FROM (SELECT *, "
    "min(amount) OVER (PARTITION BY title, merchant_name ORDER BY ingested_at, response_id, deal_pos "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low FROM (SELECT d.response_id, "
    "deal_pos, title, coalesce(merchant_name, '') AS merchant_name, r.ingested_at, "
    f"{duckdb_amount('deal_price_raw')} AS amount FROM ({api.INGEST_API_DEALS_SQL}) d "
    "JOIN api_responses r USING (response_id) WHERE title IS NOT NULL) WHERE amount > 0) "
    "WHERE amount < previous_low")
