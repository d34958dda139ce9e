"""What deals are worth: discounts against past prices, how long web deals last, and
what televisions cost by screen size.

Rows are first reduced to one per product and day (or to counts per price), so no
window holds more than a product's own days or a size's distinct prices, and
repeated rows weigh nothing where they shouldn't.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.functions import DEFAULT_RULES, group_key, price_amount, product_type
from dealscope.functions.prices import duckdb_amount
from dealscope.operators.aggregates import read_deals
from dealscope.operators.products import PRODUCT_KEY, product_rows
from dealscope.plans.deals_table import WEB_SOURCE

# A number, then at most one space or hyphen, then an inch sign or the word.
_INCHES = r"(?<![0-9.])([0-9]+(?:\.[0-9]+)?)[ -]?(?:[\"”″]|(?i:inch))"


def discount_reality(deals: DataFrame, days: int = 30) -> DataFrame:
    """Per product and date with an advertised discount: its size, and what is left of it
    against the product's lowest amount of the ``days`` calendar days before."""
    rows = product_rows(deals).where("deal_amount > 0")
    # The cheapest offer of the day, and of several that cheap the one listed highest.
    best = F.max(F.struct((-F.col("deal_amount")).alias("neg"), "list_amount"))
    daily = rows.groupBy(*PRODUCT_KEY, "snapshot_date").agg(best.alias("best")).select(
        *PRODUCT_KEY, "snapshot_date", (-F.col("best.neg")).cast("decimal(18,3)").alias("amount"),
        F.col("best.list_amount").alias("list_amount"))
    before = Window.partitionBy(*PRODUCT_KEY).orderBy(F.unix_date("snapshot_date")).rangeBetween(-days, -1)

    def percent(of, amount):
        whole = F.col(of).cast("double")
        return 100 * (whole - F.col(amount).cast("double")) / whole
    return daily.withColumn("prior_low", F.min("amount").over(before)).where(
        "list_amount > amount").select(
        "*", percent("list_amount", "amount").alias("advertised_pct"),
        percent("prior_low", "amount").alias("real_pct"))


def web_deal_periods(deals: DataFrame) -> DataFrame:
    """Runs of consecutive web snapshots that show a product, with its lowest amount.

    Snapshots are numbered by date; along a run, that number grows in step with the
    number of the product's own appearances.
    """
    amount = price_amount("deal_price")
    daily = deals.where(F.col("data_source") == WEB_SOURCE).groupBy(
        "title", group_key("brand").alias("brand"), "snapshot_date").agg(
        F.min(F.when(amount > 0, amount)).alias("amount"))
    # One row per calendar day, however many deals there are.
    dates = daily.select("snapshot_date").distinct()
    calendar = dates.select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("no"),
                            F.max("snapshot_date").over(Window.partitionBy()).alias("latest"))
    by_product = Window.partitionBy("title", "brand").orderBy("snapshot_date")
    runs = daily.join(calendar, "snapshot_date").withColumn(
        "run", F.col("no") - F.row_number().over(by_product))
    return runs.groupBy("title", "brand", "run").agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"),
        F.count(F.lit(1)).alias("snapshots"),
        (F.max("snapshot_date") < F.first("latest")).alias("ended"),
        F.min("amount").alias("low_amount")).drop("run")


def screen_size(title: Column | str) -> Column:
    """The first number from 10 to 150 that stands before an inch sign, without decimals; else 0."""
    numbers = F.transform(F.regexp_extract_all(title, F.lit(_INCHES), 1), lambda n: n.try_cast("double"))
    return F.coalesce(F.get(F.filter(numbers, lambda n: n.between(10, 150)), 0).cast("int"), F.lit(0))


def is_television(title: Column | str) -> Column:
    """A title of type TV that names no accessory before the first of its TV keywords."""
    title = F.col(title) if isinstance(title, str) else title

    def first_of(label):
        words = next(r.include for r in DEFAULT_RULES if r.label == label)
        places = [F.nullif(F.locate(w, F.lower(title)), F.lit(0)) for w in words]
        return reduce(lambda a, b: F.least(a, b), places)
    return (product_type(title) == "TV") & F.coalesce(first_of("Accessory") >= first_of("TV"), F.lit(True))


def tv_price_by_size(deals: DataFrame) -> DataFrame:
    """Deals, lowest and median amount of televisions per screen size.

    The median is read off the counts per price, so a size is never sorted row by row.
    """
    tvs = deals.where(is_television("title")).select(
        screen_size("title").alias("size"), price_amount("deal_price").alias("amount")).where("amount > 0")
    prices = tvs.groupBy("size", "amount").agg(F.count(F.lit(1)).alias("n"))
    by_size = Window.partitionBy("size")
    ranked = prices.select("size", "amount", "n", F.sum("n").over(by_size.orderBy("amount")).alias("upto"),
                           F.sum("n").over(by_size).alias("deals"))

    def at(place):
        return F.min(F.when(F.col("upto") >= place, F.col("amount"))).cast("double")
    return ranked.groupBy("size").agg(
        F.first("deals").alias("deals"), F.min("amount").alias("low_amount"),
        ((at(F.floor((F.col("deals") + 1) / 2)) + at(F.floor(F.col("deals") / 2) + 1)) / 2)
        .alias("median_amount"))


def discount_reality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised discounts against the lowest price of the preceding 30 days."""
    return discount_reality(read_deals(spark, data_dir))


def web_deal_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each web deal began and ended."""
    return web_deal_periods(read_deals(spark, data_dir))


def tv_price_by_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What televisions cost per screen size."""
    return tv_price_by_size(read_deals(spark, data_dir))


# Reference SQL (DuckDB) ---------------------------------------------------------------

_PRICED = (f"SELECT *, coalesce(brand, '') AS b, {duckdb_amount('deal_price')} AS d, "
           f"{duckdb_amount('list_price')} AS l FROM deal_snapshots")
DISCOUNT_REALITY_CHECK_SQL = (
    f"WITH r AS (SELECT data_source, title, b AS brand, snapshot_date, d, l FROM ({_PRICED}) WHERE d > 0), "
    "m AS (SELECT data_source, title, brand, snapshot_date, min(d) AS amount FROM r GROUP BY ALL), "
    "x AS (SELECT m.*, (SELECT max(l) FROM r WHERE r.data_source = m.data_source AND r.title = m.title "
    "AND r.brand = m.brand AND r.snapshot_date = m.snapshot_date AND r.d = m.amount) AS list_amount, "
    "(SELECT min(p.amount) FROM m p WHERE p.data_source = m.data_source AND p.title = m.title "
    "AND p.brand = m.brand AND p.snapshot_date BETWEEN m.snapshot_date - 30 AND m.snapshot_date - 1) "
    "AS prior_low FROM m) "
    "SELECT *, 100 * (list_amount::DOUBLE - amount::DOUBLE) / list_amount::DOUBLE AS advertised_pct, "
    "100 * (prior_low::DOUBLE - amount::DOUBLE) / prior_low::DOUBLE AS real_pct FROM x "
    "WHERE list_amount > amount")
WEB_DEAL_PERIODS_SQL = (
    f"WITH w AS (SELECT title, b AS brand, snapshot_date, min(CASE WHEN d > 0 THEN d END) AS amount "
    f"FROM ({_PRICED}) WHERE data_source = '{WEB_SOURCE}' GROUP BY ALL), "
    "c AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS before "
    "FROM (SELECT DISTINCT snapshot_date FROM w)), "
    "s AS (SELECT w.*, CASE WHEN lag(w.snapshot_date) OVER p = c.before THEN 0 ELSE 1 END AS starts "
    "FROM w JOIN c USING (snapshot_date) WINDOW p AS (PARTITION BY title, brand ORDER BY w.snapshot_date)), "
    "g AS (SELECT *, sum(starts) OVER (PARTITION BY title, brand ORDER BY snapshot_date) AS run FROM s) "
    "SELECT title, brand, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, "
    "count(*) AS snapshots, max(snapshot_date) < (SELECT max(snapshot_date) FROM w) AS ended, "
    "min(amount) AS low_amount FROM g GROUP BY title, brand, run")
