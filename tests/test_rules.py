"""Table-driven cases for the price, rating-bin and product-type rules, and a
hand-computed eight-deal table for the shipped aggregates."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealscope.functions import price_amount, product_type, rating_bin
from dealscope.operators import aggregates as agg

# Made-up price texts and their amounts.
PRICES = [
    ("$1,299.99", Decimal("1299.990")), ("$10.00 - $20.01", Decimal("15.005")),
    ("$1 - $3 - $100", Decimal("2.000")), ("", Decimal("0.000")), (None, Decimal("0.000")),
    ("$", Decimal("0.000")), ("  $5  ", Decimal("5.000")), ("+5", Decimal("5.000")),
    ("1.23456", Decimal("1.235")), ("$10-$20", None), ("-5", None), ("See price in cart", None),
    (" ", None), ("US$5.00", None), ("$10.00 - ", None), ("5.", None), ("5\n", None),
]


@pytest.mark.parametrize("text,amount", PRICES)
def test_price_amount(spark, text, amount):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(price_amount("p")).first()[0] == amount


RATINGS = [(None, 0.0), (float("nan"), 0.0), (-1.0, 0.0), (0.49, 0.0), (0.5, 0.5), (3.99, 3.5),
           (4.0, 4.0), (4.49, 4.0), (4.4999999, 4.5), (4.5, 4.5), (5.0, 4.5), (7.0, 4.5)]


@pytest.mark.parametrize("rating,expected", RATINGS)
def test_rating_bin(spark, rating, expected):
    df = spark.createDataFrame([(rating,)], "r double")
    assert df.select(rating_bin("r")).first()[0] == expected


# Made-up titles and their product types.
TITLES = [
    ('Acme 55" Smart TV', "TV"), ("Fire TV Stick", "Accessory"), ("Fire TV Cube", "Accessory"),
    ("Wall Mount for TVs", "TV"), ("OLED TV Stand", "TV"), ("Rolling TV Stand", "Accessory"), ("Screen Cleaner Kit", "Accessory"),
    ("Paramount Gift Card", "Accessory"), ("Kitchen Radio", "Mixed"),
    ("20% discount from Acme", "Mixed"), ("Soundbar", None), ("SMART  TV", None),
    ("ROKU TV", "TV"), ("Samsung Q80 Series", "TV"),
]


@pytest.mark.parametrize("title,label", TITLES)
def test_product_type(spark, title, label):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(product_type("t")).first()[0] == label


# An invented eight-deal table and its hand-computed answers.
GOLDEN = [
    ("api_feed", 'Acme 55" Smart TV, black', "Acme", "$999.99", "$1,299.99", 4.6),
    ("api_feed", "Acme Streaming Stick", "Acme", "$25.00", "$40.00", 4.5),
    ("api_feed", "Deals from Borel", None, "$10.00 - $20.00", "$20.00 - $40.00", None),
    ("api_feed", "Borel Wall Mount", "Borel", "$30.00", None, 3.9),
    ("web_listing", "Borel OLED TV", "Borel", "$400.00", "$500.00", 4.0),
    ("web_listing", "Corvo Mount for TVs", "Corvo", "$15.00", "$20.00", 4.49),
    ("web_listing", "Corvo Soundbar", "Corvo", "$60.00", "$75.00", 0.4),
    ("web_listing", "Acme HDTV", "Acme", "$100.00", "$180.00", 5.0),
]


@pytest.fixture
def golden(spark):
    return spark.createDataFrame(GOLDEN, "data_source string, title string, brand string, "
                                 "deal_price string, list_price string, avg_rating double")


def test_golden_counts(golden):
    assert sorted(agg.count_by(golden, "data_source").collect()) == [("api_feed", 4), ("web_listing", 4)]
    assert sorted(agg.count_by(golden, "type").collect()) == [
        ("", 1), ("Accessory", 2), ("Mixed", 1), ("TV", 4)]
    assert sorted(agg.count_by(golden, "brand").collect()) == [
        ("", 1), ("Acme", 3), ("Borel", 2), ("Corvo", 2)]


def test_golden_price_diff(golden):
    assert sorted(agg.avg_price_diff(golden).collect()) == [("api_feed", 75.0), ("web_listing", 50.0)]
    skip = dict(agg.avg_price_diff(golden, "skip").collect())
    assert skip["api_feed"] == 110.0


def test_golden_histograms(golden):
    assert sorted(agg.rating_histogram(golden, "type").collect()) == [
        ("", 0.0, 1), ("Accessory", 3.5, 1), ("Accessory", 4.5, 1), ("Mixed", 0.0, 1),
        ("TV", 4.0, 2), ("TV", 4.5, 2)]
    assert sorted(agg.rating_histogram(golden, "brand").collect()) == [
        ("", 0.0, 1), ("Acme", 4.5, 3), ("Borel", 3.5, 1), ("Borel", 4.0, 1), ("Corvo", 0.0, 1),
        ("Corvo", 4.0, 1)]


def test_malformed_prices_are_excluded_not_zeroed(spark):
    df = spark.createDataFrame([("a", "$10.00", "$20.00"), ("a", "See price in cart", "$5.00")],
                               "data_source string, deal_price string, list_price string")
    assert agg.avg_price_diff(df).collect() == [("a", 10.0)]
    assert df.select(F.lit(1)).count() == 2


def test_keys_are_exact_and_missing_is_empty(spark):
    # Made-up brand spellings.
    df = spark.createDataFrame([(None,), ("",), ("Acme",), ("acme",), ("Acme ",), ("Acme",)],
                               "brand string")
    assert sorted(agg.count_by(df, "brand").collect()) == [
        ("", 2), ("Acme", 2), ("Acme ", 1), ("acme", 1)]
