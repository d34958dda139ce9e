"""Discounts, web deal periods and television prices on small tables worked out by hand."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from dealscope.operators import bargains
from dealscope.operators.aggregates import read_deals
from tests.brute import python_amount
from tests.conftest import assert_matches_sql, data_dir, rows_of

DEALS = "data_source string, title string, brand string, snapshot_date date, deal_price string, list_price string"


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def numbers(row):
    return [float(v) if v is not None and not isinstance(v, (str, dt.date, bool)) else v for v in row]


@pytest.mark.parametrize("job,sql", [
    (bargains.discount_reality_check, bargains.DISCOUNT_REALITY_CHECK_SQL),
    (bargains.web_deal_periods_job, bargains.WEB_DEAL_PERIODS_SQL)])
def test_matches_reference_sql(spark, job, sql):
    assert_matches_sql(job(spark, data_dir("odd")), sql, data_dir("odd"))


def test_discounts_by_hand(spark):
    rows = [("a", "TV", None, day(0), "$80", ""), ("a", "TV", "", day(1), "$60", "$100"),
            ("a", "TV", None, day(1), "$60", "$120"), ("a", "TV", None, day(1), "$70", "$500"),
            ("a", "TV", None, day(31), "$50", "$100"), ("a", "TV", None, day(62), "$50", "$50.01"),
            ("a", "TV", "B", day(62), "$0", "$9"), ("a", "TV", None, day(63), "?", "$9")]
    got = rows_of(bargains.discount_reality(spark.createDataFrame(rows + rows, DEALS)))
    assert [[r[3], *numbers(r[4:7])] for r in got] == [
        [day(1), 60, 120, 80], [day(31), 50, 100, 60], [day(62), 50, 50.01, None]]
    assert got[0][7:] == (50.0, 25.0) and got[2][8] is None


def test_periods_by_hand(spark):
    web = [("TV", 0, "$9"), ("TV", 5, "$7"), ("TV", 5, "$0"), ("TV", 9, "$8"), ("Bar", 6, "?"), ("Bar", 9, "$1")]
    rows = [("web_listing", t, None, day(n), p, None) for t, n, p in web]
    rows += [("api_feed", "TV", None, day(6), "$1", None), ("api_feed", "TV", None, day(20), "$1", None)]
    got = rows_of(bargains.web_deal_periods(spark.createDataFrame(rows + rows[:3], DEALS)))
    assert [numbers(r[:1] + r[2:]) for r in got] == [
        ["Bar", day(6), day(9), 2, False, 1], ["TV", day(0), day(5), 2, True, 7], ["TV", day(9), day(9), 1, False, 8]]


def test_sizes_and_televisions(spark):
    cases = {'Smart TV 55" LED': (55, True), "Smart TV 9 inch 32-Inch": (32, True), "55.9″ Roku TV": (55, True),
             'Wall Mount for 32-75" TVs': (75, False), "Smart TV, wall-mount ready": (0, True),
             "1055 inch Smart TV 150.5 inch": (0, True), 'Radio 20"': (20, False), "Smart TV 40  inch": (0, True),
             "43 INCHES hdtv": (43, True)}
    df = spark.createDataFrame([(t,) for t in cases], "t string").select(
        "t", bargains.screen_size("t"), F.coalesce(bargains.is_television("t"), F.lit(False)))
    assert {r[0]: (r[1], r[2]) for r in df.collect()} == cases


def test_medians(spark):
    deals = read_deals(spark, data_dir("odd"))
    found = {}
    for size, price in deals.where(bargains.is_television("title")).select(
            bargains.screen_size("title"), "deal_price").collect():
        if (python_amount(price) or 0) > 0:
            found.setdefault(size, []).append(python_amount(price))
    got = {r[0]: tuple(r[1:]) for r in bargains.tv_price_by_size(deals).collect()}
    assert got == {s: (len(p), min(p), pytest.approx(float(statistics.median(p)))) for s, p in found.items()}
