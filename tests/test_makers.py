"""Makers and sellers: by hand, and against a version that tries every brand on every title."""

import unicodedata
from collections import Counter

import regex

from dealscope.operators import makers
from dealscope.operators.aggregates import read_deals
from tests.conftest import data_dir, rows_of

DEALS = "data_source string, title string, brand string"


def words(text):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFC", text or "").lower()))


def places(title, brand):
    return [i for i in range(len(title)) if brand and title[i:i + len(brand)] == brand]


def plain_split(rows):
    rows = [(source, words(title), words(brand)) for source, title, brand in rows]
    known = {brand for _, title, brand in rows if places(title, brand)}
    counts, first = Counter(), {}
    for source, title, brand in rows:
        if places(title, brand):
            maker = brand
        else:
            if title not in first:
                first[title] = min(((places(title, m)[0], -len(m), m) for m in known if places(title, m)),
                                   default=(0, 0, None))[2]
            maker = first[title] or (brand if brand in known or source == "web_listing" else ())
        seller = brand if source == "api_feed" and brand != maker else ()
        counts[" ".join(maker), " ".join(seller)] += 1
    return sorted((m, s, n) for (m, s), n in counts.items())


def test_by_hand(spark, tmp_path):
    rows = [("api_feed", "Acme Vision 55 TV", "ACME"), ("api_feed", "Acme-Vision TV", "Acme  Vision!"),
            ("api_feed", "The acme vision by Café", "Shop.com"), ("api_feed", "New Café set, acme", "Shop com"),
            ("web_listing", "A Café", "CAFÉ"), ("web_listing", "No name", "Plain"), ("api_feed", "No name", "Plain"),
            ("api_feed", "No name", "acme"), ("api_feed", "No name", None), ("api_feed", "acmes", "--")]
    got = rows_of(makers.seller_brand_split(spark.createDataFrame(rows, DEALS), str(tmp_path)))
    assert got == sorted([("acme", "", 2), ("acme vision", "", 1), ("acme vision", "shop com", 1),
                          ("café", "shop com", 1), ("café", "", 1), ("plain", "", 1), ("", "plain", 1), ("", "", 2)])
    assert got == plain_split(rows)


def test_against_every_brand(spark, tmp_path):
    deals = read_deals(spark, data_dir("odd")).select("data_source", "title", "brand")
    assert rows_of(makers.seller_brand_split(deals, str(tmp_path))) == plain_split(deals.collect())


def test_no_deals(spark, tmp_path):
    assert makers.seller_brand_split(spark.createDataFrame([], DEALS), str(tmp_path)).collect() == []
