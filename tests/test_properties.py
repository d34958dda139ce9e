"""Property tests: random price texts and ratings against the plain-Python
rules, many examples per Spark pass."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dealscope.functions import price_amount, rating_bin
from tests.brute import python_amount, python_bin

_number = st.builds(
    lambda sign, whole, frac, commas: sign + (f"{whole:,}" if commas else str(whole)) + frac,
    st.sampled_from(["", "", "+", "-"]), st.integers(0, 10_000_000),
    st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=6).map(lambda d: "." + d),
              st.just(".")),
    st.booleans())
_price = st.builds(
    lambda pre, a, sep, b, post: pre + a + sep + b + post,
    st.sampled_from(["", "$", " $", "US$", "  "]), _number,
    st.sampled_from(["", "", " - ", "-", " - $", " -  ", " – "]),
    st.one_of(st.just(""), _number), st.sampled_from(["", " ", "\n", "x", " - 7"]))
_texts = st.lists(st.one_of(_price, st.none(), st.text(" $,.-0123456789abc", max_size=8)),
                  min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=_texts)
def test_price_amount_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(price_amount("p")).collect()]
    assert got == [python_amount(t) for t in texts]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ratings=st.lists(st.one_of(st.none(), st.floats(-2, 8), st.just(float("nan")),
                                  st.sampled_from([4.4999999, 0.49999999, 4.5, 0.5, 3.9999999])),
                        min_size=1, max_size=60))
def test_rating_bin_matches_python(spark, ratings):
    df = spark.createDataFrame([(r,) for r in ratings], "r double")
    got = [r[0] for r in df.select(rating_bin("r")).collect()]
    assert got == [python_bin(r) for r in ratings]


_field = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1,
                 max_size=12).filter(lambda s: s.strip() != "")


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet='ab ,"\n\'x', max_size=10)),
                      min_size=1, max_size=20))
def test_csv_export_round_trip(spark, tmp_path_factory, texts):
    """Made-up titles with commas, quotes and line breaks survive export and re-reading."""
    from pyspark.sql import functions as F

    from dealscope.plans.exports import export_deals_csv
    from dealscope.sources.csv_lines import (DEALS_CSV_COLUMNS, assemble_records, parse_records,
                                             typed_deals)
    rows = [("api_feed", t, None, "b", "$1", "$2", True, 4.0, 3, None, None, t) for t in texts]
    schema = ("data_source string, title string, type string, brand string, deal_price string, "
              "list_price string, multi_item_t_f boolean, avg_rating double, amount_rating long, "
              "deal_start timestamp, deal_end timestamp, description string")
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path_factory.mktemp("csv") / "out")
    export_deals_csv(df, path)
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), "value")
    lines = files.select("file_name", F.posexplode(F.split("value", "\n")).alias("i", "line")) \
        .select("file_name", (F.col("i") + 1).alias("line_no"), "line")
    back = typed_deals(parse_records(assemble_records(lines))).select("title", "description")
    want = sorted(((t or None, t or None) for t in texts), key=str)
    got = sorted(((r.title, r.description) for r in back.collect()), key=str)
    assert got == want
    assert len(DEALS_CSV_COLUMNS) == 12
