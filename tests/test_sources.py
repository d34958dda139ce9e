"""Readers of raw inputs: JSON responses, listing HTML, API extracts, CSV
lines and result folders."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from dealscope.plans import deals_table as dt
from dealscope.plans import refresh
from dealscope.session import tables
from dealscope.sources import extract, results
from dealscope.sources.csv_lines import (DEALS_CSV_COLUMNS, assemble_records, bad_records,
                                         parse_records, typed_deals)
from tests.brute import python_amount, python_bin
from tests.conftest import assert_matches_sql, data_dir, rows_of

FOLDERS = ["sf0.001", "odd"]


# Card markup made up for the test, shaped like the stored listing pages.
CARD = """<div class="product-card tile">
  <a href="/p/1"><img src="1.png"></a>
  <a href="/p/1" aria-label="Acme 55&quot; Smart TV">View</a>
  <div class="brand-wrap row"><a>Acme</a><span>New</span></div>
  <div class="price-sale big">$399.99</div>
  <div class="price-reg small">reg $499.99</div>
  <span class="deal-badge small">Sale</span>
  <ul><li>4K &amp; HDR<li>Three <b>HDMI</b> ports</ul>
  <span>Overall rating</span><span>4.6 out of 5 stars with 12 ratings</span>
</div>"""


def _page(*cards):
    return "<html><body><section>" + "".join(cards) + "</section></body></html>"


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("fn,sql", [
    (extract.extract_raw_prices, extract.EXTRACT_RAW_PRICES_SQL),
    (extract.coerce_extract_numbers, extract.COERCE_EXTRACT_NUMBERS_SQL),
    (extract.conform_api_extract, extract.CONFORM_API_EXTRACT_SQL),
])
def test_extract_matches_sql(spark, folder, fn, sql):
    df = fn(tables(spark, data_dir(folder), "api_extract"))
    assert_matches_sql(df, sql, data_dir(folder))


def test_raw_price_literals(spark):
    texts = [("{'value': None, 'raw': '$9.50'}", "$9.50"), ("{'value': 1}", None), ("junk", None),
             (None, None), ("None", None), ('{"raw": "$1.00"}', "$1.00"), ("{'raw': None}", None)]
    df = spark.createDataFrame(texts, "p string, want string")
    for r in df.select(extract.raw_from_literal("p").alias("got"), "want").collect():
        assert r.got == r.want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("fn,sql", [
    (refresh.scan_result_dirs, results.SCAN_RESULT_DIRS_SQL),
    (refresh.count_dashboard_from_result_files, results.COUNT_DASHBOARD_FROM_RESULT_FILES_SQL),
    (refresh.rating_dashboard_from_result_files, results.RATING_DASHBOARD_FROM_RESULT_FILES_SQL),
    (refresh.pricediff_dashboard_from_result_files,
     results.PRICEDIFF_DASHBOARD_FROM_RESULT_FILES_SQL),
])
def test_result_files_match_sql(spark, folder, fn, sql):
    assert_matches_sql(fn(spark, data_dir(folder)), sql, data_dir(folder))


def _python_csv_records(lines_df):
    """Brute force: join each file's lines and parse them with the csv module."""
    by_file = {}
    for r in lines_df.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    out = []
    for name, lines in by_file.items():
        lines.sort()
        text = "\n".join(line for _, line in lines)
        line_of_offset, pos = [], 0
        for no, line in lines:
            line_of_offset.append((pos, no))
            pos += len(line) + 1
        reader = csv.reader(io.StringIO(text, newline=""), strict=False)
        for fields in reader:
            out.append((name, tuple(fields)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_records_match_python_csv(spark, folder):
    lines = tables(spark, data_dir(folder), "deal_csv_lines")
    parsed = parse_records(assemble_records(lines, chunk_lines=7))
    got = sorted((r.file_name, tuple("" if f is None else f for f in r.fields))
                 for r in parsed.collect())
    want = sorted((name, fields) for name, fields in _python_csv_records(lines)
                  if fields and fields[0] != DEALS_CSV_COLUMNS[0])
    assert got == want


def test_csv_chunking_does_not_change_records(spark):
    lines = tables(spark, data_dir("odd"), "deal_csv_lines")
    a = sorted(assemble_records(lines, chunk_lines=3).collect())
    b = sorted(assemble_records(lines, chunk_lines=1_000_000).collect())
    assert a == b


def test_read_deals_csv_types(spark):
    df = dt.read_deals_csv(spark, data_dir("sf0.001"))
    assert [f.dataType.simpleString() for f in df.schema.fields][-6:] == [
        "boolean", "double", "bigint", "timestamp", "timestamp", "string"]
    assert df.where(F.col("data_source") == "data_source").count() == 0


def test_dashboard_from_raw_equals_rating_dashboard_of_built_deals(spark, tmp_path):
    from dealscope.operators import reports
    folder = data_dir("odd")
    deals = dt.build_deals_table(spark, folder, str(tmp_path / "build"))
    got = refresh.refresh_dashboard_from_raw(spark, folder)
    assert rows_of(got) == rows_of(reports.rating_by_filter(deals))


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_count_jobs_brute_force(spark, folder):
    lines = tables(spark, data_dir(folder), "deal_csv_lines")
    records = [f for _, f in _python_csv_records(lines)
               if f and f[0] != DEALS_CSV_COLUMNS[0] and len(f) == 12]
    want = {}
    for f in records:
        for label, i in (("source", 0), ("type", 2), ("brand", 3)):
            want[(label, f[i])] = want.get((label, f[i]), 0) + 1
    got = {(r.filter_type, r.name): r["count"]
           for r in refresh.count_by_filter_from_csv(spark, data_dir(folder)).collect()}
    assert got == want


def test_stray_quote_record_is_counted_but_not_put_together(spark):
    # Made-up CSV lines: a stray quote opens a field that never closes.
    header = ",".join(DEALS_CSV_COLUMNS)
    good = "api_feed,TV,TV,Acme,$1,$2,False,4.0,3.0,,,desc"
    rows = [("f.csv", 1, header), ("f.csv", 2, good), ("f.csv", 3, "a,b"),
            ("f.csv", 4, 'api_feed,"broken,x')]
    rows += [("f.csv", 5 + i, good) for i in range(30)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    records = assemble_records(lines, chunk_lines=7)
    parsed = parse_records(records)
    assert typed_deals(parsed).count() == 1
    assert sorted((r.line_no, r.n_fields, r.reason) for r in bad_records(parsed).collect()) == [
        (3, 2, "field_count"), (4, 2, "open_quote")]
    broken = records.where("first_line_no = 4").first()
    assert (broken.n_lines, broken.record) == (31, None)


def test_record_of_many_lines_is_whole(spark):
    # Made-up CSV lines: one description of 20,000 lines, with commas.
    start = 'api_feed,TV,TV,Acme,$1,$2,False,4.0,3.0,,,"first'
    rows = [("f.csv", 1, start), *[("f.csv", i, f"line, {i}") for i in range(2, 20_001)],
            ("f.csv", 20_001, 'last"')]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    deal = typed_deals(parse_records(assemble_records(lines, chunk_lines=999))).collect()
    assert [d.description.count("\n") for d in deal] == [20_000]


def _py_bin(text):
    try:
        return python_bin(float(text)) if text else 0.0
    except ValueError:
        return 0.0


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_rating_and_price_jobs_brute_force(spark, folder):
    lines = tables(spark, data_dir(folder), "deal_csv_lines")
    records = [f for _, f in _python_csv_records(lines)
               if f and f[0] != DEALS_CSV_COLUMNS[0] and len(f) == 12]
    hist = {}
    sums = {}
    for f in records:
        for label, i in (("type", 2), ("brand", 3)):
            key = (label, f[i], _py_bin(f[7]))
            hist[key] = hist.get(key, 0) + 1
        d, lst = python_amount(f[4] or None), python_amount(f[5] or None)
        if d is not None and lst is not None:
            total, n = sums.get(f[0], (0, 0))
            sums[f[0]] = (total + (lst - d), n + 1)
    got = {(r.filter_type, r.name, r.rating): r.rating_count
           for r in refresh.rating_by_filter_from_csv(spark, data_dir(folder)).collect()}
    assert got == hist
    means = {r.data_source: r.avg_price_diff
             for r in refresh.avg_price_diff_from_csv(spark, data_dir(folder)).collect()}
    assert set(means) == set(sums)
    for source, (total, n) in sums.items():
        assert abs(means[source] - float(total) / n) < 1e-9
