"""Archived CSV files into the dated deals table, against Python's csv module."""

import csv
import datetime as dt
import io
import random

from dealscope.plans.backfill import date_in_name, load_deal_files
from dealscope.sources.csv_lines import DEALS_CSV_COLUMNS
from dealscope.sources.files import file_names, read_numbered_lines
from tests.conftest import rows_of

HEADER = ",".join(DEALS_CSV_COLUMNS)


def deal(title, description="", label="TV"):
    row = ["api_feed", title, label, "Acme", "$5.00", "", "True", "4.5", "12.0", "", "", description]
    text = io.StringIO()
    csv.writer(text, lineterminator="").writerow(row)
    return text.getvalue()


def titles(table):
    return sorted((r.file_name, r.title, r.description) for r in table.collect())


def test_records_across_byte_ranges(spark, tmp_path):
    draw = random.Random(5)
    # Made-up descriptions whose quotes, commas and line breaks fall anywhere in the file.
    want = [(f"TV {i}", "".join(draw.choice(['a', ',', '"', '\n', 'long words ', '\r', 'é']) for _ in range(
        draw.randint(1, 60)))) for i in range(1500)]
    folder = tmp_path / "archive"
    folder.mkdir()
    name = "merged 1+1_20260105%41.csv"
    with open(folder / name, "w", newline="") as out:
        out.write("\n".join([HEADER, *(deal(t, d) for t, d in want[:700]), "", HEADER,
                             *(deal(t, d) for t, d in want[700:])]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_numbered_lines(spark, str(folder), str(tmp_path / "lines"))
        assert spark.read.parquet(str(tmp_path / "lines")).select("start").distinct().count() > 10
        with open(folder / name, newline="") as text:
            assert [r.line for r in lines.orderBy("line_no").collect()] == text.read().split("\n")[:-1]
        got = load_deal_files(spark, str(folder), str(tmp_path / "deals"), chunk_lines=50)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert titles(got) == sorted((name, t, d) for t, d in want)
    row = got.first()
    assert row.snapshot_date == dt.date(2026, 1, 5) and row.amount_rating == 12 and row.multi_item_t_f


def test_types_open_quotes_and_quarantine(spark, tmp_path):
    folder, root = tmp_path / "archive", str(tmp_path / "deals")
    folder.mkdir()
    unclosed = deal("Wall mount") + '"to the end, ""all\nof it'
    (folder / "a.csv").write_text("\n".join([deal("Smart TV 55", label="Old"), "too,few", unclosed]) + "\n")
    (folder / "b.csv").write_text('only,"one\nbad record\n')
    (folder / "c.csv").write_text("")
    got = load_deal_files(spark, str(folder), root)
    assert [(r.title, r.type, r.description, r.snapshot_date) for r in got.orderBy("title").collect()] == [
        ("Smart TV 55", "TV", None, None), ("Wall mount", "Accessory", 'to the end, "all\nof it', None)]
    bad = spark.read.parquet(f"{root}/quarantine").orderBy("file_name", "line_no")
    assert [(r.file_name, r.first_line_no, r.text, r.n_fields) for r in bad.collect()] == [
        ("a.csv", 2, "too,few", 2), ("b.csv", 1, 'only,"one', 2), ("b.csv", 1, "bad record", 2)]
    assert sorted(r[0] for r in file_names(spark, str(folder)).collect()) == ["a.csv", "b.csv", "c.csv"]


def test_loading_again_replaces_the_rows_of_a_file(spark, tmp_path):
    root = str(tmp_path / "deals")
    for step, files in enumerate([{"a": ["x", "x"], "b": ["y"]}, {"a": ["z"]}, {"a": ["z"]}, {"b": []}]):
        folder = tmp_path / f"load{step}"
        folder.mkdir()
        for name, found in files.items():
            (folder / name).write_text("".join(deal(t) + "\n" for t in found))
        got = load_deal_files(spark, str(folder), root)
        assert titles(got) == [[("a", "x", None), ("a", "x", None), ("b", "y", None)],
                               [("a", "z", None), ("b", "y", None)], [("a", "z", None), ("b", "y", None)],
                               [("a", "z", None)]][step]


def test_dates_in_names(spark):
    names = ["x_20260105.csv", "123456789_20260106", "20261301_20260101", "none", "2026010 20260107x"]
    got = rows_of(spark.createDataFrame([(n,) for n in names], "n string").select("n", date_in_name("n")))
    assert dict(got) == {names[0]: dt.date(2026, 1, 5), names[1]: dt.date(2026, 1, 6), names[2]: None,
                         names[3]: None, names[4]: dt.date(2026, 1, 7)}
