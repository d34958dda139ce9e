"""Crawls and stored result files checked for completeness, on small tables worked out by hand."""

from dealscope.sources import results
from tests.conftest import rows_of

CARD = '<div class="product-card tile">x</div>'
LAST, MORE = '<button class="pager-next" disabled>', '<button class="pager-next">'


def test_counts_against_histograms(spark):
    files = {"r/a/output-count-brand": ["Acme\t3.0", "\t2", "Only:count\t1", "no tab", "Bad\tx"],
             "r/a/output-rating-brand": ["Acme:4.5\t1", "Acme:0\t2.0", ":0\t1", "new:x:4\t5", "colonless\t3"],
             "r/a/output-count-type": ["TV\t3"], "output-count-type": ["TV\t3"], "output-rating-type": ["TV:1\t3"],
             "r/b/output-count-type": ["TV\t3"], "r/b/output-rating-type": ["broken"]}
    lines = [(f, line) for f, found in files.items() for line in found]
    df = spark.createDataFrame([(i, 1, f, "part-r-00000", i, line) for i, (f, line) in enumerate(lines)],
                               "line_id long, run_id long, folder string, part_file string, line_no int, line string")
    compared, bad = results.reconcile_results(df)
    assert rows_of(compared) == [
        ("", "type", "TV", 3, 3, 0), ("r/a", "brand", "", 2, 1, 1), ("r/a", "brand", "Acme", 3, 3, 0),
        ("r/a", "brand", "Only:count", 1, None, 1), ("r/a", "brand", "new:x", None, 5, -5)]
    assert sorted((r.line, r.reason) for r in bad.collect()) == [
        ("Bad\tx", "no_number"), ("broken", "unsplittable_line"), ("colonless\t3", "unsplittable_line"),
        ("no tab", "unsplittable_line")]
