"""Command-line entry for the scheduled jobs, for use with spark-submit.

    spark-submit --py-files dealscope.zip -m dealscope refresh-reports DATA_DIR OUT_ROOT
    python -m dealscope count DATA_DIR brand OUT_PATH

``DATA_DIR`` holds the stored tables as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse

from dealscope.operators import aggregates
from dealscope.plans import deals_table, exports, incremental, refresh
from dealscope.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="dealscope", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh-reports", help="six result folders and three dashboards")
    r.add_argument("data_dir"), r.add_argument("out_root")
    b = sub.add_parser("build-deals", help="deals table and quarantine from raw inputs")
    b.add_argument("data_dir"), b.add_argument("out_dir")
    i = sub.add_parser("refresh-counts", help="add new snapshot dates to the count dashboard")
    i.add_argument("data_dir"), i.add_argument("state_root")
    i.add_argument("--dates-per-commit", type=int, default=None)
    e = sub.add_parser("export-csv", help="deals as header-led CSV files")
    e.add_argument("data_dir"), e.add_argument("out_path")
    c = sub.add_parser("count", help="deals per value of a column, as CSV files")
    c.add_argument("data_dir"), c.add_argument("column"), c.add_argument("out_path")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "refresh-reports":
        refresh.refresh_reports(aggregates.read_deals(spark, args.data_dir), args.out_root)
    elif args.command == "build-deals":
        deals_table.build_deals_table(spark, args.data_dir, args.out_dir)
    elif args.command == "refresh-counts":
        incremental.incremental_count_refresh(spark, args.data_dir, args.state_root,
                                              args.dates_per_commit)
    elif args.command == "export-csv":
        exports.export_deals_csv(aggregates.read_deals(spark, args.data_dir), args.out_path)
    elif args.command == "count":
        deals = aggregates.read_deals(spark, args.data_dir)
        exports.write_table_csv(aggregates.count_by(deals, args.column).orderBy("name"),
                                args.out_path)
    return 0
