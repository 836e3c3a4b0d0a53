"""Command line: build the warehouse, run a report, or query the published tables.

    python -m evmart build  --data DIR --warehouse DIR [--year 2022]
    python -m evmart build  --registrations CSV_FILES --income JSON_FILES --warehouse DIR [--year 2022] [--keep-keys]
    python -m evmart report NAME --data DIR [--out DIR] [--param key=value ...]
    python -m evmart sql "SELECT ..." --warehouse DIR [--export NAME --out DIR]

``build`` prints the constraint summary of the load and says whether it was
published; with ``--keep-keys`` members of the published dimensions keep their
keys. ``report`` runs any job of ``evmart.jobs`` and shows its rows, or
writes them as CSV under ``--out``. ``sql`` runs one read-only query over the
latest published tables. An export replaces an earlier one of its name; the
folder that holds it is printed.
"""

from __future__ import annotations

import argparse
import sys

from evmart import jobs
from evmart.operators.csv_export import replace_export
from evmart.plans.exports import RefusedQuery, export_query, query
from evmart.plans.validation import build_warehouse
from evmart.plans.warehouse import latest_published
from evmart.session import default_session


def _params(pairs: list[str]) -> dict[str, object]:
    out: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="evmart", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="full refresh of the warehouse")
    build.add_argument("--data")
    build.add_argument("--registrations")
    build.add_argument("--income")
    build.add_argument("--keep-keys", action="store_true")
    build.add_argument("--warehouse", required=True)
    build.add_argument("--year", type=int, default=jobs.YEAR)
    report = sub.add_parser("report", help="run one job")
    report.add_argument("name")
    report.add_argument("--data", required=True)
    report.add_argument("--out")
    report.add_argument("--param", action="append", default=[])
    report.add_argument("--rows", type=int, default=20)
    sql = sub.add_parser("sql", help="query the published warehouse")
    sql.add_argument("text")
    sql.add_argument("--warehouse", required=True)
    sql.add_argument("--export")
    sql.add_argument("--out")
    sql.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = default_session()
    if args.command == "build":
        if not args.data and not (args.registrations and args.income):
            parser.error("build needs --data, or --registrations and --income")
        lines = args.registrations or jobs.registrations_path(args.data)
        income = args.income or jobs.income_path(args.data)
        summary = build_warehouse(spark, lines, income, args.warehouse, args.year, keep_keys=args.keep_keys)
        summary.where("violations > 0").show(60, truncate=False)
        print("published:", latest_published(spark, args.warehouse) or "nothing")
        return 0
    if args.command == "report":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown job: {args.name}", file=sys.stderr)
            return 2
        result = job(spark, args.data, **_params(args.param))
        if args.out:
            print(replace_export(result, args.out, args.name))
        else:
            result.show(args.rows, truncate=False)
        return 0
    tables_root = latest_published(spark, args.warehouse)
    if tables_root is None:
        print("nothing is published under", args.warehouse, file=sys.stderr)
        return 2
    try:
        if args.export:
            if not args.out:
                print("--export needs --out", file=sys.stderr)
                return 2
            print(export_query(spark, args.text, args.export, tables_root, args.out))
        else:
            query(spark, args.text, tables_root).show(args.rows, truncate=False)
    except RefusedQuery as refused:
        print("refused:", refused, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
