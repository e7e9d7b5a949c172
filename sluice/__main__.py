"""Run one query over a folder of feed tables and write the result as Parquet.

    python -m sluice --list
    python -m sluice QUERY BASE_DIR OUT_DIR [--mode overwrite]
    python -m sluice QUERY BASE_DIR --show 20
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sluice.plans.catalog import queries


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the query, and return the exit status."""
    ap = argparse.ArgumentParser(prog="sluice", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("query", nargs="?")
    ap.add_argument("base_dir", nargs="?")
    ap.add_argument("out_dir", nargs="?")
    ap.add_argument("--list", action="store_true", help="list the queries")
    ap.add_argument("--mode", default="errorifexists", help="save mode for OUT_DIR")
    ap.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = ap.parse_args(argv)
    qs = queries()
    if args.list:
        for name in sorted(qs):
            doc = (qs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not args.query or not args.base_dir or (not args.out_dir and not args.show):
        ap.print_usage()
        return 2
    if args.query not in qs:
        print(f"unknown query {args.query!r}; see --list", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"sluice-{args.query}").getOrCreate()
    df = qs[args.query](spark, args.base_dir)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        df.write.mode(args.mode).parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
