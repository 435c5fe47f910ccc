"""Command line: ``python -m salesmart <job> --sources DIR --target DIR``.

Jobs:

* ``ingest``     write the staged sales and their quarantines under the target
* ``refresh``    rebuild, validate and publish the mart under the target
* ``report``     write the report tables and summary for the published mart
* ``reconcile``  run the source-versus-mart checks and write their rows
"""

from __future__ import annotations

import argparse

from salesmart.plans import mart as mart_plans
from salesmart.plans import reconcile, refresh, render, staging
from salesmart.session import build_session
from salesmart.sources import Sources


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    parser.add_argument("job", choices=["ingest", "refresh", "report", "reconcile"])
    parser.add_argument("--sources", required=True, help="folder of <table>.parquet extracts")
    parser.add_argument("--target", required=True, help="mart store (or output) folder")
    parser.add_argument("--output", help="report or check output folder")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    src = Sources.from_root(spark, args.sources)
    if args.job == "ingest":
        for name, path in staging.write_ingest(src, args.target).items():
            print(name, path)
    elif args.job == "refresh":
        refresh.refresh_sales_mart(src, args.target).show()
    elif args.job == "report":
        published = refresh.read_published_mart(spark, args.target)
        render.render_business_report(spark, mart_plans.denormalize_sales(published),
                                      mart_plans.denormalize_customers(published),
                                      args.output or f"{args.target}/report").show(truncate=False)
    else:
        published = refresh.read_published_mart(spark, args.target)
        reconcile.run_reconciliation_suite(src, mart_plans.denormalize_sales(published),
                                           mart_plans.denormalize_customers(published),
                                           args.output or f"{args.target}/checks").show()


if __name__ == "__main__":
    main()
