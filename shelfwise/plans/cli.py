"""Command-line runner for the writing jobs.

    python -m shelfwise.plans.cli <job> --feeds <feeds root> --out <output folder>

Jobs: sales_ingest, product_master, replenishment, replenishment_report, reconciliation,
exception_register, clearance, range_review, demand_model, net_purchases,
weekly_forecasts, slow_stock_clearance, store_allocation. Each overwrites its own tables under ``--out``, so a rerun after a failure is safe.
"""

from __future__ import annotations

import argparse
import json

from shelfwise.plans import jobs
from shelfwise.session import build_session

JOBS = {
    "sales_ingest": jobs.run_sales_ingest,
    "product_master": jobs.run_product_master,
    "replenishment": jobs.run_replenishment,
    "replenishment_report": jobs.export_replenishment_report,
    "reconciliation": jobs.run_reconciliation,
    "exception_register": jobs.run_exception_register,
    "clearance": jobs.run_clearance,
    "range_review": jobs.run_range_review,
    "demand_model": jobs.run_demand_model,
    "net_purchases": jobs.run_net_purchases,
    "weekly_forecasts": jobs.run_weekly_forecasts,
    "slow_stock_clearance": jobs.run_slow_stock_clearance,
    "store_allocation": jobs.run_store_allocation,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n", 1)[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--feeds", required=True, help="folder with one Parquet dataset per feed")
    parser.add_argument("--out", required=True, help="output folder for the job's tables")
    parser.add_argument("--master", default=None, help="Spark master (default: the submitting environment's)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.feeds, args.out)
    print(json.dumps(result if isinstance(result, dict) else {args.job: result}))


if __name__ == "__main__":
    main()
