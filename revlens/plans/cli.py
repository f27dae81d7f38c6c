"""Command entry: run one of the three jobs for a date, as a scheduler would.

    python -m revlens.plans.cli sales --date 2025-05-20 --tables DIR --warehouse DIR
    python -m revlens.plans.cli churn --date 2026-01-01 --tables DIR --warehouse DIR
    python -m revlens.plans.cli competitor --date 2025-06-01 --tables DIR --warehouse DIR

``sales`` appends the day's funnel to ``sales_funnel_daily``, ``churn``
replaces ``churn_risk_scores`` unless the high-risk share alerts, and
``competitor`` appends the week's merged rows and GMV.  ``--replace`` replaces
the day or week instead of appending to it, which makes a repeated run safe.

With ``--requests FILE`` the sales or competitor job calls the API itself.  The
file has one JSON object a line: the columns in ``REQUESTS``, where ``url`` is the
address to call and ``token_env`` names the environment variable with its token.
The answers are stored under ``landed`` in the warehouse before the job reads them.  The exit code is 0 on success and 1 when the input did not
allow the run.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from revlens.functions.dates import as_date
from revlens.plans import RunFailed
from revlens.plans.churn import churn_risk_weekly_scoring
from revlens.plans.competitor import competitor_insights_weekly_load
from revlens.plans.sales import sales_funnel_daily_load
from revlens.session import RESPONSE_READER_BATCH_ROWS, new_run_dir
from revlens.sources.api import fetch_answers
from revlens.sources.tables import read_table

JOBS = ("sales", "churn", "competitor")

# Per job the landed table, its date column and the columns of a request.
REQUESTS = {
    "sales": ("sales_responses", "request_date", "request_date DATE, page INT, attempt INT, url STRING, token_env STRING"),
    "competitor": ("vendor_responses", "week_ending", "vendor_name STRING, week_ending DATE, page INT, url STRING, token_env STRING"),
}


def land_requests(spark: SparkSession, job: str, requests: str, warehouse: str, **calls) -> DataFrame:
    """Send a file of requests, store the answers in a new folder of the warehouse, and read them back.

    ``calls`` goes to :func:`revlens.sources.api.fetch_answers`.
    """
    table, date_column, columns = REQUESTS[job]
    path = f"{warehouse.rstrip('/')}/landed/{table}-{uuid.uuid4().hex[:12]}"
    fetch_answers(spark.read.schema(columns).json(requests), date_column, **calls).write.parquet(path)
    return spark.read.parquet(path)


def run_job(
    spark: SparkSession,
    job: str,
    run_date: str | dt.date,
    tables_dir: str,
    warehouse: str,
    replace: bool = False,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Run ``job`` for ``run_date`` over ``tables_dir``, storing into ``warehouse``.

    ``calls`` takes the place of the landed response table in ``tables_dir``.
    """
    day = as_date(run_date)
    root = warehouse.rstrip("/")
    if job == "sales":
        return sales_funnel_daily_load(
            read_table(spark, tables_dir, "sales_responses") if calls is None else calls, day, f"{root}/sales_funnel_daily", replace_day=replace
        )
    if job == "churn":
        return churn_risk_weekly_scoring(
            read_table(spark, tables_dir, "accounts"),
            read_table(spark, tables_dir, "logins"),
            read_table(spark, tables_dir, "transactions"),
            day,
            f"{root}/churn_risk_scores",
        ).gate
    if job == "competitor":
        return competitor_insights_weekly_load(
            read_table(spark, tables_dir, "vendor_responses") if calls is None else calls,
            read_table(spark, tables_dir, "vendor_sources"),
            day,
            f"{root}/vendor_raw_weekly",
            f"{root}/gmv_by_category_weekly",
            replace_week=replace,
        )
    raise ValueError(f"unknown job {job!r}; expected one of {JOBS}")


def scheduled_job_entry(
    spark: SparkSession, tables_dir: str, job: str = "sales", run_date: str | dt.date = "2025-05-20", warehouse: str | None = None
) -> DataFrame:
    """Run one job the way the command entry does and return its result rows."""
    return run_job(spark, job, run_date, tables_dir, warehouse or new_run_dir(spark, "warehouse"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revlens.plans.cli", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--date", required=True, help="run date (sales), as-of date (churn) or week (competitor)")
    parser.add_argument("--tables", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--warehouse", required=True, help="folder the job's tables are stored in")
    parser.add_argument("--replace", action="store_true", help="replace the day (sales) or week (competitor) instead of appending")
    parser.add_argument("--requests", help="file of API requests to send first; the job then reads their answers")
    parser.add_argument("--next-key", help="key under which an answer names the next page")
    parser.add_argument("--retries", type=int, default=3, help="further tries after a temporary API failure")
    parser.add_argument(
        "--shuffle-partitions",
        type=int,
        default=None,
        help="partitions each shuffle starts with; adaptive execution merges small ones, so size it for the largest "
        "input (about its bytes / 128 MB)",
    )
    args = parser.parse_args(argv)
    if args.requests and args.job not in REQUESTS:
        parser.error(f"the {args.job} job calls no API")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    builder = SparkSession.builder
    if args.shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(args.shuffle_partitions)).config(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(args.shuffle_partitions)
        )
    spark = (
        builder.appName(f"revlens-{args.job}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.parquet.columnarReaderBatchSize", str(RESPONSE_READER_BATCH_ROWS))
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .getOrCreate()
    )
    try:
        calls = args.requests and land_requests(spark, args.job, args.requests, args.warehouse, next_key=args.next_key, retries=args.retries)
        result = run_job(spark, args.job, args.date, args.tables, args.warehouse, args.replace, calls or None)
        result.show(truncate=False)
    except RunFailed as exc:
        logging.getLogger(__name__).error("%s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
