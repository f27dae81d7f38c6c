"""Daily sales funnel job: landed responses to a validated, stored funnel."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import as_date
from revlens.operators.funnel import (
    DEFAULT_STAGES,
    FUNNEL_CONVERSION_SQL,
    duckdb_funnel_sql,
    clean_sales_records,
    funnel_conversion,
    sales_kpis,
)
from revlens.operators.quality import raise_on_failed_checks, validate_funnel
from revlens.plans import RunFailed
from revlens.session import scratch_root
from revlens.sinks.tables import read_stored, table_exists, write_table
from revlens.sources.responses import (
    SALES_RECORDS_UNWRAP_SQL,
    SALES_RESPONSE_VALIDATION_SQL,
    parsed_sales_calls,
    sales_records_from_calls,
    sales_validation_from_calls,
)

log = logging.getLogger(__name__)

FUNNEL_COLUMNS = (
    "stage",
    "stage_order",
    "users",
    "prev_users",
    "conversion_pct",
    "drop_off_pct",
    "pct_of_total",
    "loaded_date",
)

FUNNEL_SCHEMA = (
    "stage STRING, stage_order INT, users BIGINT, prev_users BIGINT, conversion_pct DOUBLE, "
    "drop_off_pct DOUBLE, pct_of_total DOUBLE, loaded_date DATE"
)


def _reasons(row) -> list[str]:
    reasons = []
    if row["http_error"]:
        reasons.append("failed page")
    if row["invalid_json"]:
        reasons.append("invalid body")
    if row["bad_dates"]:
        reasons.append(f"{row['bad_dates']} unparseable event dates")
    if not row["records"]:
        reasons.append("no records")
    return reasons


def check_sales_day(validation: DataFrame, run_date: dt.date) -> None:
    """Raise :class:`RunFailed` unless the day's validation row says its responses are usable."""
    rows = validation.collect()
    if not rows:
        raise RunFailed(f"sales run {run_date}: no responses landed")
    if not rows[0]["ok"]:
        raise RunFailed(f"sales run {run_date}: " + ", ".join(_reasons(rows[0])))


def sales_funnel_daily_load(
    responses: DataFrame,
    run_date: str | dt.date,
    target: str,
    stages: Sequence[str] = DEFAULT_STAGES,
    replace_day: bool = False,
) -> DataFrame:
    """Run the daily funnel for ``run_date`` and store it in ``target``.

    Fails, writing nothing, when a page failed, a body is invalid, an event
    date cannot be parsed or there are no records.  The funnel then has to
    pass its checks, the day's KPIs are computed and logged, and the rows
    are appended (or, with ``replace_day``, replace that day's partition).
    Returns the funnel rows with ``loaded_date``.
    """
    day = as_date(run_date)
    scratch_root(responses.sparkSession)
    calls = parsed_sales_calls(responses, [day]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_sales_day(sales_validation_from_calls(calls), day)
        clean = clean_sales_records(sales_records_from_calls(calls, with_deal_flag=True))
        # One row per stage: what is checked, stored and returned is computed once.
        funnel = funnel_conversion(clean, stages).withColumn("loaded_date", F.lit(day)).checkpoint()
        raise_on_failed_checks(validate_funnel(funnel), f"sales funnel {day}")
        kpis = sales_kpis(clean).collect()[0]
        log.info("sales KPIs %s: %s", day, kpis.asDict())
        write_table(
            funnel,
            target,
            mode="overwrite" if replace_day else "append",
            partition_by=["loaded_date"],
            replace_partitions=replace_day,
        )
    finally:
        calls.unpersist()
    return funnel.select(*FUNNEL_COLUMNS)


def sales_funnel_backfill(
    spark: SparkSession,
    responses: DataFrame,
    target: str,
    failures_target: str,
    stages: Sequence[str] = DEFAULT_STAGES,
    chunk_days: int = 92,
    resume: bool = True,
    max_chunks: int | None = None,
) -> DataFrame:
    """Run the daily funnel for every request date, resumably.

    Days are processed a chunk at a time, each chunk as one distributed
    job over all its days.  A chunk's calls are parsed once and kept
    (memory, spilling to disk) for both its validation and its funnel, so
    bodies are never parsed twice.  Good days are stored with dynamic
    partition overwrite, so a rerun replaces a day instead of duplicating
    it; with ``resume`` days already stored are skipped.  Days that fail
    validation are never stored, so every run validates them again and
    ``failures_target`` lists them all with their reasons once the run
    completes.  ``max_chunks`` stops early (as an interrupted run would).
    Returns the stored rows of the good days.
    """
    days = sorted(r[0] for r in responses.select("request_date").distinct().collect())  # one row per calendar day
    done: set[dt.date] = set()
    if resume and table_exists(spark, target):
        done = {r[0] for r in read_stored(spark, target).select("loaded_date").distinct().collect()}
    todo = [d for d in days if d not in done]
    chunks = [todo[i : i + chunk_days] for i in range(0, len(todo), chunk_days)]
    good = set(done) & set(days)
    failed: list[tuple[dt.date, str]] = []
    for n, chunk in enumerate(chunks):
        if max_chunks is not None and n >= max_chunks:
            break
        calls = parsed_sales_calls(responses, chunk).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            checks = sales_validation_from_calls(calls).collect()  # one row per day of the chunk
            ok_days = sorted(r["request_date"] for r in checks if r["ok"])
            failed += [(r["request_date"], ", ".join(_reasons(r))) for r in checks if not r["ok"]]
            if ok_days:
                records = sales_records_from_calls(calls).filter(F.col("request_date").isin(ok_days))
                funnel = funnel_conversion(records, stages, by=["request_date"]).withColumnRenamed(
                    "request_date", "loaded_date"
                )
                # Every day written here validated with records, so the funnel
                # is not empty and the write needs no emptiness probe.  A day is
                # five rows, so each day is written as one file.
                write_table(
                    funnel.select(*FUNNEL_COLUMNS).repartition("loaded_date"),
                    target,
                    mode="overwrite",
                    partition_by=["loaded_date"],
                    replace_partitions=True,
                    skip_empty=False,
                )
            good.update(ok_days)
        finally:
            calls.unpersist()
        log.info("sales backfill checked %d days up to %s", len(chunk), chunk[-1])
    spark.createDataFrame(sorted(failed), "request_date DATE, reasons STRING").write.mode("overwrite").parquet(
        failures_target
    )
    if not table_exists(spark, target):
        return spark.createDataFrame([], FUNNEL_SCHEMA)
    return read_stored(spark, target).filter(F.col("loaded_date").isin(sorted(good))).select(*FUNNEL_COLUMNS)


# DuckDB statements of the stored funnel rows: the daily load for 2025-05-20,
# and the backfill over every day whose responses validate.
SALES_FUNNEL_DAILY_LOAD_SQL = f"SELECT f.*, DATE '2025-05-20' AS loaded_date FROM ({FUNNEL_CONVERSION_SQL}) f"

SALES_FUNNEL_BACKFILL_SQL = f"""
SELECT stage, stage_order, users, prev_users, conversion_pct, drop_off_pct, pct_of_total, request_date AS loaded_date
FROM ({duckdb_funnel_sql(
    f"SELECT * FROM ({SALES_RECORDS_UNWRAP_SQL}) r WHERE request_date IN "
    f"(SELECT request_date FROM ({SALES_RESPONSE_VALIDATION_SQL}) v WHERE ok)",
    "request_date",
)}) f
"""
