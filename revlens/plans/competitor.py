"""Weekly competitor job: merge vendor feeds, store raw rows and GMV."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import as_date
from revlens.operators.market import (
    competitor_pricing_index,
    enabled_vendors,
    feed_delivery,
    gmv_by_category,
    merge_vendor_feeds,
    with_sent_columns,
)
from revlens.plans import RunFailed
from revlens.session import scratch_root
from revlens.sinks.tables import read_stored, table_exists, write_table

log = logging.getLogger(__name__)

GMV_SCHEMA = "category STRING, vendor_source STRING, total_gmv DOUBLE, week_ending DATE"


def competitor_insights_weekly_load(
    vendor_responses: DataFrame,
    vendor_sources: DataFrame,
    week: str | dt.date,
    raw_target: str,
    gmv_target: str,
    replace_week: bool = False,
) -> DataFrame:
    """Merge one week's feeds, append them raw, append GMV; return the GMV rows.

    Fails, writing nothing, when no enabled feed delivered records for the
    week.  The raw table also gets every field that a vendor sent beyond the
    declared ones, as a text column that earlier weeks read as null.  With
    ``replace_week`` both tables' rows of the week are replaced, so a run that
    broke off between the two writes can be repeated.  The pricing index is
    computed and logged, not stored.
    """
    w = as_date(week)
    vendors = enabled_vendors(vendor_sources)
    scratch_root(vendor_responses.sparkSession)
    merged = merge_vendor_feeds(vendor_responses, vendors, [w], extras=True).checkpoint()
    if merged.isEmpty():
        raise RunFailed(f"competitor run {w}: every enabled feed was empty or failed")
    how = {"mode": "overwrite" if replace_week else "append", "partition_by": ["week_ending"], "replace_partitions": replace_week}
    write_table(with_sent_columns(merged), raw_target, add_columns=True, **how)
    gmv = gmv_by_category(merged)
    write_table(gmv, gmv_target, **how)
    for row in competitor_pricing_index(merged).orderBy("competitor").toLocalIterator():
        log.info("competitor run %s: %s has pricing index %s", w, row["competitor"], row["avg_pricing_index"])
    return gmv


def competitor_insights_backfill(
    spark: SparkSession,
    vendor_responses: DataFrame,
    vendor_sources: DataFrame,
    raw_target: str,
    gmv_target: str,
    failures_target: str,
    chunk_weeks: int = 13,
    resume: bool = True,
    max_chunks: int | None = None,
) -> DataFrame:
    """Run the weekly load for every week, resumably, each good week stored once.

    Weeks where every enabled feed is empty or failed are recorded in
    ``failures_target``.  Good weeks are merged a chunk at a time in one
    job per chunk and both tables are written with dynamic partition
    overwrite on week_ending; GMV is written last, so a week counts as done
    only once its GMV partition exists.  Returns the stored GMV rows of the
    good weeks.
    """
    vendors = enabled_vendors(vendor_sources)
    weeks = feed_delivery(vendor_responses, vendors).groupBy("week_ending").agg(
        F.bool_or("week_has_data").alias("ok")
    ).collect()  # one row per week
    good = sorted(r["week_ending"] for r in weeks if r["ok"])
    failed = [(r["week_ending"], "every enabled feed empty or failed") for r in weeks if not r["ok"]]
    spark.createDataFrame(failed, "week_ending DATE, reason STRING").write.mode("overwrite").parquet(failures_target)
    done: set[dt.date] = set()
    if resume and table_exists(spark, gmv_target):
        done = {r[0] for r in read_stored(spark, gmv_target).select("week_ending").distinct().collect()}
    todo = [w for w in good if w not in done]
    chunks = [todo[i : i + chunk_weeks] for i in range(0, len(todo), chunk_weeks)]
    for n, chunk in enumerate(chunks):
        if max_chunks is not None and n >= max_chunks:
            break
        merged = merge_vendor_feeds(vendor_responses, vendors, chunk, extras=True).persist(StorageLevel.MEMORY_AND_DISK)
        # Every week in the chunk has data, so neither write needs an emptiness
        # probe.  GMV is a few rows per week, so each week is one file.
        write_table(
            with_sent_columns(merged),
            raw_target,
            mode="overwrite",
            partition_by=["week_ending"],
            replace_partitions=True,
            skip_empty=False,
            add_columns=True,
        )
        write_table(
            gmv_by_category(merged).repartition("week_ending"),
            gmv_target,
            mode="overwrite",
            partition_by=["week_ending"],
            replace_partitions=True,
            skip_empty=False,
        )
        merged.unpersist()
        log.info("competitor backfill stored %d weeks up to %s", len(chunk), chunk[-1])
    if not table_exists(spark, gmv_target):
        return spark.createDataFrame([], GMV_SCHEMA)
    return read_stored(spark, gmv_target).filter(F.col("week_ending").isin(good)).select(
        "category", "vendor_source", "total_gmv", "week_ending"
    )
