"""Results follow the stored tables: newly landed files and calls show in the next run."""

import datetime as dt
import json

import pytest

from revlens.functions.dates import as_date
from revlens.operators.rfm import rfm_base_metrics
from revlens.plans import reports
from revlens.sources.tables import sql_query_scan

VENDOR = "response_id BIGINT, vendor_name STRING, week_ending DATE, page INT, fetched_at TIMESTAMP, http_status INT, body STRING"
WEEK = dt.date(2025, 6, 1)


def test_vendor_merge_follows_a_newer_call(spark, workdir):
    # Made-up vendor calls.
    def land(number, gmv, hour):
        body = json.dumps({"data": [{"report_date": "2025-06-0199" if gmv == 1 else "2025-06-01", "category": "a", "gmv": gmv}]})
        row = (number, "acme", WEEK, 1, dt.datetime(2025, 6, 2, hour), 200, body)
        spark.createDataFrame([row], VENDOR).write.mode("append").parquet(f"{workdir}/vendor_responses.parquet")

    spark.createDataFrame([("acme", True)], "vendor_name STRING, enabled BOOLEAN").write.parquet(f"{workdir}/vendor_sources.parquet")
    land(1, 1, 1)
    first = reports.merge_vendor_feeds(spark, workdir, WEEK).collect()
    assert [(r.gmv, r.report_date) for r in first] == [(1.0, None)]
    land(2, 2, 2)
    assert [(r.gmv, r.report_date) for r in reports.merge_vendor_feeds(spark, workdir, WEEK).collect()] == [(2.0, dt.datetime(2025, 6, 1))]
    loaded = reports.competitor_insights_weekly_load_report(spark, workdir, WEEK, f"{workdir}/warehouse")
    assert [r.total_gmv for r in loaded.collect()] == [2.0]


def test_run_dates_are_parsed_whole():
    assert as_date("2025-05-20") == as_date("2025-05-20T10:00:00") == dt.date(2025, 5, 20)
    with pytest.raises(ValueError):
        as_date("2025-05-201")


def test_recency_counts_elapsed_days(spark):
    rows = [(1, dt.datetime(2025, 12, 30, 18), 5.0), (2, dt.datetime(2025, 12, 30), 5.0)]
    base = rfm_base_metrics(spark.createDataFrame(rows, "customer_id BIGINT, transaction_date TIMESTAMP_NTZ, amount DOUBLE"), "2026-01-01")
    assert {r.customer_id: r.recency_days for r in base.collect()} == {1: 1, 2: 2}


def test_sql_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("accounts")
    assert sql_query_scan(spark, "SELECT count(*) AS n FROM accounts, logins", {"accounts": spark.range(5), "logins": spark.range(2)}).first().n == 10
    assert spark.table("accounts").count() == 3
    assert not spark.catalog.tableExists("logins")
    spark.catalog.dropTempView("accounts")
