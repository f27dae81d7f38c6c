"""Physical plans: no Python UDFs, filters reach the scan, no single-task windows over customers."""

import re

from revlens.operators import rfm
from revlens.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_reports(spark, sf001):
    for report in (reports.funnel_conversion, reports.customer_activity_rollup, reports.merge_vendor_feeds, reports.sales_kpis_daily):
        plan = _plan(report(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, report.__name__


def test_date_filters_reach_the_scan(spark, sf001):
    plan = _plan(reports.funnel_conversion(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*request_date", plan)
    roll = _plan(reports.customer_activity_rollup(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*login_date", roll)
    assert re.search(r"PushedFilters: \[[^\]]*transaction_date", roll)


def test_rank_window_is_partitioned_when_customers_exceed_a_band(spark, sf001):
    base = reports.rfm_base_metrics(spark, sf001)
    ranked = rfm.frequency_rank(base, rows_per_band=300)
    window_line = _plan(ranked).split("Window [", 1)[1].split("\n", 1)[0]
    assert "_band" in window_line
    ranks = sorted(r["rank"] for r in ranked.collect())
    assert ranks == list(range(1, len(ranks) + 1))
