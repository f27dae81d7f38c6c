import datetime as dt
import json
from decimal import Decimal

import pytest

from revlens.plans import RunFailed
from revlens.plans.churn import churn_risk_weekly_scoring
from revlens.plans.competitor import competitor_insights_backfill, competitor_insights_weekly_load
from revlens.plans.sales import sales_funnel_backfill, sales_funnel_daily_load
from revlens.sinks.tables import read_stored, table_exists

SALES = "response_id BIGINT, request_date DATE, page INT, attempt INT, http_status INT, body STRING"
DAYS = [dt.date(2025, 5, d) for d in range(1, 8)]


def _body(day, customers):
    stages = ["Lead Created", "Demo Scheduled", "Closed Won"]
    recs = [{"customer_id": c, "stage_name": stages[c % 3], "event_date": day.isoformat(), "deal_value": float(c)} for c in customers]
    return json.dumps({"records": recs})


def _responses(spark):
    # Made-up landed calls: seven days, one with a failed retry and one with no records.
    rows, rid = [], 0
    for i, day in enumerate(DAYS):
        rid += 1
        if i == 2:
            rows.append((rid, day, 1, 1, 500, "oops"))
            rid += 1
            rows.append((rid, day, 1, 2, 504, None))
        elif i == 4:
            rows.append((rid, day, 1, 1, 200, json.dumps({"count": 0})))
        else:
            rows.append((rid, day, 1, 1, 200, _body(day, range(i, i + 9))))
    return spark.createDataFrame(rows, SALES)


def test_daily_load_appends_and_failed_day_writes_nothing(spark, workdir):
    resp = _responses(spark)
    target = f"{workdir}/sales_funnel_daily"
    out = sales_funnel_daily_load(resp, DAYS[0], target).collect()
    assert len(out) == 5 and all(r.loaded_date == DAYS[0] for r in out)
    with pytest.raises(RunFailed, match="failed page"):
        sales_funnel_daily_load(resp, DAYS[2], target)
    with pytest.raises(RunFailed, match="no records"):
        sales_funnel_daily_load(resp, DAYS[4], target)
    sales_funnel_daily_load(resp, DAYS[0], target)
    assert read_stored(spark, target).count() == 10
    sales_funnel_daily_load(resp, DAYS[0], target, replace_day=True)
    assert read_stored(spark, target).count() == 5
    with pytest.raises(ValueError):
        sales_funnel_daily_load(resp, DAYS[1], target, stages=[])
    assert read_stored(spark, target).count() == 5


def test_backfill_resume_equals_single_run(spark, workdir):
    resp = _responses(spark)
    once = sales_funnel_backfill(spark, resp, f"{workdir}/a", f"{workdir}/a_fail", chunk_days=2).collect()
    sales_funnel_backfill(spark, resp, f"{workdir}/b", f"{workdir}/b_fail", chunk_days=2, max_chunks=1)
    assert read_stored(spark, f"{workdir}/b").select("loaded_date").distinct().count() == 2
    resumed = sales_funnel_backfill(spark, resp, f"{workdir}/b", f"{workdir}/b_fail", chunk_days=2).collect()
    again = sales_funnel_backfill(spark, resp, f"{workdir}/b", f"{workdir}/b_fail", chunk_days=2, resume=False).collect()
    assert sorted(once) == sorted(resumed) == sorted(again)
    assert len(once) == 25
    failed = {r.request_date: r.reasons for r in spark.read.parquet(f"{workdir}/a_fail").collect()}
    assert set(failed) == {DAYS[2], DAYS[4]}
    single = sales_funnel_daily_load(resp, DAYS[3], f"{workdir}/c").collect()
    assert sorted(single) == sorted(r for r in once if r.loaded_date == DAYS[3])


def test_churn_job_gates_the_write(spark, workdir):
    as_of = dt.date(2026, 1, 1)
    accounts = spark.createDataFrame(
        [(i, f"a{i}", "pro", 10.0, "SMB", "o", True) for i in range(20)],
        "customer_id BIGINT, account_name STRING, plan_type STRING, mrr DOUBLE, segment STRING, csm_owner STRING, is_active BOOLEAN",
    )
    logins = spark.createDataFrame([(i, as_of - dt.timedelta(days=300 if i < 2 else 5)) for i in range(20)], "customer_id BIGINT, login_date DATE")
    txs = spark.createDataFrame([(1, 1, as_of, Decimal("1.00"))], "transaction_id BIGINT, customer_id BIGINT, transaction_date DATE, amount DECIMAL(18,2)")
    quiet = churn_risk_weekly_scoring(accounts, logins, txs, as_of, f"{workdir}/scores")
    assert (quiet.alerted, quiet.stored) == (False, True)
    assert read_stored(spark, f"{workdir}/scores").count() == 20
    loud = churn_risk_weekly_scoring(accounts, logins, txs, as_of, f"{workdir}/scores2", full_history=True)
    assert (loud.alerted, loud.stored) == (True, False)
    assert tuple(loud.gate.collect()[0]) == (20, 2, 10.0, True)
    assert not table_exists(spark, f"{workdir}/scores2")
    assert loud.scores.count() == 20


VENDOR = "response_id BIGINT, vendor_name STRING, week_ending DATE, page INT, fetched_at TIMESTAMP, http_status INT, body STRING"


def test_competitor_jobs(spark, workdir):
    weeks = [dt.date(2025, 6, 1), dt.date(2025, 6, 8), dt.date(2025, 6, 15)]
    t0 = dt.datetime(2025, 6, 1)
    body = json.dumps({"data": [{"category": "Toys", "gmv": 2.0, "competitor": "X", "avg_price": 1.0}]})
    rows = [(1, "v", weeks[0], 1, t0, 200, body), (2, "v", weeks[1], 1, t0, 503, "<html/>"), (3, "v", weeks[2], 1, t0, 200, body)]
    calls = spark.createDataFrame(rows, VENDOR)
    sources = spark.createDataFrame([("v", True), ("off", False)], "vendor_name STRING, enabled BOOLEAN")
    gmv = competitor_insights_weekly_load(calls, sources, weeks[0], f"{workdir}/raw", f"{workdir}/gmv")
    assert [tuple(r) for r in gmv.collect()] == [("Toys", "v", 2.0, weeks[0])]
    with pytest.raises(RunFailed):
        competitor_insights_weekly_load(calls, sources, weeks[1], f"{workdir}/raw", f"{workdir}/gmv")
    assert read_stored(spark, f"{workdir}/raw").count() == 1
    root = (f"{workdir}/r2", f"{workdir}/g2", f"{workdir}/f2")
    competitor_insights_backfill(spark, calls, sources, *root, chunk_weeks=1, max_chunks=1)
    assert read_stored(spark, root[1]).count() == 1
    competitor_insights_backfill(spark, calls, sources, *root, chunk_weeks=1)
    out = competitor_insights_backfill(spark, calls, sources, *root, resume=False).collect()
    assert sorted(r.week_ending for r in out) == [weeks[0], weeks[2]]
    assert read_stored(spark, f"{workdir}/r2").count() == 2
    assert [r.week_ending for r in spark.read.parquet(f"{workdir}/f2").collect()] == [weeks[1]]


def test_competitor_week_stores_new_fields_and_can_be_repeated(spark, workdir):
    # Made-up vendor answers: the second week has a field that the first did not.
    sources = spark.createDataFrame([("v", True)], "vendor_name STRING, enabled BOOLEAN")
    weeks = [dt.date(2025, 6, 1), dt.date(2025, 6, 8)]
    bodies = [{"category": "Toys", "gmv": 2.0}, {"category": "Toys", "gmv": 3.0, "Promo Code": "A"}]
    rows = [(i, "v", w, 1, dt.datetime(2025, 6, 9), 200, json.dumps({"data": [b]})) for i, (w, b) in enumerate(zip(weeks, bodies))]
    calls = spark.createDataFrame(rows, "response_id BIGINT, vendor_name STRING, week_ending DATE, page INT, fetched_at TIMESTAMP, http_status INT, body STRING")
    for week in (*weeks, weeks[1]):
        competitor_insights_weekly_load(calls, sources, week, f"{workdir}/raw", f"{workdir}/gmv", replace_week=True)
    raw = read_stored(spark, f"{workdir}/raw", all_columns=True).collect()
    assert sorted((r.gmv, r.promo_code) for r in raw) == [(2.0, None), (3.0, "A")]
    assert sorted(r.total_gmv for r in spark.read.parquet(f"{workdir}/gmv").collect()) == [2.0, 3.0]
