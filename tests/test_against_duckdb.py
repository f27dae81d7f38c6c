"""Reports on the sf0.01 tables compared with DuckDB statements of the same results."""

import math

import duckdb
import pytest

from revlens.operators import  funnel, rfm
from revlens.plans import reports

TABLES = ("accounts", "logins", "transactions", "sales_responses", "vendor_responses", "vendor_sources")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


def test_expected_churn_tier_counts(spark, sf001):
    default = {r.churn_risk_tier: r.customers for r in reports.risk_tier_distribution(spark, sf001).collect()}
    assert "high_risk" not in default
    assert reports.high_churn_gate(spark, sf001).collect()[0].alert is False


def test_approximate_stage_users_within_five_percent(spark, sf001, duck):
    exact = {(r[0], r[1]): r[2] for r in duck.execute(funnel.STAGE_USERS_DEFAULT_SQL).fetchall()}
    approx = {(r.request_date, r.stage): r.users_approx for r in reports.approx_stage_users_daily(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= math.ceil(0.05 * exact[k]) for k in exact)


def test_approximate_recency_edges_lie_near_their_rank(spark, sf001, duck):
    values = sorted(r[1] for r in duck.execute(rfm.RFM_BASE_METRICS_SQL).fetchall())
    n = len(values)
    for row in reports.rfm_approx_quintile_edges(spark, sf001).collect():
        target = (n - 1) * row.p
        positions = [i for i, v in enumerate(values) if v == row.edge]
        assert positions and min(abs(i - target) for i in positions) <= 0.01 * n
