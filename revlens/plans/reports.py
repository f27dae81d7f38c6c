"""Named reports over a folder of landed tables.

Every report takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame.  ``tables_dir`` holds one Parquet table per name
(``accounts``, ``logins``, ``transactions``, ``sales_responses``,
``vendor_responses``, ``vendor_sources``).  Jobs that store tables write to
``warehouse``; without one they use a fresh folder under the session's
shared checkpoint folder.  The parameter defaults are the standard report
run: sales day 2025-05-20, churn and RFM as of 2026-01-01 and competitor
week 2025-06-01.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import as_date
from revlens.operators import churn, churn_model, cohorts, daily_totals, funnel, health, market, revenue, rfm
from revlens.operators.cleaning import add_date_parts, clean_table, drop_duplicate_rows
from revlens.operators.quality import raise_on_failed_checks, validate_funnel
from revlens.plans import RunFailed
from revlens.plans.churn import churn_risk_weekly_scoring, churn_scores, customer_health_weekly_scoring
from revlens.plans.competitor import competitor_insights_backfill, competitor_insights_weekly_load
from revlens.plans.sales import sales_funnel_backfill, sales_funnel_daily_load
from revlens.session import new_run_dir, scratch_root
from revlens.sinks.tables import stringify_temporal
from revlens.sources.json_files import read_json_records, write_json_records
from revlens.sources.responses import (
    failed_calls,
    final_sales_attempts,
    latest_vendor_calls,
    parse_response_bodies,
    spread_calls,
    sales_response_validation as _validation,
    unwrap_sales_records,
    unwrap_vendor_records,
    vendor_feed_keys as _feed_keys,
    vendor_fields,
    wide_vendor_records,
)
from revlens.sources.tables import read_table, sql_query_scan as _sql_query_scan

# The standard report run.
RUN_DATE = dt.date(2025, 5, 20)
AS_OF = dt.date(2026, 1, 1)
WEEK = dt.date(2025, 6, 1)
# Thresholds of the custom-tier report: high, medium and low risk above 50, 20 and 5 days.
CUSTOM_THRESHOLDS: dict[str, int] = {"high": 50, "medium": 20, "low": 5}
# How many flagged accounts the worklist keeps.
WORKLIST_SIZE = 500
# The request cap of the sales source, in records per response.
SOURCE_RECORD_CAP = 10_000


def _sorted_small(df: DataFrame, *order) -> DataFrame:
    """Order a result whose size is fixed by its parameters (stages, tiers, segments).

    After the last shuffle such a result is a handful of rows, so it is
    sorted in one partition; a global sort would add a sampling job for
    range partitioning.
    """
    return df.coalesce(1).sortWithinPartitions(*order)


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse.rstrip("/") if warehouse else new_run_dir(spark, "warehouse")


def _day_records(spark: SparkSession, tables_dir: str, run_date) -> DataFrame:
    responses = read_table(spark, tables_dir, "sales_responses")
    return unwrap_sales_records(responses, [as_date(run_date)], with_deal_flag=True)


# ------------------------------------------------------------------ sales ----


def sales_records_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every final sales attempt, all request dates."""
    return unwrap_sales_records(read_table(spark, tables_dir, "sales_responses"))


def sales_failed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final sales attempts that yield no records, with the reason."""
    calls = parse_response_bodies(final_sales_attempts(read_table(spark, tables_dir, "sales_responses")), "records")
    return failed_calls(calls).select("response_id", "request_date", "page", "attempt", "http_status", "reason")


def vendor_failed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor calls that yield no records, with the reason, all weeks."""
    calls = parse_response_bodies(spread_calls(read_table(spark, tables_dir, "vendor_responses")), "data")
    return failed_calls(calls).select("response_id", "vendor_name", "week_ending", "page", "http_status", "reason")


def source_record_limit(spark: SparkSession, tables_dir: str, cap: int = SOURCE_RECORD_CAP) -> DataFrame:
    """As :func:`sales_records_unwrap`, keeping the first ``cap`` records of each response."""
    return unwrap_sales_records(read_table(spark, tables_dir, "sales_responses"), cap=cap)


def sales_response_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request date: records, http_error, invalid_json, bad_dates and ok."""
    return _validation(read_table(spark, tables_dir, "sales_responses"))


def clean_sales_records(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """One day's records, trimmed, each distinct record once."""
    return funnel.clean_sales_records(_day_records(spark, tables_dir, run_date)).select(
        *funnel.SALES_RECORD_COLUMNS
    )


def funnel_conversion(
    spark: SparkSession, tables_dir: str, run_date=RUN_DATE, stages: Sequence[str] = funnel.DEFAULT_STAGES
) -> DataFrame:
    """One day's stage-by-stage funnel, without validation."""
    records = unwrap_sales_records(read_table(spark, tables_dir, "sales_responses"), [as_date(run_date)])
    return _sorted_small(funnel.funnel_conversion(records, stages), "stage_order")


def sales_kpis(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The five headline KPIs of one day."""
    return funnel.sales_kpis(funnel.clean_sales_records(_day_records(spark, tables_dir, run_date)))


def sales_kpis_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five KPIs for every request date with records, in one job."""
    responses = read_table(spark, tables_dir, "sales_responses")
    records = unwrap_sales_records(responses, with_deal_flag=True)
    clean = funnel.clean_sales_records(records, by=["request_date"])
    return funnel.sales_kpis(clean, by=["request_date"])


def stage_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per request date and trimmed stage name."""
    records = unwrap_sales_records(read_table(spark, tables_dir, "sales_responses"))
    return funnel.stage_distinct_users(records, by=["request_date"])


def approx_stage_users_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per request date and default stage."""
    records = unwrap_sales_records(read_table(spark, tables_dir, "sales_responses"))
    users = funnel.stage_distinct_users(
        records, by=["request_date"], stages=funnel.DEFAULT_STAGES, out_stage_col="stage", approximate_rsd=rsd
    )
    return users.withColumnRenamed("users", "users_approx")


def customer_activity_incremental(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """The activity rollup from stored daily totals, after two weekly runs that each read only new days."""
    root, last = _warehouse(spark, warehouse), as_date(as_of)
    logins, transactions = read_table(spark, tables_dir, "logins"), read_table(spark, tables_dir, "transactions")
    # Some logins are dated or received after the run's own day; the full rollup counts them too.
    for through in (last - dt.timedelta(days=7), last + dt.timedelta(days=60)):
        login_days = daily_totals.store_new_days(
            logins, F.coalesce(F.to_date("received_at"), F.col("login_date")), daily_totals.login_totals, f"{root}/login_totals", "arrived", through
        )
        transaction_days = daily_totals.store_new_days(
            transactions, F.coalesce(F.to_date("posted_at"), F.col("transaction_date")), daily_totals.transaction_totals,
            f"{root}/transaction_totals", "arrived", through,
        )
    return churn.activity_from_totals(read_table(spark, tables_dir, "accounts"), login_days, transaction_days, as_of)


def stage_users_by_month(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Approximate distinct customers per month and stage, merged from stored daily sketches."""
    calls, root = read_table(spark, tables_dir, "sales_responses"), _warehouse(spark, warehouse)
    sketches = daily_totals.store_new_days(
        calls, F.col("request_date"), lambda new: daily_totals.stage_sketches(unwrap_sales_records(new)), f"{root}/stage_sketches", "request_date", AS_OF
    )
    return daily_totals.stage_users_over(sketches, F.trunc("request_date", "month").alias("month"))


def lead_cohort_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many leads of each month reach each funnel stage, and after how many days."""
    return cohorts.lead_cohort_funnel(unwrap_sales_records(read_table(spark, tables_dir, "sales_responses")))


def funnel_by_segment(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """One day's funnel per account segment; leads outside the CRM form the null group."""
    records = unwrap_sales_records(read_table(spark, tables_dir, "sales_responses"), [as_date(run_date)])
    return _sorted_small(
        funnel.funnel_by_segment(records, read_table(spark, tables_dir, "accounts")),
        F.col("segment").asc_nulls_last(),
        "stage_order",
    )


def validate_funnel_checks(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, raise_on_failure: bool = True) -> DataFrame:
    """The three funnel checks for one day; raises naming every failed check."""
    checks = validate_funnel(funnel_conversion(spark, tables_dir, run_date))
    if raise_on_failure:
        raise_on_failed_checks(checks, f"sales funnel {as_date(run_date)}")
    return checks


def sales_funnel_daily_load_report(
    spark: SparkSession, tables_dir: str, run_date=RUN_DATE, warehouse: str | None = None
) -> DataFrame:
    """Run the daily funnel job for one day into ``<warehouse>/sales_funnel_daily``."""
    target = f"{_warehouse(spark, warehouse)}/sales_funnel_daily"
    return sales_funnel_daily_load(read_table(spark, tables_dir, "sales_responses"), run_date, target)


def sales_funnel_backfill_report(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Backfill the daily funnel for every request date; returns the stored good days."""
    root = _warehouse(spark, warehouse)
    return sales_funnel_backfill(
        spark,
        read_table(spark, tables_dir, "sales_responses"),
        f"{root}/sales_funnel_daily",
        f"{root}/sales_funnel_failures",
    )


def json_records_roundtrip(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, folder: str | None = None) -> DataFrame:
    """Land one day's clean records as JSON files and read them back with their schema."""
    clean = clean_sales_records(spark, tables_dir, run_date)
    path = folder or new_run_dir(spark, "sales_records_json")
    write_json_records(clean, path)
    return read_json_records(spark, path, clean.schema)


def stringify_temporal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales calls without bodies, with the zone-aware fetch time as UTC text."""
    return stringify_temporal(read_table(spark, tables_dir, "sales_responses").drop("body"))


# ------------------------------------------------------------------ churn ----


def _churn_inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "accounts"),
        read_table(spark, tables_dir, "logins"),
        read_table(spark, tables_dir, "transactions"),
    )


def customer_activity_rollup(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per active account: days since the last recent login, recent transactions and spend."""
    return churn.customer_activity_rollup(*_churn_inputs(spark, tables_dir), as_of)


def churn_risk_tiers(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, thresholds: Mapping[str, int] = CUSTOM_THRESHOLDS
) -> DataFrame:
    """Tier and priority of each rolled-up account under the given thresholds."""
    scored = churn.score_churn(customer_activity_rollup(spark, tables_dir, as_of), thresholds)
    return scored.select(*churn.ACCOUNT_COLUMNS, "days_since_login", "churn_risk_tier", "priority_score")


def churn_weekly_scores(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Scores of the weekly job with default thresholds, without storing them."""
    return churn_scores(*_churn_inputs(spark, tables_dir), as_of)


def churn_full_history_scores(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Scores over all login history with true spend, without storing them."""
    return churn_scores(*_churn_inputs(spark, tables_dir), as_of, full_history=True)


def risk_tier_distribution(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Scored rows per churn tier (weekly job, default thresholds)."""
    return _sorted_small(
        churn.risk_tier_distribution(churn_weekly_scores(spark, tables_dir, as_of)),
        F.col("customers").desc(),
        "churn_risk_tier",
    )


def high_churn_gate(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The weekly job's one-row alert decision."""
    return churn.high_churn_gate(churn_weekly_scores(spark, tables_dir, as_of))


def churn_tier_summary_by_segment(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Accounts and revenue at risk per segment and tier (full-history scores)."""
    return churn.churn_tier_summary_by_segment(churn_full_history_scores(spark, tables_dir, as_of))


def flagged_accounts_top(spark: SparkSession, tables_dir: str, as_of=AS_OF, limit: int = WORKLIST_SIZE) -> DataFrame:
    """The customer-success worklist: at-risk accounts, highest priority first."""
    return churn.flagged_accounts(churn_full_history_scores(spark, tables_dir, as_of), limit)


def csm_risk_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """At-risk accounts and recurring revenue per customer-success owner (full-history scores)."""
    return churn.csm_risk_summary(churn_full_history_scores(spark, tables_dir, as_of))


def true_spend_90d(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Each customer's 90-day transactions and spend without fan-out or repeats."""
    since = as_date(as_of) - dt.timedelta(days=90)
    return churn.true_spend(read_table(spark, tables_dir, "transactions"), since)


def churn_risk_weekly_scoring_report(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Run the weekly churn job into ``<warehouse>/churn_risk_scores``; returns the scores."""
    target = f"{_warehouse(spark, warehouse)}/churn_risk_scores"
    return churn_risk_weekly_scoring(*_churn_inputs(spark, tables_dir), as_of, target).scores


def churn_risk_full_history_report(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Run the churn job over all login history with true spend; returns the scores."""
    target = f"{_warehouse(spark, warehouse)}/churn_risk_scores"
    return churn_risk_weekly_scoring(*_churn_inputs(spark, tables_dir), as_of, target, full_history=True).scores


def customer_health_scores(spark: SparkSession, tables_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Run the combined churn and value scoring into ``<warehouse>/customer_health_scores``; returns the scores."""
    target = f"{_warehouse(spark, warehouse)}/customer_health_scores"
    return customer_health_weekly_scoring(*_churn_inputs(spark, tables_dir), as_of, target).scores


def churn_tier_movement(spark: SparkSession, tables_dir: str, first=dt.date(2025, 1, 6), weeks: int = 52) -> DataFrame:
    """Accounts and revenue that moved between churn tiers, for each Monday of 2025."""
    return health.tier_movement(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "logins"), first, weeks)


def churn_model_scores(
    spark: SparkSession, tables_dir: str, learn_from=dt.date(2025, 7, 1), as_of=dt.date(2025, 10, 1)
) -> DataFrame:
    """Learned chance that each customer stops logging in for 90 days, and whether it did."""
    logins, transactions = read_table(spark, tables_dir, "logins"), read_table(spark, tables_dir, "transactions")
    return churn_model.quiet_probabilities(logins, transactions, learn_from, as_of)


def sql_query_scan(spark: SparkSession, tables_dir: str, sql: str = churn.ACTIVITY_ROLLUP_SQL, as_of=AS_OF) -> DataFrame:
    """Run SQL over the stored tables; by default the churn job's source query."""
    names = ("accounts", "logins", "transactions")
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    return _sql_query_scan(spark, sql, tables, {"as_of": as_date(as_of)} if ":as_of" in sql else None)


def logins_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct login row once, deduplicated within each login id."""
    return drop_duplicate_rows(read_table(spark, tables_dir, "logins"), cluster_by=["login_id"])


def clean_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account export with text trimmed and exact repeats dropped, within each account."""
    return clean_table(read_table(spark, tables_dir, "accounts"), cluster_by=["customer_id"])


# -------------------------------------------------------------------- RFM ----


def _rfm_base(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return rfm.rfm_base_metrics(read_table(spark, tables_dir, "transactions"), as_of)


def rfm_base_metrics(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per customer: recency_days, frequency and monetary."""
    return _rfm_base(spark, tables_dir, as_of)


def rfm_segments(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """RFM scores, total and segment per customer."""
    return rfm.rfm_segments(_rfm_base(spark, tables_dir, as_of))


def rfm_segment_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Customers and value per RFM segment."""
    return _sorted_small(rfm.rfm_segment_summary(rfm_segments(spark, tables_dir, as_of)), "rfm_segment")


def frequency_rank_first(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Exact global rank of customers by frequency, ties by customer_id."""
    return rfm.frequency_rank(_rfm_base(spark, tables_dir, as_of))


def monetary_rank_quintile(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Exact global monetary rank and the m_score it gives."""
    return rfm.monetary_rank_quintile(_rfm_base(spark, tables_dir, as_of))


def recency_quintile_edges(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Exact recency quintile edges."""
    return rfm.recency_quintile_edges(_rfm_base(spark, tables_dir, as_of))


def rfm_approx_quintile_edges(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Approximate recency quintile edges from a quantile sketch."""
    return rfm.recency_quintile_edges(_rfm_base(spark, tables_dir, as_of), approximate=True)


def transaction_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with calendar parts of the transaction date."""
    return add_date_parts(read_table(spark, tables_dir, "transactions"), "transaction_date")


def monthly_revenue_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, refunds and net revenue per month and account segment."""
    return revenue.monthly_revenue_by_segment(read_table(spark, tables_dir, "transactions"), read_table(spark, tables_dir, "accounts"))


# ------------------------------------------------------------- competitor ----


def _vendor_inputs(spark: SparkSession, tables_dir: str):
    responses = read_table(spark, tables_dir, "vendor_responses")
    vendors = market.enabled_vendors(read_table(spark, tables_dir, "vendor_sources"))
    return responses, vendors


def vendor_records_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vendor data record, all weeks, names normalised."""
    return unwrap_vendor_records(spread_calls(read_table(spark, tables_dir, "vendor_responses")))


def vendor_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field name each vendor sent, with its normalised name and weeks seen."""
    return _feed_keys(read_table(spark, tables_dir, "vendor_responses"))


def vendor_feed_all_fields(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every field of the enabled feeds' records, unknown ones too, one row each.

    Also stores them as a wide table, ``vendor_records_wide``, in the warehouse,
    and fails if there is one already.
    """
    scratch_root(spark)
    responses, vendors = _vendor_inputs(spark, tables_dir)
    root = _warehouse(spark, warehouse)
    fields = vendor_fields(latest_vendor_calls(responses.filter(F.col("vendor_name").isin(vendors)))).checkpoint()
    wide_vendor_records(fields).write.parquet(f"{root}/vendor_records_wide")
    return fields.drop("json_value")


def merge_vendor_feeds(spark: SparkSession, tables_dir: str, week=WEEK, require_data: bool = True) -> DataFrame:
    """One week's enabled feeds merged, cleaned and stamped (every week when ``week`` is None).

    With ``require_data`` an empty merge (every enabled feed empty or
    failed) raises instead of returning no rows.
    """
    responses, vendors = _vendor_inputs(spark, tables_dir)
    merged = market.merge_vendor_feeds(responses, vendors, None if week is None else [as_date(week)])
    if require_data:
        # The emptiness probe and the caller share one computation.
        scratch_root(spark)
        merged = merged.checkpoint()
        if merged.isEmpty():
            raise RunFailed(f"vendor merge {week}: no enabled feed has records")
    return merged


def competitor_pricing_index(spark: SparkSession, tables_dir: str, week=WEEK) -> DataFrame:
    """Mean reported price per competitor for one week; fails when no enabled feed has records for it."""
    return market.competitor_pricing_index(merge_vendor_feeds(spark, tables_dir, week))


def require_any_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and enabled feed: records, failed calls and whether the week has data."""
    responses, vendors = _vendor_inputs(spark, tables_dir)
    return market.feed_delivery(responses, vendors)


def vendor_row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: records in, merged rows out, repeats removed and vendors."""
    responses, vendors = _vendor_inputs(spark, tables_dir)
    return market.vendor_row_count_audit(market.merge_vendor_feeds(responses, vendors, extras=True))


def competitor_gmv_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each competitor's weekly GMV and share of its category, every week."""
    responses, vendors = _vendor_inputs(spark, tables_dir)
    return market.competitor_gmv_share(market.merge_vendor_feeds(responses, vendors))


def gmv_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly GMV per category and vendor with the previous week and the change."""
    responses, vendors = _vendor_inputs(spark, tables_dir)
    gmv = market.gmv_by_category(market.merge_vendor_feeds(responses, vendors))
    out = market.week_over_week(gmv, ["category", "vendor_source"], "total_gmv", "prev_gmv")
    return out.select("category", "vendor_source", "week_ending", "total_gmv", "prev_gmv", "change_pct")


def pricing_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly pricing index per competitor with the previous week and the change."""
    responses, vendors = _vendor_inputs(spark, tables_dir)
    index = market.competitor_pricing_index(market.merge_vendor_feeds(responses, vendors))
    out = market.week_over_week(index, ["competitor"], "avg_pricing_index", "prev_index")
    return out.select("competitor", "week_ending", "avg_pricing_index", "prev_index", "change_pct")


def competitor_insights_weekly_load_report(
    spark: SparkSession, tables_dir: str, week=WEEK, warehouse: str | None = None
) -> DataFrame:
    """Run the weekly competitor job for one week; returns the GMV rows it appended."""
    root = _warehouse(spark, warehouse)
    return competitor_insights_weekly_load(
        read_table(spark, tables_dir, "vendor_responses"),
        read_table(spark, tables_dir, "vendor_sources"),
        week,
        f"{root}/vendor_raw_weekly",
        f"{root}/gmv_by_category_weekly",
    )


def competitor_insights_backfill_report(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Backfill the weekly competitor job for every week; returns the stored GMV rows."""
    root = _warehouse(spark, warehouse)
    return competitor_insights_backfill(
        spark,
        read_table(spark, tables_dir, "vendor_responses"),
        read_table(spark, tables_dir, "vendor_sources"),
        f"{root}/vendor_raw_weekly",
        f"{root}/gmv_by_category_weekly",
        f"{root}/competitor_failed_weeks",
    )
