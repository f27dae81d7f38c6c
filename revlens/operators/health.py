"""Account health: churn tier, value segment and how accounts move between tiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import as_date
from revlens.functions.numeric import nan_to_null
from revlens.operators.churn import churn_risk_tier, priority_score
from revlens.operators.rfm import RFM_SEGMENTS_SQL


def latest_active_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """The latest row of every customer, if that row is active."""
    row = F.max_by(F.struct("is_active", *columns), "updated_at").alias("a")
    return accounts.groupBy("customer_id").agg(row).filter("a.is_active").select("customer_id", *[f"a.{c}" for c in columns])


def health_scores(accounts: DataFrame, logins: DataFrame, segments: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Churn tier, priority and RFM segment of every active account.

    ``segments`` holds the RFM scores of all customers.  Days since the login are
    whole 24-hour periods before ``as_of`` at midnight, negative for later logins.
    An account that never logged in is high_risk; one without transactions has no
    RFM values.
    """
    midnight = F.lit(as_date(as_of)).cast("timestamp_ntz")
    seen = logins.groupBy("customer_id").agg(F.max("login_at").alias("last_login"))
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("last_login"), midnight) / 86_400_000_000).cast("int")
    active = latest_active_accounts(accounts, "account_name", "segment", "csm_owner", "mrr")
    scored = active.join(seen, "customer_id", "left").withColumn("days_since_login", days)
    scored = scored.withColumn("churn_risk_tier", churn_risk_tier(F.col("days_since_login"), null_tier="high_risk"))
    scored = scored.withColumn("priority_score", priority_score(F.col("mrr"), F.col("churn_risk_tier"))).drop("last_login")
    return scored.join(segments.select("customer_id", "rfm_total", "rfm_segment"), "customer_id", "left")


def tier_movement(accounts: DataFrame, logins: DataFrame, first: str | dt.date, weeks: int) -> DataFrame:
    """Accounts and recurring revenue per week, tier a week earlier and tier now.

    Run dates are ``first`` and every seventh day after it.  An account takes part
    once it exists; its earlier tier is null in its first week.  Logins shrink to
    one date per account and week before they meet the accounts.
    """
    before = as_date(first) - dt.timedelta(days=7)
    # Week 0 ends on the day one week before the first run; each login counts from the week it falls in.
    week = F.greatest(F.ceil(F.datediff("login_date", F.lit(before)) / 7), F.lit(0)).cast("int")
    visits = logins.select("customer_id", "login_date", week.alias("week")).filter(F.col("week") <= weeks)
    visits = visits.groupBy("customer_id", "week").agg(F.max("login_date").alias("day"))
    visits = visits.groupBy("customer_id").agg(F.collect_list(F.struct("week", "day")).alias("visits"))

    date = lambda number: F.date_add(F.lit(before), (number * 7).cast("int"))

    def tier(number: Column) -> Column:
        last = F.array_max(F.transform(F.filter("visits", lambda v: v["week"] <= number), lambda v: v["day"]))
        exists = F.col("created_at") < date(number).cast("timestamp_ntz")
        return F.when(exists, churn_risk_tier(F.datediff(date(number), last), null_tier="high_risk"))

    tiers = F.transform(F.sequence(F.lit(0), F.lit(weeks)), tier).alias("tiers")
    known = latest_active_accounts(accounts, "created_at", "mrr").join(visits, "customer_id", "left").select("mrr", tiers)
    moves = known.select("mrr", "tiers", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("number")).select(
        date(F.col("number")).alias("run_date"),
        F.get("tiers", F.col("number") - 1).alias("from_tier"),
        F.get("tiers", F.col("number")).alias("to_tier"),
        F.coalesce(nan_to_null(F.col("mrr")), F.lit(0.0)).alias("mrr"),
    )
    return moves.filter(F.col("to_tier").isNotNull()).groupBy("run_date", "from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("mrr").alias("mrr_total")
    )


# The same results as DuckDB statements: scores as of 2026-01-01, movement over the Mondays of 2025.
_ACTIVE = """
SELECT * FROM (SELECT DISTINCT ON (customer_id) * FROM accounts ORDER BY customer_id, updated_at DESC) WHERE is_active
"""
_TIER = "CASE WHEN {0} IS NULL OR {0} > 90 THEN 'high_risk' WHEN {0} > 60 THEN 'medium_risk' WHEN {0} > 30 THEN 'low_risk' ELSE 'active' END"

CUSTOMER_HEALTH_SCORES_SQL = f"""
WITH seen AS (
    SELECT customer_id, CAST(floor(epoch(TIMESTAMP '2026-01-01' - MAX(login_at)) / 86400) AS INTEGER) AS days
    FROM logins GROUP BY customer_id
), tiered AS (
    SELECT a.*, days, {_TIER.format("days")} AS tier FROM ({_ACTIVE}) a LEFT JOIN seen USING (customer_id)
)
SELECT customer_id, account_name, segment, csm_owner, mrr, days AS days_since_login, tier AS churn_risk_tier,
       CASE WHEN mrr IS NULL OR isnan(mrr) THEN 0.0 ELSE mrr END
         * CASE tier WHEN 'high_risk' THEN 3 WHEN 'medium_risk' THEN 2 WHEN 'low_risk' THEN 1 ELSE 0 END AS priority_score,
       rfm_total, rfm_segment
FROM tiered LEFT JOIN ({RFM_SEGMENTS_SQL}) r USING (customer_id)
"""

CHURN_TIER_MOVEMENT_SQL = f"""
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2024-12-30', TIMESTAMP '2025-12-30', INTERVAL 7 DAY) t(d)
), latest AS (
    SELECT customer_id, day, day - MAX(login_date) AS days FROM logins JOIN days ON login_date <= day GROUP BY customer_id, day
), tiers AS (
    SELECT a.customer_id, d.day, {_TIER.format("days")} AS tier, CASE WHEN mrr IS NULL OR isnan(mrr) THEN 0 ELSE mrr END AS mrr
    FROM ({_ACTIVE}) a JOIN days d ON created_at < d.day LEFT JOIN latest l ON l.customer_id = a.customer_id AND l.day = d.day
)
SELECT n.day AS run_date, p.tier AS from_tier, n.tier AS to_tier, COUNT(*) AS accounts, SUM(n.mrr) AS mrr_total
FROM tiers n LEFT JOIN tiers p ON p.customer_id = n.customer_id AND p.day = n.day - 7
WHERE n.day >= DATE '2025-01-06'
GROUP BY ALL
"""
