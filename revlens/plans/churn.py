"""Weekly churn job: score active accounts, gate on the high-risk share, store."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import as_date
from revlens.operators.churn import (
    HIGH_RISK_ALERT_PCT,
    customer_activity_rollup,
    high_churn_gate,
    risk_tier_distribution,
    score_churn,
)
from revlens.operators.health import health_scores
from revlens.operators.rfm import rfm_base_metrics, rfm_segments
from revlens.session import scratch_root
from revlens.sinks.tables import write_table

log = logging.getLogger(__name__)

SCORE_COLUMNS = (
    "customer_id",
    "account_name",
    "plan_type",
    "mrr",
    "segment",
    "csm_owner",
    "days_since_login",
    "transactions_last_90d",
    "spend_last_90d",
    "churn_risk_tier",
    "priority_score",
    "scored_date",
)


@dataclass
class ChurnRun:
    """What a churn run produced: the scores, the gate row and whether it alerted."""

    scores: DataFrame
    gate: DataFrame
    alerted: bool
    stored: bool


def churn_scores(
    accounts: DataFrame,
    logins: DataFrame,
    transactions: DataFrame,
    as_of: str | dt.date,
    thresholds: Mapping[str, float] | None = None,
    full_history: bool = False,
) -> DataFrame:
    """Scored accounts with scored_date = as_of.

    ``full_history`` takes the latest login over all history, counts true
    spend over distinct transaction rows, and puts accounts that never
    logged in into high_risk, so dormant accounts can be flagged.
    """
    day = as_date(as_of)
    rollup = customer_activity_rollup(
        accounts,
        logins,
        transactions,
        day,
        login_lookback_days=None if full_history else 90,
        dedupe_spend=full_history,
    )
    scored = score_churn(rollup, thresholds, null_tier="high_risk" if full_history else "active")
    return scored.withColumn("scored_date", F.lit(day)).select(*SCORE_COLUMNS)


def gate_and_store(
    scores: DataFrame, target: str, alert_pct: float = HIGH_RISK_ALERT_PCT, load_on_alert: bool = False
) -> ChurnRun:
    """Replace ``target`` with checkpointed scores, unless too many of them are high risk.

    A high-risk share strictly above ``alert_pct`` logs an alert with the tier
    counts instead, and with ``load_on_alert`` stores the scores all the same.
    """
    gate = high_churn_gate(scores, alert_pct)
    decision = gate.collect()[0]
    alerted = bool(decision["alert"])
    if alerted:
        counts = {r["churn_risk_tier"]: r["customers"] for r in risk_tier_distribution(scores).collect()}
        log.warning(
            "high churn alert: %d of %d scores are high risk (%.2f%%); tiers %s",
            decision["high_risk"],
            decision["total"],
            decision["high_risk_pct"],
            counts,
        )
    stored = False
    if not alerted or load_on_alert:
        stored = write_table(scores, target, mode="overwrite")
    return ChurnRun(scores=scores, gate=gate, alerted=alerted, stored=stored)


def churn_risk_weekly_scoring(
    accounts: DataFrame,
    logins: DataFrame,
    transactions: DataFrame,
    as_of: str | dt.date,
    target: str,
    thresholds: Mapping[str, float] | None = None,
    full_history: bool = False,
    alert_pct: float = HIGH_RISK_ALERT_PCT,
    load_on_alert: bool = False,
) -> ChurnRun:
    """Score, gate and store churn risk.

    The scores are checkpointed to the shared checkpoint folder once, so the
    gate, the write and the caller read the same rows without recomputing
    the joins.  When the high-risk share is strictly above ``alert_pct`` the
    job logs an alert with the tier counts and, unless ``load_on_alert``,
    does not write; otherwise it replaces ``target``.  No rows write nothing.
    """
    scratch_root(accounts.sparkSession)
    scores = churn_scores(accounts, logins, transactions, as_of, thresholds, full_history).checkpoint(eager=True)
    return gate_and_store(scores, target, alert_pct, load_on_alert)


def customer_health_weekly_scoring(
    accounts: DataFrame, logins: DataFrame, transactions: DataFrame, as_of: str | dt.date, target: str
) -> ChurnRun:
    """Score churn risk and customer value together, gate and store them."""
    scratch_root(accounts.sparkSession)
    segments = rfm_segments(rfm_base_metrics(transactions, as_of))
    return gate_and_store(health_scores(accounts, logins, segments, as_of).checkpoint(), target)
