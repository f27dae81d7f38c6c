"""Revenue operators: payments and refunds over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import DUCKDB_WHITESPACE, strip_unicode


def monthly_revenue_by_segment(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payments, refunds and net revenue per month and account segment.

    A transaction posted again replaces its earlier posting, and a customer's
    latest account row gives the segment (null without one).  Amounts are summed
    per customer and month before the join, so a customer with many transactions
    brings one row per month to it.
    """
    posting = F.max(F.struct("posted_at", "transaction_date", "customer_id", "amount")).alias("t")
    final = transactions.groupBy("transaction_id").agg(posting).select("t.*")
    amount = F.col("amount").cast("decimal(18,2)")
    monthly = final.groupBy(F.trunc("transaction_date", "month").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(amount > 0, amount)).alias("payments"),
        F.sum(F.when(amount < 0, amount)).alias("refunds"),
    )
    latest = accounts.groupBy("customer_id").agg(F.max(F.struct("updated_at", "segment")).alias("a"))
    segments = latest.select("customer_id", strip_unicode(F.col("a.segment")).alias("segment"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,2)")
    sums = monthly.join(segments, "customer_id", "left").groupBy("month", "segment").agg(
        F.sum("transactions").alias("transactions"), total("payments").alias("payments"), total("refunds").alias("refunds")
    )
    return sums.withColumn("net", (F.col("payments") + F.col("refunds")).cast("decimal(28,2)"))


# The same result as a DuckDB statement over the tables under their own names.
MONTHLY_REVENUE_BY_SEGMENT_SQL = f"""
WITH final AS (
    SELECT DISTINCT ON (transaction_id) * FROM transactions ORDER BY transaction_id, posted_at DESC NULLS LAST
), owner AS (
    SELECT DISTINCT ON (customer_id) customer_id, trim(segment, {DUCKDB_WHITESPACE}) AS segment
    FROM accounts ORDER BY customer_id, updated_at DESC NULLS LAST
)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, segment, COUNT(*) AS transactions,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (amount > 0), 0) AS DECIMAL(28,2)) AS payments,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (amount < 0), 0) AS DECIMAL(28,2)) AS refunds,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS net
FROM final LEFT JOIN owner USING (customer_id)
GROUP BY ALL
"""
