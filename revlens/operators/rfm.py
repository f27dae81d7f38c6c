"""Recency, frequency and monetary (RFM) scoring of customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import as_date
from revlens.session import scratch_root
from revlens.operators.ranking import DEFAULT_ROWS_PER_BAND, exact_rank, rank_quintile_score

# Quantile levels of the recency edges.
QUINTILE_LEVELS: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8)
# RFM segment of each total score range (inclusive): 3-6, 7-9, 10-12, 13-15.
SEGMENT_BOUNDS: tuple[tuple[int, int, str], ...] = (
    (3, 6, "Lost"),
    (7, 9, "At Risk"),
    (10, 12, "Loyal"),
    (13, 15, "Champion"),
)


def rfm_base_metrics(
    transactions: DataFrame,
    as_of: str | dt.date,
    customer_col: str = "customer_id",
    date_col: str = "transaction_date",
    amount_col: str = "amount",
) -> DataFrame:
    """Per customer: recency_days, frequency and monetary.

    recency_days: whole days that have passed from the latest date or time to
    as_of at midnight;
    frequency: rows with a date (repeats count); monetary: amount sum,
    nulls ignored and 0 when all are null.  Rows without a customer are
    left out.  Summed in the input's exact type (decimal money) and turned
    into a double last, so the result does not depend on partitioning.
    """
    midnight = F.lit(as_date(as_of)).cast("timestamp_ntz")
    rows = transactions.filter(F.col(customer_col).isNotNull())
    agg = rows.groupBy(customer_col).agg(
        F.max(date_col).alias("_last"),
        F.count(date_col).alias("frequency"),
        F.sum(amount_col).alias("_sum"),
    )
    return agg.select(
        F.col(customer_col).alias("customer_id"),
        F.floor(F.timestamp_diff("SECOND", F.col("_last").cast("timestamp_ntz"), midnight) / 86400).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint"),
        F.coalesce(F.col("_sum").cast("double"), F.lit(0.0)).alias("monetary"),
    )


def recency_quintile_edges(base: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """The 0.2, 0.4, 0.6, 0.8 quantiles of recency_days as rows (p, edge).

    Exact edges interpolate linearly between the order statistics at
    position (n-1)p; the exact aggregate keeps one entry per distinct value,
    which is small for whole days.  ``approximate=True`` uses the
    Greenwald-Khanna sketch with relative rank error 1/accuracy instead.
    """
    levels = F.array(*[F.lit(p) for p in QUINTILE_LEVELS])
    if approximate:
        agg = F.percentile_approx(F.col("recency_days"), levels, accuracy)
    else:
        agg = F.percentile(F.col("recency_days"), levels)
    edges = base.agg(agg.alias("_e"))
    return edges.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in QUINTILE_LEVELS]).alias("p"),
                F.transform("_e", lambda e: e.cast("double")).alias("edge"),
            )
        )
    ).select(F.col("p").cast("double"), F.col("edge").cast("double"))


def _segment(total):
    expr = None
    for lo, hi, label in SEGMENT_BOUNDS:
        cond = (total >= F.lit(lo)) & (total <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rfm_segments(base: DataFrame, rows_per_band: int = DEFAULT_ROWS_PER_BAND) -> DataFrame:
    """Scores 1..5, their total and a four-level segment for every customer.

    r_score: 5 minus the number of recency edges strictly below recency, so
    equal recencies share a score.  f_score and m_score: quintiles of the
    exact global rank by frequency (monetary), ties broken by customer_id,
    so equal values may be split.  The input is read several times (count,
    edges, rank cut points), so it is checkpointed to the shared checkpoint
    folder first.  Only the row count, four edges and the rank cut points
    reach the driver.
    """
    stable = _stable(base)
    n = stable.count()
    edges = [r["edge"] for r in recency_quintile_edges(stable).orderBy("p").collect()]
    r = F.col("recency_days")
    below = [F.when(F.lit(e) < r, F.lit(1)).otherwise(F.lit(0)) for e in edges if e is not None]
    r_score = F.lit(5)
    for term in below:
        r_score = r_score - term
    r_score = F.when(r.isNull(), F.lit(None)).otherwise(r_score).cast("int")
    by_freq = exact_rank(stable, ["frequency", "customer_id"], "_f_rank", n=n, rows_per_band=rows_per_band)
    f = by_freq.withColumn("f_score", rank_quintile_score("_f_rank", n)).drop("_f_rank")
    # The second rank samples and counts its input again; keep the first
    # rank's result rather than recomputing its window for each pass.
    f = f.checkpoint(eager=True)
    by_money = exact_rank(f, ["monetary", "customer_id"], "_m_rank", n=n, rows_per_band=rows_per_band)
    scored = by_money.withColumns(
        {"m_score": rank_quintile_score("_m_rank", n), "r_score": r_score}
    ).drop("_m_rank")
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return scored.withColumn("rfm_total", total).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_total",
        _segment(F.col("rfm_total")).alias("rfm_segment"),
    )


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, total monetary value, mean recency and mean frequency per segment."""
    return segments.filter(F.col("rfm_segment").isNotNull()).groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("monetary_total"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
    )


def _stable(df: DataFrame) -> DataFrame:
    """Checkpoint an input that ranking reads several times (count, sample, rank)."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def frequency_rank(base: DataFrame, rows_per_band: int = DEFAULT_ROWS_PER_BAND) -> DataFrame:
    """customer_id, frequency and its exact global rank (ties by customer_id)."""
    slim = _stable(base.select("customer_id", "frequency"))
    return exact_rank(slim, ["frequency", "customer_id"], rows_per_band=rows_per_band)


def monetary_rank_quintile(base: DataFrame, rows_per_band: int = DEFAULT_ROWS_PER_BAND) -> DataFrame:
    """customer_id, monetary, exact global rank and the m_score it gives."""
    slim = _stable(base.select("customer_id", "monetary"))
    n = slim.count()
    ranked = exact_rank(slim, ["monetary", "customer_id"], n=n, rows_per_band=rows_per_band)
    return ranked.withColumn("m_score", rank_quintile_score("rank", n))


# DuckDB statements that state the RFM results directly, as of 2026-01-01,
# with a plain global ROW_NUMBER for the ranks.
RFM_BASE_METRICS_SQL = """
SELECT customer_id,
       CAST(date_diff('day', MAX(transaction_date), DATE '2026-01-01') AS INTEGER) AS recency_days,
       COUNT(transaction_date) AS frequency,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS monetary
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RECENCY_QUINTILE_EDGES_SQL = f"""
SELECT CAST(unnest([0.2, 0.4, 0.6, 0.8]) AS DOUBLE) AS p,
       CAST(unnest(quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8])) AS DOUBLE) AS edge
FROM ({RFM_BASE_METRICS_SQL}) b
"""

FREQUENCY_RANK_FIRST_SQL = f"""
SELECT customer_id, frequency, ROW_NUMBER() OVER (ORDER BY frequency, customer_id) AS rank
FROM ({RFM_BASE_METRICS_SQL}) b
"""


def _quintile_sql(rank: str) -> str:
    terms = " + ".join(f"CAST(5 * ({rank} - 1) > (n - 1) * {k} AS INTEGER)" for k in range(1, 5))
    return f"CAST(1 + {terms} AS INTEGER)"


MONETARY_RANK_QUINTILE_SQL = f"""
SELECT customer_id, monetary, rank, {_quintile_sql("rank")} AS m_score
FROM (SELECT customer_id, monetary, ROW_NUMBER() OVER (ORDER BY monetary, customer_id) AS rank,
             COUNT(*) OVER () AS n
      FROM ({RFM_BASE_METRICS_SQL}) b) r
"""

RFM_SEGMENTS_SQL = f"""
WITH b AS ({RFM_BASE_METRICS_SQL}),
e AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS q FROM b),
r AS (SELECT b.*, ROW_NUMBER() OVER (ORDER BY frequency, customer_id) AS fr,
             ROW_NUMBER() OVER (ORDER BY monetary, customer_id) AS mr, COUNT(*) OVER () AS n FROM b),
s AS (
    SELECT customer_id, recency_days, frequency, monetary,
           CAST(5 - CAST(q[1] < recency_days AS INTEGER) - CAST(q[2] < recency_days AS INTEGER)
                  - CAST(q[3] < recency_days AS INTEGER) - CAST(q[4] < recency_days AS INTEGER) AS INTEGER) AS r_score,
           {_quintile_sql("fr")} AS f_score,
           {_quintile_sql("mr")} AS m_score
    FROM r, e
)
SELECT s.*, r_score + f_score + m_score AS rfm_total,
       CASE WHEN r_score + f_score + m_score <= 6 THEN 'Lost'
            WHEN r_score + f_score + m_score <= 9 THEN 'At Risk'
            WHEN r_score + f_score + m_score <= 12 THEN 'Loyal' ELSE 'Champion' END AS rfm_segment
FROM s
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT rfm_segment, COUNT(*) AS customers, SUM(monetary) AS monetary_total,
       AVG(recency_days) AS avg_recency_days, AVG(frequency) AS avg_frequency
FROM ({RFM_SEGMENTS_SQL}) s GROUP BY rfm_segment
"""
