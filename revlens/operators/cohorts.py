"""Lead cohorts: how far the leads of a month get in the sales funnel, and how fast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.numeric import guarded_percentage
from revlens.functions.text import DUCKDB_WHITESPACE, strip_unicode
from revlens.operators.funnel import DEFAULT_STAGES
from revlens.sources.responses import SALES_RECORDS_UNWRAP_SQL, event_date_is_valid


def lead_cohort_funnel(records: DataFrame, stages: Sequence[str] = DEFAULT_STAGES) -> DataFrame:
    """Per month of the first lead and stage: leads that reach it, their share and median days.

    A customer's lead date is its earliest record of the first stage.  A stage is
    reached by a record on or after that date, whatever other stages there are.
    Records without a customer or a valid date are left out; repeats change nothing.
    """
    valid = F.col("customer_id").isNotNull() & F.col("event_date").isNotNull() & event_date_is_valid(F.col("event_date"))
    steps = records.filter(valid).select(
        "customer_id",
        strip_unicode(F.col("stage_name")).alias("stage"),
        strip_unicode(F.col("event_date")).try_cast("timestamp_ntz").cast("date").alias("day"),
    )
    # A customer has at most one entry per stage and day.
    steps = steps.filter(F.col("stage").isin(list(stages))).groupBy("customer_id").agg(F.collect_set(F.struct("stage", "day")).alias("steps"))
    days_of = lambda stage: F.transform(F.filter("steps", lambda s: s["stage"] == stage), lambda s: s["day"])
    leads = steps.withColumn("lead", F.array_min(days_of(stages[0]))).filter(F.col("lead").isNotNull())
    waits = [
        F.datediff(F.array_min(F.filter(days_of(stage), lambda day: day >= F.col("lead"))), F.col("lead")).alias(f"wait_{i}")
        for i, stage in enumerate(stages)
    ]
    reached = leads.select(F.trunc("lead", "month").alias("cohort_month"), *waits)
    sums = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(i + 1).alias("stage_order"),
            F.count(f"wait_{i}").alias("users"),
            guarded_percentage(F.count(f"wait_{i}"), F.count(F.lit(1))).alias("pct_of_leads"),
            F.median(f"wait_{i}").alias("median_days"),
        )
        for i, stage in enumerate(stages)
    ]
    return reached.groupBy("cohort_month").agg(F.array(*sums).alias("stages")).select("cohort_month", F.inline("stages"))


# The same result as a DuckDB statement over the tables under their own names.
LEAD_COHORT_FUNNEL_SQL = f"""
WITH steps AS (
    SELECT customer_id, trim(stage_name, {DUCKDB_WHITESPACE}) AS stage,
           CAST(TRY_CAST(trim(event_date, {DUCKDB_WHITESPACE}) AS TIMESTAMP) AS DATE) AS day
    FROM ({SALES_RECORDS_UNWRAP_SQL}) r WHERE customer_id IS NOT NULL
), leads AS (
    SELECT customer_id, MIN(day) AS lead FROM steps WHERE stage = '{DEFAULT_STAGES[0]}' AND day IS NOT NULL GROUP BY customer_id
), firsts AS (
    SELECT customer_id, lead, stage, MIN(day) - lead AS days FROM leads JOIN steps USING (customer_id) WHERE day >= lead GROUP BY customer_id, lead, stage
), cohorts AS (
    SELECT date_trunc('month', lead) AS month, COUNT(*) AS leads FROM leads GROUP BY ALL
)
SELECT CAST(month AS DATE) AS cohort_month, s.stage, s.stage_order, COUNT(days) AS users,
       COUNT(days) / ANY_VALUE(leads) * 100.0 AS pct_of_leads, CAST(median(days) AS DOUBLE) AS median_days
FROM cohorts
CROSS JOIN (VALUES {", ".join(f"('{s}', {i + 1})" for i, s in enumerate(DEFAULT_STAGES))}) s(stage, stage_order)
LEFT JOIN firsts f ON f.stage = s.stage AND date_trunc('month', lead) = month
GROUP BY ALL
"""
