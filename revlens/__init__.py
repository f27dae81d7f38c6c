"""revlens: revenue and customer analytics as Spark DataFrame jobs.

The package turns landed API responses and CRM exports into sales funnels and
KPIs, churn-risk scores, recency-frequency-monetary (RFM) segments and
competitor GMV and pricing metrics.  Every operator is a pure function from
DataFrames to a DataFrame built from Spark's own expressions, so the work is
planned by Catalyst and runs on the executors; only small check results and
cut points ever reach the driver.

Layout:
  functions/  column expressions (Unicode trimming, rounding, dates)
  sources/    reading landed tables and unwrapping JSON API responses
  operators/  cleaning, funnel, churn, RFM, ranking, market and quality logic
  sinks/      table writers with append, replace, skip-empty and if-empty modes
  plans/      the three scheduled jobs, their backfills and a command entry
  streaming/  Structured Streaming versions of the ingest summaries
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
