"""Totals of one day's events that later runs merge instead of reading the events again.

Login and transaction totals are kept by the day on which events arrived, so a
late event belongs to a new day and no stored day ever changes.  Funnel stages keep a sketch
of their customers per request date; sketches of any days merge into the number
of distinct customers over all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import strip_unicode
from revlens.sinks.tables import read_stored, table_exists, write_table

# Each sketch has 2**SKETCH_SIZE registers, for a standard error of about 0.8%.
SKETCH_SIZE = 14


def login_totals(logins: DataFrame) -> DataFrame:
    """Logins per arrival day, customer and login date."""
    arrived = F.coalesce(F.to_date("received_at"), F.col("login_date")).alias("arrived")
    return logins.groupBy(arrived, "customer_id", "login_date").agg(F.count(F.lit(1)).alias("logins"))


def transaction_totals(transactions: DataFrame) -> DataFrame:
    """Amount per arrival day and transaction, summed over its rows."""
    arrived = F.coalesce(F.to_date("posted_at"), F.col("transaction_date")).alias("arrived")
    return transactions.groupBy(arrived, "customer_id", "transaction_id", "transaction_date").agg(F.sum("amount").alias("amount"))


def stage_sketches(records: DataFrame) -> DataFrame:
    """A mergeable sketch of the customers per request date and trimmed stage."""
    named = records.select("request_date", strip_unicode("stage_name").alias("stage"), "customer_id")
    known = named.filter("stage IS NOT NULL AND customer_id IS NOT NULL")
    return known.groupBy("request_date", "stage").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"))


def stage_users_over(sketches: DataFrame, *by: Column | str) -> DataFrame:
    """Approximate distinct customers per stage and ``by`` group, merged from daily sketches."""
    merged = sketches.groupBy(*by, "stage").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.withColumn("users_approx", F.hll_sketch_estimate("customers")).drop("customers")


def last_stored_day(stored: DataFrame, day: str) -> dt.date | None:
    return stored.agg(F.max(day)).first()[0]


def store_new_days(events: DataFrame, happened: Column, totals, target: str, day: str, through: dt.date) -> DataFrame:
    """Add the totals of all days up to ``through`` that come after the stored ones; return the whole table.

    ``happened`` is the day of an event as ``totals`` has it in column ``day``.  Only
    events of new days are read, and only whole days should be stored: pass
    the last one that is complete.  A run that broke off can be repeated.
    """
    spark = events.sparkSession
    last = last_stored_day(read_stored(spark, target), day) if table_exists(spark, target) else None
    new = events.filter((happened <= F.lit(through)) & (F.lit(True) if last is None else happened > F.lit(last)))
    counted = totals(new)
    # The very first run has to leave a folder behind even if there are no events yet.
    write_table(counted, target, mode="append" if last is None else "overwrite", partition_by=[day], replace_partitions=last is not None, skip_empty=False)
    return read_stored(spark, target, schema=counted.schema)
