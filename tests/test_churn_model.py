"""The churn model ranks quiet customers first and cannot see the future."""

import pytest
from pyspark.sql import functions as F

from revlens.operators.churn_model import quiet_probabilities
from revlens.sources.tables import read_table


def _area(rows, score):
    """Chance that a random quiet customer scores above a random other one, ties counting half."""
    ranks = rows.groupBy(score.alias("s")).agg(F.count_if("went_quiet").alias("q"), F.count_if(~F.col("went_quiet")).alias("o"))
    won = below = quiet = 0
    for row in ranks.orderBy("s").collect():
        won, below, quiet = won + row.q * (below + row.o / 2), below + row.o, quiet + row.q
    return won / (quiet * below)


def test_ranks_about_as_well_as_the_last_login_or_better(spark, sf001):
    logins, transactions = read_table(spark, sf001, "logins"), read_table(spark, sf001, "transactions")
    scores = quiet_probabilities(logins, transactions, "2025-07-01", "2025-10-01").cache()
    last = logins.filter("login_date < '2025-10-01'").groupBy("customer_id").agg(F.max("login_date").alias("last"))
    both = scores.join(last, "customer_id")
    assert scores.count() == last.count() == both.count()
    assert _area(both, F.col("quiet_probability")) >= _area(both, -F.unix_date("last")) - 0.02

    past = quiet_probabilities(
        logins.filter("login_date < '2025-10-01'"), transactions.filter("posted_at < '2025-10-01'"), "2025-07-01", "2025-10-01"
    )
    changed = past.select("customer_id", F.col("quiet_probability").alias("p")).join(scores, "customer_id")
    assert changed.filter(F.abs(F.col("p") - F.col("quiet_probability")) > 1e-9).isEmpty()


def test_no_history_gives_one_half_and_overlapping_periods_are_refused(spark):
    logins = spark.sql("SELECT 1L AS customer_id, DATE '2025-09-01' AS login_date")
    transactions = spark.sql("SELECT 1L AS customer_id, DATE '2025-09-01' AS transaction_date, TIMESTAMP_NTZ '2025-09-01' AS posted_at")
    assert quiet_probabilities(logins, transactions, "2025-07-01", "2025-10-01").collect() == [(1, 0.5, True)]
    with pytest.raises(ValueError):
        quiet_probabilities(logins, transactions, "2025-09-01", "2025-10-01")
