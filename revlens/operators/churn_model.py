"""A model that learns from past behaviour which customers will stop logging in."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import as_date

FEATURES = ("idle", "logins_30", "logins_90", "payments_90")


def behaviour(logins: DataFrame, transactions: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """Per customer with a login before ``day``: its activity until then, and whether it then goes quiet.

    went_quiet is true without a login in the ``horizon`` days from ``day`` on.  All
    other columns depend only on rows dated and posted before ``day``.
    """
    ago = F.datediff(F.lit(day), "login_date")
    seen = logins.filter(ago > -horizon).groupBy("customer_id").agg(
        F.min(F.when(ago > 0, ago)).alias("days"),
        F.log1p(F.count_if(ago.between(1, 30))).alias("logins_30"),
        F.log1p(F.count_if(ago.between(1, 90))).alias("logins_90"),
        (F.count_if(ago <= 0) == 0).alias("went_quiet"),
    )
    known = (F.col("posted_at") < F.lit(day).cast("timestamp_ntz")) & F.datediff(F.lit(day), "transaction_date").between(1, 90)
    paid = transactions.filter(known).groupBy("customer_id").agg(F.log1p(F.count(F.lit(1))).alias("payments_90"))
    seen = seen.filter(F.col("days").isNotNull()).withColumn("idle", F.log1p("days"))
    return seen.join(paid, "customer_id", "left").na.fill(0.0, ["payments_90"])


def quiet_probabilities(
    logins: DataFrame, transactions: DataFrame, learn_from: str | dt.date, as_of: str | dt.date, horizon: int = 90
) -> DataFrame:
    """Chance that each customer stops logging in for ``horizon`` days from ``as_of`` on.

    A logistic regression learns from the customers as they stood on ``learn_from``
    and what they did next; that period must end before ``as_of``.  Without any
    customers to learn from, every chance is one half.
    """
    past, now = as_date(learn_from), as_date(as_of)
    if past + dt.timedelta(days=horizon) > now:
        raise ValueError("the period to learn from must end before as_of")
    training = behaviour(logins, transactions, past, horizon).withColumn("label", F.col("went_quiet").cast("double"))
    customers = behaviour(logins, transactions, now, horizon)
    if training.isEmpty():
        return customers.select("customer_id", F.lit(0.5).alias("quiet_probability"), "went_quiet")
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=1e-4)]
    scored = Pipeline(stages=steps).fit(training).transform(customers)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("quiet_probability"), "went_quiet")
