import datetime as dt

from pyspark.sql import functions as F

from revlens.functions.text import strip_unicode
from revlens.operators import daily_totals
from revlens.operators.ranking import exact_rank
from revlens.plans import reports
from revlens.sources.responses import unwrap_sales_records
from revlens.sources.tables import read_table

LOGINS = "customer_id BIGINT, login_date DATE, received_at TIMESTAMP_NTZ"


def test_rollup_from_totals_equals_the_one_from_events(spark, sf001):
    got, want = (f(spark, sf001).collect() for f in (reports.customer_activity_incremental, reports.customer_activity_rollup))
    assert sorted(map(str, got)) == sorted(map(str, want)) and len(got) > 100


def test_a_second_run_reads_only_new_days(spark, workdir):
    # Made-up logins: the last one is dated early but arrives late.
    days = [dt.datetime(2025, 1, d, 8) for d in (1, 1, 2, 5)]
    rows = [(7, d.date(), d) for d in days] + [(7, dt.date(2025, 1, 1), dt.datetime(2025, 1, 6))]
    arrived = F.to_date("received_at")

    def store(some, through):
        table = daily_totals.store_new_days(
            spark.createDataFrame(some, LOGINS), arrived, daily_totals.login_totals, f"{workdir}/totals", "arrived", dt.date(2025, 1, through)
        )
        return sorted((r.arrived.day, r.login_date.day, r.logins) for r in table.collect())

    assert store([], 1) == []
    assert store(rows, 3) == [(1, 1, 2), (2, 2, 1)]
    # Without the old rows the stored days stay as they are.
    assert store(rows[3:], 9) == store(rows, 9) == [(1, 1, 2), (2, 2, 1), (5, 5, 1), (6, 1, 1)]


def test_sketches_of_days_merge_into_distinct_customers(spark, sf001):
    records = unwrap_sales_records(read_table(spark, sf001, "sales_responses"))
    exact = records.select(F.trunc("request_date", "month").alias("month"), strip_unicode("stage_name").alias("stage"), "customer_id")
    exact = {(r.month, r.stage): r.n for r in exact.groupBy("month", "stage").agg(F.count_distinct("customer_id").alias("n")).collect() if r.stage}
    got = {(r.month, r.stage): r.users_approx for r in reports.stage_users_by_month(spark, sf001).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n + 1 for k, n in exact.items())


def test_ranks_stay_exact_over_thousands_of_bands(spark):
    rows = spark.range(6000).select((F.col("id") * 7919 % 1000).alias("value"), "id")
    ranked = exact_rank(rows, ["value", "id"], rows_per_band=1).collect()
    assert [r["rank"] for r in sorted(ranked, key=lambda r: (r.value, r.id))] == list(range(1, 6001))
