import json
import os

from pyspark.sql import functions as F

from revlens.plans.cli import land_requests, run_job
from revlens.sources.api import ApiResponses, _pages, fetch_answers
from revlens.sources.responses import failed_calls, parse_response_bodies, unwrap_sales_records, unwrap_vendor_records


def test_api_source_fetches_each_request_on_executors(spark, workdir, monkeypatch):
    # Made-up vendor answers: a good week, an error page and a week with no answer.
    feed = os.path.join(workdir, "feed")
    os.makedirs(feed)
    with open(os.path.join(feed, "2025-06-01.json"), "w") as fh:
        json.dump({"data": [{"Category": "Toys", "GMV": 3.5}, {"Category": "Games", "GMV": 1.0}]}, fh)
    with open(os.path.join(feed, "2025-06-08.json"), "w") as fh:
        fh.write("<html>busy</html>")
    monkeypatch.setenv("TEST_FEED_TOKEN", "secret-value")  # a made-up token
    requests = [{"source": "orbel", "url": f"file://{feed}", "date": d} for d in ("2025-06-01", "2025-06-08", "2025-06-15")]
    spark.dataSource.register(ApiResponses)
    calls = (
        spark.read.format("revlens_api")
        .option("requests", json.dumps(requests))
        .option("transport", "tests.file_transport:from_files")
        .option("token_env", "TEST_FEED_TOKEN")
        .load()
    )
    rows = {r.request_date.isoformat(): r for r in calls.collect()}
    assert rows["2025-06-01"].http_status == 200
    assert rows["2025-06-08"].http_status == 503
    assert rows["2025-06-15"].http_status is None and "TimeoutError" in rows["2025-06-15"].error
    assert all("secret-value" not in (r.error or "") for r in rows.values())
    shaped = calls.select(
        F.monotonically_increasing_id().alias("response_id"),
        F.col("source").alias("vendor_name"),
        F.col("request_date").alias("week_ending"),
        "page",
        "fetched_at",
        "http_status",
        "body",
    )
    recs = unwrap_vendor_records(shaped).collect()
    assert sorted((r.category, r.gmv) for r in recs) == [("Games", 1.0), ("Toys", 3.5)]
    reasons = sorted(r.reason for r in failed_calls(parse_response_bodies(shaped, "data")).collect())
    assert reasons == ["http 503", "no response"]


def test_a_table_of_requests_gives_landed_calls(spark, workdir):
    # Made-up sales answers: one good day, and one day without an answer.
    with open(os.path.join(workdir, "2025-06-01.json"), "w") as fh:
        json.dump({"records": [{"customer_id": 7, "stage_name": "Lead Created", "event_date": "2025-06-01"}]}, fh)
    days = spark.sql("SELECT explode(array(DATE '2025-06-01', DATE '2025-06-02')) AS request_date, 1 AS page, 1 AS attempt")
    requests = days.withColumns({"url": F.lit(f"file://{workdir}"), "token_env": F.lit("TEST_FEED_TOKEN")})
    fetch_answers(requests, "request_date", "tests.file_transport:from_files").write.parquet(f"{workdir}/landed")
    landed = spark.read.parquet(f"{workdir}/landed")
    assert [(r.customer_id, r.stage_name) for r in unwrap_sales_records(landed).collect()] == [(7, "Lead Created")]
    assert [(str(r.request_date), r.http_status, r.body) for r in landed.filter("body IS NULL").collect()] == [("2025-06-02", None, None)]


def test_a_job_follows_all_pages_and_tries_again(spark, workdir):
    # Made-up requests: one day whose answers come in three pages, with a temporary failure.
    with open(f"{workdir}/requests.json", "w") as fh:
        json.dump({"request_date": "2025-06-01", "page": 1, "attempt": 1, "url": f"file://{workdir}"}, fh)
    calls = land_requests(
        spark, "sales", f"{workdir}/requests.json", workdir, transport="tests.file_transport:in_pages", next_key="next", retries=2, backoff=0.01
    )
    assert sorted((r.page, r.attempt, r.http_status) for r in calls.collect()) == [(1, 1, 200), (2, 1, 503), (2, 2, 200), (3, 1, 200)]
    assert sorted(r.customer_id for r in unwrap_sales_records(calls).collect()) == [10, 20, 30]
    funnel = run_job(spark, "sales", "2025-06-01", workdir, workdir, calls=calls)
    assert {r.stage: r.users for r in funnel.collect()}["Lead Created"] == 3


def test_pages_end_at_one_seen_before_and_at_lasting_failures():
    answers = {"http://a/1": (200, '{"next": "/2"}'), "http://a/2": (200, '{"next": "/1"}'), "http://a/3": (404, '{"next": "/1"}')}
    fetch = lambda url, params, headers, timeout: answers[url]
    assert [p[0] for p in _pages(fetch, "http://a/1", {}, None, 1, next_key="next", retries=3)] == [1, 2]
    assert len(list(_pages(fetch, "http://a/3", {}, None, 1, next_key="next", retries=3))) == 1
