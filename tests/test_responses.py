import datetime as dt
import json

from pyspark.sql import functions as F

from revlens.sources.responses import (
    failed_calls,
    final_sales_attempts,
    parse_response_bodies,
    sales_response_validation,
    spread_calls,
    unwrap_sales_records,
    unwrap_vendor_records,
    vendor_feed_keys,
    vendor_fields,
    wide_vendor_records,
)

SALES = "response_id BIGINT, request_date DATE, page INT, attempt INT, http_status INT, body STRING"
VENDOR = "response_id BIGINT, vendor_name STRING, week_ending DATE, page INT, fetched_at TIMESTAMP, http_status INT, body STRING"
DAY1, DAY2, DAY3 = dt.date(2025, 1, 10), dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def _sales(spark):
    # Made-up landed calls: old and new field spellings, a retried page, a cut-off
    # body, an error page, an empty day and a bad event date.
    old = json.dumps({"records": [{"Customer ID": 7, "Stage Name": " Lead Created ", "Event Date": "2025-01-10"}]})
    new = json.dumps(
        {
            "records": [
                {"customer_id": 8, "stage_name": "Closed Won", "event_date": "2025-03-01T10:00:00", "deal_value": 12.5},
                {"customer_id": 9, "stage_name": None, "event_date": "not a date", "deal_value": None},
                {"customer_id": 8, "stage_name": "Closed Won", "event_date": "2025-03-01T10:00:00", "deal_value": 12.5},
            ]
        }
    )
    rows = [
        (1, DAY1, 1, 1, 200, old),
        (2, DAY2, 1, 1, 503, "<html>busy</html>"),
        (3, DAY2, 1, 2, 200, new),
        (4, DAY2, 2, 1, 200, '{"records": [{"customer_id": 1'),
        (5, DAY3, 1, 1, 200, '{"count": 0}'),
        (6, DAY3, 2, 1, 429, None),
    ]
    return spark.createDataFrame(rows, SALES)


def test_final_attempts_and_unwrap(spark):
    resp = _sales(spark)
    assert sorted(r.response_id for r in final_sales_attempts(resp).collect()) == [1, 3, 4, 5, 6]
    rows = unwrap_sales_records(resp).orderBy("response_id", "pos").collect()
    got = [(r.response_id, r.pos, r.customer_id, r.stage_name, r.event_date, r.deal_value) for r in rows]
    assert got == [
        (1, 1, 7, " Lead Created ", "2025-01-10", None),
        (3, 1, 8, "Closed Won", "2025-03-01T10:00:00", 12.5),
        (3, 2, 9, None, "not a date", None),
        (3, 3, 8, "Closed Won", "2025-03-01T10:00:00", 12.5),
    ]
    capped = unwrap_sales_records(resp, cap=2).collect()
    assert max(r.pos for r in capped) == 2 and len(capped) == 3


def test_failed_calls_are_reported(spark):
    calls = parse_response_bodies(final_sales_attempts(_sales(spark)), "records")
    reasons = {r.response_id: r.reason for r in failed_calls(calls).collect()}
    assert reasons == {4: "invalid json", 6: "http 429"}


def test_null_elements_count_as_records_everywhere(spark):
    # A made-up body whose array holds a null element between two records.
    body = '{"records": [{"customer_id": 1, "event_date": "2025-01-10"}, null, {"customer_id": 2, "event_date": "bad"}]}'
    resp = spark.createDataFrame([(1, DAY1, 1, 1, 200, body)], SALES)
    rows = unwrap_sales_records(resp).orderBy("pos").collect()
    assert [(r.pos, r.customer_id) for r in rows] == [(1, 1), (2, None), (3, 2)]
    day = sales_response_validation(resp).collect()[0]
    assert (day.records, day.bad_dates, day.ok) == (3, 1, False)


def test_validation_per_day(spark):
    out = {r.request_date: r for r in sales_response_validation(_sales(spark)).collect()}
    assert (out[DAY1].records, out[DAY1].ok) == (1, True)
    assert (out[DAY2].records, out[DAY2].http_error, out[DAY2].invalid_json, out[DAY2].bad_dates, out[DAY2].ok) == (3, False, True, 1, False)
    assert (out[DAY3].records, out[DAY3].http_error, out[DAY3].ok) == (0, True, False)


def test_vendor_unwrap_normalises_each_feed(spark):
    ts = dt.datetime(2025, 6, 1, 5, 0)
    a = json.dumps({"data": [{"Report Date": "2025-06-01", "Category": " Toys", "GMV": 10.5, "Competitor": "X", "Avg Price": 2.0}]})
    b = json.dumps({"data": [{"report_date": "2025-05-30", "category": "Toys", "gmv": 3, "inventory": 12, "region": "NA"}]})
    rows = [
        (1, "orbel", dt.date(2025, 6, 1), 1, ts, 200, a),
        (2, "kestrel", dt.date(2025, 6, 1), 1, ts, 200, b),
        (3, "quill", dt.date(2025, 6, 1), 1, ts, None, None),
        (4, "quill", dt.date(2025, 6, 1), 2, ts, 200, '{"week_ending": "2025-06-01"}'),
    ]
    calls = spark.createDataFrame(rows, VENDOR)
    out = {r.vendor_source: r for r in unwrap_vendor_records(calls).collect()}
    assert set(out) == {"orbel", "kestrel"}
    assert (out["orbel"].category, out["orbel"].gmv, out["orbel"].avg_price, out["orbel"].inventory) == (" Toys", 10.5, 2.0, None)
    assert (out["kestrel"].gmv, out["kestrel"].inventory, out["kestrel"].competitor) == (3.0, 12, None)
    keys = {(r.vendor_name, r.raw_key): (r.normalized_key, r.records) for r in vendor_feed_keys(calls).collect()}
    assert keys[("orbel", "Avg Price")] == ("avg_price", 1)
    assert keys[("kestrel", "inventory")] == ("inventory", 1)
    assert len(keys) == 10


def test_every_kind_of_body_is_judged(spark):
    # Made-up bodies: whether each is one JSON value, and how many records it holds.
    bodies = {
        None: (False, None),
        "": (False, None),
        '{"records": [{"customer_id": 1}]} and more': (False, None),
        "{}, {}": (False, None),
        '{"records": [{"customer_id": 1}': (False, None),
        "[]": (True, None),
        '"text"': (True, None),
        '{"records": "x"}': (True, None),
        '{"records": []}': (True, 0),
        '{"records": [{"customer_id": 1}, 5, null]}': (True, 3),
        '{"records": [{"customer_id": 1}]}]': (False, None),
        '{"records": [{"customer_id": 1}]}], "end"] and more': (False, None),
        "NaN": (False, None),
        '{"records": [], "records": [{"customer_id": 1}], "count": 1, "count": 2}': (True, 1),
        '"end"': (True, None),
        '1, "end"': (False, None),
    }
    rows = [(i, DAY1, 1, 1, 200, b) for i, b in enumerate(bodies)]
    for key in ("records", "data"):
        calls = spark.createDataFrame([(*r[:5], r[5] and r[5].replace("records", key)) for r in rows], SALES)
        parsed = {r.response_id: r for r in parse_response_bodies(calls, key).collect()}
        got = [(parsed[i].valid_json, None if parsed[i]["items"] is None else len(parsed[i]["items"])) for i in range(len(rows))]
        assert got == list(bodies.values())


def test_one_odd_element_keeps_its_page(spark):
    body = '{"records": [{"Customer ID": 7, "deal_value": 2.5}, 5]}'
    records = unwrap_sales_records(spark.createDataFrame([(1, DAY1, 1, 1, 200, body)], SALES)).collect()
    assert [(r.pos, r.customer_id, r.deal_value) for r in sorted(records, key=lambda r: r.pos)] == [(1, 7, 2.5), (2, None, None)]


def test_a_day_with_an_empty_page_is_not_ok(spark):
    good = '{"records": [{"customer_id": 1, "stage_name": "Lead Created", "event_date": "2025-01-10"}]}'
    calls = spark.createDataFrame([(1, DAY1, 1, 1, 200, good), (2, DAY1, 2, 1, 200, "")], SALES)
    day = sales_response_validation(calls).first()
    assert day.invalid_json and not day.ok


def test_all_vendor_fields_keep_their_values(spark):
    # Made-up vendor records: a text among numbers, a fraction, a new field, an odd element.
    bodies = ['{"data": [{"GMV": "12 EUR", "traffic": 12.5, "pos": 1}, 5, {"gmv": 3, "New Field": true}]}', '{"data": [{"gmv": null, "traffic": 7}]}', "<html>"]
    calls = spark.createDataFrame([(i, "orbel", None, 200, b) for i, b in enumerate(bodies)], "response_id long, vendor_name string, week_ending date, http_status int, body string")
    fields = vendor_fields(calls)
    got = {(r.response_id, r.pos, r.raw_key): (r.field, r.text_value, r.number_value) for r in fields.collect()}
    assert got == {
        (0, 1, "GMV"): ("gmv", "12 EUR", None), (0, 1, "traffic"): ("traffic", None, 12.5), (0, 1, "pos"): ("pos", None, 1.0),
        (0, 3, "gmv"): ("gmv", None, 3.0), (0, 3, "New Field"): ("new_field", "true", None),
        (1, 1, "gmv"): ("gmv", None, None), (1, 1, "traffic"): ("traffic", None, 7.0),
    }
    wide = {(r.response_id, r.pos): (r.gmv, r.traffic, r.new_field, r.pos_sent) for r in wide_vendor_records(fields).collect()}
    assert wide == {(0, 1): ("12 EUR", 12.5, None, 1), (0, 3): ("3", None, "true", None), (1, 1): (None, 7.0, None, None)}


def test_bodies_of_a_table_of_many_files_are_not_shuffled(spark, workdir):
    calls = _sales(spark)
    calls.repartition(40).write.option("maxRecordsPerFile", 1).parquet(f"{workdir}/few")
    calls.union(calls).union(calls).repartition(40, "response_id", "page", F.rand(1)).write.option("maxRecordsPerFile", 1).parquet(f"{workdir}/many")
    assert spread_calls(spark.read.parquet(f"{workdir}/few")).rdd.getNumPartitions() >= 8
    many = spark.read.parquet(f"{workdir}/many")
    assert len(many.inputFiles()) >= 16 and "Exchange" not in spread_calls(many)._jdf.queryExecution().toString()
