import datetime as dt
import json

from revlens.operators.market import (
    competitor_pricing_index,
    feed_delivery,
    gmv_by_category,
    merge_vendor_feeds,
    vendor_row_count_audit,
    week_over_week,
    with_sent_columns,
)

VENDOR = "response_id BIGINT, vendor_name STRING, week_ending DATE, page INT, fetched_at TIMESTAMP, http_status INT, body STRING"
W1, W2, W3 = dt.date(2025, 6, 1), dt.date(2025, 6, 8), dt.date(2025, 6, 15)
T0 = dt.datetime(2025, 6, 1, 5, 0)


def _body(records):
    return json.dumps({"data": records})


def _calls(spark):
    # Made-up vendor calls: two spellings of the same fields, a repeated record, a
    # padded category, a null category, a failed call and a re-fetched page.
    orbel = _body(
        [
            {"Report Date": "2025-05-30", "Category": "Toys ", "GMV": 10.0, "Competitor": "X", "Avg Price": 2.0},
            {"Report Date": "2025-05-30", "Category": "Toys", "GMV": 10.0, "Competitor": "X", "Avg Price": 2.0},
            {"Report Date": None, "Category": None, "GMV": 5.0, "Competitor": " Y", "Avg Price": None},
        ]
    )
    quill_old = _body([{"report_date": "2025-05-31", "category": "Toys", "gmv": 99.0, "competitor": "X", "avg_price": 4.0}])
    quill_new = _body([{"report_date": "2025-05-31", "category": "Toys", "gmv": 1.0, "competitor": "X", "avg_price": 4.0, "traffic": 7}])
    kestrel = _body([{"report_date": "2025-06-05", "category": "Games", "gmv": None, "inventory": 3, "region": "EU"}])
    rows = [
        (1, "orbel", W1, 1, T0, 200, orbel),
        (2, "quill", W1, 1, T0, 200, quill_old),
        (3, "quill", W1, 1, T0 + dt.timedelta(hours=1), 200, quill_new),
        (4, "kestrel", W1, 1, T0, 503, "<html></html>"),
        (5, "kestrel", W2, 1, T0, 200, kestrel),
        (6, "orbel", W2, 1, T0, 200, _body([{"Category": "Toys", "GMV": 20.0, "Competitor": "X", "Avg Price": 3.0}])),
        (7, "quill", W3, 1, T0, None, None),
        (8, "disabled", W1, 1, T0, 200, orbel),
    ]
    return spark.createDataFrame(rows, VENDOR)


VENDORS = ["kestrel", "orbel", "quill"]


def test_merge_unions_by_normalised_name_and_dedupes(spark):
    merged = merge_vendor_feeds(_calls(spark), VENDORS, [W1]).collect()
    assert len(merged) == 3
    by_vendor = sorted((r.vendor_source, r.category, r.gmv, r.competitor, r.traffic) for r in merged if r.category)
    assert by_vendor == [("orbel", "Toys", 10.0, "X", None), ("quill", "Toys", 1.0, "X", 7)]
    null_cat = [r for r in merged if r.category is None][0]
    assert (null_cat.competitor, null_cat.report_date, null_cat.report_date_year) == ("Y", None, None)
    dated = [r for r in merged if r.vendor_source == "quill"][0]
    assert (dated.report_date, dated.report_date_week, dated.report_date_weekday) == (dt.datetime(2025, 5, 31), 22, "Saturday")
    assert all(r.week_ending == W1 for r in merged)


def test_gmv_and_pricing(spark):
    merged = merge_vendor_feeds(_calls(spark), VENDORS)
    gmv = {(r.week_ending, r.category, r.vendor_source): r.total_gmv for r in gmv_by_category(merged).collect()}
    assert gmv == {
        (W1, "Toys", "orbel"): 10.0,
        (W1, "Toys", "quill"): 1.0,
        (W2, "Games", "kestrel"): 0.0,
        (W2, "Toys", "orbel"): 20.0,
    }
    price = {(r.week_ending, r.competitor): r.avg_pricing_index for r in competitor_pricing_index(merged).collect()}
    assert price == {(W1, "X"): 3.0, (W1, "Y"): None, (W2, "X"): 3.0}


def test_week_over_week(spark):
    rows = [("a", W1, 10.0), ("a", W2, 15.0), ("a", W3, 0.0), ("b", W1, 0.0), ("b", W2, 5.0), ("c", W3, 1.0)]
    df = spark.createDataFrame(rows, "k STRING, week_ending DATE, v DOUBLE")
    out = {(r.k, r.week_ending): (r.prev, r.change_pct) for r in week_over_week(df, ["k"], "v", "prev").collect()}
    assert out[("a", W1)] == (None, None)
    assert out[("a", W2)] == (10.0, 50.0)
    assert out[("a", W3)] == (15.0, -100.0)
    assert out[("b", W2)] == (0.0, None)
    assert out[("c", W3)] == (None, None)
    gap = spark.createDataFrame([("a", W1, 1.0), ("a", W3, 2.0)], df.schema)
    assert {r.week_ending: r.prev for r in week_over_week(gap, ["k"], "v", "prev").collect()} == {W1: None, W3: None}


def test_delivery_grid_and_audit(spark):
    calls = _calls(spark)
    delivery = feed_delivery(calls, VENDORS)
    got = {(r.week_ending, r.vendor_name): (r.records, r.failed_calls, r.week_has_data) for r in delivery.collect()}
    assert got == {
        (W1, "kestrel"): (0, 1, True),
        (W1, "orbel"): (3, 0, True),
        (W1, "quill"): (1, 0, True),
        (W2, "kestrel"): (1, 0, True),
        (W2, "orbel"): (1, 0, True),
        (W2, "quill"): (0, 0, True),
        (W3, "kestrel"): (0, 0, False),
        (W3, "orbel"): (0, 0, False),
        (W3, "quill"): (0, 1, False),
    }
    audit = {r.week_ending: tuple(r[1:]) for r in vendor_row_count_audit(merge_vendor_feeds(calls, VENDORS, extras=True)).collect()}
    assert audit == {W1: (4, 3, 1, 2), W2: (2, 2, 0, 2)}


def test_competitor_gmv_share(spark):
    from revlens.operators.market import competitor_gmv_share

    rows = [
        (W1, "Toys", "X", 30.0),
        (W1, "Toys", "X", 10.0),
        (W1, "Toys", "Y", 60.0),
        (W1, "Toys", None, 99.0),
        (W1, "Games", "X", None),
        (W2, None, "X", 5.0),
    ]
    df = spark.createDataFrame(rows, "week_ending DATE, category STRING, competitor STRING, gmv DOUBLE")
    got = {(r.week_ending, r.category, r.competitor): (r.gmv, r.share_pct) for r in competitor_gmv_share(df).collect()}
    assert got == {(W1, "Toys", "X"): (40.0, 40.0), (W1, "Toys", "Y"): (60.0, 60.0), (W1, "Games", "X"): (0.0, None)}


def test_records_that_differ_in_any_sent_value_stay_apart(spark):
    # Made-up records: text and fractions where numbers belong, a new field, and three true repeats.
    records = [
        {"category": "Toys", "gmv": 5},
        {"category": "Toys ", "GMV": 5.0, "traffic": None},
        {"category": "Toys", "gmv": "5", "promo": None},
        {"category": "Toys", "gmv": 5, "traffic": 1.5},
        {"category": "Toys", "gmv": 5, "traffic": 2.5},
        {"category": "Toys", "gmv": 5, "Promo Code": "A"},
        {"category": "Toys", "gmv": 5, "promo_code": "A "},
        {"category": "Toys", "gmv": "n/a"},
        {"category": "Toys", "gmv": "none"},
    ]
    calls = spark.createDataFrame([(1, "orbel", W1, 1, T0, 200, _body(records))], VENDOR)
    merged = merge_vendor_feeds(calls, VENDORS, extras=True)
    assert sorted((r.gmv or 0.0, r.copies) for r in merged.collect()) == [(0.0, 1), (0.0, 1), (5.0, 1), (5.0, 1), (5.0, 2), (5.0, 3)]
    assert [r.total_gmv for r in gmv_by_category(merged).collect()] == [20.0]
    wide = with_sent_columns(merged)
    assert wide.columns[-3:] == ["gmv_sent", "promo_code", "traffic_sent"]
    assert sorted(str(r.gmv_sent) for r in wide.collect()) == ["None"] * 4 + ["n/a", "none"]
