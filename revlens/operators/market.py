"""Competitor market operators: merging vendor feeds, GMV, pricing and trends."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import calendar_parts, parse_timestamp
from revlens.functions.text import DUCKDB_WHITESPACE, strip_unicode
from revlens.sources.responses import (
    VENDOR_RECORD_FIELDS,
    latest_vendor_calls,
    parse_response_bodies,
    unwrap_vendor_records,
)

MERGED_COLUMNS: tuple[str, ...] = (
    "vendor_source",
    "report_date",
    "category",
    "gmv",
    "competitor",
    "avg_price",
    "traffic",
    "inventory",
    "region",
    "report_date_year",
    "report_date_month",
    "report_date_quarter",
    "report_date_week",
    "report_date_weekday",
    "week_ending",
)


def enabled_vendors(vendor_sources: DataFrame) -> list[str]:
    """Names of the feeds marked enabled, read from the feed configuration table.

    The configuration lists a handful of feeds and does not grow with the
    data, so it is read on the driver and used as literals; that also lets
    the vendor filter reach the Parquet scan.
    """
    rows = vendor_sources.filter(F.col("enabled") == F.lit(True)).select("vendor_name").distinct().collect()
    return sorted(r["vendor_name"] for r in rows)


def _calls_for(vendor_responses: DataFrame, vendors: Sequence[str], weeks: Sequence[dt.date] | None) -> DataFrame:
    calls = vendor_responses.filter(F.col("vendor_name").isin(list(vendors)))
    if weeks is not None:
        calls = calls.filter(F.col("week_ending").isin(list(weeks)))
    return calls


def merge_vendor_feeds(
    vendor_responses: DataFrame,
    vendors: Sequence[str],
    weeks: Sequence[dt.date] | None = None,
    extras: bool = False,
) -> DataFrame:
    """Each week's vendor feeds as one cleaned table.

    Only the latest call of each (vendor, week, page) counts.  Field names
    are normalised per record, so feeds with different spellings line up;
    fields a feed lacks are null.  Text is trimmed, report_date
    becomes a timestamp with its calendar parts (null if it is not a date), and week_ending is
    the call's week.  ``weeks=None`` merges every week in one job.

    Records are kept once if they agree in everything the vendor sent, not only
    in the columns returned: two that differ in an undeclared field, or in a value
    that its column cannot hold, stay two rows.  ``extras`` adds those values
    (``other_values``) and ``copies``, how many records a row stands for.
    """
    calls = latest_vendor_calls(_calls_for(vendor_responses, vendors, weeks))
    recs = unwrap_vendor_records(calls, others=True)
    text = [f for f, t in VENDOR_RECORD_FIELDS.items() if t == "string" and f != "report_date"]
    cleaned = recs.select(
        strip_unicode(F.col("vendor_source")).alias("vendor_source"),
        parse_timestamp(strip_unicode(F.col("report_date")), errors="null").alias("report_date"),
        *[strip_unicode(F.col(c)).alias(c) if c in text else F.col(c) for c in VENDOR_RECORD_FIELDS if c != "report_date"],
        "week_ending",
        "other_values",
    )
    once = cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("copies"))
    dated = once.withColumns(calendar_parts(F.col("report_date"), "report_date"))
    return dated.select(*MERGED_COLUMNS, *["other_values", "copies"] * extras)


def with_sent_columns(merged: DataFrame) -> DataFrame:
    """Merged rows with a text column for every field that their own columns do not hold.

    A value that did not fit a column of its name is in ``<name>_sent``.  Field names
    are read on the driver, as they become the table's schema.
    """
    named = merged.select(F.explode("other_values.name").alias("name")).distinct()
    found = sorted(r["name"] for r in named.collect())

    def sent(name: str) -> Column:
        hits = F.filter("other_values", lambda e: e["name"] == F.lit(name))
        return F.try_element_at(hits, F.lit(1))["value"].alias(f"{name}_sent" if name in MERGED_COLUMNS else name)

    return merged.select(*MERGED_COLUMNS, *map(sent, found))


def gmv_by_category(merged: DataFrame) -> DataFrame:
    """total_gmv per (week, category, vendor); null categories dropped, all-null GMV is 0."""
    return (
        merged.filter(F.col("category").isNotNull())
        .groupBy("week_ending", "category", "vendor_source")
        .agg(F.coalesce(F.sum("gmv"), F.lit(0.0)).alias("total_gmv"))
        .select("category", "vendor_source", "total_gmv", "week_ending")
    )


def competitor_pricing_index(merged: DataFrame) -> DataFrame:
    """Unweighted mean of avg_price per (week, competitor); null competitors dropped."""
    return (
        merged.filter(F.col("competitor").isNotNull())
        .groupBy("week_ending", "competitor")
        .agg(F.avg("avg_price").alias("avg_pricing_index"))
        .select("competitor", "avg_pricing_index", "week_ending")
    )


def competitor_gmv_share(merged: DataFrame) -> DataFrame:
    """Each competitor's GMV and its percent share of the category's GMV, per week.

    Rows with a null category or competitor are left out; GMV sums ignore
    nulls (0 when all are null); the share is null when the category's total
    is 0.  The share window holds one week and category, so its size is the
    number of competitors in it.
    """
    gmv = (
        merged.filter(F.col("category").isNotNull() & F.col("competitor").isNotNull())
        .groupBy("week_ending", "category", "competitor")
        .agg(F.coalesce(F.sum("gmv"), F.lit(0.0)).alias("gmv"))
    )
    total = F.sum("gmv").over(Window.partitionBy("week_ending", "category"))
    share = F.when(total == 0, F.lit(None).cast("double")).otherwise(F.col("gmv") / total * F.lit(100.0))
    return gmv.select("week_ending", "category", "competitor", "gmv", share.alias("share_pct"))


def week_over_week(weekly: DataFrame, keys: Sequence[str], value: str, prev_name: str) -> DataFrame:
    """Add the same key's value for the week 7 days earlier and the percent change.

    The previous value is null when that week has no row; the change is
    null when either value is null or the previous value is 0.  The window
    is partitioned by the keys, so each task holds one key's weeks.
    """
    w = Window.partitionBy(*keys).orderBy("week_ending")
    prev_week = F.lag("week_ending").over(w)
    prev_val = F.lag(value).over(w)
    prev = F.when(prev_week == F.date_sub(F.col("week_ending"), 7), prev_val)
    out = weekly.withColumn(prev_name, prev.cast("double"))
    change = (
        F.when(F.col(prev_name).isNull() | F.col(value).isNull() | (F.col(prev_name) == 0), F.lit(None).cast("double"))
        .otherwise((F.col(value) - F.col(prev_name)) / F.col(prev_name) * F.lit(100.0))
    )
    return out.withColumn("change_pct", change)


def feed_delivery(
    vendor_responses: DataFrame, vendors: Sequence[str], weeks: Sequence[dt.date] | None = None
) -> DataFrame:
    """Per (week, enabled vendor): records delivered, failed calls and whether the week has data.

    Every week present in the responses gets a row for every enabled vendor,
    with 0 for vendors that sent nothing.  Records are counted as array
    sizes, without exploding them.
    """
    all_weeks = vendor_responses.select("week_ending").distinct()
    if weeks is not None:
        all_weeks = all_weeks.filter(F.col("week_ending").isin(list(weeks)))
    grid = all_weeks.select("week_ending", F.explode(F.array(*[F.lit(v) for v in vendors])).alias("vendor_name"))
    calls = parse_response_bodies(latest_vendor_calls(_calls_for(vendor_responses, vendors, weeks)), "data")
    per_call = calls.select(
        "week_ending",
        "vendor_name",
        F.when(F.col("items").isNotNull(), F.size("items")).otherwise(F.lit(0)).alias("_records"),
        F.when(F.col("ok"), F.lit(0)).otherwise(F.lit(1)).alias("_failed"),
    )
    per_feed = per_call.groupBy("week_ending", "vendor_name").agg(
        F.sum("_records").alias("records"), F.sum("_failed").alias("failed_calls")
    )
    joined = grid.join(per_feed, ["week_ending", "vendor_name"], "left").select(
        "week_ending",
        "vendor_name",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("failed_calls"), F.lit(0)).cast("bigint").alias("failed_calls"),
    )
    return joined.withColumn(
        "week_has_data", F.max(F.col("records") > 0).over(Window.partitionBy("week_ending"))
    )


def vendor_row_count_audit(merged: DataFrame) -> DataFrame:
    """Per week with merged rows: records in, rows out, repeats removed, vendors.

    Reads ``merge_vendor_feeds(..., extras=True)``, whose ``copies`` already count the
    records, so no body is parsed for the audit alone.
    """
    counted = merged.groupBy("week_ending").agg(
        F.sum("copies").alias("rows_in"), F.count(F.lit(1)).alias("rows_out"), F.count_distinct("vendor_source").alias("vendors")
    )
    removed = (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed")
    return counted.select("week_ending", "rows_in", "rows_out", removed, "vendors")


# DuckDB statements that state the competitor results directly, over the
# landed tables registered under their own names, for week 2025-06-01 where a
# single week is meant.
def _duckdb_val(field: str) -> str:
    key = f"list_filter(json_keys(rec), lambda k: replace(lower(trim(k)), ' ', '_') = '{field}')[1]"
    return f"json_extract_string(rec, '$.\"' || {key} || '\"')"


def _duckdb_typed(field: str, type_name: str) -> str:
    raw = _duckdb_val(field)
    return raw if type_name == "string" else f"TRY_CAST({raw} AS {type_name.upper()})"


# Bodies that are not JSON become null before any JSON function sees them.
_DUCKDB_OK_CALL = "http_status = 200 AND json_type(jbody) = 'OBJECT' AND json_type(jbody, '$.data') = 'ARRAY'"


def _duckdb_json_bodies(calls_sql: str) -> str:
    return f"SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM ({calls_sql}) b"


def _duckdb_vendor_records(calls_sql: str) -> str:
    fields = ", ".join(f"{_duckdb_typed(f, t)} AS {f}" for f, t in VENDOR_RECORD_FIELDS.items())
    return f"""
SELECT response_id, pos, vendor_name AS vendor_source, week_ending, {fields}
FROM (
    SELECT response_id, vendor_name, week_ending, CAST(generate_subscripts(recs, 1) AS INTEGER) AS pos, unnest(recs) AS rec
    FROM (SELECT *, json_extract(jbody, '$.data[*]') AS recs FROM ({_duckdb_json_bodies(calls_sql)}) c
          WHERE {_DUCKDB_OK_CALL}) ok
) e
"""


VENDOR_RECORDS_UNWRAP_SQL = _duckdb_vendor_records("SELECT * FROM vendor_responses")

_DUCKDB_LATEST_CALLS = """
SELECT r.* FROM vendor_responses r
JOIN (SELECT vendor_name, week_ending, page, MAX(fetched_at) AS fetched_at
      FROM vendor_responses GROUP BY ALL) m USING (vendor_name, week_ending, page, fetched_at)
WHERE r.vendor_name IN (SELECT vendor_name FROM vendor_sources WHERE enabled)
"""

_T = DUCKDB_WHITESPACE

MERGED_ALL_WEEKS_SQL = f"""
WITH recs AS ({_duckdb_vendor_records(_DUCKDB_LATEST_CALLS)}),
clean AS (
    SELECT DISTINCT trim(vendor_source, {_T}) AS vendor_source,
           TRY_CAST(trim(report_date, {_T}) AS TIMESTAMP) AS report_date,
           trim(category, {_T}) AS category, gmv, trim(competitor, {_T}) AS competitor, avg_price, traffic, inventory,
           trim(region, {_T}) AS region, week_ending
    FROM recs
)
SELECT vendor_source, report_date, category, gmv, competitor, avg_price, traffic, inventory, region,
       CAST(year(report_date) AS INTEGER) AS report_date_year, CAST(month(report_date) AS INTEGER) AS report_date_month,
       CAST(quarter(report_date) AS INTEGER) AS report_date_quarter,
       CAST(weekofyear(report_date) AS INTEGER) AS report_date_week, dayname(report_date) AS report_date_weekday,
       week_ending
FROM clean
"""

MERGE_VENDOR_FEEDS_SQL = f"SELECT * FROM ({MERGED_ALL_WEEKS_SQL}) m WHERE week_ending = DATE '2025-06-01'"

GMV_BY_CATEGORY_ALL_WEEKS_SQL = f"""
SELECT category, vendor_source, COALESCE(SUM(gmv), 0.0) AS total_gmv, week_ending
FROM ({MERGED_ALL_WEEKS_SQL}) m WHERE category IS NOT NULL GROUP BY ALL
"""

COMPETITOR_INSIGHTS_WEEKLY_LOAD_SQL = (
    f"SELECT * FROM ({GMV_BY_CATEGORY_ALL_WEEKS_SQL}) g WHERE week_ending = DATE '2025-06-01'"
)

PRICING_ALL_WEEKS_SQL = f"""
SELECT competitor, AVG(avg_price) AS avg_pricing_index, week_ending
FROM ({MERGED_ALL_WEEKS_SQL}) m WHERE competitor IS NOT NULL GROUP BY ALL
"""

COMPETITOR_PRICING_INDEX_SQL = f"SELECT * FROM ({PRICING_ALL_WEEKS_SQL}) p WHERE week_ending = DATE '2025-06-01'"

GMV_WEEK_OVER_WEEK_SQL = f"""
SELECT g.category, g.vendor_source, g.week_ending, g.total_gmv, p.total_gmv AS prev_gmv,
       CASE WHEN p.total_gmv IS NULL OR p.total_gmv = 0 THEN NULL
            ELSE (g.total_gmv - p.total_gmv) / p.total_gmv * 100.0 END AS change_pct
FROM ({GMV_BY_CATEGORY_ALL_WEEKS_SQL}) g
LEFT JOIN ({GMV_BY_CATEGORY_ALL_WEEKS_SQL}) p
  ON g.category = p.category AND g.vendor_source = p.vendor_source AND p.week_ending = g.week_ending - 7
"""

PRICING_WEEK_OVER_WEEK_SQL = f"""
SELECT g.competitor, g.week_ending, g.avg_pricing_index, p.avg_pricing_index AS prev_index,
       CASE WHEN p.avg_pricing_index IS NULL OR g.avg_pricing_index IS NULL OR p.avg_pricing_index = 0 THEN NULL
            ELSE (g.avg_pricing_index - p.avg_pricing_index) / p.avg_pricing_index * 100.0 END AS change_pct
FROM ({PRICING_ALL_WEEKS_SQL}) g
LEFT JOIN ({PRICING_ALL_WEEKS_SQL}) p ON g.competitor = p.competitor AND p.week_ending = g.week_ending - 7
"""

REQUIRE_ANY_SOURCE_SQL = f"""
WITH grid AS (
    SELECT w.week_ending, v.vendor_name
    FROM (SELECT DISTINCT week_ending FROM vendor_responses) w,
         (SELECT vendor_name FROM vendor_sources WHERE enabled) v
),
calls AS (
    SELECT week_ending, vendor_name,
           CASE WHEN http_status = 200 AND json_type(jbody) = 'OBJECT'
                THEN COALESCE(json_array_length(jbody, '$.data'), 0) ELSE 0 END AS records,
           CASE WHEN http_status = 200 AND json_type(jbody) = 'OBJECT' THEN 0 ELSE 1 END AS failed
    FROM ({_duckdb_json_bodies(_DUCKDB_LATEST_CALLS)}) c
),
per AS (SELECT week_ending, vendor_name, SUM(records) AS records, SUM(failed) AS failed FROM calls GROUP BY ALL),
j AS (
    SELECT g.week_ending, g.vendor_name, CAST(COALESCE(per.records, 0) AS BIGINT) AS records,
           CAST(COALESCE(per.failed, 0) AS BIGINT) AS failed_calls
    FROM grid g LEFT JOIN per USING (week_ending, vendor_name)
)
SELECT j.*, bool_or(records > 0) OVER (PARTITION BY week_ending) AS week_has_data FROM j
"""

VENDOR_ROW_COUNT_AUDIT_SQL = f"""
SELECT o.week_ending, i.rows_in, o.rows_out, i.rows_in - o.rows_out AS duplicates_removed, o.vendors
FROM (SELECT week_ending, COUNT(*) AS rows_out, COUNT(DISTINCT vendor_source) AS vendors
      FROM ({MERGED_ALL_WEEKS_SQL}) m GROUP BY week_ending) o
JOIN (SELECT week_ending, CAST(SUM(records) AS BIGINT) AS rows_in FROM ({REQUIRE_ANY_SOURCE_SQL}) r GROUP BY week_ending) i
  USING (week_ending)
"""

VENDOR_FEED_KEYS_SQL = f"""
SELECT vendor_name, raw_key, replace(lower(trim(raw_key, {_T})), ' ', '_') AS normalized_key, COUNT(*) AS records,
       MIN(week_ending) AS first_week, MAX(week_ending) AS last_week
FROM (
    SELECT vendor_name, week_ending, unnest(json_keys(rec)) AS raw_key
    FROM (
        SELECT vendor_name, week_ending, unnest(json_extract(jbody, '$.data[*]')) AS rec
        FROM ({_duckdb_json_bodies("SELECT * FROM vendor_responses")}) c WHERE {_DUCKDB_OK_CALL}
    ) r WHERE json_type(rec) = 'OBJECT'
) k
GROUP BY vendor_name, raw_key
"""

COMPETITOR_GMV_SHARE_SQL = f"""
SELECT week_ending, category, competitor, gmv,
       CASE WHEN SUM(gmv) OVER (PARTITION BY week_ending, category) = 0 THEN NULL
            ELSE gmv / SUM(gmv) OVER (PARTITION BY week_ending, category) * 100.0 END AS share_pct
FROM (
    SELECT week_ending, category, competitor, COALESCE(SUM(gmv), 0.0) AS gmv
    FROM ({MERGED_ALL_WEEKS_SQL}) m
    WHERE category IS NOT NULL AND competitor IS NOT NULL
    GROUP BY ALL
) g
"""
