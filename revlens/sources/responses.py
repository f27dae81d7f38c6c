"""Landed API responses: final attempts, JSON envelopes and record unwrapping.

Each landed call is one row holding the HTTP status and the response text.
A good sales body is ``{"records": [...]}`` and a good vendor body is
``{"data": [...]}``.  Bodies are parsed on the executors; record objects are
read as string maps so that field names can be normalised per record
(``Customer ID`` is ``customer_id``) before any typed column is taken from
them.  Text that is not JSON is told apart from JSON without records, so both
can be reported.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import DUCKDB_WHITESPACE, normalized_key, strip_unicode

# Record fields of a sales response and their types.
SALES_RECORD_FIELDS: dict[str, str] = {
    "customer_id": "bigint",
    "stage_name": "string",
    "event_date": "string",
    "deal_value": "double",
}

# Record fields a vendor feed may send, after name normalisation, and their types.
VENDOR_RECORD_FIELDS: dict[str, str] = {
    "report_date": "string",
    "category": "string",
    "gmv": "double",
    "competitor": "string",
    "avg_price": "double",
    "traffic": "bigint",
    "inventory": "bigint",
    "region": "string",
}


def spread_calls(calls: DataFrame) -> DataFrame:
    """Spread landed calls over all cores before they are parsed, if their table does not do so itself.

    A table of many files is read by as many tasks, and its bodies stay where
    they are.  One of few files has few rows with large bodies, often in one
    Parquet row group, which Spark reads as one task; parsing is the heavy
    step, so those rows are redistributed first.  They are hashed on the call
    key: a round-robin split would first sort every row by its full bytes
    (to stay deterministic on retry), which for large bodies costs more than
    the parse.  Apply it once, to the stored table.
    """
    spark = calls.sparkSession
    cores = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if len(calls.inputFiles()) >= cores:
        return calls
    keys = ["response_id"] if "response_id" in calls.columns else [
        c for c in ("source", "vendor_name", "request_date", "week_ending", "page") if c in calls.columns
    ]
    return calls.repartition(cores, *keys) if keys else calls.repartition(cores)


def parse_response_bodies(
    calls: DataFrame, array_key: str, body_col: str = "body", value_type: str = "string"
) -> DataFrame:
    """Add ``items`` (the record array as maps of ``value_type``), ``valid_json`` and ``ok``.

    ``valid_json`` is true for text that is exactly one JSON value, of any
    kind.  ``ok`` means status 200 with valid JSON.  ``items`` is null unless
    the call is ok and the value is an object with an array of that name.  An
    array element that is not an object becomes a null map: a record without
    fields, which costs the page nothing else.

    Objects that repeat a key are valid JSON, and the last value counts.  That
    needs ``spark.sql.variant.allowDuplicateKeys``, which the sessions built by
    this library set; without it such a body counts as invalid.
    """
    # The parser stops at the array's end and ignores what follows.  Between two
    # known elements, a body that is not exactly one value shows: the last one is missing or moves.
    wrapped = F.concat(F.lit("[0,"), F.col(body_col), F.lit(',"end"]'))
    parsed = calls.withColumn("_parsed", F.from_json(wrapped, "ARRAY<VARIANT>", {"allowNonNumericNumbers": "false"}))
    ended = F.try_variant_get(F.get("_parsed", F.lit(2)), "$", "string") == "end"
    valid = F.coalesce((F.size("_parsed") == 3) & ended, F.lit(False))
    elements = F.try_variant_get(F.get("_parsed", F.lit(1)), f"$.{array_key}", "array<variant>")
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False)) & valid
    return parsed.withColumns(
        {
            "valid_json": valid,
            "ok": ok,
            "items": F.when(ok, F.transform(elements, lambda v: F.try_variant_get(v, "$", f"map<string,{value_type}>"))),
        }
    ).drop("_parsed")


def _normalized_entries(record: Column) -> Column:
    """A record map as an array of (normalised key ``k``, value ``v``) pairs."""
    return F.transform(
        F.map_entries(record),
        lambda e: F.struct(normalized_key(e["key"]).alias("k"), e["value"].alias("v")),
    )


def _field(entries: Column, name: str) -> Column:
    """The value of the first entry whose normalised key is ``name``."""
    hits = F.filter(entries, lambda e: e["k"] == F.lit(name))
    return F.try_element_at(hits, F.lit(1))["v"]


def _typed(raw: Column, type_name: str) -> Column:
    return raw if type_name == "string" else raw.try_cast(type_name)


def _held(name: Column, value: Column, fields: Mapping[str, str]) -> Column:
    """Whether the typed column of that name holds this value unchanged."""
    named = {t: [f for f, kind in fields.items() if kind == t] for t in set(fields.values())}
    number = value.try_cast("double")
    same = {"string": F.lit(True), "double": number.isNotNull(), "bigint": value.try_cast("bigint").cast("double") == number}
    return F.coalesce(reduce(lambda a, b: a | b, (name.isin(names) & same[t] for t, names in named.items())), F.lit(False))


def _other_values(record: Column, fields: Mapping[str, str]) -> Column:
    """The record's values that the typed columns do not hold, as (name, value) in order; null if there are none.

    These are undeclared fields and, under a declared name, text where a number belongs
    or a fraction where a whole number does.  Text is trimmed, and whole numbers are
    written alike.
    """
    sent = F.filter(_normalized_entries(record), lambda e: e["v"].isNotNull() & ~_held(e["k"], e["v"], fields))
    number = lambda v: v.try_cast("double")
    whole = lambda v: F.when((number(v) == F.floor(number(v))) & (F.abs(number(v)) < 2**53), number(v).cast("bigint").cast("string"))
    found = F.array_sort(F.transform(sent, lambda e: F.struct(e["k"].alias("name"), F.coalesce(whole(e["v"]), strip_unicode(e["v"])).alias("value"))))
    return F.when(F.size(found) > 0, found)


def _explode_records(
    calls: DataFrame,
    keep: Sequence[str],
    fields: Mapping[str, str],
    cap: int | None = None,
    sent_flag: str | None = None,
    others: bool = False,
) -> DataFrame:
    """One row per element of ``items`` with typed, name-normalised fields.

    ``sent_flag`` names a field whose presence in the record (with any
    value, null included) is reported as ``_<field>_sent``.  ``others`` adds
    ``other_values``, what the typed fields do not hold.
    """
    # The outer explode plus a filter on its position keeps Spark from
    # inferring a filter on the array that it would push below the point
    # where the rows are spread out, back into a single scan task.
    exploded = calls.select(*keep, F.posexplode_outer("items").alias("pos0", "rec")).filter(
        F.col("pos0").isNotNull()
    )
    if cap is not None:
        exploded = exploded.filter(F.col("pos0") < F.lit(cap))
    # A record that already uses a field's normalised name is read with a
    # direct map lookup; only otherwise are its keys normalised and searched.
    records = exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "rec")

    def value(name: str) -> Column:
        direct = F.try_element_at(F.col("rec"), F.lit(name))
        return F.coalesce(direct, _field(_normalized_entries(F.col("rec")), name))

    flags = []
    if sent_flag:
        present = F.map_contains_key(F.col("rec"), F.lit(sent_flag)) | F.exists(
            _normalized_entries(F.col("rec")), lambda e: e["k"] == F.lit(sent_flag)
        )
        flags.append(present.alias(f"_{sent_flag}_sent"))
    if others:
        flags.append(_other_values(F.col("rec"), fields).alias("other_values"))
    return records.select(
        *keep,
        "pos",
        *[_typed(value(name), t).alias(name) for name, t in fields.items()],
        *flags,
    )


# ---------------------------------------------------------------- sales ----


def final_sales_attempts(responses: DataFrame) -> DataFrame:
    """Only the call with the highest attempt of each (request_date, page).

    The attempt keys are a small aggregate of the narrow columns; the bodies
    are matched to them with a semi-join, so bodies are read once and never
    sorted.  Adaptive execution broadcasts the key side when it is small and
    falls back to a shuffle join when it is not.
    """
    last = responses.groupBy("request_date", "page").agg(F.max("attempt").alias("attempt"))
    return spread_calls(responses).join(last, ["request_date", "page", "attempt"], "left_semi")


def _sales_days(responses: DataFrame, run_dates: Sequence[dt.date] | None) -> DataFrame:
    if run_dates is None:
        return responses
    return responses.filter(F.col("request_date").isin(list(run_dates)))


def parsed_sales_calls(responses: DataFrame, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """The final attempts of the given days, with their bodies parsed once.

    Feed the result to :func:`sales_records_from_calls` and
    :func:`sales_validation_from_calls` (persisting it first) to validate
    and unwrap the same days from a single parse.
    """
    return parse_response_bodies(final_sales_attempts(_sales_days(responses, run_dates)), "records")


def sales_records_from_calls(calls: DataFrame, cap: int | None = None, with_deal_flag: bool = False) -> DataFrame:
    """One row per record of already parsed sales calls; see :func:`unwrap_sales_records`."""
    return _explode_records(
        calls, ["response_id", "request_date"], SALES_RECORD_FIELDS, cap, "deal_value" if with_deal_flag else None
    )


def unwrap_sales_records(
    responses: DataFrame,
    run_dates: Sequence[dt.date] | None = None,
    cap: int | None = None,
    with_deal_flag: bool = False,
) -> DataFrame:
    """One row per record of each final attempt's ``records`` array.

    Columns: response_id, request_date, pos (1-based), customer_id,
    stage_name, event_date (text as sent, untrimmed), deal_value.  Failed or
    malformed final attempts yield nothing; see :func:`failed_calls`.
    ``cap`` keeps only the first ``cap`` elements of each response, as a
    request limit would.  ``with_deal_flag`` adds ``_deal_value_sent``,
    whether the record carried a deal value field at all.
    """
    return sales_records_from_calls(parsed_sales_calls(responses, run_dates), cap, with_deal_flag)


def failed_calls(calls: DataFrame) -> DataFrame:
    """Calls that carry no usable records, with the reason.

    Expects the output of :func:`parse_response_bodies`; returns every
    column but the body and record array, plus ``reason``.
    """
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("no response"))
        .when(F.col("http_status") != 200, F.concat(F.lit("http "), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("empty body"))
        .otherwise(F.lit("invalid json"))
    )
    return calls.filter(~F.col("ok")).withColumn("reason", reason).drop("body", "items")


_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def event_date_is_valid(col: Column) -> Column:
    """True for ISO ``YYYY-MM-DD`` or ``YYYY-MM-DDTHH:MM:SS`` text naming a real instant.

    Null is treated as valid here; callers decide what a null date means.
    """
    t = strip_unicode(col)
    shaped = t.rlike(_ISO_DATE) | t.rlike(_ISO_DATE_TIME)
    real = F.try_to_timestamp(F.replace(t, F.lit("T"), F.lit(" ")), F.lit("yyyy-MM-dd[ HH:mm:ss]")).isNotNull()
    return col.isNull() | (shaped & real)


def sales_response_validation(
    responses: DataFrame, run_dates: Sequence[dt.date] | None = None
) -> DataFrame:
    """Per request date: can the daily sales run proceed, and why not.

    Columns: request_date, records, http_error (a final attempt's status is
    not 200), invalid_json (a final attempt with status 200 has a body that
    is not JSON), bad_dates (non-null event dates that are not ISO text) and
    ok.
    """
    return sales_validation_from_calls(parsed_sales_calls(responses, run_dates))


def sales_validation_from_calls(calls: DataFrame) -> DataFrame:
    """The per-day validation of already parsed sales calls.

    One pass: each final attempt is exploded outer-wise, so calls without
    records still contribute their flags, and one aggregate per day
    follows.  Records are counted by position, so a null array element
    counts as a record here as it does when unwrapping.
    """
    rows = calls.select(
        "request_date",
        F.coalesce(F.col("http_status") != 200, F.lit(True)).alias("http_error"),
        ((F.col("http_status") == 200) & ~F.col("valid_json")).alias("invalid_json"),
        F.posexplode_outer("items").alias("pos0", "rec"),
    )
    event_date = _field(_normalized_entries(F.col("rec")), "event_date")
    day = rows.groupBy("request_date").agg(
        F.count("pos0").alias("records"),
        F.bool_or("http_error").alias("http_error"),
        F.bool_or("invalid_json").alias("invalid_json"),
        F.count_if(F.col("pos0").isNotNull() & ~event_date_is_valid(event_date)).alias("bad_dates"),
    )
    return day.withColumn(
        "ok",
        ~F.col("http_error") & ~F.col("invalid_json") & (F.col("bad_dates") == 0) & (F.col("records") > 0),
    )


# --------------------------------------------------------------- vendors ----


def latest_vendor_calls(calls: DataFrame) -> DataFrame:
    """Only the latest call (by fetched_at) of each (vendor_name, week_ending, page)."""
    last = calls.groupBy("vendor_name", "week_ending", "page").agg(F.max("fetched_at").alias("fetched_at"))
    return spread_calls(calls).join(last, ["vendor_name", "week_ending", "page", "fetched_at"], "left_semi")


def unwrap_vendor_records(calls: DataFrame, others: bool = False) -> DataFrame:
    """One row per element of each call's ``data`` array.

    Field names are normalised per record before anything is combined, so
    ``GMV`` and ``gmv`` from different feeds land in one column.  Columns:
    response_id, pos, vendor_source, week_ending, then the vendor record
    fields; text stays as sent and absent fields are null.  With ``others``,
    ``other_values`` lists what these columns do not hold: undeclared fields, and
    values of another type than their column's.
    """
    parsed = parse_response_bodies(calls.withColumnRenamed("vendor_name", "vendor_source"), "data")
    keep = ["response_id", "vendor_source", "week_ending"]
    return _explode_records(parsed, keep, VENDOR_RECORD_FIELDS, others=others).select(
        "response_id", "pos", "vendor_source", "week_ending", *VENDOR_RECORD_FIELDS, *["other_values"] * others
    )


def vendor_fields(calls: DataFrame) -> DataFrame:
    """Every field of every vendor record as a row of its own, whatever the feed calls it.

    Columns: response_id, pos, vendor_source, week_ending, raw_key (as sent),
    field (normalised), text_value, number_value and json_value.  A number is in
    number_value and anything else in text_value, arrays and objects as JSON;
    json_value holds either as text.  All three are null for a JSON null.
    """
    parsed = parse_response_bodies(calls, "data", value_type="variant")
    keep = ["response_id", F.col("vendor_name").alias("vendor_source"), "week_ending"]
    records = parsed.select(*keep, F.posexplode_outer("items").alias("pos0", "rec"))
    fields = records.select("*", F.explode("rec").alias("raw_key", "value"))
    is_number = F.schema_of_variant("value").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    text = F.try_variant_get("value", "$", "string")
    return fields.select(
        "response_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "vendor_source",
        "week_ending",
        "raw_key",
        normalized_key(F.col("raw_key")).alias("field"),
        F.when(~is_number, text).alias("text_value"),
        F.when(is_number, F.try_variant_get("value", "$", "double")).alias("number_value"),
        text.alias("json_value"),
    )


def wide_vendor_records(fields: DataFrame) -> DataFrame:
    """The rows of :func:`vendor_fields` as one row per record and one column per field.

    A field that is text anywhere is text everywhere; other fields are BIGINT if
    all their numbers are whole and DOUBLE if not.  A field named like one of the
    record's own columns gets the suffix ``_sent``.  The list of field names is
    read on the driver, as it becomes the table's schema.
    """
    own = ["response_id", "pos", "vendor_source", "week_ending"]
    named = fields.withColumn("field", F.when(F.col("field").isin(own), F.concat("field", F.lit("_sent"))).otherwise(F.col("field")))
    whole = F.col("json_value").try_cast("bigint").cast("string") == F.col("json_value")
    types = named.groupBy("field").agg(
        F.count("text_value").alias("texts"), F.count_if(F.col("number_value").isNotNull() & ~F.coalesce(whole, F.lit(False))).alias("fractions")
    )
    found = {r["field"]: "string" if r["texts"] else "double" if r["fractions"] else "bigint" for r in types.orderBy("field").collect()}
    wide = named.groupBy(*own).pivot("field", list(found)).agg(F.min("json_value"))
    return wide.select(*own, *(wide[f"`{name.replace('`', '``')}`"].cast(kind).alias(name) for name, kind in found.items()))


def vendor_feed_keys(calls: DataFrame) -> DataFrame:
    """Schema drift report: every field name each vendor sent.

    Over all calls with status 200 and a valid ``data`` array, repeated calls
    included: one row per (vendor_name, raw_key) with its normalised name,
    the number of records holding it and the first and last week seen.
    Map keys are aggregated with a partial (map-side) aggregate, so a large
    feed sends one row per key and task to the shuffle.
    """
    parsed = parse_response_bodies(spread_calls(calls), "data")
    records = parsed.select("vendor_name", "week_ending", F.explode_outer("items").alias("rec")).filter(
        F.col("rec").isNotNull()
    )
    keys = records.select("vendor_name", "week_ending", F.explode(F.map_keys("rec")).alias("raw_key"))
    return keys.groupBy("vendor_name", "raw_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("week_ending").alias("first_week"),
        F.max("week_ending").alias("last_week"),
    ).select(
        "vendor_name",
        "raw_key",
        normalized_key(F.col("raw_key")).alias("normalized_key"),
        "records",
        "first_week",
        "last_week",
    )


# DuckDB statements that state the unwrapping directly, over the landed tables
# registered under their own names.  Field names are matched after the same
# normalisation (strip, lower-case, spaces to underscores).
def _duckdb_key(field: str, rec: str = "rec") -> str:
    return (
        f"list_filter(json_keys({rec}), lambda k: replace(lower(trim(k)), ' ', '_') = '{field}')[1]"
    )


def _duckdb_value(field: str, rec: str = "rec") -> str:
    return f"json_extract_string({rec}, '$.\"' || {_duckdb_key(field, rec)} || '\"')"


_DUCKDB_SALES_ELEMENTS = """
WITH last AS (
    SELECT request_date, page, MAX(attempt) AS attempt FROM sales_responses GROUP BY request_date, page
), final AS (
    SELECT r.* FROM sales_responses r JOIN last USING (request_date, page, attempt)
), bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM final
), ok AS (
    SELECT response_id, request_date, json_extract(jbody, '$.records[*]') AS recs FROM bodies
    WHERE http_status = 200 AND json_type(jbody) = 'OBJECT' AND json_type(jbody, '$.records') = 'ARRAY'
)
SELECT response_id, request_date, CAST(generate_subscripts(recs, 1) AS INTEGER) AS pos, unnest(recs) AS rec FROM ok
"""

SALES_RECORDS_WITH_FLAG_SQL = f"""
SELECT response_id, request_date, pos,
       TRY_CAST({_duckdb_value("customer_id")} AS BIGINT) AS customer_id,
       {_duckdb_value("stage_name")} AS stage_name,
       {_duckdb_value("event_date")} AS event_date,
       TRY_CAST({_duckdb_value("deal_value")} AS DOUBLE) AS deal_value,
       {_duckdb_key("deal_value")} IS NOT NULL AS deal_value_sent
FROM ({_DUCKDB_SALES_ELEMENTS}) e
"""

SALES_RECORDS_UNWRAP_SQL = f"""
SELECT response_id, request_date, pos, customer_id, stage_name, event_date, deal_value
FROM ({SALES_RECORDS_WITH_FLAG_SQL}) r
"""

SOURCE_RECORD_LIMIT_SQL = f"SELECT * FROM ({SALES_RECORDS_UNWRAP_SQL}) r WHERE pos <= 10000"

SALES_RESPONSE_VALIDATION_SQL = f"""
WITH last AS (
    SELECT request_date, page, MAX(attempt) AS attempt FROM sales_responses GROUP BY request_date, page
), final AS (
    SELECT r.*, CASE WHEN json_valid(r.body) THEN r.body END AS jbody
    FROM sales_responses r JOIN last USING (request_date, page, attempt)
), per_day AS (
    SELECT request_date,
           bool_or(COALESCE(http_status <> 200, true)) AS http_error,
           bool_or(http_status = 200 AND jbody IS NULL) AS invalid_json
    FROM final GROUP BY request_date
), recs AS (
    SELECT request_date, COUNT(*) AS n,
           COUNT(*) FILTER (
               WHERE event_date IS NOT NULL AND NOT (
                   regexp_full_match(trim(event_date, {DUCKDB_WHITESPACE}), '\\d{{4}}-\\d{{2}}-\\d{{2}}(T\\d{{2}}:\\d{{2}}:\\d{{2}})?')
                   AND try_strptime(replace(trim(event_date, {DUCKDB_WHITESPACE}), 'T', ' '),
                                    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL)
           ) AS bad
    FROM ({SALES_RECORDS_UNWRAP_SQL}) r GROUP BY request_date
)
SELECT p.request_date, CAST(COALESCE(n, 0) AS BIGINT) AS records, http_error, invalid_json,
       CAST(COALESCE(bad, 0) AS BIGINT) AS bad_dates,
       NOT http_error AND NOT invalid_json AND COALESCE(bad, 0) = 0 AND COALESCE(n, 0) > 0 AS ok
FROM per_day p LEFT JOIN recs USING (request_date)
"""

_DUCKDB_REASON = """
CASE WHEN http_status IS NULL THEN 'no response'
     WHEN http_status <> 200 THEN 'http ' || CAST(http_status AS VARCHAR)
     WHEN body IS NULL THEN 'empty body'
     ELSE 'invalid json' END AS reason
"""
_DUCKDB_NOT_OK = "NOT COALESCE(http_status = 200 AND jbody IS NOT NULL, false)"

SALES_FAILED_CALLS_SQL = f"""
WITH last AS (
    SELECT request_date, page, MAX(attempt) AS attempt FROM sales_responses GROUP BY request_date, page
), final AS (
    SELECT r.*, CASE WHEN json_valid(r.body) THEN r.body END AS jbody
    FROM sales_responses r JOIN last USING (request_date, page, attempt)
)
SELECT response_id, request_date, page, attempt, http_status, {_DUCKDB_REASON}
FROM final WHERE {_DUCKDB_NOT_OK}
"""

VENDOR_FAILED_CALLS_SQL = f"""
SELECT response_id, vendor_name, week_ending, page, http_status, {_DUCKDB_REASON}
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM vendor_responses) c
WHERE {_DUCKDB_NOT_OK}
"""
