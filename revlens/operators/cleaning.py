"""Table cleaning: tidy names, trim text, drop exact repeats, add date parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from revlens.functions.dates import calendar_parts, parse_timestamp
from revlens.functions.text import DUCKDB_WHITESPACE, normalize_name, strip_unicode


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names and turn spaces into underscores.

    Other punctuation stays.  Two columns that become the same name are an
    error, as they would silently shadow each other downstream.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip surrounding Unicode whitespace from every string column.

    Case and inner text are kept and nulls stay null; other column types are
    left alone.  One projection, so it fuses with neighbouring operators.
    """
    cols = [
        strip_unicode(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def drop_duplicate_rows(df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Keep each distinct row once; nulls and NaN compare equal to themselves.

    Map columns cannot be compared, so they are deduplicated by their sorted
    entries.  Without ``cluster_by`` the aggregate runs map-side first, which
    pays off when repeats are common.  With ``cluster_by`` (a key that equal
    rows necessarily share, and that no value dominates, such as an event
    id) rows are shuffled once on that key and deduplicated inside each
    partition; when repeats are rare this skips map-side hash tables that
    would reduce nothing and spill on large inputs.  The result is the same.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, MapType)]
    if not maps:
        return df.dropDuplicates()
    keyed = df.withColumns({f"__{m}_entries": F.array_sort(F.map_entries(F.col(m))) for m in maps})
    keys = [c for c in keyed.columns if c not in maps]
    return keyed.dropDuplicates(keys).drop(*[f"__{m}_entries" for m in maps])


def clean_table(df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Tidy names, trim text, then drop exact repeats.

    Rows that differed only in padding collapse into one, and cleaning a
    clean table changes nothing.  ``cluster_by`` names columns (after name
    tidying) to deduplicate within, as in :func:`drop_duplicate_rows`.
    """
    return drop_duplicate_rows(trim_strings(normalize_column_names(df)), cluster_by)


def add_date_parts(df: DataFrame, date_col: str, fmt: str | None = None, errors: str = "raise") -> DataFrame:
    """Turn ``date_col`` into a timestamp and add its calendar parts.

    Adds ``<col>_year``, ``_month``, ``_quarter``, ``_week`` (ISO 8601) and
    ``_weekday`` (full English name).  Dates become midnight timestamps;
    text is parsed as ISO (or with ``fmt``), and text that does not parse
    fails the job unless ``errors="null"``.  Null dates give null parts.
    """
    field = df.schema[date_col].dataType.simpleString()
    if field == "string":
        ts = parse_timestamp(F.col(date_col), fmt, errors)
    else:
        ts = F.col(date_col).cast("timestamp_ntz")
    out = df.withColumn(date_col, ts)
    return out.withColumns(calendar_parts(F.col(date_col), date_col))


# DuckDB statements that state the cleaning results directly.

LOGINS_DEDUPE_SQL = "SELECT DISTINCT * FROM logins"

CLEAN_ACCOUNTS_SQL = f"""
SELECT DISTINCT customer_id, trim(account_name, {DUCKDB_WHITESPACE}) AS account_name,
       trim(plan_type, {DUCKDB_WHITESPACE}) AS plan_type, mrr, trim(segment, {DUCKDB_WHITESPACE}) AS segment,
       trim(csm_owner, {DUCKDB_WHITESPACE}) AS csm_owner, is_active, created_at, updated_at
FROM accounts
"""

TRANSACTION_DATE_PARTS_SQL = """
SELECT transaction_id, customer_id, CAST(transaction_date AS TIMESTAMP) AS transaction_date, amount, posted_at,
       CAST(year(transaction_date) AS INTEGER) AS transaction_date_year,
       CAST(month(transaction_date) AS INTEGER) AS transaction_date_month,
       CAST(quarter(transaction_date) AS INTEGER) AS transaction_date_quarter,
       CAST(weekofyear(transaction_date) AS INTEGER) AS transaction_date_week,
       dayname(transaction_date) AS transaction_date_weekday
FROM transactions
"""
