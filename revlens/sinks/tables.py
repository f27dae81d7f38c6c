"""Writing result tables.

A target is either a catalog table name (no ``/`` in it) or a folder path,
written as Parquet by default.  Modes:

* ``append``: add rows, creating the table if needed.  Columns are matched
  by name and missing ones are padded with typed nulls.
* ``overwrite``: replace the whole table, or with ``replace_partitions``
  only the partitions present in the new rows.
* ``if_empty``: write only when the target is absent or has no rows.

An empty input never changes a stored table: the write is skipped with a
warning, so an empty replace cannot wipe a good table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

log = logging.getLogger(__name__)


class TableNotEmpty(RuntimeError):
    """Raised by write-if-empty when the target already holds rows."""


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def table_exists(spark: SparkSession, target: str, warehouse: str | None = None) -> bool:
    """True when a catalog table or a readable folder of that name exists.

    With ``warehouse`` a bare name is looked up as a folder under it.
    Absence gives False; any other error (a denied permission, a corrupt
    table) is raised rather than reported as absence.
    """
    if warehouse and not _is_path(target):
        target = f"{warehouse.rstrip('/')}/{target}"
    if not _is_path(target):
        return spark.catalog.tableExists(target)
    try:
        spark.read.format("parquet").load(target).schema
        return True
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_stored(
    spark: SparkSession, target: str, schema: StructType | None = None, fmt: str = "parquet", all_columns: bool = False
) -> DataFrame:
    """Read a stored table back, by catalog name or path.

    A folder that gained columns over time is read with all of them when
    ``all_columns`` is set, which looks into every file's footer first; a catalog
    table always has them.
    """
    if not _is_path(target):
        return spark.table(target)
    reader = spark.read.format(fmt)
    if all_columns:
        reader = reader.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target)


def align_to_table(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the target's columns by name, in its order, padding missing ones with null.

    Columns the target does not have are an error.
    """
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")
    return df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _stored_schema(spark: SparkSession, target: str, fmt: str, all_columns: bool = False) -> StructType | None:
    if not table_exists(spark, target):
        return None
    return read_stored(spark, target, fmt=fmt, all_columns=all_columns).schema


def _with_new_columns(df: DataFrame, target: str, stored: StructType) -> StructType:
    """The stored table's schema with the columns that only ``df`` has, added to the catalog table if it is one."""
    known = {name.lower() for name in stored.fieldNames()}
    new = [StructField(f.name, f.dataType) for f in df.schema if f.name.lower() not in known]
    if new and not _is_path(target):
        quoted = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in new)
        df.sparkSession.sql(f"ALTER TABLE {target} ADD COLUMNS ({quoted})")
        return df.sparkSession.table(target).schema
    return StructType([*stored.fields, *new])


def write_table(
    df: DataFrame,
    target: str,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    replace_partitions: bool = False,
    fmt: str = "parquet",
    skip_empty: bool = True,
    add_columns: bool = False,
) -> bool:
    """Write ``df`` to ``target``; return False when the write was skipped.

    See the module docstring for the modes.  With ``replace_partitions`` an
    overwrite touches only the partitions present in ``df`` (dynamic
    partition overwrite), so rerunning one day replaces that day alone.
    The emptiness probe of ``skip_empty`` runs the plan up to its first row,
    so an expensive input should be persisted or checkpointed first (the jobs
    do), or written with ``skip_empty=False`` when it cannot be empty.

    Columns that the stored table lacks are an error in an append, or with
    ``add_columns`` become new columns of it, null in all earlier rows.  Read a folder
    back with ``read_stored(..., all_columns=True)`` to see them.
    """
    spark = df.sparkSession
    if mode not in ("append", "overwrite", "if_empty"):
        raise ValueError(f"unknown write mode {mode!r}")
    if skip_empty and df.isEmpty():
        log.warning("skipped %s write to %s: no rows", mode, target)
        return False
    stored = _stored_schema(spark, target, fmt, all_columns=add_columns)
    if mode == "if_empty" and stored is not None:
        if not read_stored(spark, target, fmt=fmt).isEmpty():
            raise TableNotEmpty(f"{target} already holds rows")
    if stored is not None and add_columns:
        stored = _with_new_columns(df, target, stored)
    if stored is not None and (add_columns or mode in ("append", "if_empty")):
        df = align_to_table(df, stored)
    writer = df.write.format(fmt).mode("overwrite" if mode == "overwrite" else "append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "overwrite" and replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)
    return True


def _utc_text(col):
    us = F.unix_micros(col)
    day = F.floor(us / F.lit(86_400_000_000)).cast("int")
    sod = us - day.cast("bigint") * F.lit(86_400_000_000)
    frac = sod % F.lit(1_000_000)
    secs = (sod / F.lit(1_000_000)).cast("bigint")
    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    text = F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit(" "),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor((secs % 3600) / 60)),
        F.lit(":"),
        two(secs % 60),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    )
    return text


def stringify_temporal(df: DataFrame) -> DataFrame:
    """Turn zone-aware timestamp columns into UTC text; other columns stay.

    The text is ``YYYY-MM-DD HH:MM:SS+00:00``, with ``.ffffff`` before the
    offset when the fraction of a second is not zero.  It is computed from
    the instant's microseconds, so it does not depend on the session time
    zone.  Timezone-free timestamps and dates are left as they are.
    """
    return df.select(
        *[
            _utc_text(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


# A DuckDB statement of stringify_temporal applied to the sales calls without
# their bodies; timezone('UTC', ts) gives the UTC wall clock whatever the
# DuckDB session's zone.
STRINGIFY_TEMPORAL_SQL = """
SELECT response_id, request_date, page, attempt,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(timezone('UTC', fetched_at)) % 1000000 <> 0
                 THEN '.' || lpad(CAST(microsecond(timezone('UTC', fetched_at)) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END
         || '+00:00' AS fetched_at,
       http_status
FROM sales_responses
"""
