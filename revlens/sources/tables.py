"""Reading stored tables and running SQL over them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    The Parquet footer supplies the schema, and filters and projections
    applied later are pushed into the scan by Catalyst.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sql_query_scan(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run caller-supplied SQL over named tables and return the result.

    Each table is a temporary view under its name while the SQL is analysed;
    the caller's own views of these names are put back.  ``args`` binds named
    parameters (``:name``) so values never need to be pasted into the SQL text.
    """
    replaced = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(sql, args=dict(args) if args else None)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in replaced.items():
            df.createOrReplaceTempView(name)
