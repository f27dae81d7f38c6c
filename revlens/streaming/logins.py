"""Streaming per-account login summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _changes_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch owns one folder, overwritten on replay, so a restart
        # after a failure rewrites the batch instead of adding it twice.
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def start_login_activity_stream(
    logins: DataFrame, checkpoint: str, sink: str, available_now: bool = True
) -> StreamingQuery:
    """Start the per-account login summary over a stream of login rows.

    Rows are deduplicated on login_id in the stream's state, so repeated
    rows change nothing, and late rows are accepted whenever they arrive
    (no watermark: the state keeps every login id; use a RocksDB state store
    for large histories).  Each micro-batch writes the accounts whose summary
    changed to ``sink``; :func:`login_activity_current` reads the latest
    summary per account.  Progress and state live in ``checkpoint``.
    """
    summary = (
        logins.dropDuplicates(["login_id"])
        .groupBy("customer_id")
        .agg(
            F.min("login_date").alias("first_login_date"),
            F.max("login_date").alias("last_login_date"),
            F.count(F.lit(1)).alias("logins"),
            F.max("login_at").alias("last_login_at"),
        )
    )
    writer = (
        summary.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changes_writer(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def login_activity_current(spark: SparkSession, sink: str) -> DataFrame:
    """The latest summary row of every account written by the stream."""
    changes = spark.read.parquet(sink)
    latest = changes.groupBy("customer_id").agg(
        F.max_by(
            F.struct("first_login_date", "last_login_date", "logins", "last_login_at"), F.col("batch_id")
        ).alias("s")
    )
    return latest.select(
        "customer_id",
        "s.first_login_date",
        "s.last_login_date",
        F.col("s.logins").cast("bigint").alias("logins"),
        "s.last_login_at",
    )


# A DuckDB statement of the stream's final result over the whole table.
LOGIN_ACTIVITY_SQL = """
SELECT customer_id, MIN(login_date) AS first_login_date, MAX(login_date) AS last_login_date,
       COUNT(DISTINCT login_id) AS logins, MAX(login_at) AS last_login_at
FROM logins GROUP BY customer_id
"""
