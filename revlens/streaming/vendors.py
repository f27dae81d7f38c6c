"""Streaming ingest of vendor calls into the merged weekly table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.operators.market import merge_vendor_feeds
from revlens.sinks.tables import write_table


def start_vendor_feed_stream(
    vendor_responses: DataFrame,
    vendors: Sequence[str],
    checkpoint: str,
    landed: str,
    result: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``result`` equal to the merged feeds of every week as calls land.

    Each micro-batch appends its calls to ``landed``, partitioned by
    week_ending, then re-merges only the weeks it touched from all their
    landed calls, so a later call of a page replaces the earlier one's rows.
    The merged weeks replace their partitions in ``result``; every touched
    week also writes one marker row (null vendor_source), so a week whose
    data disappears is still replaced.  Read the result with
    :func:`vendor_feeds_current`.
    """
    vendors = list(vendors)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = [r[0] for r in batch.select("week_ending").distinct().collect()]  # weeks in this batch
        if not touched:
            return
        batch.write.mode("append").partitionBy("week_ending").parquet(landed)
        calls = spark.read.parquet(landed).filter(F.col("week_ending").isin(touched))
        merged = merge_vendor_feeds(calls, vendors, touched)
        markers = spark.createDataFrame([(w,) for w in touched], "week_ending DATE").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in merged.schema.fields if f.name != "week_ending"],
            "week_ending",
        )
        write_table(
            merged.unionByName(markers), result, mode="overwrite", partition_by=["week_ending"], replace_partitions=True, skip_empty=False
        )

    writer = vendor_responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def vendor_feeds_current(result: DataFrame) -> DataFrame:
    """The stream's merged rows without its marker rows."""
    return result.filter(F.col("vendor_source").isNotNull())
