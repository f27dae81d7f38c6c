"""Sharding documents so that every shard holds nearly the same number of bytes.

Documents are ordered by a hash of their text, so equal texts lie together.  A
sample drawn in proportion to size gives splitters that cut this order into
ranges of similar size; ranges that a few texts overfill are subdivided.  Exact
totals per range then place every document, and a shard is one stretch of the order.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

RANGES_BITS = 10
SAMPLED_KEYS = 50_000


def _splitters(sized: DataFrame, total: int) -> list[int]:
    """Quantiles of the hash, weighted by size, from about SAMPLED_KEYS rows."""
    draw = F.shiftrightunsigned(F.xxhash64("h", "doc_id", F.lit("draw")), 11) / F.lit(float(1 << 53))
    drawn = sized.filter(draw * total < F.col("size") * F.col("copies") * SAMPLED_KEYS)
    keys = sorted(r.h for r in drawn.select("h").collect())
    n = 1 << RANGES_BITS
    return [keys[len(keys) * i // n] for i in range(1, n)] if keys else []


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the UTF-8 length of ``text`` plus 1 for a separator; a null text
    counts as empty.  Shards differ by about one document's size.  ``slot``
    numbers the documents of a shard from 0 without gaps.  Repeated rows and null
    ids are placed like any others.  Only ids, sizes and hashes are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("h"))
    sized = sized.groupBy("doc_id", "size", "text_crc32", "h").agg(F.count("*").alias("copies")).checkpoint()
    total = sized.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0

    splitters = F.lit(_splitters(sized, total)).cast("array<long>")
    steps = F.lit([1 << bit for bit in reversed(range(RANGES_BITS))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(splitters, at + step - 1) <= F.col("h"), at + step).otherwise(at))
    ranged = sized.withColumn("range", found)

    # At most 2**RANGES_BITS rows, and as many pieces again.
    rows = {r["range"]: r["count"] for r in ranged.groupBy("range").count().collect()}
    usual = sum(rows.values()) / (1 << RANGES_BITS) + 1
    pieces = F.lit([int(rows.get(i, 0) / usual) + 1 for i in range(1 << RANGES_BITS)])
    piece = F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.get(pieces, F.col("range")))
    ranged = ranged.withColumn("cell", F.struct("range", piece.alias("piece")))

    sums = ranged.groupBy("cell").agg(F.sum(F.col("size") * F.col("copies")).alias("bytes"), F.sum("copies").alias("rows")).collect()
    sums.sort(key=lambda r: r.cell)
    bytes_before = accumulate((r.bytes for r in sums), initial=0)
    rows_before = accumulate((r.rows for r in sums), initial=0)
    starts = [(tuple(r.cell), b, n) for r, b, n in zip(sums, bytes_before, rows_before)]
    schema = "cell struct<range int, piece long>, bytes_before long, rows_before long"
    starts = docs.sparkSession.createDataFrame(starts, schema)

    before = Window.partitionBy("cell").orderBy("h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("bytes_before") + F.coalesce(F.sum(F.col("size") * F.col("copies")).over(before), F.lit(0))
    row = F.col("rows_before") + F.coalesce(F.sum("copies").over(before), F.lit(0))
    placed = ranged.join(F.broadcast(starts), "cell").withColumns({"start": start, "row": row})
    placed = placed.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    middle = F.col("start") + (F.col("copy") + 0.5) * F.col("size")
    shard = F.floor(middle * shards / max(total, 1)).cast("int")
    placed = placed.select("doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("row") + F.col("copy")).alias("row")).checkpoint()
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
