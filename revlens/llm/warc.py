"""Web archives: write pages as WARC records, and read archives split by byte ranges.

An archive file is a row of gzip members, one per record.  A reading task gets a
byte range, looks for the first gzip magic in it whose member decodes to a WARC
header, and owns every record that starts inside its range.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, functions as F

# Smaller payloads are stored in full even if another record has them.
SHARED_BYTES = 100
RANGE_BYTES = 32 << 20

MAGIC, CHUNK = b"\x1f\x8b\x08", 1 << 14
RECORDS = (
    "record_type string, page_id long, refers_to long, url string, payload_digest string, "
    "payload_bytes long, payload binary, file string, offset long"
)


def _record(page, date: str) -> bytes:
    revisit = page.record_type == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}\r\n\r\n".encode()
    block = http if revisit else http + page.payload
    fields = {
        "WARC-Type": page.record_type,
        "WARC-Record-ID": f"<urn:page:{'' if pd.isna(page.page_id) else int(page.page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if page.url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page.url),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "WARC-Refers-To": f"<urn:page:{int(page.first)}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member that ends in a zero byte, which the table writer puts between rows.

    The last byte is the top of the record's length, zero below 16 MiB; larger
    records get an empty member behind them.
    """
    member = gzip.compress(record, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to archive files in ``path``.

    Of the rows with an equal payload of SHARED_BYTES or more, that with the
    smallest page_id is a response and the others are revisits that refer to it.  A
    null html is an empty payload.  Rows that repeat the smallest page_id are
    responses too.  Spark's text writer stores the members, so a failed task leaves nothing behind.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")).filter(F.col("size") >= SHARED_BYTES)
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null")
    rows = rows.join(shared.drop("n").hint("rebalance"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"member": [_member(_record(page, date))[:-1] for page in batch.itertuples()]})

    written = rows.mapInPandas(members, "member binary").select(F.col("member").cast("string"))
    written.write.option("lineSep", "\0").option("compression", "none").text(path)


def _open(path: str):
    # Hadoop has names of its own for the same stores.
    system, inner = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path)))
    return system.open_input_file(inner)


def _is_record(file, at: int) -> bool:
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(4096), 7) == b"WARC/1."
    except zlib.error:
        return False


def _next_record(file, at: int, end: int) -> int | None:
    """Place of the first record that starts in [at, end)."""
    while at < end:
        file.seek(at)
        chunk = file.read(min(CHUNK, end - at + len(MAGIC) - 1))
        if len(chunk) < len(MAGIC):
            return None
        found = chunk.find(MAGIC)
        while found >= 0:
            if _is_record(file, at + found):
                return at + found
            found = chunk.find(MAGIC, found + 1)
        at += len(chunk) - len(MAGIC) + 1
    return None


def records(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every record that starts in [start, end); the last may end behind it."""
    at = _next_record(file, start, end)
    while at is not None:
        file.seek(at)
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            chunk = file.read(CHUNK)
            if not chunk:
                raise ValueError(f"the record at byte {at} is cut off")
            parts.append(member.decompress(chunk))
        after = file.tell() - len(member.unused_data)
        yield at, b"".join(parts)
        at = _next_record(file, after, end)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _page(urn: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(number[1]) if number else None


def _parsed(record: bytes, payloads: bool) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} differs from its digest")
    return {
        "record_type": fields["warc-type"],
        "page_id": _page(fields["warc-record-id"]),
        "refers_to": _page(fields.get("warc-refers-to")),
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "payload_bytes": int(_fields(http)["content-length"]),
        "payload": payload if payloads and fields["warc-type"] == "response" else None,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archive files in ``path``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for a
    revisit, whose ``payload`` is null and whose ``refers_to`` names the page that holds
    it.  Payloads are checked against their digests.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    # With a given number, adaptive execution does not merge ranges into one task for their few bytes.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranges = ranges.repartition(tasks, F.col("path"), F.col("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for part in batch.itertuples():
                with _open(part.path) as file:
                    rows, size = [], 0
                    for at, record in records(file, part.start, part.start + range_bytes):
                        rows.append(_parsed(record, payloads) | {"file": part.path, "offset": at})
                        size += len(record) if payloads else 1000
                        if size > CHUNK * 1000:
                            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return ranges.mapInPandas(read, RECORDS)
