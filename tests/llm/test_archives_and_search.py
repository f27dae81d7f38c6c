import gzip
import hashlib
import io

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import search, warc
from tests.llm.samples import sentence

PAGES = "page_id long, url string, html string, digest string"


def test_archives_read_back_whole_at_any_range(spark, workdir):
    copy = "shared " * 40
    html = [copy, "small", "small", copy, None, "", "é" * 5000, copy, "\r\n\r\nWARC/1.1\r\n" * 50, "0123456789abcdef" * 1_100_000]
    rows = [(i, f"http://h/{i} x\n", h, "d") for i, h in enumerate(html)] + [(None, None, copy, None)]
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(2), f"{workdir}/a")
    for size in (701, 40_000, 1 << 25):
        got = {r.page_id: r for r in warc.read_archives(spark, f"{workdir}/a", range_bytes=size).collect()}
        assert len(got) == len(rows)
        for i, _, h, _ in rows:
            payload, r = (h or "").encode(), got[i]
            assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            revisit = i in (3, 7, None)
            assert (r.record_type, r.refers_to) == (("revisit", 0) if revisit else ("response", None))
            assert r.payload == (None if revisit else payload)


def test_a_split_member_belongs_to_the_range_it_starts_in():
    parts = [gzip.compress(f"WARC/1.1\r\nn: {i}\r\n\r\n".encode() + bytes(range(256)) * i) for i in range(1, 9)]
    parts.insert(3, b"\x1f\x8b\x08 no member")
    data = b"".join(parts)
    whole = [at for at, _ in warc.records(io.BytesIO(data), 0, len(data))]
    assert len(whole) == 8
    for size in (1, 50, 333):
        assert [at for s in range(0, len(data), size) for at, _ in warc.records(io.BytesIO(data), s, s + size)] == whole


def test_empty_archive(spark, workdir):
    warc.write_archives(spark.createDataFrame([], PAGES), f"{workdir}/e")
    assert warc.read_archives(spark, f"{workdir}/e").count() == 0


def test_best_equals_all_products():
    rng = np.random.default_rng(5)
    for scale in (1, 40, 10**10):
        lengths = rng.choice([1, 3, 10, 60], size=(3000, 1))
        vectors = np.floor(rng.normal(size=(3000, 6)) * lengths * scale).astype("i8")
        vectors[100:140] = vectors[100]
        ids, asked = rng.permutation(3000), np.arange(0, 3000, 60)
        query, near, score = search.best(ids, vectors, ids[asked], vectors[asked], 5)
        for k, row in enumerate(asked):
            products = vectors @ vectors[row]
            want = [(ids[j], products[j]) for j in np.lexsort((ids, -products)) if j != row][:5]
            assert list(zip(near[5 * k : 5 * k + 5], score[5 * k : 5 * k + 5])) == want


def test_odd_vectors_take_no_part(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", 2)
    rows = [(0, [1.0, 0.5]), (0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [9.0, 9.0]), (6, [-1.0, 0.001]), (7, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", search.whole_numbers(F.col("embedding")).alias("vector"))
    got = sorted(map(tuple, search.top_k(table, F.col("vec_id") == 0).collect()))
    assert got == [(0, 1, 1, 128 * 384), (0, 2, 7, 128 * 384), (0, 3, 6, -(256**2))]
    assert search.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_ranges_are_read_by_several_tasks(spark, workdir):
    pages = spark.createDataFrame([(i, f"http://a/{i}", sentence(i, 400)) for i in range(300)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), workdir + "/archives")
    read = warc.read_archives(spark, workdir + "/archives", range_bytes=20_000).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.page_id for r in read) == list(range(300)) and len({r.task for r in read}) >= 4
