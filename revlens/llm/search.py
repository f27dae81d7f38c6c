"""Exact top-k search by inner product with norm-bucketed retrieval.

Vectors are met in blocks.  Within a block they are grouped into buckets by their
length, longest first.  The k-th best score that a query has so far, divided by
the lengths, is the cosine a bucket has to offer.  Where that exceeds 1 the
bucket is skipped by length alone.  Where it is high, only vectors whose value at
the query's strongest coordinate allows such a cosine are left.  Products of
those are computed in full, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

BLOCK_ROWS, QUERY_ROWS, BUCKET_ROWS = 4096, 2048, 1024
# A bucket ends where vectors are shorter than this share of its longest.
BUCKET_LENGTH = 0.9
# Coordinates are compared from this cosine on; below, they rule out next to nothing.
COORDINATE_COSINE = 0.6


def _buckets(lengths: np.ndarray):
    """Slices of descending lengths."""
    start = 0
    while start < len(lengths):
        similar = np.searchsorted(-lengths, -BUCKET_LENGTH * lengths[start], side="right")
        end = min(max(similar, start + 1), start + BUCKET_ROWS)
        yield slice(start, end)
        start = end


def _possible(query: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors may have this cosine with the unit query, by its strongest coordinate."""
    strongest = np.argmax(np.abs(query))
    q = query[strongest]
    reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - q**2)))
    lowest = q * cosine - reach if q > -cosine else -1.0
    highest = q * cosine + reach if q < cosine else 1.0
    values = units[:, strongest]
    return (values >= lowest - 1e-9) & (values <= highest + 1e-9)


def best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Arrays (query, id, score) with the k best other vectors of each query; ties go to smaller ids."""
    # Products of floats are exact, and much faster, as long as no sum can reach 2**53.
    bound = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = "f8" if bound < 2**53 else "i8"
    lengths = np.linalg.norm(vectors.astype("f8"), axis=1)
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order].astype(kind), lengths[order]
    units = vectors / np.maximum(lengths, 1e-300)[:, None]
    queries_ = queries.astype(kind)
    query_lengths = np.linalg.norm(queries.astype("f8"), axis=1)
    found = [(np.empty(0, "i8"), np.empty(0, "i8"))] * len(queries)
    needed = np.full(len(queries), -np.inf)

    for bucket in _buckets(lengths):
        scale = query_lengths * lengths[bucket.start]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosines = np.where(scale > 0, needed / scale, np.where(needed > 0, np.inf, -np.inf))
        active = np.flatnonzero(cosines <= 1 + 1e-9)
        narrow = cosines[active] >= COORDINATE_COSINE
        groups = [(np.array([q]), np.flatnonzero(_possible(queries_[q] / query_lengths[q], units[bucket], min(cosines[q] - 1e-9, 1.0)))) for q in active[narrow]]
        if not narrow.all():
            groups.append((active[~narrow], np.arange(bucket.stop - bucket.start)))
        for members, rows in groups:
            if not len(rows):
                continue
            products = (queries_[members] @ vectors[bucket][rows].T).astype("i8")
            for q, scores in zip(members, products):
                other = (ids[bucket][rows] != query_ids[q]) & (scores >= needed[q])
                near, scores = np.concatenate([found[q][0], ids[bucket][rows][other]]), np.concatenate([found[q][1], scores[other]])
                top = np.lexsort((near, -scores))[:k]
                found[q] = near[top], scores[top]
                if len(top) == k:
                    needed[q] = scores[top[-1]]
    counts = [len(near) for near, _ in found]
    return np.repeat(query_ids, counts), *(np.concatenate([f[i] for f in found]) if found else np.empty(0, "i8") for i in (0, 1))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best other rows for every query row.

    ``vectors`` has vec_id and vector, an array of whole numbers.  Rows whose id or
    vector is null take no part, and neither do vectors with a null element.  Rows
    repeated in full count once.  Only vectors of one dimension are compared.
    """
    whole = vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"), is_query.alias("asks"))
    whole = whole.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())).distinct().checkpoint()
    rows, asking = whole.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = rows // BLOCK_ROWS + 1, asking // QUERY_ROWS + 1

    # Every block of queries meets every block of vectors.
    dimension = F.size("vector").alias("dimension")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    met = whole.select("vec_id", "vector", dimension, own(blocks).alias("block"), spread(parts).alias("part"))
    queries = whole.filter("asks").select("vec_id", "vector", dimension, own(parts).alias("part"), spread(blocks).alias("block"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query, near, score = best(rows["vec_id"].to_numpy(), np.stack(rows["vector"]), asked["vec_id"].to_numpy(), np.stack(asked["vector"]), k)
        return pd.DataFrame({"query_id": query, "vec_id": near, "score": score})

    keys = ["dimension", "block", "part"]
    found = queries.groupBy(keys).cogroup(met.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) for every component; null if one is null or not finite."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    finite = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(scaled, lambda x: F.floor(x)))
