"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words.  Its documents are taken equally
often on average, the whole part of that number for certain and the fraction as
an inclusion probability.  The cube method rounds the probabilities to 0 or 1
while it holds the source's totals of words and documents: it moves three
undecided documents at a time along the direction that changes neither total.
"""

from __future__ import annotations

import random
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from revlens.llm.text import words

BLOCK_ROWS = 1_000
EDGE = 1e-9


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], share: float, most: float) -> dict[str | None, float]:
    """Words per source: ``share`` of all sizes dealt by weight, at most ``most`` times a source's own.

    What exceeds a source's limit goes to the others by weight, until none is above.
    """
    left, rest, given = dict(sizes), share * sum(sizes.values()), {}
    while left:
        weight = sum(weights[s] for s in left)
        full = {s for s in left if rest * weights[s] / weight > most * sizes[s]}
        for s in full or set(left):
            given[s] = most * sizes[s] if full else rest * weights[s] / weight
            del left[s]
        rest -= sum(given[s] for s in full)
    return given


def balance(sizes: list[float], chances: list[float], rng: random.Random) -> list[float]:
    """Round chances to 0 or 1, all but two at most, and keep sum(chance) and sum(chance * size)."""
    chances = [float(round(p)) if min(p, 1 - p) < EDGE else p for p in chances]
    open_ = [i for i, p in enumerate(chances) if 0 < p < 1]
    active = []
    while open_ or len(active) == 3:
        while open_ and len(active) < 3:
            active.append(open_.pop())
        if len(active) < 3:
            break
        a, b, c = (sizes[i] for i in active)
        move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        up = min(((1 - chances[i]) / m if m > 0 else chances[i] / -m) for i, m in zip(active, move) if m)
        down = min((chances[i] / m if m > 0 else (1 - chances[i]) / -m) for i, m in zip(active, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(active, move):
            p = chances[i] + step * m
            chances[i] = 0.0 if p < EDGE else 1.0 if p > 1 - EDGE else p
        active = [i for i in active if 0 < chances[i] < 1]
    return chances


def land(sizes: list[float], chances: list[float]) -> list[float]:
    """Decide what is left, largest document first: take what still fits into the expected words."""
    left, chances = sum(s * p for s, p in zip(sizes, chances) if 0 < p < 1), list(chances)
    for i in sorted((i for i, p in enumerate(chances) if 0 < p < 1), key=lambda i: -sizes[i]):
        chances[i] = float(sizes[i] <= left)
        left -= sizes[i] * chances[i]
    return chances


def small_ones(sizes: list[float], chances: list[float]) -> list[int]:
    """The smallest undecided documents that together outweigh the largest one twice."""
    open_ = sorted((i for i, p in enumerate(chances) if 0 < p < 1), key=lambda i: sizes[i])
    totals = accumulate((sizes[i] for i in open_), initial=0.0)
    return [i for i, before in zip(open_, totals) if before < 2 * sizes[open_[-1]]]


def _round_blocks(last: bool, seed: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "copy"], ignore_index=True)
        sizes, before = rows["size"].astype(float).tolist(), rows["chance"].tolist()
        rng = random.Random(f"{seed} {rows['key'][0]} {len(rows)}")
        if not last:
            return rows.assign(chance=balance(sizes, before, rng))
        # They wait for the landing, where they make up for what a large document leaves.
        small = small_ones(sizes, before)
        waiting = set(small)
        chances = balance(sizes, [0.0 if i in waiting else p for i, p in enumerate(before)], rng)
        for i in small:
            chances[i] = before[i]
        chances = land(sizes, chances)
        return rows.assign(chance=chances)

    return run


def _key() -> Column:
    """Equal for rows that agree in id, source and text, which share what the mix takes of them."""
    return F.xxhash64("doc_id", "source", F.coalesce("text", F.lit("")))


def mix(docs: DataFrame, weights: Column | None = None, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source`` and returns one row per row of
    ``docs``: doc_id, source, size (words), key (hash of the text), source_size,
    target and copies, which is at most ``most`` rounded up.  ``weights`` gives a
    source's weight from its ``place`` in code-point order, null last; by default
    3, 1, 2, repeating.  Equal inputs give equal mixes.  A null text has size 0.

    The cube method runs in blocks of about BLOCK_ROWS rows; the two rows that a block may
    leave open meet again in the next, smaller round, until one block per source lands them.
    """
    weights = F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), (F.col("place") % 3 + 1).cast("int")) if weights is None else weights
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "source", F.size(words(text)).cast("long").alias("size"), _key().alias("key"))
    sized = sized.groupBy("doc_id", "source", "size", "key").agg(F.count("*").alias("n")).checkpoint()

    # One row per source: the list of sources is configuration, as their weights are.
    known = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size"), F.sum("n").alias("rows")).collect()
    known.sort(key=lambda r: (r.source is None, r.source or ""))
    spark = docs.sparkSession
    places = spark.createDataFrame([(i,) for i in range(len(known))], "place int").select("place", weights.cast("double").alias("w"))
    dealt = {known[r.place].source: r.w for r in places.collect()}
    wanted = targets({r.source: r["size"] for r in known}, dealt, share, most)
    plan = [(r.source, r["size"], float(wanted[r.source]), wanted[r.source] / max(r["size"], 1), r["rows"]) for r in known]
    plan = spark.createDataFrame(plan, "source string, source_size long, target double, ratio double, source_rows long")

    rows = sized.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n")))).drop("n").alias("d")
    rows = rows.join(F.broadcast(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).drop(F.col("p.source"))
    rows = rows.withColumns({"whole": F.floor("ratio").cast("int"), "chance": F.col("ratio") - F.floor("ratio")})
    columns = ["doc_id", "source", "size", "key", "source_size", "target", "whole", "chance", "copy"]

    done, open_, count = [], rows, max((r["rows"] for r in known), default=0)
    while True:
        blocks = F.ceil(F.col("source_rows") / BLOCK_ROWS)
        last = count <= BLOCK_ROWS
        grouped = open_.withColumn("block", F.pmod(F.xxhash64("key", "copy", F.lit(len(done))), blocks))
        schema = open_.select(*columns, "source_rows").schema
        decided = grouped.groupBy("source", "block").applyInPandas(_named(_round_blocks(last, seed), schema.names), schema).checkpoint()
        if last:
            done.append(decided)
            break
        done.append(decided.filter("chance in (0.0, 1.0)"))
        open_ = decided.filter("chance not in (0.0, 1.0)")
        left = open_.groupBy("source").count()
        count = left.agg(F.max("count")).first()[0] or 0
        open_ = open_.drop("source_rows").alias("d").join(F.broadcast(left.withColumnRenamed("count", "source_rows")).alias("l"), F.col("d.source").eqNullSafe(F.col("l.source"))).drop(F.col("l.source"))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "source", "size", "key", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def _named(run, names: list[str]):
    return lambda rows: run(rows)[names]


def take(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as ``mix`` takes it, with its own columns."""
    chosen = mix(docs, **options).groupBy("key").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    rows = docs.select(F.struct("*").alias("document"), _key().alias("key")).join(chosen, "key")
    place = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    times = F.floor(F.col("copies") / F.col("rows")) + F.when(place <= F.col("copies") % F.col("rows"), 1).otherwise(0)
    rows = rows.select("document", times.alias("times")).filter("times > 0")
    return rows.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("document.*")
