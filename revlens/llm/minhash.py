"""MinHash near-duplicates: documents whose sets of word shingles are alike.

A signature needs two permutations of the ring of 2**32 places.  The first
scatters a document's shingles over the ring.  The second is turned by one place
for every coordinate, and the coordinate is the smallest place it gives to any
shingle.  Documents that agree in one band of coordinates are candidates, and a
link counts only after the whole sets are compared.

A band that many documents share is not paired out.  Each document is first
compared with a few others that stand for the band; once those links have joined
documents to groups, only members of different groups are still to be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from revlens.llm.components import components
from revlens.llm.quality import in_memory_if_small
from revlens.llm.simhash import shingle_hashes
from revlens.llm.text import lower_ascii, words

# At a similarity of 0.8 a pair shares no band with a chance of about 1e-7.
BANDS, COORDINATES_PER_BAND = 40, 5
TURNS = np.arange(BANDS * COORDINATES_PER_BAND, dtype="u4")
# Odd multipliers of the two permutations.
SCATTER, TURNED = (0x85EBCA6B, 0xC2B2AE35), (0x9E3779B1, 0x27D4EB2F)
SHINGLES_AT_ONCE = 256

# 64-bit words of a sketch.  Each bit tells whether an odd number of a set's shingles fall to it.
SKETCH_WORDS = 16
# So many members stand for a band at first.
HEADS = 3
# Candidates' sketches (about 200 bytes each) and rows of a few numbers are joined in memory up to so many.
MARKS_IN_MEMORY, NUMBERS_IN_MEMORY = 100_000, 500_000


def _permuted(places: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """The places after a permutation of the ring; changes the array itself."""
    for multiplier in multipliers:
        places ^= places >> 16
        places *= np.uint32(multiplier)
    places ^= places >> 15
    return places


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a set of 64-bit shingle hashes."""
    scattered = _permuted((shingles ^ shingles >> np.uint64(32)).astype("u4"), SCATTER)
    least = np.full(len(TURNS), 2**32 - 1, "u4")
    for start in range(0, len(scattered), SHINGLES_AT_ONCE):
        turned = scattered[start : start + SHINGLES_AT_ONCE, None] + TURNS
        np.minimum(least, _permuted(turned, TURNED).min(axis=0), out=least)
    return least


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for every band of every signature."""
    parts = signatures.reshape(-1, BANDS, COORDINATES_PER_BAND).astype("u8")
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype="u8"), parts.shape[:2]).copy()
    for i in range(COORDINATES_PER_BAND):
        keys = (keys ^ parts[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view("i8")


def _sketch(shingles: np.ndarray) -> np.ndarray:
    cells = (shingles % np.uint64(64 * SKETCH_WORDS)).astype("i8")
    return np.packbits(np.bincount(cells, minlength=64 * SKETCH_WORDS) & 1 > 0).view("i8")


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [np.unique(np.asarray(hashes, "i8").view("u8")) for hashes in batch["hashes"]]
        contents = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
        signatures = np.array([signature(s) for s in sets], "u4").reshape(-1, len(TURNS))
        yield batch.drop(columns="hashes").assign(size=[len(s) for s in sets], content=contents, bands=list(_bands(signatures)), sketch=[_sketch(s) for s in sets])


def _version() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _shingled(texts: DataFrame, length: int) -> DataFrame:
    """The other columns of ``texts`` and the hashes of each text's runs of words."""
    others = [c for c in texts.columns if c != "text"]
    # Words in a column of their own are split once, not once for every run.
    found = texts.select(*others, words(lower_ascii(F.col("text"))).alias("found"))
    return found.select(*others, shingle_hashes(F.col("found"), length).alias("hashes"))


def _ready(table: DataFrame) -> DataFrame:
    """Rows of a few numbers, stored for a join: in memory if few, otherwise spread anew so that a frequent key can be split."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= NUMBERS_IN_MEMORY else table.hint("rebalance")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    Only sets that are in a pair move.  Many pairs may share one ``b``, so its set
    comes last, when adaptive execution can split them.
    """
    pairs = pairs.checkpoint()
    few = pairs.count() <= NUMBERS_IN_MEMORY
    ends = F.broadcast(pairs.select("b")) if few else pairs.select("b").distinct()
    left = sets.select(F.col("content").alias("a"), F.col("hashes").alias("a_set")).join(F.broadcast(pairs) if few else pairs.hint("rebalance"), "a")
    right = sets.select(F.col("content").alias("b"), F.col("hashes").alias("b_set")).join(ends, "b", "left_semi")
    both = left.join(right.hint("rebalance"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.filter(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _may_link(x: str, y: str, percent: int) -> Column:
    """False only for sets that are surely too unlike: each sketch bit that differs stands for a shingle of one set alone."""
    differing = sum((F.bit_count(F.get(f"{x}.sketch", i).bitwiseXOR(F.get(f"{y}.sketch", i))) for i in range(SKETCH_WORDS)), F.lit(0))
    x_size, y_size = F.col(f"{x}.size"), F.col(f"{y}.size")
    return (100 * F.least(x_size, y_size) >= percent * F.greatest(x_size, y_size)) & ((100 + percent) * differing <= (100 - percent) * (x_size + y_size))


def _between_groups(placed: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of likely links between different groups, each pair once.

    ``placed(band, content, root)`` holds the members of each band with their group.
    """
    open_ = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("band", "low")
    members = placed.join(_ready(open_), "band").groupBy("content", "root").agg(F.collect_list(F.struct("band", "low")).alias("places"))
    members = members.join(marks, "content").select("root", "x", F.col("places.band").alias("bands"), F.explode("places").alias("place"))
    members = members.select("root", "x", "bands", "place.*")
    # A large group has the smallest root, so at least one end of a link is a stray.
    strays = members.filter("root != low").select(F.col("band").alias("shared"), F.col("x").alias("y"), F.col("root").alias("other"), F.col("bands").alias("others"))
    strays = in_memory_if_small(strays, MARKS_IN_MEMORY)
    # Alike sets share many bands, and meet only in the first of them; two strays meet in one order.
    once = ((F.col("root") == F.col("low")) | (F.col("x.content") > F.col("y.content"))) & (F.array_min(F.array_intersect("bands", "others")) == F.col("band"))
    met = members.join(strays, (F.col("band") == F.col("shared")) & (F.col("root") != F.col("other")) & _may_link("x", "y", percent) & once)
    return met.select(F.greatest("x.content", "y.content").alias("a"), F.least("x.content", "y.content").alias("b"))


def similar_groups(classes: DataFrame, sets, percent: int) -> DataFrame:
    """``node`` and ``root`` of all ``classes(content, size, bands, sketch)`` that links reach.

    ``sets`` is called with the contents of all candidates and returns their ``hashes``.
    """
    keyed = classes.select("content", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    placed = keyed.join(_ready(shared), "band", "left_semi").checkpoint()
    candidates = _ready(placed.select("content").distinct())
    hashes = sets(candidates).checkpoint()
    marks = classes.join(candidates, "content", "left_semi").select("content", F.struct("content", "size", "sketch").alias("x"))
    marks = in_memory_if_small(marks, MARKS_IN_MEMORY)

    # Every order of all sets names one head for each band.  A set meets its first likely head in each order.
    orders = [F.struct(F.xxhash64("content", F.lit(i)).alias("order"), F.col("content").alias("b")) for i in range(HEADS)]
    heads = placed.groupBy("band").agg(F.array(*map(F.min, orders)).alias("heads"))
    met = placed.join(_ready(heads), "band").select("content", F.posexplode("heads").alias("turn", "head"))
    met = met.select("content", "turn", "head.*").filter("content != b").distinct()
    met = met.join(marks, "content").join(marks.select(F.col("content").alias("b"), F.col("x").alias("y")), "b").filter(_may_link("x", "y", percent))
    met = met.groupBy("content", "turn").agg(F.min(F.struct("order", "b")).alias("head")).select(F.col("content").alias("a"), "head.b")
    groups = components(_confirmed(met, hashes, percent), NUMBERS_IN_MEMORY).checkpoint()

    # Bands that still hold several groups, with each member's group.  Whatever is left joins two of them.
    placed = placed.join(_ready(groups.withColumnRenamed("node", "content")), "content", "left").select("band", "content", F.coalesce("root", "content").alias("root")).checkpoint()
    met = _between_groups(placed, marks, percent)
    return components(groups.toDF("a", "b").union(_confirmed(met, hashes, percent)), NUMBERS_IN_MEMORY)


def group_similar(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs(doc_id, text)``.

    A document's set holds its distinct runs of ``length`` words, A-Z lower-cased;
    with fewer words, all of them as one run.  Two documents are linked if their
    sets share ``percent`` of their union.  ``component_id`` is the smallest doc_id
    that links reach, the document's own included, and ``kept`` tells whether it is
    the document's own.

    Documents without words, null texts among them, have no links.  Repeated rows
    and ids each keep their row.  Null ids take part, but name a component only if
    it has no other id: then it is null.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashed = _shingled(docs.select("doc_id", _version().alias("version"), "text"), length)
    signed = hashed.mapInPandas(_sign, f"doc_id {id_type}, version long, size long, content long, bands array<long>, sketch array<long>").checkpoint()
    classes = signed.filter("size > 0").groupBy("content")
    classes = classes.agg(F.min("doc_id").alias("least"), F.min("version").alias("version"), *(F.first(c).alias(c) for c in ("size", "bands", "sketch"))).checkpoint()

    def sets(candidates: DataFrame) -> DataFrame:
        # Otherwise this join shuffles all texts.
        wanted = _ready(classes.join(candidates, "content", "left_semi").select("content", "version"))
        texts = docs.select(_version().alias("version"), "text").join(wanted, "version")
        texts = texts.groupBy("content").agg(F.first("text").alias("text"))
        return _shingled(texts, length).select("content", F.array_distinct("hashes").alias("hashes"))

    roots = similar_groups(classes, sets, percent).checkpoint()
    joined = classes.join(roots, classes.content == roots.node, "left").select("content", "least", F.coalesce("root", "content").alias("root")).checkpoint()
    names = joined.join(joined.groupBy("root").agg(F.min("least").alias("name")), "root").select("content", "name").checkpoint()
    rows = signed.select("doc_id", "size", "content").join(names, "content", "left")
    component = F.when(F.col("size") > 0, F.col("name")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
