"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Candidates come from pigeonring filtering.  The 64 bits form a ring of SEGMENTS
segments.  If two fingerprints differ in at most ``d`` bits, some segment starts
a chain in which the first ``n`` segments together differ in at most
``n * d / SEGMENTS`` bits, for every ``n``.  The first segments of such a chain
are equal, which makes an equi-join; the further budgets thin out its pairs
before the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from revlens.llm.components import components
from revlens.llm.text import lower_ascii, words

BITS, SEGMENTS = 64, 16
# Larger groups with an equal chain start are linked by single bits instead of pairs.
PAIRED_GROUP = 64


def shingle_hashes(found: Column, length: int) -> Column:
    """XXH64 (seed 42) of every run of ``length`` words, or of all words if there are fewer."""
    n = F.size(found) - length
    shingle = lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(found, i + k) for k in range(length))))
    whole = F.when(F.size(found) > 0, F.array(F.xxhash64(F.array_join(found, " ")))).otherwise(F.array().cast("array<bigint>"))
    return F.when(n >= 0, F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(0))), shingle)).otherwise(whole)


def _version() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _majority(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = []
        for hashes in batch["hashes"]:
            bits = np.unpackbits(np.asarray(hashes, "<i8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
            prints.append(np.packbits(2 * bits.sum(axis=0, dtype="i8") > len(bits), bitorder="little").view("<i8")[0])
        yield batch.drop(columns="hashes").assign(f=np.array(prints, "i8"))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, version (hash of the text) and 64-bit fingerprint ``f`` of each text, A-Z lower-cased.

    A bit is set if more than half of the shingles' hashes have it, repeats
    counted.  A text without words, or a null one, has fingerprint 0.
    """
    found = docs.select("doc_id", _version().alias("version"), words(lower_ascii(F.col("text"))).alias("found"))
    hashed = found.select("doc_id", "version", shingle_hashes(F.col("found"), shingle).alias("hashes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return hashed.mapInPandas(_majority, f"doc_id {id_type}, version long, f long")


def _turned(f: Column, bits: int) -> Column:
    """The fingerprint as a ring, read from ``bits`` on."""
    return F.shiftleft(f, bits).bitwiseOR(F.shiftrightunsigned(f, BITS - bits)) if bits else f


def links(prints: DataFrame, most: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``f`` within ``most`` bits of each other.

    Every link joins two such fingerprints.  Of a large group of similar ones only
    a connecting part of the links is returned, never all its pairs.
    """
    if most not in (1, 2):
        raise ValueError("most must be 1 or 2")
    width = BITS // SEGMENTS
    budgets = {n: n * most // SEGMENTS for n in range(1, SEGMENTS + 1)}
    equal = max(n for n, bits in budgets.items() if bits == 0) * width
    chains = F.array(*(
        F.struct(F.lit(i).alias("start"), F.shiftrightunsigned(_turned(F.col("f"), i * width), BITS - equal).alias("head"))
        for i in range(SEGMENTS)
    ))
    keyed = prints.select("f", F.explode(chains).alias("chain")).checkpoint()
    groups = keyed.groupBy("chain").agg(F.count("*").alias("n")).filter("n > 1").checkpoint()

    small = keyed.join(groups.filter(F.col("n") <= PAIRED_GROUP), "chain").select("chain", "f")
    pairs = small.alias("x").join(small.alias("y"), "chain").filter("x.f < y.f")
    turned = F.array(*(_turned(F.col("x.f").bitwiseXOR(F.col("y.f")), i * width) for i in range(SEGMENTS)))
    pairs = pairs.select(F.col("x.f").alias("a"), F.col("y.f").alias("b"), F.get(turned, F.col("chain.start")).alias("differing"))
    for n, bits in budgets.items():
        if budgets.get(n + 1) != bits:
            pairs = pairs.filter(F.bit_count(F.shiftrightunsigned("differing", BITS - n * width)) <= bits)

    # Fingerprints within two bits share one that is at most one bit from both.
    crowded = keyed.join(groups.filter(F.col("n") > PAIRED_GROUP), "chain").select("f").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(BITS)))
    near = crowded.select("f", F.explode(flips).alias("flip")).select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("middle"))
    if most == 1:
        near = near.join(crowded.select(F.col("f").alias("middle")), "middle", "left_semi")
        return pairs.select("a", "b").union(near.select("f", "middle").filter("f < middle")).distinct()
    least = near.groupBy("middle").agg(F.min("f").alias("b"), F.count("*").alias("n")).filter("n > 1").hint("rebalance")
    return pairs.select("a", "b").union(near.join(least, "middle").filter("f != b").select("f", "b")).distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """doc_id, fingerprint ``f``, component_id and ``kept`` of every document.

    Documents are linked if their fingerprints differ in at most ``most`` bits, and
    component_id is the smallest doc_id that links reach, its own included.
    Repeated rows and ids each keep their row.  Null ids stay in the result and
    take part, but name a component only if it has no other id: then it is null.
    ``kept`` is the id and version of the component's first document.
    """
    printed = fingerprints(docs, shingle).checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    smallest = printed.groupBy("f").agg(F.min(place).alias("place")).checkpoint()
    roots = components(links(smallest.select("f"), most)).checkpoint()
    joined = smallest.join(roots, smallest.f == roots.node, "left").select("f", F.coalesce("root", "f").alias("root"), "place")
    named = joined.groupBy("root").agg(F.min("place").alias("kept"))
    names = joined.join(named, "root").select("f", "kept").checkpoint()
    return printed.join(names, "f").select("doc_id", "f", F.col("kept.doc_id").alias("component_id"), "kept")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """The first document of every component, with its own columns; of repeated rows one stays."""
    kept = group_near_duplicates(docs, shingle, most).select("kept").distinct()
    rows = docs.select(F.struct("*").alias("document"), "doc_id", _version().alias("version"))
    same = (F.col("version") == F.col("kept.version")) & F.col("doc_id").eqNullSafe(F.col("kept.doc_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "version"]).select("document.*")
