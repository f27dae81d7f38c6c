"""Hard negatives: for an anchor and a like example, the best unlike examples that score just below it.

Vectors are filed in a multiway hyperplane tree.  A node has a few split points,
and each vector belongs to the nearest of them.  For every split point the node
stores the range of its distances to each of the subtrees.  An anchor looks for
scores in a window, which is a ring of distances around it; together with its
distance to a split point that gives the distances a match may have from there,
and subtrees whose range lies outside are left out.  In the leaves that remain all
scores are computed, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

# Split points are picked from this many vectors, drawn by hash; all vectors are filed.
SAMPLE_ROWS = 4096
SPLIT_POINTS, LEVELS, LEAF_SAMPLE = 12, 2, 64
# Larger leaves are searched in parts.
PART_ROWS = 4096
ANY = 1 << 62


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


class Node:
    """Split points with a subtree each; a subtree is a node or the number of a leaf."""

    def __init__(self, points: np.ndarray, number: int):
        self.points, self.number, self.below = points, number, []
        # Ranges of distances from split point i to subtree j, and of the lengths in subtree j.
        self.near, self.far = np.full((2, len(points), len(points)), np.inf) * np.array([1, -1])[:, None, None]
        self.short, self.long = np.full((2, len(points)), np.inf) * np.array([1, -1])[:, None]


def grow(sample: np.ndarray) -> tuple[Node | int, list[Node]]:
    """A tree for a sample of vectors, and a list of its nodes."""
    nodes: list[Node] = []
    leaves = iter(range(1 << 30))

    def split(part: np.ndarray, level: int) -> Node | int:
        if len(part) <= LEAF_SAMPLE or level == LEVELS:
            return next(leaves)
        # Each split point is the vector farthest from those before it.
        picked = [0]
        gaps = _distances(part, part[:1])[:, 0]
        while len(picked) < SPLIT_POINTS and gaps.max() > 0:
            picked.append(int(gaps.argmax()))
            gaps = np.minimum(gaps, _distances(part, part[picked[-1:]])[:, 0])
        if len(picked) == 1:
            return next(leaves)
        node = Node(part[picked], len(nodes))
        nodes.append(node)
        owner = _distances(part, node.points).argmin(axis=1)
        node.below = [split(part[owner == i], level + 1) for i in range(len(picked))]
        return node

    return split(np.unique(sample, axis=0), 0), nodes


def _file(tree: Node | int, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The leaf of every vector, and the distances and lengths they add to the ranges of the nodes above."""
    leaf, ranges = np.zeros(len(vectors), "i4"), []
    lengths = np.sqrt((vectors**2).sum(axis=1))
    open_ = [(tree, np.arange(len(vectors)))]
    while open_:
        node, rows = open_.pop()
        if isinstance(node, int):
            leaf[rows] = node
            continue
        gaps = _distances(vectors[rows], node.points)
        owner = gaps.argmin(axis=1)
        for i, below in enumerate(node.below):
            mine = owner == i
            if mine.any():
                measures = np.column_stack((gaps[mine], lengths[rows[mine]]))
                ranges += [(node.number, i, j, low, high) for j, (low, high) in enumerate(zip(measures.min(axis=0).tolist(), measures.max(axis=0).tolist()))]
                open_.append((below, rows[mine]))
    return leaf, ranges


def _reached(tree: Node | int, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves, each with the anchors that may have a score from ``low`` to ``high`` in it."""
    squares = (vectors**2).sum(axis=1)[:, None]
    open_ = [(tree, np.arange(len(vectors)))]
    while open_:
        node, rows = open_.pop()
        if isinstance(node, int):
            yield node, rows
            continue
        # The ring around the anchor, by the lengths in each subtree; rounding gets some room.
        outer = np.sqrt(np.maximum(squares[rows] + node.long**2 - 2 * low[rows, None], 0)) * (1 + 1e-6) + 1e-3
        inner = np.sqrt(np.maximum(squares[rows] + node.short**2 - 2 * high[rows, None], 0)) * (1 - 1e-6) - 1e-3
        gaps = _distances(vectors[rows], node.points)[:, :, None]
        nearest = np.maximum(gaps - outer[:, None], inner[:, None] - gaps)
        possible = ((nearest <= node.far) & (gaps + outer[:, None] >= node.near)).all(axis=1) & (outer >= inner)
        for i, below in enumerate(node.below):
            if possible[:, i].any():
                open_.append((below, rows[possible[:, i]]))


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound >= 2**63:
        raise ValueError("the vectors' components are too large for 64-bit scores")
    # Sums of floats are exact, and much faster to compute, below 2**53.
    kind = "f8" if bound < 2**53 else "i8"
    return (a.astype(kind) @ b.astype(kind).T).astype("i8")


def _best(asked: pd.DataFrame, rows: pd.DataFrame, alike: bool, k: int) -> Iterator[tuple]:
    """(ask, window, vec_id, score) of the k best rows in every window of every ask."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    scores = _scores(np.stack(asked["vector"]), np.stack(rows["vector"]))
    for ask, found in zip(asked.itertuples(), scores):
        fits = ((labels == ask.label) == alike) & (ids != ask.vec_id)
        for window, (low, high) in enumerate(zip(ask.lows, ask.highs)):
            at = np.flatnonzero(fits & (found >= low) & (found <= high))
            for i in at[np.lexsort((ids[at], -found[at]))[:k]]:
                yield ask.ask, window, int(ids[i]), int(found[i])


class Filed:
    """All rows of a table filed in a tree, ready for searches."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self.sample = rows.orderBy(F.xxhash64("vec_id", "vector"), "vec_id", "label").limit(SAMPLE_ROWS).toPandas()
        self.tree, nodes = grow(np.stack(self.sample["vector"]).astype("f8")) if len(self.sample) else (0, [])
        tree = self.spark.sparkContext.broadcast(self.tree)

        def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = _file(tree.value, np.stack(batch["vector"]).astype("f8"))[1] if len(batch) else []
                yield pd.DataFrame(found, columns=["node", "subtree", "point", "low", "high"])

        def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(leaf=_file(tree.value, np.stack(batch["vector"]).astype("f8"))[0] if len(batch) else [])

        # One row for each pair of split points in the tree.
        measured = rows.select("vector").mapInPandas(ranges, "node int, subtree int, point int, low double, high double")
        for r in measured.groupBy("node", "subtree", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).toLocalIterator():
            node = nodes[r.node]
            if r.point == len(node.points):
                node.short[r.subtree], node.long[r.subtree] = r.low, r.high
            else:
                node.near[r.point, r.subtree], node.far[r.point, r.subtree] = r.low, r.high
        filed = rows.mapInPandas(leaves, "vec_id long, label int, vector array<bigint>, leaf int").checkpoint()
        parts = filed.groupBy("leaf").agg(F.floor(F.count("*") / PART_ROWS + 1).cast("int").alias("parts"))
        self.parts = {r.leaf: r.parts for r in parts.collect()}
        self.rows = filed.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts")

    def best(self, asks: DataFrame, alike: bool, k: int) -> DataFrame:
        """ask, window, place (from 1), vec_id and score of the k best rows in every window of an ask.

        ``asks`` has ask, vec_id, label, vector, and the windows' bounds ``lows`` and
        ``highs``.  Rows count if their label is the ask's (``alike``) or another, and
        never if they have its vec_id.
        """
        shared = self.spark.sparkContext.broadcast((self.tree, self.parts, self.sample))

        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tree, parts, sample = shared.value
            for batch in batches:
                if batch.empty:
                    continue
                # What the sample offers already raises a window's lower bound.
                lows = [low.copy() for low in batch["lows"]]
                offers: dict[tuple, list[int]] = {}
                place = {ask: i for i, ask in enumerate(batch["ask"])}
                for ask, window, _, score in _best(batch, sample, alike, k):
                    offers.setdefault((place[ask], window), []).append(score)
                for (i, window), found in offers.items():
                    if len(found) == k:
                        lows[i][window] = max(lows[i][window], found[-1])
                batch = batch.assign(lows=lows)
                low = np.array([x.min() for x in lows], "f8")
                high = np.array([x.max() for x in batch["highs"]], "f8")
                for leaf, rows in _reached(tree, np.stack(batch["vector"]).astype("f8"), low, high):
                    for part in range(parts.get(leaf, 0)):
                        yield batch.iloc[rows].assign(leaf=leaf, part=part)

        def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            found = _best(asked, rows, alike, k) if len(asked) and len(rows) else ()
            return pd.DataFrame(found, columns=["ask", "window", "vec_id", "score"])

        columns = "ask long, vec_id long, label int, vector array<bigint>, lows array<bigint>, highs array<bigint>"
        routed = asks.mapInPandas(route, f"{columns}, leaf int, part int").groupBy("leaf", "part")
        found = routed.cogroup(self.rows.groupBy("leaf", "part")).applyInPandas(search, "ask long, window int, vec_id long, score long")
        place = F.row_number().over(Window.partitionBy("ask", "window").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("place", place).filter(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and vector, an array of whole numbers.  A row's score is its
    inner product with the anchor.  An anchor's positives are the best rows of its
    label.  A positive's negatives are the best rows of other labels that score
    at least ``percent`` of the positive's score and no more than it.  Ties go to smaller ids.

    Rows with a null id, label, vector or component take no part, rows repeated in
    full count once, and rows with the anchor's own id are not compared with it.
    Shorter vectors count as if filled up with zeros.  Positives without such negatives have no rows.
    """
    typed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"), is_anchor.alias("asks"))
    whole = typed.filter("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)").distinct().checkpoint()
    length = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector")))
    whole = whole.withColumn("vector", filled)
    filed = Filed(whole.drop("asks"))

    anchors = whole.filter("asks").select(F.xxhash64("vec_id", "label", "vector").alias("ask"), "vec_id", "label", "vector").checkpoint()
    limits = [F.array(F.lit(x).cast("long")).alias(name) for name, x in (("lows", -ANY), ("highs", ANY))]
    best = filed.best(anchors.select("*", *limits), True, positives)
    best = best.groupBy("ask").agg(F.sort_array(F.collect_list(F.struct("place", F.col("vec_id").alias("positive_id"), "score"))).alias("likes")).checkpoint()

    # The smallest whole number from that share on; below a score of zero no window is left.
    lowest = F.transform("likes.score", lambda s: F.ceil(s.cast("decimal(20,0)") * percent / 100).cast("long"))
    asks = anchors.join(best, "ask").select("ask", "vec_id", "label", "vector", lowest.alias("lows"), F.col("likes.score").alias("highs"))
    found = filed.best(asks, False, negatives)
    like = F.get("likes", F.col("window"))
    named = found.join(best, "ask").join(anchors.select("ask", F.col("vec_id").alias("anchor_id")), "ask")
    return named.select("anchor_id", like["positive_id"].alias("positive_id"), F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), like["score"].alias("positive_score"), F.col("score").alias("negative_score"))
