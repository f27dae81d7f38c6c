import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import negatives

ROWS = "vec_id long, label int, vector array<bigint>"


def plain(rows, is_anchor):
    rows = {(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and None not in v}
    found = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, other, v in rows if i != anchor)
        for like, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(-s, i) for s, i, other in scored if other != label and 80 * -like <= 100 * -s <= 100 * -like]
            found |= {(anchor, positive, rank, i, -like, s) for rank, (s, i) in enumerate(fitting[:5], 1)}
    return found


def clustered(n, seed):
    """Made-up vectors around a few centres, some equal, with labels that do not follow the centres."""
    rng = random.Random(seed)
    centres = [[rng.randint(-60, 60) for _ in range(6)] for _ in range(8)]
    rows = [(i, rng.randrange(4), [c + rng.randint(-4, 4) for c in centres[i % 8]]) for i in range(n)]
    return rows + [(n + i, i % 3, centres[0]) for i in range(60)]


@pytest.mark.parametrize("sample, part", [(4096, 4096), (200, 50)])
def test_equal_to_brute_force(spark, monkeypatch, sample, part):
    monkeypatch.setattr(negatives, "SAMPLE_ROWS", sample)
    monkeypatch.setattr(negatives, "PART_ROWS", part)
    monkeypatch.setattr(negatives, "LEAF_SAMPLE", 20)
    rows = clustered(600, 3)
    rows += [rows[0], (None, 1, rows[1][2]), (5000, None, rows[1][2]), (5010, 1, None), (5020, 1, [1, None, 3, 4, 5, 6]), (5030, 2, [0] * 6), (5040, 2, [-9, 4])]
    filled = [(i, label, v and v + [0] * (6 - len(v))) for i, label, v in rows]
    table = spark.createDataFrame(rows, ROWS)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = plain(filled, lambda i: i % 10 == 0)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_subtrees_are_left_out():
    rows = np.array([v for _, _, v in clustered(2000, 4)], "f8")
    tree, nodes = negatives.grow(rows)
    leaf, ranges = negatives._file(tree, rows)
    for node, subtree, point, low, high in ranges:
        if point == len(nodes[node].points):
            nodes[node].short[subtree], nodes[node].long[subtree] = low, high
        else:
            nodes[node].near[point, subtree], nodes[node].far[point, subtree] = low, high
    scores = rows[:50] @ rows.T
    best = np.sort(scores, axis=1)[:, -5].astype("f8")
    reached = {(i, number) for number, asks in negatives._reached(tree, rows[:50], best, np.full(50, 1e9)) for i in asks.tolist()}
    assert {(i, leaf[j]) for i, j in zip(*np.nonzero(scores >= best[:, None]))} <= reached
    assert len(reached) < 25 * len(set(leaf.tolist()))


def test_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 10 == 0).count() == 0
