import random
import re

import numpy as np
import pytest

from revlens.llm import minhash
from tests.llm.samples import documents, empty, odd_texts


def shingles(text, length):
    found = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(found[i : i + length]) for i in range(len(found) - length + 1)} or ({" ".join(found)} if found else set())


def smallest_reachable(sets, percent):
    """Component by comparing all pairs of sets."""
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(sets))]


def edited(text, edits, seed):
    rng, found = random.Random(seed), text.split(" ")
    for _ in range(edits):
        found[rng.randrange(len(found))] = f"new{rng.randrange(10**6)}"
    return " ".join(found)


def test_components_equal_brute_force(spark):
    base = odd_texts()
    # Made-up copies with ever more changed words, around the limit and on both sides of it.
    texts = base + [edited(base[i % 20], i % 9, i) for i in range(120)]
    for length in (2, 5):
        sets = [shingles(t, length) for t in texts]
        roots = smallest_reachable(sets, 80)
        rows = minhash.group_similar(documents(spark, texts), length).collect()
        assert len(rows) == len(texts) + 2
        for r in rows:
            if r.doc_id is None:
                assert (r.component_id, r.n_shingles, r.kept) == (roots[0], len(sets[0]), False)
            else:
                assert (r.component_id, r.n_shingles) == (roots[r.doc_id], len(sets[r.doc_id]))
                assert r.kept == (r.component_id == r.doc_id)


@pytest.mark.parametrize("heads", [1, 3])
def test_crowded_bands_lose_no_link(spark, monkeypatch, heads):
    # Made-up copies of copies: most share bands with one another, but not all are similar to the first.
    monkeypatch.setattr(minhash, "HEADS", heads)
    texts = [odd_texts()[3]]
    for i in range(80):
        texts.append(edited(texts[i // 2], 2, i))
    roots = smallest_reachable([shingles(t, 2) for t in texts], 80)
    assert len(set(roots)) < len(texts)
    rows = minhash.group_similar(documents(spark, texts), 2).collect()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == dict(enumerate(roots))


def test_sets_that_share_many_bands_meet_once(spark):
    # Made-up sets: 1 to 4 in one group, the others alone; all share five bands, and 7 is unlike the rest.
    sketches = {n: [n == 7 and -1] * minhash.SKETCH_WORDS for n in range(1, 8)}
    placed = spark.createDataFrame([(band, n, max(n - 3, 1)) for band in range(5) for n in sketches], "band long, content long, root long")
    marks = spark.createDataFrame([(n, (n, 100, [int(w) for w in s])) for n, s in sketches.items()], "content long, x struct<content:long,size:long,sketch:array<long>>")
    pairs = [tuple(r) for r in minhash._between_groups(placed, marks, 80).collect()]
    assert sorted(pairs) == [(a, b) for a in (5, 6) for b in range(1, a)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for shared in (200, 800, 950):
        hashes = rng.integers(0, 2**63, 2000 - shared, dtype="u8")
        a, b = hashes[:1000], hashes[1000 - shared :]
        agreeing = (minhash.signature(a) == minhash.signature(b)).mean()
        assert abs(agreeing - shared / (2000 - shared)) < 0.12


def test_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "one two three"), ("a", "One two three"), ("c", None)], "doc_id string, text string")
    rows = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.group_similar(docs, 2).collect()}
    assert rows == {"a": (2, "a", True), "b": (2, "a", False), "c": (0, "c", True)}
    assert minhash.group_similar(empty(spark)).count() == 0
