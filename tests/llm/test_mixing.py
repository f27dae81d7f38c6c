import random

import pytest

from revlens.llm import mixing
from tests.llm.samples import documents, empty, odd_texts, sentence


def test_targets_are_capped_and_dealt_anew():
    got = mixing.targets({"a": 100, "b": 1000, None: 10}, {"a": 3.0, "b": 1.0, None: 2.0}, 1.5, 2.0)
    assert got == {"a": 200, None: 20, "b": 1445}


def test_balance_rounds_and_keeps_both_totals():
    rng = random.Random(3)
    sizes, chances = [float(rng.randint(0, 500)) for _ in range(400)], [rng.random() for _ in range(400)]
    got = mixing.balance(sizes, chances, rng)
    assert sum(0 < p < 1 for p in got) <= 2
    assert abs(sum(got) - sum(chances)) < 1e-6
    assert abs(sum(s * p for s, p in zip(sizes, got)) - sum(s * p for s, p in zip(sizes, chances))) < 1e-3


@pytest.mark.parametrize("block, near", [(1000, 20), (100, 4500)])
def test_mix_meets_targets_twice_alike(spark, monkeypatch, block, near):
    """Within a few words in one block; over several, within half of the largest document, a fifth of its source."""
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
    docs = documents(spark, odd_texts() + [sentence(i, 20 + i % 70) for i in range(500)], sources="aaaaabc")
    first, again = (sorted(mixing.mix(docs).collect(), key=str) for _ in range(2))
    assert first == again and len(first) == docs.count()
    taken, target = {}, {}
    for r in first:
        taken[r.source], target[r.source] = taken.get(r.source, 0) + r["size"] * r.copies, r.target
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - target[s]) <= near for s in target), (taken, target)


def test_take_repeats_documents_and_keeps_columns(spark):
    docs = documents(spark, odd_texts())
    mixed = mixing.take(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in mixing.mix(docs).collect())
    assert mixing.take(empty(spark)).count() == 0
