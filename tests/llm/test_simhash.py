import re

import xxhash

from revlens.llm import simhash
from revlens.llm.components import components
from tests.llm.samples import documents, empty, odd_texts


def fingerprint(text):
    found = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, most):
    root = {f: f for f in prints}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= most:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {f: find(f) for f in prints}


def test_groups_equal_brute_force(spark):
    texts = odd_texts()
    rows = simhash.group_near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    prints = [fingerprint(t) for t in texts]
    roots = grouped(set(prints), 2)
    for r in rows:
        f = r.f % 2**64
        assert r.doc_id is None or f == prints[r.doc_id]
        assert r.component_id == min(i for i, g in enumerate(prints) if roots[g] == roots[f])


def test_crowded_groups_lose_no_link(spark, monkeypatch):
    # Made-up fingerprints: many within a few bits of each other, chains and single ones.
    signed = lambda f: f - 2**64 if f >> 63 else f
    near = {0xABCDEF << 20 ^ 1 << i ^ 1 << j for i in range(0, 40, 3) for j in range(1, 60, 7)}
    prints = near | {(0x9E3779B97F4A7C15 * k) % 2**64 for k in range(1, 60)} | {0, 3, 15, 63}
    table = spark.createDataFrame([(signed(f),) for f in prints], "f long")
    for limit in (4, 1000):
        monkeypatch.setattr(simhash, "PAIRED_GROUP", limit)
        for most in (1, 2):
            roots = {r.node % 2**64: r.root for r in components(simhash.links(table, most)).collect()}
            want, got = {}, {}
            for f, root in grouped(prints, most).items():
                want.setdefault(root, set()).add(f)
                got.setdefault(roots.get(f, signed(f)), set()).add(f)
            assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, odd_texts())
    kept = simhash.keep_one_per_group(docs)
    named = {r.component_id for r in simhash.group_near_duplicates(docs).collect()}
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(named)
    assert simhash.keep_one_per_group(empty(spark)).count() == 0


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}
