import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from revlens.llm import language_model, pieces, urls
from tests.llm.samples import documents, empty, odd_texts

ODD = ["", " ", "  a  b ", "\n\n x\n", "\x00\x01", "日本語 é ﬁ 🎉👍🏽", "a" * 300, "<s> <unk> <0x41>", "\ttab", "the the  the\nThe end."]


def unigram(model: bytes) -> bytes:
    """The same pieces as a unigram model, so that the library searches the best path."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        piece.score = max(piece.score, -40000)
    return proto.SerializeToString()


@pytest.mark.parametrize("change", [lambda m: m, unigram], ids=["pairs", "best path"])
def test_ids_equal_the_library_and_decode_back(change):
    model = change(pieces.read_model())
    own, library = pieces.Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in ODD + [t for t in odd_texts() if t]:
        assert own.encode(text) == library.encode(text), text[:60]
        assert own.decode(own.encode(text)) == text


def test_documents_are_encoded_whole(spark):
    texts = odd_texts()
    rows = pieces.encode_documents(documents(spark, texts), verify=True).collect()
    own = pieces.Pieces(pieces.read_model())
    assert len(rows) == len(texts) + 2
    assert all(r.ids == own.encode(texts[r.doc_id or 0]) and r.round_trip for r in rows)
    assert pieces.encode_documents(documents(spark, ["", None])).columns == ["doc_id", "ids"]
    assert not any(r.ids for r in pieces.encode_documents(documents(spark, ["", None])).collect())
    assert pieces.encode_documents(empty(spark)).count() == 0


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 10, 1e3, 1e9])
    assert np.allclose(language_model._log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-12, atol=1e-9)


def test_byte_table_is_a_distribution_and_learns():
    codes = np.array([97 << 16 | 98 << 8 | 99, 97 << 16 | 98 << 8 | 100, 98 << 16 | 97 << 8 | 97])
    table = language_model.byte_table(codes, np.array([90.0, 10.0, 50.0])).reshape(256, 256, 256)
    sums = (10.0 ** table[[97, 97, 0], [98, 5, 0]].astype("f8")).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-4)
    assert table[97, 98, 99] > table[97, 98, 100] > table[97, 98, 1]


def test_scores_equal_a_plain_count(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    rows = language_model.score(docs).collect()
    ids = list(range(len(texts))) + [None, 0]
    tokens = lambda i: re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[i or 0] or "")) + [None]
    out = {r.doc_id: r.held_out for r in rows}
    seen = Counter(t for i in ids if not out[i] for t in tokens(i))
    total = seen.total()
    assert len(rows) == len(ids) and not out[None] and any(out.values())
    for r in rows:
        own = tokens(r.doc_id)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in seen for t in own), total)
        assert abs(r.base_score - sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own)) < 1e-6
        assert r.score < 0
    prose = [r.bits_per_byte for r in rows if r.doc_id is not None and r.doc_id < 30]
    assert max(prose) < 5
    assert language_model.score(empty(spark)).count() == 0


def plain_word_log(counts, table, word):
    """Log10 probability of a word's bytes from the third on, by a context tree walked node by node."""
    near = lambda c, byte: 10.0 ** float(table[c[-1] << 16 | c[-2] << 8 | byte])
    contexts = {}
    for token, n in counts.items():
        marked = b"\xfe" + token
        for i in range(3, len(marked)):
            for depth in range(3, min(i, 6) + 1):
                contexts.setdefault(marked[i - depth : i], Counter())[marked[i]] += n

    def evidence(c):
        seen = contexts.get(c, {})
        return sum(math.lgamma(n + near(c, b)) - math.lgamma(near(c, b)) for b, n in seen.items()) - math.lgamma(sum(seen.values()) + 1)

    def whole(c):
        if len(c) == 6 or c[0] == 0xFE:
            return evidence(c)
        return np.logaddexp(evidence(c), sum(whole(d) for d in contexts if len(d) == len(c) + 1 and d[1:] == c)) - math.log(2)

    def mixed(before, depth, byte):
        c = before[-depth:]
        seen = contexts.get(c, Counter())
        estimate = (seen[byte] + near(c, byte)) / (seen.total() + 1)
        if depth == 6 or c[0] == 0xFE:
            return estimate
        own = math.exp(evidence(c) - math.log(2) - whole(c))
        return own * estimate + (1 - own) * mixed(before, depth + 1, byte)

    marked = b"\xfe" + word
    return sum(math.log10(mixed(marked[:i], 3, marked[i])) for i in range(3, len(marked)))


@pytest.mark.parametrize("in_memory", [0, 10**6])
def test_deep_contexts_equal_a_plain_tree(spark, monkeypatch, in_memory):
    monkeypatch.setattr(language_model, "CODES_IN_MEMORY", in_memory)
    monkeypatch.setattr(language_model, "CODES_PER_BLOCK", 10)
    counts = {"nation ": 5, "station ": 3, "stations": 1, "rationed\n": 2, "at ": 4, "a ": 9, "notion ": 0, "é語 ": 1}
    table = np.log10(np.random.default_rng(1).uniform(0.001, 0.01, 1 << 24)).astype("f4")
    tokens = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(counts.items())], "place long, token string, c long").checkpoint()
    found = {r.place: r.inner for r in language_model._in_words(tokens, spark.sparkContext.broadcast(table)).collect()}
    ended = {t.encode() + (b"" if t[-1] in " \n" else b"\xff"): c for t, c in counts.items()}
    for i, token in enumerate(ended):
        assert abs(found[i] - plain_word_log(ended, table, token)) < 1e-5, token


def test_known_words_are_foretold_beyond_two_bytes(spark):
    # Made-up words: after "ab" comes "c" or "d" equally often, and only the letter before tells which.
    docs = spark.createDataFrame([(i, "xabc yabd " * 50) for i in range(20)], "doc_id long, text string")
    assert max(r.bits_per_byte for r in language_model.score(docs).collect()) < 0.15


RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_url_rules_and_trees(spark):
    table = [(1, "http://A.Example.ORG/es/1?x", "example.org/es/", "block"), (2, "https://b.org/x", "org/", "allow"), (3, "http://x.org", None, None),
             (4, None, None, None), (5, "no scheme/es/", None, None), (6, "http://norg/x", None, None), (7, "http://c.com/de/9#f", "com/de/", "block")]
    table += [(i, f"http://h{i}.{'org/ok' if i % 2 else 'com/de'}/{i}", None, None) for i in range(100, 160)] + [(2, "https://b.org/x", "org/", "allow")]
    pages = spark.createDataFrame([(i, u, "z") for i, u, _, _ in table], "page_id long, url string, host string")
    got = urls.judge_urls(pages, RULES).collect()
    assert len(got) == len(table) and all(r.verdict in ("allow", "block") for r in got)
    by_id = {r.page.page_id: r for r in got}
    for i, _, rule, verdict in table[:7]:
        assert by_id[i]["rule"] == rule and (verdict is None or by_id[i].verdict == verdict)
    assert (by_id[1]["host"], by_id[1]["path"], by_id[4]["host"], by_id[5]["path"]) == ("a.example.org", "/es/1", "", "")
    assert {r.verdict for r in urls.judge_urls(pages, {}).collect()} == {"allow"}
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_trees_learn_from_the_letters(spark):
    rows = [(i, f"http://s{i}.net/{'a' * (i % 5 + 1) if i % 2 else '9/8/7/6?a=1&b=2'}{i}") for i in range(300)]
    known = {f"s{i}.net/": "allow" if i % 2 else "block" for i in range(200)}
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), known).filter("rule is null").collect()
    right = sum(r.verdict == ("allow" if r.page.page_id % 2 else "block") for r in judged)
    assert len(judged) == 100 and right >= 95


def test_repeated_urls_teach_the_trees_nothing_new(spark):
    rows = [(i, f"http://h{i}.{('org', 'com', 'net')[i % 3]}/{'de' if i % 3 == 1 else 'x'}/{i}") for i in range(90)]
    scores = []
    for copies in (0, 200):
        pages = spark.createDataFrame(rows + [(0, rows[0][1])] * copies, "page_id long, url string")
        judged = urls.judge_urls(pages, {"org/": "allow", "com/de/": "block"}).collect()
        assert len(judged) == len(rows) + copies
        scores.append({r.page.page_id: r.score for r in judged})
    assert scores[0] == scores[1] and scores[0][2] is not None


def test_texts_are_coded_in_portions():
    batch = pd.DataFrame({"bytes": [b"x" * (400_000 * (i % 4)) for i in range(20)] + [b""]})
    parts = list(language_model._portions(iter([batch, batch[:0]])))
    assert pd.concat(parts).equals(batch) and len(parts) > 5
    assert all(p["bytes"].map(len).sum() <= 3 * language_model.PORTION_BYTES for p in parts)


def test_ids_keep_their_type(spark):
    docs = spark.createDataFrame([("a", "some words"), (None, None)], "doc_id string, text string")
    assert {r.doc_id: r.n_tokens for r in language_model.score(docs).collect()} == {"a": 3, None: 1}
