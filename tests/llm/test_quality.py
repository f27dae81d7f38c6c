import re
import unicodedata
from collections import Counter

from revlens.llm import quality
from revlens.llm.text import words
from tests.llm.samples import sentence

WORD = re.compile("[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


ENGLISH = "the quick fox of the north ran to a hill and the dog saw it there, then the sun went down over the sea {} "


def sample():
    texts = [ENGLISH.format(i) * (4 + i % 3) + "\n".join(f"line {k * i} of text" for k in range(9)) for i in range(40)]
    texts += [None, "", " \n\t\n", "a b c a b c a b c", "word", "é x y", "x\ny\nx\n \n \nx", "same " * 300]
    texts += ["|#$ %&* <> ||| ### $$$ " * 60, ENGLISH.format("long") * 3000]
    return [(i, t, "en" if i % 9 else None) for i, t in enumerate(texts)]


def test_measures_equal_a_plain_count(spark):
    rows = sample()
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = expected(r.document.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.document.text[:80]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_character_classes_equal_a_plain_count(spark):
    texts = [t for _, t, _ in sample()[:50]] + ["a1,b+ é語\u00a0🎉 ½ x\u0301 $|_ \x0b٣", "\u00a0 12 34", "<<>> !?"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in quality.with_characters(docs.withColumn("found", words(docs.text))).collect():
        seen = Counter(unicodedata.category(c)[0] for c in r.text or "")
        assert r.classes == [seen[c] for c in "LNPS"], r.text


def test_whole_texts_are_searched_once_for_their_characters(spark):
    docs = spark.createDataFrame([(i, prose(i), "en") for i in range(3)], "doc_id long, text string, lang string")
    plan = quality.judge(docs, quality.language_references(docs))._jdf.queryExecution().optimizedPlan().toString()
    searched = re.findall(r"(?:regexp_replace|translate)\((\w+)#", plan)
    assert "marks" in searched and [c for c in searched if c != "marks"] == ["solid"]


def prose(i):
    return " ".join(f"{w}{(i + 1) * k if k % 3 else ''}" for k, w in enumerate("the hill and a dog of sea to light near".split() * 13))


def test_symbol_soup_goes_and_prose_stays(spark):
    soup = " ".join(f"$%{i}#&*<>|{i}" for i in range(200))
    rows = [(i, prose(i), "en") for i in range(60)] + [(99, soup, "en"), (None, soup, None)]
    kept = quality.keep_ordinary(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_rare_and_unknown_languages_have_common_words(spark, monkeypatch):
    # Made-up junk: ordinary letters, but none of the words that the others share.
    junk = " ".join("".join(chr(97 + (i * k + k // 7) % 26) for k in range(3, 9)) + "q" * (i % 5) for i in range(150))
    rows = [(i, prose(i), "en") for i in range(900)]
    rows += [(1000 + 10 * k + i, prose(i), lang) for k, lang in enumerate(("is", None)) for i in range(6)] + [(2000, junk, "is"), (2001, junk, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for limit in (quality.ROWS_IN_MEMORY, 0):
        monkeypatch.setattr(quality, "ROWS_IN_MEMORY", limit)
        got = {r.document.doc_id: (r.kept, r.word_distance) for r in quality.judge(docs).collect()}
        assert len(got) == 914 and not got[2000][0] and not got[2001][0], (got[2000], got[2001])
        assert all(kept for i, (kept, _) in got.items() if i < 2000)


def test_one_more_text_does_not_turn_a_language_over(spark):
    # Made-up texts of a language that writes many digits and marks between its words.
    unusual = lambda i: " ".join(f"ka{i}-{k}; to.{(31 * k + i) % 97}, ne" for k in range(60))
    main = [(i, prose(i), "en") for i in range(300)]
    verdicts = []
    for n in (99, 100, 101):
        docs = spark.createDataFrame(main + [(1000 + i, unusual(i), "xx") for i in range(n)], "doc_id long, text string, lang string")
        rows = {r.document.doc_id: (r.kept, r.char_distance) for r in quality.judge(docs).collect()}
        verdicts.append([rows[1000 + i] for i in range(99)])
    for few, more in zip(verdicts, verdicts[1:]):
        assert all(a[0] == b[0] and abs(a[1] - b[1]) < 0.01 for a, b in zip(few, more))
    assert all(kept for kept, _ in verdicts[0])


def test_a_source_of_number_tables_does_not_push_out_prose(spark):
    # Made-up logs: a third of the rows, and one more table of numbers copied into a good source.
    numbers = lambda i: " ".join(f"t{i * 7919 + k * k * 104729 + 10**9}" for k in range(200))
    rows = [(i, sentence(i, 120).replace(" ", " the ", 40), "en", "ab"[i % 2]) for i in range(200)]
    rows += [(1000 + i, numbers(i), "en", "logs") for i in range(150)] + [(2000 + i, numbers(999), "en", "a") for i in range(100)]
    kept = quality.keep_ordinary(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))


def test_extra_columns_repeats_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, n_words string, words string, found int, reference string"
    rows = [(1, prose(3), "en", "x", "y", 5, "z")] * 3
    kept = quality.keep_ordinary(spark.createDataFrame(rows, schema))
    assert kept.columns == ["doc_id", "text", "lang", "n_words", "words", "found", "reference"]
    assert [tuple(r) for r in kept.collect()] == rows
    assert quality.judge(spark.createDataFrame([], schema)).count() == 0


def test_distance_bounds(spark):
    from pyspark.sql import functions as F

    pairs = spark.createDataFrame([([1.0, 1.0], [5.0, 5.0]), ([1.0, 0.0], [0.0, 3.0]), ([0.0, 0.0], [1.0, 1.0])], "p array<double>, q array<double>")
    got = [r[0] for r in pairs.select(quality.distance(F.col("p"), F.col("q"))).collect()]
    assert abs(got[0]) < 1e-7 and abs(got[1] - 1) < 1e-7 and 0 < got[2] <= 1
