"""Small made-up document tables with odd rows."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, `key` int, version string"


def sentence(seed, words=12):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


def documents(spark, texts, sources="ab"):
    """Ids 0, 1, ... with extra columns whose names the operators use themselves; a None id at the end."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "x", 7, "y") for i, t in enumerate(texts)]
    rows += [(None, texts[0], None, None, 0, None, None, None), rows[0]]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts():
    base = [sentence(i, 80) for i in range(30)]
    return base + [base[0], base[1] + " end", None, "", " \n ", "word", "two words", "é ü 語 🎉", "x" * 3000, sentence(99, 9000), "same " * 200, "Same " * 200]


def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)
