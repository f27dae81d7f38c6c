"""Quality rules: does a document look like ordinary text of its language?

Two histograms of each document are compared with those of its language by
Jensen-Shannon distance (0: equal shares, 1: nothing in common): the classes of
its characters, and its use of the language's common words.  A short text says
little about either, so each comparison has a minimum length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from revlens.llm.text import computed_once, has_word, words

SYMBOLS = "#*$%&|<>"
LETTERS = r"\p{L}+"
OTHER_CLASSES = {"digit": r"\p{N}+", "punctuation": r"\p{P}+", "symbol": r"\p{S}+"}

# Rules that hold for every text, whatever its language.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

# A word is common if it makes up this share of its language's words, which
# leaves at most 1 / COMMON_SHARE common words per language.
COMMON_SHARE = 0.01
# A language's usual characters are averaged with those of this many texts of the whole
# corpus, which count little once it has many texts of its own.
BORROWED_TEXTS = 20
# Tables with at most this many rows are joined in memory, larger ones by a shuffle.
ROWS_IN_MEMORY = 10_000
# The same for tables of two numbers.
WEIGHTS_IN_MEMORY = 1_000_000

MIN_CHARACTERS = 200
MAX_CHARACTER_DISTANCE = 0.25
MIN_COMPARED_WORDS = 100
MAX_WORD_DISTANCE = 0.35


def with_characters(rows: DataFrame) -> DataFrame:
    """Adds what the characters of ``found`` are, from one search of the whole text.

    ``word_chars`` is their number, ``marks`` those that are no letters, usually few,
    and ``classes`` an array of the numbers of letters, digits, punctuation and symbols.
    """
    rows = rows.withColumn("solid", F.array_join("found", ""))
    rows = rows.withColumns({"word_chars": F.char_length("solid").cast("long"), "marks": F.regexp_replace("solid", LETTERS, "")}).drop("solid")
    marks = F.char_length("marks")
    others = (marks - F.char_length(F.regexp_replace("marks", pattern, "")) for pattern in OTHER_CLASSES.values())
    return rows.withColumn("classes", F.array(*(n.cast("double") for n in (F.col("word_chars") - marks, *others))))


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, to base 2, of two histograms with the same bins."""
    total, ref_total = (F.aggregate(x, F.lit(0.0), lambda a, b: a + b) for x in (counts, reference))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = F.aggregate(
        F.zip_with(
            F.transform(counts, lambda n: n / F.greatest(total, F.lit(1.0))),
            F.transform(reference, lambda n: n / F.greatest(ref_total, F.lit(1.0))),
            lambda p, q: part(p, q) + part(q, p),
        ),
        F.lit(0.0),
        lambda a, b: a + b,
    )
    return F.sqrt(F.greatest(divergence / 2, F.lit(0.0)))


def in_memory_if_small(table: DataFrame, most: int | None = None) -> DataFrame:
    """The table, stored, and marked for a broadcast join if it has few rows."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= (ROWS_IN_MEMORY if most is None else most) else table


def window_hashes(found: Column) -> Column:
    """64-bit hashes of all three-word windows; null for fewer than two windows."""
    at = F.sequence(F.lit(0), F.size(found) - 3)
    hashes = F.transform(at, lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))
    return F.when(F.size(found) >= 4, hashes)


def with_repeats(rows: DataFrame) -> DataFrame:
    """Adds ``covered``, how many words of ``found`` lie in repeated three-word windows."""
    rows = rows.withColumn("hashes", window_hashes(F.col("found")))
    ordered = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), ordered))

    def repeats(x: Column, i: Column) -> Column:
        return F.get("ordered", i - 1)["h"].eqNullSafe(x["h"]) | F.get("ordered", i + 1)["h"].eqNullSafe(x["h"])

    rows = rows.withColumn("starts", F.sort_array(F.transform(F.filter("ordered", repeats), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - s, F.lit(3)))),
        F.lit(0),
        lambda a, b: a + b,
    )
    return rows.withColumn("covered", F.coalesce(covered, F.lit(0)).cast("long"))


def fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))


def typical_characters(texts: DataFrame, *groups: str) -> DataFrame:
    """Per group the number of texts and, for each character class, the usual count in 10,000 characters.

    That is the median over sources of their medians over texts, so neither odd texts
    nor one large source move it far.  A source weighs as the root of its texts.
    """
    each = range(1 + len(OTHER_CLASSES))
    sources = texts.groupBy(*groups, "origin").agg(F.count("*").alias("texts"), *(F.percentile(F.col("shares")[i], 0.5).alias(f"c{i}") for i in each))
    weight = F.ceil(F.sqrt("texts")).cast("long")
    return sources.groupBy(*groups).agg(F.sum("texts").alias("texts"), F.array(*(F.percentile(f"c{i}", 0.5, weight) for i in each)).alias("classes"))


def language_references(docs: DataFrame) -> DataFrame:
    """One row per language: its characters per class, and its common words with their frequencies.

    Learned from the texts that pass the base rules, each counted once however often
    it is repeated; words only from those with usual characters.  No source (column
    ``source``, if there is one) weighs more than the root of its number of texts.

    ``language`` is a struct of ``lang``, so that documents without one have a row of
    their own and find it in a join.  That row, and those of languages with few texts,
    have the characters of the whole corpus.  ``frequencies`` has one number per common
    word and then that of all other words.  COMMON_SHARE bounds the number of words in
    each row.
    """
    text = F.coalesce("text", F.lit(""))
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    docs = docs.select(F.struct("lang").alias("language"), F.struct(source.alias("source")).alias("origin"), F.xxhash64("lang", text).alias("key"), text.alias("text"))

    measures = [F.size("found").alias("n_words"), F.col("covered").alias("n_repeat_words"), F.col("classes").alias("c")]
    found = with_characters(docs.select("language", "origin", "key", words(F.col("text")).alias("found")))
    measured = computed_once(with_repeats(found), ["language", "origin", "key"], measures)
    same = [F.first(c).alias(c) for c in ("n_words", "n_repeat_words", "c")]
    texts = measured.groupBy("language", "key").agg(F.count("*").alias("copies"), F.min("origin").alias("origin"), *same)
    total = F.aggregate("c", F.lit(0.0), lambda a, b: a + b)
    shares = F.transform("c", lambda n: F.round(10_000 * n / F.greatest(total, F.lit(1.0))))
    texts = texts.select("language", "key", "copies", "origin", "n_words", fails_base_rules().alias("failed"), shares.alias("shares")).checkpoint()

    passed = texts.filter("not failed")
    everything = F.broadcast(typical_characters(passed).select(F.col("classes").alias("all")))
    own = F.when(F.col("language.lang").isNull(), 0.0).otherwise(F.col("texts") / (F.col("texts") + BORROWED_TEXTS))
    characters = typical_characters(passed, "language").join(everything).withColumn("own", own)
    characters = characters.select("language", F.zip_with("classes", "all", lambda c, a: F.col("own") * c + (1 - F.col("own")) * a).alias("classes"))
    characters = in_memory_if_small(characters)

    usual = ~F.col("failed") & (distance(F.col("shares"), F.col("classes")) <= MAX_CHARACTER_DISTANCE)
    texts = texts.join(characters, "language", "left").select("language", "key", "copies", "origin", "n_words", F.coalesce(usual, F.lit(False)).alias("usual"))
    sources = texts.filter("usual").groupBy("language", "origin").agg((F.sqrt(F.count("*")) / F.sum("n_words")).alias("per_word"))
    sources = in_memory_if_small(sources)
    # Texts that do not simply count as one of their source's.
    special = texts.filter("copies > 1 or not usual").join(sources, ["language", "origin"], "left")
    special = special.select("key", F.when(F.col("usual"), F.col("per_word") / F.col("copies")).otherwise(0.0).alias("weight"))
    weighted = docs.join(in_memory_if_small(special, WEIGHTS_IN_MEMORY), "key", "left").join(sources, ["language", "origin"], "left")
    weighted = weighted.select("language", "text", F.coalesce("weight", "per_word").alias("weight")).filter("weight > 0")

    counted = weighted.select("language", "weight", F.explode(words(F.col("text"))).alias("word")).groupBy("language", "word").agg(F.sum("weight").alias("n"))
    counted = counted.checkpoint()
    totals = in_memory_if_small(counted.groupBy("language").agg(F.sum("n").alias("words")))
    common = (
        counted.join(totals, "language")
        .filter(F.col("n") >= COMMON_SHARE * F.col("words"))
        .groupBy("language")
        .agg(F.sort_array(F.collect_list(F.struct("n", "word")), asc=False).alias("common"))
    )
    listed = F.coalesce(F.col("common.word"), F.array().cast("array<string>"))
    counts = F.coalesce(F.col("common.n"), F.array().cast("array<double>"))
    rest = F.greatest(F.coalesce("words", F.lit(0.0)) - F.aggregate(counts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))
    found = characters.join(totals, "language", "left").join(common, "language", "left")
    return found.select("language", "classes", listed.alias("common"), F.concat(counts, F.array(rest)).alias("frequencies"))


def judge(docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """Measures and verdict per document.

    Reads ``text`` and ``lang`` and returns all columns of ``docs`` inside the
    struct ``document``, followed by

    * n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words: plain counts;
    * base_failed: too short, or mostly repeated three-word windows;
    * char_distance, word_distance: distance to the language's histograms, null
      for texts under the minimum length;
    * kept: neither base_failed nor too distant.

    A null or empty text has counts of zero and is not kept.  Rows are judged one
    by one, so repeated rows get equal verdicts.  ``references`` defaults to those
    that ``language_references`` gathers from ``docs``.
    """
    references = language_references(docs) if references is None else references
    text = F.coalesce("text", F.lit(""))
    references = references.select("language", F.struct("classes", "common", "frequencies").alias("reference"))
    rows = docs.select(F.struct("*").alias("document"), F.struct("lang").alias("language"), text.alias("text"), words(F.col("text")).alias("found"))
    rows = rows.join(in_memory_if_small(references), "language", "left")

    rows = with_repeats(with_characters(rows))
    counts = F.transform("reference.common", lambda c: (F.size("found") - F.size(F.array_remove("found", c))).cast("double"))
    rows = rows.withColumn("counts", counts)
    rest = F.size("found") - F.aggregate("counts", F.lit(0.0), lambda a, b: a + b)
    rows = rows.withColumns({"lines": F.filter(F.split("text", "\n"), has_word), "counts": F.concat("counts", F.array(rest))})

    measures = [
        F.size("found").cast("long").alias("n_words"),
        F.col("word_chars"),
        (F.char_length("marks") - F.char_length(F.translate("marks", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("covered").alias("n_repeat_words"),
        F.when(F.char_length("text") >= MIN_CHARACTERS, distance(F.col("classes"), F.col("reference.classes"))).alias("char_distance"),
        F.when(F.size("found") >= MIN_COMPARED_WORDS, distance(F.col("counts"), F.col("reference.frequencies"))).alias("word_distance"),
    ]
    measured = computed_once(rows, ["document"], measures)
    failed = fails_base_rules()
    usual = (F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & usual)


def keep_ordinary(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns."""
    return judge(docs).filter("kept").select("document.*")
