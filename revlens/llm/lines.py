"""Line dedup: delete passages that repeat an earlier one, found by winnowing over line hashes.

A passage is a run of lines with MIN_WORDS words or more.  Every line opens one
window, the shortest run from it with that many words, and closes another.  The
smallest line hash of a window is its fingerprint, so two places that share a
passage share a fingerprint.  Windows around shared fingerprints are joined with
the earliest place of the same lines.  Those that have an earlier place extend
the match to both sides, window by window, as far as the lines agree, and the
joined runs are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from revlens.llm.text import words

MIN_WORDS = 50

BLANKS = " \t\n\x0b\x0c\r"


def _line(line: Column) -> Column:
    """Hash and number of words of a line; null and 0 for a blank line."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.struct(F.when(bare != "", F.xxhash64(bare)).alias("h"), F.size(words(line)).alias("n"))


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Two windows per line with their fingerprint, content hash and place."""
    text = F.coalesce("text", F.lit(""))
    listed = docs.select("doc_id", F.xxhash64(text).alias("version"), F.transform(F.split(text, "\n"), _line).alias("lines"))
    # Repeated rows are one document.
    listed = listed.groupBy("doc_id", "version").agg(F.first("lines").alias("lines"))
    lines = listed.select("doc_id", "version", F.posexplode("lines").alias("at", "line")).select("doc_id", "version", "at", "line.*")

    own = Window.partitionBy("doc_id", "version")
    lines = lines.withColumn("end", F.sum("n").over(own.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("start", F.col("end") - F.col("n")).filter("n > 0")
    opened = own.orderBy("start").rangeBetween(0, min_words - 1)
    closed = own.orderBy("end").rangeBetween(1 - min_words, 0)

    def window(over, kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.min("h").over(over).alias("fingerprint"),
            F.xxhash64(F.collect_list("h").over(over)).alias("content"),
            F.sum("n").over(over).alias("words"),
            F.min("at").over(over).alias("first"),
            F.max("at").over(over).alias("last"),
        )

    both = lines.select("doc_id", "version", window(opened, "opened").alias("o"), window(closed, "closed").alias("c"))
    found = both.select("doc_id", "version", F.explode(F.array("o", "c")).alias("w")).select("doc_id", "version", "w.*")
    return found.filter(F.col("words") >= min_words).drop("words")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, version (hash of the text) and ``runs``, the line numbers (first, last) to delete, in order.

    The earliest place, by doc_id and then line, keeps its lines; null ids come last.
    Where lines repeat so closely that a place overlaps the earliest one, only what
    lies behind the earliest goes.
    """
    windows = _windows(docs, min_words).checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "first")
    shared = windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a != b").select("fingerprint")
    windows = windows.join(shared.hint("rebalance"), "fingerprint", "left_semi")
    earliest = windows.groupBy("kind", "content").agg(F.min(F.struct(place.alias("place"), "last")).alias("earliest"), F.count("*").alias("places"))
    later = windows.join(earliest.filter("places > 1").hint("rebalance"), ["kind", "content"]).filter(place != F.col("earliest.place"))

    own = F.col("doc_id").eqNullSafe(F.col("earliest.place.doc_id")) & (F.col("version") == F.col("earliest.place.version"))
    start = F.when(own, F.greatest("first", F.col("earliest.last") + 1)).otherwise(F.col("first"))
    later = later.withColumn("first", start).filter("first <= last")
    at = later.select("doc_id", "version", F.explode(F.sequence("first", "last")).alias("at")).distinct()
    row = F.row_number().over(Window.partitionBy("doc_id", "version").orderBy("at"))
    runs = at.withColumn("run", F.col("at") - row).groupBy("doc_id", "version", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return runs.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def delete_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document, as ``document`` with its own columns, and what is left of its text.

    ``text`` lacks the lines of repeated passages; ``n_deleted`` is their number.  A
    null text stays null.  A document that only repeats earlier ones ends up with an
    empty text.  Rows that agree in id and text are one document and get the same result.
    """
    runs = repeated_runs(docs, min_words)
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"), "text").alias("d")
    same = (F.col("d.version") == F.col("r.version")) & F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
    rows = rows.join(runs.hint("rebalance").alias("r"), same, "left").select("document", F.col("d.text").alias("text"), "runs", F.split("d.text", "\n").alias("lines"))

    # What lies between one deleted run and the next, and after the last.
    from_ = lambda i: F.coalesce(F.get("runs", i - 1)["last"] + 1, F.lit(0))
    to = lambda i: F.coalesce(F.get("runs", i)["first"], F.size("lines"))
    left = F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")), lambda i: F.slice("lines", from_(i) + 1, to(i) - from_(i))))
    deleted = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return rows.select("document", text.alias("text"), F.coalesce(deleted, F.lit(0)).alias("n_deleted"))


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages, with their own columns; ``n_chars`` is counted anew."""
    left = delete_repeats(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))
