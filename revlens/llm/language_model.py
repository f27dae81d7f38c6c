"""Language-model scores of documents, learned from the corpus itself.

The model is a context tree over bytes.  A byte is eight binary choices, each
made in the contexts of none, one and two preceding bytes.  Every context counts
the choices seen in training and gives a Krichevsky-Trofimov estimate; context
tree weighting mixes the estimates of all depths by how well each explained the
training texts.

Inside a word the contexts go on to six bytes or the word's start.  They are a
table that grows with the corpus, weighted in the same way; their estimates
lean on what the last two bytes foretell.  As they do not leave the word, every
different word is scored once, wherever it stands.  A word-count score stands
beside the model as a plain reference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from revlens.llm.text import SPACES, lower_ascii, words

# Stands around every text; UTF-8 has no such byte.
END = b"\xff"
# Stands before every word; UTF-8 has no such byte either.
START = b"\xfe"
BLANKS = b" \t\n\v\f\r"
# Bytes that a context inside a word holds at most, its start included.
DEPTH = 6
# Contexts are weighted in blocks of about so many codes, and looked up in memory up to so many (12 bytes each).
CODES_PER_BLOCK, CODES_IN_MEMORY = 200_000, 4_000_000
# Words with at least this share of all words are looked up in memory, at most 1 / FREQUENT of them.
FREQUENT = 1e-5
# Texts are coded in portions of about this size, or one by one if they are longer.
PORTION_BYTES = 1 << 20


def held_out(doc_id: Column) -> Column:
    """True for the documents that training leaves out, one of seven by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _coded(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all bytes of some texts in a row, the texts' sizes, and the places to leave out.

    A code is the previous byte, the one before it, and the byte itself.  Each text
    is followed by two end marks: the first counts as its last byte, the second
    only separates it from the next text.
    """
    sizes = texts.map(len).to_numpy("i8")
    wide = np.frombuffer(END * 2 + b"".join(t + END * 2 for t in texts), "u1").astype("u4")
    return wide[1:-1] << 16 | wide[:-2] << 8 | wide[2:], sizes, np.cumsum(sizes + 2) - 1


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, a few at a time: codes and their logs take many times the room of a text."""
    for batch in batches:
        portion = batch["bytes"].map(len).cumsum().to_numpy("i8") // PORTION_BYTES
        for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(portion)) + 1):
            if len(rows):
                yield batch.iloc[rows]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _portions(batches):
        codes, _, separators = _coded(batch["bytes"])
        code, n = np.unique(np.delete(codes, separators), return_counts=True)
        yield pd.DataFrame({"code": code.astype("i4"), "n": n})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function, by Stirling's series after a shift by eight."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


def _choices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones at each binary choice (1 to 255, as in a heap) from counts of the 256 bytes."""
    sums = np.zeros((*counts.shape[:-1], 512))
    sums[..., 256:] = counts
    for level in (128, 64, 32, 16, 8, 4, 2, 1):
        sums[..., level : 2 * level] = sums[..., 2 * level : 4 * level : 2] + sums[..., 2 * level + 1 : 4 * level : 2]
    return sums[..., 0::2][..., :256], sums[..., 1::2][..., :256]


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to the counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


def byte_table(code: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log10 probability of a byte after two others, for every code that ``_coded`` makes."""
    counts = np.zeros(1 << 24, "f4")
    counts[code] = n
    counts = counts.reshape(256, 256, 256)
    estimate = lambda zeros, ones: (ones + 0.5) / (zeros + ones + 1)

    # own: weight of a context's own estimate against those of its longer contexts.
    deeper, single = np.zeros(256), []
    for longer in counts:
        parts = np.zeros(256)
        seen = longer[longer.any(axis=1)]
        if len(seen):
            parts = _evidence(*_choices(seen)).sum(axis=0)
        zeros, ones = _choices(longer.sum(axis=0, dtype="f8"))
        own = _evidence(zeros, ones)
        mixed = np.logaddexp(own, parts) - np.log(2)
        single.append((estimate(zeros, ones), np.exp(own - np.log(2) - mixed)))
        deeper += mixed
    zeros, ones = _choices(counts.sum(axis=(0, 1), dtype="f8"))
    own = _evidence(zeros, ones)
    root, weight = estimate(zeros, ones), np.exp(own - np.logaddexp(own, deeper))

    table = np.empty((256, 256, 256), "f4")
    for previous, longer in enumerate(counts):
        mean, own = single[previous]
        one = weight * root + (1 - weight) * (own * mean + (1 - own) * estimate(*_choices(longer)))
        log = np.zeros((256, 512))
        for level in (1, 2, 4, 8, 16, 32, 64, 128):
            at = slice(level, 2 * level)
            log[:, 2 * level : 4 * level : 2] = log[:, at] + np.log10(1 - one[:, at])
            log[:, 2 * level + 1 : 4 * level : 2] = log[:, at] + np.log10(one[:, at])
        table[previous] = log[:, 256:]
    return table.reshape(-1)


def _inside() -> np.ndarray:
    """For every pair of preceding bytes, whether both belong to a word, so that the word's own contexts go deeper."""
    in_word = ~np.isin(np.arange(256), list(BLANKS + END))
    return (in_word[:, None] & in_word).reshape(-1)


def _word_codes(tokens: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the bytes of some words from the third on, and how many each word has.

    A token is a word and the blank after it, or the word alone at the end of a text.
    A code holds the byte and, above it, the bytes before it, the nearest one lowest.
    """
    marked = [START + t + (b"" if t[-1] in BLANKS else END) for t in tokens]
    sizes = np.array([len(t) for t in marked], "i8")
    flat = np.frombuffer(b"".join(marked), "u1").astype("i8")
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    codes = flat.copy()
    for back in range(1, DEPTH + 1):
        codes[back:] |= np.where(place[back:] >= back, flat[:-back] << 8 * back, 0)
    return codes[place >= 3], np.maximum(sizes - 3, 0)


def _count_in_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _portions(batches):
        codes, sizes = _word_codes(batch["bytes"])
        code, at = np.unique(codes, return_inverse=True)
        yield pd.DataFrame({"code": code, "n": np.bincount(at, np.repeat(batch["c"], sizes), len(code)).astype("i8")})


def _list_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _portions(batches):
        codes, sizes = _word_codes(batch["bytes"])
        yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), sizes), "code": codes})


def weighted(code: np.ndarray, n: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Probability of each code's byte, mixed over its contexts from three bytes to ``DEPTH``.

    ``n`` counts the codes in training and ``near`` is the byte's probability after
    the last two bytes.  All codes with the same last three bytes belong in one call.
    An estimate counts ``near`` as one more byte seen in the context.
    """
    mixed, deeper, deeper_evidence = near, None, None
    for depth in range(DEPTH, 2, -1):
        short, first, at = np.unique(code & (1 << 8 * (depth + 1)) - 1, return_index=True, return_inverse=True)
        seen, expected = np.bincount(at, n), near[first]
        context, of = np.unique(short >> 8, return_inverse=True)
        total = np.bincount(of, seen)
        evidence = np.bincount(of, _log_gamma(seen + expected) - _log_gamma(expected)) - _log_gamma(total + 1)
        own = np.ones(len(context))
        whole = evidence
        if deeper is not None:
            parts = np.bincount(np.searchsorted(context, deeper & (1 << 8 * depth) - 1), deeper_evidence)
            whole = np.logaddexp(evidence, parts) - np.log(2)
            own = np.exp(evidence - np.log(2) - whole)
        estimate = (seen + expected) / (total[of] + 1)
        mixed = own[of][at] * estimate[at] + (1 - own[of][at]) * mixed
        deeper, deeper_evidence = context, whole
    return mixed


def _in_words(tokens: DataFrame, table) -> DataFrame:
    """The rows of a stored table ``tokens(token, c, ...)`` with ``inner``, the log10 probability of the word's bytes from the third on."""
    own_bytes = F.col("token").cast("binary").alias("bytes")
    codes = tokens.select(own_bytes, "c").mapInPandas(_count_in_words, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).checkpoint()

    def weigh(block: pd.DataFrame) -> pd.DataFrame:
        code = block["code"].to_numpy()
        near = 10.0 ** table.value[(code >> 8 & 255) << 16 | (code >> 16 & 255) << 8 | code & 255].astype("f8")
        return pd.DataFrame({"code": code, "log": np.log10(weighted(code, block["n"].to_numpy("f8"), near))})

    size = codes.count()
    nearest = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 24) - 1))
    logs = codes.groupBy(F.pmod(F.xxhash64(nearest), F.lit(size // CODES_PER_BLOCK + 1))).applyInPandas(weigh, "code long, log float")

    if size > CODES_IN_MEMORY:
        tokens = tokens.withColumn("id", F.monotonically_increasing_id())
        places = tokens.select("id", own_bytes).mapInPandas(_list_codes, "id long, code long")
        sums = places.join(logs, "code").groupBy("id").agg(F.sum("log").alias("inner"))
        return tokens.join(sums, "id", "left").drop("id").fillna(0.0, "inner")

    # As rows, the codes would take many times the room.
    found = logs.toArrow().sort_by("code")
    found = tokens.sparkSession.sparkContext.broadcast((found["code"].to_numpy(), found["log"].to_numpy()))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            codes, sizes = _word_codes(batch["bytes"])
            log = found.value[1][np.searchsorted(found.value[0], codes)]
            yield batch.drop(columns="bytes").assign(inner=np.bincount(np.repeat(np.arange(len(batch)), sizes), log, len(batch)))

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.select("*", own_bytes).mapInPandas(look_up, f"{types}, inner double")


def _word_scores(docs: DataFrame, table) -> tuple[DataFrame, int, int]:
    """Sums over the words of each ``key``; then the number of training words and of distinct ones.

    The sums are ``logs`` of log10(c + 1), ``known`` of words seen in training, and
    ``inner`` of the words' own log10 probabilities.
    """
    # Each token ends with the first blank after its word; further blanks stand alone.
    tokens = F.explode(F.split("text", f"(?<=[{SPACES}])")).alias("token")
    rows = docs.select("key", "training", tokens).filter(~F.col("token").isin("", *BLANKS.decode()))
    counts = rows.groupBy("token").agg(F.count("*").alias("n"), F.count_if("training").alias("c"))
    # Words count alike in upper and lower case and before any blank.
    same_word = Window.partitionBy(lower_ascii(F.regexp_replace("token", f"[{SPACES}]$", "")))
    counts = counts.select("*", F.sum("c").over(same_word).alias("seen"), (F.row_number().over(same_word.orderBy("token")) == 1).alias("first")).checkpoint()
    every, total, distinct = counts.agg(F.sum("n"), F.sum("c"), F.count_if(F.col("first") & (F.col("seen") > 0))).first()

    scored = _in_words(counts.drop("first"), table).drop("c").checkpoint()
    limit = max(1.0, FREQUENT * (every or 0))
    frequent = F.broadcast(scored.filter(F.col("n") >= limit).drop("n"))
    rare = scored.filter(F.col("n") < limit).drop("n")

    rows = rows.select("key", "token")
    sums = [F.sum(F.log10(F.col("seen") + 1)).alias("logs"), F.count_if(F.col("seen") > 0).alias("known"), F.sum("inner").alias("inner")]
    in_memory = rows.join(frequent, "token").groupBy("key").agg(*sums)
    by_shuffle = rows.join(frequent, "token", "left_anti").join(rare, "token").groupBy("key").agg(*sums)
    return in_memory.union(by_shuffle), total or 0, distinct or 0


def score(docs: DataFrame) -> DataFrame:
    """Scores of every document's whole text.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by word counts, one added
    to each), score (log10 probability of the text's bytes and its end by the
    context tree) and bits_per_byte.  A null text is empty.  Repeated rows are
    scored alike and all count in training.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"), (~held_out(F.col("doc_id"))).alias("training"))

    counted = rows.filter("training").select(F.col("text").cast("binary").alias("bytes")).mapInPandas(_count, "code int, n long")
    # At most 2**24 rows, whatever the corpus.
    counted = counted.groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    table = docs.sparkSession.sparkContext.broadcast(byte_table(counted["code"].to_numpy("i8"), counted["n"].to_numpy("f4")))

    inside = _inside()

    def by_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            codes, sizes, separators = _coded(batch["bytes"])
            logs = table.value[codes].astype("f8")
            logs[separators] = 0
            logs[inside[codes >> 8]] = 0
            total = np.add.reduceat(logs, separators - sizes - 1)
            yield batch.drop(columns="bytes").assign(size=sizes, score=total)

    found = F.size(words(F.col("text"))).cast("long")
    measured = rows.select("doc_id", "key", "training", found.alias("words"), F.col("text").cast("binary").alias("bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    measured = measured.mapInPandas(by_bytes, f"doc_id {id_type}, key long, training boolean, words long, size long, score double").checkpoint()

    sums, total, distinct = _word_scores(rows, table)
    sums = sums.withColumn("copies", F.lit(0)).union(measured.select("key", F.lit(0.0), F.lit(0), F.lit(0.0), F.lit(1)))
    sums = sums.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("logs", "known", "inner", "copies")))
    ends = measured.filter("training").count()
    total, distinct = total + ends, distinct + bool(ends)

    tokens = F.col("words") + 1
    base = F.col("logs") / F.col("copies") + F.log10(F.lit(ends + 1.0)) - tokens * F.log10(F.lit(total + distinct + 1.0))
    log = F.col("score") + F.col("inner") / F.col("copies")
    return measured.join(sums.hint("rebalance"), "key").select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        tokens.alias("n_tokens"),
        (F.col("known") / F.col("copies") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        log.alias("score"),
        (-log * float(np.log2(10)) / (F.col("size") + 1)).alias("bits_per_byte"),
    )
