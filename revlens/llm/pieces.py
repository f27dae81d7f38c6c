"""SentencePiece encoding and decoding with a given model file.

A text is cut into words, each with the blanks before it.  The lattice of a word
holds an edge for every substring that is a piece.  For a unigram model the best
path through it (Viterbi) is the encoding.  For a byte-pair model it is what is
left after joining neighbours, best-scored pair first, along the lattice's edges.
Ids equal those of the SentencePiece library for both kinds of model.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

BLANK = "▁"
# Encodings of frequent words that a Python worker keeps.
REMEMBERED_WORDS = 1 << 18
# Longer words are encoded without being remembered.
REMEMBERED_LENGTH = 64
ROWS_AT_ONCE = 256
UNKNOWN_PENALTY = 10.0
NO_PAIR = float("-inf")
UNKNOWN, CONTROL, BYTE, UNIGRAM = 2, 3, 6, 1


class Pieces:
    """The piece table of a model file, with encoding and decoding of single texts."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep the text as it is are supported")
        self.prefix = BLANK if rules.add_dummy_prefix else ""
        self.bytes_ = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        # What a piece adds to a decoded text; bytes of longer characters are marked by lone surrogates.
        self.written = ["" if p.type in (CONTROL, UNKNOWN) else p.piece.replace(BLANK, " ") for p in proto.pieces]
        for value, i in self.bytes_.items():
            self.written[i] = bytes((value,)).decode("utf-8", "surrogateescape")
        self.unknown = proto.trainer_spec.unk_id
        self.table = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type in (1, 4)}
        self.scores = {piece: score for piece, (_, score) in self.table.items()}
        self.longest = max(map(len, self.table), default=1)
        self.worst = min((score for _, score in self.table.values()), default=0.0) - UNKNOWN_PENALTY
        inner = {c for piece in self.table for c in piece.lstrip(BLANK)[1:] if len(piece) > 1}
        if BLANK in inner:
            raise ValueError("pieces that go on after a blank are not supported")
        # No piece reaches across a line end, or lines are left together.
        lines = not any("\n" in piece and len(piece) > 1 for piece in self.table)
        self.word = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n" if lines else f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        self.fold = self.best_path if proto.trainer_spec.model_type == UNIGRAM else self.joined_pairs
        self.remembered = lru_cache(REMEMBERED_WORDS)(self.word_ids)

    def best_path(self, word: str) -> list[str]:
        """Pieces along the path with the highest total score."""
        best, back = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        for start in range(len(word)):
            for end in range(start + 1, min(start + self.longest, len(word)) + 1):
                edge = self.table.get(word[start:end])
                score = edge[1] if edge else self.worst if end == start + 1 else None
                if score is not None and best[start] + score > best[end]:
                    best[end], back[end] = best[start] + score, start
        path, end = [], len(word)
        while end:
            path.append(word[back[end] : end])
            end = back[end]
        return path[::-1]

    def joined_pairs(self, word: str) -> list[str]:
        """Pieces left when neighbours are joined, the best-scored pair first and then the leftmost."""
        if len(word) <= REMEMBERED_LENGTH:
            return self.joined_short(word)
        parts, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        table, queue = self.table, []

        def offer(left: int, right: int) -> None:
            joined = parts[left] + parts[right]
            if joined in table:
                heapq.heappush(queue, (-table[joined][1], left, right, joined))

        for i in range(len(word) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if not parts[left] or not parts[right] or after[left] != right or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
                offer(left, after[right])
            if before[left] >= 0:
                offer(before[left], left)
        return [p for p in parts if p]

    def joined_short(self, word: str) -> list[str]:
        """The same for a word of few letters, where looking through all pairs is faster than a queue."""
        score, parts = self.scores.get, list(word)
        pairs = [score(a + b, NO_PAIR) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NO_PAIR:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], NO_PAIR)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], NO_PAIR)
        return parts

    def word_ids(self, word: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self.fold(word):
            if piece in self.table:
                ids.append(self.table[piece][0])
            elif self.bytes_:
                ids.extend(self.bytes_[b] for b in piece.encode())
            else:
                ids.append(self.unknown)
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        if text:
            for word in self.word.findall((self.prefix + text).replace(" ", BLANK)):
                ids += self.remembered(word) if len(word) <= REMEMBERED_LENGTH else self.word_ids(word)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        text = "".join(map(self.written.__getitem__, ids)).removeprefix(" " if self.prefix else "")
        try:
            text.encode()
        except UnicodeEncodeError:
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text


@lru_cache(2)
def _loaded(model: bytes) -> Pieces:
    return Pieces(model)


def read_model(path: str | None = None) -> bytes:
    """A model file on the driver; by default the byte-pair model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def decoded(ids: Column, model: bytes) -> Column:
    """The text of an array of piece ids; empty for null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = _loaded(model)
        for rows in batches:
            yield pd.Series([pieces.decode(() if ids is None else ids.tolist()) for ids in rows], dtype=object)

    return decode(ids)


def _encode(model: bytes, verify: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model)
        for batch in batches:
            # Few rows at a time, as ids take as much room as their texts.
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ends, ids, same = array("i", [0]), array("i"), []
                for text in rows["text"]:
                    text = text.as_py() or ""
                    found = pieces.encode(text)
                    ids.extend(found)
                    ends.append(len(ids))
                    if verify:
                        same.append(pieces.decode(found) == text)
                columns = [rows["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, "i4")))]
                names = ["doc_id", "ids"]
                if verify:
                    columns, names = [*columns, pa.array(same, pa.bool_())], [*names, "round_trip"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def encode_documents(docs: DataFrame, path: str | None = None, verify: bool = False) -> DataFrame:
    """doc_id and ``ids`` of every document's whole text; one row per row of ``docs``.

    A null or empty text has no ids.  With ``verify``, the ids are decoded again and
    ``round_trip`` says whether that gives the text back (a null one counts as empty).
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", round_trip boolean" * verify
    return docs.select("doc_id", "text").mapInArrow(_encode(read_model(path), verify), schema)
