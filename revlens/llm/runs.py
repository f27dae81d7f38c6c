"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a longest stretch of words with one smallest period, at least two of
them long.  Somewhere in it lies its Lyndon root: a stretch of one period that is
smaller than all of its own endings, under the order of the words or under the
reverse.  The longest such stretch from every word comes out of the grouping
phase of Baier's suffix sorter, which runs once for either order.  Each is then
extended to both sides as far as words one period apart agree.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_WORDS = 12

RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Places are grouped by the words they are known to start with, and groups are
    taken from the highest down.  The group taken is as long as it gets: its
    words extend those of the nearest place before them that is still waiting,
    which moves to a new group just above its old one.
    """
    lengths, group, members = [1] * len(codes), list(codes), defaultdict(list)
    for place, code in enumerate(codes):
        members[code].append(place)
    ordered = sorted(members)
    below = dict(zip(ordered, [None, *ordered]))
    above = dict(zip(ordered, [*ordered[1:], None]))
    new, waiting = max(ordered, default=0) + 1, list(range(-1, len(codes)))

    # waiting[i + 1] leads to the nearest place up to i that still waits; -1 if there is none.
    def nearest(i: int) -> int:
        end = i
        while waiting[end + 1] != end:
            end = waiting[end + 1]
        while waiting[i + 1] != end:
            waiting[i + 1], i = end, waiting[i + 1]
        return end

    current = ordered[-1] if ordered else None
    while current is not None:
        taken = [i for i in members.pop(current) if group[i] == current]
        for i in taken:
            waiting[i + 1] = i - 1
        times = defaultdict(int)
        for i in taken:
            times[nearest(i)] += 1
        times.pop(-1, None)
        moved = defaultdict(list)
        for place, n in times.items():
            lengths[place] += n * lengths[taken[0]]
            moved[n, group[place]].append(place)
        for n, old in sorted(moved, reverse=True):
            members[new] = moved[n, old]
            for place in members[new]:
                group[place] = new
            below[new], above[new] = old, above[old]
            below[above[old]], above[old] = new, new
            new += 1
        current = below[current]
    return lengths


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches have in common before they differ."""
    done, step, most = 0, 16, min(len(a), len(b))
    while done < most:
        end = min(done + step, most)
        differs = a[done:end] != b[done:end]
        if differs.any():
            return done + int(differs.argmax())
        done, step = end, 4 * step
    return most


def runs(codes: np.ndarray, min_words: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of all runs with ``min_words`` words or more."""
    found = set()
    for ordered in (codes, codes.max(initial=0) - codes):
        lengths = np.array(lyndon_lengths(ordered.tolist()), "i8")
        at = np.arange(len(codes))
        after = np.append(codes, -1)[at + lengths] == codes
        before = codes[at + lengths - 1] == np.append(-1, codes)[at]
        ends: dict[int, int] = {}
        for i in np.flatnonzero(after | before).tolist():
            period = int(lengths[i])
            if i + period <= ends.get(period, 0):
                continue
            ahead = _agreeing(codes[i:], codes[i + period :])
            back = _agreeing(codes[:i][::-1], codes[: i + period][::-1])
            ends[period] = i + period + ahead
            length = back + period + ahead
            if length >= max(min_words, 2 * period):
                found.add((i - back, length, period))
    return found


def _repeating(codes: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches (start, end) that hold all runs of at least ``2 * size`` words.

    Every word of such a run lies in a window of ``size`` words that the run has
    twice, so all other words can be left out.
    """
    n = len(codes) - size + 1
    if n < 2:
        return []
    keys = np.zeros(n, "u8")
    for i in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n].astype("u8") + np.uint64(1)
        keys ^= keys >> np.uint64(31)
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    stretch, bounds = np.zeros(n, "i8"), []
    # The second pass leaves out what repeats only in another stretch.
    for _ in range(2):
        same = equal & (stretch[order[1:]] == stretch[order[:-1]])
        starts = np.zeros(len(codes) + 1, "i8")
        for places in (order[1:][same], order[:-1][same]):
            starts[places] = 1
        covered = np.cumsum(starts - np.append(np.zeros(size, "i8"), starts[:-size])) > 0
        edges = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype("i1")))
        bounds = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        stretch = np.cumsum(np.diff(np.concatenate(([False], covered)).astype("i1")) > 0)[:n]
    return bounds


def text_runs(text: str | None, min_words: int = MIN_WORDS) -> tuple[list[dict], str]:
    """The runs of a text in order, and its words joined by blanks with only one period left of each run."""
    found, ids = WORD.findall(text or ""), {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in found), "i8", len(found))
    listed = sorted((start + s, length, p) for start, end in _repeating(codes, min_words // 2) for s, length, p in runs(codes[start:end], min_words))
    kept, place = [], 0
    for start, end in sorted((s + p, s + length) for s, length, p in listed):
        kept += found[place:start]
        place = max(place, end)
    kept += found[place:]
    return [{"start": s, "length": length, "period": p} for s, length, p in listed], " ".join(kept)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document, as ``document`` with its own columns, with its ``runs`` and the ``text`` without their repeats.

    ``runs`` lists start (a word's number from 0), length and period in words, by
    start and then period.  Of each run of ``min_words`` or more, only the first
    period stays in ``text``, whose words are joined by one blank.  A null text is an empty
    one, and repeated rows are treated alike.
    """

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>")
    def collapsed(texts: pa.Array) -> pa.Array:
        results = [text_runs(text.as_py(), min_words) for text in texts]
        return pa.StructArray.from_arrays([pa.array([r for r, _ in results], RUNS), pa.array([t for _, t in results], pa.string())], ["runs", "text"])

    rows = docs.select(F.struct("*").alias("document"), collapsed("text").alias("found"))
    return rows.select("document", "found.runs", "found.text")
