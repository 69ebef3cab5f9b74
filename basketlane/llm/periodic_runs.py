"""Periodic runs of words inside a text: stretches that repeat a shorter piece three times or more.

The texts of a slice are laid end to end as word numbers, parted by numbers that occur once. Then:

1. Recompression makes a run-length grammar: each round replaces blocks of one symbol and then pairs
   of neighbours by new symbols. Which pairs merge depends on the symbols alone, so equal stretches
   get equal symbols, apart from a few at their ends.
2. For each period a grid of places is tested. A run is so long that two places next to each other on
   the grid lie in it, and there the words equal those one period on. All periods together have about
   n log n places.
3. The grammar tells how far such a match reaches to both sides: from each place it compares the
   largest symbols that start (or end) there, so a long match takes few steps.

Symbols are named by 64-bit hashes of what they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlane.llm.text_arrays import mix

LEAST_WORDS = 24
LEAST_PERIODS = 3
SLICE_WORDS = 50_000
PLACES_AT_ONCE = 200_000

_FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """The symbols of each round, all rounds in one table sorted by round and start."""

    def __init__(self, words: np.ndarray) -> None:
        self.width = len(words) + 1
        symbol, begin = mix(words.astype(np.uint64) + np.uint64(1)), np.arange(len(words))
        rounds = []
        while True:
            size = np.diff(np.append(begin, len(words)))
            head = np.append(0, np.flatnonzero(symbol[1:] != symbol[:-1]) + 1)
            count = np.diff(np.append(head, len(symbol)))
            place = np.arange(len(symbol)) - np.repeat(head, count)
            ahead = np.repeat(count, count) - place
            rounds.append((begin + len(rounds) * self.width, symbol, size, ahead, place + 1))
            if len(symbol) <= 2:
                break
            block = mix(symbol[head] * np.uint64(0x9E3779B97F4A7C15) + count.astype(np.uint64))
            symbol, begin = np.where(count > 1, block, symbol[head]), begin[head]
            side = mix(symbol + np.uint64(len(rounds))) >> np.uint64(63)
            first = np.flatnonzero(side[:-1] > side[1:])
            symbol[first] = mix(symbol[first] * np.uint64(0xC2B2AE3D27D4EB4F) + mix(symbol[first + 1]))
            symbol, begin = np.delete(symbol, first + 1), np.delete(begin, first + 1)
        self.top = len(rounds) - 1
        self.key, self.symbol, self.size, ahead, behind = (np.concatenate(c) for c in zip(*rounds, strict=True))
        self.repeats = {1: ahead, -1: behind}

    def common(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many words from places ``a`` and ``b`` on (``way`` 1), or before them (-1), are equal.

        A match moves on by its symbol, or by as many equal symbols in a row as both sides have, and
        then tries a round higher; a mismatch goes a round lower, and ends below the words.
        """
        total = np.zeros(len(a), np.int64)
        live, level = np.arange(len(a)), np.zeros(len(a), np.int64)
        while len(live):
            key_a = level * self.width + a[live] + way * total[live]
            key_b = level * self.width + b[live] + way * total[live]
            at_a, at_b = np.searchsorted(self.key, key_a), np.searchsorted(self.key, key_b)
            last = len(self.key) - 1
            aligned = (self.key[np.minimum(at_a, last)] == key_a) & (self.key[np.minimum(at_b, last)] == key_b)
            if way < 0:
                at_a, at_b = at_a - 1, at_b - 1
            at_a, at_b = np.minimum(at_a, last), np.minimum(at_b, last)
            same = aligned & (self.symbol[at_a] == self.symbol[at_b])
            repeats = np.minimum(self.repeats[way][at_a], self.repeats[way][at_b])
            total[live] += np.where(same, repeats * self.size[at_a], 0)
            level = np.where(same, np.minimum(level + 1, self.top), level - 1)
            live, level = live[level >= 0], level[level >= 0]
        return total


def grid_matches(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods) where two neighbours on a period's grid equal the words one period on.

    Small periods are tested one by one over all places. For larger ones there are few places each, so
    the same step of the grid is tested for all periods at once. ``longest`` is the longest text.
    """
    n, most = len(words), longest // LEAST_PERIODS
    split = max(LEAST_WORDS // LEAST_PERIODS, int(n**0.5))
    for period in range(1, min(split, most) + 1):
        step = max(period, (LEAST_WORDS - period) // 2)
        same = words[: n - period : step] == words[period::step]
        place = np.flatnonzero(same[:-1] & same[1:]) * step
        yield place, np.full(len(place), period)
    for k in range(1, n // (split + 1) - 1):
        period = np.arange(split + 1, min(most, (n - 1) // (k + 2)) + 1)
        if not len(period):
            break
        here, next_, third = (words[m * (split + 1) :: m][: len(period)] for m in (k, k + 1, k + 2))
        period = period[(here == next_) & (next_ == third)]
        yield k * period, period


def runs_of(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows (start, length, period) by start and period.

    ``words`` begins and ends with numbers that occur once.
    """
    found = [f for f in grid_matches(words, longest) if len(f[0])]
    if not found:
        return np.zeros((0, 3), np.int64)
    place, period = (np.concatenate(c) for c in zip(*found, strict=True))
    near = words[place + 1] == words[place + 1 + period]
    place, period = place[near], period[near]
    grammar = Grammar(words) if len(place) else None
    runs = [np.zeros((0, 3), np.int64)]
    for at in range(0, len(place), PLACES_AT_ONCE):
        a, q = place[at : at + PLACES_AT_ONCE], period[at : at + PLACES_AT_ONCE]
        before = grammar.common(a, a + q, -1)
        length = before + grammar.common(a, a + q, 1) + q
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        runs.append(np.unique(np.column_stack([a - before, length, q])[long], axis=0))
    every = np.unique(np.concatenate(runs), axis=0)
    least = np.ones(len(every), bool)  # a run also repeats with multiples of its period
    least[1:] = (every[1:, :2] != every[:-1, :2]).any(axis=1)
    every = every[least]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, about ``SLICE_WORDS`` at a time."""
    part, n = [], 0
    for text in texts:
        part.append((text.as_py() or "").encode().split())  # bytes split on ASCII white space only
        n += len(part[-1])
        if n >= SLICE_WORDS:
            yield part
            part, n = [], 0
    yield part


def find_runs(texts: pa.Array) -> pa.Array:
    """The runs of each text, and its words without the repeats, joined by one space."""
    runs, collapsed = [], []
    for part in _slices(texts):
        number: dict[bytes, int] = {}
        ids, starts = [-1], []
        for k, words in enumerate(part):
            starts.append(len(ids))
            ids += [number.setdefault(w, len(number)) for w in words]
            ids.append(-2 - k)
        found = runs_of(np.array(ids, np.int64), max(map(len, part), default=0))
        ends = np.searchsorted(found[:, 0], [*starts, len(ids)])
        for words, start, a, b in zip(part, starts, ends[:-1], ends[1:], strict=True):
            own = found[a:b] - [start, 0, 0]
            runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own.tolist()])
            if len(own):
                kept = np.ones(len(words), bool)
                for first, length, period in own.tolist():
                    kept[first + period : first + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            collapsed.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays([pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.string())], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` by start and period, and ``collapsed``.

    A run is a stretch of at least 24 words and three periods in which each word equals the one a
    period before; no word next to it continues it, and no shorter period fits. ``collapsed`` is the
    text with only the first period of each run, words joined by one space. A null or blank text has no
    runs and an empty ``collapsed``. Each row counts by itself, also where ids repeat or are null.
    """
    found = F.arrow_udf(find_runs, _FOUND).asNondeterministic()(text_col)  # else it might run per column
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("f")).select("doc_id", "f.runs", "f.collapsed")


def run_summary(runs: Column, collapsed: Column) -> list[Column]:
    """Columns that sum up a document's runs: their number, the one with most periods, and digests."""
    order = lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("n"))
    best = F.array_max(F.transform(runs, order))
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    return [
        F.size(runs).cast("long").alias("n_runs"),
        (-best["s"]).alias("start"),
        best["n"].alias("length"),
        (-best["p"]).alias("period"),
        F.floor(1000 * best["n"] / -best["p"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(runs, line), ""), 256).alias("runs_sha256"),
        F.sha2(collapsed, 256).alias("collapsed_sha256"),
    ]
