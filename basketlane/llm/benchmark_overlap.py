"""Passages of benchmark items inside documents, so that they can be kept out of training.

An item's windows are all stretches of ``WINDOW`` words in it, or its whole text if that is shorter. A
document is searched for all windows at once by a set join with prefix filtering:

1. A window is a set of shingles of up to ``SHINGLE`` words. One pass counts in how many documents each
   shingle occurs; a window with a shingle that occurs nowhere is settled.
2. As a window must be contained whole, its rarest shingle alone is a sufficient prefix. A second pass
   looks up the documents' shingles among these.
3. The shingle's place in the window tells where the window would start. It must fit into the text
   there, and then all of its words are compared.

Words and windows are compared by 64-bit hashes. The items' windows are broadcast, ``BLOCK_WINDOWS`` at
most: a larger benchmark is searched for in blocks, whose results are merged per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlane.llm.frames import stored
from basketlane.llm.text_arrays import mix, text_slices, word_hashes

WINDOW = 10
SHINGLE = 5
BLOCK_WINDOWS = 1_000_000

# ASCII letters and digits and all other characters beyond ASCII make up words.
APART = np.ones(256, bool)
APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_WINDOWS = "array<struct<window:long,size:int,shingles:array<long>>>"
_HITS = "n_words long, hits array<struct<start:long,stop:long>>, items array<string>"
_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


def sequence_hashes(words: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on."""
    run = np.full(len(start), size, np.uint64)
    for k in range(size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + words[start + k]
    return mix(run)


def item_windows(texts: pa.Array) -> pa.Array:
    """The windows of each text with their shingles in order."""
    out: list[list[dict]] = []
    for data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets, APART)
        for a, b in zip(first[:-1], first[1:], strict=True):
            size = min(WINDOW, int(b - a))
            part = min(SHINGLE, size)
            start = np.arange(a, b - size + 1) if size else np.zeros(0, np.int64)
            shingles = sequence_hashes(words, np.arange(a, b - part + 1), part).view(np.int64) if size else start
            named = sequence_hashes(words, start, size).view(np.int64).tolist()
            out.append([{"window": w, "size": size, "shingles": shingles[i : i + size - part + 1]} for i, w in enumerate(named)])
    window = pa.struct([("window", pa.int64()), ("size", pa.int32()), ("shingles", pa.list_(pa.int64()))])
    return pa.array(out, pa.list_(window))


class Lookup:
    """Sorted 64-bit keys, with a bit table that settles most values that aren't among them."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.seen = np.zeros(1 << 22, bool)
        self.seen[keys >> np.uint64(42)] = True

    def matches(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(i, k) for each value i that is a key, with the first place k of that key."""
        i = np.flatnonzero(self.seen[values >> np.uint64(42)])
        k = np.searchsorted(self.keys, values[i])
        hit = self.keys[np.minimum(k, len(self.keys) - 1)] == values[i] if len(self.keys) else np.zeros(len(i), bool)
        return i[hit], k[hit]


def _shingles(texts: pa.Array, sizes: list[int], lookup: Lookup) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: word hashes, the texts' first words, and (start, key) of the shingles found in ``lookup``.

    A shingle that runs on into the next text is none.
    """
    for data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets, APART)
        starts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in sizes:
            i, k = lookup.matches(sequence_hashes(words, np.arange(max(0, len(words) - size + 1)), size))
            inside = i + size <= first[np.searchsorted(first, i, "right")]
            starts.append(i[inside])
            keys.append(k[inside])
        yield words, first, np.concatenate(starts), np.concatenate(keys)


def _counted(batches: Iterator[pa.RecordBatch], lookup: Lookup, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the task each key occurs."""
    total = np.zeros(len(lookup.keys), np.int64)
    for batch in batches:
        for _, first, start, key in _shingles(batch.column(0), sizes, lookup):
            text = np.searchsorted(first, start, "right") - 1
            once = np.unique(text * len(total) + key)
            total += np.bincount(once % len(total), minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"shingle": lookup.keys[found].view(np.int64), "docs": total[found]})


class WindowIndex:
    """The windows that may occur, by their rarest shingle, and the items that each belongs to."""

    def __init__(self, rows: list) -> None:
        column = lambda name, kind: np.array([r[name] for r in rows], kind)
        token = column("shingle", np.int64).view(np.uint64)
        order = np.argsort(token, kind="stable")
        self.token = token[order]
        self.lookup = Lookup(self.token)
        self.offset, self.size = column("offset", np.int64)[order], column("size", np.int64)[order]
        self.window = column("window", np.int64).view(np.uint64)[order]
        self.items = [rows[i]["items"] for i in order]
        self.sizes = sorted({min(SHINGLE, int(s)) for s in self.size})

    def search(self, texts: pa.Array) -> pa.Array:
        """Each text's number of words, the merged stretches of words that windows cover, and their items."""
        n_words, hits, items = [np.zeros(0, np.int64)], [], []
        for words, first, at, key in _shingles(texts, self.sizes, self.lookup):
            same = np.searchsorted(self.token, self.token[key], "right") - key if len(key) else key
            entry = np.repeat(key - np.cumsum(same) + same, same) + np.arange(same.sum())
            at = np.repeat(at, same)
            text = np.searchsorted(first, at, "right") - 1
            start, stop = at - self.offset[entry], at - self.offset[entry] + self.size[entry]
            fits = (start >= first[text]) & (stop <= first[text + 1])
            start, stop, text, entry = start[fits], stop[fits], text[fits], entry[fits]
            equal = np.zeros(len(start), bool)
            for size in np.unique(self.size[entry]):
                of = np.flatnonzero(self.size[entry] == size)
                equal[of] = sequence_hashes(words, start[of], int(size)) == self.window[entry[of]]
            order = np.flatnonzero(equal)[np.argsort(start[equal], kind="stable")]
            bounds = np.searchsorted(text[order], np.arange(len(first)))
            for t, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                own = order[a:b]
                hits.append(merged(start[own] - first[t], stop[own] - first[t]))
                items.append(sorted({item for e in np.unique(entry[own]) for item in self.items[e]}))
            n_words.append(np.diff(first))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_words)), pa.array(hits, pa.list_(_SPAN)), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "hits", "items"],
        )


def merged(start: np.ndarray, stop: np.ndarray) -> list[dict]:
    """Stretches sorted by start, with those that overlap or touch made one."""
    if not len(start):
        return []
    reach = np.maximum.accumulate(stop)
    head = np.append(0, np.flatnonzero(start[1:] > reach[:-1]) + 1)
    return [{"start": a, "stop": b} for a, b in zip(start[head].tolist(), reach[np.append(head[1:] - 1, len(reach) - 1)].tolist(), strict=True)]


def _merge_blocks(hits: list) -> list:
    start, stop = np.array(sorted(hits), np.int64).reshape(-1, 2).T
    return [(h["start"], h["stop"]) for h in merged(start, stop)]


def _index(docs: DataFrame, windows: DataFrame) -> WindowIndex:
    """Looks for the windows' rarest shingles in ``docs`` (one text column)."""
    sizes = sorted(min(SHINGLE, r["size"]) for r in windows.select("size").distinct().collect())
    shingles = windows.select("window", F.size("shingles").alias("of"), F.posexplode("shingles").alias("offset", "shingle"))
    keys = shingles.select("shingle").distinct().toArrow()["shingle"].to_numpy().view(np.uint64)
    count = partial(_counted, lookup=Lookup(np.sort(keys)), sizes=sorted(set(sizes)))
    held_by = stored(docs.mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs")))
    rarest = (
        shingles.join(held_by, "shingle")
        .groupBy("window", "of")
        .agg(F.count(F.lit(1)).alias("found"), F.min(F.struct("docs", "shingle", "offset")).alias("r"))
        .where("found = of")
    )
    return WindowIndex(rarest.join(windows, "window").select("window", "size", "items", "r.shingle", "r.offset").collect())


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the stretches of words (start, stop) that windows of the benchmark's items cover, and
    ``items`` the ids of these items as text, in order. Case and punctuation don't count. Null and blank
    texts have no words: such a document has no hits, and such an item none anywhere. Items that share an
    id are one; a null id is an empty text. Each document row counts by itself, also where ids repeat.
    """
    windows = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
        F.explode(F.arrow_udf(item_windows, _WINDOWS)(item_text_col)).alias("w"),
    )
    windows = stored(
        windows.select("item", "w.*").groupBy("window", "size", "shingles").agg(F.collect_set("item").alias("items"))
    )
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = []
    for block in range(blocks):
        index = _index(docs.select(text_col), windows.where(F.pmod("window", F.lit(blocks)) == block))
        searched = F.arrow_udf(index.search, _HITS).asNondeterministic()(text_col)  # else it might run per column
        found.append(docs.select(F.col(id_col).alias("doc_id"), F.md5(text_col).alias("text"), searched.alias("f")))
    rows = reduce(DataFrame.unionByName, found).select("doc_id", "text", "f.*")
    if blocks > 1:  # equal rows have equal hits, so they are merged together and then repeated
        every = lambda c: F.flatten(F.collect_list(c))
        rows = rows.groupBy("doc_id", "text", "n_words").agg(
            F.udf(_merge_blocks, "array<struct<start:long,stop:long>>", useArrow=True)(every("hits")).alias("hits"),
            F.array_sort(F.array_distinct(every("items"))).alias("items"),
            (F.count(F.lit(1)) / blocks).cast("int").alias("copies"),
        )
        rows = rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return rows.select("doc_id", "n_words", "hits", "items")
