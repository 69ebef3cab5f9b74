"""Passages that repeat across or within documents, found by content-defined chunking.

A gear hash rolls over the bytes of a text: each step shifts the hash by two bits and adds the value
of the next byte, so it depends on the last 16 bytes only. A chunk may end where the hash has
``CUT_BITS`` zero bits at the top, unless another such place lies less than ``LEAST_BYTES`` before.
Both rules look at nearby bytes alone, so an insertion changes the chunks around it and no others.
Chunks are matched by digest. Neighbouring repeated chunks form a stretch; one of fewer than
``LEAST_WORDS`` words is dropped as chance, unless it has ``LEAST_CHARS`` characters: some scripts
don't part words. A common passage of 50 words loses the part of a chunk
at either end and stays above that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlane.llm.text_arrays import SPACE, span_hashes, text_slices

CUT_BITS = 4
LEAST_BYTES = 16
LEAST_WORDS = 12
LEAST_CHARS = 60

_GEAR = np.random.default_rng(6).integers(0, 2**32, 256, dtype=np.uint32)
_CHUNKS = "array<struct<digest: long, start: int, stop: int, words: int, again: boolean>>"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 32-bit gear hash after each byte: sums over 1, 2, 4, 8 and 16 bytes, each from the last."""
    h = _GEAR[data]
    for reach in (1, 2, 4, 8):
        longer = h.copy()
        longer[reach:] += h[:-reach] << np.uint32(2 * reach)
        h = longer
    return h


def chunks(texts: pa.Array) -> pa.Array:
    """Each text's chunks in order: digest, span in code points, number of white space characters, and
    whether the text has the same chunk before."""
    parts: list[list[np.ndarray]] = [[], [], [], [], []]
    sizes = [np.zeros(1, np.int64)]
    for data, offsets in text_slices(texts):
        first_byte = np.append((data & 0xC0) != 0x80, True)
        cut = np.flatnonzero((gear_hashes(data) >> np.uint32(32 - CUT_BITS) == 0) & first_byte[1:]) + 1
        cut = cut[np.diff(cut, prepend=-LEAST_BYTES) >= LEAST_BYTES]
        edges = np.union1d(cut, offsets)
        start, stop = edges[:-1], edges[1:]
        letters = np.concatenate([[0], np.cumsum(first_byte[:-1])])
        gaps = np.concatenate([[0], np.cumsum(SPACE[data])])
        text = np.searchsorted(offsets, start, "right") - 1
        before = letters[offsets[text]]
        digest = span_hashes(data, start, stop).view(np.int64)
        alike = np.lexsort((digest, text))
        again = np.zeros(len(digest), bool)
        again[alike[1:]] = (np.diff(digest[alike]) == 0) & (np.diff(text[alike]) == 0)
        parts[0].append(digest)
        parts[1].append(letters[start] - before)
        parts[2].append(letters[stop] - before)
        parts[3].append(gaps[stop] - gaps[start])
        parts[4].append(again)
        sizes.append(np.bincount(text, minlength=len(offsets) - 1))
    join = lambda arrays, kind: pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)]).astype(kind))
    fields = [join(parts[0], np.int64), *(join(p, np.int32) for p in parts[1:4]), join(parts[4], bool)]
    rows = pa.StructArray.from_arrays(fields, ["digest", "start", "stop", "words", "again"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), rows)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each passage that also stands elsewhere: ``doc_id``, ``start``, ``stop``, ``n_words``,
    ``first_doc_id`` and ``kept``.

    ``start`` and ``stop`` count code points (end exclusive), ``n_words`` is approximate.
    ``kept`` is true in the first place of the first document, and false where the passage can be cut
    out: a repeated stretch is split where that changes, so cutting leaves one copy of everything.
    ``first_doc_id`` is the smallest id that holds a part of the passage. Null or empty texts have no
    passages. Documents without repeated passages have no row. The case of A-Z is ignored. A null id
    takes no part.
    """
    split = F.explode(F.arrow_udf(chunks, _CHUNKS)(text_col)).alias("c")
    chunk = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), split).select("doc_id", "c.*")
    repeated = (
        chunk.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"), F.max("again").alias("twice"))
        .where("first_doc_id < last_doc_id or twice")
        .select("digest", "first_doc_id")
    )
    order = Window.partitionBy("doc_id").orderBy("start", "stop")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.lag("stop").over(order) != F.col("start"), F.lit(True))
    turned = F.col("apart") | (F.lag("kept").over(order) != F.col("kept"))
    stretch = Window.partitionBy("doc_id", "stretch")
    return (
        chunk.join(repeated, "digest")
        .withColumn("kept", (F.col("first_doc_id") == F.col("doc_id")) & ~F.col("again"))
        .withColumn("apart", apart)
        .withColumn("turned", turned)
        .withColumn("stretch", F.count_if("apart").over(so_far))
        .withColumn("passage", F.count_if("turned").over(so_far))
        .groupBy("doc_id", "stretch", "passage", "kept")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.sum("words").alias("n_words"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .withColumn("stretch_words", F.sum("n_words").over(stretch))
        .withColumn("stretch_chars", F.sum(F.col("stop") - F.col("start")).over(stretch))
        .where((F.col("stretch_words") >= LEAST_WORDS) | (F.col("stretch_chars") >= LEAST_CHARS))
        .select("doc_id", "start", "stop", "n_words", "first_doc_id", "kept")
    )
