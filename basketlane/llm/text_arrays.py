"""Words and word shingles of many texts at once, as numpy arrays over an Arrow string column.

Words are runs of characters other than ASCII white space, with A-Z in lower case. Texts are
handled in slices of about 256 KB, so memory follows the slice (or one very long text), not
the Arrow batch. Words are named by 64-bit hashes: a polynomial over random byte values, mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive texts as (UTF-8 bytes, offsets of the texts in them); a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, values = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(texts))
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def _power(name: str, base: int, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def span_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash for each byte span [start, stop) of ``data``, ignoring the case of A-Z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power("up", _STEP, len(data)), out=sums[1:])
    back = _power("down", pow(_STEP, -1, 2**64), len(data) + 1)
    return mix((sums[stop] - sums[start]) * back[start] + (stop - start).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text (and the end) the index of its first word.

    ``apart`` tells for each byte value whether it parts words.
    """
    space = apart[data]
    begin = ~space
    last = ~space
    begin[1:] &= space[:-1]
    last[:-1] &= space[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begin[filled] = ~space[filled]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends] = ~space[ends]
    start = np.flatnonzero(begin)
    return span_hashes(data, start, np.flatnonzero(last) + 1), np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice, the texts' sets of distinct ``size``-word shingles: (sorted hashes, offsets).

    A text with fewer words has one element, its whole word sequence; one without words has none.
    """
    for data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        count = np.diff(first)
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        run = np.zeros(len(words), np.uint64)
        for k in range(size):
            run = run * np.uint64(_STEP) + padded[k : k + len(words)]
        keep = np.arange(len(words)) + size <= np.repeat(first[1:], count)
        for t in np.flatnonzero((count > 0) & (count < size)):
            whole = int(count[t])
            for w in words[first[t] : first[t + 1]].tolist():
                whole = (whole * _STEP + w) % 2**64
            run[first[t]] = whole
            keep[first[t]] = True
        values = mix(run[keep])
        at = np.concatenate([[0], np.cumsum(np.maximum(count - size + 1, np.minimum(count, 1)))])
        for a, b in zip(at[:-1], at[1:], strict=True):
            values[a:b].sort()
        new = np.ones(len(values), bool)
        new[1:] = values[1:] != values[:-1]
        new[at[:-1][at[:-1] < len(values)]] = True
        kept = np.concatenate([[0], np.cumsum(new)])
        yield values[new], kept[at]
