"""SentencePiece encoding and decoding over Spark columns, with one pass over the words' shared prefixes.

A text's spaces become marks, and each mark starts a word. No piece holds a mark after another
character, so words are encoded apart, and each distinct word of a batch once. They are sorted,
which lays them out as a depth-first walk through their trie: a word takes over the forward table
of the prefix that it shares with the one before and fills in only the rest.

The vocabulary is merge-based, so the forward table holds for each prefix the one last piece that
merging would leave there instead of a best sum of scores: the piece must stand unmerged beside the
last piece of the prefix before it. The pieces are those of the merge order, not an approximation.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
CACHED_WORDS = 100_000
CACHED_PAIRS = 200_000
GROUP_TEXTS = 200

_WORD = re.compile(f"{MARK}+[^{MARK}]*")
_tables: dict[str, Tables] = {}


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with ids and merge scores, and the ids of the 256 single bytes."""

    name: str
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]

    @staticmethod
    def load(path: str | None = None) -> Vocabulary:
        """Reads a merge-based model file; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
        from sentencepiece import SentencePieceProcessor

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in ids):
            raise ValueError("a piece holds a space after another character, so words can't be encoded apart")
        scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        return Vocabulary(path, ids, scores, tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)))

    @cached_property
    def surfaces(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        plain = {i: p.replace(MARK, " ").encode() for p, i in self.ids.items()}
        return plain | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    def merged(self, text: str) -> list[str]:
        """The pieces that are left when the best-scored pair is merged until none can be, leftmost first."""
        parts = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else len(parts)
            if right < len(parts):
                score = self.scores.get(pair := parts[left] + parts[right])
                if score is not None:
                    heapq.heappush(queue, (-score, left, pair))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if parts[left] and right < len(parts) and parts[left] + parts[right] == pair:
                parts[left], parts[right] = pair, ""
                after[left] = after[right]
                if after[right] < len(parts):
                    before[after[right]] = left
                offer(before[left])
                offer(left)
        return [p for p in parts if p]

    def ids_of(self, pieces: list[str]) -> bytes:
        """Piece ids as packed 32-bit integers; characters without a piece as their bytes."""
        out = array("i")
        for p in pieces:
            i = self.ids.get(p)
            out.extend((i,) if i is not None else (self.byte_ids[b] for b in p.encode()))
        return out.tobytes()

    def encode_words(self, words: list[str], tables: Tables) -> dict[str, bytes]:
        """Packed ids for each of the sorted words.

        For each prefix of the current word, ``last`` has its last piece, where that starts, and which
        pieces are known to stay unmerged after it. The candidates for the next entry are read
        backwards from the prefix's end.
        """
        out = {}
        last: list[tuple[int, int, dict[int, bool]]] = [(-1, 0, tables.stands.setdefault(-1, {}))]
        previous = ""
        endings, stands, apart = tables.endings, tables.stands, tables.apart
        for word in words:
            if word[1:2] == MARK:  # runs of spaces have pieces of equal score, where the order of merges matters
                out[word] = self.ids_of(self.merged(word))
                continue
            shared = 0
            for a, b in zip(previous, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared, len(word)):
                start, longer = end, endings
                while start >= 0:
                    found = longer.get(word[start])
                    if found is None:
                        start = -1
                        break
                    piece, longer = found
                    if piece >= 0:
                        before = last[start]
                        ok = before[2].get(piece)
                        if ok is None:
                            ok = before[2][piece] = apart(before[0], piece)
                        if ok:
                            break
                    start -= 1
                if start < 0:
                    piece, start = -1 - ord(word[end]), end
                last.append((piece, start, stands.get(piece) or stands.setdefault(piece, {})))
            previous = word
            ids, end = [], len(word)
            while end:
                piece, end, _ = last[end]
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids.extend(self.byte_ids[b] for b in reversed(chr(-1 - piece).encode()))
            ids.reverse()
            out[word] = array("i", ids).tobytes()
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        """The piece ids of each text. A mark that stands in the text itself is encoded as bytes."""
        tables = _tables.get(self.name) or _tables.setdefault(self.name, Tables(self))
        known = tables.words
        literal = np.array([self.byte_ids[b] for b in MARK.encode()], np.int32).tobytes()
        packed: list[bytes | None] = []
        for at in range(0, len(texts), GROUP_TEXTS):
            split = []
            for text in texts[at : at + GROUP_TEXTS].to_pylist():
                parts = (text or "").split(MARK)
                parts[0] = MARK + parts[0] if text else ""
                split.append(None if text is None else [_words(p) for p in parts])
            new = {w for text in split if text for part in text for w in part}.difference(known)
            if len(known) + len(new) > CACHED_WORDS:
                new = {w for text in split if text for part in text for w in part}
                known.clear()
            if sum(map(len, tables.stands.values())) > CACHED_PAIRS:
                tables.stands.clear()
            known |= self.encode_words(sorted(new), tables)
            packed += [None if t is None else literal.join(b"".join(map(known.__getitem__, part)) for part in t) for t in split]
        sizes = [0 if p is None else len(p) // 4 for p in packed]
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        values = pa.array(np.frombuffer(b"".join(p for p in packed if p), np.int32))
        return pa.ListArray.from_arrays(ends, values, mask=pa.array([p is None for p in packed], pa.bool_()))

    def decode(self, pieces: pa.Array) -> pa.Array:
        """The text that each list of ids stands for, without the space before the first word."""
        surface = self.surfaces.__getitem__
        texts = (None if ids is None else b"".join(map(surface, ids)).decode("utf-8", "replace") for ids in map(_listed, pieces))
        return pa.array([t if t is None else t.removeprefix(" ") for t in texts], pa.string())

    def encode_and_check(self, texts: pa.Array) -> pa.Array:
        """The piece ids of each text, and whether they decode to the same text."""
        pieces = self.encode(texts)
        same = pc.equal(self.decode(pieces), texts.cast(pa.string())).fill_null(True)
        return pa.StructArray.from_arrays([pieces, same], ["pieces", "restored"])

    def forget(self) -> None:
        """Frees known words, so that a worker waiting for its next task holds the vocabulary's tables alone."""
        tables = _tables.get(self.name)
        if tables:
            tables.words.clear()
            tables.stands.clear()
        pa.default_memory_pool().release_unused()


class Tables:
    """What a Python worker keeps for one vocabulary: a trie of the pieces read backwards, how
    each was merged, and the results of the batch at hand.

    A piece's right edge is itself, its right half, that one's right half and so on; likewise the
    left edge. Each part of an edge lives from the merge that makes it to the one that uses it up,
    where merges happen in the order of their scores.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.words: dict[str, bytes] = {}
        self.stands: dict[int, dict[int, bool]] = {}
        self.endings: dict[str, tuple[int, dict]] = {}
        self.rank = {p: -s for p, s in vocabulary.scores.items()}
        self.text = {i: p for p, i in vocabulary.ids.items()}
        for piece, i in vocabulary.ids.items():
            node = self.endings
            for char in piece[:0:-1]:
                node = node.setdefault(char, (-1, {}))[1]
            node[piece[0]] = (i, node.get(piece[0], (-1, {}))[1])
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.made: dict[str, float] = {}
        for piece in sorted(vocabulary.ids, key=len):
            self._split(piece)

    def _split(self, piece: str) -> None:
        """Finds the two pieces whose merge gives ``piece``: the halves that stand apart until then."""
        self.halves[piece], self.made[piece] = None, 0.0
        if len(piece) == 1:
            return
        self.made[piece] = float("inf")
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in self.made and right in self.made:
                at = max(self.rank[piece], self.made[left], self.made[right])
                if at < float("inf") and not self._joins(left, right, at):
                    self.halves[piece], self.made[piece] = (left, right), at
                    return

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """(part, made at, used up at) along one edge of a piece."""
        out, until = [], float("inf")
        while True:
            out.append((piece, self.made[piece], until))
            halves = self.halves[piece]
            if halves is None:
                return out
            until = self.made[piece]
            piece = halves[side]

    def _joins(self, left: str, right: str, before: float = float("inf")) -> bool:
        """Whether a merge across the border of two neighbours happens earlier than ``before``."""
        starts = self._edge(right, 0)
        for x, x_from, x_to in self._edge(left, 1):
            for y, y_from, y_to in starts:
                rank = self.rank.get(x + y)
                if rank is not None:
                    at = max(rank, x_from, y_from)
                    if at < before and at < x_to and at <= y_to:
                        return True
        return False

    def apart(self, left: int, right: int) -> bool:
        """Whether piece ``right`` is whole, and stays unmerged after ``left`` (negative: no piece)."""
        text = self.text[right]
        return self.made[text] < float("inf") and (left < 0 or not self._joins(self.text[left], text))


def _words(part: str) -> list[str]:
    marked = part.replace(" ", MARK)
    first = marked.find(MARK)
    lead = [marked[: first if first >= 0 else len(marked)]] if first else []
    return [w for w in lead if w] + _WORD.findall(marked)


def _listed(ids: pa.ListScalar) -> list[int] | None:
    return ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else None


def _per_task(vocabulary: Vocabulary, convert: Callable[[pa.Array], pa.Array]) -> Callable:
    """``convert`` over all batches of a task, with known words kept from one to the next."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            yield from map(convert, batches)
        finally:
            vocabulary.forget()

    return run


def encoded(text: str | Column, vocabulary: Vocabulary) -> Column:
    """The piece ids of a text column; a null text has null ids, an empty one none."""
    return F.arrow_udf(_per_task(vocabulary, vocabulary.encode), "array<int>")(text)


def decoded(pieces: str | Column, vocabulary: Vocabulary) -> Column:
    """The texts of a column of piece ids. It gives back every encoded text exactly."""
    return F.arrow_udf(vocabulary.decode, "string")(pieces)


def encoded_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``pieces``, ``n_pieces`` and ``restored`` (decoding gave the text back)."""
    task = _per_task(vocabulary, vocabulary.encode_and_check)
    once = F.arrow_udf(task, "pieces array<int>, restored boolean").asNondeterministic()  # else it might run per column
    rows = docs.select(F.col(id_col).alias("doc_id"), once(text_col).alias("e"))
    return rows.select("doc_id", "e.pieces", F.coalesce(F.size("e.pieces"), F.lit(0)).alias("n_pieces"), "e.restored")
