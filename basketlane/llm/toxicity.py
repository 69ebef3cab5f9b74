"""Toxicity by compression distance: which of two zstandard dictionaries makes a window shorter?

Both dictionaries share a base of common words. The ordinary one goes on with more ordinary words,
the toxic one with beginnings of words that stand out in toxic texts. A window is one word, in
two-byte characters and after a preamble that both dictionaries hold, so that a single match shows
in the compressed length. A window that the toxic dictionary shortens speaks for toxicity; how
strongly each difference in length speaks is calibrated on labelled texts that the dictionaries
didn't see, and so are the slope and threshold of the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlane.llm.frames import chosen_per_class

#: The model learns from at most this many labelled documents of each class, those with the least hashes.
DOCS_PER_CLASS = 1500
BASE_WORDS = 3000
LEVEL = 9
SIGNIFICANT = 7.0
CACHED_WORDS = 400_000

_PREAMBLE = bytes(range(128, 192))
_WORD = re.compile(r"[^\x00-\x20!-/:-@\[-`{-~]+")
_cache: dict[bytes, dict[str, float]] = {}


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _wide(text: str) -> bytes:
    return text.encode("utf-16-le", "replace")


def standing_out(toxic: Counter[str], ordinary: Counter[str]) -> list[str]:
    """Beginnings of words (4 letters and more) that are far commoner in toxic texts, strongest last.

    Counts are of texts that hold a word. Of two beginnings where one extends the other, the more
    significant stays.
    """
    starts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for into, words in zip(starts, (toxic, ordinary), strict=True):
        for word, n in words.items():
            for k in range(4, min(len(word), 12) + 1):
                into[word[:k]] += n
    all_toxic, all_ordinary = toxic.total() + 1, ordinary.total() + 1
    part = all_toxic / (all_toxic + all_ordinary)
    found = {}
    for start, n in starts[0].items():
        total = n + starts[1][start]
        z = (n - total * part) / math.sqrt(total * part * (1 - part))
        if n >= 4 and z > SIGNIFICANT:
            found[start] = z
    chosen: list[str] = []
    for start in sorted(found, key=lambda s: (-round(found[s], 1), -len(s))):
        if not any(start.startswith(c) or c.startswith(start) for c in chosen):
            chosen.append(start)
    return chosen[::-1]


@dataclass
class ToxicityModel:
    """Two dictionaries, the log-odds of each difference in length, and the score's slope and offset."""

    dictionaries: tuple[bytes, bytes]
    odds: dict[int, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = 0.0

    @staticmethod
    def learn(texts: list[str], toxic: list[int]) -> ToxicityModel:
        words = [words_of(t) for t in texts]
        holds: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for w, y in zip(words[::2], toxic[::2], strict=True):
            holds[y].update(set(w))
        marks = standing_out(holds[1], holds[0])
        common = [w for w, _ in holds[0].most_common(BASE_WORDS + len(marks))]
        base = common[:BASE_WORDS][::-1]
        pack = lambda more: _wide("".join(f" {w}" for w in base + more)) + _PREAMBLE
        model = ToxicityModel((pack(common[BASE_WORDS:]), pack(marks)))
        model._calibrate(words[1::2], np.array(toxic[1::2], int))
        return model

    def _calibrate(self, words: list[list[str]], toxic: np.ndarray) -> None:
        shorter = self.measure()
        known: dict[str, int] = {}
        seen: tuple[Counter[int], Counter[int]] = (Counter(), Counter())
        for w, y in zip(words, toxic, strict=True):
            for x in w:
                if x not in known:
                    known[x] = shorter(x)
                seen[y][known[x]] += 1
        n = [c.total() + 1 for c in seen]
        prior = [4 * k / sum(n) for k in n]
        for d in {*seen[0], *seen[1]}:
            self.odds[d] = math.log((seen[1][d] + prior[1]) / n[1] * n[0] / (seen[0][d] + prior[0]))
        x = np.array([sum(self.odds[known[v]] for v in w) for w in words]).clip(-30, 30)
        a, b = 0.5, -1.0
        for _ in range(50 if 0 < toxic.sum() < len(toxic) else 0):
            p = 1 / (1 + np.exp(-(a * x + b)))
            g = np.array([((p - toxic) * x).sum() + 0.01 * a, (p - toxic).sum() + 0.01 * b])
            q = p * (1 - p)
            h = np.array([[(q * x * x).sum() + 0.01, (q * x).sum()], [(q * x).sum(), q.sum() + 0.01]])
            a, b = np.array([a, b]) - np.linalg.solve(h, g).clip(-1, 1)
        self.slope, self.offset = float(a), float(b)

    def measure(self):
        """A function for how many bytes shorter the toxic dictionary makes a word's window."""
        sides = []
        for content in self.dictionaries:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            sides.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, **plain).compress)
        ordinary, toxic = sides

        def shorter(word: str) -> int:
            window = _PREAMBLE + _wide(f" {word} ")
            return max(-3, min(20, len(ordinary(window)) - len(toxic(window))))

        return shorter

    def score(self, texts: pa.Array) -> pa.Array:
        """The chance that each text is toxic."""
        shorter = self.measure()
        known = _cache.setdefault(self.dictionaries[1], {})
        sums = np.zeros(len(texts))
        for i, text in enumerate(texts):
            total = 0.0
            for word in words_of(text.as_py()):
                odds = known.get(word)
                if odds is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    odds = known[word] = self.odds.get(shorter(word), 0.0)
                total += odds
            sums[i] = total
        return pa.array(1 / (1 + np.exp(-(self.slope * sums.clip(-30, 30) + self.offset))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id") -> ToxicityModel:
    """A model from at most ``DOCS_PER_CLASS`` labelled texts of each class.

    Rows without a label or text don't count; every row of a chosen id does.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("class"))
    chosen = chosen_per_class(labelled, DOCS_PER_CLASS).select("id", F.col("class").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = sorted(texts.join(F.broadcast(chosen), "id").select(F.xxhash64("id"), "id", "text", "label").collect())
    return ToxicityModel.learn([r[2] for r in rows], [r[3] for r in rows])


def scored(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without evidence.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(model.score, "double")(text_col).alias("score")).select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
