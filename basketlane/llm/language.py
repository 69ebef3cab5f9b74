"""Language identification with error-correcting output codes over byte trigrams.

Each language has a codeword. One binary classifier per bit tells the languages with a 1 from those
with a 0, by the log-odds of the text's trigrams. The language whose codeword costs least wins: a
bit costs more the more surely its classifier contradicts it, and weighs more the better the
classifier did on its learning texts. One classifier's error is made good by the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlane.llm.frames import chosen_per_class
from basketlane.llm.text_arrays import text_slices

#: The classifiers learn from at most this many documents of a language, those with the least hashes.
DOCS_PER_LANGUAGE = 300
#: Two languages whose costs differ by less than this leave a text ambiguous.
CLEAR_MARGIN = 1.0
FEATURES = 1 << 16

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def trigram_slices(texts: pa.Array):
    """Per slice of texts: the feature of the trigram at each byte (``FEATURES`` for none), and offsets."""
    for data, offsets in text_slices(texts):
        b = np.concatenate([_FOLD[data], np.full(2, 32, np.uint32)])
        code = ((b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)
        for back in (1, 2):
            last = offsets[1:] - back
            code[last[last >= offsets[:-1]]] = FEATURES
        yield code, offsets


def codewords(n: int) -> np.ndarray:
    """n codewords of 0s and 1s: every way to part up to six languages, else random balanced columns."""
    if n <= 6:
        parts = np.arange(1, max(2, 2 ** (n - 1)))
        return (parts[None, :] >> np.arange(n)[:, None] & 1).astype(np.int8)
    rng = np.random.default_rng(n)
    bits = 12 * int(np.ceil(np.log2(n)))
    return np.stack([rng.permutation(n) % 2 for _ in range(bits)], axis=1).astype(np.int8)


@dataclass
class LanguageModel:
    """``weights`` has a row for each trigram feature and a column for each bit of the codewords."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @staticmethod
    def learn(texts: list[str], langs: list[str]) -> LanguageModel:
        names = sorted(set(langs))
        counts = np.zeros((len(names), FEATURES + 1))
        each = []
        of = np.array([names.index(x) for x in langs], np.int64)
        at = 0
        for code, offsets in trigram_slices(pa.array(texts, pa.string())):
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                counts[of[at]] += np.bincount(code[a:b], minlength=FEATURES + 1)
                at += 1
        counts[:, FEATURES] = 0
        share = (counts + 0.05) / (counts.sum(1, keepdims=True) + 0.05 * FEATURES)
        codes = codewords(len(names))
        weights = np.zeros((FEATURES + 1, codes.shape[1]), np.float32)
        for bit, column in enumerate(codes.T):
            if 0 < column.sum() < len(names):
                weights[:, bit] = np.log(share[column == 1].mean(0) / share[column == 0].mean(0))
        weights[FEATURES] = 0
        model = LanguageModel(names, codes, weights, np.ones(codes.shape[1]))
        each = model.margins(pa.array(texts, pa.string()))
        right = ((each > 0) == (codes[of] == 1)).mean(0) if len(of) else model.trust
        model.trust = np.log(np.clip(right, 0.55, 0.999) / (1 - np.clip(right, 0.55, 0.999))) / 3
        return model

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Mean log-odds of each bit per trigram of each text (texts x bits)."""
        out = []
        for code, offsets in trigram_slices(texts):
            sums = np.zeros((len(offsets) - 1, self.weights.shape[1]))
            filled = np.diff(offsets) > 0
            if filled.any():
                for bit in range(sums.shape[1]):
                    sums[filled, bit] = np.add.reduceat(np.take(self.weights[:, bit], code), offsets[:-1][filled])
            out.append(sums / np.maximum(np.diff(offsets), 1)[:, None])
        return np.concatenate([*out, np.zeros((0, self.weights.shape[1]))])

    def predict(self, texts: pa.Array) -> pa.Array:
        """For each text: language, score (0 to 1) and whether the two best languages are close."""
        margin = 6 * self.margins(texts)
        against = np.logaddexp(0, -margin)[:, None, :] * self.codes + np.logaddexp(0, margin)[:, None, :] * (1 - self.codes)
        cost = (against * self.trust).sum(2)
        best = cost.argmin(1) if len(cost) else np.zeros(0, int)
        ranked = np.sort(cost, 1)
        score = 1 / np.exp(ranked[:, :1] - ranked).sum(1)
        close = (ranked[:, 1] - ranked[:, 0] < CLEAR_MARGIN) if len(self.languages) > 1 else np.zeros(len(best), bool)
        lettered = np.array([bool(t.is_valid and any(map(str.isalpha, t.as_py()))) for t in texts], bool)
        langs = [self.languages[k] if ok else "und" for k, ok in zip(best, lettered, strict=True)]
        fields = [pa.array(langs, pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(close | ~lettered)]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "ambiguous"])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """A model from at most ``DOCS_PER_LANGUAGE`` texts of each non-null language; rows that share an id
    and language are chosen together."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("class"), F.col(text_col).alias("text"))
    chosen = chosen_per_class(rows.where(F.col("class").isNotNull() & F.col("text").rlike(r"\p{L}")), DOCS_PER_LANGUAGE)
    rows = rows.join(F.broadcast(chosen.dropDuplicates()), ["id", "class"]).select("text", "class").collect()
    return LanguageModel.learn([r[0] for r in rows], [r[1] for r in rows])


def identified(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous``.

    A text that is null or has no letter is ``und`` with score 0, as is every text if no language was
    learned.
    """
    if not model.languages:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    guess = F.arrow_udf(model.predict, "lang string, score double, ambiguous boolean")(text_col).alias("g")
    return docs.select(F.col(id_col).alias("doc_id"), guess).select("doc_id", F.col("g.lang").alias("lang_pred"), "g.score", "g.ambiguous")
