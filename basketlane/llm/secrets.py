"""Secrets in text: fixed patterns, and formats of credentials inferred as probabilistic automata.

The patterns (a named value, an access key, a long hexadecimal string) find spans by themselves.
The values found in a bounded sample of documents are also labelled examples: their characters
become classes, the examples a prefix tree, and states whose continuations are statistically alike
are merged into an automaton. A second automaton comes from the other long tokens of the same
documents. Any long token that holds letters and digits and fits the first far better than the
second is a secret of kind ``format``, whatever stands before it. How much better is measured on
examples kept out of the fit: at most ``FALSE_SHARE`` of the other tokens may reach the bar. They
are unlabelled and may hold credentials themselves, so as many that look most like one are left
out of the second automaton.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "format")
#: The automata learn from at most this many documents with a long credential, those with the least hashes.
SAMPLE_DOCUMENTS = 400
MERGE_CONFIDENCE = 0.05
#: The share of distinct other tokens, one at least, that may pass for credentials.
FALSE_SHARE = 0.05
LEAST_TOKEN = 16

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=@-])[A-Za-z0-9+/_.=-]{%d,}+(?![@])" % LEAST_TOKEN)
_DIGIT = re.compile(r"[0-9]")
#: For Spark: a text in which one of the patterns finds a value of LEAST_TOKEN or more characters.
_LONG_VALUE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{%d}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}""" % LEAST_TOKEN
_CLASSES = str.maketrans(
    {c: "d" for c in "0123456789"} | {chr(97 + i): "x" if i < 6 else "a" for i in range(26)} | {chr(65 + i): "X" if i < 6 else "A" for i in range(26)}
)
_END = ""

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, place of the kind, end) of every pattern match that is long enough."""
    spans = []
    small = text.lower()
    if any(name in small for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def tokens(text: str) -> list[tuple[int, int]]:
    """Long tokens with letters and digits."""
    if not _DIGIT.search(text):
        return []
    found = (m.span() for m in _TOKEN.finditer(text))
    return [(a, b) for a, b in found if _DIGIT.search(text, a, b) and not text[a:b].isdigit()]


@dataclass
class Automaton:
    """States with counted moves; ``_END`` as a character counts the strings that stop in a state."""

    moves: list[dict[str, tuple[int, int]]] = field(default_factory=lambda: [{}])

    @staticmethod
    def infer(examples: list[str]) -> Automaton:
        """Merges the states of the examples' prefix tree, from the root outwards."""
        tree = Automaton()
        for example in examples:
            state = 0
            for c in [*example.translate(_CLASSES), _END]:
                to, n = tree.moves[state].get(c, (len(tree.moves), 0))
                if to == len(tree.moves):
                    tree.moves.append({})
                tree.moves[state][c] = (to, n + 1)
                state = to
        settled = [0]
        at = 0
        while at < len(settled):
            for c, (to, _) in list(tree.moves[settled[at]].items()):
                if c == _END or to in settled:
                    continue
                same = next((s for s in settled if tree._alike(s, to)), None)
                if same is None:
                    settled.append(to)
                else:
                    tree.moves[settled[at]][c] = (same, tree.moves[settled[at]][c][1])
                    tree._fold(same, to)
            at += 1
        return tree

    def _total(self, state: int) -> int:
        return sum(n for _, n in self.moves[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Whether the shares of all moves, and of the moves after them, differ no more than chance allows."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            all_a, all_b = self._total(a), self._total(b)
            if not all_a or not all_b:
                continue
            bound = math.sqrt(0.5 * math.log(2 / MERGE_CONFIDENCE)) * (1 / math.sqrt(all_a) + 1 / math.sqrt(all_b))
            for c in {*self.moves[a], *self.moves[b]}:
                to_a, n_a = self.moves[a].get(c, (-1, 0))
                to_b, n_b = self.moves[b].get(c, (-1, 0))
                if abs(n_a / all_a - n_b / all_b) > bound:
                    return False
                if n_a and n_b and c != _END and to_a != to_b and len(pairs) < 64:
                    pairs.append((to_a, to_b))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Adds the counts of a subtree to a state and the states after it."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            for c, (to, n) in list(self.moves[tree].items()):
                known = self.moves[into].get(c)
                if known is None:
                    self.moves[into][c] = (to, n)
                else:
                    self.moves[into][c] = (known[0], known[1] + n)
                    if known[0] != to:
                        pairs.append((known[0], to))

    def fit(self, token: str) -> float:
        """Mean log-likelihood of the token's classes per character; an unseen move is rare, not impossible."""
        state, total = 0, 0.0
        for c in token.translate(_CLASSES):
            moves = self.moves[state]
            to, n = moves.get(c, (0, 0))
            total += math.log((n + 0.02) / (self._total(state) + 0.2))
            state = to
        return total / max(1, len(token))


def _false_count(n: int) -> int:
    return max(1, int(n * FALSE_SHARE))


@dataclass
class SecretFormats:
    """The automata of credentials and of other tokens, and how much better the first must fit."""

    secret: Automaton
    other: Automaton
    margin: float

    @staticmethod
    def learn(texts: list[str]) -> SecretFormats | None:
        """None if the texts hold fewer than ten long credentials."""
        secret, other = [], []
        for text in texts:
            spans = pattern_spans(text)
            secret += [_ASSIGN.match(text, a)[2] if KINDS[k] == "assign" else text[a:b] for a, k, b in spans]
            other += [text[a:b] for a, b in tokens(text) if not any(a < end and start < b for start, _, end in spans)]
        secret = [s for s in secret if len(s) >= LEAST_TOKEN]
        if len(secret) < 10:
            return None
        formats = SecretFormats._fitted(secret, other)
        own, others = SecretFormats._unseen_gains(secret, other)
        passed = _false_count(len(others))
        bar = others[-1 - passed] + 0.1 if len(others) > passed else 0.0
        formats.margin = max(own[len(own) // 10], bar, 0.5)
        return formats

    @staticmethod
    def _fitted(secret: list[str], other: list[str]) -> SecretFormats:
        """Both automata, the second without the tokens that the first fits best."""
        likely = Automaton.infer(secret)
        ranked = sorted(dict.fromkeys(other), key=likely.fit)
        doubtful = set(ranked[len(ranked) - _false_count(len(ranked)) :]) if ranked else set()
        return SecretFormats(likely, Automaton.infer([t for t in other if t not in doubtful]), 0.0)

    @staticmethod
    def _unseen_gains(secret: list[str], other: list[str]) -> tuple[list[float], list[float]]:
        """The sorted gains of distinct credentials and other tokens, each by the automata of the other half."""
        kinds = [list(dict.fromkeys(secret)), list(dict.fromkeys(other))]
        gains: tuple[list[float], list[float]] = ([], [])
        for half in (0, 1):
            fitted = SecretFormats._fitted(*(k[half::2] for k in kinds))
            for found, k in zip(gains, kinds, strict=True):
                found += map(fitted.gain, k[1 - half :: 2])
        return sorted(gains[0]), sorted(gains[1])

    def gain(self, token: str) -> float:
        return self.secret.fit(token) - self.other.fit(token)


def secret_spans(text: str | None, formats: SecretFormats | None) -> list[Span]:
    """All spans by start and kind; tokens that a pattern already covers aren't scored."""
    if not text:
        return []
    spans = pattern_spans(text)
    if formats:
        free = [(a, b) for a, b in tokens(text) if not any(a < end and start < b for start, _, end in spans)]
        spans = spans + [(a, 3, b) for a, b in free if formats.gain(text[a:b]) >= formats.margin]
    return sorted(spans)


def learn_formats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> SecretFormats | None:
    """The formats in a sample of at most ``SAMPLE_DOCUMENTS`` documents that hold a long credential."""
    chosen = docs.where(F.col(text_col).rlike(_LONG_VALUE)).select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_DOCUMENTS)
    rows = docs.join(F.broadcast(chosen.distinct()), id_col, "left_semi").select(id_col, text_col).collect()
    return SecretFormats.learn([r[1] for r in sorted(rows) if r[1]])


def found_secrets(docs: DataFrame, formats: SecretFormats | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``, ``spans``, ``n_format``.

    Spans are ``kind:start:end`` in code points, end exclusive, joined by commas; ``base_sha256``
    digests those of the patterns. Null and empty texts have none.
    """

    def spans(texts: pa.Array) -> pa.Array:
        found = (secret_spans(t.as_py(), formats) for t in texts)
        return pa.array([",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in s) for s in found], pa.string())

    listed = docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(spans, "string")(text_col).alias("spans"))
    each = F.split("spans", ",")
    count = lambda kind: F.size(F.filter(each, lambda s: s.startswith(f"{kind}:"))).cast("long")
    base = F.array_join(F.filter(each, lambda s: ~s.startswith("format:")), ",")
    return listed.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(base, 256).alias("base_sha256"),
        "spans",
        count("format").alias("n_format"),
    )
