"""Quality rules for documents, judged together with the host that they come from.

Hard rules reject a document by itself: too few words, or too many words in repeated three-word
windows. Soft rules (symbols, repeated lines) also fail for honest pages, so they reject only
where the host fails more often than documents do in general. A host's failure rate is shrunk towards
that common rate by a beta prior fitted to the hosts' rates, so a host with few documents isn't judged by
chance, and where the rates differ no more than by chance, no host is worse than another.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlane.llm.frames import sized, stored

LEAST_WORDS = 50
REPEAT_PERCENT = 50
SYMBOLS_PER_100_WORDS = 10
REPEATED_LINES_PER_100_WORDS = 2

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated three-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()  # bytes split on ASCII white space only
    seen = Counter(line for line in text.split("\n") if line.strip(WHITE_SPACE))
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    repeated = end = 0
    if len(times) < len(windows):
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(end, i)
                end = i + 3
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        seen.total() - len(seen),
        repeated,
    )


def measure_texts(texts: pa.Array) -> pa.Array:
    names = [f.split()[0] for f in _MEASURES.split(", ")]
    columns = list(zip(*(text_measures(t.as_py()) for t in texts), strict=True)) or [[]] * len(names)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def host_verdicts(judged: DataFrame) -> DataFrame:
    """(host, rate, doubtful) from rows with ``host`` and ``failed``.

    ``rate`` is the share of failed documents after shrinking. The prior's mean and strength are the
    moments of the hosts' rates. A host is doubtful if its rate is above the mean.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    moments = hosts.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    true_spread = F.col("spread") - chance * F.col("noise")
    strength = F.when(true_spread > 0, F.greatest(chance / true_spread - 1, F.lit(1.0)))
    prior = moments.select("mean", strength.alias("strength"))
    shrunk = (F.col("bad") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    rated = hosts.join(F.broadcast(prior)).withColumn("rate", F.coalesce(shrunk, "mean"))
    return rated.select("host", "rate", (F.col("rate") > F.col("mean")).alias("doubtful"))


def _measured(docs: DataFrame, text_col: str, host_col: str, *keep: Column) -> DataFrame:
    """``keep``, the host, the measures and what the rules say of each document."""
    measures = F.arrow_udf(measure_texts, _MEASURES)(text_col).alias("m")
    hard = (F.col("m.n_words") < LEAST_WORDS) | (100 * F.col("m.n_repeat_words") > REPEAT_PERCENT * F.col("m.n_words"))
    soft = (100 * F.col("m.n_symbols") > SYMBOLS_PER_100_WORDS * F.col("m.n_words")) | (
        100 * F.col("m.n_dup_lines") > REPEATED_LINES_PER_100_WORDS * F.col("m.n_words")
    )
    rows = docs.select(*keep, F.col(host_col).alias("host"), measures)
    return rows.withColumn("base_failed", hard).withColumn("soft_failed", soft)


def _with_verdict(judged: DataFrame, measured: DataFrame) -> DataFrame:
    """Adds ``kept`` to ``judged`` by the verdicts on the hosts in ``measured``."""
    verdict = host_verdicts(measured.select("host", (F.col("base_failed") | F.col("soft_failed")).alias("failed")))
    verdict = sized(stored(verdict.withColumnRenamed("host", "of")))
    kept = ~F.col("base_failed") & ~(F.col("soft_failed") & F.col("doubtful"))
    return judged.join(verdict, F.col("host").eqNullSafe(F.col("of"))).withColumn("kept", kept)


def judged_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, the five measures, ``base_failed``, ``soft_failed`` and ``kept``.

    Null and empty texts have no words and fail. Documents without a host share one host. Rows that
    repeat an id are judged one by one.
    """
    judged = stored(_measured(docs, text_col, host_col, F.col(id_col).alias("doc_id")))
    return _with_verdict(judged, judged).select("doc_id", "m.*", "base_failed", "soft_failed", "kept")


def good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that the rules keep, with all their columns.

    The texts are measured twice, for the hosts and for the result, so that no text is shuffled.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    judged = _with_verdict(_measured(docs, text_col, host_col, row), _measured(docs, text_col, host_col))
    return judged.where("kept").select("row.*")
