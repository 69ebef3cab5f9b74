"""One function per job over the text tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlane.llm import benchmark_overlap, language, mixing, near_dedup, neighbours, passage_dedup, pieces, quality, secrets, toxicity
from basketlane.llm import personal_data as personal


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """The part, from 0, that a document falls into by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    return personal.personal_data(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be toxic; a fifth of the labelled documents is held out from learning."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(_fold(5) != 0))
    return toxicity.scored(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that decoding gives the text back."""
    return pieces.encoded_documents(table(spark, folder, "documents"), pieces.Vocabulary.load())


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind and all spans."""
    docs = table(spark, folder, "documents")
    return secrets.found_secrets(docs, secrets.learn_formats(docs))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, searched in all."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that stands in more than one place."""
    return passage_dedup.repeated_passages(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, shuffled."""
    return mixing.mixed(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    return quality.judged_documents(table(spark, folder, "documents"))


def language_guesses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    model = language.learn_languages(docs.where(_fold(3) != 1))
    return language.identified(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it is the one to keep."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark's items, and in how many of them."""
    found = benchmark_overlap.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
