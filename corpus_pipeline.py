"""From raw documents to training tokens: quality, near-duplicates, personal data, mixing, pieces.

Each stage takes (spark, docs, folder) and works on all documents that the stage before it kept.
``run`` writes each stage's result to the shared folder and reads it back, so a lost executor costs
part of one stage.

Null and empty texts count as texts of no words, which the quality rules reject. Stages take what the one
before left, which may be nothing. Of rows that repeat an id with near-duplicate texts one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlane.llm import mixing, near_dedup, personal_data, pieces, quality
from basketlane.llm.frames import in_small_batches
from basketlane.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.good_documents(in_small_batches(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_dedup.without_near_duplicates(in_small_batches(docs))


def masked_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the text."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that small sources weigh more, and shuffles them."""
    return mixing.mixed(docs).drop("mix_copy")


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts as SentencePiece ids and checks that they decode to the same texts."""
    return pieces.encoded_documents(in_small_batches(docs), pieces.Vocabulary.load())


STAGES = [
    ("quality_rules", good_quality),
    ("near_dedup", one_of_each_group),
    ("personal_data", masked_personal_data),
    ("source_mixing", mixed),
    ("piece_encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the encoded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
