"""Turn raw documents into token ids for training, stage by stage.

Each stage takes what the one before kept, as a written table, so a run can be resumed and inspected
between stages.  ``run(spark, folder)`` applies all of them to the folder's ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklens.llm import decontaminate, identifiers, near_duplicates, pieces, quality
from linklens.llm.queries import PIECE_VOCABULARY, vocabulary
from linklens.llm.tables import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; rows without an id stay."""
    rejected = quality.judge_quality(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the smallest id."""
    classes = near_duplicates.near_duplicate_classes(docs)
    copies = classes.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.remove_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal identifiers by their kind; the character count follows the text."""
    masked = identifiers.mask_identifiers(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every document."""
    return pieces.encode(docs, vocabulary(PIECE_VOCABULARY)).select("doc_id", "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
