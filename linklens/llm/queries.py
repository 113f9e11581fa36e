"""Named queries over a corpus folder: each applies one operator to a whole table.

Every function takes a session and the folder that holds the Parquet tables.  Vocabulary files are read
from the folder in ``TOKENIZER_DIR`` unless another is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklens.llm import (
    decontaminate, filter_audit, identifiers, language, lexical_search, near_duplicates, passages, pieces, quality, quality_votes, suffixes, token_counts,
)
from linklens.llm.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
GOOD_SCORE = 0.7


def vocabulary(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 20 words that occur earlier are cut out."""
    out = passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edit distance."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes from documents with smaller ids are cut out."""
    out = suffixes.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024."""
    tokenizer = vocabulary(BYTE_VOCABULARY, vocabularies).decode()
    out = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer)
    return out.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it is kept."""
    return quality.judge_quality(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"), words=3, percent=90)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers of every document: plain ones counted by kind, all of them listed by place."""
    docs = read_table(spark, folder, "documents").select("doc_id", identifiers.identifier_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    docs = docs.withColumn("plain", F.filter("found", lambda s: ~s["disguised"]))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *map(count, identifiers.KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("found").alias("spans"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, the text model being counted from all labelled documents."""
    model = language.train_text_model(read_table(spark, folder, "documents"))
    return language.identify_pages(read_table(spark, folder, "pages"), model)


def document_pieces(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    model = vocabulary(PIECE_VOCABULARY, vocabularies)
    out = pieces.encode(read_table(spark, folder, "documents"), model)
    same = F.replace(F.coalesce("text", F.lit("")), F.lit(pieces.SPACE_MARK), F.lit(" ")) == pieces.decode(F.col("ids"), model)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), same.alias("restored"), "ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones; ``held_out`` marks the last quarter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality_votes.fit(docs, labels)
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    scored = docs.select("doc_id", "held_out", quality_votes.quality_score(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes per source, in every order of applying them."""
    masks = filter_audit.filter_masks(read_table(spark, folder, "documents"))
    return filter_audit.audit_filters(masks, read_table(spark, folder, "labels"))
