"""The text operators applied to the tables of a data folder.

Every job takes the session and the folder that holds ``documents.parquet`` and the other text
tables.  Jobs that need a tokenizer read it from ``tokenizers``, a folder that the environment
variable TOKENIZER_DIR names unless it is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecart.llm import byte_bpe, domain_scoring, fingerprints, neighbours, packing, page_text, passages, quality, repeated_strings, sharding, simhash


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(tokenizers: str | None, name: str) -> Path:
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], name)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, fuzzy ones too."""
    return passages.shared_passages(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents")
    return quality.score_documents(docs, quality.train(docs, table(spark, data_dir, "labels")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the bytes they decode to."""
    lines = tokenizer_file(tokenizers, "byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    return byte_bpe.round_trip(table(spark, data_dir, "documents"), byte_bpe.read_ranks(lines))


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each document's language is to that of the documents labelled as good."""
    target = table(spark, data_dir, "labels").where("quality = 1")
    return domain_scoring.score_domain(table(spark, data_dir, "documents"), target)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return page_text.extract_text(table(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were one more."""
    return sharding.shard_documents(table(spark, data_dir, "documents"), 24)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token sequences of at most 2048 tokens, none padded."""
    return pack(table(spark, data_dir, "documents"), tokenizers)


def pack(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file(tokenizers, "word_bpe_49k.json").read_text())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    return simhash.group_near_duplicates(table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.compare_neighbours(table(spark, data_dir, "documents"))


def repeated_strings_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that stand elsewhere too, as checksums."""
    found = repeated_strings.cut_repeats(table(spark, data_dir, "documents"), 400)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
