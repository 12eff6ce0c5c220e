"""From raw documents to training sequences, in four stages.

Poor texts are rejected, one document of each group of near-duplicates is kept, passages that
an earlier document already has are cut out, and what is left is packed into token sequences.
Each stage gets what the one before it kept, written to files and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecart.llm import jobs, passages, quality, simhash
from lifecart.llm.storage import stored


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts; it learns from ``labels``."""
    return quality.keep_accepted(docs, quality.train(docs, jobs.table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group."""
    return simhash.drop_near_duplicates(docs, simhash.group_near_duplicates(docs, shingle=3, reach=3))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document of smaller id has too."""
    cut = passages.cut_passages(docs, passages.shared_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of at most 2048."""
    return jobs.pack(docs)


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
