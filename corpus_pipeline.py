"""From raw documents to packed training sequences.

``run`` applies the stages to the table ``documents`` of a folder, each to all rows
the one before it kept. Every stage writes its result to the shared folder, so
a failed or lost stage starts again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nodestar.llm import exact_dedup, near_dedup, packing, secret_scan, toxicity
from nodestar.llm.tables import read, staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, doesn't reject."""
    return toxicity.drop_toxic(docs, toxicity.train_on_given(docs, read(spark, sf_dir, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    return near_dedup.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The text of each piece of each document and the training sequence that it goes to."""
    return packing.pack_documents(docs, with_text=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
