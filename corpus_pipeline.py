"""Cleaning a corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and returns what the next one works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.exact_dedup import drop_copies
from wardline.llm.near_duplicates import drop_near_duplicates
from wardline.llm.packing import pack_documents, read_tokenizer
from wardline.llm.personal_data import mask_personal_data
from wardline.llm.quality import fit_on, score
from wardline.llm.texts import read_table
from wardline.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality network, fitted on the folder's labels, takes for good."""
    scored = score(docs, fit_on(docs, read_table(spark, data_dir, "labels")), out="__score")
    return scored.where("__score >= 0.5").drop("__score")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return drop_near_duplicates(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data; n_chars, where there is one, follows the text."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 4096."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("personal data", masked_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs, root = read_table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{root}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
