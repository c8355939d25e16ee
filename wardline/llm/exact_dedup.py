"""Exact de-duplication of whole texts with DataFrame operations only.

Copies are combined in three steps: within each map task, then per salted
digest group, then across the salts. Every step groups by the full text beside
its digest, so two texts are never equal by digest alone, and a text that fills a
third of the table arrives at its last group as one row for each salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.texts import read_table

SALTS = 8


def _whole(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """One row for each distinct text: (text_sha256, keep_id, group_size).

    ``keep_id`` is the largest id among the copies (null only if no copy has an
    id). A null text equals an empty one; repeated rows count as copies.
    """
    rows = docs.select(F.col(doc_id).alias("id"), _whole(text).alias("text"))
    rows = rows.select("id", "text", F.unhex(F.sha2("text", 256)).alias("digest"),
                       F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"))
    salted = rows.groupBy("digest", "text", "salt").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    return (salted.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
            .select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size"))


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's decision: (doc_id, keep_id, group_size, kept, text_sha256).

    The join carries ids and digests only; its hot digests meet one row each.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(_whole(text), 256).alias("text_sha256"))
    return rows.join(copy_groups(docs, doc_id, text), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, that of the largest id.

    All columns stay. Where whole texts repeat under one id, one of the rows stays.
    """
    same = ["__digest", "__id"]
    kept = copy_groups(docs, doc_id, text).select(F.col("text_sha256").alias("__digest"), _whole("keep_id").alias("__id"))
    rows = docs.withColumn("__digest", F.sha2(_whole(text), 256)).withColumn("__id", _whole(doc_id))
    # by digest and id, a large group of copies spreads over all tasks, and the last step needs no further shuffle
    return rows.join(kept, same, "left_semi").dropDuplicates(same).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of a folder are copies, and which copy stays."""
    return mark_copies(read_table(spark, data_dir, "documents"))


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
