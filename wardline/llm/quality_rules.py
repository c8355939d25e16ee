"""Quality rules for documents: counts from words and lines, and likeness to trusted text.

A document's n-grams (single words and word pairs) are hashed into a fixed
number of buckets. Two multinomials over the buckets are compared: that of the
whole corpus and that of trusted documents. The mean log-likelihood ratio of a
document's n-grams tells whether it reads like trusted text; one threshold
decides for every document, whatever its length.

Everything is a DataFrame expression. A text is cut into words once in each pass,
and what is done per word stays inside the row. Texts are only shuffled when there
are too many trusted documents to broadcast their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.texts import read_table, word_list

SYMBOLS = r"[#*$%&|<>]"
#: Buckets of the two multinomials, and the n-grams that each bucket counts as seen beforehand.
BUCKETS, SMOOTHING = 1 << 16, 4.0
#: Mean log-likelihood ratio that a document needs. Prose lies around zero, tables and symbol noise far below.
THRESHOLD = -0.11
#: Trusted ids that every task can hold; with more, texts and ids are shuffled to meet.
BROADCAST_IDS = 1_000_000
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50


def _total(values: Column, start: Column) -> Column:
    return F.aggregate(values, start, lambda total, x: total + x)


def _bucket(buckets: int, *words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(buckets)).cast("int")


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, smoothing: float = SMOOTHING,
                  doc_id: str = "doc_id", text: str = "text") -> list[float]:
    """The log-likelihood ratio of each bucket, to four decimals.

    ``trusted`` lists document ids in its first column. Every trusted document
    counts, and the corpus counts cover every document. A bucket's ratio compares
    how often trusted text has it with how often it would if it were like the
    corpus, so a bucket that is rare in both stays near zero. Without any trusted
    text all weights are zero.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("__id")).where("__id IS NOT NULL").distinct()
    ids = ids.withColumn("__trusted", F.lit(1))
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    # texts are cut into words after the join, as a shuffle moves fewer bytes that way
    rows = docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("__text")).join(ids, "__id", "left")
    rows = rows.select("__trusted", word_list(F.col("__text")).alias("__words"))
    words = F.col("__words")
    single = F.transform(words, lambda x: _bucket(buckets, x))
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda x, k: _bucket(buckets, F.get(words, k), x))
    found = rows.select(F.coalesce("__trusted", F.lit(0)).alias("good"), F.explode(F.concat(single, pairs)).alias("bucket"))
    counts = found.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"))
    # one row for each bucket, whatever the size of the corpus
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0, ["n", "good"])
    listed = every.agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "good"))).alias("all"), F.sum("n").alias("corpus"),
                       F.sum("good").alias("target"))
    share = F.col("target") / F.greatest("corpus", F.lit(1))
    ratios = F.transform("all", lambda b: F.round(F.log((b["good"] + F.lit(smoothing)) / (b["n"] * share + F.lit(smoothing))), 4))
    return listed.select(ratios.alias("ratios")).first()["ratios"]


def quality_rules(docs: DataFrame, weights: list[float], threshold: float = THRESHOLD, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's counts and verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a word,
    equal to an earlier line), n_repeat_words (words in three-word windows that the
    text has more than once), base_failed, ratio and kept. A null text counts as
    empty; a text without words has ratio 0 and fails for its length.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("__text"))
    lines = F.filter(F.split("__text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("doc_id", word_list(F.col("__text")).alias("__words"), F.regexp_count("__text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                       lines.alias("__lines"))
    n, words = F.size("__words"), F.col("__words")
    # each window as one number: a hash above, its place in the lowest ``bits``
    bits = F.length(F.bin(n))
    windows = F.transform(F.slice(words, 1, F.greatest(n - 2, F.lit(0))), lambda x, k: F.call_function(
        "shiftleft", F.xxhash64(x, F.get(words, k + 1), F.get(words, k + 2)), bits).bitwiseOR(k.cast("long")))
    # one literal, which Spark turns into an array before the job starts
    weight = F.split(F.lit(" ".join(map(str, weights))), " ").cast("array<double>")
    ratios = F.transform(words, lambda x, k: F.get(weight, _bucket(len(weights), x)) + F.when(
        k > 0, F.get(weight, _bucket(len(weights), F.get(words, k - 1), x))).otherwise(0.0))
    rows = rows.select(
        "doc_id", n.cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"), "__words", bits.alias("__bits"), F.sort_array(windows).alias("__sorted"),
        (_total(ratios, F.lit(0.0)) / F.greatest(2 * n - 1, F.lit(1))).alias("ratio"))
    # equal windows are neighbours once sorted; their places, in order, tell how many words they cover together
    ordered, mask = F.col("__sorted"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__bits")) - 1

    def equal(x: Column, y: Column) -> Column:
        a, b = (v.bitwiseAND(mask).cast("int") for v in (x, y))
        high = [F.call_function("shiftright", v, F.col("__bits")) for v in (x, y)]
        same = [F.get(words, a + k) == F.get(words, b + k) for k in range(3)]
        return F.coalesce((high[0] == high[1]) & same[0] & same[1] & same[2], F.lit(False))

    again = F.filter(ordered, lambda x, k: equal(x, F.get(ordered, k - 1)) | equal(x, F.get(ordered, k + 1)))
    rows = rows.select("*", F.sort_array(F.transform(again, lambda x: x.bitwiseAND(mask))).alias("__at")).drop("__sorted", "__words")
    at = F.col("__at")
    covered = F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3))).cast("long"))
    rows = rows.withColumn("n_repeat_words", _total(covered, F.lit(0).cast("long")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "ratio",
                       (~failed & (F.col("ratio") >= threshold)).alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules over all documents of a folder; those labelled good and not toxic are trusted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")
    return quality_rules(docs, ngram_weights(docs, good))
