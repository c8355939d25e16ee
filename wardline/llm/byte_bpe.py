"""Byte-level BPE encoding and decoding of whole texts.

``encode`` adds a column of token ids, ``decode`` turns ids back into bytes. Ids
travel as packed little-endian unsigned 32-bit integers, a quarter of the size
of a SQL array of longs and ready for digests. Vocabulary files are read where
the job is started and reach the workers with the task.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from wardline.llm.bpe import PairTable, WordIds, encode_column, merge_pieces
from wardline.llm.texts import flat, gather, join_bytes, ragged, read_table, slices

#: How texts are split before merging; each match is encoded separately.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Vocabulary:
    """Tokens by rank, with the table of all pairs whose bytes join to a token."""

    def __init__(self, ranks_file: bytes, split: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
        # \s here means Unicode white space only, without the separators 0x1C to 0x1F
        self.split = regex.compile(split.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        get = self.ranks.get
        pairs = [(left, right, rank) for token, rank in self.ranks.items() for k in range(1, len(token))
                 if (left := get(token[:k])) is not None and (right := get(token[k:])) is not None]
        left, right, rank = np.array(pairs, np.int32).reshape(-1, 3).T
        self.pairs = PairTable(left, right, rank, rank)
        texts = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            texts[rank] = token
        self.text, self.ends = join_bytes(texts)
        self.words = WordIds(self.encode_words)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word's pieces: whole tokens at once, the others by merging."""
        find, counts, pieces = self.split.findall, [], []
        for word in words:
            found = find(word.decode("utf-8", "replace"))
            counts.append(len(found))
            pieces += found
        pieces = [p.encode() for p in pieces]
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int32)
        data, ends = join_bytes(pieces)
        ids, first = self.bytes[data], ends[:-1]
        keep = np.repeat(whole < 0, np.diff(ends))
        keep[first[whole >= 0]] = True
        ids[first[whole >= 0]] = whole[whole >= 0]
        sizes = np.where(whole < 0, np.diff(ends), 1)
        ids, ends = merge_pieces(self.pairs, ids[keep], np.concatenate([[0], np.cumsum(sizes)]))
        return ids, ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]


@functools.lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes, split: str) -> Vocabulary:
    """Built once in each worker process."""
    return Vocabulary(ranks_file, split)


def read_ranks(path: str) -> bytes:
    """The rank file's content (a token in base64 and its rank on each line)."""
    with open(path, "rb") as file:
        return file.read()


def _mapped(df: DataFrame, source: str, target: str, work) -> DataFrame:
    """``df`` with binary column ``target`` = work(Arrow column ``source``), slice by slice."""
    kept = df.drop(target)
    schema = StructType([*kept.schema.fields, StructField(target, BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, source):
            yield pa.RecordBatch.from_arrays([*part.columns, work(part.column(source)).cast(pa.binary())],
                                             names=[*part.schema.names, target])

    return kept.mapInArrow(run, schema)


def encode(df: DataFrame, ranks_file: bytes, text: str = "text", ids: str = "token_ids",
           split: str = SPLIT) -> DataFrame:
    """Add binary column ``ids``: the text's token ids as packed unsigned 32-bit integers.

    Null and empty texts have no ids. Special tokens are ordinary text. Other
    columns pass through; an earlier column named ``ids`` is replaced.
    """
    def work(column: pa.Array) -> pa.Array:
        found, ends = encode_column(column, vocabulary(ranks_file, split).words)
        return ragged(found.astype("<u4").view(np.uint8), ends * 4)

    return _mapped(df, text, ids, work)


def decode(df: DataFrame, ranks_file: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add binary column ``text``: the bytes that the packed ``ids`` stand for (none for null)."""
    def work(column: pa.Array) -> pa.Array:
        known = vocabulary(ranks_file, SPLIT)
        data, offsets = flat(column)
        out, n = gather(known.text, known.ends, data.view("<u4").astype(np.int64))
        return ragged(out, np.concatenate([[0], np.cumsum(n)])[offsets // 4])

    return _mapped(df, ids, text, work)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks_file = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = encode(docs, ranks_file).drop("text")
    return decode(tokens, ranks_file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
