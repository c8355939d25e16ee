"""Helpers shared by the text operators: whole texts as flat byte arrays.

Workers receive Arrow batches. A batch is cut into slices of a few megabytes so
that a worker's memory follows the slice and not the table, and every slice is
handled as one byte array with offsets instead of one Python string per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet file or folder for each table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_list(text: Column) -> Column:
    """The words of a text, runs without ASCII white space, as an array; none if it is null."""
    text = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.array_remove(F.split(text, r"[\x09-\x0D\x20]+"), "")


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each; a longer value stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and their offsets (nulls count as empty)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.binary()).cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def ragged(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The reverse of ``flat``: one binary value between each two offsets."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1,
                                            [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
                                             pa.py_buffer(np.ascontiguousarray(data))])


def gather(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the stretches ``picks`` of a ragged array; also returns their lengths."""
    lengths = offsets[picks + 1] - offsets[picks]
    ends = np.cumsum(lengths)
    index = np.repeat(offsets[picks] - (ends - lengths), lengths)
    index += np.arange(len(index))
    return values[index], lengths


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def join_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, and their offsets."""
    ends = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=ends[1:])
    return np.frombuffer(b"".join(texts), np.uint8), ends
