"""The trie of all openings that conversations share.

Conversations are sorted by their turns, so that those with a common opening lie
side by side. With the longest common prefix (LCP) of each two neighbours, an opening
of ``d`` turns reaches from any of its members as far as the LCPs stay at ``d`` or
more. A sparse table of range minima finds both ends by binary search, for every
candidate on its own. All figures of a node are sums over its interval.

The sorted rows are handled in slices. A slice sees the last row before it and the
first one after it, so its sums hold for its own rows, and the parts of a node that
reaches over several slices add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.texts import flat, sums, word_list
from wardline.session import scratch_root

KEY = 16  # bytes that name an opening
ROOT = bytes(KEY)


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): the names of all openings of a conversation, and the words in each.

    A path starts with the empty opening. Other names are digests of the name before
    and of the next turn's role and text. The
    order is by turn, nulls first; rows that repeat a turn are ordered by role and text digest.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"), F.unhex(F.sha2(text, 256)).alias("text"),
        F.size(word_list(text)).cast("long").alias("words")).alias("row"))
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    if ids is not None:
        listed = ids.where("conv_id IS NOT NULL").select("conv_id").distinct().join(listed, "conv_id", "left")
    listed = listed.select(F.col("conv_id").cast("long"), F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts"), F.col("rows.words").alias("words"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, totals = [], []
            for roles, texts, words in zip(*(batch.column(c).to_pylist() for c in ("roles", "texts", "words"))):
                names = [ROOT]
                for role, text in zip(roles or [], texts or []):
                    names.append(hashlib.blake2b(names[-1] + text + role.encode(), digest_size=KEY).digest())
                paths.append(b"".join(names))
                totals.append(np.cumsum([0, *(words or [])], dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(totals, pa.list_(pa.int64()))],
                                             names=["conv_id", "path", "words"])

    return listed.mapInArrow(run, "conv_id long, path binary, words array<long>")


class Minima:
    """Sparse table: the least of each stretch of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            below, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(below[:-step], below[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value of each range, ends included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            own = level == k
            out[own] = np.minimum(values[first[own]], values[last[own] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, floor: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, upwards or downwards, are not below ``floor``."""
        done = np.zeros(len(start), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            values, size = self.levels[k], 1 << k
            first = start + done if step > 0 else start - done - size + 1
            inside = (first >= 0) & (first < len(values))
            done[inside] += size * (values[first[inside]] >= floor[inside])
        return done


def slice_nodes(ids: np.ndarray, names: np.ndarray, sizes: np.ndarray, words: np.ndarray, before: bool, after: bool) -> dict[str, np.ndarray]:
    """The nodes of sorted rows, as far as these rows go.

    ``names`` (two numbers each) and ``words`` hold the openings of all rows end to
    end, ``sizes`` says how many each row has. ``before`` and ``after`` tell that the
    first and the last row are only neighbours, which count for no node.
    """
    ends = np.concatenate([[0], np.cumsum(sizes)])
    depth = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
    shared = np.flatnonzero(depth < np.repeat(np.concatenate([[0], sizes[:-1]]), sizes))
    above = np.repeat(np.concatenate([[0], ends[:-2]]), sizes)[shared] + depth[shared]
    equal = np.zeros(ends[-1], bool)
    equal[shared] = (names[shared] == names[above]).all(axis=1)
    lcp = np.append(sums(equal, ends), 0)  # openings that each row shares with the one above
    # words of what a row shares with the one above
    common = np.where(lcp[:-1] > 0, words[ends[:-1] + np.maximum(lcp[:-1], 1) - 1], 0)
    whole = lcp[1:] < sizes  # the next row doesn't go on from here

    own = slice(int(before), len(sizes) - int(after))
    low, high = ends[own.start], ends[own.stop]
    ids, lcp, common, whole, sizes, ends = ids[own], lcp[own], common[own], whole[own], sizes[own], ends[own.start:own.stop + 1] - low
    names, words, depth = names[low:high], words[low:high], depth[low:high]
    row = np.repeat(np.arange(len(sizes)), sizes)
    links = Minima(np.concatenate([[0], lcp[1:]]))  # what lies above the slice isn't searched
    first = row - links.reach(row, depth + 1, -1)
    last = row + links.reach(row + 1, depth + 1, 1)
    new = np.flatnonzero((depth > 0) & (depth >= lcp[row]))  # openings that no row above has
    children = np.bincount(ends[first[new - 1]] + depth[new - 1], minlength=len(row))

    at = np.flatnonzero(first == row)  # every node once
    first, last, depth = first[at], last[at], depth[at]
    earlier = np.where(depth > 0, words[np.maximum(at - 1, 0)], 0)
    repeats = last - first + (lcp[first] > depth)
    total = np.concatenate([[0], np.cumsum(common)])
    saved = total[last + 1] - total[first + (lcp[first] <= depth)] - repeats * earlier
    leaves = np.concatenate([[0], np.cumsum(whole)])
    return {"node": names[at], "parent": names[np.maximum(at - 1, 0)], "depth": depth, "conv_id": Minima(ids).least(first, last),
            "n_convs": last - first + 1, "n_children": children[at], "n_leaves": leaves[last + 1] - leaves[first], "saved_tokens": saved}


def _parts(rows: DataFrame) -> DataFrame:
    """The nodes of each slice of sorted, checkpointed rows."""
    edges = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = sorted(tuple(r) for r in edges.collect())  # one row for each partition

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        above = max((e for e in edges if e[0] < part), default=None)
        below = min((e for e in edges if e[0] > part), default=None)
        above, held = above and bytes(above[2]), None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                yield nodes(held, above, batch.column("path")[0].as_py())
                above = held.column("path")[-1].as_py()
            held = batch
        if held is not None:
            yield nodes(held, above, below and bytes(below[1]))

    def nodes(batch: pa.RecordBatch, above: bytes | None, below: bytes | None) -> pa.RecordBatch:
        path, places = flat(batch.column("path"))
        before, after = (np.frombuffer(x or b"", np.uint8) for x in (above, below))
        names = np.concatenate([before, path, after]).view(np.uint64).reshape(-1, 2)
        sizes = np.concatenate([[len(before)] * bool(above), np.diff(places), [len(after)] * bool(below)]).astype(np.int64) // KEY
        words = np.concatenate([np.zeros(len(before) // KEY, np.int64), batch.column("words").flatten().to_numpy(), np.zeros(len(after) // KEY, np.int64)])
        ids = np.concatenate([[0] * bool(above), batch.column("conv_id").to_numpy(), [0] * bool(below)]).astype(np.int64)
        found = slice_nodes(ids, names, sizes, words, bool(above), bool(below))
        keys = [pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), len(found[k]), [None, pa.py_buffer(np.ascontiguousarray(found[k]))]).cast(pa.binary())
                for k in ("node", "parent")]
        return pa.RecordBatch.from_arrays([*keys, *(pa.array(found[k].astype(np.int64)) for k in NUMBERS)], names=["node", "parent", *NUMBERS])

    return rows.mapInArrow(run, "node binary, parent binary, " + ", ".join(f"{c} long" for c in NUMBERS))


NUMBERS = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All openings of conversations, and which conversations end at each.

    ``turns`` has conv_id, turn, role and text. ``ids`` may list conversations in its
    column conv_id, also those without turns, which belong to the empty opening only.
    Null roles and texts count as empty; rows without a conv_id are left out.

    The first result has a row for each opening: node, depth (its turns), conv_id (its
    smallest member), parent_conv_id (null for the empty opening), n_convs (members),
    n_children, n_leaves (openings below it, itself included, that go no further) and
    saved_tokens (words that need not be processed again if every opening below it is
    processed once for all its members). The second has node and conv_id for each
    conversation. Without conversations both are empty.
    """
    scratch_root(turns.sparkSession)
    # the id is part of the order, so that many equal conversations don't fill one partition
    rows = conversation_paths(turns, ids).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    nodes = _parts(rows).groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in NUMBERS[2:]))
    parents = nodes.select(F.col("node").alias("__node"), F.col("conv_id").alias("parent_conv_id"))
    # the parent of the empty opening is itself here
    nodes = nodes.join(parents, F.col("parent") == F.col("__node")).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    members = rows.select(F.substring("path", -KEY, KEY).alias("node"), "conv_id")
    return nodes.select("node", "depth", "conv_id", "parent_conv_id", *NUMBERS[2:]), members


def member_digests(members: DataFrame) -> DataFrame:
    """(node, sha256) of the decimal ids of each node's conversations, ascending, joined by commas.

    The ids pass through as a sorted stream, so a node may have any number of them.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            names, ids = batch.column("node"), pc.cast(batch.column("conv_id"), pa.string())
            new = np.append(np.flatnonzero(np.append(True, pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False))), len(names))
            found = []
            for a, b in zip(new[:-1], new[1:]):
                text = ",".join(ids[a:b].to_pylist()).encode()
                if names[a].as_py() == node:
                    digest.update(b"," + text)
                    continue
                if digest:
                    found.append((node, digest.hexdigest()))
                node, digest = names[a].as_py(), hashlib.sha256(text)
            yield batch_of(found)
        yield batch_of([(node, digest.hexdigest())] if digest else [])

    def batch_of(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.string())], names=["node", "sha256"])

    return members.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, sha256 string")
