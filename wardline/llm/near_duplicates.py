"""Documents whose word shingles overlap by a given share, and the groups they form.

The join is exact. Texts with equal shingle sets are one node. Two sets can only
be similar if they share one of their first shingles in a common order, so the
nodes meet in buckets by those shingles. Shingles known to be frequent come last
in the order, and buckets with the same members are joined once.

Within a bucket, similar sets are found with a signature tree: its nodes hold
the OR-combined bitmaps and the size range of the sets below them, and a walk
over pairs of nodes drops a pair when even the largest overlap that its bitmaps
allow is too small. Bitmaps only rule out; what is left is compared in full.

A first walk compares each bucket's members with one of them, its hub, which joins
most of a large group at the cost of one comparison for each member. The second
walk looks at the other members, and only at pairs not known to be in one group yet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.shingles import shingle_sets
from wardline.llm.texts import gather, join_bytes, read_table, slices, sums
from wardline.operators.components import connected_components
from wardline.session import scratch_root

#: One in SAMPLE documents tells which shingles are frequent: those in one of COMMON_SHARE sampled documents.
SAMPLE, COMMON_SHARE, COMMON_LEAST = 20, 1000, 4
LEAF, BLOCK = 32, 4096
BROADCAST_IDS = 1_000_000
#: First shingles only name buckets. Their last bits make room for the size of the set (larger ones count as MOST), which
#: halves what the largest shuffle moves. What falls together by that is compared once more, but nothing is missed.
SIZE_BITS = 24
MOST = (1 << SIZE_BITS) - 1
#: Text hashed at once. Each byte takes some fifty more while it is hashed, in every worker.
SLICE_BYTES = 1 << 20


def _needed(a, b, percent: int):
    """The least overlap of two sets of these sizes that reaches the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def _bitmap(hashes: np.ndarray) -> bytes:
    """A bit for each hash, in a power of two of at least twice as many bits.

    That is enough to tell texts apart that share less than two thirds. Wider
    bitmaps rule out a few more pairs, but each member of a bucket carries its own.
    """
    width = 1 << max(6, int(2 * len(hashes) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class Tree:
    """A node over sets of one bitmap width; ``label`` is set if all sets have the same."""

    def __init__(self, rows: np.ndarray, sizes: np.ndarray, bits: np.ndarray, labels: np.ndarray):
        own = bits[rows]
        self.rows, self.low, self.high = rows, sizes[rows].min(), sizes[rows].max()
        self.all, self.fewest = np.bitwise_or.reduce(own, axis=0), np.bitwise_count(own).sum(axis=1, dtype=np.int64).min()
        self.label = labels[rows[0]] if (labels[rows] == labels[rows[0]]).all() else None
        half = len(rows) // 2
        self.parts = [Tree(r, sizes, bits, labels) for r in (rows[:half], rows[half:])] if len(rows) > LEAF else []


def _leaf_pairs(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose bitmaps allow enough overlap."""
    x, y = bits[a], bits[b]
    shared = np.bitwise_count(x[:, None] & y[None]).sum(axis=2, dtype=np.int64)
    most = np.minimum((sizes[a] - np.bitwise_count(x).sum(axis=1, dtype=np.int64))[:, None] + shared,
                      (sizes[b] - np.bitwise_count(y).sum(axis=1, dtype=np.int64))[None] + shared)
    i, j = np.nonzero(most >= _needed(sizes[a][:, None], sizes[b][None], percent))
    return a[i], b[j]


def _walk(p: Tree, q: Tree, sizes: np.ndarray, bits: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows from below ``p`` and ``q`` that may be similar."""
    todo = [(p, q)]
    while todo:
        p, q = todo.pop()
        shared = int(np.bitwise_count(p.all & q.all).sum(dtype=np.int64))
        most = min(p.high - max(0, p.fewest - shared), q.high - max(0, q.fewest - shared))
        least = max(_needed(p.low, q.low, percent), -(-percent * max(p.low, q.low) // 100))
        if most < least or p.label is not None and p.label == q.label:
            continue
        if p is q and p.parts:
            a, b = p.parts
            todo += [(a, a), (a, b), (b, b)]
        elif p.parts and (len(p.rows) >= len(q.rows) or not q.parts):
            todo += [(part, q) for part in p.parts]
        elif q.parts:
            todo += [(p, part) for part in q.parts]
        else:
            yield _leaf_pairs(p.rows, q.rows, sizes, bits, percent)


def possible_pairs(ids: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], labels: np.ndarray | None,
                   percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows that may be similar, in one bucket, as two arrays at a time.

    Without labels only pairs with the smallest id (all its rows) are looked at, with
    labels only those of different labels. Sets are compared at the bitmap width of the
    smaller one; sets more than one width apart differ too much in size.
    """
    widths = np.array([len(b) for b in bitmaps])
    first = ids == ids.min()
    for width in np.unique(widths):
        near = np.flatnonzero((widths == width) | (widths == 2 * width))
        if len(near) < 2:
            continue
        bits = np.zeros((len(ids), width), np.uint8)
        for i in near:
            own = np.frombuffer(bitmaps[i], np.uint8)
            bits[i] = own if len(own) == width else own[:width] | own[width:]
        small, large = near[widths[near] == width], near[widths[near] > width]
        if labels is None:
            pairs = [_leaf_pairs(np.array([hub]), near, sizes, bits, percent) for hub in small[first[small]]]
            pairs += [_leaf_pairs(small, np.array([hub]), sizes, bits, percent) for hub in large[first[large]] if len(small)]
        else:
            trees = [Tree(rows[np.lexsort((sizes[rows], labels[rows]))], sizes, bits, labels) for rows in (small, large) if len(rows)]
            pairs = (x for t in trees for x in _walk(trees[0], t, sizes, bits, percent)) if len(small) else ()
        for a, b in pairs:
            apart = ids[a] != ids[b] if labels is None else labels[a] != labels[b]
            yield a[apart], b[apart]


def new_links(ids: np.ndarray, sets: list[bytes], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between rows of different labels that join two groups: fewer than there are rows.

    One row after another is compared in full with all that aren't in its group yet.
    """
    data, ends = join_bytes(sets)
    _, places = np.unique(data.view(np.uint64), return_inverse=True)
    ends, group, found = ends // 8, labels.copy(), []
    sizes, marked = np.diff(ends), np.zeros(len(places) + 1, bool)
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        near = np.minimum(sizes[others], sizes[i]) * 100 >= np.maximum(sizes[others], sizes[i]) * percent
        others = others[near]
        if not len(others):
            continue
        own = places[ends[i]:ends[i + 1]]
        marked[own] = True
        theirs, lengths = gather(places, ends, others)
        shared = sums(marked[theirs], np.concatenate([[0], np.cumsum(lengths)]))
        marked[own] = False
        for j in others[shared >= _needed(sizes[i], sizes[others], percent)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((ids[i], ids[j]))
    return found


def by_key(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches as tables of whole groups, with the bounds of the groups."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table) + 1, bool)
        new[[0, -1]] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:-1] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if all(held[0].column(k)[0] == batch.column(k)[-1] for k in keys):
            continue  # still in one group
        table = pa.Table.from_batches(held)
        bounds = cut(table)
        yield table, bounds[:-1]
        held = table.slice(bounds[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, cut(table)


def _sketch(docs: DataFrame, frequent: bytes, percent: int, words: int) -> DataFrame:
    """(doc_id, n, digest, first): set size, identity and first shingles of each text, these with the size in their last bits."""
    common = np.frombuffer(frequent, np.uint64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            rows = []
            for s in shingle_sets(part.column("text"), words):
                at = np.searchsorted(common, s)
                late = common[np.minimum(at, len(common) - 1)] == s if len(common) else np.zeros(len(s), bool)
                n = len(s)
                first = np.concatenate([s[~late], s[late]])[:n - -(-percent * n // 100) + 1] if n else s
                first = first & ~np.uint64(MOST) | np.uint64(min(n, MOST))
                rows.append((n, xxhash.xxh3_128_digest(s.tobytes()), first.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.binary(), pa.list_(pa.int64()))))],
                names=["doc_id", "n", "digest", "first"])

    return docs.mapInArrow(run, "doc_id long, n long, digest binary, first array<long>")


def _frequent(docs: DataFrame, words: int) -> bytes:
    """Sorted hashes of frequent shingles, learned from a fixed share of the documents.

    They only set the order in which shingles are looked at, never a result. Each
    is in one of COMMON_SHARE sampled documents, so there are at most COMMON_SHARE
    times as many as shingles in a document of mean size.
    """
    some = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(SAMPLE)) == 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(part.column("text"), words)])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["hash"])

    least = max(COMMON_LEAST, some.count() // COMMON_SHARE)
    counts = some.mapInArrow(run, "hash long").groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return np.sort(np.array([r["hash"] for r in counts.select("hash").collect()], np.int64).view(np.uint64)).tobytes()


def _small(ids: DataFrame) -> DataFrame:
    """Checkpointed ids, marked for broadcast if they are few; with more, a join shuffles both sides."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _wanted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with the given ids."""
    return docs.join(_small(ids.distinct().checkpoint()), "doc_id", "left_semi")


def _with_bitmaps(members: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Add each member's bitmap, made only for the texts that are still in question."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(part.column("text"), words)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([_bitmap(s) for s in sets], pa.binary())], names=["doc_id", "n", "bits"])

    bits = _wanted(docs, members.select("doc_id")).mapInArrow(run, "doc_id long, n long, bits binary")
    return members.join(bits, "doc_id")


def _whole_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(doc_id, hashes): all shingles of the documents with the given ids."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            found = [s.tobytes() for s in shingle_sets(part.column("text"), words)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "hashes"])

    return _wanted(docs, ids).mapInArrow(sets, "doc_id long, hashes binary")


def _similar(pairs: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar."""
    pairs = pairs.distinct().checkpoint()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                keep.append(len(np.intersect1d(x, y, assume_unique=True)) >= _needed(len(x), len(y), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    whole = _whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), words).checkpoint()
    both = (pairs.join(whole.select(F.col("doc_id").alias("a"), F.col("hashes").alias("x")), "a")
            .join(whole.select(F.col("doc_id").alias("b"), F.col("hashes").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").checkpoint()


def _in_blocks(members: DataFrame, large: DataFrame) -> DataFrame:
    """Add ``pair``, a pair of blocks of a bucket: members that have to be compared meet in one.

    ``large`` lists the buckets that take more than one block. Most of their members
    are settled: they need not meet each other, only the others. Without labels those
    are all but the hub, with labels those of the label ``top``.
    """
    rows = members.join(_small(large), "bucket", "left")
    alike = F.col("label") == F.col("top") if "label" in members.columns else F.col("doc_id") != F.col("bucket")
    alike = F.col("settled").isNotNull() & F.coalesce(alike, F.lit(False))
    # blocks of others come first, then those of settled members
    others, settled = (F.greatest(F.lit(1), F.ceil(F.coalesce(n, F.lit(1)) / BLOCK)).cast("long") for n in ("others", "settled"))
    own = F.when(alike, others + F.pmod(F.xxhash64("doc_id"), settled)).otherwise(F.pmod(F.xxhash64("doc_id"), others))
    meets = F.when(alike | F.col("settled").isNull(), others).otherwise(others + settled)
    pair = F.transform(F.sequence(F.lit(0).cast("long"), meets - 1), lambda k: F.least(k, own) * F.lit(1 << 31) + F.greatest(k, own))
    return rows.select(*members.columns, F.explode(pair).alias("pair"))


def _largest_labels(members: DataFrame) -> DataFrame:
    """(bucket, top, settled, others): each bucket's largest label, its members and how many have another."""
    counts = members.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("top"), F.max("n").alias("settled"),
                                        (F.sum("n") - F.max("n")).alias("others"))


def _with_hubs(members: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a bucket's hub and each member that may be similar to it; ``large`` buckets are walked in blocks."""
    rows = _in_blocks(members, large).repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in by_key(batches, ["bucket", "pair"]):
            ids, sizes = table.column("doc_id").to_numpy(), table.column("n").to_numpy()
            bits, found = table.column("bits").to_pylist(), [np.zeros((0, 2), np.int64)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                found += [np.sort(np.stack([ids[a:b][x], ids[a:b][y]], axis=1), axis=1)
                          for x, y in possible_pairs(ids[a:b], sizes[a:b], bits[a:b], None, percent)]
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def _merged(members: DataFrame) -> DataFrame:
    """Fewer buckets (bucket, doc_id, label) in which all members of the given ones meet.

    Similar or long texts share many buckets, each with a few members more or less.
    Buckets that overlap become one, so that a text's bitmap or set is not sent to each
    of them. What would grow beyond a block stays as it is.
    """
    rows = members.select("bucket", "doc_id", "label", F.min("bucket").over(Window.partitionBy("doc_id")).alias("low"))
    rows = rows.withColumn("wide", F.min("low").over(Window.partitionBy("bucket")))
    # at most one in BLOCK rows, so they can be sent everywhere
    large = rows.groupBy("wide").agg(F.approx_count_distinct("doc_id").alias("docs")).where(F.col("docs") > BLOCK)
    key = F.when(F.col("docs").isNull(), F.col("wide")).otherwise(F.col("bucket"))
    return rows.join(F.broadcast(large), "wide", "left").select(key.alias("bucket"), "doc_id", "label").distinct()


def _between_groups(members: DataFrame, large: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Links (a, b) between members of a bucket that aren't in one group yet.

    The trees tell which members may have a partner in another group. Only these meet
    again with their whole sets, once if several buckets leave the same ones, and only
    links that join two groups come out. So no step gives more rows than there are
    members, however many pairs are alike.
    """
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in by_key(batches, ["bucket", "pair"]):
            ids, sizes, labels = (table.column(c).to_numpy() for c in ("doc_id", "n", "label"))
            bits, open_ = table.column("bits").to_pylist(), np.zeros(len(table), bool)
            for a, b in zip(bounds[:-1], bounds[1:]):
                for x, y in possible_pairs(ids[a:b], sizes[a:b], bits[a:b], labels[a:b], percent):
                    open_[a + x] = open_[a + y] = True
            # groups of the same members get the same key; should others share one, they are only compared once more
            key = [xxhash.xxh3_64_intdigest(np.unique(ids[a:b][open_[a:b]]).tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            key, n = np.repeat(np.array(key, np.uint64).view(np.int64), np.diff(bounds)), bounds[-1]
            yield pa.RecordBatch.from_arrays([pa.array(c[:n][open_[:n]]) for c in (key, ids, labels)], names=["bucket", "doc_id", "label"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in by_key(batches, ["bucket"]):
            ids, labels, sets = table.column("doc_id").to_numpy(), table.column("label").to_numpy(), table.column("hashes").to_pylist()
            found = [x for a, b in zip(bounds[:-1], bounds[1:]) for x in new_links(ids[a:b], sets[a:b], labels[a:b], percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    rows = _in_blocks(_with_bitmaps(members, docs, words), large).repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
    left = _merged(rows.mapInArrow(walk, "bucket long, doc_id long, label long").distinct().checkpoint()).checkpoint()
    whole = left.join(_whole_sets(docs, left.select("doc_id"), words), "doc_id")
    return whole.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long").checkpoint()


def _buckets(nodes: DataFrame) -> DataFrame:
    """(bucket, doc_id, n, members, hub, low, high): buckets of two members or more, once if several have the same.

    The hub is the smallest id of a bucket; low and high are the sizes of its sets,
    which differ only if the id repeats.
    """
    # dealt before the size is taken out, as each column more would be moved with every shingle
    nodes = nodes.repartition(F.shiftright("first", SIZE_BITS)).select(
        F.shiftright("first", SIZE_BITS).alias("bucket"), "doc_id", F.col("first").bitwiseAND(F.lit(MOST)).alias("n"))
    whole = Window.partitionBy("bucket")
    who = [F.sum(F.shiftright(F.xxhash64("doc_id", "n", F.lit(k)), 20)).over(whole).alias(f"who{k}") for k in (0, 1)]
    shared = nodes.select("*", F.count(F.lit(1)).over(whole).alias("members"), *who).where("members > 1")
    low, high = F.min(F.struct("doc_id", "n")).over(whole), F.min(F.struct("doc_id", (-F.col("n")).alias("n"))).over(whole)
    shared = shared.select("*", low["doc_id"].alias("hub"), low["n"].alias("low"), (-high["n"]).alias("high"))
    # members travel in packs, one row for most buckets; equal buckets make equal packs
    pack = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / BLOCK)).alias("pack")
    same = F.xxhash64("members", "who0", "who1").alias("same")
    packs = shared.groupBy("bucket", same, "members", "hub", "low", "high", pack).agg(F.collect_set(F.struct("doc_id", "n")).alias("docs"))
    packs = packs.drop("bucket").dropDuplicates(["same", "pack"])
    return packs.select(F.col("same").alias("bucket"), "members", "hub", "low", "high", F.inline("docs"))


def near_duplicate_groups(docs: DataFrame, percent: int = 75, words: int = 5, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Every row's group: (doc_id, n_shingles, component_id).

    Two texts are linked if they share ``percent`` of all shingles that either has;
    component_id is the smallest id that can be reached by links. Texts without
    words are linked with nothing. Rows that repeat an id are compared each by
    itself and may link others through any of their texts. A row without an id
    gets the group of the texts equal to its own, or null.
    """
    scratch_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sketch = _sketch(docs, _frequent(docs, words), percent, words).checkpoint()
    filled = sketch.where("n > 0")
    groups = filled.groupBy("digest").agg(F.min("doc_id").alias("node"))
    # first shingles are most of a sketch: taking copies out by id leaves them where they are if the copies are few
    copies = filled.select("doc_id", "digest").join(groups, "digest").where("doc_id <> node").select("doc_id", "digest").distinct().checkpoint()
    nodes = (filled.where("doc_id IS NOT NULL").join(_small(copies), ["doc_id", "digest"], "left_anti")
             .select(F.explode("first").alias("first"), "doc_id"))
    members = _buckets(nodes).checkpoint()

    # only sets of similar sizes can be similar; a member meets its hub once, however many buckets they share
    close = (F.col("n") * 100 >= F.col("low") * percent) & (F.col("high") * 100 >= F.col("n") * percent)
    star = members.where(close).select(F.col("hub").alias("bucket"), "doc_id").distinct()
    # a member counts once for each bucket that it shares with the hub, which only makes smaller blocks
    large = members.groupBy(F.col("hub").alias("bucket")).agg(F.count(F.lit(1)).alias("settled")).where(F.col("settled") > BLOCK)
    large = large.withColumn("others", F.lit(1)).checkpoint()
    links = _similar(_with_hubs(_with_bitmaps(star, docs, words), large, percent), docs, percent, words)
    label = connected_components(links, "a", "b").select(F.col("node").alias("doc_id"), "label").checkpoint()
    # hubs have met all members of their buckets, so only the others are left to compare
    members = members.where("doc_id <> hub").select("bucket", "doc_id", "members", "n")
    members = members.join(label, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    large = _largest_labels(members.where(F.col("members") > BLOCK)).checkpoint()
    bucket = Window.partitionBy("bucket")
    by_size = bucket.orderBy("n")
    mixed = F.min("label").over(bucket) < F.max("label").over(bucket)
    close = (F.lag("n").over(by_size) * 100 >= F.col("n") * percent) | (F.col("n") * 100 >= F.lead("n").over(by_size) * percent)
    rest = members.select("bucket", "doc_id", "label", mixed.alias("mixed"), close.alias("close")).where("mixed AND close")
    links = links.unionByName(_between_groups(_merged(rest).checkpoint(), large, docs, percent, words))
    label = connected_components(links, "a", "b")

    rows = sketch.select("doc_id", "n", "digest").join(groups, "digest", "left").join(label, "node", "left")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(
        F.coalesce("label", "node")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75, words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id. All columns stay; rows without an id stay too."""
    kept = near_duplicate_groups(docs, percent, words, doc_id, text).where("doc_id = component_id").select(
        F.col("doc_id").alias("__kept"))
    known = docs.where(F.col(doc_id).isNotNull())
    return known.join(kept, known[doc_id] == F.col("__kept"), "left_semi").unionByName(docs.where(F.col(doc_id).isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of a folder: five-word shingles, similarity 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
