"""Removing long byte strings that occur more than once in a corpus.

Exact for strings of LENGTH bytes at any place. A suffix array over the whole
corpus would hold a number for each byte, so only suffixes that can have an equal
partner are ever sorted:

1. The strings of a text are cut into ranges that share their least GRAM-byte
   piece, the anchor. Equal strings have equal anchors at the same distance, so
   a range whose anchor occurs once holds no repeated string.
2. Ranges that are equal as a whole are repeated as a whole. This settles the
   inside of every long copy without looking at its bytes again.
3. Where only a part of a range is repeated, its suffixes are sorted, one bucket
   of anchors at a time. All of them agree over long stretches, so ties are resolved
   by ranks computed beforehand for a cover of sample places: those at every
   eighth byte from the anchor. As anchors line up equal strings, this cover has a
   sample at the same distance in both strings of every pair. A comparison takes
   one rank and the few bytes before and behind what it stands for.

A bucket of more than ``bucket_rows`` ranges is split by longer anchors until its
parts are small enough, so memory stays bounded whatever a corpus repeats.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.near_duplicates import by_key
from wardline.llm.shingles import ODD, mix, powers
from wardline.llm.texts import flat, join_bytes, ragged, read_table, slices
from wardline.session import scratch_root

#: Length of the strings (a multiple of eight) and of the pieces that anchor them.
LENGTH, GRAM = 200, 100
_WORD = 8

# A place packs a range into one number: 18 bits to tell texts under one id apart, 32 for the
# start in the text, 7 each for the number of strings less one and the anchor's distance.
PLACE = {"check": (46, 18), "start": (14, 32), "more": (7, 7), "anchor": (0, 7)}


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(ODD, n), powers(pow(ODD, -1, 1 << 64), n)


class Rolling:
    """Hashes of any stretches of one byte array, the same wherever a stretch lies."""

    BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(16, len(data).bit_length()))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.BYTE[data] * up[:len(data)], out=self.total[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.total[stops] - self.total[starts]) * self.down[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of each stretch of ``size`` bytes."""
        n = max(0, len(self.total) - size)
        return mix((self.total[size:] - self.total[:n]) * self.down[:n])


def _least_places(grams: np.ndarray, width: int) -> np.ndarray:
    """The place of the least hash among each ``width`` neighbours, the first of equals."""
    place = np.uint64((1 << max(1, len(grams).bit_length())) - 1)
    least, at = (grams & ~place) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * at <= width:
        least, at = np.minimum(least[:-at], least[at:]), 2 * at
    if width > at:
        least = np.minimum(least[:at - width], least[width - at:])
    return (least & place).astype(np.int64)


def ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All LENGTH-byte strings, in ranges that share an anchor.

    Returns (text, start, count, anchor, key, same): places within ``data``, the
    anchor's hash, and a hash that is equal for ranges that are equal as a whole.
    """
    if len(data) < LENGTH:
        return *[np.zeros(0, np.int64)] * 4, *[np.zeros(0, np.uint64)] * 2
    hashes = Rolling(data)
    anchor = _least_places(hashes.grams(GRAM), LENGTH - GRAM + 1)
    long = np.diff(offsets) >= LENGTH
    first, end = offsets[:-1][long], offsets[1:][long] - LENGTH + 1
    inside = np.zeros(len(anchor) + 1, np.int8)
    inside[first] += 1
    np.subtract.at(inside, end, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= anchor[1:] != anchor[:-1]
    new[first] = True
    start = np.flatnonzero(new)
    text = np.searchsorted(offsets, start, side="right") - 1
    stop = np.minimum(np.append(start[1:], len(anchor)), offsets[text + 1] - LENGTH + 1)
    anchor = anchor[start]
    key = hashes.of(anchor, anchor + GRAM)
    same = mix(hashes.of(start, stop + LENGTH - 1) + (anchor - start).astype(np.uint64))
    return text, start, stop - start, anchor, key, same


def repeated_starts(spans: list[bytes], anchors: np.ndarray) -> list[np.ndarray]:
    """For each span, whether the string at each of its starts also starts elsewhere in ``spans``.

    Every span holds its anchor at the given place, and equal strings lie at equal
    distances from their anchors.
    """
    sizes = np.array([len(s) for s in spans])
    before = -anchors % _WORD  # lines anchors up
    room = (before + sizes + 2 * _WORD) // _WORD * _WORD
    at = np.cumsum(room) - room + before
    data = np.zeros(int(room.sum()) + LENGTH + _WORD, np.uint8)
    flat_spans, _ = join_bytes(spans)
    data[np.arange(len(flat_spans)) + np.repeat(at - (np.cumsum(sizes) - sizes), sizes)] = flat_spans
    words = np.ndarray(len(data) - _WORD + 1, "<u8", data, strides=(1,))

    def ranked(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return np.unique((high.astype(np.uint64) << np.uint64(32)) | low.astype(np.uint64), return_inverse=True)[1]

    # ranks of ever longer strings at the sample places, joined from ranks of shorter ones
    rank, done, width = None, 0, 1
    part, whole = np.unique(words[::_WORD], return_inverse=True)[1], (LENGTH - _WORD) // _WORD
    while True:
        if whole & width:
            rank, done = (part, width) if rank is None else (ranked(rank, np.append(part[done:], np.zeros(done, part.dtype))), done + width)
        if 2 * width > whole:
            break
        part, width = ranked(part, np.append(part[width:], np.zeros(width, part.dtype))), 2 * width

    counts = sizes - LENGTH + 1
    starts = np.repeat(at - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
    keys = starts % _WORD, rank[(starts + _WORD - 1) // _WORD], words[starts], words[starts + LENGTH - _WORD]
    order = np.lexsort(keys)
    tie = np.ones(max(0, len(order) - 1), bool)
    for key in keys:
        key = key[order]
        tie &= key[1:] == key[:-1]
    found = np.zeros(len(starts), bool)
    found[order[1:][tie]] = found[order[:-1][tie]] = True
    return np.split(found, np.cumsum(counts)[:-1])


def _field(name: str):
    shift, bits = PLACE[name]
    return F.shiftrightunsigned("place", shift).bitwiseAND((1 << bits) - 1)


def _places(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, place, key, same) for all ranges of the texts."""
    for part in slices(rows, "text"):
        data, offsets = flat(part.column("text"))
        text, start, count, anchor, key, same = ranges(data, offsets)
        packed = part.column("check").to_numpy()[text] << PLACE["check"][0]
        for value, name in ((start - offsets[text], "start"), (count - 1, "more"), (anchor - start, "anchor")):
            packed = packed | (value << PLACE[name][0])
        yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), pa.array(packed), pa.array(key.view(np.int64)),
                                          pa.array(same.view(np.int64))], names=["doc_id", "place", "key", "same"])


BORDER = "key long, doc_id long, place long, once boolean, anchor int, low int, high int, first int, span binary"


def _split(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Halve the distances from start to anchor; the bytes common to a half make a longer anchor."""
    for batch in rows:
        out = []
        for row in batch.to_pylist():
            span, anchor, n = row["span"], row["anchor"], len(row["span"]) - LENGTH + 1
            middle = (row["low"] + row["high"]) // 2
            for low, high in ((row["low"], middle), (middle + 1, row["high"])):
                a, b = max(0, anchor - high), min(n - 1, anchor - low)  # starts in this half
                if a <= b:
                    common = span[anchor - low:anchor - high + LENGTH]
                    key = int(Rolling(np.frombuffer(common, np.uint8)).of(np.zeros(1, int), np.full(1, len(common))).view(np.int64)[0])
                    out.append(row | {"key": key ^ low, "low": low, "high": high, "anchor": anchor - a, "first": row["first"] + a,
                                      "span": span[a:b + LENGTH]})
        yield pa.RecordBatch.from_pylist(out, batch.schema)


def _sorted_buckets(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (doc_id, check, start, stop) of ranges that occur once as a whole."""
    for table, _ in by_key(rows, ["key"]):
        once, first = table.column("once").to_numpy(), table.column("first").to_numpy()
        ids, check = table.column("doc_id").to_numpy(), table.column("check").to_numpy()
        found = repeated_starts(table.column("span").to_pylist(), table.column("anchor").to_numpy().astype(np.int64))
        out = [np.zeros((0, 4), np.int64)]
        for k in np.flatnonzero(once):
            edge = np.flatnonzero(np.diff(np.concatenate([[0], found[k].view(np.int8), [0]]))).reshape(-1, 2)
            out.append(np.hstack([np.full((len(edge), 1), ids[k]), np.full((len(edge), 1), check[k]), edge + first[k] + [0, LENGTH - 1]]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.vstack(out).T], names=["doc_id", "check", "start", "stop"])


STRETCH = "doc_id long, check long, start long, stop long"


def _border_stretches(border: DataFrame, bucket_rows: int) -> DataFrame:
    """Repeated stretches of ``border`` ranges; large buckets are split until all fit."""
    found = []
    while True:
        sizes = border.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.max("high").alias("high")).where("rows > 1")
        small = border.join(sizes.where(F.col("rows") <= bucket_rows).select("key"), "key")
        found.append(small.withColumn("check", _field("check")).drop("place", "low", "high").repartition("key")
                     .sortWithinPartitions("key").mapInArrow(_sorted_buckets, STRETCH))
        large = border.join(sizes.where(F.col("rows") > bucket_rows).select("key"), "key").mapInArrow(_split, BORDER).checkpoint()
        if large.isEmpty():
            return functools.reduce(DataFrame.unionAll, found)
        # parts that are now equal as a whole are settled, and one of them stands for all
        same = ["key", "low", "anchor", "span"]
        settled = large.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "place", "once", "high", "first")).alias("one"))
        whole = large.join(settled.where("n > 1").select(*same), same, "left_semi").where("once")
        found.append(whole.select("doc_id", _field("check").alias("check"), F.col("first").cast("long").alias("start"),
                                  (F.col("first") + F.octet_length("span")).cast("long").alias("stop")))
        border = settled.select("key", "one.doc_id", "one.place", (F.col("one.once") & (F.col("n") == 1)).alias("once"), "anchor", "low",
                                "one.high", "one.first", "span").checkpoint()


def repeated_stretches(docs: DataFrame, bucket_rows: int = 20_000) -> DataFrame:
    """(doc_id, check, start, stop): byte stretches of ``docs`` (doc_id, text, check) covered by repeated strings; they may overlap."""
    places = docs.mapInArrow(_places, "doc_id long, place long, key long, same long")
    shared = places.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    places = places.join(shared, "key").checkpoint()
    kinds = places.groupBy("key", "same").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "place")).alias("one")).checkpoint()
    whole = places.join(kinds.where("n > 1").select("key", "same"), ["key", "same"], "left_semi")
    whole = whole.select("doc_id", _field("check").alias("check"), _field("start").alias("start"),
                         (_field("start") + _field("more") + LENGTH).alias("stop"))
    mixed = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("key")
    asked = kinds.join(mixed, "key").select("key", "one.doc_id", "one.place", (F.col("n") == 1).alias("once")).withColumn(
        "check", _field("check"))
    wanted = asked.groupBy("doc_id", "check").agg(F.collect_list(F.struct("key", "place", "once")).alias("wanted"))
    spans = (docs.join(wanted, ["doc_id", "check"]).select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w"))
             .select("w.key", "doc_id", "w.place", "w.once", "text"))
    border = spans.select("key", "doc_id", "place", "once", _field("anchor").cast("int").alias("anchor"), F.lit(0).alias("low"),
                          F.lit(LENGTH - GRAM).alias("high"), _field("start").cast("int").alias("first"),
                          F.substring("text", _field("start").cast("int") + 1, (_field("more") + LENGTH).cast("int")).alias("span")).checkpoint()
    return whole.unionAll(_border_stretches(border, bucket_rows))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_rows: int = 20_000) -> DataFrame:
    """Remove every byte covered by a LENGTH-byte string that also starts anywhere else.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept): sizes in bytes, the number
    of removed runs and the remaining bytes. Strings never cross texts, and all are
    looked up in the input, not in what is left of it. A null text counts as
    empty. Rows that repeat an id are separate texts.
    """
    scratch_root(docs.sparkSession)
    whole = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    nobody = F.lit(-(1 << 63))  # stands for a missing id, which would match nothing in a join
    bits = PLACE["check"][1]
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), nobody).alias("doc_id"), whole.alias("text"),
                       F.crc32(whole).bitwiseAND((1 << bits) - 1).alias("check"))
    found = repeated_stretches(docs, bucket_rows)
    merged = found.groupBy("doc_id", "check").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("found"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = flat(part.column("text"))
            column = part.column("found")
            rows = np.repeat(np.arange(len(part)), np.diff(column.offsets.to_numpy()) if column.null_count == 0 else
                             [len(x) if x.is_valid else 0 for x in column])
            pairs = column.flatten()
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, offsets[rows] + pairs.field("start").to_numpy(), 1)
            np.subtract.at(edge, offsets[rows] + pairs.field("stop").to_numpy(), 1)
            gone = np.cumsum(edge[:-1]) > 0
            new = gone.copy()
            new[1:] &= ~gone[:-1]
            new[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
            removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, new))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(runs)),
                 ragged(data[~gone], offsets - removed).cast(pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.join(merged, ["doc_id", "check"], "left").select("doc_id", "text", F.coalesce("found", F.array()).alias("found"))
    out = rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", nobody))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of a folder without strings of 200 bytes that occur more than once."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
