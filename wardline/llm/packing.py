"""Packing documents into fixed-length training sequences with few gaps.

Texts are tokenised, texts longer than a sequence are cut into full pieces, and
the pieces are packed by a grouping genetic algorithm: a solution is a set of
bins, crossover injects whole well-filled bins of one parent into the other,
drops the bins they overlap and best-fits the displaced pieces again.

Pieces are dealt at random into blocks of bounded size. Each block is solved on
several islands, which exchange their elite solution between epochs. Bins that
stay loose in a block are opened at the end and packed once more together with
those of other blocks, so the waste doesn't grow with the number of blocks.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
import random
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.bpe import PairTable, WordIds, encode_column, merge_pieces
from wardline.llm.texts import join_bytes, ragged, read_table, slices
from wardline.session import scratch_root

END = 1  # closes every document


class WordVocabulary:
    """Lower-casing BPE with word ends, from the JSON file of a tokenizer.

    Words are normalised and split as the file's normalizer and pre-tokenizer
    state it; the merges run on padded matrices.
    """

    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

    def __init__(self, tokenizer_json: bytes):
        model = json.loads(tokenizer_json)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        # printable Latin-1 characters stand for their own byte, the others follow from code point 256 on
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        chars = dict(zip(shown, map(chr, shown))) | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        self.inner = np.array([vocab[chars[b]] for b in range(256)], np.int32)
        self.last = np.array([vocab[chars[b] + suffix] for b in range(256)], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (np.array([vocab[x] for x in column], np.int32)
                               for column in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.pairs = PairTable(left, right, np.arange(len(pairs), dtype=np.int32), merged)
        self.words = WordIds(self.encode_words)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        find, counts, pieces = self.SPLIT.findall, [], []
        for word in words:
            text = unicodedata.normalize("NFC", word.decode("utf-8", "replace"))
            # each character is lowered by itself, so a final capital sigma is no special case
            found = find((text.replace("Σ", "σ") if "Σ" in text else text).lower())
            counts.append(len(found))
            pieces += found
        data, ends = join_bytes([p.encode() for p in pieces])
        ids = self.inner[data]
        ids[ends[1:] - 1] = self.last[data[ends[1:] - 1]]
        ids, ends = merge_pieces(self.pairs, ids, ends)
        return ids, ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]


@functools.lru_cache(maxsize=2)
def vocabulary(tokenizer_json: bytes) -> WordVocabulary:
    """Built once in each worker process."""
    return WordVocabulary(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: bytes, capacity: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokenise whole texts, close each with END and cut those longer than ``capacity``.

    Returns (doc_id, piece, start, length, token_ids): one row for each piece, ids
    packed as little-endian unsigned 32-bit integers. A null text counts as empty
    and gives one piece that holds END alone.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            ids, ends = encode_column(part.column("text"), vocabulary(tokenizer_json).words)
            ids, ends = np.insert(ids, ends[1:], END), ends + np.arange(len(ends))
            sizes = np.diff(ends)
            n = -(-sizes // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            cuts = np.append(ends[row] + start, ends[-1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), ragged(ids.astype("<u4").view(np.uint8), cuts * 4).cast(pa.binary())],
                names=["doc_id", "piece", "start", "length", "token_ids"])

    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, token_ids binary")


class Bins:
    """One solution: item numbers by bin and the free room of each bin."""

    def __init__(self, sizes: list[int], capacity: int, bins: list[list[int]] | None = None):
        self.sizes, self.capacity, self.bins = sizes, capacity, bins or []
        self.free = [capacity - sum(sizes[i] for i in b) for b in self.bins]

    def best_fit(self, items: Iterable[int]) -> "Bins":
        """Put each item, largest first, into the bin that it fills best."""
        room = sorted((f, k) for k, f in enumerate(self.free))
        for i in sorted(items, key=lambda i: -self.sizes[i]):
            at = bisect.bisect_left(room, (self.sizes[i], -1))
            if at < len(room):
                free, k = room.pop(at)
            else:
                free, k = self.capacity, len(self.bins)
                self.bins.append([])
                self.free.append(free)
            self.bins[k].append(i)
            self.free[k] = free - self.sizes[i]
            bisect.insort(room, (self.free[k], k))
        return self

    def cross(self, other: "Bins", rng: random.Random) -> "Bins":
        """Inject well-filled bins of ``other``, drop the bins they overlap, best-fit what was displaced."""
        ranked = sorted(range(len(other.bins)), key=lambda k: other.free[k])
        chosen = [k for k in ranked[:max(1, len(ranked) // 2)] if rng.random() < 0.5] or ranked[:1]
        injected = {i for k in chosen for i in other.bins[k]}
        kept = [b for b in self.bins if injected.isdisjoint(b)]
        loose = sorted(range(len(kept)), key=lambda k: sum(self.sizes[i] for i in kept[k]))
        opened = {*loose[:1 + len(kept) // 20]}  # the emptiest bins are opened too
        kept = [b for k, b in enumerate(kept) if k not in opened] + [list(other.bins[k]) for k in chosen]
        placed = {i for b in kept for i in b}
        return Bins(self.sizes, self.capacity, kept).best_fit(i for i in range(len(self.sizes)) if i not in placed)

    def cost(self) -> tuple[int, int]:
        """Fewer bins first, then room gathered in few bins."""
        return len(self.bins), -sum(f * f for f in self.free)


def fewest(sizes: list[int], capacity: int) -> int:
    """No packing has fewer bins: total size, and items over half a bin."""
    return max(-(-sum(sizes) // capacity), sum(2 * s > capacity for s in sizes))


def evolve(sizes: list[int], capacity: int, elites: list[list[list[int]]], seed: int,
           generations: int = 12, population: int = 6) -> list[list[int]]:
    """One epoch on one island; ends early when no packing can be better."""
    rng, bound = random.Random(seed), fewest(sizes, capacity)
    people = [Bins(sizes, capacity, [list(b) for b in e]) for e in elites] or [Bins(sizes, capacity).best_fit(range(len(sizes)))]
    for _ in range(generations):
        people.sort(key=Bins.cost)
        if len(people[0].bins) <= bound:
            break
        while len(people) < population:  # fresh solutions from a random first half
            some = rng.sample(range(len(sizes)), len(sizes) // 2)
            rest = {*range(len(sizes))}.difference(some)
            people.append(Bins(sizes, capacity).best_fit(some).best_fit(rest))
        a, b = rng.sample(people[:max(2, population // 2)], 2)
        people = sorted([*people, a.cross(b, rng), b.cross(a, rng)], key=Bins.cost)[:population]
    return min(people, key=Bins.cost).bins


def _labels(bins: list[list[int]], n: int) -> list[int]:
    out = [0] * n
    for k, b in enumerate(bins):
        for i in b:
            out[i] = k
    return out


def _groups(labels: Iterable[int]) -> list[list[int]]:
    out: dict[int, list[int]] = {}
    for i, k in enumerate(labels):
        out.setdefault(int(k), []).append(i)
    return list(out.values())


def _evolve_islands(blocks: DataFrame, capacity: int, epochs: int, islands: int) -> DataFrame:
    """Add ``bins`` (the bin of each item) to blocks (block, items with a ``length``)."""
    sizes = blocks.select("block", F.transform("items", lambda x: x["length"].cast("int")).alias("sizes"))
    state = sizes.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))).withColumn(
        "elites", F.array().cast("array<array<int>>"))

    def epoch(seed: int):
        def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = []
                for row in frame.itertuples():
                    own = row.sizes.tolist()
                    bins = evolve(own, capacity, [_groups(e) for e in row.elites], hash((seed, row.block, row.island)))
                    found.append((row.block, row.island, own, _labels(bins, len(own)), len(bins), len(bins) <= fewest(own, capacity)))
                yield pd.DataFrame(found, columns=["block", "island", "sizes", "bins", "n_bins", "done"])
        return run

    for k in range(epochs):
        state = state.repartition("block", "island").mapInPandas(
            epoch(k), "block long, island int, sizes array<int>, bins array<int>, n_bins int, done boolean").checkpoint()
        if k + 1 < epochs:  # every island gets the elite of the one before it
            migrant = state.select("block", ((F.col("island") + 1) % islands).alias("island"), F.col("bins").alias("migrant"))
            state = state.join(migrant, ["block", "island"]).withColumn("elites", F.array("bins", "migrant"))
    best = state.groupBy("block").agg(F.min_by("bins", F.struct("n_bins", "island")).alias("bins"))
    return blocks.join(best, "block")


def pack(pieces: DataFrame, capacity: int, block_items: int = 2000, epochs: int = 2, islands: int = 2,
         full: float = 0.995) -> DataFrame:
    """Put every row of ``pieces`` (with a ``length`` of 1 to ``capacity``) into a sequence.

    Adds sequence_id (any distinct numbers) and offset (the row's place in its
    sequence, without gaps from 0). Repeated rows are packed like any others.
    ``block_items`` bounds what one task packs at a time.
    """
    scratch_root(pieces.sparkSession)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    items, packed = pieces.select(F.struct(*columns).alias("item")), []
    for level in range(2):
        n = items.count()
        if not n:
            break
        n_blocks = -(-n // block_items)
        blocks = (items.groupBy(F.pmod(F.xxhash64("item", F.lit(level)), F.lit(n_blocks)).alias("block"))
                  .agg(F.sort_array(F.collect_list("item")).alias("items")).checkpoint())
        placed = _evolve_islands(blocks, capacity, epochs, islands).select(
            "block", F.explode(F.arrays_zip("items", "bins")).alias("x")).select("block", "x.items", "x.bins")
        sequences = placed.groupBy("block", "bins").agg(
            F.collect_list("items").alias("items"), F.sum("items.length").alias("filled")).checkpoint()
        last = level == 1 or n_blocks == 1
        packed.append(sequences.where(F.lit(last) | (F.col("filled") >= full * capacity)).select(
            ((F.col("block") * F.lit(1 << 20) + F.col("bins")) * 2 + F.lit(level)).alias("sequence_id"), "items"))
        if last:
            break
        items = sequences.where(F.col("filled") < full * capacity).select(F.explode("items").alias("item"))
    if not packed:
        return pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rows = functools.reduce(DataFrame.unionAll, packed)
    before = F.transform("items", lambda x, i: F.struct(x.alias("item"), F.aggregate(
        F.slice("items", F.lit(1), i), F.lit(0).cast("long"), lambda total, y: total + y["length"]).alias("offset")))
    return rows.select("sequence_id", F.explode(before).alias("x")).select("x.item.*", "sequence_id", "x.offset")


def pack_documents(docs: DataFrame, tokenizer_json: bytes, capacity: int = 4096) -> DataFrame:
    """The place of every piece of every document in sequences of at most ``capacity`` tokens."""
    scratch_root(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_json, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")).checkpoint()
    return pack(pieces, capacity)


def read_tokenizer(tokenizer_dir: str | None = None) -> bytes:
    """The lower-casing word tokenizer of a folder of tokenizers (default: $TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents of a folder into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer(tokenizer_dir))
