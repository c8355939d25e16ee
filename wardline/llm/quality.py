"""Text quality by a small convolutional network over bytes.

A text is covered by overlapping chunks. Learned filters run over the bytes of
each chunk and are max-pooled there; the largest and the mean response of each
filter over all chunks feed a small hidden layer that gives one probability.
(The two agree where a text repeats itself, and differ in ordinary prose.)

Fitting uses a bounded sample of labelled texts on the machine that starts the
job. Scoring runs in Spark tasks over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardline.llm.texts import flat, join_bytes, read_table, slices

CHUNK, WIDTH, SIGNS, FILTERS, HIDDEN = 64, 5, 6, 16, 16
NOTHING = 256  # the sign that fills a text's last chunk; its embedding is zero


@dataclass
class Network:
    signs: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> "Network":
        def draw(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)
        signs = draw(257, SIGNS, scale=0.5)
        signs[NOTHING] = 0
        return cls(signs, draw(WIDTH * SIGNS, FILTERS, scale=0.4), np.zeros(FILTERS, np.float32),
                   draw(2 * FILTERS + 1, HIDDEN, scale=0.2), np.zeros(HIDDEN, np.float32), draw(HIDDEN, scale=0.2),
                   np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [*vars(self).values()]


def _laid_out(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of all texts, each filled up to whole chunks, and each text's first chunk."""
    sizes = np.diff(offsets)
    chunks = -(-(sizes + WIDTH - 1) // CHUNK)
    first = np.concatenate([[0], np.cumsum(chunks)])
    signs = np.full(first[-1] * CHUNK + WIDTH - 1, NOTHING, np.int16)
    signs[np.arange(len(data)) + np.repeat(first[:-1] * CHUNK - offsets[:-1], sizes)] = data
    return signs, first


def _pooled(net: Network, signs: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each filter's largest response in each chunk, and where it was."""
    n = (len(signs) - WIDTH + 1) // CHUNK
    out = np.empty((n, FILTERS), np.float32)
    at = np.empty((n, FILTERS), np.int64) if places else None
    step = 2048  # chunks at once, so that the responses stay in cache
    for k in range(0, n, step):
        part = signs[k * CHUNK:min(n, k + step) * CHUNK + WIDTH - 1]
        windows = np.lib.stride_tricks.sliding_window_view(net.signs[part].ravel(), WIDTH * SIGNS)[::SIGNS]
        found = windows @ net.filters
        found[part[:len(found)] == NOTHING] = -1e9  # past the end of a text
        found = found.reshape(-1, CHUNK, FILTERS)
        if places:
            top = found.argmax(axis=1)
            at[k:k + step] = top + (np.arange(len(top)) + k)[:, None] * CHUNK
            out[k:k + step] = np.take_along_axis(found, top[:, None], axis=1)[:, 0]
        else:
            out[k:k + step] = found.max(axis=1)
    return np.maximum(out + net.bias, 0), at


def _combined(pooled: np.ndarray, first: np.ndarray) -> np.ndarray:
    """By text: the largest and the mean response, and one over the number of chunks, which tells how far the two can differ."""
    few = 1 / np.diff(first)[:, None].astype(np.float32)
    return np.hstack([np.maximum.reduceat(pooled, first[:-1]), np.add.reduceat(pooled, first[:-1]) * few, few])


def _probability(net: Network, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(features @ net.hidden + net.hidden_bias, 0)
    return 1 / (1 + np.exp(-np.clip(hidden @ net.out + net.out_bias, -30, 30))), hidden


def scores(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of each text between two offsets; an empty text is one empty chunk."""
    signs, first = _laid_out(data, offsets)
    return _probability(net, _combined(_pooled(net, signs)[0], first))[0]


def _slopes(net: Network, texts: list[bytes], labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradient of the weighted log loss; only the places that won their pool take part."""
    signs, first = _laid_out(*join_bytes(texts))
    pooled, at = _pooled(net, signs, places=True)
    features = _combined(pooled, first)
    p, hidden = _probability(net, features)
    d_out = ((p - labels) * weight / len(labels)).astype(np.float32)
    d_hidden = d_out[:, None] * net.out * (hidden > 0)
    d_features = d_hidden @ net.hidden.T
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    d_pooled = d_features[row, FILTERS:2 * FILTERS] / np.diff(first)[row, None] + d_features[row, :FILTERS] * (pooled == features[row, :FILTERS])
    d_pooled = np.where(pooled > 0, d_pooled, 0).astype(np.float32)
    seen = signs[at[..., None] + np.arange(WIDTH)]  # chunk, filter, place in the filter
    filters = net.filters.reshape(WIDTH, SIGNS, FILTERS)
    d_filters = np.einsum("cf,cfws->wsf", d_pooled, net.signs[seen], optimize=True)
    d_signs = np.zeros_like(net.signs)
    for w in range(WIDTH):
        by_sign = np.zeros((257, FILTERS), np.float32)
        np.add.at(by_sign, (seen[:, :, w], np.arange(FILTERS)), d_pooled)
        d_signs += by_sign @ filters[w].T
    d_signs[NOTHING] = 0
    return [d_signs, d_filters.reshape(net.filters.shape), d_pooled.sum(axis=0), features.T @ d_hidden, d_hidden.sum(axis=0),
            hidden.T @ d_out, d_out.sum(keepdims=True)]


def fit(texts: list[bytes], labels: list[int], epochs: int = 14, batch: int = 32, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit by Adam; both labels weigh the same in total. One label alone gives a constant answer."""
    rng = np.random.default_rng(seed)
    net, y = Network.fresh(rng), np.array(labels, np.float32)
    if len(set(labels)) < 2:
        net.out[:], net.out_bias[:] = 0, 5.0 if labels and labels[0] else 0.0
        return net
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    mean, square, step = [np.zeros_like(w) for w in net.weights()], [np.zeros_like(w) for w in net.weights()], 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), batch):
            some, step = order[k:k + batch], step + 1
            now = rate * (1 - epoch / epochs)
            for w, g, m, s in zip(net.weights(), _slopes(net, [texts[i] for i in some], y[some], weight[some]), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def with_excerpts(texts: list[bytes], labels: list[int], seed: int) -> tuple[list[bytes], list[int]]:
    """Add a short stretch of each text under the text's label, so that short texts are learned as well."""
    rng = np.random.default_rng(seed)
    starts, sizes = rng.random(len(texts)), np.exp(rng.uniform(np.log(15), np.log(400), len(texts)))
    some = [t[at:at + int(n)].split(b" ", 1)[-1] for t, n, u in zip(texts, sizes, starts) for at in [int(u * max(0, len(t) - n))]]
    return texts + some, labels + labels


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all ids, never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, most: int = 1200, most_bytes: int = 20_000, seed: int = 7) -> Network:
    """Fit on up to ``most`` labelled documents of each quality that aren't held out.

    The sample is drawn by a hash of the id. Documents of more than ``most_bytes``
    are scored like any others but not fitted on, which bounds the sample's size.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality")
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most) for q in (0, 1)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= most_bytes)
    rows = texts.join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id").select("doc_id", "quality", "text").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["text"]))
    return fit(*with_excerpts([r["text"].encode() for r in rows], [r["quality"] for r in rows], seed), seed=seed)


def score(docs: DataFrame, net: Network, text: str = "text", out: str = "score") -> DataFrame:
    """Add column ``out``, the probability that a text is good; null counts as empty."""
    rows = docs.drop(out)
    schema = StructType([*rows.schema.fields, StructField(out, DoubleType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 1 << 20):
            found = scores(net, *flat(part.column(text))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], names=[*part.schema.names, out])

    return rows.mapInArrow(run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document of a folder, learned from its table of labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    net = fit_on(docs, read_table(spark, data_dir, "labels"))
    return score(docs, net).select("doc_id", held_out().alias("held_out"), "score",
                                   (F.col("score") >= 0.5).cast("int").alias("predicted"))
