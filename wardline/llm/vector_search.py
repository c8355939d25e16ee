"""Exact top-k search by inner product with the threshold algorithm.

Candidates are dealt into blocks of bounded size. In a block, every dimension has
a list of its candidates sorted by value. For a query the lists are read in step
from the end that helps the score; every candidate met gets its full score, and
the search stops when even a vector made of the values at the current depth
could not reach the k-th best score found so far. Winners of the blocks meet in
a grouped ranking.
"""

from __future__ import annotations

import heapq
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.texts import read_table

#: Components of at most 23 bits keep inner products of up to 128 dimensions exact in double precision.
#: Vectors with larger ones are scored with whole numbers of any size.
LARGEST = 1 << 23


class SortedLists:
    """The candidates of one block with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(-vectors, axis=0, kind="stable").astype(np.int32).T.copy()
        self.values = np.take_along_axis(vectors, self.order.T, axis=0).T.copy()

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, scores) of the ``k`` best candidates but ``own``; ties go to the smaller id."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen, found, scores = np.zeros(n, bool), [], []
        seen[self.ids == own] = True
        at, depth = 0, min(n, 2 * k)
        while True:
            fresh = np.zeros(n, bool)
            fresh[self.order[up, at:depth]] = True
            fresh[self.order[down, n - depth:n - at]] = True
            if depth == n:  # also those that only lists of unused dimensions hold
                fresh[:] = True
            new = np.flatnonzero(fresh & ~seen)
            seen[new] = True
            found.append(new)
            scores.append(self.vectors[new] @ query)
            total = sum(map(len, found))
            if depth == n:
                break
            if total >= k:
                best = np.concatenate(scores)
                kth = np.partition(best, total - k)[total - k]
                if self.values[up, depth - 1] @ query[up] + self.values[down, n - depth] @ query[down] < kth:
                    break
            at, depth = depth, min(n, 2 * depth)
        places, best = np.concatenate(found), np.concatenate(scores)
        if len(best) > k:
            close = best >= np.partition(best, len(best) - k)[len(best) - k]
            places, best = places[close], best[close]
        top = np.lexsort((self.ids[places], -best))[:k]
        return places[top], best[top]


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def _wide(vectors: pd.Series) -> np.ndarray:
    """Which vectors hold a component too large for SortedLists."""
    return np.array([len(v) > 0 and bool((np.abs(np.asarray(v, float)) >= LARGEST).any()) for v in vectors], bool)


def _scored_whole(asked: pd.DataFrame, block: pd.DataFrame, k: int) -> list[pd.DataFrame]:
    """The ``k`` best of ``block`` for each query, by exact scores; one beyond 64 bits is an error."""
    found, vectors = [], [(i, list(map(int, v))) for i, v in zip(block["vec_id"].tolist(), block["vector"])]
    for own, query in zip(asked["vec_id"].tolist(), asked["vector"]) if vectors else ():
        query = list(map(int, query))
        best = heapq.nsmallest(k, ((-sum(map(mul, query, v)), i) for i, v in vectors if i != own))
        found.append(pd.DataFrame({"query_id": own, "vec_id": np.array([i for _, i in best], np.int64),
                                   "score": np.array([-s for s, _ in best], np.int64)}))
    return found


def integer_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x).

    Rows without an id, and vectors that are null or hold a null or non-finite
    component take no part. Of rows that repeat an id the least vector counts. A
    component that does not fit into 64 bits is an error that names its vector.
    """
    too_large = F.raise_error(F.concat(F.lit("component beyond 64 bits in vector "), F.col(vec_id).cast("string"))).cast("long")
    whole = F.transform(vector, lambda x: F.when(F.abs(x.cast("double") * scale) < float(1 << 63), F.floor(x.cast("double") * scale))
                        .otherwise(too_large))
    fit = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (rows.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & fit)
            .select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def top_k(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """The ``k`` best candidates of each query: (query_id, rank, vec_id, score).

    Both sides are (vec_id, vector of integers); shorter vectors count as filled
    up with zeros. A query never finds its own id. Every block of queries meets
    every block of candidates once, and a task holds one block of each.
    """
    n_blocks = max(1, -(-candidates.count() // block_rows))
    n_parts = max(1, -(-queries.count() // query_rows))

    def dealt(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        wide, large = _wide(asked["vector"]), _wide(block["vector"])
        found += _scored_whole(asked[wide], block, k) + _scored_whole(asked[~wide], block[large], k)
        asked, block = asked[~wide], block[~large]
        if len(asked) and len(block):
            width = max(asked["vector"].map(len).max(), block["vector"].map(len).max())
            lists = SortedLists(block["vec_id"].to_numpy(), _matrix(block["vector"], width))
            for own, query in zip(asked["vec_id"], _matrix(asked["vector"], width)):
                places, scores = lists.search(own, query, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": lists.ids[places], "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    near = (dealt(queries, "part", n_parts, "block", n_blocks).groupBy("part", "block")
            .cogroup(dealt(candidates, "block", n_blocks, "part", n_parts).groupBy("part", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


EMBEDDING_NEIGHBOURS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
  WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT q.vec_id AS query_id, row_number() OVER best AS rank, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
WINDOW best AS (PARTITION BY q.vec_id ORDER BY list_inner_product(q.v, c.v) DESC, c.vec_id)
QUALIFY row_number() OVER best <= 20
"""
