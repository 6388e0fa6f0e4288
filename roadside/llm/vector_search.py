"""Exact top-k search over integer vectors with an impact-ordered index.

The components of a block of vectors are split into eight segments of equal size by
quantised impact: the largest magnitudes first. A block of queries adds up its scores
one segment at a time, highest impact first. What the remaining segments can still
add is bounded by the norm of what is left of a vector, times the query's norm over
just those places (Cauchy-Schwarz), so a vector is given up only when it provably
can't reach the best k. Once few are left, the others' components aren't read any
more, and the possible members are rescored with all of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 8
FIRST_PROOF = 5  # before this many segments the bounds can't decide
FEW = 8  # possible members for each that is wanted, from which on rescoring them costs less


class ImpactIndex:
    """One block of vectors, its components grouped into segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        left, impacts = self.vectors.copy(), np.abs(self.vectors)
        floors = np.quantile(impacts, 1 - np.arange(1, SEGMENTS + 1) / SEGMENTS) if impacts.size else [0.0]
        self.segments = []
        for floor in floors:
            segment = np.where(np.abs(left) >= floor, left, 0)
            left = left - segment
            self.segments.append((segment, left != 0, np.sqrt((left**2).sum(axis=1))))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """(query id, place in `ids`, score) of the k best other vectors, ties to smaller ids."""
        squares = queries**2
        own = query_ids[:, None] == self.ids[None, :]
        scores = np.zeros((len(queries), len(self.ids)))
        possible = ~own
        at = max(len(self.ids) - k, 0)
        for number, (segment, places, rest) in enumerate(self.segments, 1):
            scores += queries @ segment.T
            if number < FIRST_PROOF and number < len(self.segments):
                continue
            slack = np.sqrt(squares @ places.T) * rest[None, :] * (1 + 1e-9) + 1e-6
            sure = np.where(own, -np.inf, scores - slack)
            reached = np.partition(sure, at, axis=1)[:, at:at + 1]  # k vectors have this much for certain
            possible = ~own & (scores + slack >= reached)
            if possible.sum() <= FEW * k * len(queries):
                break
        for row, query_id in enumerate(query_ids):
            members = np.flatnonzero(possible[row])
            exact = (self.vectors[members] @ queries[row]).astype(np.int64)
            best = np.lexsort((self.ids[members], -exact))[:k]
            for member, score in zip(members[best], exact[best]):
                yield query_id, member, score


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, or null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def stacked(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors.to_pylist()):
        row[:len(vector)] = vector
    return rows


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
    vectors_per_block: int = 2048, queries_per_block: int = 1024,
) -> DataFrame:
    """The `k` best rows for each query by integer inner product: `query_id`, `rank`, `vec_id`, `score`.

    `vectors` has `vec_id` and `embedding`; `is_query` picks the query rows. All
    rows but those with the query's own id are candidates; fewer than `k` give
    all. Every block of queries meets every block of vectors in a task of its own
    and sends on only its `k` best, so no task or the driver holds all of either.

    Vectors that are null or hold null or non-finite components take no part, nor
    do null ids; an empty vector scores 0. Repeated rows are candidates each, but
    ask once. An id with several vectors asks with each of them, and every
    candidate counts once, with its best score.
    """
    rows = vectors.select(
        "vec_id", quantised(F.col("embedding"), scale).alias("vector"), is_query.alias("is_query")
    ).filter("vec_id is not null and vector is not null")
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    n_blocks, n_query_blocks = (-(-n // size) or 1 for n, size in zip(counts, (vectors_per_block, queries_per_block)))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    vector_block = F.pmod(F.xxhash64("vec_id", "vector", F.lit("vector")), F.lit(n_blocks)).cast("int")
    indexed = rows.select("vec_id", "vector", vector_block.alias("v"), every(n_query_blocks).alias("q"))
    # All vectors of an id are in one block, where their answers are merged.
    query_block = F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(n_query_blocks)).cast("int")
    asking = rows.filter("is_query").select("vec_id", "vector").distinct().select(
        "vec_id", "vector", query_block.alias("q"), every(n_blocks).alias("v")
    )

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if candidates.num_rows and queries.num_rows:
            width = max(len(v) for side in (candidates, queries) for v in side["vector"])
            index = ImpactIndex(candidates["vec_id"].to_numpy(), stacked(candidates["vector"], width))
            best: dict[tuple, int] = {}
            for query_id, member, score in index.search(queries["vec_id"].to_numpy(), stacked(queries["vector"], width), k):
                best[query_id, member] = max(score, best.get((query_id, member), score))
            found = [(query_id, index.ids[member], score) for (query_id, member), score in best.items()]
        columns = zip(*found) if found else ((), (), ())
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns))))

    partial = indexed.groupBy("v", "q").cogroup(asking.groupBy("v", "q")).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
