"""Mine hard negatives: other-label rows that score close to, but below, an anchor's positives.

A threshold join finds all pairs that score at least a threshold. In every block of
vectors, dimensions are sorted by rising energy, and each vector's first dimensions
are left out of the inverted index while their norm, times that of any query, can't
reach the threshold on its own. Scores are added up from the last dimensions back,
and a pair is dropped once what it has and the norms of what remains stay below the
threshold. The few pairs that are left are scored exactly.

Thresholds come from a first search of one block for each query, which starts high
and lowers its threshold until the query's score windows are full. As many rows are
in the whole table for certain, so the join over all blocks can use that threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadside.llm.vector_search import quantised, stacked

SEGMENT = 8  # dimensions added up at a time
FEW = 0.02  # of all pairs: from here on scoring the rest exactly costs less
FOUND = "anchor_id long, window int, positive_id long, positive_score long, vec_id long, score long"


class ThresholdIndex:
    """One block of vectors, to be searched for scores of at least a threshold."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.order = np.argsort((vectors**2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.edges = np.arange(0, vectors.shape[1] + SEGMENT, SEGMENT)
        self.left = self._norms_before_edges(self.vectors)
        self.largest = self.left[:, -1].max(initial=0)

    def _norms_before_edges(self, vectors: np.ndarray) -> np.ndarray:
        squares = np.pad(np.cumsum(vectors**2, axis=1), ((0, 0), (1, 0)))
        return np.sqrt(squares[:, np.minimum(self.edges, vectors.shape[1])]) * (1 + 1e-9)

    def join(self, queries: np.ndarray, thresholds: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, the places of all vectors that may score at least its threshold."""
        queries = queries[:, self.order]
        left = self._norms_before_edges(queries)
        # The last edge up to which the longest query can't lift a vector to the lowest threshold.
        too_low = self.left * left.max(axis=0) < thresholds.min()
        skipped = np.where(too_low.all(axis=1), len(self.edges) - 1, np.argmin(too_low, axis=1) - 1).clip(0)
        by_skipped = np.argsort(skipped, kind="stable")
        skipped, vectors, own_left = skipped[by_skipped], self.vectors[by_skipped], self.left[by_skipped]
        scores = np.zeros((len(queries), len(vectors)))
        possible = np.ones(scores.shape, bool)
        for segment in range(len(self.edges) - 2, -1, -1):
            dimensions = slice(self.edges[segment], self.edges[segment + 1])
            listed = np.searchsorted(skipped, segment, side="right")
            scores[:, :listed] += queries[:, dimensions] @ vectors[:listed, dimensions].T
            rest = np.maximum(skipped, segment)
            remaining = left[:, rest] * own_left[np.arange(len(vectors)), rest]
            possible = scores + remaining + 1e-6 >= thresholds[:, None]
            if possible.mean() <= FEW:
                break
        for row in possible:
            yield by_skipped[row]

    def search(self, asks: list[dict], thresholds: np.ndarray, k: int, same_label: bool) -> Iterator[list[np.ndarray]]:
        """For each ask and window, the (place, score) of the k best allowed rows that the join finds."""
        queries = padded([ask["vector"] for ask in asks], self.vectors.shape[1])
        for ask, query, places in zip(asks, queries, self.join(queries, thresholds)):
            allowed = ((self.labels[places] == ask["label"]) == same_label) & (self.ids[places] != ask["anchor_id"])
            places = places[allowed]
            scores = (self.vectors[places] @ query[self.order]).astype(np.int64)
            best = np.lexsort((self.ids[places], -scores))
            places, scores = places[best], scores[best]
            inside = [np.flatnonzero((scores >= w["low"]) & (scores <= w["high"]))[:k] for w in ask["windows"]]
            yield [np.stack([places[hits], scores[hits]]) for hits in inside]

    def thresholds(self, asks: list[dict], k: int, same_label: bool) -> np.ndarray:
        """A score for each ask that k rows of this block reach in every window, or the lowest there can be."""
        reach = np.array([np.linalg.norm(ask["vector"]) for ask in asks]) * self.largest + 1
        lowest = np.maximum([min(w["low"] for w in ask["windows"]) for ask in asks], -reach)
        found = np.minimum([max(w["high"] for w in ask["windows"]) for ask in asks], reach)
        found = np.maximum(found, lowest)
        waiting = np.arange(len(asks))
        step = (found - lowest) / 4
        while len(waiting):
            found[waiting] = np.maximum(found[waiting] - step[waiting], lowest[waiting])
            pending = [asks[at] for at in waiting]
            unfilled = []
            for at, windows in zip(waiting, self.search(pending, found[waiting], k, same_label)):
                if all(hits.shape[1] == k for hits in windows):
                    found[at] = min(hits[1, -1] for hits in windows)
                elif found[at] > lowest[at]:
                    unfilled.append(at)
            waiting = np.array(unfilled, int)
        return found


def padded(vectors: list[list[float]], width: int) -> np.ndarray:
    """The vectors as rows of `width`; shorter ones end in zeros, what is beyond meets only zeros."""
    return np.array([(vector + [0.0] * width)[:width] for vector in vectors]).reshape(len(vectors), width)


def best_in_windows(
    candidates: DataFrame, asks: DataFrame, k: int, same_label: bool, vectors_per_block: int, asks_per_block: int
) -> DataFrame:
    """The `k` best candidates in each window of each ask, see FOUND, with their `rank`."""
    counts = candidates.agg(F.count("*")).first()[0], asks.agg(F.count("*")).first()[0]
    n_blocks, n_ask_blocks = (-(-n // size) or 1 for n, size in zip(counts, (vectors_per_block, asks_per_block)))

    # The row's place in the table spreads equal rows too.
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)).cast("int")
    blocks = candidates.withColumn("v", block)
    asking = asks.withColumn("q", F.pmod(F.xxhash64("anchor_id"), F.lit(n_ask_blocks)).cast("int"))

    def index(rows: pa.Table) -> ThresholdIndex:
        width = max(map(len, rows["vector"]), default=0)
        return ThresholdIndex(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), stacked(rows["vector"], width))

    def set_thresholds(rows: pa.Table, asks: pa.Table) -> pa.Table:
        found = index(rows).thresholds(asks.to_pylist(), k, same_label) if rows.num_rows and asks.num_rows else []
        return pa.table({"anchor_id": asks["anchor_id"][:len(found)], "threshold": pa.array(found, pa.float64())})

    def search(rows: pa.Table, asks: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and asks.num_rows:
            block, pending = index(rows), asks.to_pylist()
            for ask, windows in zip(pending, block.search(pending, asks["threshold"].to_numpy(), k, same_label)):
                for number, (window, hits) in enumerate(zip(ask["windows"], windows)):
                    common = ask["anchor_id"], number, window["positive_id"], window["positive_score"]
                    found += [(*common, block.ids[place], score) for place, score in hits.T]
        columns = zip(*found) if found else [()] * 6
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
        names = ["anchor_id", "window", "positive_id", "positive_score", "vec_id", "score"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Each block of asks first meets a single block of vectors.
    first = F.pmod(F.col("q"), F.lit(n_blocks))
    meeting = blocks.withColumn("q", every(n_ask_blocks)).filter(first == F.col("v"))
    thresholds = meeting.groupBy("v", "q").cogroup(asking.withColumn("v", first).groupBy("v", "q")).applyInArrow(
        set_thresholds, "anchor_id long, threshold double"
    )
    asking = asking.join(thresholds, "anchor_id", "left").fillna(float("-inf"), ["threshold"])
    found = blocks.withColumn("q", every(n_ask_blocks)).groupBy("v", "q").cogroup(
        asking.withColumn("v", every(n_blocks)).groupBy("v", "q")
    ).applyInArrow(search, FOUND)
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    percent: tuple[int, int] = (30, 90), scale: int = 256,
    vectors_per_block: int = 4096, anchors_per_block: int = 512,
) -> DataFrame:
    """The best-scoring rows of other labels in a window below each anchor's positives.

    `vectors` has `vec_id`, `embedding` and `label`; `is_anchor` picks the anchors. A
    score is the inner product of components quantised to floor(scale * x). An
    anchor's positives are its best other rows of the same label; a negative's score
    is from `percent[0]` to `percent[1]` percent of the positive's. Returns `anchor_id`,
    `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`; ties go
    to smaller ids, and pairs without negatives have no rows.

    Rows without an id or label, and vectors that are null or hold null or non-finite
    components, take no part; shorter vectors end in zeros. Repeated rows are
    candidates each, but never of an anchor with their id; of an anchor id with
    several rows, the smallest label and vector ask. Scores must stay below 2**46.
    """
    rows = vectors.select(
        "vec_id", F.col("label").cast("int").alias("label"),
        quantised(F.col("embedding"), scale).alias("vector"), is_anchor.alias("is_anchor"),
    ).filter("vec_id is not null and label is not null and vector is not null")
    candidates = rows.select("vec_id", "label", "vector")
    anchors = rows.filter("is_anchor").groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "vector")).alias("row")
    ).select("anchor_id", "row.*")

    def windows(positive_id: Column, positive_score: Column, low: Column, high: Column) -> Column:
        return F.struct(
            positive_id.cast("long").alias("positive_id"), positive_score.cast("long").alias("positive_score"),
            low.cast("double").alias("low"), high.cast("double").alias("high"),
        )

    def search(asks: DataFrame, k: int, same_label: bool) -> DataFrame:
        return best_in_windows(candidates, asks, k, same_label, vectors_per_block, anchors_per_block)

    anything = windows(F.lit(None), F.lit(None), F.lit(float("-inf")), F.lit(float("inf")))
    found = search(anchors.withColumn("windows", F.array(anything)), positives, same_label=True)
    score = F.col("score")
    below = windows(F.col("vec_id"), score, F.ceil(score * percent[0] / 100), F.floor(score * percent[1] / 100))
    # At most `positives` windows for each anchor.
    asks = anchors.join(found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(below)).alias("windows")), "anchor_id")
    return search(asks, negatives, same_label=False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
