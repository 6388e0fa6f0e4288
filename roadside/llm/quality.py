"""Score document quality with a factorisation machine.

A text becomes a sparse vector of hashed words, structure statistics and its
recorded length. The model adds a weight per feature and a low-rank weight per
pair of features. All pairs together cost linear time, since

    sum over pairs <v_i, v_j> x_i x_j  =  (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_SLOTS = 1 << 14
BINS = 12
BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'", b"!?", b"|<>{}[]\\/=_~^`", b"#$%&*+@"]
GROUP_OF_BYTE = np.full(256, len(BYTE_GROUPS))
for _group, _bytes in enumerate(BYTE_GROUPS):
    GROUP_OF_BYTE[list(_bytes)] = _group
N_STATISTICS = len(BYTE_GROUPS) + 7
FEATURES = WORD_SLOTS + N_STATISTICS * BINS
SENTENCE_ENDS = re.compile(rb"[.!?]\s|\n")


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray  # one per feature
    factors: np.ndarray  # a row per feature

    def margin(self, features: np.ndarray, values: np.ndarray) -> float:
        scaled = self.factors[features] * values[:, None]
        pairs = (scaled.sum(axis=0) ** 2).sum() - (scaled**2).sum()
        return self.bias + self.weights[features] @ values + 0.5 * pairs

    def score(self, features: np.ndarray, values: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.margin(features, values)))))


def share_bin(share: float) -> int:
    """Bins that are finest near 0, where most shares lie."""
    return min(BINS - 1, int(math.sqrt(share) * BINS))


def size_bin(size: int) -> int:
    return min(BINS - 1, int(math.log2(size + 1) / 1.5))


def text_features(text: bytes, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a whole text; an empty one has statistics only."""
    words = text.split()
    n = max(len(words), 1)
    bytes_in = np.bincount(GROUP_OF_BYTE, weights=np.bincount(np.frombuffer(text, np.uint8), minlength=256))
    sentences = SENTENCE_ENDS.split(text)
    statistics = [share_bin(count / max(len(text), 1)) for count in bytes_in[:len(BYTE_GROUPS)]]
    statistics += [
        share_bin(1 - len(set(words)) / n),
        share_bin(sum(map(bytes.__eq__, words, words[1:])) / n),
        share_bin(1 - len(set(sentences)) / len(sentences)),
        size_bin(len(words)),
        size_bin(len(text) // n),
        size_bin(len(words) // len(sentences)),
        size_bin(max(n_chars or 0, 0)),
    ]
    slots, counts = np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_SLOTS, return_counts=True)
    features = np.concatenate([slots, WORD_SLOTS + BINS * np.arange(N_STATISTICS) + statistics]).astype(np.int32)
    values = np.concatenate([np.sqrt(counts / n) * 0.5, np.ones(N_STATISTICS)])
    return features, values


def learn(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, epochs: int = 12,
    batch: int = 128, rate: float = 0.01, decay: float = 1e-4, seed: int = 1,
) -> FactorisationMachine:
    """Fit by Adam on the logistic loss. Without examples of both labels every score is the share of label 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    random = np.random.default_rng(seed)
    # The last row of parameters is the bias, a feature that every example has.
    table = np.concatenate([np.zeros((FEATURES + 1, 1)), random.normal(0, 0.05, (FEATURES + 1, rank))], axis=1)
    table[FEATURES] = [math.log(share / (1 - share)), *[0] * rank]
    mean, square = np.zeros_like(table), np.zeros_like(table)
    step = 0
    for _ in range(epochs if 0 < labels.sum() < len(labels) else 0):
        order = random.permutation(len(examples))
        for chosen in np.split(order, range(batch, len(order), batch)):
            sizes = [len(examples[i][0]) for i in chosen]
            starts = np.cumsum([0, *sizes[:-1]])
            features = np.concatenate([examples[i][0] for i in chosen])
            values = np.concatenate([examples[i][1] for i in chosen])
            scaled = table[features, 1:] * values[:, None]
            sums = np.add.reduceat(scaled, starts)
            pairs = (sums**2).sum(axis=1) - np.add.reduceat((scaled**2).sum(axis=1), starts)
            margins = table[FEATURES, 0] + np.add.reduceat(table[features, 0] * values, starts) + 0.5 * pairs
            errors = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[chosen]) / len(chosen)
            weight = np.repeat(errors, sizes) * values
            slopes = np.column_stack([weight, weight[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)])
            gradient = np.column_stack([np.bincount(features, column, FEATURES + 1) for column in slopes.T])
            gradient[FEATURES, 0] = errors.sum()
            gradient[:FEATURES] += decay * table[:FEATURES]
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    table = table.astype(np.float32)
    table[FEATURES, 1:] = 0
    return FactorisationMachine(float(table[FEATURES, 0]), table[:FEATURES, 0], table[:FEATURES, 1:])


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_quality_model(documents: DataFrame, labels: DataFrame, max_examples: int = 6000) -> FactorisationMachine:
    """Fit the model on at most `max_examples` labelled documents that are not held out.

    The sample is the same for the same labels: the smallest hashes of the id.
    Repeated labels of an id count as 1 if any does; null ids, labels or texts
    are no examples. Of an id with several texts the one that sorts first counts.
    """
    sample = (
        labels.filter(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .filter("doc_id is not null and quality is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    # One text for each id, so that repeated ids don't exceed the bound either.
    rows = (
        documents.select("doc_id", "text", "n_chars").filter("text is not null")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id").agg(F.min(F.struct("text", "n_chars", "quality")).alias("example")).select("example.*")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lengths, quality = batch.columns
            pairs = [text_features(*row) for row in zip(texts.cast(pa.binary()).to_pylist(), lengths.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.tobytes() for f, _ in pairs], pa.binary()),
                 pa.array([v.astype(np.float32).tobytes() for _, v in pairs], pa.binary()),
                 quality.cast(pa.int32())],
                names=["features", "values", "quality"],
            )

    found = rows.mapInArrow(extract, "features binary, values binary, quality int").toArrow()
    # Rows arrive in any order; sorting makes the fit repeatable.
    found = sorted(zip(*(column.to_pylist() for column in found.columns)))
    examples = [(np.frombuffer(f, np.int32), np.frombuffer(v, np.float32)) for f, v, _ in found]
    return learn(examples, np.array([quality for *_, quality in found], dtype=float))


def score_quality(documents: DataFrame, model: FactorisationMachine, threshold: float = 0.7) -> DataFrame:
    """All columns of `documents` with `score` (0 to 1, higher is better) and `predicted` (1 from `threshold` on).

    Only `text` and `n_chars` are looked at. A null text counts as empty and a
    null length as 0; both are scored. Columns already called `score` or
    `predicted` are replaced.
    """
    documents = documents.drop("score", "predicted")
    text_at, length_at = documents.columns.index("text"), documents.columns.index("n_chars")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).cast(pa.binary()).to_pylist()
            lengths = batch.column(length_at).to_pylist()
            scores = [model.score(*text_features(text or b"", n)) for text, n in zip(texts, lengths)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"]
            )

    scored = documents.mapInArrow(score, documents.withColumn("score", F.lit(0.0)).schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
