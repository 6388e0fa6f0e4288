"""Hard negatives, compared with scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadside.llm.hard_negatives import mine_hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, `rank` string"


def made_up_vectors() -> list[tuple]:
    """Vectors in clusters with ties, repeated rows and rows that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 12))
    rows = [(n, (centres[n % 4] + rng.normal(size=12)).tolist(), int(rng.integers(4)), "x") for n in range(400)]
    rows += [(400 + n, rows[5][1], n % 3, "x") for n in range(60)]  # one vector under many ids
    rows += [rows[7], rows[7], (500, [0.0] * 12, 1, "x"), (520, [], 1, "x"), (540, rows[3][1][:5], 2, "x")]
    return rows + [
        (600, None, 1, "x"), (620, [1.0, None], 1, "x"), (640, [math.nan] * 12, 1, "x"), (660, [math.inf] * 12, 1, "x"),
        (None, rows[0][1], 1, "x"), (680, rows[0][1], None, "x"),
    ]


def by_brute_force(rows: list[tuple]) -> list[tuple]:
    usable = [
        (i, [math.floor(float(np.float32(x)) * 256) for x in v], label) for i, v, label, _ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, query, own in usable:
        if anchor % 20:
            continue
        scores = sorted((-sum(map(lambda x, y: x * y, query, v)), i, label) for i, v, label in usable if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == own][:5]:
            inside = [s for s in scores if s[2] != own and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [{}, {"vectors_per_block": 64, "anchors_per_block": 3}])
def test_negatives_equal_brute_force(spark, blocks):
    vectors = spark.createDataFrame(made_up_vectors(), COLUMNS).repartition(4)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0, **blocks)
    assert sorted(map(tuple, found.collect())) == by_brute_force(made_up_vectors())


def test_tables_without_anchors_or_rows(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert mine_hard_negatives(empty, F.col("vec_id") % 20 == 0).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "x"), (20, [1.0], 1, "x")], COLUMNS)
    assert mine_hard_negatives(one, F.col("vec_id") % 20 == 0).count() == 0
    assert mine_hard_negatives(one, F.lit(False)).count() == 0
