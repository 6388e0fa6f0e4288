"""How a driver's race and gender bear on being searched, all else held equal."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadside.functions import count_true
from roadside.functions.bands import known_age_group

FACTORS = ["driver_race", "driver_gender", "country_name", "violation", "age_group", "stop_hour"]
RESULT = "factor string, value string, stops bigint, odds_ratio double"
# The error left after a Newton step is about the square of the step.
LAST_STEP = 1e-7


def adjusted_search_disparity(cleaned: DataFrame) -> DataFrame:
    """The odds ratio of a search for every value of six factors.

    `cleaned` are cleaned stops; those that don't say whether there was a search are
    left out. The odds come from a logistic regression with one effect per value
    (NULL is a value) and a penalty of half the sum of the squared effects, so the
    ratios of a factor multiply to 1. Without stops, or if all or none were searched,
    there are no rows.

    Stops are condensed to one row per combination of values before the fit, which
    then takes a few passes over those rows. The driver holds one number for each
    pair of values, so the factors have to be categories.
    """
    cells = cleaned.filter("search_conducted is not null").groupBy(
        *FACTORS[:4],
        known_age_group("driver_age").alias("age_group"),
        F.hour("stop_time").cast("string").alias("stop_hour"),
    ).agg(F.count(F.lit(1)).alias("stops"), count_true("search_conducted").alias("searches"))
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stops, searches = cells.agg(F.sum("stops"), F.sum("searches")).first()
        if not searches or searches == stops:
            return cells.sparkSession.createDataFrame([], RESULT)
        places = [f"{f}_place" for f in FACTORS]
        indexer = StringIndexer(inputCols=FACTORS, outputCols=places, handleInvalid="keep").fit(cells)
        values = [(f, v) for f, labels in zip(FACTORS, indexer.labelsArray) for v in [*labels, None]]
        first = {f"{f}_place": values.index((f, labels[0] if labels else None))
                 for f, labels in zip(FACTORS, indexer.labelsArray)}
        placed = indexer.transform(cells).select(
            *[(F.col(p) + first[p]).cast("int").alias(p) for p in places], "stops", "searches"
        )
        effects, counts = _fit(placed, places, len(values), np.log(searches / (stops - searches)))
    finally:
        cells.unpersist()
    rows = [(f, v, int(n), float(np.exp(e))) for (f, v), n, e in zip(values, counts, effects) if n]
    return cleaned.sparkSession.createDataFrame(rows, RESULT)


def _fit(cells: DataFrame, places: list[str], size: int, constant: float) -> tuple[np.ndarray, np.ndarray]:
    """Newton's method from equal effects; returns the effects and each value's stops."""
    point = np.append(np.zeros(size), constant)  # the constant comes last
    penalty = np.append(np.ones(size), 0.0)
    best, step = -np.inf, np.zeros(size + 1)
    while True:
        likelihood, gradient, curvature, counts = _derivatives(cells, places, point)
        value = likelihood - (penalty * point**2).sum() / 2
        if value < best - 1e-9 * abs(best):  # the step went too far
            step /= 2
            point -= step
            continue
        best = value
        step = np.linalg.solve(curvature + np.diag(penalty), gradient - penalty * point)
        point = point + step
        if np.abs(step).max() < LAST_STEP:
            return point[:-1], counts


def _derivatives(cells: DataFrame, places: list[str], point: np.ndarray):
    """Log-likelihood, its gradient and negated second derivatives, and stops per value.

    Each row adds to every pair of its values, and a value paired with itself holds the
    value's own sums.
    """
    effects = F.lit(point[:-1].tolist())
    score = sum((F.get(effects, F.col(p)) for p in places), F.lit(float(point[-1])))
    chance = 1 / (1 + F.exp(-F.col("score")))
    softplus = F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
    pairs = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for i, a in enumerate(places) for b in places[i:]])
    sums = (
        cells.withColumn("score", score)
        .select(
            F.explode(pairs).alias("pair"), "stops",
            (F.col("searches") - F.col("stops") * chance).alias("excess"),
            (F.col("stops") * chance * (1 - chance)).alias("weight"),
            (F.col("searches") * F.col("score") - F.col("stops") * softplus).alias("likelihood"),
        )
        .groupBy("pair.a", "pair.b")
        .agg(*[F.sum(c).alias(c) for c in ("stops", "excess", "weight", "likelihood")])
        .toPandas()
    )
    size = len(point) - 1
    gradient, counts, curvature = np.zeros(size + 1), np.zeros(size), np.zeros((size + 1, size + 1))
    curvature[sums.a, sums.b] = curvature[sums.b, sums.a] = sums.weight
    own = sums[sums.a == sums.b]
    gradient[own.a], counts[own.a] = own.excess, own.stops
    curvature[own.a, -1] = curvature[-1, own.a] = own.weight
    # Every stop has one value of each factor, so the whole is each factor's sum.
    gradient[-1] = own.excess.sum() / len(places)
    curvature[-1, -1] = own.weight.sum() / len(places)
    return own.likelihood.sum() / len(places), gradient, curvature, counts
