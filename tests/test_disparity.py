"""Adjusted search odds: the conditions that only the best fit meets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadside.operators.cleaning import clean_stops
from roadside.operators.disparity import FACTORS, adjusted_search_disparity
from roadside.functions.bands import known_age_group
from roadside.sources.stops import load_stops


def check_best_fit(cleaned):
    """Searches beyond the expected ones equal the value's effect, and none are left over."""
    got = {(r["factor"], r["value"]): r for r in adjusted_search_disparity(cleaned).collect()}
    stops = cleaned.filter("search_conducted is not null").select(
        "search_conducted", *FACTORS[:4], known_age_group("driver_age").alias("age_group"),
        F.hour("stop_time").cast("string").alias("stop_hour"),
    ).collect()
    scores = np.array([sum(np.log(got[f, r[f]]["odds_ratio"]) for f in FACTORS) for r in stops])
    searched = np.array([r["search_conducted"] for r in stops], float)
    low, high = -50.0, 50.0
    for _ in range(200):  # the constant at which expected and actual searches agree
        constant = (low + high) / 2
        expected = 1 / (1 + np.exp(-scores - constant))
        low, high = (constant, high) if expected.sum() < searched.sum() else (low, constant)
    for (factor, value), row in got.items():
        own = np.array([r[factor] == value for r in stops])
        assert row["stops"] == own.sum() > 0
        assert (searched - expected)[own].sum() == pytest.approx(np.log(row["odds_ratio"]), abs=1e-6)
    for factor in FACTORS:
        assert np.prod([r["odds_ratio"] for (f, _), r in got.items() if f == factor]) == pytest.approx(1, abs=1e-9)


def test_best_fit_of_all_stops(spark, sf0001):
    check_best_fit(clean_stops(load_stops(spark, sf0001)))


def test_best_fit_with_odd_rows(spark, odd_dir):
    check_best_fit(clean_stops(load_stops(spark, odd_dir)))


def test_a_value_that_is_always_searched_has_a_finite_ratio(spark, sf0001):
    stops = clean_stops(load_stops(spark, sf0001)).limit(300)
    check_best_fit(stops.withColumn("search_conducted", F.col("driver_gender") == "M"))


@pytest.mark.parametrize("searched", [True, False, None])
def test_no_rows_without_a_difference(spark, sf0001, searched):
    stops = clean_stops(load_stops(spark, sf0001)).withColumn("search_conducted", F.lit(searched).cast("boolean"))
    assert adjusted_search_disparity(stops).count() == 0
