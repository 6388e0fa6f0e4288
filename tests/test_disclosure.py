"""Records for public release: reference SQL and the law of enough vehicles."""

from __future__ import annotations

from collections import defaultdict

import pytest

from roadside.operators.disclosure import anonymous_stops
from roadside.schema import stop_schema


def _stops(spark, rows):
    """Made-up stops of one year and country, from (race, age, plate)."""
    names = stop_schema().names
    values = [{"id": i, "driver_race": r, "driver_age": a, "vehicle_number": p} for i, (r, a, p) in enumerate(rows)]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], stop_schema())


def test_levels_and_withheld_stops(spark):
    rows = (
        [("A", 20, f"P{i}") for i in range(10)] + [("A", 20, None)]   # enough plates of their own
        + [("B", 30, f"Q{i % 9}") for i in range(30)]                 # nine plates, ten with the next
        + [("C", 30, "R"), ("C", 30, None)]
        + [("B", 70, f"S{i}") for i in range(9)] + [(None, None, None)]  # nine plates at every level
    )
    levels = defaultdict(int)
    for r in anonymous_stops(_stops(spark, rows)).collect():
        levels[r["level"], r["driver_race"], r["age_group"]] += 1
    assert levels == {(1, "A", "18-25"): 11, (2, "any", "26-35"): 32}


def test_no_stops(spark):
    assert anonymous_stops(_stops(spark, [])).count() == 0
