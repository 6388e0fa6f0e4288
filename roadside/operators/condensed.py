"""Stops condensed to counts that can be added up, and counting in either form.

Stops that agree in a few columns become one row with the number of stops and, for
each flag, how often it is true and false. Months and quarter hours stand for dates
and times. The columns keep their names, so a report that counts with the functions
here gives the same result from condensed stops as from single ones. Condensed stops
are much fewer, can be merged with later ones, and one set of them serves many reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadside.functions import count_false, count_true

STOPS = "stops_counted"
WARNINGS = "warnings_counted"
FLAGS = ["search_conducted", "is_arrested", "drugs_related_stop"]
MEASURES = [STOPS, WARNINGS, *(f"{flag}_{value}" for flag in FLAGS for value in ("true", "false"))]

# The columns that the stops of each condensed set keep.
SETS: dict[str, list[str]] = {
    "vehicles": ["vehicle_number"],
    "times": ["country_name", "stop_date", "stop_time"],
    "drivers": ["country_name", "driver_gender", "driver_age", "driver_race", "violation", "stop_duration"],
}


def _coarse(column: str) -> Column:
    """The month of a date, the quarter hour of a time, any other value as it is."""
    if column == "stop_date":
        return F.trunc(column, "month").alias(column)
    if column == "stop_time":
        minute = (F.floor(F.minute(column) / 15) * 15).cast("int")
        second = F.lit(0).cast("decimal(8,6)")
        return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.hour(column), minute, second).alias(column)
    return F.col(column)


def _is_condensed(stops: DataFrame) -> bool:
    return STOPS in stops.columns


def _sum(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0).cast("bigint"))


def stop_count(stops: DataFrame) -> Column:
    """The number of stops (bigint)."""
    return _sum(STOPS) if _is_condensed(stops) else F.count(F.lit(1))


def count_stops(stops: DataFrame, condition: Column) -> Column:
    """The number of stops for which a condition on the kept columns is true."""
    return _sum(F.when(condition, F.col(STOPS))) if _is_condensed(stops) else count_true(condition)


def true_count(stops: DataFrame, flag: str) -> Column:
    return _sum(f"{flag}_true") if _is_condensed(stops) else count_true(flag)


def false_count(stops: DataFrame, flag: str) -> Column:
    return _sum(f"{flag}_false") if _is_condensed(stops) else count_false(flag)


def warning_count(stops: DataFrame) -> Column:
    """The number of stops whose outcome mentions a warning."""
    if _is_condensed(stops):
        return _sum(WARNINGS)
    return count_true(F.lower("stop_outcome").contains("warning"))


def only_true(stops: DataFrame, flag: str) -> DataFrame:
    """The stops whose flag is true; of condensed ones only their number is right."""
    if _is_condensed(stops):
        return stops.withColumn(STOPS, F.col(f"{flag}_true")).filter(F.col(STOPS) > 0)
    return stops.filter(F.col(flag))


def total(stops: DataFrame, value: Column) -> Column:
    """The sum of a number over all stops."""
    return F.sum(value * F.col(STOPS)) if _is_condensed(stops) else F.sum(value)


def condense(stops: DataFrame, columns: list[str]) -> DataFrame:
    """One row for all single stops that agree in the coarse values of `columns`."""
    flags = [
        count(stops, flag).alias(f"{flag}_{value}")
        for flag in FLAGS for value, count in (("true", true_count), ("false", false_count))
    ]
    return stops.groupBy(*map(_coarse, columns)).agg(
        stop_count(stops).alias(STOPS), warning_count(stops).alias(WARNINGS), *flags
    )


def merge(*condensed: DataFrame) -> DataFrame:
    """Add up condensed stops of the same columns."""
    columns = [c for c in condensed[0].columns if c not in MEASURES]
    rows = reduce(DataFrame.unionByName, condensed)
    return rows.groupBy(*columns).agg(*[F.sum(m).alias(m) for m in MEASURES])
