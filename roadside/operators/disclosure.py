"""Stop records that can be published without showing who was stopped."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadside.functions.bands import known_age_group
from roadside.operators import copies
from roadside.operators.cleaning import CLEAN_STOP_TABLE_SQL
from roadside.operators.oracle_sql import AGE_GROUP_SQL

PROFILE = ["stop_year", "country_name", "driver_gender", "driver_race", "age_group"]
# What each level shows as 'any'.
HIDDEN = {1: [], 2: ["driver_race"], 3: ["driver_race", "age_group"]}
PUBLISHED = ["violation", "search_conducted", "stop_outcome", "is_arrested", "drugs_related_stop"]


def anonymous_stops(cleaned: DataFrame, min_vehicles: int = 10) -> DataFrame:
    """Stops without plates or dates, each under a profile that many vehicles share.

    `cleaned` are cleaned stops. A stop is released at the first level at which the
    stops still waiting with the same shown profile have `min_vehicles` different
    plates; the others are withheld. NULL is a value of a profile, but not a plate.

    Whether a profile is released doesn't depend on the single stop, so levels are
    decided on one row per profile. That row lists no more than `min_vehicles` plates:
    with fewer the list is complete, and with as many the profile is released at once.
    """
    stops = cleaned.select(
        F.year("stop_date").alias("stop_year"), "country_name", "driver_gender", "driver_race",
        known_age_group("driver_age").alias("age_group"), *PUBLISHED, "vehicle_number",
    )
    plates = Window.partitionBy(*PROFILE).orderBy(F.asc_nulls_last("vehicle_number"))
    profiles = (
        copies.together(stops.select(*PROFILE, "vehicle_number"), [*PROFILE, "vehicle_number"]).distinct()
        .withColumn("n", F.row_number().over(plates)).filter(F.col("n") <= min_vehicles)
        .groupBy(*PROFILE).agg(F.collect_list("vehicle_number").alias("plates"))
        .withColumn("level", F.lit(None).cast("int"))
    )
    for level, hidden in HIDDEN.items():
        alike = Window.partitionBy(*[c for c in PROFILE if c not in hidden])
        waiting = F.when(F.col("level").isNull(), F.col("plates"))
        together = F.size(F.array_distinct(F.flatten(F.collect_list(waiting).over(alike))))
        profiles = profiles.withColumn("together", together).withColumn(
            "level", F.coalesce("level", F.when(F.col("together") >= min_vehicles, F.lit(level)))
        )
    released = profiles.filter("level is not null").select("level", *[F.col(c).alias(f"_{c}") for c in PROFILE])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PROFILE])
    shown = [
        F.when(F.col("level").isin([n for n, hidden in HIDDEN.items() if c in hidden]), "any").otherwise(F.col(c)).alias(c)
        if c in HIDDEN[3] else F.col(c)
        for c in PROFILE
    ]
    return stops.join(released, same).select("level", *shown, *PUBLISHED)


def _level_sql(level: int) -> str:
    """The stops released at a level and those left after it."""
    shown = [f"'any' AS {c}" if c in HIDDEN[level] else c for c in PROFILE]
    keys = ", ".join(c for c in PROFILE if c not in HIDDEN[level])
    return f""",
g{level} AS (SELECT *, count(DISTINCT plate) OVER (PARTITION BY {keys}) >= 10 AS released FROM left{level - 1}),
out{level} AS (SELECT {level} AS level, {', '.join(shown)}, {', '.join(PUBLISHED)} FROM g{level} WHERE released),
left{level} AS (SELECT * EXCLUDE (released) FROM g{level} WHERE NOT released)"""


ANONYMOUS_STOPS_SQL = f"""
WITH cleaned AS ({CLEAN_STOP_TABLE_SQL}),
left0 AS (SELECT year(c_stop_date) AS stop_year, c_country_name AS country_name, c_driver_gender AS driver_gender,
                 c_driver_race AS driver_race,
                 CASE WHEN c_driver_age IS NOT NULL THEN {AGE_GROUP_SQL.replace('driver_age', 'c_driver_age')} END AS age_group,
                 {', '.join(f'c_{c} AS {c}' for c in PUBLISHED)}, c_vehicle_number AS plate
          FROM cleaned)""" + "".join(map(_level_sql, HIDDEN)) + """
SELECT * FROM out1 UNION ALL SELECT * FROM out2 UNION ALL SELECT * FROM out3"""
