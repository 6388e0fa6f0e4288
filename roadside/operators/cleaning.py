"""The cleaned stop table: one spelling per country and plate, each stop once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadside.functions import canonical_plate, count_true, country_key, pct
from roadside.functions.bands import time_since_midnight
from roadside.functions.text import strip_space
from roadside.operators.copies import packed, together, unpacked
from roadside.operators.oracle_sql import STOPS_CTE, country_key_sql, pct_sql, plate_sql, trim_sql
from roadside.schema import STOP_COLUMN_NAMES


def clean_stops(stops: DataFrame) -> DataFrame:
    """Stops with cleaned values, and only the first id of those that agree in all else.

    Countries are trimmed and upper-cased, plates also lose their dashes and inner
    white space, and times move to 1970-01-01, since their date only tells when the row
    was loaded. Blank results are NULL. Cleaning the result again changes nothing.
    """
    midnight = F.lit("1970-01-01").cast("timestamp_ntz")
    cleaned = stops.withColumns({
        "country_name": country_key("country_name"),
        "vehicle_number": canonical_plate("vehicle_number"),
        "stop_time": midnight + time_since_midnight("stop_time"),
    })
    others = [c for c in STOP_COLUMN_NAMES if c != "id"]
    lines = together(cleaned.select("id", packed(cleaned, others).alias("stop")), ["stop"])
    first = lines.groupBy("stop").agg(F.min("id").alias("id"))
    return unpacked(first, "stop", cleaned.schema, others).select(*STOP_COLUMN_NAMES)


def repeat_stops_by_outcome(cleaned: DataFrame, within_days: int = 90) -> DataFrame:
    """How often a vehicle is stopped again, and arrested then, after each outcome.

    `cleaned` are cleaned stops; those without a plate or date are left out. A stop
    counts as followed if its vehicle has others 1 to `within_days` days later. Stops
    of the last `within_days` days aren't judged, since their time isn't over. The
    window runs over one row per vehicle, day and outcome, which bounds it also for a
    vehicle with very many stops.
    """
    dated = cleaned.filter("vehicle_number is not null and stop_date is not null")
    outcome = F.lower(strip_space("stop_outcome"))
    days = dated.groupBy(
        "vehicle_number", F.unix_date("stop_date").alias("day"), F.when(outcome != "", outcome).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("n"), count_true("is_arrested").alias("arrests"))
    later = Window.partitionBy("vehicle_number").orderBy("day").rangeBetween(1, within_days)
    followed = days.select("day", "outcome", "n", *[
        (F.coalesce(F.sum(c).over(later), F.lit(0)) > 0).alias(name) for c, name in (("n", "again"), ("arrests", "arrested"))
    ])
    latest = dated.agg(F.unix_date(F.max("stop_date"))).scalar()
    judged = followed.filter(F.col("day") <= latest - within_days)
    counts = judged.groupBy("outcome").agg(
        F.sum("n").alias("stops"),
        F.sum(F.when(F.col("again"), F.col("n")).otherwise(0)).alias("stopped_again"),
        F.sum(F.when(F.col("arrested"), F.col("n")).otherwise(0)).alias("arrested_again"),
    )
    return counts.select(
        "*", pct("stopped_again", "stops").alias("stopped_again_percent"),
        pct("arrested_again", "stops").alias("arrested_again_percent"),
    )


_CLEANED = {
    "country_name": country_key_sql("country_name"),
    "vehicle_number": plate_sql("vehicle_number"),
    "stop_time": "TIMESTAMP '1970-01-01' + (stop_time - date_trunc('day', stop_time))",
}

CLEAN_STOP_TABLE_SQL = STOPS_CTE + (
    "SELECT min(id) AS id, "
    + ", ".join(f"{_CLEANED.get(c, c)} AS c_{c}" for c in STOP_COLUMN_NAMES[1:])
    + " FROM stops GROUP BY "
    + ", ".join(f"c_{c}" for c in STOP_COLUMN_NAMES[1:])
)

REPEAT_STOPS_BY_OUTCOME_SQL = f"""
WITH cleaned AS ({CLEAN_STOP_TABLE_SQL}),
dated AS (SELECT id, c_vehicle_number AS vehicle, c_stop_date AS day, c_is_arrested AS arrested,
                 nullif(lower({trim_sql('c_stop_outcome')}), '') AS outcome
          FROM cleaned WHERE c_vehicle_number IS NOT NULL AND c_stop_date IS NOT NULL),
days AS (SELECT vehicle, day, bool_or(coalesce(arrested, false)) AS arrested FROM dated GROUP BY 1, 2),
judged AS (SELECT * FROM dated WHERE day <= (SELECT max(day) FROM dated) - 90),
followed AS (SELECT j.id, j.outcome, count(d.day) > 0 AS again, coalesce(bool_or(d.arrested), false) AS arrested
             FROM judged j LEFT JOIN days d ON d.vehicle = j.vehicle AND d.day BETWEEN j.day + 1 AND j.day + 90
             GROUP BY j.id, j.outcome)
SELECT outcome, count(*) AS stops, count(*) FILTER (WHERE again) AS stopped_again,
       count(*) FILTER (WHERE arrested) AS arrested_again,
       {pct_sql('count(*) FILTER (WHERE again)', 'count(*)')} AS stopped_again_percent,
       {pct_sql('count(*) FILTER (WHERE arrested)', 'count(*)')} AS arrested_again_percent
FROM followed GROUP BY outcome"""
