"""The dashboard: three headline figures and twenty fixed reports.

Each report is a function of the stop DataFrame. Grouping keys keep their
text exactly as stored (case and spaces matter) and NULL forms its own group
unless a report filters it. Rates are exact percentages rounded half away
from zero (see roadside.functions.rates); reports sort on the exact integer
units, and ties fall to the group keys ascending, NULL first.

The reports also take stops condensed by roadside.operators.condensed; CONDENSED_FOR
names the set that holds the columns of each.

All reports aggregate with partial (map-side) aggregation before the
shuffle, so a hot key costs one partial row per task, not one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadside.functions import (
    age_group,
    leading_number,
    pct,
    pct_units,
    quarter_hour,
    rounded_ratio,
    time_of_day,
)
from roadside.operators.condensed import (
    count_stops,
    false_count,
    only_true,
    stop_count,
    total,
    true_count,
    warning_count,
)
from roadside.operators.oracle_sql import (
    AGE_GROUP_SQL,
    STOPS_CTE,
    TIME_OF_DAY_SQL,
    pct_sql,
    pct_units_sql,
)


def _asc(c: str):
    return F.col(c).asc_nulls_first()


def _desc(c: str):
    return F.col(c).desc_nulls_last()


# ---------------------------------------------------------------- metrics


def headline_metrics(stops: DataFrame) -> DataFrame:
    """Total stops, stops whose outcome mentions a warning, and arrests."""
    return stops.agg(
        stop_count(stops).alias("total_stops"),
        warning_count(stops).alias("total_warnings"),
        true_count(stops, "is_arrested").alias("total_arrests"),
    )


HEADLINE_METRICS_SQL = STOPS_CTE + """
SELECT count(*) AS total_stops,
       count(*) FILTER (WHERE lower(stop_outcome) LIKE '%warning%') AS total_warnings,
       count(*) FILTER (WHERE is_arrested) AS total_arrests
FROM stops"""


def total_stops(stops: DataFrame) -> DataFrame:
    return stops.agg(stop_count(stops).alias("total_stops"))


def total_warnings(stops: DataFrame) -> DataFrame:
    return headline_metrics(stops).select("total_warnings")


def total_arrests(stops: DataFrame) -> DataFrame:
    return stops.agg(true_count(stops, "is_arrested").alias("total_arrests"))


# ------------------------------------------------------- vehicle top lists


def top_drug_vehicles(stops: DataFrame, k: int = 10) -> DataFrame:
    """The k vehicles with the most drug-related stops."""
    return (
        only_true(stops, "drugs_related_stop")
        .groupBy("vehicle_number")
        .agg(stop_count(stops).alias("drug_stop_count"))
        .orderBy(_desc("drug_stop_count"), _asc("vehicle_number"))
        .limit(k)
    )


TOP_DRUG_VEHICLES_SQL = STOPS_CTE + """
SELECT vehicle_number, count(*) AS drug_stop_count FROM stops
WHERE drugs_related_stop GROUP BY vehicle_number
ORDER BY drug_stop_count DESC, vehicle_number ASC NULLS FIRST LIMIT 10"""


def top_searched_vehicles(stops: DataFrame, k: int = 5) -> DataFrame:
    """The k vehicles searched most often."""
    return (
        only_true(stops, "search_conducted")
        .groupBy("vehicle_number")
        .agg(stop_count(stops).alias("search_count"))
        .orderBy(_desc("search_count"), _asc("vehicle_number"))
        .limit(k)
    )


TOP_SEARCHED_VEHICLES_SQL = STOPS_CTE + """
SELECT vehicle_number, count(*) AS search_count FROM stops
WHERE search_conducted GROUP BY vehicle_number
ORDER BY search_count DESC, vehicle_number ASC NULLS FIRST LIMIT 5"""


# ------------------------------------------------------------ rate reports


def top_arrest_age_group(stops: DataFrame, k: int = 1) -> DataFrame:
    """The age band with the highest arrest rate; age NULL or 0 is left out."""
    return (
        stops.filter(F.col("driver_age").isNotNull() & (F.col("driver_age") != 0))
        .groupBy(age_group("driver_age").alias("age_group"))
        .agg(
            stop_count(stops).alias("total_stops"),
            true_count(stops, "is_arrested").alias("total_arrests"),
        )
        .withColumn("_rate", pct_units("total_arrests", "total_stops"))
        .orderBy(_desc("_rate"), _asc("age_group"))
        .limit(k)
        .select(
            "age_group",
            "total_stops",
            "total_arrests",
            pct("total_arrests", "total_stops").alias("arrest_rate_percent"),
        )
    )


TOP_ARREST_AGE_GROUP_SQL = STOPS_CTE + f"""
SELECT age_group, total_stops, total_arrests, {pct_sql('total_arrests', 'total_stops')} AS arrest_rate_percent
FROM (SELECT {AGE_GROUP_SQL} AS age_group, count(*) AS total_stops,
             count(*) FILTER (WHERE is_arrested) AS total_arrests
      FROM stops WHERE driver_age IS NOT NULL AND driver_age <> 0 GROUP BY 1)
ORDER BY {pct_units_sql('total_arrests', 'total_stops')} DESC, age_group LIMIT 1"""


def gender_share_by_country(stops: DataFrame) -> DataFrame:
    """How stops split by driver gender within each country."""
    counts = (
        stops.filter(
            F.col("driver_gender").isNotNull() & F.col("country_name").isNotNull()
        )
        .groupBy("country_name", "driver_gender")
        .agg(stop_count(stops).alias("total_stops"))
    )
    country_total = F.sum("total_stops").over(Window.partitionBy("country_name"))
    return (
        counts.withColumn("_u", pct_units("total_stops", country_total))
        .orderBy(_asc("country_name"), _desc("_u"), _asc("driver_gender"))
        .select(
            "country_name",
            "driver_gender",
            "total_stops",
            (F.col("_u") / 100).cast("double").alias("percentage_of_stops"),
        )
    )


GENDER_SHARE_BY_COUNTRY_SQL = STOPS_CTE + f"""
SELECT country_name, driver_gender, total_stops,
       {pct_sql('total_stops', 'country_total')} AS percentage_of_stops
FROM (SELECT country_name, driver_gender, count(*) AS total_stops,
             sum(count(*)) OVER (PARTITION BY country_name) AS country_total
      FROM stops WHERE driver_gender IS NOT NULL AND country_name IS NOT NULL
      GROUP BY country_name, driver_gender)
ORDER BY country_name, percentage_of_stops DESC, driver_gender"""


def search_rate_by_race_gender(stops: DataFrame, k: int = 3) -> DataFrame:
    """The k race and gender groups with the highest search rates (5 places)."""
    return (
        stops.groupBy("driver_race", "driver_gender")
        .agg(
            stop_count(stops).alias("total_stops"),
            true_count(stops, "search_conducted").alias("total_searches"),
        )
        .withColumn("_u", pct_units("total_searches", "total_stops", 5))
        .orderBy(_desc("_u"), _asc("driver_race"), _asc("driver_gender"))
        .limit(k)
        .select(
            "driver_race",
            "driver_gender",
            "total_stops",
            "total_searches",
            (F.col("_u") / 100000).cast("double").alias("search_rate"),
        )
    )


SEARCH_RATE_BY_RACE_GENDER_SQL = STOPS_CTE + f"""
SELECT driver_race, driver_gender, total_stops, total_searches,
       {pct_sql('total_searches', 'total_stops', 5)} AS search_rate
FROM (SELECT driver_race, driver_gender, count(*) AS total_stops,
             count(*) FILTER (WHERE search_conducted) AS total_searches
      FROM stops GROUP BY driver_race, driver_gender)
ORDER BY search_rate DESC, driver_race ASC NULLS FIRST, driver_gender ASC NULLS FIRST
LIMIT 3"""


def stops_by_quarter_hour(stops: DataFrame) -> DataFrame:
    """Stops per 15-minute slot of the day (date ignored), busiest first."""
    return (
        stops.groupBy(
            quarter_hour("stop_time").alias("time_interval"),
            F.hour("stop_time").alias("stop_hour"),
        )
        .agg(stop_count(stops).alias("total_stops"))
        .orderBy(_desc("total_stops"), _asc("time_interval"), _asc("stop_hour"))
    )


STOPS_BY_QUARTER_HOUR_SQL = STOPS_CTE + """
SELECT lpad(CAST(CAST(minute(stop_time) // 15 * 15 AS INTEGER) AS VARCHAR), 2, '0') || '-' ||
       lpad(CAST(CAST(minute(stop_time) // 15 * 15 + 14 AS INTEGER) AS VARCHAR), 2, '0') AS time_interval,
       CAST(hour(stop_time) AS INTEGER) AS stop_hour, count(*) AS total_stops
FROM stops GROUP BY 1, 2
ORDER BY total_stops DESC, time_interval ASC NULLS FIRST, stop_hour ASC NULLS FIRST"""


def avg_duration_by_violation(stops: DataFrame) -> DataFrame:
    """Mean of each duration label's leading number, per violation."""
    minutes = leading_number("stop_duration")
    average = F.try_divide(total(stops, minutes), count_stops(stops, minutes.isNotNull()))
    return (
        stops.groupBy("violation")
        .agg(average.alias("avg_duration_minutes"))
        .orderBy(_desc("avg_duration_minutes"), _asc("violation"))
    )


AVG_DURATION_BY_VIOLATION_SQL = STOPS_CTE + r"""
SELECT violation, avg(CASE WHEN stop_duration IS NULL THEN NULL
         WHEN regexp_extract(stop_duration, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1) = '' THEN 0.0
         ELSE CAST(regexp_extract(stop_duration, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS DOUBLE) END)
       AS avg_duration_minutes
FROM stops GROUP BY violation
ORDER BY avg_duration_minutes DESC NULLS LAST, violation ASC NULLS FIRST"""


def arrest_rate_by_time_of_day(stops: DataFrame) -> DataFrame:
    """Arrests and arrest rate per part of the day."""
    return (
        stops.groupBy(time_of_day("stop_time").alias("time_of_day"))
        .agg(
            true_count(stops, "is_arrested").alias("total_arrests"),
            stop_count(stops).alias("_n"),
        )
        .withColumn("_u", pct_units("total_arrests", "_n"))
        .orderBy(_desc("_u"), _asc("time_of_day"))
        .select(
            "time_of_day",
            "total_arrests",
            (F.col("_u") / 100).cast("double").alias("arrest_rate_percent"),
        )
    )


ARREST_RATE_BY_TIME_OF_DAY_SQL = STOPS_CTE + f"""
SELECT time_of_day, total_arrests, {pct_sql('total_arrests', 'n')} AS arrest_rate_percent
FROM (SELECT {TIME_OF_DAY_SQL} AS time_of_day,
             count(*) FILTER (WHERE is_arrested) AS total_arrests, count(*) AS n
      FROM stops GROUP BY 1)
ORDER BY arrest_rate_percent DESC, time_of_day"""


def _violation_rates(stops: DataFrame) -> DataFrame:
    return (
        stops.groupBy("violation")
        .agg(
            stop_count(stops).alias("total_stops"),
            true_count(stops, "search_conducted").alias("total_searches"),
            true_count(stops, "is_arrested").alias("total_arrests"),
        )
        .withColumn("_s", pct_units("total_searches", "total_stops"))
        .withColumn("_a", pct_units("total_arrests", "total_stops"))
    )


def _as_rate(c: str, name: str):
    return (F.col(c) / 100).cast("double").alias(name)


def violation_search_arrest(stops: DataFrame, k: int = 10) -> DataFrame:
    """The k violations with the largest sum of search and arrest rates."""
    return (
        _violation_rates(stops)
        .orderBy((F.col("_s") + F.col("_a")).desc(), _asc("violation"))
        .limit(k)
        .select(
            "violation",
            "total_stops",
            "total_searches",
            "total_arrests",
            _as_rate("_s", "search_rate_percent"),
            _as_rate("_a", "arrest_rate_percent"),
        )
    )


VIOLATION_SEARCH_ARREST_SQL = STOPS_CTE + f"""
SELECT violation, total_stops, total_searches, total_arrests,
       {pct_sql('total_searches', 'total_stops')} AS search_rate_percent,
       {pct_sql('total_arrests', 'total_stops')} AS arrest_rate_percent
FROM (SELECT violation, count(*) AS total_stops,
             count(*) FILTER (WHERE search_conducted) AS total_searches,
             count(*) FILTER (WHERE is_arrested) AS total_arrests
      FROM stops GROUP BY violation)
ORDER BY {pct_units_sql('total_searches', 'total_stops')} + {pct_units_sql('total_arrests', 'total_stops')} DESC,
         violation ASC NULLS FIRST
LIMIT 10"""


def young_driver_violations(stops: DataFrame, below: int = 25, k: int = 10) -> DataFrame:
    """The k most common violations of drivers younger than `below`."""
    return (
        stops.filter(F.col("driver_age") < below)
        .groupBy("violation")
        .agg(stop_count(stops).alias("total_violations"))
        .orderBy(_desc("total_violations"), _asc("violation"))
        .limit(k)
    )


YOUNG_DRIVER_VIOLATIONS_SQL = STOPS_CTE + """
SELECT violation, count(*) AS total_violations FROM stops WHERE driver_age < 25
GROUP BY violation ORDER BY total_violations DESC, violation ASC NULLS FIRST LIMIT 10"""


def violation_no_search_arrest(stops: DataFrame, more_than: int = 10) -> DataFrame:
    """Shares of stops without a search and without an arrest, per violation.

    Groups with no more than `more_than` stops are left out; the most
    enforced violations (lowest sums) come first.
    """
    return (
        stops.groupBy("violation")
        .agg(
            stop_count(stops).alias("total_stops"),
            false_count(stops, "search_conducted").alias("not_search"),
            false_count(stops, "is_arrested").alias("not_arrests"),
        )
        .filter(F.col("total_stops") > more_than)
        .withColumn("_s", pct_units("not_search", "total_stops"))
        .withColumn("_a", pct_units("not_arrests", "total_stops"))
        .orderBy((F.col("_s") + F.col("_a")).asc(), _asc("violation"))
        .select(
            "violation",
            "total_stops",
            "not_search",
            "not_arrests",
            _as_rate("_s", "search_rate_percent"),
            _as_rate("_a", "arrest_rate_percent"),
        )
    )


VIOLATION_NO_SEARCH_ARREST_SQL = STOPS_CTE + f"""
SELECT violation, total_stops, not_search, not_arrests,
       {pct_sql('not_search', 'total_stops')} AS search_rate_percent,
       {pct_sql('not_arrests', 'total_stops')} AS arrest_rate_percent
FROM (SELECT violation, count(*) AS total_stops,
             count(*) FILTER (WHERE NOT search_conducted) AS not_search,
             count(*) FILTER (WHERE NOT is_arrested) AS not_arrests
      FROM stops GROUP BY violation HAVING count(*) > 10)
ORDER BY {pct_units_sql('not_search', 'total_stops')} + {pct_units_sql('not_arrests', 'total_stops')} ASC,
         violation ASC NULLS FIRST"""


def drug_rate_by_country(stops: DataFrame) -> DataFrame:
    """Share of drug-related stops per country."""
    return (
        stops.filter(F.col("country_name").isNotNull())
        .groupBy("country_name")
        .agg(
            stop_count(stops).alias("total_stops"),
            true_count(stops, "drugs_related_stop").alias("drug_related_stops"),
        )
        .withColumn("_u", pct_units("drug_related_stops", "total_stops"))
        .orderBy(_desc("_u"), _asc("country_name"))
        .select(
            "country_name",
            "total_stops",
            "drug_related_stops",
            _as_rate("_u", "drug_related_rate_percent"),
        )
    )


DRUG_RATE_BY_COUNTRY_SQL = STOPS_CTE + f"""
SELECT country_name, total_stops, drug_related_stops,
       {pct_sql('drug_related_stops', 'total_stops')} AS drug_related_rate_percent
FROM (SELECT country_name, count(*) AS total_stops,
             count(*) FILTER (WHERE drugs_related_stop) AS drug_related_stops
      FROM stops WHERE country_name IS NOT NULL GROUP BY country_name)
ORDER BY drug_related_rate_percent DESC, country_name"""


def arrest_rate_by_country_violation(stops: DataFrame) -> DataFrame:
    """Arrest rate per (country, violation) pair."""
    return (
        stops.filter(F.col("country_name").isNotNull() & F.col("violation").isNotNull())
        .groupBy("country_name", "violation")
        .agg(
            stop_count(stops).alias("total_stops"),
            true_count(stops, "is_arrested").alias("total_arrests"),
        )
        .withColumn("_u", pct_units("total_arrests", "total_stops"))
        .orderBy(_asc("country_name"), _desc("_u"), _asc("violation"))
        .select(
            "country_name",
            "violation",
            "total_stops",
            "total_arrests",
            _as_rate("_u", "arrest_rate_percent"),
        )
    )


ARREST_RATE_BY_COUNTRY_VIOLATION_SQL = STOPS_CTE + f"""
SELECT country_name, violation, total_stops, total_arrests,
       {pct_sql('total_arrests', 'total_stops')} AS arrest_rate_percent
FROM (SELECT country_name, violation, count(*) AS total_stops,
             count(*) FILTER (WHERE is_arrested) AS total_arrests
      FROM stops WHERE country_name IS NOT NULL AND violation IS NOT NULL
      GROUP BY country_name, violation)
ORDER BY country_name, arrest_rate_percent DESC, violation"""


def top_search_country(stops: DataFrame, k: int = 1) -> DataFrame:
    """The country with the most searched stops."""
    return (
        only_true(stops, "search_conducted")
        .groupBy("country_name")
        .agg(stop_count(stops).alias("total_search_stops"))
        .orderBy(_desc("total_search_stops"), _asc("country_name"))
        .limit(k)
    )


TOP_SEARCH_COUNTRY_SQL = STOPS_CTE + """
SELECT country_name, count(*) AS total_search_stops FROM stops WHERE search_conducted
GROUP BY country_name ORDER BY total_search_stops DESC, country_name ASC NULLS FIRST LIMIT 1"""


def yearly_arrests_by_country(stops: DataFrame) -> DataFrame:
    """Stops and arrests per country and year, with the year's share.

    Rows need a country and a stop time; the year comes from stop_date and
    may be NULL.
    """
    counts = (
        stops.filter(F.col("country_name").isNotNull() & F.col("stop_time").isNotNull())
        .groupBy("country_name", F.year("stop_date").alias("stop_year"))
        .agg(
            stop_count(stops).alias("total_stops"),
            true_count(stops, "is_arrested").alias("total_arrests"),
        )
    )
    country_total = F.sum("total_stops").over(Window.partitionBy("country_name"))
    return counts.select(
        "country_name",
        "stop_year",
        "total_stops",
        "total_arrests",
        pct("total_arrests", "total_stops").alias("arrest_rate_percent"),
        pct("total_stops", country_total).alias("pct_of_country_stops"),
    ).orderBy(_asc("country_name"), _asc("stop_year"))


YEARLY_ARRESTS_BY_COUNTRY_SQL = STOPS_CTE + f"""
SELECT country_name, stop_year, total_stops, total_arrests,
       {pct_sql('total_arrests', 'total_stops')} AS arrest_rate_percent,
       {pct_sql('total_stops', 'country_total')} AS pct_of_country_stops
FROM (SELECT country_name, CAST(year(stop_date) AS INTEGER) AS stop_year, count(*) AS total_stops,
             count(*) FILTER (WHERE is_arrested) AS total_arrests,
             sum(count(*)) OVER (PARTITION BY country_name) AS country_total
      FROM stops WHERE country_name IS NOT NULL AND stop_time IS NOT NULL
      GROUP BY 1, 2)
ORDER BY country_name, stop_year ASC NULLS FIRST"""


def violations_by_age_race(stops: DataFrame) -> DataFrame:
    """Each violation's share of its (age band, race) group's stops.

    The group total counts NULL violations too, so shares may sum below 100.
    One aggregate plus a window over the aggregated rows replaces a self-join.
    """
    counts = (
        stops.filter(F.col("driver_age").isNotNull() & F.col("driver_race").isNotNull())
        .groupBy(age_group("driver_age").alias("age_group"), "driver_race", "violation")
        .agg(stop_count(stops).alias("total_stops"))
    )
    group_total = F.sum("total_stops").over(
        Window.partitionBy("age_group", "driver_race")
    )
    return (
        counts.withColumn("_group_total", group_total)
        .filter(F.col("violation").isNotNull())
        .select(
            "age_group",
            "driver_race",
            "violation",
            "total_stops",
            pct("total_stops", "_group_total").alias("pct_of_group"),
        )
        .orderBy(_asc("age_group"), _asc("driver_race"), _desc("total_stops"), _asc("violation"))
    )


VIOLATIONS_BY_AGE_RACE_SQL = STOPS_CTE + f"""
SELECT age_group, driver_race, violation, total_stops,
       {pct_sql('total_stops', 'group_total')} AS pct_of_group
FROM (SELECT {AGE_GROUP_SQL} AS age_group, driver_race, violation, count(*) AS total_stops,
             sum(count(*)) OVER (PARTITION BY {AGE_GROUP_SQL}, driver_race) AS group_total
      FROM stops WHERE driver_age IS NOT NULL AND driver_race IS NOT NULL
      GROUP BY 1, 2, 3)
WHERE violation IS NOT NULL
ORDER BY age_group, driver_race, total_stops DESC, violation"""


def violation_filter_by_age_race(
    stops: DataFrame, age_band: str = "26-35", race: str = "White"
) -> DataFrame:
    """The violations of drivers of one age band and race, with their share of that group's stops.

    The group total counts NULL violations too. A group without stops gives no rows.
    """
    chosen = stops.filter(
        F.col("driver_age").isNotNull()
        & (age_group("driver_age") == age_band)
        & (F.col("driver_race") == race)
    )
    return violations_by_age_race(chosen).select("violation", "total_stops", "pct_of_group")


VIOLATION_FILTER_BY_AGE_RACE_SQL = f"""
SELECT violation, total_stops, pct_of_group FROM ({VIOLATIONS_BY_AGE_RACE_SQL})
WHERE age_group = '26-35' AND driver_race = 'White'
ORDER BY total_stops DESC, violation"""


def stops_by_year_month_hour(stops: DataFrame) -> DataFrame:
    """Stop volume by year and month of stop_date and hour of stop_time."""
    return (
        stops.filter(F.col("stop_date").isNotNull() & F.col("stop_time").isNotNull())
        .groupBy(
            F.year("stop_date").alias("stop_year"),
            F.month("stop_date").alias("stop_month"),
            F.hour("stop_time").alias("stop_hour"),
        )
        .agg(stop_count(stops).alias("total_stops"))
        .orderBy("stop_year", "stop_month", "stop_hour")
    )


STOPS_BY_YEAR_MONTH_HOUR_SQL = STOPS_CTE + """
SELECT CAST(year(stop_date) AS INTEGER) AS stop_year, CAST(month(stop_date) AS INTEGER) AS stop_month,
       CAST(hour(stop_time) AS INTEGER) AS stop_hour, count(*) AS total_stops
FROM stops WHERE stop_date IS NOT NULL AND stop_time IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""


def violation_rate_ranks(stops: DataFrame, k: int = 10) -> DataFrame:
    """Violations ranked by search rate and by arrest rate; top k by search rate.

    The two rank windows run over one aggregated row per violation, so their
    single partition holds no more rows than there are violations.
    """
    rates = _violation_rates(stops.filter(F.col("violation").isNotNull()))
    ranked = rates.withColumn(
        "search_rate_rank", F.rank().over(Window.orderBy(F.col("_s").desc())).cast("bigint")
    ).withColumn(
        "arrest_rate_rank", F.rank().over(Window.orderBy(F.col("_a").desc())).cast("bigint")
    )
    return (
        ranked.orderBy(F.col("_s").desc(), F.col("_a").desc(), _asc("violation"))
        .limit(k)
        .select(
            "violation",
            "total_stops",
            "total_searches",
            "total_arrests",
            _as_rate("_s", "search_rate_percent"),
            _as_rate("_a", "arrest_rate_percent"),
            "search_rate_rank",
            "arrest_rate_rank",
        )
    )


VIOLATION_RATE_RANKS_SQL = STOPS_CTE + f"""
SELECT violation, total_stops, total_searches, total_arrests,
       {pct_sql('total_searches', 'total_stops')} AS search_rate_percent,
       {pct_sql('total_arrests', 'total_stops')} AS arrest_rate_percent,
       rank() OVER (ORDER BY {pct_units_sql('total_searches', 'total_stops')} DESC) AS search_rate_rank,
       rank() OVER (ORDER BY {pct_units_sql('total_arrests', 'total_stops')} DESC) AS arrest_rate_rank
FROM (SELECT violation, count(*) AS total_stops,
             count(*) FILTER (WHERE search_conducted) AS total_searches,
             count(*) FILTER (WHERE is_arrested) AS total_arrests
      FROM stops WHERE violation IS NOT NULL GROUP BY violation)
ORDER BY search_rate_percent DESC, arrest_rate_percent DESC, violation LIMIT 10"""


def demographics_by_country(stops: DataFrame) -> DataFrame:
    """Driver profile per country: mean age, gender mix and races (per stop)."""
    return (
        stops.filter(
            F.col("country_name").isNotNull()
            & F.col("driver_age").isNotNull()
            & F.col("driver_gender").isNotNull()
        )
        .groupBy("country_name")
        .agg(
            total(stops, F.col("driver_age")).alias("_age_sum"),
            stop_count(stops).alias("total_drivers"),
            count_stops(stops, F.col("driver_gender") == "M").alias("male_drivers"),
            count_stops(stops, F.col("driver_gender") == "F").alias("female_drivers"),
            count_stops(stops, F.col("driver_race").isNotNull()).alias("known_race_count"),
            F.count_distinct("driver_race").alias("total_races"),
        )
        .select(
            "country_name",
            rounded_ratio("_age_sum", "total_drivers").alias("avg_driver_age"),
            "total_drivers",
            "male_drivers",
            "female_drivers",
            pct("male_drivers", "total_drivers").alias("male_percent"),
            pct("female_drivers", "total_drivers").alias("female_percent"),
            "known_race_count",
            "total_races",
        )
        .orderBy(_desc("total_drivers"), _asc("country_name"))
    )


DEMOGRAPHICS_BY_COUNTRY_SQL = STOPS_CTE + f"""
SELECT country_name,
       (CASE WHEN age_sum >= 0 THEN (200 * age_sum + total_drivers) // (2 * total_drivers)
             ELSE -((200 * (-age_sum) + total_drivers) // (2 * total_drivers)) END) / 100.0 AS avg_driver_age,
       total_drivers, male_drivers, female_drivers,
       {pct_sql('male_drivers', 'total_drivers')} AS male_percent,
       {pct_sql('female_drivers', 'total_drivers')} AS female_percent,
       known_race_count, total_races
FROM (SELECT country_name, CAST(sum(driver_age) AS HUGEINT) AS age_sum, count(*) AS total_drivers,
             count(*) FILTER (WHERE driver_gender = 'M') AS male_drivers,
             count(*) FILTER (WHERE driver_gender = 'F') AS female_drivers,
             count(driver_race) AS known_race_count, count(DISTINCT driver_race) AS total_races
      FROM stops WHERE country_name IS NOT NULL AND driver_age IS NOT NULL AND driver_gender IS NOT NULL
      GROUP BY country_name)
ORDER BY total_drivers DESC, country_name"""


def top_arrest_violations(stops: DataFrame, k: int = 5) -> DataFrame:
    """The k violations with the highest arrest rates."""
    return (
        stops.filter(F.col("violation").isNotNull())
        .groupBy("violation")
        .agg(
            stop_count(stops).alias("total_stops"),
            true_count(stops, "is_arrested").alias("total_arrests"),
        )
        .withColumn("_u", pct_units("total_arrests", "total_stops"))
        .orderBy(_desc("_u"), _asc("violation"))
        .limit(k)
        .select(
            "violation",
            "total_stops",
            "total_arrests",
            _as_rate("_u", "arrest_rate_percent"),
        )
    )


TOP_ARREST_VIOLATIONS_SQL = STOPS_CTE + f"""
SELECT violation, total_stops, total_arrests,
       {pct_sql('total_arrests', 'total_stops')} AS arrest_rate_percent
FROM (SELECT violation, count(*) AS total_stops,
             count(*) FILTER (WHERE is_arrested) AS total_arrests
      FROM stops WHERE violation IS NOT NULL GROUP BY violation)
ORDER BY arrest_rate_percent DESC, violation LIMIT 5"""


# ------------------------------------------------------------ the catalog

# Dashboard titles of the twenty reports, as the dashboard lists them: the
# fourteen "medium" reports, then the six "advanced" ones.
REPORT_TITLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top 10 drug related stops": top_drug_vehicles,
    "most frequently searched vehicles": top_searched_vehicles,
    "Highest arrest rate by age group": top_arrest_age_group,
    "Stop by gender distrb in each country": gender_share_by_country,
    "Highest search rate by gender&race": search_rate_by_race_gender,
    "Most traffic stop by time": stops_by_quarter_hour,
    "Average stop duration for violation": avg_duration_by_violation,
    "During night stop leads to arrest": arrest_rate_by_time_of_day,
    "Violation by most search vs. arrest": violation_search_arrest,
    "common younger driver violation<25": young_driver_violations,
    "kind of violation not search or arrest": violation_no_search_arrest,
    "Highest drug related rate by country": drug_rate_by_country,
    "arrest rate by country and violation": arrest_rate_by_country_violation,
    "Most stoped country by search conducted": top_search_country,
    "yearwise arrest by country": yearly_arrests_by_country,
    "violation based on age and race": violations_by_age_race,
    "Time period analysis": stops_by_year_month_hour,
    "HIghsearch and arrest by violation": violation_rate_ranks,
    "Driver demographic by country": demographics_by_country,
    "Top 5 violation with high arrest rate": top_arrest_violations,
}

# The same twenty reports under their function names.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    f.__name__: f for f in REPORT_TITLES.values()
}

# The condensed set of stops that each report can be computed from; "drivers" for the others.
CONDENSED_FOR: dict[str, str] = {
    "headline_metrics": "times",
    "top_drug_vehicles": "vehicles",
    "top_searched_vehicles": "vehicles",
    "stops_by_quarter_hour": "times",
    "arrest_rate_by_time_of_day": "times",
    "yearly_arrests_by_country": "times",
    "stops_by_year_month_hour": "times",
}


def dashboard_results(condensed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The headline figures and all reports from the condensed sets of stops."""
    results = {"headline_metrics": headline_metrics, **REPORTS}
    return {name: report(condensed[CONDENSED_FOR.get(name, "drivers")]) for name, report in results.items()}


# What the reports group by, with SQL types.
REPORT_KEYS: dict[str, str] = {
    "vehicle_number": "string",
    "age_group": "string",
    "country_name": "string",
    "driver_gender": "string",
    "driver_race": "string",
    "violation": "string",
    "time_of_day": "string",
    "time_interval": "string",
    "stop_year": "int",
    "stop_month": "int",
    "stop_hour": "int",
}


def as_measures(name: str, report: DataFrame) -> DataFrame:
    """A report as one row per row and figure: `report`, all REPORT_KEYS, `measure`, `value`."""
    keys = [
        (F.col(key) if key in report.columns else F.lit(None)).cast(kind).alias(key)
        for key, kind in REPORT_KEYS.items()
    ]
    figures = [
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        for c in report.columns if c not in REPORT_KEYS
    ]
    return report.select(F.lit(name).alias("report"), *keys, F.inline(F.array(*figures)))


def run_report(stops: DataFrame, name_or_title: str) -> DataFrame:
    """Run one report chosen by its dashboard title or its function name."""
    report = REPORT_TITLES.get(name_or_title) or REPORTS.get(name_or_title)
    if report is None:
        raise KeyError(f"unknown report: {name_or_title!r}")
    return stops.transform(report)
