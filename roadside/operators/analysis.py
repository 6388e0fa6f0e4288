"""Further reports over the stop table: mixes, trends, subtotals, quality.

Every report aggregates first (partial aggregation before the shuffle) and
applies windows only to aggregated rows, whose count is bounded by the number
of groups, never by the number of stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadside.functions import count_true, pct, pct_units, time_of_day
from roadside.functions.text import country_key, strip_space
from roadside.operators.copies import together
from roadside.operators.oracle_sql import (
    STOPS_CTE,
    TIME_OF_DAY_SQL,
    country_key_sql,
    pct_sql,
    trim_sql,
)
from roadside.schema import LOADED_COLUMNS, STOP_COLUMN_NAMES, STOP_COLUMNS


def _n():
    return F.count(F.lit(1))


def _share_within(counts: DataFrame, count_col: str, within: list[str], name: str) -> DataFrame:
    """Add pct(count, sum of count over `within`) as `name`."""
    total = F.sum(count_col).over(Window.partitionBy(*within))
    return counts.withColumn(name, pct(count_col, total))


# ------------------------------------------------------------------ mixes


def outcome_mix_by_violation(stops: DataFrame) -> DataFrame:
    """Count and share of each outcome within each violation."""
    counts = stops.groupBy("violation", "stop_outcome").agg(_n().alias("stops"))
    return _share_within(counts, "stops", ["violation"], "pct_of_violation")


OUTCOME_MIX_BY_VIOLATION_SQL = STOPS_CTE + f"""
SELECT violation, stop_outcome, stops, {pct_sql('stops', 'total')} AS pct_of_violation
FROM (SELECT violation, stop_outcome, count(*) AS stops,
             sum(count(*)) OVER (PARTITION BY violation) AS total
      FROM stops GROUP BY violation, stop_outcome)"""


def duration_mix_by_country(stops: DataFrame) -> DataFrame:
    """Share of each duration label within each country."""
    counts = (
        stops.filter(F.col("country_name").isNotNull())
        .groupBy("country_name", "stop_duration")
        .agg(_n().alias("stops"))
    )
    return _share_within(counts, "stops", ["country_name"], "pct_of_country")


DURATION_MIX_BY_COUNTRY_SQL = STOPS_CTE + f"""
SELECT country_name, stop_duration, stops, {pct_sql('stops', 'total')} AS pct_of_country
FROM (SELECT country_name, stop_duration, count(*) AS stops,
             sum(count(*)) OVER (PARTITION BY country_name) AS total
      FROM stops WHERE country_name IS NOT NULL GROUP BY country_name, stop_duration)"""


def violation_share_by_year(stops: DataFrame) -> DataFrame:
    """Each violation's share of its year's stops."""
    counts = (
        stops.filter(F.col("stop_date").isNotNull())
        .groupBy(F.year("stop_date").alias("stop_year"), "violation")
        .agg(_n().alias("stops"))
    )
    return _share_within(counts, "stops", ["stop_year"], "pct_of_year")


VIOLATION_SHARE_BY_YEAR_SQL = STOPS_CTE + f"""
SELECT stop_year, violation, stops, {pct_sql('stops', 'total')} AS pct_of_year
FROM (SELECT stop_year, violation, stops, sum(stops) OVER (PARTITION BY stop_year) AS total
      FROM (SELECT CAST(year(stop_date) AS INTEGER) AS stop_year, violation, count(*) AS stops
            FROM stops WHERE stop_date IS NOT NULL GROUP BY 1, 2))"""


def raw_violation_mapping(stops_with_raw: DataFrame) -> DataFrame:
    """How raw violation wording maps onto the cleaned categories."""
    counts = stops_with_raw.groupBy("violation_raw", "violation").agg(_n().alias("stops"))
    return _share_within(counts, "stops", ["violation_raw"], "share_of_raw")


RAW_VIOLATION_MAPPING_SQL = f"""
SELECT violation_raw, violation, stops, {pct_sql('stops', 'total')} AS share_of_raw
FROM (SELECT violation_raw, violation, count(*) AS stops,
             sum(count(*)) OVER (PARTITION BY violation_raw) AS total
      FROM stop_log GROUP BY violation_raw, violation)"""


# ------------------------------------------------------------------ rates


def search_type_breakdown(stops: DataFrame) -> DataFrame:
    """Per kind of search: searches, and how often they led to arrest or drugs."""
    return (
        stops.filter(F.col("search_conducted"))
        .groupBy("search_type")
        .agg(
            _n().alias("searches"),
            count_true("is_arrested").alias("arrests"),
            count_true("drugs_related_stop").alias("drug_related"),
        )
        .withColumn("arrest_rate_percent", pct("arrests", "searches"))
        .withColumn("drug_rate_percent", pct("drug_related", "searches"))
    )


SEARCH_TYPE_BREAKDOWN_SQL = STOPS_CTE + f"""
SELECT search_type, searches, arrests, drug_related,
       {pct_sql('arrests', 'searches')} AS arrest_rate_percent,
       {pct_sql('drug_related', 'searches')} AS drug_rate_percent
FROM (SELECT search_type, count(*) AS searches,
             count(*) FILTER (WHERE is_arrested) AS arrests,
             count(*) FILTER (WHERE drugs_related_stop) AS drug_related
      FROM stops WHERE search_conducted GROUP BY search_type)"""


def search_hit_rate_by_race(stops: DataFrame) -> DataFrame:
    """Search rate and the share of searches that found drugs, per race."""
    return (
        stops.groupBy("driver_race")
        .agg(
            _n().alias("stops"),
            count_true("search_conducted").alias("searches"),
            count_true(F.col("search_conducted") & F.col("drugs_related_stop")).alias(
                "drug_finds"
            ),
        )
        .select(
            "driver_race",
            "stops",
            "searches",
            pct("searches", "stops").alias("search_rate_percent"),
            "drug_finds",
            pct("drug_finds", "searches").alias("hit_rate_percent"),
        )
    )


SEARCH_HIT_RATE_BY_RACE_SQL = STOPS_CTE + f"""
SELECT driver_race, stops, searches, {pct_sql('searches', 'stops')} AS search_rate_percent,
       drug_finds, {pct_sql('drug_finds', 'searches')} AS hit_rate_percent
FROM (SELECT driver_race, count(*) AS stops,
             count(*) FILTER (WHERE search_conducted) AS searches,
             count(*) FILTER (WHERE search_conducted AND drugs_related_stop) AS drug_finds
      FROM stops GROUP BY driver_race)"""


def gender_search_disparity(stops: DataFrame) -> DataFrame:
    """Per country: male and female search rates and their ratio."""
    male = F.col("driver_gender") == "M"
    female = F.col("driver_gender") == "F"
    searched = F.col("search_conducted")
    agg = (
        stops.filter(F.col("country_name").isNotNull())
        .groupBy("country_name")
        .agg(
            count_true(male).alias("male_stops"),
            count_true(female).alias("female_stops"),
            count_true(male & searched).alias("male_searches"),
            count_true(female & searched).alias("female_searches"),
        )
    )
    ms, fs = F.col("male_searches"), F.col("female_searches")
    mn, fn = F.col("male_stops"), F.col("female_stops")
    ratio = F.when(
        (ms > 0) & (fs > 0) & (mn > 0) & (fn > 0),
        (fs.cast("double") / fn) / (ms.cast("double") / mn),
    )
    return agg.select(
        "country_name",
        "male_stops",
        "female_stops",
        "male_searches",
        "female_searches",
        pct("male_searches", "male_stops").alias("male_search_rate"),
        pct("female_searches", "female_stops").alias("female_search_rate"),
        ratio.alias("female_to_male_ratio"),
    )


GENDER_SEARCH_DISPARITY_SQL = STOPS_CTE + f"""
SELECT country_name, male_stops, female_stops, male_searches, female_searches,
       {pct_sql('male_searches', 'male_stops')} AS male_search_rate,
       {pct_sql('female_searches', 'female_stops')} AS female_search_rate,
       CASE WHEN male_searches > 0 AND female_searches > 0 AND male_stops > 0 AND female_stops > 0
            THEN (female_searches / female_stops) / (male_searches / male_stops) END AS female_to_male_ratio
FROM (SELECT country_name,
             count(*) FILTER (WHERE driver_gender = 'M') AS male_stops,
             count(*) FILTER (WHERE driver_gender = 'F') AS female_stops,
             count(*) FILTER (WHERE driver_gender = 'M' AND search_conducted) AS male_searches,
             count(*) FILTER (WHERE driver_gender = 'F' AND search_conducted) AS female_searches
      FROM stops WHERE country_name IS NOT NULL GROUP BY country_name)"""


def arrest_rate_by_time_of_day_country(stops: DataFrame) -> DataFrame:
    """Arrest rate by part of the day within each country."""
    return (
        stops.groupBy("country_name", time_of_day("stop_time").alias("time_of_day"))
        .agg(_n().alias("stops"), count_true("is_arrested").alias("arrests"))
        .withColumn("arrest_rate_percent", pct("arrests", "stops"))
    )


ARREST_RATE_BY_TIME_OF_DAY_COUNTRY_SQL = STOPS_CTE + f"""
SELECT country_name, time_of_day, stops, arrests, {pct_sql('arrests', 'stops')} AS arrest_rate_percent
FROM (SELECT country_name, {TIME_OF_DAY_SQL} AS time_of_day, count(*) AS stops,
             count(*) FILTER (WHERE is_arrested) AS arrests
      FROM stops GROUP BY 1, 2)"""


# ------------------------------------------------------------- subtotals


def arrest_rate_rollup(stops: DataFrame) -> DataFrame:
    """Arrest rates per (country, violation), per country, and overall.

    One ROLLUP aggregation: level 0 per pair, 1 per country, 2 the total.
    """
    return (
        stops.rollup("country_name", "violation")
        .agg(
            F.grouping_id().alias("_gid"),
            _n().alias("stops"),
            count_true("is_arrested").alias("arrests"),
        )
        .select(
            "country_name",
            "violation",
            F.when(F.col("_gid") == 0, 0)
            .when(F.col("_gid") == 1, 1)
            .otherwise(2)
            .cast("int")
            .alias("level"),
            "stops",
            "arrests",
            pct("arrests", "stops").alias("arrest_rate_percent"),
        )
    )


ARREST_RATE_ROLLUP_SQL = STOPS_CTE + f"""
SELECT country_name, violation,
       CAST(CASE grouping(country_name, violation) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS stops, count(*) FILTER (WHERE is_arrested) AS arrests,
       {pct_sql("count(*) FILTER (WHERE is_arrested)", "count(*)")} AS arrest_rate_percent
FROM stops GROUP BY ROLLUP (country_name, violation)"""


def stops_cube_country_gender_race(stops: DataFrame) -> DataFrame:
    """Stops and arrests for all 8 groupings of country, gender and race.

    rolled_up is the bit mask of summed-over keys: 4 country, 2 gender, 1 race.
    """
    return stops.cube("country_name", "driver_gender", "driver_race").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        _n().alias("stops"),
        count_true("is_arrested").alias("arrests"),
    ).select("country_name", "driver_gender", "driver_race", "rolled_up", "stops", "arrests")


STOPS_CUBE_COUNTRY_GENDER_RACE_SQL = STOPS_CTE + """
SELECT country_name, driver_gender, driver_race,
       CAST(grouping(country_name, driver_gender, driver_race) AS INTEGER) AS rolled_up,
       count(*) AS stops, count(*) FILTER (WHERE is_arrested) AS arrests
FROM stops GROUP BY CUBE (country_name, driver_gender, driver_race)"""


# ----------------------------------------------------------------- trends


def daily_stop_trend(stops: DataFrame) -> DataFrame:
    """Stops and arrests per calendar day with a trailing 7-day mean of stops.

    Days without stops between the first and last stop date are included.
    The calendar and the moving window hold one row per day, not per stop.
    """
    dated = stops.filter(F.col("stop_date").isNotNull())
    daily = dated.groupBy("stop_date").agg(
        _n().alias("stops"), count_true("is_arrested").alias("arrests")
    )
    calendar = daily.agg(
        F.explode(F.sequence(F.min("stop_date"), F.max("stop_date"))).alias("stop_date")
    )
    filled = calendar.join(daily, "stop_date", "left").select(
        "stop_date",
        F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
        F.coalesce("arrests", F.lit(0)).cast("bigint").alias("arrests"),
    )
    week = Window.orderBy("stop_date").rowsBetween(-6, 0)
    return filled.withColumn("stops_7day_avg", F.sum("stops").over(week) / F.lit(7.0))


DAILY_STOP_TREND_SQL = STOPS_CTE + """,
daily AS (SELECT stop_date, count(*) AS stops, count(*) FILTER (WHERE is_arrested) AS arrests
          FROM stops WHERE stop_date IS NOT NULL GROUP BY stop_date),
days AS (SELECT CAST(d AS DATE) AS stop_date
         FROM (SELECT min(stop_date) AS lo, max(stop_date) AS hi FROM daily),
              generate_series(lo, hi, INTERVAL 1 DAY) AS g(d))
SELECT days.stop_date, coalesce(stops, 0) AS stops, coalesce(arrests, 0) AS arrests,
       sum(coalesce(stops, 0)) OVER (ORDER BY days.stop_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0
         AS stops_7day_avg
FROM days LEFT JOIN daily USING (stop_date)"""


def monthly_arrest_rate_change(stops: DataFrame) -> DataFrame:
    """Monthly arrest rate per country and its change from the month before."""
    monthly = (
        stops.filter(F.col("country_name").isNotNull() & F.col("stop_date").isNotNull())
        .groupBy("country_name", F.trunc("stop_date", "month").alias("month"))
        .agg(_n().alias("stops"), count_true("is_arrested").alias("arrests"))
        .withColumn("_u", pct_units("arrests", "stops"))
    )
    by_month = Window.partitionBy("country_name").orderBy("month")
    prev_u = F.when(
        F.lag("month").over(by_month) == F.add_months("month", -1),
        F.lag("_u").over(by_month),
    )
    return monthly.withColumn("_prev", prev_u).select(
        "country_name",
        "month",
        "stops",
        "arrests",
        (F.col("_u") / 100).cast("double").alias("arrest_rate_percent"),
        (F.col("_prev") / 100).cast("double").alias("prev_rate_percent"),
        ((F.col("_u") - F.col("_prev")) / 100).cast("double").alias("rate_change"),
    )


MONTHLY_ARREST_RATE_CHANGE_SQL = STOPS_CTE + f""",
m AS (SELECT country_name, CAST(date_trunc('month', stop_date) AS DATE) AS month,
             count(*) AS stops, count(*) FILTER (WHERE is_arrested) AS arrests
      FROM stops WHERE country_name IS NOT NULL AND stop_date IS NOT NULL GROUP BY 1, 2)
SELECT a.country_name, a.month, a.stops, a.arrests,
       {pct_sql('a.arrests', 'a.stops')} AS arrest_rate_percent,
       {pct_sql('b.arrests', 'b.stops')} AS prev_rate_percent,
       {pct_sql('a.arrests', 'a.stops')} - {pct_sql('b.arrests', 'b.stops')} AS rate_change
FROM m a LEFT JOIN m b ON a.country_name = b.country_name
                       AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""


def weekday_hour_heatmap(stops: DataFrame) -> DataFrame:
    """Stops by day of week (1 Monday .. 7 Sunday) and hour of day."""
    return (
        stops.filter(F.col("stop_date").isNotNull() & F.col("stop_time").isNotNull())
        .groupBy(
            (F.weekday("stop_date") + 1).cast("int").alias("weekday"),
            F.hour("stop_time").alias("stop_hour"),
        )
        .agg(_n().alias("stops"))
    )


WEEKDAY_HOUR_HEATMAP_SQL = STOPS_CTE + """
SELECT CAST(isodow(stop_date) AS INTEGER) AS weekday, CAST(hour(stop_time) AS INTEGER) AS stop_hour,
       count(*) AS stops
FROM stops WHERE stop_date IS NOT NULL AND stop_time IS NOT NULL GROUP BY 1, 2"""


# ---------------------------------------------------------------- quality


def driver_age_raw_mismatch(stops_with_raw: DataFrame) -> DataFrame:
    """Stops whose raw age differs from the cleaned age (NULL-safe)."""
    return stops_with_raw.filter(
        ~F.col("driver_age_raw").eqNullSafe(F.col("driver_age"))
    ).select("id", "driver_age_raw", "driver_age")


DRIVER_AGE_RAW_MISMATCH_SQL = """
SELECT id, driver_age_raw, driver_age FROM stop_log
WHERE driver_age_raw IS DISTINCT FROM driver_age"""


def duplicate_stop_rows(stops: DataFrame) -> DataFrame:
    """Sets of stops equal in all 16 columns but id (NULL equals NULL)."""
    others = [c for c in STOP_COLUMN_NAMES if c != "id"]
    return (
        together(stops, others).groupBy(*others)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            _n().alias("copies"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_id", "last_id", "copies")
    )


DUPLICATE_STOP_ROWS_SQL = STOPS_CTE + """
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies FROM stops
GROUP BY stop_date, stop_time, country_name, driver_gender, driver_age_raw, driver_age,
         driver_race, violation_raw, violation, search_conducted, search_type, stop_outcome,
         is_arrested, stop_duration, drugs_related_stop, vehicle_number
HAVING count(*) >= 2"""


def outcome_arrest_conflicts(stops: DataFrame) -> DataFrame:
    """Stops whose arrest flag and recorded outcome disagree."""
    arrest_outcome = F.lower(strip_space("stop_outcome")) == "arrest"
    flag = F.col("is_arrested")
    conflict = F.when(
        flag & F.col("stop_outcome").isNotNull() & ~arrest_outcome, "flag_without_outcome"
    ).when(arrest_outcome & ~flag, "outcome_without_flag")
    return (
        stops.withColumn("conflict", conflict)
        .filter(F.col("conflict").isNotNull())
        .select("id", "stop_outcome", "is_arrested", "conflict")
    )


OUTCOME_ARREST_CONFLICTS_SQL = STOPS_CTE + """
SELECT id, stop_outcome, is_arrested,
       CASE WHEN is_arrested AND lower(trim(stop_outcome)) <> 'arrest' THEN 'flag_without_outcome'
            ELSE 'outcome_without_flag' END AS conflict
FROM stops
WHERE (is_arrested AND stop_outcome IS NOT NULL AND lower(trim(stop_outcome)) <> 'arrest')
   OR (lower(trim(stop_outcome)) = 'arrest' AND NOT is_arrested)"""


def country_name_variants(*frames: DataFrame) -> DataFrame:
    """Spellings of each country name across frames with a country_name column."""
    names = frames[0].select("country_name")
    for f in frames[1:]:
        names = names.unionByName(f.select("country_name"))
    return (
        names.withColumn("country_key", country_key("country_name"))
        .filter(F.col("country_key").isNotNull())
        .groupBy("country_key", F.col("country_name").alias("raw_value"))
        .agg(_n().alias("occurrences"))
    )


COUNTRY_NAME_VARIANTS_SQL = f"""
WITH names AS (SELECT country_name FROM stop_log UNION ALL SELECT country_name FROM stop_log_v1
               UNION ALL SELECT country_name FROM stop_csv_drops),
keyed AS (SELECT {country_key_sql('country_name')} AS country_key, country_name AS raw_value FROM names)
SELECT country_key, raw_value, count(*) AS occurrences FROM keyed
WHERE country_key IS NOT NULL GROUP BY 1, 2"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column of any frame: position, type name, rows, non-NULL and NULL counts.

    One aggregation computes every count; a stack turns it into rows.
    """
    fields = df.schema.fields
    counts = df.agg(
        _n().alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn_{i}") for i, f in enumerate(fields)],
    )
    stack_args = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', _nn_{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (position, column_name, data_type, non_null_count)",
        "_rows AS row_count",
    ).select(
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        "row_count",
        "non_null_count",
        (F.col("row_count") - F.col("non_null_count")).alias("null_count"),
    )


def profile_stop_table(stops: DataFrame) -> DataFrame:
    """Profile of the stop table in its declared 17-column layout."""
    return profile_columns(stops.select(*STOP_COLUMN_NAMES))


PROFILE_STOP_TABLE_SQL = STOPS_CTE + " " + " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
    f"count({c}) AS non_null_count, count(*) - count({c}) AS null_count FROM stops"
    for i, (c, t) in enumerate(STOP_COLUMNS, start=1)
)


def first_appearance_order(stops: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of a column in order of first appearance (id).

    Columns: the value, first_id (smallest id holding it) and choice_order
    (1, 2, ... by first_id). The numbering window runs over one row per
    distinct value.
    """
    firsts = (
        stops.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min("id").alias("first_id"))
    )
    return firsts.withColumn(
        "choice_order", F.row_number().over(Window.orderBy("first_id")).cast("int")
    ).orderBy("choice_order")


def stop_duration_choices(stops: DataFrame) -> DataFrame:
    """The duration labels a form offers, in order of first appearance."""
    return first_appearance_order(stops, "stop_duration")


STOP_DURATION_CHOICES_SQL = STOPS_CTE + """
SELECT stop_duration, first_id, CAST(row_number() OVER (ORDER BY first_id) AS INTEGER) AS choice_order
FROM (SELECT stop_duration, min(id) AS first_id FROM stops WHERE stop_duration IS NOT NULL
      GROUP BY stop_duration) ORDER BY choice_order"""



# Both layouts as one table, and the same with year and month of stop_date.
MERGED_STOPS_SQL = STOPS_CTE + f"SELECT {', '.join(STOP_COLUMN_NAMES)} FROM stops"
COPIED_STOPS_SQL = STOPS_CTE + f"SELECT {', '.join(LOADED_COLUMNS)} FROM stops"
STOPS_BY_MONTH_SQL = STOPS_CTE + (
    f"SELECT {', '.join(LOADED_COLUMNS)}, CAST(year(stop_date) AS INTEGER) AS stop_year, "
    "CAST(month(stop_date) AS INTEGER) AS stop_month FROM stops"
)


def stop_outcome_variants(*frames: DataFrame) -> DataFrame:
    """Spellings of each stop outcome across frames with a stop_outcome column.

    The key is the text trimmed of white space and lower-cased; NULL and blank
    outcomes are left out. Shows which spellings the headline warning count
    (any text containing 'warning') gathers under one outcome.
    """
    texts = frames[0].select("stop_outcome")
    for f in frames[1:]:
        texts = texts.unionByName(f.select("stop_outcome"))
    key = F.lower(strip_space("stop_outcome"))
    return (
        texts.withColumn("outcome_key", F.when(key != "", key))
        .filter(F.col("outcome_key").isNotNull())
        .groupBy("outcome_key", F.col("stop_outcome").alias("raw_value"))
        .agg(_n().alias("occurrences"))
        .withColumn("mentions_warning", F.col("outcome_key").contains("warning"))
    )


STOP_OUTCOME_VARIANTS_SQL = f"""
WITH t AS (SELECT stop_outcome FROM stop_log UNION ALL SELECT stop_outcome FROM stop_log_v1
           UNION ALL SELECT stop_outcome FROM stop_csv_drops),
k AS (SELECT nullif(lower({trim_sql('stop_outcome')}), '') AS outcome_key, stop_outcome AS raw_value FROM t)
SELECT outcome_key, raw_value, count(*) AS occurrences, outcome_key LIKE '%warning%' AS mentions_warning
FROM k WHERE outcome_key IS NOT NULL GROUP BY 1, 2"""
