"""Vehicle analytics keyed by canonical plate.

A plate's canonical form is its text upper-cased with white space and '-'
removed (see roadside.functions.canonical_plate). One plate may hold a large
share of all stops, so nothing here puts all of a plate's rows into one task:
counts use partial aggregation, per-plate ordering works on (plate, day)
slices, and per-group top-k first ranks within salted sub-groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadside.functions import canonical_plate, count_true, country_key, pct
from roadside.functions.bands import time_since_midnight
from roadside.operators.oracle_sql import STOPS_CTE, country_key_sql, pct_sql, plate_sql

# Number of salted sub-groups used to rank candidates within a large group.
TOP_K_SALT = 64


def _n():
    return F.count(F.lit(1))


def with_plate(df: DataFrame, source: str = "vehicle_number", name: str = "vehicle") -> DataFrame:
    """Add the canonical plate of `source` as `name`."""
    return df.withColumn(name, canonical_plate(source))


def normalize_vehicle_numbers(*frames: DataFrame) -> DataFrame:
    """Every distinct raw plate text with its canonical plate and occurrences."""
    texts = frames[0].select("vehicle_number")
    for f in frames[1:]:
        texts = texts.unionByName(f.select("vehicle_number"))
    return (
        texts.filter(F.col("vehicle_number").isNotNull())
        .groupBy(F.col("vehicle_number").alias("raw_value"))
        .agg(_n().alias("occurrences"))
        .select("raw_value", canonical_plate("raw_value").alias("canonical"), "occurrences")
    )


def vehicle_stop_summary(stops: DataFrame) -> DataFrame:
    """One row per canonical plate: counts, date range and number of spellings."""
    return (
        with_plate(stops)
        .filter(F.col("vehicle").isNotNull())
        .groupBy("vehicle")
        .agg(
            _n().alias("stops"),
            count_true("is_arrested").alias("arrests"),
            count_true("search_conducted").alias("searches"),
            count_true("drugs_related_stop").alias("drug_stops"),
            F.min("stop_date").alias("first_stop_date"),
            F.max("stop_date").alias("last_stop_date"),
            F.count_distinct("vehicle_number").alias("spellings"),
        )
    )


def repeat_vehicle_offenders(stops: DataFrame, min_stops: int = 5) -> DataFrame:
    """Plates stopped at least `min_stops` times, with their arrest rate."""
    return (
        with_plate(stops)
        .filter(F.col("vehicle").isNotNull())
        .groupBy("vehicle")
        .agg(_n().alias("stops"), count_true("is_arrested").alias("arrests"))
        .filter(F.col("stops") >= min_stops)
        .withColumn("arrest_rate_percent", pct("arrests", "stops"))
        .orderBy(F.col("stops").desc(), F.col("vehicle").asc())
    )


def stops_per_vehicle_histogram(stops: DataFrame) -> DataFrame:
    """How many raw plate texts were stopped once, twice, and so on."""
    per_vehicle = (
        stops.filter(F.col("vehicle_number").isNotNull())
        .groupBy("vehicle_number")
        .agg(_n().alias("stop_count"))
    )
    return per_vehicle.groupBy("stop_count").agg(_n().alias("vehicles"))


def multi_country_vehicles(stops: DataFrame) -> DataFrame:
    """Plates seen with at least two distinct country keys."""
    return (
        with_plate(stops)
        .filter(F.col("vehicle").isNotNull())
        .groupBy("vehicle")
        .agg(
            F.array_sort(F.collect_set(country_key("country_name"))).alias("countries"),
            _n().alias("stops"),
        )
        .filter(F.size("countries") >= 2)
    )


def top_k_per_group(
    counts: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_name: str,
    salt_col: str,
    salt_buckets: int = TOP_K_SALT,
) -> DataFrame:
    """Top k rows per group, ranked by `order_cols` (a total order).

    Rows are first ranked inside (group, hash(salt_col) mod salt_buckets)
    sub-groups, keeping k candidates each; the final ranking runs over at most
    k * salt_buckets candidates per group. A group with millions of rows is
    thus spread over salt_buckets tasks instead of one.
    """
    salt = F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    candidates = (
        counts.withColumn("_salt", salt)
        .withColumn("_local_rank", F.row_number().over(local))
        .filter(F.col("_local_rank") <= k)
        .drop("_salt", "_local_rank")
    )
    return candidates.withColumn(rank_name, F.row_number().over(final).cast("int")).filter(
        F.col(rank_name) <= k
    )


def top_vehicles_per_country(stops: DataFrame, k: int = 3) -> DataFrame:
    """The k most-stopped raw plate texts in each country (ties: smaller plate)."""
    counts = (
        stops.filter(F.col("country_name").isNotNull() & F.col("vehicle_number").isNotNull())
        .groupBy("country_name", "vehicle_number")
        .agg(_n().alias("stops"))
    )
    ranked = top_k_per_group(
        counts,
        ["country_name"],
        [F.col("stops").desc(), F.col("vehicle_number").asc()],
        k,
        "rank_in_country",
        "vehicle_number",
    )
    return ranked.select("country_name", "rank_in_country", "vehicle_number", "stops")


def vehicle_stop_history(stops: DataFrame) -> DataFrame:
    """Each plate's stops in time order with the previous stop's date.

    Order within a plate: stop_date, time of day of stop_time (NULL first),
    id. Rows are numbered inside (plate, day) slices; each slice's offset
    and the plate's previous stop date come from a per-(plate, day) count
    table, so no task holds more than one plate-day of rows.
    """
    rows = (
        with_plate(stops)
        .filter(F.col("vehicle").isNotNull() & F.col("stop_date").isNotNull())
        .select("id", "vehicle", "stop_date", time_since_midnight("stop_time").alias("_tod"))
    )
    in_day = Window.partitionBy("vehicle", "stop_date").orderBy(
        F.col("_tod").asc_nulls_first(), F.col("id").asc()
    )
    numbered = rows.withColumn("_rn", F.row_number().over(in_day))
    days = rows.groupBy("vehicle", "stop_date").agg(_n().alias("_day_rows"))
    by_day = Window.partitionBy("vehicle").orderBy("stop_date")
    days = days.select(
        "vehicle",
        "stop_date",
        (F.sum("_day_rows").over(by_day) - F.col("_day_rows")).alias("_offset"),
        F.lag("stop_date").over(by_day).alias("_prev_day"),
    )
    joined = numbered.join(days, ["vehicle", "stop_date"])
    prev = F.when(F.col("_rn") > 1, F.col("stop_date")).otherwise(F.col("_prev_day"))
    return joined.select(
        "id",
        "vehicle",
        (F.col("_offset") + F.col("_rn")).cast("bigint").alias("stop_seq"),
        "stop_date",
        prev.alias("prev_stop_date"),
        F.datediff("stop_date", prev).alias("days_since_prev"),
    )


def request_vehicle_history(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Per request: stops, arrests, searches and last stop date of its plate.

    Stops are reduced to one row per plate before the join, so a hot plate
    costs one row.
    """
    per_plate = (
        with_plate(stops)
        .filter(F.col("vehicle").isNotNull())
        .groupBy("vehicle")
        .agg(
            _n().alias("prior_stops"),
            count_true("is_arrested").alias("prior_arrests"),
            count_true("search_conducted").alias("prior_searches"),
            F.max("stop_date").alias("last_stop_date"),
        )
    )
    req = with_plate(requests).select("request_id", "vehicle")
    joined = req.join(per_plate, "vehicle", "left")
    return joined.select(
        "request_id",
        F.coalesce("prior_stops", F.lit(0)).cast("bigint").alias("prior_stops"),
        F.coalesce("prior_arrests", F.lit(0)).cast("bigint").alias("prior_arrests"),
        F.coalesce("prior_searches", F.lit(0)).cast("bigint").alias("prior_searches"),
        "last_stop_date",
    )


# Reference SQL.


VEHICLE_STOP_SUMMARY_SQL = STOPS_CTE + f"""
SELECT {plate_sql('vehicle_number')} AS vehicle, count(*) AS stops,
       count(*) FILTER (WHERE is_arrested) AS arrests,
       count(*) FILTER (WHERE search_conducted) AS searches,
       count(*) FILTER (WHERE drugs_related_stop) AS drug_stops,
       min(stop_date) AS first_stop_date, max(stop_date) AS last_stop_date,
       count(DISTINCT vehicle_number) AS spellings
FROM stops WHERE {plate_sql('vehicle_number')} IS NOT NULL GROUP BY 1"""

REPEAT_VEHICLE_OFFENDERS_SQL = STOPS_CTE + f"""
SELECT vehicle, stops, arrests, {pct_sql('arrests', 'stops')} AS arrest_rate_percent
FROM (SELECT {plate_sql('vehicle_number')} AS vehicle, count(*) AS stops,
             count(*) FILTER (WHERE is_arrested) AS arrests
      FROM stops WHERE {plate_sql('vehicle_number')} IS NOT NULL GROUP BY 1 HAVING count(*) >= 5)
ORDER BY stops DESC, vehicle"""

STOPS_PER_VEHICLE_HISTOGRAM_SQL = STOPS_CTE + """
SELECT stop_count, count(*) AS vehicles
FROM (SELECT vehicle_number, count(*) AS stop_count FROM stops
      WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number)
GROUP BY stop_count"""

MULTI_COUNTRY_VEHICLES_SQL = STOPS_CTE + f"""
SELECT vehicle, list_sort(list_distinct(list(ck) FILTER (WHERE ck IS NOT NULL))) AS countries,
       count(*) AS stops
FROM (SELECT {plate_sql('vehicle_number')} AS vehicle, {country_key_sql('country_name')} AS ck
      FROM stops)
WHERE vehicle IS NOT NULL GROUP BY vehicle
HAVING count(DISTINCT ck) >= 2"""

TOP_VEHICLES_PER_COUNTRY_SQL = STOPS_CTE + """
SELECT country_name, CAST(r AS INTEGER) AS rank_in_country, vehicle_number, stops
FROM (SELECT country_name, vehicle_number, count(*) AS stops,
             row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, vehicle_number) AS r
      FROM stops WHERE country_name IS NOT NULL AND vehicle_number IS NOT NULL
      GROUP BY country_name, vehicle_number)
WHERE r <= 3"""

VEHICLE_STOP_HISTORY_SQL = STOPS_CTE + f"""
SELECT id, vehicle, row_number() OVER w AS stop_seq, stop_date,
       lag(stop_date) OVER w AS prev_stop_date,
       CAST(stop_date - lag(stop_date) OVER w AS INTEGER) AS days_since_prev
FROM (SELECT id, {plate_sql('vehicle_number')} AS vehicle, stop_date,
             stop_time - date_trunc('day', stop_time) AS tod FROM stops)
WHERE vehicle IS NOT NULL AND stop_date IS NOT NULL
WINDOW w AS (PARTITION BY vehicle ORDER BY stop_date, tod ASC NULLS FIRST, id)"""

NORMALIZE_VEHICLE_NUMBERS_SQL = f"""
WITH t AS (SELECT vehicle_number FROM stop_log UNION ALL SELECT vehicle_number FROM stop_log_v1
           UNION ALL SELECT vehicle_number FROM stop_csv_drops
           UNION ALL SELECT vehicle_number FROM prediction_requests)
SELECT vehicle_number AS raw_value, {plate_sql('vehicle_number')} AS canonical, count(*) AS occurrences
FROM t WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number"""

REQUEST_VEHICLE_HISTORY_SQL = STOPS_CTE + f""",
p AS (SELECT {plate_sql('vehicle_number')} AS vehicle, count(*) AS n,
             count(*) FILTER (WHERE is_arrested) AS a, count(*) FILTER (WHERE search_conducted) AS s,
             max(stop_date) AS last_stop_date
      FROM stops WHERE {plate_sql('vehicle_number')} IS NOT NULL GROUP BY 1)
SELECT r.request_id, coalesce(p.n, 0) AS prior_stops, coalesce(p.a, 0) AS prior_arrests,
       coalesce(p.s, 0) AS prior_searches, p.last_stop_date
FROM prediction_requests r LEFT JOIN p ON p.vehicle = {plate_sql('r.vehicle_number')}"""

