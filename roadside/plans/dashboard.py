"""Dashboard jobs: headline figures, the twenty reports, SQL on stops."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadside.operators import condensed as C
from roadside.operators import reports as R
from roadside.operators.cleaning import clean_stops
from roadside.plans.loading import load_file_records, upsert_redelivered_stops
from roadside.schema import stop_schema
from roadside.session import fresh_path, run_id
from roadside.sources.stops import load_stops, merge_layouts

STOPS_VIEW = "stops"


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.headline_metrics(load_stops(spark, tables_dir))


def top_drug_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_drug_vehicles(load_stops(spark, tables_dir))


def top_searched_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_searched_vehicles(load_stops(spark, tables_dir))


def top_arrest_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_arrest_age_group(load_stops(spark, tables_dir))


def gender_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.gender_share_by_country(load_stops(spark, tables_dir))


def search_rate_by_race_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.search_rate_by_race_gender(load_stops(spark, tables_dir))


def stops_by_quarter_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stops_by_quarter_hour(load_stops(spark, tables_dir))


def avg_duration_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_duration_by_violation(load_stops(spark, tables_dir))


def arrest_rate_by_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.arrest_rate_by_time_of_day(load_stops(spark, tables_dir))


def violation_search_arrest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.violation_search_arrest(load_stops(spark, tables_dir))


def young_driver_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.young_driver_violations(load_stops(spark, tables_dir))


def violation_no_search_arrest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.violation_no_search_arrest(load_stops(spark, tables_dir))


def drug_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.drug_rate_by_country(load_stops(spark, tables_dir))


def arrest_rate_by_country_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.arrest_rate_by_country_violation(load_stops(spark, tables_dir))


def top_search_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_search_country(load_stops(spark, tables_dir))


def yearly_arrests_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly_arrests_by_country(load_stops(spark, tables_dir))


def violations_by_age_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.violations_by_age_race(load_stops(spark, tables_dir))


def violation_filter_by_age_race(
    spark: SparkSession, tables_dir: str, age_band: str = "26-35", race: str = "White"
) -> DataFrame:
    return R.violation_filter_by_age_race(load_stops(spark, tables_dir), age_band, race)


def stops_by_year_month_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stops_by_year_month_hour(load_stops(spark, tables_dir))


def violation_rate_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.violation_rate_ranks(load_stops(spark, tables_dir))


def demographics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.demographics_by_country(load_stops(spark, tables_dir))


def top_arrest_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_arrest_violations(load_stops(spark, tables_dir))


def run_report_by_title(
    spark: SparkSession,
    tables_dir: str,
    title: str = "Top 5 violation with high arrest rate",
) -> DataFrame:
    """Run one of the twenty reports chosen by its dashboard title."""
    return R.run_report(load_stops(spark, tables_dir), title)


DEFAULT_STOPS_SQL = (
    "SELECT violation, count(*) AS stops, count_if(is_arrested) AS arrests "
    "FROM stops GROUP BY violation ORDER BY stops DESC, violation"
)

# The default query restated for DuckDB over the two layouts.
DEFAULT_STOPS_REFERENCE_SQL = R.STOPS_CTE + (
    "SELECT violation, count(*) AS stops, count(*) FILTER (WHERE is_arrested) AS arrests "
    "FROM stops GROUP BY violation"
)


def run_sql_on_stops(
    spark: SparkSession, tables_dir: str, query: str = DEFAULT_STOPS_SQL
) -> DataFrame:
    """Run a caller's SQL text against the stop table, visible as `stops`."""
    load_stops(spark, tables_dir).createOrReplaceTempView(STOPS_VIEW)
    return spark.sql(query)


def write_tables(tables: dict[str, DataFrame], folder: str, concurrent_writes: int = 4) -> dict[str, str]:
    """Write each small result as its own Parquet table in `folder`; return their paths.

    The writes are independent jobs, submitted from a few threads so that Spark
    runs them side by side.
    """
    def write(item: tuple[str, DataFrame]) -> str:
        name, df = item
        df.coalesce(1).write.parquet(f"{folder}/{name}")
        return f"{folder}/{name}"

    with ThreadPoolExecutor(max_workers=concurrent_writes) as pool:
        return dict(zip(tables, pool.map(write, tables.items())))


def condense_once(spark: SparkSession, stops: DataFrame) -> dict[str, DataFrame]:
    """All condensed sets of the stops, written to the work folder and read from there."""
    folder = fresh_path(spark, "condensed_stops")
    sets = {}
    for name, columns in C.SETS.items():
        condensed = C.condense(stops, columns)
        condensed.write.parquet(f"{folder}/{name}")
        sets[name] = spark.read.schema(condensed.schema).parquet(f"{folder}/{name}")
    return sets


def dashboard_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    concurrent_writes: int = 4,
) -> DataFrame:
    """Refresh the dashboard: write the headline figures and every report.

    The stops are read once for each of the three condensed sets, from which all
    results are computed. Each result is written as its own Parquet table in a new
    run folder under `output_dir` (a fresh folder under the shared work folder by
    default); earlier refreshes are left in place. Returns one row per written
    table: its name, its path and its row count, read from the written files.
    """
    out = f"{output_dir or fresh_path(spark, 'dashboard')}/run={run_id()}"
    results = R.dashboard_results(condense_once(spark, load_stops(spark, tables_dir)))
    paths = write_tables(results, out, concurrent_writes)
    written = [
        spark.read.schema(results[name].schema).parquet(path)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, written)


def refresh_dashboard_from_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard from all sources at once: stored stops, landed lines, delivered files.

    Of landed lines the newest version counts. All stops together are cleaned and
    written once, so a stop that several sources or batches hold is one. The headline
    figures and every report are written as tables of their own beside the cleaned
    stops, in a new run folder. Broken and rejected records go to the quarantine.
    Returns all results as one table of measures.
    """
    out = f"{output_dir or fresh_path(spark, 'dashboard')}/run={run_id()}"
    quarantine_dir = quarantine_dir or fresh_path(spark, "quarantine")
    landed = upsert_redelivered_stops(spark, tables_dir, quarantine_dir=f"{quarantine_dir}/landed")
    delivered = load_file_records(spark, tables_dir, f"{quarantine_dir}/files")
    clean_stops(merge_layouts(load_stops(spark, tables_dir), landed, delivered)).write.parquet(f"{out}/stops")
    stops = spark.read.schema(stop_schema()).parquet(f"{out}/stops")
    results = R.dashboard_results(condense_once(spark, stops))
    paths = write_tables(results, f"{out}/results")
    written = {name: spark.read.schema(results[name].schema).parquet(path) for name, path in paths.items()}
    return reduce(DataFrame.unionByName, [R.as_measures(name, result) for name, result in written.items()])
