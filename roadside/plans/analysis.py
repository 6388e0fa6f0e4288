"""Jobs for the further reports, vehicle analytics and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadside.operators import analysis as A
from roadside.operators import vehicles as V
from roadside.operators.cleaning import clean_stops
from roadside.operators.cleaning import repeat_stops_by_outcome as repeat_stops
from roadside.operators.disparity import adjusted_search_disparity as adjusted_disparity
from roadside.schema import ADDED_COLUMNS, STOP_TYPES
from roadside.sources.stops import (
    CURRENT_TABLE,
    conform_layout,
    merge_layouts,
    load_landed,
    load_requests,
    load_stops,
    read_table,
)
from roadside.sources.tables import add_columns


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_layout(read_table(spark, tables_dir, CURRENT_TABLE))


def outcome_mix_by_violation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.outcome_mix_by_violation(load_stops(spark, tables_dir))


def duration_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duration_mix_by_country(load_stops(spark, tables_dir))


def violation_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.violation_share_by_year(load_stops(spark, tables_dir))


def raw_violation_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.raw_violation_mapping(_current(spark, tables_dir))


def search_type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.search_type_breakdown(load_stops(spark, tables_dir))


def search_hit_rate_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.search_hit_rate_by_race(load_stops(spark, tables_dir))


def gender_search_disparity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.gender_search_disparity(load_stops(spark, tables_dir))


def arrest_rate_by_time_of_day_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.arrest_rate_by_time_of_day_country(load_stops(spark, tables_dir))


def arrest_rate_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.arrest_rate_rollup(load_stops(spark, tables_dir))


def stops_cube_country_gender_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.stops_cube_country_gender_race(load_stops(spark, tables_dir))


def daily_stop_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_stop_trend(load_stops(spark, tables_dir))


def monthly_arrest_rate_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_arrest_rate_change(load_stops(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekday_hour_heatmap(load_stops(spark, tables_dir))


def driver_age_raw_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.driver_age_raw_mismatch(_current(spark, tables_dir))


def duplicate_stop_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_stop_rows(load_stops(spark, tables_dir))


def outcome_arrest_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.outcome_arrest_conflicts(load_stops(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.country_name_variants(load_stops(spark, tables_dir), load_landed(spark, tables_dir))


def stop_outcome_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.stop_outcome_variants(load_stops(spark, tables_dir), load_landed(spark, tables_dir))


def profile_stop_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.profile_stop_table(load_stops(spark, tables_dir))


def stop_duration_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.stop_duration_choices(load_stops(spark, tables_dir))


def merge_legacy_layout(
    spark: SparkSession, tables_dir: str, table: str | None = None
) -> DataFrame:
    """Both stop-table layouts read as one table in the current layout.

    With `table`, a catalog table in the first layout is first given the
    three later columns (only those it lacks, so a rerun changes nothing),
    and its rows are read together with the current-layout rows.
    """
    if table is None:
        return load_stops(spark, tables_dir)
    add_columns(spark, table, [(n, STOP_TYPES[n]) for n in ADDED_COLUMNS])
    return merge_layouts(read_table(spark, tables_dir, CURRENT_TABLE), spark.table(table))


def normalize_vehicle_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.normalize_vehicle_numbers(
        load_stops(spark, tables_dir),
        load_landed(spark, tables_dir),
        load_requests(spark, tables_dir),
    )


def vehicle_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.vehicle_stop_summary(load_stops(spark, tables_dir))


def repeat_vehicle_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.repeat_vehicle_offenders(load_stops(spark, tables_dir))


def stops_per_vehicle_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.stops_per_vehicle_histogram(load_stops(spark, tables_dir))


def multi_country_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.multi_country_vehicles(load_stops(spark, tables_dir))


def top_vehicles_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.top_vehicles_per_country(load_stops(spark, tables_dir))


def vehicle_stop_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.vehicle_stop_history(load_stops(spark, tables_dir))


def request_vehicle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.request_vehicle_history(load_requests(spark, tables_dir), load_stops(spark, tables_dir))


def repeat_stops_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_stops(clean_stops(load_stops(spark, tables_dir)))


def adjusted_search_disparity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjusted_disparity(clean_stops(load_stops(spark, tables_dir)))
