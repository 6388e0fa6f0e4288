"""Physical plans: pushdown and pruning reach the scan; no slow operators."""

from __future__ import annotations

import inspect
import re

import pytest

from roadside.operators.analysis import duplicate_stop_rows
from roadside.operators.cleaning import clean_stops
from roadside.operators.copies import packed, together, unpacked
from roadside.operators.ids import assign_ids
from roadside.operators.landing import latest_versions, parse_landed
from roadside.plans import analysis, dashboard
from roadside.sources.stops import load_landed, load_stops
from roadside.sources.tables import by_partition
SKIP = {"dashboard_reports"}  # writes tables; its reports are covered one by one


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(dashboard.top_drug_vehicles(spark, sf001))
    assert "PushedFilters: [IsNotNull(drugs_related_stop), EqualTo(drugs_related_stop,true)]" in plan
    assert "ReadSchema: struct<drugs_related_stop:boolean,vehicle_number:string>" in plan


def test_reports_read_only_their_columns(spark, sf001):
    plan = plan_text(dashboard.top_arrest_violations(spark, sf001))
    assert "ReadSchema: struct<violation:string,is_arrested:boolean>" in plan


def test_landed_rows_are_read_by_column(spark, sf001):
    plan = plan_text(analysis.country_name_variants(spark, sf001))
    scans = re.findall(r"ReadSchema: (\S+)", plan)
    assert scans and set(scans) == {"struct<country_name:string>"}


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    plan = plan_text(dashboard.top_searched_vehicles(spark, sf001))
    assert plan.count("HashAggregate") >= 2
    assert "TakeOrderedAndProject" in plan


def test_wide_stops_are_grouped_after_the_shuffle_only(spark, sf0001):
    stops = load_stops(spark, sf0001)
    for grouped in (duplicate_stop_rows(stops), clean_stops(stops)):
        _, before_shuffle = plan_text(grouped).split("Exchange hashpartitioning")
        assert "Aggregate" not in before_shuffle
    assert together(stops, ["id"], rows_per_task=50).rdd.getNumPartitions() >= stops.count() / 50


def test_cleaned_stops_and_landed_versions_are_shuffled_as_packed_lines(spark, sf0001):
    for grouped in (clean_stops(load_stops(spark, sf0001)), latest_versions(parse_landed(load_landed(spark, sf0001)))):
        _, before_shuffle = plan_text(grouped).split("Exchange hashpartitioning")
        assert "concat_ws" in before_shuffle
        assert "Aggregate" not in before_shuffle


def test_packed_values_come_back_unchanged(spark):
    # Texts made up to hold the characters and marks that packing uses itself.
    texts = ["", None, "\\N", "\\", "\t", "\\t", "\\b", "a\tb\\\tc\\\\", " x\n", "\\bN", "é"]
    rows = [(i, a, b, i if a else None, bool(i % 2)) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    made = spark.createDataFrame(rows, "id long, a string, b string, n int, flag boolean").selectExpr(
        "*", "date'2019-07-01' + n as day", "timestamp_ntz'2019-07-01 10:11:12.000345' as moment"
    )
    columns = made.columns[1:]
    lines = made.select("id", packed(made, columns).alias("line"))
    assert lines.select("line").distinct().count() == made.select(*columns).distinct().count()
    back = unpacked(lines, "line", made.schema, columns)
    assert back.dtypes == made.dtypes
    assert sorted(back.collect()) == sorted(made.collect())


def test_filters_on_unpacked_values_are_not_worked_back_into_the_line(spark, sf0001):
    stops = load_stops(spark, sf0001)
    columns = ["vehicle_number", "stop_date"]
    back = unpacked(stops.select("id", packed(stops, columns).alias("line")), "line", stops.schema, columns)
    plan = plan_text(back.filter("vehicle_number is not null"))
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("concat_ws" in line for line in filters)


def test_ids_group_whole_rows_only_for_crowded_chunks_and_once(spark):
    lines = spark.createDataFrame([("f.csv", 1, "a")] * 3, "file_name string, line_number long, text string")
    for chunk_span, times in ((1000, 0), (1, 1)):
        plan = plan_text(assign_ids(lines, ["file_name", "line_number"], 1, chunk_span=chunk_span))
        assert len(re.findall(r"Exchange hashpartitioning\([^)]*text#", plan)) == times
        assert len(re.findall(r"Exchange hashpartitioning\(_first#", plan)) == times


def test_rows_for_partitioned_folders_are_shuffled_once(spark):
    plan = plan_text(by_partition(spark.range(10).selectExpr("id", "id % 3 AS part"), ["part"], 1000))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
