"""Hand-computed results on a 13-line CSV built for boundaries, NULLs and ties."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadside.functions import leading_number, pct
from roadside.operators import landing as L
from roadside.operators import reports as R
from roadside.operators.ids import assign_ids
from roadside.schema import CSV_FIELDS
from roadside.sources.csv import read_csv_text

# Made-up stops for the test: each line pins a slot edge, age band edge,
# missing value, flag spelling or tie.
EDGE_CSV = """stop_date,stop_time,country_name,driver_gender,driver_age_raw,driver_age,driver_race,violation_raw,violation,search_conducted,search_type,stop_outcome,is_arrested,stop_duration,drugs_related_stop,vehicle_number
2020-01-01,0:00:00,India,M,17,17,Asian,speed,Speeding,TRUE,Frisk,Arrest,TRUE,0-15 Min,TRUE,V1
2020-02-29,5:59:59,India,F,18,18,Asian,speed,Speeding,FALSE,,Warning,FALSE,16-30 Min,FALSE,V2
2020-12-31,6:00:00,India,F,25,25,Asian,,,FALSE,,verbal WARNING,FALSE,30+ Min,FALSE,V3
2021-01-01,11:14:00,USA,M,26,26,White,belt,Seatbelt,1,Frisk,Warning,0,0-15 Min,1,V4
2021-01-01,11:15:00,USA,M,26,26,White,dui,DUI,TRUE,Vehicle Search,Arrest,TRUE,0-15 Min,TRUE,V4
6/15/2021,12:00,USA,F,35,35,Black,speed,Speeding,FALSE,,Ticket,FALSE,30+ Min,FALSE,V5
2021-06-15,17:59:00,Canada,M,36,36,,speed,Speeding,FALSE,,,FALSE,not timed,FALSE,V6
,18:00:00,Canada,X,45,45,Other,belt,Seatbelt,,,Ticket,,,,V7
2022-03-01,,Canada,M,46,46,Other,dui,DUI,TRUE,Frisk,Arrest,TRUE,16-30 Min,TRUE,
2022-03-01,23:45:00,,F,60,60,White,belt,Seatbelt,FALSE,,Ticket,FALSE,0-15 Min,FALSE,V8
2022-03-01,23:59:59,Canada,,61,61,White,belt,Seatbelt,FALSE,,Ticket,FALSE,16-30 Min,FALSE,V9
2022-04-01,9:30:00,USA,M,0,0,Black,speed,Speeding,FALSE,,Ticket,FALSE,0-15 Min,FALSE,V10
2022-04-01,9:44:00,USA,F,,,Black,dui,DUI,FALSE,,Ticket,FALSE,0-15 Min,FALSE,V11
"""


@pytest.fixture(scope="module")
def landed(spark):
    lines = EDGE_CSV.strip("\n").split("\n")[1:]
    rows = []
    for i, line in enumerate(lines, start=2):
        fields = line.split(",")
        rows.append(("edge.csv", i, *[f if f != "" else "" for f in fields]))
    schema = "file_name string, line_number long, " + ", ".join(f"{c} string" for c in CSV_FIELDS)
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("received_at", F.lit("2023-01-01 00:00:00").cast("timestamp_ntz"))


@pytest.fixture(scope="module")
def stops(landed):
    accepted = L.accepted_rows(L.parse_landed(landed))
    return assign_ids(accepted, ["received_at", "file_name", "line_number"], 1).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_file_reads_back_as_text(spark, landed):
    folder = tempfile.mkdtemp(prefix="edge-", dir=spark.conf.get("spark.checkpoint.dir"))
    with open(os.path.join(folder, "edge.csv"), "w") as f:
        f.write(EDGE_CSV)
    back = read_csv_text(spark, folder)
    assert back.count() == 13
    first = back.filter(F.col("vehicle_number") == "V1").first()
    assert first["stop_time"] == "0:00:00" and first["search_conducted"] == "TRUE"


def test_all_lines_accepted_and_search_type_filled(landed, stops):
    assert stops.count() == 13
    assert L.profile_landed(landed).filter("column_name = 'search_type'").first()["missing_before"] == 9
    assert stops.filter(F.col("search_type").isNull()).count() == 0
    assert sorted(r[0] for r in stops.select("id").collect()) == list(range(1, 14))


def test_headline_figures(stops):
    assert rows(R.headline_metrics(stops)) == [(13, 3, 3)]


def test_top_drug_vehicles_tie_order(stops):
    assert rows(R.top_drug_vehicles(stops)) == [("V4", 2), (None, 1), ("V1", 1)]


def test_age_zero_left_out_of_age_bands(stops):
    assert rows(R.top_arrest_age_group(stops)) == [("Under 18", 1, 1, 100.0)]


def test_quarter_hour_slots(stops):
    got = rows(R.stops_by_quarter_hour(stops))
    assert len(got) == 11
    assert got[:3] == [("30-44", 9, 2), ("45-59", 23, 2), (None, None, 1)]


def test_duration_means(stops):
    got = rows(R.avg_duration_by_violation(stops))
    assert got[0] == (None, 30.0) and got[1] == ("Speeding", 9.2)
    assert [g[0] for g in got[2:]] == ["DUI", "Seatbelt"]
    assert all(abs(g[1] - 16 / 3) < 1e-9 for g in got[2:])


def test_time_of_day_rates(stops):
    got = dict((r[0], r[2]) for r in rows(R.arrest_rate_by_time_of_day(stops)))
    assert got == {
        "Night (12 AM - 5 AM)": 50.0,
        "Afternoon (12 PM - 5 PM)": 33.33,
        "Morning (6 AM - 11 AM)": 20.0,
        "Evening (6 PM - 11 PM)": 0.0,
    }


def test_young_drivers_and_empty_report(stops):
    assert rows(R.young_driver_violations(stops)) == [("Speeding", 3)]
    empty = R.violation_no_search_arrest(stops)
    assert empty.count() == 0 and len(empty.columns) == 6


def test_yearly_shares_with_null_year(stops):
    canada = [r for r in rows(R.yearly_arrests_by_country(stops)) if r[0] == "Canada"]
    assert [r[1] for r in canada] == [None, 2021, 2022]
    assert all(r[5] == 33.33 for r in canada)


def test_age_race_share_counts_null_violations(stops):
    band = [r for r in rows(R.violations_by_age_race(stops)) if r[0] == "18-25"]
    assert band == [("18-25", "Asian", "Speeding", 1, 50.0)]
    assert rows(R.violation_filter_by_age_race(stops, "18-25", "Asian")) == [("Speeding", 1, 50.0)]
    assert rows(R.violation_filter_by_age_race(stops, "18-25", "asian")) == []


def test_independent_rate_ranks(stops):
    got = {r[0]: (r[6], r[7]) for r in rows(R.violation_rate_ranks(stops))}
    assert got == {"DUI": (1, 1), "Seatbelt": (2, 3), "Speeding": (3, 2)}


def test_demographics_other_gender(stops):
    got = [r for r in rows(R.demographics_by_country(stops)) if r[0] == "Canada"]
    assert got == [("Canada", 42.33, 3, 2, 0, 66.67, 0.0, 2, 1)]


def test_single_values(spark):
    df = spark.createDataFrame(
        [(23, 160, "16-30 Min"), (1, 8, " 7.5m"), (0, 1, "-2e1x"), (1, 3, ""), (2, 3, None)],
        "n long, d long, label string",
    )
    got = df.select(pct("n", "d").alias("p"), leading_number("label").alias("x")).collect()
    assert [r["p"] for r in got] == [14.38, 12.5, 0.0, 33.33, 66.67]
    assert [r["x"] for r in got] == [16.0, 7.5, -20.0, 0.0, None]
    clock = spark.sql("SELECT date_format(TIMESTAMP_NTZ'1970-01-01 00:05:00', 'hh:mm a') AS t").first()["t"]
    assert clock == "12:05 AM"
