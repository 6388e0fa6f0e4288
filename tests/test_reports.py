"""The headline figures and the twenty reports against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from roadside.operators import reports as R
from roadside.plans import dashboard as D
from tests.conftest import assert_same_rows, duck_rows, spark_rows

# (job, reference SQL, whether row order is part of the result)
CASES = [
    (D.headline_metrics, R.HEADLINE_METRICS_SQL, False),
    (D.top_drug_vehicles, R.TOP_DRUG_VEHICLES_SQL, True),
    (D.top_searched_vehicles, R.TOP_SEARCHED_VEHICLES_SQL, True),
    (D.top_arrest_age_group, R.TOP_ARREST_AGE_GROUP_SQL, True),
    (D.gender_share_by_country, R.GENDER_SHARE_BY_COUNTRY_SQL, True),
    (D.search_rate_by_race_gender, R.SEARCH_RATE_BY_RACE_GENDER_SQL, True),
    (D.stops_by_quarter_hour, R.STOPS_BY_QUARTER_HOUR_SQL, True),
    (D.avg_duration_by_violation, R.AVG_DURATION_BY_VIOLATION_SQL, True),
    (D.arrest_rate_by_time_of_day, R.ARREST_RATE_BY_TIME_OF_DAY_SQL, True),
    (D.violation_search_arrest, R.VIOLATION_SEARCH_ARREST_SQL, True),
    (D.young_driver_violations, R.YOUNG_DRIVER_VIOLATIONS_SQL, True),
    (D.violation_no_search_arrest, R.VIOLATION_NO_SEARCH_ARREST_SQL, True),
    (D.drug_rate_by_country, R.DRUG_RATE_BY_COUNTRY_SQL, True),
    (D.arrest_rate_by_country_violation, R.ARREST_RATE_BY_COUNTRY_VIOLATION_SQL, True),
    (D.top_search_country, R.TOP_SEARCH_COUNTRY_SQL, True),
    (D.yearly_arrests_by_country, R.YEARLY_ARRESTS_BY_COUNTRY_SQL, True),
    (D.violations_by_age_race, R.VIOLATIONS_BY_AGE_RACE_SQL, True),
    (D.violation_filter_by_age_race, R.VIOLATION_FILTER_BY_AGE_RACE_SQL, True),
    (D.stops_by_year_month_hour, R.STOPS_BY_YEAR_MONTH_HOUR_SQL, True),
    (D.violation_rate_ranks, R.VIOLATION_RATE_RANKS_SQL, True),
    (D.demographics_by_country, R.DEMOGRAPHICS_BY_COUNTRY_SQL, True),
    (D.top_arrest_violations, R.TOP_ARREST_VIOLATIONS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(sf001, sql), ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_report_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(odd_dir, sql), ordered)


def test_quarter_hours_sum_to_total(spark, sf001):
    total = D.headline_metrics(spark, sf001).first()["total_stops"]
    slots = D.stops_by_quarter_hour(spark, sf001)
    assert slots.agg({"total_stops": "sum"}).first()[0] == total


def test_report_by_title(spark, sf001):
    by_title = D.run_report_by_title(spark, sf001, "Top 5 violation with high arrest rate")
    assert spark_rows(by_title) == spark_rows(D.top_arrest_violations(spark, sf001))
    assert len(R.REPORT_TITLES) == 20
    with pytest.raises(KeyError):
        D.run_report_by_title(spark, sf001, "no such report")


def test_default_sql_matches_reference(spark, sf001):
    assert_same_rows(spark_rows(D.run_sql_on_stops(spark, sf001)), duck_rows(sf001, D.DEFAULT_STOPS_REFERENCE_SQL))


def test_run_sql_on_stops(spark, sf001):
    df = D.run_sql_on_stops(spark, sf001, "SELECT count(*) AS n FROM stops")
    assert df.first()["n"] == D.headline_metrics(spark, sf001).first()["total_stops"]


def test_dashboard_tables_equal_the_reports(spark, sf0001):
    import os
    import tempfile

    from roadside.sources.stops import load_stops

    out = os.path.join(tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")), "dash")
    summary = {r["table_name"]: (r["path"], r["rows"]) for r in D.dashboard_reports(spark, sf0001, out).collect()}
    assert set(summary) == {"headline_metrics", *R.REPORTS}
    stops = load_stops(spark, sf0001)
    for name, report in [("headline_metrics", R.headline_metrics), *R.REPORTS.items()]:
        path, count = summary[name]
        expected = spark_rows(report(stops))
        written = spark_rows(spark.read.parquet(path))
        assert count == len(expected)
        assert_same_rows(written, expected, ordered=True)


def test_dashboard_from_all_sources_equals_reports_on_its_clean_stops(spark, sf0001):
    import os
    import tempfile

    from roadside.sources.stops import load_stops

    out = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    rows = spark_rows(D.refresh_dashboard_from_files(spark, sf0001, out))
    stops = spark.read.parquet(os.path.join(out, os.listdir(out)[0], "stops")).persist()
    assert stops.drop("id").distinct().count() == stops.count() > load_stops(spark, sf0001).drop("id").distinct().count() // 2
    expected = []
    for name, report in [("headline_metrics", R.headline_metrics), *R.REPORTS.items()]:
        expected += spark_rows(R.as_measures(name, report(stops)))
    stops.unpersist()
    assert_same_rows(rows, expected)
