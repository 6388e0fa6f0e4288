"""Streaming jobs: final results against batch reference SQL, plus restarts.

Multi-batch runs split the real landed rows into one file per landing day,
in received_at order, so that rows arrive over several micro-batches.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from roadside.streaming import jobs as S
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (S.stream_headline_metrics, S.STREAM_HEADLINE_METRICS_SQL),
    (S.stream_country_violation_counts, S.STREAM_COUNTRY_VIOLATION_COUNTS_SQL),
    (S.stream_hourly_stop_counts, S.STREAM_HOURLY_STOP_COUNTS_SQL),
    (S.stream_dedupe_csv_rows, S.STREAM_DEDUPE_CSV_ROWS_SQL),
    (S.stream_vehicle_stop_sessions, S.STREAM_VEHICLE_STOP_SESSIONS_SQL),
    (S.stream_repeat_vehicle_alerts, S.STREAM_REPEAT_VEHICLE_ALERTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


def _scratch(spark, prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=spark.conf.get("spark.checkpoint.dir"))


@pytest.fixture(scope="module")
def arrivals(spark, sf001):
    """Landed rows split into one folder of files per landing week."""
    folder = _scratch(spark, "arrivals-")
    landed = spark.read.parquet(os.path.join(sf001, "stop_csv_drops.parquet"))
    weeks = [r[0] for r in landed.select(F.date_trunc("week", "received_at").alias("w")).distinct().orderBy("w").collect()]
    for i, w in enumerate(weeks):
        part = landed.filter(F.date_trunc("week", "received_at") == F.lit(w))
        part.coalesce(1).write.parquet(os.path.join(folder, f"drop_{i:04d}.parquet"))
    return folder, len(weeks)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_single_batch_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_single_batch_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(odd_dir, sql))


def _run_in_batches(spark, job, arrivals_dir, output_dir, files_per_batch, tables_dir=None):
    """Run a stream over the arrival files, a few per micro-batch."""
    source = os.path.join(arrivals_dir, "drop_*.parquet")
    return job(spark, tables_dir, output_dir=output_dir, source=source, files_per_batch=files_per_batch)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] is not S.stream_hourly_stop_counts],
                         ids=[i for i in IDS if i != "stream_hourly_stop_counts"])
def test_many_batches_match_reference_sql(spark, sf001, arrivals, job, sql):
    arrived, weeks = arrivals
    folder, out = _scratch(spark, "landing-"), _scratch(spark, "stream-out-")

    def land(first, last):
        for i in range(first, last):
            name = f"drop_{i:04d}.parquet"
            shutil.copytree(os.path.join(arrived, name), os.path.join(folder, name))

    land(0, weeks // 2)
    _run_in_batches(spark, job, folder, out, files_per_batch=6)
    # A restart takes up the files that have landed since.
    land(weeks // 2, weeks)
    got = _run_in_batches(spark, job, folder, out, files_per_batch=6)
    assert_same_rows(spark_rows(got), duck_rows(sf001, sql))
    # A restart with nothing new keeps the result.
    again = _run_in_batches(spark, job, folder, out, files_per_batch=6)
    assert_same_rows(spark_rows(again), duck_rows(sf001, sql))


def test_hourly_counts_within_lateness_bounds(spark, sf001, arrivals):
    folder, _ = arrivals
    out = _scratch(spark, "stream-hourly-")
    got = {r[0]: (r[2], r[3]) for r in _run_in_batches(spark, S.stream_hourly_stop_counts, folder, out, 2).collect()}
    upper = {r[0]: (r[2], r[3]) for r in duck_rows(sf001, S.STREAM_HOURLY_STOP_COUNTS_SQL)}
    assert set(got) <= set(upper)
    for w, (stops, arrests) in got.items():
        assert stops <= upper[w][0] and arrests <= upper[w][1]
    # Rows at most 30 days behind the latest event landed so far must be counted.
    must_count = S._PARSED + f"""
    SELECT date_trunc('hour', event_time), count(*)
    FROM (SELECT event_time, max(event_time) OVER (ORDER BY received_at) AS latest FROM {S._EVENTS})
    WHERE event_time >= latest - INTERVAL 30 DAY GROUP BY 1"""
    for w, stops in duck_rows(sf001, must_count):
        assert got[w][0] >= stops


def test_stream_load_ids_and_rows(spark, sf001, arrivals):
    from roadside.operators import landing as L

    folder, _ = arrivals
    out = _scratch(spark, "stream-load-")
    got = _run_in_batches(spark, S.stream_load_stop_csv, folder, out, 4, sf001)
    again = _run_in_batches(spark, S.stream_load_stop_csv, folder, out, 4, sf001)
    rows = got.collect()
    assert len(rows) == len(again.collect())
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids)
    expected = duck_rows(sf001, L.LOAD_STOP_CSV_SQL)
    assert min(ids) > max(r[0] for r in expected) - len(expected)
    assert_same_rows([tuple(r)[4:] for r in rows], [r[1:] for r in expected])


def test_stream_load_after_stops_were_stored_otherwise(spark, sf001, arrivals):
    from roadside.sources.stops import load_stops

    arrived, weeks = arrivals
    folder, out, tables = (_scratch(spark, name) for name in ("landing-", "stream-load-", "tables-"))
    last = load_stops(spark, sf001).agg(F.max("id")).first()[0]
    for i in range(weeks):
        if i == weeks // 2:
            first = {r["id"] for r in _run_in_batches(spark, S.stream_load_stop_csv, folder, out, None, sf001).collect()}
        shutil.copytree(os.path.join(arrived, f"drop_{i:04d}.parquet"), os.path.join(folder, f"drop_{i:04d}.parquet"))
    # Another load stores 5,000 stops with the next free ids before the stream goes on.
    stored = load_stops(spark, sf001).limit(5000).withColumn("id", F.monotonically_increasing_id() % 5000 + last + len(first) + 1)
    taken = {r["id"] for r in stored.select("id").collect()}
    stored.write.parquet(os.path.join(tables, "stop_log.parquet"))
    shutil.copy(os.path.join(sf001, "stop_log_v1.parquet"), tables)
    ids = [r["id"] for r in _run_in_batches(spark, S.stream_load_stop_csv, folder, out, None, tables).collect()]
    assert len(set(ids)) == len(ids) > len(first) > 0
    assert not taken & set(ids)


def test_streamed_dashboard_equals_the_reports(spark, sf001, arrivals):
    from roadside.operators import landing as L
    from roadside.operators import reports as R
    from roadside.sources.stops import conform_layout, load_landed, load_stops

    arrived, weeks = arrivals
    folder, out = _scratch(spark, "landing-"), _scratch(spark, "dashboard-")
    for first, last in ((0, weeks // 2), (weeks // 2, weeks)):  # the second run is a restart
        for i in range(first, last):
            shutil.copytree(os.path.join(arrived, f"drop_{i:04d}.parquet"), os.path.join(folder, f"drop_{i:04d}.parquet"))
        got = _run_in_batches(spark, S.stream_dashboard_reports, folder, out, weeks // 3, sf001)
    accepted = L.accepted_rows(L.parse_landed(load_landed(spark, sf001))).withColumn("id", F.lit(0))
    stops = load_stops(spark, sf001).unionByName(conform_layout(accepted)).persist()
    expected = []
    for name, report in R.REPORTS.items():
        expected += spark_rows(R.as_measures(name, report(stops)))
        newest = max(f for f in os.listdir(os.path.join(out, "reports", name)) if f.startswith("batch=0"))
        written = spark.read.parquet(os.path.join(out, "reports", name, newest))
        assert_same_rows(spark_rows(written), spark_rows(report(stops)), ordered=True)
    stops.unpersist()
    assert_same_rows(spark_rows(got), expected)


@pytest.mark.parametrize("forms_first", [True, False])
def test_forms_are_answered_from_the_stops_of_their_time(spark, sf001, arrivals, forms_first):
    arrived, weeks = arrivals
    landing, submitted, out = (_scratch(spark, name) for name in ("landing-", "forms-", "answers-"))
    requests = spark.read.parquet(os.path.join(sf001, "prediction_requests.parquet"))
    middle = F.lit("2023-03-20").cast("timestamp_ntz")

    def run(first, last, forms, all_arrived):
        for i in range(first, last):
            shutil.copytree(os.path.join(arrived, f"drop_{i:04d}.parquet"), os.path.join(landing, f"drop_{i:04d}.parquet"))
        if forms is not None:
            forms.coalesce(1).write.mode("append").parquet(os.path.join(submitted, "forms.parquet"))
        return S.stream_predict_outcomes(
            spark, sf001, out, os.path.join(landing, "drop_*.parquet"), weeks // 3, os.path.join(submitted, "*.parquet"), all_arrived
        )

    early, late = requests.filter(F.col("submitted_at") < middle), requests.filter(F.col("submitted_at") >= middle)
    # Forms come long before the stops of their time in one case, and long after them in the other.
    run(0, 1 if forms_first else weeks - 1, early, False)
    answered = spark_rows(run(1 if forms_first else weeks - 1, weeks, late, False))
    expected = duck_rows(sf001, S.STREAM_PREDICT_OUTCOMES_SQL)
    assert 0 < len(answered) < len(expected) and set(answered) <= set(expected)
    assert_same_rows(spark_rows(run(0, 0, None, True)), expected)
    assert_same_rows(spark_rows(run(0, 0, None, True)), expected)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_streamed_answers_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(S.stream_predict_outcomes(spark, folder)), duck_rows(folder, S.STREAM_PREDICT_OUTCOMES_SQL))


def test_replayed_batch_is_written_once(spark):
    from roadside.streaming import sinks

    base = os.path.join(_scratch(spark, "sink-"), "out")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    sinks.write_batch(first, base, 0)
    sinks.write_batch(spark.createDataFrame([(9,)], "x int"), base, 0)
    sinks.write_batch(spark.createDataFrame([(3,)], "x int"), base, 1)
    assert sinks.batch_ids(spark, base) == [0, 1]
    got = sorted(r[0] for r in sinks.read_batches(spark, base, "x int").collect())
    assert got == [1, 2, 3]
    assert [r[0] for r in sinks.read_latest(spark, base, "x int").collect()] == [3]


def test_stream_load_parses_a_batch_before_numbering_it(spark, sf0001, monkeypatch):
    written, write = [], S.sinks.write_batch

    def recorded(df, base, *args):
        written.append(os.path.basename(base))
        write(df, base, *args)

    monkeypatch.setattr(S.sinks, "write_batch", recorded)
    S.stream_load_stop_csv(spark, sf0001)
    assert written == ["_offsets", "quarantine", "table"]
