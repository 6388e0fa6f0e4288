"""Landed CSV parsing, loading, quarantine and storage round trips."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadside.operators import landing as L
from roadside.operators.cleaning import clean_stops
from roadside.plans import loading as LJ
from roadside.schema import STOP_COLUMN_NAMES, csv_text_schema
from roadside.sources import tables
from roadside.sources.csv import read_csv_text
from roadside.sources.stops import conform_layout, load_landed, load_stops, merge_layouts
from tests.conftest import assert_same_rows, spark_rows


def test_cleaning_again_changes_nothing(spark, odd_dir):
    # Made-up stops: one stop with no-break and ideographic spaces, another load date, letters that grow in upper case.
    odd = spark.sql("""
        SELECT id, CAST(NULL AS DATE) AS stop_date, CAST(time AS TIMESTAMP_NTZ) AS stop_time, country AS country_name,
               plate AS vehicle_number
        FROM VALUES (3, '2024-01-01 10:00:00', '\u00a0usa ', 'ab-1\u3000'), (2, '2020-05-05 10:00:00', 'USA', 'A B1'),
                    (4, NULL, '\u2003', ' - '), (5, NULL, NULL, NULL), (6, NULL, 'stra\u00dfe', '\u0149') AS t(id, time, country, plate)
    """)
    stops = merge_layouts(odd, load_stops(spark, odd_dir))
    once = clean_stops(stops)
    assert_same_rows(spark_rows(clean_stops(once)), spark_rows(once))
    assert once.drop("id").distinct().count() == once.count()
    few = {r["id"]: (r["country_name"], r["vehicle_number"]) for r in clean_stops(conform_layout(odd)).collect()}
    assert few == {2: ("USA", "AB1"), 4: (None, None), 6: ("STRASSE", "\u02bcN")}


def test_a_change_and_its_reversal_are_two_corrections(spark):
    # Made-up deliveries of one line: changed, changed back, lost and given back; the first came twice.
    texts = [("01", "Ticket"), ("01", "Ticket"), ("02", "Warning"), ("03", "Ticket"), ("04", None), ("05", "")]
    rows = spark.createDataFrame([(f"2024-01-{day}", text) for day, text in texts], "day string, stop_outcome string")
    landed = rows.select(
        F.lit("f.csv").alias("file_name"), F.lit(2).cast("long").alias("line_number"),
        F.col("day").cast("timestamp_ntz").alias("received_at"),
        *[F.col(c) if c == "stop_outcome" else F.lit("same").alias(c) for c in L.CSV_FIELDS],
    )
    changes = L.redelivery_corrections(landed).orderBy("received_at").collect()
    assert [(r["received_at"].day, r["column_name"], r["old_value"], r["new_value"]) for r in changes] == [
        (2, "stop_outcome", "Ticket", "Warning"), (3, "stop_outcome", "Warning", "Ticket"),
        (4, "stop_outcome", "Ticket", None), (5, "stop_outcome", None, ""),
    ]


def test_field_rules(spark):
    # Made-up field texts covering each rule's edges.
    rows = [
        ("2021-02-28", "0:00:00", " 34.0", "TRUE"),
        ("2/3/2021", "23:59", "34", " 0 "),
        ("2021-02-29", "24:00", "34.5", "yes"),
        ("  2023-01-05", "12:61", "unknown", "False"),
        ("NA", "", " N/A ", None),
        ("13/45/2022", "noon", "-1", "1"),
    ]
    df = spark.createDataFrame(rows, "stop_date string, stop_time string, driver_age string, is_arrested string")
    for c in L.CSV_FIELDS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    parsed = L.parse_landed(df.select(*L.CSV_FIELDS)).collect()
    bad = [sorted(r["rejected_fields"]) for r in parsed]
    assert bad == [
        [],
        [],
        ["driver_age", "is_arrested", "stop_date", "stop_time"],
        ["driver_age", "stop_time"],
        [],
        ["stop_date", "stop_time"],
    ]
    assert parsed[1]["stop_date"].isoformat() == "2021-02-03"
    assert parsed[1]["stop_time"].isoformat() == "1970-01-01T23:59:00"
    assert parsed[0]["driver_age"] == 34 and parsed[5]["driver_age"] == -1
    assert parsed[1]["is_arrested"] is False and parsed[0]["is_arrested"] is True
    assert parsed[3]["stop_date"].isoformat() == "2023-01-05"
    assert parsed[4]["stop_date"] is None and parsed[4]["driver_age"] is None


def test_repeated_loads_keep_ids_unique(spark, sf0001):
    target = tempfile.mkdtemp(prefix="table-", dir=spark.conf.get("spark.checkpoint.dir"))
    table_dir = os.path.join(target, "stops")
    first = LJ.load_stop_csv(spark, sf0001, table_dir=table_dir)
    n = first.count()
    second = LJ.load_stop_csv(spark, sf0001, table_dir=table_dir)
    assert second.count() == n
    assert second.agg(F.min("id")).first()[0] == first.agg(F.max("id")).first()[0] + 1
    everything = spark.read.parquet(table_dir)
    assert everything.count() == 2 * n
    assert everything.select("id").distinct().count() == 2 * n


def test_resumed_load_equals_one_shot_load(spark, sf0001):
    table_dir = os.path.join(
        tempfile.mkdtemp(prefix="resume-", dir=spark.conf.get("spark.checkpoint.dir")), "t"
    )
    with pytest.raises(LJ.LoadInterrupted):
        LJ.resume_stop_load(spark, sf0001, table_dir=table_dir, stop_after=3)
    with pytest.raises(LJ.LoadInterrupted):
        LJ.resume_stop_load(spark, sf0001, table_dir=table_dir, stop_after=2)
    resumed = LJ.resume_stop_load(spark, sf0001, table_dir=table_dir)
    again = LJ.resume_stop_load(spark, sf0001, table_dir=table_dir)
    expected = spark_rows(LJ.load_stop_csv(spark, sf0001))
    assert_same_rows(spark_rows(resumed), expected)
    assert_same_rows(spark_rows(again), expected)


def test_resumed_load_commits_many_deliveries_together(spark, sf0001, monkeypatch):
    monkeypatch.setattr(LJ, "LOAD_COMMITS", 2)
    landed = load_landed(spark, sf0001)
    arrivals = sorted(r[0] for r in landed.select("received_at").distinct().collect())
    first_days = landed.filter(F.col("received_at") < arrivals[len(arrivals) // 2])
    table_dir = os.path.join(tempfile.mkdtemp(prefix="commits-", dir=spark.conf.get("spark.checkpoint.dir")), "t")
    monkeypatch.setattr(LJ, "load_landed", lambda *_: first_days)
    assert LJ.resume_stop_load(spark, sf0001, table_dir=table_dir).count() > 0
    assert len(os.listdir(os.path.join(table_dir, "deliveries"))) <= 2
    monkeypatch.setattr(LJ, "load_landed", lambda *_: landed)
    later = LJ.resume_stop_load(spark, sf0001, table_dir=table_dir)
    assert_same_rows(spark_rows(later), spark_rows(LJ.load_stop_csv(spark, sf0001)))


def test_csv_files_read_as_text(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    landed = spark.read.parquet(os.path.join(sf0001, "stop_csv_drops.parquet")).limit(50)
    from roadside.sources.csv import write_csv_text

    write_csv_text(landed, os.path.join(folder, "drop"))
    back = read_csv_text(spark, os.path.join(folder, "drop"))
    assert back.count() == 50
    assert set(L.CSV_FIELDS) <= set(back.columns)
    assert dict(back.dtypes)["received_at"] == "timestamp_ntz"


def test_csv_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-", dir=spark.conf.get("spark.checkpoint.dir"))
    # Made-up lines; the second file is long enough to be read in several splits.
    header = ",".join(L.CSV_FIELDS)
    for name, count in (("a.csv", 5), ("b.csv", 3000)):
        with open(os.path.join(folder, name), "w") as f:
            f.write(header + "\n")
            for i in range(count):
                f.write(",".join([f"{name}-{i + 2}"] + ["x"] * (len(L.CSV_FIELDS) - 1)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        back = read_csv_text(spark, folder, quoted_line_breaks=False)
        rows = back.select("file_name", "line_number", "stop_date").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3005
    for r in rows:
        assert r["stop_date"] == f"{os.path.basename(r['file_name'])}-{r['line_number']}"


def test_load_from_csv_files_equals_load_from_landed_rows(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="files-", dir=spark.conf.get("spark.checkpoint.dir"))
    landed = spark.read.parquet(os.path.join(sf0001, "stop_csv_drops.parquet"))
    one_file = landed.filter(F.col("file_name") == landed.first()["file_name"]).orderBy("line_number")
    one_file = one_file.filter(F.col("received_at") == one_file.first()["received_at"])
    from roadside.sources.csv import write_csv_text

    write_csv_text(one_file.coalesce(1), os.path.join(folder, "drop"))
    from_files = LJ.load_csv_files(spark, os.path.join(folder, "drop"), sf0001)
    expected = L.accepted_rows(L.parse_landed(one_file)).orderBy("line_number")
    got = from_files.orderBy("id")
    cols = [c for c in L.CSV_FIELDS]
    assert [tuple(r) for r in got.select(*cols).collect()] == [tuple(r) for r in expected.select(*cols).collect()]


def test_table_columns_added_once(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="legacy-", dir=spark.conf.get("spark.checkpoint.dir"))
    name = "legacy_stops_" + os.path.basename(folder).replace("-", "_")
    legacy = [(n, t) for n, t in tables.STOP_COLUMNS if n not in ("driver_age_raw", "driver_race", "violation_raw")]
    tables.create_table(spark, name, folder, legacy)
    old = spark.read.parquet(os.path.join(sf0001, "stop_log_v1.parquet")).withColumnRenamed("Stop_date", "stop_date")
    tables.append_rows(old, name)
    added = tables.add_columns(spark, name, [("driver_age_raw", "int"), ("driver_race", "string"), ("violation_raw", "string")])
    assert added == ["driver_age_raw", "driver_race", "violation_raw"]
    assert tables.add_columns(spark, name, [("driver_race", "string")]) == []
    merged = spark.table(name)
    assert merged.count() == old.count()
    assert merged.filter(F.col("driver_race").isNotNull()).count() == 0


def landed_folder(spark, rows):
    """A tables folder whose landed rows are (file, line, received_at, {field: text})."""
    folder = tempfile.mkdtemp(prefix="landed-", dir=spark.conf.get("spark.checkpoint.dir"))
    full = [(f, n, datetime.fromisoformat(at), *[v.get(c) for c in L.CSV_FIELDS]) for f, n, at, v in rows]
    df = spark.createDataFrame(full, csv_text_schema(with_landing=True))
    df.write.parquet(os.path.join(folder, "stop_csv_drops.parquet"))
    return folder


def test_upsert_remembers_rejected_winners(spark):
    # Made-up lines: line 1's newest version breaks a rule, line 2 is fine.
    newest = [("a.csv", 1, "2024-01-03", {"driver_age": "old"}), ("a.csv", 2, "2024-01-03", {"driver_age": "30"})]
    older = [("a.csv", 1, "2024-01-02", {"driver_age": "41"}), ("a.csv", 2, "2024-01-02", {"driver_age": "29"})]
    newer = [("a.csv", 1, "2024-01-04", {"driver_age": "42"})]
    root = tempfile.mkdtemp(prefix="upsert-", dir=spark.conf.get("spark.checkpoint.dir"))
    table, quarantine = os.path.join(root, "t"), os.path.join(root, "q")

    def merge(rows):
        got = LJ.upsert_redelivered_stops(spark, landed_folder(spark, rows), table, quarantine)
        return sorted((r["line_number"], r["driver_age"], r["search_type"]) for r in got.collect())

    assert merge(newest) == [(2, 30, "unknown")]
    # What a killed run leaves behind is never read.
    os.makedirs(os.path.join(table, "_attempts", "killed", "lines"))
    assert merge(older) == [(2, 30, "unknown")]
    assert merge(newest) == [(2, 30, "unknown")]
    assert spark.read.parquet(quarantine).count() == 1
    assert merge(newer) == [(1, 42, "unknown"), (2, 30, "unknown")]


def test_resumed_load_keeps_its_first_id(spark, sf0001, monkeypatch):
    table_dir = os.path.join(
        tempfile.mkdtemp(prefix="first-id-", dir=spark.conf.get("spark.checkpoint.dir")), "t"
    )
    with pytest.raises(LJ.LoadInterrupted):
        LJ.resume_stop_load(spark, sf0001, table_dir=table_dir, stop_after=2)
    # The stop table grows between the runs.
    grown = load_stops(spark, sf0001).withColumn("id", F.col("id") + 1_000_000)
    monkeypatch.setattr(LJ, "load_stops", lambda *_: grown)
    ids = sorted(r["id"] for r in LJ.resume_stop_load(spark, sf0001, table_dir=table_dir).collect())
    assert ids == list(range(ids[0], ids[0] + len(ids))) and ids[-1] < 1_000_000


def test_csv_records_with_line_breaks_and_wrong_field_counts(spark, sf0001):
    root = tempfile.mkdtemp(prefix="breaks-", dir=spark.conf.get("spark.checkpoint.dir"))
    os.makedirs(os.path.join(root, "csv"))
    rest = ["x"] * (len(L.CSV_FIELDS) - 3)
    good = {"stop_date": "2024-01-02", "stop_time": "10:30"}
    line = [good.get(c, "") for c in L.CSV_FIELDS]
    broken = list(line)
    broken[L.CSV_FIELDS.index("country_name")] = '"two\nlines, ""quoted"""'
    # Made-up records: a plain one, one with a quoted line break, one too short, one too long.
    with open(os.path.join(root, "csv", "a.csv"), "w") as f:
        for fields in (L.CSV_FIELDS, line, broken, line[:5], line + ["more", *rest]):
            f.write(",".join(fields) + "\n")
    quarantine = os.path.join(root, "quarantine")
    loaded = LJ.load_csv_files(spark, os.path.join(root, "csv"), sf0001, quarantine_dir=quarantine)
    assert [r["country_name"] for r in loaded.orderBy("id").collect()] == [None, 'two\nlines, "quoted"']
    kept = spark.read.parquet(quarantine).orderBy("line_number").collect()
    assert [(r["line_number"], r["rejected_fields"]) for r in kept] == [
        (4, ["malformed_record"]), (5, ["malformed_record"])
    ]
    assert kept[0]["malformed_record"].strip() == ",".join(line[:5])


def test_load_appends_to_a_catalog_table(spark, sf0001):
    root = tempfile.mkdtemp(prefix="catalog-", dir=spark.conf.get("spark.checkpoint.dir"))
    name = "loaded_" + os.path.basename(root).replace("-", "_")
    first = LJ.load_stop_csv(spark, sf0001, os.path.join(root, "stops"), table=name).count()
    LJ.load_stop_csv(spark, sf0001, os.path.join(root, "stops"), table=name)
    assert spark.table(name).columns == STOP_COLUMN_NAMES
    assert spark.table(name).select("id").distinct().count() == 2 * first


def test_files_of_a_partitioned_folder_get_tasks_by_their_rows(spark):
    rows = spark.range(4000).withColumn("month", F.col("id") % 3)
    dealt = tables.by_partition(rows, ["month"], records_per_file=100)
    sizes = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert dealt.rdd.getNumPartitions() == 160 and sizes < 700
    assert_same_rows(spark_rows(dealt), spark_rows(rows))


def test_merge_upgrades_a_legacy_catalog_table(spark, sf0001):
    from roadside.plans.analysis import merge_legacy_layout

    folder = tempfile.mkdtemp(prefix="v1-", dir=spark.conf.get("spark.checkpoint.dir"))
    name = "first_layout_" + os.path.basename(folder).replace("-", "_")
    legacy = spark.read.parquet(os.path.join(sf0001, "stop_log_v1.parquet"))
    legacy.write.option("path", folder).saveAsTable(name)
    merged = merge_legacy_layout(spark, sf0001, table=name)
    again = merge_legacy_layout(spark, sf0001, table=name)
    expected = spark_rows(load_stops(spark, sf0001))
    assert_same_rows(spark_rows(merged), expected)
    assert_same_rows(spark_rows(again), expected)
    assert {"driver_age_raw", "driver_race", "violation_raw"} <= set(spark.table(name).columns)


def test_ids_with_a_hot_group_of_copies(spark):
    from roadside.operators.ids import assign_ids

    # Made-up rows: one line copied 5000 times among 300 distinct lines.
    hot = [("f.csv", 7, "same")] * 5000
    rest = [("f.csv", i, f"line {i}") for i in range(300) if i != 7]
    rest += [("g.csv", i, f"other {i}") for i in range(40)]
    df = spark.createDataFrame(hot + rest, "file_name string, line_number long, text string").repartition(6)
    got = assign_ids(df, ["file_name", "line_number"], 101, chunk_span=50, copy_block=700).collect()
    assert len(got) == len(hot) + len(rest)
    assert sorted(r["id"] for r in got) == list(range(101, 101 + len(got)))
    order = sorted(got, key=lambda r: r["id"])
    keys = [(r["file_name"], r["line_number"]) for r in order]
    assert keys == sorted(keys)


@pytest.mark.parametrize("chunk_span", [1, 1000])  # with 1, the copies crowd their chunk
def test_ids_leave_out_rows_without_a_key_but_keep_their_numbers(spark, chunk_span):
    from roadside.operators.ids import assign_ids

    # Made-up rows: some lack a file name or line number, one line comes three times.
    rows = [(None, 1, "a"), ("f.csv", None, "b"), ("f.csv", 1, None), ("f.csv", 2, "c"), ("g.csv", 1, "d")]
    df = spark.createDataFrame(rows + [("f.csv", 2, "c")] * 2, "file_name string, line_number long, text string")
    numbered = assign_ids(df, ["file_name", "line_number"], 1, chunk_span=chunk_span)
    got = numbered.select("id", "file_name", "line_number", "text").collect()
    assert sorted(map(tuple, got)) == [
        (3, "f.csv", 1, None), (4, "f.csv", 2, "c"), (5, "f.csv", 2, "c"), (6, "f.csv", 2, "c"), (7, "g.csv", 1, "d"),
    ]
    assert assign_ids(df.limit(0), ["file_name", "line_number"], 1).count() == 0
